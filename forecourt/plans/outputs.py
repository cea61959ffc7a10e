"""Output folder names and helpers for writing job results."""

from pyspark.sql import DataFrame

from forecourt.sources.files import replace_output

RAW_ADS_CSV = "raw_ads"
FUEL_ECONOMY_CSV = "fuel_economy"
CLEANED_ADS_CSV = "cleaned_ads"
FINAL_ADS_CSV = "final_ads"
IMPUTER_SETTINGS = "imputer_settings"


def publish_table(rows: DataFrame, folder: str) -> DataFrame:
    """Overwrite ``folder`` with ``rows`` as Parquet and return a DataFrame that reads the written files."""
    replace_output(rows.sparkSession, folder, rows.write.parquet)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def write_quarantine(rejects: DataFrame, output: str, name: str) -> DataFrame:
    """Write rejected input to ``<output>/quarantine/<name>``."""
    return publish_table(rejects, f"{output}/quarantine/{name}")


def write_report(report: DataFrame, output: str, name: str) -> DataFrame:
    """Write a report to ``<output>/reports/<name>``."""
    return publish_table(report, f"{output}/reports/{name}")
