"""Queries that read and write CSV files."""

from pyspark.sql import DataFrame, SparkSession

from forecourt.plans import clean, ingest
from forecourt.runtime import scratch_folder
from forecourt.schemas import RAW_ADS
from forecourt.sources import csv_folders
from forecourt.sources.exports import AD_EXPORT, FUEL_EXPORT, ExportLayout
from forecourt.sources.tables import read_table


def csv_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each file's status, valid and invalid record counts, and whether it is a duplicate delivery."""
    return ingest.validate_exports(spark, data_dir, scratch_folder(spark, "output"))


def _scan(spark: SparkSession, data_dir: str, layout: ExportLayout) -> DataFrame:
    landing = ingest.land_exports(spark, data_dir, layout)
    return ingest.scan_landing(spark, landing, scratch_folder(spark, "output"), layout)


def csv_scan_ads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid records from the ad export files into named, typed columns."""
    return _scan(spark, data_dir, AD_EXPORT)


def csv_scan_fuel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid records from the fuel-economy export files into named, typed columns."""
    return _scan(spark, data_dir, FUEL_EXPORT)


def csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw ads as CSV and read them back."""
    ads = read_table(spark, data_dir, "raw_ads").select(*RAW_ADS)
    return csv_folders.csv_sink(ads, scratch_folder(spark, "output"))


def clean_csv_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the CSV-to-CSV cleaning job over all delivered ad exports combined."""
    return clean.clean_exports(spark, data_dir, scratch_folder(spark, "output"))
