"""Cleaning jobs that read raw ads from a table or files and write the cleaned ads CSV."""

from pyspark.sql import DataFrame, SparkSession

from forecourt.operators import cleaning
from forecourt.operators.catalog import Catalog, prepare_catalog
from forecourt.plans.extract import extract_catalog
from forecourt.plans.ingest import land_exports, scan_landing
from forecourt.plans.outputs import CLEANED_ADS_CSV
from forecourt.rules import ORIGINAL_RULES, CleaningRules
from forecourt.sources.csv_folders import publish_csv
from forecourt.sources.exports import AD_EXPORT
from forecourt.sources.tables import read_repartitioned, read_table


def read_catalog(spark: SparkSession, source: str) -> Catalog:
    """Read the ``vehicle_catalog`` table and prepare it for matching."""
    return prepare_catalog(read_table(spark, source, "vehicle_catalog"))


def cleaned_ads(
    spark: SparkSession, source: str, rules: CleaningRules = ORIGINAL_RULES
) -> DataFrame:
    """Return the cleaned ``raw_ads`` table as a lazily evaluated DataFrame."""
    return cleaning.clean_listings(
        read_repartitioned(spark, source, "raw_ads"), read_catalog(spark, source), rules
    )


def clean_listings(
    spark: SparkSession,
    source: str,
    output: str,
    rules: CleaningRules = ORIGINAL_RULES,
    menus: bool = False,
) -> DataFrame:
    """Clean the ``raw_ads`` table and write the cleaned ads CSV.

    If ``menus`` is set, the catalog is first built from the stored menu pages and written to the output.
    """
    catalog = (
        prepare_catalog(extract_catalog(spark, source, output))
        if menus
        else read_catalog(spark, source)
    )
    cleaned = cleaning.clean_listings(
        read_repartitioned(spark, source, "raw_ads"), catalog, rules
    )
    return publish_csv(cleaned, f"{output}/{CLEANED_ADS_CSV}")


def clean_exports(
    spark: SparkSession,
    source: str,
    output: str,
    rules: CleaningRules = ORIGINAL_RULES,
    landing: str | None = None,
) -> DataFrame:
    """Clean the ad exports in the ``landing`` folder, or by default the ``csv_exports`` table, into one CSV.

    Row ids restart in each file, so deduplication orders ads by file, then row id, then position in the file.
    """
    landing = landing or land_exports(spark, source, AD_EXPORT)
    ads = scan_landing(spark, landing, output, AD_EXPORT, ["file_id", "record_pos"])
    cleaned = cleaning.clean_listings(
        ads, read_catalog(spark, source), rules, ["file_id", "row_id", "record_pos"]
    )
    return publish_csv(cleaned.drop("record_pos"), f"{output}/{CLEANED_ADS_CSV}")


def clean_crawl_file(
    spark: SparkSession,
    source: str,
    output: str,
    catalog: str,
    rules: CleaningRules = ORIGINAL_RULES,
) -> DataFrame:
    """Clean a full crawl delivered as a single ad export of any size. ``source`` is the path to that file.

    Bad records are quarantined. ``catalog`` is the folder containing the ``vehicle_catalog`` table.
    """
    ads = scan_landing(spark, source, output, AD_EXPORT, keep=[])
    cleaned = cleaning.clean_listings(ads, read_catalog(spark, catalog), rules)
    return publish_csv(cleaned, f"{output}/{CLEANED_ADS_CSV}")
