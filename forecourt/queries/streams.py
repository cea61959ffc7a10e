"""Queries that read their input tables as streams and return the resulting sink table."""

from pyspark.sql import DataFrame, SparkSession

from forecourt.runtime import scratch_folder
from forecourt.streaming import ingest, listings, pairing


def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the valid records from the ad exports, counting each delivered file once."""
    return ingest.stream_csv_ingest(spark, data_dir, scratch_folder(spark, "output"))


def stream_ad_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each listing card to its latest ad page, streaming both result pages and ad pages."""
    return pairing.stream_ad_details(spark, data_dir, scratch_folder(spark, "output"))


def stream_clean_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean a stream of raw ads and deduplicate reposts."""
    return listings.stream_clean_listings(
        spark, data_dir, scratch_folder(spark, "output")
    )


def stream_daily_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw ads missing a price, body, year or attributes, per day and state."""
    return listings.stream_daily_quality(
        spark, data_dir, scratch_folder(spark, "output")
    )


def stream_impute_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply pretrained imputers to a stream of cleaned ads and return the final ads."""
    return listings.stream_impute_listings(
        spark, data_dir, scratch_folder(spark, "output")
    )
