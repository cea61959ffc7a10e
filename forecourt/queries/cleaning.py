"""Queries over the raw ads: the cleaning job, its individual steps and related audit reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from forecourt.functions import fields
from forecourt.operators import audits, cleaning, reposts, vehicles
from forecourt.operators.catalog import prepare_catalog
from forecourt.plans import clean, incremental
from forecourt.plans.clean import read_catalog
from forecourt.plans.extract import build_menu_catalog
from forecourt.rules import CORRECTED_RULES
from forecourt.runtime import scratch_folder
from forecourt.schemas import RAW_ADS
from forecourt.sources.tables import read_repartitioned, read_table


def _read_raw_ads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_ads")


def clean_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cleaning job: deduplicate reposts, parse prices and dates, and fill missing values from free text."""
    return clean.clean_listings(spark, data_dir, scratch_folder(spark, "output"))


def clean_listings_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cleaning job with the corrected rules."""
    return clean.clean_listings(
        spark, data_dir, scratch_folder(spark, "output"), CORRECTED_RULES
    )


def clean_with_menu_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cleaning job with a catalog built from the stored menu pages instead of the catalog table."""
    return clean.clean_listings(
        spark, data_dir, scratch_folder(spark, "output"), menus=True
    )


def clean_listings_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the raw ads in batches into a stored table of cleaned ads, and return that table."""
    return incremental.update_cleaned_ads(
        spark, data_dir, scratch_folder(spark, "output")
    )


def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the raw ads, keeping the first ad in each repost group."""
    return reposts.dedup_keep_first(_read_raw_ads(spark, data_dir).select(*RAW_ADS))


def clean_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each ad's price into whole currency units."""
    return _read_raw_ads(spark, data_dir).select(
        "row_id", fields.clean_price(col("price")).alias("price")
    )


def parse_posting_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each ad's posting timestamp into date (day-first), time, hour and minute columns."""
    timestamp = col("date")
    datetime_columns = fields.parse_posting_date(timestamp).alias(
        "date"
    ), fields.extract_posting_time(timestamp).alias("time")
    parsed = _read_raw_ads(spark, data_dir).select("row_id", *datetime_columns)
    return parsed.withColumns(fields.parse_hour_and_minute(col("time")))


def extract_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each ad's model year from its title or body, along with the rule tier that matched."""
    return cleaning.extract_year(_read_raw_ads(spark, data_dir)).select(
        "row_id", "year", "tier"
    )


def drop_unknown_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the id and title of the raw ads that mention a model year."""
    return cleaning.drop_unknown_year(_read_raw_ads(spark, data_dir)).select(
        "row_id", "title"
    )


def validate_make_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ad's matched make and model, plus the validated pair if it exists in the catalog."""
    catalog = read_catalog(spark, data_dir)
    matched = vehicles.match_vehicle(
        read_repartitioned(spark, data_dir, "raw_ads"), catalog
    )
    return vehicles.validate_vehicle(
        matched.select("row_id", "matched_make", "matched_model"), catalog
    )


def _select_matched_column(
    spark: SparkSession, data_dir: str, column: str
) -> DataFrame:
    matched = vehicles.match_vehicle(
        read_repartitioned(spark, data_dir, "raw_ads"), read_catalog(spark, data_dir)
    )
    return matched.select("row_id", col(f"matched_{column}").alias(column))


def match_make(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each ad's make using nicknames, catalog makes and catalog models."""
    return _select_matched_column(spark, data_dir, "make")


def match_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each ad's model using special-case spellings and the models of a make mentioned in the same field."""
    return _select_matched_column(spark, data_dir, "model")


def recover_odometer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ad's mileage from its odometer field, falling back to phrases such as ``85k`` in its body."""
    return cleaning.recover_odometer(_read_raw_ads(spark, data_dir)).select(
        "row_id", "odometer", "source"
    )


def _select_filled_categories(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    return cleaning.fill_categories(_read_raw_ads(spark, data_dir)).select(
        "row_id", *columns
    )


def fill_type_and_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ad's body type and size class, filling missing values from keywords."""
    return _select_filled_categories(spark, data_dir, "type", "size")


def fill_powertrain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ad's drive, transmission, cylinders and fuel, filling missing values from keywords."""
    return _select_filled_categories(
        spark, data_dir, "drive", "transmission", "cylinders", "fuel"
    )


def fill_condition_and_title_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ad's condition and title status, filling missing values from keywords."""
    return _select_filled_categories(spark, data_dir, "condition", "title_status")


def repost_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report repeatedly posted ads and how widely each was reposted."""
    return reposts.repost_groups(_read_raw_ads(spark, data_dir))


def repost_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report price changes between reposts that differ only in price."""
    return reposts.repost_price_changes(_read_raw_ads(spark, data_dir))


def approx_distinct_ads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate distinct count of ads per state."""
    return reposts.approx_distinct_ads(_read_raw_ads(spark, data_dir))


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw ads per state that were dropped as reposts, dropped for a missing year, or cleaned."""
    return audits.cleaning_funnel(
        read_repartitioned(spark, data_dir, "raw_ads"), read_catalog(spark, data_dir)
    )


def text_recovery_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing values that the free-text rules fill for each attribute."""
    return audits.text_recovery_yield(_read_raw_ads(spark, data_dir))


def keyword_rule_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each keyword rule's accuracy against seller-provided values."""
    return audits.keyword_rule_accuracy(read_repartitioned(spark, data_dir, "raw_ads"))


def rule_correction_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cleaned values that would change under the corrected rules."""
    ads = read_repartitioned(spark, data_dir, "raw_ads")
    return audits.rule_correction_impact(ads, read_catalog(spark, data_dir))


def vehicle_match_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report why cleaned ads have no validated vehicle, grouped by matched make and model."""
    return audits.vehicle_match_losses(
        read_repartitioned(spark, data_dir, "raw_ads"), read_catalog(spark, data_dir)
    )


def catalog_update_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ads that would gain, lose or change their vehicle match with a catalog built from the menu pages."""
    menu_catalog = prepare_catalog(build_menu_catalog(spark, data_dir))
    ads = read_repartitioned(spark, data_dir, "raw_ads")
    return audits.catalog_update_impact(
        ads, read_catalog(spark, data_dir), menu_catalog
    )
