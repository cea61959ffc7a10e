"""Analytical queries on the used-vehicle market, based on the ads."""

from pyspark.sql import DataFrame, SparkSession

from forecourt.operators import fuel_economy, market
from forecourt.plans.clean import cleaned_ads
from forecourt.sources.tables import read_table


def price_by_make_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw ads and compute the distinct ad count and mean price per make and model year."""
    return market.price_by_make_year(cleaned_ads(spark, data_dir))


def listings_with_mpg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each archived ad with the fuel economy of its make, model and year."""
    ratings_df = read_table(spark, data_dir, "fuel_ratings")
    return fuel_economy.listings_with_mpg(
        read_table(spark, data_dir, "archived_ads"), ratings_df
    )


def market_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate supply, median price and mean mileage by state, make and year, with subtotals."""
    return market.market_rollup(read_table(spark, data_dir, "archived_ads"))


def depreciation_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute asking-price depreciation by age and the annual value retention rate for each make and model."""
    return market.depreciation_curves(read_table(spark, data_dir, "archived_ads"))


def posting_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate posting activity by city, weekday and hour."""
    return market.posting_activity(read_table(spark, data_dir, "archived_ads"))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate asking-price quartiles per make and model."""
    return market.approx_price_quantiles(read_table(spark, data_dir, "archived_ads"))
