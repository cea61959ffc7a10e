"""Detect and deduplicate reposts: the same ad listed again in the same state, on another day or in another city."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    hll_sketch_agg,
    hll_sketch_estimate,
    least,
    sha2,
    struct,
    to_json,
    unhex,
    xxhash64,
)

from forecourt.functions.fields import clean_price, nan_to_null
from forecourt.operators.ordering import first_per_key, with_previous
from forecourt.runtime import materialize

# Deduplication key: the raw columns that are identical between an ad and its reposts.
REPOST_KEY = (
    "price",
    "state",
    "title",
    "body",
    "condition",
    "cylinders",
    "drive",
    "fuel",
    "odometer",
    "size",
    "title_status",
    "transmission",
    "type",
    "color",
)
FINGERPRINT = "fingerprint"
CRAWL_ORDER = ("row_id",)

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_SKETCH_BITS = 14


def _serialize_columns(columns: Sequence[str]) -> Column:
    """Serialize the columns to JSON that is equal exactly when they are. Odometer NaN becomes null, and -0 becomes 0."""
    odometer = (nan_to_null(col("odometer")) + 0.0).alias("odometer")
    return to_json(
        struct(*[odometer if name == "odometer" else name for name in columns])
    )


def fingerprint(columns: Sequence[str] = REPOST_KEY) -> Column:
    """Hash the raw values with SHA-256, so that grouping shuffles a 32-byte digest instead of the ad body."""
    return unhex(sha2(_serialize_columns(columns), 256)).alias(FINGERPRINT)


def with_fingerprint(ads: DataFrame) -> DataFrame:
    """Add a fingerprint that identifies each raw ad's repost group. It remains valid after the values are cleaned."""
    return ads.select("*", fingerprint())


def first_of_reposts(ads: DataFrame, order: Sequence[str] = CRAWL_ORDER) -> DataFrame:
    """Return the first ad for each fingerprint."""
    return first_per_key(ads, [FINGERPRINT], order)


def dedup_keep_first(ads: DataFrame) -> DataFrame:
    """Deduplicate raw ads, keeping the first one crawled in each repost group."""
    fingerprinted_df = with_fingerprint(ads).withColumn(
        "odometer", nan_to_null(col("odometer"))
    )
    return first_of_reposts(fingerprinted_df).drop(FINGERPRINT)


def repost_groups(ads: DataFrame) -> DataFrame:
    """Return the posting count, distinct city count and load time range for each ad posted more than once."""
    return (
        ads.groupBy(fingerprint(), "state", "title")
        .agg(
            F.min("row_id").alias("first_row_id"),
            count("*").alias("ads"),
            count_distinct("city").alias("cities"),
            F.min("loaded_at").alias("first_loaded_at"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
        .filter(col("ads") > 1)
        .select(
            "first_row_id",
            "state",
            "title",
            "ads",
            "cities",
            "first_loaded_at",
            "last_loaded_at",
        )
    )


def repost_price_changes(ads: DataFrame) -> DataFrame:
    """Return the postings whose price differs from the previous posting of an otherwise identical ad."""
    fingerprint_without_price = fingerprint(
        [name for name in REPOST_KEY if name != "price"]
    )
    postings_df = ads.select(
        fingerprint_without_price, "row_id", clean_price(col("price")).alias("price")
    )
    priced_df = materialize(postings_df.filter(col("price").isNotNull()))
    return (
        with_previous(priced_df, [FINGERPRINT], CRAWL_ORDER, ["price"])
        .filter(col("price") != col("previous.price"))
        .select(
            "row_id",
            col("first.row_id").alias("first_row_id"),
            col("previous.row_id").alias("previous_row_id"),
            col("previous.price").alias("previous_price"),
            "price",
            (col("price") - col("previous.price")).alias("price_change"),
        )
    )


def approx_distinct_ads(ads: DataFrame) -> DataFrame:
    """Compute the row count, approximate distinct ad count and repost share per state."""
    sketch = hll_sketch_agg(xxhash64(_serialize_columns(REPOST_KEY)), _SKETCH_BITS)
    row_count = count("*")
    return (
        ads.groupBy("state")
        .agg(
            row_count.alias("ads"),
            least(hll_sketch_estimate(sketch), row_count).alias("distinct_ads"),
        )
        .withColumn("repost_share", 1 - col("distinct_ads") / col("ads"))
    )
