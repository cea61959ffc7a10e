"""Derive an ad's change history (edits and removal) from its repeated fetches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    greatest,
    isnotnull,
    lit,
    sequence,
    sha2,
    size,
    struct,
    unhex,
    when,
)

from forecourt.operators.ordering import last_per_key, with_previous, with_running_total
from forecourt.operators.page_records import DETAILS
from forecourt.runtime import materialize


def ad_edit_history(ad_pages: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history from parsed ad pages, with one row per ``url`` and version.

    A version is a run of consecutive successful fetches with identical content. It has the ``page_id`` and time
    (``valid_from``) of its first fetch, the time of its last fetch (``last_seen_at``), the start of the next version
    (``valid_to``), its number of ``fetches``, whether the ad was ``removed``, and the sorted names of the
    ``changed_columns``. Fetches with the same timestamp are deduplicated, keeping the highest ``page_id``.

    Content is compared by SHA-256 hash, so no text is shuffled. No task holds all fetches of a frequently fetched ad.
    """
    detail_columns = sorted(DETAILS)
    digests = array(*[unhex(sha2(name, 256)) for name in detail_columns]).alias(
        "digests"
    )
    fetches = ad_pages.filter("fetched").select(
        "url", "fetched_at", "page_id", "removed", digests
    )
    fetches = last_per_key(fetches, ["url", "fetched_at"], ["page_id"])

    previous = col("previous")
    changed_columns = F.filter(
        lit(detail_columns),
        lambda _, i: ~col("digests")[i].eqNullSafe(previous["digests"][i]),
    )
    is_new_version = (size("changed_columns") > 0) | ~col("removed").eqNullSafe(
        previous["removed"]
    )
    flagged_fetches = materialize(
        with_previous(fetches, ["url"], ["fetched_at"], ["removed", "digests"])
        .withColumn(
            "changed_columns",
            when(previous.isNotNull(), changed_columns).otherwise(array()),
        )
        .select(
            "url",
            "fetched_at",
            when(is_new_version, struct("page_id", "removed", "changed_columns")).alias(
                "opening"
            ),
        )
    )
    version_increment = isnotnull("opening").cast("int")
    numbered_fetches = with_running_total(
        flagged_fetches, ["url"], ["fetched_at"], version_increment
    )

    # A version's first fetch is also assigned to the previous version, to set its ``valid_to``.
    fetch_version = col("before") + version_increment
    is_in_version = col("version_no") == fetch_version
    return (
        numbered_fetches.withColumn(
            "version_no", explode(sequence(greatest("before", lit(1)), fetch_version))
        )
        .groupBy("url", col("version_no").cast("int").alias("version_no"))
        .agg(
            F.max(when(is_in_version, col("opening"))).alias("opening"),
            F.min("fetched_at").alias("valid_from"),
            F.max(when(is_in_version, col("fetched_at"))).alias("last_seen_at"),
            F.max(when(~is_in_version, col("fetched_at"))).alias("valid_to"),
            count_if(is_in_version).alias("fetches"),
        )
        .select(
            *[
                "url",
                "version_no",
                "opening.page_id",
                "valid_from",
                "last_seen_at",
                "valid_to",
                "fetches",
            ],
            *["opening.removed", "opening.changed_columns"],
        )
    )
