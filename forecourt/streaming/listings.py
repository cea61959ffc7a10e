"""Streaming jobs that clean ads, monitor their data quality and impute missing values."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from forecourt.operators.audits import daily_quality
from forecourt.operators.imputation import fill_missing_values, build_final_listings
from forecourt.operators.ordering import last_per_key
from forecourt.plans.impute import load_imputers, find_latest_imputers, train_imputers
from forecourt.plans.incremental import CleanedAdsTable
from forecourt.rules import ORIGINAL_RULES, CleaningRules
from forecourt.runtime import materialize, ensure_min_partitions
from forecourt.schemas import FINAL_ADS
from forecourt.sources.stored_table import StoredTable
from forecourt.sources.tables import read_table, stream_table
from forecourt.streaming.runner import FILES_PER_BATCH, drain


def stream_clean_listings(
    spark: SparkSession,
    source: str,
    output: str,
    rules: CleaningRules = ORIGINAL_RULES,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Clean newly arrived ``raw_ads`` and upsert them into a stored table.

    Spark's streaming deduplication keeps the first ad to arrive; this job keeps the lowest id, even if it is late.
    """
    job_dir = f"{output}/streamed_ads"
    table = CleanedAdsTable(
        spark, f"{job_dir}/table", read_table(spark, source, "vehicle_catalog"), rules
    )
    raw_ads = stream_table(spark, source, "raw_ads", files_per_batch)
    drain(
        raw_ads,
        lambda batch_df, batch_id: table.upsert(
            ensure_min_partitions(batch_df), batch_id
        ),
        job_dir,
    )
    return table.read()


def stream_daily_quality(
    spark: SparkSession,
    source: str,
    output: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain counts of missing values in incoming ``raw_ads``, grouped by ``load_day`` and ``state``.

    There is no watermark, so late rows are never dropped. The state store holds one row of counters per group.
    """
    job_dir = f"{output}/daily_quality"
    counts = daily_quality(stream_table(spark, source, "raw_ads", files_per_batch))
    # Counts only increase, so a group's latest update is the one with the most ads.
    keep_latest = partial(last_per_key, keys=["load_day", "state"], order=["ads"])
    table = StoredTable(spark, f"{job_dir}/table", dict(counts.dtypes), keep_latest)
    # Materialize every batch, even one already committed to the table, so that the aggregation state is updated.
    drain(
        counts,
        lambda batch_df, batch_id: table.apply(materialize(batch_df), batch_id),
        job_dir,
        "update",
    )
    return table.read()


def stream_impute_listings(
    spark: SparkSession,
    source: str,
    output: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Impute missing values in incoming ``archived_ads`` and append them to a stored table of final ads.

    The first run trains and saves the imputers; later runs reuse them.
    """
    job_dir = f"{output}/imputed_ads"
    imputers = load_imputers(
        spark,
        find_latest_imputers(spark, job_dir) or train_imputers(spark, source, job_dir),
    )
    imputed_ads = fill_missing_values(
        stream_table(spark, source, "archived_ads", files_per_batch), imputers.models
    )
    table = StoredTable(spark, f"{job_dir}/table", FINAL_ADS)
    drain(
        build_final_listings(imputed_ads, imputers.mean_odometer), table.apply, job_dir
    )
    return table.read()
