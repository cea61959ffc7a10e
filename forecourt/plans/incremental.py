"""Stored tables that are updated incrementally in batches, without reprocessing history.

Each table resolves rows with the same key independently of arrival order, so late-arriving rows,
duplicates and batch boundaries never affect the final result.
"""

from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    percentile_approx,
    struct,
    xxhash64,
)

from forecourt.operators.catalog import prepare_catalog
from forecourt.operators.cleaning import clean_postings
from forecourt.operators.imputation import merge_predictions
from forecourt.operators.ordering import last_per_key
from forecourt.operators.page_records import FETCH_ORDER, parse_ad_pages
from forecourt.operators.reposts import FINGERPRINT, first_of_reposts
from forecourt.rules import ORIGINAL_RULES, CleaningRules
from forecourt.runtime import materialize, ensure_min_partitions
from forecourt.schemas import CLEANED_ADS
from forecourt.sources import files
from forecourt.sources.stored_table import StoredTable
from forecourt.sources.tables import read_files, read_table, table_path

BATCHES_PER_RUN = 3

_FILE_SCHEMA = {"path": "string", "length": "bigint", "modified": "bigint"}


class CleanedAdsTable:
    """Cleaned ads, one per repost group. A late-arriving ad with a lower ``row_id`` replaces the stored one.

    A table is pinned to the ``rules`` and vehicle ``catalog`` contents it was created with. Different ones are
    rejected, because the ads already stored would not be reprocessed.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        catalog: DataFrame,
        rules: CleaningRules = ORIGINAL_RULES,
    ):
        self.table = StoredTable(
            spark, folder, {FINGERPRINT: "binary", **CLEANED_ADS}, first_of_reposts
        )
        self.table.require_origin(
            rules, *catalog.agg(F.sum(xxhash64("*").cast("decimal(38)"))).first()
        )
        self._catalog = prepare_catalog(catalog)
        self._rules = rules

    def upsert(self, raw_ads: DataFrame, batch: int) -> None:
        """Clean a batch of raw ads and upsert it into the table."""
        self.table.apply(clean_postings(raw_ads, self._catalog, self._rules), batch)

    def read(self) -> DataFrame:
        """Return the cleaned ads from all batches applied so far."""
        return self.table.read().drop(FINGERPRINT)


class AdTextsTable:
    """The latest body text and first fetch time for each ad URL."""

    _SCHEMA = {
        "url": "string",
        "page_id": "bigint",
        "fetched_at": "timestamp_ntz",
        "first_fetched_at": "timestamp_ntz",
        "body": "string",
    }

    def __init__(self, spark: SparkSession, folder: str):
        self.table = StoredTable(spark, folder, self._SCHEMA, self._newest)

    @staticmethod
    def _newest(fetches: DataFrame) -> DataFrame:
        latest_fetch = F.max(struct(*FETCH_ORDER, "body")).alias("newest")
        first_fetched_at = F.min("first_fetched_at").alias("first_fetched_at")
        return (
            fetches.groupBy("url")
            .agg(latest_fetch, first_fetched_at)
            .select("url", "first_fetched_at", "newest.*")
        )

    def upsert(self, ad_pages: DataFrame, batch: int) -> None:
        """Upsert a batch of stored ad pages, ignoring failed fetches."""
        fetches = parse_ad_pages(ad_pages).filter("fetched")
        self.table.apply(
            fetches.withColumn("first_fetched_at", col("fetched_at")), batch
        )

    def read(self) -> DataFrame:
        """Return the ad texts as of the latest batch."""
        return self.table.read()


class ImputedAdsTable:
    """Cleaned ads keyed by ``row_id``, with predictions merged in. ``filled_column`` names the imputed column."""

    def __init__(self, spark: SparkSession, folder: str):
        schema = {**CLEANED_ADS, "filled_column": "string", "batch": "bigint"}
        self.table = StoredTable(
            spark,
            folder,
            schema,
            partial(last_per_key, keys=["row_id"], order=["batch"]),
        )

    def upsert(self, ads: DataFrame, batch: int) -> None:
        """Upsert a batch of cleaned ads by ``row_id``."""
        metadata_columns = {"filled_column": lit(None), "batch": lit(batch)}
        self.table.apply(ads.withColumns(metadata_columns), batch)

    def merge(self, predictions: DataFrame, batch: int) -> None:
        """Merge a batch of predictions by ``row_id``. Only ads that receive an imputed value are rewritten."""
        merged = merge_predictions(self.read().drop("filled_column"), predictions)
        changed = merged.filter(col("filled_column").isNotNull())
        self.table.apply(changed.withColumn("batch", lit(batch)), batch)

    def read(self) -> DataFrame:
        """Return the ads with all merged predictions applied."""
        return self.table.read().drop("batch")


def _upsert_in_batches(
    target: CleanedAdsTable | AdTextsTable,
    rows: DataFrame,
    order: str,
    cuts: list[str],
    first: int,
) -> None:
    """Upsert ``rows`` in batches numbered from ``first``, with ``cuts`` as upper bounds on ``order``. Nulls sort first."""
    above_cuts = [
        coalesce(col(order) > lit(cut).cast(rows.schema[order].dataType), lit(False))
        for cut in cuts
    ]
    for batch, (above_lower, above_upper) in enumerate(
        pairwise([lit(True), *above_cuts, lit(False)]), start=first
    ):
        if batch not in target.table.batches():
            target.upsert(rows.filter(above_lower & ~above_upper), batch)


def _ingest_new_files(
    spark: SparkSession,
    target: CleanedAdsTable | AdTextsTable,
    source: str,
    table: str,
    order: str,
    folder: str,
    count: int,
) -> None:
    """Upsert the unprocessed files of ``table`` in ``count`` batches, split by ranges of the ``order`` column.

    A ledger in ``folder`` tracks files rather than a watermark, so late-arriving rows are never missed. Each run logs
    its files and batch boundaries before writing, so if it is interrupted, the next run resumes those batches first.
    """
    ledger = StoredTable(spark, folder, {**_FILE_SCHEMA, "cuts": "array<string>"})
    current_files = materialize(files.list_data_files(spark, table_path(source, table)))

    def read_rows(file_listing: DataFrame) -> DataFrame:
        return read_files(
            spark, table, file_listing.select("path").toArrow()["path"].to_pylist()
        )

    first_batch = max(ledger.batches(), default=0)
    last_run = ledger.read_batches([first_batch]).first()
    if last_run and first_batch + len(last_run.cuts) not in target.table.batches():
        pending_rows = read_rows(
            current_files.join(ledger.read_batches([first_batch]), "path", "left_semi")
        )
        _upsert_in_batches(
            target,
            ensure_min_partitions(pending_rows),
            order,
            last_run.cuts,
            first_batch,
        )

    new_files = current_files.join(ledger.read(), list(_FILE_SCHEMA), "left_anti")
    if not new_files.isEmpty():
        rows = read_rows(new_files)
        quantiles = [i / count for i in range(count)]
        cuts = (
            rows.agg(percentile_approx(order, quantiles).cast("array<string>")).first()[
                0
            ]
            or []
        )[1:]
        first_batch = max(target.table.batches(), default=-1) + 1
        ledger.apply(new_files.withColumn("cuts", lit(cuts)), first_batch)
        _upsert_in_batches(
            target, ensure_min_partitions(rows), order, cuts, first_batch
        )


def update_cleaned_ads(
    spark: SparkSession,
    source: str,
    output: str,
    rules: CleaningRules = ORIGINAL_RULES,
    batches: int = BATCHES_PER_RUN,
) -> DataFrame:
    """Clean the ``raw_ads`` delivered since the last run and upsert them into the stored cleaned ads table."""
    folder = f"{output}/stored_ads"
    ads_table = CleanedAdsTable(
        spark, f"{folder}/table", read_table(spark, source, "vehicle_catalog"), rules
    )
    _ingest_new_files(
        spark, ads_table, source, "raw_ads", "loaded_at", f"{folder}/ledger", batches
    )
    return ads_table.read()


def update_ad_texts(
    spark: SparkSession, source: str, output: str, batches: int = BATCHES_PER_RUN
) -> DataFrame:
    """Upsert the ``ad_pages`` delivered since the last run into the stored ad texts table."""
    folder = f"{output}/ad_texts"
    texts_table = AdTextsTable(spark, f"{folder}/table")
    _ingest_new_files(
        spark, texts_table, source, "ad_pages", "page_id", f"{folder}/ledger", batches
    )
    return texts_table.read()
