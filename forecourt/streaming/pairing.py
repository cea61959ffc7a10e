"""Join listing cards to their ad details as result pages and ad pages stream in.

Either side may arrive first, with unbounded delay, and a refetch must update previously joined cards. The history is
looked up by key in Spark's state store, so a batch reads only its own rows. Three streams are chained through files:

1. ``parsing`` parses each page once and assigns a batch's cards to buckets: one per ad, or several salted buckets
   for a hot key such as a promoted ad.
2. ``ads`` tracks the latest fetch and the known buckets per URL. It emits that fetch to new buckets, and to all
   buckets when a newer fetch arrives. These detail updates are written to ``offers``.
3. ``shelves`` tracks each bucket's cards and latest details, and writes the cards of the buckets that have changed.

Both stateful stages are aggregations, which Spark partially aggregates before the shuffle. They are order-independent
and idempotent, so delivering a batch twice is safe. A stream-stream join would instead retain every fetch, join it
to every card, and process all cards of a promoted ad in one task.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    current_timestamp,
    explode,
    inline,
    lit,
    pmod,
    sequence,
    struct,
    unix_micros,
    xxhash64,
)

from forecourt.operators.crawl import CARD_KEY, PAIRED_CARD, select_ad_details
from forecourt.operators.joins import HotKeys
from forecourt.operators.ordering import last_per_key
from forecourt.operators.page_records import (
    DETAILS,
    explode_listing_cards,
    parse_ad_pages,
    parse_result_pages,
)
from forecourt.runtime import materialize, ensure_min_partitions
from forecourt.schemas import Schema
from forecourt.sources.stored_table import StoredTable
from forecourt.sources.tables import stream_files, stream_table
from forecourt.streaming.runner import FILES_PER_BATCH, drain, state_on_disk

_CARD_SCHEMA = {"page_id": "bigint", "card_pos": "int", "title": "string"}
_FETCH_SCHEMA = {"detail_fetched_at": "timestamp_ntz", "detail_page_id": "bigint"}
_DETAILS_SCHEMA = _FETCH_SCHEMA | dict.fromkeys(DETAILS, "string")
_BUCKET_KEY_SCHEMA = {"ad_url": "string", "batch": "bigint", "salt": "bigint"}
_INTERMEDIATE_SCHEMAS: dict[str, Schema] = {
    "new_cards": _BUCKET_KEY_SCHEMA | {"salts": "bigint"} | _CARD_SCHEMA,
    "new_details": {"ad_url": "string"} | _DETAILS_SCHEMA,
    "offers": _BUCKET_KEY_SCHEMA | _DETAILS_SCHEMA,
}


def _assign_buckets(cards: DataFrame, batch: int) -> DataFrame:
    salted = HotKeys.of(cards, ["ad_url"]).with_salts(cards, "salts")
    return salted.withColumns(
        {"batch": lit(batch), "salt": pmod(xxhash64(*CARD_KEY), "salts")}
    )


def _batch_timestamp() -> Column:
    """Return the micro-batch timestamp in microseconds, which is constant within a batch and across replays."""
    return unix_micros(current_timestamp())


def _stream_detail_updates(cards: DataFrame, details: DataFrame) -> DataFrame:
    """Stream each ad's latest details to the buckets that have not received them yet."""
    buckets = cards.select(
        "ad_url",
        struct("batch", "salts", _batch_timestamp().alias("arrived")).alias("shelf"),
    )
    # Ties go to the earliest arrival, so a redelivered fetch emits no update.
    fetches = details.select(
        "ad_url",
        struct(
            *_FETCH_SCHEMA, (-_batch_timestamp()).alias("seniority"), *DETAILS
        ).alias("fetch"),
    )
    now = col("now")
    is_new_fetch = col("fetch.seniority") == -now
    return (
        buckets.unionByName(fetches, allowMissingColumns=True)
        .groupBy("ad_url")
        .agg(collect_set("shelf").alias("shelves"), F.max("fetch").alias("fetch"))
        .filter("fetch is not null")
        .withColumn("now", _batch_timestamp())
        .select(
            "ad_url",
            "fetch",
            inline(
                F.filter(
                    "shelves", lambda bucket: is_new_fetch | (bucket["arrived"] == now)
                )
            ),
        )
        .select(
            "ad_url",
            "batch",
            explode(sequence(lit(0), col("salts") - 1)).alias("salt"),
            "fetch.*",
        )
    )


def _paired(cards: DataFrame, offers: DataFrame) -> DataFrame:
    """Stream the cards of each new or updated bucket, joined to the latest details received."""
    return (
        cards.select(*_BUCKET_KEY_SCHEMA, struct(*_CARD_SCHEMA).alias("card"))
        .unionByName(
            offers.select(*_BUCKET_KEY_SCHEMA, struct(*_DETAILS_SCHEMA).alias("fetch")),
            allowMissingColumns=True,
        )
        .groupBy(*_BUCKET_KEY_SCHEMA)
        .agg(collect_set("card").alias("cards"), F.max("fetch").alias("fetch"))
        .select("ad_url", inline("cards"), "fetch.*")
    )


def stream_ad_details(
    spark: SparkSession,
    source: str,
    output: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain a stored table of all valid cards joined to the details from each ad's latest page."""
    job_dir = f"{output}/paired_cards"
    keep_latest = partial(last_per_key, keys=CARD_KEY, order=list(_FETCH_SCHEMA))
    table = StoredTable(
        spark,
        f"{job_dir}/shelves/table",
        {"ad_url": "string"} | _CARD_SCHEMA | _DETAILS_SCHEMA,
        keep_latest,
    )

    def write_intermediate(name: str, df: DataFrame) -> None:
        typed_df = df.select(
            *[
                col(column).cast(dtype)
                for column, dtype in _INTERMEDIATE_SCHEMAS[name].items()
            ]
        )
        typed_df.write.parquet(f"{job_dir}/{name}", mode="append")

    def read_intermediate(name: str) -> DataFrame:
        return stream_files(
            spark, job_dir, name, _INTERMEDIATE_SCHEMAS[name], FILES_PER_BATCH
        )

    def parse_batch(pages: DataFrame, batch_id: int) -> None:
        pages = ensure_min_partitions(pages)
        write_intermediate(
            "new_cards",
            _assign_buckets(
                materialize(
                    explode_listing_cards(parse_result_pages(pages.filter("is_result")))
                ),
                batch_id,
            ),
        )
        write_intermediate(
            "new_details",
            select_ad_details(
                parse_ad_pages(pages.filter("not is_result and html is not null"))
            ),
        )

    result_pages, ad_pages = (
        stream_table(spark, source, name, files_per_batch).withColumn(
            "is_result", lit(name == "result_pages")
        )
        for name in ("result_pages", "ad_pages")
    )
    drain(result_pages.unionByName(ad_pages), parse_batch, f"{job_dir}/parsing")
    with state_on_disk(spark):
        detail_updates = _stream_detail_updates(
            read_intermediate("new_cards"), read_intermediate("new_details")
        )
        drain(
            detail_updates,
            lambda batch_df, _: write_intermediate("offers", batch_df),
            f"{job_dir}/ads",
            "update",
        )
        # Materialize every batch, even one already committed to the table, so that the aggregation state is updated.
        joined_cards = _paired(
            read_intermediate("new_cards"), read_intermediate("offers")
        )
        drain(
            joined_cards,
            lambda batch_df, batch_id: table.apply(materialize(batch_df), batch_id),
            f"{job_dir}/shelves",
            "update",
        )
    return table.read().select(*PAIRED_CARD)
