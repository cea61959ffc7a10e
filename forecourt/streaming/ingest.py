"""Ingest ad exports into a raw table as they are delivered, loading each file exactly once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from forecourt.runtime import materialize, ensure_min_partitions
from forecourt.schemas import RAW_ADS
from forecourt.sources.exports import (
    AD_EXPORT,
    bad_records,
    validate_files,
    delivery_key,
    good_records,
)
from forecourt.sources.stored_table import StoredTable
from forecourt.sources.tables import stream_table
from forecourt.streaming.runner import FILES_PER_BATCH, drain

_LEDGER_SCHEMA = {"delivery": "binary", "file_id": "bigint"}
_QUARANTINE_SCHEMA = {
    "file_id": "bigint",
    "record_pos": "int",
    "reason": "string",
    "text": "string",
}


def stream_csv_ingest(
    spark: SparkSession,
    source: str,
    output: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Append the valid records of newly delivered ad exports to a stored table, and quarantine the rest.

    Redelivered files are deduplicated against a ledger of file hashes, no matter how late they arrive.
    """
    folder = f"{output}/ingested_ads"
    ledger_table = StoredTable(
        spark, f"{folder}/ledger", _LEDGER_SCHEMA, sort_key="delivery"
    )
    quarantine_table = StoredTable(spark, f"{folder}/quarantine", _QUARANTINE_SCHEMA)
    ads_table = StoredTable(
        spark, f"{folder}/table", {"file_name": "string", **RAW_ADS}
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        first_deliveries_df = batch_df.groupBy(delivery_key()).agg(
            F.min("file_id").alias("file_id")
        )
        ledger_table.apply(
            first_deliveries_df.join(ledger_table.read(), "delivery", "left_anti"),
            batch_id,
        )
        new_files_df = ensure_min_partitions(batch_df).join(
            ledger_table.read_batches([batch_id]), "file_id", "left_semi"
        )
        validated_df = materialize(validate_files(new_files_df))
        quarantine_table.apply(bad_records(validated_df), batch_id)
        ads_table.apply(good_records(validated_df, AD_EXPORT, ["file_name"]), batch_id)

    exports_df = stream_table(spark, source, "csv_exports", files_per_batch)
    drain(exports_df.filter(col("kind") == AD_EXPORT.kind), process_batch, folder)
    return ads_table.read()
