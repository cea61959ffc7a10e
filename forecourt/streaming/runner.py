"""Helpers for running streaming queries over all available files, resuming from the last checkpoint."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

FILES_PER_BATCH = 10_000

_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def drain(
    stream: DataFrame,
    handle: Callable[[DataFrame, int], None],
    folder: str,
    mode: str = "append",
) -> StreamingQuery:
    """Process all currently available data with ``handle``, checkpointing to ``<folder>/checkpoint``.

    On restart, an unfinished batch is replayed to ``handle`` with the same rows and batch id.
    Returns the terminated query so that callers can inspect its progress metrics.
    """
    writer = (
        stream.writeStream.outputMode(mode)
        .foreachBatch(handle)
        .trigger(availableNow=True)
    )
    query = writer.option("checkpointLocation", f"{folder}/checkpoint").start()
    query.awaitTermination()
    return query


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Use the RocksDB state store with changelog checkpointing for streams started in this context.

    Existing settings are not overridden. Spark's default state store would hold all state in executor memory.
    """
    unset_keys = [
        key for key in _ROCKSDB_STATE_STORE_CONF if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, _ROCKSDB_STATE_STORE_CONF[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
