"""Spark runtime utilities: session setup, shared scratch space, lineage truncation and package distribution."""

import io
import tempfile
import threading
import uuid
import zipfile
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from importlib import resources
from typing import Any
from weakref import WeakKeyDictionary, WeakSet

import pyarrow as pa
from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from forecourt.sources import files

_scratch_roots: WeakKeyDictionary[SparkContext, str] = WeakKeyDictionary()
_shipped_contexts: WeakSet[SparkContext] = WeakSet()
_setup_lock = threading.RLock()


def start_session(app_name: str) -> SparkSession:
    """Get or create the SparkSession for a CLI command, using the ``spark-submit`` configuration.

    Disables the Spark UI and enables automatic cleanup of unreferenced checkpoints.
    """
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .getOrCreate()
    )


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach: ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return tempfile.gettempdir()


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory, retained until the application ends."""
    sc = spark.sparkContext
    with _setup_lock:
        if sc not in _scratch_roots:
            root = f"{get_shared_folder(spark)}/forecourt-{uuid.uuid4().hex}"
            _scratch_roots[sc] = files.create_temp_folder(spark, root)
    return f"{_scratch_roots[sc]}/{prefix}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Write ``frame`` to a shared Parquet table and read it back, so it is computed only once.

    Unlike a cache, the table survives executor loss, supports column pruning for each
    consumer, and gives the optimizer accurate size statistics for join planning.
    """
    spark = frame.sparkSession
    path = scratch_folder(spark, "table")
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def create_local_table(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame from a small set of in-memory rows, such as model parameters."""
    struct_type = DataType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Ensure a file scan has at least one partition per core before expensive per-row work.

    A scan that already has enough partitions, as any large one does, is not shuffled.
    """
    min_partitions = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if df.rdd.getNumPartitions() >= min_partitions
        else df.repartition(min_partitions)
    )


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list:
    """Run independent jobs concurrently, so that small jobs do not leave the cluster underutilized."""
    with ThreadPoolExecutor(max(len(jobs), 1)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]


def _zip_package() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        pending = [(resources.files(__package__), __package__)]
        while pending:
            entry, archive_path = pending.pop()
            if entry.is_dir():
                pending += [
                    (child, f"{archive_path}/{child.name}") for child in entry.iterdir()
                ]
            elif archive_path.endswith(".py"):
                archive.writestr(archive_path, entry.read_bytes())
    return buffer.getvalue()


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to Python workers so they can import it without installing it."""
    sc = spark.sparkContext
    with _setup_lock:
        if sc not in _shipped_contexts:
            zip_path = f"{scratch_folder(spark, __package__)}.zip"
            files.create(spark, zip_path, _zip_package())
            sc.addPyFile(zip_path)
            _shipped_contexts.add(sc)


def prepare_rdd_jobs(spark: SparkSession) -> None:
    """Set up RDD jobs: ship this package, set a shared checkpoint directory and reuse the SQL Python workers."""
    sc = spark.sparkContext
    ship_package(spark)
    with _setup_lock:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(scratch_folder(spark, "checkpoints"))
    # Spark keeps one worker pool per environment. SQL workers differ only in this variable, so set it to share their pool.
    if (
        spark.conf.get("spark.sql.execution.pyspark.udf.simplifiedTraceback.enabled")
        == "true"
    ):
        sc.environment.setdefault("SPARK_SIMPLIFIED_TRACEBACK", "1")
