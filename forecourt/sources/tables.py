"""Readers for the input tables. Each has a declared schema and is a file or folder at ``<folder>/<name>.parquet``."""

import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from forecourt.runtime import ensure_min_partitions
from forecourt.schemas import TABLES, Schema, to_ddl


def table_path(folder: str, name: str) -> str:
    """Return the path of a table."""
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table using its schema from ``schemas.TABLES``."""
    return spark.read.schema(to_ddl(TABLES[name])).parquet(table_path(folder, name))


def read_with_copy_id(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table and add ``copy``, a hash of the file path and row index that distinguishes duplicate rows."""
    return read_table(spark, folder, name).selectExpr(
        "*", "xxhash64(_metadata.file_path, _metadata.row_index) AS copy"
    )


def read_files(spark: SparkSession, name: str, paths: Iterable[str]) -> DataFrame:
    """Read specific files of a table. Spark treats paths as globs, so special characters are escaped."""
    return spark.read.schema(to_ddl(TABLES[name])).parquet(
        *[re.sub(r"[][{}*?\\]", r"\\\g<0>", path) for path in paths]
    )


def read_repartitioned(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table with enough partitions to parse its text on all cores, even if it is a single small file."""
    return ensure_min_partitions(read_table(spark, folder, name))


def stream_files(
    spark: SparkSession, folder: str, name: str, schema: Schema, files_per_batch: int
) -> DataFrame:
    """Stream Parquet from ``<folder>/<name>``, a file or a folder, regardless of file modification times."""
    reader = spark.readStream.schema(to_ddl(schema)).options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )
    # The file source accepts a folder or a glob, and only a glob can also match a single file.
    return reader.parquet(f"{folder}/{{{name}}}")


def stream_table(
    spark: SparkSession, folder: str, name: str, files_per_batch: int
) -> DataFrame:
    """Read a table from ``schemas.TABLES`` as a file stream."""
    return stream_files(spark, folder, f"{name}.parquet", TABLES[name], files_per_batch)
