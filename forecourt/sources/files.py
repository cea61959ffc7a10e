"""File utilities built on the Hadoop FileSystem API, so they work with any URI that Spark can read."""

import hashlib
import re
import time
from collections.abc import Callable

from pyspark import RDD, SparkContext
from pyspark.sql import DataFrame, SparkSession

LINEAGE_MARKER_PREFIX = "_MADE_FROM_"
_JOB_OUTPUT_PATTERN = re.compile(
    rf"\.?(part-|_SUCCESS|_temporary|__magic|spark-staging-|{LINEAGE_MARKER_PREFIX})"
)


def lineage_marker_name(lineage: tuple) -> str:
    """Return the name of the empty marker file that identifies a folder as derived from ``lineage``."""
    return (
        f"{LINEAGE_MARKER_PREFIX}{hashlib.sha256(repr(lineage).encode()).hexdigest()}"
    )


def _get_filesystem_and_path(spark: SparkSession | SparkContext, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def children(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the entries directly inside ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def list_data_files(spark: SparkSession, *paths: str) -> DataFrame:
    """List the ``path``, ``length`` and ``modified`` time of the data files under ``paths`` without opening them."""
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(paths))
    )
    return files_df.selectExpr(
        "path", "length", "unix_micros(modificationTime) AS modified"
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether Spark has finished writing ``folder``, based on its ``_SUCCESS`` marker."""
    return exists(spark, f"{folder}/_SUCCESS")


def replace_output(
    spark: SparkSession, folder: str, write: Callable[[str], None]
) -> None:
    """Call ``write`` on a staging folder, then rename it to ``folder`` once the write succeeds.

    The previous output stays readable if the write fails, and otherwise moves to a sibling ``_replaced`` folder.
    Nothing is deleted. A folder containing anything but job output is rejected, as its path is probably a mistake.
    """
    for name in children(spark, folder):
        if not _JOB_OUTPUT_PATTERN.match(name):
            raise FileExistsError(
                f"{folder} is not the output of an earlier run: it holds {name}"
            )
    fs, output_path = _get_filesystem_and_path(spark, folder)
    parent = fs.makeQualified(output_path).getParent().toString()
    version = f"{output_path.getName()}-{time.time_ns()}"
    staging_path, backup_path = (
        _get_filesystem_and_path(spark, f"{parent}/{subdir}/{version}")[1]
        for subdir in ("_staging", "_replaced")
    )
    write(staging_path.toString())
    if fs.exists(output_path) and not (
        fs.mkdirs(backup_path.getParent()) and fs.rename(output_path, backup_path)
    ):
        raise OSError(f"cannot move the earlier output in {folder} aside")
    if not fs.rename(staging_path, output_path):
        raise OSError(
            f"cannot move the new output from {staging_path.toString()} to {folder}"
        )


def create(spark: SparkSession, path: str, content: bytes = b"") -> None:
    """Write a new file, failing if it already exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(bytearray(content))
    finally:
        stream.close()


def create_temp_folder(spark: SparkSession, folder: str) -> str:
    """Create a new folder that is deleted when the application exits, and return its fully qualified URI."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if fs.exists(hadoop_path):
        raise FileExistsError(folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return fs.makeQualified(hadoop_path).toString()


def remove_checkpoint(rdd: RDD) -> None:
    """Delete the checkpoint files this application wrote for ``rdd``. The RDD cannot be used afterwards."""
    if checkpoint_dir := rdd.getCheckpointFile():
        fs, hadoop_path = _get_filesystem_and_path(rdd.context, checkpoint_dir)
        fs.delete(hadoop_path, True)
