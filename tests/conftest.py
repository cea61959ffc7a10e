import os

import pytest
from pyspark.sql import SparkSession

from tests import odd_tables

_FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark():
    session = (
        # Allow one retry per task, since tasks can also be retried on a cluster.
        SparkSession.builder.master("local[*,2]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.default.parallelism", "2")
        .config("spark.driver.memory", "4g")
        # The tests run thousands of tiny jobs, so startup overhead matters more than peak throughput.
        .config("spark.driver.extraJavaOptions", _FAST_STARTUP_JVM_OPTIONS)
        .config("spark.hadoop.fs.file.impl", "org.apache.hadoop.fs.RawLocalFileSystem")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.ui.explainMode", "simple")
        .config("spark.buffer.pageSize", "1m")
        .config("spark.python.unix.domain.socket.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


def _data_dir(scale):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables in sf0.001 and sf0.01",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


@pytest.fixture(scope="session")
def sample_dir():
    """Directory of sample tables with a few thousand ads."""
    return _data_dir("sf0.01")


@pytest.fixture(scope="session")
def tiny_dir():
    """Directory of sample tables with a few hundred ads."""
    return _data_dir("sf0.001")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Directory of tables in which nearly every row is an edge case."""
    path = tmp_path_factory.mktemp("odd")
    odd_tables.write_input_tables(path)
    return str(path)


@pytest.fixture(params=["sample_dir", "odd_dir"], scope="session")
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def scattered(spark):
    """Disable AQE partition coalescing and automatic broadcast joins to mimic query plans for large tables."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key in settings:
        spark.conf.unset(key)
