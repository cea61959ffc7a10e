"""Tests for runtime helpers, including writing intermediate data to storage shared by all executors."""

from types import SimpleNamespace

import pytest
from pyspark.sql.functions import current_timestamp

from forecourt.runtime import (
    materialize,
    run_concurrently,
    get_shared_folder,
    ensure_min_partitions,
)


def make_fake_session(master, **conf):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(sparkContext=spark_context, conf=conf)


def test_uses_configured_checkpoint_dir():
    assert (
        get_shared_folder(
            make_fake_session("yarn", **{"spark.checkpoint.dir": "hdfs:///scratch"})
        )
        == "hdfs:///scratch"
    )


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host.example:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_fake_session(master))


def test_materialize_computes_once_and_writes_to_shared_folder(spark):
    df = materialize(spark.range(5).select(current_timestamp().alias("now")))
    assert df.collect() == df.collect()
    assert all(
        get_shared_folder(spark).removeprefix("file:") in path
        for path in df.inputFiles()
    )


def test_repartitions_only_below_default_parallelism(spark):
    parallelism = spark.sparkContext.defaultParallelism
    partitioned_df = spark.range(100, numPartitions=parallelism + 1)
    assert ensure_min_partitions(partitioned_df) is partitioned_df
    assert (
        ensure_min_partitions(spark.range(100, numPartitions=1)).rdd.getNumPartitions()
        == parallelism
    )


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(3).count, spark.range(1).count) == [3, 1]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(3).count, lambda: 1 / 0)
