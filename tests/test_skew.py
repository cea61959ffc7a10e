"""Tests that operators return exact results and balance load when one hot key holds a third of the rows."""

import random
import statistics
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from forecourt.features import FEATURES
from forecourt.operators import encoding, joins, ordering
from forecourt.queries import cleaning, market, profiling
from forecourt.queries.sql import load_sql
from forecourt.runtime import create_local_table
from forecourt.sources.tables import read_table
from tests.support import assert_rows, get_physical_plan, records, run_sql, stored

pytestmark = pytest.mark.usefixtures("scattered")


@pytest.fixture
def rows(spark):
    rng = random.Random(3)
    keys = (
        [None] * 500
        + ["hot"] * 1000
        + [f"key {rng.randrange(600)}" for _ in range(1500)]
    )
    rng.shuffle(keys)
    data = [(key, row_id, rng.randrange(1, 400)) for row_id, key in enumerate(keys)]
    return create_local_table(spark, data, "key string, id bigint, amount bigint")


def test_running_totals_are_correct_across_partitions(rows):
    totals, expected = Counter(), []
    for row in records(rows):
        expected.append(row | {"before": totals[row["key"]]})
        totals[row["key"]] += row["amount"]
    result = ordering.with_running_total(rows, ["key"], ["id"], col("amount"))
    assert_rows(result, [row | {"total": totals[row["key"]]} for row in expected])


def test_global_row_numbering_avoids_single_partition(rows):
    result = ordering.with_running_total(rows, [], ["id"], lit(1))
    assert_rows(
        result, [row | {"before": row["id"], "total": 3000} for row in records(rows)]
    )
    assert "SinglePartition" not in get_physical_plan(result)


def test_previous_and_first_rows_are_correct_across_partitions(rows):
    ids_by_key, expected = defaultdict(list), []
    for row in records(rows):
        prior_ids = ids_by_key[row["key"]]
        expected.append(
            row
            | {
                "previous": prior_ids[-1] if prior_ids else None,
                "first": (prior_ids or [row["id"]])[0],
            }
        )
        prior_ids.append(row["id"])
    result = ordering.with_previous(rows, ["key"], ["id"], [])
    assert_rows(
        result.withColumns({name: col(f"{name}.id") for name in ("previous", "first")}),
        expected,
    )


def test_medians_are_exact(rows):
    amounts = defaultdict(list)
    for row in records(rows):
        amounts[row["key"]].append(row["amount"])
    result = ordering.exact_medians(
        rows.groupBy("key", "amount").count(), ["key"], "amount", "count"
    )
    assert_rows(
        result,
        [
            {"key": key, "median": float(statistics.median(values))}
            for key, values in amounts.items()
        ],
    )


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_join_distributes_hot_key_and_matches_unsalted_join(
    spark, rows, monkeypatch, how
):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 25)
    lookup_df = create_local_table(
        spark,
        [("hot", "a"), ("hot", "b"), ("key 1", "c"), (None, "d")],
        "key string, name string",
    )
    joined_df = joins.salted_join(rows, lookup_df, ["key"], ["id"], how)

    assert_rows(joined_df, records(rows.join(lookup_df, "key", how)))
    hot_key_counts = Counter(
        partition_id
        for key, partition_id in joined_df.select("key", spark_partition_id()).collect()
        if key == "hot"
    )
    assert max(hot_key_counts.values()) < hot_key_counts.total() / 3


@pytest.mark.parametrize(("limit", "is_shuffled"), [(1 << 20, False), (10, True)])
def test_join_dimension_broadcasts_only_within_size_limit(
    rows, monkeypatch, limit, is_shuffled
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", limit)
    counts_df = rows.groupBy("key").count()
    result = joins.join_dimension(rows, counts_df, ["key"], ["id"])
    assert ("SortMergeJoin" in get_physical_plan(result)) == is_shuffled
    assert_rows(result, records(rows.join(counts_df, "key", "left")))


@pytest.mark.parametrize(
    "limit", [1 << 20, 500], ids=["broadcast", "largest columns shuffled"]
)
def test_label_encoding_round_trips(spark, odd_dir, monkeypatch, limit):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", limit)
    ads_df = read_table(spark, odd_dir, "archived_ads").withColumn(
        "fuel", lit(None).cast("string")
    )
    dictionary = encoding.build_value_dictionary(ads_df)
    encoded_df = encoding.encode_labels(ads_df.select("row_id", *FEATURES), dictionary)
    assert {dtype for _, dtype in encoded_df.drop("row_id").dtypes} == {"int"}
    expected = [ad | {"fuel": None} for ad in stored(odd_dir, "archived_ads")]
    assert_rows(encoding.decode_labels(encoded_df, dictionary), expected)


@pytest.mark.parametrize(
    "query",
    [cleaning.repost_price_changes, market.market_rollup, profiling.value_dictionary],
)
def test_order_dependent_queries_match_sql_across_partitions(spark, odd_dir, query):
    assert_rows(query(spark, odd_dir), run_sql(odd_dir, load_sql(query.__name__)))
