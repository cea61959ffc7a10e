"""Tests that approximate aggregates stay within their error bounds on groups large enough to be approximated."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

from forecourt.operators import market, reposts
from forecourt.queries.sql import load_sql
from forecourt.sources.tables import read_table
from tests.support import records, run_sql


def test_approx_distinct_ads_is_within_five_percent(spark, data_dir):
    exact_counts = Counter(
        ad["state"] for ad in run_sql(data_dir, load_sql("dedup_keep_first"))
    ) + Counter(Large=70_000)
    large_group_df = spark.range(100_000).selectExpr(
        "'Large' AS state", "string(id % 70000) AS title"
    )
    ads_df = read_table(spark, data_dir, "raw_ads").unionByName(
        large_group_df, allowMissingColumns=True
    )

    estimates = reposts.approx_distinct_ads(ads_df).collect()

    assert {row.state for row in estimates} == set(exact_counts)
    for row in estimates:
        assert abs(row.distinct_ads - exact_counts[row.state]) <= max(
            2, 0.05 * exact_counts[row.state]
        )
        assert 1 <= row.distinct_ads <= row.ads
        assert row.repost_share == 1 - row.distinct_ads / row.ads


def test_approx_quartiles_are_observed_prices_within_one_percent_rank_error(
    spark, data_dir
):
    large_group_df = spark.range(60_000).selectExpr(
        "'A' AS make", "'B' AS model", "xxhash64(id) AS price"
    )
    ads_df = (
        read_table(spark, data_dir, "archived_ads")
        .select(large_group_df.columns)
        .unionByName(large_group_df)
    )
    prices_by_model = defaultdict(list)
    for make, model, price in sorted(ads_df.dropna().filter("price > 0").collect()):
        prices_by_model[make, model].append(price)

    quantile_rows = records(market.approx_price_quantiles(ads_df))

    assert {(row["make"], row["model"]) for row in quantile_rows} == set(
        prices_by_model
    )
    for row in quantile_rows:
        prices = prices_by_model[row["make"], row["model"]]
        assert row["ads"] == len(prices)
        for column, quantile in [("p25", 0.25), ("p50", 0.5), ("p75", 0.75)]:
            min_rank = bisect_left(prices, row[column]) + 1
            max_rank = bisect_right(prices, row[column])
            tolerance = 0.01 * len(prices) + 1
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance <= quantile * len(prices) <= max_rank + tolerance
            )
