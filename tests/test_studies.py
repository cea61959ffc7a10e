"""Tests for feature drift and the crawl frontier against plain Python reference implementations."""

import math
from collections import Counter

import pandas as pd
import pytest

from forecourt.features import FEATURES
from forecourt.models.trees import BoostingConfig
from forecourt.queries import extraction, profiling
from forecourt.queries.sql import load_sql
from tests.brute_force.crawl import Crawl
from tests.support import assert_rows, run_sql, stored

FAST_BOOSTING = BoostingConfig(max_rounds=2, depth=2)


def test_feature_drift_compares_value_distributions(spark, tiny_dir):
    datasets = [
        run_sql(tiny_dir, load_sql(name))
        for name in ("complete_cases", "clean_listings")
    ]
    expected = []
    for feature in FEATURES:
        baseline, current = (
            Counter(ad[feature] for ad in ads if ad[feature] is not None)
            for ads in datasets
        )
        unseen_counts = [
            count for value, count in current.items() if value not in baseline
        ]
        total_variation = (
            sum(
                abs(
                    baseline[value] / baseline.total()
                    - current[value] / current.total()
                )
                for value in baseline | current
            )
            / 2
        )
        expected.append(
            (
                feature,
                baseline.total(),
                current.total(),
                len(unseen_counts),
                sum(unseen_counts),
                total_variation,
            )
        )
    result = profiling.feature_drift(spark, tiny_dir)
    assert_rows(result, [dict(zip(result.columns, row)) for row in expected])


def test_crawl_frontier_lists_pages_missing_for_extraction(spark, sample_dir):
    crawl = Crawl(sample_dir)
    frontier_pdf = extraction.crawl_frontier(spark, sample_dir).toPandas()
    missing_by_source = (
        frontier_pdf.query("reason != 'no_content'")
        .groupby("source")["needed_by"]
        .sum()
    )
    coverage = crawl.crawl_coverage()
    assert missing_by_source["ad_pages"] == sum(
        seed["cards_without_detail"] for seed in coverage
    )
    assert missing_by_source["result_pages"] == sum(
        seed["stop_reason"] in ("no_start", "missing_page") for seed in coverage
    )
    assert missing_by_source["fuel_pages"] == sum(
        model["page_id"] is None for model in crawl.model_urls()
    )
    assert set(frontier_pdf["reason"]) == {
        "never_fetched",
        "fetch_failed",
        "no_content",
    }
    for source, source_pdf in frontier_pdf.groupby("source"):
        fetch_counts = (
            pd.DataFrame(stored(sample_dir, source)).groupby("url")["page_id"].nunique()
        )
        assert (
            source_pdf["url"].is_unique
            and (
                source_pdf["fetches"] == source_pdf["url"].map(fetch_counts).fillna(0)
            ).all()
        )
