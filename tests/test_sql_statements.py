"""Tests that every query expressible in SQL matches the result of its reference statement in DuckDB."""

import pytest

from forecourt.queries import cleaning, market, modeling, profiling, streams
from forecourt.queries.sql import load_sql
from tests.support import assert_rows, run_sql

SAME_NAME_QUERIES = [
    cleaning.clean_listings,
    cleaning.clean_listings_corrected,
    cleaning.dedup_keep_first,
    cleaning.clean_price,
    cleaning.parse_posting_time,
    cleaning.extract_year,
    cleaning.drop_unknown_year,
    cleaning.match_make,
    cleaning.match_model,
    cleaning.validate_make_model,
    cleaning.recover_odometer,
    cleaning.fill_type_and_size,
    cleaning.fill_powertrain,
    cleaning.fill_condition_and_title_status,
    cleaning.repost_groups,
    cleaning.repost_price_changes,
    cleaning.cleaning_funnel,
    cleaning.text_recovery_yield,
    cleaning.keyword_rule_accuracy,
    cleaning.rule_correction_impact,
    cleaning.vehicle_match_losses,
    profiling.null_profile,
    profiling.complete_cases,
    profiling.imputation_cohorts,
    profiling.cohort_sizes,
    profiling.class_counts,
    profiling.missing_patterns,
    profiling.value_dictionary,
    profiling.encode_labels,
    profiling.standardize,
    profiling.bounded_mean,
    profiling.impute_odometer,
    modeling.knn_classifier,
    market.price_by_make_year,
    market.listings_with_mpg,
    market.market_rollup,
    market.depreciation_curves,
    market.posting_activity,
]
STATEMENTS = {
    **{query: query.__name__ for query in SAME_NAME_QUERIES},
    cleaning.clean_listings_incremental: "clean_listings",
    streams.stream_clean_listings: "clean_listings",
    streams.stream_daily_quality: "daily_quality",
}


@pytest.mark.parametrize("query", STATEMENTS)
def test_query_matches_reference_sql(spark, data_dir, query):
    expected = run_sql(data_dir, load_sql(STATEMENTS[query]))
    result = query(spark, data_dir)
    assert result.columns == list(expected[0])
    assert_rows(result, expected)
