"""Test the physical plan properties that determine query cost on large tables."""

import re

import pytest
from forecourt.operators import cleaning, crawl, market, page_records
from forecourt.plans.clean import read_catalog
from forecourt.queries import cleaning as cleaning_queries
from forecourt.queries import market as market_queries
from forecourt.queries import profiling
from forecourt.sources.tables import read_table
from tests.support import get_physical_plan

pytestmark = pytest.mark.usefixtures("scattered")


def get_shuffle_columns(df):
    """Return the input columns of each shuffle in the physical plan, as one string per shuffle."""
    return re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", get_physical_plan(df))


@pytest.fixture
def cleaned(spark, tiny_dir):
    return cleaning.clean_listings(
        read_table(spark, tiny_dir, "raw_ads"), read_catalog(spark, tiny_dir)
    )


def test_cleaning_uses_one_scan_one_shuffle_partial_aggregation_and_no_udfs(cleaned):
    plan = get_physical_plan(cleaned)
    assert len(get_shuffle_columns(cleaned)) == plan.count("ReadSchema") == 1
    assert "partial_min_by" in plan
    assert not re.search("Python|Arrow|Join", plan)


def test_report_on_cleaned_ads_shuffles_only_required_columns(cleaned):
    shuffled_columns = re.findall(
        r"partial_min_by\((\w+)", get_physical_plan(market.price_by_make_year(cleaned))
    )
    assert sorted(shuffled_columns) == ["make", "price", "year"]


def test_pages_are_parsed_once_and_html_is_not_shuffled(spark, tiny_dir):
    details_df = crawl.get_latest_details(
        page_records.parse_ad_pages(read_table(spark, tiny_dir, "ad_pages"))
    )
    assert get_physical_plan(details_df).count(") MapInArrow") == 1
    assert ["html" in columns for columns in get_shuffle_columns(details_df)] == [False]


def test_scan_prunes_unused_columns(spark, tiny_dir):
    assert "ReadSchema: struct<row_id:bigint,price:string>" in get_physical_plan(
        cleaning_queries.clean_price(spark, tiny_dir)
    )


def test_complete_cases_filter_is_pushed_down(spark, tiny_dir):
    pushed_filters = re.search(
        "PushedFilters: .*",
        get_physical_plan(profiling.complete_cases(spark, tiny_dir)),
    )[0]
    assert pushed_filters.count("IsNotNull") == 11


@pytest.mark.parametrize(
    "query",
    [
        profiling.encode_labels,
        profiling.impute_odometer,
        market_queries.listings_with_mpg,
    ],
)
def test_lookups_do_not_shuffle_ads(spark, tiny_dir, query):
    result_df = query(spark, tiny_dir)
    assert get_shuffle_columns(result_df) == []
    assert not re.search("NestedLoop|Cartesian", get_physical_plan(result_df))
