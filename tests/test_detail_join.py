"""Tests that ad details are joined to listing cards without a broadcast, even when the input files are small."""

import re
from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql.functions import spark_partition_id

from forecourt.operators import crawl, joins
from forecourt.operators.crawl import assemble_ads, city_urls
from forecourt.operators.page_records import parse_ad_pages
from forecourt.plans.extract import read_parsed_pages
from forecourt.runtime import create_local_table, materialize
from forecourt.sources.tables import read_with_copy_id, read_table
from tests.brute_force.crawl import Crawl
from tests.support import assert_rows, append_records, get_physical_plan


@pytest.mark.parametrize("rows_per_salt", [10**9, 1], ids=["plain", "salted"])
def test_details_and_cards_are_not_broadcast(
    spark, odd_dir, monkeypatch, rows_per_salt
):
    original_linked_details = crawl._linked_details

    def with_precomputed_hot_keys(*tables):
        """Compute hot keys eagerly, since salting is skipped only when the join is known to have none."""
        details_df, hot_keys = original_linked_details(*tables)
        return details_df, hot_keys.computed()

    monkeypatch.setattr(crawl, "_linked_details", with_precomputed_hot_keys)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", rows_per_salt)
    seeds_df = city_urls(read_parsed_pages(spark, odd_dir, "directory_pages"))
    result_pages_df = materialize(read_parsed_pages(spark, odd_dir, "result_pages"))
    ads_df = assemble_ads(
        seeds_df, result_pages_df, read_with_copy_id(spark, odd_dir, "ad_pages")
    )

    assert_rows(ads_df, Crawl(odd_dir).extract_listings())
    url_joins = re.findall(
        r"\) (\w+Join).*\nLeft keys \[(\d)\]: \[ad_url", get_physical_plan(ads_df)
    )
    assert set(url_joins) == {("SortMergeJoin", "2" if rows_per_salt == 1 else "1")}


def count_shuffled_detail_rows(df):
    """Execute ``df`` and return the sorted row counts written by each shuffle that includes ad details."""
    df.collect()
    counts = []
    stack = [df._jdf.queryExecution().executedPlan().executedPlan()]
    while stack:
        node = stack.pop()
        node = node.plan() if node.nodeName().endswith("QueryStage") else node
        if node.nodeName() == "Exchange" and "body" in node.schema().simpleString():
            counts.append(node.metrics().apply("shuffleRecordsWritten").value())
        stack += [node.children().apply(i) for i in range(node.children().size())]
    return sorted(counts)


@pytest.mark.parametrize(
    ("rows_per_salt", "salted_rows"),
    [(10**9, []), (10, [30])],
    ids=["plain", "promoted ad"],
)
def test_details_are_shuffled_once(
    spark, scattered, tmp_path, monkeypatch, rows_per_salt, salted_rows
):
    def make_page(page_id, ad_id, day, body):
        html = body and f'<section id="postingbody">{body}</section>'
        return {
            "page_id": page_id,
            "url": ad_id and f"ad {ad_id}",
            "fetched_at": datetime(2020, 1, day),
            "html": html,
        }

    # Synthetic fetches, including stale, duplicate, failed, empty and null-URL cases.
    pages = [make_page(ad_id, ad_id, 2, f"text {ad_id}") for ad_id in range(1, 101)]
    edge_cases = [
        make_page(201, 1, 1, "older"),
        pages[0],
        make_page(202, 2, 3, None),
        make_page(203, 3, 2, ""),
        make_page(204, None, 2, "x"),
    ]
    append_records(tmp_path, "ad_pages", pages + edge_cases)
    urls = [f"ad {ad_id}" for ad_id in range(2, 111)] + ["ad 1"] * 300 + [None] * 50
    cards = [(7, card_pos, url) for card_pos, url in enumerate(urls)]
    cards += cards[:2]
    monkeypatch.setattr(joins, "ROWS_PER_SALT", rows_per_salt)

    details_df = crawl.get_latest_details(
        parse_ad_pages(read_table(spark, tmp_path, "ad_pages"))
    )
    joined_df = crawl.join_ad_details(
        create_local_table(spark, cards, "page_id bigint, card_pos int, ad_url string"),
        details_df,
    )
    result_df = joined_df.select(*crawl.CARD_KEY, "ad_url", "detail_page_id", "body")

    latest_by_url = {
        f"ad {ad_id}": (ad_id, f"text {ad_id}") for ad_id in range(1, 101)
    } | {"ad 3": (203, None)}
    assert Counter(map(tuple, result_df.collect())) == Counter(
        card + latest_by_url.get(card[2], (None, None)) for card in cards
    )
    assert count_shuffled_detail_rows(result_df) == [*salted_rows, 100]
    assert not re.search(r"partial_max_by\(body", get_physical_plan(result_df))
    if salted_rows:
        url_partitions = joined_df.select("ad_url", spark_partition_id()).collect()
        hot_key_counts = Counter(
            partition_id for url, partition_id in url_partitions if url == "ad 1"
        )
        assert max(hot_key_counts.values()) < hot_key_counts.total() / 3
