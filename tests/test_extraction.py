"""Tests that the extraction queries match a brute-force Python reference on the same pages."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col, spark_partition_id

from forecourt import cli
from forecourt.operators import chains, joins, page_records
from forecourt.plans import extract
from forecourt.queries import extraction
from forecourt.runtime import create_local_table
from forecourt.sites import Sites
from forecourt.sources.exports import AD_EXPORT, read_export
from tests.brute_force import exports
from tests.brute_force.crawl import Crawl
from tests.odd_tables import timestamp_near_dst
from tests.support import assert_rows, append_records, records, stored

QUERIES = [
    extraction.html_tables,
    extraction.first_table,
    extraction.city_urls,
    extraction.follow_page_links,
    extraction.listing_cards,
    extraction.ad_body,
    extraction.ad_attributes,
    extraction.join_ad_details,
    extraction.upsert_ad_details,
    extraction.ad_edit_history,
    extraction.extract_listings,
    extraction.crawl_coverage,
    extraction.split_bad_records,
    extraction.make_model_catalog,
    extraction.model_urls,
    extraction.fuel_economy_rows,
    extraction.extract_fuel_economy,
]


@pytest.mark.parametrize("query", QUERIES)
def test_query_matches_brute_force(spark, data_dir, query):
    expected = getattr(Crawl(data_dir), query.__name__)()
    assert expected
    assert_rows(query(spark, data_dir), expected)


def test_job_writes_readable_export_and_quarantine_with_large_scale_plan(
    spark, odd_dir, tmp_path, scattered, monkeypatch
):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 3)
    monkeypatch.setattr("forecourt.operators.crawl.STRETCH_PAGES", 5)
    monkeypatch.setattr(chains, "SMALL_SITE_PAGES", 4)
    reference = Crawl(odd_dir)

    assert_rows(
        extract.extract_listings(spark, odd_dir, str(tmp_path)),
        reference.extract_listings(),
    )

    part_files = [
        {"kind": "ads", "content": path.read_bytes().decode()}
        for path in tmp_path.glob("raw_ads/*.csv")
    ]
    row_ids = [
        row["row_id"]
        for part_file in part_files
        for row in exports.validate_file(part_file)["rows"]
    ]
    assert sorted(row_ids) == list(range(len(reference.extract_listings())))
    rejects = [
        row
        for row in reference.split_bad_records()
        if row["source"] in ("directory_pages", "result_pages")
    ]
    assert_rows(spark.read.parquet(f"{tmp_path}/quarantine/raw_ads"), rejects)


@pytest.mark.parametrize(
    ("limit", "share"),
    [(10**6, 0.0), (0, 1.0), (0, 0.0)],
    ids=["broadcast", "shuffled", "nearly all are wanted"],
)
def test_parses_only_latest_fetches_of_linked_ads(
    spark, tiny_dir, tmp_path, monkeypatch, limit, share
):
    parsed_ids = []
    original_parse = page_records.parse_ad_pages

    def parse_spy(pages):
        parsed_ids.extend(page_id for [page_id] in pages.select("page_id").collect())
        return original_parse(pages)

    monkeypatch.setattr(page_records, "parse_ad_pages", parse_spy)
    monkeypatch.setattr("forecourt.operators.crawl.MAX_BROADCAST_FETCHES", limit)
    monkeypatch.setattr("forecourt.operators.crawl.MAX_SHUFFLED_SHARE", share)
    for table in ("directory_pages", "result_pages", "ad_pages", "ad_pages"):
        append_records(tmp_path, table, stored(tiny_dir, table))
    expected = Crawl(tiny_dir).extract_listings()

    assert_rows(extraction.extract_listings(spark, str(tmp_path)), expected)
    fetched_ids = [
        page["page_id"]
        for page in stored(tmp_path, "ad_pages")
        if page["html"] is not None
    ]
    linked_ids = {ad["detail_page_id"] for ad in expected} - {None}
    assert len(linked_ids) < len(set(fetched_ids))
    assert sorted(parsed_ids) == sorted(linked_ids if limit or share else fetched_ids)


def test_edit_history_handles_hot_key_spanning_partitions(spark, tmp_path, scattered):
    # Synthetic HTML written for this test.
    make_body = "<section id=postingbody>{}</section>".format
    removed_notice = "<div class='notice removed'></div>"
    html_variants = [
        None,
        "",
        removed_notice,
        f"<!--{removed_notice}-->",
        make_body(""),
        make_body("a"),
        f"<p>{make_body('a')}",
        f"{make_body('a')}<span>fuel:",
    ]
    rng = random.Random(2)
    pages = [
        {
            "page_id": page_id,
            "url": rng.choice(["hot", "hot", "Hot", str(page_id % 40)]),
        }
        | {
            "fetched_at": timestamp_near_dst(rng.randrange(300)),
            "html": rng.choice(html_variants),
        }
        for page_id in range(700)
    ]
    append_records(tmp_path, "ad_pages", pages + pages[:50])
    for table in ("directory_pages", "result_pages", "menu_pages", "fuel_pages"):
        append_records(tmp_path, table, [])
    assert_rows(
        extraction.ad_edit_history(spark, str(tmp_path)),
        Crawl(tmp_path).ad_edit_history(),
    )


@pytest.mark.parametrize(
    "small_site_pages", [0, 20, 200], ids=["all by joins", "mixed", "all in rows"]
)
def test_page_chain_traversal_handles_cycles_dead_links_and_unreachable_pages(
    spark, monkeypatch, small_site_pages
):
    monkeypatch.setattr(chains, "SMALL_SITE_PAGES", small_site_pages)
    rng, pages, expected = random.Random(1), [], {}
    for site, length in enumerate([1, 1, 2, 3, 4, 7, 8, 9, 16, 17, 31, 32, 33, 64] * 2):
        urls = [f"{site}/{page_id}" for page_id in rng.sample(range(1000), length)]
        last_link = rng.choice(
            [None, f"{site}/dead", urls[0], urls[-1], rng.choice(urls)]
        )
        pages += [
            (url, urls[0], next_url)
            for url, next_url in zip(urls, [*urls[1:], last_link])
        ]
        pages.append((f"{site}/unreachable", urls[0], rng.choice(urls)))
        expected |= {url: page_no for page_no, url in enumerate(urls, start=1)}
    pages += [("headless/2", "headless/1", "headless/2"), ("foreign", None, None)]

    visited = records(
        chains.traverse_page_chains(
            create_local_table(
                spark, pages, "url string, seed_url string, next_url string"
            )
        )
    )

    assert sorted((page["url"], page["page_no"]) for page in visited) == sorted(
        expected.items()
    )


def test_heavily_linked_page_does_not_skew_partitions(spark, scattered, monkeypatch):
    max_partition_fractions = []

    def salted_join_spy(*args):
        joined_df = joins.salted_join(*args)
        partition_sizes = Counter(
            partition_id
            for [partition_id] in joined_df.select(spark_partition_id()).collect()
        )
        max_partition_fractions.append(max(partition_sizes.values(), default=0) / 3000)
        return joined_df

    monkeypatch.setattr(joins, "ROWS_PER_SALT", 50)
    monkeypatch.setattr(chains, "salted_join", salted_join_spy)
    pages = [("last", "0", None), *((str(i), "0", "last") for i in range(3000))]
    visited_df = chains.traverse_page_chains(
        create_local_table(spark, pages, "url string, seed_url string, next_url string")
    )
    assert sorted(visited_df.select("url", "page_no").collect()) == [
        ("0", 1),
        ("last", 2),
    ]
    assert 0 < max(max_partition_fractions) < 1 / 3


def test_cli_extracts_crawl_with_custom_ads_url(spark, tiny_dir, tmp_path):
    def rewrite_url(page):
        return page | {
            "url": re.sub(
                r"//([^.]*)\.ads\.example/search/cars",
                r"//autos.test/\1/list",
                page["url"],
            )
        }

    for table in ("directory_pages", "result_pages", "ad_pages"):
        append_records(tmp_path, table, map(rewrite_url, stored(tiny_dir, table)))
    cli.main(
        [
            "extract",
            str(tmp_path),
            f"{tmp_path}/output",
            "--ads-url",
            "https://autos.test/{city}/list",
        ]
    )
    ads_df = read_export(spark, AD_EXPORT, f"{tmp_path}/output/raw_ads").withColumn(
        "row_id", col("row_id").cast("long")
    )
    assert_rows(ads_df, Crawl(tiny_dir).extract_listings())


def test_extracts_paginated_fuel_economy_from_custom_site(spark, tmp_path):
    # Synthetic HTML written for this test.
    menu_html = "<select id=mnuMake><option><option selected>A B</select><select id=mnuModel><option><option>C</select>"
    table_template = "<table class='cars display responsive stickyHeader'><tr class=ymm-row><td><a>200{}</a><span class=config>"
    pages = [
        {
            "page_id": 9 - n,
            "url": f"https://mpg.test/{n}/C/A%20B",
            "html": table_template.format(n),
        }
        for n in (1, 2, 3)
    ]
    append_records(
        tmp_path, "menu_pages", [{"page_id": 1, "url": "menu", "html": menu_html}]
    )
    append_records(tmp_path, "fuel_pages", pages)
    sites = Sites(
        fuel_url="https://mpg.test/{page}/{model}/{make}",
        fuel_pages=2,
        unknown_mpg=None,
    )
    vehicles_df = extract.extract_fuel_economy(
        spark, str(tmp_path), f"{tmp_path}/output", sites
    )
    assert sorted(vehicles_df.select("row_id", "year", "mpg").collect()) == [
        (1, 2001, None),
        (2, 2002, None),
    ]
