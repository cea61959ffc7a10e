"""The crawl frontier: URLs to fetch next because extraction needs them and has no usable page."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, struct, when, zeroifnull

from forecourt.operators.crawl import build_site_chains
from forecourt.operators.joins import join_dimension
from forecourt.operators.page_records import FETCH_ORDER, explode_listing_cards
from forecourt.runtime import materialize
from forecourt.sites import Sites


def get_required_urls(
    seeds: DataFrame, results: DataFrame, sites: Sites = Sites()
) -> tuple[DataFrame, DataFrame]:
    """Return the result page and ad page URLs reachable from the seeds, as rows of ``url`` and ``needed_by``.

    Each site is traversed once, and ``needed_by`` is the number of seeds that share the site.
    """
    seed_counts = materialize(
        seeds.groupBy("seed_url").agg(count("*").alias("needed_by"))
    )
    visited_pages = join_dimension(
        build_site_chains(results, sites), seed_counts, ["seed_url"], ["url"], "inner"
    )
    next_urls = visited_pages.select(
        "seed_url", "needed_by", col("next_url").alias("url")
    ).filter("url is not null")
    page_urls = (
        seed_counts.withColumn("url", col("seed_url")).unionByName(next_urls).distinct()
    )
    cards = visited_pages.select("page_id", "needed_by").join(
        explode_listing_cards(results), "page_id"
    )
    return page_urls.drop("seed_url"), cards.select(
        "needed_by", col("ad_url").alias("url")
    )


def find_unusable_urls(
    required_urls: DataFrame, pages: DataFrame, has_content: Column
) -> DataFrame:
    """Return the required URLs whose latest page in the parsed ``pages`` is missing or has no content, with a ``reason``."""
    successful_fetch = when(
        col("fetched"), struct(*FETCH_ORDER, has_content.alias("has_content"))
    )
    fetch_summary = pages.groupBy("url").agg(
        F.max(successful_fetch).alias("current"),
        count_distinct("page_id").alias("fetches"),
        F.max("fetched_at").alias("last_fetched_at"),
    )
    reason = (
        when(col("fetches").isNull(), "never_fetched")
        .when(col("current").isNull(), "fetch_failed")
        .when(~col("current.has_content"), "no_content")
    )
    urls = (
        required_urls.groupBy("url")
        .agg(F.sum("needed_by").alias("needed_by"))
        .join(fetch_summary, "url", "left")
    )
    return urls.filter(reason.isNotNull()).select(
        "url",
        reason.alias("reason"),
        "needed_by",
        zeroifnull("fetches").alias("fetches"),
        "last_fetched_at",
    )
