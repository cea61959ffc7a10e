"""Queries over the stored pages of a crawl."""

from pyspark.sql import DataFrame, SparkSession

from forecourt.operators import crawl, fuel_economy, history, page_records
from forecourt.plans import extract, incremental
from forecourt.plans.extract import read_parsed_pages
from forecourt.runtime import materialize, scratch_folder
from forecourt.sources.tables import read_table


def extract_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ad extraction job and return one raw ad per valid card on each reachable result page, in crawl order."""
    return extract.extract_listings(spark, data_dir, scratch_folder(spark, "output"))


def extract_fuel_economy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the fuel-economy extraction job and return the vehicles and MPG of every model in the menus."""
    return extract.extract_fuel_economy(
        spark, data_dir, scratch_folder(spark, "output")
    )


def split_bad_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid pages and records, and return them with their rejection reasons."""
    return extract.split_bad_records(spark, data_dir, scratch_folder(spark, "output"))


def html_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows of every sortable table on the directory pages, as headers and cells."""
    return page_records.html_tables(
        read_parsed_pages(spark, data_dir, "directory_pages")
    )


def first_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract city, state and population from the first table on each directory page."""
    column_mapping = {"City": "city", "State": "state", "Population": "population"}
    return crawl.first_table(
        read_parsed_pages(spark, data_dir, "directory_pages"), column_mapping
    )


def city_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the crawl's seed cities and their search URLs."""
    return crawl.city_urls(read_parsed_pages(spark, data_dir, "directory_pages"))


def follow_page_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the result pages reached by following each seed city's pagination links."""
    result_pages_df = materialize(read_parsed_pages(spark, data_dir, "result_pages"))
    return crawl.follow_page_links(city_urls(spark, data_dir), result_pages_df)


def listing_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time, title, link, price and neighborhood of each valid listing card on the result pages."""
    return page_records.explode_listing_cards(
        read_parsed_pages(spark, data_dir, "result_pages")
    )


def ad_body(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the body text of each ad page."""
    return (
        read_parsed_pages(spark, data_dir, "ad_pages")
        .select("page_id", "body")
        .distinct()
    )


def ad_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten labeled attributes of each ad page."""
    return (
        read_parsed_pages(spark, data_dir, "ad_pages")
        .select("page_id", *page_records.ATTRIBUTES)
        .distinct()
    )


def join_ad_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each listing card to the body and attributes from its latest ad page."""
    details_df = crawl.get_latest_details(
        read_parsed_pages(spark, data_dir, "ad_pages")
    )
    cards_df = materialize(listing_cards(spark, data_dir))
    return crawl.join_ad_details(cards_df, details_df).select(*crawl.PAIRED_CARD)


def upsert_ad_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert ad pages in batches into a table of each ad's latest text, and return that table."""
    return incremental.update_ad_texts(spark, data_dir, scratch_folder(spark, "output"))


def ad_edit_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ad's version history: when each version was seen, what changed, and whether the ad was removed."""
    return history.ad_edit_history(read_parsed_pages(spark, data_dir, "ad_pages"))


def crawl_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report crawl depth, stop reason and missed data for each seed city."""
    seeds_df = materialize(city_urls(spark, data_dir))
    result_pages_df = materialize(read_parsed_pages(spark, data_dir, "result_pages"))
    return crawl.crawl_coverage(
        seeds_df, result_pages_df, read_table(spark, data_dir, "ad_pages")
    )


def crawl_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the URLs the next crawl must fetch, each with its reason and how much data depends on it."""
    return extract.plan_crawl(spark, data_dir, scratch_folder(spark, "output"))


def make_model_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the makes and models from the stored dropdown menus, in menu order."""
    return extract.build_menu_catalog(spark, data_dir)


def model_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each catalog model's fuel-economy search URL and the matching stored page."""
    catalog_df = make_model_catalog(spark, data_dir)
    return fuel_economy.model_urls(
        catalog_df, read_table(spark, data_dir, "fuel_pages")
    )


def fuel_economy_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vehicles on each fuel-economy page with their MPG."""
    return page_records.explode_fuel_economy_rows(
        read_parsed_pages(spark, data_dir, "fuel_pages")
    )
