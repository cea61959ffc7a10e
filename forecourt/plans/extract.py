"""Extraction jobs that parse stored pages into CSV exports. Each page is parsed at most once."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, lit

from forecourt.operators import page_records
from forecourt.operators.crawl import assemble_ads, city_urls
from forecourt.operators.frontier import get_required_urls, find_unusable_urls
from forecourt.operators.fuel_economy import (
    assemble_fuel_economy,
    make_model_catalog,
    renumber_makes,
    with_search_urls,
)
from forecourt.plans.outputs import (
    FUEL_ECONOMY_CSV,
    RAW_ADS_CSV,
    publish_table,
    write_quarantine,
)
from forecourt.runtime import materialize, run_concurrently
from forecourt.sites import Sites
from forecourt.sources.exports import AD_EXPORT, FUEL_EXPORT, publish_export
from forecourt.sources.tables import (
    read_with_copy_id,
    read_repartitioned,
    read_table,
    table_path,
)

# Maps each table whose pages must contain a list of records to the parsed column holding that list.
_RECORD_COLUMNS = {
    "directory_pages": "rows",
    "result_pages": "cards",
    "fuel_pages": "vehicles",
}


def read_parsed_pages(
    spark: SparkSession, source: str, table: str, sites: Sites = Sites()
) -> DataFrame:
    """Read one of the five page tables and apply the parser for its page type."""
    parsers = {
        "directory_pages": partial(page_records.parse_directory_pages, sites=sites),
        "result_pages": page_records.parse_result_pages,
        "ad_pages": page_records.parse_ad_pages,
        "menu_pages": page_records.parse_menu_pages,
        "fuel_pages": partial(page_records.parse_fuel_pages, sites=sites),
    }
    return parsers[table](read_repartitioned(spark, source, table))


def build_menu_catalog(spark: SparkSession, source: str) -> DataFrame:
    """Return the makes and models from the stored menu pages, using the ``vehicle_catalog`` schema."""
    return make_model_catalog(read_parsed_pages(spark, source, "menu_pages"))


def extract_catalog(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Write the makes and models from the stored menu pages as a ``vehicle_catalog`` table."""
    catalog = renumber_makes(materialize(build_menu_catalog(spark, source)))
    return publish_table(catalog, table_path(output, "vehicle_catalog"))


def _union_rejects(**pages_by_table: DataFrame) -> DataFrame:
    rejects = [
        page_records.get_rejects(pages, table, _RECORD_COLUMNS[table])
        for table, pages in pages_by_table.items()
    ]
    return reduce(DataFrame.unionByName, rejects)


def extract_listings(
    spark: SparkSession, source: str, output: str, sites: Sites = Sites()
) -> DataFrame:
    """Write a stored crawl's raw ads as an ad export, and quarantine invalid result cards and city rows."""
    directory_pages, result_pages = run_concurrently(
        spark,
        lambda: materialize(read_parsed_pages(spark, source, "directory_pages", sites)),
        lambda: materialize(read_parsed_pages(spark, source, "result_pages")),
    )
    ad_pages = read_with_copy_id(spark, source, "ad_pages")
    ads, _ = run_concurrently(
        spark,
        lambda: assemble_ads(
            city_urls(directory_pages, sites), result_pages, ad_pages, sites
        ),
        lambda: write_quarantine(
            _union_rejects(directory_pages=directory_pages, result_pages=result_pages),
            output,
            RAW_ADS_CSV,
        ),
    )
    return publish_export(ads, AD_EXPORT, f"{output}/{RAW_ADS_CSV}")


def extract_fuel_economy(
    spark: SparkSession, source: str, output: str, sites: Sites = Sites()
) -> DataFrame:
    """Write the vehicles for every model in the menu pages as a fuel export, and quarantine invalid rows."""
    pages = materialize(read_parsed_pages(spark, source, "fuel_pages", sites))
    write_quarantine(_union_rejects(fuel_pages=pages), output, FUEL_ECONOMY_CSV)
    vehicles = assemble_fuel_economy(build_menu_catalog(spark, source), pages, sites)
    return publish_export(vehicles, FUEL_EXPORT, f"{output}/{FUEL_ECONOMY_CSV}")


def split_bad_records(
    spark: SparkSession, source: str, output: str, sites: Sites = Sites()
) -> DataFrame:
    """Quarantine every unusable page and record across all fetches of a crawl."""
    rejects = _union_rejects(
        **{
            table: read_parsed_pages(spark, source, table, sites)
            for table in _RECORD_COLUMNS
        }
    )
    failed_fetches = page_records.get_failed_fetches(
        read_table(spark, source, "ad_pages"), "ad_pages"
    )
    return write_quarantine(rejects.unionByName(failed_fetches), output, "pages")


def plan_crawl(
    spark: SparkSession, source: str, output: str, sites: Sites = Sites()
) -> DataFrame:
    """Write the crawl frontier: the required result, ad and fuel-economy URLs that have no usable page."""
    result_pages = materialize(read_parsed_pages(spark, source, "result_pages"))
    seed_urls = city_urls(
        read_parsed_pages(spark, source, "directory_pages", sites), sites
    )
    result_urls, ad_urls = get_required_urls(seed_urls, result_pages, sites)
    fuel_urls = with_search_urls(build_menu_catalog(spark, source), sites).withColumn(
        "needed_by", lit(1)
    )
    ad_pages = read_table(spark, source, "ad_pages").withColumn(
        "fetched", isnotnull("html")
    )
    fuel_pages = read_parsed_pages(spark, source, "fuel_pages", sites)
    urls_to_fetch = {
        "result_pages": find_unusable_urls(
            result_urls, result_pages, isnotnull("cards")
        ),
        "ad_pages": find_unusable_urls(ad_urls, ad_pages, lit(True)),
        "fuel_pages": find_unusable_urls(fuel_urls, fuel_pages, isnotnull("vehicles")),
    }
    frontier = [
        urls.select(lit(table).alias("source"), "*")
        for table, urls in urls_to_fetch.items()
    ]
    return publish_table(reduce(DataFrame.unionByName, frontier), f"{output}/frontier")
