"""Build the make/model catalog from menu pages and extract fuel economy ratings from each model's result pages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    lit,
    posexplode,
    replace,
    sequence,
    size,
    zeroifnull,
)

from forecourt.functions.text import fill_template
from forecourt.operators.joins import join_dimension
from forecourt.operators.ordering import last_per_key, with_running_total
from forecourt.operators.page_records import (
    FETCH_ORDER,
    filter_valid_records,
    get_latest_pages,
)
from forecourt.runtime import materialize
from forecourt.schemas import CATALOG, FUEL_ECONOMY
from forecourt.sites import Sites


def make_model_catalog(menus: DataFrame) -> DataFrame:
    """Return the makes and models with their menu positions, from each make's latest parsed menu page."""
    latest_menus = last_per_key(
        menus.filter(col("make").isNotNull()), ["make"], FETCH_ORDER
    )
    options = latest_menus.select(
        "make_pos", "make", posexplode("models").alias("model_pos", "model")
    )
    return options.filter((col("model_pos") > 0) & (col("model") != ""))


def renumber_makes(catalog: DataFrame) -> DataFrame:
    """Renumber the catalog's makes from 1, since menus fetched on different days may give two makes the same position."""
    makes = with_running_total(
        catalog.select("make_pos", "make").distinct(), [], ["make_pos", "make"], lit(1)
    )
    make_positions = materialize(
        makes.select("make", (col("before") + 1).cast("int").alias("make_pos"))
    )
    return join_dimension(
        catalog.drop("make_pos"), make_positions, ["make"], ["model_pos"]
    ).select(*CATALOG)


def with_search_urls(catalog: DataFrame, sites: Sites) -> DataFrame:
    """Explode the catalog to one row per model and result ``page_no``, with that page's ``url``."""
    url_params = {
        name: replace(name, lit(" "), lit("%20")) for name in ("make", "model")
    }
    model_pages = catalog.withColumn(
        "page_no", explode(sequence(lit(1), lit(sites.fuel_pages)))
    )
    return model_pages.withColumn(
        "url",
        fill_template(sites.fuel_url, **url_params, page=col("page_no").cast("string")),
    )


def model_urls(
    catalog: DataFrame, stored_fuel_pages: DataFrame, sites: Sites = Sites()
) -> DataFrame:
    """Return the catalog with each model's search ``url`` and the ``page_id`` of its latest page, if any."""
    fetches = stored_fuel_pages.withColumn("fetched", col("html").isNotNull()).drop(
        "html"
    )
    models = with_search_urls(catalog, sites)
    return models.join(get_latest_pages(fetches), "url", "left").select(
        *CATALOG, "url", "page_id"
    )


def assemble_fuel_economy(
    catalog: DataFrame, fuel_pages: DataFrame, sites: Sites = Sites()
) -> DataFrame:
    """Return the vehicles on each catalog model's latest parsed pages, numbered in menu order from 1."""
    pages = get_latest_pages(fuel_pages).select(
        "url", filter_valid_records("vehicles").alias("vehicles")
    )
    models = with_search_urls(catalog, sites).join(pages, "url")
    return (
        with_running_total(
            models, [], ["make_pos", "make", "model_pos", "page_no"], size("vehicles")
        )
        .select(
            "make", "model", "before", posexplode("vehicles").alias("place", "vehicle")
        )
        .select(
            (col("before") + col("place") + 1).alias("row_id"),
            "make",
            "model",
            "vehicle.*",
        )
        .select(*FUEL_ECONOMY)
    )


def listings_with_mpg(ads: DataFrame, ratings: DataFrame) -> DataFrame:
    """Join each ad to the count, min, mean and max of the distinct MPG ratings for its make, model and year."""
    vehicle_key = ["make", "model", "year"]
    mpg_aggregates = {
        "min_mpg": F.min("mpg"),
        "mean_mpg": avg("mpg"),
        "max_mpg": F.max("mpg"),
    }
    summary = (
        ratings.filter(col("mpg") > 0)
        .select(*vehicle_key, "config", "mpg")
        .distinct()
        .groupBy(*vehicle_key)
        .agg(
            count("*").alias("ratings"),
            *[aggregate.alias(name) for name, aggregate in mpg_aggregates.items()]
        )
    )
    ads_with_mpg = join_dimension(
        ads.select("row_id", *vehicle_key),
        materialize(summary),
        vehicle_key,
        ["row_id"],
    )
    return ads_with_mpg.select(
        "row_id", *vehicle_key, zeroifnull("ratings").alias("ratings"), *mpg_aggregates
    )
