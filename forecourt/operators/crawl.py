"""Replay a crawl from its stored pages: cities, their paginated result pages, and each listing card's ad.

The functions take parsed pages (see ``page_records``). Most read them more than once, so pass
materialized tables.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    broadcast,
    col,
    concat,
    count,
    count_if,
    explode,
    floor,
    get,
    greatest,
    isnotnull,
    isnull,
    lit,
    max_by,
    posexplode,
    size,
    struct,
    translate,
    when,
    zeroifnull,
)

from forecourt.functions.text import regexp_extract_or_null, fill_template
from forecourt.operators import page_records
from forecourt.operators.chains import traverse_page_chains
from forecourt.operators.joins import HotKeys, join_aggregated, salted_join
from forecourt.operators.ordering import with_running_total
from forecourt.operators.page_records import (
    DETAILS,
    FETCH_ORDER,
    filter_valid_records,
    get_latest_pages,
    html_tables,
    explode_listing_cards,
)
from forecourt.runtime import materialize, run_concurrently, ensure_min_partitions
from forecourt.schemas import EXTRACTED_ADS
from forecourt.sites import Sites

STRETCH_PAGES = 200
# Up to this many fetches, at 16 bytes each, are selected with a broadcast join. Above that the HTML is shuffled,
# unless the selected share of all fetches is so large that it is cheaper to parse everything and filter afterwards.
MAX_BROADCAST_FETCHES = 2_000_000
MAX_SHUFFLED_SHARE = 0.8

CARD_KEY = ("page_id", "card_pos")
PAIRED_CARD = (*CARD_KEY, "ad_url", "title", "detail_page_id", *DETAILS)

_SEED_KEY = ("seed_page_id", "seed_pos")


def first_table(directories: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Return the rows of each page's first HTML table. ``columns`` maps headers to output column names."""

    def get_cell(header: str) -> Column:
        return get("cells", array_position("headers", header).cast("int") - 1)

    rows = html_tables(directories).filter(col("table_pos") == 0)
    return rows.select(
        "page_id",
        "row_pos",
        *[get_cell(header).alias(name) for header, name in columns.items()],
    )


def city_urls(directories: DataFrame, sites: Sites = Sites()) -> DataFrame:
    """Return the crawl seeds: the cities on the latest directory pages, each with its search URL."""
    cities = first_table(
        get_latest_pages(directories), {"City": "city", "State": "state"}
    )
    url = fill_template(sites.ads_url, city=translate("city", " .", ""))
    return (
        cities.toDF(*_SEED_KEY, "city", "state")
        .filter(col("city") != "")
        .withColumn("seed_url", url)
    )


def _site_url(sites: Sites) -> Column:
    return regexp_extract_or_null(col("url"), sites.ads_url_pattern, 0)


def build_site_chains(results: DataFrame, sites: Sites = Sites()) -> DataFrame:
    """Return each site's latest result pages reachable through next-page links, with a 1-based ``page_no``.

    A next-page link is relative to the site's search URL. City names have no dots in that URL, so the site
    can be derived from a page's own URL, and each site is traversed once even if many seeds share it.
    """
    site_url = _site_url(sites)
    valid_card_count = size(filter_valid_records("cards"))
    results_with_counts = results.withColumns(
        {
            "accepted_cards": greatest(valid_card_count, lit(0)),
            "rejected_cards": zeroifnull(size("cards") - valid_card_count),
        }
    )
    url_columns = {"seed_url": site_url, "next_url": concat(site_url, "next_href")}
    return materialize(
        traverse_page_chains(
            get_latest_pages(results_with_counts.drop("cards")).withColumns(url_columns)
        )
    )


def _join_seeds_to_pages(
    seeds: DataFrame, results: DataFrame, sites: Sites
) -> tuple[DataFrame, HotKeys]:
    """Join each seed to its site's pages, and also return the hot ``seed_url`` keys. ``seeds`` is read once.

    A site may be skewed in either its page count or its seed count. Its chain is therefore split into chunks
    (``stretch``) to distribute the pages, and the seeds of each chunk are salted.
    """

    def materialize_seeds() -> tuple[DataFrame, HotKeys]:
        materialized = materialize(seeds)
        return materialized, HotKeys.of(materialized, ["seed_url"]).computed()

    (materialized_seeds, hot_sites), chains = run_concurrently(
        seeds.sparkSession, materialize_seeds, lambda: build_site_chains(results, sites)
    )
    pages = chains.withColumn("stretch", floor(col("page_no") / STRETCH_PAGES))
    chunks = pages.filter((col("page_no") == 1) | (col("page_no") % STRETCH_PAGES == 0))
    seed_chunks = salted_join(
        materialized_seeds,
        chunks.select("seed_url", "stretch"),
        ["seed_url"],
        _SEED_KEY,
        "inner",
        hot_sites,
    )
    return (
        salted_join(
            seed_chunks, pages, ["seed_url", "stretch"], _SEED_KEY, "inner", hot_sites
        ),
        hot_sites,
    )


def follow_page_links(
    seeds: DataFrame, results: DataFrame, sites: Sites = Sites()
) -> DataFrame:
    """Return one row per seed and result page in its chain. Seeds that share a URL each get the whole chain."""
    return _join_seeds_to_pages(seeds, results, sites)[0].select(
        *_SEED_KEY, "page_no", "city", "state", "page_id", "url"
    )


def select_ad_details(ad_pages: DataFrame) -> DataFrame:
    """Project parsed ad pages to the columns that are joined to cards."""
    return ad_pages.select(
        col("url").alias("ad_url"),
        col("fetched_at").alias("detail_fetched_at"),
        col("page_id").alias("detail_page_id"),
        *DETAILS,
    )


def get_latest_details(ad_pages: DataFrame) -> DataFrame:
    """Return the details on the latest page for each ``ad_url``, never mixing in values from an older fetch."""
    # Each column carries its own copy of the ordering key through the shuffle, so pack the details into one struct.
    fetches = ad_pages.select(
        "url", "fetched", *FETCH_ORDER, struct(*DETAILS).alias("details")
    )
    return select_ad_details(
        get_latest_pages(fetches).select("url", *FETCH_ORDER, "details.*")
    )


def join_ad_details(
    cards: DataFrame, details: DataFrame, salt_columns: Sequence[str] = CARD_KEY
) -> DataFrame:
    """Left join the output of ``get_latest_details`` to cards; a card without a stored page gets nulls.

    A promoted ad appears on most result pages and skews the join, so its cards are salted by ``salt_columns``.
    """
    return join_aggregated(cards, details, ["ad_url"], salt_columns)


def _get_linked_fetches(
    cards: DataFrame, fetches: DataFrame
) -> tuple[DataFrame, dict[str, int]]:
    """Return the card count and latest fetch per linked ``ad_url``, plus the ``wanted`` and ``all`` fetch counts."""
    observation = Observation()
    is_linked = col("cards") > 0
    links = (
        fetches.select(
            col("url").alias("ad_url"), struct(*FETCH_ORDER, "copy").alias("fetch")
        )
        .unionByName(cards.select("ad_url"), allowMissingColumns=True)
        .groupBy("ad_url")
        .agg(
            count_if(isnull("fetch")).alias("cards"),
            count("fetch").alias("all"),
            F.max("fetch").alias("fetch"),
        )
        .observe(
            observation,
            count_if(is_linked & isnotnull("fetch")).alias("wanted"),
            F.sum("all").alias("all"),
        )
    )
    return (
        materialize(
            links.filter(is_linked).select(
                "ad_url", "cards", "fetch.page_id", "fetch.copy"
            )
        ),
        observation.get,
    )


def _linked_details(
    cards: DataFrame, stored_ad_pages: DataFrame
) -> tuple[DataFrame, HotKeys]:
    """Return the latest details of the ads that ``cards`` link to, and the hot ``ad_url`` keys.

    ``stored_ad_pages`` is the unparsed table, with a ``copy`` column that distinguishes duplicate rows. The latest
    linked fetches are selected on narrow columns, so older, unlinked and duplicate ones need not be parsed.
    """
    fetches = stored_ad_pages.filter(isnotnull("html"))
    join_keys = ["page_id", "copy"]
    links, counts = _get_linked_fetches(cards, fetches)
    required_fetches = links.select(*join_keys).dropna()
    if counts["wanted"] <= MAX_BROADCAST_FETCHES:
        pages = page_records.parse_ad_pages(
            ensure_min_partitions(fetches).join(
                broadcast(required_fetches), join_keys, "left_semi"
            )
        )
    elif counts["wanted"] <= MAX_SHUFFLED_SHARE * counts["all"]:
        pages = page_records.parse_ad_pages(
            fetches.join(required_fetches, join_keys, "left_semi")
        )
    else:
        pages = page_records.parse_ad_pages(fetches).join(
            required_fetches, join_keys, "left_semi"
        )
    return select_ad_details(pages), HotKeys.of(links, ["ad_url"], "cards")


def assemble_ads(
    seeds: DataFrame,
    results: DataFrame,
    stored_ad_pages: DataFrame,
    sites: Sites = Sites(),
) -> DataFrame:
    """Build the raw ads: each valid card on each visited page with its details, numbered in crawl order from 0.

    Only the pages are sorted. An ad's ``row_id`` is the count of cards on earlier pages plus its position on its page.
    ``stored_ad_pages`` is the output of ``tables.read_with_copy_id``, and only the required pages are parsed.
    """
    (visits, hot_sites), page_key = _join_seeds_to_pages(seeds, results, sites), [
        "seed_url",
        "page_id",
    ]
    visits = visits.select(
        *_SEED_KEY, "page_no", "city", "state", *page_key, "accepted_cards"
    )

    def with_cards(visited_pages: DataFrame, cards: Column) -> DataFrame:
        pages = results.select(
            _site_url(sites).alias("seed_url"), "page_id", cards.alias("cards")
        )
        return salted_join(
            visited_pages, pages, page_key, _SEED_KEY, "inner", hot_sites
        )

    def get_ad_urls() -> DataFrame:
        return with_cards(visits, filter_valid_records("cards")["ad_url"]).select(
            explode("cards").alias("ad_url")
        )

    def build_numbered_cards() -> DataFrame:
        visits_with_offsets = with_running_total(
            visits, [], [*_SEED_KEY, "page_no"], col("accepted_cards")
        )
        return (
            with_cards(visits_with_offsets, filter_valid_records("cards"))
            .select(
                "city", "state", "before", posexplode("cards").alias("place", "card")
            )
            .select(
                (col("before") + col("place")).alias("row_id"),
                "city",
                "state",
                "card.*",
            )
        )

    spark = seeds.sparkSession
    cards, (details, hot_ads) = run_concurrently(
        spark,
        build_numbered_cards,
        lambda: _linked_details(get_ad_urls(), stored_ad_pages),
    )
    # Spark estimates the size of parsed pages from their compressed files, and would broadcast all ad text via the driver.
    return salted_join(
        cards, details, ["ad_url"], ["row_id"], hot=hot_ads, may_broadcast=False
    ).select(*EXTRACTED_ADS)


def crawl_coverage(
    seeds: DataFrame,
    results: DataFrame,
    stored_ad_pages: DataFrame,
    sites: Sites = Sites(),
) -> DataFrame:
    """For each seed, report the pages and cards reached, the cards rejected or missing details, and the ``stop_reason``.

    ``stored_ad_pages`` is the unparsed table, used only to check which URLs were fetched.
    """
    chains = build_site_chains(results, sites)
    totals = chains.groupBy("seed_url").agg(
        count("*").alias("pages"),
        F.sum("accepted_cards").alias("cards"),
        F.sum("rejected_cards").alias("rejected_cards"),
        max_by("next_url", "page_no").alias("url"),
    )
    # The last link either loops back or has no stored page; any other stored page would have extended the chain.
    chain_ends = totals.join(
        chains.select("seed_url", "url", lit(True).alias("loops")),
        ["seed_url", "url"],
        "left",
    )

    cards = chains.select("seed_url", "page_id").join(
        explode_listing_cards(results), "page_id"
    )
    fetch_counts = stored_ad_pages.groupBy(col("url").alias("ad_url")).agg(
        count("html").alias("fetches")
    )
    missing_details = (
        join_ad_details(cards, fetch_counts)
        .groupBy("seed_url")
        .agg(count_if(zeroifnull("fetches") == 0).alias("cards_without_detail"))
    )

    stop_reason = (
        when(col("pages").isNull(), "no_start")
        .when(col("url").isNull(), "last_page")
        .when(col("loops"), "loop")
        .otherwise("missing_page")
    )
    count_columns = ("pages", "cards", "rejected_cards", "cards_without_detail")
    return salted_join(
        seeds,
        chain_ends.join(missing_details, "seed_url", "left"),
        ["seed_url"],
        _SEED_KEY,
    ).select(
        *_SEED_KEY,
        "city",
        "state",
        *[zeroifnull(name).alias(name) for name in count_columns],
        stop_reason.alias("stop_reason"),
    )
