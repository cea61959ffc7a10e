"""Parse records from each type of stored page.

Each ``parse_*`` function returns one row per stored page, with the page's records in an array. Invalid
records stay in the array with a reject ``reason``, so a single parse feeds both extraction and
quarantine, and a bad record does not affect the others.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    flatten,
    get,
    inline,
    isnotnull,
    lit,
    nullif,
    replace,
    size,
    struct,
    transform,
    translate,
    when,
)

from forecourt.functions.text import (
    regexp_extract_or_null,
    strip,
    strip_start,
    strip_footnotes,
)
from forecourt.operators.ordering import last_per_key
from forecourt.sites import Sites
from forecourt.sources.pages import (
    Attribute,
    AllMatches,
    FirstMatch,
    LabelledMatches,
    Text,
    scan_pages,
)

# Maps ad page labels to column names. A span is assigned to the first label that it contains.
ATTRIBUTE_LABELS = {
    "condition:": "condition",
    "cylinders:": "cylinders",
    "drive:": "drive",
    "fuel:": "fuel",
    "odometer:": "odometer",
    "size:": "size",
    "title status:": "title_status",
    "transmission:": "transmission",
    "type:": "type",
    "paint color:": "color",
}
ATTRIBUTES = tuple(ATTRIBUTE_LABELS.values())
DETAILS = ("body", *ATTRIBUTES)
BOILERPLATE = "QR Code Link to This Post"

_DIRECTORY_PAGE_LAYOUT = {
    "tables": AllMatches(
        "table[class*='wikitable sortable']",
        {"headers": AllMatches("th"), "rows": AllMatches("tr", AllMatches("td"))},
    )
}
_CARD_LAYOUT = {
    "date": FirstMatch("time.result-date", Attribute("datetime")),
    "link": FirstMatch(
        "a.result-title.hdrlnk", {"text": Text(), "href": Attribute("href")}
    ),
    "price": FirstMatch("span.result-price"),
    "hood": FirstMatch("span.result-hood"),
}
_RESULT_PAGE_LAYOUT = {
    "cards": FirstMatch("ul.rows", AllMatches("li", _CARD_LAYOUT)),
    "next_href": FirstMatch("a.button.next", Attribute("href")),
}
_AD_PAGE_LAYOUT = {
    "body": FirstMatch("section#postingbody"),
    "removed": FirstMatch("div.removed", Attribute("class")),
    "spans": LabelledMatches("span", ATTRIBUTE_LABELS),
}
_MENU_PAGE_LAYOUT = {
    "makes": FirstMatch(
        "select#mnuMake",
        AllMatches("option", {"name": Text(), "selected": Attribute("selected")}),
    ),
    "models": FirstMatch("select#mnuModel", AllMatches("option")),
}
_FUEL_PAGE_LAYOUT = {
    "table": FirstMatch(
        "table.cars.display.responsive.stickyHeader",
        {
            "rows": AllMatches(
                "tr.ymm-row",
                {"link": FirstMatch("a"), "config": FirstMatch("span.config")},
            ),
            "figures": AllMatches("td.mpg-comb"),
        },
    )
}

FETCH_ORDER = ("fetched_at", "page_id")


def get_latest_pages(parsed_df: DataFrame) -> DataFrame:
    """Return the latest successful fetch for each URL, breaking ties by the highest ``page_id``."""
    return last_per_key(parsed_df.filter("fetched"), ["url"], FETCH_ORDER)


def filter_valid_records(records: str | Column) -> Column:
    """Filter a page's array of records to those with no reject reason."""
    return F.filter(records, lambda record: record["reason"].isNull())


def parse_directory_pages(pages: DataFrame, sites: Sites = Sites()) -> DataFrame:
    """Parse the ``headers`` of each sortable table and their combined ``rows``, which is null if there are no tables."""

    def clean_text(text: Column) -> Column:
        return strip_footnotes(text, sites.footnote)

    def parse_table_rows(table: Column, table_pos: Column) -> Column:
        def parse_row(cells: Column, row_pos: Column) -> Column:
            data_cells = (
                F.filter(cells, lambda cell: ~cell.contains(sites.metric_unit))
                if sites.metric_unit
                else cells
            )
            return struct(
                table_pos.alias("table_pos"),
                row_pos.alias("pos"),
                transform(data_cells, clean_text).alias("cells"),
                when(size(data_cells) > size(table["headers"]), "too_many_cells").alias(
                    "reason"
                ),
            )

        return transform(F.slice(table["rows"], 2, size(table["rows"])), parse_row)

    columns = {
        "headers": transform(
            "tables", lambda table: transform(table["headers"], clean_text)
        ),
        "rows": when(
            size("tables") > 0, flatten(transform("tables", parse_table_rows))
        ),
    }
    return scan_pages(pages, _DIRECTORY_PAGE_LAYOUT).withColumns(columns).drop("tables")


def html_tables(directory_pages: DataFrame) -> DataFrame:
    """Explode parsed directory pages into their valid table rows, padding cells with nulls to match the headers."""
    rows_df = directory_pages.select(
        "page_id", "headers", inline(filter_valid_records("rows"))
    )
    headers = get("headers", "table_pos")
    return rows_df.select(
        "page_id",
        "table_pos",
        col("pos").alias("row_pos"),
        headers.alias("headers"),
        transform(headers, lambda _, index: get("cells", index)).alias("cells"),
    )


def parse_result_pages(pages: DataFrame) -> DataFrame:
    """Parse search result pages into ``cards`` (null if there is no result list) and ``next_href``."""

    def parse_card(raw_card: Column, pos: Column) -> Column:
        link = raw_card["link"]
        reason = (
            when(raw_card["date"].isNull(), "no_time")
            .when(link.isNull(), "no_title")
            .when(coalesce(link["href"], lit("")) == "", "no_link")
        )
        return struct(
            pos.alias("pos"),
            raw_card["date"].alias("date"),
            link["text"].alias("title"),
            link["href"].alias("ad_url"),
            translate(raw_card["price"], "$", "").alias("price"),
            translate(raw_card["hood"], "()", "").alias("alt_loc"),
            reason.alias("reason"),
        )

    return scan_pages(pages, _RESULT_PAGE_LAYOUT).withColumns(
        {
            "cards": transform("cards", parse_card),
            "next_href": nullif("next_href", lit("")),
        }
    )


def explode_listing_cards(result_pages: DataFrame) -> DataFrame:
    """Explode parsed result pages into one row per valid card."""
    cards_df = result_pages.select("page_id", inline(filter_valid_records("cards")))
    return cards_df.drop("reason").withColumnRenamed("pos", "card_pos")


def parse_ad_pages(pages: DataFrame) -> DataFrame:
    """Parse ad pages into the seller's ``body`` text, the ``ATTRIBUTES`` and a ``removed`` flag.

    Each attribute is the text of its last matching span with the label removed. The space after the label is kept.
    """
    columns = {
        "body": strip_start(replace("body", lit(BOILERPLATE))),
        "removed": isnotnull("removed"),
        **{
            name: replace(strip(col("spans")[name]), lit(label))
            for label, name in ATTRIBUTE_LABELS.items()
        },
    }
    return scan_pages(pages, _AD_PAGE_LAYOUT).withColumns(columns).drop("spans")


def parse_menu_pages(pages: DataFrame) -> DataFrame:
    """Parse menu pages into the selected ``make`` and ``make_pos`` (both null if none is selected) and ``models``.

    Option 0 of either menu is a placeholder.
    """
    selected_flags = transform("makes", lambda option: option["selected"].isNotNull())
    selected_pos = array_position(selected_flags, True).cast("int") - 1
    return (
        scan_pages(pages, _MENU_PAGE_LAYOUT)
        .withColumns(
            {
                "make_pos": when(selected_pos > 0, selected_pos),
                "models": transform("models", strip),
            }
        )
        .withColumn("make", strip(get("makes.name", "make_pos")))
        .drop("makes")
    )


def mpg_at_position(figures: Column, pos: Column, unknown_mpg: int | None) -> Column:
    """Return the MPG of the vehicle at index ``pos``. MPG figures are in separate table rows, in vehicle order."""
    mpg_text = get(figures, pos)
    mpg = regexp_extract_or_null(strip(mpg_text), r"\A[0-9]{1,9}\z", 0).cast("int")
    return when(mpg_text.isNull(), unknown_mpg).otherwise(mpg)


def parse_fuel_pages(pages: DataFrame, sites: Sites = Sites()) -> DataFrame:
    """Parse fuel-economy pages into ``vehicles``, which is null if the result table is missing."""

    def parse_vehicle(row: Column, pos: Column) -> Column:
        return struct(
            pos.alias("pos"),
            regexp_extract_or_null(row["link"], r"\A[0-9]{4}", 0)
            .cast("int")
            .alias("year"),
            row["config"].alias("config"),
            mpg_at_position(col("table.figures"), pos, sites.unknown_mpg).alias("mpg"),
            when(row["link"].isNull(), "no_link")
            .when(row["config"].isNull(), "no_config")
            .alias("reason"),
        )

    parsed_df = scan_pages(pages, _FUEL_PAGE_LAYOUT)
    return parsed_df.withColumn(
        "vehicles", transform("table.rows", parse_vehicle)
    ).drop("table")


def explode_fuel_economy_rows(fuel_pages: DataFrame) -> DataFrame:
    """Explode parsed fuel-economy pages into one row per valid vehicle."""
    vehicles_df = fuel_pages.select("page_id", inline(filter_valid_records("vehicles")))
    return vehicles_df.drop("reason").withColumnRenamed("pos", "row_pos")


def _page_level_reject(reason: Column) -> Column:
    return array(
        struct(lit(-1).alias("table_pos"), lit(-1).alias("pos"), reason.alias("reason"))
    )


def get_rejects(parsed_df: DataFrame, source: str, records_col: str) -> DataFrame:
    """Return rejected pages and records as ``source``, ``page_id``, ``table_pos``, ``pos`` and ``reason``.

    ``pos`` is -1 when the whole page is rejected. ``table_pos`` is -1 for everything except directory table rows.
    """
    has_table_pos = (
        "table_pos" in parsed_df.schema[records_col].dataType.elementType.names
    )

    def get_record_status(record: Column) -> Column:
        table_pos = record["table_pos"] if has_table_pos else lit(-1)
        return struct(
            table_pos.alias("table_pos"),
            record["pos"].alias("pos"),
            record["reason"].alias("reason"),
        )

    page_reject = _page_level_reject(
        when(col("fetched"), "no_content").otherwise("fetch_failed")
    )
    statuses = transform(records_col, get_record_status)
    status_df = parsed_df.select(
        lit(source).alias("source"), "page_id", inline(coalesce(statuses, page_reject))
    )
    return status_df.filter(col("reason").isNotNull())


def get_failed_fetches(pages: DataFrame, source: str) -> DataFrame:
    """Return failed fetches in the ``get_rejects`` schema, deduplicated by ``page_id``.

    Intended for unparsed pages whose fields are all optional.
    """
    failed_df = pages.filter(col("html").isNull()).select("page_id").distinct()
    return failed_df.select(
        lit(source).alias("source"),
        "page_id",
        inline(_page_level_reject(lit("fetch_failed"))),
    )
