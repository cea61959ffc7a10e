"""Column expressions that parse an ad's price, posting time, model year and mileage."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_max,
    array_min,
    coalesce,
    isnan,
    left,
    length,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    regexp_replace,
    right,
    try_element_at,
    try_to_date,
    when,
)

from forecourt.functions.text import (
    build_trie_regex,
    regexp_extract_or_null,
    nested_literal,
    find_occurrences,
    strip,
)
from forecourt.rules import ORIGINAL_RULES, CleaningRules

_TIME_LENGTH = len("HH:mm")
_TIME_PATTERN = r"\A([0-9]{1,2}):([0-9]{2})\z"
_DATE_PART_PATTERNS = {
    "yyyy": "(?!0000)[0-9]{4}",
    "M": "(?:0?[1-9]|1[0-2])",
    "d": "(?:0?[1-9]|[12][0-9]|3[01])",
}


def clean_price(price: Column, rules: CleaningRules = ORIGINAL_RULES) -> Column:
    """Parse the digits of a price as a bigint; null if there are no digits or the value overflows."""
    if rules.drop_price_cents:
        price = regexp_replace(price, r"\.[0-9]{1,2}\z", "")
    return nullif(regexp_replace(price, "[^0-9]+", ""), lit("")).try_cast("bigint")


def extract_posting_time(timestamp: Column) -> Column:
    """Return the time-of-day suffix of a posting timestamp, without validating it."""
    return right(timestamp, lit(_TIME_LENGTH))


def parse_posting_date(
    timestamp: Column, rules: CleaningRules = ORIGINAL_RULES
) -> Column:
    """Parse the date of a posting timestamp with the first of ``rules.date_formats`` that yields a valid date."""
    date_text = strip(left(timestamp, length(timestamp) - _TIME_LENGTH))
    candidates = []
    for date_format in rules.date_formats:
        # Failed parses throw internally, which is slow, so prefilter with a regex for the format.
        date_regex = re.sub(
            "yyyy|M|d",
            lambda match: _DATE_PART_PATTERNS[match.group()],
            re.escape(date_format),
        )
        candidates.append(
            try_to_date(
                regexp_extract_or_null(date_text, rf"\A{date_regex}\z", 0), date_format
            )
        )
    return coalesce(*candidates)


def parse_hour_and_minute(time: Column) -> dict[str, Column]:
    """Parse ``H:mm`` or ``HH:mm`` into ``posting_hour`` and ``posting_min``, without a range check."""
    time_text = strip(time)
    return {
        "posting_hour": regexp_extract_or_null(time_text, _TIME_PATTERN, 1).cast("int"),
        "posting_min": regexp_extract_or_null(time_text, _TIME_PATTERN, 2).cast("int"),
    }


def null_if_too_long(text: Column, limit: int) -> Column:
    """Return ``text`` if it has fewer than ``limit`` characters, otherwise null."""
    return when(length(text) < limit, text)


def _abbreviated_year_map(rules: CleaningRules) -> dict[str, int]:
    return {f"{year % 100:02d}": year for year in rules.abbreviated_years}


def model_year_candidates(
    title: Column, body: Column, rules: CleaningRules = ORIGINAL_RULES
) -> list[Column]:
    """Return four model year candidates in priority order; each is null if it has no match.

    The title takes precedence over the body. Within each, the latest four-digit year takes precedence
    over the lowest two-digit abbreviation. Digits inside longer numbers also match.
    """
    abbreviations = _abbreviated_year_map(rules)
    year_lookup = nested_literal(abbreviations, "map<string, int>")
    candidates = []
    for text in (title, null_if_too_long(body, rules.year_body_limit)):
        candidates.append(
            array_max(find_occurrences(text, map(str, rules.full_years))).cast("int")
        )
        candidates.append(
            try_element_at(
                year_lookup, array_min(find_occurrences(text, abbreviations))
            )
        )
    return candidates


def extract_model_year(
    title: Column, body: Column, rules: CleaningRules = ORIGINAL_RULES
) -> Column:
    """Return the first non-null value of ``model_year_candidates``."""
    return coalesce(*model_year_candidates(title, body, rules))


def has_model_year(
    title: Column, body: Column, rules: CleaningRules = ORIGINAL_RULES
) -> Column:
    """Check whether ``extract_model_year`` would find a year. Stops at the first match, so it is a cheap filter."""
    pattern = build_trie_regex(
        [*map(str, rules.full_years), *_abbreviated_year_map(rules)]
    )
    has_match = title.rlike(pattern) | null_if_too_long(
        body, rules.year_body_limit
    ).rlike(pattern)
    return coalesce(has_match, lit(False))


def nan_to_null(number: Column) -> Column:
    """Replace NaN with null. Spark orders NaN above every number, so apply this before any comparison."""
    return when(~isnan(number), number)


def clean_odometer(odometer: Column, rules: CleaningRules = ORIGINAL_RULES) -> Column:
    """Return the seller's odometer reading, or null if it is missing or too small to be a value in miles."""
    return when(nan_to_null(odometer) >= rules.min_odometer, odometer)


def extract_mileage(body: Column, rules: CleaningRules = ORIGINAL_RULES) -> Column:
    """Extract the smallest mileage written in thousands, such as ``85k`` or ``105 K``, from a short ad body."""
    thousands_pattern = f"({build_trie_regex(map(str, rules.thousands_of_miles))}) ?k"
    pattern = (
        f"(?<![0-9])0*{thousands_pattern}"
        if rules.whole_mileage_numbers
        else f"(?={thousands_pattern})"
    )
    text = lower(null_if_too_long(body, rules.short_body_limit))
    matches = regexp_extract_all(text, lit(f"(?=[0-9]){pattern}"))
    return array_min(matches.cast("array<double>")) * 1000
