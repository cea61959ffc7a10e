"""Match each ad to a vehicle make and model.

All matching is literal substring search on lowercased text, without word boundaries. When several
names match, precedence follows rule order and catalog order, never position in the text.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    lower,
    replace,
    struct,
    when,
)

from forecourt.functions.fields import null_if_too_long
from forecourt.functions.text import lookup_first_phrase
from forecourt.operators.catalog import Catalog
from forecourt.rules import ORIGINAL_RULES, CleaningRules


def _text_struct(title: Column, short_body: Column) -> Column:
    return struct(title.alias("title"), short_body.alias("body"))


def _apply_respellings(
    title: Column, short_body: Column, rules: CleaningRules
) -> Column:
    """Apply the first respelling that matches the title or short body; return null if none matches."""
    candidates = []
    for informal, formal in rules.respellings.items():
        old, new = lit(informal), lit(formal)
        body = null_if_too_long(replace(short_body, old, new), rules.short_body_limit)
        candidates.append(
            when(
                title.contains(old), _text_struct(replace(title, old, new), short_body)
            )
        )
        candidates.append(when(short_body.contains(old), _text_struct(title, body)))
    return coalesce(*candidates) if candidates else _text_struct(title, short_body)


def _first_mention(predicate: Callable[[Column], Column]) -> Column:
    return array_min(F.filter("mentions", predicate))


def _contains_with_trailing_space(body: Column, name: Column) -> Column:
    return body.contains(concat(name, lit(" ")))


def _is_searchable_model(model: Column, rules: CleaningRules) -> Column:
    return model.isNotNull() & ~model.isin(*rules.ambiguous_models)


def _match_make(
    title: Column, short_body: Column, full_text: Column, rules: CleaningRules
) -> Column:
    def is_in_text(mention: Column) -> Column:
        return title.contains(mention["name"]) | _contains_with_trailing_space(
            short_body, mention["name"]
        )

    return coalesce(
        lookup_first_phrase(title, rules.title_makes),
        lookup_first_phrase(full_text, rules.make_nicknames),
        _first_mention(lambda mention: mention["model"].isNull() & is_in_text(mention))[
            "make"
        ],
        lookup_first_phrase(full_text, rules.weak_make_nicknames),
        _first_mention(
            lambda mention: _is_searchable_model(mention["model"], rules)
            & is_in_text(mention)
        )["make"],
    )


def _match_model(
    title: Column, full_text: Column, search_text: Column, rules: CleaningRules
) -> Column:
    def cooccurs_with_make(mention: Column) -> Column:
        """Check that the model appears in the same field as its make. The title takes precedence."""
        name, make = mention["name"], mention["make_name"]
        in_body = search_text["body"].contains(make) & _contains_with_trailing_space(
            search_text["body"], name
        )
        found = when(
            search_text["title"].contains(make), search_text["title"].contains(name)
        ).otherwise(in_body)
        return _is_searchable_model(mention["model"], rules) & found

    return coalesce(
        lookup_first_phrase(title, rules.title_models),
        lookup_first_phrase(full_text, rules.numbered_models),
        _first_mention(cooccurs_with_make)["model"],
    )


def match_vehicle(
    ads: DataFrame, catalog: Catalog, rules: CleaningRules = ORIGINAL_RULES
) -> DataFrame:
    """Add ``matched_make`` and ``matched_model``. They are matched independently and may not form a valid pair."""
    title = col("_title")
    short_body = col("_short_body")
    full_text = col("_whole_text")
    normalized_ads = (
        ads.withColumns(
            {"_title": coalesce(lower("title"), lit("")), "_body": lower("body")}
        )
        .withColumns(
            {
                "_short_body": null_if_too_long(col("_body"), rules.short_body_limit),
                "_whole_text": concat_ws("\n", title, "_body"),
            }
        )
        .withColumn("_respelled", _apply_respellings(title, short_body, rules))
        .withColumn(
            "_searched", coalesce("_respelled", _text_struct(title, short_body))
        )
    )
    # Collect all candidate names in a single scan, so the rules only need to evaluate those few.
    titles = concat_ws("\n", title, "_respelled.title")
    bodies = concat_ws("\n", short_body, "_respelled.body")
    return catalog.with_mentions(normalized_ads, titles, bodies).select(
        *ads.columns,
        _match_make(title, short_body, full_text, rules).alias("matched_make"),
        _match_model(title, full_text, col("_searched"), rules).alias("matched_model"),
    )


def validate_vehicle(
    matched: DataFrame, catalog: Catalog, rules: CleaningRules = ORIGINAL_RULES
) -> DataFrame:
    """Add ``make`` and ``model``: the matched pair if it exists in the catalog, otherwise both null."""
    is_valid = col("listed")
    if not rules.accept_ambiguous_models:
        is_valid &= _is_searchable_model(col("matched_model"), rules)
    return (
        catalog.with_listed(matched, "matched_make", "matched_model")
        .withColumns(
            {name: when(is_valid, col(f"matched_{name}")) for name in ("make", "model")}
        )
        .drop("listed")
    )


def with_vehicle(
    ads: DataFrame, catalog: Catalog, rules: CleaningRules = ORIGINAL_RULES
) -> DataFrame:
    """Add the validated ``make`` and ``model``."""
    matched = match_vehicle(ads, catalog, rules)
    return validate_vehicle(matched, catalog, rules).drop(
        "matched_make", "matched_model"
    )
