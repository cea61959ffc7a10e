"""Audit reports on how the cleaning rules affect the ads.

Each report derives a few small values per raw ad before deduplicating reposts, so that its one
large shuffle carries fingerprints and flags but no text.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    equal_null,
    inline,
    isnull,
    lit,
    lower,
    struct,
    try_divide,
    when,
)

from forecourt.features import features_except
from forecourt.functions.fields import clean_price, has_model_year, clean_odometer
from forecourt.functions.text import lookup_first_phrase
from forecourt.operators import cleaning
from forecourt.operators.catalog import Catalog
from forecourt.operators.profiling import all_not_null
from forecourt.operators.reports import labelled_rows, summarize
from forecourt.operators.reposts import FINGERPRINT, first_of_reposts, with_fingerprint
from forecourt.operators.vehicles import match_vehicle, validate_vehicle, with_vehicle
from forecourt.rules import CORRECTED_RULES, ORIGINAL_RULES, CleaningRules

CORRECTED_COLUMNS = ("price", "date", "odometer", "make", "model", "size", "condition")
_CORE_ATTRIBUTES = ("condition", "cylinders", "drive", "size", "type")


def daily_quality(ads: DataFrame, rules: CleaningRules = ORIGINAL_RULES) -> DataFrame:
    """Count raw ads and their missing fields per load date and state. ``ads`` may be a streaming DataFrame."""
    return ads.groupBy(col("loaded_at").cast("date").alias("load_day"), "state").agg(
        count("*").alias("ads"),
        count_if(clean_price(col("price"), rules).isNull()).alias("no_price"),
        count_if(col("body").isNull()).alias("no_body"),
        count_if(~has_model_year(col("title"), col("body"), rules)).alias("no_year"),
        count_if(coalesce(*_CORE_ATTRIBUTES).isNull()).alias("no_attributes"),
    )


def cleaning_funnel(
    ads: DataFrame, catalog: Catalog, rules: CleaningRules = ORIGINAL_RULES
) -> DataFrame:
    """Count raw, dropped and cleaned ads per state, and the cleaned ads that have a vehicle or every feature."""
    has_year = col("has_year")
    distinct_ads = (
        cleaning.clean_values(with_fingerprint(ads), catalog, rules)
        .groupBy(
            FINGERPRINT,
            "state",
            has_model_year(col("title"), col("body"), rules).alias("has_year"),
            col("make").isNotNull().alias("has_vehicle"),
            all_not_null(features_except("year")).alias("has_rest"),
        )
        .agg(count("*").alias("postings"))
    )
    return distinct_ads.groupBy("state").agg(
        F.sum("postings").alias("ads"),
        F.sum(col("postings") - 1).alias("reposts"),
        count_if(~has_year).alias("no_year"),
        count_if(has_year).alias("cleaned"),
        count_if(has_year & col("has_vehicle")).alias("with_vehicle"),
        count_if(has_year & col("has_rest")).alias("complete"),
    )


def text_recovery_yield(
    ads: DataFrame, rules: CleaningRules = ORIGINAL_RULES
) -> DataFrame:
    """For each attribute, count the cleaned ads where it was provided, recovered from text, or is still missing."""
    raw_values = {
        "odometer": clean_odometer(col("odometer"), rules),
        **{name: col(name) for name in rules.keywords},
    }
    given_flags = {
        f"given_{name}": value.isNotNull() for name, value in raw_values.items()
    }
    flagged_ads = with_fingerprint(cleaning.drop_unknown_year(ads, rules)).withColumns(
        given_flags
    )
    filled_ads = cleaning.fill_categories(
        cleaning.recover_odometer(flagged_ads, rules), rules
    )
    flags = filled_ads.select(
        FINGERPRINT,
        *given_flags,
        *[isnull(name).alias(f"missing_{name}") for name in raw_values],
    )

    def build_counts(name: str) -> dict[str, Column]:
        given_count = count_if(f"given_{name}")
        missing_count = count_if(f"missing_{name}")
        return {
            "given": given_count,
            "recovered": count("*") - given_count - missing_count,
            "missing": missing_count,
        }

    report = summarize(
        flags.distinct(),
        "column_name",
        {name: build_counts(name) for name in raw_values},
    )
    return report.withColumn(
        "recovery_rate", try_divide("recovered", col("recovered") + col("missing"))
    )


def keyword_rule_accuracy(
    ads: DataFrame, rules: CleaningRules = ORIGINAL_RULES
) -> DataFrame:
    """Measure keyword rule accuracy per category and predicted value, using seller-provided values as ground truth."""

    def build_comparison(name: str) -> dict[str, Column]:
        actual = lower(cleaning.trimmed_category(name))
        predicted = when(
            col(name).isNotNull(),
            lookup_first_phrase(col("text"), rules.keywords[name]),
        )
        return {"guess": predicted, "truth": actual}

    comparisons = F.filter(
        labelled_rows(
            "column_name", {name: build_comparison(name) for name in rules.keywords}
        ),
        lambda row: row["guess"].isNotNull() & (row["truth"] != ""),
    )
    return (
        with_fingerprint(ads)
        .withColumn("text", cleaning.keyword_text(rules))
        .select(FINGERPRINT, inline(comparisons))
        .distinct()
        .groupBy("column_name", "guess")
        .agg(
            count("*").alias("ads"),
            count_if(col("truth") == col("guess")).alias("correct"),
        )
        .withColumn("accuracy", col("correct") / col("ads"))
    )


class _CachingCatalog(NamedTuple):
    """Catalog wrapper that caches matches in the ads' ``mentions`` column and skips the search if ``reuse`` is set."""

    catalog: Catalog
    reuse: bool

    def with_mentions(self, ads: DataFrame, title: Column, body: Column) -> DataFrame:
        return (
            ads
            if self.reuse
            else self.catalog.with_mentions(ads.drop("mentions"), title, body)
        )

    def with_listed(self, ads: DataFrame, make: str, model: str) -> DataFrame:
        return self.catalog.with_listed(ads, make, model)


def _search_text_rules(rules: CleaningRules) -> tuple:
    """Return the rules that determine the text ``match_vehicle`` searches for catalog names."""
    return rules.short_body_limit, list(rules.respellings.items())


def rule_correction_impact(
    ads: DataFrame,
    catalog: Catalog,
    before: CleaningRules = ORIGINAL_RULES,
    after: CleaningRules = CORRECTED_RULES,
    columns: tuple[str, ...] = CORRECTED_COLUMNS,
) -> DataFrame:
    """For each column, count how the values of ads cleaned with ``before`` would change with ``after``.

    Both rule sets are applied to each row in one pass, so the two results need no join. The catalog name search
    is the most expensive step, and runs only once if both rule sets search the same text.
    """
    raw_columns = [
        name for name in ads.columns if name not in ("row_id", "title", "body")
    ]
    ads_with_raw = ads.withColumns({"raw": struct(*raw_columns), "mentions": lit(None)})
    baseline = cleaning.clean_postings(
        ads_with_raw, _CachingCatalog(catalog, reuse=False), before
    )
    restored = baseline.select(
        FINGERPRINT,
        "row_id",
        "title",
        "body",
        "mentions",
        "raw.*",
        struct(*columns).alias("old"),
    )

    def classify_change(name: str) -> Column:
        old_value = col(f"old.{name}")
        new_value = col(name)
        return (
            when(old_value.eqNullSafe(new_value), "unchanged")
            .when(old_value.isNull(), "gained")
            .when(new_value.isNull(), "lost")
            .otherwise("changed")
        )

    same_search_text = _search_text_rules(before) == _search_text_rules(after)
    recleaned = cleaning.clean_values(
        restored, _CachingCatalog(catalog, reuse=same_search_text), after
    )
    changes = recleaned.select(
        FINGERPRINT, "row_id", *[classify_change(name).alias(name) for name in columns]
    )
    change_types = ("unchanged", "changed", "gained", "lost")
    counts = {
        name: {change: count_if(col(name) == change) for change in change_types}
        for name in columns
    }
    return summarize(first_of_reposts(changes), "column_name", counts)


def vehicle_match_losses(
    ads: DataFrame, catalog: Catalog, rules: CleaningRules = ORIGINAL_RULES
) -> DataFrame:
    """Count cleaned ads without a valid vehicle, grouped by matched make, matched model and failure ``reason``.

    Large counts show which alias or catalog entry is worth adding.
    """
    matched = match_vehicle(
        with_fingerprint(cleaning.drop_unknown_year(ads, rules)), catalog, rules
    )
    reason = (
        when(col("matched_make").isNull(), "no_make")
        .when(col("matched_model").isNull(), "no_model")
        .otherwise("pair_rejected")
    )
    return (
        validate_vehicle(matched, catalog, rules)
        # Filter on an aggregate so that predicate pushdown does not evaluate the match twice for every ad.
        .groupBy(FINGERPRINT, "matched_make", "matched_model")
        .agg(count("make").alias("validated"))
        .filter(col("validated") == 0)
        .groupBy("matched_make", "matched_model", reason.alias("reason"))
        .agg(count("*").alias("ads"))
    )


def catalog_update_impact(
    ads: DataFrame,
    old_catalog: Catalog,
    new_catalog: Catalog,
    rules: CleaningRules = ORIGINAL_RULES,
) -> DataFrame:
    """Count cleaned ads whose vehicle would change with a new catalog, grouped by old and new vehicle."""
    postings = with_fingerprint(cleaning.drop_unknown_year(ads, rules))
    for version, catalog in {"old": old_catalog, "new": new_catalog}.items():
        renames = {name: f"{version}_{name}" for name in ("make", "model")}
        postings = with_vehicle(postings, catalog, rules).withColumnsRenamed(renames)
    vehicle_columns = ["old_make", "old_model", "new_make", "new_model"]
    is_unchanged = equal_null("old_make", "new_make") & equal_null(
        "old_model", "new_model"
    )
    grouped = (
        postings.select(FINGERPRINT, *vehicle_columns)
        .distinct()
        .groupBy(*vehicle_columns)
    )
    return grouped.agg(count_if(~is_unchanged).alias("ads")).filter(col("ads") > 0)
