"""The cleaning stage: convert raw ads to typed ads and fill missing values from their free text."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat_ws, lower, translate, when

from forecourt.functions import fields
from forecourt.functions.text import lookup_first_phrase, strip
from forecourt.operators.catalog import Catalog
from forecourt.operators.reposts import CRAWL_ORDER, first_of_reposts, with_fingerprint
from forecourt.operators.vehicles import with_vehicle
from forecourt.rules import ORIGINAL_RULES, CleaningRules
from forecourt.schemas import CLEANED_ADS


def extract_year(ads: DataFrame, rules: CleaningRules = ORIGINAL_RULES) -> DataFrame:
    """Add the model ``year`` and its ``tier``, the 1-based index of the first non-null ``model_year_candidates`` entry."""
    candidates = fields.model_year_candidates(col("title"), col("body"), rules)
    tiers = [
        when(candidate.isNotNull(), tier)
        for tier, candidate in enumerate(candidates, start=1)
    ]
    return ads.withColumns({"year": coalesce(*candidates), "tier": coalesce(*tiers)})


def drop_unknown_year(
    ads: DataFrame, rules: CleaningRules = ORIGINAL_RULES
) -> DataFrame:
    """Drop ads that do not mention a model year, since they are rarely about a vehicle."""
    return ads.filter(fields.has_model_year(col("title"), col("body"), rules))


def recover_odometer(
    ads: DataFrame, rules: CleaningRules = ORIGINAL_RULES
) -> DataFrame:
    """Replace a missing or implausible ``odometer`` with the mileage in the body, and add its ``source``."""
    field_value = fields.clean_odometer(col("odometer"), rules)
    odometer = coalesce(field_value, fields.extract_mileage(col("body"), rules))
    source = when(field_value.isNotNull(), "field").otherwise("body")
    return ads.withColumns({"odometer": odometer, "source": source}).withColumn(
        "source", when(col("odometer").isNotNull(), col("source"))
    )


def trimmed_category(name: str) -> Column:
    """Return the seller-provided category value with the page's surrounding whitespace removed."""
    value = strip(col(name))
    return translate(value, "\xa0", " ") if name == "condition" else value


def keyword_text(rules: CleaningRules = ORIGINAL_RULES) -> Column:
    """Return the lowercase text to search for keywords: the title, plus the body if it is short enough."""
    return lower(
        concat_ws(
            "\n", "title", fields.null_if_too_long(col("body"), rules.short_body_limit)
        )
    )


def fill_categories(ads: DataFrame, rules: CleaningRules = ORIGINAL_RULES) -> DataFrame:
    """Fill null categories from keyword matches. Seller-provided values always take precedence."""
    text = col("_keyword_text")
    filled_columns = {
        name: coalesce(trimmed_category(name), lookup_first_phrase(text, phrases))
        for name, phrases in rules.keywords.items()
    }
    return (
        ads.withColumn("_keyword_text", keyword_text(rules))
        .withColumns(filled_columns)
        .drop("_keyword_text")
    )


def clean_values(
    ads: DataFrame, catalog: Catalog, rules: CleaningRules = ORIGINAL_RULES
) -> DataFrame:
    """Clean each ad independently without dropping any rows. Extra columns pass through unchanged."""
    typed_ads = ads.withColumns(
        {
            "price": fields.clean_price(col("price"), rules),
            "date": fields.parse_posting_date(col("date"), rules),
            "time": fields.extract_posting_time(col("date")),
            "year": fields.extract_model_year(col("title"), col("body"), rules),
        }
    )
    filled_ads = fill_categories(
        recover_odometer(typed_ads, rules).drop("source"), rules
    )
    return with_vehicle(filled_ads, catalog, rules)


def clean_postings(
    ads: DataFrame, catalog: Catalog, rules: CleaningRules = ORIGINAL_RULES
) -> DataFrame:
    """Return the cleaned ads that have a model year, including reposts, each with its raw fingerprint.

    Reposts have the same text and therefore the same year, so the filter can run before deduplication.
    """
    return clean_values(with_fingerprint(drop_unknown_year(ads, rules)), catalog, rules)


def clean_listings(
    ads: DataFrame,
    catalog: Catalog,
    rules: CleaningRules = ORIGINAL_RULES,
    order: Sequence[str] = CRAWL_ORDER,
) -> DataFrame:
    """Clean and deduplicate the ads that have a model year, keeping each ad's first posting by the ``order`` columns.

    Values are cleaned before the only shuffle, so text columns are not shuffled unless the consumer selects them.
    """
    deduplicated = first_of_reposts(clean_postings(ads, catalog, rules), order)
    return deduplicated.select(
        *[name for name in order if name not in CLEANED_ADS], *CLEANED_ADS
    )
