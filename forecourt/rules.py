"""Keyword mappings and thresholds for cleaning vehicle ads.

This module is configuration only. To customize the rules, pass a modified copy (``dataclasses.replace``)
of ``ORIGINAL_RULES`` or ``CORRECTED_RULES`` to the cleaning operators.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

# Maps lowercase phrases to canonical values. Earlier entries take precedence.
Phrases = Mapping[str, str]


def _identity_map(*words: str) -> dict[str, str]:
    return {word: word for word in words}


@dataclass(frozen=True)
class CleaningRules:
    """Cleaning-stage configuration for matching ad text and parsing prices and dates."""

    # Phrases used to fill each categorical column when the seller left it blank.
    keywords: Mapping[str, Phrases]
    # Longer bodies are mostly dealer boilerplate that names other vehicles, so most rules skip them.
    short_body_limit: int
    year_body_limit: int
    # Model years recognized in four-digit and in two-digit form.
    full_years: Sequence[int]
    abbreviated_years: Sequence[int]
    # Lower readings are treated as typos; the body may then state the mileage in thousands.
    min_odometer: int
    thousands_of_miles: Sequence[int]
    whole_mileage_numbers: bool
    drop_price_cents: bool
    # Spark datetime patterns made of yyyy, M and d; the first that yields a valid date is used.
    date_formats: Sequence[str]
    # Make aliases, matched before the catalog lookup or (weak nicknames) as a fallback after it.
    title_makes: Phrases
    make_nicknames: Phrases
    weak_make_nicknames: Phrases
    # Model aliases, matched before the catalog lookup.
    title_models: Phrases
    numbered_models: Phrases
    # Maps informal names to their catalog spelling for model matching.
    respellings: Phrases
    # Model names that occur in almost any text and are therefore excluded from the search.
    ambiguous_models: Sequence[str]
    accept_ambiguous_models: bool


ORIGINAL_RULES = CleaningRules(
    keywords={
        "type": {
            "minivan": "mini-van",
            "mini van": "mini-van",
            **_identity_map(
                "suv", "mini-van", "convertible", "hatchback", "truck", "wagon", "sedan"
            ),
            **_identity_map(
                "van", "pickup", "coupe", "offroad", "bus", "saloon", "estate"
            ),
        },
        "size": _identity_map(
            "compact",
            "full-size",
            "mid-size",
            "sub-compact",
            "small family car",
            "supermini",
        ),
        "drive": _identity_map("fwd", "4wd", "rwd"),
        "transmission": _identity_map("automatic", "manual"),
        "cylinders": {
            f"{count} {unit}": f"{count} cylinders"
            for unit in ("cylinders", "cyl")
            for count in (4, 6, 8, 10, 5, 12, 3)
        },
        "fuel": _identity_map("diesel", "hybrid", "electric", "petrol", "gas"),
        "condition": {
            "like new condition": "like new",
            "excellent condition": "excellent",
            "good condition": "good",
            "fair condition": "fair",
            "new condition": "new",
            "as new condition": "as new",
            "salvage": "salvage",
        },
        "title_status": _identity_map(
            "clean", "salvage", "rebuilt", "lien", "parts only", "missing"
        ),
    },
    short_body_limit=500,
    year_body_limit=1000,
    full_years=range(1951, 2022),
    abbreviated_years=range(1970, 2021),
    min_odometer=301,
    thousands_of_miles=range(10, 300),
    whole_mileage_numbers=False,
    drop_price_cents=False,
    date_formats=("yyyy-d-M", "yyyy-M-d", "d/M/yyyy", "M/d/yyyy"),
    title_makes={"f-150": "Ford", "f 150": "Ford", "f150": "Ford"},
    make_nicknames={"chevy": "Chevrolet"},
    weak_make_nicknames={
        "ram": "Dodge",
        "mercedes": "Mercedes-Benz",
        "vw": "Volkswagen",
    },
    title_models={
        "f-150": "F150",
        "f 150": "F150",
        "f150": "F150",
        "f-250": "F250",
        "f 250": "F250",
        "f250,": "F250",
        "silverado": "Silverado",
    },
    numbered_models={
        f"mazda{separator}{model}": model
        for model in ("2", "3", "5", "6")
        for separator in ("", " ")
    },
    respellings={"chevy": "chevrolet", "crv": "cr-v", "mercedes": "mercedes-benz"},
    ambiguous_models=("2", "3", "5", "6", "200", "M"),
    accept_ambiguous_models=False,
)


def _insert_before(phrases: Phrases, anchor: str, phrase: str, value: str) -> Phrases:
    """Return a copy of ``phrases`` with ``phrase`` placed immediately before ``anchor``, so it takes precedence."""
    entries = [entry for entry in phrases.items() if entry[0] != phrase]
    entries.insert(entries.index((anchor, phrases[anchor])), (phrase, value))
    return dict(entries)


# Fixes the known parsing bugs in the original rules: "4500.0" read as 45000, 2020-02-04 as 2 April,
# "120k" as 20,000 miles, Mazda 3 never matched, and phrases shadowed by a shorter phrase they contain.
CORRECTED_RULES = replace(
    ORIGINAL_RULES,
    keywords={
        **ORIGINAL_RULES.keywords,
        "size": _insert_before(
            ORIGINAL_RULES.keywords["size"], "compact", "sub-compact", "sub-compact"
        ),
        "condition": _insert_before(
            ORIGINAL_RULES.keywords["condition"],
            "new condition",
            "as new condition",
            "as new",
        ),
    },
    whole_mileage_numbers=True,
    drop_price_cents=True,
    date_formats=("yyyy-M-d", "d/M/yyyy", "M/d/yyyy"),
    title_models=_insert_before(ORIGINAL_RULES.title_models, "f250,", "f250", "F250"),
    accept_ambiguous_models=True,
)

RULE_SETS = {"original": ORIGINAL_RULES, "corrected": CORRECTED_RULES}
