"""Model feature columns, and the cohorts of ads eligible for each imputer."""

from collections.abc import Mapping

FEATURES = (
    "type",
    "size",
    "drive",
    "transmission",
    "fuel",
    "model",
    "make",
    "cylinders",
    "title_status",
    "year",
    "condition",
)

# Maps each model's target column to its predictor columns.
Predictors = Mapping[str, tuple[str, ...]]


def features_except(*names: str) -> tuple[str, ...]:
    """Return ``FEATURES`` without ``names``, preserving order."""
    return tuple(feature for feature in FEATURES if feature not in names)


IMPUTER_PREDICTORS: Predictors = {
    "type": features_except("type"),
    "drive": features_except("drive"),
    "cylinders": features_except("cylinders"),
    "size": features_except("size", "model"),
}
CONDITION_PREDICTORS: Predictors = {"condition": features_except("condition", "model")}

# An ad is in a target's cohort when the target is missing and all the listed features are present.
# The fuel cohort requires fuel itself, so it is always empty.
Cohorts = Mapping[str, tuple[str, ...]]
COHORTS: Cohorts = {
    "type": features_except("type", "condition"),
    "cylinders": features_except("cylinders", "condition"),
    "size": features_except("size", "condition"),
    "drive": features_except("drive", "condition"),
    "transmission": features_except("transmission", "condition", "fuel"),
    "fuel": features_except("type", "condition"),
    "title_status": features_except("title_status", "condition"),
    "make": features_except("make", "model"),
    "condition": features_except("condition", "model"),
}
CORRECTED_COHORTS: Cohorts = {
    **COHORTS,
    "transmission": features_except("transmission", "condition"),
    "fuel": features_except("fuel", "condition"),
}
