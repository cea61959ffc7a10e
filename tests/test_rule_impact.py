"""Tests that comparing two cleaning rule sets avoids redundant vehicle name searches."""

from dataclasses import replace

import pytest

from forecourt.operators import audits
from forecourt.operators import catalog as catalogs
from forecourt.rules import CORRECTED_RULES
from forecourt.sources.tables import read_table
from tests.support import append_records, create_input_df, get_physical_plan

VEHICLES = [
    {"make_pos": 1, "make": "Honda", "model_pos": 1, "model": "CR-V"},
    {"make_pos": 1, "make": "Honda", "model_pos": 2, "model": "Civic"},
    {"make_pos": 2, "make": "Mazda", "model_pos": 1, "model": "3"},
]
# Synthetic ads covering a duplicate row, a repost, a duplicate ID, a null ID, and null or empty text.
ADS = [
    {"row_id": 1, "title": "2012 Honda CRV"},
    {"row_id": 1, "title": "2012 Honda CRV"},
    {"row_id": 2, "title": "2012 Honda CRV"},
    {"row_id": 2, "title": "2014 Mazda 3", "body": ""},
    {"row_id": 3, "body": "2010 honda civic for sale"},
    {"row_id": 4, "title": "2009 boat"},
    {"row_id": None, "title": "2011 trailer"},
    {"row_id": 5, "title": ""},
    {"row_id": 6},
]


def compute_rule_impact(spark, input_dir, after):
    append_records(input_dir, "raw_ads", ADS)
    catalog = catalogs.prepare_catalog(
        create_input_df(spark, "vehicle_catalog", VEHICLES)
    )
    return audits.rule_correction_impact(
        read_table(spark, input_dir, "raw_ads"),
        catalog,
        after=after,
        columns=("model",),
    )


@pytest.mark.parametrize(
    ("after", "searches", "counts"),
    [
        (CORRECTED_RULES, 1, (3, 0, 1, 0)),
        (replace(CORRECTED_RULES, respellings={}), 2, (2, 0, 1, 1)),
        (replace(CORRECTED_RULES, short_body_limit=10), 2, (2, 0, 1, 1)),
    ],
    ids=["same texts", "other respellings", "other body limit"],
)
def test_search_is_reused_only_when_rules_search_same_text(
    spark, tmp_path, after, searches, counts
):
    result = compute_rule_impact(spark, tmp_path, after)
    assert get_physical_plan(result).count("flatten(transform(array_union(") == searches
    assert list(map(tuple, result.collect())) == [("model", *counts)]


def test_joined_catalog_matches_inlined_catalog_counts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(catalogs, "MAX_INLINE_ROWS", 0)
    assert list(
        map(tuple, compute_rule_impact(spark, tmp_path, CORRECTED_RULES).collect())
    ) == [("model", 3, 0, 1, 0)]
