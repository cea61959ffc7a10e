"""Tests for seeded fuzzy matching of license notices against brute-force edit distance over all word spans.

The notices and their misspellings are synthetic test data.
"""

import random
import re
from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from forecourt.llm import licenses, queries
from forecourt.llm.licenses import NOTICES, Notice, NoticeFinder, scan_licenses
from tests.llm.corpus import (
    edge_case_rows,
    add_conflicting_columns,
    create_documents_df,
    random_text,
    assert_same_rows,
    read_sample_rows,
)

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
BASE_NOTICES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}


def find_words(text):
    return list(
        WORD.finditer(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    )


@cache
def edit_distance(one, other):
    row = list(range(len(other) + 1))
    for i, char in enumerate(one, start=1):
        prev_row, row = row, [i]
        for j, other_char in enumerate(other):
            row.append(
                min(
                    prev_row[j] + (char != other_char), prev_row[j + 1] + 1, row[-1] + 1
                )
            )
    return row[-1]


def brute_force_licenses(text, notices=NOTICES):
    words, findings = find_words(text), []
    for notice_index, notice in enumerate(notices):
        matches, covered = [], set()
        for first in range(len(words)):
            for last in range(first, min(first + len(notice.wording), len(words))):
                candidate = [word[0] for word in words[first : last + 1]]
                if abs(
                    len(" ".join(candidate)) - len(notice.wording)
                ) <= notice.edits and notice.keyword in (None, *candidate):
                    matches.append(
                        (
                            edit_distance(notice.wording, " ".join(candidate)),
                            first,
                            last,
                        )
                    )
        for edits, first, last in sorted(matches):
            if edits <= notice.edits and covered.isdisjoint(range(first, last + 1)):
                covered.update(range(first, last + 1))
                span = words[first].start(), words[last].end()
                findings.append(
                    (
                        first,
                        notice_index,
                        (notice.label, notice.wording, first, *span, edits),
                    )
                )
    return len(words), [finding for *_, finding in sorted(findings)]


def add_typos(wording, edits, rng):
    chars = list(wording)
    for _ in range(edits):
        pos = rng.randrange(len(chars))
        chars[pos : pos + rng.randrange(2)] = rng.choice(["", *"eils é"])
    return "".join(chars)


@settings(max_examples=400, deadline=None, derandomize=True)
@given(
    st.text("ab é-B", max_size=24),
    st.sampled_from(["ab ba", "aaaaa", "a b a b", "abéab a"]),
    st.integers(0, 2),
)
def test_matches_brute_force_on_small_alphabet(text, wording, edits):
    notices = [Notice("label", wording, edits)]
    assert NoticeFinder(notices).scan(text.encode()) == brute_force_licenses(
        text, notices
    )


@pytest.mark.parametrize("notice", NOTICES, ids=lambda notice: notice.wording)
def test_handles_typos_within_and_beyond_max_edit_distance(notice):
    rng = random.Random(notice.wording)
    finder = NoticeFinder(NOTICES)
    for trial in range(25):
        text = f"{random_text(trial, trial % 3)} {add_typos(notice.wording, trial % (notice.edits + 2), rng)}. Ünï 2"
        assert finder.scan(text.encode()) == brute_force_licenses(text)


@pytest.mark.parametrize(
    ("text", "found"),
    [
        ("😀 (MIT Licence)", [("mit", "MIT Licence", 1)]),
        ("the Apache\n * Li-\ncense, v2", [("apache", "Apache\n * Li-\ncense", 1)]),
        ("GNU Genera1 Pub1ic Licence", [("gpl", "Genera1 Pub1ic Licence", 3)]),
        (
            "mit_license mit license",
            [("mit", "mit_license", 0), ("mit", "mit license", 0)],
        ),
        ("submit license, an IT license, the general public, a driving license", []),
    ],
)
def test_span_offsets_refer_to_original_text(text, found):
    notices = NoticeFinder(NOTICES).scan(text.encode())[1]
    assert [
        (label, text[start:end], edits) for label, _, _, start, end, edits in notices
    ] == found


def test_skips_fuzzy_matching_when_no_seed_matches(monkeypatch):
    monkeypatch.setattr(licenses, "_fewest_edits", None)
    assert NoticeFinder(NOTICES).scan(random_text("clean", 5000, "ru").encode()) == (
        5000,
        [],
    )


def test_handles_edge_cases_and_conflicting_columns(spark):
    mit_rows = [
        (None, "MIT licence"),
        (1, "MIT licence"),
        (1, "MIT licence"),
        (2, "x " * 300_000 + "MIT licence"),
    ]
    rows = [
        *edge_case_rows(),
        *mit_rows,
        (3, "Apache License. All rights reserved. " * 20_000),
    ]
    expected = [
        (doc_id, len(find_words(text)), 0, [], 0.0, "extra")
        for doc_id, text in edge_case_rows()
    ]
    expected += [
        (doc_id, len(find_words(text)), 1, ["mit"], 1 - 1 / 11, "extra")
        for doc_id, text in mit_rows
    ]
    expected += [(3, 100_000, 40_000, ["apache", "rights-reserved"], 1.0, "extra")]
    result = scan_licenses(add_conflicting_columns(create_documents_df(spark, rows)))
    assert_same_rows(
        result.selectExpr(
            "doc_id", "n_words", "size(notices)", "labels", "score", "scanned"
        ),
        expected,
    )


def test_handles_empty_input(spark):
    assert scan_licenses(create_documents_df(spark, [])).collect() == []


@pytest.mark.parametrize(
    ("wording", "edits"), [("MIT license", 0), ("two  spaces", 0), ("", 0), ("gpl", 2)]
)
def test_rejects_unsearchable_notice(wording, edits):
    with pytest.raises(ValueError):
        Notice("label", wording, edits)


def test_query_counts_all_exact_matches_on_sample_data(spark, sample_dir):
    expected = []
    for doc_id, text, *_ in read_sample_rows(sample_dir):
        words = [word[0] for word in find_words(text)]
        ngrams = (
            (pos, " ".join(words[pos : pos + length]))
            for pos in range(len(words))
            for length in (2, 3)
        )
        labels_by_pos = {
            pos: BASE_NOTICES[ngram] for pos, ngram in ngrams if ngram in BASE_NOTICES
        }
        pos_bounds = min(labels_by_pos, default=None), max(labels_by_pos, default=None)
        expected.append(
            (
                doc_id,
                len(words),
                len(labels_by_pos),
                *pos_bounds,
                ",".join(sorted(set(labels_by_pos.values()))),
            )
        )
    result = queries.license_notices(spark, sample_dir)
    assert_same_rows(result.select(result.columns[:6]), expected)
    rows = result.collect()
    assert any(row.n_base for row in rows) and any(
        row.labels != row.base_labels for row in rows
    )
    for row in rows:
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        assert 0 <= row.score <= 1 and (row.score > 0) == bool(row.labels) == bool(
            row.spans
        )
