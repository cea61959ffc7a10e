"""Tests for radix-sort suffix deduplication against a brute-force index of all fixed-length substrings."""

import hashlib
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from forecourt.llm import queries
from forecourt.llm.suffix_dedup import remove_repeated_substrings
from forecourt.llm.suffix_sort import Suffixes
from forecourt.operators import joins
from tests.llm.corpus import (
    edge_case_rows,
    add_conflicting_columns,
    create_documents_df,
    random_lines,
    random_text,
    rank,
    assert_same_rows,
    read_sample_rows,
)
from tests.support import get_physical_plan


def brute_force_suffix_dedup(rows, threshold=50):
    encoded = [(row[0], (row[1] or "").encode()) for row in rows]
    first_seen_rank = {}
    for doc_id, content in sorted(encoded, key=lambda row: rank(row[0])):
        for start in range(len(content) - threshold + 1):
            first_seen_rank.setdefault(content[start : start + threshold], rank(doc_id))
    results = []
    for doc_id, content in encoded:
        removal_mask = bytearray(len(content))
        for start in range(len(content) - threshold + 1):
            if first_seen_rank[content[start : start + threshold]] < rank(doc_id):
                removal_mask[start : start + threshold] = b"\1" * threshold
        spans = [match.span() for match in re.finditer(b"\1+", removal_mask)]
        results.append(
            (
                doc_id,
                len(content),
                spans,
                bytes(
                    byte
                    for byte, is_removed in zip(content, removal_mask)
                    if not is_removed
                ),
            )
        )
    return results


def assert_matches_brute_force(spark, rows, threshold=50, **options):
    result = remove_repeated_substrings(
        add_conflicting_columns(create_documents_df(spark, rows)), threshold, **options
    ).collect()
    actual = [
        (row.doc_id, row.n_bytes, list(map(tuple, row.spans)), bytes(row.kept))
        for row in result
    ]
    assert sorted(actual, key=repr) == sorted(
        brute_force_suffix_dedup(rows, threshold), key=repr
    )


@settings(deadline=None)
@given(
    st.lists(st.text("ab\0", max_size=60), min_size=1, max_size=8), st.integers(8, 20)
)
def test_sort_groups_suffixes_by_prefix_of_given_depth(texts, depth):
    content = "".join(texts).encode()
    offsets = np.cumsum([0, *map(len, texts)])
    suffixes = Suffixes(np.frombuffer(content, np.uint8), depth)
    groups = suffixes.equal_groups(suffixes.runs(offsets, np.arange(len(texts))))
    actual = {
        pos: (representative, in_later_doc)
        for arrays in groups
        for pos, representative, in_later_doc in zip(*arrays)
    }
    doc_by_pos = {
        pos: doc
        for doc, text in enumerate(texts)
        for pos in range(offsets[doc], offsets[doc + 1] - depth + 1)
    }
    assert actual.keys() == doc_by_pos.keys()
    for pos, (representative, in_later_doc) in actual.items():
        matches = [
            other
            for other in doc_by_pos
            if content[other : other + depth] == content[pos : pos + depth]
        ]
        assert (
            representative in matches
            and representative == actual[matches[0]][0]
            and in_later_doc == (doc_by_pos[matches[0]] < doc_by_pos[pos])
        )


def test_edge_case_rows_and_boundary_conditions(spark):
    text = random_text("shared", 100)
    split_text = random_text("halves", 20)
    texts = [
        text,
        f"<{text[:49]}>",
        f"<{text[100:150]}>",
        text[200:250] + text[300:350],
        split_text[:40],
        split_text[40:80],
    ]
    texts += [
        split_text[:80],
        random_text("self", 20) * 3,
        "é" * 30,
        "è" + "é" * 24 + "è!",
        "short",
        "short",
    ]
    texts += random_lines("long", 3000)[-1:]
    assert_matches_brute_force(spark, edge_case_rows() + list(enumerate(texts)))


@pytest.mark.parametrize("fan_out", [4096, 4])
def test_skewed_anchors_across_blocks_with_broadcast_disabled(
    spark, scattered, monkeypatch, fan_out
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", -1)
    rng = random.Random(8)
    footer = random_text("footer", 7)
    fragments = [
        footer,
        footer[:25],
        "=" * 45,
        "ab" * 20,
        *(random_text(n, 3) for n in range(30)),
    ]
    texts = [" ".join(rng.choices(fragments, k=n % 9)) for n in range(300)] + [
        "z" * 70_000,
        "z" * 40_000,
    ]
    rows = list(zip(rng.sample(range(1000), len(texts)), texts))
    assert_matches_brute_force(
        spark, rows, 32, block_bytes=6000, hot_runs=25, fan_out=fan_out
    )


def test_edge_case_rows_with_multi_hop_routing(spark):
    assert_matches_brute_force(spark, edge_case_rows(), fan_out=3)


def test_handles_empty_input_and_rejects_small_threshold(spark):
    assert remove_repeated_substrings(create_documents_df(spark, [])).collect() == []
    with pytest.raises(ValueError):
        remove_repeated_substrings(create_documents_df(spark, []), threshold=3)


def test_suffix_dedup_query_matches_brute_force_and_shuffles_text_once(spark, tiny_dir):
    expected = [
        (
            doc_id,
            size,
            size - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for doc_id, size, spans, deduplicated in brute_force_suffix_dedup(
            read_sample_rows(tiny_dir)
        )
    ]
    result = queries.suffix_dedup(spark, tiny_dir)
    assert_same_rows(result, expected)
    final_plan = get_physical_plan(result).partition("Initial Plan")[0]
    assert final_plan.count("ReusedExchange") == 2
