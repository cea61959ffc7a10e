"""Tests for spaced-seed decontamination against a brute-force comparison of all windows."""

import random
import re
from collections import defaultdict
from itertools import combinations

import pytest

from forecourt.llm import decontamination, queries
from forecourt.llm.decontamination import (
    SpacedSeedConfig,
    drop_contaminated,
    flag_contamination,
)
from forecourt.operators import joins
from forecourt.runtime import create_local_table
from tests.llm.corpus import (
    edge_case_rows,
    add_conflicting_columns,
    create_documents_df,
    random_lines,
    random_text,
    assert_same_rows,
    read_sample_rows,
    replace_words,
    random_words,
)
from tests.support import stored


def normalize_words(text):
    spaced = re.sub("[一-鿿]", r" \g<0> ", (text or "").lower())
    return [
        word for word in (re.sub(r"[\W_]", "", word) for word in spaced.split()) if word
    ]


def brute_force_contamination(rows, items):
    items = [(item_id, normalize_words(text)) for item_id, text in items]
    # Indexing trigrams is enough: a matching window has three consecutive unchanged words, or is shorter and matches exactly.
    ngram_index = defaultdict(list)
    for index, (_, item) in enumerate(items):
        for pos in range(max(len(item) - 2, 1)):
            ngram_index[tuple(item[pos : pos + 3])].append((index, pos))
    results = []
    for doc_id, text, *_ in rows:
        doc_words, covered, matched_ids, max_width = (
            normalize_words(text),
            set(),
            set(),
            0,
        )
        matches = [
            (pos, ngram_index.get(tuple(doc_words[pos : pos + size]), []))
            for pos in range(len(doc_words))
            for size in (1, 2, 3)
        ]
        for index, shift in {
            (index, pos - item_pos)
            for pos, postings in matches
            for index, item_pos in postings
        }:
            item_id, item = items[index]
            width = min(len(item), 13)
            for start in range(
                max(-shift, 0), min(len(item), len(doc_words) - shift) - width + 1
            ):
                if sum(
                    item[pos] != doc_words[pos + shift]
                    for pos in range(start, start + width)
                ) <= (width > 6) + (width > 12):
                    covered.update(range(start + shift, start + shift + width))
                    matched_ids = matched_ids | {item_id}
                    max_width = max(max_width, width)
        results.append(
            (
                doc_id,
                bool(covered),
                len(covered),
                sorted(matched_ids - {None}),
                max_width,
            )
        )
    return results


def create_benchmark_df(spark, items):
    return create_local_table(spark, items, "item_id long, text string")


def run_decontamination(spark, rows, items):
    result = flag_contamination(
        add_conflicting_columns(create_documents_df(spark, rows)),
        create_benchmark_df(spark, items),
    )
    return result.select(
        "doc_id", "contaminated", "overlap_words", "overlap_items", "overlap_width"
    )


@pytest.fixture(params=["rare seeds", "stock seeds"])
def either_join(request, monkeypatch):
    if request.param == "stock seeds":
        monkeypatch.setattr(decontamination, "MAX_SURROUNDINGS", 0)


def test_matches_with_two_substitutions_but_not_three(spark, either_join):
    item = random_words("item", 13)
    substitutions = [*combinations(range(13), 2), *combinations(range(13), 3)]
    rows = [
        (
            n,
            f"{random_text(n, n % 4)} {replace_words(item, positions, n)} {random_text(-n, n % 3)}",
        )
        for n, positions in enumerate(substitutions)
    ]
    expected = [
        (n, True, 13, [1], 13) if len(positions) == 2 else (n, False, 0, [], 0)
        for n, positions in enumerate(substitutions)
    ]
    assert_same_rows(run_decontamination(spark, rows, [(1, " ".join(item))]), expected)


def test_handles_edge_case_documents_and_items(spark, either_join):
    short_item = random_words("short", 9)
    split_item = random_words("halves", 14)
    items = [
        (1, " ".join(random_lines("long", 3000)[-2:])),
        (2, None),
        (3, ""),
        (4, "word"),
        (None, random_text("one text", 30)),
    ]
    items += [(5, " ".join(short_item)), (6, " ".join(split_item))]
    items += [(item_id, " ".join(random_lines("copied", 2))) for item_id in (7, 7, 8)]
    rows = edge_case_rows() + [
        (1, "“" + ",\n– ".join(short_item).upper() + "!”"),
        (2, replace_words(short_item, {8}, 0)),
        (3, " ".join(split_item[:7])),
        (4, " ".join(split_item[7:])),
    ]
    expected = brute_force_contamination(rows, items)
    assert {row[0] for row in expected if row[1]} == {
        1,
        2,
        9004,
        9006,
        9008,
        9009,
        9010,
        None,
    }
    assert_same_rows(run_decontamination(spark, rows, items), expected)


def test_substitution_tolerance_depends_on_item_length(spark, either_join):
    items = [(size, random_text(f"item {size}", size)) for size in range(1, 13)]
    rows = []
    contaminated_ids = set()
    for size, text in items:
        for positions in (
            combo for count in range(3) for combo in combinations(range(size), count)
        ):
            contaminated_ids |= {len(rows)} if len(positions) <= (size > 6) else set()
            modified_text = replace_words(text.split(), positions, 0)
            rows.append(
                (
                    len(rows),
                    f"{random_text(size, len(rows) % 9)} {modified_text} {random_text(0, size % 2)}",
                )
            )
    expected = brute_force_contamination(rows, items)
    assert {row[0] for row in expected if row[1]} == contaminated_ids
    assert_same_rows(run_decontamination(spark, rows, items), expected)


def test_matches_cjk_by_character_and_keeps_overlaps_below_min_width(spark):
    question = "一辆火车以每小时六十公里的速度行驶，三小时能走多远？"
    rows = [
        (1, question),
        (2, f"练习{question.replace('六', '八')}答案"),
        (3, "今天的火车很快"),
        (4, "Yes, indeed."),
    ]
    items = [(1, question), (2, "yes")]
    assert_same_rows(
        run_decontamination(spark, rows, items).select("doc_id", "overlap_width"),
        [(1, 13), (2, 13), (3, 0), (4, 1)],
    )
    clean_df = drop_contaminated(
        create_documents_df(spark, rows),
        create_benchmark_df(spark, items),
        least_width=2,
    )
    assert_same_rows(clean_df.select("doc_id"), [(3,), (4,)])


def test_handles_empty_inputs(spark):
    assert run_decontamination(spark, [], [(1, random_text(1, 20))]).collect() == []
    assert_same_rows(
        drop_contaminated(
            create_documents_df(spark, [(1, random_text(1, 20))]),
            create_benchmark_df(spark, []),
        ).select("doc_id"),
        [(1,)],
    )


def test_handles_skew_with_saturated_filter_and_broadcast_disabled(
    spark, scattered, monkeypatch
):
    monkeypatch.setattr(decontamination, "MAX_FILTER_BITS", 6)
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", -1)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 10)
    rng = random.Random(4)
    item = random_words("hot", 50)
    items = [(1, " ".join(item)), (2, " ".join(item[20:36] + random_words("tail", 10)))]
    rows = [
        (
            n,
            f"{random_text(n, 5)} {replace_words(item, rng.sample(range(50), n % 22), n)}",
        )
        for n in range(150)
    ]
    assert_same_rows(
        run_decontamination(spark, rows, items), brute_force_contamination(rows, items)
    )


def test_common_item_prefix_does_not_cause_join_explosion(spark, monkeypatch):
    hit_counts = []
    original_verified = decontamination._verified

    def verified_spy(hits, config):
        hit_counts.append(hits.count())
        return original_verified(hits, config)

    monkeypatch.setattr(decontamination, "_verified", verified_spy)
    prefix = random_text("opening", 9)
    items = [(n, f"{prefix} {random_text(f'question {n}', n % 9)}") for n in range(400)]
    rows = [
        (n, f"{random_text(n, 3)} {prefix} {random_text(-n, 10)}") for n in range(200)
    ]
    rows += [
        (200 + n, replace_words(items[n][1].split(), {7, 10}, n)) for n in range(18)
    ]
    assert_same_rows(
        run_decontamination(spark, rows, items), brute_force_contamination(rows, items)
    )
    assert sum(hit_counts) < 5 * len(rows)


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="would miss"):
        SpacedSeedConfig(masks=("1111111",))


def test_query_matches_brute_force_on_sample_data(spark, sample_dir):
    expected = brute_force_contamination(
        read_sample_rows(sample_dir),
        [tuple(row.values()) for row in stored(sample_dir, "benchmark")],
    )
    assert any(contaminated for _, contaminated, *_ in expected)
    assert_same_rows(queries.benchmark_overlap(spark, sample_dir), expected)
