"""Tests for the Chosen Path similarity join against a brute-force all-pairs comparison."""

import random
import re
from collections import defaultdict
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from forecourt.llm import near_dedup, queries, shingles, templates
from forecourt.llm.batches import rebatch_by_key
from forecourt.llm.chosen_path import ChosenPathConfig, merge_dense_leaves
from forecourt.llm.components import connected_components, component_labels
from forecourt.llm.near_dedup import drop_near_duplicates, near_duplicate_components
from forecourt.operators import joins
from forecourt.runtime import create_local_table
from tests.llm.corpus import (
    edge_case_rows,
    add_conflicting_columns,
    create_documents_df,
    random_text,
    assert_same_rows,
    read_sample_rows,
    replace_words,
    random_words,
)


def shingle_set(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    return (
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def find_connected_components(edges):
    parent = {}

    def find_root(node):
        while node in parent:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        if low != high:
            parent[high] = low
    return find_root


def brute_force_near_dedup(rows):
    sets = [shingle_set(row[1]) for row in rows]
    inverted_index = defaultdict(list)
    for index, doc_shingles in enumerate(sets):
        for shingle in doc_shingles if rows[index][0] is not None else []:
            inverted_index[shingle].append(index)
    candidate_pairs = {
        pair
        for postings in set(map(tuple, inverted_index.values()))
        for pair in combinations(postings, 2)
    }
    similar_pairs = [
        (a, b)
        for a, b in candidate_pairs
        if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])
    ]
    find_root = find_connected_components(
        (rows[a][0], rows[b][0]) for a, b in similar_pairs
    )
    return [
        (row[0], len(doc_shingles), find_root(row[0]), find_root(row[0]) == row[0])
        for row, doc_shingles in zip(rows, sets)
    ]


def test_handles_edge_cases_transitive_chains_and_threshold_boundary(spark):
    chain = random_words("chain", 400)
    rows = edge_case_rows() + [
        (100 - step, " ".join(chain[10 * step : 10 * step + 100])) for step in range(25)
    ]
    for pair in range(60):
        words = random_words(pair, 104)
        rows += [
            (200 + 2 * pair, " ".join(words)),
            (201 + 2 * pair, " ".join(words[: 79 - pair % 2])),
        ]
    rows += [
        (1, "Few WORDS here"),
        (2, "few\twords\nhere"),
        (3, "few words"),
        (4, "É b"),
        (5, "é b"),
    ]
    expected = brute_force_near_dedup(rows)
    assert (
        sum(not kept for doc_id, _, _, kept in expected if 200 <= (doc_id or 0) < 400)
        == 30
    )
    assert_same_rows(
        near_duplicate_components(
            add_conflicting_columns(create_documents_df(spark, rows))
        ),
        expected,
    )


def test_empty_rows_with_duplicate_ids_do_not_merge_components(spark):
    words = random_words("close", 104)
    rows = [(1, " ".join(words)), (2, " ".join(words[:74])), (1, None), (2, "")]
    assert_same_rows(
        near_duplicate_components(create_documents_df(spark, rows)).select(
            "doc_id", "kept"
        ),
        [(1, True), (2, True)] * 2,
    )


def test_handles_empty_input(spark):
    assert drop_near_duplicates(create_documents_df(spark, [])).collect() == []


@pytest.mark.parametrize("loose_tiles", [1, near_dedup.MAX_LOOSE_TILES])
def test_handles_clusters_and_shared_passages_exceeding_node_size(
    spark, monkeypatch, loose_tiles
):
    monkeypatch.setattr(near_dedup, "MAX_LOOSE_TILES", loose_tiles)
    rng = random.Random(2)
    original = random_words("original", 150)
    passage = random_text("passage", 40)
    texts = [
        f"{replace_words(original, rng.sample(range(150), 1 + n % 8), n)} {passage}"
        for n in range(90)
    ]
    texts += [f"{random_text(n // 2, 70)} {passage} end{n}" for n in range(120)]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    assert_same_rows(
        near_duplicate_components(
            create_documents_df(spark, rows), ChosenPathConfig(node_size=16)
        ),
        brute_force_near_dedup(rows),
    )


def test_merges_mostly_overlapping_dense_leaves(spark):
    dense_leaves = (
        [(2, n) for n in range(5)]
        + [(1, n) for n in range(2, 6)]
        + [(3, n) for n in (0, 8, 9)]
    )
    expected = [(2, n) for n in range(6)] + [(3, n) for n in (0, 8, 9)]
    assert_same_rows(
        merge_dense_leaves(
            create_local_table(spark, dense_leaves, "crowd long, set_id long")
        ),
        expected,
    )


def record_cell_sizes(monkeypatch, *modules):
    """Patch ``_compare`` in ``modules`` and return a list that collects the number of sets in each compared cell."""
    sizes = []

    def compare_spy(compare, cells, *args):
        sizes.extend(row["count"] for row in cells.groupBy("cell").count().collect())
        return compare(cells, *args)

    for module in modules:
        monkeypatch.setattr(module, "_compare", partial(compare_spy, module._compare))
    return sizes


@pytest.fixture
def cell_sizes(monkeypatch):
    return record_cell_sizes(monkeypatch, near_dedup, templates)


def generate_templated_pages(count, slots=15, values=12):
    """Yield synthetic 300-word pages from one template, filling each slot with one of ``values`` options at random."""
    rng = random.Random(slots)
    page = random_words("form", 300)
    for _ in range(count):
        page[10 : 20 * slots : 20] = [
            f"value{rng.randrange(values)}" for _ in range(slots)
        ]
        yield " ".join(page)


@pytest.mark.parametrize("is_branched", [False, True])
def test_joins_diffuse_cluster_without_reshuffling_texts(
    spark, monkeypatch, is_branched
):
    if is_branched:
        monkeypatch.setattr(templates, "_most_tiles", lambda trees: 1)
    text_cell_sizes = record_cell_sizes(monkeypatch, near_dedup)
    deviation_cell_sizes = record_cell_sizes(monkeypatch, templates)
    rows = list(
        enumerate(
            [
                *generate_templated_pages(700, values=9),
                *generate_templated_pages(20, slots=12),
            ]
        )
    ) + [(1, None), (2, "")]
    expected = brute_force_near_dedup(rows)
    assert 50 < sum(not kept for *_, kept in expected) < 500
    assert_same_rows(
        near_duplicate_components(
            create_documents_df(spark, rows), ChosenPathConfig(node_size=16)
        ),
        expected,
    )
    assert (
        sum(text_cell_sizes) <= 5 * len(rows) and 0 < max(deviation_cell_sizes) <= 128
    )


def test_comparisons_scale_linearly_for_near_duplicates_and_templated_pages(
    spark, cell_sizes
):
    original = random_words("popular", 200)
    template = random_text("template", 160)
    rows = [(n, replace_words(original, {n % 200}, n)) for n in range(1500)]
    rows += [(n, f"{template} {random_text(n, 40)}") for n in range(1500, 3000)] + [
        (3000, f"{template} {random_text(2999, 30)}")
    ]
    result = near_duplicate_components(
        create_documents_df(spark, rows), ChosenPathConfig(node_size=32)
    )
    assert_same_rows(
        result.select("doc_id", "component_id"),
        [(n, min(n, 2999) if n >= 1500 else 0) for n, _ in rows],
    )
    assert max(cell_sizes) <= 64 and sum(cell_sizes) <= 6 * len(rows)


def test_comparisons_scale_linearly_for_large_similar_clusters(spark, cell_sizes):
    variants = [
        random_words("common", 160) + random_words(f"edition {i}", 44) for i in range(3)
    ]
    rows = [(n, replace_words(variants[n % 3], {n % 199}, n)) for n in range(1800)]
    # Each outlier contains most of a variant's shingles but is not a near-duplicate of any document.
    rows += [
        (1800 + n, " ".join(variant[20:] + random_words(f"stray {n}", 55)))
        for n, variant in enumerate(variants)
    ]
    result = near_duplicate_components(
        create_documents_df(spark, rows), ChosenPathConfig(node_size=32)
    )
    assert_same_rows(
        result.select("doc_id", "component_id"),
        [(n, n % 3 if n < 1800 else n) for n, _ in rows],
    )
    assert max(cell_sizes) <= 96 and sum(cell_sizes) <= 8 * len(rows)


def test_keeps_one_row_per_component(spark):
    deduped_df = drop_near_duplicates(
        add_conflicting_columns(create_documents_df(spark, edge_case_rows()))
    )
    expected_ids = [-(2**63), *range(9001, 9009), 9010, 9011, 2**63 - 2, None, None]
    assert_same_rows(
        deduped_df.select("doc_id", "count", "kept"),
        [(doc_id, "extra", "extra") for doc_id in expected_ids],
    )


def test_query_matches_brute_force_on_sample_data(spark, sample_dir):
    assert_same_rows(
        queries.near_duplicates(spark, sample_dir),
        brute_force_near_dedup(read_sample_rows(sample_dir)),
    )


def test_connected_components_of_path_and_star_graphs_with_salted_joins(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", -1)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 20)
    path = random.Random(3).sample(range(40), 40)
    edges = [
        *zip(path, path[1:]),
        *((1150, leaf) for leaf in range(1000, 1300)),
        (7, 7),
        (2000, 2000),
    ]
    find_root = find_connected_components(edges)
    expected = [
        (node, find_root(node))
        for node in {endpoint for edge in edges for endpoint in edge}
        if find_root(node) != node
    ]
    assert_same_rows(
        connected_components(create_local_table(spark, edges, "a long, b long")),
        expected,
    )


@pytest.mark.parametrize("seed", range(5))
def test_component_labels_match_union_find(seed):
    adjacency = np.random.default_rng(seed).random((60, 60)) < 0.015
    find_root = find_connected_components(np.argwhere(adjacency).tolist())
    assert component_labels(adjacency | adjacency.T).tolist() == list(
        map(find_root, range(60))
    )


def test_intersection_sizes_and_minhash_tokens_are_independent_of_chunk_size(
    monkeypatch,
):
    words = random_words("overlap", 500)
    texts = [" ".join(words[start : start + 300]) for start in (0, 50, 200)] + [
        "unrelated"
    ]
    sets = list(shingles.shingle_sets(pa.array(texts), 5))
    tokens = shingles.minwise_tokens(sets[0])
    monkeypatch.setattr(shingles, "_COLUMNS", 128)
    monkeypatch.setattr(shingles, "_ENTRIES_PER_SLICE", 500)
    expected = [
        [len(shingle_set(left) & shingle_set(right)) for right in texts]
        for left in texts
    ]
    assert shingles.intersection_sizes(sets).tolist() == expected
    assert (shingles.minwise_tokens(sets[0]) == tokens).all()


def test_minhash_agreement_approximates_jaccard_similarity():
    texts = [
        " ".join(random_words(pair, 104)[:length])
        for pair in range(300)
        for length in (104, 79)
    ]
    tokens = np.array(
        list(map(shingles.minwise_tokens, shingles.shingle_sets(pa.array(texts), 5)))
    )
    agreement = (tokens[::2] == tokens[1::2]).sum(axis=1)
    assert agreement.mean() / shingles.NUM_MINHASH_TOKENS == pytest.approx(
        0.75, abs=0.015
    )
    assert agreement.min() >= ChosenPathConfig().least_agreement


def test_higher_recall_requires_more_trees():
    assert [
        ChosenPathConfig(recall=recall).trees for recall in (0.7, 0.99, 0.999, 0.99999)
    ] == [1, 3, 4, 6]


def test_rebatch_by_key_keeps_groups_intact_across_batch_boundaries():
    batches = [
        pa.record_batch({"key": pa.array(keys, pa.int64())})
        for keys in ([1, 2], [2], [], [2, 3], [4], [5])
    ]
    assert [table["key"].to_pylist() for table in rebatch_by_key(batches, "key")] == [
        [1],
        [2, 2, 2],
        [3],
        [4],
        [5],
    ]
