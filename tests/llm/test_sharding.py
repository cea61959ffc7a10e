"""Tests that shard assignment is balanced, contiguous, deterministic and computable from the row number."""

import hashlib
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from forecourt.llm import queries
from forecourt.llm.sharding import FeistelPermutation, assign_shards, write_shards
from tests.llm.corpus import (
    edge_case_rows,
    add_conflicting_columns,
    create_documents_df,
    random_text,
    assert_same_rows,
    read_sample_rows,
)


@settings(deadline=None)
@given(st.integers(0, 1100), st.integers(-5, 2**70))
def test_permutation_is_bijective_and_invertible(size, seed):
    permutation = FeistelPermutation(size, seed)
    positions = permutation.places(np.arange(size))
    assert sorted(positions) == list(range(size))
    assert permutation.numbers(positions).tolist() == list(range(size))


def test_large_permutation_stays_in_range():
    permutation = FeistelPermutation(5 * 10**12 + 1)
    indices = np.arange(0, 5 * 10**12, 10**9)
    positions = permutation.places(indices)
    assert (
        positions.max() < permutation.size
        and (permutation.numbers(positions) == indices).all()
    )
    with pytest.raises(ValueError):
        permutation.places(np.array([permutation.size]))


def test_positions_are_uncorrelated_with_input_order_neighbors_and_other_seeds():
    indices = np.arange(20_000)
    positions, reseeded_positions = (
        FeistelPermutation(len(indices), seed).places(indices) for seed in (0, 1)
    )
    for left, right in [
        (indices, positions),
        (positions[1:], positions[:-1]),
        (positions, reseeded_positions),
    ]:
        assert abs(np.corrcoef(left, right)[0, 1]) < 0.03


def test_edge_case_shard_assignment_is_independent_of_partitioning(spark, scattered):
    rows = edge_case_rows() + [(7, random_text(seed, 3)) for seed in range(40)]
    results = [
        assign_shards(add_conflicting_columns(create_documents_df(spark, *args)), 5)
        for args in [(rows, 1), (rows[::-1], 4)]
    ]
    sharded_df = results[0].select("doc_id", "text", "row_number", "shard", "slot")
    assert_same_rows(
        results[1].select(*sharded_df.columns), list(map(tuple, sharded_df.collect()))
    )
    assert_same_rows(
        results[0].select("doc_id", "text", "row", "before"),
        [(*row, "extra", "extra") for row in rows],
    )
    positions = FeistelPermutation(len(rows)).places(np.arange(len(rows))).tolist()
    assert_same_rows(
        sharded_df.drop("doc_id", "text"),
        [(row_number, pos % 5, pos // 5) for row_number, pos in enumerate(positions)],
    )
    assert {
        row.row_number for row in sharded_df.filter("doc_id is null").collect()
    } == {len(rows) - 2, len(rows) - 1}


def test_handles_empty_input_and_fewer_rows_than_shards(spark):
    assert assign_shards(create_documents_df(spark, []), 3).collect() == []
    assert_same_rows(
        assign_shards(create_documents_df(spark, [(5, "a"), (6, "b")]), 9).select(
            "shard", "slot"
        ),
        [(0, 0), (1, 0)],
    )


def test_written_shards_are_in_slot_order(spark, tmp_path):
    write_shards(
        assign_shards(create_documents_df(spark, [(n, "text") for n in range(50)]), 2),
        str(tmp_path / "out"),
        10,
    )
    files = sorted((tmp_path / "out" / "shard=1").glob("part=*/*.parquet"))
    assert [
        slot
        for file in files
        for slot in pq.ParquetFile(file).read()["slot"].to_pylist()
    ] == list(range(25))


def reference_permuted_index(index, size):
    """Permute one index in pure Python, using a Feistel network with the SplitMix64 finalizer and cycle walking."""
    radix = next(2**bits for bits in range(1, 64) if 4**bits >= size)
    left, right = divmod(index, radix)
    for round_index in range(8):
        mixed = right ^ int(
            hashlib.sha256(f"0:{round_index}".encode()).hexdigest()[:16], 16
        )
        for shift, factor in [
            (30, 0xBF58476D1CE4E5B9),
            (27, 0x94D049BB133111EB),
            (31, 1),
        ]:
            mixed = (mixed ^ mixed >> shift) * factor % 2**64
        left, right = right, left ^ mixed % radix
    return (
        position
        if (position := right * radix + left) < size
        else reference_permuted_index(position, size)
    )


def test_feistel_shards_query_matches_reference_implementation(spark, tmp_path):
    rows = [(3 * i - 50, ["é", "", None][i % 3]) for i in range(70)]
    create_documents_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    expected = []
    for row_number, (doc_id, text) in enumerate(rows):
        content, (slot, shard) = (text or "").encode(), divmod(
            reference_permuted_index(row_number, len(rows)), 24
        )
        expected.append(
            (
                doc_id,
                len(content) + 8,
                zlib.crc32(content),
                "rows",
                shard,
                slot,
                None,
                row_number,
            )
        )
    assert_same_rows(queries.feistel_shards(spark, str(tmp_path)), expected)


def test_feistel_shards_query_on_sample_data(spark, sample_dir):
    result = queries.feistel_shards(spark, sample_dir)
    rows = read_sample_rows(sample_dir)
    expected = [
        (row[0], len(row[1].encode()) + 8, zlib.crc32(row[1].encode()), "rows", None)
        for row in rows
    ]
    assert_same_rows(
        result.select("doc_id", "size", "text_crc32", "law", "grown_shard"), expected
    )
    slots = result.select("shard", "slot").collect()
    shard_sizes = Counter(row.shard for row in slots)
    assert (
        len(shard_sizes) == 24
        and max(shard_sizes.values()) - min(shard_sizes.values()) <= 1
    )
    assert sorted(slots) == [
        (shard, slot) for shard in range(24) for slot in range(shard_sizes[shard])
    ]
