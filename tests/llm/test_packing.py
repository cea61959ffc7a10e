"""Tests that sequence packing preserves every document's token ids and leaves little padding."""

import json
import os
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from forecourt.llm import packing, queries
from forecourt.llm.packing import (
    PackingConfig,
    Piece,
    assemble_sequences,
    pack_best_fit,
    repack_leftovers,
    pack_documents,
)
from forecourt.llm.tokens import Encoder, default_tokenizer_path
from tests.llm.corpus import (
    edge_case_rows,
    add_conflicting_columns,
    create_documents_df,
    random_text,
    read_sample_rows,
)


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(default_tokenizer_path())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder():
    return Encoder(default_tokenizer_path())


def sequence_lengths(pieces):
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id] and piece.length > 0
        lengths[piece.sequence_id] += piece.length
    return list(lengths.values())


def make_pieces(lengths):
    return [
        Piece(doc_id, length, 0, np.arange(length))
        for doc_id, length in enumerate(lengths)
    ]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from([" ", "  ", "\n", "\n\n", "'s", " ", "<|endoftext|>", "the"])
        | st.text(max_size=4)
    )
)
def test_encoder_matches_tokenizers_library(encoder, ids_of, parts):
    assert encoder("".join(parts)).tolist() == ids_of("".join(parts))


def test_encoder_matches_library_on_unicode_and_long_whitespace(encoder, ids_of):
    code_points = [
        code_point
        for code_point in range(0, 0x32000, 7)
        if not 0xD800 <= code_point < 0xE000
    ]
    for text in [
        "".join(f"{chr(code_point)}'s\n\n" for code_point in code_points),
        " " * 1_050_000 + "end",
    ]:
        assert encoder(text).tolist() == ids_of(text)


def test_encoder_matches_library_for_custom_tokenizers(tmp_path):
    config = json.loads(Path(default_tokenizer_path()).read_text(encoding="utf-8"))
    (tmp_path / "lower.json").write_text(
        json.dumps({**config, "normalizer": {"type": "Lowercase"}})
    )
    for tokenizer_path in [
        f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json",
        str(tmp_path / "lower.json"),
    ]:
        expected = (
            Tokenizer.from_file(tokenizer_path)
            .encode("Two  WORDS", add_special_tokens=False)
            .ids
        )
        assert Encoder(tokenizer_path)("Two  WORDS").tolist() == expected


def test_packing_uses_best_fit_and_evicts_fullest_window():
    windows = []
    closed = pack_best_fit(
        make_pieces([5, 7, 2, 6, 4]),
        PackingConfig(10, open_windows=2, tolerated_padding=1),
        windows,
    )
    assert [[piece.doc_id for piece in window.pieces] for window in closed] == [
        [1, 2],
        [3, 4],
    ]
    assert [window.room for window in windows] == [5]


@settings(deadline=None)
@given(st.lists(st.integers(1, 70)), st.integers(1, 5), st.integers(0, 4))
def test_packing_bounds_open_windows_and_padding_without_losing_tokens(
    lengths, open_windows, tolerated_padding
):
    config, windows, closed = PackingConfig(20, open_windows, tolerated_padding), [], []
    for window in pack_best_fit(make_pieces(lengths), config, windows):
        assert len(windows) <= open_windows and 0 <= window.room <= tolerated_padding
        closed.append(window)
    closed += repack_leftovers(
        [piece for window in windows for piece in window.pieces], config
    )
    assert sum(window.room > tolerated_padding for window in closed) <= 1
    packed_tokens = sorted(
        (piece.doc_id, token_id)
        for window in closed
        for piece in window.pieces
        for token_id in piece.ids
    )
    assert packed_tokens == [
        (doc_id, token_id)
        for doc_id, length in enumerate(lengths)
        for token_id in range(length)
    ]


def test_shuffles_at_most_one_leftover_window_per_partition(spark, monkeypatch):
    materialized_dfs = []
    materialize = packing.materialize
    monkeypatch.setattr(
        packing,
        "materialize",
        lambda df: materialized_dfs.append(materialize(df)) or materialized_dfs[-1],
    )
    pieces = pack_documents(
        create_documents_df(
            spark, [(n, random_text(n, 30 + n % 200)) for n in range(400)], 4
        )
    ).collect()
    assert (
        materialized_dfs[0].filter("leftover").select("sequence_id").distinct().count()
        <= 4
    )
    assert sum(length < 1016 for length in sequence_lengths(pieces)) <= 1


def brute_force_remaining_capacity(lengths, config):
    """Return the remaining capacities of the closed windows, in closing order, and of the open windows, sorted."""
    open_capacities, closed_capacities = [], []
    for length in lengths:
        while length:
            if not any(remaining >= length for remaining in open_capacities):
                if (
                    length >= config.capacity
                    or len(open_capacities) < config.open_windows
                ):
                    open_capacities.append(config.capacity)
                elif min(open_capacities) <= config.tolerated_padding:
                    closed_capacities.append(
                        open_capacities.pop(open_capacities.index(min(open_capacities)))
                    )
                    continue
            remaining = min(
                (
                    remaining
                    for remaining in open_capacities
                    if remaining >= min(length, config.capacity)
                ),
                default=min(open_capacities),
            )
            open_capacities.remove(remaining)
            (open_capacities if remaining > length else closed_capacities).append(
                max(remaining - length, 0)
            )
            length = max(length - remaining, 0)
    return closed_capacities, sorted(open_capacities)


@settings(deadline=None)
@given(st.lists(st.integers(1, 45)), st.integers(1, 5), st.integers(0, 4))
def test_best_fit_matches_brute_force(lengths, open_windows, tolerated_padding):
    config = PackingConfig(20, open_windows, tolerated_padding)
    windows = []
    closed_capacities = [
        window.room for window in pack_best_fit(make_pieces(lengths), config, windows)
    ]
    assert (
        closed_capacities,
        [window.room for window in windows],
    ) == brute_force_remaining_capacity(lengths, config)


def test_edge_case_rows_round_trip_through_sequences(spark, ids_of, monkeypatch):
    monkeypatch.setattr(packing, "PARTITIONS_PER_MERGE", 2)
    rows = edge_case_rows() + [(n, random_text("same", 100)) for n in range(50)]
    packed_df = pack_documents(
        add_conflicting_columns(create_documents_df(spark, rows, 4)),
        packing=PackingConfig(512, open_windows=3),
    )
    pieces = packed_df.collect()
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(packed_df).collect()
    }
    actual = Counter(
        (
            piece.doc_id,
            piece.doc_tokens,
            piece.start + i,
            int(sequences[piece.sequence_id][piece.offset + i]),
        )
        for piece in pieces
        for i in range(piece.length)
    )
    encoded = [(doc_id, [*ids_of(text), 0]) for doc_id, text in rows]
    assert actual == Counter(
        (doc_id, len(ids), *token)
        for doc_id, ids in encoded
        for token in enumerate(ids)
    )
    lengths = sequence_lengths(pieces)
    assert max(lengths) == 512 and sum(length < 504 for length in lengths) <= 2


def test_handles_empty_input(spark):
    assert pack_documents(create_documents_df(spark, [])).collect() == []


def test_packed_pieces_query_on_sample_data(spark, sample_dir, ids_of):
    pieces = queries.packed_pieces(spark, sample_dir).collect()
    tokens_by_doc = {
        row[0]: np.array([*ids_of(row[1]), 0], "<u4")
        for row in read_sample_rows(sample_dir)
    }
    next_start = dict.fromkeys(tokens_by_doc, 0)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert (piece.start, piece.doc_tokens) == (
            next_start[piece.doc_id],
            len(tokens_by_doc[piece.doc_id]),
        )
        assert piece.ids_crc32 == zlib.crc32(
            tokens_by_doc[piece.doc_id][piece.start : piece.start + piece.length]
        )
        next_start[piece.doc_id] += piece.length
    assert next_start == {
        doc_id: len(tokens) for doc_id, tokens in tokens_by_doc.items()
    }
    lengths = sequence_lengths(pieces)
    assert max(lengths) == 1024 and np.mean(lengths) > 0.995 * 1024
