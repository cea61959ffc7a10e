"""Pack tokenized documents into training sequences using bounded-space online best-fit bin packing.

Each partition streams its documents in a single pass and keeps a fixed number of bins open, so task memory
is independent of input size. Bins still open at the end are merged in two stages: each task repacks its own,
then shuffles only the one bin that may remain underfilled so it can be merged with those of other tasks.
"""

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field, replace
from itertools import chain
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    floor,
    lit,
    shiftright,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from forecourt.llm.batches import iter_chunks, to_string_array
from forecourt.llm.tokens import TOKEN_ID_DTYPE, Encoder, default_tokenizer_path
from forecourt.runtime import materialize, ship_package

PARTITIONS_PER_MERGE = 32
_PIECES_PER_BATCH = 1024
_SERIAL_BITS = 36
_PIECE_SCHEMA = pa.schema(
    {
        "sequence_id": pa.int64(),
        "offset": pa.int64(),
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "length": pa.int64(),
        "doc_tokens": pa.int64(),
        "ids": pa.binary(),
        "leftover": pa.bool_(),
    }
)
_get_free_tokens = attrgetter("room")


@dataclass(frozen=True)
class PackingConfig:
    """Tokens per sequence, max open bins per partition, padding allowed to avoid a split, and the EOS token id."""

    capacity: int = 1024
    open_windows: int = 128
    tolerated_padding: int = 8
    end_id: int = 0

    def __post_init__(self):
        if self.open_windows < 1 or not 0 <= self.tolerated_padding < self.capacity:
            raise ValueError(
                "packing needs an open window, and a capacity above the tolerated padding"
            )


class Piece(NamedTuple):
    """A contiguous slice of a document's token ids, beginning at offset ``start``."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray

    def split(self, length: int) -> tuple["Piece", "Piece"]:
        return self._replace(ids=self.ids[:length]), self._replace(
            start=self.start + length, ids=self.ids[length:]
        )


@dataclass
class SequenceBin:
    """A training sequence being packed, with its remaining capacity in ``room``."""

    room: int
    pieces: list[Piece] = field(default_factory=list)

    def take(self, piece: Piece) -> Piece:
        """Append as much of ``piece`` as fits and return the remainder."""
        head, remainder = piece.split(self.room)
        # Copy the slice: a view would keep the whole document in memory while the bin is open.
        self.pieces.append(head._replace(ids=head.ids.copy()))
        self.room -= len(head.ids)
        return remainder


def pack_best_fit(
    pieces: Iterable[Piece], packing: PackingConfig, open_bins: list[SequenceBin]
) -> Iterator[SequenceBin]:
    """Pack ``pieces`` in order and yield bins as they close. ``open_bins`` is updated in place, sorted fullest first.

    Each piece goes into the fullest bin it fits in. If it fits in none and the open-bin limit is reached, the
    fullest bin is emitted, after being filled with the head of the piece if its padding would exceed the tolerance.
    """
    for piece in pieces:
        while size := len(piece.ids):
            best_fit_idx = bisect_left(open_bins, size, key=_get_free_tokens)
            if best_fit_idx < len(open_bins):
                seq_bin = open_bins.pop(best_fit_idx)
            elif size >= packing.capacity or len(open_bins) < packing.open_windows:
                seq_bin = SequenceBin(packing.capacity)
            elif open_bins[0].room > packing.tolerated_padding:
                seq_bin = open_bins.pop(0)
            else:
                yield open_bins.pop(0)
                continue
            piece = seq_bin.take(piece)
            if seq_bin.room:
                insort(open_bins, seq_bin, key=_get_free_tokens)
            else:
                yield seq_bin


def repack_leftovers(
    pieces: Iterable[Piece], packing: PackingConfig
) -> Iterator[SequenceBin]:
    """Repack pieces from unfinished bins using best-fit decreasing, then merge the bins that remain underfilled."""
    sorted_pieces = sorted(
        pieces,
        key=lambda piece: (
            -len(piece.ids),
            piece.doc_id or 0,
            piece.start,
            piece.ids.tobytes(),
        ),
    )
    open_bins, final_bins = [], []
    yield from pack_best_fit(
        sorted_pieces, replace(packing, open_windows=len(sorted_pieces) + 1), open_bins
    )
    yield from (
        seq_bin for seq_bin in open_bins if seq_bin.room <= packing.tolerated_padding
    )
    remaining_pieces = chain.from_iterable(
        seq_bin.pieces
        for seq_bin in open_bins
        if seq_bin.room > packing.tolerated_padding
    )
    yield from pack_best_fit(
        remaining_pieces, replace(packing, open_windows=1), final_bins
    )
    yield from final_bins


def pack_pieces(
    pieces: Iterable[Piece], packing: PackingConfig
) -> Iterator[SequenceBin]:
    """Pack all ``pieces`` into bins. Only the last bin may exceed the padding tolerance."""
    open_bins = []
    yield from pack_best_fit(pieces, packing, open_bins)
    yield from repack_leftovers(
        chain.from_iterable(seq_bin.pieces for seq_bin in open_bins), packing
    )


def _to_record_batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.record_batch(list(map(list, zip(*rows))), schema=_PIECE_SCHEMA)


def _iter_piece_batches(
    bins: Iterable[SequenceBin], producer_id: int, packing: PackingConfig
) -> Iterator[pa.RecordBatch]:
    """Yield batches with one row per piece, assigning sequence ids from the range reserved for ``producer_id``."""
    rows = []
    for sequence_id, seq_bin in enumerate(bins, producer_id << _SERIAL_BITS):
        offset = 0
        is_leftover = seq_bin.room > packing.tolerated_padding
        for doc_id, doc_tokens, start, ids in seq_bin.pieces:
            rows.append(
                (
                    sequence_id,
                    offset,
                    doc_id,
                    start,
                    len(ids),
                    doc_tokens,
                    ids.tobytes(),
                    is_leftover,
                )
            )
            offset += len(ids)
        if len(rows) >= _PIECES_PER_BATCH:
            yield _to_record_batch(rows)
            rows = []
    if rows:
        yield _to_record_batch(rows)


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    packing: PackingConfig = PackingConfig(),
) -> DataFrame:
    """Tokenize documents and pack them into sequences, returning one row per document piece.

    The columns are ``sequence_id``, ``offset`` in the sequence, ``doc_id``, ``start`` in the document, ``length``,
    the document's total ``doc_tokens``, and the token ``ids`` as little-endian unsigned 32-bit integers.

    Each document is encoded as its token ids followed by ``end_id``, and every token lands in exactly one piece.
    At most one sequence per ``PARTITIONS_PER_MERGE`` partitions needs more than ``tolerated_padding`` tokens of
    padding. Sequence ids are not contiguous, and which documents share a sequence depends on the input partitioning.

    A null or empty text encodes to just ``end_id``, and a long text spans multiple sequences. Null ids are preserved,
    duplicate rows are packed separately, other columns are dropped, and empty input produces no rows.
    """
    ship_package(docs.sparkSession)
    encode = Encoder(tokenizer_file or default_tokenizer_path())
    eos_ids = np.array([packing.end_id], TOKEN_ID_DTYPE)

    def tokenize_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[Piece]:
        for chunk in iter_chunks(batches):
            for doc_id, text in zip(
                chunk["doc_id"].to_pylist(), to_string_array(chunk["text"])
            ):
                ids = np.concatenate([encode(text), eos_ids])
                yield Piece(doc_id, len(ids), 0, ids)

    # Partitions use even-numbered sequence id ranges and merge groups use odd ones, so ids never collide.
    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _iter_piece_batches(
            pack_pieces(tokenize_documents(batches), packing),
            2 * TaskContext.get().partitionId(),
            packing,
        )

    def merge_leftovers(key: tuple, table: pa.Table) -> pa.Table:
        pieces = [
            Piece(
                row["doc_id"],
                row["doc_tokens"],
                row["start"],
                np.frombuffer(row["ids"], TOKEN_ID_DTYPE),
            )
            for row in table.to_pylist()
        ]
        bins = repack_leftovers(pieces, packing)
        return pa.Table.from_batches(
            _iter_piece_batches(bins, 2 * key[0].as_py() + 1, packing), _PIECE_SCHEMA
        )

    schema = from_arrow_schema(_PIECE_SCHEMA)
    packed_df = materialize(
        docs.select(col("doc_id").cast("long"), "text").mapInArrow(
            pack_partition, schema
        )
    )
    merge_group = floor(
        shiftright("sequence_id", _SERIAL_BITS + 1) / PARTITIONS_PER_MERGE
    )
    merged_df = (
        packed_df.where("leftover")
        .withColumn("group", merge_group)
        .groupBy("group")
        .applyInArrow(merge_leftovers, schema)
    )
    return packed_df.where("not leftover").unionByName(merged_df).drop("leftover")


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its concatenated, unpadded ``ids`` and the start ``offsets`` of its pieces."""
    sorted_pieces = sort_array(collect_list(struct("offset", "ids"))).alias("pieces")
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.offset").alias("offsets"),
        )
    )
