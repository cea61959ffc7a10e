"""NumPy routines for suffix deduplication: anchor selection for bucketing, and a depth-limited radix sort.

A suffix's *anchor* is a minimizer: a substring of its first ``depth`` bytes, selected from those bytes
alone. Suffixes that are equal to that depth therefore have equal anchors, so the anchor can serve as the
sort's leading digit. Adjacent suffixes usually share an anchor and are shuffled together as a *run*.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from forecourt.llm.batches import iter_run_bounds

MIN_DEPTH, MAX_DEPTH = 8, 4096
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Small enough for a slice to stay in the CPU cache and for an offset into it to fit in 16 bits.
_SLICE_SIZE = 1 << 15


class Runs(NamedTuple):
    """Runs of consecutive suffixes as parallel arrays: start position, suffix count, anchor hash and document id."""

    starts: np.ndarray
    counts: np.ndarray
    anchors: np.ndarray
    docs: np.ndarray

    def take(self, indexer: np.ndarray) -> "Runs":
        return Runs(*(field[indexer] for field in self))


def expand_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return every position in the given ranges as a flat array."""
    counts = counts.astype(np.int64)
    return np.repeat(starts - (np.cumsum(counts) - counts), counts) + np.arange(
        counts.sum()
    )


def mask_to_ranges(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and lengths of the maximal ranges where ``mask`` is true."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2] - edges[::2]


def _sliding_minimum(values: np.ndarray, window_size: int) -> np.ndarray:
    covered = 1
    while covered < window_size:
        step = min(covered, window_size - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


class Suffixes:
    """The suffixes of a byte buffer, truncated to their first ``depth`` bytes."""

    def __init__(self, content: np.ndarray, depth: int):
        self.size, self.depth = len(content), depth
        self._anchor_bytes = max(8, depth // 16 * 8)
        self._choices = depth - self._anchor_bytes + 1
        self._bytes = np.concatenate([content, np.zeros(2 * depth + 8, np.uint8)])
        self._words = np.ndarray(len(self._bytes) - 7, "<u8", self._bytes, strides=(1,))

    def hashes(self, positions: np.ndarray, length: int) -> np.ndarray:
        """Return a 64-bit hash of the ``length`` bytes at each position. ``length`` must be at least 8."""
        state = np.zeros(len(positions), np.uint64)
        for offset in [*range(0, length - 8, 8), length - 8]:
            state = (state ^ self._words[positions + offset]) * _HASH_MULTIPLIER
            state ^= state >> 32
        return state * _HASH_MULTIPLIER

    def runs(self, doc_offsets: np.ndarray, doc_ids: np.ndarray) -> Runs:
        """Group into runs all suffixes that have at least ``depth`` bytes left in their document.

        ``doc_offsets`` holds the document boundaries within the buffer.
        """
        starts = [np.zeros(0, np.int64)]
        anchor_positions = [np.zeros(0, np.int64)]
        for offset in range(0, self.size, _SLICE_SIZE):
            words = self._words[
                offset : min(offset + _SLICE_SIZE, self.size) + self._choices - 1
            ]
            ranks = ((words * _HASH_MULTIPLIER) >> 48).astype(
                np.uint32
            ) << 16 | np.arange(len(words), dtype=np.uint32)
            minimizers = _sliding_minimum(ranks, self._choices)
            change_points = np.flatnonzero(
                np.concatenate([[True], minimizers[1:] != minimizers[:-1]])
            )
            starts.append(offset + change_points)
            anchor_positions.append(
                offset + (minimizers[change_points] & 0xFFFF).astype(np.int64)
            )
        starts = np.concatenate(starts)
        anchor_positions = np.concatenate(anchor_positions)
        doc_indices = np.searchsorted(doc_offsets[:-1], anchor_positions, "right") - 1
        stops = np.minimum(
            np.append(starts, self.size)[1:],
            doc_offsets[doc_indices + 1] - self.depth + 1,
        )
        starts = np.maximum(starts, doc_offsets[doc_indices])
        runs = Runs(
            starts,
            stops - starts,
            self.hashes(anchor_positions, self._anchor_bytes),
            doc_ids[doc_indices],
        )
        return runs.take(runs.counts > 0)

    def content(self, runs: Runs) -> np.ndarray:
        """Return the bytes needed to sort each run, concatenated."""
        columns = np.arange(self._choices + self.depth - 1)
        windows = sliding_window_view(self._bytes, len(columns))
        parts = [
            windows[runs.starts[offset : offset + _SLICE_SIZE]][
                columns
                < runs.counts[offset : offset + _SLICE_SIZE, None] + self.depth - 1
            ]
            for offset in range(0, len(runs.starts), _SLICE_SIZE)
        ]
        return np.concatenate([self._bytes[:0], *parts])

    def equal_groups(
        self, runs: Runs
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Group equal suffixes of ``runs`` by sorting them, one batch of anchors at a time.

        For each batch, yields the suffix positions, the position of each suffix's first occurrence, and
        whether that first occurrence is in an earlier document.
        """
        runs = runs.take(np.lexsort((runs.starts, runs.docs, runs.anchors)))
        counts = runs.counts.astype(np.int64)
        group_starts = np.searchsorted(runs.anchors, runs.anchors)
        for start, stop in iter_run_bounds(
            (np.cumsum(counts) - counts)[group_starts] // _SLICE_SIZE
        ):
            sizes = counts[start:stop]
            positions = expand_ranges(runs.starts[start:stop], sizes)
            doc_ids = np.repeat(runs.docs[start:stop], sizes)
            first_indices = self._radix_sort(
                positions,
                np.repeat(group_starts[start:stop] - start, sizes).astype(np.uint64),
            )
            yield positions, positions[first_indices], doc_ids[first_indices] < doc_ids

    def _radix_sort(self, positions: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
        """Return, for each suffix, the index of the first suffix in its group with the same ``depth`` bytes.

        ``group_ids`` must be ascending. Each pass sorts the groups by their next digit, most significant
        first, and splits them where it differs. Singleton groups are resolved and excluded from later passes.
        """
        first_indices = np.arange(len(positions))
        tied, offset = first_indices.copy(), 0
        while offset < self.depth and len(tied):
            digit_bytes = min(
                (63 - int(group_ids[-1]).bit_length()) // 8, self.depth - offset
            )
            digits = self._words[positions[tied] + offset].byteswap() >> (
                64 - 8 * digit_bytes
            )
            keys = group_ids << (8 * digit_bytes) | digits
            order = np.argsort(keys, kind="stable")
            keys = keys[order]
            is_boundary = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
            is_tied = ~(is_boundary[:-1] & is_boundary[1:])
            tied = tied[order][is_tied]
            group_ids = np.cumsum(is_boundary[:-1][is_tied], dtype=np.uint64)
            offset += digit_bytes
        first_indices[tied] = tied[np.searchsorted(group_ids, group_ids)]
        return first_indices
