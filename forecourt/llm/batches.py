"""Shared helpers for Python tasks: size-bounded Arrow batches, and tokenized text as NumPy arrays."""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

CHUNK_BYTES = 2 << 20
_ROW_BYTES = 64


def iter_run_bounds(values: np.ndarray) -> Iterator[tuple[int, int]]:
    """Yield the start and stop index of each run of equal values."""
    boundaries = np.flatnonzero(values[1:] != values[:-1]) + 1
    return pairwise([0, *boundaries.tolist(), len(values)] if len(values) else [])


def iter_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Slice batches into chunks of about ``CHUNK_BYTES`` of ``text`` to bound a task's memory usage."""
    for batch in batches:
        row_sizes = (
            pc.binary_length(batch["text"]).fill_null(0).to_numpy().astype(np.int64)
            + _ROW_BYTES
        )
        for start, stop in iter_run_bounds(
            (np.cumsum(row_sizes) - row_sizes) // CHUNK_BYTES
        ):
            yield batch.slice(start, stop - start)


def rebatch_by_key(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Rebatch input sorted by ``key`` so that no group spans two batches.

    For many small groups this is much cheaper than ``applyInArrow``, which sends each group separately.
    """
    buffered = []
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start or (buffered and buffered[-1][key][0].as_py() != keys[-1]):
            yield pa.Table.from_batches([*buffered, batch.slice(0, last_group_start)])
            buffered = []
        buffered.append(batch.slice(last_group_start))
    if buffered:
        yield pa.Table.from_batches(buffered)


def to_string_array(values: pa.Array) -> np.ndarray:
    """Convert to a NumPy array of Python strings, replacing nulls with empty strings."""
    return values.fill_null("").to_numpy(zero_copy_only=False)


@dataclass(frozen=True)
class Words:
    """Flattened, dictionary-encoded words: ``codes`` indexes ``vocabulary`` and ``owners`` indexes the source texts."""

    vocabulary: pa.Array
    codes: np.ndarray
    owners: np.ndarray
    n_texts: int

    @classmethod
    def of(cls, texts: pa.Array, split=pc.ascii_split_whitespace) -> "Words":
        """Tokenize ``texts``, by default on ASCII whitespace (space, and tab through carriage return)."""
        tokens = split(texts.fill_null(""))
        encoded = tokens.flatten().dictionary_encode()
        words = cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            tokens.value_parent_indices().to_numpy(),
            len(texts),
        )
        return words.respelled(words.vocabulary)

    def respelled(self, vocabulary: pa.Array) -> "Words":
        """Return a copy with the vocabulary replaced, dropping words that map to an empty string."""
        is_nonempty = (pc.binary_length(vocabulary).to_numpy() > 0)[self.codes]
        return replace(
            self,
            vocabulary=vocabulary,
            codes=self.codes[is_nonempty],
            owners=self.owners[is_nonempty],
        )

    def bounds(self) -> np.ndarray:
        """Return the offset of each text's first word, followed by the end offset of the last text."""
        return np.searchsorted(self.owners, np.arange(self.n_texts + 1))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across tasks."""
        vocab_hashes = map(
            xxhash.xxh3_64_intdigest,
            self.vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False),
        )
        return np.fromiter(vocab_hashes, np.uint64, len(self.vocabulary))[self.codes]

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-word ``values`` for each text."""
        return np.diff(
            np.concatenate([[0], np.cumsum(values, dtype=np.int64)])[self.bounds()]
        )


def window_hashes(hashes: np.ndarray, offsets: Sequence[int]) -> np.ndarray:
    """Combine the word hashes at the ascending ``offsets`` into one hash per position where the window fits."""
    n_windows = max(len(hashes) - offsets[-1], 0)
    combined = np.zeros(n_windows, np.uint64)
    for offset in offsets:
        combined += hashes[offset : offset + n_windows] * np.uint64(
            xxhash.xxh3_64_intdigest(b"", seed=offset) | 1
        )
    return combined
