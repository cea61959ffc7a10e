"""Task-local operations on word shingle sets: hashing, MinHash signatures and exact intersection sizes."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from forecourt.llm.batches import Words, window_hashes

NUM_MINHASH_TOKENS = 64
_MINHASH_MULTIPLIERS = np.array(
    [
        [xxhash.xxh32_intdigest(b"", seed=seed) | 1]
        for seed in range(NUM_MINHASH_TOKENS)
    ],
    np.uint32,
)
_COLUMNS = 4096
_ENTRIES_PER_SLICE = 1 << 20


def shingle_sets(texts: pa.Array, shingle_size: int) -> Iterator[np.ndarray]:
    """Yield each text's distinct shingles of ``shingle_size`` words as sorted 64-bit hashes.

    Only ASCII letters are lowercased. A text with fewer words has a single shingle, and a text with no
    words has none.
    """
    words = Words.of(pc.ascii_lower(texts))
    word_hashes = words.hashes()
    offsets = words.bounds().tolist()
    shingles = window_hashes(word_hashes, range(shingle_size))
    for start, stop in zip(offsets, offsets[1:]):
        if stop - start < shingle_size:
            yield window_hashes(word_hashes[start:stop], range(max(stop - start, 1)))
        else:
            sorted_shingles = np.sort(shingles[start : stop - shingle_size + 1])
            yield np.append(
                sorted_shingles[:1],
                sorted_shingles[1:][sorted_shingles[1:] != sorted_shingles[:-1]],
            )


def minwise_tokens(shingles: np.ndarray) -> np.ndarray:
    """Return the MinHash signature: the minimum shingle under each of ``NUM_MINHASH_TOKENS`` hash functions.

    Two sets match on a given token with probability equal to their Jaccard similarity.
    """
    while True:
        chunks = [
            shingles[offset : offset + _COLUMNS]
            for offset in range(0, len(shingles), _COLUMNS)
        ]
        minima = [
            chunk[
                (_MINHASH_MULTIPLIERS * (chunk >> 32).astype(np.uint32)).argmin(axis=1)
            ]
            for chunk in chunks
        ]
        if len(minima) == 1:
            return minima[0].astype(np.int32)
        shingles = np.concatenate(minima)


def intersection_sizes(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Return the pairwise intersection sizes of ``sets``, computed as their incidence matrix times its transpose.

    To bound memory use, the hashes are processed one range at a time and the matrix in chunks of columns.
    """
    num_slices = sum(map(len, sets)) // _ENTRIES_PER_SLICE + 1
    split_points = np.array(
        [(i << 64) // num_slices for i in range(1, num_slices)], np.uint64
    )
    counts = np.zeros((len(sets), len(sets)))
    for parts in zip(
        *(
            np.split(shingles, np.searchsorted(shingles, split_points))
            for shingles in sets
        )
    ):
        values = np.concatenate(parts)
        order = np.argsort(values)
        values = values[order]
        rows = np.repeat(np.arange(len(sets)), list(map(len, parts)))[order]
        is_boundary = np.ones(len(values) + 1, bool)
        is_boundary[1:-1] = values[1:] != values[:-1]
        is_shared = ~(is_boundary[:-1] & is_boundary[1:])
        rows = rows[is_shared]
        columns = np.cumsum(is_boundary[:-1][is_shared]) - 1
        for offset in range(0, columns[-1] + 1 if len(columns) else 0, _COLUMNS):
            start, stop = np.searchsorted(columns, [offset, offset + _COLUMNS])
            incidence = np.zeros(
                (len(sets), columns[stop - 1] - offset + 1), np.float32
            )
            incidence[rows[start:stop], columns[start:stop] - offset] = 1
            counts += incidence @ incidence.T
    np.fill_diagonal(counts, list(map(len, sets)))
    return counts.astype(np.int64)
