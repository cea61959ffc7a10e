"""Deterministic shuffling into shards, using a Feistel permutation of the global row numbers.

Sorting by a random key would neither produce equal-sized shards nor allow locating a row without
reading the data. Here a row's shuffled position depends only on its row number, the row count and
the seed, and the mapping is invertible.
"""

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, expr, lit, to_json, xxhash64

from forecourt.llm.frames import unpack_row, pack_row
from forecourt.operators.ordering import with_running_total
from forecourt.runtime import ship_package

_FEISTEL_ROUNDS = 8
# The multipliers of the SplitMix64 finalizer.
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def _mix64(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


@dataclass(frozen=True)
class FeistelPermutation:
    """A seeded bijection of ``range(size)``.

    The Feistel network's domain is the smallest power of four that covers ``size``. Out-of-range outputs
    are permuted again until they are in range (cycle walking), which takes under four passes on average.
    """

    size: int
    seed: int = 0

    def places(self, row_numbers: np.ndarray) -> np.ndarray:
        """Return the shuffled position of each row number."""
        return self._walk(row_numbers, range(_FEISTEL_ROUNDS))

    def numbers(self, positions: np.ndarray) -> np.ndarray:
        """Return the row number at each shuffled position, where a position is ``slot * num_shards + shard``."""
        return self._walk(positions, range(_FEISTEL_ROUNDS)[::-1])

    def _walk(self, indices: np.ndarray, rounds: range) -> np.ndarray:
        values = np.asarray(indices).astype(np.uint64)
        if (values >= self.size).any():
            raise ValueError(f"only numbers from 0 to {self.size - 1} can be permuted")
        pending = np.arange(len(values))
        while len(pending):
            values[pending] = self._network(values[pending], rounds)
            pending = pending[values[pending] >= self.size]
        return values.astype(np.int64)

    def _network(self, values: np.ndarray, rounds: range) -> np.ndarray:
        half_bits = max(1, ((self.size - 1).bit_length() + 1) // 2)
        mask = (1 << half_bits) - 1
        left, right = values >> half_bits, values & mask
        for round_index in rounds:
            round_key = int.from_bytes(
                hashlib.sha256(f"{self.seed}:{round_index}".encode()).digest()[:8]
            )
            left, right = right, left ^ (_mix64(right ^ round_key) & mask)
        # Swap the halves back so that running the rounds in reverse order inverts the network.
        return (right << half_bits) | left


def assign_shards(docs: DataFrame, num_shards: int, seed: int = 0) -> DataFrame:
    """Add ``row_number``, ``shard`` and ``slot`` (the index within the shard), all zero-based and contiguous.

    Shard sizes differ by at most one row. Rows are numbered by ``doc_id``, nulls last, and then by a
    hash of all their columns, so the result does not depend on how the input is partitioned. Duplicate
    rows each get their own slot. With fewer rows than shards, the last shards are empty. Any column
    may be null; existing columns with an output column's name are overwritten. ``docs`` is evaluated
    more than once and must return the same rows each time.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    ship_package(docs.sparkSession)
    permutation = FeistelPermutation(docs.count(), seed)

    @arrow_udf("long")
    def permute_row_numbers(row_numbers: pa.Array) -> pa.Array:
        return pa.array(permutation.places(row_numbers.to_numpy()))

    sort_keys = {
        "unnamed": col("row.doc_id").isNull(),
        "id": col("row.doc_id"),
        "content": xxhash64(to_json("row")),
    }
    numbered_df = with_running_total(
        docs.select(pack_row()).withColumns(sort_keys), [], list(sort_keys), lit(1)
    )
    return unpack_row(
        numbered_df.withColumn("place", permute_row_numbers("before")),
        row_number=col("before"),
        shard=(col("place") % num_shards).cast("int"),
        slot=expr(f"place div {num_shards:d}"),
    )


def write_shards(
    sharded_df: DataFrame, output_dir: str, rows_per_file: int = 100_000
) -> None:
    """Write the output of ``assign_shards`` as Parquet, partitioned as ``shard=<n>/part=<m>`` and sorted by slot.

    ``output_dir`` must not exist yet. Each part holds ``rows_per_file`` consecutive slots, so a large shard
    is written by many tasks.
    """
    parts_df = sharded_df.withColumn("part", expr(f"slot div {rows_per_file:d}"))
    sorted_df = parts_df.repartition("shard", "part").sortWithinPartitions(
        "shard", "part", "slot"
    )
    sorted_df.write.partitionBy("shard", "part").parquet(output_dir)
