"""Many-to-one joins that handle skewed join keys."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
    xxhash64,
    zeroifnull,
)

MAX_BROADCAST_BYTES = 32 << 20
ROWS_PER_SALT = 2_000
MAX_SALTS = 100_000
MAX_SALTED_KEYS = 10_000


def _fits() -> Column:
    return zeroifnull(F.sum(octet_length(to_json(struct("*"))))) <= MAX_BROADCAST_BYTES


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether ``table`` is at most ``MAX_BROADCAST_BYTES`` when serialized as uncompressed JSON."""
    return table.agg(_fits()).first()[0]


def check_broadcastable_groups(table: DataFrame, label: str) -> dict[str, bool]:
    """Run the ``fits_broadcast`` check for each of a few unioned tables, identified by the ``label`` column."""
    return dict(table.groupBy(label).agg(_fits()).collect())


class HotKeys(NamedTuple):
    """The most frequent join keys, up to ``MAX_SALTED_KEYS``, and the salt count for each."""

    key_hash: Column
    table: DataFrame | None

    @classmethod
    def of(
        cls, fact_df: DataFrame, keys: Sequence[str], count: str | None = None
    ) -> "HotKeys":
        """Find hot keys by counting rows per key, or by summing the ``count`` column of a pre-aggregated input."""
        # Cast before hashing: the hash is type-dependent, and both join sides must agree on which keys are hot.
        key_hash = xxhash64(
            *[col(key).try_cast(dict(fact_df.dtypes)[key]) for key in keys]
        )
        row_count = F.sum(count) if count else F.count("*")
        return cls(
            key_hash,
            fact_df.groupBy(key_hash.alias("_hot_key"))
            .agg(least(ceil(row_count / ROWS_PER_SALT), lit(MAX_SALTS)).alias("_salts"))
            .filter(col("_salts") > 1)
            .orderBy(desc("_salts"), "_hot_key")
            .limit(MAX_SALTED_KEYS),
        )

    def computed(self) -> "HotKeys":
        """Collect the hot keys once for reuse across joins. If there are none, those joins skip salting."""
        arrow_table = self.table.toArrow()
        return self._replace(
            table=(
                self.table.sparkSession.createDataFrame(arrow_table)
                if len(arrow_table)
                else None
            )
        )

    def with_salts(self, rows: DataFrame, name: str) -> DataFrame:
        """Add column ``name`` with the salt count for each row's key, which is 1 unless the key is hot."""
        joined_df = rows.withColumn("_hot_key", self.key_hash).join(
            broadcast(self.table), "_hot_key", "left"
        )
        return joined_df.withColumn(name, coalesce("_salts", lit(1))).drop(
            "_hot_key", "_salts"
        )


def salted_join(
    fact_df: DataFrame,
    dim_df: DataFrame,
    keys: Sequence[str],
    id_cols: Sequence[str],
    how: str = "left",
    hot: HotKeys | None = None,
    may_broadcast: bool = True,
) -> DataFrame:
    """Left- or inner-join ``dim_df`` to ``fact_df``, salting hot keys to spread them across tasks.

    Each hot key gets one salt per ``ROWS_PER_SALT`` fact rows, and its dimension row is replicated
    once per salt. All other keys are joined normally.
    ``id_cols`` distinguish fact rows that share a key. The salt is derived from their hash, so
    partitioning is deterministic across task retries. The key columns of ``fact_df`` are scanned twice,
    unless ``hot`` supplies the hot keys for some or all of those columns. If ``may_broadcast`` is false,
    both sides are shuffled regardless of Spark's size estimates.

    Adaptive query execution alone is not enough: it does not split skewed partitions in a join that
    follows an aggregation on the join keys.
    """

    def apply_join_hint(df: DataFrame) -> DataFrame:
        return df if may_broadcast else df.hint("merge")

    hot = hot or HotKeys.of(fact_df, keys)
    if hot.table is None:
        return fact_df.join(apply_join_hint(dim_df), list(keys), how)

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return hot.with_salts(df, "_salt").withColumn("_salt", salt)

    left_df = add_salt(fact_df, pmod(xxhash64(*id_cols), "_salt"))
    right_df = add_salt(dim_df, explode(sequence(lit(0), col("_salt") - 1)))
    return left_df.join(apply_join_hint(right_df), [*keys, "_salt"], how).drop("_salt")


def join_aggregated(
    fact_df: DataFrame, agg_df: DataFrame, keys: Sequence[str], id_cols: Sequence[str]
) -> DataFrame:
    """Left-join ``agg_df``, an aggregation by ``keys``, to ``fact_df`` without reshuffling all of ``agg_df``.

    The aggregation is already partitioned by key, and salting would reshuffle every row. Only the hot keys go
    through ``salted_join``; the other fact rows are shuffled to match the existing partitioning. Both joins reuse
    the aggregation's shuffle output. Only the hot keys are broadcast.
    """
    hot = HotKeys.of(fact_df, keys).computed()
    if hot.table is None:
        return salted_join(fact_df, agg_df, keys, id_cols, hot=hot, may_broadcast=False)

    def filter_keys(rows: DataFrame, is_hot: bool) -> DataFrame:
        return (
            hot.with_salts(rows, "_salt")
            .filter((col("_salt") > 1) == is_hot)
            .drop("_salt")
        )

    unsalted_df = filter_keys(fact_df, False).join(
        agg_df.hint("merge"), list(keys), "left"
    )
    salted_df = salted_join(
        filter_keys(fact_df, True),
        filter_keys(agg_df, True),
        keys,
        id_cols,
        hot=hot,
        may_broadcast=False,
    )
    return unsalted_df.unionByName(salted_df)


def join_dimension(
    fact_df: DataFrame,
    dim_df: DataFrame,
    keys: Sequence[str],
    id_cols: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Join ``dim_df`` to ``fact_df`` with a broadcast join if it is small enough, otherwise with ``salted_join``."""
    if fits_broadcast(dim_df):
        return fact_df.join(broadcast(dim_df), list(keys), how)
    return salted_join(fact_df, dim_df, keys, id_cols, how)
