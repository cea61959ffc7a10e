"""Order-dependent operations that scale to groups of any size.

A window function sends an entire group to one task. To avoid that, the first or last row of a group is
selected with an aggregation, which combines map-side before the shuffle. Running totals and lags use
*slices*: rows are range-partitioned by group and sort order, so a large group spans many slices.
Windows run within each slice, and a one-row summary per slice carries state across slice boundaries.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    first,
    lag,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    zeroifnull,
)

from forecourt.runtime import materialize

_GROUP = "_group"
_SLICE = "_slice"
_SUMMARY = "_summary"
_SLICE_KEY = (_GROUP, _SLICE)


def _deduplicate_by_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], agg_func: Callable
) -> DataFrame:
    sort_key = struct(*order) if len(order) > 1 else col(order[0])
    # Aggregate each column separately instead of as one struct, so Spark can prune unused columns from the shuffle.
    agg_exprs = [
        agg_func(name, sort_key).alias(name)
        for name in rows.columns
        if name not in keys
    ]
    return rows.groupBy(*keys).agg(*agg_exprs).select(*rows.columns)


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the row with the lowest ``order`` for each key. Rows that tie on ``order`` must be exact duplicates."""
    return _deduplicate_by_key(rows, keys, order, min_by)


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the row with the highest ``order`` for each key. Rows that tie on ``order`` must be exact duplicates."""
    return _deduplicate_by_key(rows, keys, order, max_by)


def _with_slice_offsets(
    rows: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[str],
    summary: Column,
    offset_exprs: dict[str, Column],
) -> DataFrame:
    """Add each row's slice ID and the ``offset_exprs``, window expressions over its group's slice summaries.

    Only the last group in a slice can continue into another, so only those groups are summarized: at most two
    rows per slice, and none if there is a single slice. All other groups get nulls in the offset columns.
    """
    group_key = struct(*group_cols) if group_cols else lit(0)
    partitioned_df = rows.repartitionByRange(*group_cols, *order)
    # Range bounds are sampled, so materialize the slice assignment before anything depends on it.
    sliced_df = materialize(
        partitioned_df.withColumns({_GROUP: group_key, _SLICE: spark_partition_id()})
    )
    boundary_groups_df = (
        sliced_df.groupBy(_SLICE).agg(F.max(_GROUP).alias(_GROUP)).select(_GROUP)
    )
    summaries_df = (
        sliced_df.join(broadcast(boundary_groups_df), _GROUP, "left_semi")
        .groupBy(*_SLICE_KEY)
        .agg(summary.alias(_SUMMARY))
        .withColumns(offset_exprs)
        .drop(_SUMMARY)
    )
    if len(sliced_df.inputFiles()) == 1:
        summaries_df = summaries_df.filter(lit(False))
    return sliced_df.join(broadcast(summaries_df), list(_SLICE_KEY), "left")


def with_running_total(
    rows: DataFrame, group_cols: Sequence[str], order: Sequence[str], amount: Column
) -> DataFrame:
    """Add ``before``, the sum of ``amount`` over the group's preceding rows, and ``total``, the group's sum."""
    group_window = Window.partitionBy(_GROUP)
    slice_window = Window.partitionBy(*_SLICE_KEY)
    preceding_slices = group_window.orderBy(_SLICE).rowsBetween(
        Window.unboundedPreceding, -1
    )
    preceding_rows = slice_window.orderBy(*order).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offset_exprs = {
        "before": F.sum(_SUMMARY).over(preceding_slices),
        "total": F.sum(_SUMMARY).over(group_window),
    }
    return _with_slice_offsets(
        rows, group_cols, order, F.sum(amount), offset_exprs
    ).select(
        *rows.columns,
        (zeroifnull("before") + zeroifnull(F.sum(amount).over(preceding_rows))).alias(
            "before"
        ),
        coalesce("total", F.sum(amount).over(slice_window)).alias("total"),
    )


def with_previous(
    rows: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Add the group's ``previous`` and ``first`` rows, each as a struct of ``order`` and ``value_cols``."""
    row = struct(*order, *value_cols)
    group_window = Window.partitionBy(_GROUP).orderBy(_SLICE)
    slice_window = Window.partitionBy(*_SLICE_KEY).orderBy(*order)
    boundary_rows = struct(F.min(row).alias("first"), F.max(row).alias("last"))
    offset_exprs = {
        "previous": lag(f"{_SUMMARY}.last").over(group_window),
        "first": first(f"{_SUMMARY}.first").over(group_window),
    }
    return _with_slice_offsets(
        rows, group_cols, order, boundary_rows, offset_exprs
    ).select(
        *rows.columns,
        coalesce(lag(row).over(slice_window), "previous").alias("previous"),
        coalesce("first", first(row).over(slice_window)).alias("first"),
    )


def exact_medians(
    counts_df: DataFrame, group_cols: Sequence[str], value_col: str, count_col: str
) -> DataFrame:
    """Compute each group's exact ``median`` from a frequency table of its distinct values."""
    cumulative_df = with_running_total(
        counts_df, group_cols, [value_col], col(count_col)
    )
    midpoint = col("total") / 2
    # Either one value spans the midpoint, or it falls exactly between two values, which are averaged.
    middle_df = cumulative_df.filter(
        (col("before") <= midpoint) & (col("before") + col(count_col) >= midpoint)
    )
    return middle_df.groupBy(*group_cols).agg(avg(value_col).alias("median"))
