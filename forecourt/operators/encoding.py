"""Label encoding, decoding and z-score standardization of feature columns."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    concat,
    lit,
    stddev_pop,
    when,
)
from pyspark.sql.types import NumericType

from forecourt.features import FEATURES
from forecourt.operators.joins import check_broadcastable_groups, salted_join
from forecourt.operators.ordering import with_running_total
from forecourt.runtime import materialize
from forecourt.schemas import CLEANED_ADS, Schema


def build_value_dictionary(
    df: DataFrame, columns: Sequence[str] = FEATURES
) -> DataFrame:
    """Number each column's distinct values in ascending order, as rows of ``column_name``, ``value`` and ``code``.

    Codes are dense and start at 0, and numeric columns are sorted numerically. Nulls get no code.
    """
    numeric_columns = [
        name for name in columns if isinstance(df.schema[name].dataType, NumericType)
    ]
    distinct_values = (
        df.unpivot(
            [],
            [col(name).cast("string").alias(name) for name in columns],
            "column_name",
            "value",
        )
        .filter(col("value").isNotNull())
        .distinct()
        .withColumn(
            "number",
            when(
                col("column_name").isin(numeric_columns),
                col("value").try_cast("double"),
            ),
        )
    )
    ranked = with_running_total(
        distinct_values, ["column_name"], ["number", "value"], lit(1)
    )
    return materialize(
        ranked.select("column_name", "value", col("before").cast("int").alias("code"))
    )


def _map_columns(
    df: DataFrame,
    dictionary: DataFrame,
    source_column: str,
    result_column: str,
    result_types: Mapping[str, str],
) -> DataFrame:
    """Map each column in ``result_types`` from the dictionary's ``source_column`` to its ``result_column``."""
    large_columns = [
        name
        for name, can_broadcast in check_broadcastable_groups(
            dictionary, "column_name"
        ).items()
        if not can_broadcast
    ]

    def build_join_key(column_name: Column, value_column: str) -> Column:
        return concat(column_name, lit(":"), col(value_column).cast("string")).alias(
            "_key"
        )

    # Including the column name in the join key lets all low-cardinality columns share one broadcast.
    lookup = dictionary.select(
        "column_name",
        build_join_key(col("column_name"), source_column),
        col(result_column).alias("_result"),
    )
    broadcast_lookup = broadcast(
        lookup.filter(~col("column_name").isin(large_columns)).drop("column_name")
    )
    mapped = df
    for name, data_type in result_types.items():
        keyed = mapped.select("*", build_join_key(lit(name), name))
        if name in large_columns:
            column_lookup = lookup.filter(col("column_name") == name).drop(
                "column_name"
            )
            joined = salted_join(
                materialize(keyed), column_lookup, ["_key"], ["row_id"]
            )
        else:
            joined = keyed.join(broadcast_lookup, "_key", "left")
        mapped = joined.withColumn(name, col("_result").try_cast(data_type)).drop(
            "_key", "_result"
        )
    return mapped


def encode_labels(
    df: DataFrame, dictionary: DataFrame, columns: Sequence[str] = FEATURES
) -> DataFrame:
    """Replace values with their codes. Nulls and values missing from the dictionary map to null."""
    return _map_columns(df, dictionary, "value", "code", dict.fromkeys(columns, "int"))


def decode_labels(
    encoded_df: DataFrame,
    dictionary: DataFrame,
    columns: Sequence[str] = FEATURES,
    schema: Schema = CLEANED_ADS,
) -> DataFrame:
    """Replace codes with their values, cast to the types in ``schema``. The inverse of ``encode_labels``."""
    return _map_columns(
        encoded_df,
        dictionary,
        "code",
        "value",
        {name: schema[name] for name in columns},
    )


class Scale(NamedTuple):
    """Scaling parameters for a column's z-score, ``(value - mean) * factor``. A constant column has factor 0."""

    mean: float
    factor: float


def compute_scales(
    encoded_df: DataFrame, columns: Sequence[str] = FEATURES
) -> dict[str, Scale]:
    """Compute the scales that give each column mean 0 and population variance 1."""
    stats = encoded_df.agg(
        *[array(avg(name), stddev_pop(name)) for name in columns]
    ).first()
    return {
        name: Scale(mean or 0.0, 1 / stddev if stddev else 0.0)
        for name, (mean, stddev) in zip(columns, stats)
    }


def standardize(encoded_df: DataFrame, scales: Mapping[str, Scale]) -> DataFrame:
    """Replace codes with their z-scores."""
    return encoded_df.withColumns(
        {name: (col(name) - mean) * factor for name, (mean, factor) in scales.items()}
    )
