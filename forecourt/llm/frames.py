"""DataFrame helpers for passing input columns through an operator without name collisions."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    lit,
    struct,
    transform,
    xxhash64,
)

from forecourt.operators.joins import fits_broadcast
from forecourt.runtime import materialize

MAX_DOC_ID = (1 << 63) - 1


def document_key() -> Column:
    """Build the ``doc`` key, which identifies and orders a document even if its ID is null or shared by another text."""
    sortable_id = coalesce(col("doc_id").cast("long"), lit(MAX_DOC_ID))
    return struct(sortable_id.alias("id"), xxhash64("text").alias("digest")).alias(
        "doc"
    )


def pack_row() -> Column:
    """Pack all columns into a ``row`` struct so that their names cannot collide with an operator's own columns."""
    return struct("*").alias("row")


def unpack_row(packed_df: DataFrame, **new_columns: Column) -> DataFrame:
    """Expand the ``row`` struct and add ``new_columns``, replacing any existing columns with the same names."""
    row = col("row")
    for name, column in new_columns.items():
        row = row.withField(name, column)
    return packed_df.select(row.alias("row")).select("row.*")


def materialize_for_join(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and add a broadcast hint if it is small enough. Otherwise the join shuffles as usual."""
    materialized_df = materialize(df)
    return (
        broadcast(materialized_df)
        if fits_broadcast(materialized_df)
        else materialized_df
    )


def join_findings(docs: DataFrame, findings_df: DataFrame) -> DataFrame:
    """Pack ``docs`` into ``row`` structs and left join ``findings_df``, which must have at most one row per ``doc``."""
    return docs.select(pack_row(), document_key()).join(
        materialize_for_join(findings_df), "doc", "left"
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row even if ``body`` references it inside a lambda."""
    return transform(array(value), lambda x: body(x))[0]
