"""Helpers for building aggregate reports with a fixed set of rows."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline_outer, lit, struct

# Maps each report row's name to its aggregate expressions, keyed by column name.
ReportRows = Mapping[str, Mapping[str, Column]]


def labelled_rows(label_col: str, report_rows: ReportRows) -> Column:
    """Build an array with one struct per report row: its name in ``label_col``, followed by its columns."""
    return array(
        *[
            struct(
                lit(name).alias(label_col),
                *[expr.alias(column) for column, expr in columns.items()]
            )
            for name, columns in report_rows.items()
        ]
    )


def summarize(df: DataFrame, label_col: str, report_rows: ReportRows) -> DataFrame:
    """Aggregate ``df`` in a single pass into one row per entry of ``report_rows``, even if ``df`` is empty."""
    return df.agg(labelled_rows(label_col, report_rows).alias("rows")).select(
        inline_outer("rows")
    )
