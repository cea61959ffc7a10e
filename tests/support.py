"""Helpers for building small tables and comparing results."""

import math
import uuid
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from forecourt.runtime import create_local_table
from forecourt.schemas import TABLES, to_ddl

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def create_input_df(spark, table, records):
    """Create a DataFrame from ``records`` using an input table's schema. Missing fields are null."""
    schema = TABLES[table]
    return create_local_table(
        spark, [tuple(map(record.get, schema)) for record in records], to_ddl(schema)
    )


def append_records(folder, table, records):
    """Append ``records`` to an input table in ``folder`` as a new Parquet file."""
    schema = pa.schema(
        {name: _ARROW_TYPES[data_type] for name, data_type in TABLES[table].items()}
    )
    path = Path(folder, f"{table}.parquet", f"{uuid.uuid4().hex}.parquet")
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(records), schema), path)


def stored(folder, table):
    """Read the rows of an input table as dictionaries."""
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def run_sql(folder, statement):
    """Run a DuckDB statement against the tables in ``folder`` and return the rows as dictionaries."""
    with duckdb.connect() as connection:
        for table in TABLES:
            if Path(folder, f"{table}.parquet").exists():
                connection.from_arrow(
                    pq.read_table(f"{folder}/{table}.parquet")
                ).create(table)
        result = connection.sql(statement)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def records(result):
    """Collect the rows of a DataFrame as dictionaries."""
    return [row.asDict() for row in result.collect()]


def _equal(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_rows(result, expected):
    """Assert that a DataFrame's rows match the ``expected`` dictionaries, ignoring row order and extra keys."""

    def to_sorted_tuples(rows):
        values = [tuple(row[name] for name in result.columns) for row in rows]
        return sorted(
            values,
            key=lambda row: (
                repr([v for v in row if not isinstance(v, float)]),
                repr(row),
            ),
        )

    actual_rows = to_sorted_tuples(result.collect())
    expected_rows = to_sorted_tuples(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_equal, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def get_physical_plan(result):
    """Return a DataFrame's formatted physical plan as a string."""
    with redirect_stdout(StringIO()) as buffer:
        result.explain("formatted")
    return buffer.getvalue()
