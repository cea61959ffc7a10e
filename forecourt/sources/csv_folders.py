"""Read and write CSV folders that round-trip free text, including whitespace, line breaks, quotes and backslashes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, nullif

from forecourt.functions.fields import nan_to_null
from forecourt.schemas import Schema, to_ddl
from forecourt.sources.files import replace_output

# Multiline text makes a file unsplittable, so files are kept small enough for one task each.
RECORDS_PER_FILE = 200_000

# Quotes are escaped by doubling. The second option defaults to NUL, which the parser would then drop from text.
QUOTE_OPTIONS = {"escape": '"', "charToEscapeQuoteEscaping": '"'}
# Without an explicit line separator, the reader would normalize CRLF inside a field to LF.
_CSV_OPTIONS = {
    **QUOTE_OPTIONS,
    "header": True,
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# A Unicode noncharacter, used as the reader's nullValue so that quoted empty strings are not read as null.
_EMPTY_STRING_SENTINEL = chr(0xFDD0)


def write_csv(rows: DataFrame, folder: str) -> None:
    """Overwrite ``folder`` with ``rows`` as CSV with a header. Nulls are written as empty, unquoted fields."""
    replace_output(
        rows.sparkSession,
        folder,
        rows.write.options(**_CSV_OPTIONS, maxRecordsPerFile=RECORDS_PER_FILE).csv,
    )


def read_csv(spark: SparkSession, folder: str, schema: Schema) -> DataFrame:
    """Read the output of ``write_csv``, applying the schema by position and failing on malformed records."""
    reader = spark.read.schema(to_ddl(schema)).options(**_CSV_OPTIONS)
    return reader.csv(
        folder, multiLine=True, nullValue=_EMPTY_STRING_SENTINEL, mode="FAILFAST"
    )


def publish_csv(rows: DataFrame, folder: str) -> DataFrame:
    """Write ``rows`` as CSV and read them back, so they are computed only once."""
    write_csv(rows, folder)
    return read_csv(rows.sparkSession, folder, dict(rows.dtypes))


def csv_sink(rows: DataFrame, folder: str) -> DataFrame:
    """Convert empty strings and NaN to null before ``publish_csv``, for tools with a single missing-value marker."""
    string_cols = {
        name: nullif(name, lit("")) for name, dtype in rows.dtypes if dtype == "string"
    }
    double_cols = {
        name: nan_to_null(col(name)) for name, dtype in rows.dtypes if dtype == "double"
    }
    return publish_csv(rows.withColumns(string_cols | double_cols), folder)
