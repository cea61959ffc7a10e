"""Read cleaned ads from CSV files produced by external tools, resolving columns by name."""

import csv

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, from_csv, lit, struct, when

from forecourt.functions.text import to_integer
from forecourt.schemas import CLEANED_ADS, to_ddl
from forecourt.sources.csv_folders import QUOTE_OPTIONS
from forecourt.sources.csv_records import read_records
from forecourt.sources.exports import NULL_TOKENS, has_fields

# Header aliases, which take precedence over the canonical column names.
HEADER_NAMES = {"row_id": "index", "alt_loc": "altLoc"}
OPTIONAL_COLUMNS = ("alt_loc", "title", "body")


def _parse_header(records_df: DataFrame, path: str) -> list[str]:
    headers = records_df.filter("record_no = 0").select("text").distinct().take(2)
    if len(headers) != 1:
        raise ValueError(
            f"{path} has {'different headers' if headers else 'no header'}"
        )
    return next(csv.reader([headers[0].text]))


def _places(header: list[str], path: str) -> dict[str, int]:
    positions = {
        name: header.index(header_name)
        for name in CLEANED_ADS
        for header_name in (name, HEADER_NAMES.get(name))
        if header_name in header
    }
    if missing := [
        name
        for name in CLEANED_ADS
        if name not in positions and name not in OPTIONAL_COLUMNS
    ]:
        raise ValueError(
            f"{path} has no column {', '.join(HEADER_NAMES.get(name, name) for name in missing)}"
        )
    return positions


def _cast_field(text: Column, dtype: str) -> Column:
    if dtype in ("int", "bigint"):
        return to_integer(text, dtype)
    return when(~text.isin(*NULL_TOKENS), text).try_cast(dtype)


def read_cleaned_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV file of any size, or a folder of files with identical headers, as one ``CLEANED_ADS`` row per record.

    Unknown columns are ignored. Null tokens and unparseable values become null, and ``2012.0`` parses as the integer 2012.
    A record with the wrong field count, an unclosed quote or an unparseable id has a null ``row_id``, and its
    ``reject`` struct holds the ``record_pos``, ``reason`` and ``text``.
    """
    records_df = read_records(spark, path)
    header = _parse_header(records_df, path)
    positions = _places(header, path)
    raw_schema = {f"_c{i}": "string" for i in range(len(header))}
    fields = when(
        has_fields(col("text"), len(header)),
        from_csv("text", to_ddl(raw_schema), QUOTE_OPTIONS),
    )
    columns = [
        (
            _cast_field(col(f"fields._c{positions[name]}"), dtype)
            if name in positions
            else lit(None).cast(dtype)
        ).alias(name)
        for name, dtype in CLEANED_ADS.items()
    ]
    reason = when(col("fields").isNull(), "bad_record").otherwise("bad_index")
    reject = struct(
        (col("record_no") - 1).alias("record_pos"), reason.alias("reason"), "text"
    )
    ads_df = (
        records_df.filter("record_no > 0")
        .withColumn("fields", fields)
        .select(*columns, reject.alias("reject"))
    )
    return ads_df.withColumn("reject", when(col("row_id").isNull(), col("reject")))
