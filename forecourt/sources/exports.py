"""Read and validate crawl exports: CSV files with a positional header such as ``,0,1,2,3,4``.

Delivered files may be truncated or mix line endings, and Spark's CSV reader would repair that
silently. They are therefore split into records and validated here, and only valid records are parsed.
A small file is split within a single row, and a large one across many tasks (see ``csv_records``).
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    concat_ws,
    format_string,
    from_csv,
    get,
    lit,
    octet_length,
    pmod,
    posexplode_outer,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sha2,
    size,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from forecourt.functions.text import regexp_extract_or_null, to_decimal, to_integer
from forecourt.operators.joins import join_dimension, salted_join
from forecourt.runtime import materialize
from forecourt.schemas import FUEL_ECONOMY, RAW_ADS, Schema, to_ddl
from forecourt.sources import files
from forecourt.sources.csv_folders import QUOTE_OPTIONS, read_csv, write_csv
from forecourt.sources.csv_records import LEADING_RECORDS, file_key, read_records

# Field values that are treated as null.
NULL_TOKENS = ("", "N/A", "n/a", "NA", "NULL", "null", "NaN", "nan")

# Larger files are read in byte ranges. If stored as a table row, their records are repartitioned before parsing.
LARGE_FILE_BYTES = 4 << 20
LANDING_FOLDERS = 32

# A quote opens only at the start of a field. All quantifiers are possessive, so matching
# takes linear time and cannot overflow the stack on long input.
_UNQUOTED_TEXT = r"(?:[^,\r\n]++|\r(?!\n))*+"
_OPEN_QUOTE = r'"[^"]*+(?:""[^"]*+)*+'
_FIELD = rf'(?:{_OPEN_QUOTE}"?+)?+{_UNQUOTED_TEXT}'
_CLOSED_FIELD = rf'(?:{_OPEN_QUOTE}"|(?!")){_UNQUOTED_TEXT}'
_RECORD = rf"({_FIELD}(?:,{_FIELD})*+)(?:\r?\n|\z)"
_FILE_ID_LINE_PATTERN = r"\A#file_id=(-?[0-9]+)"
_FILE_ID_PATH_PATTERN = r".*file_id=(-?[0-9]+)"


def has_fields(
    record: Column, field_count: int, first_field_pattern: str = _CLOSED_FIELD
) -> Column:
    """Check that a record has ``field_count`` fields, no unclosed quotes, and a first field matching the pattern."""
    return record.rlike(
        rf"\A{first_field_pattern}(?:,{_CLOSED_FIELD}){{{field_count - 1}}}\z"
    )


def _optionally_quoted(pattern: str | int) -> str:
    return f'(?:{pattern}|"{pattern}")'


@dataclass(frozen=True)
class ExportLayout:
    """The layout of one export type: the column name for each CSV field, and the target schema."""

    kind: str
    fields: Sequence[str]
    schema: Schema

    @property
    def positional_schema(self) -> Schema:
        """An all-string schema with columns named by position."""
        return {f"_c{position}": "string" for position in range(len(self.fields))}

    def is_header(self, record: Column) -> Column:
        """Check that a record is the expected header: an empty field followed by column numbers starting at 0."""
        return record.rlike(
            rf"\A{','.join(map(_optionally_quoted, ['', *range(len(self.fields) - 1)]))}\z"
        )

    def is_sound(self, record: Column) -> Column:
        """Check that a record starts with a row index and has the expected field count and no unclosed quotes."""
        return has_fields(record, len(self.fields), _optionally_quoted("[0-9]{1,18}"))

    def name_columns(self, positional_df: DataFrame) -> DataFrame:
        """Rename positional columns to their schema names, keeping the first occurrence of a duplicated column."""
        passthrough_columns = [
            name for name in positional_df.columns if name not in self.positional_schema
        ]
        renamed_columns = [
            col(f"_c{self.fields.index(name)}").alias(name) for name in self.schema
        ]
        return positional_df.select(*passthrough_columns, *renamed_columns)

    def cast_columns(self, df: DataFrame) -> DataFrame:
        """Cast columns to their schema types. Null tokens and unparseable numbers become null; no rows are dropped."""
        converters = {
            "string": lambda column: when(~column.isin(*NULL_TOKENS), column),
            "bigint": lambda column: column.try_cast("bigint"),
            "int": to_integer,
            "double": to_decimal,
        }
        return df.withColumns(
            {name: converters[dtype](col(name)) for name, dtype in self.schema.items()}
        )


_AD_FIELDS = [name for name in RAW_ADS for _ in range(2 if name == "condition" else 1)]
AD_EXPORT = ExportLayout("ads", _AD_FIELDS, RAW_ADS)
FUEL_EXPORT = ExportLayout("fuel", list(FUEL_ECONOMY), FUEL_ECONOMY)
_LAYOUTS = (AD_EXPORT, FUEL_EXPORT)


def publish_export(df: DataFrame, layout: ExportLayout, folder: str) -> DataFrame:
    """Write ``df`` as export files, replacing any previous output, and return the rows read back from them."""
    write_csv(
        df.select(*layout.fields).toDF("", *map(str, range(len(layout.fields) - 1))),
        folder,
    )
    written_df = read_export(df.sparkSession, layout, folder)
    return written_df.select(*[col(name).cast(dtype) for name, dtype in df.dtypes])


def read_export(spark: SparkSession, layout: ExportLayout, folder: str) -> DataFrame:
    """Read the files written by ``publish_export`` into named string columns."""
    return layout.name_columns(read_csv(spark, folder, layout.positional_schema))


def land_exports(exports_df: DataFrame, layout: ExportLayout, landing_dir: str) -> None:
    """Write each stored export of one type to its own file, across ``LANDING_FOLDERS`` partitions of ``landing_dir``.

    ``landing_dir`` must not exist yet. Spark chooses the file names, so each file's ID is prepended as its first line.
    """
    contents_df = exports_df.filter(col("kind") == layout.kind).select(
        pmod(xxhash64("file_id"), lit(LANDING_FOLDERS)).alias("shelf"),
        concat_ws("\n", format_string("#file_id=%d", "file_id"), "content"),
    )
    # The writer appends a line separator to every row. CRLF is the one that leaves all records unchanged.
    contents_df.write.option("maxRecordsPerFile", 1).partitionBy("shelf").text(
        landing_dir, lineSep="\r\n"
    )


def _file_id(embedded_id: Column, path_column: str) -> Column:
    candidates = (embedded_id, regexp_extract(path_column, _FILE_ID_PATH_PATTERN, 1))
    return coalesce(*[candidate.try_cast("bigint") for candidate in candidates]).alias(
        "file_id"
    )


def read_small_files(
    spark: SparkSession, layout: ExportLayout, landing_dir: str
) -> DataFrame:
    """Read each file up to ``LARGE_FILE_BYTES`` as a row of ``file_id``, ``content``, ``file_size`` and ``kind``.

    The ID comes from a leading ``#file_id=<id>`` line, falling back to ``file_id=<id>`` in the path.
    """
    id_pattern = rf"{_FILE_ID_LINE_PATTERN}\r?\n"
    files_df = spark.read.text(landing_dir, wholetext=True, recursiveFileLookup=True)
    return files_df.filter(col("_metadata.file_size") <= LARGE_FILE_BYTES).select(
        _file_id(regexp_extract("value", id_pattern, 1), "_metadata.file_path"),
        regexp_replace("value", id_pattern, "").alias("content"),
        "_metadata.file_size",
        lit(layout.kind).alias("kind"),
    )


def _file_status(header: Column, is_header: Column) -> Column:
    return when(header.isNull(), "empty").when(is_header, "ok").otherwise("bad_header")


def validate_large_files(
    spark: SparkSession, layout: ExportLayout, landing_dir: str
) -> DataFrame | None:
    """Run the ``validate_files`` checks on the files that ``read_small_files`` skips; return None if there are none.

    No row holds a whole file. The result has one row per record (``record_pos``, ``record``) and one per invalid file.
    """
    large_files_df = files.list_data_files(spark, landing_dir).filter(
        col("length") > LARGE_FILE_BYTES
    )
    if large_files_df.isEmpty():
        return None
    records_df = read_records(spark, landing_dir, LARGE_FILE_BYTES, layout.is_sound)
    record_no = col("record_no")
    text = col("text")
    is_prevalidated = col("routine")
    leading_df = records_df.filter(~is_prevalidated & (record_no < LEADING_RECORDS))
    headers_df = leading_df.groupBy("file").pivot("record_no", [0, 1]).agg(F.max(text))
    embedded_id = regexp_extract_or_null(col("0"), rf"{_FILE_ID_LINE_PATTERN}\z")
    header = when(embedded_id.isNull(), col("0")).otherwise(col("1"))
    metadata_df = (
        large_files_df.select(file_key(), "path")
        .join(headers_df, "file", "left")
        .select(
            "file",
            _file_id(embedded_id, "path"),
            lit(layout.kind).alias("kind"),
            _file_status(header, layout.is_header(header)).alias("status"),
            when(embedded_id.isNull(), 1).otherwise(2).alias("first_record"),
        )
    )
    metadata_df = materialize(metadata_df)
    # ``ok`` and ``good`` are constants for prevalidated records, so Spark prunes them when filtering for invalid ones.
    record = struct(text, (is_prevalidated | layout.is_sound(text)).alias("good"))
    return (
        join_dimension(
            records_df,
            metadata_df.filter("status = 'ok'"),
            ["file"],
            ["record_no"],
            "inner",
        )
        .withColumns(
            {
                "status": lit("ok"),
                "record_pos": record_no - col("first_record"),
                "record": record,
            }
        )
        .filter("record_pos >= 0")
        .unionByName(metadata_df.filter("status != 'ok'"), allowMissingColumns=True)
        .select("file_id", "kind", "status", "record_pos", "record")
    )


def _dispatch_by_kind(
    predicate: Callable[[ExportLayout, Column], Column], record: Column
) -> Column:
    return coalesce(
        *[
            when(col("kind") == layout.kind, predicate(layout, record))
            for layout in _LAYOUTS
        ]
    )


def validate_files(exports_df: DataFrame) -> DataFrame:
    """Validate each file, replacing ``content`` with ``status`` and a ``records`` array of (``text``, ``good``).

    ``status`` is ``ok``, ``empty`` or ``bad_header``. Only ``ok`` files have records.
    ``file_size`` is added unless the file system has already supplied it.
    """
    if "file_size" not in exports_df.columns:
        exports_df = exports_df.withColumn("file_size", octet_length("content"))
    raw_records = array_remove(regexp_extract_all("content", lit(_RECORD)), "")
    header = get("records", 0)
    status = _file_status(header, _dispatch_by_kind(ExportLayout.is_header, header))

    def validate_record(text: Column) -> Column:
        return struct(
            text.alias("text"),
            _dispatch_by_kind(ExportLayout.is_sound, text).alias("good"),
        )

    validated_records = transform(
        F.slice("records", 2, size("records")), validate_record
    )
    return (
        exports_df.withColumn("records", raw_records)
        .drop("content")
        .withColumn("status", status)
        .withColumn(
            "records", when(col("status") == "ok", validated_records).otherwise(array())
        )
    )


def _explode_records(checked: DataFrame) -> DataFrame:
    if "record_pos" in checked.columns:
        return checked
    return checked.select(
        "*", posexplode_outer("records").alias("record_pos", "record")
    )


def good_records(
    checked: DataFrame, layout: ExportLayout, keep_columns: Sequence[str] = ("file_id",)
) -> DataFrame:
    """Parse the valid records of validated files into typed columns, preceded by ``keep_columns``.

    ``keep_columns`` may include file-level columns and ``record_pos``, the record's position in its file.
    """
    records_df = _explode_records(checked.filter(col("kind") == layout.kind)).filter(
        "record.good"
    )
    is_large = col("file_size") > LARGE_FILE_BYTES
    if "records" in checked.columns and not checked.filter(is_large).isEmpty():
        records_df = records_df.filter(~is_large).unionByName(
            records_df.filter(is_large).repartition("file_id", "record_pos")
        )
    parsed = from_csv("record.text", to_ddl(layout.positional_schema), QUOTE_OPTIONS)
    positional_df = records_df.select(*keep_columns, parsed.alias("fields")).select(
        *keep_columns, "fields.*"
    )
    return layout.cast_columns(layout.name_columns(positional_df))


def bad_records(checked: DataFrame) -> DataFrame:
    """Return the rows to quarantine: ``file_id``, ``record_pos`` (-1 for a whole file), ``reason`` and ``text``."""
    return (
        _explode_records(checked)
        .filter((col("status") != "ok") | ~col("record.good"))
        .select(
            "file_id",
            coalesce("record_pos", lit(-1)).alias("record_pos"),
            when(col("status") == "ok", "bad_record")
            .otherwise(col("status"))
            .alias("reason"),
            "record.text",
        )
    )


def delivery_key() -> Column:
    """Return a hash of the file name and content, used to detect duplicate deliveries."""
    return unhex(sha2(concat_ws(":", sha2("file_name", 256), "content"), 256)).alias(
        "delivery"
    )


def validate_deliveries(exports_df: DataFrame) -> DataFrame:
    """Run ``validate_files``, adding the content-derived columns that ``validation_report`` needs."""
    return validate_files(
        exports_df.select(
            "*", delivery_key(), col("content").isNotNull().alias("has_content")
        )
    )


def validation_report(checked: DataFrame) -> DataFrame:
    """Report each delivery's status, its valid and invalid record counts, and whether it duplicates an earlier file."""
    validity_flags = col("records.good")
    report_df = checked.select(
        "file_id",
        "status",
        size(array_remove(validity_flags, False)).cast("bigint").alias("good_records"),
        size(array_remove(validity_flags, True)).cast("bigint").alias("bad_records"),
        "delivery",
        "has_content",
    )
    first_deliveries_df = report_df.groupBy("delivery").agg(
        F.min("file_id").alias("first_file_id")
    )
    is_redelivered = col("has_content") & (col("first_file_id") < col("file_id"))
    return salted_join(
        report_df, first_deliveries_df, ["delivery"], ["file_id"]
    ).select(
        "file_id",
        "status",
        "good_records",
        "bad_records",
        is_redelivered.alias("redelivered"),
    )
