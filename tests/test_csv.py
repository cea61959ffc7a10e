"""Tests for validating and parsing incoming CSV exports, and for lossless CSV round trips."""

import math

import pytest
from hypothesis import HealthCheck, Phase, example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import count_distinct, spark_partition_id

from forecourt.plans import ingest
from forecourt.plans.outputs import publish_table
from forecourt.queries import exports as queries
from forecourt.queries.sql import load_sql
from forecourt.runtime import create_local_table, scratch_folder
from forecourt.sources.csv_folders import publish_csv, write_csv
from forecourt.sources.exports import (
    AD_EXPORT,
    FUEL_EXPORT,
    validate_files,
    good_records,
    land_exports,
)
from forecourt.sources.tables import read_table
from tests.brute_force import exports
from tests.odd_tables import FUEL_HEADER, timestamp_near_dst
from tests.support import (
    assert_rows,
    append_records,
    create_input_df,
    records,
    run_sql,
    stored,
)

# Each example runs a Spark job over many strings, so limit the example count and disable shrinking.
few_examples = settings(
    max_examples=5,
    deadline=None,
    derandomize=True,
    phases=[Phase.explicit, Phase.generate],
    suppress_health_check=list(HealthCheck),
)


def test_validation_reports_and_quarantines_invalid_files_and_records(
    spark, data_dir, tmp_path
):
    files = stored(data_dir, "csv_exports")
    expected = [
        exports.validate_file(file)
        | {"redelivered": exports.is_redelivered(file, files)}
        for file in files
    ]

    assert_rows(ingest.validate_exports(spark, data_dir, str(tmp_path)), expected)

    rejects = [
        file | {"reason": file["status"]} for file in expected if file["status"] != "ok"
    ]
    rejects += [
        file | {"reason": "bad_record"}
        for file in expected
        for _ in range(file["bad_records"])
    ]
    assert_rows(
        spark.read.parquet(f"{tmp_path}/quarantine/exports").select(
            "file_id", "reason"
        ),
        rejects,
    )


@pytest.mark.parametrize(
    ("query", "kind"), [(queries.csv_scan_ads, "ads"), (queries.csv_scan_fuel, "fuel")]
)
def test_scan_matches_brute_force(spark, data_dir, query, kind):
    assert_rows(
        query(spark, data_dir), exports.scan(stored(data_dir, "csv_exports"), kind)
    )


def test_large_file_records_are_distributed_across_partitions(
    spark, odd_dir, scattered, monkeypatch
):
    monkeypatch.setattr("forecourt.sources.exports.LARGE_FILE_BYTES", 1000)
    ads_df = good_records(
        validate_files(read_table(spark, odd_dir, "csv_exports")), AD_EXPORT
    )
    assert_rows(ads_df, exports.scan(stored(odd_dir, "csv_exports"), "ads"))
    partition_counts_df = (
        ads_df.withColumn("task", spark_partition_id())
        .groupBy("file_id")
        .agg(count_distinct("task"))
    )
    assert min(count for _, count in partition_counts_df.collect()) > 1


def test_exports_are_cleaned_together_in_file_order(spark, data_dir, tmp_path):
    ads = sorted(
        exports.scan(stored(data_dir, "csv_exports"), "ads"),
        key=lambda ad: (ad["file_id"], ad["row_id"]),
    )
    append_records(
        tmp_path, "raw_ads", [ad | {"row_id": index} for index, ad in enumerate(ads)]
    )
    append_records(tmp_path, "vehicle_catalog", stored(data_dir, "vehicle_catalog"))
    cleaned = run_sql(tmp_path, load_sql("clean_listings"))

    expected = [
        ad | {name: ads[ad["row_id"]][name] for name in ("file_id", "row_id")}
        for ad in cleaned
    ]
    assert_rows(queries.clean_csv_exports(spark, data_dir), expected)


def test_sink_converts_only_empty_strings_and_nan_to_null(spark, data_dir):
    def is_blank(value):
        return value == "" or (isinstance(value, float) and math.isnan(value))

    ads = stored(data_dir, "raw_ads")
    expected = [
        {name: None if is_blank(value) else value for name, value in ad.items()}
        for ad in ads
    ]
    assert_rows(queries.csv_sink(spark, data_dir), expected)


# Generate strings from characters that commonly break CSV parsers.
_SPECIAL_CHAR_TEXT = st.text(
    list('"\\,\r\n \t#\0a\x85\N{AUTOMOBILE}\N{ZERO WIDTH NO-BREAK SPACE}'), max_size=6
)


@few_examples
@given(
    st.lists(
        st.tuples(st.none() | _SPECIAL_CHAR_TEXT, st.none() | _SPECIAL_CHAR_TEXT),
        min_size=150,
        max_size=200,
    )
)
@example([("x" * 200_000 + '"\n', "N/A"), ("", None)])
def test_round_trip_preserves_arbitrary_text(spark, text_pairs):
    df = create_local_table(
        spark,
        [(i, *pair) for i, pair in enumerate(text_pairs)],
        "id int, a string, b string",
    )
    assert_rows(publish_csv(df, scratch_folder(spark, "csv")), records(df))


@few_examples
@given(
    st.lists(
        st.tuples(_SPECIAL_CHAR_TEXT, _SPECIAL_CHAR_TEXT), min_size=150, max_size=200
    )
)
@example([('""\n' * 100_000, "x" * 200_000)])
def test_parses_arbitrary_quoted_text_from_export(spark, text_pairs):
    def quote_field(text):
        return '"' + text.replace('"', '""') + '"'

    lines = [
        f"{i},{quote_field(make)},,,{quote_field(config)},"
        for i, (make, config) in enumerate(text_pairs)
    ]
    file = {"file_id": 1, "kind": "fuel", "content": "\n".join([FUEL_HEADER, *lines])}
    parsed_df = good_records(
        validate_files(create_input_df(spark, "csv_exports", [file])), FUEL_EXPORT
    )
    expected = [
        {"make": make or None, "config": config or None} for make, config in text_pairs
    ]
    assert_rows(parsed_df.select("make", "config"), expected)


def test_overwrite_archives_previous_output(spark, tmp_path):
    write_csv(spark.range(0, 10, numPartitions=3), f"{tmp_path}/ads")
    assert_rows(
        publish_csv(spark.range(20, 22), f"{tmp_path}/ads"), [{"id": 20}, {"id": 21}]
    )
    assert len(list(tmp_path.glob("_replaced/ads-*/*.csv"))) == 3


def test_failed_write_leaves_previous_output_readable(spark, tmp_path):
    failing_df = spark.range(9, numPartitions=3).selectExpr(
        "if(id < 8, id, raise_error('stopped by the test')) AS id"
    )
    for publish in (publish_csv, publish_table):
        output_dir = f"{tmp_path}/{publish.__name__}"
        previous_df = publish(spark.range(2), output_dir)
        with pytest.raises(Exception, match="stopped by the test"):
            publish(failing_df, output_dir)
        assert_rows(previous_df, [{"id": 0}, {"id": 1}])


def test_landing_uses_bounded_buckets_alongside_file_id_partitions(spark, tmp_path):
    content = f"{FUEL_HEADER}\n1,a,b,2000,c,20"
    files = [
        {"file_id": file_id, "kind": "fuel", "content": content}
        for file_id in range(-1, 99)
    ]
    land_exports(
        create_input_df(spark, "csv_exports", files), FUEL_EXPORT, f"{tmp_path}/landing"
    )
    assert (
        len(list(tmp_path.glob("landing/*/part-*")))
        == 100
        > 3 * len(list(tmp_path.glob("landing/shelf=*")))
    )
    (tmp_path / "landing" / "file_id=500").mkdir()
    (tmp_path / "landing" / "file_id=500" / "export.csv").write_text(content)

    scanned_df = ingest.scan_landing(
        spark, f"{tmp_path}/landing", f"{tmp_path}/output", FUEL_EXPORT
    )
    assert sorted(scanned_df.select("file_id", "mpg").collect()) == [
        (file_id, 20) for file_id in [*range(-1, 99), 500]
    ]


def test_refuses_to_overwrite_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError, match="notes.txt"):
        write_csv(spark.range(1), str(tmp_path))
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_scan_is_empty_when_export_kind_has_no_files(spark, tmp_path):
    file = {
        "file_id": 1,
        "file_name": "a",
        "kind": "ads",
        "loaded_at": timestamp_near_dst(0),
        "content": "",
    }
    append_records(tmp_path, "csv_exports", [file])
    assert_rows(queries.csv_scan_fuel(spark, str(tmp_path)), [])
