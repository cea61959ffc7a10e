"""Test that a CSV file parses identically in one task or many, regardless of split boundaries.

The files are synthetic, and many are deliberately malformed.
"""

import csv
import random
from datetime import date
from urllib.parse import urlparse

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id

from forecourt import cli
from forecourt.models.trees import BoostingConfig
from forecourt.plans import impute, ingest
from forecourt.queries.sql import load_sql
from forecourt.runtime import materialize
from forecourt.schemas import CLEANED_ADS
from forecourt.sources import csv_records
from forecourt.sources.cleaned_files import read_cleaned_file
from forecourt.sources.csv_folders import read_csv
from forecourt.sources.csv_records import read_records
from forecourt.sources.exports import (
    AD_EXPORT,
    FUEL_EXPORT,
    bad_records,
    validate_large_files,
    good_records,
)
from forecourt.sources.tables import read_table
from tests.brute_force import exports
from tests.odd_tables import FUEL_HEADER
from tests.support import assert_rows, append_records, records, run_sql, stored


@pytest.fixture
def cut_into_ranges(spark, monkeypatch):
    """Return a function that forces the large-file reader, with a given split size and small Arrow batches."""
    conf_overrides = {
        "spark.sql.files.openCostInBytes": 0,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 37,
    }
    original_materialize = csv_records.materialize

    def materialize_with_overrides(df):
        for key, value in conf_overrides.items() if "if_inside" in df.columns else []:
            spark.conf.set(key, value)
        try:
            return original_materialize(df)
        finally:
            for key in conf_overrides:
                spark.conf.unset(key)

    def set_split_size(size):
        conf_overrides["spark.sql.files.maxPartitionBytes"] = size
        monkeypatch.setattr("forecourt.sources.exports.LARGE_FILE_BYTES", 0)
        monkeypatch.setattr(csv_records, "materialize", materialize_with_overrides)

    return set_split_size


def write_rows(path, rows):
    with open(path, "w", newline="", encoding="utf-8") as file:
        csv.writer(file).writerows(rows)
    return str(path)


def random_content(seed, length):
    tokens = ['"', '"', '""', ",", ",", "\n", "\n", "\r\n", "\r", "a", "é\\"]
    return "".join(random.Random(seed).choices(tokens, k=length))


@pytest.mark.parametrize(
    "content",
    [
        random_content(1, 3000) + "end",
        'a,"' + "1,2\n\n" * 900 + '"\nb',
        '"\n' * 2001,
        'a\n"' + "x" * 3000 + '\n""",b\r\n\r\n\nc\n',
    ],
    ids=[
        "noise",
        "records inside a quote",
        "readings that never agree",
        "a line longer than a range",
    ],
)
def test_records_match_sequential_reference_parser(
    spark, tmp_path, cut_into_ranges, content
):
    cut_into_ranges(500)
    (tmp_path / "file.csv").write_bytes(content.encode())
    actual = sorted(
        read_records(spark, f"{tmp_path}/file.csv")
        .select("record_no", "text")
        .collect()
    )
    expected = list(enumerate([fields] for fields in exports.split_records(content)))
    assert [
        (record_no, exports.split_records(text + "\r\n")) for record_no, text in actual
    ] == expected


def test_split_and_whole_file_reads_give_same_records_and_rejects(
    spark, tmp_path, cut_into_ranges
):
    lines = [
        (
            f'{n},"a\r\n{FUEL_HEADER}\n{n},a ""b""",c,2001,"",{n % 50}'
            if n % 7
            else random_content(n, 5)
        )
        for n in range(300)
    ]
    truncated_csv = f'\r\n{FUEL_HEADER}\r\n1,a,b,1,c,2\r\n2,"cut'
    contents = [
        "\n".join([FUEL_HEADER, *lines]),
        truncated_csv,
        "\n\r\n",
        "a\n1",
        FUEL_HEADER,
    ]
    files = [
        {"file_id": file_id, "kind": "fuel", "content": content}
        for file_id, content in enumerate(contents * 2)
    ]
    for file in files:
        metadata_line = f"#file_id={file['file_id']}\n" * (file["file_id"] % 2)
        path = (
            tmp_path
            / "landing"
            / (
                f"{file['file_id']}.csv"
                if metadata_line
                else f"file_id={file['file_id']}/a b.csv"
            )
        )
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes((metadata_line + file["content"]).encode())

    def scan(output_dir):
        valid_df = ingest.scan_landing(
            spark,
            f"{tmp_path}/landing",
            output_dir,
            FUEL_EXPORT,
            ["file_id", "record_pos"],
        )
        return valid_df, spark.read.parquet(f"{output_dir}/quarantine/fuel_exports")

    whole_file_rows, whole_file_rejects = map(records, scan(f"{tmp_path}/whole"))
    cut_into_ranges(3000)
    split_df, split_rejects_df = scan(f"{tmp_path}/ranged")

    assert_rows(split_df, whole_file_rows)
    assert_rows(split_df.drop("record_pos"), exports.scan(files, "fuel"))
    assert_rows(split_rejects_df, whole_file_rejects)
    assert {reject["reason"] for reject in whole_file_rejects} == {
        "empty",
        "bad_header",
        "bad_record",
    }
    assert (
        split_df.where("file_id = 0").select(spark_partition_id()).distinct().count()
        > 2
    )


def count_scanned_rows(df):
    """Return the total row count of the Parquet files that remain in the optimized plan of ``df``."""
    parquet_paths = [
        urlparse(file).path for file in df.inputFiles() if file.endswith(".parquet")
    ]
    return sum(pq.read_metadata(path).num_rows for path in parquet_paths)


@pytest.mark.parametrize("config", ["c", '"c\r\nd"'], ids=["no quotes", "quoted lines"])
def test_header_and_bad_records_are_found_without_scanning_valid_records(
    spark, tmp_path, cut_into_ranges, monkeypatch, config
):
    valid_lines = [f"{n},a,b,2001,{config},{n % 50}" for n in range(1000)]
    edge_case_lines = ["7,,,,,", "7,,,,,", "", "too short", "-1,a,b,2001,c,2", ",,,,,"]
    file = {
        "file_id": None,
        "kind": "fuel",
        "content": "\r\n".join(
            [FUEL_HEADER, *valid_lines[:500], *edge_case_lines, *valid_lines[500:]]
        ),
    }
    (tmp_path / "file.csv").write_bytes(file["content"].encode())
    cut_into_ranges(5000)
    header_scan_counts = []

    def materialize_spy(df):
        header_scan_counts.append(count_scanned_rows(df))
        return materialize(df)

    monkeypatch.setattr("forecourt.sources.exports.materialize", materialize_spy)
    validated = validate_large_files(spark, FUEL_EXPORT, f"{tmp_path}/file.csv")
    rejects_df = bad_records(validated)

    assert_rows(good_records(validated, FUEL_EXPORT), exports.scan([file], "fuel"))
    assert sorted(rejects_df.select("record_pos", "text").collect()) == list(
        enumerate(edge_case_lines[3:], start=502)
    )
    assert (
        max(*header_scan_counts, count_scanned_rows(rejects_df)) < len(valid_lines) / 4
    )


def test_unterminated_quote_does_not_load_whole_file_into_one_row(
    spark, tmp_path, cut_into_ranges, monkeypatch
):
    cut_into_ranges(1000)
    monkeypatch.setattr(csv_records, "MAX_RECORD_BYTES", 2000)
    (tmp_path / "file.csv").write_text('1,a\n2,"open\n' + "3,c\n" * 1000)
    first, second = sorted(
        read_records(spark, f"{tmp_path}/file.csv")
        .select("record_no", "text")
        .collect()
    )
    assert (
        first.text == "1,a"
        and second.text.startswith('2,"open')
        and len(second.text) < 1000
    )


def test_cli_cleans_crawl_from_single_file(spark, odd_dir, tmp_path, cut_into_ranges):
    rows = [
        [ad[name] for name in AD_EXPORT.fields] for ad in stored(odd_dir, "raw_ads")
    ]
    csv_path = write_rows(
        tmp_path / "crawl.csv",
        [["", *range(18)], [-5, *rows[0][1:]], ["too short"], *rows],
    )
    validated_file = exports.validate_file(
        {"kind": "ads", "content": (tmp_path / "crawl.csv").read_bytes().decode()}
    )
    append_records(tmp_path, "raw_ads", validated_file["rows"])
    append_records(tmp_path, "vehicle_catalog", stored(odd_dir, "vehicle_catalog"))
    cut_into_ranges(len(validated_file["content"]) // 5)

    cli.main(["clean-file", csv_path, f"{tmp_path}/output", "--catalog", odd_dir])

    cleaned_df = read_csv(spark, f"{tmp_path}/output/cleaned_ads", CLEANED_ADS)
    assert_rows(cleaned_df, run_sql(tmp_path, load_sql("clean_listings")))
    assert (
        len(pd.read_parquet(tmp_path / "output/quarantine/ads_exports"))
        == validated_file["bad_records"]
        >= 2
    )


_REQUIRED_COLUMNS = [
    name for name in CLEANED_ADS if name not in ("row_id", "alt_loc", "title", "body")
]


def test_cleaned_file_columns_are_resolved_by_name_and_cast(spark, tmp_path):
    header = ["unknown", "altLoc", *reversed(_REQUIRED_COLUMNS), "index"]
    input_ads = [
        {
            "index": -3,
            "price": 2**63 - 1,
            "year": 2012.0,
            "odometer": "1e+16",
            "date": "2020-02-04",
            "city": 'a\r\n"b',
        },
        {
            "index": "4.0",
            "price": "4500.0",
            "year": "new",
            "odometer": "nan",
            "date": "2020-02-30",
            "altLoc": " N/A",
        },
        {"index": 5, "make": "N/A", "model": "NULL"},
        {"index": "six"},
    ]
    csv_path = write_rows(
        tmp_path / "ads.csv",
        [header, *([ad.get(name) for name in header] for ad in input_ads), [7, 8]],
    )
    parsed_df = read_cleaned_file(spark, csv_path)
    expected = [
        {
            "row_id": -3,
            "price": 2**63 - 1,
            "year": 2012,
            "odometer": 1e16,
            "date": date(2020, 2, 4),
            "city": 'a\r\n"b',
        },
        {"row_id": 4, "price": 4500, "alt_loc": " N/A"},
        {"row_id": 5},
    ]
    assert_rows(
        parsed_df.where("reject is null").drop("reject"),
        [dict.fromkeys(CLEANED_ADS) | ad for ad in expected],
    )
    rejects_df = parsed_df.where("reject is not null").select(
        "reject.record_pos", "reject.reason"
    )
    assert sorted(rejects_df.collect()) == [(3, "bad_index"), (4, "bad_record")]


@pytest.mark.parametrize(
    ("rows", "message"),
    [
        ([], "no header"),
        ([_REQUIRED_COLUMNS[1:]], "no column index, price"),
        (
            [["index", *_REQUIRED_COLUMNS], *[[1] * (len(_REQUIRED_COLUMNS) + 1)] * 2],
            "several ads with the index 1",
        ),
    ],
)
def test_impute_file_rejects_invalid_input(spark, tmp_path, rows, message):
    with pytest.raises(ValueError, match=message):
        cli.main(
            [
                "impute-file",
                write_rows(tmp_path / "ads.csv", rows),
                f"{tmp_path}/output",
            ]
        )


def test_imputing_cleaned_file_matches_imputing_equivalent_table(
    spark, tiny_dir, tmp_path, cut_into_ranges
):
    ads = stored(tiny_dir, "archived_ads")
    boosting_config = BoostingConfig(max_rounds=3, depth=2)
    rows = [[ad[name] for name in CLEANED_ADS] for ad in reversed(ads)]
    csv_path = write_rows(tmp_path / "ads.csv", [CLEANED_ADS, *rows])
    expected = records(
        impute.impute_ads(
            read_table(spark, tiny_dir, "archived_ads"),
            f"{tmp_path}/table",
            boosting_config,
        )
    )
    cut_into_ranges(30_000)
    assert_rows(
        impute.impute_cleaned_file(
            spark, csv_path, f"{tmp_path}/output", boosting_config
        ),
        expected,
    )
