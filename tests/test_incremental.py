"""Test that stored tables and streams give the same result regardless of batching, failures and replays."""

import random
from contextlib import contextmanager
from functools import partial
from pathlib import Path
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException

from forecourt.operators import joins
from forecourt.operators.ordering import last_per_key
from forecourt.plans import incremental
from forecourt.queries.sql import load_sql
from forecourt.rules import CORRECTED_RULES
from forecourt.runtime import create_local_table
from forecourt.sources import files
from forecourt.sources.stored_table import StoredTable
from forecourt.streaming import pairing
from forecourt.streaming.ingest import stream_csv_ingest
from forecourt.streaming.listings import stream_clean_listings, stream_daily_quality
from forecourt.streaming.pairing import stream_ad_details
from tests.brute_force import exports
from tests.brute_force.crawl import Crawl
from tests.odd_tables import timestamp_near_dst
from tests.support import (
    assert_rows,
    append_records,
    create_input_df,
    get_physical_plan,
    run_sql,
    stored,
)


@contextmanager
def stop_at_write(number, recorded):
    """Inject and expect a failure at the ``number``-th stored table commit, after its marker is written if ``recorded``."""
    original_create, commit_paths = files.create, []

    def failing_create(spark, path, *content):
        commit_paths.extend([path] * ("/_done/" in path))
        if recorded or len(commit_paths) != number:
            original_create(spark, path, *content)
        if len(commit_paths) == number:
            raise ConnectionAbortedError("stopped by the test")

    with mock.patch.object(files, "create", failing_create):
        with pytest.raises(
            (ConnectionAbortedError, StreamingQueryException),
            match="stopped by the test",
        ):
            yield


class TestStoredTable:
    @pytest.fixture
    def table(self, spark, tmp_path):
        keep_latest = partial(last_per_key, keys=["key"], order=["version"])
        return StoredTable(
            spark,
            str(tmp_path),
            {"key": "string", "version": "int"},
            keep_latest,
            compact_every=2,
        )

    @pytest.fixture
    def rows(self, spark):
        return lambda **versions: create_local_table(
            spark, list(versions.items()), "key string, version int"
        )

    def test_new_table_is_empty(self, table):
        assert (table.read().collect(), table.batches()) == ([], [])

    def test_uncommitted_batch_is_invisible_and_replayed_batch_is_skipped(
        self, table, rows
    ):
        table.apply(rows(a=1), 0)
        with stop_at_write(1, recorded=False):
            table.apply(rows(a=9, lost=1), 1)
        assert dict(table.read().collect()) == {"a": 1}
        table.apply(rows(a=2), 1)
        table.apply(rows(a=7), 1)
        assert (dict(table.read().collect()), table.batches()) == ({"a": 2}, [0, 1])
        assert len(table.unused_folders()) == 1

    def test_compaction_preserves_rows_and_earlier_snapshots(self, table, rows):
        table.apply(rows(a=5, b=1), 0)
        snapshot_df = table.read()
        for batch_id, versions in enumerate([{"a": 1}, {"b": 2}, {"c": 1}], start=1):
            table.apply(rows(**versions), batch_id)
        assert sorted(table.read().collect()) == [("a", 5), ("b", 2), ("c", 1)]
        assert dict(snapshot_df.collect()) == {"a": 5, "b": 1}
        assert [Path(folder).name[:7] for folder in table.unused_folders()] == [
            "batch-0",
            "batch-1",
            "batch-2",
        ]

    def test_compaction_clusters_append_only_table_by_sort_key(
        self, spark, tmp_path, rows, scattered
    ):
        table = StoredTable(
            spark,
            str(tmp_path),
            {"key": "string", "version": "int"},
            compact_every=2,
            sort_key="key",
        )
        for batch_id in range(3):
            table.apply(rows(**dict.fromkeys("abcdef", batch_id)), batch_id)
        filtered_df = table.read().filter("key between 'b' and 'c'")
        assert sorted(filtered_df.collect()) == [
            (key, batch_id) for key in "bc" for batch_id in range(3)
        ]
        assert (
            filtered_df.select("_metadata.file_name").distinct().count()
            < len(filtered_df.inputFiles()) / 2
        )
        assert "GreaterThanOrEqual(key,b)" in get_physical_plan(filtered_df)

    def test_rejects_out_of_order_batch_ids(self, table, rows):
        table.apply(rows(a=1), 5)
        with pytest.raises(ValueError, match="cannot follow"):
            table.apply(rows(a=1), 4)


def test_update_resumes_mid_batch_and_ingests_new_ads(spark, odd_dir, tmp_path):
    source = tmp_path / "source"
    output = tmp_path / "output"
    ads = stored(odd_dir, "raw_ads")
    update = partial(incremental.update_cleaned_ads, spark, str(source), str(output))
    append_records(source, "vehicle_catalog", stored(odd_dir, "vehicle_catalog"))
    append_records(
        source,
        "raw_ads",
        [ad for ad in ads if ad["loaded_at"] <= timestamp_near_dst(26)],
    )
    with stop_at_write(3, recorded=False):
        update(batches=2)
    append_records(
        source,
        "raw_ads",
        [ad for ad in ads if ad["loaded_at"] > timestamp_near_dst(26)],
    )
    update(batches=1)
    output_paths = sorted(output.rglob("*"))

    assert_rows(update(), run_sql(odd_dir, load_sql("clean_listings")))
    assert sorted(output.rglob("*")) == output_paths


def test_late_arriving_ads_are_ingested_without_reprocessing(
    spark, odd_dir, tmp_path, monkeypatch
):
    source = tmp_path / "source"
    ads = sorted(
        stored(odd_dir, "raw_ads"), key=lambda ad: ad["loaded_at"], reverse=True
    )
    late_ads = ads[1::2]
    late_ads[:2] = late_ads[0] | {"loaded_at": ads[0]["loaded_at"]}, late_ads[1] | {
        "loaded_at": None
    }
    update = partial(
        incremental.update_cleaned_ads, spark, str(source), str(tmp_path / "output")
    )
    append_records(source, "vehicle_catalog", stored(odd_dir, "vehicle_catalog"))
    append_records(source, "raw_ads", ads[::2])
    update(batches=1)
    append_records(source, "raw_ads", late_ads)
    batch_sizes = []
    original_clean = incremental.clean_postings

    def clean_postings_spy(raw_ads, *args):
        batch_sizes.append(raw_ads.count())
        return original_clean(raw_ads, *args)

    monkeypatch.setattr(incremental, "clean_postings", clean_postings_spy)
    assert_rows(update(batches=2), run_sql(odd_dir, load_sql("clean_listings")))
    assert len(batch_sizes) == 2 and sum(batch_sizes) == len(late_ads)


@pytest.mark.parametrize(
    "job", [partial(incremental.update_cleaned_ads, batches=1), stream_clean_listings]
)
def test_changed_rules_or_catalog_raise_instead_of_returning_stale_ads(
    spark, odd_dir, tmp_path, job
):
    source = tmp_path / "source"
    run_job = partial(job, spark, str(source), str(tmp_path / "output"))
    append_records(source, "vehicle_catalog", stored(odd_dir, "vehicle_catalog"))
    append_records(source, "raw_ads", stored(odd_dir, "raw_ads")[:20])
    run_job()
    with pytest.raises(ValueError, match="other settings"):
        run_job(CORRECTED_RULES)
    append_records(
        source,
        "vehicle_catalog",
        [{"make_pos": 99, "make": "New", "model_pos": 1, "model": "One"}],
    )
    with pytest.raises(ValueError, match="other settings"):
        run_job()


def test_late_arriving_pages_with_lower_ids_are_ingested(spark, odd_dir, tmp_path):
    source = tmp_path / "source"
    pages = sorted(stored(odd_dir, "ad_pages"), key=lambda page: page["page_id"])
    update = partial(
        incremental.update_ad_texts,
        spark,
        str(source),
        str(tmp_path / "output"),
        batches=2,
    )
    append_records(source, "ad_pages", pages[len(pages) // 2 :])
    [file] = (source / "ad_pages.parquet").iterdir()
    file.rename(file.with_name("day [1] {a}.parquet"))
    update()
    append_records(source, "ad_pages", pages[: len(pages) // 2])
    assert_rows(update(), Crawl(odd_dir).upsert_ad_details())


def test_predictions_are_merged_once_and_only_into_matching_cohort(spark, tmp_path):
    complete_ad = {"year": 2012} | dict.fromkeys(
        "type size drive transmission fuel model make cylinders title_status condition".split(),
        "given",
    )
    null_overrides = [
        {},
        {"type": None, "condition": None},
        {"type": None, "drive": None},
        {"size": None},
    ]
    ads = [
        complete_ad | override | {"row_id": row_id}
        for row_id, override in enumerate(null_overrides)
    ]
    table = incremental.ImputedAdsTable(spark, str(tmp_path))
    table.upsert(create_input_df(spark, "archived_ads", ads), 0)

    for batch_id, value in [(1, "first"), (2, "second")]:
        predictions = [
            (row_id, target, value)
            for row_id in range(9)
            for target in ("type", "drive")
        ]
        table.merge(
            create_local_table(
                spark, predictions, "row_id bigint, target string, predicted string"
            ),
            batch_id,
        )

    expected = [ad | {"filled_column": None} for ad in ads]
    expected[1] |= {"type": "first", "filled_column": "type"}
    assert_rows(table.read().select("row_id", *complete_ad, "filled_column"), expected)


def _distinct_exports(folder):
    unique_files = {
        (file["file_name"], file["content"], file["kind"]): file
        for file in stored(folder, "csv_exports")
    }
    return exports.scan(unique_files.values(), "ads")


STREAMS = {
    stream_csv_ingest: (["csv_exports"], _distinct_exports),
    stream_ad_details: (
        ["result_pages", "ad_pages"],
        lambda folder: Crawl(folder).join_ad_details(),
    ),
    stream_clean_listings: (
        ["raw_ads"],
        partial(run_sql, statement=load_sql("clean_listings")),
    ),
    stream_daily_quality: (
        ["raw_ads"],
        partial(run_sql, statement=load_sql("daily_quality")),
    ),
}


@pytest.mark.parametrize("stream", STREAMS)
def test_stream_handles_out_of_order_input_and_restarts(
    spark, odd_dir, tmp_path, stream
):
    tables, compute_expected = STREAMS[stream]
    source = tmp_path / "source"
    append_records(source, "vehicle_catalog", stored(odd_dir, "vehicle_catalog"))
    run_stream = partial(
        stream, spark, str(source), str(tmp_path / "output"), files_per_batch=1
    )

    def append_chunk(chunk_index):
        for table in tables:
            rows = stored(odd_dir, table)
            random.Random(5).shuffle(rows)
            append_records(source, table, rows[chunk_index::3])

    append_chunk(0)
    with stop_at_write(1, recorded=False):
        run_stream()
    append_chunk(1)
    with stop_at_write(2, recorded=True):
        run_stream()
    append_chunk(2)
    assert_rows(run_stream(), compute_expected(odd_dir))


def test_rows_read_per_page_batch_do_not_grow_with_history(
    spark, tmp_path, monkeypatch
):
    source = tmp_path / "source"
    run_metrics = []
    original_drain = pairing.drain

    def drain_spy(*args):
        for progress in original_drain(*args).recentProgress:
            for state in progress.stateOperators:
                run_metrics[-1].append((progress.numInputRows, state.numRowsUpdated))
                assert (
                    state.customMetrics["rocksdbGetCount"] <= 3 * state.numRowsUpdated
                )

    def make_url(ad_id):
        return f"{random.Random(ad_id).getrandbits(64):016x}" if ad_id else "promoted"

    def ingest_pages(day, listed_ids, fetched_ids):
        # The markup is synthetic. Every result page also lists the promoted ad, making its URL a hot key.
        render_card = "<li><time class=result-date datetime=x></time><a class='result-title hdrlnk' href={}>car</a>".format
        result_pages = {
            ad_id: f"<ul class=rows>{render_card(make_url(0))}{render_card(make_url(ad_id))}"
            for ad_id in listed_ids
        }
        ad_pages = {
            ad_id: f"<section id=postingbody>{ad_id} on day {day}"
            for ad_id in fetched_ids
        }
        for table, pages in (("result_pages", result_pages), ("ad_pages", ad_pages)):
            rows = [
                {"page_id": 1000 * day + ad_id, "url": make_url(ad_id), "html": html}
                for ad_id, html in pages.items()
            ]
            append_records(
                source,
                table,
                [row | {"fetched_at": timestamp_near_dst(day)} for row in rows],
            )
        run_metrics.append([])
        return stream_ad_details(spark, str(source), str(tmp_path / "output"))

    monkeypatch.setattr(pairing, "drain", drain_spy)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 50)
    ingest_pages(1, range(1, 11), range(11))
    ingest_pages(2, range(11, 21), range(6, 16))
    ingest_pages(3, range(21, 511), range(16, 511))
    ingest_pages(4, range(511, 521), range(506, 516))
    joined_df = ingest_pages(5, [], [0])

    assert run_metrics[1] == run_metrics[3] == [(30, 16), (31, 16)]
    assert run_metrics[4] == [(1, 1), (13, 13)]
    for table in ("directory_pages", "menu_pages", "fuel_pages"):
        append_records(source, table, [])
    assert_rows(joined_df, Crawl(source).join_ad_details())
