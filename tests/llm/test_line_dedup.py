"""Tests for line deduplication against a brute-force reference implementation."""

import random
import re

import duckdb

from forecourt.llm import queries
from forecourt.llm.line_dedup import remove_repeated_lines
from forecourt.operators import joins
from tests.llm.corpus import (
    edge_case_rows,
    add_conflicting_columns,
    create_documents_df,
    rank,
    assert_same_rows,
)
from tests.support import get_physical_plan


def brute_force_line_dedup(rows, window=3):
    seen, results = set(), {}
    for doc_id, text in sorted(set(rows), key=lambda row: rank(row[0])):
        lines = (text or "").split("\n")
        non_blank_lines = [
            (line_number, line.strip(" \t\r"))
            for line_number, line in enumerate(lines)
            if line.strip(" \t\r")
        ]
        removed_lines = set()
        for start in range(len(non_blank_lines) - window + 1):
            line_numbers, content = zip(*non_blank_lines[start : start + window])
            if content in seen:
                removed_lines.update(range(line_numbers[0], line_numbers[-1] + 1))
            seen.add(content)
        deduped_text = "\n".join(
            line
            for line_number, line in enumerate(lines)
            if line_number not in removed_lines
        )
        results[doc_id, text] = (
            doc_id,
            deduped_text if removed_lines else text,
            len(removed_lines),
        )
    return [results[row] for row in rows]


def run_line_dedup(docs, **options):
    return remove_repeated_lines(docs, **options).select(
        "doc_id", "text", "n_lines_removed"
    )


def test_removes_later_duplicate_windows_and_merges_overlaps(spark):
    texts = [
        "a\nb\nc\nd",
        "x\na\nb\nc\nd\ny",
        "a\nb\nz\nc\nd",
        " b \n\nc\r\nd\n\nend",
        "p\nq\nr\np\nq\nr",
        "a\nb\nc",
    ]
    expected = [
        (texts[0], 0),
        ("x\ny", 4),
        (texts[2], 0),
        ("\nend", 4),
        ("p\nq\nr", 3),
        ("", 3),
    ]
    assert_same_rows(
        run_line_dedup(create_documents_df(spark, enumerate(texts))),
        [(n, *result) for n, result in enumerate(expected)],
    )


def test_handles_edge_cases_and_conflicting_columns(spark):
    result = remove_repeated_lines(
        add_conflicting_columns(create_documents_df(spark, edge_case_rows()))
    )
    expected = [
        (*row, "extra", "extra") for row in brute_force_line_dedup(edge_case_rows())
    ]
    assert_same_rows(
        result.select("doc_id", "text", "n_lines_removed", "lines", "doc"), expected
    )


def test_handles_empty_input(spark):
    assert run_line_dedup(create_documents_df(spark, [])).collect() == []


def test_handles_skew_with_broadcast_disabled(spark, scattered, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", -1)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 5)
    rng = random.Random(1)
    rows = [
        (n, "\n".join(rng.choices(["a", "a", "b", " c", "", f"own {n}"], k=n % 25)))
        for n in range(200)
    ]
    assert_same_rows(
        run_line_dedup(create_documents_df(spark, rows), window=4),
        brute_force_line_dedup(rows, 4),
    )


def test_query_matches_reference_sql_and_uses_no_python_udfs(spark, sample_dir):
    result = queries.line_dedup(spark, sample_dir)
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(queries.LINE_DEDUP_SQL).fetchall()
    assert any(removed for _, _, removed in expected)
    assert_same_rows(result, expected)
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(result))
