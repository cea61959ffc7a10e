"""Test that each pipeline stage applies its filters and that clean documents are preserved."""

import pytest

import corpus_pipeline
from forecourt.runtime import create_local_table, materialize
from tests.llm.corpus import (
    edge_case_rows,
    add_conflicting_columns,
    create_documents_df,
    random_lines,
    random_text,
    replace_words,
    random_words,
)


def write_tables(spark, data_dir, rows):
    create_documents_df(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    benchmark = create_local_table(
        spark, [(1, random_text("question", 20))], "item_id long, text string"
    )
    benchmark.write.parquet(f"{data_dir}/benchmark.parquet")


def test_each_stage_drops_expected_documents(spark, tmp_path):
    clean_rows = [
        (n, "\n".join(random_lines(n, 5, lang)), lang, "site")
        for n, lang in enumerate(["en", "de"] * 10)
    ]
    original = random_words("original", 100)
    rows = clean_rows + [
        (101, "これは 日本語 の 文章 です"),
        (102, clean_rows[0][1]),
        (103, f"{random_text('own', 30)}\n{clean_rows[2][1]}"),
        (104, " ".join(original)),
        (105, replace_words(original, {50}, 1)),
        (106, f"{random_text('answer', 30)} {random_text('question', 20)}"),
        *(row for row in edge_case_rows() if row[0] not in (9004, 9007)),
    ]
    write_tables(spark, tmp_path, rows)
    docs, dropped = create_documents_df(spark, rows), {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == corpus_pipeline.COLUMNS
        stage_input = {row.doc_id: row for row in docs.collect()}
        docs = materialize(stage(spark, add_conflicting_columns(docs), str(tmp_path)))
        dropped[name] = stage_input.keys() - {
            row.doc_id for row in docs.select("doc_id").collect()
        }

    assert dropped == {
        "language_id": {101, 9001, 9002, 9003, 9005},
        "line_dedup": {102, 9009, None},
        "near_dedup": {105},
        "decontamination": {106},
        "packing": set(),
    }
    assert [tuple(stage_input[row[0]])[:4] for row in clean_rows] == clean_rows
    assert (stage_input[103].text, stage_input[103].n_chars) == (
        random_text("own", 30),
        len(random_text("own", 30)),
    )
    assert docs.filter("start = 0").count() == len(stage_input)


@pytest.mark.parametrize(
    ("name", "dropped"),
    [
        ("line_dedup", {9009}),
        ("near_dedup", {9009}),
        ("decontamination", set()),
        ("packing", set()),
    ],
)
def test_downstream_stage_handles_edge_cases_in_isolation(
    spark, tmp_path, name, dropped
):
    write_tables(spark, tmp_path, [])
    result = dict(corpus_pipeline.STAGES)[name](
        spark,
        add_conflicting_columns(create_documents_df(spark, edge_case_rows())),
        str(tmp_path),
    )
    assert {row.doc_id for row in result.select("doc_id").collect()} == {
        row[0] for row in edge_case_rows()
    } - dropped


def test_multiline_near_duplicate_keeps_only_edited_line(spark, tmp_path):
    original = random_lines("original", 12)
    edited = random_text("edited", 12)
    docs = create_documents_df(
        spark,
        [
            (1, "\n".join(original)),
            (2, "\n".join([*original[:5], edited, *original[6:]])),
        ],
    )
    for _, stage in corpus_pipeline.STAGES[1:3]:
        docs = materialize(stage(spark, docs, str(tmp_path)))
    assert sorted(docs.select("doc_id", "text").collect()) == [
        (1, "\n".join(original)),
        (2, edited),
    ]


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    write_tables(spark, tmp_path, [])
    result = corpus_pipeline.run_pipeline(spark, str(tmp_path))
    assert "ids" in result.columns and result.isEmpty()
