"""Tests for language identification: held-out accuracy and parity with exact kernel ridge regression."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from forecourt.llm import language_id, queries
from forecourt.llm.language_id import (
    LanguageModel,
    StringKernel,
    fit_language_model,
    identify_languages,
    filter_by_language,
)
from tests.llm.corpus import (
    SYLLABLES,
    edge_case_rows,
    add_conflicting_columns,
    create_documents_df,
    random_text,
    assert_same_rows,
    read_sample_rows,
)

LABELLED_ROWS = [
    (i, random_text(i, 10 + 5 * i, lang), lang) for lang in SYLLABLES for i in range(12)
]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [
        (1, None, "xx"),
        (2, "123", "yy"),
        (3, random_text(0, 9, "de"), None),
    ]
    return fit_language_model(
        add_conflicting_columns(
            create_documents_df(spark, LABELLED_ROWS + LABELLED_ROWS[:5] + invalid_rows)
        )
    )


def test_matches_kernel_ridge_regression_when_all_texts_are_landmarks(model):
    def extract_ngrams(text):
        padded = f" {text} "
        return {
            padded[pos : pos + length]
            for length in range(1, 5)
            for pos in range(len(padded) - length + 1)
        }

    train_ngrams = [extract_ngrams(text) for _, text, _ in LABELLED_ROWS]

    def kernel_matrix(ngram_sets):
        return np.array(
            [
                [len(a & b) / (len(a) * len(b)) ** 0.5 for b in train_ngrams]
                for a in ngram_sets
            ]
        )

    assert model.languages == ["de", "en", "ru"]
    targets = np.array(
        [[lang == name for name in model.languages] for _, _, lang in LABELLED_ROWS]
    )
    coefficients = np.linalg.solve(
        kernel_matrix(train_ngrams) + model.kernel.ridge * np.eye(len(train_ngrams)),
        targets,
    )
    texts = [random_text("new", 40, lang) for lang in SYLLABLES]
    assert model.outputs(pa.array(texts)) == pytest.approx(
        kernel_matrix(map(extract_ngrams, texts)) @ coefficients, abs=0.02
    )


def test_handles_edge_cases_and_conflicting_columns(spark, model):
    rows = [row for row in edge_case_rows() if row[0] not in (9004, 9007)] + [
        (1, random_text(1, 30, "ru").upper(), "de")
    ]
    result = identify_languages(
        add_conflicting_columns(create_documents_df(spark, rows)), model
    )
    languages = [
        "ru" if row[0] == 1 else "en" if any(map(str.isalpha, row[1] or "")) else "und"
        for row in rows
    ]
    expected = [(row[0], lang, "extra") for row, lang in zip(rows, languages)]
    assert_same_rows(result.select("doc_id", "lang_pred", "guess"), expected)
    assert all(
        row.score == 0 if row.lang_pred == "und" else 0.5 < row.score <= 1
        for row in result.collect()
    )


def test_breaks_ties_alphabetically(spark, model):
    tied_model = LanguageModel(
        model.kernel, model.languages, model.rows, model.weights[:, [0, 2, 2]]
    )
    assert_same_rows(
        identify_languages(
            create_documents_df(spark, [(1, random_text(1, 30, "ru"))]), tied_model
        ).select("lang_pred"),
        [("en",)],
    )


def test_long_text_is_not_truncated(model, monkeypatch):
    text = "1 " * 200_000 + random_text(1, 80, "de")
    assert model.languages[model.outputs(pa.array([text])).argmax()] == "de"
    unchunked_spectrum = model.kernel.spectrum(text[-900:])
    monkeypatch.setattr(language_id, "_CHARACTERS_PER_STEP", 7)
    assert (model.kernel.spectrum(text[-900:]) == unchunked_spectrum).all()


def test_filters_out_unknown_scripts_and_unwanted_languages(spark, model):
    docs = create_documents_df(
        spark,
        enumerate(
            [
                random_text(1, 30),
                random_text(1, 30, "de"),
                "これは 日本語 の 文章 です",
                None,
                "42",
            ]
        ),
    )
    assert_same_rows(filter_by_language(docs, model).select("doc_id"), [(0,), (1,)])
    assert_same_rows(filter_by_language(docs, model, ["de"]).select("doc_id"), [(1,)])


def test_predicts_undetermined_without_training_labels(spark, model):
    assert identify_languages(create_documents_df(spark, []), model).collect() == []
    docs = create_documents_df(spark, [(1, "text"), (2, None)])
    empty_model = fit_language_model(create_documents_df(spark, []))
    assert_same_rows(
        identify_languages(docs, empty_model).select("lang_pred", "score"),
        [("und", 0.0)] * 2,
    )
    assert_same_rows(filter_by_language(docs, empty_model).select("doc_id"), [(1,)])


def test_training_sample_is_capped_and_keeps_rare_languages(spark):
    docs = create_documents_df(
        spark,
        [(n, random_text(n, 20), "en") for n in range(500)]
        + [(500, random_text(0, 20, "ru"), "ru")],
    )
    sample = language_id._sample_training_texts(
        docs, StringKernel(texts_per_language=20)
    )
    assert_same_rows(sample.groupBy("lang").count(), [("en", 20), ("ru", 1)])
    with pytest.raises(ValueError, match="landmarks"):
        fit_language_model(docs, StringKernel(landmarks=1))


def test_query_is_accurate_on_mislabelled_held_out_documents(
    spark, sample_dir, tmp_path
):
    rows = read_sample_rows(sample_dir)
    held_out = {
        doc_id: lang
        for doc_id, _, lang, _ in rows
        if zlib.crc32(str(doc_id).encode()) % 4 == 2
    }
    relabelled = [
        (doc_id, text, "xx" if doc_id in held_out else lang)
        for doc_id, text, lang, _ in rows
    ]
    create_documents_df(spark, relabelled).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    result = queries.language_id(spark, str(tmp_path)).collect()
    assert (
        len(result) == len(rows)
        and {row.doc_id for row in result if row.held_out} == held_out.keys()
    )
    assert (
        np.mean(
            [row.lang_pred == held_out[row.doc_id] for row in result if row.held_out]
        )
        >= 0.97
    )
    assert all(0 <= row.score <= 1 and row.lang_pred != "xx" for row in result)
