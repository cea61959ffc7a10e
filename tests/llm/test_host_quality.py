"""Tests for document quality metrics and shrinkage of per-host failure rates, against a pure-Python reference."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from forecourt.llm import queries
from forecourt.llm.host_quality import QUALITY_METRICS, fit_prior, evaluate_documents
from forecourt.operators import joins
from forecourt.runtime import create_local_table
from tests.llm.corpus import (
    edge_case_rows,
    add_conflicting_columns,
    create_documents_df,
    random_text,
    assert_same_rows,
    read_sample_rows,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def measure(doc_id, text, *_):
    words = WORD.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_word_count = len(
        {
            pos + offset
            for pos, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    symbol_count = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(words) < 50 or 100 * repeated_word_count > 50 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        repeated_word_count,
        failed,
    )


def select_quality_metrics(df):
    return df.select("doc_id", *QUALITY_METRICS, "base_failed")


def test_handles_edge_cases_and_boundary_values(spark):
    rng = random.Random(5)
    texts = [
        "".join(rng.choices(["a", "b", "#", " ", " ", "\n", "\r"], k=n))
        for n in range(120)
    ]
    texts += [
        random_text(1, 49),
        random_text(1, 50),
        f"{random_text(2, 25)} {random_text(3, 50)} {random_text(2, 25)}",
        "a\n a\na \na\n \n ",
    ]
    rows = edge_case_rows() + list(enumerate(texts))
    assert_same_rows(
        select_quality_metrics(
            evaluate_documents(
                add_conflicting_columns(create_documents_df(spark, rows))
            )
        ),
        [measure(*row) for row in rows],
    )


def test_handles_empty_input_and_null_text(spark):
    assert evaluate_documents(create_documents_df(spark, [])).collect() == []
    assert_same_rows(
        select_quality_metrics(
            evaluate_documents(create_documents_df(spark, [(1, None, None, "a")]))
        ),
        [measure(1, None)],
    )


def test_verdicts_follow_smoothed_rates_with_broadcast_disabled(
    spark, scattered, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", -1)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 20)
    texts = {
        1: random_text(1, 60),
        2: random_text(1, 60).replace(" ", "### "),
        3: "too short",
    }
    hosts = {
        "https://www.Good.example:8080/a?b": (300, 1, 1),
        "mixed.example": (30, 5, 5),
        "http://user@spam.example/": (3, 20, 20),
        "tiny.example": (1, 0, 2),
        None: (1, 1, 0),
        **{f"usual{i}.example": (17, 1, 2) for i in range(6)},
    }
    rows = [
        (n, texts[n], None, host)
        for host, counts in hosts.items()
        for n in texts
        for _ in range(counts[n - 1])
    ]
    result = evaluate_documents(create_documents_df(spark, rows))
    expected_kept_ids = {"good.example": {1, 2}, "spam.example": set()}
    expected_verdicts = {"good.example": "trusted", "spam.example": "blocked"}
    result_rows = result.collect()
    assert len(result_rows) == len(rows)
    for row in result_rows:
        assert row.host_verdict == expected_verdicts.get(row.host, "watched")
        assert row.kept == (row.doc_id in expected_kept_ids.get(row.host, {1}))


def test_rates_and_verdicts_match_reference(spark):
    rng = random.Random(7)
    texts = {
        "good": random_text(1, 60),
        "style": random_text(1, 60).replace(" ", "### "),
        "base": "short",
    }
    categories_by_host = {
        f"host{i}.example": rng.choices(
            list(texts), [rng.choice([1, 8, 500]), 1, 1], k=2 + 5 * i
        )
        for i in range(20)
    }
    counts = {
        host: (len(categories) - categories.count("good"), len(categories))
        for host, categories in categories_by_host.items()
    }
    mean = np.mean([failed / size for failed, size in counts.values()])
    variance = (
        np.mean(
            [
                failed * (failed - 1) / (size * (size - 1))
                for failed, size in counts.values()
            ]
        )
        - mean**2
    )
    strength, expected = max(mean * (1 - mean) / variance - 1, 5), []
    for host, (failed, size) in counts.items():
        rate = round(float((failed + mean * strength) / (size + strength)), 6)
        allowed = [] if rate > 0.5 else ["good", "style"] if rate < 0.05 else ["good"]
        expected += [
            (doc_id, host, rate, category in allowed)
            for doc_id, category in enumerate(categories_by_host[host])
        ]
    assert (
        min(row[2] for row in expected) < 0.05 and max(row[2] for row in expected) > 0.5
    )

    rows = [
        (doc_id, texts[category], None, host)
        for host in categories_by_host
        for doc_id, category in enumerate(categories_by_host[host])
    ]
    assert_same_rows(
        evaluate_documents(create_documents_df(spark, rows)).select(
            "doc_id", "host", "host_rate", "kept"
        ),
        expected,
    )


def test_fit_prior_is_robust_to_large_outlier_host(spark):
    rng = np.random.default_rng(6)
    sizes = rng.integers(1, 60, 5000)
    hosts = [
        *zip(rng.binomial(sizes, rng.beta(4, 16, len(sizes))).tolist(), sizes.tolist()),
        (9 * 10**9, 10**10),
    ]
    prior = fit_prior(create_local_table(spark, hosts, "failures long, documents long"))
    assert (prior.mean, prior.strength) == pytest.approx((0.2, 20), rel=0.1)


def test_query_matches_reference_on_sample_data(spark, sample_dir):
    result = queries.host_quality(spark, sample_dir)
    assert_same_rows(
        select_quality_metrics(result),
        [measure(*row) for row in read_sample_rows(sample_dir)],
    )
    assert result.filter("kept and base_failed").isEmpty()
    labelled_df = result.filter("not base_failed").join(
        spark.read.parquet(f"{sample_dir}/labels.parquet"), "doc_id"
    )
    assert (
        np.mean([row.kept for row in labelled_df.filter("quality = 1").collect()])
        > 0.98
    )
