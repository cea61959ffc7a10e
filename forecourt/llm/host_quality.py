"""Host-level quality filtering.

A host's raw failure rate is unreliable when it has few documents. Rates are therefore shrunk toward the
corpus mean using a beta prior fitted across all hosts, and the smoothed rate determines how each host's
documents are filtered. The text is read once; only a few counts per document are passed downstream.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    lit,
    lower,
    nullif,
    regexp_extract,
    try_divide,
    when,
)

from forecourt.llm.batches import Words, iter_chunks
from forecourt.operators.joins import join_dimension
from forecourt.runtime import materialize, ship_package

TRUSTED = "trusted"
WATCHED = "watched"
BLOCKED = "blocked"
QUALITY_METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
_SYMBOL_PATTERN = "[#*$%&|<>]"
_REPEAT_WINDOW = 3
# In pseudo-documents. The lower bound stops one bad page from blocking a host; the upper keeps the strength finite.
_PRIOR_STRENGTH_BOUNDS = (5.0, 1e6)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for documents (word counts and percentages) and for smoothed host failure rates.

    The base rules (length and repetition) apply to every host. The style rules (symbols and duplicate
    lines) are skipped for trusted hosts, where a failing page is more likely code or a table than junk.
    """

    least_words: int = 50
    most_repeat_percent: int = 50
    most_symbol_percent: int = 10
    most_dup_lines_per_100_words: int = 5
    trusted_below: float = 0.05
    blocked_above: float = 0.5

    def base_failed(self) -> Column:
        word_count = col("n_words")
        return (word_count < self.least_words) | (
            100 * col("n_repeat_words") > self.most_repeat_percent * word_count
        )

    def style_failed(self) -> Column:
        too_many_symbols = 100 * col("n_symbols") > self.most_symbol_percent * col(
            "word_chars"
        )
        return too_many_symbols | (
            100 * col("n_dup_lines")
            > self.most_dup_lines_per_100_words * col("n_words")
        )


@dataclass(frozen=True)
class BetaPrior:
    """Beta prior on host failure rates, parameterized by ``mean`` and ``strength`` (a pseudo-count of documents)."""

    mean: float
    strength: float

    def shrink(self, failure_count: Column, doc_count: Column) -> Column:
        return (failure_count + self.mean * self.strength) / (doc_count + self.strength)


def _dictionary_encode(keys: np.ndarray) -> np.ndarray:
    return pa.array(keys).dictionary_encode().indices.to_numpy().astype(np.int64)


def _in_repeated_window(words: Words) -> np.ndarray:
    """Flag each word in an n-gram that is repeated within its text. N-grams get exact integer IDs, not hashes."""
    ngram_count = max(len(words.codes) - _REPEAT_WINDOW + 1, 0)
    radix = max(len(words.vocabulary), 1)
    ngram_ids = words.owners[:ngram_count].astype(np.int64)
    for offset in range(_REPEAT_WINDOW):
        if ngram_ids.max(initial=0) >= np.iinfo(np.int64).max // radix:
            ngram_ids = _dictionary_encode(ngram_ids)
        ngram_ids = ngram_ids * radix + words.codes[offset : offset + ngram_count]
    starts = np.flatnonzero(
        words.owners[:ngram_count] == words.owners[_REPEAT_WINDOW - 1 :]
    )
    ngram_ids = _dictionary_encode(ngram_ids[starts])
    starts = starts[np.bincount(ngram_ids)[ngram_ids] > 1]
    is_repeated = np.zeros(len(words.codes), bool)
    for offset in range(_REPEAT_WINDOW):
        is_repeated[starts + offset] = True
    return is_repeated


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines = Words.of(texts, lambda strings: pc.split_pattern(strings, "\n"))
    lines = lines.respelled(pc.ascii_trim_whitespace(lines.vocabulary))
    is_duplicate = np.ones(len(lines.codes), bool)
    is_duplicate[
        np.unique(
            lines.owners * len(lines.vocabulary) + lines.codes, return_index=True
        )[1]
    ] = False
    return lines.totals(is_duplicate)


def _compute_metrics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        words = Words.of(chunk["text"])
        metrics = [
            np.diff(words.bounds()),
            words.totals(pc.utf8_length(words.vocabulary).to_numpy()[words.codes]),
            words.totals(
                pc.count_substring_regex(words.vocabulary, _SYMBOL_PATTERN).to_numpy()[
                    words.codes
                ]
            ),
            _count_duplicate_lines(chunk["text"]),
            words.totals(_in_repeated_window(words)),
        ]
        yield pa.record_batch(
            [chunk["doc_id"], chunk["host"], *metrics],
            ["doc_id", "host", *QUALITY_METRICS],
        )


def extract_host(source: Column) -> Column:
    """Extract the lowercase host from a URL or hostname, without the port or a leading ``www.``; null if absent."""
    host = regexp_extract(
        lower(source),
        r"^\s*(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?:www\.)?([^/?#:\s]*)",
        1,
    )
    return nullif(host, lit(""))


def fit_prior(hosts_df: DataFrame) -> BetaPrior:
    """Fit the prior to the per-host ``failures`` and ``documents`` counts by the method of moments.

    Each host with at least two documents gives unbiased estimates of its failure rate and squared rate.
    Hosts are weighted equally so that a single very large host does not dominate the prior.
    """
    failures = col("failures").cast("double")
    documents = col("documents").cast("double")
    rate = failures / documents
    squared_rate = try_divide(failures * (failures - 1), documents * (documents - 1))
    overall_mean, mean, mean_square = hosts_df.agg(
        avg(rate), avg(when(documents > 1, rate)), avg(squared_rate)
    ).first()
    min_strength, max_strength = _PRIOR_STRENGTH_BOUNDS
    variance = 0.0 if mean is None else mean_square - mean**2
    strength = mean * (1 - mean) / variance - 1 if variance > 0 else max_strength
    return BetaPrior(
        overall_mean or 0.0, min(max(strength, min_strength), max_strength)
    )


def evaluate_hosts(
    metrics_df: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return ``documents``, ``failures`` (of any rule), the smoothed ``host_rate`` and ``host_verdict`` per ``host``."""
    counts = [
        count("*").alias("documents"),
        count_if(rules.base_failed() | rules.style_failed()).alias("failures"),
    ]
    hosts_df = materialize(
        metrics_df.filter("host is not null").groupBy("host").agg(*counts)
    )
    rate = F.round(fit_prior(hosts_df).shrink(col("failures"), col("documents")), 6)
    verdict = (
        when(rate > rules.blocked_above, BLOCKED)
        .when(rate < rules.trusted_below, TRUSTED)
        .otherwise(WATCHED)
    )
    return hosts_df.withColumns({"host_rate": rate, "host_verdict": verdict})


def evaluate_documents(
    docs: DataFrame, rules: QualityRules = QualityRules(), source: str = "source"
) -> DataFrame:
    """Return each row's ``doc_id``, ``QUALITY_METRICS``, ``base_failed``, ``kept``, ``style_failed`` and host verdict.

    ``kept`` is false if a document fails the base rules or comes from a blocked host. Documents from watched
    hosts must also pass the style rules. Words are split on ASCII whitespace (space and tab through carriage return).

    Null and empty texts have no words and fail. A row without a host is treated as watched and has a null rate.
    Duplicate rows and rows with null IDs are all counted. A value exactly at a threshold passes. Other
    columns are dropped, and empty input produces empty output.
    """
    ship_package(docs.sparkSession)
    texts_df = docs.select(
        col("doc_id").cast("long"),
        extract_host(col(source).cast("string")).alias("host"),
        "text",
    )
    schema = ", ".join(
        ["doc_id long", "host string", *(f"{name} long" for name in QUALITY_METRICS)]
    )
    metrics_df = materialize(texts_df.mapInArrow(_compute_metrics, schema))
    verdict = coalesce("host_verdict", lit(WATCHED))
    passes_host_policy = (verdict == TRUSTED) | (
        (verdict == WATCHED) & ~rules.style_failed()
    )
    return join_dimension(
        metrics_df,
        evaluate_hosts(metrics_df, rules),
        ["host"],
        ["doc_id", *QUALITY_METRICS],
    ).select(
        "doc_id",
        *QUALITY_METRICS,
        rules.base_failed().alias("base_failed"),
        (~rules.base_failed() & passes_host_policy).alias("kept"),
        rules.style_failed().alias("style_failed"),
        "host",
        "host_rate",
        verdict.alias("host_verdict"),
    )
