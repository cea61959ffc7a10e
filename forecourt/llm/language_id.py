"""Language identification with string kernels.

The similarity of two texts is the cosine similarity of their sets of character n-grams, over all lengths up to
``longest_gram``. One-vs-rest kernel ridge regression is fitted in the span of a few landmark texts (the
Nystroem method), so only a landmarks-by-landmarks system is ever solved. The kernel is an inner product,
so the landmark coefficients reduce to one weight per n-gram and language, and a batch of texts is scored with
a single matrix product, without a shuffle.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    lit,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)

from forecourt.llm.batches import iter_chunks, to_string_array
from forecourt.llm.frames import unpack_row, pack_row
from forecourt.runtime import create_local_table, materialize, ship_package

UNDETERMINED = "und"
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_CHARACTERS_PER_STEP = 1 << 18
_MAX_MATRIX_ENTRIES = 1 << 20
_TRAINING_TASKS = 8


@dataclass(frozen=True)
class StringKernel:
    """Character n-gram kernel that hashes n-grams into ``2 ** hash_bits`` buckets.

    The classifier is fitted on at most ``texts_per_language`` full texts per language, sampled by hash.
    ``landmarks`` of those texts serve as landmarks, split evenly across the languages.
    """

    longest_gram: int = 4
    hash_bits: int = 17
    texts_per_language: int = 1_500
    landmarks: int = 512
    ridge: float = 0.1

    def spectrum(self, text: str) -> np.ndarray:
        """Return a boolean mask of the hash buckets hit by the n-grams of the lowercased text."""
        code_points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), "<u4")
        present = np.zeros(1 << self.hash_bits, bool)
        for start in range(0, len(code_points), _CHARACTERS_PER_STEP):
            chunk = code_points[
                start : start + _CHARACTERS_PER_STEP + self.longest_gram - 1
            ]
            hashes = np.ones(len(chunk) + 1, np.uint32)
            for offset in range(self.longest_gram):
                hashes = (
                    hashes[:-1] ^ hashes[:-1] >> 15 ^ chunk[offset:]
                ) * _HASH_MULTIPLIER
                present[(hashes >> (32 - self.hash_bits)).astype(np.intp)] = True
        return present


@dataclass(frozen=True)
class _Landmarks:
    """Landmark spectra, with a ``presence`` row per used hash bucket. ``rows`` maps unused buckets to a zero row."""

    rows: np.ndarray
    presence: np.ndarray
    scales: np.ndarray

    @classmethod
    def of(cls, spectra: np.ndarray) -> "_Landmarks":
        used = spectra.any(axis=0)
        presence = np.vstack([np.zeros(len(spectra), np.uint8), spectra[:, used].T])
        return cls(
            (np.cumsum(used) * used).astype(np.int32),
            presence,
            presence.sum(axis=0) ** -0.5,
        )

    def kernel(self, spectrum: np.ndarray) -> np.ndarray:
        """Return the cosine similarity between a text's spectrum and each landmark."""
        buckets = np.flatnonzero(spectrum)
        return (
            self.presence[self.rows[buckets]].sum(axis=0, dtype=np.int32)
            * self.scales
            / np.sqrt(len(buckets))
        )

    def fold(self, coefficients: np.ndarray) -> np.ndarray:
        """Convert per-landmark ``coefficients`` into equivalent weights per ``presence`` row."""
        scaled = coefficients * self.scales[:, None]
        blocks = np.array_split(
            self.presence, self.presence.size // _MAX_MATRIX_ENTRIES + 1
        )
        return np.vstack([block @ scaled for block in blocks]).astype(np.float32)


@dataclass(frozen=True)
class LanguageModel:
    """A fitted classifier. Its size is bounded by the number of hash buckets times the number of languages."""

    kernel: StringKernel
    languages: Sequence[str]
    rows: np.ndarray
    weights: np.ndarray

    def outputs(self, texts: pa.Array) -> np.ndarray:
        """Return the regression output per text and language: near 1 for the text's language, near 0 for the rest."""
        batch_size = max(1, _MAX_MATRIX_ENTRIES // len(self.weights))
        outputs = np.zeros((len(texts), len(self.languages)))
        for start in range(0, len(texts), batch_size):
            batch = to_string_array(texts.slice(start, batch_size))
            features = np.zeros((len(batch), len(self.weights)), np.float32)
            for row, text in zip(features, batch):
                buckets = np.flatnonzero(self.kernel.spectrum(text))
                row[self.rows[buckets]] = len(buckets) ** -0.5
            outputs[start : start + batch_size] = features @ self.weights
        return outputs

    def predict(self, text: Column) -> Column:
        """Predict the language of ``text`` as a struct column of ``lang_pred`` and ``score``."""
        if not self.languages:
            return struct(lit(UNDETERMINED).alias("lang_pred"), lit(0.0).alias("score"))

        @arrow_udf("lang_pred string, score double")
        def classify(texts: pa.Array) -> pa.Array:
            outputs = self.outputs(texts)
            is_valid = texts.is_valid().to_numpy(zero_copy_only=False)
            label_indices = np.where(
                is_valid, outputs.argmax(axis=1), len(self.languages)
            )
            scores = outputs.max(axis=1).clip(0, 1).round(4) * is_valid
            labels = pa.array([*self.languages, UNDETERMINED]).take(label_indices)
            return pa.StructArray.from_arrays(
                [labels, pa.array(scores)], ["lang_pred", "score"]
            )

        return classify(when(_has_letter(text), text))


def _has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")


def _sample_training_texts(labelled_df: DataFrame, kernel: StringKernel) -> DataFrame:
    """Sample distinct texts with their ``lang`` and per-language ``rank``, downsampling to keep the window small."""
    labelled_df = labelled_df.select(
        "doc_id", "text", col("lang").cast("string")
    ).filter("lang is not null")
    counts = labelled_df.groupBy("lang").count().limit(kernel.landmarks + 1).collect()
    if len(counts) > kernel.landmarks:
        raise ValueError(
            f"there are more languages than the {kernel.landmarks} landmarks; ask for more landmarks"
        )
    sizes = create_local_table(
        labelled_df.sparkSession, counts, "lang string, size long"
    )
    is_sampled = (
        pmod(xxhash64("doc_id", "text"), col("size")) < 2 * kernel.texts_per_language
    )
    texts = (
        labelled_df.join(broadcast(sizes), "lang")
        .filter(is_sampled)
        .select("lang", "text")
        .distinct()
    )
    rank = row_number().over(Window.partitionBy("lang").orderBy(xxhash64("text")))
    ranked = texts.filter(_has_letter(col("text"))).withColumn("rank", rank)
    return materialize(ranked.filter(col("rank") <= kernel.texts_per_language))


def _landmark_spectra(
    sample: DataFrame, kernel: StringKernel
) -> tuple[list[str], np.ndarray]:
    """Return the languages and one spectrum per landmark. Only bitsets are collected, as text length is unbounded."""

    @arrow_udf("binary")
    def to_bitset(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                np.packbits(kernel.spectrum(text)).tobytes()
                for text in to_string_array(texts)
            ],
            pa.binary(),
        )

    keys = sample.select("rank", "lang").orderBy("rank", "lang").limit(kernel.landmarks)
    rows = sorted(
        sample.join(broadcast(keys), ["rank", "lang"])
        .select("rank", "lang", to_bitset("text"))
        .collect()
    )
    spectra = np.array(
        [np.unpackbits(np.frombuffer(bits, np.uint8)) for _, _, bits in rows]
    )
    return sorted({row.lang for row in rows}), spectra


def _normal_equations(
    sample: DataFrame, kernel: StringKernel, landmarks: _Landmarks, languages: list[str]
) -> np.ndarray:
    """Compute K^T [K Y] for the sample's kernel matrix K and one-hot labels Y, summed over a fixed number of tasks."""

    def accumulate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(
            (len(landmarks.scales), len(landmarks.scales) + len(languages))
        )
        for chunk in iter_chunks(batches):
            values = np.array(
                [
                    landmarks.kernel(kernel.spectrum(text))
                    for text in to_string_array(chunk["text"])
                ]
            )
            total += values.T @ np.hstack(
                [
                    values,
                    to_string_array(chunk["lang"])[:, None]
                    == np.array(languages, object),
                ]
            )
        yield pa.record_batch({"total": [total.tobytes()]})

    sorted_df = sample.repartition(_TRAINING_TASKS).sortWithinPartitions("rank", "lang")
    partial_sums = sorted_df.mapInArrow(accumulate, "total binary").collect()
    return sum(np.frombuffer(row.total) for row in partial_sums).reshape(
        len(landmarks.scales), -1
    )


def fit_language_model(
    labelled_df: DataFrame, kernel: StringKernel = StringKernel()
) -> LanguageModel:
    """Fit a model on rows with a ``lang`` label and at least one letter in ``text``. Duplicates count once."""
    ship_package(labelled_df.sparkSession)
    sample = _sample_training_texts(labelled_df, kernel)
    languages, spectra = _landmark_spectra(sample, kernel)
    if not languages:
        return LanguageModel(
            kernel, [], np.zeros(0, np.int32), np.zeros((0, 0), np.float32)
        )
    landmarks = _Landmarks.of(spectra)
    gram, targets = np.hsplit(
        _normal_equations(sample, kernel, landmarks, languages), [len(spectra)]
    )
    # Add diagonal jitter, since landmarks with identical spectra would otherwise make the system singular.
    penalty = kernel.ridge * np.array(
        list(map(landmarks.kernel, spectra))
    ) + 1e-6 * np.eye(len(spectra))
    return LanguageModel(
        kernel,
        languages,
        landmarks.rows,
        landmarks.fold(np.linalg.solve(gram + penalty, targets)),
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (the top regression output, clipped to [0, 1]), based only on the full ``text``.

    Null texts and texts without letters get ``und`` with score 0, as do all texts if the model has no
    languages. Ties go to the alphabetically first language. Every row is returned, including duplicates.
    Existing ``lang_pred`` and ``score`` columns are overwritten, and other columns pass through.
    """
    ship_package(docs.sparkSession)
    predictions = docs.select(pack_row(), model.predict(col("text")).alias("guess"))
    return unpack_row(
        predictions, lang_pred=col("guess.lang_pred"), score=col("guess.score")
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Sequence[str] | None = None,
    min_score: float = 0.2,
) -> DataFrame:
    """Keep rows predicted as one of ``languages`` (default: all the model's) with a score of at least ``min_score``.

    Rows are returned unchanged. Texts without letters are always dropped; a model with no languages keeps the rest.
    """
    if not model.languages:
        return docs.filter(_has_letter(col("text")))
    ship_package(docs.sparkSession)
    is_allowed = col("guess.lang_pred").isin(
        *(model.languages if languages is None else languages)
    )
    predictions = docs.select(pack_row(), model.predict(col("text")).alias("guess"))
    return unpack_row(
        predictions.filter(is_allowed & (col("guess.score") >= min_score))
    )
