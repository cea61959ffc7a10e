"""Convert raw documents to packed training sequences: ``python corpus_pipeline.py SOURCE OUTPUT``.

SOURCE contains ``documents.parquet`` and ``benchmark.parquet``. Each stage's output is materialized as Parquet
in the cluster's shared directory, so losing an executor never forces earlier stages to be recomputed.

Every stage accepts empty input and nulls in any column, and drops columns not listed in ``COLUMNS``.
Texts are never truncated, and ties between documents are broken by the smaller id.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from forecourt.llm.decontamination import drop_contaminated
from forecourt.llm.language_id import fit_language_model, filter_by_language
from forecourt.llm.line_dedup import remove_repeated_lines
from forecourt.llm.near_dedup import drop_near_duplicates
from forecourt.llm.packing import pack_documents
from forecourt.llm.queries import read_benchmark, read_documents
from forecourt.runtime import materialize, ensure_min_partitions, start_session

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def _prepare_documents(docs: DataFrame) -> DataFrame:
    return ensure_min_partitions(docs.select(COLUMNS))


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language model on the labelled documents and keep the documents that match a known language.

    Null texts and texts with no letters are dropped. Unlabelled documents can be kept, and no row is modified.
    Duplicate rows are kept or dropped together. If no document is labelled, every text with a letter is kept.
    """
    return filter_by_language(_prepare_documents(docs), fit_language_model(docs))


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove three-line windows that occur earlier in the corpus, and update ``n_chars`` for modified texts.

    A document is dropped if only whitespace remains. Texts that were already null or blank are
    kept, and rows with the same id and text get the same result.
    """
    has_removed_lines = col("n_lines_removed") > 0
    deduped_df = remove_repeated_lines(docs.select(COLUMNS)).filter(
        ~has_removed_lines | col("text").rlike(r"\S")
    )
    return deduped_df.withColumn(
        "n_chars", when(has_removed_lines, length("text")).otherwise(col("n_chars"))
    ).select(COLUMNS)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each group of exact duplicates, near duplicates and repeated rows.

    A row with no words or a null id is never treated as a duplicate of another document.
    """
    return drop_near_duplicates(_prepare_documents(docs))


def drop_benchmark_overlaps(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop every row that contains a benchmark passage, regardless of id. Null and empty texts never match."""
    return drop_contaminated(_prepare_documents(docs), read_benchmark(spark, sf_dir))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 1,024-token sequences, returning one row per piece with its ids. Null text counts as empty."""
    return pack_documents(_prepare_documents(docs))


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", cut_repeated_lines),
    ("near_dedup", keep_one_per_group),
    ("decontamination", drop_benchmark_overlaps),
    ("packing", pack_sequences),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``, and return the packed pieces."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument(
        "source", help="the folder that holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    args = parser.parse_args()
    spark = start_session("corpus pipeline")
    run_pipeline(spark, args.source).write.parquet(args.output)


if __name__ == "__main__":
    main()
