"""Tests that fill-in-the-middle on compressed frames matches a plain-text reference and round-trips losslessly."""

import hashlib
import io
import random
import re

import pytest
import zstandard
from pyspark.sql.functions import col, lit, transform, when

from forecourt.llm import queries
from forecourt.llm.fill_in_middle import (
    FillInMiddleConfig,
    fill_in_middle,
    rearrange_documents,
    restore_frames,
    compress_documents,
)
from forecourt.llm.seekable_text import sha256_of_frames, decompress_text
from forecourt.runtime import materialize
from tests.llm.corpus import (
    edge_case_rows,
    add_conflicting_columns,
    create_documents_df,
    random_text,
    assert_same_rows,
    run_duckdb_query,
)
from tests.support import get_physical_plan


def reference_fill_in_middle(doc_id, text, config):
    tokens = re.findall(r"[ \t-\r]*[^ \t-\r]+|[ \t-\r]+", text or "")
    digest = hashlib.sha256(
        f"{config.seed}:{'' if doc_id is None else doc_id}".encode()
    ).hexdigest()
    draws = [int(digest[start : start + 8], 16) for start in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or draws[2] % 100 >= config.percent:
        return doc_id, len(tokens), "plain", None, None, text or ""
    low, high = sorted(draw % (len(tokens) + 1) for draw in draws[:2])
    prefix, middle, suffix = map(
        "".join, [tokens[:low], tokens[low:high], tokens[high:]]
    )
    if draws[3] % 100 < config.suffix_first_percent:
        return (
            doc_id,
            len(tokens),
            "spm",
            len(prefix),
            len(middle),
            f"<S>{suffix}<P>{prefix}<M>{middle}",
        )
    return (
        doc_id,
        len(tokens),
        "psm",
        len(prefix),
        len(middle),
        f"<P>{prefix}<S>{suffix}<M>{middle}",
    )


def fim_edge_case_rows():
    rng = random.Random(1)
    fragments = [*" \t\n\v\f\r\x1c\xa0\0aé😀<P>", "word ", "<S", "M>"]
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=doc_id % 25)))
        for doc_id in range(600)
    ]
    return rows + [
        (doc_id, text)
        for doc_id in range(-8, 0)
        for text in ("a <M> b", "x" * 50_000, " " * 50_000 + "x")
    ]


@pytest.mark.parametrize(("frame_bytes", "percent"), [(1, 100), (7, 100), (8192, 50)])
def test_matches_reference_and_round_trips(spark, frame_bytes, percent):
    rows = edge_case_rows() + fim_edge_case_rows()
    config = FillInMiddleConfig(percent=percent, frame_bytes=frame_bytes)
    result = fill_in_middle(
        add_conflicting_columns(create_documents_df(spark, rows)), config
    ).select(
        *["doc_id", "n", "form", "prefix_chars", "middle_chars", "text"],
        sha256_of_frames(col("output")),
        decompress_text(restore_frames(col("output"), col("form"))),
        "digest",
    )
    expected = [(reference_fill_in_middle(*row, config), row[1] or "") for row in rows]
    assert {row[2] for row, _ in expected} == {"plain", "psm", "spm"}
    assert_same_rows(
        result,
        [
            (*row, hashlib.sha256(row[-1].encode()).hexdigest(), text, "extra")
            for row, text in expected
        ],
    )


def test_decompresses_only_frames_containing_a_split_point(spark):
    text = random_text("long", 5000)
    config = FillInMiddleConfig(seed=3, percent=100, frame_bytes=500)
    compressed_df = materialize(
        compress_documents(create_documents_df(spark, [(1, text)]), config)
    )
    _, _, _, prefix_chars, middle_chars, expected = reference_fill_in_middle(
        1, text, config
    )
    frame_ends = compressed_df.first().stored.char_ends
    split_frame_indices = [
        sum(end < split_point for end in frame_ends)
        for split_point in (prefix_chars, prefix_chars + middle_chars)
    ]

    # Corrupt all other frames so that decompressing any of them would fail.
    corrupted_frames = transform(
        "stored.frames",
        lambda frame, index: when(index.isin(split_frame_indices), frame).otherwise(
            lit(b"?")
        ),
    )
    corrupted_df = compressed_df.withColumn(
        "stored", col("stored").withField("frames", corrupted_frames)
    )
    output = rearrange_documents(corrupted_df, config).first().output
    assert output.count(b"?") == len(frame_ends) - 2 > 50

    file = io.BytesIO(
        b"".join(rearrange_documents(compressed_df, config).first().output)
    )
    assert (
        zstandard.ZstdDecompressor()
        .stream_reader(file, read_across_frames=True)
        .read()
        .decode()
        == expected
    )


def test_handles_empty_input(spark):
    assert fill_in_middle(create_documents_df(spark, [])).collect() == []


def test_rejects_duplicate_markers():
    with pytest.raises(ValueError, match="markers"):
        FillInMiddleConfig(markers=("<P>", "<P>", "<M>"))


def test_plan_evaluates_each_udf_once(spark):
    plan = get_physical_plan(fill_in_middle(create_documents_df(spark, [(1, "a b")])))
    assert [
        len(re.findall(rf"\b{udf_name}\(", plan))
        for udf_name in ("compress", "cut", "decompress")
    ] == [1, 1, 1]


def test_query_matches_reference_sql(spark, sample_dir):
    expected = run_duckdb_query(sample_dir, "documents", queries.INFILLING_DIGESTS_SQL)
    assert_same_rows(queries.infilling_digests(spark, sample_dir), expected)
