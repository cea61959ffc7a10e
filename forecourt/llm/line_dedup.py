"""Line-level deduplication of repeated blocks, such as menus, footers and syndicated paragraphs, in pure Spark SQL.

Only hashes and line numbers are grouped. Each window's first occurrence is found with map-side partial
aggregation and joined back with a salted join, so a footer that appears on every page does not cause skew.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    flatten,
    greatest,
    inline,
    lit,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from forecourt.llm.frames import document_key, let, unpack_row, join_findings
from forecourt.operators.joins import join_dimension
from forecourt.runtime import materialize

_PADDING_CHARS = " \t\r"


def _split_lines(text: Column) -> Column:
    return split(text, "\n")


def _hash_line_windows(text: Column, window_size: int) -> Column:
    """Return a 128-bit hash and the ``[start, end)`` line range of each sliding window of non-blank lines."""
    indexed_lines = transform(
        _split_lines(text),
        lambda line, index: struct(
            btrim(line, lit(_PADDING_CHARS)).alias("line"), index.alias("at")
        ),
    )

    def hash_window(window: Column) -> Column:
        return struct(
            xxhash64(window["line"]).alias("high"),
            xxhash64(lit(window_size), window["line"]).alias("low"),
            window[0]["at"].alias("start"),
            (window[window_size - 1]["at"] + 1).alias("end"),
        )

    def build_windows(lines: Column) -> Column:
        starts = sequence(lit(1), size(lines) - window_size + 1)
        windows = transform(starts, lambda start: F.slice(lines, start, window_size))
        return when(size(lines) >= window_size, transform(windows, hash_window))

    return let(
        F.filter(indexed_lines, lambda entry: entry["line"] != ""), build_windows
    )


def _find_duplicate_windows(docs: DataFrame, window_size: int) -> DataFrame:
    """Return ``repeats`` per ``doc``: the sorted line ranges of its windows that occur earlier in the corpus."""
    windows = materialize(
        docs.select(
            document_key(), inline(_hash_line_windows(col("text"), window_size))
        )
    )
    position = struct("doc", "start")
    first_seen = windows.groupBy("high", "low").agg(
        F.min(position).alias("first"), count("*").alias("times")
    )
    first_seen = materialize(first_seen.filter(col("times") > 1).drop("times"))
    duplicates = join_dimension(
        windows, first_seen, ["high", "low"], ["doc", "start"], "inner"
    ).filter(position > col("first"))
    return duplicates.groupBy("doc").agg(
        sort_array(collect_set(struct("start", "end"))).alias("repeats")
    )


def _drop_covered_lines(lines: Column, duplicate_ranges: Column) -> Column:
    """Return the lines outside all ``duplicate_ranges``. Overlapping ranges leave no gap, so they merge implicitly."""
    gap_starts = concat(array(lit(0)), duplicate_ranges["end"])
    gap_ends = concat(duplicate_ranges["start"], array(size(lines)))
    return flatten(
        zip_with(
            gap_starts,
            gap_ends,
            lambda start, end: F.slice(lines, start + 1, greatest(end - start, lit(0))),
        )
    )


def remove_repeated_lines(docs: DataFrame, window: int = 3) -> DataFrame:
    """Remove from ``text`` every block of ``window`` lines that occurs earlier, and add ``n_lines_removed``.

    Earlier means in a document with a smaller ``doc_id`` or higher up in the same document, before any
    removal. Lines are split on line feeds and compared after trimming spaces, tabs and carriage returns.
    Blank lines do not count toward a window, and are removed only if they fall inside a removed one.

    Every row is returned. Null texts, empty texts and texts shorter than a window are unchanged, and a text
    that loses all its lines becomes empty. Null ids sort last, different texts with the same id are ordered
    by hash, and rows with the same id and text count as one document. An existing ``n_lines_removed`` column
    is overwritten, and other columns pass through.
    """
    if window < 1:
        raise ValueError("a window has at least one line")
    text = col("row.text")
    duplicate_ranges = col("repeats")
    deduplicated_df = (
        join_findings(docs, _find_duplicate_windows(docs, window))
        .withColumn("lines", when(duplicate_ranges.isNotNull(), _split_lines(text)))
        .withColumn(
            "left",
            when(
                col("lines").isNotNull(),
                _drop_covered_lines(col("lines"), duplicate_ranges),
            ),
        )
    )
    return unpack_row(
        deduplicated_df,
        text=coalesce(array_join("left", "\n"), text),
        n_lines_removed=zeroifnull(array_size("lines") - array_size("left")).cast(
            "long"
        ),
    )
