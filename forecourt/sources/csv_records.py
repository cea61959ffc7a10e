"""Split CSV files of any size into records in parallel, with one task per byte range.

Quoted fields may span lines, so Spark's built-in reader assigns such a file to a single task. However, a line can only
start inside or outside quotes. Each task therefore parses its range speculatively from both initial states, and the two
parses soon converge. A prefix scan over one row per range then resolves the true initial state and the number of
preceding records. The file is read once, and only records that cross a range boundary are shuffled for reassembly.

A quote opens only at the start of a field, and is escaped by doubling inside it. Records end with LF or CRLF.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count_if,
    isnotnull,
    last,
    left,
    length,
    lit,
    max_by,
    octet_length,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from forecourt.operators.joins import join_dimension
from forecourt.runtime import materialize, ship_package

# An unclosed quote turns the rest of a file into a single record, which could be too large for a row.
MAX_RECORD_BYTES = 256 << 20
# Number of records at the start of a file that may hold its label and header.
LEADING_RECORDS = 2

_QUOTED = r'(?:[^"]|"")*'
_UNQUOTED = r'(?:[^",][^,]*)?'
_UP_TO_OPENING_QUOTE = rf'(?:(?:"{_QUOTED}")?{_UNQUOTED},)*"'
# Match a line that ends inside quotes, given that it starts outside (first pattern) or inside (second pattern) quotes.
_ENDS_IN_QUOTES_PATTERNS = (
    rf"^{_UP_TO_OPENING_QUOTE}{_QUOTED}$",
    rf'^(?:{_QUOTED}"{_UNQUOTED},{_UP_TO_OPENING_QUOTE})?{_QUOTED}$',
)

_PARSE_STATE_SCHEMA = "struct<records: long, opens: boolean, closes: boolean>"
_FRAGMENT_SCHEMA = f"file long, range long, line long, text binary, is_last boolean, if_outside {_PARSE_STATE_SCHEMA}, if_inside {_PARSE_STATE_SCHEMA}"
_RANGE = ["file", "range"]
_RECORD = ["file", "record_no"]


def file_key() -> Column:
    """Return the ``file`` column: a hash of the row's source file path, used as the file key in ``read_records``."""
    return xxhash64("_metadata.file_path").alias("file")


def _ends_in_quotes(lines: pa.Array, starts_inside: np.ndarray) -> np.ndarray:
    """Return whether each line ends inside quotes, per initial state. A line preserves, toggles or resets the state."""
    from_outside, from_inside = (
        np.asarray(pc.match_substring_regex(lines, pattern))
        for pattern in _ENDS_IN_QUOTES_PATTERNS
    )
    toggle_parity = np.logical_xor.accumulate(from_outside & ~from_inside)
    last_reset_idx = np.maximum.accumulate(
        np.where(from_outside == from_inside, np.arange(len(lines)), -1)
    )
    return (
        np.where(
            last_reset_idx < 0,
            starts_inside,
            (from_outside ^ toggle_parity)[last_reset_idx],
        )
        ^ toggle_parity
    )


def _split_by_range(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[tuple[int, int], pa.RecordBatch]]:
    for batch in filter(len, batches):
        keys = np.column_stack([batch[name] for name in _RANGE])
        for start, stop in pairwise(
            [0, *np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1, len(batch)]
        ):
            yield tuple(keys[start]), batch.slice(start, stop - start)


def _build_fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate lines into fragments where they belong to the same record under both initial states of their range.

    Each parse state holds the number of ``records`` started so far in the range, and whether the fragment ``opens``
    and ``closes`` a record.
    """
    current_key = None
    for key, batch in _split_by_range(batches):
        if key != current_key:
            current_key = key
            line_offset = 0
            ends_inside = np.array([[False], [True]])
            record_counts = np.zeros((2, 1), np.int64)
        lines = batch["line"]
        initial_state = ends_inside[:, -1:]
        ends_inside = _ends_in_quotes(lines, initial_state)
        starts_inside = np.hstack([initial_state, ends_inside[:, :-1]])
        opens_record = ~starts_inside & ~np.asarray(
            pc.is_in(lines, pa.array([b"", b"\r"], lines.type))
        )
        record_counts = record_counts[:, -1:] + opens_record.cumsum(axis=1)
        boundaries = np.union1d(
            np.flatnonzero(~starts_inside.all(axis=0)), [0, len(lines)]
        ).astype(np.int32)
        first_idx, last_idx = boundaries[:-1], boundaries[1:] - 1
        parse_states = zip(
            record_counts.take(first_idx, 1),
            opens_record.take(first_idx, 1),
            ~ends_inside.take(last_idx, 1),
        )
        if_outside, if_inside = (
            pa.StructArray.from_arrays(fields, ["records", "opens", "closes"])
            for fields in parse_states
        )
        yield pa.record_batch(
            {
                **{name: batch[name].take(first_idx) for name in _RANGE},
                "line": line_offset + first_idx.astype(np.int64),
                "text": pc.binary_join(
                    pa.ListArray.from_arrays(boundaries, lines),
                    pa.scalar(b"\n", lines.type),
                ),
                "is_last": last_idx == last_idx[-1],
                "if_outside": if_outside,
                "if_inside": if_inside,
            }
        )
        line_offset += len(lines)


def _resolved_parse_state() -> Column:
    return when(col("starts_inside"), col("if_inside")).otherwise(col("if_outside"))


def _resolve_range_states(pieces: DataFrame) -> DataFrame:
    """Compute, per range, whether it ``starts_inside`` quotes and the number of ``earlier_records`` in its file."""
    final_states = [
        max_by(name, "line").alias(name) for name in ("if_outside", "if_inside")
    ]
    from_outside = ~col("if_outside.closes")
    from_inside = ~col("if_inside.closes")
    preceding_window = (
        Window.partitionBy("file")
        .orderBy("range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    reset_state = when(
        from_outside == from_inside, from_outside.cast("int") + col("flips")
    )
    return (
        pieces.filter("is_last")
        .groupBy(*_RANGE)
        .agg(*final_states)
        .withColumn(
            "flips", count_if(from_outside & ~from_inside).over(preceding_window)
        )
        .withColumn(
            "settled", last(reset_state, ignorenulls=True).over(preceding_window)
        )
        .withColumn("starts_inside", (zeroifnull("settled") + col("flips")) % 2 == 1)
        .withColumn(
            "earlier_records",
            F.sum(_resolved_parse_state()["records"]).over(preceding_window),
        )
        .select(
            *_RANGE,
            "starts_inside",
            zeroifnull("earlier_records").alias("earlier_records"),
        )
    )


def _assemble_records(fragments_df: DataFrame) -> DataFrame:
    sizes_df = fragments_df.groupBy(*_RECORD).agg(
        F.sum(octet_length("text")).alias("excessive")
    )
    flagged_df = fragments_df.join(
        sizes_df.filter(col("excessive") > MAX_RECORD_BYTES), _RECORD, "left"
    )
    sorted_texts = sort_array(collect_list(struct("range", "line", "text")))["text"]
    truncated_df = flagged_df.filter("opens or excessive is null")
    return truncated_df.groupBy(*_RECORD).agg(
        array_join(sorted_texts, "\n").alias("text")
    )


def read_records(
    spark: SparkSession,
    path: str,
    larger_than: int = 0,
    is_sound: Callable[[Column], Column] = isnotnull,
) -> DataFrame:
    """Read the files at ``path`` that exceed ``larger_than`` bytes into records: ``file``, ``record_no``, ``text``.

    Records are numbered from 0 in each file, and empty lines are skipped. A record over ``MAX_RECORD_BYTES`` is
    truncated to its first fragment, which ends inside quotes and so is never mistaken for a valid record.

    A record is flagged ``routine`` if it is a single fragment, its text passes ``is_sound`` and it follows the
    ``LEADING_RECORDS``. All other records are materialized separately, so querying them does not scan the routine ones.
    """
    ship_package(spark)
    raw_df = spark.read.text(path, lineSep="\n", recursiveFileLookup=True)
    lines_df = raw_df.filter(col("_metadata.file_size") > larger_than).select(
        file_key(),
        col("_metadata.file_block_start").alias("range"),
        col("value").cast("binary").alias("line"),
    )
    parse_state = _resolved_parse_state()
    text = col("text")
    text_without_cr = when(text.endswith("\r"), left(text, length(text) - 1)).otherwise(
        text
    )
    fragments_df = lines_df.mapInArrow(_build_fragments, _FRAGMENT_SCHEMA).withColumn(
        "text", text.cast("string")
    )
    fragments_df = materialize(
        fragments_df.withColumn("sound", is_sound(text_without_cr))
    )
    resolved_df = join_dimension(
        fragments_df,
        materialize(_resolve_range_states(fragments_df)),
        _RANGE,
        ["line"],
        "inner",
    ).select(
        *_RANGE,
        "line",
        "sound",
        (col("earlier_records") + parse_state["records"] - 1).alias("record_no"),
        *(parse_state[name].alias(name) for name in ("opens", "closes")),
        when(parse_state["closes"], text_without_cr).otherwise(text).alias("text"),
    )
    is_complete = col("opens") & col("closes")
    is_routine = is_complete & col("sound") & (col("record_no") >= LEADING_RECORDS)
    remaining_df = materialize(
        resolved_df.filter(~is_routine).filter("opens or not closes or text != ''")
    )
    non_routine_df = (
        remaining_df.filter(is_complete)
        .select(*_RECORD, "text")
        .union(materialize(_assemble_records(remaining_df.filter(~is_complete))))
    )
    routine_df = resolved_df.filter(is_routine).select(*_RECORD, "text")
    return routine_df.withColumn("routine", lit(True)).union(
        non_routine_df.withColumn("routine", lit(False))
    )
