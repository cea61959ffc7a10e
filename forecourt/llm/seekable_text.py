"""Store text as independent Zstandard frames, indexed by cumulative counts to allow seeking without decompression.

A *unit* is a word with its leading whitespace, or the trailing whitespace of a text. Whitespace means the space
character and the range from tab to carriage return. Frames end on unit boundaries, and any concatenation of frames
is a valid Zstandard file. Call ``runtime.ship_package`` before using these column expressions on a cluster.
"""

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, get, lit, size, zeroifnull

_UNIT_END_PATTERN = re.compile(rb"\S(?=\s)")
_COUNTS_TYPE = pa.list_(pa.int64())
_COMPRESSED_TEXT_TYPE = pa.struct(
    {
        "frames": pa.list_(pa.binary()),
        "unit_ends": _COUNTS_TYPE,
        "char_ends": _COUNTS_TYPE,
    }
)
_CUT_RESULT_TYPE = pa.struct({"pieces": pa.list_(pa.binary()), "chars": _COUNTS_TYPE})
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))


def _count_units(content: bytes) -> int:
    return len(content.split()) + content[-1:].isspace()


def _count_chars(content: bytes) -> int:
    return len(content.translate(None, _CONTINUATION_BYTES))


def _unit_end_offset(content: bytes, num_units: int) -> int:
    """Return the byte offset at which the first ``num_units`` units end."""
    words = content.split(None, num_units)
    if len(words) < num_units:
        return len(content)
    return len(content[: len(content) - sum(map(len, words[num_units:]))].rstrip())


def _split_into_frames(content: bytes, frame_bytes: int) -> Iterator[bytes]:
    start = 0
    while start < len(content):
        boundary = _UNIT_END_PATTERN.search(content, start + frame_bytes - 1)
        end = boundary.end() if boundary else len(content)
        yield content[start:end]
        start = end


def compress_text(text: Column, frame_bytes: int) -> Column:
    """Compress ``text`` into a struct of ``frames`` and the cumulative unit and code point counts at the end of each
    frame (``unit_ends`` and ``char_ends``).

    A frame ends at the first unit boundary at or after ``frame_bytes`` bytes. Null and empty texts have no frames.
    """

    @arrow_udf(
        "struct<frames: array<binary>, unit_ends: array<long>, char_ends: array<long>>"
    )
    def compress(texts: pa.Array) -> pa.Array:
        compressor, rows = zstandard.ZstdCompressor(), []
        for raw_text in texts.cast(pa.large_binary()):
            frames, unit_ends, char_ends = [], [0], [0]
            for content in _split_into_frames(raw_text.as_py() or b"", frame_bytes):
                frames.append(compressor.compress(content))
                unit_ends.append(unit_ends[-1] + _count_units(content))
                char_ends.append(char_ends[-1] + _count_chars(content))
            rows.append((frames, unit_ends[1:], char_ends[1:]))
        return pa.array(rows, _COMPRESSED_TEXT_TYPE)

    # Mark the UDF nondeterministic so the optimizer does not re-evaluate it for each expression that reads the result.
    return compress.asNondeterministic()(text)


def constant_frame(text: str) -> Column:
    """Return a literal column containing ``text`` compressed as a single frame."""
    return lit(zstandard.compress(text.encode()))


def count_before(cumulative_counts: Column, frame_index: Column) -> Column:
    """Return the cumulative count at the start of the frame at ``frame_index``."""
    return zeroifnull(get(cumulative_counts, frame_index - 1))


def seek_frame(compressed_text: Column, num_units: Column) -> Column:
    """Return the index of the frame in which the first ``num_units`` units end."""
    return size(F.filter(compressed_text["unit_ends"], lambda end: end < num_units))


def cut_frames(
    first_frame: Column, first_units: Column, second_frame: Column, second_units: Column
) -> Column:
    """Split two frames at the given unit offsets, returning four ``pieces`` and each split's in-frame offset in ``chars``.

    Each piece is itself a frame, or null if empty. If ``second_frame`` is null, both splits apply to ``first_frame``.
    """

    @arrow_udf("struct<pieces: array<binary>, chars: array<long>>")
    def cut(
        first_frames: pa.Array,
        start_units: pa.Array,
        second_frames: pa.Array,
        end_units: pa.Array,
    ) -> pa.Array:
        compress = zstandard.ZstdCompressor().compress
        decompress = zstandard.ZstdDecompressor().decompress

        def cut_row(
            frame: bytes, start_unit: int, other_frame: bytes | None, end_unit: int
        ) -> tuple[list, list[int]]:
            left = decompress(frame)
            right = decompress(other_frame) if other_frame else left
            start = _unit_end_offset(left, start_unit)
            end = _unit_end_offset(right, end_unit)
            middle = (
                (left[start:], right[:end]) if other_frame else (left[start:end], b"")
            )
            pieces = [
                compress(piece) if piece else None
                for piece in (left[:start], *middle, right[end:])
            ]
            return pieces, [_count_chars(left[:start]), _count_chars(right[:end])]

        rows = zip(
            first_frames.to_pylist(),
            start_units.to_pylist(),
            second_frames.to_pylist(),
            end_units.to_pylist(),
        )
        return pa.array(
            [cut_row(*row) if row[0] else None for row in rows], _CUT_RESULT_TYPE
        )

    return cut.asNondeterministic()(
        first_frame, first_units, second_frame, second_units
    )


def _iter_decompressed_frames(frame_arrays: pa.Array) -> Iterator[Iterator[bytes]]:
    decompress = zstandard.ZstdDecompressor().decompress
    return (map(decompress, frames.as_py() or []) for frames in frame_arrays)


def sha256_of_frames(frames: Column) -> Column:
    """Return the hex SHA-256 digest of the text in an array of frames, decompressing one frame at a time."""

    @arrow_udf("string")
    def digest(frame_arrays: pa.Array) -> pa.Array:
        digests = []
        for chunks in _iter_decompressed_frames(frame_arrays):
            hasher = hashlib.sha256()
            for chunk in chunks:
                hasher.update(chunk)
            digests.append(hasher.hexdigest())
        return pa.array(digests, pa.string())

    return digest(frames)


def decompress_text(frames: Column) -> Column:
    """Decompress an array of frames into a single string."""

    @arrow_udf("binary")
    def decompress(frame_arrays: pa.Array) -> pa.Array:
        return pa.array(
            map(b"".join, _iter_decompressed_frames(frame_arrays)), pa.binary()
        )

    return decompress(frames).cast("string")
