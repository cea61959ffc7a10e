"""The fill-in-the-middle (FIM) transformation (Bavarian et al., 2022), applied to compressed text.

Each text is split at two points and its middle is moved to the end after a marker, so that a left-to-right model
learns infilling. Texts are stored in the ``seekable_text`` format. Spark samples the split points and locates their
frames from the cumulative counts. Only those one or two frames are decompressed; the rest are reordered while still
compressed. A stored corpus can therefore be rearranged with a new seed for each epoch, without a shuffle.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    col,
    concat,
    concat_ws,
    conv,
    get,
    greatest,
    least,
    lit,
    sha2,
    size,
    substring,
    when,
)

from forecourt.llm import seekable_text
from forecourt.llm.frames import unpack_row, pack_row
from forecourt.llm.seekable_text import constant_frame, count_before
from forecourt.runtime import ship_package

PLAIN = "plain"
PREFIX_FIRST = "psm"
SUFFIX_FIRST = "spm"


@dataclass(frozen=True)
class FillInMiddleConfig:
    """FIM settings: ``percent`` of texts are rearranged, and ``suffix_first_percent`` of those put the suffix first.

    ``markers`` are the sentinel tokens inserted before the prefix, suffix and middle, respectively.
    """

    seed: int = 42
    percent: int = 50
    suffix_first_percent: int = 80
    markers: tuple[str, str, str] = ("<P>", "<S>", "<M>")
    frame_bytes: int = 1 << 13

    def __post_init__(self):
        if len(set(self.markers)) != 3 or not all(self.markers) or self.frame_bytes < 1:
            raise ValueError(
                "expected three different markers, none empty, and frames of a byte or more"
            )


def compress_documents(
    docs: DataFrame, settings: FillInMiddleConfig = FillInMiddleConfig()
) -> DataFrame:
    """Replace ``text`` with a ``stored`` struct of compressed frames, cumulative counts and a ``has_marker`` flag."""
    ship_package(docs.sparkSession)
    has_marker = greatest(
        *[col("text").contains(marker) for marker in settings.markers], lit(False)
    )
    compressed = seekable_text.compress_text(col("text"), settings.frame_bytes)
    packed_df = docs.select(
        pack_row(), compressed.alias("stored"), has_marker.alias("has_marker")
    )
    return unpack_row(
        packed_df, stored=col("stored").withField("has_marker", col("has_marker"))
    ).drop("text")


def _sample_split_points(
    compressed_df: DataFrame, settings: FillInMiddleConfig
) -> DataFrame:
    """Return each ``row`` with its unit count ``n``, its ``form``, and split offsets ``low`` and ``high`` in units."""
    stored, n = col("stored"), col("n")
    digest = sha2(
        concat_ws("", lit(f"{settings.seed}:"), col("doc_id").cast("string")), 256
    )
    unit_count = count_before(stored["unit_ends"], size(stored["unit_ends"]))
    packed_df = compressed_df.select(
        pack_row(), stored, digest.alias("digest"), unit_count.alias("n")
    )

    random_ints = [
        conv(substring("digest", 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)
    ]
    split_points = [value % (n + 1) for value in random_ints[:2]]
    form = (
        when(
            (n == 0)
            | stored["has_marker"]
            | (random_ints[2] % 100 >= settings.percent),
            PLAIN,
        )
        .when(random_ints[3] % 100 < settings.suffix_first_percent, SUFFIX_FIRST)
        .otherwise(PREFIX_FIRST)
    )
    return packed_df.withColumns(
        {"form": form, "low": least(*split_points), "high": greatest(*split_points)}
    )


def _frames_between(frames: Column, lower_index: Column, upper_index: Column) -> Column:
    """Return the frames strictly between two zero-based indices."""
    return F.slice(
        frames, lower_index + 2, greatest(upper_index - lower_index - 1, lit(0))
    )


def rearrange_documents(
    compressed_df: DataFrame, settings: FillInMiddleConfig = FillInMiddleConfig()
) -> DataFrame:
    """Apply ``fill_in_middle`` to ``compress_documents`` output without adding ``text``. The markers must match."""
    ship_package(compressed_df.sparkSession)
    stored, low, high, first_index, second_index = map(
        col, ["stored", "low", "high", "first", "second"]
    )
    frames = stored["frames"]
    is_fim = col("form") != PLAIN
    split_frames = seekable_text.cut_frames(
        when(is_fim, get(frames, first_index)),
        low - count_before(stored["unit_ends"], first_index),
        when(is_fim & (second_index > first_index), get(frames, second_index)),
        high - count_before(stored["unit_ends"], second_index),
    )
    frame_indices = {
        "first": seekable_text.seek_frame(stored, low),
        "second": seekable_text.seek_frame(stored, high),
    }
    split_df = (
        _sample_split_points(compressed_df, settings)
        .withColumns(frame_indices)
        .withColumn("cut", split_frames)
    )

    pieces = [array(col("cut.pieces")[i]) for i in range(4)]
    prefix_marker, suffix_marker, middle_marker = (
        array(constant_frame(marker)) for marker in settings.markers
    )
    prefix = concat(
        prefix_marker, _frames_between(frames, lit(-1), first_index), pieces[0]
    )
    middle = concat(
        middle_marker,
        pieces[1],
        _frames_between(frames, first_index, second_index),
        pieces[2],
    )
    suffix = concat(
        suffix_marker, pieces[3], _frames_between(frames, second_index, size(frames))
    )
    context = when(col("form") == PREFIX_FIRST, concat(prefix, suffix)).otherwise(
        concat(suffix, prefix)
    )
    prefix_chars = count_before(stored["char_ends"], first_index) + col("cut.chars")[0]
    return unpack_row(
        split_df,
        n=col("n"),
        form=col("form"),
        prefix_chars=prefix_chars,
        middle_chars=count_before(stored["char_ends"], second_index)
        + col("cut.chars")[1]
        - prefix_chars,
        output=when(is_fim, array_compact(concat(context, middle))).otherwise(frames),
    ).drop("stored")


def restore_frames(
    output: Column, form: Column, settings: FillInMiddleConfig = FillInMiddleConfig()
) -> Column:
    """Reconstruct the frames of the original text using only ``output`` and its ``form``."""
    marker_frames = map(constant_frame, settings.markers)
    prefix_index, suffix_index, middle_index = (
        array_position(output, frame).cast("int") - 1 for frame in marker_frames
    )
    restored_frames = concat(
        _frames_between(
            output,
            prefix_index,
            when(form == PREFIX_FIRST, suffix_index).otherwise(middle_index),
        ),
        _frames_between(output, middle_index, size(output)),
        _frames_between(
            output,
            suffix_index,
            when(form == PREFIX_FIRST, middle_index).otherwise(prefix_index),
        ),
    )
    return when(form == PLAIN, output).otherwise(restored_frames)


def fill_in_middle(
    docs: DataFrame, settings: FillInMiddleConfig = FillInMiddleConfig()
) -> DataFrame:
    """Apply FIM to ``text``. Add ``n`` (unit count), ``form``, ``prefix_chars`` and ``middle_chars`` (lengths in code
    points, null if plain), and ``output`` (the transformed text as an array of Zstandard frames).

    The SHA-256 of ``<seed>:<doc_id>`` determines the form and the split points, which lie on unit boundaries and may
    coincide. A null ID is hashed as an empty string, and rows with the same ID and text produce the same output.
    Null text becomes empty. Empty texts stay plain, as do texts that contain a marker, since those could not be
    restored. Texts are never truncated. Other columns pass through unless named ``stored`` or like an added column.
    """
    rearranged_df = rearrange_documents(compress_documents(docs, settings), settings)
    return rearranged_df.withColumn(
        "text", seekable_text.decompress_text(col("output"))
    )
