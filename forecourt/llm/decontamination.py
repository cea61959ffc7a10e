"""Detect benchmark contamination in training text using spaced seeds, which tolerate word substitutions.

A seed is a hash of the words that a mask selects from a span of text; unselected words are ignored.
The masks are *lossless*: for any placement of the allowed substitutions in a window, at least one mask
avoids them all. Documents are joined to benchmark items on the seed, and each hit is verified against its
context words, so the result is identical to an all-pairs comparison of windows.

Documents are scanned once. A size-bounded Bloom filter of the benchmark seeds removes nearly all
non-matching seeds before the join. A *frequent* seed, such as a phrase that starts thousands of questions,
is a hot key that would match all of them. Its windows are instead joined on full-window masks that skip only
the substituted positions, which bounds the work per hit regardless of how many items share the phrase.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    arrow_udf,
    bit_count,
    bit_or,
    call_function,
    coalesce,
    col,
    collect_set,
    explode,
    explode_outer,
    expr,
    greatest,
    least,
    length,
    lit,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    substr,
    when,
    xxhash64,
    zeroifnull,
)

from forecourt.llm.batches import Words, iter_chunks, window_hashes
from forecourt.llm.frames import document_key, unpack_row, join_findings
from forecourt.operators.joins import join_dimension
from forecourt.runtime import materialize, ship_package

MAX_FILTER_BITS = 27
# A seed with more than this many distinct contexts in the benchmark is treated as frequent.
MAX_SURROUNDINGS = 128
_PROBE_SHIFTS = (37, 22, 7)
_HITS_PER_BATCH = 1 << 16
# Matches one character, plus its combining marks, in a script written without spaces between words.
_UNSPACED_SCRIPT_CHAR = r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}\p{Tibetan}]\pM*"


def _offsets(mask: str) -> list[int]:
    return [offset for offset, flag in enumerate(mask) if flag == "1"]


@dataclass(frozen=True)
class SpacedSeedConfig:
    """Matching settings: an overlap is ``window`` consecutive words with at most ``substitutions`` mismatches.

    A shorter item is treated as a single window whose *width* is its word count. Its substitution limit is scaled
    proportionally and rounded down, and it is searched with masks that fit that width.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("1111111", "111010111", "111010000111")

    def __post_init__(self):
        if not all(mask.startswith("1") and mask.endswith("1") for mask in self.masks):
            raise ValueError("a mask starts and ends with 1")
        if not max(map(len, self.masks)) <= self.window <= 31:
            raise ValueError("the masks must fit in a window of at most 31 words")
        if missed := self._missed(self.masks, self.window):
            raise ValueError(
                f"the masks would miss a window with substitutions at {missed[0]}"
            )

    def _changes(self, width: int) -> Iterable[tuple[int, ...]]:
        return combinations(range(width), width * self.substitutions // self.window)

    def _missed(self, masks: Sequence[str], width: int) -> list[tuple[int, ...]]:
        """Return the combinations of substitution positions that no mask placement avoids."""
        placements = [
            {start + offset for offset in _offsets(mask)}
            for mask in masks
            for start in range(width - len(mask) + 1)
        ]
        return [
            positions
            for positions in self._changes(width)
            if not any(p.isdisjoint(positions) for p in placements)
        ]

    def masks_for(self, width: int) -> Sequence[str]:
        """Return the configured masks that fit ``width`` if lossless, else the most selective lossless periodic mask."""
        if not self._missed(self.masks, width):
            return [mask for mask in self.masks if len(mask) <= width]
        candidates = [
            (unit * width)[:span].rstrip("0")
            for unit in ("1", "110", "1110")
            for span in range(1, width + 1)
        ]
        return [
            max(
                (mask for mask in candidates if not self._missed([mask], width)),
                key=lambda mask: mask.count("1"),
            )
        ]

    @cached_property
    def lead(self) -> int:
        """The maximum offset, in words, of a seed from the start of a window that contains it."""
        return max(
            width - len(mask)
            for width in range(1, self.window + 1)
            for mask in self.masks_for(width)
        )

    def whole_masks(self, widths: Sequence[int]) -> list[str]:
        """Return a full-window mask for each combination of substitution positions at each of the ``widths``."""
        patterns = [
            (width, positions) for width in widths for positions in self._changes(width)
        ]
        return [
            "".join("0" if i in positions else "1" for i in range(width))
            for width, positions in patterns
        ]


@dataclass(frozen=True)
class _SeedFilter:
    bits: np.ndarray

    @classmethod
    def of(cls, seeds_df: DataFrame) -> "_SeedFilter":
        num_bits = 1 << min(
            max((64 * seeds_df.count()).bit_length(), 6), MAX_FILTER_BITS
        )
        probes = [
            shiftrightunsigned("seed", shift).bitwiseAND(num_bits - 1)
            for shift in _PROBE_SHIFTS
        ]
        slots_df = seeds_df.select(explode(array(*probes)).alias("slot"))
        bit_words = (
            slots_df.groupBy(expr("slot div 64"))
            .agg(bit_or(expr("shiftleft(1L, int(slot % 64))")))
            .toArrow()
        )
        bits = np.zeros(num_bits // 64, "<i8")
        bits[bit_words[0].to_numpy()] = bit_words[1].to_numpy()
        return cls(bits.view(np.uint8))

    def _is_set(self, values: np.ndarray) -> np.ndarray:
        slots = values.view(np.int64) & (8 * len(self.bits) - 1)
        return (self.bits[slots >> 3] >> (slots.astype(np.uint8) & 7) & 1).view(bool)

    def passing(self, seeds: np.ndarray) -> np.ndarray:
        """Return the indices of the seeds that may be in the Bloom filter."""
        indices = np.flatnonzero(self._is_set(seeds >> _PROBE_SHIFTS[0]))
        for shift in _PROBE_SHIFTS[1:]:
            indices = indices[self._is_set(seeds[indices] >> shift)]
        return indices


def _normalize_words(texts: pa.Array) -> Words:
    """Split on whitespace, lowercase, and remove all characters except letters, combining marks and digits.

    In scripts written without spaces, each character is treated as a word.
    """
    words = Words.of(texts, pc.utf8_split_whitespace)
    non_ascii_words = words.vocabulary.filter(
        pc.invert(pc.string_is_ascii(words.vocabulary))
    )
    if pc.any(pc.match_substring_regex(non_ascii_words, _UNSPACED_SCRIPT_CHAR)).as_py():
        words = Words.of(
            pc.replace_substring_regex(texts, _UNSPACED_SCRIPT_CHAR, r" \0 "),
            pc.utf8_split_whitespace,
        )
    lowercased = pc.utf8_lower(words.vocabulary)
    has_non_alnum = pc.invert(pc.utf8_is_alnum(lowercased))
    cleaned = pc.replace_substring_regex(
        lowercased.filter(has_non_alnum), r"[^\pL\pM\pN]+", ""
    )
    return words.respelled(pc.replace_with_mask(lowercased, has_non_alnum, cleaned))


def _seeds(
    df: DataFrame,
    settings: SpacedSeedConfig,
    widths: Sequence[int],
    seed_filter: _SeedFilter | None,
) -> DataFrame:
    """Extract each ``seed`` from (key, ``text``) rows, with its word ``position`` and the nearby word hashes as
    ``context``. ``before`` and ``on`` count the in-bounds context words before the seed and from its start onward.
    """
    key_field = df.schema[0]
    context_offsets = np.arange(-settings.lead, settings.window)
    masks = sorted({mask for width in widths for mask in settings.masks_for(width)})

    def extract_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            words = _normalize_words(chunk["text"])
            hashes, bounds = words.hashes(), words.bounds()
            for offsets in map(_offsets, masks):
                seeds = window_hashes(hashes, offsets)
                hits = (
                    np.arange(len(seeds))
                    if seed_filter is None
                    else seed_filter.passing(seeds)
                )
                hits = hits[words.owners[hits] == words.owners[hits + offsets[-1]]]
                for batch_start in range(0, len(hits), _HITS_PER_BATCH):
                    batch_hits = hits[batch_start : batch_start + _HITS_PER_BATCH]
                    row_indices = words.owners[batch_hits]
                    words_before = np.minimum(
                        batch_hits - bounds[row_indices], settings.lead
                    )
                    words_remaining = np.minimum(
                        bounds[row_indices + 1] - batch_hits, settings.window
                    )
                    in_bounds = (context_offsets >= -words_before[:, None]) & (
                        context_offsets < words_remaining[:, None]
                    )
                    context = (
                        hashes.take(batch_hits[:, None] + context_offsets, mode="clip")
                        * in_bounds
                    ).view(np.int64)
                    context_starts = np.arange(
                        len(batch_hits) + 1, dtype=np.int32
                    ) * len(context_offsets)
                    yield pa.record_batch(
                        {
                            key_field.name: chunk[key_field.name].take(row_indices),
                            "seed": seeds[batch_hits].view(np.int64),
                            "position": (batch_hits - bounds[row_indices]).astype(
                                np.int32
                            ),
                            "context": pa.ListArray.from_arrays(
                                context_starts, context.ravel()
                            ),
                            "before": words_before.astype(np.int32),
                            "on": words_remaining.astype(np.int32),
                        }
                    )

    seed_schema = "seed long, position int, context array<long>, before int, on int"
    return df.mapInArrow(
        extract_seeds,
        f"{key_field.name} {key_field.dataType.simpleString()}, {seed_schema}",
    )


def _verified(hits: DataFrame, settings: SpacedSeedConfig) -> DataFrame:
    """Verify seed hits and return the overlaps: ``doc``, ``item_ids``, ``width`` and word offsets ``start``, ``end``."""
    mismatch_bits = [
        when(col("context")[i] != col("item.context")[i], 1 << i)
        .otherwise(0)
        .cast("long")
        for i in range(settings.lead + settings.window)
    ]
    width = col("width")
    hits = hits.select(
        "doc",
        "position",
        "item_ids",
        reduce(Column.bitwiseOR, mismatch_bits).alias("differences"),
        col("item.width").alias("width"),
        (-least("before", "item.before")).alias("earliest"),
        (least("on", "item.on") - col("item.width")).alias("latest"),
    )

    def is_overlap(shift: Column) -> Column:
        shifted_bits = call_function(
            "shiftright", col("differences"), shift + settings.lead
        )
        mismatch_count = bit_count(
            shifted_bits.bitwiseAND(expr("shiftleft(1L, width) - 1"))
        )
        return (shift <= col("latest")) & (
            mismatch_count * settings.window <= width * settings.substitutions
        )

    # Every candidate window contains the seed's first word, so the matching windows form one contiguous span.
    shifts = F.filter(sequence("earliest", lit(0)), is_overlap)
    return (
        hits.select("*", explode(array(shifts)).alias("shifts"))
        .filter(size("shifts") > 0)
        .select(
            "doc",
            "item_ids",
            width,
            (col("position") + array_min("shifts")).alias("start"),
            (col("position") + array_max("shifts") + width).alias("end"),
        )
    )


def _collect_distinct_widths(table: DataFrame, width_col: str) -> list[int]:
    """Collect the distinct positive widths in sorted order. The result size is bounded by the window length."""
    return sorted(
        value
        for [value] in table.filter(col(width_col) > 0)
        .select(width_col)
        .distinct()
        .collect()
    )


def _masked_windows(
    hits: DataFrame, keep: str, settings: SpacedSeedConfig, widths: Sequence[int]
) -> DataFrame:
    """Hash each window around ``hits`` with each full-window mask; return ``keep``, ``start``, ``width``, ``digest``."""
    shift, mask = col("shift"), col("mask")
    windows_df = hits.withColumn(
        "shift", explode(sequence(-col("before"), lit(0)))
    ).select(
        keep,
        (col("position") + shift).alias("start"),
        F.slice("context", shift + settings.lead + 1, settings.window).alias("words"),
        least(col("on") - shift, lit(settings.window)).alias("room"),
    )
    masked_df = windows_df.distinct().withColumn(
        "mask", explode(lit(settings.whole_masks(widths)))
    )
    selected_words = F.filter("words", lambda _, i: substr(mask, i + 1, lit(1)) == "1")
    return masked_df.filter(length(mask) <= col("room")).select(
        keep,
        "start",
        length(mask).alias("width"),
        xxhash64(mask, selected_words).alias("digest"),
    )


def _find_frequent_seed_overlaps(
    seeds_df: DataFrame, item_seeds_df: DataFrame, settings: SpacedSeedConfig
) -> DataFrame:
    """Find the same overlaps as ``_verified`` without joining each hit to every benchmark context of its seed."""
    owner = struct("item_ids", "item.width").alias("owner")
    widths = _collect_distinct_widths(item_seeds_df, "item.width")
    item_digests_df = (
        _masked_windows(
            item_seeds_df.select(owner, "item.*", lit(0).alias("position")),
            "owner",
            settings,
            widths,
        )
        .filter("width = owner.width")
        .select("digest", explode_outer("owner.item_ids").alias("item_id"))
        .groupBy("digest")
        .agg(sort_array(collect_set("item_id")).alias("item_ids"))
    )
    windows_df = _masked_windows(seeds_df, "doc", settings, widths)
    matched_df = join_dimension(
        windows_df, materialize(item_digests_df), ["digest"], ["doc", "start"], "inner"
    )
    return matched_df.select(
        "doc", "item_ids", "width", "start", (col("start") + col("width")).alias("end")
    ).distinct()


def _find_seed_overlaps(
    seeds_df: DataFrame, item_seeds_df: DataFrame, settings: SpacedSeedConfig
) -> DataFrame:
    def join_and_verify(lookup_df: DataFrame) -> DataFrame:
        return _verified(
            join_dimension(seeds_df, lookup_df, ["seed"], ["doc", "position"], "inner"),
            settings,
        )

    frequent_seeds_df = (
        item_seeds_df.groupBy("seed").count().filter(col("count") > MAX_SURROUNDINGS)
    )
    if frequent_seeds_df.isEmpty():
        return join_and_verify(item_seeds_df)
    counted_df = materialize(
        join_dimension(item_seeds_df, frequent_seeds_df, ["seed"], ["item"])
    )
    frequent_hits_df = join_dimension(
        seeds_df, frequent_seeds_df, ["seed"], ["doc", "position"], "inner"
    )
    frequent_overlaps_df = _find_frequent_seed_overlaps(
        frequent_hits_df, counted_df.filter("count is not null"), settings
    )
    return join_and_verify(counted_df.filter("count is null")).union(
        frequent_overlaps_df
    )


def _count_covered_positions(spans: Column) -> Column:
    """Count the distinct positions covered by ``spans``, which must be sorted."""

    def merge_span(acc: Column, span: Column) -> Column:
        max_end = greatest(acc["reach"], span["end"])
        newly_covered = max_end - greatest(acc["reach"], span["start"])
        return struct(
            (acc["total"] + newly_covered).alias("total"), max_end.alias("reach")
        )

    return aggregate(
        spans, struct(lit(0).alias("total"), lit(0).alias("reach")), merge_span
    )["total"]


def _build_benchmark_seeds(
    benchmark: DataFrame, settings: SpacedSeedConfig
) -> tuple[DataFrame, list[int]]:
    """Return the ``item_ids`` grouped by ``seed`` and context (the ``item`` struct), and the distinct window widths."""

    @arrow_udf("int")
    def word_count(texts: pa.Array) -> pa.Array:
        return pa.array(np.diff(_normalize_words(texts).bounds()), pa.int32())

    width = least(word_count("text"), lit(settings.window))
    items_df = materialize(
        benchmark.select(struct("item_id", width.alias("width")).alias("key"), "text")
    )
    widths = _collect_distinct_widths(items_df, "key.width") or [settings.window]
    seed_dfs = [
        _seeds(items_df.filter(col("key.width") == w), settings, [w], None)
        for w in widths
    ]
    item = struct("context", "before", "on", "key.width").alias("item")
    grouped = reduce(DataFrame.union, seed_dfs).groupBy("seed", item)
    return (
        materialize(grouped.agg(collect_set("key.item_id").alias("item_ids"))),
        widths,
    )


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: SpacedSeedConfig = SpacedSeedConfig(),
) -> DataFrame:
    """Return the ``flag_contamination`` metrics for each ``doc`` overlapping ``benchmark`` (``item_id``, ``text``)."""
    ship_package(docs.sparkSession)
    item_seeds_df, widths = _build_benchmark_seeds(benchmark, settings)
    seeds_df = materialize(
        _seeds(
            docs.select(document_key(), "text"),
            settings,
            widths,
            _SeedFilter.of(item_seeds_df),
        )
    )
    overlaps_df = _find_seed_overlaps(seeds_df, item_seeds_df, settings)
    return (
        overlaps_df.select("*", explode_outer("item_ids").alias("item_id"))
        .groupBy("doc")
        .agg(
            sort_array(collect_set("item_id")).alias("overlap_items"),
            _count_covered_positions(sort_array(collect_set(struct("start", "end"))))
            .cast("long")
            .alias("overlap_words"),
            F.max("width").alias("overlap_width"),
        )
    )


def flag_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: SpacedSeedConfig = SpacedSeedConfig(),
) -> DataFrame:
    """Add ``contaminated``, ``overlap_words`` (word count), ``overlap_items`` (sorted item IDs) and ``overlap_width``
    (words in the widest matching window). A small width may indicate a common phrase rather than a leak.

    Every item with at least one word is searched. Case, punctuation and line breaks are ignored, and in scripts
    without spaces each character counts as a word. Null and empty texts never match, on either side, and an empty
    benchmark flags no rows. An item with a null ID still flags documents but is omitted from ``overlap_items``.
    Every input row is returned and evaluated on its own full text, even if its ID is null or duplicated.
    Existing columns with these four names are overwritten; all others pass through.
    """
    return unpack_row(
        join_findings(docs, find_overlaps(docs, benchmark, settings)),
        contaminated=col("overlap_words").isNotNull(),
        overlap_words=zeroifnull("overlap_words"),
        overlap_items=coalesce("overlap_items", array()),
        overlap_width=zeroifnull("overlap_width"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: SpacedSeedConfig = SpacedSeedConfig(),
    least_width: int = 1,
) -> DataFrame:
    """Drop rows in which ``flag_contamination`` would find a matching window of at least ``least_width`` words."""
    joined_df = join_findings(docs, find_overlaps(docs, benchmark, settings))
    return unpack_row(
        joined_df.filter(zeroifnull("overlap_width") < max(least_width, 1))
    )
