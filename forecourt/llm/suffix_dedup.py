"""Exact substring deduplication across documents, using a depth-limited radix sort of the corpus's suffixes.

A suffix array sorts suffixes in full. To find duplicates of ``threshold`` bytes, an MSD radix sort to that
depth is enough: the suffixes that are still tied at that point are exactly the duplicates.

Documents are partitioned into *blocks* and suffixes into *buckets*, both of bounded size:

1. Blocks send their suffixes' anchors (the leading sort digit, see ``suffix_sort``) to the buckets.
2. Buckets return the anchors that occur in multiple documents. All other suffixes are pruned without comparison.
3. Blocks send the remaining suffixes as runs, so that overlapping bytes are shuffled only once.
4. Buckets sort the suffixes by their actual bytes and return those that match a suffix of an earlier document.
5. Blocks remove the spans that those suffixes cover.

Hashes are only used for routing, so a collision costs time but never changes the result. A hot anchor would
skew its bucket, so its suffixes are first deduplicated within each block, and one representative per group is
routed by a hash of all its bytes. The numbers of blocks and buckets both grow with the corpus, so at large
scale ``relays`` routes the records in multiple hops.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    lit,
    octet_length,
    pmod,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from forecourt.llm.frames import MAX_DOC_ID
from forecourt.llm.relays import Post, binary_array, sizes_to_offsets
from forecourt.llm.suffix_sort import (
    MAX_DEPTH,
    MIN_DEPTH,
    Runs,
    Suffixes,
    expand_ranges,
    mask_to_ranges,
)
from forecourt.operators.joins import join_dimension
from forecourt.runtime import materialize, ship_package

# NumPy dtypes of the record fields exchanged between blocks and buckets.
_FIELD_DTYPES = {
    "marks": "<u4",
    "tallies": "<u2",
    "starts": "<u4",
    "counts": "<u2",
    "docs": "<i8",
    "hot": "?",
}
_MAX_TALLY = (1 << 15) - 1
_RESULT_SCHEMA = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"


class _Block:
    """A block's texts concatenated into one buffer, in an order that is stable across passes and task retries."""

    def __init__(self, rows: pa.Table, depth: int):
        rows = rows.sort_by([("doc_id", "ascending"), ("content", "ascending")])
        self.doc_ids = rows["doc_id"]
        self.copied_bytes = rows["copied_bytes"].to_numpy()
        self.ids = self.doc_ids.fill_null(MAX_DOC_ID).to_numpy()
        self.bounds = sizes_to_offsets(pc.binary_length(rows["content"]).to_numpy())
        self.content = np.frombuffer(b"".join(rows["content"].to_numpy()), np.uint8)
        self.suffixes = Suffixes(self.content, depth)

    def runs(self) -> Runs:
        return self.suffixes.runs(self.bounds, self.ids)

    def owners(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, positions, "right") - 1


@dataclass(frozen=True)
class _DedupPasses:
    """The five deduplication passes, each applied to a single block or bucket."""

    depth: int
    buckets: int
    hot_runs: int
    post: Post

    def _address(self, hashes: np.ndarray) -> np.ndarray:
        """Pack the bucket id into the high 32 bits and the anchor's fingerprint (``marks``) into the low 32 bits."""
        return ((hashes >> 32) % self.buckets << 32 | hashes & 0xFFFFFFFF).astype(
            np.int64
        )

    def _addressed(self, runs: Runs) -> Runs:
        runs = runs._replace(anchors=self._address(runs.anchors))
        return runs.take(np.argsort(runs.anchors))

    def report_anchors(self, key: tuple, rows: pa.Table) -> pa.Table:
        runs = self._addressed(_Block(rows, self.depth).runs())
        group_starts = np.flatnonzero(np.diff(runs.anchors, prepend=-1))
        is_multi_doc = np.minimum.reduceat(
            runs.docs, group_starts
        ) != np.maximum.reduceat(runs.docs, group_starts)
        packed_counts = (
            np.minimum(np.diff(group_starts, append=len(runs.anchors)), _MAX_TALLY) << 1
            | is_multi_doc
        )
        return self.post.send(
            key[0].as_py(),
            runs.anchors[group_starts] >> 32,
            marks=runs.anchors[group_starts],
            tallies=packed_counts,
        )

    def find_shared(self, key: tuple, anchor_counts: pa.Table) -> pa.Table:
        fingerprints = self.post.read(anchor_counts, "marks")
        packed_counts = self.post.read(anchor_counts, "tallies")
        _, anchor_ids = np.unique(fingerprints, return_inverse=True)
        is_shared = np.bincount(anchor_ids, 1 + (packed_counts & 1))[anchor_ids] > 1
        is_hot = np.bincount(anchor_ids, packed_counts >> 1)[anchor_ids] >= min(
            self.hot_runs, _MAX_TALLY
        )
        block_ids = self.post.senders(anchor_counts, "marks")
        return self.post.send(
            key[0].as_py(),
            block_ids[is_shared],
            marks=fingerprints[is_shared],
            hot=is_hot[is_shared],
        )

    def deal_suffixes(
        self, key: tuple, rows: pa.Table, shared_anchors: pa.Table
    ) -> pa.Table:
        block = _Block(rows, self.depth)
        runs = self._addressed(block.runs())
        addresses = self.post.senders(shared_anchors, "marks") << 32 | self.post.read(
            shared_anchors, "marks"
        )
        is_hot = self.post.read(shared_anchors, "hot")
        regular_runs, skewed_runs = (
            runs.take(_isin(runs.anchors, addresses[mask]))
            for mask in (~is_hot, is_hot)
        )

        representatives = [
            positions[positions == first]
            for positions, first, _ in block.suffixes.equal_groups(skewed_runs)
        ]
        representatives = np.concatenate([np.zeros(0, np.int64), *representatives])
        content_addresses = self._address(
            block.suffixes.hashes(representatives, self.depth)
        )
        singleton_runs = Runs(
            representatives,
            np.ones_like(representatives),
            content_addresses,
            block.ids[block.owners(representatives)],
        )
        # Send hot runs without their bytes to the block's own bucket, which passes them through to the final pass.
        passthrough_runs = skewed_runs._replace(
            anchors=key[0].as_py() << 32 | skewed_runs.anchors & 0xFFFFFFFF
        )

        outgoing = Runs(
            *map(np.concatenate, zip(passthrough_runs, regular_runs, singleton_runs))
        )
        order = np.argsort(outgoing.anchors >> 32, kind="stable")
        outgoing = outgoing.take(order)
        is_passthrough = order < len(passthrough_runs.starts)
        return self.post.send(
            key[0].as_py(),
            outgoing.anchors >> 32,
            np.where(is_passthrough, 0, outgoing.counts + self.depth - 1),
            marks=outgoing.anchors,
            starts=outgoing.starts,
            counts=outgoing.counts,
            hot=is_passthrough,
            docs=outgoing.docs,
            content=block.suffixes.content(outgoing.take(~is_passthrough)),
        )

    def sort_bucket(self, key: tuple, candidates: pa.Table) -> pa.Table:
        starts = self.post.read(candidates, "starts")
        is_hot = self.post.read(candidates, "hot")
        counts = self.post.read(candidates, "counts").astype(np.int64)
        offsets = sizes_to_offsets(np.where(is_hot, 0, counts + self.depth - 1))
        runs = Runs(
            offsets[:-1],
            counts,
            self.post.read(candidates, "marks"),
            self.post.read(candidates, "docs"),
        )
        suffixes = Suffixes(self.post.read(candidates, "content"), self.depth)
        is_duplicate = np.zeros(suffixes.size, bool)
        for positions, _, in_later_doc in suffixes.equal_groups(runs.take(~is_hot)):
            is_duplicate[positions[in_later_doc]] = True
        match_starts, match_counts = mask_to_ranges(is_duplicate)
        match_runs = np.searchsorted(offsets, match_starts, "right") - 1

        source_runs = np.concatenate([match_runs, np.flatnonzero(is_hot)])
        order = np.argsort(source_runs, kind="stable")
        return self.post.send(
            key[0].as_py(),
            self.post.senders(candidates, "starts")[source_runs[order]],
            starts=np.concatenate(
                [
                    starts[match_runs] + match_starts - offsets[match_runs],
                    starts[is_hot],
                ]
            )[order],
            counts=np.concatenate([match_counts, counts[is_hot]])[order],
            hot=is_hot[source_runs[order]],
        )

    def cut(self, key: tuple, rows: pa.Table, matches: pa.Table) -> pa.Table:
        block = _Block(rows, self.depth)
        counts = self.post.read(matches, "counts")
        is_hot = self.post.read(matches, "hot")
        starts = self.post.read(matches, "starts").astype(np.int64)
        is_duplicate = np.zeros(len(block.content), bool)
        is_duplicate[expand_ranges(starts[~is_hot], counts[~is_hot])] = True
        if is_hot.any():
            runs = block.runs()
            for positions, first, in_later_doc in block.suffixes.equal_groups(
                runs.take(_isin(runs.starts, starts[is_hot]))
            ):
                is_duplicate[positions] = in_later_doc | is_duplicate[first]
        return _remove_block_repeats(block, is_duplicate, self.depth)


def _isin(values: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return a mask of the non-negative ``values`` that are in ``targets``. Fastest when ``values`` is sorted."""
    targets = np.sort(targets)
    return np.append(targets, -1)[np.searchsorted(targets, values)] == values


def _remove_block_repeats(
    block: _Block, is_duplicate: np.ndarray, depth: int
) -> pa.Table:
    """Build the block's output table from a mask of the positions where a duplicate substring starts."""
    starts, counts = mask_to_ranges(is_duplicate)
    ends = starts + counts + depth - 1
    doc_indices = block.owners(starts)
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = (starts[1:] > ends[:-1]) | (doc_indices[1:] != doc_indices[:-1])
    starts = starts[is_boundary[:-1]]
    ends = ends[is_boundary[1:]]
    doc_indices = doc_indices[is_boundary[:-1]]

    segment_lengths = np.diff(
        np.column_stack([starts, ends]).ravel(), prepend=0, append=len(block.content)
    )
    kept_bytes = block.content[
        np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    ]
    span_offsets = np.searchsorted(doc_indices, np.arange(len(block.bounds)))
    spans = pa.StructArray.from_arrays(
        [starts - block.bounds[doc_indices], ends - block.bounds[doc_indices]],
        ["start", "end"],
    )
    return pa.table(
        {
            "doc_id": block.doc_ids,
            "n_bytes": np.diff(block.bounds) + block.copied_bytes,
            "spans": pa.ListArray.from_arrays(span_offsets.astype(np.int32), spans),
            "kept": binary_array(
                kept_bytes, block.bounds - sizes_to_offsets(ends - starts)[span_offsets]
            ),
        }
    )


def _deduplicate_exact_copies(docs: DataFrame, threshold: int) -> tuple[DataFrame, int]:
    """Return the documents with the ``content`` of exact duplicates emptied, and the estimated total size in bytes.

    A later copy of a whole text cannot contain the first occurrence of any suffix and is removed entirely. Only
    its length is kept, as ``copied_bytes``, so duplicate content is never shuffled or sorted.
    """
    content = coalesce(col("text").cast("binary"), lit(b""))
    doc_order = coalesce("doc_id", lit(MAX_DOC_ID))
    texts_df = docs.select(col("doc_id").cast("long"), content.alias("content"))
    texts_df = texts_df.withColumns(
        {"size": octet_length("content"), "digest": unhex(sha2("content", 256))}
    )
    distinct_df = materialize(
        texts_df.groupBy("digest", "size").agg(
            F.min(doc_order).alias("first"), count("*").alias("rows")
        )
    )
    total_bytes = distinct_df.agg(
        zeroifnull(F.sum(col("size") + col("rows") * threshold))
    ).first()[0]
    duplicates_df = distinct_df.filter(
        (col("rows") > 1) & (col("size") >= threshold)
    ).select("digest", "first")
    is_copy = coalesce(doc_order > col("first"), lit(False))
    return (
        join_dimension(texts_df, duplicates_df, ["digest"], ["doc_id"]).select(
            "doc_id",
            when(is_copy, lit(b"")).otherwise(col("content")).alias("content"),
            when(is_copy, col("size")).otherwise(0).alias("copied_bytes"),
        ),
        total_bytes,
    )


def remove_repeated_substrings(
    docs: DataFrame,
    threshold: int = 50,
    block_bytes: int = 8 << 20,
    hot_runs: int = 10_000,
    fan_out: int = 4096,
) -> DataFrame:
    """Remove substrings that also occur in an earlier document.

    Returns one row per input row: ``doc_id``, the text's UTF-8 length ``n_bytes``, the removed ``spans``, and
    the ``kept`` bytes.

    A byte is removed if a substring of ``threshold`` bytes that covers it also occurs in a document with a
    smaller ``doc_id``. Matches are found in the original input and never cross document boundaries. Spans are
    maximal byte ranges with exclusive ends, and may split a multi-byte character.

    A task processes about ``block_bytes`` of text at a time and needs roughly twenty times that in memory. An
    anchor with at least ``hot_runs`` occurrences is treated as a hot key. No block or bucket sends more than
    ``fan_out`` rows at once; with the defaults, this requires a second hop for corpora of 32 GiB or more.

    Null text is treated as empty, and text shorter than the threshold is unchanged. Rows with the same id are
    all returned and are not deduplicated against each other; null ids sort last. Other columns are dropped, and
    empty input returns no rows.
    """
    if not MIN_DEPTH <= threshold <= MAX_DEPTH:
        raise ValueError(f"the threshold must be from {MIN_DEPTH} to {MAX_DEPTH} bytes")
    spark = docs.sparkSession
    ship_package(spark)
    texts_df, total_bytes = _deduplicate_exact_copies(docs, threshold)
    num_blocks = max(
        math.ceil(total_bytes / block_bytes),
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    router = Post.among(num_blocks, fan_out, _FIELD_DTYPES)
    passes = _DedupPasses(threshold, num_blocks, hot_runs, router)

    # All three passes that read the blocks are in one query plan, so Spark shuffles the texts only once.
    blocks = texts_df.withColumn(
        "block", pmod(xxhash64("doc_id", "content"), lit(num_blocks)).cast("int")
    )
    blocks = blocks.groupBy("block")

    def apply_to_blocks(
        pass_fn: Callable, messages_df: DataFrame, schema: str
    ) -> DataFrame:
        cogrouped = blocks.cogroup(router.delivered(messages_df).groupBy("recipient"))
        return cogrouped.applyInArrow(
            lambda key, rows, received: pass_fn(key, rows, received), schema
        )

    def apply_to_buckets(
        pass_fn: Callable, messages_df: DataFrame, schema: str
    ) -> DataFrame:
        buckets = router.delivered(messages_df).groupBy("recipient")
        return buckets.applyInArrow(
            lambda key, received: pass_fn(key, received), schema
        )

    anchor_counts_df = blocks.applyInArrow(
        lambda key, rows: passes.report_anchors(key, rows),
        router.schema("marks", "tallies"),
    )
    shared_anchors_df = apply_to_buckets(
        passes.find_shared, anchor_counts_df, router.schema("marks", "hot")
    )
    candidates_df = apply_to_blocks(
        passes.deal_suffixes,
        shared_anchors_df,
        router.schema("marks", "starts", "counts", "hot", "docs", "content"),
    )
    matches_df = apply_to_buckets(
        passes.sort_bucket, candidates_df, router.schema("starts", "counts", "hot")
    )
    result_df = apply_to_blocks(passes.cut, matches_df, _RESULT_SCHEMA)

    full_span = array(
        struct(lit(0).cast("long").alias("start"), col("n_bytes").alias("end"))
    )
    is_fully_removed = (col("n_bytes") > 0) & (octet_length("kept") == 0)
    return result_df.withColumn(
        "spans", when(is_fully_removed, full_span).otherwise(col("spans"))
    )
