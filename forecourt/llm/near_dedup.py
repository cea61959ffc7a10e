"""Near-duplicate detection using a Chosen Path similarity join on sets of word shingles.

Identical sets are deduplicated first. The ``chosen_path`` trees then bucket similar sets, and candidates are
assigned to *cells* of bounded size. A task compares all pairs of full sets in a cell and returns one link per
set, never a row per pair. A large dense leaf (a ``crowd``) that does not resolve into a few tight clusters is
passed to ``templates``, which partitions it further by the shingles that its sets do not have in common.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    bool_and,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    greatest,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    struct,
    to_json,
    xxhash64,
    zeroifnull,
)

from forecourt.llm.batches import iter_chunks, iter_run_bounds, rebatch_by_key
from forecourt.llm.chosen_path import ChosenPathConfig, build_trees, merge_dense_leaves
from forecourt.llm.components import connected_components, component_labels
from forecourt.llm.frames import unpack_row, materialize_for_join, pack_row
from forecourt.llm.shingles import (
    NUM_MINHASH_TOKENS,
    intersection_sizes,
    minwise_tokens,
    shingle_sets,
)
from forecourt.llm.templates import find_links_by_deviation, assign_comparison_cells
from forecourt.operators.joins import join_dimension
from forecourt.runtime import materialize, ship_package

# Up to this many tiles of loose sets (those not connected to the hub), brute-force comparison is cheaper than pruning.
MAX_LOOSE_TILES = 8


def _compute_sketches(texts: DataFrame, config: ChosenPathConfig) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, 128-bit shingle set ``digest`` and MinHash ``tokens``."""

    def sketch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            sets = list(shingle_sets(chunk["text"], config.shingle_words))
            tokens = [
                minwise_tokens(shingles) if len(shingles) else None for shingles in sets
            ]
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "n_shingles": pa.array(map(len, sets), pa.int64()),
                    "digest": pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary()),
                    "tokens": pa.array(tokens, pa.list_(pa.int32())),
                }
            )

    return texts.mapInArrow(
        sketch_partition,
        "doc_id long, n_shingles long, digest binary, tokens array<int>",
    )


def _build_candidate_cells(leaves: DataFrame, config: ChosenPathConfig) -> DataFrame:
    """Compare MinHash tokens pairwise within each small leaf, and create a cell for each group of candidates.

    The cell id is a hash of its members, so a group found by several trees is verified only once.
    """
    min_matches = config.least_agreement

    def find_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in rebatch_by_key(batches, "node"):
            ids = table["set_id"].to_numpy()
            tokens = (
                table["tokens"]
                .combine_chunks()
                .flatten()
                .to_numpy()
                .reshape(-1, NUM_MINHASH_TOKENS)
            )
            cell_ids, set_ids = [], []
            for start, stop in iter_run_bounds(table["node"].to_numpy()):
                match_counts = (tokens[start:stop, None] == tokens[start:stop]).sum(
                    axis=2, dtype=np.uint8
                )
                labels = component_labels(match_counts >= min_matches)
                for label in np.flatnonzero(np.bincount(labels) > 1):
                    member_ids = ids[start:stop][labels == label]
                    cell_ids += [xxhash.xxh3_64_intdigest(member_ids) >> 1] * len(
                        member_ids
                    )
                    set_ids += member_ids.tolist()
            yield pa.record_batch(
                {
                    "cell": pa.array(cell_ids, pa.int64()),
                    "set_id": pa.array(set_ids, pa.int64()),
                }
            )

    sorted_df = leaves.repartition("node").sortWithinPartitions("node", "set_id")
    return sorted_df.mapInArrow(find_candidates, "cell long, set_id long").distinct()


def _with_shingles(
    batches: Iterator[pa.RecordBatch], config: ChosenPathConfig
) -> Iterator[pa.RecordBatch]:
    """Replace each row's ``text`` with its set of ``shingles``."""
    for chunk in iter_chunks(batches):
        sets = [
            shingles.view(np.int64)
            for shingles in shingle_sets(chunk["text"], config.shingle_words)
        ]
        # Copy the columns, since a slice would keep all of the batch's text in memory.
        other_columns = chunk.drop_columns("text").take(np.arange(len(chunk)))
        yield other_columns.append_column(
            "shingles", pa.array(sets, pa.list_(pa.int64()))
        )


def _compare(cells: DataFrame, texts: DataFrame, config: ChosenPathConfig) -> DataFrame:
    """Link sets within each ``cell`` by exact Jaccard similarity. The member marked ``is_hub``, if any, sorts first.

    Return a row per linked set: ``set_id``, the first member reachable from it in the cell (``linked``) and ``degree``.
    """
    threshold = config.exact_threshold

    def compare_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in rebatch_by_key(_with_shingles(batches, config), "cell"):
            ids = table["set_id"].to_numpy()
            sets = [
                shingles.values.to_numpy().view(np.uint64)
                for shingles in table["shingles"]
            ]
            linked = np.empty_like(ids)
            degrees = np.empty_like(ids)
            for start, stop in iter_run_bounds(table["cell"].to_numpy()):
                intersection = intersection_sizes(sets[start:stop])
                union = (
                    intersection.diagonal()[:, None]
                    + intersection.diagonal()
                    - intersection
                )
                adjacency = (intersection > 0) & (
                    intersection * threshold.denominator >= union * threshold.numerator
                )
                linked[start:stop], degrees[start:stop] = (
                    ids[start + component_labels(adjacency)],
                    adjacency.sum(axis=1) - 1,
                )
            yield pa.record_batch(
                {"set_id": ids, "linked": linked, "degree": degrees}
            ).filter(degrees > 0)

    sorted_df = (
        cells.join(texts, "set_id")
        .repartition("cell")
        .sortWithinPartitions("cell", desc("is_hub"), "set_id")
    )
    return materialize(
        sorted_df.mapInArrow(compare_partition, "set_id long, linked long, degree long")
    )


def _assign_cells(
    members: DataFrame, *key_cols: Column | str, is_hub: bool = False
) -> DataFrame:
    return members.select(
        xxhash64("crowd", *key_cols).alias("cell"),
        "set_id",
        lit(is_hub).alias("is_hub"),
    )


def _assign_tiles(dense_leaves: DataFrame, config: ChosenPathConfig) -> DataFrame:
    """Hash-partition each dense leaf into ``tiles`` of about ``node_size`` sets, and add each set's ``tile``."""
    tile_counts = dense_leaves.groupBy("crowd").agg(
        ceil(F.count("*") / config.node_size).alias("tiles")
    )
    tile = pmod(xxhash64("crowd", "set_id"), "tiles")
    return join_dimension(
        dense_leaves, materialize(tile_counts), ["crowd"], ["set_id"]
    ).withColumn("tile", tile)


def _add_leader_links(
    members: DataFrame, links: DataFrame, texts: DataFrame, config: ChosenPathConfig
) -> DataFrame:
    """Extend ``links`` to reconnect groups of ``members`` that were split across tiles.

    The first set of each fragment is its leader. Leaders are re-tiled and compared while each round halves their count.
    """
    leaders = members.select("crowd", "set_id")
    new_links = links
    prev_count = math.inf
    while True:
        leaders = materialize(
            leaders.join(new_links.filter("set_id = linked"), "set_id", "left_semi")
        )
        count = leaders.count()
        if not 2 <= count <= prev_count / 2:
            return links
        new_links = _compare(
            _assign_cells(_assign_tiles(leaders, config), "tile"), texts, config
        )
        prev_count = count
        links = links.union(new_links)


def _find_isolated_members(
    members: DataFrame, texts: DataFrame, config: ChosenPathConfig
) -> DataFrame:
    """Return the ``members`` that provably have no link to another ``group`` in the same dense leaf.

    A shingle is *exclusive* if it occurs in only one group. A set's intersection with a set from another group is at
    most its number of non-exclusive shingles. The other set adds to their union at least its own exclusive shingles,
    and at least its size minus that overlap. Together these give an upper bound on the Jaccard similarity.
    """
    rows = members.select("crowd", "group", "set_id").join(texts, "set_id")
    rows = rows.select(
        "crowd", "group", "set_id", xxhash64("set_id", "text").alias("holder"), "text"
    )
    schema = "crowd long, group long, set_id long, holder long, shingles array<long>"
    sets = materialize(
        rows.mapInArrow(lambda batches: _with_shingles(batches, config), schema)
    )
    exploded = sets.select(
        "crowd", "group", "holder", explode("shingles").alias("shingle")
    )
    shared = (
        exploded.groupBy("crowd", "shingle")
        .agg((F.min("group") != F.max("group")).alias("shared"))
        .filter("shared")
    )
    overlaps = (
        join_dimension(
            exploded,
            materialize(shared.drop("shared")),
            ["crowd", "shingle"],
            ["holder"],
            "inner",
        )
        .groupBy("crowd", "holder")
        .agg(F.count("*").alias("overlap"))
    )
    size = col("size")
    overlap = zeroifnull("overlap")
    threshold = config.exact_threshold
    set_stats = (
        sets.withColumn("size", F.size("shingles"))
        .drop("shingles")
        .join(overlaps, ["crowd", "holder"], "left")
    )
    set_stats = materialize(set_stats)
    minimums = set_stats.groupBy("crowd").agg(
        F.min(size - overlap).alias("least_own"), F.min(size).alias("least_size")
    )
    min_union = size + greatest("least_own", col("least_size") - overlap)
    is_isolated = bool_and(
        overlap * threshold.denominator < min_union * threshold.numerator
    ).alias("hopeless")
    flagged = (
        join_dimension(set_stats, minimums, ["crowd"], ["holder"])
        .groupBy("crowd", "set_id")
        .agg(is_isolated)
    )
    return flagged.filter("hopeless").drop("hopeless")


def _find_unresolved_members(
    members: DataFrame, links: DataFrame, texts: DataFrame, config: ChosenPathConfig
) -> DataFrame:
    """Return the ``members`` that may still bridge two connected components of ``links``, with ``loose`` updated.

    Pages that share only a template are pruned. To keep a few outliers from forcing an all-pairs comparison of large
    groups, a set in a large group is no longer loose if it has no link to another large group or to the hub's group.
    """
    components = connected_components(
        links.select("set_id", "linked")
    ).withColumnRenamed("node", "set_id")
    group = coalesce("component", "set_id").alias("group")
    members = materialize(
        members.join(components, "set_id", "left").select(
            "crowd", "set_id", "loose", group
        )
    )
    members = materialize(
        members.join(
            _find_isolated_members(members, texts, config),
            ["crowd", "set_id"],
            "left_anti",
        )
    )

    groups = members.groupBy("crowd", "group").agg(
        F.count("*").alias("size"), bool_and("loose").alias("hubless")
    )
    large_groups = materialize(
        groups.filter((col("size") > config.node_size) | ~col("hubless"))
    )
    large_group_members = join_dimension(
        members, large_groups, ["crowd", "group"], ["set_id"], "inner"
    )
    non_loose = large_group_members.filter("not hubless").select("crowd", "set_id")
    if not large_groups.filter("hubless").isEmpty():
        non_loose = non_loose.union(
            _find_isolated_members(large_group_members, texts, config)
        ).distinct()
    flagged = members.join(
        non_loose.withColumn("firm", lit(True)), ["crowd", "set_id"], "left"
    )
    return flagged.select("crowd", "set_id", col("firm").isNull().alias("loose"))


def _find_diffuse_leaf_links(
    members: DataFrame, texts: DataFrame, config: ChosenPathConfig
) -> DataFrame:
    """Find the links of the ``members`` marked ``loose``, reading each text once."""
    members = materialize(members)
    unresolved_leaves = materialize(members.filter("loose").groupBy("crowd").count())
    if unresolved_leaves.isEmpty():
        return members.select("set_id", col("set_id").alias("linked")).limit(0)
    members = join_dimension(members, unresolved_leaves, ["crowd"], ["set_id"], "inner")
    rows = members.join(texts, "set_id").select("crowd", "set_id", "loose", "text")
    schema = "crowd long, set_id long, loose boolean, shingles array<long>"
    sets = materialize(
        rows.mapInArrow(lambda batches: _with_shingles(batches, config), schema)
    )
    return find_links_by_deviation(sets, config)


def _find_cross_tile_links(
    tiled: DataFrame, known_links: DataFrame, texts: DataFrame, config: ChosenPathConfig
) -> DataFrame:
    """Extend ``known_links``, found within tiles, with the links between tiles of the same dense leaf.

    Each leaf's highest-degree set, its *hub*, is replicated to every tile. Sets connected to the hub need no pairwise
    comparison, so a cluster of near duplicates takes linear time. The remaining sets are *loose*. If they fill only a
    few tiles, they are compared with every other tile. Otherwise, unresolved sets go to ``find_links_by_deviation``.
    """
    degrees = known_links.groupBy("set_id").agg(F.max("degree").alias("degree"))
    rank = struct(zeroifnull("degree"), "set_id")
    hubs = (
        tiled.join(degrees, "set_id", "left")
        .groupBy("crowd", "tiles")
        .agg(max_by("set_id", rank).alias("hub"))
    )
    hubs = materialize(hubs)
    all_tiles = explode(sequence(lit(0), col("tiles") - 1)).alias("tile")
    hub_replicas = hubs.select("crowd", col("hub").alias("set_id"), all_tiles)
    hub_links = _compare(
        _assign_cells(tiled, "tile").union(
            _assign_cells(hub_replicas, "tile", is_hub=True)
        ),
        texts,
        config,
    )

    reached = hub_links.select(
        "set_id", col("linked").alias("hub"), lit(True).alias("reached")
    ).distinct()
    members = join_dimension(tiled, hubs.drop("tiles"), ["crowd"], ["set_id"]).join(
        reached, ["set_id", "hub"], "left"
    )
    members = materialize(
        members.select("crowd", "set_id", col("reached").isNull().alias("loose"))
    )
    loose_counts = members.filter("loose").groupBy("crowd").count()
    max_loose_count = loose_counts.agg(F.max("count")).first()[0]
    links = known_links.union(hub_links)
    if not max_loose_count:
        return links.drop("degree")
    loose_limit = MAX_LOOSE_TILES * config.node_size
    diffuse_links = links.drop("degree").limit(0)
    if max_loose_count > loose_limit:
        with_counts = join_dimension(
            members,
            loose_counts.filter(col("count") > loose_limit),
            ["crowd"],
            ["set_id"],
        )
        oversized = with_counts.filter("count is not null")
        members = materialize(with_counts.filter("count is null").drop("count"))
        links = _add_leader_links(oversized.filter("loose"), links, texts, config)
        diffuse_links = _find_diffuse_leaf_links(
            _find_unresolved_members(oversized, links, texts, config), texts, config
        )
    cells = assign_comparison_cells(members, config.node_size).withColumn(
        "is_hub", lit(False)
    )
    return (
        links.union(_compare(cells, texts, config)).drop("degree").union(diffuse_links)
    )


def _find_links(
    sets: DataFrame, texts: DataFrame, config: ChosenPathConfig
) -> DataFrame:
    """Return enough pairs of ``sets`` to connect all that are linked, directly or transitively."""
    leaves, dense_leaves = build_trees(sets, config)
    cells = _build_candidate_cells(leaves, config).withColumn("is_hub", lit(False))
    dense_leaves = materialize(dense_leaves)
    tiled = (
        None
        if dense_leaves.isEmpty()
        else _assign_tiles(materialize(merge_dense_leaves(dense_leaves)), config)
    )
    cells = materialize(
        cells if tiled is None else cells.union(_assign_cells(tiled, "tile"))
    )

    candidate_ids = materialize_for_join(cells.select("set_id").distinct())
    texts = materialize(
        texts.withColumnRenamed("doc_id", "set_id")
        .join(candidate_ids, "set_id", "left_semi")
        .distinct()
    )
    links = _compare(cells, texts, config)
    if tiled is not None:
        links = _find_cross_tile_links(tiled, links, texts, config)
    return links.select("set_id", "linked")


def near_duplicate_components(
    docs: DataFrame, config: ChosenPathConfig = ChosenPathConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in its component) and ``kept``.

    Every link is verified on the full shingle sets, and is found with probability at least ``config.recall``.
    A document is kept if it has the smallest id in its component. Words are split on spaces and on the
    characters from tab to carriage return, and only A to Z are lowercased.

    A text shorter than a shingle counts as one shingle. Null and blank texts have no shingles and are never
    linked. Rows with a null id are never linked either, and their component is null. Rows that share an id are
    all returned, in the same component. Other columns are dropped, and empty input gives an empty result.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(col("doc_id").cast("long"), "text")
    sketches = materialize(_compute_sketches(texts, config))
    linkable = sketches.filter("doc_id is not null and n_shingles > 0")
    sets = linkable.groupBy("digest").agg(
        F.min("doc_id").alias("set_id"),
        F.count("*").alias("copies"),
        any_value("tokens").alias("tokens"),
    )
    sets = materialize(sets)
    exact_duplicates = join_dimension(
        linkable,
        sets.filter("copies > 1").select("digest", "set_id"),
        ["digest"],
        ["doc_id"],
        "inner",
    )
    links = _find_links(sets.select("set_id", "tokens"), texts, config).union(
        exact_duplicates.select("doc_id", "set_id")
    )

    components = connected_components(links).withColumnRenamed("node", "doc_id")
    return sketches.join(components, "doc_id", "left").select(
        "doc_id",
        "n_shingles",
        coalesce("component", "doc_id").alias("component_id"),
        col("component").isNull().alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: ChosenPathConfig = ChosenPathConfig()
) -> DataFrame:
    """Keep one row, with all its columns, per component of ``near_duplicate_components``.

    The row with the smallest id is kept, with ties broken by the lowest row hash. Rows with
    a null id are all kept.
    """
    id_counts = (
        near_duplicate_components(docs, config)
        .filter("doc_id is not null")
        .groupBy("doc_id", "kept")
        .count()
    )
    duplicate_ids = materialize_for_join(id_counts.filter("not kept or count > 1"))
    rows = docs.select(pack_row(), col("doc_id").cast("long"))
    tied_rows = rows.join(duplicate_ids.filter("kept"), "doc_id", "left_semi")
    representatives = tied_rows.groupBy("doc_id").agg(
        min_by("row", xxhash64(to_json("row"))).alias("row")
    )
    return unpack_row(
        rows.join(duplicate_ids, "doc_id", "left_anti").unionByName(representatives)
    )
