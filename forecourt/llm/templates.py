"""Find near-duplicate links in a diffuse candidate group (``crowd``), such as pages generated from one template.

MinHash tokens cannot separate such sets, because most tokens come from the *template*: the shingles present in over
half of the sets. Each set is therefore replaced by its *deviation*, its symmetric difference with the template.
Two sets have the same symmetric difference as their deviations, so similarity is still checked exactly, without
the texts. Unrelated deviations overlap little, so chosen-path trees built on their tokens can split the group further.
Only *near-template* sets, which may match through the template alone, are compared with all other sets.
"""

from collections.abc import Iterator
from dataclasses import replace
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    when,
    xxhash64,
)

from forecourt.llm.batches import iter_run_bounds, rebatch_by_key
from forecourt.llm.chosen_path import ChosenPathConfig, build_trees
from forecourt.llm.components import component_labels
from forecourt.llm.shingles import intersection_sizes, minwise_tokens
from forecourt.operators.joins import join_dimension
from forecourt.runtime import materialize

# Minimum Jaccard similarity between the deviations of two linked sets when neither is near the template.
DEVIATION_THRESHOLD = 0.25
_COMPARISON_COLUMNS = ["set_id", "n_shingles", "deviation"]


def assign_comparison_cells(
    members: DataFrame, tile_size: int, among_loose: bool = True
) -> DataFrame:
    """Replicate ``members`` into cells so that each ``loose`` member shares a ``cell`` with all others in its ``crowd``.

    A cell pairs two tiles of about ``tile_size`` members each. If ``among_loose`` is false, loose tiles are
    paired only with non-loose tiles.
    """
    is_loose = col("loose")
    loose_tiles = col("loose_tiles")
    firm_tiles = col("firm_tiles")
    tile_counts = members.groupBy("crowd").agg(
        ceil(count_if(is_loose) / tile_size).alias("loose_tiles"),
        ceil(count_if(~is_loose) / tile_size).alias("firm_tiles"),
    )
    tile_counts = materialize(
        tile_counts.filter((loose_tiles > 0) & ((firm_tiles > 0) | among_loose))
    )
    row_hash = xxhash64("crowd", "set_id")
    first_tile = lit(0) if among_loose else when(is_loose, loose_tiles).otherwise(0)
    tile_pairs = join_dimension(
        members, tile_counts, ["crowd"], ["set_id"], "inner"
    ).select(
        *members.columns,
        when(is_loose, pmod(row_hash, loose_tiles))
        .otherwise(loose_tiles + pmod(row_hash, firm_tiles))
        .alias("tile"),
        explode(
            sequence(
                first_tile, loose_tiles - 1 + when(is_loose, firm_tiles).otherwise(0)
            )
        ).alias("other"),
    )
    cell = xxhash64("crowd", least("tile", "other"), greatest("tile", "other"))
    return tile_pairs.select(
        cell.alias("cell"), *members.drop("crowd", "loose").columns
    )


def compute_deviations(sets: DataFrame) -> DataFrame:
    """Replace ``shingles`` with ``n_shingles`` and each set's ``deviation`` from its group's template.

    A template is less than twice the size of the average set in its group.
    """
    shingle_counts = (
        sets.select("crowd", explode("shingles").alias("shingle"))
        .groupBy("crowd", "shingle")
        .count()
    )
    group_sizes = materialize(sets.groupBy("crowd").agg(count("*").alias("sets")))
    frequencies = join_dimension(
        materialize(shingle_counts.filter("count > 1")),
        group_sizes,
        ["crowd"],
        ["shingle"],
    )
    templates = (
        frequencies.filter("2 * count > sets")
        .groupBy("crowd")
        .agg(collect_list("shingle").alias("template"))
    )
    template = coalesce("template", array())
    return join_dimension(sets, materialize(templates), ["crowd"], ["set_id"]).select(
        *sets.drop("shingles").columns,
        size("shingles").cast("long").alias("n_shingles"),
        concat(
            array_except("shingles", template), array_except(template, "shingles")
        ).alias("deviation"),
    )


def is_near_template(settings: ChosenPathConfig) -> Column:
    """Return whether a set can match another even if their deviations' similarity is below ``DEVIATION_THRESHOLD``.

    Two sets have Jaccard similarity of at least J if their symmetric difference is at most (1 - J) / (1 + J) of their
    combined size. If neither is near the template, meeting this bound implies their deviations meet that threshold.
    """
    set_ratio, deviation_ratio = (
        (1 - jaccard) / (1 + jaccard)
        for jaccard in (settings.threshold, DEVIATION_THRESHOLD)
    )
    return col("n_shingles") * set_ratio >= size("deviation") * deviation_ratio


def _to_sorted_hashes(hash_lists: pa.Array | pa.ChunkedArray) -> list[np.ndarray]:
    return [
        np.sort(hashes.view(np.uint64))
        for hashes in hash_lists.to_numpy(zero_copy_only=False)
    ]


def _compare(cells: DataFrame, settings: ChosenPathConfig) -> DataFrame:
    """Within each ``cell``, map each ``set_id`` to the lowest ID in its connected component, omitting self-links."""
    threshold = settings.exact_threshold

    def compare_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in rebatch_by_key(batches, "cell"):
            ids = table["set_id"].to_numpy()
            sizes = table["n_shingles"].to_numpy()
            deviations = _to_sorted_hashes(table["deviation"])
            linked_ids = np.empty_like(ids)
            for start, stop in iter_run_bounds(table["cell"].to_numpy()):
                overlaps = intersection_sizes(deviations[start:stop])
                set_sizes = sizes[start:stop]
                # Two sets match if twice their deviations' overlap covers both deviations' excess over the allowed size.
                overlaps *= threshold.denominator + threshold.numerator
                excess = overlaps.diagonal() - set_sizes * (
                    threshold.denominator - threshold.numerator
                )
                adjacency = (2 * overlaps >= excess[:, None] + excess) & (set_sizes > 0)
                linked_ids[start:stop] = ids[start + component_labels(adjacency)]
            yield pa.record_batch({"set_id": ids, "linked": linked_ids}).filter(
                ids != linked_ids
            )

    sorted_cells = cells.repartition("cell").sortWithinPartitions("cell", "set_id")
    return materialize(
        sorted_cells.mapInArrow(
            compare_partition, "set_id long, linked long"
        ).distinct()
    )


def _build_tree_cells(
    sets: DataFrame, settings: ChosenPathConfig, tree_config: ChosenPathConfig
) -> list[DataFrame]:
    """Build comparison cells for the leaves of trees on the deviations, and for pairs the trees cannot find."""

    @arrow_udf("array<int>")
    def compute_salted_tokens(deviations: pa.Array, group_hashes: pa.Array) -> pa.Array:
        salts = group_hashes.to_numpy().astype(np.int32)
        salted = [
            minwise_tokens(hashes) ^ salt
            for hashes, salt in zip(_to_sorted_hashes(deviations), salts)
        ]
        return pa.array(salted, pa.list_(pa.int32()))

    def rekey_groups(members: DataFrame, subgroup: Column) -> DataFrame:
        return members.select(
            xxhash64("crowd", subgroup).alias("crowd"), "loose", *_COMPARISON_COLUMNS
        )

    near_template = is_near_template(settings)
    is_loose = col("loose")
    distant_sets = sets.filter(~near_template).withColumn(
        "holder", xxhash64("crowd", "set_id", "deviation")
    )
    sketches = distant_sets.select(
        col("holder").alias("set_id"),
        compute_salted_tokens("deviation", xxhash64("crowd")).alias("tokens"),
    )
    leaves, unsplit_nodes = build_trees(materialize(sketches), tree_config)
    leaf_sets = distant_sets.join(
        leaves.select("node", col("set_id").alias("holder")), "holder"
    )
    unsplit_sets = distant_sets.join(
        materialize(unsplit_nodes.toDF("node", "holder")), "holder"
    )
    return [
        leaf_sets.select(xxhash64("crowd", "node").alias("cell"), *_COMPARISON_COLUMNS),
        assign_comparison_cells(
            rekey_groups(unsplit_sets, col("node")), tree_config.node_size
        ),
        assign_comparison_cells(
            rekey_groups(
                sets.withColumn("loose", is_loose & near_template), lit("loose")
            ),
            tree_config.node_size,
        ),
        assign_comparison_cells(
            rekey_groups(sets.filter(is_loose != near_template), lit("firm")),
            tree_config.node_size,
            among_loose=False,
        ),
    ]


def _most_tiles(tree_config: ChosenPathConfig) -> int:
    """Return the tile count up to which all-pairs comparison replicates a set less than one tree level does."""
    return tree_config.trees * tree_config.branches


def find_links_by_deviation(sets: DataFrame, settings: ChosenPathConfig) -> DataFrame:
    """Return (``set_id``, ``linked``) edges connecting each ``loose`` set to the similar sets in its ``crowd``.

    ``sets`` must be materialized and include ``shingles``. The deviation trees use the false-negative budget
    that ``settings.recall`` leaves after the trees on the full sets.
    """
    recall = 1 - 0.95 * (1 - settings.recall)
    tree_config = replace(
        settings,
        threshold=DEVIATION_THRESHOLD,
        recall=recall,
        node_size=2 * settings.node_size,
    )
    sets = materialize(compute_deviations(sets))
    counts = (
        sets.filter(col("loose") & ~is_near_template(settings)).groupBy("crowd").count()
    )
    large_groups = materialize(
        counts.filter(col("count") > _most_tiles(tree_config) * tree_config.node_size)
    )
    sets_with_counts = join_dimension(sets, large_groups, ["crowd"], ["set_id"])
    cells = [
        assign_comparison_cells(
            sets_with_counts.filter("count is null").drop("count"),
            tree_config.node_size,
        )
    ]
    if not large_groups.isEmpty():
        cells += _build_tree_cells(
            sets_with_counts.filter("count is not null").drop("count"),
            settings,
            tree_config,
        )
    return _compare(reduce(DataFrame.unionByName, cells), settings)
