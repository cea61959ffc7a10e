"""Tree construction for the Chosen Path similarity join (Christiani, Pagh and Sivertsen, 2018).

Each node samples a few MinHash tokens and partitions its sets by the value of each. Two sets with
Jaccard similarity J follow the same branch with probability J, so with more than 1/J branches a
similar pair tends to share a node at any depth, while dissimilar pairs separate quickly. Independent trees
recover the pairs that a single tree misses. All trees are built together, one level at a time.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    collect_list,
    count,
    explode,
    lit,
    max_by,
    min_by,
    pmod,
    size,
    struct,
    xxhash64,
    zip_with,
)

from forecourt.llm.shingles import NUM_MINHASH_TOKENS
from forecourt.operators.joins import join_dimension
from forecourt.runtime import materialize

MAX_DEPTH = 32


@dataclass(frozen=True)
class ChosenPathConfig:
    """Settings for matching sets of ``shingle_words``-word shingles with Jaccard similarity of at least ``threshold``.

    ``recall`` is the minimum probability that a pair at the threshold is compared; it is higher for more similar pairs.
    Nodes of up to ``node_size`` sets are compared exhaustively.
    """

    shingle_words: int = 5
    threshold: float = 0.75
    recall: float = 0.999
    node_size: int = 512

    def __post_init__(self):
        if not (
            0.1 <= self.threshold <= 1
            and 0 < self.recall < 1
            and self.shingle_words > 0
            and self.node_size > 1
        ):
            raise ValueError(
                "expected a threshold from 0.1 to 1, a recall below 1, and nodes of two sets or more"
            )

    @property
    def exact_threshold(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10_000)

    @property
    def branches(self) -> int:
        return math.ceil(1.5 / self.threshold)

    @property
    def trees(self) -> int:
        """Number of trees needed to use at most half of the false-negative budget, at any depth."""
        miss_prob = 0.0
        for _ in range(MAX_DEPTH):
            miss_prob = (1 - self.threshold * (1 - miss_prob)) ** self.branches
        return math.ceil(math.log((1 - self.recall) / 2, miss_prob)) if miss_prob else 1

    @property
    def least_agreement(self) -> int:
        """Minimum number of matching tokens. Pruning pairs with fewer uses at most 1% of the false-negative budget."""
        cumulative_prob = 0.0
        for n_matches in range(NUM_MINHASH_TOKENS):
            cumulative_prob += (
                math.comb(NUM_MINHASH_TOKENS, n_matches)
                * self.threshold**n_matches
                * (1 - self.threshold) ** (NUM_MINHASH_TOKENS - n_matches)
            )
            if cumulative_prob > (1 - self.recall) / 100:
                return n_matches
        return NUM_MINHASH_TOKENS


def _child_nodes(node: Column, branches: int) -> list[Column]:
    """Return the ids of the children of ``node`` that a set is assigned to, one per branch."""
    token_indices = [
        (pmod(node, lit(NUM_MINHASH_TOKENS)) + branch * NUM_MINHASH_TOKENS // branches)
        % NUM_MINHASH_TOKENS
        for branch in range(branches)
    ]
    return [
        xxhash64(node, index, col("tokens")[index.cast("int")])
        for index in token_indices
    ]


def _is_far_from_pivot(branches: int) -> Column:
    """Check whether a set shares so few tokens with its node's pivot that branching will separate them."""
    matches = zip_with(
        "tokens", "pivot_tokens", lambda token, pivot_token: token == pivot_token
    )
    return (
        size(F.filter(matches, lambda is_match: is_match))
        < 0.8 * NUM_MINHASH_TOKENS / branches
    )


def build_trees(
    sets_df: DataFrame, settings: ChosenPathConfig
) -> tuple[DataFrame, DataFrame]:
    """Build the trees for ``sets_df`` (``set_id``, ``tokens``) and return the small leaves and the dense leaves.

    A small leaf (``node``, ``set_id``, ``tokens``) has two to ``node_size`` sets. A dense leaf (``crowd``,
    ``set_id``) is a large node that branching would only duplicate, because nearly all its sets are similar to
    its pivot, a member sampled by hash. Every tree uses the same hash, so dense leaves with the same pivot are merged.
    """
    roots = [lit(tree).cast("long") for tree in range(settings.trees)]
    nodes = [child for root in roots for child in _child_nodes(root, settings.branches)]
    frontier_df = sets_df
    small_leaves = []
    dense_leaves = [sets_df.select(col("set_id").alias("crowd"), "set_id").limit(0)]
    for depth in range(1, MAX_DEPTH + 1):
        members_df = frontier_df.select(
            explode(array(*nodes)).alias("node"), "set_id", "tokens"
        )
        sizes_df = members_df.groupBy("node").agg(
            count("*").alias("size"),
            min_by("set_id", xxhash64("set_id")).alias("pivot"),
        )
        sizes_df = materialize(sizes_df.filter(col("size") > 1))
        members_df = materialize(
            join_dimension(members_df, sizes_df, ["node"], ["set_id"], "inner")
        )
        is_large = col("size") > settings.node_size
        small_leaves.append(
            members_df.filter(~is_large).select("node", "set_id", "tokens")
        )
        if not sizes_df.agg(bool_or(is_large)).first()[0]:
            break

        large_df = members_df.filter(is_large)
        pivots_df = (
            large_df.filter("set_id = pivot")
            .groupBy("node")
            .agg(F.min("tokens").alias("pivot_tokens"))
        )
        outliers_df = join_dimension(
            large_df, materialize(pivots_df), ["node"], ["set_id"]
        ).filter(_is_far_from_pivot(settings.branches))
        splittable_df = (
            outliers_df.groupBy("node")
            .count()
            .filter((col("count") > settings.node_size) & (depth < MAX_DEPTH))
        )
        splittable_df = materialize(splittable_df)
        flagged_df = join_dimension(large_df, splittable_df, ["node"], ["set_id"])
        dense_leaves.append(
            flagged_df.filter("count is null").select(
                col("pivot").alias("crowd"), "set_id"
            )
        )
        if splittable_df.isEmpty():
            break
        frontier_df = flagged_df.filter("count is not null")
        nodes = _child_nodes(col("node"), settings.branches)
    return (
        reduce(DataFrame.union, small_leaves),
        reduce(DataFrame.union, dense_leaves).distinct(),
    )


def merge_dense_leaves(leaves_df: DataFrame) -> DataFrame:
    """Merge each dense leaf in the materialized ``leaves_df`` into the most common largest leaf of its sets.

    Different trees find mostly the same sets under different pivots. Merging avoids comparing them repeatedly
    and never separates two sets that shared a leaf.
    """
    with_sizes_df = join_dimension(
        leaves_df,
        materialize(leaves_df.groupBy("crowd").count()),
        ["crowd"],
        ["set_id"],
    )
    largest_leaf = max_by("crowd", struct("count", "crowd")).alias("largest")
    # collect_list is safe because each set belongs to a bounded number of dense leaves.
    per_set_df = with_sizes_df.groupBy("set_id").agg(
        largest_leaf, collect_list("crowd").alias("crowds")
    )
    votes_df = (
        per_set_df.select(explode("crowds").alias("crowd"), "largest")
        .groupBy("crowd", "largest")
        .count()
    )
    targets_df = votes_df.groupBy("crowd").agg(
        max_by("largest", struct("count", "largest")).alias("host")
    )
    remapped_df = join_dimension(
        leaves_df, materialize(targets_df), ["crowd"], ["set_id"]
    )
    return remapped_df.select(col("host").alias("crowd"), "set_id").distinct()
