"""Task-level numerics for a boosting pass: aggregate gradient statistics per block and select splits from them.

Each round adds one tree whose leaves hold a score for every class. Splits are chosen on a random
projection of the gradients (Iosipoi and Vakhrushev, "SketchBoost", 2022), so that the histograms
that Spark shuffles are no larger for a thousand classes than for five.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, lru_cache
from typing import NamedTuple

import numpy as np

from forecourt.models.histograms import Histograms, bundle_predictors

# Gradients are integer multiples of 1 / _FIXED_POINT_SCALE. This keeps their sums exact over a billion rows,
# so the trees do not depend on how the rows are partitioned or on the order in which partial sums arrive.
_FIXED_POINT_SCALE = float(1 << 20)
_SCORES_PER_CHUNK = 1 << 17
_MANY_CLASSES_THRESHOLD = 128
_SAMPLES_PER_BATCH = 6

# Regularization. Smoothing keeps a category seen once or twice from being sorted to an extreme,
# and the step limit keeps a very rare class from overshooting.
_L2_PENALTY = 1.0
_MIN_CHILD_CURVATURE = 1.0
_MIN_GAIN = 1e-6
_CATEGORY_SMOOTHING = 10.0
_MAX_STEP = 10.0


@dataclass(frozen=True)
class BoostingConfig:
    """Hyperparameters for a boosted model and for the cross-validation that selects its number of trees.

    Splits are evaluated on ``sketch_width`` random projections of the gradients, regardless of the class count.
    """

    max_rounds: int = 670
    learning_rate: float = 0.1
    depth: int = 5
    row_share: float = 0.8
    predictor_share: float = 0.8
    seed: int = 7
    folds: int = 5
    patience: int = 50
    sketch_width: int = 5


class Tree(NamedTuple):
    """A complete binary tree with its internal nodes stored in breadth-first order."""

    number: int
    # Per internal node: the split predictor (-1 if none) and a packed bitmask of the bins that go right.
    predictors: np.ndarray
    rights: np.ndarray
    # Score increment per leaf and class. None while the tree is growing.
    leaves: np.ndarray | None = None


class TreeUpdate(NamedTuple):
    """The splits and leaf values from one pass, laid out as one tree. Each level updates a different growing tree."""

    predictors: np.ndarray
    rights: np.ndarray
    leaves: np.ndarray

    def applied(self, growing_trees: Sequence[Tree]) -> list[Tree]:
        """Return ``growing_trees``, each extended with its next level or, at full depth, its leaf values."""

        def extend_tree(tree: Tree) -> Tree:
            if len(tree.predictors) == len(self.predictors):
                return tree._replace(leaves=self.leaves)
            level = _next_level_slice(len(tree.predictors))
            predictors = np.hstack([tree.predictors, self.predictors[level]])
            return Tree(
                tree.number, predictors, np.vstack([tree.rights, self.rights[level]])
            )

        return [extend_tree(tree) for tree in growing_trees]


def _next_level_slice(num_internal_nodes: int) -> slice:
    return slice(num_internal_nodes, 2 * num_internal_nodes + 1)


def route(trees: Sequence[Tree], bins: np.ndarray) -> np.ndarray:
    """Return the leaf index for each tree and row. ``bins`` has shape (predictors, rows).

    One lookup per predictor yields a bitmask of the nodes, across all trees, at which a row would go right.
    Nodes are numbered from 1 here, so that the first five levels of a tree fit in one 32-bit word.
    """
    depths = np.array([len(tree.predictors).bit_length() for tree in trees], np.uint32)
    num_words = -(-(1 << int(depths.max())) // 32)
    bit_positions = np.hstack(
        [
            32 * num_words * index + 1 + np.arange(len(tree.predictors))
            for index, tree in enumerate(trees)
        ]
    )
    split_predictors = np.hstack([tree.predictors for tree in trees])
    right_masks = np.vstack([tree.rights for tree in trees])
    decisions = np.zeros((bins.shape[1], len(trees) * num_words), np.uint32)
    for predictor, column in enumerate(bins):
        node_idx = np.flatnonzero(split_predictors == predictor)
        num_bins = int(column.max(initial=0)) + 1
        bits = np.unpackbits(right_masks[node_idx], axis=1, count=num_bins)
        bit_values = np.zeros((len(node_idx), decisions.shape[1]))
        bit_values[np.arange(len(node_idx)), bit_positions[node_idx] // 32] = (
            1 << bit_positions[node_idx] % 32
        )
        decisions |= (
            (bits.astype(float).T @ bit_values).astype(np.uint32).take(column, axis=0)
        )
    decisions = np.ascontiguousarray(decisions.T).reshape(
        len(trees), num_words, bins.shape[1]
    )
    node = np.ones((len(trees), bins.shape[1]), np.uint32)
    for level in range(depths.max()):
        goes_right = (
            decisions[:, 0] >> node
            if level < 5
            else np.take_along_axis(decisions, node[:, None] >> 5, 1)[:, 0] >> node % 32
        )
        goes_right &= 1
        node += node
        node += goes_right
    return (node >> (depths.max() - depths)[:, None]) - (1 << depths)[:, None]


def _chunk_slices(rows: int, classes: int) -> list[slice]:
    chunk_size = _SCORES_PER_CHUNK // max(classes, 32) + 1
    return [slice(start, start + chunk_size) for start in range(0, rows, chunk_size)]


def iter_scored_chunks(
    scores: np.ndarray,
    trees: Sequence[Tree],
    leaf_indices: np.ndarray,
    order: np.ndarray,
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield slices of ``order`` together with those rows' ``scores`` plus their leaf values from ``trees``.

    Only a leaf index is stored per row and tree. Scores are materialized in chunks that fit in the CPU cache.
    """
    for chunk_slice in _chunk_slices(len(order), scores.shape[1]):
        rows = order[chunk_slice]
        chunk = scores.take(rows, axis=0) if scores.flags.c_contiguous else scores[rows]
        for tree, leaf in zip(trees, leaf_indices.take(rows, axis=1)):
            chunk += tree.leaves.take(leaf, axis=0)
        yield chunk_slice, chunk


class Sums(NamedTuple):
    """Partial aggregates from one pass over a set of rows. Sums of disjoint row sets are additive."""

    # Held-out log loss and held-out row count.
    loss: np.ndarray
    # Non-empty histogram cells in ascending order. A cell is an (internal node, predictor, bin) combination.
    cells: np.ndarray
    # Hessian and sketched gradients per cell.
    histograms: np.ndarray
    # Gradient and Hessian per leaf and class, for the tree that has reached full depth.
    leaves: np.ndarray

    def plus(self, other: "Sums") -> "Sums":
        cells = np.concatenate([self.cells, other.cells])
        order = np.argsort(cells, kind="stable")
        starts, run_ids = _find_runs(cells[order])
        merged_idx = np.empty_like(run_ids)
        merged_idx[order] = run_ids
        merged_histograms = np.stack(
            [
                np.bincount(merged_idx, channel)
                for channel in np.hstack([self.histograms, other.histograms])
            ]
        )
        return Sums(
            self.loss + other.loss,
            cells[order[starts]],
            merged_histograms,
            self.leaves + other.leaves,
        )


class Block(NamedTuple):
    """A batch of patterns (distinct training rows) for one fit. Values found only in other blocks take no space."""

    # Per pattern: hash key, class label, training ad count and held-out ad count.
    keys: np.ndarray
    labels: np.ndarray
    weights: np.ndarray
    held_out: np.ndarray
    # Dictionary encoding: the bins in this block, numbered across all predictors, and an index per predictor and pattern.
    columns: np.ndarray
    places: np.ndarray
    # Scores per pattern and class, excluding the most recent trees. None until a tree has been applied.
    scores: np.ndarray | None = None


@dataclass(frozen=True)
class TreeGrower:
    """Grows the trees for one target.

    A tree needs one pass per level and one for its leaves. Trees are therefore pipelined: several grow at
    once, each one level deeper than the next, and every pass completes one. A round then costs one pass
    rather than ``depth + 1``. Upper splits use slightly stale gradients; leaf values are exact.
    """

    settings: BoostingConfig
    classes: int
    bin_counts: tuple[int, ...]
    ordered: tuple[bool, ...]

    @cached_property
    def _offsets(self) -> np.ndarray:
        return np.cumsum([0, *self.bin_counts])

    @property
    def most_summed_bytes(self) -> int:
        """Upper bound on the total size of one task's ``Sums`` over all passes of a fit, regardless of row count."""
        settings = self.settings
        leaf_count = 1 << self.settings.depth
        values_per_pass = (leaf_count - 1) * sum(self.bin_counts) * (
            2 + settings.sketch_width
        ) + 2 * leaf_count * self.classes
        return 8 * values_per_pass * (settings.max_rounds + settings.depth + 1)

    def new_block(
        self,
        keys: np.ndarray,
        bins: np.ndarray,
        labels: np.ndarray,
        fold_counts: np.ndarray,
        fold: int | None,
    ) -> Block:
        """Create an unscored block with ``fold`` held out. ``bins`` has shape (predictors, rows)."""
        global_bins, bin_indices = np.unique(
            bins + self._offsets[:-1, None], return_inverse=True
        )
        held_out = (
            np.zeros(len(keys)) if fold is None else fold_counts[:, fold].astype(float)
        )
        bin_indices = bin_indices.astype(np.min_scalar_type(len(global_bins)))
        return Block(
            keys,
            labels,
            fold_counts.sum(axis=1) - held_out,
            held_out,
            global_bins,
            bin_indices,
        )

    def with_trees(self, block: Block, trees: Sequence[Tree]) -> Block:
        """Return a copy of the block with ``trees`` applied to its scores."""
        chunks = iter_scored_chunks(
            self._scores(block),
            trees,
            route(trees, self._bins(block)),
            np.arange(len(block.keys)),
        )
        return block._replace(scores=np.vstack([scores for _, scores in chunks]))

    def _scores(self, block: Block) -> np.ndarray:
        return (
            np.broadcast_to(np.float32(0), (len(block.keys), self.classes))
            if block.scores is None
            else block.scores
        )

    def _bins(self, block: Block) -> np.ndarray:
        return (block.columns - self._offsets[self._predictor_of(block.columns)]).take(
            block.places
        )

    def _predictor_of(self, columns: np.ndarray) -> np.ndarray:
        return np.searchsorted(self._offsets, columns, side="right") - 1

    def seedling(self, number: int) -> Tree:
        """Create an empty tree for boosting round ``number``."""
        return Tree(
            number,
            np.empty(0, np.intp),
            np.empty((0, -(-max(self.bin_counts) // 8)), np.uint8),
        )

    def measure(
        self, block: Block, recent_trees: Sequence[Tree], growing_trees: Sequence[Tree]
    ) -> Sums:
        """Compute one block's sums under the softmax loss. Its scores must not include ``recent_trees`` yet."""
        return ResidentBlock(self, block).measure(recent_trees, growing_trees)

    def growth(self, sums: Sums) -> TreeUpdate:
        """Compute the next splits and leaf values from ``sums`` aggregated over all rows."""
        predictors, right_masks = self._best_splits(
            sums.cells, sums.histograms / _FIXED_POINT_SCALE
        )
        gradient, hessian = sums.leaves / _FIXED_POINT_SCALE
        # Friedman's factor (K - 1) / K compensates for updating all classes at once.
        steps = -gradient / (hessian * self.classes / (self.classes - 1) + _L2_PENALTY)
        leaves = (
            self.settings.learning_rate * steps.clip(-_MAX_STEP, _MAX_STEP)
        ).astype(np.float32)
        return TreeUpdate(predictors, right_masks, leaves)

    def grow(self, growing_trees: Sequence[Tree], sums: Sums) -> list[Tree]:
        """Return the trees after one pass: each one level deeper, or with leaf values if already at full depth."""
        return self.growth(sums).applied(growing_trees)

    def _best_splits(
        self, cells: np.ndarray, sums: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the best split predictor and right-branch bitmask for every internal node.

        A *run* is the sequence of non-empty bins for one (node, predictor) pair.
        """
        node_count = (1 << self.settings.depth) - 1
        offsets = self._offsets
        predictors = np.full(node_count, -1)
        right_masks = np.zeros((node_count, max(self.bin_counts)), bool)
        node, global_bin = np.divmod(cells, offsets[-1])
        predictor = self._predictor_of(global_bin)
        starts, run_ids = _find_runs(node * len(offsets) + predictor)
        bins = global_bin - offsets[predictor]
        is_ordered = np.take(self.ordered, predictor)

        run_totals = np.add.reduceat(sums, starts, axis=1)
        total = run_totals.take(run_ids, axis=1)
        needs_sorting = ~is_ordered[starts] & (np.diff(starts, append=len(run_ids)) > 1)
        sort_keys = np.where(
            is_ordered,
            bins,
            _category_sort_keys(sums, total, starts, run_ids, needs_sorting),
        )
        order = np.argsort(sort_keys)
        order = order[
            np.argsort(
                run_ids[order].astype(np.min_scalar_type(len(starts))), kind="stable"
            )
        ]
        sort_keys, bins = sort_keys[order], bins[order]
        right = run_totals.cumsum(axis=1).take(run_ids, axis=1) - sums.take(
            order, axis=1
        ).cumsum(axis=1)
        left = total - right
        is_valid = (np.minimum(left[0], right[0]) >= _MIN_CHILD_CURVATURE) & (
            sort_keys < np.roll(sort_keys, -1)
        )
        gains = (
            _structure_score(left) + _structure_score(right) - _structure_score(total)
        ) * is_valid

        node_starts, node_run_ids = _find_runs(node)
        best_idx = np.flatnonzero(
            (gains == np.maximum.reduceat(gains, node_starts)[node_run_ids])
            & (gains > _MIN_GAIN)
        )
        split_idx = best_idx[_find_runs(node[best_idx])[0]]
        split_nodes = node[split_idx]
        thresholds = np.full(node_count, np.inf)
        predictors[split_nodes], thresholds[split_nodes] = (
            predictor[split_idx],
            (sort_keys[split_idx] + sort_keys[split_idx + 1]) / 2,
        )
        # Bins unseen at a node are routed by bin index if ordered, and like an average category (sort key 0) otherwise.
        ordered_nodes = split_nodes[is_ordered[split_idx]]
        right_masks[thresholds < 0] = True
        right_masks[ordered_nodes] = (
            np.arange(right_masks.shape[1]) > thresholds[ordered_nodes, None]
        )
        seen_idx = np.flatnonzero(predictor == predictors[node])
        right_masks[node[seen_idx], bins[seen_idx]] = (
            sort_keys[seen_idx] > thresholds[node[seen_idx]]
        )
        return predictors, np.packbits(right_masks, axis=1)


class ResidentBlock:
    """A block held in task memory, with cached node assignments and row samples for the growing trees.

    A task that reuses it across passes draws each sample only once and advances each row by only one level per pass.
    """

    def __init__(self, grower: TreeGrower, block: Block):
        self._grower = grower
        self._block = block
        depth = grower.settings.depth
        self._bundles = bundle_predictors(
            block.places, len(block.keys) * depth >> depth + 2
        )
        self._bin_of_place = (
            block.columns - grower._offsets[grower._predictor_of(block.columns)]
        )
        self._node_type = np.min_scalar_type((1 << depth) - 1)
        self._counted = 0
        # Caches keyed by tree number: (internal node count when last routed, each row's node), and the row sample.
        self._nodes: dict[int, tuple[int, np.ndarray]] = {}
        self._samples: dict[int, np.ndarray] = {}

    def _descend(
        self, tree: Tree, num_routed_nodes: int, nodes: np.ndarray
    ) -> tuple[int, np.ndarray]:
        bin_indices = self._block.places
        while num_routed_nodes < len(tree.predictors):
            level = _next_level_slice(num_routed_nodes)
            node_idx = nodes.astype(np.intp)
            flat_idx = (tree.predictors[level].clip(0) * len(node_idx)).take(
                node_idx
            ) + np.arange(len(node_idx))
            goes_right = np.unpackbits(tree.rights[level], axis=1).take(
                self._bin_of_place, axis=1
            )
            num_routed_nodes = level.stop
            nodes = (
                nodes
                + nodes
                + goes_right.take(
                    node_idx * goes_right.shape[1] + bin_indices.take(flat_idx)
                )
            )
        return num_routed_nodes, nodes

    def _reached(self, trees: Sequence[Tree]) -> np.ndarray:
        """Return the same result as ``route`` for this block, reusing cached node assignments."""
        if uncached_trees := [
            tree
            for tree in trees
            if len(tree.predictors) and tree.number not in self._nodes
        ]:
            for tree, nodes in zip(
                uncached_trees, route(uncached_trees, self._grower._bins(self._block))
            ):
                self._nodes[tree.number] = len(tree.predictors), nodes.astype(
                    self._node_type
                )
        root = 0, np.zeros(len(self._block.keys), self._node_type)
        for tree in trees:
            self._nodes[tree.number] = self._descend(
                tree, *self._nodes.get(tree.number, root)
            )
        return np.stack([self._nodes[tree.number][1] for tree in trees])

    def _sample(self, number: int) -> np.ndarray:
        if number not in self._samples:
            block = self._block
            tree_numbers = range(number, number + _SAMPLES_PER_BATCH)
            salts = [
                _sample_for_tree(self._grower, tree_number).salt
                for tree_number in tree_numbers
            ]
            counts = sample_rows(
                block.keys, block.weights, self._grower.settings.row_share, salts
            )
            self._samples.update(
                zip(
                    tree_numbers,
                    counts.astype(np.min_scalar_type(int(block.weights.max()))),
                )
            )
        return self._samples[number]

    def count(self, recent_trees: Sequence[Tree]) -> None:
        """Apply ``recent_trees`` to the stored scores, so that later passes only need to add newer trees."""
        if new_trees := recent_trees[self._counted :]:
            if not self._counted:
                self._block = self._block._replace(
                    scores=np.array(self._grower._scores(self._block), order="C")
                )
            scores = self._block.scores
            for tree, leaf in zip(new_trees, self._reached(new_trees)):
                for rows in _chunk_slices(*scores.shape):
                    scores[rows] += tree.leaves.take(leaf[rows], axis=0)
                del self._nodes[tree.number]
                self._samples.pop(tree.number, None)
            self._counted = len(recent_trees)

    def measure(
        self, recent_trees: Sequence[Tree], growing_trees: Sequence[Tree]
    ) -> Sums:
        """Compute the block's sums under the softmax loss, with ``recent_trees`` included in the scores."""
        grower = self._grower
        block = self._block
        recent_trees = recent_trees[self._counted :]
        leaf_count = 1 << grower.settings.depth
        sketch_width = grower.settings.sketch_width
        leaf_indices, nodes = np.split(
            self._reached([*recent_trees, *growing_trees]), [len(recent_trees)]
        )
        trees_to_split = [
            (tree, node_idx)
            for tree, node_idx in zip(growing_trees, nodes)
            if len(tree.predictors) < leaf_count - 1
        ]
        sketches = np.vstack(
            [_sample_for_tree(grower, tree.number).sketch for tree, _ in trees_to_split]
        )
        # Sort rows by their leaf in the oldest growing tree, so that each chunk updates only a few leaves.
        order = np.argsort(nodes[0], kind="stable")
        leaf = nodes[0].take(order).astype(np.intp)
        labels = block.labels.take(order)
        sample_weights = self._sample(growing_trees[0].number).take(order).astype(float)
        ones = np.ones(grower.classes, np.float32)

        leaf_sums = np.zeros((2, leaf_count, grower.classes))
        sketched_gradients = np.empty((len(sketches), len(leaf)), np.float32)
        likelihoods, row_hessians = np.empty((2, len(leaf)), np.float32)
        for rows, scores in iter_scored_chunks(
            grower._scores(block), recent_trees, leaf_indices, order
        ):
            probabilities = _softmax(scores)
            label_idx = _flat_indices(probabilities, labels[rows])
            likelihoods[rows] = probabilities.ravel("K").take(label_idx)
            gradient, hessian = _gradients_and_hessians(probabilities)
            leaf_slice = slice(leaf[rows][0], leaf[rows][-1] + 1)
            membership = (
                np.arange(leaf_slice.start, leaf_slice.stop)[:, None] == leaf[rows]
            ) * sample_weights[rows]
            leaf_sums[0, leaf_slice] += _exact_matmul(membership, gradient)
            leaf_sums[1, leaf_slice] += _exact_matmul(membership, hessian)
            gradient.ravel("K")[label_idx] -= _FIXED_POINT_SCALE
            row_hessians[rows], sketched_gradients[:, rows] = (
                hessian @ ones,
                sketches @ gradient.T,
            )
        np.subtract.at(
            leaf_sums[0].ravel(),
            leaf * grower.classes + labels,
            sample_weights * _FIXED_POINT_SCALE,
        )
        loss = np.rint(
            -np.log(np.maximum(likelihoods, 1e-15)) * _FIXED_POINT_SCALE
        ) @ block.held_out.take(order)

        histograms = Histograms(
            self._bundles, order, row_hessians, leaf_count - 1, sketch_width
        )
        for (tree, node_idx), gradients in zip(
            trees_to_split, np.split(sketched_gradients, len(trees_to_split))
        ):
            level = _next_level_slice(len(tree.predictors))
            predictors = _sample_for_tree(grower, tree.number).predictors
            histograms.add(
                level,
                node_idx.take(order),
                predictors,
                gradients,
                self._sample(tree.number).take(order),
            )
        node, bin_idx, sums = histograms.occupied(len(block.columns))
        cells = node * grower._offsets[-1] + block.columns[bin_idx]
        return Sums(
            np.array([loss / _FIXED_POINT_SCALE, block.held_out.sum()]),
            cells,
            sums,
            leaf_sums,
        )


def _find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index of each run of equal ``values``, and the run ID of each element."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start), np.cumsum(is_run_start) - 1


class _TreeSample(NamedTuple):
    """A tree's row-sampling salt, predictor subset and sketch matrix. Seeded, so identical in every task."""

    salt: np.uint64
    predictors: np.ndarray
    sketch: np.ndarray


@lru_cache(maxsize=1024)
def _sample_for_tree(grower: TreeGrower, number: int) -> _TreeSample:
    rng = np.random.default_rng([grower.settings.seed, number])
    num_predictors = len(grower.bin_counts)
    salt = rng.integers(2**64, dtype=np.uint64)
    predictors = rng.permutation(num_predictors)[
        : max(1, int(num_predictors * grower.settings.predictor_share))
    ]
    # Small integer weights keep a row's sketched gradient exact in single precision.
    sketch = rng.integers(-4, 5, (grower.classes, grower.settings.sketch_width)).T
    return _TreeSample(salt, predictors, sketch.astype(np.float32))


@lru_cache(maxsize=4096)
def _binomial_thresholds(trials: int, chance: float) -> tuple[int, np.ndarray]:
    """Return a binomial inverse-CDF table: the minimum count, and the 32-bit draws at which the count increments."""
    mean = trials * chance
    margin = 8 * math.sqrt(trials * chance * (1 - chance)) + 16
    counts = np.arange(max(0, int(mean - margin)), min(trials, int(mean + margin)) + 1)
    log_pmf = np.cumsum(
        np.log([1, *((trials - counts[:-1]) / counts[1:] * chance / (1 - chance))])
    )
    cumulative = np.cumsum(np.exp(log_pmf - log_pmf.max()))
    return counts[0], np.rint(cumulative[:-1] / cumulative[-1] * 2**32).astype(np.int64)


def sample_rows(
    keys: np.ndarray, weights: np.ndarray, fraction: float, salts: Sequence[np.uint64]
) -> np.ndarray:
    """Return, per salt and pattern, how many of its ``weights`` rows are sampled, each with probability ``fraction``.

    The count is binomial and derived from the pattern's hash, so it does not depend on which block holds the pattern.
    """
    if fraction >= 1:
        return np.tile(weights, (len(salts), 1))
    uniform = ((np.array(salts)[:, None] | 1) * keys >> 32).view(np.int64)
    # Most patterns have a weight of 0 or 1 and need no binary search.
    counts = (uniform >= _binomial_thresholds(1, fraction)[1]) * weights.astype(float)
    multi_row_idx = np.flatnonzero(weights > 1)
    if len(multi_row_idx):
        distinct_weights, weight_idx = np.unique(
            weights[multi_row_idx], return_inverse=True
        )
        min_counts, thresholds = zip(
            *(
                _binomial_thresholds(int(weight), fraction)
                for weight in distinct_weights
            )
        )
        # Concatenate all thresholds into one lookup table, offsetting each weight's into a disjoint range.
        lengths = np.array(list(map(len, thresholds)))
        table = np.concatenate(thresholds) + np.repeat(
            np.arange(len(thresholds)) << 33, lengths
        )
        count_offsets = np.array(min_counts) - (np.cumsum(lengths) - lengths)
        counts[:, multi_row_idx] = count_offsets[weight_idx] + np.searchsorted(
            table, (weight_idx << 33) + uniform[:, multi_row_idx], "right"
        )
    return counts


def _softmax(scores: np.ndarray) -> np.ndarray:
    """Return the class probabilities for each row. May overwrite ``scores``."""
    # NumPy reduces fastest along the non-contiguous axis, unless the reduced axis is long.
    probabilities = np.asarray(
        scores, order="F" if scores.shape[1] < _MANY_CLASSES_THRESHOLD else "C"
    )
    probabilities -= probabilities.max(axis=1, keepdims=True)
    np.exp(probabilities, out=probabilities)
    probabilities /= probabilities.sum(axis=1, keepdims=True, dtype=float).astype(
        np.float32
    )
    return probabilities


def _flat_indices(matrix: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Return the flat, memory-order index of ``matrix[i, columns[i]]`` for each row of a contiguous ``matrix``."""
    row_stride, column_stride = (
        np.intp(stride // matrix.itemsize) for stride in matrix.strides
    )
    return np.arange(len(columns)) * row_stride + columns * column_stride


def _gradients_and_hessians(probabilities: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the gradient and Hessian per row and class, in units of ``1 / _FIXED_POINT_SCALE``.

    Overwrites ``probabilities``. The caller must subtract ``_FIXED_POINT_SCALE`` from each row's true-class gradient.
    """
    gradient = probabilities * _FIXED_POINT_SCALE
    np.rint(gradient, out=gradient)
    hessian = np.subtract(1, probabilities, out=probabilities)
    hessian *= gradient
    return gradient, np.rint(hessian, out=hessian)


def _exact_matmul(weights: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Compute ``weights @ values`` exactly for non-negative integers.

    With many classes, only the few high-probability ones need double precision.
    """
    if values.shape[1] < _MANY_CLASSES_THRESHOLD:
        return weights @ values.astype(float)
    product = (weights.astype(np.float32) @ values).astype(float)
    large_columns = np.flatnonzero(product.max(axis=0) >= 1 << 24)
    product[:, large_columns] = weights @ values.take(large_columns, axis=1).astype(
        float
    )
    return product


def _category_sort_keys(
    sums: np.ndarray,
    total: np.ndarray,
    starts: np.ndarray,
    run: np.ndarray,
    needs_sorting: np.ndarray,
) -> np.ndarray:
    """Project the categories of each run in ``needs_sorting`` onto the first principal component of their gradients."""
    residuals = sums[1:] - total[1:] * (sums[0] / (total[0] + _L2_PENALTY))
    means = residuals / (sums[0] + _CATEGORY_SMOOTHING)
    # The scatter matrices are symmetric, and eigh reads only their lower triangles.
    scatter = np.zeros((len(means), len(means), len(starts)))
    directions = np.zeros((len(starts), len(means)))
    for dim, mean in enumerate(means):
        scatter[dim:, dim] = np.add.reduceat(residuals[dim:] * mean, starts, axis=1)
    directions[needs_sorting] = np.linalg.eigh(
        scatter.transpose(2, 0, 1)[needs_sorting]
    )[1][:, :, -1]
    return np.einsum("cn,nc->n", means, directions.take(run, axis=0))


def _structure_score(side: np.ndarray) -> np.ndarray:
    return np.einsum("cn,cn->n", side[1:], side[1:]) / (side[0] + _L2_PENALTY)
