"""Gradient histograms for one block of rows: Hessian and gradient sums per tree node and predictor bin.

Most predictors have low cardinality, and few of their combinations occur in a block. Such predictors are grouped into
a *bundle*. Each row is accumulated once per bundle, and the per-combination sums are then rolled up per predictor.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np


class FeatureBundle(NamedTuple):
    """A group of ``predictors``, each row's combination ID, and the bin index per predictor and combination."""

    predictors: tuple[int, ...]
    combinations: np.ndarray
    places: np.ndarray

    @property
    def size(self) -> int:
        return self.places.shape[1]


def _factorize(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the unique values of the small integer ``codes`` and each code's index into them."""
    is_present = np.bincount(codes) > 0
    uniques = np.flatnonzero(is_present)
    return uniques, (np.cumsum(is_present) - 1).astype(
        np.min_scalar_type(len(uniques))
    ).take(codes)


def _merge_bundles(left: FeatureBundle, right: FeatureBundle) -> FeatureBundle:
    uniques, combinations = _factorize(
        left.combinations * np.intp(right.size) + right.combinations
    )
    left_ids, right_ids = np.divmod(uniques, right.size)
    bin_indices = np.vstack([left.places[:, left_ids], right.places[:, right_ids]])
    return FeatureBundle(left.predictors + right.predictors, combinations, bin_indices)


def bundle_predictors(
    bin_indices: np.ndarray, max_combinations: int
) -> list[FeatureBundle]:
    """Greedily group all predictors into bundles. ``bin_indices`` has one row per predictor.

    A predictor is merged into the first bundle that stays within ``max_combinations`` or grows by at most 25%.
    """
    factorized = enumerate(map(_factorize, bin_indices))
    singletons = [
        FeatureBundle((predictor,), codes, uniques[None])
        for predictor, (uniques, codes) in factorized
    ]
    bundles = []
    for singleton in sorted(singletons, key=lambda singleton: -singleton.size):
        for i, bundle in enumerate(bundles):
            if bundle.size * singleton.size <= 8 * bin_indices.shape[1]:
                merged = _merge_bundles(bundle, singleton)
                if merged.size <= max(max_combinations, 1.25 * bundle.size):
                    bundles[i] = merged
                    break
        else:
            bundles.append(singleton)
    return bundles


class Histograms:
    """Accumulates the histograms for one pass over rows in the given ``order``, with the given ``hessians``.

    The first channel is the Hessian, followed by ``num_gradients`` gradients. Each pair of channels is packed
    into one complex number.
    """

    def __init__(
        self,
        bundles: Sequence[FeatureBundle],
        order: np.ndarray,
        hessians: np.ndarray,
        num_nodes: int,
        num_gradients: int,
    ):
        self._bundles = bundles
        self._channels = 1 + num_gradients
        self._curvatures = hessians
        self._flat_rows = np.flatnonzero(hessians == 0)
        self._combinations = [
            bundle.combinations.take(order).astype(np.intp) for bundle in bundles
        ]
        self._pairs = np.zeros((-(-self._channels // 2), len(order)), complex)
        self._sums = [
            np.zeros((len(self._pairs), bundle.size * num_nodes), complex)
            for bundle in bundles
        ]
        self._seen = [np.zeros(bundle.size * num_nodes, bool) for bundle in bundles]
        self._wanted = np.zeros(
            (sum(len(bundle.predictors) for bundle in bundles), num_nodes), bool
        )

    def add(
        self,
        level: slice,
        nodes: np.ndarray,
        predictors: np.ndarray,
        gradients: np.ndarray,
        sample_counts: np.ndarray,
    ) -> None:
        """Add each row, weighted by ``sample_counts``, to the histograms of ``predictors`` at its node in ``level``."""
        self._wanted[predictors, level] = True
        nodes = nodes + np.intp(level.start)
        weights = sample_counts.astype(float)
        channel_views = [
            view for pair in self._pairs for view in (pair.real, pair.imag)
        ]
        for view, channel in zip(channel_views, [self._curvatures, *gradients]):
            np.multiply(channel, weights, out=view)
        zero_hessian_rows = self._flat_rows[sample_counts.take(self._flat_rows) > 0]
        for bundle, combinations, sums, seen in zip(
            self._bundles, self._combinations, self._sums, self._seen
        ):
            if self._wanted[bundle.predictors, level.start].any():
                cells = nodes * bundle.size
                cells += combinations
                seen[cells.take(zero_hessian_rows)] = True
                for pair_sums, pair in zip(sums, self._pairs):
                    np.add.at(pair_sums, cells, pair)

    def occupied(self, num_bins: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the nodes, bin indices (below ``num_bins``) and sums of the non-empty cells, in ascending order."""
        num_nodes = self._wanted.shape[1]
        totals = np.zeros((len(self._pairs), num_nodes * num_bins), complex)
        is_occupied = np.zeros(num_nodes * num_bins, bool)
        for bundle, sums, seen in zip(self._bundles, self._sums, self._seen):
            bundle_cells = np.flatnonzero(seen | (sums[0].real > 0))
            (node, combination), cell_sums = np.divmod(
                bundle_cells, bundle.size
            ), sums.take(bundle_cells, axis=1)
            for predictor, bin_indices in zip(bundle.predictors, bundle.places):
                cells = node * num_bins + bin_indices.take(combination)
                is_occupied[cells] = self._wanted[predictor].take(node)
                for pair_totals, pair in zip(totals, cell_sums):
                    np.add.at(pair_totals, cells, pair)
        cells = np.flatnonzero(is_occupied)
        channel_views = [
            view
            for pair in totals.take(cells, axis=1)
            for view in (pair.real, pair.imag)
        ]
        return *np.divmod(cells, num_bins), np.stack(channel_views[: self._channels])
