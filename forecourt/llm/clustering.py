"""k-means on integer-quantized vectors, using pairwise bisector tests to find each vector's nearest centroid.

A vector x is nearer to centroid b than to centroid a if and only if ``dot(x, 2(b - a)) > |b|^2 - |a|^2``. The normal
and threshold are precomputed for every pair. Each centroid is tested in turn against the nearest one so far,
so k - 1 sign tests find the nearest centroid. Only the distance to that centroid is computed.

All arithmetic is on integers, so the result does not depend on partitioning or summation order.
Each iteration is one scan. The vectors are never shuffled; each task emits one partial sum per centroid and component.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_max,
    array_min,
    arrow_udf,
    bool_and,
    col,
    concat,
    get,
    isnotnull,
    lit,
    sha2,
    size,
    when,
)

from forecourt.llm.frames import unpack_row, pack_row
from forecourt.runtime import materialize, ship_package

Centroids = Sequence[Sequence[int]]

# Every task holds the normals of all centroid pairs in memory, so their total number of components is capped.
MAX_NORMAL_COMPONENTS = 1 << 24
_MAX_LONG = (1 << 63) - 1
_LIMB_BITS = 32


@dataclass(frozen=True)
class KMeansConfig:
    """Settings for k-means on vectors of length ``dimensions``. Each component x is quantized to floor(scale * x)."""

    clusters: int = 16
    dimensions: int = 64
    scale: int = 64
    rounds: int = 3
    seed: int = 1

    def __post_init__(self):
        if min(self.clusters, self.dimensions, self.scale) < 1 or self.rounds < 0:
            raise ValueError(
                "expected at least one cluster and dimension, a positive scale, and no negative rounds"
            )
        if self.clusters**2 * self.dimensions > MAX_NORMAL_COMPONENTS:
            raise ValueError(
                f"the normals of {self.clusters} centroids would not fit in a task"
            )

    @property
    def safe_magnitude(self) -> int:
        """Maximum component magnitude for which sign tests and distances cannot overflow 64 bits."""
        return math.isqrt(_MAX_LONG // (4 * self.dimensions))


class CentroidBisectors:
    """Precomputed bisectors of all pairs of ``centroids``, indexed by candidate and then by the nearest so far."""

    def __init__(self, centroids: Centroids, settings: KMeansConfig):
        is_safe = all(
            abs(value) <= settings.safe_magnitude
            for centroid in centroids
            for value in centroid
        )
        self._centroids = np.array(centroids, np.int64 if is_safe else object)
        squared_norms = (self._centroids**2).sum(axis=1)
        self._normals = 2 * (self._centroids[:, None] - self._centroids)
        self._thresholds = squared_norms[:, None] - squared_norms

    def winners(self, points: np.ndarray) -> np.ndarray:
        """Return the index of each point's nearest centroid. Ties go to the lower index."""
        labels = np.zeros(len(points), np.intp)
        for candidate in range(1, len(self._centroids)):
            projections = np.einsum(
                "nd,nd->n", points, self._normals[candidate].take(labels, axis=0)
            )
            labels[projections > self._thresholds[candidate].take(labels)] = candidate
        return labels

    def distances(self, points: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Return each point's squared distance to its assigned centroid."""
        deltas = points - self._centroids.take(labels, axis=0)
        return np.einsum("nd,nd->n", deltas, deltas)


def _quantize_vectors(
    vectors: pa.Array, settings: KMeansConfig
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row indices and their quantized points: int64 where that cannot overflow, otherwise Python ints."""

    def quantize(value: float) -> int:
        scaled = value * settings.scale
        return (
            math.floor(scaled) if math.isfinite(scaled) else int(value) * settings.scale
        )

    values = np.asarray(vectors.flatten(), float).reshape(-1, settings.dimensions)
    is_safe = (
        np.abs(values).max(axis=1) <= (settings.safe_magnitude - 1) / settings.scale
    )
    if is_safe.any():
        yield np.flatnonzero(is_safe), np.floor(
            values[is_safe] * settings.scale
        ).astype(np.int64)
    if not is_safe.all():
        yield np.flatnonzero(~is_safe), np.array(
            [list(map(quantize, row)) for row in values[~is_safe].tolist()], object
        )


def _filter_valid_vectors(vectors_df: DataFrame, settings: KMeansConfig) -> DataFrame:
    # Without a NaN, array_contains returns null if any component is null, so those vectors are dropped too.
    is_numeric = ~array_contains("embedding", lit(math.nan).cast("float"))
    is_finite = (array_min("embedding") > -math.inf) & (
        array_max("embedding") < math.inf
    )
    return vectors_df.filter(
        (size("embedding") == settings.dimensions) & is_numeric & is_finite
    )


def _init_centroids(vectors_df: DataFrame, settings: KMeansConfig) -> Centroids:
    sample_key = sha2(
        concat(lit(f"{settings.seed}:"), col("vec_id").cast("string")), 256
    )
    sample_df = (
        vectors_df.orderBy(sample_key.asc_nulls_last(), "embedding")
        .limit(settings.clusters)
        .select("embedding")
    )
    quantized = _quantize_vectors(
        sample_df.toArrow()["embedding"].combine_chunks(), settings
    )
    points_by_index = {
        index: point
        for indices, points in quantized
        for index, point in zip(indices, points.tolist())
    }
    return [points_by_index[index] for index in range(len(points_by_index))]


def _split_into_limbs(number: int) -> Iterator[tuple[int, int]]:
    """Split an arbitrary-precision integer into (shift, signed limb) pairs that Spark can sum without overflow."""
    for shift in range(0, number.bit_length(), _LIMB_BITS):
        limb = (abs(number) >> shift) % (1 << _LIMB_BITS)
        yield shift, -limb if number < 0 else limb


def _update_centroids(
    vectors_df: DataFrame, centroids: Centroids, settings: KMeansConfig
) -> Centroids:
    """Run one iteration, moving the centroid of each non-empty cluster to the floor of its vectors' mean."""
    shape = len(centroids), settings.dimensions + 1
    row_type = pa.struct(
        dict.fromkeys(["cluster", "component", "shift", "digit"], pa.int64())
    )

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        bisectors = CentroidBisectors(centroids, settings)
        sums = np.zeros(shape, object)
        for batch in batches:
            for _, points in _quantize_vectors(batch["embedding"], settings):
                labels = bisectors.winners(points)
                for cluster in np.unique(labels):
                    members = points[labels == cluster]
                    sums[cluster] += np.array(
                        [*members.sum(axis=0).tolist(), len(members)], object
                    )
        rows = [
            (*index, *limb)
            for index, total in np.ndenumerate(sums)
            for limb in _split_into_limbs(total)
        ]
        yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))

    limbs_df = vectors_df.select("embedding").mapInArrow(
        compute_partial_sums, "cluster long, component long, shift long, digit long"
    )
    totals = np.zeros(shape, object)
    for cluster, component, shift, limb in (
        limbs_df.groupBy("cluster", "component", "shift").sum("digit").collect()
    ):
        totals[cluster, component] += limb << shift
    return [
        [total // count for total in sums] if count else previous
        for previous, (*sums, count) in zip(centroids, totals)
    ]


def fit_centroids(
    vectors_df: DataFrame, settings: KMeansConfig = KMeansConfig()
) -> Centroids:
    """Fit centroids to the valid rows of ``vectors_df`` (``vec_id``, ``embedding``) in up to ``settings.rounds`` iterations.

    A vector is valid if it has the expected length and all its components are finite. Centroids are initialized from
    the vectors with the lowest SHA-256 of ``<seed>:<vec_id>``; null ids sort last, and ties are broken by embedding.
    Duplicate rows all count. With fewer vectors than clusters there is one centroid per vector, possibly none.
    """
    ship_package(vectors_df.sparkSession)
    valid_df = _filter_valid_vectors(vectors_df.select("vec_id", "embedding"), settings)
    centroids = _init_centroids(valid_df, settings)
    for _ in range(settings.rounds if centroids else 0):
        previous = centroids
        centroids = _update_centroids(valid_df, centroids, settings)
        if centroids == previous:
            break
    return centroids


def assign_clusters(
    vectors_df: DataFrame, centroids: Centroids, settings: KMeansConfig = KMeansConfig()
) -> DataFrame:
    """Return the valid vectors with their nearest centroid's index as ``cluster`` and the squared ``distance`` to it.

    Ties go to the lower index. Components of any magnitude are compared exactly, but a distance that overflows 64 bits
    is null. Both columns are null if there are no centroids. Null ids, duplicate ids and duplicate rows are kept, and
    other columns pass through unless they have one of these two names. There is no shuffle, so streaming input works too.
    """
    ship_package(vectors_df.sparkSession)
    return_type = "struct<cluster: int, distance: long>"

    @arrow_udf(return_type)
    def find_nearest_centroid(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bisectors = CentroidBisectors(centroids, settings)
        for batch in batches:
            clusters = np.zeros(len(batch), np.int32)
            distances = np.full(len(batch), -1)
            for indices, points in _quantize_vectors(batch, settings):
                clusters[indices] = labels = bisectors.winners(points)
                exact_distances = bisectors.distances(points, labels)
                distances[indices] = np.where(
                    exact_distances <= _MAX_LONG, exact_distances, -1
                )
            columns = [pa.array(clusters), pa.array(distances, mask=distances < 0)]
            yield pa.StructArray.from_arrays(columns, ["cluster", "distance"])

    assignment = (
        find_nearest_centroid("embedding") if centroids else lit(None).cast(return_type)
    )
    assigned_df = _filter_valid_vectors(vectors_df, settings).select(
        pack_row(), assignment.alias("found")
    )
    return unpack_row(
        assigned_df, cluster=col("found.cluster"), distance=col("found.distance")
    )


def lookup_by_cluster(values: Sequence, element_type: str) -> Column:
    """Return the element of ``values`` at the row's ``cluster`` index."""
    return get(array(*map(lit, values)).cast(f"array<{element_type}>"), "cluster")


def with_inertia(assigned_df: DataFrame) -> DataFrame:
    """Add the per-cluster and overall sums of squared distances to the output of ``assign_clusters``.

    ``cluster_inertia`` and ``inertia`` are null if they overflow 64 bits. The input is materialized, so
    drop unneeded columns first.
    """

    def sum_or_none(distances: Sequence) -> int | None:
        return (
            None
            if None in distances or sum(distances) > _MAX_LONG
            else int(sum(distances))
        )

    materialized_df = materialize(assigned_df)
    exact_sum = when(
        bool_and(isnotnull("distance")), F.sum(col("distance").cast("decimal(38)"))
    )
    sums = dict(
        materialized_df.filter("cluster is not null")
        .groupBy("cluster")
        .agg(exact_sum)
        .collect()
    )
    inertias = [
        sum_or_none([sums.get(cluster, 0)])
        for cluster in range(max(sums, default=-1) + 1)
    ]
    return materialized_df.withColumns(
        {
            "cluster_inertia": lookup_by_cluster(inertias, "long"),
            "inertia": lit(sum_or_none(inertias)).cast("long"),
        }
    )
