"""Exact k-means over integer vectors, using bisecting hyperplanes to find the nearest centroid.

A vector ``x`` is nearer to centroid ``b`` than to ``a`` if and only if ``2 (b - a) . x > |b|^2 - |a|^2``. These normals
and thresholds are precomputed for all pairs. Each centroid is compared with the nearest so far, initially centroid 0,
so each vector needs only ``k - 1`` sign tests and one distance computation.

All arithmetic is in integers, so the result does not depend on the partitioning. Vectors are never shuffled:
each task emits one partial sum per cluster and component, regardless of cluster size.
"""

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    array_size,
    asc_nulls_last,
    col,
    concat,
    count,
    get,
    greatest,
    lit,
    sha2,
    try_sum,
    when,
)

from shotlake.functions.common import literal_struct_array
from shotlake.llm.staging import stage

# Limits the size of each task's table of normals, and therefore of the centroids serialized to the tasks.
MAX_NORMAL_COMPONENTS = 1 << 25

_LONG_LIMIT = 1 << 63
_DIGIT_BITS = 32


@dataclass(frozen=True)
class QuantizationGrid:
    """Quantizes vectors of length ``dimensions`` by mapping each component ``x`` to ``floor(scale * x)``."""

    dimensions: int = 64
    scale: int = 64

    def usable(self, embeddings: DataFrame) -> DataFrame:
        """Select ``vec_id`` and ``embedding`` for valid vectors: correct length, no null or non-finite values."""
        vector = col("embedding")
        max_abs = (
            greatest(array_max(vector), -array_min(vector)).cast("double") * self.scale
        )
        # Without a match, array_contains returns null if the array has a null, so this filters out nulls too.
        has_only_numbers = ~array_contains(vector, lit(math.nan).cast("float"))
        is_valid = (
            (array_size(vector) == self.dimensions)
            & has_only_numbers
            & (max_abs < math.inf)
        )
        return embeddings.select("vec_id", "embedding").filter(is_valid)

    def points(self, embeddings: pa.ListArray) -> np.ndarray:
        """Quantize valid embeddings to one row each, as int64, or as Python ints if a product could overflow."""
        components = (
            embeddings.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
        )
        return _to_overflow_safe_dtype(
            np.floor(components * self.scale).reshape(-1, self.dimensions)
        )


class Bisectors:
    """The bisecting hyperplanes between all pairs of centroids."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = _to_overflow_safe_dtype(centroids)
        squared_norms = (self.centroids * self.centroids).sum(axis=1)
        self.normals = 2 * (self.centroids[:, None] - self.centroids)
        self.thresholds = squared_norms[:, None] - squared_norms

    def winners(self, points: np.ndarray) -> np.ndarray:
        """Return the index of each point's nearest centroid, breaking ties by lowest index."""
        labels = np.zeros(len(points), np.int32)
        for candidate in range(1, len(self.centroids)):
            dot_products = (points * self.normals[candidate, labels]).sum(axis=1)
            labels[dot_products > self.thresholds[candidate, labels]] = candidate
        return labels

    def distances(self, points: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Return the squared distance from each point to its assigned centroid."""
        residuals = points - self.centroids[labels]
        return (residuals * residuals).sum(axis=1)


@dataclass(frozen=True)
class Clustering:
    """A k-means model: integer ``centroids``, one per row, and their quantization grid."""

    centroids: np.ndarray
    grid: QuantizationGrid

    def digests(self) -> list[str]:
        """Return the SHA-256 of each centroid, serialized as comma-separated decimal integers."""
        return [
            hashlib.sha256(",".join(map(str, row)).encode()).hexdigest()
            for row in self.centroids.tolist()
        ]

    def assign(self, embeddings: DataFrame) -> DataFrame:
        """Return ``vec_id``, ``cluster`` and squared ``distance`` for every valid vector, without a shuffle.

        A distance that overflows int64 is null, but its cluster is still exact. With no centroids the result is empty.
        """
        vectors = self.grid.usable(embeddings).filter(lit(len(self.centroids) > 0))
        return vectors.mapInArrow(
            partial(_assign_clusters, self),
            f"vec_id {vectors.dtypes[0][1]}, cluster int, distance long",
        )

    def describe(self, embeddings: DataFrame) -> DataFrame:
        """Return the output of :meth:`assign` with ``cluster_inertia``, ``inertia`` and ``centroid_sha256`` added.

        The inertias sum the squared distances per cluster and overall. They are null on int64 overflow.
        """
        assigned = stage(self.assign(embeddings))
        total_distance = when(count("distance") == count("*"), try_sum("distance"))
        inertias = dict(assigned.groupBy("cluster").agg(total_distance).collect())
        inertia = (
            None if None in inertias.values() else _as_long(sum(inertias.values()))
        )
        cluster_stats = [
            {
                "cluster_inertia": inertias.get(cluster),
                "inertia": inertia,
                "centroid_sha256": digest,
            }
            for cluster, digest in enumerate(self.digests())
        ]
        stats_lookup = literal_struct_array(
            cluster_stats, "cluster_inertia long, inertia long, centroid_sha256 string"
        )
        return assigned.withColumn("own", get(stats_lookup, col("cluster"))).select(
            *assigned.columns, "own.*"
        )


def fit_centroids(
    embeddings: DataFrame,
    num_clusters: int = 16,
    iterations: int = 3,
    grid: QuantizationGrid = QuantizationGrid(),
    seed: int = 1,
) -> Clustering:
    """Fit k-means to all valid rows of ``vec_id`` and ``embedding``, with one scan per iteration.

    Centroids are initialized to the vectors with the smallest SHA-256 of ``seed:vec_id``, in that order. Each
    iteration updates them to the floor of their cluster's mean; empty clusters keep their centroid.

    Null IDs are sampled last, and ties are broken by vector. Duplicate rows all count, and other columns are ignored.
    With fewer than ``num_clusters`` vectors, each becomes a centroid, so empty input produces no centroids.
    """
    if num_clusters < 1 or num_clusters**2 * grid.dimensions > MAX_NORMAL_COMPONENTS:
        raise ValueError(
            f"There must be 1 to {math.isqrt(MAX_NORMAL_COMPONENTS // grid.dimensions)} clusters."
        )
    vectors = grid.usable(embeddings)
    hashed = vectors.withColumn(
        "draw", sha2(concat(lit(f"{seed}:"), col("vec_id").cast("string")), 256)
    )
    initial_vectors = (
        hashed.orderBy(asc_nulls_last("draw"), "embedding")
        .limit(num_clusters)
        .toArrow()
    )
    clustering = Clustering(
        grid.points(initial_vectors["embedding"].combine_chunks()), grid
    )
    for _ in range(iterations if initial_vectors.num_rows else 0):
        clustering = Clustering(_update_centroids(clustering, vectors), grid)
    return clustering


def _update_centroids(clustering: Clustering, vectors: DataFrame) -> np.ndarray:
    schema = "cluster long, component long, shift long, digit long"
    digits = vectors.select("embedding").mapInArrow(
        partial(_sum_clusters, clustering), schema
    )
    totals = _zero_totals(clustering)
    for cluster, component, shift, total in (
        digits.groupBy("cluster", "component", "shift").sum("digit").collect()
    ):
        totals[cluster, component] += total << shift
    sums, counts = totals[:, :-1], totals[:, -1:]
    return _to_overflow_safe_dtype(
        np.where(counts > 0, sums // np.maximum(counts, 1), clustering.centroids)
    )


def _zero_totals(clustering: Clustering) -> np.ndarray:
    """Return a zeroed accumulator with one row per cluster: the component sums followed by the vector count."""
    return np.zeros((len(clustering.centroids), clustering.grid.dimensions + 1), object)


def _sum_clusters(
    clustering: Clustering, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's cluster totals, split into signed 32-bit digits so that Spark can sum values of any size."""
    bisectors = Bisectors(clustering.centroids)
    totals = _zero_totals(clustering)
    for batch in batches:
        points = clustering.grid.points(batch["embedding"])
        labels = bisectors.winners(points)
        for cluster in np.unique(labels):
            members = points[labels == cluster]
            totals[cluster] += np.array(
                [*members.sum(axis=0).tolist(), len(members)], object
            )
    clusters, components = np.nonzero(totals)
    values = totals[clusters, components]
    for shift in range(0, max(map(int.bit_length, values), default=0), _DIGIT_BITS):
        digits = np.sign(values) * ((np.abs(values) >> shift) % (1 << _DIGIT_BITS))
        columns = [
            clusters,
            components,
            np.full(len(digits), shift),
            digits.astype(np.int64),
        ]
        yield pa.record_batch(columns, names=["cluster", "component", "shift", "digit"])


def _assign_clusters(
    clustering: Clustering, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    bisectors = Bisectors(clustering.centroids)
    for batch in batches:
        points = clustering.grid.points(batch["embedding"])
        labels = bisectors.winners(points)
        distances = bisectors.distances(points, labels)
        if distances.dtype == object:
            distances = list(map(_as_long, distances))
        yield pa.record_batch(
            {
                "vec_id": batch["vec_id"],
                "cluster": labels,
                "distance": pa.array(distances, pa.int64()),
            }
        )


def _to_overflow_safe_dtype(vectors: np.ndarray) -> np.ndarray:
    """Cast integer-valued vectors to int64, or to Python ints if their sign tests or distances could overflow."""
    if 4 * vectors.shape[1] * int(np.abs(vectors).max(initial=0)) ** 2 < _LONG_LIMIT:
        return vectors.astype(np.int64)
    return np.frompyfunc(int, 1, 1)(vectors)


def _as_long(value: int) -> int | None:
    return value if value < _LONG_LIMIT else None
