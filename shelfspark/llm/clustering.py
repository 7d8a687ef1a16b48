"""Exact k-means over integer vectors, using partial distance search in the Walsh-Hadamard domain (Lu et al., 2000).

The transform needs only additions, and scales every squared distance by the number of coefficients. Squared coefficient
differences are therefore accumulated band by band, from coarse to fine, and a centroid is pruned as soon as its
partial distance exceeds the full distance of another. All arithmetic is on integers, so results are independent of
partitioning.

Each iteration is one scan, in which tasks assign their vectors and pre-aggregate by cluster. Vectors are not shuffled.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.llm.batches import map_batches
from shelfspark.llm.words import find_equal_runs
from shelfspark.operators.tables import summarise
from shelfspark.storage.scratch import materialise, materialise_with_metrics

# Number of coefficients accumulated between pruning steps.
BAND = 8
# Number of vector-centroid pairs a task compares at a time.
PAIRS_PER_TILE = 1 << 15

# Null if any distance, or the total, overflows 64 bits.
_INERTIA = "if(count(distance) = count(*), try_cast(coalesce(sum(cast(distance AS decimal(28))), 0) AS bigint), NULL)"


class Clustering(NamedTuple):
    """The result of :func:`cluster_vectors`."""

    # One row per vector: ``vec_id``, ``cluster`` and the squared ``distance`` to its centroid.
    members: DataFrame
    # One row per cluster, at most ``k``: ``cluster``, ``centroid``, ``size`` and ``cluster_inertia``.
    clusters: DataFrame
    # The sum of all squared distances.
    inertia: int | None


def cluster_vectors(
    vectors: DataFrame, k: int, dimensions: int, *, rounds: int = 5, seed: int = 0
) -> Clustering:
    """Run k-means on rows with an integer ``vec_id`` and an integer array ``vector``.

    Centroids are initialised to the first ``k`` vectors ordered by the SHA-256 of ``<seed>:<vec_id>``, with null ids
    last. Each iteration updates them to the floored mean of their vectors; an empty cluster keeps its centroid. Ties
    go to the lowest cluster id.

    Vectors that are null, contain nulls or do not have exactly ``dimensions`` components are dropped. Rows are not
    deduplicated, and other columns are ignored. With fewer than ``k`` vectors there are as many clusters as vectors,
    so none for empty input. A distance or inertia that overflows 64 bits is reported as null; comparisons stay exact.
    """
    if k < 1 or dimensions < 1 or rounds < 0:
        raise ValueError(
            "k and the dimensions must be positive, and the rounds cannot be negative"
        )
    typed_df = vectors.selectExpr(
        "bigint(vec_id) AS vec_id", "cast(vector AS array<bigint>) AS vector"
    )
    is_valid = f"size(vector) = {dimensions:d} AND forall(vector, x -> x IS NOT NULL)"
    valid_df = materialise(typed_df, "vectors").filter(is_valid)
    centroids = _init_centroids(valid_df, k, dimensions, seed)
    for _ in range(rounds):
        centroids, previous_centroids = (
            _update_centroids(valid_df, centroids),
            centroids,
        )
        if np.array_equal(centroids, previous_centroids):
            break

    members, metrics = materialise_with_metrics(
        _assign_clusters(valid_df, centroids), "clusters", inertia=_INERTIA
    )
    centroids_df = valid_df.sparkSession.createDataFrame(
        enumerate(centroids.tolist()), "cluster int, centroid array<bigint>"
    )
    cluster_stats = summarise(
        members, "cluster", size="count(*)", cluster_inertia=_INERTIA
    )
    clusters = centroids_df.join(cluster_stats, "cluster", "left").withColumns(
        {
            "size": F.expr("coalesce(size, 0)"),
            "cluster_inertia": F.expr("if(size IS NULL, 0, cluster_inertia)"),
        }
    )
    return Clustering(members, clusters, metrics["inertia"])


def walsh_hadamard(vectors: np.ndarray) -> np.ndarray:
    """Compute the unnormalised Walsh-Hadamard transform of each row, zero-padded to a power-of-two length.

    Coefficients are in dyadic order, from coarse to fine: the first 2**n depend only on the sums of 2**n equal parts.
    """
    num_vectors, dimensions = vectors.shape
    coeffs = np.zeros(
        (num_vectors, 1, 1 << (dimensions - 1).bit_length()), vectors.dtype
    )
    coeffs[:, 0, :dimensions] = vectors
    while coeffs.shape[2] > 1:
        even, odd = coeffs[:, :, 0::2], coeffs[:, :, 1::2]
        coeffs = np.stack([even + odd, even - odd], axis=2).reshape(
            num_vectors, 2 * coeffs.shape[1], even.shape[2]
        )
    return coeffs[:, :, 0]


def nearest_centroids(
    vectors: np.ndarray, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each vector's nearest centroid and the squared distance to it."""
    vectors, centroids = map(walsh_hadamard, _upcast_if_needed(vectors, centroids))
    width = vectors.shape[1]
    row_idx, centroid_idx = np.indices((len(vectors), len(centroids))).reshape(2, -1)
    partial_dist = np.zeros(len(row_idx), vectors.dtype)
    upper_bound = None
    for start in range(0, width, BAND):
        band = slice(start, start + BAND)
        remaining = slice(start + BAND, width)
        partial_dist += _squares(
            vectors[:, band].take(row_idx, axis=0)
            - centroids[:, band].take(centroid_idx, axis=0)
        )
        # The full distance to the best candidate so far is an upper bound on the distance to the nearest centroid.
        best_pairs = _argmin_per_row(partial_dist, row_idx)
        full_dist = partial_dist[best_pairs] + _squares(
            vectors[:, remaining] - centroids[centroid_idx[best_pairs], remaining]
        )
        upper_bound = (
            full_dist if upper_bound is None else np.minimum(upper_bound, full_dist)
        )
        within_bound = partial_dist <= upper_bound[row_idx]
        row_idx = row_idx[within_bound]
        centroid_idx = centroid_idx[within_bound]
        partial_dist = partial_dist[within_bound]
    return centroid_idx[_argmin_per_row(partial_dist, row_idx)], upper_bound // width


def _upcast_if_needed(*matrices: np.ndarray) -> list[np.ndarray]:
    """Upcast the matrices to Python integers if a transformed distance could overflow 64 bits."""
    max_abs = max(max(int(matrix.max()), -int(matrix.min())) for matrix in matrices)
    padded_width = 2 * matrices[0].shape[1]
    return [
        matrix if (2 * max_abs * padded_width) ** 2 < 2**63 else matrix.astype(object)
        for matrix in matrices
    ]


def _squares(differences: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", differences, differences)


def _argmin_per_row(values: np.ndarray, row: np.ndarray) -> np.ndarray:
    """Return the index of the first minimum in ``values`` for each group in ``row``, which must be sorted ascending."""
    min_indices = np.flatnonzero(
        values == np.minimum.reduceat(values, find_equal_runs(row)[0])[row]
    )
    return min_indices[find_equal_runs(row[min_indices])[0]]


def _init_centroids(
    vectors: DataFrame, k: int, dimensions: int, seed: int
) -> np.ndarray:
    sample = vectors.orderBy(
        F.expr(f"sha2('{seed:d}:' || vec_id, 256)").asc_nulls_last(), "vector"
    ).take(k)
    return np.array([row["vector"] for row in sample], np.int64).reshape(
        len(sample), dimensions
    )


def _iter_tiles(
    batches: Iterator[pa.RecordBatch], centroids: np.ndarray
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Split a partition's batches into size-limited tiles and yield each with its vectors as a matrix."""
    for batch in batches:
        for tile in pa.table(batch).to_batches(
            max(PAIRS_PER_TILE // len(centroids), 1)
        ):
            yield tile, tile["vector"].flatten().to_numpy().reshape(
                len(tile), centroids.shape[1]
            )


def _update_centroids(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Run one k-means iteration. Each task emits only a partial sum and count per centroid component."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(centroids.shape, object)
        sizes = np.zeros(centroids.shape, np.int64)
        for _, matrix in _iter_tiles(batches, centroids):
            assignments, _ = nearest_centroids(matrix, centroids)
            sort_order = np.argsort(assignments)
            starts, counts = find_equal_runs(assignments[sort_order])
            clusters = assignments[sort_order[starts]]
            sums[clusters] += np.add.reduceat(
                *_upcast_if_needed(matrix[sort_order]), starts
            ).astype(object)
            sizes[clusters] += counts[:, None]
        flat_indices = np.flatnonzero(sizes)
        totals = pa.array(sums.flat[flat_indices].tolist(), pa.decimal128(38))
        yield pa.record_batch(
            [flat_indices, totals, sizes.flat[flat_indices]],
            names=["place", "total", "size"],
        )

    partial_sums = map_batches(
        vectors.select("vector"),
        aggregate_partition,
        "place bigint, total decimal(38), size bigint",
    )
    new_centroids = centroids.copy()
    for flat_index, total, size in summarise(
        partial_sums, "place", total="sum(total)", size="sum(size)"
    ).collect():
        new_centroids.flat[flat_index] = int(total) // size
    return new_centroids


def _assign_clusters(vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile, matrix in _iter_tiles(batches, centroids):
            assignments, distances = nearest_centroids(matrix, centroids)
            overflow_mask = distances >= 2**63
            masked_distances = pa.array(
                np.where(overflow_mask, 0, distances).astype(np.int64),
                mask=overflow_mask,
            )
            yield pa.record_batch(
                {
                    "vec_id": tile["vec_id"],
                    "cluster": assignments.astype(np.int32),
                    "distance": masked_distances,
                }
            )

    return map_batches(vectors, assign, "vec_id bigint, cluster int, distance bigint")
