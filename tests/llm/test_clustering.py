"""Clustering exactly matches a brute-force comparison of every vector with every centroid."""

import hashlib
import math
import random
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfspark.llm import clustering, queries
from shelfspark.llm.clustering import cluster_vectors, nearest_centroids, walsh_hadamard
from tests.llm.support import assert_matches_statement, make_df, read_rows, write_table
from tests.support import assert_same_rows, collect_in_order, rows

VECTOR_SCHEMA = "vec_id bigint, vector array<bigint>"


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def reference_nearest_centroid(
    vector: list[int], centroids: list[list[int]]
) -> tuple[int, int]:
    distances = [
        sum((x - y) ** 2 for x, y in zip(vector, centroid)) for centroid in centroids
    ]
    return distances.index(min(distances)), min(distances)


def reference_centroids(
    records: list[tuple], k: int, rounds: int, seed: int
) -> list[list[int]]:
    shuffled = sorted(
        records,
        key=lambda record: (
            record[0] is None,
            sha256(f"{seed}:{record[0]}"),
            record[1],
        ),
    )
    centroids = [vector for _, vector in shuffled[:k]]
    for _ in range(rounds):
        groups = [[] for _ in centroids]
        for _, vector in records:
            groups[reference_nearest_centroid(vector, centroids)[0]].append(vector)
        centroids = [
            [sum(dim) // len(group) for dim in zip(*group)] or prev
            for group, prev in zip(groups, centroids)
        ]
    return centroids


@pytest.mark.parametrize(("dimensions", "width"), [(1, 1), (5, 8), (64, 64)])
def test_walsh_hadamard_scales_distances_uniformly(dimensions, width):
    basis = walsh_hadamard(np.eye(dimensions, dtype=np.int64))
    assert np.array_equal(basis @ basis.T, width * np.eye(dimensions))


def test_walsh_hadamard_orders_coarse_coefficients_first():
    step_signal = np.repeat([[3, -1, 4, 1]], 16, axis=1)
    assert walsh_hadamard(step_signal).tolist() == [[112, -48, 112, 16, *[0] * 60]]


@pytest.mark.parametrize(
    ("dimensions", "largest"), [(3, 1), (64, 1), (64, 300), (20, 2**24), (9, 2**62)]
)
def test_finds_nearest_centroid_and_breaks_ties_by_lowest_index(dimensions, largest):
    vectors = np.random.default_rng(dimensions).integers(
        -largest, largest, (90, dimensions), endpoint=True
    )
    centroids = vectors[[7, 3, 7, *range(20, 40)]]
    expected = [
        reference_nearest_centroid(vector, centroids.tolist())
        for vector in vectors.tolist()
    ]
    assert (
        list(zip(*(array.tolist() for array in nearest_centroids(vectors, centroids))))
        == expected
    )


def test_search_skips_most_coefficients_for_well_separated_clusters(monkeypatch):
    rng = np.random.default_rng(1)
    centroids = rng.integers(-200, 200, (40, 64))
    vectors = np.repeat(centroids, 5, axis=0) + rng.integers(-10, 10, (200, 64))
    monkeypatch.setattr(
        clustering, "_squares", squares_spy := Mock(wraps=clustering._squares)
    )
    assert (
        nearest_centroids(vectors, centroids)[0].tolist()
        == np.repeat(range(40), 5).tolist()
    )
    assert (
        sum(call.args[0].size for call in squares_spy.call_args_list)
        < 0.3 * 200 * 40 * 64
    )


def test_report_matches_reference_on_edge_cases(
    spark, data_root, tmp_path, monkeypatch
):
    monkeypatch.setattr(clustering, "PAIRS_PER_TILE", 1000)
    valid = [
        (vec_id, vector)
        for vec_id, vector, *_ in read_rows(data_root / "sf0.001", "embeddings")[:150]
    ]
    valid += [
        valid[0],
        (None, valid[1][1]),
        *((1000 + n, valid[2][1]) for n in range(70)),
        (-1, [-0.0] * 64),
    ]
    invalid = [
        None,
        [],
        [0.5] * 63,
        [0.5] * 65,
        *([x] + [0.5] * 63 for x in (None, math.nan, math.inf, -math.inf)),
    ]
    data_dir = write_table(tmp_path, "embeddings", [*valid, *enumerate(invalid, 2000)])

    records = [
        (vec_id, [math.floor(256 * x) for x in vector]) for vec_id, vector in valid
    ]
    centroids = reference_centroids(records, k=40, rounds=5, seed=2)
    members = [
        (vec_id, *reference_nearest_centroid(vector, centroids))
        for vec_id, vector in records
    ]
    inertia = [
        sum(distance for _, assigned, distance in members if assigned == cluster)
        for cluster in range(40)
    ]
    digests = [sha256(",".join(map(str, centroid))) for centroid in centroids]
    assert len({cluster for _, cluster, _ in members}) < 40
    expected = [
        (*member, inertia[member[1]], sum(inertia), digests[member[1]])
        for member in members
    ]
    assert_same_rows(
        collect_in_order(queries.vector_clusters(spark, data_dir)), expected
    )


def test_report_matches_reference_sql(spark, data_root):
    data_dir = data_root / "sf0.01"
    assert_matches_statement(
        queries.vector_clusters(spark, str(data_dir)), "vector_clusters", data_dir
    )


def test_centroids_are_independent_of_partitioning_and_extra_columns(spark):
    rng = random.Random(3)
    records = [
        (vec_id, [rng.randrange(-9, 9) for _ in range(3)]) for vec_id in range(200)
    ]
    df = (
        make_df(spark, VECTOR_SCHEMA, records)
        .repartition(7)
        .withColumns({"cluster": F.lit(1), "distance": F.lit("far")})
    )
    result = cluster_vectors(df, k=6, dimensions=3, rounds=2, seed=9)
    assert rows(result.clusters, "cluster", "centroid") == list(
        enumerate(reference_centroids(records, 6, 2, 9))
    )


def test_fewer_than_k_identical_vectors_leave_clusters_empty(spark):
    result = cluster_vectors(
        make_df(spark, VECTOR_SCHEMA, [(1, [4, -4]), (1, [4, -4])]), k=5, dimensions=2
    )
    assert rows(result.clusters) == [(0, [4, -4], 2, 0), (1, [4, -4], 0, 0)]
    assert rows(result.members) == [(1, 0, 0)] * 2 and result.inertia == 0


def test_large_components_are_averaged_exactly_and_overflowing_distances_are_null(
    spark,
):
    max_long = 2**63 - 1
    result = cluster_vectors(
        make_df(
            spark,
            VECTOR_SCHEMA,
            enumerate([[max_long], [max_long], [max_long - 2**40]]),
        ),
        k=1,
        dimensions=1,
    )
    assert rows(result.clusters) == [(0, [(3 * max_long - 2**40) // 3], 3, None)]
    assert rows(result.members, "distance") == [(None,)] * 3 and result.inertia is None
