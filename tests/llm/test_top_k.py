"""Tests that threshold-based top-k search matches brute-force scoring of every pair."""

import math
import random

import numpy as np
import pytest

from shelfspark.llm import queries, top_k
from shelfspark.llm.top_k import top_inner_products
from tests.llm.support import assert_matches_statement, make_df, write_table
from tests.support import rows

VECTOR_SCHEMA = "vec_id bigint, vector array<bigint>, score string"


def brute_force_top_k(
    query_vectors: list[tuple], candidates: list[tuple], k: int
) -> list[tuple]:
    def filter_valid(vectors):
        return [
            (vec_id, tuple(vector))
            for vec_id, vector in vectors
            if vec_id is not None and vector is not None and None not in vector
        ]

    result = []
    for query_id, query in set(filter_valid(query_vectors)):
        scores = [
            (sum(map(math.prod, zip(query, vector))), vec_id)
            for vec_id, vector in filter_valid(candidates)
            if vec_id != query_id
        ]
        ranked = sorted(
            (-score, vec_id) for score, vec_id in scores if abs(score) < 2**63
        )
        result += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1)
        ]
    return sorted(result)


def assert_matches_brute_force(spark, query_vectors, candidates, k, **options):
    result_df = top_inner_products(
        make_df(spark, VECTOR_SCHEMA, query_vectors),
        make_df(spark, VECTOR_SCHEMA, candidates),
        k,
        **options
    )
    assert rows(result_df) == brute_force_top_k(query_vectors, candidates, k)


@pytest.mark.parametrize(
    ("slices", "lowest", "highest"),
    [(1, -900, 900), (2, -1, 1), (3, -900, 900), (9, 1, 50)],
)
def test_matches_brute_force_across_slices_tiles_and_blocks(
    spark, monkeypatch, slices, lowest, highest
):
    for name, value in dict(
        TILE_QUERIES=4, TILE_ROWS=16, COMPONENTS_PER_BLOCK=150
    ).items():
        monkeypatch.setattr(top_k, name, value)
    rng = random.Random(slices)
    candidates = [
        (vec_id, [rng.randint(lowest, highest) for _ in range(7)])
        for vec_id in range(-150, 150)
    ]
    negated = [
        (vec_id, [-component for component in vector])
        for vec_id, vector in candidates[1::25]
    ]
    assert_matches_brute_force(
        spark, candidates[::25] + negated, candidates, 5, slices=slices
    )


def test_best_match_need_not_rank_first_in_any_dimension(spark):
    candidates = [(1, [10, -9]), (2, [-9, 10]), (3, [4, 4])]
    result_df = top_inner_products(
        make_df(spark, VECTOR_SCHEMA, [(0, [1, 1])]),
        make_df(spark, VECTOR_SCHEMA, candidates).coalesce(1),
        1,
    )
    assert rows(result_df) == [(0, 1, 3, 8)]


def test_threshold_prunes_most_products_when_norms_are_skewed(spark, monkeypatch):
    rng = np.random.default_rng(1)
    product_count = spark.sparkContext.accumulator(0)
    original_products = top_k._products
    vectors = rng.normal(size=(4000, 8)) * rng.lognormal(4, 1, (4000, 1))
    candidates = list(enumerate(vectors.astype(int).tolist()))

    def spy_products(queries, rows):
        product_count.add(queries.size * len(rows))
        return original_products(queries, rows)

    monkeypatch.setattr(top_k, "_products", spy_products)
    with monkeypatch.context() as no_collect_patch:
        for method in ("collect", "toArrow"):
            no_collect_patch.setattr(type(spark.range(1)), method, None)
        result_df = top_inner_products(
            *(
                make_df(spark, VECTOR_SCHEMA, records)
                for records in (candidates[::100], candidates)
            ),
            5
        )
    assert rows(result_df) == brute_force_top_k(candidates[::100], candidates, 5)
    assert 0 < product_count.value < 0.25 * 40 * vectors.size


def test_quantise_clamps_components_to_int64_range(spark):
    quantised_df = make_df(spark, "embeddings", [(1, [3e38, -3e38])]).select(
        top_k.quantise("embedding")
    )
    assert rows(quantised_df) == [([2**63 - 1, -(2**63)],)]


def test_ties_among_many_candidates_are_broken_by_smallest_id(spark):
    candidates = [
        (vec_id, [9, 9] if vec_id % 3 == 0 else [vec_id % 7, -1])
        for vec_id in range(3000, 0, -1)
    ]
    assert_matches_brute_force(spark, [(3, [9, 9]), (2999, [0, 0])], candidates, 10)


def test_handles_edge_case_rows_and_fewer_than_k_candidates(spark):
    vectors = [
        (1, [1, 2, 3]),
        (1, [1, 2, 3]),
        (2, [-5]),
        (3, []),
        (4, None),
        (5, [1, None]),
        (None, [7]),
        (6, [0, 0, 0, 8]),
    ]
    assert_matches_brute_force(spark, vectors, vectors, 10)
    assert_matches_brute_force(spark, vectors, [], 10)


def test_scores_beyond_double_precision_are_exact(spark):
    vectors = [
        (1, [2**31, 1]),
        (2, [2**31, 2]),
        (3, [2**31, 3]),
        (4, [-(2**31), 0]),
        (5, [2**62, -(2**63)]),
        (6, [1, 0]),
    ]
    assert_matches_brute_force(spark, vectors, vectors, 2)
    assert_matches_brute_force(spark, vectors, vectors, 10)


def test_report_matches_reference_sql(spark, data_root, tmp_path):
    edge_cases = [
        (0, [0.5, -0.0001]),
        (100, [math.nan, 1]),
        (200, None),
        (1, [math.inf, 0]),
        (2, [None, 1]),
        (3, [-1e-9, 3e6]),
    ]
    for data_dir in (
        str(data_root / "sf0.1"),
        write_table(
            tmp_path, "embeddings", [*edge_cases, (-100, [0.25, 1]), (4, [0, 0])]
        ),
    ):
        assert_matches_statement(
            queries.nearest_vectors(spark, data_dir), "nearest_vectors", data_dir
        )
