"""Tests for near-duplicate grouping against a brute-force all-pairs comparison."""

import math
import random
from itertools import combinations

import numpy as np
import pytest

from shelfspark.llm import hamming_join, near_dedup, queries
from shelfspark.llm.hamming_join import (
    close_tiles,
    merge_buckets,
    find_shared_buckets,
    filter_candidate_nodes,
)
from shelfspark.llm.minhash import (
    SYMBOL_DTYPE,
    Layout,
    shingle_sets,
    compute_signatures,
)
from shelfspark.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
from shelfspark.operators import skew
from shelfspark.storage import sizes
from shelfspark.storage.scratch import materialise
from tests.llm.support import EDGE_CASE_TEXTS, make_df, make_unique_words, read_rows
from tests.support import assert_same_rows, collect_in_order, rows


def brute_force_duplicate_groups(
    documents: list[tuple], threshold_pct: int
) -> list[tuple]:
    def get_shingles(text):
        words = (text or "").encode().lower().split()
        return (
            {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
            if words
            else set()
        )

    doc_shingles = [get_shingles(text) for _, text, *_ in documents]
    groups = [{row} for row in range(len(doc_shingles))]
    for (i, left), (j, right) in combinations(enumerate(doc_shingles), 2):
        if not left.isdisjoint(right) and 100 * len(
            left & right
        ) >= threshold_pct * len(left | right):
            for row in (merged := groups[i] | groups[j]):
                groups[row] = merged
    min_ids = [
        min({documents[row][0] for row in group} - {None}, default=None)
        for group in groups
    ]
    return [
        (doc_id, len(shingles), min_id, doc_id == min_id)
        for (doc_id, *_), shingles, min_id in zip(documents, doc_shingles, min_ids)
    ]


def apply_random_edits(words: list[str], n_edits: int, rng: random.Random) -> str:
    edited = list(words)
    for pos in rng.sample(range(len(words)), n_edits):
        edited[pos] = f"edit{rng.getrandbits(32)}"
    return " ".join(edited)


def build_buckets(nodes, layout: Layout):
    members = materialise(
        find_shared_buckets(filter_candidate_nodes(nodes, layout), layout), "members"
    )
    return materialise(merge_buckets(members), "buckets")


def test_hamming_join_returns_exactly_the_pairs_within_radius(spark):
    layout, rng, signatures = Layout(chunks=4, width=3), np.random.default_rng(1), []
    for _ in range(6):
        centre = rng.integers(2**16, size=layout.symbols)
        for n_mismatches in range(layout.symbols):
            signatures.append(centre ^ (rng.permutation(layout.symbols) < n_mismatches))
    # Worst case: two mismatches in every chunk except one.
    signatures.append(signatures[0] ^ np.array([2, 2, 0, 2, 0, 2, 0, 2, 2, 0, 2, 0]))
    # A pair that differs only in symbols that no other node has.
    signatures += [
        np.arange(layout.symbols) + 2**20 * (1 + side * (np.arange(12) < layout.radius))
        for side in (0, 1)
    ]
    schema = "node bigint, signature binary"
    nodes = make_df(
        spark,
        schema,
        [
            (node, row.astype(SYMBOL_DTYPE).tobytes())
            for node, row in enumerate(signatures)
        ],
    )
    distances = (np.array(signatures)[:, None] != np.array(signatures)).sum(axis=2)
    expected = [
        (i, j) for i, j in np.argwhere(distances <= layout.radius).tolist() if i != j
    ]
    members = build_buckets(nodes, layout).selectExpr(
        "*", "node AS label", "node AS tile"
    )
    assert rows(close_tiles(members, nodes, layout)) == expected


@pytest.mark.parametrize(
    ("own_words", "most_compared"), [(100, 0.01), (20, 1)], ids=["0.33", "0.71"]
)
@pytest.mark.parametrize("threshold", [0.8, 0.85])
def test_candidate_pair_count_is_bounded_for_texts_sharing_a_template(
    spark, threshold, own_words, most_compared
):
    layout = Layout.for_similarity(threshold, 1e-6)
    template = make_unique_words(104, 0)
    texts = [
        " ".join(template + make_unique_words(own_words, seed)).encode()
        for seed in range(1, 2001)
    ]
    node_rows = enumerate(compute_signatures(shingle_sets(texts, 5), layout.symbols))
    buckets = (
        build_buckets(
            make_df(spark, "node bigint, signature binary", node_rows), layout
        )
        .groupBy("bucket")
        .count()
    )
    assert sum(
        math.comb(size, 2) for _, size in rows(buckets)
    ) <= most_compared * math.comb(len(texts), 2)


def test_signature_distances_follow_binomial_distribution_assumed_by_radius():
    layout = Layout.for_similarity(0.85, 1e-6)
    distances = []
    for seed in range(400):
        words = make_unique_words(104, seed)
        pair = compute_signatures(
            shingle_sets([" ".join(part).encode() for part in (words, words[:89])], 5),
            layout.symbols,
        )
        distances.append(
            np.count_nonzero(
                np.frombuffer(pair[0], SYMBOL_DTYPE)
                != np.frombuffer(pair[1], SYMBOL_DTYPE)
            )
        )
    assert np.mean(distances) == pytest.approx(0.15 * layout.symbols, rel=0.05)
    assert np.var(distances) == pytest.approx(0.15 * 0.85 * layout.symbols, rel=0.25)
    assert max(distances) <= layout.radius and layout.miss_rate(0.85) <= 1e-6


@pytest.mark.parametrize("crowded", [False, True])
def test_matches_brute_force_on_sparse_groups_chains_and_edge_cases(
    spark, monkeypatch, crowded
):
    if crowded:
        monkeypatch.setattr(hamming_join, "SIGNATURES_PER_SIDE", 40)
        monkeypatch.setattr(near_dedup, "SHINGLES_PER_TILE", 20_000)
        monkeypatch.setattr(sizes, "BROADCAST_LIMIT_BYTES", 0)
        monkeypatch.setattr(skew, "ROWS_PER_SALT", 2)
        monkeypatch.setattr(skew, "SAMPLED_PER_SALT", 2)
    rng = random.Random(3)
    chain = make_unique_words(500, 1)
    boundary = make_unique_words(104, 2)
    long = make_unique_words(60_000, 3)
    texts = [
        apply_random_edits(
            make_unique_words(120, 4), rng.choice([0, 1, 1, 2, 2, 3, 5]), rng
        )
        for _ in range(200)
    ]
    texts += [apply_random_edits(make_unique_words(100, 5), 1, rng) for _ in range(25)]
    texts += [" ".join(chain[start : start + 104]) for start in range(0, 300, 8)]
    texts += [
        " ".join(boundary),
        " ".join(boundary[:89]).upper(),
        " ".join(boundary[16:]),
        " ".join(long),
        apply_random_edits(long, 500, rng),
    ]
    texts += [
        " ".join(long[:30_000]),
        "a b",
        "A\nB",
        "b a",
        "É",
        "é",
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    documents = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    documents += [
        *documents[:3],
        (None, texts[0]),
        (None, "nameless"),
        (None, None),
        (documents[0][0], "same id"),
    ]
    groups_df = near_duplicate_groups(
        make_df(spark, "documents", documents), SimilarityConfig(0.85)
    )
    assert_same_rows(
        collect_in_order(groups_df), brute_force_duplicate_groups(documents, 85)
    )


def test_large_sparse_group_is_mostly_connected_within_tiles(spark, monkeypatch):
    def close_tiles_spy(*args):
        counts.append((pairs_df := close_tiles(*args)).count())
        return pairs_df

    counts = []
    monkeypatch.setattr(near_dedup, "close_tiles", close_tiles_spy)
    words = make_unique_words(100, 1)
    rng = random.Random(1)
    docs_df = make_df(
        spark,
        "documents",
        [(doc_id, apply_random_edits(words, 1, rng)) for doc_id in range(6000)],
    )
    assert set(
        rows(near_duplicate_groups(docs_df, SimilarityConfig(0.85)), "component_id")
    ) == {(0,)}
    # The group spans seven tiles, so comparing all tile pairs would replicate each text to six other tiles.
    assert counts[0] < 6 * 6000 / 2


@pytest.mark.parametrize("broadcast_limit", [sizes.BROADCAST_LIMIT_BYTES, 0])
def test_deduplication_keeps_exactly_one_row_per_group(
    spark, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(sizes, "BROADCAST_LIMIT_BYTES", broadcast_limit)
    words = make_unique_words(200, 1)
    text = " ".join(words)
    near_dup = apply_random_edits(words, 1, random.Random(1))
    documents = [
        (5, near_dup, "a"),
        (2, text, "b"),
        (2, text, "b"),
        (None, text),
        (5, "other", "c"),
        (6, ""),
        (7, None),
    ]
    documents += [(None, "no id"), (None, "no id")]
    deduped_df = drop_near_duplicates(
        make_df(spark, "doc_id bigint, text string, key string", documents)
    )
    assert rows(deduped_df) == [
        (None, "no id", None),
        (2, text, "b"),
        (5, "other", "c"),
        (6, "", None),
        (7, None, None),
    ]


@pytest.mark.parametrize("similarity", [0, 0.01, 1.5])
def test_rejects_unsupported_similarity_thresholds(similarity):
    with pytest.raises(ValueError):
        Layout.for_similarity(similarity, 1e-6)


def test_report_matches_brute_force_on_sample_documents(spark, data_root):
    expected = brute_force_duplicate_groups(
        read_rows(data_root / "sf0.01", "documents"), 85
    )
    assert_same_rows(
        collect_in_order(queries.near_duplicates(spark, str(data_root / "sf0.01"))),
        expected,
    )
