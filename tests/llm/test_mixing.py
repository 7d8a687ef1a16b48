"""Tests for source mixing: target allocation, sampling accuracy and shard distribution."""

import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import cycle

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shelfspark.llm import mixing, queries
from shelfspark.llm.mixing import MixConfig, mix_sources, allocate_by_weight
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_df,
    read_rows,
    split_words,
    write_table,
)
from tests.support import assert_same_rows, collect_in_order, rows


def reference_capped_allocation(sizes: dict, weights: dict, total: float) -> dict:
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        shares = {
            source: (total - sum(capped.values())) * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        over_cap = {
            source: 2 * sizes[source]
            for source, share in shares.items()
            if share > 2 * sizes[source]
        }
        if not over_cap:
            return capped | shares
        capped |= over_cap


@pytest.mark.parametrize("seed", range(20))
def test_excess_is_redistributed_by_weight(seed):
    rng = random.Random(seed)
    sizes = {source: rng.choice([0, 1, 10, 100, 1000]) for source in "abcdefg"}
    weights = dict(zip(sizes, cycle([3, 1, 2])))
    total = rng.choice([0.5, 1.5, 3]) * sum(sizes.values())
    expected = reference_capped_allocation(sizes, weights, total)
    assert allocate_by_weight(sizes, weights, Fraction(total), 2) == pytest.approx(
        expected
    )


def test_each_draw_is_assigned_to_one_shard_as_in_a_uniform_shuffle(spark, monkeypatch):
    monkeypatch.setattr(mixing, "BRANCHING", 16)
    quotas = pa.table({"whole": [6000, 2999, 0, 1000], "rest": [0.0, 5.0, 1.0, 0.0]})
    assignments = rows(mixing._assign_draws_to_shards(spark, quotas, 101, seed=1))
    assert [row[:2] for row in assignments] == [
        (source_index, draw)
        for source_index, count in enumerate([6000, 3000, 1, 1000])
        for draw in range(count)
    ]
    assert set(Counter(shard for *_, shard in assignments).values()) == {99, 100}
    first_source_counts = np.bincount(
        [shard for source_index, _, shard in assignments if source_index == 0]
    )
    assert first_source_counts.var() == pytest.approx(99 * 0.6 * 0.4, rel=0.4)


def test_shards_are_balanced_shuffled_and_independent_of_partitioning(
    spark, monkeypatch
):
    monkeypatch.setattr(mixing, "BRANCHING", 4)
    documents = [
        (i, "w " * (1 + i % 19), None, ["hot", "hot", "rare", None, "unwanted"][i % 5])
        for i in range(3000)
    ]
    docs_df = make_df(spark, "documents", documents)

    def run_mix(df, seed=0):
        config = MixConfig(
            {"hot": 1, "rare": 2, None: 1},
            1.0,
            3,
            seed,
            block_words=50,
            shard_words=5000,
        )
        mix = mix_sources(df, config)
        return (
            collect_in_order(
                mix.rows.select(
                    "doc_id", "source", "epoch", "shard", F.spark_partition_id()
                )
            ),
            mix.targets,
        )

    sampled_rows, targets = run_mix(docs_df)
    assert (
        sampled_rows
        == run_mix(docs_df.repartition(3, "text"))[0]
        != run_mix(docs_df, seed=1)[0]
    )
    assert len({(doc_id, epoch) for doc_id, _, epoch, *_ in sampled_rows}) == len(
        sampled_rows
    )
    n_words = Counter()
    sources_by_shard = defaultdict(list)
    for doc_id, source, _, shard, partition in sampled_rows:
        assert shard == partition
        n_words[source] += 1 + doc_id % 19
        sources_by_shard[shard].append(source)
    assert (
        all(
            abs(n_words[source] - target) <= 19 / 2
            for source, _, target in rows(targets)
        )
        and not n_words["unwanted"]
    )
    assert len(sources_by_shard) == 6
    for sources in sources_by_shard.values():
        assert len(sources) == pytest.approx(len(sampled_rows) / 6, rel=0.2)
        assert (
            sources.count("rare") / len(sources) == pytest.approx(0.5, abs=0.2)
            and len(set(sources[:40])) == 3
        )


def test_report_meets_per_source_word_targets(spark, data_root, tmp_path):
    edge_cases = [
        (doc_id, text, None, "é") for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ] + [(20, None, None, "empty")]
    edge_cases += [(7, "the same row", None, "Z")] * 50 + [
        (None, "no id " * n, None, None) for n in range(30)
    ]
    for data_dir in (
        str(data_root / "sf0.01"),
        write_table(tmp_path, "documents", edge_cases),
    ):
        doc_stats = [
            (doc_id, len(split_words(text)), source)
            for doc_id, text, _, source, _ in read_rows(data_dir, "documents")
        ]
        sources = sorted(
            {source for *_, source in doc_stats},
            key=lambda source: (source is None, source),
        )
        sizes = {
            name: sum(size for _, size, source in doc_stats if source == name)
            for name in sources
        }
        targets = reference_capped_allocation(
            sizes, dict(zip(sources, cycle([3, 1, 2]))), 1.5 * sum(sizes.values())
        )
        report = rows(queries.mixed_words(spark, data_dir))
        assert_same_rows(
            [(doc_id, size, source) for doc_id, size, *_, source in report], doc_stats
        )
        for name in sources:
            _, doc_sizes, totals, reported_targets, sampled_words, _ = zip(
                *(row for row in report if row[-1] == name)
            )
            assert set(totals) == {sizes[name]} and list(set(reported_targets)) == [
                pytest.approx(targets[name])
            ]
            assert abs(sum(sampled_words) - targets[name]) <= max(doc_sizes) / 2
            assert all(
                n_words in (0, size, 2 * size)
                for n_words, size in zip(sampled_words, doc_sizes)
            )
    assert rows(queries.mixed_words(spark, data_dir)) == report
