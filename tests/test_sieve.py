"""Tests comparing Bloom filter joins with plain joins."""

from unittest.mock import Mock

import pytest

from shelfspark.operators import sieve
from shelfspark.operators.sieve import bloom_filter_join
from shelfspark.storage import sizes
from tests.support import assert_same_rows, collect_in_order


@pytest.mark.parametrize("how", ["inner", "left_semi", "left_anti"])
@pytest.mark.parametrize(
    ("broadcast_limit", "words"),
    [(1 << 20, 8), (-1, 8), (-1, 1)],
    ids=["short", "long", "full"],
)
def test_matches_plain_join_for_any_lookup_size(
    spark, monkeypatch, broadcast_limit, words, how
):
    monkeypatch.setattr(sizes, "BROADCAST_LIMIT_BYTES", broadcast_limit)
    monkeypatch.setattr(sieve, "SIEVE_WORDS", words)
    df = spark.range(2000).selectExpr(
        "nullif(id div 2, 5) AS key", "id AS word", "'own' AS bits"
    )
    lookup_df = spark.range(0, 1100, 5).selectExpr(
        "nullif(id, 10) AS key", "-id AS found"
    )
    assert_same_rows(
        collect_in_order(bloom_filter_join(df, lookup_df, "key", how)),
        collect_in_order(df.join(lookup_df, "key", how)),
    )


@pytest.mark.parametrize("count", [0, 1000])
def test_few_false_positives_reach_the_shuffle(spark, monkeypatch, count):
    salted_join_spy = Mock(wraps=sieve.salted_join)
    monkeypatch.setattr(sieve, "salted_join", salted_join_spy)
    monkeypatch.setattr(sizes, "BROADCAST_LIMIT_BYTES", -1)
    monkeypatch.setattr(sieve, "SIEVE_WORDS", 256)
    unmatched_df = bloom_filter_join(
        spark.range(50_000).toDF("key"),
        spark.range(count).toDF("key"),
        "key",
        "left_anti",
    )
    assert unmatched_df.count() == 50_000 - count
    assert count <= salted_join_spy.call_args.args[0].count() < count + 0.02 * 50_000


def test_rejects_outer_join(spark):
    with pytest.raises(ValueError):
        bloom_filter_join(spark.range(1), spark.range(1), "id", "left")
