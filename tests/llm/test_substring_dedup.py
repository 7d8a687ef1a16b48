"""Tests for substring deduplication against a reference implementation that compares words directly."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfspark.llm import queries, substring_dedup
from shelfspark.llm.substring_dedup import remove_repeated_passages
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_matches_statement,
    make_df,
    make_unique_words,
    make_documents_df,
    split_words,
    write_table,
)
from tests.support import assert_same_rows, collect_in_order, rows


def reference_substring_dedup(documents: list[tuple], window: int) -> list[tuple]:
    def sliding_windows(text):
        words = split_words(text)
        return [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]

    min_doc_ids = {}
    for doc_id, text in documents:
        for passage in sliding_windows(text) if doc_id is not None else ():
            min_doc_ids[passage] = min(min_doc_ids.get(passage, doc_id), doc_id)
    result = []
    for doc_id, text in documents:
        starts = [
            start
            for start, passage in enumerate(sliding_windows(text))
            if doc_id is not None and min_doc_ids[passage] < doc_id
        ]
        removed = {start + offset for start in starts for offset in range(window)}
        result.append(
            (
                doc_id,
                len(removed),
                tuple(
                    word
                    for index, word in enumerate(split_words(text))
                    if index not in removed
                ),
            )
        )
    return result


@pytest.mark.parametrize(
    ("window", "bucket_bytes", "fan_out"),
    [(1, 1 << 22, 16_384), (5, 300, 16_384), (6, 200, 4)],
)
def test_matches_reference_for_any_bucket_size_and_fan_out(
    spark, monkeypatch, window, bucket_bytes, fan_out
):
    monkeypatch.setattr(substring_dedup, "BUCKET_BYTES", bucket_bytes)
    monkeypatch.setattr(substring_dedup, "MAX_FAN_OUT", fan_out)
    rng = random.Random(window)
    ids = [None, -(2**63), 2**63 - 1, *range(-20, 40)]
    texts = [
        " ".join(rng.choices(["a", "A", "é", "bb"], k=rng.randrange(60)))
        for _ in range(120)
    ]
    documents = [
        (rng.choice(ids), text) for text in [*texts, *texts[:10], *EDGE_CASE_TEXTS[:-1]]
    ]
    documents += documents[:5]
    actual = collect_in_order(
        remove_repeated_passages(make_df(spark, "documents", documents), window),
        "doc_id",
        "n_removed",
        "kept_text",
    )
    assert_same_rows(
        [(doc_id, count, tuple(split_words(text))) for doc_id, count, text in actual],
        reference_substring_dedup(documents, window),
    )


def test_merges_windows_into_maximal_intervals_and_preserves_remaining_whitespace(
    spark,
):
    texts = [
        "a b c d",
        "e f g",
        " x\ta b c d e f g y\n\nz  b c d\n",
        "p p p p p",
        None,
        "d e f",
    ]
    assert rows(
        remove_repeated_passages(make_documents_df(spark, texts), 3),
        "doc_id",
        "n_words",
        "removed",
        "kept_text",
    ) == [
        (0, 4, [], "a b c d"),
        (1, 3, [], "e f g"),
        (2, 13, [dict(start=1, end=8), dict(start=10, end=13)], " x\ty\n\nz"),
        (3, 5, [], "p p p p p"),
        (4, 0, [], None),
        (5, 3, [dict(start=0, end=3)], ""),
    ]


def test_removes_duplicate_suffix_of_long_text_only_if_it_fills_a_window(spark):
    long_words = make_unique_words(400_000, 1)
    texts = [
        " ".join(words)
        for words in (
            long_words,
            ["new", *long_words[-50:]],
            ["new", *long_words[-49:]],
            long_words,
        )
    ]
    actual = rows(
        remove_repeated_passages(make_documents_df(spark, texts)), "doc_id", "n_removed"
    )
    assert actual == [(0, 0), (1, 50), (2, 0), (3, 400_000)]


def test_passage_shared_by_all_documents_does_not_skew_buckets():
    ids = np.arange(3000)
    windows = substring_dedup._hash_windows(ids, [b"the same three"] * len(ids), 3, 30)
    packed = substring_dedup._pack_windows(
        substring_dedup._mark_duplicate_windows(windows), 30, 1
    )
    sizes = [len(hashes) // 8 for hashes in packed["hashes"].to_pylist()]
    assert sum(sizes) == 3000 and max(sizes) < 150


def test_duplicate_rows_are_collapsed_before_shuffle():
    windows = substring_dedup._hash_windows(
        np.array([1, *[2] * 3000]), [b"a a a a a a"] * 3001, 3, 30
    )
    marked = substring_dedup._mark_duplicate_windows(windows)
    assert (marked.ids.tolist(), marked.repeated.tolist()) == ([1, 2], [False, True])


def test_supports_custom_id_and_text_columns(spark):
    documents_df = (
        make_documents_df(spark, ["a b", "a b c"])
        .toDF("id", "hash")
        .withColumn("text", F.lit(7))
    )
    deduped_df = remove_repeated_passages(
        documents_df, 2, id_column="id", text_column="hash"
    )
    assert rows(deduped_df, "id", "text", "kept_text") == [(0, 7, "a b"), (1, 7, "c")]


def test_report_matches_reference_sql(spark, data_root, tmp_path):
    passage = "\n".join(make_unique_words(60, 2))
    edge_cases = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, passage),
        (20, passage),
        (21, f"\f a  b {passage}\tc "),
        (None, passage),
    ]
    for data_dir in (
        str(data_root / "sf0.01"),
        write_table(tmp_path, "documents", edge_cases),
    ):
        assert_matches_statement(
            queries.repeated_passages(spark, data_dir), "repeated_passages", data_dir
        )
