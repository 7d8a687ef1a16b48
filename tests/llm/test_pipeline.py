"""Tests for each stage of the document-to-token pipeline, using injected test cases."""

from collections import Counter
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from shelfspark.storage import files
from shelfspark.storage.scratch import materialise
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_df,
    make_unique_words,
    read_rows,
    split_words,
    write_table,
)
from tests.support import rows, values


def test_each_stage_handles_injected_cases_and_preserves_clean_documents(
    spark, data_root
):
    sample = read_rows(data_root / "sf0.001", "documents")
    words = [
        word
        for _, text, language, *_ in sample
        if language == "en"
        for word in split_words(text)
    ]
    words = list(dict.fromkeys(words))
    clean = [
        (i, " ".join(words[i * 200 : i * 200 + 200]), "en", f"source {i % 3}", -1)
        for i in range(30)
    ]
    passage = split_words(clean[1][1])[20:80]
    unique_words = words[7000:7100]
    injected = [
        (100, clean[0][1], "en", None),
        (101, clean[0][1] + " more", None, None),
        (102, " ".join(unique_words + passage), None, None),
        (103, " ".join(passage), "en", None),
        (104, "Река поднялась ночью и к утру дошла до ступеней старой мельницы."),
        clean[2],
        *((200 + i, text) for i, text in enumerate(EDGE_CASE_TEXTS[:4])),
        (),
    ]
    extra_cols = ["score", "kept_text", "n_removed", "row", "epoch", "shard"]
    docs_df = make_df(spark, "documents", clean + injected).withColumns(
        {name: F.lit("mine") for name in extra_cols}
    )
    outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        result = materialise(stage(spark, docs_df, ""), name)
        assert name == "bpe" or (
            result.dtypes == docs_df.dtypes
            and set(rows(result, *extra_cols)) == {("mine",) * len(extra_cols)}
        )
        docs_df = outputs[name] = result

    assert values(outputs["language_id"], "doc_id") == sorted(
        [*range(30), 2, 100, 101, 102, 103]
    )
    assert values(outputs["near_dedup"], "doc_id") == [*range(30), 102, 103]
    assert rows(outputs["substring_dedup"].drop(*extra_cols)) == [
        *clean,
        (102, " ".join(unique_words), None, None, len(" ".join(unique_words))),
    ]
    mixed_rows = rows(outputs["mixing"])
    assert (
        set(mixed_rows) <= set(rows(outputs["substring_dedup"]))
        and max(Counter(mixed_rows).values()) == 2
    )
    assert (
        abs(sum(len(split_words(row[1])) for row in mixed_rows) - 1.5 * 6100) <= 4 * 100
    )
    assert values(outputs["bpe"], "doc_id") == values(outputs["mixing"], "doc_id")
    assert (
        outputs["bpe"]
        .filter("NOT round_trips OR n_tokens <> size(token_ids) OR n_tokens < 100")
        .isEmpty()
    )


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("language_id", [4, 5, 5, 6]),
        ("near_dedup", [None, 1, 2, 3, 4, 5]),
        ("substring_dedup", [None, 1, 2, 3, 4, 5, 5]),
        ("mixing", None),
        ("bpe", [None, 1, 2, 3, 4, 5, 5, 6]),
    ],
)
def test_each_stage_handles_null_empty_long_and_duplicate_rows_in_isolation(
    spark, name, kept
):
    long_text = " ".join(make_unique_words(100_000, 1))
    short_text = " ".join(make_unique_words(60, 2))
    texts = {
        None: None,
        1: None,
        2: "",
        3: " \n",
        4: long_text,
        5: short_text,
        6: long_text,
    }
    documents = [(doc_id, texts[doc_id], "en", "web", None) for doc_id in [*texts, 5]]
    result = dict(corpus_pipeline.STAGES)[name](
        spark, make_df(spark, "documents", documents), ""
    )
    actual = rows(result)
    if name == "mixing":
        assert sum(text == long_text for _, text, *_ in actual) == 3
    else:
        assert [doc_id for doc_id, *_ in actual] == kept
    assert (
        all(row[-1] for row in actual)
        if name == "bpe"
        else set(actual) <= set(documents)
    )


def test_empty_input_returns_no_rows_and_cleans_up_intermediate_files(
    spark, tmp_path, monkeypatch
):
    stages = [(name, Mock(wraps=stage)) for name, stage in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    assert corpus_pipeline.run(spark, write_table(tmp_path, "documents", [])).isEmpty()
    assert [
        files.exists(spark, stage.call_args.args[1].inputFiles()[0])
        for _, stage in stages
    ] == [True, *[False] * 4]
