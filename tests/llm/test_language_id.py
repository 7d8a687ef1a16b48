"""Tests for language identification: exact code lengths and accuracy on held-out documents."""

import base64
import math
import random
import zlib
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from shelfspark.llm import language_id, queries
from shelfspark.llm.language_id import (
    identify_languages,
    filter_by_language,
    train_language_model,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_df,
    make_documents_df,
    read_rows,
    write_table,
)
from tests.support import rows, values

TRAINING_SAMPLES = [
    (1, "the cat sat on the mat and then the other cat came", "en"),
    (2, "a", "en"),
    (3, "die Katze saß auf der Matte und dann kam die andere", "de"),
    (3, "die Katze saß auf der Matte und dann kam die andere", "de"),
    (4, None, "fr"),
    (5, "", "es"),
    (6, "sans étiquette", None),
]


def reference_code_length(samples: list[bytes], text: bytes, order: int) -> float:
    context_counts = defaultdict(Counter)
    for sample in samples:
        for pos, byte in enumerate(sample):
            for length in range(min(order, pos) + 1):
                context_counts[sample[pos - length : pos]][byte] += 1
    bits = 0.0
    for pos, byte in enumerate(text):
        excluded = set()
        for length in range(min(order, pos), -1, -1):
            counts = {
                sym: n
                for sym, n in context_counts[text[pos - length : pos]].items()
                if sym not in excluded
            }
            if counts:
                bits -= math.log2(
                    counts.get(byte, len(counts)) / (sum(counts.values()) + len(counts))
                )
            if byte in counts:
                break
            excluded.update(counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(make_df(spark, "documents", TRAINING_SAMPLES))


@pytest.mark.parametrize("order", [0, 3, 6])
def test_code_lengths_match_reference(spark, monkeypatch, order):
    monkeypatch.setattr(language_id, "COUNTS_PER_TASK", 5)
    trained_model = train_language_model(
        make_df(spark, "documents", TRAINING_SAMPLES).coalesce(1), order
    )
    texts = [
        text.encode()
        for text in (
            "then the mat",
            "",
            "a",
            "die Maße",
            "\0\0 中",
            "the Katze sat auf",
            "",
        )
    ]
    assert list(trained_model.trees) == ["de", "en"]
    for language, actual in zip(trained_model.trees, trained_model.code_lengths(texts)):
        samples = [
            text.encode()
            for _, text, label in set(TRAINING_SAMPLES)
            if label == language
        ]
        assert actual == pytest.approx(
            [reference_code_length(samples, text, order) for text in texts]
        )


def test_training_uses_all_ngrams_of_a_sample_determined_only_by_seed(spark):
    texts = [
        f"text number {number} of {number * number}".encode() for number in range(8)
    ]
    docs_df = make_df(
        spark,
        "documents",
        [(1, text.decode(), "en") for text in [*texts, *[texts[0]] * 20]],
    )

    def infer_samples(df, seed: int) -> list[tuple]:
        (actual,) = train_language_model(
            df, texts_per_language=3, seed=seed
        ).code_lengths(texts)
        costs = {
            subset: [reference_code_length(subset, text, 3) for text in texts]
            for subset in combinations(texts, 3)
        }
        return [
            subset
            for subset, expected in costs.items()
            if actual == pytest.approx(expected)
        ]

    baseline = infer_samples(docs_df.coalesce(1), 1)
    assert len(baseline) == 1 and baseline == infer_samples(
        docs_df.repartition(5), 1
    ) != infer_samples(docs_df, 2)


def test_next_byte_probabilities_sum_to_one(model):
    for context in (b"", b"t", b"on the", b"die ", b"\xff\x00z"):
        bits = model.code_lengths(
            [context + bytes([byte]) for byte in range(256)]
        ) - model.code_lengths([context])
        assert np.exp2(-bits).sum(axis=1) == pytest.approx(1)


def test_texts_without_letters_are_undetermined(spark, model):
    actual = rows(
        identify_languages(make_documents_df(spark, EDGE_CASE_TEXTS), model),
        "doc_id",
        "lang_pred",
        "score",
        "bits_per_byte",
    )
    assert [row[1:] for row in actual[:4]] == [("und", 0.0, None)] * 4
    assert all(
        language in ("de", "en") and 0.5 <= score <= 1
        for _, language, score, _ in actual[4:]
    )


def test_prediction_uses_full_text(spark, model):
    text = "the cat sat on the mat " * 20_000 + "die Katze saß auf der Matte " * 60_000
    assert values(
        identify_languages(make_documents_df(spark, [text]), model), "lang_pred"
    ) == ["de"]


def test_tied_predictions_resolve_alphabetically_and_are_filtered_out(spark):
    docs_df = make_df(spark, "documents", [(1, "same", "nb"), (2, "same", "da")])
    tied_model = train_language_model(docs_df)
    assert (
        rows(identify_languages(docs_df, tied_model), "lang_pred", "score")
        == [("da", 0.5)] * 2
    )
    assert filter_by_language(docs_df, tied_model).isEmpty()


def test_filter_keeps_only_requested_languages(spark, model):
    docs_df = make_documents_df(
        spark, ["the other cat", "die andere Katze", "123", None]
    )
    assert values(filter_by_language(docs_df, model), "doc_id") == [0, 1]
    assert rows(filter_by_language(docs_df, model, languages=["de", "und"])) == [
        (1, "die andere Katze")
    ]


def test_model_trained_without_labels_predicts_undetermined(spark):
    docs_df = make_df(spark, "documents", [(1, "no label")])
    assert rows(
        identify_languages(docs_df, train_language_model(docs_df)), "lang_pred", "score"
    ) == [("und", 0.0)]


def test_rejects_oversized_model(spark, monkeypatch):
    monkeypatch.setattr(language_id, "MAX_MODEL_GRAMS", 10)
    with pytest.raises(ValueError, match="texts_per_language"):
        train_language_model(make_df(spark, "documents", TRAINING_SAMPLES))


def test_held_out_documents_are_identified_without_label_leakage(
    spark, data_root, tmp_path
):
    documents = read_rows(data_root / "sf0.01", "documents")
    true_labels = {
        doc_id: language
        for doc_id, _, language, *_ in documents
        if zlib.crc32(str(doc_id).encode()) % 5 == 0
    }
    mislabelled = [
        (doc_id, text, "xx" if doc_id in true_labels else language)
        for doc_id, text, language, *_ in documents
    ]
    report = queries.predicted_languages(
        spark, write_table(tmp_path, "documents", [*mislabelled, (None, "a", "yy")])
    )
    predicted = dict(rows(report.filter("held_out"), "doc_id", "lang_pred"))
    assert predicted.keys() == true_labels.keys() and set(
        values(report, "lang_pred")
    ) == set(true_labels.values())
    assert sum(
        predicted[doc_id] == true_labels[doc_id] for doc_id in true_labels
    ) >= 0.99 * len(true_labels)


def test_filter_drops_unknown_languages_and_keeps_clean_held_out_texts(
    spark, data_root
):
    documents = read_rows(data_root / "sf0.01", "documents")
    trained_model = train_language_model(make_df(spark, "documents", documents[::2]))
    low_quality_ids = {
        doc_id
        for doc_id, quality, _ in read_rows(data_root / "sf0.01", "labels")
        if not quality
    }
    clean = [row[:2] for row in documents[1::2] if row[0] not in low_quality_ids]
    unknown_texts = [
        "Река поднялась ночью и к утру дошла до ступеней старой мельницы.",
        "河水在夜里上涨，到了早晨已经漫到老磨坊的台阶。",
        "Joki nousi yöllä, ja aamuun mennessä se oli yltänyt vanhan myllyn portaille.",
        base64.b64encode(random.Random(1).randbytes(90)).decode(),
    ]
    retained_ids = values(
        filter_by_language(
            make_df(spark, "documents", [*clean, *enumerate(unknown_texts, -9)]),
            trained_model,
        ),
        "doc_id",
    )
    assert min(retained_ids) >= 0 and len(retained_ids) >= 0.99 * len(clean)
