"""Tests for repetition metrics against a reference implementation that compares words directly."""

import random
from collections import Counter

import pytest

from shelfspark.llm import queries
from shelfspark.llm.repetition import QualityRules, judge_quality, measure_repetition
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_matches_statement,
    make_unique_words,
    make_documents_df,
    read_rows,
    split_words,
    write_table,
)
from tests.support import rows


def count_repeated_ngram_chars(text: str | None, length: int) -> int:
    words = split_words(text)
    seen = set()
    repeated_positions = set()
    for start in range(len(words) - length + 1):
        if (ngram := tuple(words[start : start + length])) in seen:
            repeated_positions.update(range(start, start + length))
        seen.add(ngram)
    return sum(len(words[pos]) for pos in repeated_positions)


def reference_repetition_row(text: str | None) -> tuple:
    """Compute the expected report row for a text, up to and including the ``kept`` column."""
    words = split_words(text)
    lines = (text or "").split("\n")
    rules = QualityRules()
    n_chars, n_symbols = sum(map(len, words)), sum(
        character in "#*$%&|<>" for character in text or ""
    )
    repeated_lines = [
        line
        for pos, line in enumerate(lines)
        if split_words(line) and line in lines[:pos]
    ]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeated = len(
        {
            start + i
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for i in range(3)
        }
    )
    base_failed = len(words) < 50 or 100 * n_repeated > 50 * len(words)
    limits = [
        (count_repeated_ngram_chars(text, length), share)
        for length, share in rules.max_dup_ngram_shares.items()
    ]
    limits.append(
        (len("".join(split_words(" ".join(repeated_lines)))), rules.max_dup_line_share)
    )
    within_limits = all(
        dup_chars <= max(share * n_chars, rules.tolerated_dup_chars)
        for dup_chars, share in limits
    )
    kept = (
        within_limits
        and not base_failed
        and n_symbols <= rules.max_symbols_per_word * len(words)
    )
    return (
        len(words),
        n_chars,
        n_symbols,
        len(repeated_lines),
        n_repeated,
        base_failed,
        kept,
    )


def make_repetitive_texts() -> list[str | None]:
    rng = random.Random(5)
    texts = [
        "".join(rng.choices(["a ", "éé ", "#$ ", "a\n", "\n"], k=rng.randrange(150)))
        for _ in range(60)
    ]
    return [*texts, *EDGE_CASE_TEXTS, *texts[:3], "a b", "a b a", "b a b"]


def test_duplicate_ngram_coverage_is_measured_per_document(spark):
    texts = make_repetitive_texts()
    lengths = [1, 2, 3, 5, 9]
    actual = rows(
        measure_repetition(make_documents_df(spark, texts).coalesce(1), lengths),
        "doc_id",
        "dup_ngram_chars",
    )
    assert actual == [
        (doc_id, [(n, count_repeated_ngram_chars(text, n)) for n in lengths])
        for doc_id, text in enumerate(texts)
    ]


def test_report_matches_reference(spark, data_root, tmp_path):
    texts = [
        *make_repetitive_texts(),
        *(text for _, text, *_ in read_rows(data_root / "sf0.001", "documents")),
    ]
    report = queries.document_quality(
        spark, write_table(tmp_path, "documents", enumerate(texts))
    )
    assert rows(report.drop("failed_rules")) == [
        (doc_id, *reference_repetition_row(text)) for doc_id, text in enumerate(texts)
    ]


def test_each_quality_issue_fails_only_the_corresponding_rule(spark):
    words = make_unique_words(200_000, 1)
    texts = [
        " ".join(words[:50]),
        " ".join(words[:49]),
        "\n".join(line for word in words[:100] for line in (word, "advertisement")),
        " ".join(words + words[:22_500]),
        None,
        " | ".join(words[:50]),
        " ".join(words[:60] + words[:12]),
    ]
    assert rows(
        judge_quality(make_documents_df(spark, texts)), "doc_id", "failed_rules", "kept"
    ) == [
        (0, [], True),
        (1, ["too_short"], False),
        (2, ["dup_lines"], False),
        (3, ["dup_10grams"], False),
        (4, ["too_short"], False),
        (5, ["symbols"], False),
        (6, [], True),
    ]


@pytest.mark.parametrize(
    "size", ["sf0.1", "sf0.01"], ids=["used to set the limits", "held out"]
)
def test_quality_predictions_match_labels_for_documents_meeting_min_length(
    spark, data_root, size
):
    labels = {
        doc_id: bool(quality)
        for doc_id, quality, _ in read_rows(data_root / size, "labels")
    }
    predictions = rows(
        queries.document_quality(spark, str(data_root / size)).filter("n_words >= 50"),
        "doc_id",
        "kept",
    )
    for label in (True, False):
        matches = [
            kept == label for doc_id, kept in predictions if labels.get(doc_id) == label
        ]
        assert sum(matches) >= 0.99 * len(matches)


def test_report_matches_reference_sql(spark, data_root, tmp_path):
    for data_dir in (
        str(data_root / "sf0.01"),
        write_table(
            tmp_path, "documents", [(1, text) for text in make_repetitive_texts()]
        ),
    ):
        report = queries.document_quality(spark, data_dir)
        assert_matches_statement(report, "repetition_counts", data_dir)
        assert report.filter("base_failed AND kept").isEmpty()
