"""Repetition-based document quality filters.

Word n-grams (n = 2 to 10) are compared by rolling hash within each text, and lines are compared by content. Thresholds
follow the repetition filters of Rae et al., "Scaling Language Models" (2021). No shuffle is required.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfspark.llm.batches import map_texts, with_fields
from shelfspark.llm.words import (
    RollingHash,
    HashedWords,
    window_coverage_mask,
    find_equal_runs,
    mix_hash64,
    find_word_bounds,
)

SYMBOLS = b"#*$%&|<>"
# The n-gram length used to compute ``n_repeat_words``.
REPEAT_WORDS = 3

_METRICS_SCHEMA = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, dup_line_chars bigint, "
    "n_repeat_words bigint, dup_ngram_chars map<int, bigint>"
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds a document must meet to be kept. Character fractions count only characters in words."""

    min_words: int = 50
    max_repeat_word_percent: int = 50
    max_symbols_per_word: float = 0.10
    # One or two repeated sentences are a large fraction of a short text but do not indicate low quality.
    tolerated_dup_chars: int = 200
    max_dup_line_share: float = 0.20
    # Keyed by n-gram length. Short n-grams repeat by chance in any long text, so their thresholds are higher.
    max_dup_ngram_shares: Mapping[int, float] = field(
        default_factory=lambda: {
            2: 0.60,
            3: 0.40,
            4: 0.25,
            5: 0.15,
            6: 0.14,
            7: 0.13,
            8: 0.12,
            9: 0.11,
            10: 0.10,
        }
    )


def measure_repetition(
    documents: DataFrame, lengths: Sequence[int], *, text_column: str = "text"
) -> DataFrame:
    """Add repetition metrics computed over each full text. All are 0 for a null or empty text.

    - ``n_words`` and ``word_chars``: the number of words and of code points in them.
    - ``n_symbols``: occurrences of the characters in ``SYMBOLS``.
    - ``n_dup_lines`` and ``dup_line_chars``: non-blank lines that duplicate an earlier line, and their word characters.
    - ``n_repeat_words``: words covered by a trigram that occurs more than once, including its first occurrence.
    - ``dup_ngram_chars``: for each n in ``lengths``, word characters covered by an n-gram that occurred earlier.
    """
    if min(lengths, default=1) < 1:
        raise ValueError("an n-gram needs at least one word")
    sorted_lengths = sorted({*lengths, REPEAT_WORDS})
    return with_fields(
        documents,
        map_texts(
            lambda texts: _compute_metrics(texts, sorted_lengths),
            _METRICS_SCHEMA,
            text_column,
        ),
    )


def judge_quality(
    documents: DataFrame,
    rules: QualityRules | None = None,
    *,
    text_column: str = "text",
) -> DataFrame:
    """Add the :func:`measure_repetition` metrics, ``failed_rules`` (rule names) and ``kept`` (true if none failed).

    Rows are evaluated independently, and empty input returns no rows. A null or empty text fails ``too_short``. Even a
    very long text is processed in one piece, using about 20 times its size in memory.
    """
    rules = rules or QualityRules()

    def exceeds_threshold(dup_chars: Column, max_share: float) -> Column:
        return dup_chars > F.greatest(
            max_share * F.col("word_chars"), F.lit(rules.tolerated_dup_chars)
        )

    n_words = F.col("n_words")
    failure_conditions = {
        "too_short": n_words < rules.min_words,
        "repeat_words": 100 * F.col("n_repeat_words")
        > rules.max_repeat_word_percent * n_words,
        "symbols": F.col("n_symbols") > rules.max_symbols_per_word * n_words,
        "dup_lines": exceeds_threshold(
            F.col("dup_line_chars"), rules.max_dup_line_share
        ),
    }
    for length, max_share in rules.max_dup_ngram_shares.items():
        failure_conditions[f"dup_{length}grams"] = exceeds_threshold(
            F.col("dup_ngram_chars")[length], max_share
        )
    failed_rules = F.array_compact(
        F.array(
            *(F.when(condition, name) for name, condition in failure_conditions.items())
        )
    )
    metrics_df = measure_repetition(
        documents, list(rules.max_dup_ngram_shares), text_column=text_column
    )
    return metrics_df.withColumn("failed_rules", failed_rules).withColumn(
        "kept", F.size("failed_rules") == 0
    )


def _compute_metrics(texts: Sequence[bytes], lengths: Sequence[int]) -> dict[str, Any]:
    words = HashedWords(texts)
    text_indices, _ = words.windows(1)
    word_lengths = _chars_per_word(b" ".join(texts))

    def sum_per_text(selection: np.ndarray | slice, weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            text_indices[selection], weights[selection], len(texts)
        ).astype(np.int64)

    duplicates = dict(zip(lengths, _duplicate_ngrams(words, text_indices, lengths)))
    ngram_chars = [
        sum_per_text(window_coverage_mask(starts, n, len(word_lengths)), word_lengths)
        for n, (_, starts) in duplicates.items()
    ]
    repeat_mask = window_coverage_mask(
        duplicates[REPEAT_WORDS][0], REPEAT_WORDS, len(word_lengths)
    )
    dup_lines = [_duplicate_lines(text) for text in texts]
    return {
        "n_words": words.counts,
        "word_chars": sum_per_text(slice(None), word_lengths),
        "n_symbols": [len(text) - len(text.translate(None, SYMBOLS)) for text in texts],
        "n_dup_lines": [len(lines) for lines in dup_lines],
        "dup_line_chars": [
            _chars_per_word(b" ".join(lines)).sum() if lines else 0
            for lines in dup_lines
        ],
        "n_repeat_words": sum_per_text(repeat_mask, repeat_mask),
        "dup_ngram_chars": pa.MapArray.from_arrays(
            np.arange(len(texts) + 1, dtype=np.int32) * len(lengths),
            np.tile(np.array(lengths, np.int32), len(texts)),
            np.column_stack(ngram_chars).ravel(),
        ),
    }


def _duplicate_ngrams(
    words: HashedWords, text_indices: np.ndarray, lengths: Sequence[int]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length, yield the start indices of n-grams repeated within a text, with and without first occurrences.

    ``lengths`` must be ascending. An n-gram can only repeat if its prefix does, so each pass checks only the matches
    from the previous one.
    """
    rolling_hash = RollingHash(words.hashes)
    salts = mix_hash64(np.arange(len(words.counts)))
    text_ends = words.firsts + words.counts
    starts = np.arange(len(text_indices))
    for length in lengths:
        starts = starts[starts + length <= text_ends[text_indices[starts]]]
        hashes = rolling_hash.of(starts, length) ^ salts[text_indices[starts]]
        order = np.argsort(hashes)
        _, counts = find_equal_runs(hashes[order])
        starts = starts[order[np.repeat(counts > 1, counts)]]
        counts = counts[counts > 1]
        first_occurrences = np.minimum.reduceat(starts, np.cumsum(counts) - counts)
        yield starts, starts[starts > np.repeat(first_occurrences, counts)]


def _chars_per_word(text: bytes) -> np.ndarray:
    data = np.frombuffer(text, np.uint8)
    starts, ends = find_word_bounds(data[data & 0xC0 != 0x80])
    return ends - starts


def _duplicate_lines(text: bytes) -> list[bytes]:
    seen, duplicates = set(), []
    for line in text.split(b"\n"):
        if line in seen and line.strip():
            duplicates.append(line)
        seen.add(line)
    return duplicates
