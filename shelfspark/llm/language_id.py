"""Compression-based language identification: predict the language whose model compresses a text best.

Spark counts byte n-grams over a seeded sample of the labelled texts. All counts go into one immutable context tree per
language, and each full text is scored by its exact code length under each tree.
"""

from collections.abc import Collection, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfspark.llm.batches import (
    map_batches,
    map_texts,
    text_blocks,
    utf8,
    with_fields,
)
from shelfspark.llm.context_tree import MAX_ORDER, ContextTree, longest_ngrams
from shelfspark.operators.tables import summarise, unique_column_name
from shelfspark.storage.scratch import materialise
from shelfspark.storage.sizes import broadcast_if_small

UNDETERMINED = "und"
# Maximum number of n-grams sent to executors across all languages, at up to 48 bytes each.
MAX_MODEL_GRAMS = 10_000_000
# Resolution of the hash bands used for sampling. It brings the sample within about 1% of its target size.
BANDS_PER_DOUBLING = 64
# Tolerance in bits for the ``familiar`` check, so that short texts with a few unusual words are not rejected.
SPARE_BITS = 128
# Maximum number of counts a task pre-aggregates before flushing them to the shuffle.
COUNTS_PER_TASK = 1_000_000

_PREDICTION_SCHEMA = (
    "lang_pred string, score double, bits_per_byte double, familiar boolean"
)


@dataclass(frozen=True)
class LanguageModel:
    """One immutable context tree per language, all of the same order."""

    order: int
    trees: Mapping[str, ContextTree]

    def code_lengths(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return each text's code length in bits, with one row per language in the order of ``trees``."""
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        starts = (np.cumsum(lengths) - lengths)[lengths > 0]
        # A batch has far fewer distinct n-grams than bytes, so score each distinct n-gram only once.
        ngrams = pa.array(longest_ngrams(texts, self.order)).dictionary_encode()
        unique_ngrams = ngrams.dictionary.to_numpy()
        indices = ngrams.indices.to_numpy().astype(np.intp)
        bits = np.zeros((len(self.trees), len(texts)))
        for row, tree in zip(bits, self.trees.values()):
            row[lengths > 0] = np.add.reduceat(
                tree.code_lengths(unique_ngrams)[indices], starts
            )
        return bits


def train_language_model(
    labelled: DataFrame,
    order: int = 3,
    texts_per_language: int = 5000,
    *,
    seed: int = 0,
    text_column: str = "text",
    language_column: str = "lang",
) -> LanguageModel:
    """Train a model on full labelled texts by counting the bytes that follow each context of up to ``order`` bytes.

    Each language is trained on at most ``texts_per_language`` distinct texts, those with the smallest seeded hash, so
    the sample is independent of partitioning. No n-grams are pruned. Rows with a null language or a null or empty text
    are ignored, duplicate texts count once, and empty input produces a model with no languages.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"the order must be between 0 and {MAX_ORDER}")
    texts = labelled.select(
        F.col(language_column).cast("string").alias("language"),
        utf8(text_column).alias("text"),
    )
    sample = _sample_per_language(
        texts.filter("language IS NOT NULL AND length(text) > 0"),
        texts_per_language,
        seed,
    )
    partial_counts = map_batches(
        sample,
        lambda batches: _count_ngrams(batches, order),
        "language string, gram long, n long",
    )
    longest_counts = partial_counts.groupBy("language", "gram").agg(
        F.sum("n").alias("n")
    )
    length_markers = F.lit([1 << 8 * length for length in range(1, order + 2)]).cast(
        "array<bigint>"
    )
    suffixes = longest_counts.withColumn("lead", F.explode(length_markers)).filter(
        "gram >= lead"
    )
    counts = suffixes.groupBy("language", F.expr("gram % lead + lead AS gram")).agg(
        F.sum("n").alias("n")
    )
    collected = counts.limit(MAX_MODEL_GRAMS + 1).toArrow()
    if len(collected) > MAX_MODEL_GRAMS:
        raise ValueError(
            f"the model would hold over {MAX_MODEL_GRAMS} grams; lower the order or texts_per_language"
        )
    trees = {}
    for language in sorted(collected["language"].unique().to_pylist()):
        language_counts = collected.filter(pc.equal(collected["language"], language))
        trees[language] = ContextTree(
            language_counts["gram"].to_numpy(), language_counts["n"].to_numpy(), order
        )
    return LanguageModel(order, trees)


def identify_languages(
    documents: DataFrame, model: LanguageModel, *, text_column: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` (the language with the shortest code length), ``score``, ``bits_per_byte`` and ``familiar``.

    The score is the posterior probability under a uniform prior over the trained languages, so it can be high for a
    text in none of them. ``familiar`` is false for such a text: the predicted language's contexts do not help compress
    it, so its code length exceeds that language's order-0 entropy baseline.

    Ties are broken by language name, ascending. A text that is null or has no letters gets ``und``, score 0 and null
    ``bits_per_byte``, as does every text if the model is empty. The row count is preserved, including for empty input.
    Long texts are not truncated and take about 30 times their size in memory.
    """
    return with_fields(documents, _prediction_column(model, text_column))


def filter_by_language(
    documents: DataFrame,
    model: LanguageModel,
    min_score: float = 0.65,
    languages: Collection[str] | None = None,
    *,
    text_column: str = "text",
) -> DataFrame:
    """Keep documents predicted as one of ``languages`` (default: any trained language), without changing the schema.

    The prediction must also be ``familiar`` and score at least ``min_score``.
    """
    pred_col = unique_column_name(documents, "prediction")
    allowed = sorted(
        set(model.trees if languages is None else languages) - {UNDETERMINED}
    )
    condition = (
        F.col(pred_col)["lang_pred"].isin(allowed)
        & (F.col(pred_col)["score"] >= min_score)
        & F.col(pred_col)["familiar"]
    )
    return (
        documents.withColumn(pred_col, _prediction_column(model, text_column))
        .filter(condition)
        .drop(pred_col)
    )


def _sample_per_language(texts: DataFrame, count: int, seed: int) -> DataFrame:
    """Sample up to ``count`` distinct texts per language by smallest hash. Only the sampled texts are shuffled.

    Hashes are counted in a few thousand narrow bands, so no task has to sort all of a language's rows.
    """
    band = (
        f"floor({BANDS_PER_DOUBLING} * log2(shiftrightunsigned(draw, 2) + 1)) AS band"
    )
    hashed = texts.selectExpr("*", f"xxhash64({seed:d}L, text) AS draw").selectExpr(
        "*", band
    )
    band_counts = summarise(hashed, "language", "band", texts="count(DISTINCT draw)")
    cum_counts = band_counts.selectExpr(
        "*", "sum(texts) OVER (PARTITION BY language ORDER BY band) AS drawn"
    )
    cutoffs = materialise(
        summarise(
            cum_counts.filter(f"drawn <= {count:d}"), "language", last="max(band)"
        ),
        "sample-limits",
    )
    return (
        hashed.join(broadcast_if_small(cutoffs), "language")
        .filter("band <= last")
        .select(texts.columns)
        .distinct()
    )


def _prediction_column(model: LanguageModel, text_column: str) -> Column:
    text_with_letters = F.when(F.col(text_column).rlike(r"\p{L}"), F.col(text_column))
    return map_texts(
        lambda texts: _predict(model, texts), _PREDICTION_SCHEMA, text_with_letters
    )


def _predict(model: LanguageModel, texts: Sequence[bytes]) -> dict[str, Any]:
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    is_undetermined = (lengths == 0) | (not model.trees)
    bits = model.code_lengths(texts) if model.trees else np.zeros((1, len(texts)))
    min_bits = bits.min(axis=0)
    languages = np.array([*model.trees, UNDETERMINED], object)
    entropies = np.array([*(tree.byte_entropy() for tree in model.trees.values()), 0])
    best_indices = np.where(is_undetermined, -1, bits.argmin(axis=0))
    return {
        "lang_pred": languages[best_indices],
        "score": np.where(
            is_undetermined, 0.0, 1 / np.exp2(min_bits - bits).sum(axis=0)
        ),
        "bits_per_byte": pa.array(
            min_bits / np.maximum(lengths, 1), mask=is_undetermined
        ),
        "familiar": ~is_undetermined
        & (min_bits <= entropies[best_indices] * lengths + SPARE_BITS),
    }


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    """Yield per-language counts of the longest n-grams, pre-aggregated within the task up to ``COUNTS_PER_TASK``."""
    totals: dict[str, pa.Table] = {}

    def flush() -> Iterator[pa.RecordBatch]:
        while totals:
            language, counts = totals.popitem()
            yield from counts.add_column(
                0, "language", pa.repeat(language, len(counts))
            ).to_batches()

    for batch in batches:
        for language in batch["language"].unique().to_pylist():
            for _, texts in text_blocks(
                batch["text"].filter(pc.equal(batch["language"], language))
            ):
                counts = pa.table(
                    list(np.unique(longest_ngrams(texts, order), return_counts=True)),
                    ["gram", "n"],
                )
                if language in totals:
                    grouped = pa.concat_tables([totals[language], counts]).group_by(
                        "gram", use_threads=False
                    )
                    counts = grouped.aggregate([("n", "sum")]).rename_columns(
                        ["gram", "n"]
                    )
                totals[language] = counts
                if sum(map(len, totals.values())) > COUNTS_PER_TASK:
                    yield from flush()
    yield from flush()
