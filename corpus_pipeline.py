"""Five-stage pipeline that turns raw documents into shuffled, tokenised training data.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last
preserve the input columns. Each result is checkpointed as Parquet in the shared folder, so losing an executor never
recomputes an earlier stage. Every stage returns empty output for empty input, and very long texts are processed
without truncation.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.llm.bpe import encode_texts
from shelfspark.llm.language_id import filter_by_language, train_language_model
from shelfspark.llm.mixing import mix_sources
from shelfspark.llm.near_dedup import SimilarityConfig, drop_near_duplicates
from shelfspark.llm.queries import DEFAULT_MIX, read_table, load_default_vocabulary
from shelfspark.llm.substring_dedup import remove_repeated_passages
from shelfspark.storage.files import working_folder
from shelfspark.storage.scratch import materialise, get_shared_folder

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on the labelled documents and keep the documents it classifies confidently.

    Null texts, texts with no letters and texts in other languages are dropped; duplicate rows are kept or dropped
    together. Unlabelled documents can pass the filter, but the result is empty if no document has a label.
    """
    return filter_by_language(docs, train_language_model(docs), min_score=0.65)


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop duplicate rows and near-duplicates, keeping the lowest id per cluster. Texts with no words are all kept."""
    return drop_near_duplicates(docs, SimilarityConfig(similarity=0.8, shingle_words=5))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50 or more words that also occur in a document with a lower id, and update ``n_chars``.

    Documents with all words removed are dropped. Those with none removed, including null texts, are unchanged.
    """
    deduped = remove_repeated_passages(
        _with_row_struct(docs, "doc_id", "text"), window=50
    )
    df = deduped.filter("n_removed = 0 OR n_removed < n_words")
    row = F.col("row").withField("text", F.col("kept_text"))
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars",
            F.when(F.col("n_removed") > 0, F.length("kept_text")).otherwise(
                row["n_chars"]
            ),
        )
    return df.select(row.alias("row")).select("row.*")


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample 1.5 times the input word count, cycling the weights 3, 1, 2 over the sources (null source last).

    Rows are returned in shuffled shards. A document is sampled at most twice, with an identical row each time.
    """
    return mix_sources(
        _with_row_struct(docs, "doc_id", "text", "source"), DEFAULT_MIX
    ).rows.select("row.*")


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``token_ids``, ``n_tokens`` and a decoding round-trip flag per row. Null text is treated as empty."""
    return encode_texts(docs, load_default_vocabulary(), round_trip=True).select(
        "doc_id",
        "lang",
        "source",
        "token_ids",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("round_trips"),
    )


STAGES: list[tuple[str, Stage]] = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("mixing", mix_to_weights),
    ("bpe", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the training data from the ``documents`` table in ``sf_dir``. Intermediate outputs are cleaned up."""
    docs, (*earlier_stages, (last_name, last_stage)) = (
        read_table(spark, sf_dir, "documents"),
        STAGES,
    )
    with working_folder(spark, get_shared_folder(spark)) as folder:
        for name, stage in earlier_stages:
            stage_output = stage(spark, docs, sf_dir)
            stage_output.write.parquet(f"{folder}/{name}")
            docs = spark.read.schema(stage_output.schema).parquet(f"{folder}/{name}")
        return materialise(last_stage(spark, docs, sf_dir), last_name)


def _with_row_struct(docs: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` plus a ``row`` struct of the full row, so operators cannot overwrite the original columns."""
    return docs.select(*columns, F.struct("*").alias("row"))
