"""Queries that run each operator on a full table in a folder with standard parameters and return a compact report."""

import os
from dataclasses import replace
from itertools import cycle
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.llm.bpe import encode_texts, load_vocabulary
from shelfspark.llm.bpe_streams import Vocabulary
from shelfspark.llm.clustering import cluster_vectors
from shelfspark.llm.html_text import extract_main_text
from shelfspark.llm.language_id import identify_languages, train_language_model
from shelfspark.llm.licenses import scan_licenses
from shelfspark.llm.mixing import MixConfig, mix_sources, word_count
from shelfspark.llm.near_dedup import SimilarityConfig, near_duplicate_groups
from shelfspark.llm.repetition import judge_quality
from shelfspark.llm.substring_dedup import remove_repeated_passages
from shelfspark.llm.token_alignment import align_tokenizers
from shelfspark.llm.token_counts import count_tokens
from shelfspark.llm.tokenizer_files import load_tokenizer
from shelfspark.llm.top_k import quantise, top_inner_products
from shelfspark.llm.url_filter import ALLOW, BLOCK, classify_urls, create_url_rules
from shelfspark.storage.scratch import materialise

VOCABULARY_FILE = "byte_bpe_50k.json"
PIECE_MODEL_FILE = "piece_bpe_32k.model"
WORD_VOCABULARY_FILE = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048
LICENSE_PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}
DEFAULT_MIX = MixConfig(
    weights=lambda sources: dict(zip(sources, cycle([3, 1, 2]))),
    volume=1.5,
    max_epochs=2,
)
URL_RULES = [
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
]


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a corpus table: ``documents``, ``embeddings`` or ``pages``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str, tokenizer_folder: str | None = None) -> Path:
    """Return the path of a file in ``tokenizer_folder``, falling back to the ``TOKENIZER_DIR`` environment variable."""
    return Path(tokenizer_folder or os.environ["TOKENIZER_DIR"], name)


def load_default_vocabulary(tokenizer_folder: str | None = None) -> Vocabulary:
    """Load the byte-level BPE vocabulary with 50,000 merges."""
    return load_vocabulary(tokenizer_file(VOCABULARY_FILE, tokenizer_folder))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 50-word passages seen in earlier documents and return word counts and a digest of the remaining text."""
    deduplicated = remove_repeated_passages(
        read_table(spark, folder, "documents"), window=50
    )
    normalized_text = F.trim(
        F.regexp_replace(
            F.coalesce("kept_text", F.lit("")), r"[ \t-\r]{2,}|[\t-\r]", " "
        )
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language using an 80/20 train/holdout split. Null ids belong to neither split."""
    documents = read_table(spark, folder, "documents")
    fold = F.crc32(F.col("doc_id").cast("string")) % 5
    predictions = identify_languages(
        documents, train_language_model(documents.filter(fold != 0))
    )
    return predictions.select(
        "doc_id",
        fold.eqNullSafe(0).alias("held_out"),
        "lang_pred",
        "score",
        "bits_per_byte",
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 other vectors by inner product for each vector whose id is a multiple of 100."""
    vectors = read_table(spark, folder, "embeddings").select(
        "vec_id", quantise("embedding").alias("vector")
    )
    return top_inner_products(vectors.filter("vec_id % 100 = 0"), vectors, k=10)


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    return encode_texts(
        read_table(spark, folder, "documents"),
        load_default_vocabulary(),
        round_trip=True,
    ).select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's match positions for three common license phrases, all labels and maximum confidence."""

    def format_labels(labels: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    return scan_licenses(
        read_table(spark, folder, "documents"), phrases=LICENSE_PHRASES
    ).select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("bigint").alias("n_base"),
        F.array_min("phrases.start").alias("first_word"),
        F.array_max("phrases.start").alias("last_word"),
        format_labels(F.col("phrases.label")).alias("base_labels"),
        format_labels(F.concat("phrases.label", "licenses.label")).alias("labels"),
        F.coalesce(F.array_max("licenses.confidence"), F.lit(0.0)).alias("score"),
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's repetition counts, whether it fails either base rule, and whether it passes all rules."""
    quality = judge_quality(read_table(spark, folder, "documents"))
    base_failed = F.arrays_overlap(
        "failed_rules", F.lit(["too_short", "repeat_words"])
    ).alias("base_failed")
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return quality.select(
        "doc_id",
        *count_columns,
        base_failed,
        "kept",
        F.concat_ws(",", "failed_rules").alias("failed_rules"),
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate group at a Jaccard threshold of 0.85, and whether it is retained."""
    return near_duplicate_groups(
        read_table(spark, folder, "documents"), SimilarityConfig(similarity=0.85)
    )


def mixed_words(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words the default mix samples from each document, with its source's size and target."""
    # Only sizes are reported, so replace each text with a hash. The row id distinguishes duplicate rows.
    doc_sizes = read_table(spark, folder, "documents").select(
        "doc_id",
        "source",
        F.xxhash64(*DEFAULT_MIX.identity).alias("identity"),
        word_count("text").alias("size"),
        F.monotonically_increasing_id().alias("row"),
    )
    doc_sizes = materialise(doc_sizes, "sizes")
    mix = mix_sources(
        doc_sizes, replace(DEFAULT_MIX, identity=["identity"]), F.col("size")
    )
    sampled_sizes = doc_sizes.join(
        mix.rows.groupBy("row").agg(F.sum("size").alias("taken")), "row", "left"
    )
    # Safe to broadcast: mix_sources has already checked that the number of sources is bounded.
    sizes_with_targets = sampled_sizes.join(
        F.broadcast(mix.targets.withColumnRenamed("source", "of")),
        F.expr("source <=> of"),
    )
    return sizes_with_targets.fillna(0, ["taken"]).select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each web page."""
    extracted = extract_main_text(read_table(spark, folder, "pages"))
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's host, path, best-matching rule and allow/block verdict."""
    classified = classify_urls(
        read_table(spark, folder, "pages"), create_url_rules(spark, URL_RULES)
    )
    return classified.select("page_id", "host", "path", "rule", "verdict")


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each vector to one of 40 clusters and report cluster inertia, total inertia and a centroid digest."""
    vectors = read_table(spark, folder, "embeddings").select(
        "vec_id", quantise("embedding", 256).alias("vector")
    )
    result = cluster_vectors(vectors, k=40, dimensions=64, rounds=5, seed=2)
    clusters = result.clusters.select(
        "cluster",
        "cluster_inertia",
        F.lit(result.inertia).cast("bigint").alias("inertia"),
        F.sha2(F.concat_ws(",", F.col("centroid").cast("array<string>")), 256).alias(
            "centroid_sha256"
        ),
    )
    return result.members.join(F.broadcast(clusters), "cluster").select(
        *result.members.columns, *clusters.columns[1:]
    )


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens and report alignment counts and link frequencies."""
    byte_tokenizer = load_tokenizer(
        tokenizer_file(VOCABULARY_FILE), plain_specials=True
    )
    sentencepiece_tokenizer = load_tokenizer(tokenizer_file(PIECE_MODEL_FILE))
    alignment = align_tokenizers(
        read_table(spark, folder, "documents"), byte_tokenizer, sentencepiece_tokenizer
    )
    digests = alignment.spelled.selectExpr(
        "* EXCEPT (groups)", "if(n_a = 0, '', sha2(groups, 256)) AS groups_sha256"
    )
    count_columns = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
    return digests.join(alignment.scores, "row").select(
        "doc_id", *count_columns, "groups_sha256"
    )


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the default context length."""
    tokenizer = load_tokenizer(tokenizer_file(WORD_VOCABULARY_FILE))
    counts = count_tokens(read_table(spark, folder, "documents"), tokenizer)
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )
