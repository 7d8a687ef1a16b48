"""Tests common to all corpus operators: empty tables, column name collisions, and executors without the package."""

import subprocess
import sys

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from shelfspark.llm import (
    bpe,
    html_text,
    language_id,
    licenses,
    mixing,
    near_dedup,
    queries,
    repetition,
    substring_dedup,
    token_counts,
    top_k,
    url_filter,
)
from shelfspark.llm.tokenizer_files import load_tokenizer
from shelfspark.session import run_concurrently
from tests.llm.support import TABLE_SCHEMAS, make_df, write_table
from tests.support import rows

REPORTS = [
    queries.repeated_passages,
    queries.predicted_languages,
    queries.nearest_vectors,
    queries.token_digests,
    queries.license_labels,
    queries.document_quality,
    queries.near_duplicates,
    queries.mixed_words,
    queries.page_texts,
    queries.url_verdicts,
    queries.vector_clusters,
    queries.aligned_tokens,
    queries.token_counts,
]
OPERATORS = {
    "passages": lambda df: substring_dedup.remove_repeated_passages(df, 2),
    "languages": lambda df: language_id.identify_languages(
        df, language_id.train_language_model(df)
    ),
    "tokens": lambda df: bpe.encode_texts(
        df, queries.load_default_vocabulary(), round_trip=True
    ),
    "licenses": licenses.scan_licenses,
    "quality": repetition.judge_quality,
    "near copies": near_dedup.drop_near_duplicates,
    "mix": lambda df: mixing.mix_sources(df, queries.DEFAULT_MIX).rows,
    "pages": html_text.extract_main_text,
    "urls": lambda df: url_filter.classify_urls(
        df, url_filter.create_url_rules(df.sparkSession, queries.URL_RULES)
    ),
    "counts": lambda df: token_counts.count_tokens(
        df, load_tokenizer(queries.tokenizer_file(queries.PIECE_MODEL_FILE))
    ),
}
INTERNAL_COLUMN_NAMES = "id hash HASHES owner fields fields_ key node label plan draw place size site winner a.b".split()


def test_reports_return_no_rows_for_empty_tables(spark, tmp_path):
    for name in TABLE_SCHEMAS:
        write_table(tmp_path, name, [])
    assert run_concurrently(
        spark, lambda report: report(spark, str(tmp_path)).collect(), REPORTS
    ) == [[]] * len(REPORTS)


@pytest.mark.parametrize("name", OPERATORS)
def test_extra_columns_pass_through_without_affecting_results(spark, name):
    schema = "doc_id bigint, text string, lang string, source string, url string, html string"
    records = [
        (doc_id, "MIT License, " * doc_id, "en", "web", "x://a.net/", "<article>a")
        for doc_id in (1, 2, 5, 6)
    ]
    input_df = make_df(spark, schema, [*records, ()])
    baseline_df = OPERATORS[name](input_df)
    extra_columns = [
        column
        for column in [*INTERNAL_COLUMN_NAMES, *baseline_df.columns]
        if column not in input_df.columns
    ]
    result_df = OPERATORS[name](
        input_df.withColumns({column: F.lit("mine") for column in extra_columns})
    )
    actual = rows(
        result_df,
        *baseline_df.columns,
        *(f"`{column}`" for column in INTERNAL_COLUMN_NAMES),
    )
    assert actual == [
        (*row, *["mine"] * len(INTERNAL_COLUMN_NAMES)) for row in rows(baseline_df)
    ]


@pytest.mark.parametrize(
    "operator",
    [near_dedup.near_duplicate_groups, lambda df: top_k.top_inner_products(df, df)],
    ids=["groups", "search"],
)
def test_operators_without_pass_through_ignore_extra_columns(spark, operator):
    schema = "doc_id bigint, text string, vec_id bigint, vector array<bigint>"
    input_df = make_df(
        spark,
        schema,
        [(row_id, "a b " * (row_id // 2), row_id, [row_id, 2]) for row_id in range(6)],
    )
    extra_columns = [
        *INTERNAL_COLUMN_NAMES,
        *"n_shingles component_id kept number query query_id cutoff cell rank score".split(),
    ]
    wide_df = input_df.withColumns({column: F.lit("mine") for column in extra_columns})
    actual, expected = run_concurrently(
        spark, lambda df: rows(operator(df)), [wide_df, input_df]
    )
    assert actual == expected != []


def test_executor_code_unpickles_without_shelfspark_installed():
    task_objects = [
        html_text.main_text,
        language_id._predict,
        near_dedup._verify_candidate_pairs,
        repetition._compute_metrics,
    ]
    task_objects += [
        top_k._score_with_pruning,
        substring_dedup._remove_repeats_from_block,
        licenses._SignatureIndex(licenses.read_signatures()),
    ]
    tokenizer = load_tokenizer(queries.tokenizer_file(queries.WORD_VOCABULARY_FILE))
    task_objects += [
        bpe.Encoder(queries.load_default_vocabulary()),
        token_counts.ChunkedEncoder(tokenizer, token_counts.ChunkConfig()),
    ]
    executor_script = "import pickle, sys; sys.modules['shelfspark'] = None; assert pickle.load(sys.stdin.buffer)[0]('a')"
    subprocess.run(
        [sys.executable, "-c", executor_script],
        input=cloudpickle.dumps(task_objects),
        check=True,
    )
