"""Helpers for building small test corpora and comparing reports with their reference SQL."""

import random
import re
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfspark.statements import load_statement
from tests.support import assert_same_rows, collect_in_order

TABLE_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "embeddings": "vec_id bigint, embedding array<float>",
    "pages": "page_id bigint, url string, html string",
}
# Inputs that every operator must handle: null, blank, no letters, unusual whitespace, non-ASCII, and one very long word.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "12 34 !!",
    "a\xa0b c\x1cd\x00e",
    "  É  é\r\n\r\nÉ ",
    "中文 😀 ñ",
    "x" * 70_000,
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_unique_words(count: int, seed: int) -> list[str]:
    """Generate random words that never collide with those from another seed."""
    rng = random.Random(seed)
    return [f"w{seed}x{rng.getrandbits(24):x}" for _ in range(count)]


def make_arrow_table(schema_or_name: str, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table using a DDL schema or a ``TABLE_SCHEMAS`` name. Short rows are padded with nulls."""
    schema = to_arrow_schema(
        StructType.fromDDL(TABLE_SCHEMAS.get(schema_or_name, schema_or_name))
    )
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def make_df(
    spark: SparkSession, schema_or_name: str, rows: Iterable[Sequence]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema_or_name, rows))


def make_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a documents DataFrame from ``texts``, with sequential IDs starting at 0."""
    return make_df(spark, "doc_id bigint, text string", enumerate(texts))


def write_table(folder: Path, name: str, rows: Iterable[Sequence]) -> str:
    pq.write_table(make_arrow_table(name, rows), folder / f"{name}.parquet")
    return str(folder)


def read_rows(folder: Path | str, name: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(f"{folder}/{name}.parquet").to_pylist()
    ]


def assert_matches_statement(
    result_df: DataFrame, name: str, folder: Path | str
) -> None:
    """Assert that types and rows match the named SQL statement run in DuckDB, comparing only the columns it returns."""
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            if (path := Path(folder, f"{table}.parquet")).exists():
                connection.read_parquet(str(path)).create_view(table)
        expected = connection.sql(load_statement(name))
        expected_types = [
            {"VARCHAR": "string", "INTEGER": "int"}.get(str(dtype), str(dtype).lower())
            for dtype in expected.types
        ]
        assert result_df.dtypes[: len(expected_types)] == list(
            zip(expected.columns, expected_types)
        )
        assert_same_rows(
            collect_in_order(result_df, *expected.columns), expected.fetchall()
        )
