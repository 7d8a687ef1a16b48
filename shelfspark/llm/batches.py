"""Pass text to NumPy code on the executors in size-limited blocks."""

from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfspark.operators.tables import unique_column_name

# Small enough to keep a block's working arrays in the CPU cache, large enough to amortise per-call overhead.
BLOCK_BYTES = 1 << 20
# Spark sends rows to Python in batches of up to 64 MB and holds several off-heap copies of each.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 8 << 20


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Lower the session's maximum Arrow batch size, unless it is already explicitly configured."""
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, str(BATCH_BYTES))


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema_ddl: str,
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, limiting the batch size."""
    limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(func, schema_ddl)


def blocks(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split rows of the given sizes into contiguous slices, each exceeding ``limit`` by at most its last row."""
    offsets = np.cumsum(sizes, dtype=np.int64) - sizes
    starts = np.flatnonzero(np.diff(offsets // limit, prepend=-1)).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(sizes)]))


def text_blocks(
    texts: pa.Array, limit: int = BLOCK_BYTES
) -> Iterator[tuple[slice, list[bytes]]]:
    """Yield the row slice and complete texts of each block of about ``limit`` bytes. Nulls are treated as empty."""
    texts = texts.fill_null(b"")
    for row_slice in blocks(pc.binary_length(texts).to_numpy(), limit):
        yield row_slice, texts[row_slice].to_pylist()


def utf8(text: Column | str) -> Column:
    """Cast a text column to UTF-8 bytes."""
    return (
        (F.col(text) if isinstance(text, str) else text).cast("string").cast("binary")
    )


def map_texts(
    func: Callable[..., Mapping[str, Any]],
    schema_ddl: str,
    text: Column | str,
    *extra_columns: Column,
) -> Column:
    """Apply ``func`` to blocks of text and return a struct column with the schema ``schema_ddl``.

    ``func`` receives a block's texts as a list of UTF-8 bytes, then an Arrow array for each of ``extra_columns``, and
    returns a mapping of field names to values. Only these input columns are serialised from the JVM to Python.
    """
    limit_arrow_batch_size(SparkSession.active())
    result_type = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(result_type)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            texts, *extra_arrays = batch.flatten()
            for row_slice, block in text_blocks(texts):
                values = func(block, *(column[row_slice] for column in extra_arrays))
                yield pa.RecordBatch.from_pydict(values, arrow_schema).to_struct_array()

    inputs = [
        column.alias(f"input_{index}")
        for index, column in enumerate([utf8(text), *extra_columns])
    ]
    # Mark the UDF as nondeterministic so the optimiser does not evaluate it again for filters on its output.
    return F.arrow_udf(process_batches, result_type).asNondeterministic()(
        F.struct(*inputs)
    )


def with_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Expand the fields of ``struct`` into top-level columns, evaluating the struct once."""
    temp_column = unique_column_name(df, "fields")
    df = df.withColumn(temp_column, struct)
    return df.withColumns(
        {
            field: F.col(temp_column)[field]
            for field in df.schema[temp_column].dataType.names
        }
    ).drop(temp_column)
