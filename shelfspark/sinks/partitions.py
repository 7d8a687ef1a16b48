"""Idempotent writes to partitioned Parquet tables."""

from collections.abc import Iterable
from typing import Any

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from shelfspark.operators.tables import empty_table
from shelfspark.storage import files
from shelfspark.storage.sizes import SCAN_TASK_BYTES, estimate_input_bytes, spread


def repartition_for_write(df: DataFrame, partition_col: str) -> DataFrame:
    """Rebalance by ``partition_col``, so small partitions produce one file and large ones are split across tasks.

    Small inputs are repartitioned instead, as rebalancing would leave a single task writing every file sequentially.
    """
    return (
        spread(df, partition_col)
        if estimate_input_bytes(df) < SCAN_TASK_BYTES
        else df.hint("rebalance", partition_col)
    )


def overwrite_partitions(
    df: DataFrame, path: str, partition_col: str, *subpartition_cols: str
) -> list[Any]:
    """Overwrite only the partitions present in ``df``, and return their sorted ``partition_col`` values.

    The write is idempotent, so jobs are safe to rerun.
    """
    observation = Observation()
    observed_df = df.observe(
        observation, F.expr(f"sort_array(collect_set({partition_col})) AS partitions")
    )
    writer = observed_df.write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.partitionBy(partition_col, *subpartition_cols).parquet(path)
    return observation.get["partitions"]


def overwrite_partition_range(
    df: DataFrame, path: str, partition_col: str, partition_values: Iterable[Any]
) -> None:
    """Replace the contents of the partitions in ``partition_values`` with ``df``.

    Dynamic overwrite skips partitions that have no incoming rows, so those are truncated explicitly.
    """
    spark = df.sparkSession
    unwritten_values = set(partition_values).difference(
        overwrite_partitions(
            repartition_for_write(df, partition_col), path, partition_col
        )
    )
    empty_df = empty_table(spark, df.drop(partition_col).schema)
    for partition in {
        f"{partition_col}={value}" for value in unwritten_values
    }.intersection(files.list_folder(spark, path)):
        empty_df.write.mode("overwrite").parquet(f"{path}/{partition}")
