"""Broadcast and repartitioning decisions based on the size of a stored table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_LIMIT_BYTES = 8 << 20
# Approximate per-row overhead in a broadcast, on top of the row's values.
ROW_OVERHEAD_BYTES = 48
SCAN_TASK_BYTES = 128 << 20


def estimate_input_bytes(rows: DataFrame) -> int:
    """Return the size of the input files of ``rows``, or a huge number if the planner has no estimate. Runs no job."""
    scans = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(
        int(scans.apply(index).stats().sizeInBytes()) for index in range(scans.size())
    )


def is_broadcastable(rows: DataFrame) -> bool:
    """Return whether the total input size of ``rows`` is within the broadcast limit."""
    return estimate_input_bytes(rows) <= BROADCAST_LIMIT_BYTES


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a stored table, or a selection from it, if small enough. Larger tables are shuffled."""
    return F.broadcast(df) if is_broadcastable(df) else df


def rows_fit_broadcast(count: int, row_bytes: int) -> bool:
    """Return whether ``count`` rows fit the broadcast limit. Repetitive rows are far larger in memory than on disk."""
    return count * (row_bytes + ROW_OVERHEAD_BYTES) <= BROADCAST_LIMIT_BYTES


def apply_join_hint(df: DataFrame, broadcast: bool) -> DataFrame:
    """Apply :func:`broadcast_if_small` if ``broadcast`` is set; otherwise hint a sort-merge join regardless of size."""
    return broadcast_if_small(df) if broadcast else df.hint("merge")


def spread(rows: DataFrame, key: str) -> DataFrame:
    """Repartition by ``key`` across all cores before expensive work, unless the input is large enough to use them."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(parallelism, key)
        if estimate_input_bytes(rows) < parallelism * SCAN_TASK_BYTES
        else rows
    )
