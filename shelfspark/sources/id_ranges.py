"""Partition a database table into id ranges with roughly equal row counts.

With a fixed stride between the min and max id, a single outlier would put nearly the whole table in one partition.
There is no portable SQL quantile function, so this module queries histograms instead, recursively splitting only the
bins that are still too large. These queries need only the primary key index.
"""

from bisect import bisect_left
from collections.abc import Callable, Iterator, Sequence
from itertools import accumulate, pairwise

# Maximum number of bins per histogram; rounding may add one more.
NUM_BINS = 1024
# Bins are split until each holds at most this fraction of a partition's rows, which bounds partition skew.
TOLERANCE = 0.1

# Runs a query in the database and returns its small result set.
QueryRunner = Callable[[str], Sequence[Sequence[int]]]

_BIN_STATS_SQL = "MIN(id) AS lowest, MAX(id) AS highest, COUNT(id) AS ids"


def build_id_range_predicates(
    run_query: QueryRunner, table: str, num_partitions: int
) -> list[str]:
    """Build up to ``num_partitions`` predicates on ``id``. Every row matches exactly one, even if inserted later."""
    ((min_id, max_id, total_rows),) = run_query(f"SELECT {_BIN_STATS_SQL} FROM {table}")
    bins = list(
        _refine_bins(
            run_query,
            table,
            min_id,
            max_id,
            total_rows,
            max(TOLERANCE * total_rows / num_partitions, 1),
        )
    )
    row_offsets = list(accumulate((row_count for _, row_count in bins[:-1]), initial=0))
    split_indices = {
        bisect_left(row_offsets, total_rows * i / num_partitions)
        for i in range(1, num_partitions)
    } - {0, len(bins)}
    boundaries = [bins[index][0] for index in sorted(split_indices)]
    if not boundaries:
        return ["1 = 1"]
    inner_predicates = (
        f"id >= {low} AND id < {high}" for low, high in pairwise(boundaries)
    )
    return [
        f"id < {boundaries[0]} OR id IS NULL",
        *inner_predicates,
        f"id >= {boundaries[-1]}",
    ]


def _refine_bins(
    run_query: QueryRunner,
    table: str,
    min_id: int,
    max_id: int,
    row_count: int,
    max_rows: float,
) -> Iterator[tuple[int, int]]:
    """Yield ``(min_id, row_count)`` for consecutive bins, each with at most ``max_rows`` rows or a single id."""
    if row_count <= max_rows or min_id == max_id:
        yield min_id, row_count
        return
    bin_width = (max_id - min_id) // NUM_BINS + 1
    binned_sql = f"SELECT id, id - MOD(id, {bin_width}) AS bin FROM {table} WHERE id BETWEEN {min_id} AND {max_id}"
    for bin_stats in sorted(
        map(
            tuple,
            run_query(
                f"SELECT {_BIN_STATS_SQL} FROM ({binned_sql}) binned GROUP BY bin"
            ),
        )
    ):
        yield from _refine_bins(run_query, table, *bin_stats, max_rows)
