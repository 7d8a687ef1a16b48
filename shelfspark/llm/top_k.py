"""Exact top-k inner product search using the three-phase uniform threshold (TPUT) algorithm (Cao and Wang, 2004).

Vectors are split into slices, so each query has one list of partial scores per slice, and a row's score is their sum.
Candidate rows are sorted by descending norm, since an inner product is bounded by the product of the norms.

1. Each shard scores only its highest-norm rows. The k-th best score across shards is a lower bound, the *cutoff*.
2. The cutoffs are sent to all shards. A row that reaches the cutoff scores at least ``cutoff / slices`` in some slice,
   so shards collect the entries that meet this uniform threshold. Rows and slices whose norm is too small are skipped.
3. Rows whose upper bound is below the cutoff are pruned, and the missing partial scores of the rest are computed.

Query blocks are cogrouped with candidate shards into cells of bounded size. No vector is collected to the driver.
"""

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from shelfspark.storage.scratch import materialise, materialise_with_metrics
from shelfspark.storage.sizes import broadcast_if_small

# Approximate maximum number of vector components (eight bytes each) per query block or candidate shard.
COMPONENTS_PER_BLOCK = 4_000_000
# Tile size: the number of queries and candidate rows that a task scores at a time.
TILE_QUERIES = 256
TILE_ROWS = 2048
# Fraction of each shard scored in phase 1.
HEAD_FRACTION = 1 / 16

_MAX_SCORE = 2**63 - 1
_MAX_EXACT_FLOAT64_INT = 2**53
# Norms are computed in float64, so inflate them by a margin well above any rounding error.
_NORM_MARGIN = 1 + 1e-6
_MIN_COMPONENTS = 1000
_MAX_COMPONENTS_PER_BATCH = 1 << 20
_ENTRY_COLUMNS = ("query", "query_id", "vec_id", "score")


class _Tile(NamedTuple):
    """A batch of queries and candidate rows as one matrix per slice, with a valid-pair mask and per-query cutoffs."""

    queries: list[np.ndarray]
    rows: list[np.ndarray]
    allowed: np.ndarray
    cutoffs: np.ndarray


class _PartitionedVectors(NamedTuple):
    """Materialised vectors, each with a unique ``number``, and the ``count`` of blocks or shards they are hashed into."""

    vectors: DataFrame
    count: int


Entries = tuple[np.ndarray, np.ndarray, np.ndarray]


def quantise(vector: Column | str, scale: int = 1024) -> Column:
    """Quantise each component ``x`` to ``floor(scale * x)``. Return null if any component is null or not finite.

    Values outside the 64-bit integer range are clamped to it.
    """
    all_finite = F.forall(vector, lambda x: F.abs(x.cast("double")) < math.inf)
    return F.when(
        all_finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    )


def top_inner_products(
    queries: DataFrame, candidates: DataFrame, k: int = 10, *, slices: int = 2
) -> DataFrame:
    """Return the top ``k`` candidates per query as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Both inputs need an integer ``vec_id`` and an integer array ``vector``; other columns are ignored. Ties go to the
    smaller id, and candidates with the query's own id are excluded. Rows with a null id, vector or component are
    dropped, as are pairs whose score overflows 64 bits. Shorter vectors are zero-padded. Duplicate candidates are
    ranked separately, while queries are deduplicated. If either input is empty, the result is empty.
    """
    if k < 1 or slices < 1:
        raise ValueError("k and the number of slices must be positive")
    blocks = _partition_vectors(_filter_valid_vectors(queries).distinct(), 1)
    shards = _partition_vectors(
        _filter_valid_vectors(candidates),
        _num_shuffle_partitions(candidates) // blocks.count,
    )

    def score_shard_head(block: pa.Table, shard: pa.Table) -> pa.Table:
        return _cell_top_k(
            block,
            shard[: max(math.ceil(HEAD_FRACTION * len(shard)), k + 1)],
            _score_exhaustively,
            k,
            slices,
        )

    def score_above_cutoffs(block: pa.Table, shard: pa.Table) -> pa.Table:
        return _cell_top_k(block, shard, _score_with_pruning, k, slices)

    unbounded_df = blocks.vectors.withColumn("cutoff", F.lit(-_MAX_SCORE))
    head_scores = _rank_top_k(
        blocks._replace(vectors=unbounded_df), shards, score_shard_head, k
    )
    cutoffs = materialise(
        head_scores.filter(F.col("rank") == k).selectExpr(
            "query AS number", "score AS cutoff"
        ),
        "cutoffs",
    )
    bounded_df = blocks.vectors.join(broadcast_if_small(cutoffs), "number", "left")
    bounded_df = bounded_df.withColumn(
        "cutoff", F.coalesce("cutoff", F.lit(-_MAX_SCORE))
    )
    top_k_df = _rank_top_k(
        blocks._replace(vectors=bounded_df), shards, score_above_cutoffs, k
    )
    return top_k_df.select("query_id", "rank", "vec_id", "score")


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed_df = vectors.selectExpr(
        "bigint(vec_id) AS vec_id", "cast(vector AS array<bigint>) AS vector"
    )
    return typed_df.filter("vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)")


def _num_shuffle_partitions(vectors: DataFrame) -> int:
    return int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _partition_vectors(
    vectors: DataFrame, target_partitions: int
) -> _PartitionedVectors:
    """Materialise the vectors with unique ids, clamping ``target_partitions`` to avoid oversized or tiny partitions."""
    indexed_df = vectors.withColumn("number", F.monotonically_increasing_id())
    materialised_df, metrics = materialise_with_metrics(
        indexed_df, "vectors", components="coalesce(sum(size(vector) + 2), 0)"
    )
    min_partitions, max_partitions = (
        math.ceil(metrics["components"] / limit)
        for limit in (COMPONENTS_PER_BLOCK, _MIN_COMPONENTS)
    )
    return _PartitionedVectors(
        materialised_df, max(min(target_partitions, max_partitions), min_partitions, 1)
    )


def _rank_top_k(
    blocks: _PartitionedVectors,
    shards: _PartitionedVectors,
    score_cell: Callable[[pa.Table, pa.Table], pa.Table],
    k: int,
) -> DataFrame:
    """Apply ``score_cell`` to every (block, shard) cell and return the global top ``k`` entries per query."""

    def replicate_to_cells(
        side: _PartitionedVectors,
        stride: int,
        other_side: _PartitionedVectors,
        other_stride: int,
    ) -> GroupedData:
        first_cell = f"pmod(xxhash64(number), {side.count}) * {stride}"
        cell_ids = f"sequence({first_cell}, {first_cell} + {(other_side.count - 1) * other_stride}, {other_stride}L)"
        return (
            side.vectors.selectExpr("*", f"explode({cell_ids}) AS cell")
            .repartition(num_partitions, "cell")
            .groupBy("cell")
        )

    def process_cell(block: pa.Table, shard: pa.Table) -> pa.Table:
        return score_cell(block.combine_chunks(), _sort_by_norm_desc(shard))

    num_partitions = min(
        blocks.count * shards.count, _num_shuffle_partitions(shards.vectors)
    )
    cogrouped = replicate_to_cells(blocks, shards.count, shards, 1).cogroup(
        replicate_to_cells(shards, 1, blocks, shards.count)
    )
    local_top_k = cogrouped.applyInArrow(
        process_cell, ", ".join(f"{name} bigint" for name in _ENTRY_COLUMNS)
    )
    rank = F.row_number().over(
        Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    )
    return local_top_k.withColumn("rank", rank).filter(F.col("rank") <= k)


def _sort_by_norm_desc(rows: pa.Table) -> pa.Table:
    components = pc.list_flatten(rows["vector"]).to_numpy().astype(np.float64)
    squared_norms = np.bincount(
        pc.list_parent_indices(rows["vector"]).to_numpy(), components**2, len(rows)
    )
    return rows.take(np.argsort(-squared_norms))


def _cell_top_k(
    block: pa.Table,
    shard: pa.Table,
    score_tile: Callable[[_Tile], Entries],
    k: int,
    slices: int,
) -> pa.Table:
    """Apply ``score_tile`` to each tile of a cell and return the top ``k`` entries per query."""
    results = [np.empty((len(_ENTRY_COLUMNS), 0), np.int64)]
    for queries in filter(len, block.to_batches(TILE_QUERIES)):
        top_k = np.empty((3, 0), np.int64)
        cutoffs = queries["cutoff"].to_numpy().copy()
        for rows in filter(len, shard.to_batches(TILE_ROWS)):
            query, row, score = score_tile(_build_tile(queries, rows, cutoffs, slices))
            in_range = np.abs(score) <= _MAX_SCORE
            entries = [
                query[in_range],
                rows["vec_id"].to_numpy()[row[in_range]],
                score[in_range].astype(np.int64),
            ]
            top_k, ranks = _top_k_per_query(np.hstack([top_k, entries]), k)
            # Once a query has k entries, raise its cutoff for the remaining rows of the shard.
            cutoffs[top_k[0, ranks == k]] = top_k[2, ranks == k]
        results.append(
            [
                queries["number"].to_numpy()[top_k[0]],
                queries["vec_id"].to_numpy()[top_k[0]],
                *top_k[1:],
            ]
        )
    return pa.table(list(np.hstack(results)), _ENTRY_COLUMNS)


def _score_exhaustively(tile: _Tile) -> Entries:
    """Score every pair in the tile and return the entries that reach their query's cutoff."""
    scores = sum(map(_products, tile.queries, tile.rows))
    query, row = np.nonzero(tile.allowed & (scores >= tile.cutoffs[:, None]))
    return query, row, scores[query, row]


def _score_with_pruning(tile: _Tile) -> Entries:
    """Return the entries that reach their query's cutoff, using threshold pruning (phases 2 and 3)."""
    threshold = -(-tile.cutoffs // len(tile.queries))
    candidate_mask = _norm_bound_mask(
        np.hstack(tile.queries), np.hstack(tile.rows), tile.cutoffs
    )
    slice_masks = []
    upper_bounds = 0
    meets_threshold = False
    for queries, rows in zip(tile.queries, tile.rows):
        slice_mask = candidate_mask & _norm_bound_mask(queries, rows, threshold)
        # Rows outside the mask are below the threshold, so threshold - 1 serves as their upper bound.
        scores = _products(queries, rows[slice_mask])
        partial_bounds = np.repeat(threshold[:, None] - 1, len(rows), axis=1).astype(
            scores.dtype
        )
        partial_bounds[:, slice_mask] = scores
        upper_bounds = upper_bounds + partial_bounds
        meets_threshold = meets_threshold | (partial_bounds >= threshold[:, None])
        slice_masks.append(slice_mask)
    query, row = np.nonzero(
        tile.allowed & meets_threshold & (upper_bounds >= tile.cutoffs[:, None])
    )
    score = upper_bounds[query, row]
    for queries, rows, slice_mask in zip(tile.queries, tile.rows, slice_masks):
        unscored = ~slice_mask[row]
        score[unscored] += _compute_partial_scores(
            queries, rows, query[unscored], row[unscored]
        ) - (threshold[query[unscored]] - 1)
    meets_cutoff = score >= tile.cutoffs[query]
    return query[meets_cutoff], row[meets_cutoff], score[meets_cutoff]


def _norm_bound_mask(
    queries: np.ndarray, rows: np.ndarray, min_scores: np.ndarray
) -> np.ndarray:
    """Return a mask of the rows whose norm is large enough to reach at least one query's minimum score."""
    query_norms, row_norms = (
        np.linalg.norm(matrix.astype(np.float64), axis=1) for matrix in (queries, rows)
    )
    return _NORM_MARGIN * row_norms >= (min_scores / np.maximum(query_norms, 1)).min()


def _products(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    return _as_integer_scores(queries @ rows.T)


def _compute_partial_scores(
    queries: np.ndarray, rows: np.ndarray, query: np.ndarray, row: np.ndarray
) -> np.ndarray:
    """Compute one slice's partial scores for the given ``(query, row)`` index pairs."""
    num_batches = len(query) * queries.shape[1] // _MAX_COMPONENTS_PER_BATCH + 1
    batches = zip(np.array_split(query, num_batches), np.array_split(row, num_batches))
    return _as_integer_scores(
        np.concatenate(
            [
                (queries[query_idx] * rows[row_idx]).sum(axis=1)
                for query_idx, row_idx in batches
            ]
        )
    )


def _build_tile(
    queries: pa.RecordBatch, rows: pa.RecordBatch, cutoffs: np.ndarray, slices: int
) -> _Tile:
    width = min(
        pc.max(batch["vector"].value_lengths()).as_py() for batch in (queries, rows)
    )
    matrices = [_to_padded_matrix(batch["vector"], width) for batch in (queries, rows)]
    score_bound = (
        math.prod(
            max(int(matrix.max(initial=0)), -int(matrix.min(initial=0)))
            for matrix in matrices
        )
        * width
    )
    # float64 is much faster, and exact while every sum stays below 2**53. Python integers are always exact.
    dtype = np.float64 if score_bound < _MAX_EXACT_FLOAT64_INT else object
    return _Tile(
        *(
            [part.astype(dtype) for part in np.array_split(matrix, slices, axis=1)]
            for matrix in matrices
        ),
        allowed=np.not_equal.outer(
            queries["vec_id"].to_numpy(), rows["vec_id"].to_numpy()
        ),
        cutoffs=cutoffs,
    )


def _to_padded_matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """Stack the vectors as rows, zero-padded or truncated to ``width``. Truncated components would only multiply zeros."""
    matrix = np.zeros((len(vectors), width), np.int64)
    rows, columns = np.nonzero(
        np.arange(width) < vectors.value_lengths().to_numpy()[:, None]
    )
    matrix[rows, columns] = vectors.values.to_numpy()[
        vectors.offsets.to_numpy()[rows] + columns
    ]
    return matrix


def _as_integer_scores(scores: np.ndarray) -> np.ndarray:
    return scores if scores.dtype == object else scores.astype(np.int64)


def _top_k_per_query(entries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the top ``k`` entries per query and their 1-based ranks."""
    query, vec_id, score = entries
    sorted_entries = entries[:, np.lexsort((vec_id, -score, query))]
    ranks = np.arange(1, len(query) + 1) - np.searchsorted(
        sorted_entries[0], sorted_entries[0]
    )
    return sorted_entries[:, ranks <= k], ranks[ranks <= k]
