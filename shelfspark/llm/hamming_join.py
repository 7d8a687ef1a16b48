"""Similarity join of signatures within a Hamming radius, without materialising every pair in a large cluster.

Two signatures within the radius have a chunk with at most one mismatch. Each symbol of each chunk is masked in turn
and the result is hashed to a *bucket* key, so such signatures are guaranteed to share a bucket. Comparisons run in
*cells*: a bounded number of left rows against a bounded number of right rows.

Texts with a common template share buckets without being within the radius. Two lossless optimisations limit the cost:
nodes with too many unique symbols are filtered out first, and heavily overlapping buckets are merged.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfspark.llm.batches import map_batches
from shelfspark.llm.minhash import SYMBOL_DTYPE, Layout, within_radius
from shelfspark.operators.skew import JoinChain, salted_join
from shelfspark.operators.tables import summarise
from shelfspark.storage.sizes import broadcast_if_small

# The rows on one side of a cell, as one array per column.
JoinSide = dict[str, np.ndarray]
Comparison = Callable[[JoinSide, JoinSide], Iterable[tuple]]

# Upper bound on the average number of signatures per side of a cell. Larger buckets are split into a grid of cells.
SIGNATURES_PER_SIDE = 4096
_ROWS_PER_BATCH = 4096


def filter_candidate_nodes(nodes: DataFrame, layout: Layout) -> DataFrame:
    """Return the ``(node, signature)`` rows that could be within the radius of another node.

    A symbol that is unique at its position counts as a mismatch against every other node.
    """
    positions = nodes.selectExpr(
        "node", "signature", f"explode(sequence(0, {layout.symbols - 1})) AS place"
    )
    symbol = f"substring(signature, {SYMBOL_DTYPE.itemsize} * place + 1, {SYMBOL_DTYPE.itemsize})"
    entries = positions.selectExpr(f"xxhash64(place, {symbol}) AS key", "node")
    unique_symbols = summarise(entries, "key", node="min(node)", size="count(*)").where(
        "size = 1"
    )
    isolated_nodes = summarise(unique_symbols, "node", errors="count(*)").where(
        f"errors > {layout.radius}"
    )
    return nodes.select("node", "signature").join(isolated_nodes, "node", "left_anti")


def find_shared_buckets(nodes: DataFrame, layout: Layout) -> DataFrame:
    """Bucket ``(node, signature)`` rows and return ``(bucket, node, met)`` for buckets with more than one node.

    A bucket is identified by its minimum node, its *leader*, and buckets with the same leader are merged. This loses no
    pairs and avoids comparing a group again for every chunk it agrees on. ``met`` sums the pre-merge sizes of the
    node's buckets with that leader.
    """
    size, width = SYMBOL_DTYPE.itemsize, layout.width
    prefix = f"substring(signature, {size} * (blank - blank % {width}) + 1, {size} * (blank % {width}))"
    suffix = f"substring(signature, {size} * (blank + 1) + 1, {size} * ({width - 1} - blank % {width}))"
    positions = nodes.selectExpr(
        "node", "signature", f"explode(sequence(0, {layout.symbols - 1})) AS blank"
    )
    entries = positions.selectExpr(
        f"xxhash64(blank, {prefix}, {suffix}) AS key", "node"
    )
    buckets = summarise(entries, "key", bucket="min(node)", size="count(*)").where(
        "size > 1"
    )
    return summarise(
        salted_join(entries, buckets, "key", "inner", by="node"),
        "bucket",
        "node",
        met="sum(size)",
    )


def merge_buckets(members: DataFrame) -> DataFrame:
    """Merge each family of buckets where that reduces the pair count, and return ``(bucket, node)``.

    ``members`` should already be materialised. A bucket's family is the minimum bucket containing its leader. Similar
    texts share many buckets in one family, so without merging each pair would be compared in most of them.
    """
    families = broadcast_if_small(
        summarise(members, "node", family="min(bucket)").withColumnRenamed(
            "node", "bucket"
        )
    )
    joined = JoinChain(members, by="node").join(families, "bucket", "inner")
    unmerged_cost = summarise(
        summarise(joined.rows, "family", "bucket", size="count(*)"),
        "family",
        apart="sum(pow(size, 2))",
    )
    merged_cost = summarise(
        joined.rows, "family", together="pow(count(DISTINCT node), 2)"
    )
    with_costs = joined.join(
        unmerged_cost.join(merged_cost, "family").where("together < apart"), "family"
    ).rows
    # The bucket with the family's ID may belong to another family, so merged buckets use the ID's bitwise complement.
    return with_costs.selectExpr(
        "if(together IS NULL, bucket, ~family) AS bucket", "node"
    ).distinct()


def close_tiles(members: DataFrame, nodes: DataFrame, layout: Layout) -> DataFrame:
    """Return the distinct ``(node, partner)`` rows where another tile, ``partner``, contains a match for the node.

    A match is a node within the radius that has a different label. ``members`` holds the bucket members with their
    ``label`` and ``tile``; ``nodes`` holds the signatures. Nodes with the same label are not compared, so a bucket's
    cost is its size times the number of nodes outside its most common label.
    """
    label_stats = summarise(
        members,
        "bucket",
        "label",
        size="count(*)",
        low_tile="min(tile)",
        high_tile="max(tile)",
    )
    bucket_stats = summarise(
        label_stats,
        "bucket",
        total="sum(size)",
        most="max(size)",
        usual="max(struct(size, label)).label",
        spans_tiles="min(low_tile) < max(high_tile)",
    )
    grids = bucket_stats.where("most < total AND spans_tiles").selectExpr(
        "bucket",
        "usual",
        f"ceil((total - most) / {SIGNATURES_PER_SIDE}) AS height",
        f"ceil(total / {SIGNATURES_PER_SIDE}) AS width",
    )
    entries = salted_join(
        members, broadcast_if_small(grids), "bucket", "inner", by="node"
    ).join(nodes, "node")
    assigned = entries.selectExpr(
        "*",
        "pmod(xxhash64(node), height) AS row",
        "pmod(xxhash64(node), width) AS column",
    )
    # Replicate every node down its grid column as the right side. Nodes outside the most common label are also
    # replicated across their grid row as the left side.
    col_cells = (
        "transform(sequence(0L, height - 1), n -> struct(bucket, n AS row, column))"
    )
    row_cells = (
        "transform(sequence(0L, width - 1), n -> struct(bucket, row, n AS column))"
    )
    cells = assigned.selectExpr(
        "*",
        f"explode(if(label = usual, {col_cells}, array_union({col_cells}, {row_cells}))) AS cell",
    )
    cells = cells.selectExpr(
        *("cell", "node", "label", "signature", "tile"),
        "label <> usual AND cell.row = row AS is_left",
        "cell.column = column AS is_right",
    )
    matches = map_cells(
        cells,
        lambda *sides: _find_candidate_tiles(*sides, layout),
        "node bigint, partners array<bigint>",
    )
    # A node's partner lists overlap heavily across buckets, so deduplicate them before exploding.
    merged = summarise(
        matches, "node", partners="array_distinct(flatten(collect_set(partners)))"
    )
    return merged.selectExpr("node", "explode(partners) AS partner")


def map_cells(rows: DataFrame, compare: Comparison, output_schema: str) -> DataFrame:
    """Apply ``compare`` to the ``is_left`` and ``is_right`` rows of each ``cell`` that has both.

    Most cells are tiny, so they are sent to Python as one sorted stream rather than one call per cell.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(output_schema))

    def compare_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for cell in _iter_cells(batches):
            if cell["is_left"].any() and cell["is_right"].any():
                yield from compare(
                    take_rows(cell, cell["is_left"]), take_rows(cell, cell["is_right"])
                )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results = compare_cells(batches)
        while batch_rows := list(islice(results, _ROWS_PER_BATCH)):
            yield pa.record_batch(list(zip(*batch_rows)), schema=arrow_schema)

    return map_batches(
        rows.repartition("cell").sortWithinPartitions("cell"),
        process_partition,
        output_schema,
    )


def take_rows(side: JoinSide, indexer: np.ndarray | slice) -> JoinSide:
    """Select rows by boolean mask, slice or index array."""
    return {name: column[indexer] for name, column in side.items()}


def candidate_pair_mask(
    left: JoinSide, right: JoinSide, layout: Layout, *differing_columns: str
) -> np.ndarray:
    """Return a mask of the pairs in a cell that are within the radius and differ in all ``differing_columns``."""
    mask = within_radius(left["signature"], right["signature"], layout.radius)
    for name in differing_columns:
        mask &= np.not_equal.outer(left[name], right[name])
    return mask


def _iter_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[JoinSide]:
    """Group sorted rows by their ``cell`` key, which is an integer or a struct of integers."""

    def to_arrays(rows: pa.RecordBatch) -> JoinSide:
        return {
            name: rows[name].to_numpy(zero_copy_only=False)
            for name in rows.schema.names
            if name != "cell"
        }

    carryover = []
    for batch in batches:
        batch = pa.concat_batches([*carryover, batch])
        keys = np.array(
            batch["cell"].flatten()
            if pa.types.is_struct(batch["cell"].type)
            else [batch["cell"]]
        )
        starts = [
            0,
            *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1).tolist(),
        ]
        complete_cells, carryover = to_arrays(batch[: starts[-1]]), [
            batch[starts[-1] :]
        ]
        yield from (
            take_rows(complete_cells, slice(start, end))
            for start, end in pairwise(starts)
        )
    yield from map(to_arrays, carryover)


def _find_candidate_tiles(
    left: JoinSide, right: JoinSide, layout: Layout
) -> list[tuple[int, list[int]]]:
    pair_mask = candidate_pair_mask(left, right, layout, "label", "tile")
    partners = defaultdict(set)
    if not pair_mask.any():
        return []
    for side, other_side, mask in (
        (left, right, pair_mask),
        (right, left, pair_mask.T),
    ):
        tiles, codes = np.unique(other_side["tile"], return_inverse=True)
        for row in np.flatnonzero(mask.any(axis=1)):
            partners[side["node"][row]].update(
                tiles[np.bincount(codes[mask[row]], minlength=len(tiles)) > 0].tolist()
            )
    return [(node, sorted(tiles)) for node, tiles in partners.items()]
