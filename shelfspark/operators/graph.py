"""Graph traversal to any depth, in a number of iterations that is logarithmic in the depth.

Each iteration is materialised to shared storage, so losing an executor only recomputes the current iteration.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from shelfspark.operators.skew import JoinChain, salted_join
from shelfspark.operators.tables import summarise, union_all
from shelfspark.storage.scratch import materialise, materialise_with_metrics
from shelfspark.storage.sizes import (
    apply_join_hint,
    broadcast_if_small,
    is_broadcastable,
)

# Joins between materialisations. Each iteration multiplies the distance covered by this number plus one.
JUMPS_PER_PASS = 4
# The first iteration processes every node, and most chains are short, so it uses fewer joins.
FIRST_PASS_JUMPS = 2
# Maximum number of nodes a task holds in memory during partition-local union-find.
NODES_PER_MERGE = 1_000_000


def find_ancestors(links: DataFrame) -> DataFrame:
    """Return ``(node, ancestor, distance)`` from one ``(node, parent)`` row per node. Each node is its own ancestor.

    Each pair appears once, even in a cycle. The result has a row per node and level, so this suits shallow hierarchies.
    """
    paths = links.selectExpr(
        "node", "array_distinct(array_compact(array(node, parent))) AS path"
    )
    while True:
        next_paths = paths.selectExpr("node AS top", "path AS onward")
        for _ in range(JUMPS_PER_PASS):
            joined = paths.selectExpr(
                "node", "path", "element_at(path, -1) AS top"
            ).join(next_paths, "top", "left")
            path_sql = "array_union(path, coalesce(onward, path))"
            paths = joined.selectExpr(
                "node", f"size({path_sql}) > size(path) AS grew", f"{path_sql} AS path"
            )
        paths, metrics = materialise_with_metrics(
            paths, "ancestors", growing="count_if(grew)"
        )
        if metrics["growing"] == 0:
            return paths.selectExpr("node", "posexplode(path) AS (distance, ancestor)")


def find_roots(links: DataFrame, *, broadcast: bool = True) -> DataFrame:
    """Return ``(node, root, depth)`` by pointer jumping, given one ``(node, parent)`` row per non-root node.

    A root is an id with no row of its own. Nodes in or below a cycle get a null root. Disable ``broadcast`` when
    ``links`` is much larger in memory than on disk.
    """
    if not is_broadcastable(links):
        links = materialise(links, "links")
    pending = links.selectExpr(
        "node", "parent AS root", "1L AS depth", "false AS settled"
    )
    targets = apply_join_hint(pending, broadcast)
    resolved = []
    while True:
        next_pointers = targets.toDF("root", "next_root", "further", "next_settled")
        # Skew grows with every jump, as more nodes point to a few common ancestors.
        chain = JoinChain(pending, by="node")
        for _ in range(JUMPS_PER_PASS if resolved else FIRST_PASS_JUMPS):
            chain = chain.join(next_pointers, "root").transform(_advance_pointers)
        updated, metrics = materialise_with_metrics(
            chain.rows, "roots", arrived="count_if(settled)", total="count(*)"
        )
        resolved.append(updated.filter("settled"))
        pending = updated.filter("NOT settled")
        nodes = union_all([*resolved, pending])
        # The pending node closest to a root always resolves, so if none did, only cycles remain.
        if metrics["arrived"] in (0, metrics["total"]):
            return nodes.selectExpr("node", "if(settled, root, NULL) AS root", "depth")
        targets = apply_join_hint(
            nodes if is_broadcastable(nodes) else _find_jump_targets(nodes, pending),
            broadcast,
        )


def _advance_pointers(joined: DataFrame) -> DataFrame:
    return joined.selectExpr(
        "node",
        "coalesce(next_root, root) AS root",
        "depth + coalesce(further, 0) AS depth",
        "coalesce(next_settled, true) AS settled",
    )


def _find_jump_targets(nodes: DataFrame, pending: DataFrame) -> DataFrame:
    """Return the nodes that pending nodes point to. Once these can be broadcast, an iteration needs no shuffle."""
    return materialise(
        nodes.join(pending.selectExpr("root AS node").distinct(), "node", "left_semi"),
        "links",
    )


def connected_components(links: DataFrame) -> DataFrame:
    """Return ``(node, component)`` from ``(high, low)`` edges, labelling each component with its lowest id.

    The lowest node of a component has no row. Implements the alternating algorithm of Kiveris et al., "Connected
    Components in MapReduce and Beyond" (2014), with partition-local union-find between iterations.
    """
    # Partition by the high endpoint to avoid skew, since many edges may share the low one.
    links = materialise(
        _merge_within_partitions(links.hint("rebalance", "high")), "components"
    )
    while not _is_star_forest(links):
        large_star_links = materialise(_large_star(links), "components")
        links = materialise(
            _merge_within_partitions(_small_star(large_star_links)), "components"
        )
    return links.selectExpr("high AS node", "low AS component")


def _large_star(links: DataFrame) -> DataFrame:
    """Link each node's higher neighbours to the lowest among the node and its neighbours."""
    lowest = _lowest_neighbours(links).withColumnRenamed("high", "low")
    return (
        salted_join(links, lowest, "low", by="high")
        .selectExpr("high", "coalesce(lowest, low) AS low")
        .distinct()
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its lower neighbours to the lowest of them."""
    joined = salted_join(links, _lowest_neighbours(links), "high", "inner", by="low")
    return joined.selectExpr(
        "if(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()


def _lowest_neighbours(links: DataFrame) -> DataFrame:
    return broadcast_if_small(summarise(links, "high", lowest="min(low)"))


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node with an edge to a lower id has no other edge."""
    endpoints = links.selectExpr(
        "stack(2, high, true, low, false) AS (node, downwards)"
    )
    return (
        summarise(endpoints, "node", tangled="any(downwards) AND count(*) > 1")
        .filter("tangled")
        .isEmpty()
    )


def _merge_within_partitions(links: DataFrame) -> DataFrame:
    """Replace each partition's edges with direct edges to the lowest id reachable within that partition."""

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parents: dict[int, int] = {}

        def find_root(node: int) -> int:
            while node in parents:
                parents[node] = parents.get(parents[node], parents[node])
                node = parents[node]
            return node

        def flush() -> pa.RecordBatch:
            nodes = list(parents)
            roots = [find_root(node) for node in nodes]
            parents.clear()
            return pa.record_batch(
                [pa.array(nodes, pa.int64()), pa.array(roots, pa.int64())],
                names=["high", "low"],
            )

        for batch in batches:
            for endpoints in zip(batch["high"].to_pylist(), batch["low"].to_pylist()):
                low, high = sorted(map(find_root, endpoints))
                if low != high:
                    parents[high] = low
                if len(parents) >= NODES_PER_MERGE:
                    yield flush()
        yield flush()

    return links.mapInArrow(merge_partition, "high bigint, low bigint")
