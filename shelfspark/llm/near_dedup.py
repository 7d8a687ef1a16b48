"""Group near-duplicate documents by word shingle similarity and keep one document per group.

1. Compute a MinHash signature for each text. Texts with identical shingle sets are collapsed into one *node*.
2. Find candidate pairs of nodes with a multi-index Hamming join on their signatures.
3. Partition nodes with the same primary bucket leader (``home``) into *tiles* of bounded text size. Compare nodes
   within each tile and against its leader first, which connects most of a large group in linear time. Only candidate
   pairs that are still disconnected are then compared across tiles.
4. Verify candidates on their full shingle sets, emitting only edges that merge components. The connected components
   are the duplicate groups.
"""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from typing import Any

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from shelfspark.llm.batches import map_texts, utf8, with_fields
from shelfspark.llm.hamming_join import (
    JoinSide,
    close_tiles,
    map_cells,
    merge_buckets,
    candidate_pair_mask,
    find_shared_buckets,
    take_rows,
    filter_candidate_nodes,
)
from shelfspark.llm.minhash import Layout, SetIndex, shingle_sets, compute_signatures
from shelfspark.operators.graph import connected_components, find_roots
from shelfspark.operators.sieve import bloom_filter_join
from shelfspark.operators.skew import salted_join
from shelfspark.operators.tables import summarise, unique_column_name
from shelfspark.storage.files import working_folder
from shelfspark.storage.scratch import (
    materialise,
    materialise_with_metrics,
    get_shared_folder,
)
from shelfspark.storage.sizes import broadcast_if_small

Store = Callable[[DataFrame, str], DataFrame]

# Approximate shingle limit per tile. Each text also adds a fixed overhead, which bounds the number of texts per tile.
SHINGLES_PER_TILE = 1_000_000
SHINGLES_PER_TEXT = 1_000


@dataclass(frozen=True)
class SimilarityConfig:
    """Matching settings: two texts match if their shingle sets have at least this Jaccard ``similarity``.

    There are no false positives. ``miss_rate`` bounds the false-negative probability for a pair exactly at the
    threshold; the probability drops sharply for more similar pairs.
    """

    similarity: float = 0.8
    shingle_words: int = 5
    miss_rate: float = 1e-6


def near_duplicate_groups(
    documents: DataFrame,
    likeness: SimilarityConfig = SimilarityConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's integer id, ``n_shingles``, ``component_id`` (the smallest id in its connected component,
    including its own) and ``kept`` (whether its id equals ``component_id``).

    A-Z is lowercased, and a text shorter than the shingle size is a single shingle. Texts that are null or have no
    words never match. Rows with the same id are separate documents. Null ids sort last. Empty input gives empty
    output. Very long texts are compared in full, using about 20 times their size in memory.
    """
    labelled = _label_duplicates(documents, likeness, id_column, text_column)
    is_kept = F.col("id").eqNullSafe(F.col("component_id")).alias("kept")
    return labelled.select(
        F.col("id").alias(id_column), "n_shingles", "component_id", is_kept
    )


def drop_near_duplicates(
    documents: DataFrame,
    likeness: SimilarityConfig = SimilarityConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one row, unchanged, from each :func:`near_duplicate_groups` group, choosing the smallest id."""
    labelled = _label_duplicates(documents, likeness, id_column, text_column).filter(
        "n_shingles > 0"
    )
    duplicate_keys = summarise(labelled, "key", "leads", copies="count(*)").filter(
        "NOT leads OR copies > 1"
    )
    duplicate_keys, metrics = materialise_with_metrics(
        duplicate_keys, "near-duplicates", repeated="count_if(leads)"
    )
    key_column = unique_column_name(documents, "key")
    keyed = documents.withColumn(key_column, _row_key(id_column, text_column))

    def filter_by_keys(keys: DataFrame, how: str) -> DataFrame:
        return bloom_filter_join(
            keyed, keys.select(F.col("key").alias(key_column)), key_column, how
        )

    deduplicated = filter_by_keys(duplicate_keys, "left_anti")
    if metrics["repeated"]:
        deduplicated = deduplicated.union(
            filter_by_keys(duplicate_keys.filter("leads"), "left_semi").dropDuplicates(
                [key_column]
            )
        )
    return deduplicated.drop(key_column)


def _row_key(id_column: str, text_column: str) -> Column:
    """Build a composite key from the id and a content hash to distinguish rows with null or duplicate ids."""
    identifier = F.col(id_column).cast("bigint")
    return F.struct(
        F.coalesce(identifier, F.lit(0)).alias("id"),
        F.xxhash64(identifier, text_column).alias("hash"),
    )


def _label_duplicates(
    documents: DataFrame, likeness: SimilarityConfig, id_column: str, text_column: str
) -> DataFrame:
    """Return each row's ``id``, ``key``, ``n_shingles``, ``component_id`` and group representative flag (``leads``)."""
    spark = documents.sparkSession
    layout = Layout.for_similarity(likeness.similarity, likeness.miss_rate)
    texts = documents.select(
        F.col(id_column).cast("bigint").alias("id"),
        _row_key(id_column, text_column).alias("key"),
        utf8(text_column).alias("text"),
    )
    fields = "n_shingles bigint, digest binary, signature binary"
    sketch = map_texts(
        lambda batch: _compute_sketches(batch, likeness, layout), fields, "text"
    )
    with working_folder(spark, get_shared_folder(spark)) as folder:
        checkpoint = partial(_stored, folder)
        rows = checkpoint(with_fields(texts, sketch).drop("text"), "rows")
        representative_expr = (
            "min(struct(id IS NULL AS nameless, key, id, n_shingles, signature))"
        )
        distinct_sets = summarise(
            rows.filter("n_shingles > 0"),
            "digest",
            first=representative_expr,
            copies="count(*)",
        )
        nodes = checkpoint(
            distinct_sets.selectExpr(
                "monotonically_increasing_id() AS node", "digest", "copies", "first.*"
            ),
            "nodes",
        )
        components = _find_components(nodes, texts, likeness, layout, checkpoint)
        representatives = checkpoint(
            _find_group_representatives(nodes, components, checkpoint), "firsts"
        )
        labelled = salted_join(
            rows, broadcast_if_small(representatives), "digest", by="key"
        ).selectExpr(
            "* EXCEPT (digest, signature, first)",
            "coalesce(first.id, id) AS component_id",
            "key = coalesce(first.key, key) AS leads",
        )
        return materialise(labelled, "near-duplicates")


def _find_group_representatives(
    nodes: DataFrame, components: DataFrame, checkpoint: Store
) -> DataFrame:
    """Map each ``digest`` to its group's representative row (``first``), excluding the many singleton documents."""
    memberships = components.union(
        components.selectExpr("component AS node", "component").distinct()
    )
    duplicate_nodes = nodes.join(
        broadcast_if_small(memberships), "node", "left"
    ).filter("copies > 1 OR component IS NOT NULL")
    columns = (
        "digest",
        "coalesce(component, node) AS component",
        "struct(nameless, key, id) AS own",
    )
    grouped = checkpoint(duplicate_nodes.selectExpr(*columns), "groups")
    representatives = broadcast_if_small(
        summarise(grouped, "component", first="min(own)")
    )
    return salted_join(
        grouped, representatives, "component", "inner", by="digest"
    ).select("digest", "first")


def _stored(folder: str, rows: DataFrame, name: str) -> DataFrame:
    rows.write.parquet(f"{folder}/{name}")
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{folder}/{name}")


def _find_components(
    nodes: DataFrame,
    texts: DataFrame,
    likeness: SimilarityConfig,
    layout: Layout,
    checkpoint: Store,
) -> DataFrame:
    """Return ``(node, component)`` for each non-root node, where ``component`` is the smallest connected node."""

    def verify_cells(cells: DataFrame) -> DataFrame:
        projected = cells.select(
            "cell", "is_left", "is_right", "node", "label", "signature", "text"
        )
        return map_cells(
            projected,
            lambda *sides: _verify_candidate_pairs(*sides, likeness, layout),
            "high bigint, low bigint",
        )

    members = checkpoint(
        find_shared_buckets(
            checkpoint(filter_candidate_nodes(nodes, layout), "candidates"), layout
        ),
        "members",
    )
    primary_leaders = checkpoint(
        _assign_primary_leaders(members).join(
            nodes.select("node", "key", "n_shingles"), "node"
        ),
        "homes",
    )
    tiles = _with_tiles(primary_leaders, checkpoint)
    candidate_texts = (
        bloom_filter_join(texts, tiles, "key")
        .drop("id", "key")
        .dropDuplicates(["node"])
    )
    candidates = checkpoint(
        candidate_texts.join(nodes.select("node", "signature"), "node"), "suspects"
    )

    intra_tile_cells = candidates.selectExpr(
        "*",
        "explode(array_union(array(tile), if(leads, own_tiles, array()))) AS cell",
        *("true AS is_left", "true AS is_right", "node AS label"),
    )
    # A primary leader is the smallest node in its tiles, so each node has at most one parent and these edges form trees.
    intra_tile_edges = checkpoint(verify_cells(intra_tile_cells), "first-links")
    labels = find_roots(intra_tile_edges.toDF("node", "parent")).selectExpr(
        "node", "root AS label"
    )

    def with_labels(rows: DataFrame) -> DataFrame:
        joined = rows.join(broadcast_if_small(labels), "node", "left")
        return joined.withColumn("label", F.coalesce("label", "node"))

    buckets = checkpoint(merge_buckets(members), "buckets")
    tiled_buckets = with_labels(
        buckets.join(broadcast_if_small(tiles.select("node", "tile")), "node")
    )
    candidate_tiles = close_tiles(
        tiled_buckets, candidates.select("node", "signature"), layout
    )
    cross_tile_cells = with_labels(candidates.join(candidate_tiles, "node")).selectExpr(
        "*",
        "struct(least(tile, partner), greatest(tile, partner)) AS cell",
        *("tile < partner AS is_left", "tile > partner AS is_right"),
    )
    merged = connected_components(verify_cells(cross_tile_cells))
    relabelled = salted_join(
        labels,
        broadcast_if_small(merged.toDF("label", "component")),
        "label",
        by="node",
    )
    return merged.union(relabelled.selectExpr("node", "coalesce(component, label)"))


def _assign_primary_leaders(members: DataFrame) -> DataFrame:
    """Return each node's primary leader (``home``) and whether the node itself ``leads`` any bucket.

    The primary leader is the one under which the node collides with the most nodes. A node is its own primary leader
    only if it leads all its buckets. Preferring large buckets puts a large group's outliers in that group's full tiles,
    rather than in many small tiles that would each be compared with the entire group.
    """
    leader_expr = "min(struct(bucket = node, -met, bucket)).bucket"
    return summarise(members, "node", home=leader_expr, leads="any(bucket = node)")


def _with_tiles(primary_leaders: DataFrame, checkpoint: Store) -> DataFrame:
    """Add each node's ``tile`` and the tiles it leads (``own_tiles``). Only oversized groups span multiple tiles."""
    shard_count_expr = (
        f"ceil(sum(n_shingles + {SHINGLES_PER_TEXT}) / {SHINGLES_PER_TILE})"
    )
    oversized = broadcast_if_small(
        checkpoint(
            summarise(primary_leaders, "home", shards=shard_count_expr).filter(
                "shards > 1"
            ),
            "crowded",
        )
    )
    sharded = salted_join(primary_leaders, oversized, "home", by="node").join(
        oversized.toDF("node", "own_shards"), "node", "left"
    )
    return sharded.fillna(1, ["shards", "own_shards"]).selectExpr(
        "* EXCEPT (shards, own_shards)",
        "xxhash64(home, pmod(xxhash64(node), shards)) AS tile",
        "transform(sequence(0L, own_shards - 1), shard -> xxhash64(node, shard)) AS own_tiles",
    )


def _compute_sketches(
    texts: Sequence[bytes], likeness: SimilarityConfig, layout: Layout
) -> dict[str, Any]:
    sets = shingle_sets(texts, likeness.shingle_words)
    return {
        "n_shingles": [len(shingles) for shingles in sets],
        "digest": [xxh3_128_digest(shingles) for shingles in sets],
        "signature": compute_signatures(sets, layout.symbols),
    }


def _verify_candidate_pairs(
    left: JoinSide, right: JoinSide, likeness: SimilarityConfig, layout: Layout
) -> Iterable[tuple[int, int]]:
    """Verify a cell's candidates by exact Jaccard similarity and link each label to the smallest connected label."""
    pair_mask = candidate_pair_mask(left, right, layout, "label")
    left_indices = np.flatnonzero(pair_mask.any(axis=1))
    right_indices = np.flatnonzero(pair_mask.any(axis=0))
    if len(left_indices) == 0:
        return []
    left, right = take_rows(left, left_indices), take_rows(right, right_indices)
    texts = {
        node: text
        for side in (left, right)
        for node, text in zip(side["node"], side["text"])
    }
    shingles_by_node = dict(
        zip(texts, shingle_sets(list(texts.values()), likeness.shingle_words))
    )
    index = SetIndex([shingles_by_node[node] for node in right["node"]])
    threshold = Fraction(likeness.similarity).limit_denominator(1_000_000)
    labels = np.union1d(left["label"], right["label"])
    roots = labels.copy()
    right_label_indices = np.searchsorted(labels, right["label"])
    for node, label, is_candidate in zip(
        left["node"], left["label"], pair_mask[np.ix_(left_indices, right_indices)]
    ):
        root = roots[np.searchsorted(labels, label)]
        if (needs_check := is_candidate & (roots[right_label_indices] != root)).any():
            intersection_sizes, union_sizes = index.overlaps(shingles_by_node[node])
            is_match = needs_check & (
                intersection_sizes * threshold.denominator
                >= union_sizes * threshold.numerator
            )
            roots_to_merge = np.append(roots[right_label_indices[is_match]], root)
            roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
    return zip(labels[roots < labels].tolist(), roots[roots < labels].tolist())
