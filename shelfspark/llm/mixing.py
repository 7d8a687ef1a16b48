"""Mix sources by target weight into shuffled shards that each approximate the overall source distribution.

A seeded hash buckets each source's documents into *blocks* of roughly equal size. A source's target becomes an exact
quota of *draws*, which cycle through its blocks; the last draw may be a partial block. A binary tree splits the quotas
across shards using multivariate hypergeometric sampling, which simulates a global shuffle of the draws. Each shard
then takes its own range of each source's permuted draws and shuffles its rows. Text is only shuffled in this last step.
"""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfspark.llm.batches import map_texts
from shelfspark.operators.tables import unique_column_name
from shelfspark.storage.scratch import materialise
from shelfspark.storage.sizes import broadcast_if_small

Source = str | None
Weights = Mapping[Source, float] | Callable[[list[Source]], Mapping[Source, float]]

# Bounds the size of the sampling plan, which has one row per source and is broadcast.
MAX_SOURCES = 1_000_000
# NumPy's hypergeometric sampler requires fewer than a billion items, so the block size grows to stay within this limit.
MAX_DRAWS = 500_000_000
# Maximum fan-out when one task splits a block range or a tree node.
BRANCHING = 1024

_NODE_SCHEMA = "shard bigint, shards bigint, quotas array<bigint>, starts array<bigint>"


@dataclass(frozen=True)
class MixConfig:
    """Configuration for a mix of ``volume`` times the corpus size, with each source capped at ``max_epochs`` epochs.

    ``weights`` maps sources to weights, or is a callable that builds the mapping from the sorted sources (null last).
    Sources without a weight are excluded. Sampling is deterministic given the ``identity`` columns and the ``seed``.
    """

    weights: Weights
    volume: float = 1.0
    max_epochs: int = 1
    seed: int = 0
    block_words: int = 16_384
    shard_words: int = 4_000_000
    source_column: str = "source"
    identity: Sequence[str] = ("doc_id", "text")


@dataclass(frozen=True)
class MixResult:
    """The mixed ``rows`` and a ``targets`` DataFrame with the ``source_size`` and ``target`` of each ``source``."""

    rows: DataFrame
    targets: DataFrame


def word_count(text: Column | str) -> Column:
    """Count the words in a text, returning 0 for null."""
    return map_texts(
        lambda texts: {"words": [len(text.split()) for text in texts]},
        "words bigint",
        text,
    )["words"]


def allocate_by_weight(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    total: Fraction,
    max_epochs: int,
) -> dict[Source, Fraction]:
    """Allocate ``total`` by weight. Cap each source at ``max_epochs`` times its size and redistribute the excess."""
    if min(weights.values(), default=0) < 0 or total < 0 or max_epochs < 1:
        raise ValueError(
            "weights and volume cannot be negative, and at least one epoch must be allowed"
        )
    targets = dict.fromkeys(sizes, Fraction(0))
    nonzero_weights = {
        source: Fraction(weights[source]) for source in sizes if weights.get(source)
    }
    remaining_weight = sum(nonzero_weights.values())
    for source in sorted(
        nonzero_weights, key=lambda source: sizes[source] / nonzero_weights[source]
    ):
        targets[source] = min(
            total * nonzero_weights[source] / remaining_weight,
            Fraction(max_epochs * sizes[source]),
        )
        total = total - targets[source]
        remaining_weight = remaining_weight - nonzero_weights[source]
    return targets


def mix_sources(
    documents: DataFrame, config: MixConfig, size: Column | None = None
) -> MixResult:
    """Sample whole documents according to ``config``. ``size`` defaults to the word count of ``text``.

    The output keeps the input columns and adds ``epoch`` (the zero-based occurrence index) and ``shard``. Each shard is
    one partition, in shuffled order. A source deviates from its target by at most half of one of its documents, and its
    documents' occurrence counts differ by at most one. The result is independent of the input partitioning.

    Null is treated as a regular source. A document of null or zero size is sampled with its block, unless its whole
    source is empty. Duplicate rows count separately, but hash to the same block. Empty input gives an empty mix.
    """
    spark = documents.sparkSession
    source = F.col(config.source_column).cast("string")
    row_hash = F.xxhash64(F.lit(config.seed), *config.identity)
    size = F.coalesce(
        (word_count("text") if size is None else size).cast("bigint"), F.lit(0)
    )
    doc_sizes = materialise(
        documents.select(
            source.alias("source"), row_hash.alias("point"), size.alias("size")
        ),
        "census",
    )
    sizes = _collect_source_sizes(doc_sizes)
    weights = (
        config.weights(list(sizes)) if callable(config.weights) else config.weights
    )
    targets = allocate_by_weight(
        sizes, weights, Fraction(config.volume) * sum(sizes.values()), config.max_epochs
    )
    shards = max(math.ceil(sum(targets.values()) / config.shard_words), 1)
    quotas = _compute_quotas(doc_sizes, sizes, targets, config.block_words)
    assignments = materialise(
        _assign_draws_to_shards(spark, quotas, shards, config.seed), "draws"
    )

    plan_column, draw_column, assignment_column = (
        unique_column_name(documents, stem) for stem in ("plan", "draw", "place")
    )
    quota = F.col(plan_column)
    assignment = F.col(assignment_column)
    plans = spark.createDataFrame(quotas).select(F.struct("*").alias(plan_column))
    sampled = _sample_documents(
        documents.join(F.broadcast(plans), source.eqNullSafe(quota["source"])),
        quota,
        row_hash,
        size,
        draw_column,
    )
    join_condition = (quota["number"] == assignment["number"]) & (
        F.col(draw_column) == assignment["draw"]
    )
    sharded = sampled.join(
        broadcast_if_small(assignments.select(F.struct("*").alias(assignment_column))),
        join_condition,
    )
    shuffled = sharded.repartitionById(
        shards, assignment["shard"].cast("int")
    ).sortWithinPartitions(F.xxhash64(row_hash, draw_column))
    rows = shuffled.withColumns(
        {
            "epoch": F.floor(F.col(draw_column) / quota["blocks"]),
            "shard": assignment["shard"],
        }
    )
    target_rows = [
        (name, sizes[name], float(target)) for name, target in targets.items()
    ]
    return MixResult(
        rows.drop(plan_column, draw_column, assignment_column),
        _create_dataframe(
            spark, target_rows, "source string, source_size bigint, target double"
        ),
    )


def _collect_source_sizes(doc_sizes: DataFrame) -> dict[Source, int]:
    totals = (
        doc_sizes.groupBy("source").agg(F.sum("size")).limit(MAX_SOURCES + 1).collect()
    )
    if len(totals) > MAX_SOURCES:
        raise ValueError(
            f"there are over {MAX_SOURCES} sources; group them before mixing"
        )
    return dict(sorted(totals, key=lambda row: (row["source"] is None, row["source"])))


def _compute_quotas(
    doc_sizes: DataFrame,
    sizes: Mapping[Source, int],
    targets: Mapping[Source, Fraction],
    block_words: int,
) -> pa.Table:
    """Compute the quota of each sampled source.

    Each row has the source's index (``number``), its block count (``blocks``), its number of full draws (``whole``)
    and the words remaining for a final partial draw (``rest``).
    """
    block_words = max(block_words, math.ceil(sum(targets.values()) / MAX_DRAWS))
    sampled_sources = [source for source, target in targets.items() if target]
    block_counts = {
        source: math.ceil(sizes[source] / block_words) for source in sampled_sources
    }
    rows = [
        (
            source,
            index,
            block_counts[source],
            targets[source] // sizes[source],
            float(targets[source] % sizes[source]),
        )
        for index, source in enumerate(sampled_sources)
    ]
    plans = _create_dataframe(
        doc_sizes.sparkSession,
        rows,
        "source string, number int, blocks bigint, epochs bigint, rest double",
    )
    bucketed = doc_sizes.join(
        F.broadcast(plans), doc_sizes["source"].eqNullSafe(plans["source"])
    )
    bucketed = bucketed.selectExpr("number", "pmod(point, blocks) AS block", "size")
    # Find the block where the last epoch ends by narrowing a range, to avoid a running total over a whole source.
    cutoffs = plans.selectExpr("number", "0L AS first", "rest")
    for level in reversed(
        range(math.ceil(math.log(max(block_counts.values(), default=1) + 1, BRANCHING)))
    ):
        step = BRANCHING**level
        in_range = bucketed.join(F.broadcast(cutoffs), "number").where(
            f"block - first BETWEEN 0 AND {step * BRANCHING - 1}"
        )
        range_start = F.expr(f"block - block % {step} AS first")
        range_sizes = in_range.groupBy("number", "rest", range_start).agg(
            F.sum("size").alias("n")
        )
        remainder_expr = (
            "rest - (sum(n) OVER (PARTITION BY number ORDER BY first) - n) AS rest"
        )
        cutoffs = (
            range_sizes.selectExpr("number", "first", "n", remainder_expr)
            .where("rest >= 0 AND rest < n")
            .drop("n")
        )
    plans_with_cutoffs = plans.drop("rest").join(F.broadcast(cutoffs), "number")
    quotas = plans_with_cutoffs.selectExpr(
        "source", "number", "blocks", "epochs * blocks + first AS whole", "rest"
    )
    return quotas.toArrow().sort_by("number")


def _sample_documents(
    documents: DataFrame,
    quota: Column,
    row_hash: Column,
    size: Column,
    draw_column: str,
) -> DataFrame:
    """Return each document once per draw that selects it, with the draw index in ``draw_column``."""
    block = F.pmod(row_hash, quota["blocks"])
    full_draws = F.when(
        block < quota["whole"], F.sequence(block, quota["whole"] - 1, quota["blocks"])
    )
    last_block = documents.where(
        (block == quota["whole"] % quota["blocks"]) & (quota["rest"] > 0)
    )
    cumulative_window = (
        Window.partitionBy(quota["number"])
        .orderBy(row_hash)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    midpoints = last_block.withColumn(draw_column, size).withColumn(
        draw_column, F.sum(draw_column).over(cumulative_window) - F.col(draw_column) / 2
    )
    partial_draw_rows = midpoints.where(F.col(draw_column) < quota["rest"]).withColumn(
        draw_column, quota["whole"]
    )
    return documents.withColumn(draw_column, F.explode(full_draws)).union(
        partial_draw_rows
    )


def _assign_draws_to_shards(
    spark: SparkSession, quotas: pa.Table, shards: int, seed: int
) -> DataFrame:
    """Assign a ``shard`` to each ``draw`` of each source ``number``."""
    draw_counts = (
        quotas["whole"].to_numpy() + (quotas["rest"].to_numpy() > 0)
    ).tolist()
    nodes = _create_dataframe(
        spark, [(0, shards, draw_counts, [0] * len(draw_counts))], _NODE_SCHEMA
    )
    max_shards_per_node = shards
    while max_shards_per_node > 1:
        max_shards_per_node = math.ceil(max_shards_per_node / BRANCHING)
        nodes = _split_nodes(nodes, max_shards_per_node, seed).repartition("shard")
    rng = np.random.default_rng(seed)
    permutations = [
        (index, count, *_permutation_params(count, rng))
        for index, count in enumerate(draw_counts)
    ]
    shard_quotas = nodes.selectExpr(
        "shard", "posexplode(arrays_zip(quotas, starts)) AS (number, own)"
    )
    slot_expr = "explode(sequence(own.starts, own.starts + own.quotas - 1)) AS slot"
    slots = shard_quotas.where("own.quotas > 0").selectExpr(
        "shard", "number", slot_expr
    )
    permutations_df = F.broadcast(
        _create_dataframe(
            spark, permutations, "number int, draws bigint, stride bigint, shift bigint"
        )
    )
    return slots.join(permutations_df, "number").selectExpr(
        "number", "(stride * slot + shift) % draws AS draw", "shard"
    )


def _permutation_params(count: int, rng: np.random.Generator) -> tuple[int, int]:
    """Return the stride and shift of a random affine permutation of ``range(count)``."""
    while math.gcd(stride := int(rng.integers(1, count + 1)), count) != 1:
        continue
    return stride, int(rng.integers(count))


def _split_nodes(nodes: DataFrame, max_shards_per_node: int, seed: int) -> DataFrame:
    """Recursively split tree nodes until each covers at most ``max_shards_per_node`` shards."""
    schema = to_arrow_schema(StructType.fromDDL(_NODE_SCHEMA))

    def split_node(
        shard: int, shards: int, quotas: np.ndarray, starts: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        if shards <= max_shards_per_node:
            yield pa.record_batch(
                [[shard], [shards], [quotas], [starts]], schema=schema
            )
            return
        left_shards = shards // 2
        # Seed a separate generator for each node so that task retries produce the same split.
        rng = np.random.default_rng([seed, shard, shards])
        left_quotas = rng.multivariate_hypergeometric(
            quotas, int(quotas.sum()) * left_shards // shards
        )
        yield from split_node(shard, left_shards, left_quotas, starts)
        yield from split_node(
            shard + left_shards,
            shards - left_shards,
            quotas - left_quotas,
            starts + left_quotas,
        )

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for node in batch.to_pylist():
                yield from split_node(
                    node["shard"],
                    node["shards"],
                    np.array(node["quotas"]),
                    np.array(node["starts"]),
                )

    return nodes.mapInArrow(split_batches, _NODE_SCHEMA)


def _create_dataframe(
    spark: SparkSession, rows: Sequence[tuple], fields: str
) -> DataFrame:
    schema = to_arrow_schema(StructType.fromDDL(fields))
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )
