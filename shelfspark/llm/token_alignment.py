"""Align the tokens produced by two tokenizers, A and B, for the same texts.

Two tokens are *linked* if their byte ranges overlap. The connected components of the links are *groups*, which end at
token boundaries shared by A and B. Groups are found by pointer jumping: each token points to the last token it
overlaps, and the pointers are doubled until each reaches the final token of its group.

Texts are tokenized once into a materialized table, and neither texts nor tokens are shuffled. Link counts are
pre-aggregated by id pair within each task. To score documents, frequent pairs are broadcast and rare pairs are joined,
which bounds the broadcast size and avoids hot keys in the join.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfspark.llm.batches import blocks, map_batches, map_texts, with_fields
from shelfspark.llm.spans import SpanCache, split_into_spans, concat_per_text
from shelfspark.llm.tokenizer_files import Tokenizer
from shelfspark.operators.skew import lookup_join
from shelfspark.operators.tables import summarise
from shelfspark.storage.scratch import materialise, materialise_with_metrics

# Maximum number of frequent id pairs. A pair is frequent if it has at least 1 / FREQUENT_PAIRS of all links.
FREQUENT_PAIRS = 1_000_000
# Approximate bytes of A's packed ids that a task aligns at a time.
ALIGNED_BYTES = 1 << 19

Columns = dict[str, Any]


class Alignment(NamedTuple):
    """The result of :func:`align_tokenizers`. ``row`` is a surrogate key that uniquely identifies each document."""

    # ``row``, the document id, ``n_a``, ``n_b``, ``n_groups`` and ordered ``groups`` of token ids ``a`` and ``b``.
    groups: DataFrame
    # The same columns, with the groups formatted as ``a1,a2|b1;a3|b2,b3``.
    spelled: DataFrame
    # ``a_id``, ``b_id``, ``links`` (corpus-wide count) and ``best`` (whether that count is the maximum for ``b_id``).
    pairs: DataFrame
    # ``row``, ``n_links``, ``n_best`` (links whose pair is best) and ``count_sum`` (sum of each link's pair count).
    scores: DataFrame


def align_tokenizers(
    documents: DataFrame,
    a: Tokenizer,
    b: Tokenizer,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> Alignment:
    """Align the tokens of each full text. If either tokenizer adds a prefix space, it is applied to both.

    A text gets no tokens, zero counts and no groups if it is null or empty, or if either tokenizer fails to round-trip
    it byte for byte. Rows with duplicate or null ids are separate documents, other columns are ignored, and empty input
    returns empty results. A task holds even a very long text and all its tokens in memory, using many times its size.
    """
    sides = _Side.of(a), _Side.of(b)
    tokens_df = materialise(
        _tokenize_texts(
            documents.select(id_column, text_column).toDF("id", "text"), a, b
        ),
        "tokens",
    )
    partial_counts_df = _map_blocks(
        tokens_df, sides, _count_links, "pair bigint, links bigint"
    )
    pair_counts_df = summarise(
        partial_counts_df, "pair", links="sum(links)"
    ).selectExpr(
        "*",
        f"int(pair div {len(b.token_bytes)}) AS a_id",
        f"int(pair % {len(b.token_bytes)}) AS b_id",
    )
    # Each window partition is bounded by the size of A's vocabulary.
    ranked_df = pair_counts_df.selectExpr(
        "*", "links = max(links) OVER (PARTITION BY b_id) AS best"
    )
    pairs_df, totals = materialise_with_metrics(
        ranked_df, "token-pairs", links="coalesce(sum(links), 0)"
    )

    def build_groups_df(
        render: Callable[[pa.ListArray, pa.ListArray, np.ndarray], pa.Array],
        data_type: str,
    ) -> DataFrame:
        key_schema = f"row bigint, id {tokens_df.schema['id'].dataType.simpleString()}"
        schema = (
            f"{key_schema}, n_a bigint, n_b bigint, n_groups bigint, groups {data_type}"
        )
        groups_df = _map_blocks(
            tokens_df, sides, lambda block: _build_groups(block, render), schema
        )
        return groups_df.withColumnRenamed("id", id_column)

    return Alignment(
        groups=build_groups_df(
            _render_as_lists, "array<struct<a: array<int>, b: array<int>>>"
        ),
        spelled=build_groups_df(_render_as_text, "string"),
        pairs=pairs_df.select("a_id", "b_id", "links", "best"),
        scores=_score_links(
            tokens_df, sides, pairs_df, math.ceil(totals["links"] / FREQUENT_PAIRS)
        ),
    )


def group_labels(
    a_ends: np.ndarray, b_ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the group index of each token in A and B, given their end offsets in bytes."""
    last_in_b = np.searchsorted(b_ends, a_ends)
    last_in_a = np.searchsorted(a_ends, b_ends)
    # The two tokens that end a group would form a cycle, so make A's token the terminal and point it at itself.
    is_terminal = b_ends[last_in_b] == a_ends
    successors = np.concatenate(
        [
            np.where(is_terminal, np.arange(len(a_ends)), len(a_ends) + last_in_b),
            last_in_a,
        ]
    )
    while not np.array_equal(doubled := successors[successors], successors):
        successors = doubled
    labels = (np.cumsum(is_terminal) - 1)[successors]
    return labels[: len(a_ends)], labels[len(a_ends) :]


class _Side(NamedTuple):
    """Tokenizer metadata needed for alignment: the byte length of each token and the dtype of its packed ids."""

    lengths: np.ndarray
    packing: np.dtype

    @classmethod
    def of(cls, tokenizer: Tokenizer) -> "_Side":
        lengths = pc.binary_length(tokenizer.token_bytes).to_numpy()
        return cls(lengths, np.min_scalar_type(len(lengths) - 1).newbyteorder("<"))


class _Tokens:
    """One tokenizer's concatenated tokens for several texts. Text ``n`` covers ``bounds[n]:bounds[n + 1]``."""

    def __init__(self, packed: pa.Array, side: _Side) -> None:
        buffers = packed.to_pylist()
        self.ids = np.frombuffer(b"".join(buffers), side.packing).astype(np.int64)
        self.bounds = np.cumsum([0, *map(len, buffers)]) // side.packing.itemsize
        self.ends = np.cumsum(side.lengths[self.ids])
        self.vocabulary = len(side.lengths)


class _Block(NamedTuple):
    """Rows of the materialized token table. Both sides decode to the same bytes, so no link crosses a text boundary."""

    rows: pa.RecordBatch
    a: _Tokens
    b: _Tokens


def _tokenize_texts(texts: DataFrame, a: Tokenizer, b: Tokenizer) -> DataFrame:
    """Tokenize each text and return ``row``, ``id`` and the packed token ids ``a`` and ``b``."""
    prefix = a.prefix or b.prefix
    separators = a.separators & b.separators
    cache = SpanCache(
        lambda spans: pa.record_batch([a.ids(spans), b.ids(spans)], ["a", "b"])
    )

    def tokenize_block(block: Sequence[bytes]) -> Columns:
        prefixed_texts = [text and prefix.encode() + text for text in block]
        spans = split_into_spans(
            [text.decode(errors="replace") for text in prefixed_texts], separators
        )
        a_ids, b_ids = (
            concat_per_text(ids, spans) for ids in cache.rows_of(spans.values).columns
        )
        is_lossless = _round_trip_mask(a_ids, a, prefixed_texts) & _round_trip_mask(
            b_ids, b, prefixed_texts
        )
        return {
            "a": _pack_token_ids(a_ids, a, is_lossless),
            "b": _pack_token_ids(b_ids, b, is_lossless),
        }

    tokens_df = with_fields(
        texts, map_texts(tokenize_block, "a binary, b binary", "text")
    )
    return tokens_df.select(
        F.monotonically_increasing_id().alias("row"), "id", "a", "b"
    )


def _round_trip_mask(
    ids: pa.ListArray, tokenizer: Tokenizer, texts: Sequence[bytes]
) -> np.ndarray:
    decoded = pc.binary_join(
        pa.ListArray.from_arrays(ids.offsets, tokenizer.token_bytes.take(ids.values)),
        b"",
    )
    return pc.equal(decoded, pa.array(texts, pa.binary())).to_numpy(
        zero_copy_only=False
    )


def _pack_token_ids(
    ids: pa.ListArray, tokenizer: Tokenizer, keep_mask: np.ndarray
) -> list[bytes]:
    ids_per_text = np.split(
        ids.values.to_numpy().astype(_Side.of(tokenizer).packing),
        ids.offsets.to_numpy()[1:-1],
    )
    return [
        token_ids.tobytes() if keep else b""
        for token_ids, keep in zip(ids_per_text, keep_mask)
    ]


def _map_blocks(
    tokens_df: DataFrame,
    sides: Sequence[_Side],
    func: Callable[[_Block], Columns],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each block of the token table and build a DataFrame from the columns it returns."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in blocks(pc.binary_length(batch["a"]).to_numpy(), ALIGNED_BYTES):
                block = _Block(
                    batch[rows],
                    *map(_Tokens, (batch["a"][rows], batch["b"][rows]), sides),
                )
                yield pa.RecordBatch.from_pydict(func(block), arrow_schema)

    return map_batches(tokens_df, process_batches, schema)


def _compute_links(a: _Tokens, b: _Tokens) -> tuple[np.ndarray, np.ndarray]:
    """Return each link's id pair encoded as one integer, in text order, and the offsets of each text's links."""
    last_in_b = np.searchsorted(b.ends, a.ends)
    # Each A token starts in the last B token that its predecessor overlaps, unless those two end at the same offset.
    first_in_b = np.concatenate([[0], last_in_b + (b.ends[last_in_b] == a.ends)])[:-1]
    counts = last_in_b - first_in_b + 1
    link_offsets = np.concatenate([[0], np.cumsum(counts)])
    b_indices = np.arange(link_offsets[-1]) + np.repeat(
        first_in_b - link_offsets[:-1], counts
    )
    return (
        np.repeat(a.ids * b.vocabulary, counts) + b.ids[b_indices],
        link_offsets[a.bounds],
    )


def _count_links(block: _Block) -> Columns:
    return dict(
        zip(
            ("pair", "links"),
            pc.value_counts(_compute_links(block.a, block.b)[0]).flatten(),
        )
    )


def _build_groups(
    block: _Block, render: Callable[[pa.ListArray, pa.ListArray, np.ndarray], pa.Array]
) -> Columns:
    def group_by_label(tokens: _Tokens, labels: np.ndarray) -> pa.ListArray:
        offsets = np.concatenate([[0], np.cumsum(np.bincount(labels))])
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32), tokens.ids.astype(np.int32)
        )

    a_groups, b_groups = map(
        group_by_label, (block.a, block.b), group_labels(block.a.ends, block.b.ends)
    )
    bounds = np.searchsorted(a_groups.offsets, block.a.bounds).astype(np.int32)
    counts = {
        "n_a": np.diff(block.a.bounds),
        "n_b": np.diff(block.b.bounds),
        "n_groups": np.diff(bounds),
    }
    return {
        "row": block.rows["row"],
        "id": block.rows["id"],
        **counts,
        "groups": render(a_groups, b_groups, bounds),
    }


def _render_as_lists(a: pa.ListArray, b: pa.ListArray, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        bounds, pa.StructArray.from_arrays([a, b], ["a", "b"])
    )


def _render_as_text(a: pa.ListArray, b: pa.ListArray, bounds: np.ndarray) -> pa.Array:
    id_strings = (
        pc.binary_join(side.cast(pa.list_(pa.string())), ",") for side in (a, b)
    )
    return pc.binary_join(
        pa.ListArray.from_arrays(bounds, pc.binary_join_element_wise(*id_strings, "|")),
        ";",
    )


def _score_links(
    tokens_df: DataFrame, sides: Sequence[_Side], pairs_df: DataFrame, min_links: int
) -> DataFrame:
    """Score each row's links, using a broadcast lookup for pairs with at least ``min_links`` and a join otherwise."""
    frequent_pairs = (
        pairs_df.where(F.col("links") >= min_links)
        .selectExpr("pair", "links", "bigint(best) AS best")
        .toArrow()
    )
    # All rare pairs map to a sentinel entry that sorts last and scores zero.
    columns = zip(
        frequent_pairs.sort_by("pair").columns, (np.iinfo(np.int64).max, 0, 0)
    )
    broadcast_lookup = tokens_df.sparkSession.sparkContext.broadcast(
        [np.append(column, sentinel) for column, sentinel in columns]
    )

    def score_block(block: _Block) -> Columns:
        lookup_keys, link_counts, is_best = broadcast_lookup.value
        pair_keys, bounds = _compute_links(block.a, block.b)
        distinct = pa.array(pair_keys).dictionary_encode()
        indices = np.searchsorted(lookup_keys, distinct.dictionary)
        indices = np.where(
            lookup_keys[indices] == distinct.dictionary.to_numpy(), indices, -1
        )[distinct.indices.to_numpy()]

        def cumsum_at_bounds(values: np.ndarray) -> np.ndarray:
            return np.concatenate([[0], np.cumsum(values)])[bounds]

        return {
            "row": block.rows["row"],
            "n_links": np.diff(bounds),
            "n_best": np.diff(cumsum_at_bounds(is_best[indices])),
            "count_sum": np.diff(cumsum_at_bounds(link_counts[indices])),
            "rare": pa.ListArray.from_arrays(
                cumsum_at_bounds(indices < 0).astype(np.int32), pair_keys[indices < 0]
            ),
        }

    schema = "row bigint, n_links bigint, n_best bigint, count_sum bigint, rare array<bigint>"
    partial_scores_df = _map_blocks(tokens_df, sides, score_block, schema).selectExpr(
        "* EXCEPT (rare)", "explode_outer(rare) AS pair"
    )
    return summarise(
        lookup_join(
            partial_scores_df,
            pairs_df.where(F.col("links") < min_links),
            "pair",
            spread_nulls_by="row",
        ),
        "row",
        n_links="max(n_links)",
        n_best="max(n_best) + count_if(best)",
        count_sum="max(count_sum) + coalesce(sum(links), 0)",
    )
