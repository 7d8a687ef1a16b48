"""Substring deduplication: remove passages that already appear in an earlier document.

Each sliding window of words gets a Rabin-Karp hash. A shuffle co-locates equal hashes, and a window is marked as a
duplicate if a document with a smaller id also contains it. Each document's duplicate windows are then merged into
maximal intervals and removed.

Shuffling one row per window would move several times the corpus size, so windows are *packed* into one array per
destination bucket, at just over eight bytes per window. A second, independent hash selects the bucket, and the bucket
count scales with the corpus. This keeps the per-window collision probability below 1e-12 at any corpus size.
"""

import math
from collections.abc import Iterator, Sequence
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.llm.batches import (
    map_batches,
    map_texts,
    text_blocks,
    utf8,
    with_fields,
)
from shelfspark.llm.words import (
    SECOND_BASE,
    RollingHash,
    HashedWords,
    window_coverage_mask,
    find_equal_runs,
    mix_hash64,
    find_true_runs,
    find_word_bounds,
)
from shelfspark.operators.tables import unique_column_name

# Bytes of text whose windows a task holds in memory at once, before and after a shuffle.
BUCKET_BYTES = 4 << 20
# Maximum packed rows per block of that size. Higher bucket counts use multiple shuffle rounds to avoid tiny rows.
MAX_FAN_OUT = 16_384

_PACKED_WINDOWS_SCHEMA = "route int, hashes binary, details binary"
_REMOVAL_SCHEMA = "n_words bigint, n_removed bigint, removed array<struct<start: bigint, end: bigint>>, kept_text string"


class _Windows(NamedTuple):
    """Parallel arrays with one entry per window. ``repeated`` marks windows known to occur under a smaller id."""

    hashes: np.ndarray
    ids: np.ndarray
    buckets: np.ndarray
    repeated: np.ndarray

    def take(self, selection: np.ndarray | slice) -> "_Windows":
        return _Windows(*(column[selection] for column in self))


def remove_repeated_passages(
    documents: DataFrame,
    window: int = 50,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove every sequence of ``window`` words that also appears in a document with a smaller integer id.

    Adds ``n_words``, ``n_removed``, ``removed`` (maximal word intervals, zero-based and end-exclusive) and
    ``kept_text``, which preserves the spacing of the remaining words. Duplicates are detected on the original input.

    Null texts stay null, and texts shorter than a window are unchanged. Duplicates within a text, or between rows with
    the same id, are not removed. Rows with a null id are excluded from matching. Empty input returns no rows. Even a
    very long text is processed in one piece, using about 20 times its size in memory.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    doc_id = F.col(id_column).cast("bigint")
    texts = documents.select(
        doc_id.alias("id"), utf8(text_column).alias("text")
    ).dropna()
    key_column = unique_column_name(documents, "owner")
    hashes_column = unique_column_name(documents, "hashes")
    # A document's windows are spread across all buckets, so map-side aggregation would not help this shuffle.
    repeats = (
        _find_repeated_windows(texts, window)
        .repartition("id")
        .groupBy("id")
        .agg(F.collect_list("hash"))
    )
    # Use a synthetic join key for null ids to avoid skewing a single partition.
    join_condition = (
        F.coalesce(doc_id, F.xxhash64(text_column)) == F.col(key_column)
    ) & doc_id.isNotNull()
    joined_df = documents.join(
        repeats.toDF(key_column, hashes_column), join_condition, "left"
    )
    removal = map_texts(
        lambda block, hashes: _remove_repeats_from_block(block, hashes, window),
        _REMOVAL_SCHEMA,
        text_column,
        F.col(hashes_column),
    )
    deduplicated_df = with_fields(joined_df, removal).drop(key_column, hashes_column)
    return deduplicated_df.withColumn("kept_text", F.coalesce("kept_text", text_column))


def _find_repeated_windows(texts: DataFrame, window: int) -> DataFrame:
    """Return the ``(id, hash)`` of every window that also appears in a document with a smaller id."""
    text_bytes = texts.select(F.sum(F.length("text"))).first()[0] or 0
    n_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    min_buckets = max(text_bytes / BUCKET_BYTES, min(4 * n_partitions, MAX_FAN_OUT))
    n_rounds = math.ceil(math.log(min_buckets, MAX_FAN_OUT))
    fan_out = math.ceil(min_buckets ** (1 / n_rounds))

    def hash_and_pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, block in text_blocks(batch["text"], BUCKET_BYTES):
                windows = _hash_windows(
                    batch["id"][rows].to_numpy(), block, window, fan_out**n_rounds
                )
                yield _pack_windows(
                    _mark_duplicate_windows(windows), fan_out, fan_out ** (n_rounds - 1)
                )

    def find_duplicates(packed: pa.Table) -> pa.Table:
        windows = _mark_duplicate_windows(_unpack_windows(packed))
        duplicates = windows.take(windows.repeated)
        return pa.table(
            {"id": duplicates.ids, "hash": duplicates.hashes.view(np.int64)}
        )

    packed_df = map_batches(texts, hash_and_pack, _PACKED_WINDOWS_SCHEMA)
    for rounds_left in range(n_rounds - 1, 0, -1):
        packed_df = _reroute_windows(packed_df, fan_out, fan_out**rounds_left)
    # Buckets are equal in size, so assign them round-robin. Hash partitioning would heavily skew some tasks.
    return (
        packed_df.repartitionById(n_partitions, "route")
        .groupBy("route")
        .applyInArrow(find_duplicates, "id bigint, hash bigint")
    )


def _reroute_windows(
    packed_df: DataFrame, fan_out: int, buckets_per_route: int
) -> DataFrame:
    """Repack windows into finer-grained routes, salting each route into groups about the size of one bucket."""

    def repack(group: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            [
                _pack_windows(
                    _mark_duplicate_windows(_unpack_windows(group)),
                    fan_out,
                    buckets_per_route // fan_out,
                )
            ]
        )

    salted_df = packed_df.withColumn(
        "load", F.pmod(F.xxhash64("hashes", "details"), F.lit(buckets_per_route))
    )
    return salted_df.groupBy("route", "load").applyInArrow(
        repack, _PACKED_WINDOWS_SCHEMA
    )


def _hash_windows(
    ids: np.ndarray, texts: Sequence[bytes], window: int, bucket_count: int
) -> _Windows:
    words = HashedWords(texts)
    text_indices, starts = words.windows(window)
    buckets = mix_hash64(
        RollingHash(words.hashes, SECOND_BASE).of(starts, window)
    ) % np.uint64(bucket_count)
    hashes = RollingHash(words.hashes).of(starts, window)
    return _Windows(
        hashes, ids[text_indices], buckets.view(np.int64), np.zeros(len(starts), bool)
    )


def _mark_duplicate_windows(windows: _Windows) -> _Windows:
    """Mark windows whose hash also occurs under a smaller id, and deduplicate by hash and id."""
    order = np.argsort(windows.hashes)
    _, counts = find_equal_runs(windows.hashes[order])
    candidates = order[np.repeat(counts > 1, counts)]
    # Sort marked entries first within each (hash, id) so that the flag survives deduplication.
    candidates = candidates[
        np.lexsort(
            (
                ~windows.repeated[candidates],
                windows.ids[candidates],
                windows.hashes[candidates],
            )
        )
    ]
    curr, prev = candidates[1:], candidates[:-1]
    same_hash = windows.hashes[curr] == windows.hashes[prev]
    same_id = windows.ids[curr] == windows.ids[prev]
    repeated = windows.repeated.copy()
    keep_mask = np.ones(len(order), bool)
    repeated[curr[same_hash]] = True
    keep_mask[curr[same_hash & same_id]] = False
    return windows._replace(repeated=repeated).take(keep_mask)


def _pack_windows(
    windows: _Windows, fan_out: int, buckets_per_route: int
) -> pa.RecordBatch:
    """Pack windows into one row per route, a shuffle key covering ``buckets_per_route`` consecutive buckets.

    Windows already marked as duplicates need no further comparison, so they are spread across buckets to avoid skew.
    However common a passage is, its bucket receives only one entry from each input block.
    """
    bucket_count = fan_out * buckets_per_route
    buckets = windows.buckets.copy()
    duplicates = windows.take(windows.repeated)
    salts = (mix_hash64(duplicates.ids) ^ duplicates.hashes) % np.uint64(bucket_count)
    buckets[windows.repeated] = (
        duplicates.buckets // bucket_count * bucket_count + salts.view(np.int64)
    )
    order = np.argsort(
        (buckets // buckets_per_route % fan_out).astype(np.uint16), kind="stable"
    )
    windows = windows._replace(buckets=buckets).take(order)
    routes = windows.buckets // buckets_per_route
    starts, counts = find_equal_runs(routes)
    groups = [
        windows.take(slice(start, start + count))
        for start, count in zip(starts, counts)
    ]
    details = (
        np.concatenate([np.diff(group.ids, prepend=0), group.buckets, group.repeated])
        for group in groups
    )
    return pa.record_batch(
        {
            "route": routes[starts].astype(np.int32),
            "hashes": pa.array(
                [group.hashes.tobytes() for group in groups], pa.binary()
            ),
            "details": pa.array(
                [pa.compress(values, "zstd", asbytes=True) for values in details],
                pa.binary(),
            ),
        }
    )


def _unpack_windows(packed: pa.Table) -> _Windows:
    parts = []
    for hashes, details in zip(
        packed["hashes"].to_pylist(), packed["details"].to_pylist()
    ):
        values = np.frombuffer(
            pa.decompress(details, 3 * len(hashes), "zstd"), np.int64
        )
        id_deltas, buckets, repeated = values.reshape(3, -1)
        parts.append(
            (
                np.frombuffer(hashes, np.uint64),
                np.cumsum(id_deltas),
                buckets,
                repeated.astype(bool),
            )
        )
    return _Windows(*map(np.concatenate, zip(*parts)))


def _remove_repeats_from_block(
    texts: Sequence[bytes], repeats: pa.ListArray, window: int
) -> dict[str, Any]:
    """Compute a block's removal columns. ``kept_text`` is null for unchanged texts to avoid serializing them again."""
    results = [
        (
            _remove_repeats_from_text(text, hashes.values.to_numpy(), window)
            if hashes.is_valid
            else (len(text.split()), 0, [], None)
        )
        for text, hashes in zip(texts, repeats)
    ]
    return dict(zip(("n_words", "n_removed", "removed", "kept_text"), zip(*results)))


def _remove_repeats_from_text(
    text: bytes, repeats: np.ndarray, window: int
) -> tuple[int, int, list[tuple[int, int]], bytes | None]:
    words = HashedWords([text])
    _, starts = words.windows(window)
    hashes = RollingHash(words.hashes).of(starts, window).view(np.int64)
    is_removed = window_coverage_mask(
        starts[np.isin(hashes, repeats)], window, len(words.hashes)
    )
    if not is_removed.any():
        return len(is_removed), 0, [], None
    # Each word's range includes its trailing whitespace. The first word's also includes any leading whitespace.
    offsets = np.concatenate(
        [[0], find_word_bounds(np.frombuffer(text, np.uint8))[0][1:], [len(text)]]
    )
    kept_text = b"".join(
        text[offsets[start] : offsets[end]]
        for start, end in zip(*find_true_runs(~is_removed))
    )
    intervals = list(zip(*(bounds.tolist() for bounds in find_true_runs(is_removed))))
    return (
        len(is_removed),
        int(is_removed.sum()),
        intervals,
        kept_text.rstrip() if is_removed[-1] else kept_text,
    )
