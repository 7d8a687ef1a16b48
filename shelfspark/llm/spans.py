"""Span-level caching to avoid re-tokenizing repeated words.

A text is split into *spans* at positions that do not affect its tokenization, roughly before every word. Most spans
repeat, so each task caches their tokens and calls the tokenizer library only on cache misses.
"""

from collections.abc import Callable, Collection, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfspark.llm.batches import blocks

# Approximate size at which the cache is cleared.
MEMO_BYTES = 96 << 20
# Batch size for encoding cache misses. Tokenizer libraries use on the order of 100 times their input size in memory.
PORTION_BYTES = 1 << 14

_BYTES_PER_ENTRY = 130
# Whether a UTF-8 lead byte guarantees a visible character. The excluded ranges contain whitespace and space markers.
_VISIBLE = np.isin(
    np.arange(256), [*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xEE)]
)


def split_into_spans(texts: Sequence[str], separators: Collection[str]) -> pa.ListArray:
    """Split each text into spans, starting a new one at every separator that follows a visible character."""
    encoded = [text.encode() for text in texts]
    data = np.frombuffer(b"".join(encoded), np.uint8)
    text_offsets = np.cumsum([0, *map(len, encoded)])
    is_start = np.zeros(len(data) + 1, bool)
    for separator in separators:
        is_start[1:-1] |= data[1:] == ord(separator)
    separator_offsets = np.flatnonzero(is_start)
    prev_char_offsets = separator_offsets - 1
    for _ in range(3):
        prev_char_offsets -= data[prev_char_offsets] & 0xC0 == 0x80
    is_start[separator_offsets], is_start[text_offsets] = (
        _VISIBLE[data[prev_char_offsets]],
        True,
    )
    span_offsets = np.flatnonzero(is_start).astype(np.int32)
    spans = pa.StringArray.from_buffers(
        len(span_offsets) - 1, pa.py_buffer(span_offsets), pa.py_buffer(data)
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(span_offsets, text_offsets).astype(np.int32), spans
    )


def concat_per_text(lists: pa.ListArray, spans: pa.ListArray) -> pa.ListArray:
    """Concatenate per-span lists into one list per text."""
    return pa.ListArray.from_arrays(lists.offsets.take(spans.offsets), lists.values)


class SpanCache:
    """Size-bounded cache of the row that ``encode`` returns for each span."""

    def __init__(self, encode: Callable[[list[str]], pa.RecordBatch]) -> None:
        self._encode, self._limit = encode, MEMO_BYTES
        self._forget()

    def rows_of(self, spans: pa.StringArray) -> pa.RecordBatch:
        """Return one row per span, encoding any spans that are not yet cached."""
        if self._key_bytes + self._rows.nbytes > self._limit:
            self._forget()
        distinct = spans.dictionary_encode()
        index_by_span = self._places
        keys = distinct.dictionary.to_numpy(zero_copy_only=False)
        row_indices = np.array(
            [index_by_span.setdefault(key, len(index_by_span)) for key in keys],
            np.int32,
        )
        is_miss = row_indices >= len(self._rows)
        keys, sizes = (
            keys[is_miss],
            pc.binary_length(distinct.dictionary).to_numpy()[is_miss],
        )
        new_batches = [
            self._encode(keys[block].tolist()) for block in blocks(sizes, PORTION_BYTES)
        ]
        self._rows = pa.concat_batches([self._rows, *new_batches])
        self._key_bytes += int(sizes.sum()) + _BYTES_PER_ENTRY * len(keys)
        return self._rows.take(row_indices[distinct.indices.to_numpy()])

    def _forget(self) -> None:
        self._places: dict[str, int] = {}
        self._rows, self._key_bytes = self._encode([]), 0
