"""Count tokens in texts of any length by encoding overlapping chunks and merging the results.

Tokens can be wrong near a chunk's edges, where a word, combining accent or special token was split. However, a
tokenizer scans left to right and encodes each word independently. Once two chunks start a word at the same character,
away from the edges of both, their subsequent tokens agree. That position is a *stable boundary*: the earlier chunk's
tokens up to it, followed by the later chunk's, match the tokens of the full text. If an overlap has no stable boundary,
it is extended until it does.

Rows are processed independently, so no shuffle is required.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import islice
from typing import Any, NamedTuple

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from shelfspark.llm.batches import BLOCK_BYTES, blocks, map_texts, with_fields
from shelfspark.llm.spans import SpanCache, split_into_spans, concat_per_text
from shelfspark.llm.tokenizer_files import Tokenizer


@dataclass(frozen=True)
class ChunkConfig:
    """Chunking settings: a chunk starts every ``size`` characters and overlaps the next by ``overlap`` characters."""

    size: int = 8192
    overlap: int = 512

    def __post_init__(self) -> None:
        if self.size < 1 or self.overlap < 1:
            raise ValueError("the size and the overlap of chunks must be positive")

    def starts(self, length: int) -> range:
        """Return the chunk start offsets for a text of the given length. An empty text still has one chunk."""
        return range(0, max(length - self.overlap, 1), self.size)


def count_tokens(
    documents: DataFrame,
    tokenizer: Tokenizer,
    chunking: ChunkConfig = ChunkConfig(),
    *,
    text_column: str = "text",
) -> DataFrame:
    """Add ``n_tokens``, matching the tokenizer library's count for each full text, and ``n_bytes``, its UTF-8 size.

    No special tokens are added. Null or empty texts get zero counts. Each input row yields one output row, so empty
    input returns no rows. A very long text is held in memory twice, but its tokens only one block at a time. A single
    word must be encoded in one piece.
    """
    encoder = ChunkedEncoder(tokenizer, chunking)

    def compute_counts(block: Sequence[bytes]) -> dict[str, Any]:
        texts = [text.decode(errors="replace") for text in block]
        return {
            "n_bytes": [*map(len, block)],
            "n_tokens": [sum(map(len, runs)) for runs in encoder.token_runs(texts)],
        }

    return with_fields(
        documents,
        map_texts(compute_counts, "n_bytes bigint, n_tokens bigint", text_column),
    )


class _Chunk(NamedTuple):
    """The tokens of ``text[start:end]``. ``word_starts`` is a token's character offset if it starts a word, else -1."""

    start: int
    end: int
    ids: np.ndarray
    word_starts: np.ndarray


class ChunkedEncoder:
    """Encodes texts in chunks, producing the same tokens as encoding each text in full."""

    def __init__(self, tokenizer: Tokenizer, chunking: ChunkConfig) -> None:
        self._tokenizer = tokenizer
        self._chunking = chunking
        self._memo = SpanCache(tokenizer.ids_and_word_starts)

    def token_runs(self, texts: Sequence[str]) -> Iterator[Iterator[np.ndarray]]:
        """Return an iterator of consecutive token id arrays per text. Each must be exhausted before the next."""
        texts = [text and self._tokenizer.prefix + text for text in texts]
        chunk_starts = [self._chunking.starts(len(text)) for text in texts]
        width = self._chunking.size + self._chunking.overlap
        chunks = self._encoded(
            [
                (text, start, start + width)
                for text, starts in zip(texts, chunk_starts)
                for start in starts
            ]
        )
        return (
            self._spliced(text, islice(chunks, len(starts)))
            for text, starts in zip(texts, chunk_starts)
        )

    def _spliced(self, text: str, chunks: Iterator[_Chunk]) -> Iterator[np.ndarray]:
        # Tokens in ``left`` before ``start_index`` were already emitted from the previous chunk.
        left = next(chunks)
        start_index = 0
        extension = self._chunking.overlap
        for right in chunks:
            while left.end < right.end:
                if boundary := _find_stable_boundary(
                    left, start_index, right, self._tokenizer.reach
                ):
                    yield left.ids[start_index : boundary[0]]
                    left = right
                    start_index = boundary[1]
                    extension = self._chunking.overlap
                else:
                    # Doubling the extension keeps the total work linear, even if the text is a single word.
                    (left,) = self._encoded([(text, left.start, left.end + extension)])
                    extension *= 2
        yield left.ids[start_index:]

    def _encoded(self, text_ranges: Sequence[tuple[str, int, int]]) -> Iterator[_Chunk]:
        """Encode each ``(text, start, end)`` with offsets, one block at a time."""
        sizes = np.array(
            [min(end, len(text)) - start for text, start, end in text_ranges], np.int64
        )
        for block in blocks(sizes, BLOCK_BYTES):
            chunk_texts = [text[start:end] for text, start, end in text_ranges[block]]
            spans = split_into_spans(chunk_texts, self._tokenizer.separators)
            rows = self._memo.rows_of(spans.values)
            lengths = pc.utf8_length(spans.values).to_numpy()
            # Shift each chunk's spans from block-relative to text-relative offsets.
            chunk_starts = [start for _, start, _ in text_ranges[block]]
            shifts = chunk_starts - (np.cumsum(sizes[block]) - sizes[block])
            span_starts = (
                np.cumsum(lengths) - lengths + np.repeat(shifts, spans.value_lengths())
            )
            relative_starts = rows["starts"].values.to_numpy()
            word_starts = np.where(
                relative_starts < 0,
                -1,
                relative_starts + np.repeat(span_starts, rows["ids"].value_lengths()),
            )
            ids = rows["ids"].values.to_numpy()
            bounds = concat_per_text(rows["ids"], spans).offsets.to_pylist()
            for start, size, token_slice in zip(
                chunk_starts, sizes[block].tolist(), map(slice, bounds, bounds[1:])
            ):
                yield _Chunk(
                    start, start + size, ids[token_slice], word_starts[token_slice]
                )


def _find_stable_boundary(
    left: _Chunk, start_index: int, right: _Chunk, margin: int
) -> tuple[int, int] | None:
    """Return the token index in each chunk at which the two can be merged, or None if there is no stable boundary.

    Both chunks must start a word there, more than ``margin`` words from their edges. As a safeguard, there must be at
    least two such positions, and the chunks must have identical tokens between the first and the last.
    """
    left_idx, right_idx = (
        np.flatnonzero(chunk.word_starts >= 0)[margin:-margin]
        for chunk in (left, right)
    )
    left_idx = left_idx[
        (left_idx >= start_index) & (left.word_starts[left_idx] >= right.start)
    ]
    right_idx = right_idx[right.word_starts[right_idx] < left.end]
    _, left_matches, right_matches = np.intersect1d(
        left.word_starts[left_idx], right.word_starts[right_idx], return_indices=True
    )
    left_idx = left_idx[left_matches]
    right_idx = right_idx[right_matches]
    if len(left_idx) > 1 and np.array_equal(
        left.ids[left_idx[0] : left_idx[-1]], right.ids[right_idx[0] : right_idx[-1]]
    ):
        return left_idx[0], right_idx[0]
    return None
