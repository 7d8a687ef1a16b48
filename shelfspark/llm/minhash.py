"""Compute word shingle sets and b-bit MinHash signatures, and compare them between two groups of texts."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from shelfspark.llm.batches import BLOCK_BYTES, blocks
from shelfspark.llm.words import RollingHash, HashedWords, find_equal_runs, mix_hash64

# A signature is a sequence of *symbols*, each the low 32 bits of one MinHash value. With fewer bits, no symbol in a
# large corpus would be unique, and unique symbols are needed to filter out texts that only share boilerplate.
SYMBOL_DTYPE = np.dtype("<u4")
# Hamming distances are accumulated as uint8.
MAX_SYMBOLS = 255
# Fewer chunks would suffice for similarities near 1, but would produce too many false-positive candidate pairs.
MIN_CHUNKS = 8
_MAX_SYMBOLS_PER_BATCH = 1 << 22


@dataclass(frozen=True)
class Layout:
    """How a signature is split into ``chunks`` of ``width`` symbols for multi-index hashing (Norouzi et al., 2012).

    Two signatures within Hamming distance ``radius`` must have a chunk with at most one mismatch.
    """

    chunks: int
    width: int

    @property
    def symbols(self) -> int:
        return self.chunks * self.width

    @property
    def radius(self) -> int:
        return 2 * self.chunks - 1

    def miss_rate(self, similarity: float) -> float:
        """Return the probability that a pair with this Jaccard similarity falls outside the Hamming radius."""
        return sum(
            math.comb(self.symbols, distance)
            * (1 - similarity) ** distance
            * similarity ** (self.symbols - distance)
            for distance in range(self.radius + 1, self.symbols + 1)
        )

    @classmethod
    def for_similarity(cls, similarity: float, miss_rate: float) -> "Layout":
        """Return a layout that meets ``miss_rate`` at ``similarity``, preferring wider chunks, then fewer of them."""
        if not 0 < similarity <= 1:
            raise ValueError("the similarity must be above 0 and at most 1")
        for width in (5, 4, 3, 2):
            for num_chunks in range(MIN_CHUNKS, MAX_SYMBOLS // width + 1):
                if cls(num_chunks, width).miss_rate(similarity) <= miss_rate:
                    return cls(num_chunks, width)
        raise ValueError(
            f"{MAX_SYMBOLS} symbols cannot reach a miss rate of {miss_rate} at similarity {similarity}"
        )


def shingle_sets(texts: Sequence[bytes], shingle_words: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted hashes, after lowercasing A-Z.

    A text with fewer than ``shingle_words`` words is treated as a single shingle.
    """
    # Process one block at a time to bound memory, as the intermediate arrays are much larger than the texts.
    slices = blocks(np.fromiter(map(len, texts), np.int64, len(texts)), BLOCK_BYTES)
    return [
        shingles
        for block_slice in slices
        for shingles in _shingle_block(texts[block_slice], shingle_words)
    ]


def _shingle_block(texts: Sequence[bytes], shingle_words: int) -> list[np.ndarray]:
    words = HashedWords([text.lower() for text in texts])
    lengths = np.clip(words.counts, 1, shingle_words)
    text_indices, starts = words.windows(lengths)
    hashes = mix_hash64(RollingHash(words.hashes).of(starts, lengths[text_indices]))
    sorted_hashes = map(
        np.sort,
        np.split(hashes, np.searchsorted(text_indices, np.arange(1, len(texts)))),
    )
    return [shingles[find_equal_runs(shingles)[0]] for shingles in sorted_hashes]


def compute_signatures(sets: Sequence[np.ndarray], num_symbols: int) -> list[bytes]:
    """Compute the MinHash signature of each set. An empty set gets an all-zero signature."""
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    shingles = np.concatenate(sets)
    starts = (np.cumsum(sizes) - sizes)[sizes > 0]
    permuted = np.empty_like(shingles)
    signatures = np.zeros((len(sets), num_symbols), SYMBOL_DTYPE)
    for column, multiplier in enumerate(
        mix_hash64(np.arange(1, num_symbols + 1)) | np.uint64(1)
    ):
        signatures[sizes > 0, column] = np.minimum.reduceat(
            np.multiply(shingles, multiplier, out=permuted), starts
        )
    return [row.tobytes() for row in signatures]


def within_radius(
    left: Sequence[bytes], right: Sequence[bytes], radius: int
) -> np.ndarray:
    """Return a boolean matrix marking the (left, right) signature pairs that differ in at most ``radius`` symbols."""
    rows, columns = (
        np.frombuffer(b"".join(side), SYMBOL_DTYPE).reshape(len(side), -1).T.copy()
        for side in (left, right)
    )
    mask = np.empty((len(left), len(right)), bool)
    batch_size = max(_MAX_SYMBOLS_PER_BATCH // columns.size, 1)
    for start in range(0, len(left), batch_size):
        mismatches = rows[:, start : start + batch_size, None] != columns[:, None, :]
        mask[start : start + batch_size] = (
            mismatches.view(np.uint8).sum(axis=0, dtype=np.uint8) <= radius
        )
    return mask


class SetIndex:
    """An index for vectorized comparison of one set against many. The indexed sets must be non-empty."""

    def __init__(self, sets: Sequence[np.ndarray]) -> None:
        self._sizes = np.fromiter(map(len, sets), np.int64, len(sets))
        self._starts = np.cumsum(self._sizes) - self._sizes
        self._shingles, self._codes = np.unique(
            np.concatenate(sets), return_inverse=True
        )

    def overlaps(self, other: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the sizes of each indexed set's intersection and union with ``other``."""
        positions = np.minimum(
            np.searchsorted(self._shingles, other), len(self._shingles) - 1
        )
        in_other = np.zeros(len(self._shingles), np.int32)
        in_other[positions[self._shingles[positions] == other]] = 1
        intersection_sizes = np.add.reduceat(
            in_other[self._codes], self._starts, dtype=np.int32
        ).astype(np.int64)
        return intersection_sizes, len(other) + self._sizes - intersection_sizes
