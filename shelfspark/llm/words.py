"""Array-based word tokenisation for batches of texts, and Rabin-Karp rolling hashes of word n-grams."""

from collections.abc import Sequence

import numpy as np
from xxhash import xxh3_64_intdigest

# The multipliers are odd so that they are invertible modulo 2**64.
BASE = 0x9E3779B97F4A7C15
SECOND_BASE = 0xD1342543DE82EF95


class HashedWords:
    """The 64-bit word hashes of a batch of texts, concatenated into one flat array."""

    def __init__(self, texts: Sequence[bytes]) -> None:
        hashes_per_text = [
            np.fromiter(map(xxh3_64_intdigest, text.split()), np.uint64)
            for text in texts
        ]
        self.hashes = np.concatenate([np.empty(0, np.uint64), *hashes_per_text])
        self.counts = np.fromiter(map(len, hashes_per_text), np.int64, len(texts))
        self.firsts = np.cumsum(self.counts) - self.counts

    def windows(self, length: int | np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and the start offset in ``hashes`` of every ``length``-word window within a text."""
        window_counts = np.maximum(self.counts - length + 1, 0)
        text_indices = np.repeat(np.arange(len(window_counts)), window_counts)
        offsets = self.firsts - (np.cumsum(window_counts) - window_counts)
        return text_indices, np.arange(len(text_indices)) + offsets[text_indices]


class RollingHash:
    """Polynomial hash modulo 2**64 of any window of ``values``, in constant time regardless of window length."""

    def __init__(self, values: np.ndarray, base: int = BASE) -> None:
        self._powers = np.cumprod(np.full(len(values), base, np.uint64))
        inverse_powers = np.cumprod(
            np.full(len(values), pow(base, -1, 1 << 64), np.uint64)
        )
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * inverse_powers, out=self._sums[1:])

    def of(self, starts: np.ndarray, length: int | np.ndarray) -> np.ndarray:
        """Return the hashes of the windows of ``length`` values that begin at ``starts``."""
        ends = starts + length
        return (self._sums[ends] - self._sums[starts]) * self._powers[ends - 1]


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixing function, so that every output bit depends on all input bits."""
    mixed = values.astype(np.uint64)
    for multiplier in (BASE, SECOND_BASE):
        mixed ^= mixed >> np.uint64(32)
        mixed *= np.uint64(multiplier)
    return mixed ^ (mixed >> np.uint64(32))


def find_word_bounds(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end offsets of the whitespace-delimited words in a byte array."""
    return find_true_runs((data != 0x20) & ((data < 0x09) | (data > 0x0D)))


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of the maximal runs of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[0::2], edges[1::2]


def find_equal_runs(sorted_values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start indices and lengths of the runs of equal values."""
    is_run_start = np.ones(len(sorted_values), bool)
    is_run_start[1:] = sorted_values[1:] != sorted_values[:-1]
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(sorted_values))


def window_coverage_mask(starts: np.ndarray, length: int, size: int) -> np.ndarray:
    """Return a ``size``-element mask of the positions covered by windows of ``length`` at the distinct ``starts``."""
    deltas = np.zeros(size + 1, np.int32)
    deltas[starts] += 1
    deltas[starts + length] -= 1
    return np.cumsum(deltas[:-1], dtype=np.int32) > 0
