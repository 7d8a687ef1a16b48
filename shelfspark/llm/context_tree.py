"""Byte-level prediction by partial matching (PPM), using escape method C with exclusions and static counts.

See Cleary and Witten (1984) and Moffat (1990). An *n-gram* is a byte and its preceding bytes, packed into an integer:
a leading 1 bit, then the bytes in order. Dropping the last byte gives its *context*; the empty context is 1.
"""

from collections.abc import Sequence

import numpy as np

from shelfspark.llm.words import find_equal_runs

# An n-gram and its leading bit must fit into a signed 64-bit integer.
MAX_ORDER = 6
_ALPHABET_SIZE = 256


def longest_ngrams(texts: Sequence[bytes], order: int) -> np.ndarray:
    """Return a flat array of the n-gram ending at each byte, with up to ``order`` context bytes from the same text."""
    data = np.frombuffer(bytes(order) + b"".join(texts), np.uint8)
    ngrams = np.ones(len(data) - order, np.int64)
    for offset in range(order + 1):
        ngrams <<= 8
        ngrams |= data[offset : offset + len(ngrams)]
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    starts = np.cumsum(lengths) - lengths
    for offset in range(order):
        prefix_indices = starts[lengths > offset] + offset
        ngrams[prefix_indices] = _last_bytes(ngrams[prefix_indices], offset + 1)
    return ngrams


class ContextTree:
    """A PPM model of one language, storing next-byte counts for contexts of every length up to ``order``.

    ``ngrams`` must be suffix-closed: each n-gram must also appear without its first byte. The bytes seen in a context
    are then a subset of those seen in the next shorter one, so the counts excluded by an escape can be precomputed.
    """

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray, order: int) -> None:
        sort_indices = np.argsort(ngrams)
        self._order = order
        self._grams = ngrams[sort_indices]
        self._counts = counts[sort_indices]
        starts, self._distinct = find_equal_runs(self._grams >> 8)
        self._contexts = self._grams[starts] >> 8
        self._totals = np.add.reduceat(self._counts, starts)
        lower_order_counts = np.zeros_like(self._counts)
        for length in range(1, order + 1):
            order_mask = self._grams >> 8 * (length + 1) == 1
            lower_order_counts[order_mask] = self._counts[
                _search_sorted(
                    self._grams, _last_bytes(self._grams[order_mask], length)
                )[0]
            ]
        self._totals_below = np.add.reduceat(lower_order_counts, starts)

    def byte_entropy(self) -> float:
        """Return the order-0 (unigram) entropy of the training texts, in bits per byte."""
        counts = self._counts[: self._distinct[0]]
        return float(np.average(np.log2(counts.sum() / counts), weights=counts))

    def code_lengths(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each n-gram's last byte, including escapes."""
        bits = np.zeros(len(ngrams))
        pending = np.ones(len(ngrams), bool)
        excluded_total, excluded_distinct = np.zeros((2, len(ngrams)), np.int64)
        for length in range(self._order + 1, 0, -1):
            rows = np.flatnonzero(pending & (ngrams >> 8 * length > 0))
            suffixes = _last_bytes(ngrams[rows], length)
            nodes, context_found = _search_sorted(self._contexts, suffixes >> 8)
            rows = rows[context_found]
            suffixes = suffixes[context_found]
            nodes = nodes[context_found]
            # If every byte seen in the context is excluded, the escape has probability 1 and costs zero bits.
            escape_counts = np.maximum(
                self._distinct[nodes] - excluded_distinct[rows], 1
            )
            total = self._totals[nodes] - excluded_total[rows] + escape_counts
            indices, ngram_found = _search_sorted(self._grams, suffixes)
            bits[rows] += np.log2(
                total / np.where(ngram_found, self._counts[indices], escape_counts)
            )
            pending[rows[ngram_found]] = False
            excluded_total[rows], excluded_distinct[rows] = (
                self._totals_below[nodes],
                self._distinct[nodes],
            )
        bits[pending] += np.log2(_ALPHABET_SIZE - excluded_distinct[pending])
        return bits


def _last_bytes(ngrams: np.ndarray, length: int) -> np.ndarray:
    leading_bit = 1 << 8 * length
    return ngrams & (leading_bit - 1) | leading_bit


def _search_sorted(
    sorted_values: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Binary search ``sorted_values`` for each key, returning in-bounds indices and a mask of the keys found."""
    indices = np.minimum(np.searchsorted(sorted_values, keys), len(sorted_values) - 1)
    return indices, sorted_values[indices] == keys
