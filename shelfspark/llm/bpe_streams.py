"""Streaming byte-level BPE encoder and decoder (transducers), with memory use independent of text length.

Text after a chunk boundary can only affect tokens within a bounded distance before it, and that bound depends only on
the merge list (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). Earlier tokens are final.
"""

import codecs
from array import array
from collections.abc import Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import regex

# Letters and digits added after Unicode 16. Vocabulary files target tokenizers that do not recognise them.
_UNSUPPORTED_UNICODE_RANGES = """558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF
    10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F 12550-12686 16EA0-16EB8
    16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168
    1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-3FFFF"""
_UNSUPPORTED_CHARS = regex.sub(
    r"(\w+)\s*", lambda match: chr(int(match[1], 16)), _UNSUPPORTED_UNICODE_RANGES
)
# Splits text into pieces (pre-tokens) as byte-level tokenizers do. Tokens never span piece boundaries.
_PRETOKENIZER_PATTERN = regex.compile(
    r"(?V1)'(?:s|t|re|ve|m|ll|d)"
    rf"| ?[a-zA-Z[\p{{L}}--[{_UNSUPPORTED_CHARS}]]]+"
    rf"| ?[\p{{N}}--[{_UNSUPPORTED_CHARS}]]+"
    rf"| ?[[^\s\p{{L}}\p{{N}}]{_UNSUPPORTED_CHARS}]+"
    r"|\s+(?!\S)|\s+"
)
# Maximum number of characters the pattern reads past a piece. Also enough to identify a longer run's character class.
_PATTERN_LOOKAHEAD = 3
# Limits on each encoder's token cache: the number of pieces, and the characters per piece.
_MAX_CACHED_PIECES = 600_000
_MAX_CACHED_PIECE_LENGTH = 32
# Number of bytes appended to the lookahead window between merge passes.
_WINDOW_STEP = 128
_BOUNDARY_SENTINEL = -1


class Vocabulary:
    """A BPE vocabulary: token bytes, ranked merges of id pairs, and special tokens keyed by their text."""

    def __init__(
        self,
        tokens: Mapping[bytes, int],
        merges: Sequence[tuple[bytes, bytes]],
        special_tokens: Mapping[str, int],
    ) -> None:
        id_to_bytes = {id: token for token, id in tokens.items()} | {
            id: text.encode() for text, id in special_tokens.items()
        }
        self.spellings = [
            id_to_bytes.get(id, b"") for id in range(max(id_to_bytes) + 1)
        ]
        self.specials = dict(special_tokens)
        self.lookahead = sufficient_lookahead(merges)
        self._byte_ids = [tokens[bytes([byte])] for byte in range(256)]
        self._merged = [tokens[left + right] for left, right in merges]
        # Merge ranks indexed by left id, then right id. The extra last entry is for the boundary sentinel.
        self._ranks: list[dict[int, int]] = [{} for _ in range(len(self.spellings) + 1)]
        for rank, (left, right) in enumerate(merges):
            self._ranks[tokens[left]][tokens[right]] = rank

    def merge(self, data: bytes) -> list[int]:
        """Tokenize a short byte string in isolation, applying merges in rank order and leftmost first on ties."""
        merge_ranks = self._ranks
        merged_ids = self._merged
        no_merge = len(self._merged)
        ids = [
            _BOUNDARY_SENTINEL,
            *map(self._byte_ids.__getitem__, data),
            _BOUNDARY_SENTINEL,
        ]
        ranks = [
            merge_ranks[left].get(right, no_merge) for left, right in pairwise(ids)
        ]
        while (rank := min(ranks)) < no_merge:
            index = ranks.index(rank)
            del ids[index], ranks[index]
            ids[index] = token_id = merged_ids[rank]
            ranks[index - 1] = merge_ranks[ids[index - 1]].get(token_id, no_merge)
            ranks[index] = merge_ranks[token_id].get(ids[index + 1], no_merge)
        return ids[1:-1]

    def advance(self, data: bytes) -> tuple[list[int], bytes]:
        """Tokenize a piece's prefix with a sliding window. Return the stable token ids and the remaining bytes."""
        stable_ids, window = [], b""
        for start in range(0, len(data), _WINDOW_STEP):
            window += data[start : start + _WINDOW_STEP]
            for id in self.merge(window):
                if len(window) - len(self.spellings[id]) < self.lookahead:
                    break
                stable_ids.append(id)
                window = window[len(self.spellings[id]) :]
        return stable_ids, window

    def finish(self, data: bytes) -> list[int]:
        """Tokenize a complete piece, or the remainder of one, of any length."""
        if len(data) <= _WINDOW_STEP:
            return self.merge(data)
        stable_ids, window = self.advance(data)
        return stable_ids + self.merge(window)


def sufficient_lookahead(merges: Sequence[tuple[bytes, bytes]]) -> int:
    """Return a lookahead in bytes such that later input cannot change a token ending that far before a chunk boundary.

    Consider applying the merges in order to a text with and without its continuation. The results agree up to a
    frontier, initially the boundary. The frontier only moves when a merge spans it, and then moves back by the length
    of the left token. ``max_distance`` tracks how far back the frontier can be when a given token starts at it.
    """
    max_distance = {bytes([byte]): 0 for byte in range(256)}
    for left, right in merges:
        if (
            left not in max_distance
            or right not in max_distance
            or left + right in max_distance
        ):
            raise ValueError(
                f"the merge of {left!r} and {right!r} must make a new token out of earlier ones"
            )
        max_distance[left] = max_distance[left + right] = max(
            max_distance[left], max_distance[right] + len(left)
        )
    return max(max_distance.values())


def _pretokenize(text: str) -> list[str]:
    # Hold the GIL: releasing it between matches would cost a third of the run time.
    return _PRETOKENIZER_PATTERN.findall(text, concurrent=False)


class _PieceTokenCache(dict):
    """A bounded cache mapping complete pieces to their packed token ids."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._finish = vocabulary.finish

    def __missing__(self, piece: str) -> bytes:
        packed_ids = array("i", self._finish(piece.encode())).tobytes()
        if len(piece) <= _MAX_CACHED_PIECE_LENGTH:
            if len(self) >= _MAX_CACHED_PIECES:
                self.clear()
            self[piece] = packed_ids
        return packed_ids


class Encoder:
    """A streaming encoder that accepts text chunks of any size and emits each token once later input cannot change it.

    ``tail`` buffers the trailing characters whose piece boundaries are not yet known. ``window`` buffers the bytes of
    the incomplete piece before them that fall within the vocabulary's lookahead.
    """

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._vocabulary = vocabulary
        self._tokens_of = _PieceTokenCache(vocabulary)
        special_tokens = sorted(vocabulary.specials, key=len, reverse=True)
        self._specials = regex.compile(
            f"({'|'.join(map(regex.escape, special_tokens)) or '(?!)'})"
        )
        self._margin = max(map(len, special_tokens), default=0) + _PATTERN_LOOKAHEAD
        self.tail, self.window = "", b""

    def feed(self, chunk: str, final: bool = False) -> np.ndarray:
        """Encode ``chunk`` and return the newly stable ids. With ``final``, flush and reset for the next text."""
        *segments, remainder = self._specials.split(self.tail + chunk)
        packed_ids = []
        for text, special_token in zip(segments[0::2], segments[1::2]):
            packed_ids += [
                self._finish(_pretokenize(text)),
                array("i", [self._vocabulary.specials[special_token]]),
            ]
        pieces = _pretokenize(remainder)
        start = len(remainder)
        stable_end = len(remainder) if final else len(remainder) - self._margin
        while pieces and start > stable_end:
            start -= len(pieces.pop())
        packed_ids.append(self._finish(pieces))
        if stable_end - start > 2 * _PATTERN_LOOKAHEAD:
            partial_piece = remainder[start : stable_end - _PATTERN_LOOKAHEAD]
            start = stable_end - _PATTERN_LOOKAHEAD
            stable_ids, self.window = self._vocabulary.advance(
                self.window + partial_piece.encode()
            )
            packed_ids.append(array("i", stable_ids))
        self.tail = remainder[start:]
        return np.frombuffer(b"".join(packed_ids), np.int32)

    def _finish(self, pieces: list[str]) -> bytes:
        """Encode complete pieces as packed token ids, prepending any bytes buffered in ``window`` to the first."""
        first_piece_ids = b""
        if pieces and self.window:
            first_piece_ids = array(
                "i", self._vocabulary.finish(self.window + pieces[0].encode())
            ).tobytes()
            pieces, self.window = pieces[1:], b""
        return first_piece_ids + b"".join(map(self._tokens_of.__getitem__, pieces))


class Decoder:
    """A streaming decoder that accepts token ids in chunks of any size and emits each character once it is complete.

    ``pending`` buffers up to three bytes of an incomplete UTF-8 sequence. Invalid bytes are replaced with U+FFFD, and
    out-of-vocabulary ids are skipped.
    """

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._spellings = pa.array(vocabulary.spellings, pa.binary())
        self.pending = b""

    def feed(self, ids: np.ndarray, final: bool = False) -> str:
        """Decode ``ids`` and return the completed characters. With ``final``, flush and reset for the next text."""
        tokens = self._spellings.take(ids[(ids >= 0) & (ids < len(self._spellings))])
        data = (
            self.pending
            + tokens.buffers()[2][: tokens.total_values_length].to_pybytes()
        )
        text, bytes_consumed = codecs.utf_8_decode(data, "replace", final)
        self.pending = data[bytes_consumed:]
        return text
