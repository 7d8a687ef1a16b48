"""A common interface for pretrained tokenizers: byte-level ``tokenizers`` files and SentencePiece models.

A loaded tokenizer is serialized with the job, so only the driver needs access to its file.
"""

import json
import os
import re
from abc import ABC, abstractmethod
from collections.abc import Iterable, Sequence
from itertools import chain, pairwise, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers

# Candidate characters before which a text might be split without changing its tokenization.
_POSSIBLE_SEPARATORS = " \n"
# One sample for each category of text that pre-tokenization rules distinguish.
_PROBES = ("a", "Zé", "1", "2345", ".", "'", "'s", "中")
# Visible ASCII plus Latin, Greek and Cyrillic letters, none of which combine with adjacent characters when normalized.
_PLAIN_WORD = re.compile(r"[!-~\u00c0-\u024f\u0391-\u045f]+")
_SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
# Protobuf for "normalizer_spec { add_dummy_prefix: false }". Appending it to a serialized model overrides that setting.
_WITHOUT_DUMMY_PREFIX = b"\x1a\x02\x18\x00"


class Tokenizer(ABC):
    """Encodes texts exactly as given, without adding special tokens.

    ``prefix`` is what the underlying library normally prepends to non-empty texts; here the caller must add it.
    ``reach`` is the maximum number of words at either edge of a chunk that may tokenize differently from the full text.
    Splitting a text before any of the ``separators`` that follows a visible character preserves its tokenization.
    """

    def __init__(self, token_bytes: Sequence[bytes], prefix: str, reach: int) -> None:
        self.token_bytes = pa.array(token_bytes, pa.binary())
        self.prefix = prefix
        self.reach = reach
        self.separators = frozenset(filter(self._separates, _POSSIBLE_SEPARATORS))

    @abstractmethod
    def ids(self, texts: list[str]) -> pa.ListArray:
        """Return the token ids of each text."""

    def ids_and_word_starts(self, texts: list[str]) -> pa.RecordBatch:
        """Return ``ids`` and ``starts`` per text. A token's start is its character offset if it begins a word, else -1.

        A *word* is a substring that the model encodes independently of its context.
        """
        run_bounds = self._joinable_runs(texts)
        text_starts = np.cumsum([0, *map(len, texts)], dtype=np.int32)
        ids, offsets, is_word_start = self._with_offsets(
            ["".join(texts[start:end]) for start, end in pairwise(run_bounds)]
        )
        starts, ends = _flatten(chain.from_iterable(offsets)).reshape(-1, 2).T
        # Normalization can expand one character into several words, and the original text cannot be split between them.
        is_word_start[1:] &= starts[1:] >= ends[:-1]
        starts = starts + np.repeat(text_starts[run_bounds[:-1]], ids.value_lengths())
        # A whitespace token's offset can fall at the very end of its run, so clamp it to the run's last text.
        text_indices = (
            np.minimum(
                np.searchsorted(text_starts, starts, "right"),
                np.repeat(run_bounds[1:], ids.value_lengths()),
            )
            - 1
        )
        is_word_start |= np.diff(text_indices, prepend=-1) != 0
        bounds = np.searchsorted(text_indices, np.arange(len(texts) + 1)).astype(
            np.int32
        )
        columns = ids.values, np.where(
            is_word_start, starts - text_starts[text_indices], -1
        )
        return pa.record_batch(
            [pa.ListArray.from_arrays(bounds, column) for column in columns],
            ["ids", "starts"],
        )

    def _joinable_runs(self, texts: list[str]) -> np.ndarray:
        """Return the bounds of runs of texts that can be concatenated without changing their tokenization.

        A text qualifies if it is a separator followed by a plain word. The library's per-text overhead is about the
        cost of encoding a word, so each run is encoded as a single text.
        """
        is_joinable = np.array(
            [
                text[:1] in self.separators and bool(_PLAIN_WORD.fullmatch(text, 1))
                for text in texts
            ],
            bool,
        )
        return np.flatnonzero(
            ~(np.append(is_joinable, False) & np.append(False, is_joinable))
        )

    @abstractmethod
    def _with_offsets(
        self, texts: list[str]
    ) -> tuple[pa.ListArray, Iterable[list[tuple[int, int]]], np.ndarray]:
        """Return each text's token ids and character ranges, plus a flat mask of the tokens that start a word."""

    def _separates(self, separator: str) -> bool:
        """Return True if no token or pre-tokenization rule spans a visible character followed by ``separator``."""
        spanning_pattern = re.compile(rf"\S{separator}")
        if any(
            spanning_pattern.search(token.decode(errors="replace"))
            for token in self.token_bytes.to_pylist()
        ):
            return False
        suffixes = [separator + text for text in (*_PROBES, "", " ", " a", "\n", "\na")]
        cases = (
            self.ids([left, right, left + right]).to_pylist()
            for left, right in product(_PROBES, suffixes)
        )
        return all(left + right == combined for left, right, combined in cases)


def load_tokenizer(path: str | Path, *, plain_specials: bool = False) -> Tokenizer:
    """Load a ``.json`` file from the ``tokenizers`` library or a SentencePiece ``.model`` file.

    A ``.json`` tokenizer encodes special token strings as special tokens unless ``plain_specials`` is set, in which
    case they are treated as ordinary text. SentencePiece always treats them as ordinary text.
    """
    path = Path(path)
    if path.suffix == ".json":
        return _ByteLevelTokenizer(path, plain_specials)
    if path.suffix == ".model":
        return _SentencePieceTokenizer(path)
    raise ValueError(f"{path} is neither a .json nor a .model file")


class _ByteLevelTokenizer(Tokenizer):
    def __init__(self, path: Path, plain_specials: bool) -> None:
        definition = path.read_text(encoding="utf-8")
        if "ByteLevel" not in json.dumps(json.loads(definition)["pre_tokenizer"]):
            raise ValueError(f"{path} is not a byte-level tokenizer")
        self._library = tokenizers.Tokenizer.from_str(definition)
        self._plain_specials = plain_specials
        self._library.no_truncation()
        self._library.no_padding()
        # The file stores printable bytes as is and maps the rest, in order, to code points starting at U+0100.
        unprintable = sorted(
            set(range(256)).difference(
                map(ord, tokenizers.pre_tokenizers.ByteLevel.alphabet())
            )
        )
        unicode_to_byte = dict(enumerate(unprintable, 0x100))
        added_tokens = {
            id: token.content.encode()
            for id, token in self._library.get_added_tokens_decoder().items()
        }
        id_to_token = {
            id: token.translate(unicode_to_byte)
            for token, id in self._library.get_vocab().items()
        }
        token_bytes = [
            added_tokens.get(id) or id_to_token.get(id, "").encode("latin-1")
            for id in range(max(id_to_token) + 1)
        ]
        # A truncated special token yields at most one word per byte, and pre-tokenization rules have a lookahead of 3.
        super().__init__(
            token_bytes,
            prefix="",
            reach=max(map(len, added_tokens.values()), default=0) + 3,
        )

    def ids(self, texts: list[str]) -> pa.ListArray:
        return _to_list_array(
            [
                encoding.ids
                for encoding in self._ready().encode_batch_fast(
                    texts, add_special_tokens=False
                )
            ]
        )

    def _with_offsets(
        self, texts: list[str]
    ) -> tuple[pa.ListArray, Iterable[list[tuple[int, int]]], np.ndarray]:
        encodings = self._ready().encode_batch(texts, add_special_tokens=False)
        is_word_start = (
            np.diff(_flatten(encoding.word_ids for encoding in encodings), prepend=-1)
            != 0
        )
        ids = _to_list_array([encoding.ids for encoding in encodings])
        return ids, (encoding.offsets for encoding in encodings), is_word_start

    def _ready(self) -> tokenizers.Tokenizer:
        """Configure and return the underlying tokenizer.

        Parallelism defaults to off because a Spark task has one core. ``encode_special_tokens`` is set on every call
        because it does not survive pickling.
        """
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._library.encode_special_tokens = self._plain_specials
        return self._library


class _SentencePieceTokenizer(Tokenizer):
    def __init__(self, path: Path) -> None:
        model = path.read_bytes()
        adds_space = (
            sentencepiece.SentencePieceProcessor(model_proto=model)
            .normalize("a")
            .startswith(_SPACE_MARK)
        )
        self._library = sentencepiece.SentencePieceProcessor(
            model_proto=model + _WITHOUT_DUMMY_PREFIX
        )
        if not self._library.normalize(" a").startswith(_SPACE_MARK):
            raise ValueError(
                f"{path} trims white space, so an excerpt would not be encoded as it is within its text"
            )
        token_bytes = [self._bytes_of(id) for id in range(len(self._library))]
        self._first_bytes, self._last_bytes = np.array(
            [(token[0], token[-1]) for token in token_bytes]
        ).T
        # ``_adjacent[i, j]`` is True if any token contains byte i immediately followed by byte j.
        self._adjacent = np.zeros((256, 256), bool)
        prev_bytes, next_bytes = (
            b"".join(token[part] for token in token_bytes)
            for part in (slice(-1), slice(1, None))
        )
        self._adjacent[
            np.frombuffer(prev_bytes, np.uint8), np.frombuffer(next_bytes, np.uint8)
        ] = True
        super().__init__(token_bytes, prefix=" " * adds_space, reach=2)

    def ids(self, texts: list[str]) -> pa.ListArray:
        return _to_list_array(self._library.encode(texts, num_threads=1))

    def _with_offsets(
        self, texts: list[str]
    ) -> tuple[pa.ListArray, Iterable[list[tuple[int, int]]], np.ndarray]:
        encodings = [self._library.encode_as_offset_mapping(text) for text in texts]
        ids = _to_list_array([encoding["ids"] for encoding in encodings])
        first_bytes = self._first_bytes[ids.values]
        last_bytes = self._last_bytes[ids.values]
        # These models have no pre-tokenizer. A word ends between two characters that are never adjacent in any piece.
        is_word_start = ~self._adjacent[np.roll(last_bytes, 1), first_bytes] & (
            first_bytes & 0xC0 != 0x80
        )
        return ids, (encoding["offsets"] for encoding in encodings), is_word_start

    def _bytes_of(self, id: int) -> bytes:
        piece = self._library.id_to_piece(id)
        return (
            bytes([int(piece[1:-1], 16)])
            if self._library.is_byte(id)
            else piece.replace(_SPACE_MARK, " ").encode()
        )


def _flatten(lists: Iterable[Sequence[int]]) -> np.ndarray:
    return np.fromiter(chain.from_iterable(lists), np.int32)


def _to_list_array(lists: Sequence[Sequence[int]]) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.cumsum([0, *map(len, lists)], dtype=np.int32), _flatten(lists)
    )
