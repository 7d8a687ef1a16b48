"""Detect license statements in text using an ordered list of signature rules.

Text is normalized to words, so matching ignores case, punctuation, line breaks and comment markers. Only rules with
a keyword among those words are evaluated. Rows are processed independently, so no shuffle is needed.
"""

import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from importlib.resources import files
from itertools import accumulate
from typing import Any, NamedTuple

from pyspark.sql import DataFrame

from shelfspark.llm.batches import map_texts, with_fields

# Macros available to the patterns in a signature file.
PATTERN_MACROS = {
    "<license>": "licen[sc]es?",
    "<licensed>": "(?:licen[sc]ed|released|distributed|available|published)",
}
PATTERN_MACROS |= {
    "<v>": "(?:version |ver |v ?)?",
    "<cc>": "(?:cc|creativecommons org licenses)",
}
PATTERN_MACROS |= {
    "<fsf>": "(?:as published by the free software foundation )?(?:either )?"
}
PATTERN_MACROS |= {
    "<later>": "(?: of the licen[sc]e)? or (?:at your option )?(?:any )?later(?: version)?"
}

# Lowercases A-Z and replaces every non-alphanumeric ASCII character with a space.
_WORD_TRANSLATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else 0x20 for byte in range(256)
).lower()
_DETECTIONS_TYPE = (
    "array<struct<label: string, start: bigint, end: bigint, confidence: double>>"
)


@dataclass(frozen=True)
class Signature:
    """A regex over whole words separated by single spaces. Every match must contain one of the ``keywords``."""

    label: str
    keywords: tuple[str, ...]
    pattern: str
    confidence: float


class Detection(NamedTuple):
    """A match spanning the word offsets ``[start, end)``. A lower ``priority`` value takes precedence."""

    label: str
    start: int
    end: int
    confidence: float
    priority: int


def read_signatures(text: str | None = None) -> list[Signature]:
    """Parse rules from the text of a signature file. Defaults to the bundled file, which documents the format."""
    if text is None:
        text = (
            files(__package__)
            .joinpath("license_signatures.txt")
            .read_text(encoding="utf-8")
        )
    signatures, confidence = [], 1.0
    for line in text.splitlines():
        if line.startswith("confidence "):
            confidence = float(line.split()[1])
        elif line.strip() and not line.startswith("#"):
            label, keywords, pattern = line.split(maxsplit=2)
            pattern = re.sub(
                "|".join(PATTERN_MACROS),
                lambda match: PATTERN_MACROS[match[0]],
                pattern,
            )
            signatures.append(
                Signature(label, tuple(keywords.split(",")), pattern, confidence)
            )
    return signatures


def scan_licenses(
    documents: DataFrame,
    signatures: Sequence[Signature] | None = None,
    phrases: Mapping[str, str] | None = None,
    *,
    text_column: str = "text",
) -> DataFrame:
    """Scan each document's full text and add the ``n_words``, ``licenses`` and ``phrases`` columns.

    A word is a run of digits, letters a-z after lowercasing, and non-ASCII characters. Both arrays contain ``label``,
    ``start``, ``end`` (zero-based word offsets, end exclusive) and ``confidence``, sorted by position in the text.

    A license match contained in a longer one is suppressed, e.g. "general public license" within "lesser general
    public license". If matches still overlap, the earlier signature takes precedence. ``phrases`` maps literal phrases
    to labels; all occurrences are reported, including overlapping ones.

    Null or empty text yields zero words and empty arrays. The output has one row per input row, so empty input gives
    empty output. Very long texts are scanned in full, using about 20 times their size in memory.
    """
    license_index = _SignatureIndex(
        read_signatures() if signatures is None else signatures
    )
    phrase_index = _SignatureIndex(
        [_literal_signature(phrase, label) for phrase, label in (phrases or {}).items()]
    )

    def scan_batch(texts: Sequence[bytes]) -> dict[str, Any]:
        columns = defaultdict(list)
        for words in map(_split_words, texts):
            columns["n_words"].append(len(words))
            columns["licenses"].append(
                _to_sorted_tuples(suppress_overlaps(license_index.detect(words)))
            )
            columns["phrases"].append(_to_sorted_tuples(phrase_index.detect(words)))
        return columns

    fields = f"n_words bigint, licenses {_DETECTIONS_TYPE}, phrases {_DETECTIONS_TYPE}"
    return with_fields(documents, map_texts(scan_batch, fields, text_column))


def suppress_overlaps(detections: Iterable[Detection]) -> list[Detection]:
    """Drop detections contained in another, then resolve the remaining overlaps by priority."""
    outermost, max_end = [], 0
    for detection in sorted(detections, key=lambda d: (d.start, -d.end, d.priority)):
        if detection.end > max_end:
            outermost.append(detection)
            max_end = detection.end
    selected, covered_positions = [], set()
    for detection in sorted(outermost, key=lambda d: d.priority):
        if covered_positions.isdisjoint(range(detection.start, detection.end)):
            covered_positions.update(range(detection.start, detection.end))
            selected.append(detection)
    return selected


class _SignatureIndex:
    """An inverted index from keywords to compiled signatures."""

    def __init__(self, signatures: Sequence[Signature]) -> None:
        self._signatures = list(signatures)
        # Use a lookahead from the space before each word so that overlapping matches are also found.
        self._patterns = [
            re.compile(f" (?=({rule.pattern}) )".encode()) for rule in signatures
        ]
        self._gated_by = defaultdict(set)
        for priority, rule in enumerate(signatures):
            for keyword in rule.keywords:
                self._gated_by[keyword.encode()].add(priority)
        self._keywords = frozenset(self._gated_by)

    def detect(self, words: Sequence[bytes]) -> list[Detection]:
        """Return all rule matches in ``words``."""
        candidates = set().union(
            *(self._gated_by[keyword] for keyword in self._keywords.intersection(words))
        )
        if not candidates:
            return []
        text = b" %b " % b" ".join(words)
        matches = [
            (priority, match)
            for priority in candidates
            for match in self._patterns[priority].finditer(text)
        ]
        offsets = (
            list(accumulate((len(word) + 1 for word in words), initial=1))
            if matches
            else []
        )
        detections = []
        for priority, match in matches:
            rule, (start, end) = self._signatures[priority], (
                bisect_left(offsets, offset) for offset in match.span(1)
            )
            detections.append(
                Detection(rule.label, start, end, rule.confidence, priority)
            )
        return detections


def _split_words(text: bytes) -> list[bytes]:
    return text.translate(_WORD_TRANSLATION_TABLE).split()


def _literal_signature(phrase: str, label: str) -> Signature:
    words = [word.decode() for word in _split_words(phrase.encode())]
    if not words:
        raise ValueError(f"the phrase {phrase!r} has no words")
    return Signature(label, (max(words, key=len),), " ".join(words), 1.0)


def _to_sorted_tuples(detections: Iterable[Detection]) -> list[tuple]:
    return [
        detection[:-1]
        for detection in sorted(detections, key=lambda d: (d.start, d.priority))
    ]
