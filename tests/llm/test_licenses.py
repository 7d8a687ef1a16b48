"""Tests for license scanning: every signature can match, and overlapping detections are resolved."""

import random
import re

import pytest
from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st

from shelfspark.llm import queries
from shelfspark.llm.licenses import (
    Detection,
    Signature,
    read_signatures,
    scan_licenses,
    suppress_overlaps,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_matches_statement,
    make_documents_df,
    read_rows,
    write_table,
)
from tests.support import rows, values

NOTICES = {
    "This work is licensed under the GNU General Public License, version 3.": [
        "gpl-3.0"
    ],
    "GNU Lesser General\n * Public License v2.1": ["lgpl-2.1"],
    "the GNU Affero General Public License": ["agpl"],
    """under the terms of the GNU General Public License as published by the Free Software Foundation; either
       version 2 of the License, or (at your option) any later version.""": [
        "gpl-2.0-or-later"
    ],
    "Licensed under CC BY-NC 4.0.": ["cc-by-nc-4.0"],
    "https://creativecommons.org/licenses/by-sa/3.0/": ["cc-by-sa-3.0"],
    "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0": ["cc-by-nc-nd-4.0"],
    "Licensed under the Apache License, Version 2.0.": ["apache-2.0"],
    "// SPDX-License-Identifier: MIT-0": ["mit-0"],
    "GPLv3 or, if you prefer, the MIT License. All rights reserved.": [
        "gpl-3.0",
        "mit",
        "reserved",
    ],
    "# Permission is hereby granted, free of charge, to any\n# person obtaining a copy of this software": [
        "mit"
    ],
    "© 2019 Beispiel. Alle Rechte vorbehalten.": ["copyright", "reserved"],
    "Er fährt mit Lizenz und mit dem Zug.": [],
    "The general public has a license to doubt the Apache helicopter, as access by road is reserved.": [],
    "submit licenses; small rights reserved; occ by": [],
}


def reference_license_scan(text: str | None, signatures: list[Signature]) -> tuple:
    """Compute the expected report row by trying every rule with no keyword prefilter and comparing matches pairwise."""
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
        re.sub("[A-Z]", lambda upper: upper[0].lower(), text or ""),
    )
    normalised_text = f" {' '.join(words)} "
    phrase_matches = [
        (start, label)
        for start in range(len(words))
        for phrase, label in queries.LICENSE_PHRASES.items()
        if words[start : start + len(phrase.split())] == phrase.split()
    ]
    matches = [
        (priority, set(range(*match.span(1))))
        for priority, rule in enumerate(signatures)
        for match in re.finditer(f" (?=({rule.pattern}) )", normalised_text)
    ]
    accepted = []
    for priority, span in matches:
        is_contained = any(
            span < other or (span == other and rank < priority)
            for rank, other in matches
        )
        if not is_contained and all(span.isdisjoint(other) for _, other in accepted):
            accepted.append((signatures[priority], span))
    starts = [start for start, _ in phrase_matches]
    labels = {label for _, label in phrase_matches}
    joined_labels = [
        ",".join(sorted(names))
        for names in (labels, labels | {rule.label for rule, _ in accepted})
    ]
    score = max((rule.confidence for rule, _ in accepted), default=0.0)
    return (
        len(words),
        len(phrase_matches),
        min(starts, default=None),
        max(starts, default=None),
        *joined_labels,
        score,
    )


def test_report_matches_reference(spark, data_root, tmp_path):
    rng = random.Random(1)
    signatures = read_signatures()
    fragments = [
        " ".join(notice.split()[span])
        for notice in NOTICES
        for span in (slice(None), slice(2, None), slice(-1))
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *(" ".join(rng.sample(fragments, 4)) for _ in range(150)),
    ]
    texts += [text for _, text, *_ in read_rows(data_root / "sf0.001", "documents")]
    report = queries.license_labels(
        spark, write_table(tmp_path, "documents", enumerate(texts))
    )
    assert rows(report) == [
        (doc_id, *reference_license_scan(text, signatures))
        for doc_id, text in enumerate(texts)
    ]


def test_assigns_most_specific_label_and_ignores_ordinary_prose(spark):
    actual = rows(
        scan_licenses(make_documents_df(spark, NOTICES)), "doc_id", "licenses.label"
    )
    assert dict(zip(NOTICES, (labels for _, labels in actual))) == NOTICES


@settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    phases=[Phase.generate],
    suppress_health_check=HealthCheck,
)
@given(data=st.data())
@pytest.mark.parametrize("part", range(10))
def test_every_signature_match_passes_keyword_prefilter(part, data):
    for signature in read_signatures()[part::10]:
        words = data.draw(st.from_regex(signature.pattern, fullmatch=True)).split(" ")
        assert all(words) and set(words) & set(signature.keywords), signature
        assert (
            "<" not in signature.pattern
            and signature.pattern == signature.pattern.lower()
        )


def test_overlaps_are_resolved_by_containment_then_priority():
    def get_retained_labels(*spans):
        detections = [
            Detection(label, start, end, 1.0, priority)
            for priority, (label, start, end) in enumerate(spans)
        ]
        return sorted(detection.label for detection in suppress_overlaps(detections))

    assert get_retained_labels(("inner", 1, 3), ("outer", 0, 3)) == ["outer"]
    assert get_retained_labels(("first", 0, 3), ("same", 0, 3)) == ["first"]
    assert get_retained_labels(
        ("middle", 2, 5), ("left", 0, 3), ("right", 4, 7), ("touching", 7, 8)
    ) == ["middle", "touching"]


def test_custom_signatures_and_phrases_report_word_offsets(spark):
    signatures = read_signatures(
        "confidence 0.5\nhouse  house  house (?:rules|<license>)"
    )
    scanned_df = scan_licenses(
        make_documents_df(spark, ["Our HOUSE licence: no, no, no!"]),
        signatures,
        {"No no": "never"},
    )
    assert rows(scanned_df, "n_words", "licenses", "phrases.start") == [
        (6, [dict(label="house", start=1, end=3, confidence=0.5)], [3, 4])
    ]


def test_report_matches_reference_sql_and_preserves_base_labels(
    spark, data_root, tmp_path
):
    texts = [
        *EDGE_CASE_TEXTS,
        *NOTICES,
        "CC_BY cc-by cc\xa0by",
        "word " * 300_000 + "all\nrights (reserved)",
        "cc by " * 20_000,
    ]
    for data_dir in (
        str(data_root / "sf0.001"),
        write_table(tmp_path, "documents", [*enumerate(texts), (None, "cc by")]),
    ):
        report = queries.license_labels(spark, data_dir)
        assert_matches_statement(report, "license_phrases", data_dir)
    assert {"gpl,lgpl-2.1", "cc-by,cc-by-nc-4.0", "apache-2.0", ""} <= set(
        values(report, "labels")
    )
    assert all(0 <= score <= 1 for score in values(report, "score"))
