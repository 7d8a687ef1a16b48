"""Tests that chunked encoding gives the same tokens as encoding the whole text with the tokenizer library."""

import json
import random
from functools import cache
from unittest.mock import Mock

import numpy as np
import pytest

from shelfspark.llm import queries, spans
from shelfspark.llm.queries import (
    PIECE_MODEL_FILE,
    VOCABULARY_FILE,
    WORD_VOCABULARY_FILE,
    tokenizer_file,
)
from shelfspark.llm.token_counts import ChunkConfig, ChunkedEncoder, count_tokens
from shelfspark.llm.tokenizer_files import Tokenizer, load_tokenizer
from tests.llm.support import EDGE_CASE_TEXTS, read_rows, write_table
from tests.llm.tokenizer_support import (
    EDGE_CASE_FRAGMENTS,
    library_encoder,
    make_random_unicode_text,
    make_edge_case_text,
)
from tests.support import assert_same_rows, collect_in_order, physical_plan

TOKENIZER_FILES = [WORD_VOCABULARY_FILE, VOCABULARY_FILE, PIECE_MODEL_FILE]


@cache
def tokenizer(name: str) -> Tokenizer:
    return load_tokenizer(tokenizer_file(name))


def encode_with_splicer(encoder: ChunkedEncoder, texts: list[str]) -> list[list[int]]:
    return [np.concatenate(list(runs)).tolist() for runs in encoder.token_runs(texts)]


def get_encoded_excerpt_lengths(
    name: str, text: str, chunking: ChunkConfig
) -> list[int]:
    """Encode the text, assert that its tokens match the library's, and return the length of each encoded excerpt."""
    encoder = ChunkedEncoder(tokenizer(name), chunking)
    encoder._encoded = Mock(wraps=encoder._encoded)
    assert encode_with_splicer(encoder, [text]) == [library_encoder(name)(text)]
    return [
        len(full_text[start:end])
        for call in encoder._encoded.call_args_list
        for full_text, start, end in call.args[0]
    ]


@pytest.mark.parametrize(
    "chunking",
    [ChunkConfig(150, 1), ChunkConfig(7, 200), ChunkConfig(400, 120), ChunkConfig()],
    ids=str,
)
@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_chunked_encoding_matches_whole_text_encoding(name, chunking, monkeypatch):
    monkeypatch.setattr(spans, "MEMO_BYTES", 100_000)
    texts = ["", " ", *(make_edge_case_text(500, seed) for seed in range(40))]
    assert encode_with_splicer(ChunkedEncoder(tokenizer(name), chunking), texts) == [
        *map(library_encoder(name), texts)
    ]


@pytest.mark.parametrize(
    ("name", "plain_specials"),
    [*((name, False) for name in TOKENIZER_FILES), (VOCABULARY_FILE, True)],
)
def test_chunked_encoding_matches_library_across_unicode_categories(
    name, plain_specials
):
    encoder = ChunkedEncoder(
        load_tokenizer(tokenizer_file(name), plain_specials=plain_specials),
        ChunkConfig(200, 60),
    )
    texts = [make_random_unicode_text(400, seed) for seed in range(40)]
    assert encode_with_splicer(encoder, texts) == [
        *map(library_encoder(name, plain_specials), texts)
    ]


@pytest.mark.parametrize(
    "text",
    ["The river's rising. " * 3000, "河水涨了，" * 9000, "a1" * 20_000],
    ids=range(3),
)
@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_overlap_is_not_widened_for_typical_text_with_or_without_spaces(name, text):
    lengths = get_encoded_excerpt_lengths(name, text, ChunkConfig(2000, 300))
    assert max(lengths) == 2300 and len(lengths) >= 20


@pytest.mark.parametrize(
    "obstacle",
    ["ab" * 10_000, " " * 20_000, "'s" + "\u0323" * 3000 + "\u0301"],
    ids=range(3),
)
@pytest.mark.parametrize("name", TOKENIZER_FILES[:2])
def test_overlap_without_boundary_is_widened_at_linear_cost(name, obstacle):
    text = "so it goes " * 300 + obstacle + " and so on" * 6000
    lengths = get_encoded_excerpt_lengths(name, text, ChunkConfig(1000, 300))
    assert len(obstacle) < max(lengths) < 3 * len(obstacle) and sum(lengths) < 3 * len(
        text
    )


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_batching_spans_preserves_tokens_and_word_starts(name):
    rng = random.Random(4)
    characters = [*map(chr, range(0x21, 0x500))]
    words = [
        *characters,
        *("".join(rng.choices(characters[:560], k=4)) for _ in range(1000)),
        *EDGE_CASE_FRAGMENTS * 3,
    ]
    texts = [
        "",
        *(
            rng.choice(["", "\n", *" " * 8]) + word
            for word in rng.sample(words, len(words))
        ),
        " a",
        " ",
    ]
    batched = tokenizer(name).ids_and_word_starts(texts)
    assert batched["ids"] == tokenizer(name).ids(texts)
    assert batched.to_pylist() == [
        tokenizer(name).ids_and_word_starts([text]).to_pylist()[0] for text in texts
    ]
    assert tokenizer(name)._joinable_runs(
        ["So", " it", "\ngoes,", " né", " ", " on"]
    ).tolist() == [0, 1, 4, 5, 6]


def test_span_separators_depend_on_tokenizer_file(tmp_path):
    assert all(tokenizer(name).separators == {" ", "\n"} for name in TOKENIZER_FILES)
    config = json.loads(tokenizer_file(VOCABULARY_FILE).read_text())
    config["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "spaced.json").write_text(json.dumps(config))
    assert load_tokenizer(tmp_path / "spaced.json").separators == {" "}
    (tmp_path / "plain.json").write_text(json.dumps(config | {"pre_tokenizer": None}))
    for unsupported_file in ("plain.json", "ranks.tiktoken"):
        with pytest.raises(ValueError, match=unsupported_file):
            load_tokenizer(tmp_path / unsupported_file)


def test_report_token_counts_match_library(spark, data_root, tmp_path):
    documents = [row[:2] for row in read_rows(data_root / "sf0.001", "documents")]
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 2048,
        "a " * 2049,
        "a<|endoftext|>b",
        " ".join(text for _, text in documents) * 3,
    ]
    documents += [*enumerate(texts, 5000), documents[0], (None, "no id")]
    report_df = queries.token_counts(
        spark, write_table(tmp_path, "documents", documents)
    )
    counts = [
        len(library_encoder(WORD_VOCABULARY_FILE)(text or "")) for _, text in documents
    ]
    expected = [
        (doc_id, len((text or "").encode()), count, count > 2048)
        for (doc_id, text), count in zip(documents, counts)
    ]
    assert (
        report_df.schema.simpleString()
        == "struct<doc_id:bigint,n_bytes:bigint,n_tokens:bigint,over_limit:boolean>"
    )
    assert_same_rows(collect_in_order(report_df), expected)
    assert "Exchange" not in physical_plan(report_df)


def test_invalid_utf8_is_counted_as_replacement_characters(spark):
    # The 0xFF byte deliberately makes the text invalid UTF-8.
    counts_df = count_tokens(
        spark.sql("SELECT string(X'61FF62') AS text"), tokenizer(VOCABULARY_FILE)
    )
    assert collect_in_order(counts_df, "n_bytes", "n_tokens") == [
        (3, len(library_encoder(VOCABULARY_FILE)("a\ufffdb")))
    ]
