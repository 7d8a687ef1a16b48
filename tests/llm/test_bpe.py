"""The streaming encoder and decoder match the ``tokenizers`` library regardless of how the input is chunked."""

import hashlib
import os
import random
from itertools import product
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shelfspark.llm import queries
from shelfspark.llm.bpe import decode_tokens, encode_texts, load_vocabulary
from shelfspark.llm.bpe_streams import (
    Decoder,
    Encoder,
    Vocabulary,
    sufficient_lookahead,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_df,
    make_documents_df,
    read_rows,
    write_table,
)
from tests.support import assert_same_rows, collect_in_order, rows

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\xa0",
    "\x1c",
    "'",
    "'s",
    "'l",
    "l",
    "ll",
    "the",
    "é",
    "1",
    "000",
    "!",
    "…",
    "中",
    "😀",
]
FRAGMENTS += [
    "<|endoftext|>",
    "<|endof",
    "text|>",
    "a" * 40,
    " " * 40,
    "=" * 40,
    "'" * 40,
    "ü" * 40,
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=40).map(
    "".join
)


@pytest.fixture(scope="module")
def vocabulary():
    return queries.load_default_vocabulary()


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], queries.VOCABULARY_FILE))
    )


def encode_in_chunks(encoder: Encoder, text: str, size: int) -> list[int]:
    parts = [
        encoder.feed(text[start : start + size]) for start in range(0, len(text), size)
    ]
    return np.concatenate([*parts, encoder.feed("", final=True)]).tolist()


@settings(max_examples=400, deadline=None, derandomize=True)
@given(text=TEXTS, size=st.integers(1, 60))
def test_chunked_encoding_matches_reference_tokenizer(
    vocabulary, tokenizer, text, size
):
    assert (
        encode_in_chunks(Encoder(vocabulary), text, size)
        == tokenizer.encode(text, add_special_tokens=False).ids
    )


def test_character_classes_match_reference_tokenizer(vocabulary, tokenizer):
    code_points = [code for code in range(0, 0x40000, 3) if not 0xD800 <= code < 0xE000]
    text = "".join(f"{chr(code)}'s" for code in code_points)
    assert (
        encode_in_chunks(Encoder(vocabulary), text, 5000)
        == tokenizer.encode(text, add_special_tokens=False).ids
    )


@pytest.mark.parametrize("alphabet", ["etaoinsh", "a", "01", " \n", "-=*", "éß中文"])
def test_encoder_state_is_bounded_for_very_long_pretoken(
    vocabulary, tokenizer, alphabet
):
    text = "".join(random.Random(1).choices(alphabet, k=20_000))
    encoder = Encoder(vocabulary)
    ids = []
    for start in range(0, len(text), 97):
        ids += encoder.feed(text[start : start + 97]).tolist()
        assert (
            len(encoder.tail) < 30 and len(encoder.window) < vocabulary.lookahead + 128
        )
    assert (
        ids + encoder.feed("", final=True).tolist()
        == tokenizer.encode(text, add_special_tokens=False).ids
    )


def make_small_vocabulary(merges: list[tuple[bytes, bytes]]) -> Vocabulary:
    tokens = [*(bytes([byte]) for byte in range(256)), *map(b"".join, merges)]
    return Vocabulary(
        {token: token_id for token_id, token in enumerate(tokens)}, merges, {}
    )


def test_lookahead_equals_merge_chain_length():
    chain_vocab = make_small_vocabulary(
        [(b"e", b"f"), (b"d", b"e"), (b"c", b"d"), (b"b", b"c"), (b"a", b"b")]
    )
    assert chain_vocab.merge(b"abcde")[0] != chain_vocab.merge(b"abcdef")[0]
    assert chain_vocab.lookahead == 5


@pytest.mark.parametrize("seed", range(25))
def test_appending_text_does_not_change_tokens_before_lookahead_window(seed):
    rng = random.Random(seed)
    tokens = [b"a", b"b"]
    merges = []
    while len(merges) < 4:
        if b"".join(pair := (rng.choice(tokens), rng.choice(tokens))) not in tokens:
            merges.append(pair)
            tokens.append(b"".join(pair))
    vocab = make_small_vocabulary(merges)
    for text in map(bytes, product(b"ab", repeat=10)):
        full_ids = vocab.merge(text)
        for prefix_len in range(6, 10):
            prefix_ids = vocab.merge(text[:prefix_len])
            n_stable = sum(
                np.cumsum([len(vocab.spellings[id]) for id in prefix_ids])
                + vocab.lookahead
                <= prefix_len
            )
            assert prefix_ids[:n_stable] == full_ids[:n_stable]


def test_rejects_out_of_order_merges_and_unsupported_tokenizers():
    with pytest.raises(ValueError, match="earlier ones"):
        sufficient_lookahead([(b"ab", b"a"), (b"a", b"b")])
    with pytest.raises(ValueError, match="not a plain byte-level"):
        load_vocabulary(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


@settings(max_examples=150, deadline=None, derandomize=True)
@given(ids=st.lists(st.integers(90, 260) | st.integers(0, 50_300), max_size=30))
def test_incremental_decoding_matches_reference_tokenizer(vocabulary, tokenizer, ids):
    decoder, text = Decoder(vocabulary), ""
    for token_id in ids:
        text += decoder.feed(np.array([token_id]))
        assert len(decoder.pending) <= 3
    assert text + decoder.feed(np.array([], int), final=True) == tokenizer.decode(
        ids, skip_special_tokens=False
    )


def test_encode_decode_round_trip(spark, vocabulary):
    texts = [*EDGE_CASE_TEXTS, "😀 中<|endoftext|>" * 9000]
    decoded_df = decode_tokens(
        encode_texts(make_documents_df(spark, texts), vocabulary), vocabulary
    )
    assert rows(decoded_df, "doc_id", "decoded") == [
        (doc_id, text or "") for doc_id, text in enumerate(texts)
    ]


def test_null_and_unknown_ids_are_skipped(spark, vocabulary):
    ids_df = make_df(
        spark,
        "n int, token_ids array<int>",
        enumerate([None, [], [64, None, -1, 10**6, 65], [127]]),
    )
    assert rows(decode_tokens(ids_df, vocabulary), "n", "decoded") == [
        (0, ""),
        (1, ""),
        (2, "ab"),
        (3, "�"),
    ]


def test_report_digests_match_reference_tokenizer(
    spark, data_root, tmp_path, tokenizer
):
    def build_expected_row(doc_id, text):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        texts = ",".join(map(str, ids)), tokenizer.decode(
            ids, skip_special_tokens=False
        )
        return (
            doc_id,
            len(ids),
            *(hashlib.sha256(text.encode()).hexdigest() for text in texts),
        )

    documents = [row[:2] for row in read_rows(data_root / "sf0.01", "documents")] + [
        (None, text) for text in EDGE_CASE_TEXTS
    ]
    report = queries.token_digests(spark, write_table(tmp_path, "documents", documents))
    assert_same_rows(
        collect_in_order(report),
        [build_expected_row(*document) for document in documents],
    )
