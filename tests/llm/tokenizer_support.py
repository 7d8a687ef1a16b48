"""Reference encoders from the tokenizer libraries, and generators of edge-case text for chunking tests."""

import random
import unicodedata
from collections import defaultdict
from collections.abc import Callable
from functools import cache

import sentencepiece
import tokenizers

from shelfspark.llm.queries import tokenizer_file

# Contractions, special tokens, whitespace, characters that normalisation composes or decomposes, and several scripts.
EDGE_CASE_FRAGMENTS = [
    *"a b e s t the ing Z 1 23 . , ! ' 's 'll 're - ; < | <| |> <|endoftext|> <|startoftext|> <s> <0x41> </w>".split(),
    *[" "] * 12,
    *[
        "  ",
        "\n",
        "\n\n",
        "\r\n",
        "\t",
        "\x00",
        "\x1c",
        "\x85",
        "\xa0",
        "\u2003",
        "\u3000",
        "\u200b",
        "\ufeff",
    ],
    *[
        "é",
        "\u0301",
        "\u0323",
        "\u0338",
        "\u0344",
        "İ",
        "Σ",
        "ß",
        "ﬁ",
        "\u212b",
        "\u0958",
    ],
    *["\u1100", "\u1161", "\u11a8", "中", "文", "。", "😀", "ж", "٣", "²", "\ufffd"],
]


def make_edge_case_text(num_fragments: int, seed: int) -> str:
    """Generate a text of ``num_fragments`` fragments, sampled from some or all of ``EDGE_CASE_FRAGMENTS``."""
    rng = random.Random(seed)
    return "".join(
        rng.choices(
            rng.sample(
                EDGE_CASE_FRAGMENTS, rng.choice([2, 5, 20, len(EDGE_CASE_FRAGMENTS)])
            ),
            k=num_fragments,
        )
    )


def make_random_unicode_text(num_runs: int, seed: int) -> str:
    """Join ``num_runs`` runs from random Unicode categories, edge-case fragments and the SentencePiece space marker."""
    rng = random.Random(seed)
    pools = [
        [*EDGE_CASE_FRAGMENTS, "\u2581"],
        *rng.sample(_characters_by_category(), rng.choice([1, 3, 25])),
    ]
    return "".join(
        rng.choice(rng.choice(pools)) * rng.choice([1, 1, 1, 2, 7])
        for _ in range(num_runs)
    )


@cache
def _characters_by_category() -> list[list[str]]:
    categories = defaultdict(list)
    for character in map(chr, range(0x20000)):
        categories[unicodedata.category(character)].append(character)
    # Surrogates cannot be encoded in UTF-8.
    return [
        characters for category, characters in categories.items() if category != "Cs"
    ]


@cache
def library_encoder(
    name: str, plain_specials: bool = False
) -> Callable[[str], list[int]]:
    """Return a function that encodes a whole text in a single call to the underlying tokenizer library."""
    path = str(tokenizer_file(name))
    if name.endswith(".model"):
        return sentencepiece.SentencePieceProcessor(model_file=path).encode
    hf_tokenizer = tokenizers.Tokenizer.from_file(path)
    hf_tokenizer.encode_special_tokens = plain_specials
    return lambda text: hf_tokenizer.encode(text, add_special_tokens=False).ids
