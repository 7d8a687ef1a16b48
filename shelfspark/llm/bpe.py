"""Byte-level BPE encoding and decoding. Rows are processed independently, so no shuffle is needed."""

import json
from collections.abc import Iterator, Sequence
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.llm.batches import BLOCK_BYTES, blocks, map_texts, with_fields
from shelfspark.llm.bpe_streams import Decoder, Encoder, Vocabulary

# Number of characters or token ids fed to a transducer per call.
CHUNK_SIZE = 16_384

# Vocabulary files map these bytes to their own code points, and the remaining bytes, in order, to U+0100 onwards.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


def load_vocabulary(path: str | Path) -> Vocabulary:
    """Load a byte-level BPE vocabulary in the JSON format of the ``tokenizers`` library.

    Only the driver needs the file. Raises ``ValueError`` if it uses options that the transducers do not support.
    """
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    unsupported_options = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token[option]
            for token in added_tokens
            for option in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    unprintable_bytes = sorted(set(range(256)).difference(_PRINTABLE_BYTES))
    codepoint_to_byte = dict(enumerate(unprintable_bytes, 0x100))
    special_tokens = {token["content"]: token["id"] for token in added_tokens}
    token_bytes = {
        name: name.translate(codepoint_to_byte).encode("latin-1")
        for name in model["vocab"]
        if name not in special_tokens
    }
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    merges = [(token_bytes[left], token_bytes[right]) for left, right in pairs]
    return Vocabulary(
        {token: model["vocab"][name] for name, token in token_bytes.items()},
        merges,
        special_tokens,
    )


def encode_texts(
    documents: DataFrame,
    vocabulary: Vocabulary,
    *,
    text_column: str = "text",
    round_trip: bool = False,
) -> DataFrame:
    """Tokenize each text into a ``token_ids`` column. Null or empty text produces an empty array.

    Special tokens in the text are recognised, but none are inserted. With ``round_trip``, the ids are also decoded
    into a ``decoded`` column in the same pass. The row count is preserved, including for empty input. Long texts are
    processed in chunks, so only the text and its ids are held in memory in full.
    """
    encoder = Encoder(vocabulary)
    decoder = Decoder(vocabulary)

    def encode(texts: Sequence[bytes]) -> dict[str, Any]:
        ids = [
            np.concatenate(list(_run(encoder, text.decode(errors="replace"))))
            for text in texts
        ]
        offsets = np.cumsum([0, *map(len, ids)], dtype=np.int32)
        columns = {"token_ids": pa.ListArray.from_arrays(offsets, np.concatenate(ids))}
        return (
            columns | {"decoded": ["".join(_run(decoder, row)) for row in ids]}
            if round_trip
            else columns
        )

    schema_ddl = (
        "token_ids array<int>, decoded string" if round_trip else "token_ids array<int>"
    )
    return with_fields(documents, map_texts(encode, schema_ddl, text_column))


def decode_tokens(
    df: DataFrame, vocabulary: Vocabulary, *, ids_column: str = "token_ids"
) -> DataFrame:
    """Decode each array of token ids, including special tokens, into a ``decoded`` column.

    A null array decodes to an empty string, null and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD.
    """
    decoder = Decoder(vocabulary)

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in blocks(batch.value_lengths().to_numpy(), BLOCK_BYTES):
                ids = (row.values.drop_null().to_numpy() for row in batch[row_slice])
                yield pa.array(
                    ["".join(_run(decoder, row)) for row in ids], pa.string()
                )

    token_ids = F.coalesce(F.col(ids_column), F.array().cast("array<int>"))
    return df.withColumn("decoded", F.arrow_udf(decode, "string")(token_ids))


def _run(transducer: Encoder | Decoder, data: str | np.ndarray) -> Iterator[Any]:
    """Feed one input to a transducer in chunks and yield the output for each chunk."""
    for start in range(0, len(data) or 1, CHUNK_SIZE):
        yield transducer.feed(
            data[start : start + CHUNK_SIZE], final=start + CHUNK_SIZE >= len(data)
        )
