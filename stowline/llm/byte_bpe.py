"""Byte-level BPE encoding and decoding with tiktoken and a local rank file."""

from __future__ import annotations

import base64
from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from stowline.llm.ragged import counts_to_bounds, to_list_array, to_struct_array
from stowline.llm.texts import apply_text_udf, with_fields

# Pre-tokenization regex: each match is encoded separately. _SAFE_BOUNDARY is derived from it.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# No pre-token spans a transition from non-whitespace to whitespace, or from a letter or digit to
# punctuation, and no earlier match looks ahead past such a boundary.
_SAFE_BOUNDARY = r"\S(?=\s)|[A-Za-z0-9一-龥](?=[!-/:-@、。，])"

PIECE_CHARS = 16_384


class ByteBpe:
    """A byte-level BPE tokenizer whose vocabulary is broadcast to the executors.

    ``rank_file`` is read on the driver; each line has a Base64 token and its rank.
    No special tokens are defined, so special token strings are encoded as ordinary text.
    """

    def __init__(self, spark: SparkSession, rank_file: str):
        self._encoding = spark.sparkContext.broadcast(read_encoding(rank_file))

    def encode(self, docs: DataFrame, chunk_chars: int = PIECE_CHARS) -> DataFrame:
        """Tokenize the full ``text`` of each row into a ``token_ids`` column.

        Long texts are encoded in chunks of about ``chunk_chars``, split at boundaries that do not
        affect tokenization. Null and empty texts produce an empty list. All rows, including
        duplicates, and all other columns are preserved; an existing ``token_ids`` is overwritten.
        """
        encoding = self._encoding
        ids = apply_text_udf(
            lambda texts: _encode_batch(encoding.value, texts, chunk_chars),
            "array<int>",
        )
        return docs.withColumn("token_ids", ids)

    def encode_verified(
        self, docs: DataFrame, chunk_chars: int = PIECE_CHARS
    ) -> DataFrame:
        """Like ``encode``, but also add ``round_trip``: whether the ids decode to the same bytes."""
        encoding = self._encoding

        def encode_and_verify(texts: pa.Array) -> pa.Array:
            ids = _encode_batch(encoding.value, texts, chunk_chars)
            is_lossless = pc.equal(
                _decode_batch(encoding.value, ids), texts.cast(pa.binary())
            )
            return to_struct_array(token_ids=ids, round_trip=is_lossless)

        encoded = apply_text_udf(
            encode_and_verify, "token_ids array<int>, round_trip boolean"
        )
        return with_fields(docs, encoded, "token_ids", "round_trip")

    def decode(self, df: DataFrame) -> DataFrame:
        """Decode ``token_ids`` into a ``decoded`` column of raw bytes, which may end mid-character.

        Null lists and null ids produce no bytes. An out-of-vocabulary id fails the job.
        """
        encoding = self._encoding

        def decode_ids(id_lists: pa.Array) -> pa.Array:
            return _decode_batch(encoding.value, id_lists)

        return df.withColumn("decoded", arrow_udf(decode_ids, "binary")("token_ids"))


def _encode_batch(
    encoding: tiktoken.Encoding, texts: pa.Array, chunk_chars: int
) -> pa.Array:
    ids = [encode_text(encoding, text, chunk_chars) for text in texts.to_pylist()]
    return to_list_array(
        np.concatenate(ids).astype(np.int32), counts_to_bounds(list(map(len, ids)))
    )


def _decode_batch(encoding: tiktoken.Encoding, id_lists: pa.Array) -> pa.Array:
    decoded = [encoding.decode_bytes(ids.tolist()) for ids in iter_id_lists(id_lists)]
    return pa.array(decoded, pa.binary())


def iter_id_lists(id_lists: pa.Array) -> Iterator[np.ndarray]:
    """Yield the non-null token ids of each list."""
    ids = id_lists.flatten()
    lengths = pc.list_value_length(id_lists).fill_null(0).to_numpy()
    for start, end in pairwise(counts_to_bounds(lengths).tolist()):
        yield ids[start:end].drop_null().to_numpy()


def read_encoding(rank_file: str) -> tiktoken.Encoding:
    entries = (
        line.split() for line in Path(rank_file).read_bytes().splitlines() if line
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    return tiktoken.Encoding(
        Path(rank_file).stem,
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )


def encode_text(encoding: tiktoken.Encoding, text: str, chunk_chars: int) -> np.ndarray:
    """Encode ``text`` in chunks split at safe boundaries, and concatenate the token ids."""
    offsets = [0]
    while len(text) > offsets[-1] + chunk_chars:
        boundary = regex.search(_SAFE_BOUNDARY, text, pos=offsets[-1] + chunk_chars)
        offsets.append(boundary.end() if boundary else len(text))
    chunks = (text[start:end] for start, end in pairwise([*offsets, len(text)]))
    return np.concatenate(
        [_encode_piece(encoding, chunk, chunk_chars) for chunk in chunks]
    )


def _encode_piece(
    encoding: tiktoken.Encoding, chunk: str, chunk_chars: int
) -> np.ndarray:
    """Encode one chunk. Very long whitespace runs bypass tiktoken's regex, which they overflow."""
    if len(chunk) <= 2 * chunk_chars:
        return encoding.encode_to_numpy(chunk, disallowed_special=())
    ids: list[int] = []
    for i, part in enumerate(
        regex.split(rf"(?<!\s)(\s{{{chunk_chars},}}(?!\S))", chunk)
    ):
        ids += (
            encoding._encode_single_piece(part)
            if i % 2
            else encoding.encode_ordinary(part)
        )
    return np.array(ids, np.uint32)
