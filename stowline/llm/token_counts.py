"""Exact token counts for texts of any length, using overlapping chunks.

A tokenizer needs on the order of a hundred times a text's size in memory, so long texts are encoded
in overlapping chunks. Tokens near a chunk's edges are unreliable, so adjacent chunks are spliced
where both start the same pre-token with the same token ids, well before the first chunk ends. This
is safe because pre-tokenizers scan left to right without lookbehind, so two scans stay in sync once
they align, and the model encodes each pre-token independently. If there is no such splice point,
the overlap is doubled.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from stowline.llm.ragged import find_run_starts
from stowline.llm.texts import apply_text_udf

# Maximum number of characters that a split pattern may read past the end of a pre-token.
_LOOKAHEAD = 8
_WORD_BREAK = re.compile(r" (?<=\S )")
_MAX_CACHED_WORDS = 400_000
_MAX_CACHED_WORD_CHARS = 32


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str,
    chunk_chars: int = 16_384,
    overlap_chars: int = 256,
) -> DataFrame:
    """Add an ``n_tokens`` column with the token count of each full ``text``.

    ``tokenizer_file`` is a ``tokenizers`` JSON file, read on the driver. No special tokens are
    added, and padding and truncation are disabled. A special token's string inside a text counts as
    that token. Chunk sizes affect only runtime and memory, never the counts.

    Null and empty texts have 0 tokens. All rows, including duplicates, and all other columns are
    preserved. An existing ``n_tokens`` column is overwritten.
    """
    if not 0 < overlap_chars < chunk_chars:
        raise ValueError("The overlap must be positive and shorter than a chunk")
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    word_cache = _TokenCountCache() if _encodes_words_independently(tokenizer) else None
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def count_text(text: str) -> int:
        if len(text) > chunk_chars:
            return len(
                encode_in_chunks(tokenizer_bc.value, text, chunk_chars, overlap_chars)
            )
        return (
            word_cache.total(text, count_unchunked)
            if word_cache
            else count_unchunked(text)
        )

    def count_unchunked(text: str) -> int:
        return len(tokenizer_bc.value.encode(text, add_special_tokens=False))

    def count_batch(texts: pa.Array) -> pa.Array:
        return pa.array(map(count_text, texts.to_pylist()), pa.int64())

    return docs.withColumn("n_tokens", apply_text_udf(count_batch, "bigint"))


class _Chunk(NamedTuple):
    """An encoded chunk ending at character offset ``end``. Pre-token i starts at offset
    ``places[i]`` in the full text and spans tokens ``bounds[i]`` to ``bounds[i + 1]``.
    """

    ids: np.ndarray
    bounds: np.ndarray
    places: np.ndarray
    end: int

    def tokens_of(self, pre_token: int) -> list[int]:
        return self.ids[self.bounds[pre_token] : self.bounds[pre_token + 1]].tolist()


def encode_in_chunks(
    tokenizer: Tokenizer, text: str, chunk_chars: int, overlap_chars: int
) -> np.ndarray:
    """Encode ``text`` in chunks and return all token ids. Chunks grow only for huge pre-tokens."""
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    margin = _LOOKAHEAD + max((len(token.content) for token in added_tokens), default=0)
    segments: list[np.ndarray] = []
    start, last_splice, overlap = 0, 0, overlap_chars
    left = _encode_chunk(tokenizer, text, start, chunk_chars)
    while left.end < len(text):
        next_start = max(left.end - overlap, last_splice)
        right = _encode_chunk(
            tokenizer, text, next_start, left.end + chunk_chars - overlap_chars
        )
        splice = _find_common_boundary(
            left, right, next_start + margin, left.end - margin
        )
        if splice is None:
            left = _encode_chunk(tokenizer, text, start, left.end + overlap)
            overlap *= 2
        else:
            segments.append(_ids_between(left, last_splice, splice))
            left = right
            start = next_start
            last_splice = splice
            overlap = overlap_chars
    return np.concatenate([*segments, _ids_between(left, last_splice, len(text) + 1)])


def _encode_chunk(tokenizer: Tokenizer, text: str, start: int, end: int) -> _Chunk:
    encoding = tokenizer.encode(text[start:end], add_special_tokens=False)
    word_starts = find_run_starts(np.array(encoding.word_ids))
    offsets = encoding.offsets
    positions = (
        np.array([offsets[i][0] for i in word_starts.tolist()], np.int64) + start
    )
    return _Chunk(
        np.array(encoding.ids, np.uint32),
        np.append(word_starts, len(offsets)),
        positions,
        end,
    )


def _find_common_boundary(
    left: _Chunk, right: _Chunk, low: int, high: int
) -> int | None:
    """Find the start of a pre-token between ``low`` and ``high`` that matches in both chunks."""
    common = np.intersect1d(left.places[:-1], right.places[:-1], return_indices=True)
    for offset, left_idx, right_idx in zip(*(column.tolist() for column in common)):
        ends_match = left.places[left_idx + 1] == right.places[right_idx + 1] <= high
        if (
            offset > low
            and ends_match
            and left.tokens_of(left_idx) == right.tokens_of(right_idx)
        ):
            return offset
    return None


def _ids_between(chunk: _Chunk, start: int, end: int) -> np.ndarray:
    token_start, token_end = chunk.bounds[np.searchsorted(chunk.places, [start, end])]
    return chunk.ids[token_start:token_end]


def _encodes_words_independently(tokenizer: Tokenizer) -> bool:
    """Return True if no token can span a non-whitespace character and the space after it."""
    config = json.loads(tokenizer.to_str())
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer["use_regex"]
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            " " in token["content"] or token["rstrip"]
            for token in config["added_tokens"]
        )
    )


class _TokenCountCache:
    """Per-task cache of token counts by word, which avoids most of the tokenization work."""

    def __init__(self) -> None:
        self._known: dict[str, int] = {}

    def total(self, text: str, count_fn: Callable[[str], int]) -> int:
        cache = self._known
        first_word, *words = _WORD_BREAK.split(text)
        total = count_fn(first_word)
        for word in words:
            if (num_tokens := cache.get(word)) is None:
                num_tokens = count_fn(f" {word}")
                if (
                    len(cache) < _MAX_CACHED_WORDS
                    and len(word) <= _MAX_CACHED_WORD_CHARS
                ):
                    cache[word] = num_tokens
            total += num_tokens
        return total
