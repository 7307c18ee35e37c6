"""Executor-side text processing: size-bounded slices, word splitting and word shingles."""

from __future__ import annotations

import unicodedata
import uuid
from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8

from stowline.llm.hashing import read_leading_bytes, hash_spans, hash_windows
from stowline.llm.ragged import (
    counts_to_bounds,
    flatten_bytes,
    find_marked_runs,
    concat_ranges,
    find_run_starts,
)

# Sized so that a slice's working arrays fit in the CPU cache. A fixed per-row overhead also bounds
# slices of very short texts.
SLICE_BYTES = 1 << 19
_ROW_BYTES = 256


def text_bytes(column: str = "text") -> Column:
    """Return the raw bytes of a text column, treating null as empty."""
    return coalesce(col(column).cast("string"), lit("")).cast("binary")


def valid_text(column: str = "text") -> Column:
    """Return a text column with nulls as empty strings and invalid UTF-8 replaced by U+FFFD."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def iter_slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive slices of about ``size`` bytes each, without splitting any text."""
    starts = counts_to_bounds(pc.binary_length(texts).to_numpy() + _ROW_BYTES)[:-1]
    for start, stop in pairwise(
        [*find_run_starts(starts // size).tolist(), len(texts)]
    ):
        yield slice(start, stop)


def apply_text_udf(
    function: Callable[[pa.Array], pa.Array], result_type: str
) -> Column:
    """Apply ``function`` to the ``text`` column as an Arrow UDF, one slice at a time.

    The UDF is marked nondeterministic only to stop Spark from re-evaluating it for each reference.
    """

    def map_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from (function(texts[row_slice]) for row_slice in iter_slices(texts))

    return arrow_udf(map_slices, result_type).asNondeterministic()(valid_text())


def with_fields(df: DataFrame, struct_col: Column, *names: str) -> DataFrame:
    """Add the named fields of ``struct_col`` as columns, replacing any with the same names."""
    temp_col = f"record_{uuid.uuid4().hex}"
    fields = {name: col(temp_col)[name] for name in names}
    return df.withColumn(temp_col, struct_col).withColumns(fields).drop(temp_col)


class Words(NamedTuple):
    """The words of a batch of texts, as byte spans. ``bounds`` delimits each text's words."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.ends)


def split_raw_words(texts: pa.Array | pa.ChunkedArray) -> Words:
    """Split texts on ASCII whitespace, without normalization."""
    data, bounds = flatten_bytes(texts)
    return _words_from_mask(
        data, bounds, (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    )


def split_normalized_words(texts: pa.Array) -> Words:
    """Split texts into lowercase runs of letters, marks and digits, dropping punctuation."""
    data, bounds = flatten_bytes(pc.utf8_lower(texts))
    word_mask = (data >= 0x80) | (data - ord("a") < 26) | (data - ord("0") < 10)
    lead_offsets = np.flatnonzero(data >= 0xC0)
    widths = 2 + (data[lead_offsets] >= 0xE0) + (data[lead_offsets] >= 0xF0)
    encoded, inverse = np.unique(
        read_leading_bytes(data, lead_offsets, widths), return_inverse=True
    )
    chars = (code.to_bytes(4, "little").decode()[0] for code in encoded.tolist())
    is_separator = np.array(
        [unicodedata.category(c)[0] not in "LMN" for c in chars], bool
    )[inverse]
    word_mask[concat_ranges(lead_offsets[is_separator], widths[is_separator])] = False
    return _words_from_mask(data, bounds, word_mask)


def _words_from_mask(
    data: np.ndarray, bounds: np.ndarray, word_mask: np.ndarray
) -> Words:
    starts, ends = find_marked_runs(word_mask, bounds)
    return Words(data, starts, ends, np.searchsorted(starts, bounds))


def count_windows(bounds: np.ndarray, length: int) -> np.ndarray:
    """Count the sliding windows of ``length`` symbols in each sequence."""
    return np.maximum(np.diff(bounds) - length + 1, 0)


def hash_shingles(texts: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of normalized ``length``-word shingles, in order, and per-text counts."""
    words = split_normalized_words(texts)
    counts = count_windows(words.bounds, length)
    return (
        hash_windows(words.hashes(), length)[concat_ranges(words.bounds[:-1], counts)],
        counts,
    )
