"""Word n-gram deduplication across documents using iterative window doubling.

Two documents can share a window only if they share both of its halves. All short windows are
compared first, and a window of twice the length is compared only if both halves are shared. This
repeats until no candidates remain or the target length is reached. The first level prunes most of
the corpus at a cost of a few bytes per word; fingerprints and ids are only needed for candidates
that reach the last level.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import count, takewhile

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from stowline.llm.blocks import BLOCK_BYTES, Blocks
from stowline.llm.hashing import hash_windows
from stowline.llm.ragged import (
    to_binary_array,
    counts_to_bounds,
    spans_to_mask,
    sequence_indices,
)
from stowline.llm.tally import (
    REPORT_SCHEMA,
    Exchange,
    Occurrences,
    Tally,
    compare_reports,
    get_report_note,
)
from stowline.llm.texts import split_raw_words


def remove_repeated_windows(
    docs: DataFrame,
    window: int = 13,
    first_length: int = 4,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove sequences of ``window`` words found in a document with a smaller ``doc_id``.

    Text is split on ASCII whitespace without normalization. Windows are evaluated against the
    original input and compared by hash bucket and an independent 64-bit fingerprint. Adds
    ``n_words``, ``n_removed`` and ``kept_text`` (the remaining words joined by single spaces).

    Null text has no words. Rows with the same id are not deduplicated against each other, so
    duplicate rows get the same result. Rows with a null id are excluded from matching. All rows
    and other columns are preserved; existing columns with the output names are overwritten.
    """
    if min(window, first_length) < 1:
        raise ValueError("A window has one word at least")
    blocks = Blocks(docs, block_bytes)
    lengths = [
        *takewhile(
            lambda length: length < window, _iter_doubling_lengths(first_length)
        ),
        window,
    ]
    *_, (length, replies) = _iter_levels(blocks, lengths, exact_from=window)

    def remove_duplicates(rows: pa.Table, block_replies: pa.Table) -> pa.Table:
        block = _BlockWords(rows)
        starts, occurrences = block.resolve(length, block_replies)
        duplicate_starts = starts[occurrences.lowest < block.doc_ids[starts]]
        return block.without(
            spans_to_mask(
                duplicate_starts, duplicate_starts + length, len(block.doc_ids)
            )
        )

    cleaned = blocks.extend(
        remove_duplicates, "n_words bigint, n_removed bigint, kept_text binary", replies
    )
    return cleaned.withColumn("kept_text", cleaned["kept_text"].cast("string"))


def count_shared_windows(
    docs: DataFrame, first_length: int = 4, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Count shared windows at doubling lengths until none remain, to help choose a window size.

    Returns one (doc_id, length, n_windows) row for each input row and length at which it shares
    windows with another ``doc_id``. Rows with no shared windows or a null id are omitted. Ids
    should be unique; rows with duplicate ids may be undercounted.
    """
    blocks = Blocks(docs.select("doc_id", "text"), block_bytes)

    def count_at_length(length: int, replies: DataFrame) -> DataFrame:
        def count_in_block(rows: pa.Table, block_replies: pa.Table) -> pa.Table:
            block = _BlockWords(rows)
            starts, occurrences = block.resolve(length, block_replies)
            text_indices, window_counts = np.unique(
                block.texts[starts[occurrences.shared]], return_counts=True
            )
            doc_ids = rows["doc_id"].take(text_indices)
            lengths = np.full(len(text_indices), length)
            return pa.table(
                {"doc_id": doc_ids, "length": lengths, "n_windows": window_counts}
            )

        return blocks.apply(
            count_in_block, "doc_id bigint, length bigint, n_windows bigint", replies
        )

    levels = _iter_levels(
        blocks, _iter_doubling_lengths(first_length), exact_from=first_length
    )
    return reduce(DataFrame.union, (count_at_length(*level) for level in levels))


def _iter_doubling_lengths(first_length: int) -> Iterator[int]:
    return (first_length << level for level in count())


def _iter_levels(
    blocks: Blocks, lengths: Iterable[int], exact_from: int
) -> Iterator[tuple[int, DataFrame]]:
    """Yield (length, replies) for each level, stopping after the first with no candidates."""
    prev_length, replies = 0, None
    for length in lengths:
        replies = _compare_level(
            blocks, prev_length, length, length >= exact_from, replies
        )
        yield length, replies
        if replies.isEmpty():
            return
        prev_length = length


def _compare_level(
    blocks: Blocks,
    prev_length: int,
    length: int,
    exact: bool,
    prev_replies: DataFrame | None,
) -> DataFrame:
    exchange = Exchange(blocks.count, with_holders=exact, checked=exact)

    def build_report(rows: pa.Table, block_replies: pa.Table | None = None) -> pa.Table:
        block = _BlockWords(rows)
        is_candidate = block.fits(length)
        if block_replies is not None:
            starts, occurrences = block.resolve(prev_length, block_replies)
            is_shared = np.zeros(len(is_candidate) + length, bool)
            is_shared[starts[occurrences.shared]] = True
            is_candidate &= (
                is_shared[:-length] & is_shared[length - prev_length : -prev_length]
            )
        fingerprints = (
            hash_windows(block.hashes, length, seed=1)[is_candidate.nonzero()]
            if exact
            else None
        )
        tally = block.tally(length, np.flatnonzero(is_candidate))
        candidate_bitmap = np.packbits(is_candidate).tobytes()
        return exchange.report(
            rows["block"][0].as_py(), tally, fingerprints, candidate_bitmap
        )

    return compare_reports(
        exchange, blocks.apply(build_report, REPORT_SCHEMA, prev_replies)
    )


class _BlockWords:
    """The words in a block, with the hash, text index and ``doc_id`` of each word."""

    def __init__(self, rows: pa.Table):
        self._words = split_raw_words(rows["text"])
        self._has_id = rows["doc_id"].is_valid().to_numpy()
        self.hashes = self._words.hashes()
        self.texts = sequence_indices(np.diff(self._words.bounds))
        self.doc_ids = rows["doc_id"].fill_null(0).to_numpy()[self.texts]

    def fits(self, length: int) -> np.ndarray:
        """Return a mask of words that start a full ``length``-word window in a text with an id."""
        last_start = np.where(self._has_id, self._words.bounds[1:] - length, -1)
        return np.arange(len(self.texts)) <= last_start[self.texts]

    def tally(self, length: int, starts: np.ndarray) -> Tally:
        return Tally(hash_windows(self.hashes, length)[starts], self.doc_ids[starts])

    def resolve(self, length: int, replies: pa.Table) -> tuple[np.ndarray, Occurrences]:
        """Return the start indices and resolved occurrences of the ``length``-word candidates."""
        starts = np.flatnonzero(
            np.unpackbits(np.frombuffer(get_report_note(replies), np.uint8))
        )
        return starts, self.tally(length, starts).resolve(replies)

    def without(self, is_removed: np.ndarray) -> pa.Table:
        """Drop the words flagged by ``is_removed`` and return each text's original word count,
        removed word count and remaining words joined by single spaces."""
        data, starts, ends, bounds = self._words
        starts = starts[~is_removed]
        ends = ends[~is_removed]
        text_indices = self.texts[~is_removed]
        needs_space = np.diff(text_indices, append=-1) == 0
        data = data.copy()
        data[ends[needs_space]] = ord(" ")
        ends = ends + needs_space
        kept_bounds = counts_to_bounds(~is_removed)[bounds]
        byte_bounds = counts_to_bounds(ends - starts)[kept_bounds]
        kept_texts = to_binary_array(
            data[spans_to_mask(starts, ends, len(data))], byte_bounds
        )
        word_counts = np.diff(bounds)
        return pa.table(
            {
                "n_words": word_counts,
                "n_removed": word_counts - np.diff(kept_bounds),
                "kept": kept_texts,
            }
        )
