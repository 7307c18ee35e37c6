"""Find maximal repeats in a bounded set of strings using an enhanced suffix array.

Follows Abouelhoda, Kurtz and Ohlebusch (2004): suffixes with a common prefix form an LCP (longest
common prefix) interval, the intervals nest as a tree, and a single stack-based pass traverses them
bottom-up. An interval's prefix is always right-maximal. It is a maximal repeat if it is also
left-diverse, meaning that its occurrences are not all preceded by the same byte.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from stowline.llm.ragged import (
    counts_to_bounds,
    flatten_bytes,
    sequence_indices,
    concat_ranges,
)

_SYMBOL_BITS = 9
_FIRST_WIDTH = 63 // _SYMBOL_BITS
# Sentinel between strings. When it precedes a repeat, it matches no symbol, including itself.
_BOUNDARY_SYMBOL = 0


class Repeats(NamedTuple):
    """Maximal repeats, innermost first, stored as ranges over a shared list of occurrences.

    Occurrence i is at ``offsets[i]`` in string ``strings[i]``. Repeat j is ``lengths[j]`` bytes long
    and covers the occurrences in ``[firsts[j], ends[j])``. The ranges are nested or disjoint.
    """

    strings: np.ndarray
    offsets: np.ndarray
    lengths: np.ndarray
    firsts: np.ndarray
    ends: np.ndarray


def find_maximal_repeats(strings: pa.Array, min_length: int) -> Repeats:
    """Find maximal repeats of at least ``min_length`` bytes. Duplicate strings are sorted once."""
    encoded = strings.dictionary_encode()
    data, bounds = flatten_bytes(encoded.dictionary)
    symbols = np.insert(data.astype(np.uint16) + 1, bounds[1:], _BOUNDARY_SYMBOL)
    bounds = bounds + np.arange(len(bounds))
    string_ids = sequence_indices(np.diff(bounds)).astype(np.int32)
    suffix_lengths = (bounds[1:][string_ids] - 1 - np.arange(len(symbols))).astype(
        np.int32
    )

    suffixes, ranks = _sort_suffixes(symbols)
    suffixes = suffixes[suffix_lengths[suffixes] >= min_length]
    lcp = _compute_lcp(symbols, ranks, suffixes, suffix_lengths[suffixes], min_length)
    copy_counts = np.bincount(encoded.indices.to_numpy())
    is_diverse = _left_diverse_mask(
        lcp, symbols[suffixes - 1], copy_counts[string_ids[suffixes]]
    )
    suffixes = suffixes[is_diverse]
    lcp = lcp[is_diverse]

    dict_ids = string_ids[suffixes]
    counts = copy_counts[dict_ids]
    rows_by_dict_id = np.argsort(encoded.indices.to_numpy(), kind="stable")
    expanded_lcp = np.repeat(suffix_lengths[suffixes], counts)
    expanded_lcp[counts_to_bounds(counts)[:-1]] = lcp
    return Repeats(
        rows_by_dict_id[concat_ranges(counts_to_bounds(copy_counts)[dict_ids], counts)],
        np.repeat(suffixes - bounds[dict_ids], counts),
        *_scan_intervals(
            expanded_lcp.tolist(), np.repeat(symbols[suffixes - 1], counts).tolist()
        ),
    )


def _sort_suffixes(symbols: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Sort suffixes by prefix doubling, re-sorting only those still tied (Larsson and Sadakane).

    Returns the suffix array and, for each round k, the ranks by the first 7 * 2**k symbols.
    """
    size = len(symbols)
    padded = np.concatenate(
        (symbols, np.full(_FIRST_WIDTH, _BOUNDARY_SYMBOL, symbols.dtype))
    )
    keys = np.zeros(size, np.int64)
    for shift in range(_FIRST_WIDTH):
        keys <<= _SYMBOL_BITS
        keys |= padded[shift : shift + size]
    suffixes = np.argsort(keys).astype(np.int32)
    keys = keys[suffixes]
    positions = np.arange(size, dtype=np.int32)
    tied = suffixes
    # Positions past the end keep negative, decreasing ranks, so shorter suffixes sort first.
    rank = size - 1 - np.arange(len(padded), dtype=np.int32)
    ranks_by_round = []
    while True:
        is_group_start = np.ones(len(keys) + 1, bool)
        is_group_start[1:-1] = keys[1:] != keys[:-1]
        group = np.maximum.accumulate(positions * is_group_start[:-1])
        rank = rank.copy()
        rank[tied] = group
        ranks_by_round.append(rank)
        unresolved = np.flatnonzero(~(is_group_start[:-1] & is_group_start[1:]))
        if not len(unresolved):
            return suffixes, ranks_by_round
        positions = positions[unresolved]
        tied = tied[unresolved]
        next_rank = rank.take(
            tied + (_FIRST_WIDTH << len(ranks_by_round) - 1), mode="clip"
        )
        keys = (group[unresolved].astype(np.int64) << 32) + next_rank
        order = np.argsort(keys, kind="stable")
        keys, tied = keys[order], tied[order]
        suffixes[positions] = tied


def _compute_lcp(
    symbols: np.ndarray,
    ranks_by_round: list[np.ndarray],
    suffixes: np.ndarray,
    lengths: np.ndarray,
    min_length: int,
) -> np.ndarray:
    """Return each suffix's LCP length with the previous suffix, or 0 if below ``min_length``."""
    steps = [(_FIRST_WIDTH << k, rank) for k, rank in enumerate(ranks_by_round)]
    steps = [(1, np.append(symbols.astype(np.int16), -1))] * (_FIRST_WIDTH - 1) + steps
    prefix_ranks = next(rank for width, rank in reversed(steps) if width <= min_length)[
        suffixes
    ]
    candidates = np.flatnonzero(prefix_ranks[1:] == prefix_ranks[:-1])
    prev = suffixes[candidates]
    curr = suffixes[candidates + 1]
    for width, rank in reversed(steps):
        advance = (
            rank.take(prev, mode="clip") == rank.take(curr, mode="clip")
        ) * np.int32(width)
        prev += advance
        curr += advance
    match_lengths = np.minimum(prev - suffixes[candidates], lengths[candidates])
    lcp = np.zeros(len(suffixes), np.int32)
    lcp[candidates + 1] = match_lengths * (match_lengths >= min_length)
    return lcp


def _left_diverse_mask(
    lcp: np.ndarray, preceding: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Return a mask of the suffixes whose outermost interval is left-diverse.

    The scan can skip the rest: if an interval has a single preceding byte, so do all its children.
    """
    run_ids = np.cumsum(lcp == 0)
    is_diverse = np.zeros(len(lcp) + 1, bool)
    differs = (preceding != np.roll(preceding, 1)) | (preceding == _BOUNDARY_SYMBOL)
    is_diverse[
        run_ids[(lcp > 0) & differs | (preceding == _BOUNDARY_SYMBOL) & (counts > 1)]
    ] = True
    return is_diverse[run_ids]


def _scan_intervals(lcp: list[int], preceding: list[int]) -> np.ndarray:
    """Return the (lengths, firsts, ends) of the left-diverse LCP intervals.

    An open interval is tracked as (length, first suffix, left symbol). The left symbol becomes
    ``_BOUNDARY_SYMBOL`` once it differs between occurrences.
    """
    intervals, stack = [], []
    length, first, left = 0, 0, _BOUNDARY_SYMBOL
    for index, (child_left, next_lcp) in enumerate(zip(preceding, [*lcp[1:], 0])):
        child_first = index
        while next_lcp < length:
            child_first = first
            if child_left != left:
                child_left = _BOUNDARY_SYMBOL
            if child_left == _BOUNDARY_SYMBOL:
                intervals.append((length, first, index + 1))
            length, first, left = stack.pop()
        if next_lcp > length:
            stack.append((length, first, left))
            length = next_lcp
            first = child_first
            left = child_left
        elif child_left != left:
            left = _BOUNDARY_SYMBOL
    return np.array(intervals, np.int64).reshape(-1, 3).T


def find_longest_earlier_repeats(repeats: Repeats, holders: np.ndarray) -> np.ndarray:
    """Return, per occurrence, the longest repeat length shared with a lower holder id, or 0.

    ``holders`` gives the source of each occurrence, such as its document id. Runs in linear time
    despite the nesting: each repeat propagates only its unresolved occurrences, those with its
    minimum holder id, to its parent.
    """
    max_lengths = [0] * len(holders)
    holder_ids = holders.tolist()
    stack: list[tuple[int, int, int, list[int]]] = []
    for length, first, end in zip(*(column.tolist() for column in repeats[2:])):
        min_holder = holder_ids[first]
        unresolved = []
        index = end
        while index > first:
            if stack and stack[-1][1] == index:
                index, _, holder, occurrences = stack.pop()
            else:
                index -= 1
                holder, occurrences = holder_ids[index], [index]
            if (
                holder < min_holder
                or holder == min_holder
                and len(occurrences) > len(unresolved)
            ):
                holder, min_holder, occurrences, unresolved = (
                    min_holder,
                    holder,
                    unresolved,
                    occurrences,
                )
            if holder == min_holder:
                unresolved += occurrences
            else:
                for occurrence in occurrences:
                    max_lengths[occurrence] = length
        stack.append((first, end, min_holder, unresolved))
    return np.array(max_lengths, np.int64)
