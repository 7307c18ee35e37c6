"""Vectorised 64-bit hash functions for integers, byte spans and sliding windows."""

from __future__ import annotations

import numpy as np

from stowline.llm.ragged import counts_to_bounds, concat_ranges

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Hash integers with the bijective SplitMix64 mixer; each ``seed`` gives a different hash."""
    mixed = values.astype(np.uint64)
    mixed += np.uint64((seed + 1) * int(GOLDEN_GAMMA) % 2**64)
    mixed ^= mixed >> np.uint64(30)
    mixed *= _MIX_MULTIPLIER_1
    mixed ^= mixed >> np.uint64(27)
    mixed *= _MIX_MULTIPLIER_2
    mixed ^= mixed >> np.uint64(31)
    return mixed


def read_leading_bytes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Read up to the first eight bytes of each span of ``data`` as a little-endian integer."""
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    return uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each non-empty span of the byte array ``data``."""
    lengths = ends - starts
    hashes = (
        mix64(read_leading_bytes(data, starts, lengths))
        + lengths.astype(np.uint64) * _MIX_MULTIPLIER_1
    )
    long_spans = np.flatnonzero(lengths > 8)
    tail_chunk_counts = (lengths[long_spans] - 1) // 8
    offsets = 8 * concat_ranges(1, tail_chunk_counts)
    span_indices = np.repeat(long_spans, tail_chunk_counts)
    tail_chunks = read_leading_bytes(
        data, starts[span_indices] + offsets, lengths[span_indices] - offsets
    )
    hashes[long_spans] += np.add.reduceat(
        mix64(tail_chunks ^ mix64(offsets)), counts_to_bounds(tail_chunk_counts)[:-1]
    )
    return hashes


def hash_windows(symbols: np.ndarray, window_size: int, seed: int = 0) -> np.ndarray:
    """Hash each sliding window of ``window_size`` symbols by combining half-size window hashes."""
    hashes, width = mix64(symbols, seed), 1
    while width < window_size:
        step = min(width, window_size - width)
        combined = hashes[:-step] * _MIX_MULTIPLIER_1
        combined += hashes[step:]
        combined ^= combined >> np.uint64(29)
        hashes, width = combined, width + step
    return hashes
