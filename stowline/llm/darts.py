"""DartMinHash (Christiani, 2020): weighted MinHash signatures in time near-linear in the set size.

Each element has an infinite strip with a weight axis and a rank axis. Hashing places darts on the
strip at an average density of one per unit square, and a weighted set hits the darts that lie below
its weights. Each dart maps to one signature coordinate, which stores the lowest-ranked dart hit.
Two sets match in a coordinate with probability equal to their weighted Jaccard similarity.
"""

from __future__ import annotations

import math

import numpy as np

from stowline.llm.hashing import GOLDEN_GAMMA, mix64
from stowline.llm.ragged import sequence_indices, concat_ranges

_NO_DART = np.iinfo(np.uint64).max
_FRACTION_BITS = np.uint64(44)
_DRAW_BITS = 12


def compute_dart_signatures(
    elements: np.ndarray,
    weights: np.ndarray,
    set_ids: np.ndarray,
    num_sets: int,
    num_hashes: int,
) -> np.ndarray:
    """Compute a signature of ``num_hashes`` darts for each weighted set, one row per set.

    ``elements[i]`` is a hash with weight ``weights[i]`` in set ``set_ids[i]``. Each set first scans
    just enough of the lowest ranks to be expected to fill its signature, then continues to higher
    ranks while any coordinate is empty. Weights should be about 1 or greater, such as counts.
    """
    level_counts = np.ceil(weights).astype(np.int64)
    levels = concat_ranges(0, level_counts)
    element_indices = sequence_indices(level_counts)
    strip_hashes = mix64(
        elements[element_indices] + levels.astype(np.uint64) * GOLDEN_GAMMA
    )
    residual_weights = weights[element_indices] - levels
    set_ids = set_ids[element_indices]
    set_weights = np.bincount(set_ids, np.minimum(residual_weights, 1), num_sets)
    ranks_per_round = np.ceil(
        num_hashes * (math.log(num_hashes) + 1) / np.maximum(set_weights, 1)
    ).astype(np.int64)

    signatures = np.full((num_sets, num_hashes), _NO_DART)
    round_index = 0
    darts_per_square = _poisson_table()
    while len(strip_hashes):
        strip_indices = sequence_indices(ranks_per_round[set_ids])
        ranks = concat_ranges(
            round_index * ranks_per_round[set_ids], ranks_per_round[set_ids]
        ).view(np.uint64)
        square_hashes = mix64(strip_hashes[strip_indices] + ranks * GOLDEN_GAMMA)
        dart_counts = darts_per_square[
            (square_hashes >> np.uint64(64 - _DRAW_BITS)).view(np.int64)
        ]
        square_indices = sequence_indices(dart_counts)
        darts = mix64(
            square_hashes[square_indices]
            + concat_ranges(0, dart_counts).view(np.uint64) * GOLDEN_GAMMA
        )
        strip_indices = strip_indices[square_indices]
        dart_ranks = ranks[square_indices] << _FRACTION_BITS | darts >> (
            np.uint64(64) - _FRACTION_BITS
        )
        if residual_weights.min() < 1:
            dart_ranks[mix64(darts) / 2.0**64 >= residual_weights[strip_indices]] = (
                _NO_DART
            )
        coordinates = (darts.view(np.int64) & 0xFFFFF) * num_hashes >> 20
        np.minimum.at(
            signatures.reshape(-1),
            set_ids[strip_indices] * num_hashes + coordinates,
            dart_ranks,
        )

        unfilled = (signatures == _NO_DART).any(axis=1)[set_ids]
        strip_hashes = strip_hashes[unfilled]
        residual_weights = residual_weights[unfilled]
        set_ids = set_ids[unfilled]
        round_index = round_index + 1
    return signatures


def _poisson_table() -> np.ndarray:
    """Build an inverse-CDF lookup table that maps uniform integers to Poisson(1) counts."""
    cdf = np.cumsum([math.exp(-1) / math.factorial(count) for count in range(10)])
    return np.searchsorted(cdf, (np.arange(1 << _DRAW_BITS) + 0.5) / (1 << _DRAW_BITS))
