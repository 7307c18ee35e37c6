"""E8 lattice decoding (Conway and Sloane, 1982) and neighbouring cell lookup for multi-probe LSH.

E8 consists of the integer vectors with an even sum, and the same vectors shifted by 0.5 in every
coordinate.
"""

from __future__ import annotations

from itertools import product

import numpy as np


def shortest_vectors() -> np.ndarray:
    """Return the 240 offsets from a lattice point to the points in adjacent Voronoi cells."""
    integers = np.array(list(product((-1.0, 0.0, 1.0), repeat=8)))
    half_integers = np.array(list(product((-0.5, 0.5), repeat=8)))
    return np.vstack(
        (
            integers[np.abs(integers).sum(axis=1) == 2],
            half_integers[half_integers.sum(axis=1) % 2 == 0],
        )
    )


def nearest_points(points: np.ndarray) -> np.ndarray:
    """Return the nearest lattice point to each eight-dimensional row."""
    integers = _round_to_even_sum(points)
    half_integers = _round_to_even_sum(points - 0.5) + 0.5
    integer_is_nearer = np.square(points - integers).sum(axis=1) <= np.square(
        points - half_integers
    ).sum(axis=1)
    return np.where(integer_is_nearer[:, None], integers, half_integers)


def _round_to_even_sum(points: np.ndarray) -> np.ndarray:
    """Round each row to the nearest integer vector with an even sum.

    If the rounded sum is odd, the coordinate with the largest error is rounded the other way.
    """
    rounded = np.rint(points)
    odd_rows = np.flatnonzero(rounded.sum(axis=1) % 2)
    errors = (points - rounded)[odd_rows]
    max_error_cols = np.abs(errors).argmax(axis=1)
    rounded[odd_rows, max_error_cols] += np.where(
        errors[np.arange(len(odd_rows)), max_error_cols] < 0, -1, 1
    )
    return rounded


def find_probe_cells(
    points: np.ndarray, offsets: np.ndarray, num_neighbours: int
) -> np.ndarray:
    """Return each row's lattice cell and its ``num_neighbours`` nearest neighbouring cells.

    Each row consists of several eight-dimensional blocks, and a neighbour differs by one of
    ``offsets`` in a single block. The result is indexed by (row, probe, coordinate).
    """
    num_rows = len(points)
    num_blocks = points.shape[1] // 8
    decoded = nearest_points(points.reshape(-1, 8))
    probe_scores = ((points.reshape(-1, 8) - decoded) @ offsets.T).reshape(num_rows, -1)
    top_probes = np.argpartition(-probe_scores, num_neighbours, axis=1)[
        :, :num_neighbours
    ]
    cells = np.repeat(
        decoded.reshape(num_rows, 1, num_blocks, 8), num_neighbours + 1, axis=1
    )
    block_indices, offset_indices = np.divmod(top_probes, len(offsets))
    cells[
        np.arange(num_rows)[:, None], np.arange(1, num_neighbours + 1), block_indices
    ] += offsets[offset_indices]
    return cells.reshape(num_rows, num_neighbours + 1, -1)
