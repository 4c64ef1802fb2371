"""DartMinHash: MinHash signatures for weighted sets (Christiani, 2020).

Each element has a weight-rank plane containing points ("darts") drawn from a Poisson process that
is seeded only by the element. A dart hits a set if its weight is below the element's weight in that
set. Each dart maps to one signature coordinate, and each coordinate keeps the hit with the lowest
rank. Two signatures then match in a coordinate with a probability equal to the weighted Jaccard
similarity of their sets.

Only low-rank darts are generated, so a signature of ``k`` coordinates costs about ``k log k``
darts and one step per element, whereas classic MinHash costs ``k`` hashes per element.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from orgpulse.llm.arrays import (
    mix64,
    combine_hashes,
    counts_to_parent_indices,
    concat_ranges,
)

# The Poisson CDF for a mean of 1, scaled to 63-bit hashes.
_POISSON_CDF = np.cumsum(
    [int(2**63 / math.e / math.factorial(n)) for n in range(16)], dtype=np.uint64
)


class WeightedSets(NamedTuple):
    """Parallel arrays with the set index, hash and positive weight of each distinct set element."""

    owners: np.ndarray
    keys: np.ndarray
    weights: np.ndarray

    def select(self, mask: np.ndarray) -> "WeightedSets":
        return WeightedSets(*(column[mask] for column in self))


def compute_signatures(
    sets: WeightedSets, num_sets: int, num_hashes: int
) -> np.ndarray:
    """Return each set's minimum dart rank in each of ``num_hashes`` signature coordinates.

    A rank identifies its dart. An empty set has infinite ranks.
    """
    min_ranks = np.full((num_sets, num_hashes), np.inf)
    total_weights = np.bincount(sets.owners, sets.weights, num_sets)
    target_darts = num_hashes * (math.log(num_hashes) + 2)
    while len(sets.keys):
        for set_indices, dart_hashes, ranks in _generate_darts(
            sets, target_darts / total_weights[sets.owners]
        ):
            coordinates = (dart_hashes % np.uint64(num_hashes)).astype(np.int64)
            np.minimum.at(
                min_ranks.ravel(), set_indices * num_hashes + coordinates, ranks
            )
        sets = sets.select(np.isinf(min_ranks).any(axis=1)[sets.owners])
        target_darts *= 2
    return min_ranks


def _generate_darts(
    sets: WeightedSets, rank_limits: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield all darts that hit an element below its rank limit, one region at a time.

    Regions double in size along both axes, so weights of any scale overlap only a few of them.
    """
    column = 0
    while len(sets.keys):
        active_sets = sets
        active_limits = rank_limits
        row = 0
        while len(active_sets.keys):
            yield _generate_region_darts(active_sets, active_limits, column, row)
            row += 1
            overlaps_row = active_limits > 2.0**row - 1
            active_sets = active_sets.select(overlaps_row)
            active_limits = active_limits[overlaps_row]
        column += 1
        overlaps_column = sets.weights > 2.0**column - 1
        sets = sets.select(overlaps_column)
        rank_limits = rank_limits[overlaps_column]


def _generate_region_darts(
    sets: WeightedSets, rank_limits: np.ndarray, column: int, row: int
) -> tuple[np.ndarray, ...]:
    """Return the set index, hash and rank of each hit in one region, a grid of unit-area cells."""
    left, bottom = 2.0**column - 1, 2.0**row - 1
    width = 2.0 ** (column - row)
    height = 2.0 ** (row - column)
    num_x_cells = np.minimum(np.ceil((sets.weights - left) / width), 2.0**row).astype(
        np.int64
    )
    num_y_cells = np.minimum(
        np.ceil((rank_limits - bottom) / height), 2.0**column
    ).astype(np.int64)
    element_idx = counts_to_parent_indices(num_x_cells * num_y_cells)
    y, x = np.divmod(
        concat_ranges(0, num_x_cells * num_y_cells), num_x_cells[element_idx]
    )
    cell_hashes = combine_hashes(
        sets.keys[element_idx], (x << 40) + (y << 16) + ((column << 8) + row)
    )

    dart_counts = np.searchsorted(_POISSON_CDF, cell_hashes >> 1)
    cell_idx = counts_to_parent_indices(dart_counts)
    dart_hashes = combine_hashes(cell_hashes[cell_idx], concat_ranges(1, dart_counts))
    element_idx = element_idx[cell_idx]
    weights = left + (x[cell_idx] + _hash_to_uniform(dart_hashes)) * width
    ranks = bottom + (y[cell_idx] + _hash_to_uniform(mix64(dart_hashes))) * height
    hits = np.flatnonzero(
        (weights < sets.weights[element_idx]) & (ranks < rank_limits[element_idx])
    )
    return sets.owners[element_idx[hits]], dart_hashes[hits], ranks[hits]


def _hash_to_uniform(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> 11).view(np.int64) * 2.0**-53
