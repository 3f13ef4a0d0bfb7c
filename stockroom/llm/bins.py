"""Bin packing for one partition: best-fit decreasing, and lower bounds from dual-feasible functions.

A function is dual feasible if items that fit one bin still do after it is applied to their sizes.
The rescaled total therefore bounds the number of bins. See Fekete and Schepers, "New classes of fast
lower bounds for bin packing problems" (2001).
"""

from collections import defaultdict

import numpy as np

_CUTOFFS = 128
_STAIRCASES = 12


def best_fit_decreasing(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's zero-based bin id and offset. Items are placed longest first in the fullest bin they fit."""
    order = np.argsort(-lengths, kind="stable")
    # Bit n of ``free_space_mask`` is set while some bin has a remaining capacity of exactly n.
    bins_by_free_space = defaultdict(list)
    free_space_mask = 0
    num_bins = 0
    placements = []
    for length in lengths[order].tolist():
        if fit_mask := free_space_mask >> length:
            free_space = length + (fit_mask & -fit_mask).bit_length() - 1
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        else:
            bin_id = num_bins
            free_space = capacity
            num_bins = num_bins + 1
        placements.append((bin_id, capacity - free_space))
        bins_by_free_space[free_space - length].append(bin_id)
        free_space_mask |= 1 << (free_space - length)
    assignments = np.empty((len(lengths), 2), np.int64)
    assignments[order] = np.reshape(placements, (-1, 2))
    return assignments[:, 0], assignments[:, 1]


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of bins required.

    The first dual-feasible function drops items smaller than a cutoff and counts items larger than
    ``capacity - cutoff`` as a full bin. It is also composed with staircase functions, which map each
    size to a multiple of 1/k of a bin if it exceeds the same multiple of 1/(k + 1).
    """
    sizes, counts = np.unique(lengths, return_counts=True)
    cutoffs = np.append(0, sizes[2 * sizes <= capacity])
    cutoffs = cutoffs[:: -(-len(cutoffs) // _CUTOFFS), None]
    rescaled_sizes = np.where(
        sizes > capacity - cutoffs, capacity, np.where(sizes < cutoffs, 0, sizes)
    )
    bound = -(-(rescaled_sizes @ counts).max() // capacity)
    for k in range(1, _STAIRCASES + 1):
        steps, remainders = np.divmod(rescaled_sizes * (k + 1), capacity)
        bound = max(
            bound,
            -(
                -(steps * np.where(remainders, k + 1, k) @ counts).max()
                // (k * (k + 1))
            ),
        )
    return int(bound)
