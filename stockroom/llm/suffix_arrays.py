"""Find the maximal repeats of an integer sequence using its suffix array.

See Abouelhoda, Kurtz and Ohlebusch, "Replacing suffix trees with enhanced suffix arrays" (2004).
Every input sequence must end with a unique sentinel symbol.
"""

from dataclasses import dataclass

import numpy as np

from stockroom.llm.words import lengths_to_offsets, run_start_mask


@dataclass(frozen=True)
class Repeats:
    """Occurrences of maximal repeats. Any unlisted occurrence is contained in a listed one.

    ``is_first`` marks one occurrence of each distinct repeat.
    """

    starts: np.ndarray
    lengths: np.ndarray
    is_first: np.ndarray

    def covered(self, size: int, min_length: int) -> np.ndarray:
        """Return a mask over ``size`` positions marking those covered by a repeat of at least ``min_length``."""
        long_enough = self.lengths >= min_length
        ends = np.zeros(size, np.int64)
        np.maximum.at(
            ends, self.starts[long_enough], (self.starts + self.lengths)[long_enough]
        )
        return np.maximum.accumulate(ends) > np.arange(size)


def find_maximal_repeats(symbols: np.ndarray, min_length: int) -> Repeats:
    """Find repeats of at least ``min_length`` symbols that can't be extended either way without losing an occurrence.

    Each longest common prefix (LCP) interval corresponds to a right-maximal repeat.
    The repeat is also left-maximal if its suffixes aren't all preceded by the same symbol.
    """
    suffix_array = build_suffix_array(symbols)
    lcp = build_lcp_array(symbols, suffix_array)
    lcp_indices = np.flatnonzero(lcp >= min_length)
    left_bounds, right_bounds, interval_ids = _find_lcp_intervals(
        lcp_indices, lcp[lcp_indices]
    )
    change_counts = lengths_to_offsets(run_start_mask(symbols[suffix_array - 1]))
    is_maximal = (change_counts[right_bounds + 1] > change_counts[left_bounds + 1])[
        interval_ids
    ]
    is_first = run_start_mask(np.maximum.accumulate(interval_ids))[is_maximal]
    lcp_indices = lcp_indices[is_maximal]
    starts = np.concatenate([suffix_array[lcp_indices - 1], suffix_array[lcp_indices]])
    return Repeats(
        starts,
        np.tile(lcp[lcp_indices], 2),
        np.concatenate([is_first, np.zeros_like(is_first)]),
    )


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. Each round re-sorts only the suffixes that are still tied."""
    size = len(symbols)
    suffix_array = np.arange(size)
    rank = np.empty(size, np.int64)
    tied = np.arange(size)
    keys, prefix_length = symbols, 1
    while len(tied):
        key_order = np.argsort(keys)
        suffix_array[tied] = suffixes = suffix_array[tied][key_order]
        is_run_start = run_start_mask(keys[key_order])
        rank[suffixes] = np.maximum.accumulate(tied * is_run_start)
        tied = tied[~(is_run_start & np.append(is_run_start[1:], True))]
        keys = (
            rank[suffix_array[tied]] * size + rank[suffix_array[tied] + prefix_length]
        )
        prefix_length *= 2
    return suffix_array


def build_lcp_array(symbols: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each suffix and its predecessor in ``suffix_array``.

    Adjacent suffixes preceded by the same symbol have an LCP one less than the pair starting one position
    earlier, so only the remaining pairs are compared. This takes O(n log n) steps even for a single repeated word.
    """
    previous = suffix_array[:-1]
    current = suffix_array[1:]
    to_compare = (symbols[previous] == symbols[current]) & (
        symbols[previous - 1] != symbols[current - 1]
    )
    positions = np.arange(len(symbols))
    match_ends = positions.copy()
    match_ends[current[to_compare]] += _match_lengths(
        symbols, previous[to_compare], current[to_compare]
    )
    return (np.maximum.accumulate(match_ends) - positions)[suffix_array]


def _match_lengths(
    symbols: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the LCP lengths of suffix pairs with equal first symbols, doubling the lookahead at each step."""
    lengths = np.ones(len(left), np.int64)
    active, width = np.flatnonzero(symbols[left + 1] == symbols[right + 1]), 1
    while len(active):
        width = min(2 * width, len(symbols) // len(active))
        offsets = lengths[active, None] + np.arange(width)
        left_window, right_window = (
            symbols.take(side[active, None] + offsets, mode="clip")
            for side in (left, right)
        )
        matches = left_window == right_window
        all_match = matches.all(axis=1)
        lengths[active] += np.where(all_match, width, matches.argmin(axis=1))
        active = active[all_match]
    return lengths


def _find_lcp_intervals(
    lcp_indices: np.ndarray, lcp_values: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the inclusive left and right bounds of each LCP interval, and the innermost interval of each LCP index.

    LCP index i is the boundary between sorted suffixes i - 1 and i. Intervals are numbered in order of discovery.
    """
    left_bounds = []
    right_bounds = []
    depths = []
    innermost = []
    stack = []
    next_lcp_values = np.append(lcp_values[1:] * (np.diff(lcp_indices) == 1), 0)
    left = None
    for index, depth, next_depth in zip(
        lcp_indices.tolist(), lcp_values.tolist(), next_lcp_values.tolist()
    ):
        if not stack or depths[stack[-1]] < depth:
            stack.append(len(depths))
            left_bounds.append(index - 1 if left is None else left)
            right_bounds.append(index)
            depths.append(depth)
        innermost.append(stack[-1])
        left = None
        while stack and depths[stack[-1]] > next_depth:
            closed_id = stack.pop()
            right_bounds[closed_id] = index
            left = left_bounds[closed_id] if next_depth else None
    return (
        np.array(left_bounds, np.int64),
        np.array(right_bounds, np.int64),
        np.array(innermost, np.int64),
    )
