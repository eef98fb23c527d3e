"""Bin packing within a single task, with lower bounds for checking packing quality."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_NUM_DUAL_FEASIBLE_FUNCTIONS = 20


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Assign each item, longest first, to the fullest bin it fits in. Return each item's bin id."""
    bins_by_free_space: list[list[int]] = [[] for _ in range(capacity + 1)]
    # Bit ``r`` of the mask is set while some bin has exactly ``r`` free space.
    free_space_mask, num_bins = 0, 0
    order = np.argsort(-lengths, kind="stable")
    assignments = []
    for length in lengths[order].tolist():
        if candidate_mask := free_space_mask >> length:
            free_space = length + (candidate_mask & -candidate_mask).bit_length() - 1
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        else:
            free_space = capacity
            bin_id = num_bins
            num_bins = num_bins + 1
        bins_by_free_space[free_space - length].append(bin_id)
        free_space_mask |= 1 << free_space - length
        assignments.append(bin_id)
    bin_ids = np.empty(len(lengths), np.int64)
    bin_ids[order] = assignments
    return bin_ids


def lower_bound(counts: np.ndarray) -> int:
    """Return a lower bound on the number of bins needed, given a histogram of item lengths.

    A dual-feasible function transforms lengths so that any items that fit in a bin still fit. The
    transformed total, in bins, is then a lower bound. This uses the functions of Fekete and
    Schepers, "New classes of fast lower bounds for bin packing problems" (2001): items shorter than
    a margin count as zero, those within that margin of the capacity count as a full bin, and the
    rest are mapped through a step function.

    Args:
        counts: the number of items of each length from 0 to the capacity.
    """
    capacity = len(counts) - 1
    margins = np.arange(capacity // 2 + 1)
    large_item_counts = counts.sum() - counts.cumsum()[capacity - margins]
    best_bound = 0
    for scaled_lengths, scaled_capacity in _dual_feasible_functions(capacity):
        prefix_sums = np.concatenate([[0], (scaled_lengths * counts).cumsum()])
        medium_item_totals = prefix_sums[capacity - margins + 1] - prefix_sums[margins]
        best_bound = max(
            best_bound,
            int((large_item_counts - (-medium_item_totals // scaled_capacity)).max()),
        )
    return best_bound


def _dual_feasible_functions(capacity: int) -> Iterator[tuple[np.ndarray, int]]:
    """Yield the transformed lengths and bin capacity for each function, as exact integers."""
    lengths = np.arange(capacity + 1)
    yield lengths, capacity
    for k in range(1, _NUM_DUAL_FEASIBLE_FUNCTIONS + 1):
        quotients, remainders = np.divmod((k + 1) * lengths, capacity)
        yield np.where(remainders == 0, k * lengths, quotients * capacity), k * capacity
