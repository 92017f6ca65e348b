"""Best-fit decreasing bin packing within a partition, and a lower bound for evaluating the result."""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict

import numpy as np

_MAX_STEPS = 20


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Return the zero-based bin index of each item.

    Items are placed longest first, with ties in input order, into the fullest bin that fits them.
    """
    bin_ids = np.empty(len(lengths), np.int64)
    n_bins = 0
    free_capacities: list[int] = []
    bins_by_free_capacity: defaultdict[int, list[int]] = defaultdict(list)
    order = np.argsort(-lengths, kind="stable")
    for item_index, length in zip(order.tolist(), lengths[order].tolist()):
        position = bisect_left(free_capacities, length)
        if position == len(free_capacities):
            free_capacity = capacity
            bin_id = n_bins
            n_bins = n_bins + 1
        else:
            free_capacity = free_capacities[position]
            bin_id = bins_by_free_capacity[free_capacity].pop()
            if not bins_by_free_capacity[free_capacity]:
                del free_capacities[position]
        bin_ids[item_index] = bin_id
        if not bins_by_free_capacity[free_capacity - length]:
            insort(free_capacities, free_capacity - length)
        bins_by_free_capacity[free_capacity - length].append(bin_id)
    return bin_ids


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Compute a lower bound on the number of bins needed to pack the items.

    A dual-feasible function transforms the lengths so that any items that fit in a bin still fit. The sum of
    the transformed lengths divided by the capacity is therefore a lower bound. This returns the tightest bound
    from the functions of Fekete and Schepers (2001): the identity and each staircase function, applied after
    every possible cutoff. Items shorter than the cutoff are dropped, and items that leave less free capacity
    than the cutoff count as a full bin.
    """
    counts = np.bincount(lengths, minlength=capacity + 1)
    sizes = np.arange(capacity + 1)
    cutoffs = np.arange(1, (capacity + 1) // 2 + 1)
    n_full_bins = len(lengths) - np.cumsum(counts)[capacity - cutoffs]

    def apply_staircase(n_steps: int) -> np.ndarray:
        quotient, remainder = np.divmod(sizes * (n_steps + 1), capacity)
        return np.where(remainder == 0, sizes * n_steps, quotient * capacity)

    def compute_bound(mapped_sizes: np.ndarray) -> int:
        prefix_sums = np.cumsum(counts * mapped_sizes)
        medium_item_totals = prefix_sums[capacity - cutoffs] - prefix_sums[cutoffs - 1]
        return int(
            (
                n_full_bins
                + (medium_item_totals + mapped_sizes[capacity] - 1)
                // mapped_sizes[capacity]
            ).max()
        )

    return max(
        map(compute_bound, [sizes, *map(apply_staircase, range(1, _MAX_STEPS + 1))])
    )
