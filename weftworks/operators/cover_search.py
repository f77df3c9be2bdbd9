"""Exact subset search over one group's items, run inside each task of the cover operator.

The reachable totals for each subset size are precomputed as intervals. These give a fast lower
bound on the final total of any partial subset, so the search prunes subsets that cannot be optimal,
even when none matches the target exactly.
"""

from collections.abc import Sequence
from itertools import combinations
from typing import NamedTuple

import numpy as np

_FEW_ITEMS = 11
_INFEASIBLE_TOTAL = np.iinfo(np.int64).max // 2
# Above this many sums per step, nearby intervals are merged. This only loosens the bound.
_SUMS_PER_STEP = 4_000_000


def find_min_cover(
    weights: Sequence[int], target: int, max_items: int
) -> tuple[int, ...]:
    """Return the indices of the optimal subset totalling at least ``target``, or () if none exists.

    The weights and target must be positive. The smallest total is preferred, then the fewest
    items, then the lowest indices.
    """
    if len(weights) > _FEW_ITEMS:
        return search_cover(weights, target, max_items)
    best_subset, best_total = (), _INFEASIBLE_TOTAL
    for size in range(1, max_items + 1):
        totals = map(sum, combinations(weights, size))
        for total, subset in zip(totals, combinations(range(len(weights)), size)):
            if target <= total < best_total:
                best_subset, best_total = subset, total
    return best_subset


def search_cover(
    weights: Sequence[int], target: int, max_items: int
) -> tuple[int, ...]:
    """Solve :func:`find_min_cover` by branch and bound, relaxing the bound until a cover is found.

    Subsets are visited by size and then by index, so ties go to the first one found.
    """
    divisor = np.gcd.reduce(weights)
    weights, target = np.array(weights) // divisor, -(-target // divisor)
    sorted_weights, sizes = np.sort(weights), range(1, min(max_items, len(weights)) + 1)
    if sorted_weights[-max_items:].sum() < target:
        return ()
    reachable = _reachable_totals(sorted_weights, sizes[-1] - 1, target)

    def compute_lower_bounds(totals: np.ndarray, remaining: int) -> np.ndarray:
        return totals + reachable[remaining].least_from(target - totals)

    def extend_subset(
        subset: tuple[int, ...], total: int, start: int, remaining: int
    ) -> None:
        nonlocal best_subset, upper_bound
        # Items from `stop` onwards were already searched for this total and remaining item count.
        stop = searched_from.get((remaining, total), len(weights) - remaining + 1)
        if start >= stop:
            return
        searched_from[remaining, total] = start
        lower_bounds = compute_lower_bounds(total + weights[start:stop], remaining - 1)
        for i in (start + np.flatnonzero(lower_bounds < upper_bound)).tolist():
            if lower_bounds[i - start] >= upper_bound:
                continue
            if remaining > 1:
                extend_subset((*subset, i), total + weights[i], i + 1, remaining - 1)
            else:
                best_subset, upper_bound = (*subset, i), lower_bounds[i - start]

    global_lower_bound = min(
        compute_lower_bounds(weights, size - 1).min() for size in sizes
    )
    best_subset, margin = (), 1
    while not best_subset:
        upper_bound, searched_from, margin = global_lower_bound + margin, {}, margin * 8
        for size in sizes:
            extend_subset((), 0, 0, size)
    return best_subset


class _Intervals(NamedTuple):
    """Sorted, disjoint integer intervals."""

    lows: np.ndarray
    highs: np.ndarray

    def least_from(self, targets: np.ndarray) -> np.ndarray:
        indices = np.searchsorted(self.highs, targets)
        min_totals = np.maximum(self.lows.take(indices, mode="clip"), targets)
        return np.where(indices < len(self.highs), min_totals, _INFEASIBLE_TOTAL)

    def joined(self, max_intervals: int) -> "_Intervals":
        """Merge into at most ``max_intervals`` intervals, preserving only the widest gaps."""
        widths = self.lows[1:] - self.highs[:-1]
        gaps = np.flatnonzero(widths > 1)
        if len(gaps) >= max_intervals:
            gaps = np.sort(
                gaps[
                    np.argpartition(-widths[gaps], max_intervals - 1)[
                        : max_intervals - 1
                    ]
                ]
            )
        return _Intervals(
            self.lows[np.append(0, gaps + 1)], self.highs[np.append(gaps, -1)]
        )


def _reachable_totals(
    sorted_weights: np.ndarray, max_items: int, target: int
) -> list[_Intervals]:
    """Return intervals covering all relevant totals for subset sizes 0 to ``max_items``."""
    budget = min(16 * len(sorted_weights) ** 2, _SUMS_PER_STEP)
    weight_intervals = _Intervals(sorted_weights, sorted_weights).joined(
        int(budget**0.5) // 2
    )
    reachable = [_Intervals(np.zeros(1, np.int64), np.zeros(1, np.int64))]
    for size in range(1, max_items + 1):
        previous_intervals = reachable[-1].joined(budget // len(weight_intervals.lows))
        # These sums may reuse an item, so clip them to the minimum and maximum subset totals.
        lows, highs = (
            np.sort(np.add.outer(previous_bounds, weight_bounds), None).clip(
                sorted_weights[:size].sum(), sorted_weights[-size:].sum()
            )
            for previous_bounds, weight_bounds in zip(
                previous_intervals, weight_intervals
            )
        )
        cutoff = np.searchsorted(highs, target) + 1
        reachable.append(_Intervals(lows[:cutoff], highs[:cutoff]).joined(budget))
    return reachable
