"""Bin packing over a length histogram, whose size depends on the capacity rather than the corpus.

First, the reduction procedure of Martello and Toth, "Lower Bounds and Reduction Procedures for the
Bin Packing Problem" (1990), fixes bins of up to three items that are guaranteed to appear in some
optimal packing. Best-fit decreasing then packs the rest. Identical bins are processed as a group.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass
from operator import attrgetter

import numpy as np

_REMAINING_CAPACITY_KEY = attrgetter("room")


@dataclass(frozen=True)
class BinGroup:
    """`count` identical bins, each with (length, quantity) `contents` and free capacity `room`."""

    count: int
    contents: tuple[tuple[int, int], ...]
    room: int


def _find_dominant_set(
    lengths: np.ndarray, remaining_capacity: int
) -> list[int] | None:
    """Return a feasible subset of `lengths` that dominates all others, or None if none is proven to.

    `lengths` must be sorted ascending, and each must fit in `remaining_capacity`. Set A dominates
    set B if B can be partitioned into subsets that each fit within a distinct item of A, so
    swapping B for A never makes a packing worse.
    """
    if not len(lengths):
        return []
    largest = lengths[-1]
    if (
        largest == remaining_capacity
        or len(lengths) == 1
        or lengths[:2].sum() > remaining_capacity
    ):
        return [largest]
    if len(lengths) > 2 and lengths[:3].sum() <= remaining_capacity:
        return None
    # At most two items fit, so it is enough to pair each length with the largest that fits with it.
    partner_idx = np.searchsorted(lengths, remaining_capacity - lengths, "right") - 1
    has_partner = partner_idx > np.arange(len(lengths))
    smaller = lengths[has_partner]
    larger = lengths[partner_idx[has_partner]]
    if (smaller + larger).max() <= largest:
        return [largest]
    return [largest, smaller[-1]] if larger[-1] == largest else None


def fix_dominant_bins(
    histogram: Mapping[int, int], capacity: int
) -> tuple[list[BinGroup], dict[int, int]]:
    """Return bins that belong to an optimal packing, and a histogram of the remaining items."""
    item_counts = np.zeros(capacity + 1, np.int64)
    item_counts[list(histogram)] = list(histogram.values())

    def extract_bin_group(length: int) -> BinGroup | None:
        feasible_lengths = np.arange(capacity - length + 1)
        available = np.minimum(
            item_counts[feasible_lengths] - (feasible_lengths == length), 3
        )
        dominant_set = _find_dominant_set(
            np.repeat(feasible_lengths, available), capacity - length
        )
        if dominant_set is None:
            return None
        # Removing items creates no new feasible sets, so the bin stays dominant while items remain.
        contents = Counter(map(int, [length, *dominant_set]))
        num_bins = min(
            item_counts[item] // per_bin for item, per_bin in contents.items()
        )
        item_counts[list(contents)] -= num_bins * np.array(list(contents.values()))
        return BinGroup(
            int(num_bins), tuple(contents.items()), capacity - sum(contents.elements())
        )

    fixed_bins, changed = [], True
    while changed:
        changed = False
        for length in np.flatnonzero(item_counts)[::-1]:
            while item_counts[length] and (group := extract_bin_group(length)):
                fixed_bins.append(group)
                changed = True
    return fixed_bins, {
        int(length): int(item_counts[length]) for length in np.flatnonzero(item_counts)
    }


def best_fit_decreasing(histogram: Mapping[int, int], capacity: int) -> list[BinGroup]:
    """Assign each item, longest first, to the fullest bin with enough remaining capacity."""
    sorted_groups = [BinGroup(sum(histogram.values()), (), capacity)]
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            group = sorted_groups.pop(
                bisect_left(sorted_groups, length, key=_REMAINING_CAPACITY_KEY)
            )
            # The chosen bin remains the best fit for this length until no more items fit.
            per_bin = min(group.room // length, remaining)
            num_bins = min(group.count, remaining // per_bin)
            remaining -= num_bins * per_bin
            filled = BinGroup(
                num_bins,
                (*group.contents, (length, per_bin)),
                group.room - length * per_bin,
            )
            insort(sorted_groups, filled, key=_REMAINING_CAPACITY_KEY)
            if num_bins < group.count:
                insort(
                    sorted_groups,
                    BinGroup(group.count - num_bins, group.contents, group.room),
                    key=_REMAINING_CAPACITY_KEY,
                )
    return [group for group in sorted_groups if group.contents]


def plan_bins(histogram: Mapping[int, int], capacity: int) -> list[BinGroup]:
    """Pack a length histogram using the Martello-Toth reduction, then best-fit decreasing."""
    fixed_bins, remaining = fix_dominant_bins(histogram, capacity)
    return fixed_bins + best_fit_decreasing(remaining, capacity)
