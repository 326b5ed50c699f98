"""Bin packing by bin completion (Korf, 2002 and 2003): branch and bound over whole bins instead of single items."""

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator, Sequence

import numpy as np

Bin = tuple[int, ...]


def pack(sizes: Sequence[int], capacity: int, max_steps: int) -> list[Bin]:
    """Pack items of size 1 to ``capacity`` into the fewest bins found within ``max_steps`` search steps.

    Best-fit decreasing provides the initial incumbent. Each search level enumerates the undominated completions of the
    bin with the largest remaining item, least waste first, and prunes branches whose waste bound rules out saving a bin.
    If the search finishes within the step budget, the result is optimal. Otherwise, best-fit decreasing completes the
    deepest partial solution, which replaces the incumbent if it uses fewer bins.
    """
    incumbent = best_fit_decreasing(sizes, capacity)
    total_size = sum(sizes)
    items = _UnpackedItems(sizes, capacity, max_steps)
    waste_lower_bound = items.unavoidable_waste()
    stack, bins, waste, deepest_partial = [items.completions()], [], 0, []
    while stack and waste_lower_bound <= (
        allowed_waste := (len(incumbent) - 1) * capacity - total_size
    ):
        completion = next(stack[-1], None)
        if completion is None or waste + capacity - sum(completion) > allowed_waste:
            stack.pop().close()
            deepest_partial = (
                list(bins) if len(bins) > len(deepest_partial) else deepest_partial
            )
            waste -= capacity - sum(bins.pop()) if bins else 0
        elif not items.present:
            incumbent = [*bins, completion]
        elif (
            sum(completion) == capacity
            or waste + capacity - sum(completion) + items.unavoidable_waste()
            <= allowed_waste
        ):
            bins.append(completion)
            waste += capacity - sum(completion)
            stack.append(items.completions())
    if items.steps_left > 0:
        return incumbent
    # Branches fail on their last, underfilled bins, so best fit may do better from a slightly shorter prefix.
    prefixes = (
        deepest_partial[: len(deepest_partial) * percent // 100]
        for percent in (100, 97, 90)
    )
    return min(
        incumbent,
        *(_pack_remaining(prefix, sizes, capacity) for prefix in prefixes),
        key=len,
    )


def best_fit_decreasing(sizes: Iterable[int], capacity: int) -> list[Bin]:
    """Pack items in decreasing size order, placing each in the fullest bin it fits in."""
    bins: list[list[int]] = []
    open_bins: list[tuple[int, int]] = []
    for size in sorted(sizes, reverse=True):
        position = bisect_left(open_bins, (size, 0))
        free_space, bin_idx = (
            open_bins.pop(position)
            if position < len(open_bins)
            else (capacity, len(bins))
        )
        if bin_idx == len(bins):
            bins.append([])
        bins[bin_idx].append(size)
        if free_space > size:
            insort(open_bins, (free_space - size, bin_idx))
    return list(map(tuple, bins))


def _pack_remaining(bins: list[Bin], sizes: Sequence[int], capacity: int) -> list[Bin]:
    remaining_counts = np.bincount(sizes)
    np.subtract.at(
        remaining_counts, [size for packed_bin in bins for size in packed_bin], 1
    )
    return bins + best_fit_decreasing(
        np.repeat(np.arange(len(remaining_counts)), remaining_counts).tolist(), capacity
    )


class _UnpackedItems:
    """Multiset of unpacked items, stored as a count per size and a bitset (``present``) of sizes with a nonzero count.

    While a completion or subset generator is suspended, the items it yielded are temporarily removed from the multiset.
    """

    def __init__(self, sizes: Iterable[int], capacity: int, max_steps: int):
        self.capacity = capacity
        self.steps_left = max_steps
        self.counts = [0] * (capacity + 1)
        self.present = 0
        for size in sizes:
            self._add(size, 1)

    def unavoidable_waste(self) -> int:
        """Return a lower bound on waste: space left by items over half the capacity that smaller items cannot fill."""
        counts = np.array(self.counts)
        residuals = np.arange((self.capacity + 1) // 2)
        return int(
            np.cumsum(
                residuals * (counts[self.capacity - residuals] - counts[residuals])
            ).max()
        )

    def completions(self) -> Iterator[Bin]:
        """Yield the undominated bins containing the largest item, ordered by least waste and then fewest items."""
        max_size = self.present.bit_length() - 1
        free_space = self.capacity - max_size
        self._add(max_size, -1)
        try:
            for total in self._reachable_totals(free_space):
                min_size = max((self.present & -self.present).bit_length() - 1, 1)
                for n_items in range(total // min_size + 1):
                    for subset in self._subsets(total, n_items, min(total, max_size)):
                        if not self._dominated(subset, free_space - total):
                            yield max_size, *subset
                        if subset == (free_space,):
                            return
        finally:
            self._add(max_size, 1)

    def _add(self, size: int, delta: int) -> None:
        if not self.counts[size] or self.counts[size] == -delta:
            self.present ^= 1 << size
        self.counts[size] += delta

    def _sizes(self, low: int, high: int) -> Iterator[int]:
        """Yield the available sizes from ``low`` to ``high`` inclusive, in ascending order."""
        bits = (self.present & (2 << max(high, 0)) - 1) >> low
        while bits:
            yield low + (bits & -bits).bit_length() - 1
            bits &= bits - 1

    def _reachable_totals(self, free_space: int) -> Iterator[int]:
        """Yield subset sums up to ``free_space`` in descending order. An exact fit is yielded as soon as it is found."""
        subset_sums, yielded_exact_fit = 1, False
        for size in self._sizes(1, free_space):
            for _ in range(min(self.counts[size], free_space // size)):
                subset_sums |= subset_sums << size & (2 << free_space) - 1
            if not yielded_exact_fit and (
                subset_sums >> free_space or self.counts[free_space]
            ):
                yielded_exact_fit = True
                yield free_space
        subset_sums ^= yielded_exact_fit << free_space
        while subset_sums and self.steps_left > 0:
            yield (total := subset_sums.bit_length() - 1)
            subset_sums ^= 1 << total

    def _subsets(self, total: int, n_items: int, max_size: int) -> Iterator[Bin]:
        """Yield all subsets of ``n_items`` items that sum to ``total``, with no item larger than ``max_size``.

        Balanced splits come first, reserving small items for later bins that need them.
        """
        if not n_items:
            yield from [()] if total == 0 else []
            return
        min_size = (self.present & -self.present).bit_length() - 1
        for size in self._sizes(
            -(-total // n_items), min(max_size, total - (n_items - 1) * min_size)
        ):
            for n in range(min(self.counts[size], n_items, total // size), 0, -1):
                self.steps_left -= 1
                if self.steps_left <= 0:
                    return
                self._add(size, -n)
                try:
                    for rest in self._subsets(total - n * size, n_items - n, size - 1):
                        yield (size,) * n + rest
                finally:
                    self._add(size, n)

    def _dominated(self, subset: Bin, slack: int) -> bool:
        """Check whether an unpacked item could be added, or replace a smaller item or several totalling at most its size."""
        if any(self.present >> size + 1 & (1 << slack) - 1 for size in {0, *subset}):
            return True
        subset_sums, multi_item_sums = 0, 0
        for size in subset:
            multi_item_sums |= subset_sums << size
            subset_sums |= (subset_sums | 1) << size
        covered_slack = 0
        while multi_item_sums and covered_slack < slack:
            step = min(covered_slack + 1, slack - covered_slack)
            multi_item_sums |= multi_item_sums << step
            covered_slack += step
        return bool(multi_item_sums & self.present)
