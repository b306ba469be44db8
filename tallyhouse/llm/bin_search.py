"""Bin packing for a bounded set of items: best-fit decreasing, followed by a swap-based local search.

The search maximises the sum of squared loads. This moves items from lightly loaded bins to fuller ones until the
light bins are empty. See Fleszar and Hindi, "New heuristics for one-dimensional bin-packing" (2002).
"""

from bisect import bisect_left, bisect_right, insort
from collections import defaultdict
from collections.abc import Sequence
from heapq import heappop, heappush
from itertools import combinations

# Maps the number of items a bin sends in a swap to the numbers of items it may receive.
_SWAP_SIZES = {0: (1,), 1: (1, 2), 2: (1,)}


def best_fit_decreasing(sizes: Sequence[int], capacity: int) -> list[list[int]]:
    """Assign each item, largest first, to the fullest bin it fits in. A bin is a list of indexes into ``sizes``."""
    bins, free_space = [], []
    for item in sorted(range(len(sizes)), key=lambda item: -sizes[item]):
        pos = bisect_left(free_space, (sizes[item], 0))
        if pos == len(free_space):
            free_space.append((capacity, len(bins)))
            bins.append([])
        remaining, bin_index = free_space.pop(pos)
        bins[bin_index].append(item)
        if remaining > sizes[item]:
            insort(free_space, (remaining - sizes[item], bin_index))
    return bins


def improve_packing(
    bins: Sequence[Sequence[int]], sizes: Sequence[int], capacity: int
) -> list[list[int]]:
    """Swap items between underfull bins until the sum of squared loads stops rising or the bin count is minimal."""
    min_bins = -(-sum(sizes) // capacity)
    bins = [list(items) for items in bins]
    while len(bins) > min_bins and _SwapIndex(bins, sizes, capacity).sweep():
        bins = [items for items in bins if items]
    return bins


class _SwapIndex:
    """Swap candidates from underfull bins, keyed by item count and total size, in min-heaps ordered by bin load."""

    def __init__(self, bins: list[list[int]], sizes: Sequence[int], capacity: int):
        self._bins = bins
        self._sizes = sizes
        self._capacity = capacity
        self._loads = [sum(sizes[item] for item in items) for items in bins]
        self._versions = [0] * len(bins)
        self._offers = {1: defaultdict(list), 2: defaultdict(list)}
        self._totals = {1: [], 2: []}
        for bin_index in range(len(bins)):
            self._publish(bin_index)

    def sweep(self) -> bool:
        """Apply the best swaps for each underfull bin, fullest first. Return whether any swap was made."""
        swapped = False
        for target in sorted(
            range(len(self._bins)), key=lambda bin_index: -self._loads[bin_index]
        ):
            while 0 < self._loads[target] < self._capacity and (
                swap := self._best_trade(target)
            ):
                source, outgoing, incoming = swap
                self._hand_over(outgoing, target, source)
                self._hand_over(incoming, source, target)
                self._publish(target)
                self._publish(source)
                swapped = True
        return swapped

    def _lots(self, bin_index: int) -> dict[tuple[int, int], tuple[int, ...]]:
        """Return one item or pair from the bin per (count, total size). Two items of each size cover every total."""
        by_size = defaultdict(list)
        for item in self._bins[bin_index]:
            by_size[self._sizes[item]].append(item)
        items = [item for group in by_size.values() for item in group[:2]]
        pairs = {
            (2, self._sizes[a] + self._sizes[b]): (a, b)
            for a, b in combinations(items, 2)
        }
        return {(1, size): (group[0],) for size, group in by_size.items()} | pairs

    def _publish(self, index: int) -> None:
        self._versions[index] += 1
        if self._loads[index] < self._capacity:
            for (count, total), items in self._lots(index).items():
                if total not in self._offers[count]:
                    insort(self._totals[count], total)
                heappush(
                    self._offers[count][total],
                    (self._loads[index], index, self._versions[index], items),
                )

    def _lightest(self, candidates: list[tuple], target: int) -> tuple | None:
        """Return the candidate from the least-loaded bin other than ``target``, lazily removing stale entries."""
        while candidates and candidates[0][2] != self._versions[candidates[0][1]]:
            heappop(candidates)
        if not candidates or candidates[0][1] != target:
            return candidates[0] if candidates else None
        target_entry = heappop(candidates)
        candidate = self._lightest(candidates, target)
        heappush(candidates, target_entry)
        return candidate

    def _best_trade(self, target: int) -> tuple | None:
        """Find the improving swap that best fills ``target`` per outgoing item set; return the highest-gain one."""
        load = self._loads[target]
        best_gain = 0
        best_swap = None
        for (count, total), outgoing in {(0, 0): (), **self._lots(target)}.items():
            for incoming_count in _SWAP_SIZES[count]:
                totals = self._totals[incoming_count]
                candidates = self._offers[incoming_count]
                pos = bisect_right(totals, total + self._capacity - load) - 1
                while pos >= 0 and (delta := totals[pos] - total) > 0:
                    candidate = self._lightest(candidates[totals[pos]], target)
                    if (
                        candidate
                        and (gain := delta * (delta + load - candidate[0])) > 0
                    ):
                        if gain > best_gain:
                            best_gain = gain
                            best_swap = (candidate[1], outgoing, candidate[3])
                        break
                    if not candidates[totals[pos]]:
                        del candidates[totals.pop(pos)]
                    pos -= 1
        return best_swap

    def _hand_over(self, items: Sequence[int], source: int, target: int) -> None:
        for item in items:
            self._bins[source].remove(item)
            self._bins[target].append(item)
            self._loads[source] -= self._sizes[item]
            self._loads[target] += self._sizes[item]
