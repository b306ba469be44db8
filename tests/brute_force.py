"""Brute-force reference implementations of the distributed algorithms."""

from collections import defaultdict
from collections.abc import Iterable


def connected_components(edges: Iterable[tuple]) -> dict:
    """Map each node in ``edges`` to the set of nodes in its connected component."""
    components = {}
    for src, dst in edges:
        merged = components.get(src, {src}) | components.get(dst, {dst})
        components.update(dict.fromkeys(merged, merged))
    return components


def within_one_edit(left: str, right: str) -> bool:
    while left and right and left[0] == right[0]:
        left, right = left[1:], right[1:]
    return left[1:] == right[1:] or left[1:] == right or left == right[1:]


def frequent_itemsets(
    rows: Iterable[tuple], min_count: int, max_size: int | None = None
) -> dict[tuple, int]:
    """Return the support count of each frequent itemset of two or more items, given distinct (basket, item) rows."""
    baskets_by_item = defaultdict(set)
    for basket, item in rows:
        baskets_by_item[item].add(basket)
    support_counts = {}
    stack = [((item,), baskets) for item, baskets in baskets_by_item.items()]
    while stack:
        itemset, baskets = stack.pop()
        for item in baskets_by_item:
            if (
                len(itemset) != max_size
                and item > itemset[-1]
                and len(shared := baskets & baskets_by_item[item]) >= min_count
            ):
                support_counts[*itemset, item] = len(shared)
                stack.append(((*itemset, item), shared))
    return support_counts


def guarded_balances(rows: Iterable[tuple]) -> list[tuple]:
    """Sort ``(key, ..., delta)`` rows and append the key's prior balance, ignoring deltas that would overdraw it."""
    balances, result = defaultdict(int), []
    for row in sorted(rows):
        result.append((*row, balances[row[0]]))
        if balances[row[0]] + row[-1] >= 0:
            balances[row[0]] += row[-1]
    return result
