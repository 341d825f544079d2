"""Brute-force reference implementations of algorithms that are hard to express in SQL."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Collection, Iterable, Mapping
from itertools import combinations


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    roots: dict[int, int] = {}
    for root in sorted(nodes):
        stack = [root]
        while stack:
            node = stack.pop()
            if node not in roots:
                roots[node] = root
                stack.extend(neighbours[node])
    return roots


def page_rank(
    nodes: Collection[int], weights: Mapping[tuple[int, int], int], iterations: int
) -> dict[int, float]:
    """Compute weighted PageRank with a damping factor of 0.85."""
    out_weights = Counter()
    for (source, _), weight in weights.items():
        out_weights[source] += weight
    scores = {node: 1 / len(nodes) for node in nodes}
    for _ in range(iterations):
        dangling_mass = sum(
            score for node, score in scores.items() if not out_weights[node]
        )
        contribs = Counter()
        for (source, target), weight in weights.items():
            contribs[target] += scores[source] * weight / out_weights[source]
        scores = {
            node: 0.15 / len(nodes)
            + 0.85 * (contribs[node] + dangling_mass / len(nodes))
            for node in nodes
        }
    return scores


def find_frequent_itemsets(
    basket_items: Iterable[tuple[int, int]], sizes: Iterable[int], least: int
) -> dict[tuple, int]:
    """Return the support count of each sorted itemset that occurs in ``least`` or more baskets."""
    baskets = defaultdict(set)
    for basket, item in basket_items:
        baskets[basket].add(item)
    transactions = [sorted(items) for items in baskets.values()]
    counts = Counter(
        itemset
        for size in sizes
        for items in transactions
        for itemset in combinations(items, size)
    )
    return {items: count for items, count in counts.items() if count >= least}
