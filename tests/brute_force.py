"""Brute-force reference implementations of the iterative operators."""

from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping, Sequence


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node ID in its connected component."""
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    roots = {}
    for root in sorted(nodes):
        frontier = [root]
        while frontier:
            node = frontier.pop()
            if node not in roots:
                roots[node] = root
                frontier += neighbours[node]
    return roots


def power_iteration(
    nodes: Sequence[int], weights: Mapping[tuple[int, int], int], iterations: int
) -> dict[int, float]:
    out_weights = Counter()
    for (source, _), weight in weights.items():
        out_weights[source] += weight
    scores = {node: 1 / len(nodes) for node in nodes}
    for _ in range(iterations):
        dangling_mass = sum(
            score for node, score in scores.items() if not out_weights[node]
        )
        contributions = {node: dangling_mass / len(nodes) for node in nodes}
        for (source, target), weight in weights.items():
            contributions[target] += scores[source] * weight / out_weights[source]
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes
        }
    return scores


def allocate_sequentially(orders: Iterable[tuple[int, int, int, int]]) -> list[tuple]:
    """Allocate stock to (order_id, inventory_id, quantity, stock) rows by ascending order ID."""
    remaining, allocations = {}, []
    for order_id, inventory_id, quantity, stock in sorted(orders):
        filled = quantity <= remaining.setdefault(inventory_id, stock)
        remaining[inventory_id] -= quantity if filled else 0
        allocations.append(
            (order_id, inventory_id, quantity, filled, remaining[inventory_id])
        )
    return allocations
