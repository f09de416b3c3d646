"""Shortest paths in a small layered graph, using the auction algorithm (Bertsekas, 1991).

A node's price never exceeds the cost of an outgoing arc plus the price of that arc's target. A path is
extended along tight arcs, where the two are equal. If there is no tight arc, the last node's price is raised
and the path contracts. Once the path reaches the goal, the prices along it are the exact distances.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

# Bidding time is quadratic in path length, so restart every this many layers, working backward from the last.
_STRIDE = 8


class Arc(NamedTuple):
    """A state transition with an integer ``cost``, which must be at least 1 unless it ``advances`` to the next layer."""

    source: int
    target: int
    cost: int
    label: str
    advances: bool = True


Layers = Sequence[Sequence[Arc]]

# A node is a (layer index, state) pair. Only nodes that can reach the goal have a price.
Node = tuple[int, int]
Prices = dict[Node, int]


def _get_arc_offers(
    layers: Layers, prices: Prices, node: Node
) -> list[tuple[int, str, Node]]:
    """Return (arc cost + target price, label, target node) for each arc from ``node`` to a priced node."""
    depth, state = node
    outgoing = [
        (arc, (depth + arc.advances, arc.target))
        for arc in layers[depth]
        if arc.source == state
    ]
    return [
        (arc.cost + prices[target], arc.label, target)
        for arc, target in outgoing
        if target in prices
    ]


def _run_bidding(
    layers: Layers, prices: Prices, settled: set[Node], origin: Node
) -> None:
    """Raise prices until a tight path leads from ``origin`` to a node whose price is final."""
    path = [origin]
    while (node := path[-1]) not in settled:
        best_offer, _, next_node = min(_get_arc_offers(layers, prices, node))
        if prices[node] == best_offer:
            path.append(next_node)
        else:
            prices[node] = best_offer
            if node != origin:
                path.pop()
    settled.update(path)


def compute_prices(layers: Layers, goal: int) -> Prices:
    """Compute node prices under which every shortest path from the first layer to the final state ``goal`` is tight."""
    prices = {(len(layers), goal): 0}
    settled, lower_bound = set(prices), 0
    for depth, arcs in reversed(list(enumerate(layers))):
        lower_bound += min(arc.cost for arc in arcs if arc.advances)
        nodes: set[Node] = set()
        while (
            new_nodes := {
                (depth, arc.source)
                for arc in arcs
                if (depth + arc.advances, arc.target) in prices
            }
            - nodes
        ):
            prices |= dict.fromkeys(new_nodes, lower_bound)
            nodes |= new_nodes
        if not nodes:
            break
        if depth % _STRIDE == 0:
            for origin in sorted(nodes):
                _run_bidding(layers, prices, settled, origin)
            lower_bound = min(prices[node] for node in nodes)
    return prices


def _trace_path_labels(layers: Layers, prices: Prices, node: Node) -> str:
    """Follow the tight arc with the smallest label at each step and return the concatenated labels.

    Bidding breaks ties the same way, and an arc it skipped as slack stays slack, so the trace always stays
    on a shortest path.
    """
    labels = []
    while node[0] < len(layers):
        label, node = min(
            (label, target)
            for offer, label, target in _get_arc_offers(layers, prices, node)
            if offer == prices[node]
        )
        labels.append(label)
    return "".join(labels)


def shortest_path_arcs(layers: Layers) -> list[Arc]:
    """Collapse the shortest path from each initial state to each final state into a single arc.

    Each arc's label concatenates the labels along its path, with ties in cost broken by the smallest label.
    The arcs are sorted by label and can be used as one layer of a coarser graph.
    """
    path_arcs = []
    for goal in {arc.target for arc in layers[-1] if arc.advances}:
        prices = compute_prices(layers, goal)
        origins = [node for node in prices if node[0] == 0]
        path_arcs += [
            Arc(
                origin[1],
                goal,
                prices[origin],
                _trace_path_labels(layers, prices, origin),
            )
            for origin in origins
        ]
    return sorted(path_arcs, key=lambda arc: (arc.label, arc.source))
