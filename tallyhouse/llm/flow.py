"""Minimum-cost flow on a small network, using blocking flows along successive shortest paths."""

from collections import defaultdict, deque
from collections.abc import Callable, Hashable, Iterator
from dataclasses import dataclass

SOURCE, SINK = "source", "sink"


@dataclass(slots=True, eq=False)
class _Arc:
    head: Hashable
    capacity: int
    cost: int
    flow: int = 0
    reverse: "_Arc | None" = None

    def room(self) -> int:
        return self.capacity - self.flow


class FlowNetwork:
    """A directed graph of hashable nodes, including ``SOURCE`` and ``SINK``. Zero-cost cycles are not allowed."""

    def __init__(self):
        self._arcs: dict[Hashable, list[_Arc]] = defaultdict(list)

    def add(self, tail: Hashable, head: Hashable, capacity: int, cost: int = 0) -> None:
        arc = _Arc(head, capacity, cost)
        arc.reverse = _Arc(tail, 0, -cost, reverse=arc)
        self._arcs[tail].append(arc)
        self._arcs[head].append(arc.reverse)

    def cheapest_routes(self) -> Iterator[tuple[list[Hashable], int]]:
        """Compute a minimum-cost maximum flow and yield each path's intermediate nodes and flow."""
        while SINK in (distances := self._distances()):
            admissible_arcs = {
                tail: [
                    arc
                    for arc in self._arcs[tail]
                    if distances.get(arc.head) == (cost + arc.cost, hops + 1)
                ]
                for tail, (cost, hops) in distances.items()
            }
            for path, path_flow in _augmenting_paths(admissible_arcs, _Arc.room):
                for arc in path:
                    arc.flow += path_flow
                    arc.reverse.flow -= path_flow
        for path, path_flow in _augmenting_paths(self._arcs, lambda arc: arc.flow):
            for arc in path:
                arc.flow -= path_flow
            yield [arc.head for arc in path[:-1]], path_flow

    def _distances(self) -> dict[Hashable, tuple[int, int]]:
        """Return the minimum ``(cost, hops)`` to each reachable node in the residual graph (Bellman-Ford)."""
        distances = {SOURCE: (0, 0)}
        queue = deque([SOURCE])
        while queue:
            cost, hops = distances[tail := queue.popleft()]
            for arc in self._arcs[tail]:
                new_distance = (cost + arc.cost, hops + 1)
                if arc.room() > 0 and (
                    arc.head not in distances or new_distance < distances[arc.head]
                ):
                    distances[arc.head] = new_distance
                    queue.append(arc.head)
        return distances


def _augmenting_paths(
    arcs: dict[Hashable, list[_Arc]], capacity_fn: Callable[[_Arc], int]
) -> Iterator[tuple[list[_Arc], int]]:
    """Yield source-to-sink paths with their bottleneck capacity, which the caller must consume.

    Saturated and dead-end arcs are removed from ``arcs`` in place.
    """
    path = []
    while arcs[SOURCE]:
        node = path[-1].head if path else SOURCE
        if node == SINK:
            yield path, min(map(capacity_fn, path))
            path = []
        elif not arcs[node]:
            path.pop()
        elif capacity_fn(arc := arcs[node][-1]) > 0 and (
            arc.head == SINK or arcs[arc.head]
        ):
            path.append(arc)
        else:
            arcs[node].pop()
