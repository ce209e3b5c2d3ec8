"""Find the minimum-cost edits that make a conversation well formed, using bidirectional Dijkstra search.

A well-formed conversation is empty, or an optional system row followed by pairs of user and assistant rows.
A four-state automaton accepts these sequences. A node in the *edit lattice* is a pair of the number of rows
consumed and a state. Keeping, reroling or deleting a row advances to the next layer, while inserting a row
stays in the same layer. A path's *audit string* is the concatenation of its one-letter edit codes.
"""

import heapq
import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

EMPTY, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = STATES = range(4)

# Maps each state to the next expected role and the resulting state.
EXPECTED_TRANSITIONS = {
    EMPTY: ("user", AFTER_USER),
    AFTER_SYSTEM: ("user", AFTER_USER),
    AFTER_USER: ("assistant", AFTER_ASSISTANT),
    AFTER_ASSISTANT: ("user", AFTER_USER),
}

KEEP, REROLE, DELETE, INSERT = "KRDI"

# Text fault names, keyed by initial.
FAULT_NAMES = {"b": "blank", "d": "duplicate", "t": "truncated", "-": None}

# A (layer, state) pair.
Node = tuple[int, int]


class Edge(NamedTuple):
    """A transition from ``state`` to ``next_state``, which moves to the next layer if ``advances`` is true.

    A node's outgoing edges must have distinct labels.
    """

    state: int
    next_state: int
    cost: int
    label: str
    advances: bool = True


@dataclass(frozen=True)
class EditCosts:
    """The cost of each edit, plus a penalty for retaining a ``truncated`` row. Keeping a row is otherwise free."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3

    def __post_init__(self) -> None:
        if min(self.rerole, self.delete, self.insert) < 1 or self.truncated < 0:
            raise ValueError(
                "Every edit must cost something, and nothing may cost less than 0."
            )

    def row_layer(self, role_initial: str, fault_initial: str) -> list[Edge]:
        """Build the edges for a row from its role and fault initials."""
        edges = [
            *self._insertions(),
            *(Edge(state, state, self.delete, DELETE) for state in STATES),
        ]
        if FAULT_NAMES[fault_initial] in ("blank", "duplicate"):
            return edges
        penalty = self.truncated if FAULT_NAMES[fault_initial] else 0
        if role_initial == "s":
            edges.append(Edge(EMPTY, AFTER_SYSTEM, penalty, KEEP))
        for state, (role, next_state) in EXPECTED_TRANSITIONS.items():
            cost, label = (
                (penalty, KEEP)
                if role[0] == role_initial
                else (penalty + self.rerole, REROLE)
            )
            edges.append(Edge(state, next_state, cost, label))
        return edges

    def end_layer(self) -> list[Edge]:
        """Build the edges after the last row. Only well-formed conversations advance, ending in ``EMPTY``."""
        return [
            *self._insertions(),
            Edge(EMPTY, EMPTY, 0, ""),
            Edge(AFTER_ASSISTANT, EMPTY, 0, ""),
        ]

    def _insertions(self) -> list[Edge]:
        return [
            Edge(state, next_state, self.insert, INSERT, False)
            for state, (_, next_state) in EXPECTED_TRANSITIONS.items()
        ]


def find_min_cost_path(
    layers: Sequence[Sequence[Edge]], first: int = EMPTY, last: int = EMPTY
) -> list[Edge] | None:
    """Find the minimum-cost path between two states through one or more ``layers``, or None if there is no path.

    Ties go to the lexicographically smallest audit string. One search runs forward from the start and one in
    reverse from the end. They continue after first meeting, until no further crossing edge can match the best
    cost. Every minimum-cost path then consists of a forward half, one of those crossing edges and a reverse half.
    """

    def iter_out_edges(node: Node) -> Iterator[tuple[Edge, Node]]:
        layer, state = node
        for edge in layers[layer] if layer < len(layers) else ():
            if edge.state == state:
                yield edge, (layer + edge.advances, edge.next_state)

    def iter_in_edges(node: Node) -> Iterator[tuple[Edge, Node]]:
        layer, state = node
        for source_layer in range(max(layer - 1, 0), min(layer + 1, len(layers))):
            for edge in layers[source_layer]:
                if edge.next_state == state and source_layer + edge.advances == layer:
                    yield edge, (source_layer, edge.state)

    forward = _DijkstraSearch((0, first), iter_out_edges)
    reverse = _DijkstraSearch((len(layers), last), iter_in_edges)
    best_cost, crossing_edges = math.inf, []
    while (
        lower_bound := forward.least_open() + reverse.least_open()
    ) <= best_cost and lower_bound < math.inf:
        active, opposite = (
            (forward, reverse)
            if len(forward.settled) <= len(reverse.settled)
            else (reverse, forward)
        )
        node, neighbours = active.settle()
        for edge, neighbour in neighbours:
            if (
                neighbour in opposite.settled
                and (cost := active.costs[node] + edge.cost + opposite.costs[neighbour])
                <= best_cost
            ):
                if cost < best_cost:
                    best_cost, crossing_edges = cost, []
                crossing_edges.append(
                    (node, edge, neighbour)
                    if active is forward
                    else (neighbour, edge, node)
                )
    return (
        _find_lexicographic_min_path(forward, crossing_edges, reverse)
        if crossing_edges
        else None
    )


class _DijkstraSearch:
    """Dijkstra search in one direction. ``ways_back`` maps each node to all its shortest-path predecessors."""

    def __init__(
        self,
        origin: Node,
        get_neighbours: Callable[[Node], Iterable[tuple[Edge, Node]]],
    ):
        self.origin = origin
        self.costs = {origin: 0}
        self.settled = set()
        self.ways_back: dict[Node, list[tuple[Edge, Node]]] = {origin: []}
        self._heap = [(0, origin)]
        self._neighbours = get_neighbours

    def least_open(self) -> float:
        while self._heap and self._heap[0][1] in self.settled:
            heapq.heappop(self._heap)
        return self._heap[0][0] if self._heap else math.inf

    def settle(self) -> tuple[Node, list[tuple[Edge, Node]]]:
        cost, node = heapq.heappop(self._heap)
        self.settled.add(node)
        neighbours = list(self._neighbours(node))
        for edge, neighbour in neighbours:
            if cost + edge.cost < self.costs.get(neighbour, math.inf):
                self.costs[neighbour], self.ways_back[neighbour] = cost + edge.cost, []
                heapq.heappush(self._heap, (cost + edge.cost, neighbour))
            if cost + edge.cost == self.costs[neighbour]:
                self.ways_back[neighbour].append((edge, node))
        return node, neighbours


def _find_lexicographic_min_path(
    forward: _DijkstraSearch,
    crossing_edges: list[tuple[Node, Edge, Node]],
    reverse: _DijkstraSearch,
) -> list[Edge]:
    """Build the path with the smallest audit string greedily, since exponentially many paths may tie on cost."""
    successors = defaultdict(list)
    stack = list(crossing_edges)
    while stack:
        node, edge, next_node = stack.pop()
        if node not in successors:
            stack += [
                (prev_node, in_edge, node)
                for in_edge, prev_node in forward.ways_back[node]
            ]
        successors[node].append((edge, next_node))

    node, path = forward.origin, []
    while node != reverse.origin:
        candidates = successors[node] + (
            reverse.ways_back[node] if node in reverse.settled else []
        )
        edge, node = min(candidates, key=lambda candidate: candidate[0].label)
        path.append(edge)
    return path
