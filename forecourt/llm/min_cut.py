"""Minimum-cost binary labelling of a page's blocks using a minimum cut (Greig, Porteous and Seheult, 1989)."""

from collections.abc import Iterable, Sequence


def find_source_partition(
    terminal_capacities: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return whether each node is on the source side of a minimum cut, choosing the smallest source side on ties.

    A positive terminal capacity connects the source to the node, and a negative one connects the node to the
    sink. An undirected edge (u, v, capacity) costs its capacity if it crosses the cut. Flow is pushed along
    shortest augmenting paths until no node reachable from the source has residual capacity to the sink.
    """
    terminal_residual = list(terminal_capacities)
    edge_residual: list[dict[int, int]] = [{} for _ in terminal_residual]
    for u, v, capacity in edges:
        edge_residual[u][v] = edge_residual[v][u] = (
            edge_residual[u].get(v, 0) + capacity
        )
    while True:
        reachable = [
            node for node, capacity in enumerate(terminal_residual) if capacity > 0
        ]
        parents: dict[int, int | None] = dict.fromkeys(reachable)
        for node in reachable:
            for neighbour, capacity in edge_residual[node].items():
                if capacity and neighbour not in parents:
                    parents[neighbour] = node
                    reachable.append(neighbour)
        sink_neighbours = [node for node in reachable if terminal_residual[node] < 0]
        if not sink_neighbours:
            return [node in parents for node in range(len(terminal_residual))]
        blocked = set()
        for end_node in sink_neighbours:
            node, flow, path = end_node, -terminal_residual[end_node], []
            while flow and (parent := parents[node]) is not None:
                flow = (
                    0 if parent in blocked else min(flow, edge_residual[parent][node])
                )
                path.append((parent, node))
                node = parent
            flow = min(flow, max(terminal_residual[node], 0))
            terminal_residual[node] -= flow
            terminal_residual[end_node] += flow
            for parent, node in path:
                edge_residual[parent][node] -= flow
                edge_residual[node][parent] += flow
                if not flow:
                    blocked.add(node)
