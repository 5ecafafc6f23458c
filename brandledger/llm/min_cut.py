"""Binary labelling by minimum cut (Greig, Porteous and Seheult, 1989)."""

from __future__ import annotations

from collections.abc import Iterable, Sequence


def label_by_min_cut(
    gains: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Select the nodes that maximise total `gains` minus the total weight of the cut `edges`.

    A positive gain is the capacity from the source, and a negative one the capacity to the sink.
    Each edge is `(node, node, weight)`. Flow is pushed along shortest augmenting paths. Once a node
    with excess can't reach the sink, no node reachable from it ever will, so all are selected.
    """
    excess = list(gains)
    selected = [False] * len(gains)
    residual: list[dict[int, int]] = [{} for _ in gains]
    for u, v, weight in edges:
        residual[u][v] = residual[v][u] = residual[u].get(v, 0) + weight
    for start in range(len(gains)):
        while excess[start] > 0 and not selected[start]:
            parents, end = _find_augmenting_path(start, residual, excess, selected)
            if end is None:
                for node in parents:
                    selected[node] = True
                break
            path, node = [], end
            while node != start:
                path.append((parents[node], node))
                node = parents[node]
            flow = min(excess[start], -excess[end], *(residual[a][b] for a, b in path))
            excess[start] -= flow
            excess[end] += flow
            for a, b in path:
                residual[a][b] -= flow
                residual[b][a] += flow
    return selected


def _find_augmenting_path(
    start: int, residual: list[dict[int, int]], excess: list[int], selected: list[bool]
) -> tuple[dict[int, int], int | None]:
    """Search breadth-first for the nearest node with residual capacity to the sink."""
    parents, queue = {start: start}, [start]
    for node in queue:
        for neighbour, capacity in residual[node].items():
            if capacity and neighbour not in parents and not selected[neighbour]:
                parents[neighbour] = node
                if excess[neighbour] < 0:
                    return parents, neighbour
                queue.append(neighbour)
    return parents, None
