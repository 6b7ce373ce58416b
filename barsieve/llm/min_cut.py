"""Minimum-cost binary labelling of a small graph via maximum flow (Greig et al., 1989)."""

from collections.abc import Iterable, Sequence


def min_cut_source_side(
    excess: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Flag the nodes on the source side of a minimum cut, choosing the smallest such side on ties.

    A node's `excess` is its capacity from the source minus its capacity to the sink. `edges` are
    undirected (u, v, capacity) tuples. Flow is pushed along shortest augmenting paths from each
    excess to the nearest deficit. If a search reaches no deficit, no later flow can pass through
    the nodes it visited.
    """
    excess = list(excess)
    residual: list[dict[int, int]] = [{} for _ in excess]
    for u, v, capacity in edges:
        residual[u][v] = residual[v][u] = residual[u].get(v, 0) + capacity
    source_side = [False] * len(excess)

    def find_augmenting_path(start: int) -> tuple[int | None, dict[int, int]]:
        predecessors, queue = {start: start}, [start]
        for node in queue:
            for neighbour, remaining in residual[node].items():
                if (
                    remaining
                    and not source_side[neighbour]
                    and neighbour not in predecessors
                ):
                    predecessors[neighbour] = node
                    if excess[neighbour] < 0:
                        return neighbour, predecessors
                    queue.append(neighbour)
        return None, predecessors

    for start in range(len(excess)):
        while excess[start] > 0 and not source_side[start]:
            end, predecessors = find_augmenting_path(start)
            if end is None:
                for node in predecessors:
                    source_side[node] = True
                break
            path, node = [], end
            while node != start:
                path.append((predecessors[node], node))
                node = predecessors[node]
            flow = min(
                excess[start],
                -excess[end],
                *(residual[tail][head] for tail, head in path)
            )
            excess[start] -= flow
            excess[end] += flow
            for tail, head in path:
                residual[tail][head] -= flow
                residual[head][tail] += flow
    return source_side
