"""Brute-force reference implementations of graph metrics, for small graphs."""

from collections import Counter, deque
from collections.abc import Iterable
from itertools import combinations

import numpy as np

from tests.builders import Event

Graph = dict[str, set[str]]


def build_adjacency_graph(events: Iterable[Event]) -> Graph:
    """Build an undirected graph that maps each vertex id to its neighbours."""
    graph: Graph = {}
    for event in events:
        for vertex in {event.user_id, event.seller_id, event.product_id} - {None}:
            graph.setdefault(vertex, set())
        for actor_id in (event.user_id, event.seller_id):
            if (
                None not in (actor_id, event.product_id)
                and actor_id != event.product_id
            ):
                graph[actor_id].add(event.product_id)
                graph[event.product_id].add(actor_id)
    return graph


def link_count(graph: Graph, vertices: Iterable[str]) -> int:
    """Count the edges within a vertex set, assuming no edge leaves the set."""
    return sum(len(graph[vertex]) for vertex in vertices) // 2


def search(graph: Graph, source: str) -> tuple[dict[str, int], Counter]:
    """Run BFS and return the distance and shortest-path count for each reachable vertex."""
    distances = {source: 0}
    path_counts = Counter([source])
    queue = deque([source])
    while queue:
        vertex = queue.popleft()
        for neighbour in graph[vertex]:
            if neighbour not in distances:
                distances[neighbour] = distances[vertex] + 1
                queue.append(neighbour)
            if distances[neighbour] == distances[vertex] + 1:
                path_counts[neighbour] += path_counts[vertex]
    return distances, path_counts


def connected_components(graph: Graph) -> list[set[str]]:
    """Return the vertex set of each connected component."""
    components, unvisited = [], set(graph)
    while unvisited:
        components.append(set(search(graph, next(iter(unvisited)))[0]))
        unvisited -= components[-1]
    return components


def pagerank_scores(
    graph: Graph, teleport: dict[str, float], damping: float = 0.85
) -> dict[str, float]:
    """Compute PageRank by solving ``score = (1 - damping) * teleport + damping * transition @ score``."""
    ids = list(graph)
    transition = np.array(
        [
            [1 / len(graph[src]) if dst in graph[src] else 0 for src in ids]
            for dst in ids
        ]
    )
    base = (1 - damping) * np.array([teleport.get(vertex, 0.0) for vertex in ids])
    return dict(
        zip(
            ids, np.linalg.solve(np.eye(len(ids)) - damping * transition, base).tolist()
        )
    )


def core_numbers(graph: Graph) -> dict[str, int]:
    """Compute k-core numbers by repeatedly removing a minimum-degree vertex."""
    remaining, cores, k = set(graph), {}, 0
    while remaining:
        degree, vertex = min(
            (len(graph[vertex] & remaining), vertex) for vertex in remaining
        )
        cores[vertex] = k = max(k, degree)
        remaining.remove(vertex)
    return cores


def betweenness(graph: Graph) -> dict[str, float]:
    """Compute each vertex's unnormalized betweenness centrality, excluding path endpoints."""
    bfs_results = {vertex: search(graph, vertex) for vertex in graph}
    scores = dict.fromkeys(graph, 0.0)
    for src, dst in combinations(graph, 2):
        (src_distances, src_paths), (dst_distances, dst_paths) = (
            bfs_results[src],
            bfs_results[dst],
        )
        for vertex in (src_distances.keys() & dst_distances.keys()) - {src, dst}:
            if src_distances[vertex] + dst_distances[vertex] == src_distances[dst]:
                scores[vertex] += src_paths[vertex] * dst_paths[vertex] / src_paths[dst]
    return scores


def modularity(graph: Graph, membership: dict[str, str]) -> float:
    """Return the fraction of intra-community edges minus the fraction expected at random."""
    degree_sums, internal_degree = Counter(), 0
    for vertex, neighbours in graph.items():
        degree_sums[membership[vertex]] += len(neighbours)
        internal_degree += sum(
            membership[neighbour] == membership[vertex] for neighbour in neighbours
        )
    return internal_degree / degree_sums.total() - sum(
        (degree / degree_sums.total()) ** 2 for degree in degree_sums.values()
    )
