"""Shortest paths by breadth-first search (BFS), materializing one level at a time.

In an undirected graph, a level's neighbours lie in the previous, current or next level, so each
iteration checks only the last two levels instead of the full visited set.
"""

from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import count, desc, expr

from marketweave.algorithms.blocks import Block, BlockAdjacencyMatrix, BlockVisitor
from marketweave.algorithms.links import UndirectedGraph
from marketweave.operators.ranking import top_k, top_k_per_group
from marketweave.storage.scratch import checkpointed, materialize_with_metrics

_LEVELS_PER_UNION = 32
_LEVELS_PER_CHECKPOINT = 16

DEFAULT_NUM_PIVOTS = 32


def _union_levels(levels: list[DataFrame]) -> DataFrame:
    """Union any number of BFS levels, checkpointing to bound the query plan size."""
    unioned = reduce(DataFrame.unionByName, levels[:_LEVELS_PER_UNION])
    remaining = levels[_LEVELS_PER_UNION:]
    return (
        _union_levels([*remaining, checkpointed(unioned.repartition("id"))])
        if remaining
        else unioned
    )


def compute_hops_from_top_vertex(graph: UndirectedGraph) -> DataFrame:
    """Return each vertex's ``hops`` from the highest-degree vertex and its predecessor ``via``.

    Both are null for unreachable vertices. Ties are broken by the smallest id.
    """
    source = graph.vertices.orderBy(desc("links"), "name").limit(1)
    levels = [checkpointed(source.selectExpr("id", "0 AS hops"))]
    while True:
        frontier = (
            graph.scatter(levels[-1]).groupBy("id").agg(expr("min(hops) + 1 AS hops"))
        )
        for visited in levels[-2:]:
            frontier = frontier.join(visited.hint("shuffle_hash"), "id", "left_anti")
        level, metrics = materialize_with_metrics(frontier, vertices=count("*"))
        if not metrics["vertices"]:
            break
        levels.append(level)

    # Every vertex except the source is one hop beyond its neighbour closest to the source.
    distances = _union_levels(levels).join(graph.vertices.select("id", "name"), "id")
    nearest = top_k_per_group(
        graph.scatter(distances, to_self=True), ["id"], 1, ["hops", "name"]
    )
    paths = nearest.selectExpr(
        "id", "if(own, 0, hops + 1) AS hops", "if(own, NULL, name) AS via"
    )
    return checkpointed(graph.by_name(paths, "left"))


def estimate_betweenness(
    graph: UndirectedGraph, num_pivots: int = DEFAULT_NUM_PIVOTS
) -> DataFrame:
    """Return each vertex's degree (``links``) and estimated ``betweenness`` centrality.

    Each vertex pair contributes the fraction of its shortest paths that pass through the vertex.
    Uses Brandes' algorithm from ``num_pivots`` pseudo-random pivots, with the linear scaling of
    Geisberger, Sanders and Schultes (2008) to avoid overestimating a pivot's neighbours. The
    estimate is unbiased, and exact when every non-isolated vertex is a pivot. All searches
    advance together, with one vector per pivot.
    """
    candidates = graph.vertices.filter("links > 0")
    num_candidates = candidates.count()
    num_sources = max(1, min(num_pivots, num_candidates))
    matrix = BlockAdjacencyMatrix(graph)
    vertices = checkpointed(matrix.load(graph.vertices.select("id", "links")))
    sources = [
        pivot["id"] for pivot in top_k(candidates, num_sources, ["id"]).collect()
    ]
    levels = _count_shortest_paths(matrix, vertices, sources)

    messages = vertices.limit(0)
    for step, hops in enumerate(range(len(levels) - 1, 0, -1), start=1):
        messages = matrix.step(
            messages.union(levels[hops]), _make_dependency_step(hops)
        )
        if step % _LEVELS_PER_CHECKPOINT == 0 or hops == 1:
            messages = checkpointed(messages)

    def extract_estimates(block: Block) -> Block:
        estimate = block.get("credit", np.zeros(len(block["id"]))) * (
            num_candidates / num_sources
        )
        return {"id": block["id"], "links": block["links"], "betweenness": estimate}

    schema = "id bigint, links bigint, betweenness double"
    return graph.by_name(
        matrix.unload(messages.union(vertices), extract_estimates, schema)
    )


def _make_dependency_step(hops: int) -> BlockVisitor:
    """Build a visitor that accumulates per-path dependencies for one level of the backward pass."""

    def visit(block: Block) -> tuple[Block, list[np.ndarray]]:
        centrality = np.zeros(block["size"]) + block.get("credit", 0)
        outgoing = []
        for source_index, (frontier, path_counts) in enumerate(block["level"]):
            indices = np.flatnonzero(np.unpackbits(frontier))
            path_counts = path_counts.astype(float)
            dependencies = block["inflow"](source_index)[indices]
            contributions = np.zeros(block["size"])
            centrality[indices] += hops * path_counts * dependencies
            contributions[indices] = 1 / (hops * path_counts) + dependencies
            outgoing.append(contributions)
        return {"credit": centrality}, outgoing if hops > 1 else []

    return visit


def _count_shortest_paths(
    matrix: BlockAdjacencyMatrix, vertices: DataFrame, sources: list[int]
) -> list[DataFrame]:
    """Return the blocks at each BFS depth, with per-source frontiers and path counts in ``level``."""

    def init_frontiers(block: Block) -> tuple[Block, list[np.ndarray]]:
        source_masks = [block["id"] == source for source in sources]
        level = [(np.packbits(mask), np.ones(mask.sum())) for mask in source_masks]
        return {
            "size": len(block["id"]),
            "level": level,
            "seen": [frontier for frontier, _ in level],
        }, []

    def send_path_counts(block: Block) -> tuple[Block, np.ndarray]:
        vectors = np.zeros((len(sources), block["size"]))
        for vector, (frontier, path_counts) in zip(vectors, block["level"]):
            vector[np.flatnonzero(np.unpackbits(frontier))] = path_counts
        return {"size": block["size"], "seen": block["seen"]}, vectors

    def advance_frontiers(block: Block) -> tuple[Block, list[np.ndarray]]:
        level, visited = [], []
        for source_index, prev_visited in enumerate(block["seen"]):
            path_counts = block["inflow"](source_index)
            frontier = np.packbits(path_counts > 0) & ~prev_visited
            path_counts = path_counts[np.flatnonzero(np.unpackbits(frontier))]
            # Path counts are integers and almost always fit in uint16, so downcast to save space.
            level.append(
                (
                    frontier,
                    (
                        path_counts.astype(np.uint16)
                        if (path_counts < 2**16).all()
                        else path_counts
                    ),
                )
            )
            visited.append(prev_visited | frontier)
        frontier_size = float(sum(len(path_counts) for _, path_counts in level))
        return {
            "size": block["size"],
            "level": level,
            "seen": visited,
            "found": frontier_size,
        }, []

    levels = [matrix.step(vertices, init_frontiers)]
    while True:
        next_level = matrix.step(
            matrix.step(levels[-1], send_path_counts), advance_frontiers
        )
        level, metrics = materialize_with_metrics(
            next_level, found=expr("sum(notes.found)")
        )
        if not metrics["found"]:
            return levels
        levels.append(level)
