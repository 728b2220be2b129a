"""Vertex embeddings by fast random projection (FastRP; Chen et al., 2019).

Each vertex is initialised with a random vector, which is then iteratively averaged over neighbours.
Vertices with similar random-walk distributions get similar embeddings, without sampling any walks.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from marketweave.algorithms.blocks import Block, BlockAdjacencyMatrix, BlockVisitor
from marketweave.algorithms.links import UndirectedGraph
from marketweave.storage.scratch import checkpointed

# Dimensions are independent. If a step would send more values than this along the edges, dimensions
# are batched: each batch runs all steps, and its shuffle files are freed before the next one starts.
VALUES_PER_STEP = 20_000_000
_MIN_DIMENSIONS = 4


def embeddings(
    graph: UndirectedGraph, dimensions: int = 32, steps: int = 8, seed: int = 0
) -> DataFrame:
    """Return each vertex's ``embedding``, L2-normalised so that dot product is cosine similarity.

    The embedding averages the last two ``steps``. Early steps are mostly noise, and since the graph
    is bipartite, comparing a user with a product requires both an odd and an even step.
    An isolated vertex keeps its initial random vector, so its similarities are not meaningful.
    """
    if steps < 2:
        raise ValueError("at least two steps are needed")
    dim_columns = [f"x{dim}" for dim in range(dimensions)]
    matrix = BlockAdjacencyMatrix(graph)
    batch_size = max(_MIN_DIMENSIONS, VALUES_PER_STEP // max(1, graph.link_count))
    batch_results = [matrix.load(graph.vertices.select("id"))]
    for start in range(0, dimensions, batch_size):
        batch_columns = dim_columns[start : start + batch_size]
        # Normalise by degree so that hubs, which most walks visit, do not dominate every embedding.
        init_exprs = [
            f"xxhash64({seed}, id, '{x}') / 1e19 / greatest(links, 1) AS {x}"
            for x in batch_columns
        ]
        state = matrix.load(graph.vertices.selectExpr("id", "links", *init_exprs))
        for step in range(steps + 1):
            state = matrix.step(state, _make_averaging_step(batch_columns, step, steps))
        batch_results.append(checkpointed(state))

    def to_unit_vectors(block: Block) -> Block:
        norm = np.sqrt(sum(block[x] * block[x] for x in dim_columns))
        values = np.stack(
            [(block[x] / norm).astype(np.float32) for x in dim_columns], axis=1
        ).ravel()
        offsets = np.arange(0, len(values) + 1, dimensions, dtype=np.int32)
        return {
            "id": block["id"],
            "embedding": pa.ListArray.from_arrays(offsets, values),
        }

    state = reduce(DataFrame.union, batch_results)
    return graph.by_name(
        matrix.unload(state, to_unit_vectors, "id bigint, embedding array<float>")
    )


def _make_averaging_step(dim_columns: list[str], step: int, steps: int) -> BlockVisitor:
    """Build the visitor for one neighbour-averaging step over a batch of dimensions.

    Step 0 sends the initial random values. The final step returns the mean of the last two steps.
    """

    def visit(block: Block) -> tuple[Block, list[np.ndarray]]:
        degrees = block["links"]
        if step == 0:
            isolated_values = [block[x][degrees == 0] for x in dim_columns]
            return {"links": degrees, "unlinked": isolated_values}, [
                block[x] for x in dim_columns
            ]
        means = [
            block["inflow"](dim) / np.maximum(degrees, 1)
            for dim in range(len(dim_columns))
        ]
        if step < steps:
            penultimate_means = means if step == steps - 1 else None
            return {
                "links": degrees,
                "unlinked": block["unlinked"],
                "before": penultimate_means,
            }, means
        vectors = (np.array(means) + block["before"]) / 2
        vectors[:, degrees == 0] = block["unlinked"]
        return dict(zip(dim_columns, vectors)), []

    return visit
