"""K-core decomposition using the locality rule of Montresor, De Pellegrini and Miorandi (2013).

A vertex's core number is the largest ``k`` such that ``k`` of its neighbours have a core number of
at least ``k``. Starting from upper bounds, this rule is applied until convergence.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from marketweave.algorithms.blocks import Block, BlockAdjacencyMatrix
from marketweave.algorithms.links import UndirectedGraph
from marketweave.storage.scratch import checkpointed, materialize_with_metrics

_STEPS_PER_CHECKPOINT = 6


def _core_upper_bound(graph: UndirectedGraph) -> int:
    """Return a power of two greater than every core number.

    The bound holds because a ``k``-core needs at least ``k`` vertices of degree ``k`` or more.
    """
    bit_length_counts = (
        graph.vertices.groupBy(F.length(F.bin("links"))).count().collect()
    )
    bits = 0
    while (
        sum(count for length, count in bit_length_counts if length > bits) >= 1 << bits
    ):
        bits += 1
    return 1 << bits


def compute_core_numbers(graph: UndirectedGraph) -> DataFrame:
    """Return each vertex's degree (``links``) and core number (``core``).

    Only vertices whose estimate just decreased notify their neighbours, and updates are aggregated
    per level before the shuffle. A hub's state grows with its core number, not its degree.
    """
    bound = _core_upper_bound(graph)
    matrix = BlockAdjacencyMatrix(graph)

    # Each vertex keeps a histogram of neighbour estimates, with one bin per level up to its own.
    # The last bin includes higher levels. An update packs the old and new estimates in one integer.
    def init_estimates(block: Block) -> tuple[Block, list[np.ndarray]]:
        estimate = np.minimum(block["links"], bound)
        bins = np.zeros((estimate + 1).sum(), np.min_scalar_type(block["links"].max()))
        bins[(estimate + 1).cumsum() - estimate - 1] = block["links"]
        return {"estimate": estimate, "bins": bins}, [estimate]

    def update_estimates(block: Block) -> tuple[Block, list[np.ndarray]]:
        previous = block["estimate"].astype(np.int64)
        bins = block["bins"].copy()
        offsets = (previous + 1).cumsum() - previous - 1
        estimate = previous.copy()
        for idx, counts, updates in block["tallies"]():
            old_bin, new_bin = offsets[idx] + np.minimum(
                np.divmod(updates, bound + 1), previous[idx]
            )
            np.subtract.at(bins, old_bin, counts.astype(bins.dtype))
            np.add.at(bins, new_bin, counts.astype(bins.dtype))
        active = np.flatnonzero(bins[offsets + previous] < previous)
        bin_mask = np.ones(len(bins), bool)
        while len(active):
            last_bin = offsets[active] + estimate[active]
            bins[last_bin - 1] += bins[last_bin]
            bin_mask[last_bin] = False
            estimate[active] -= 1
            active = active[bins[last_bin - 1] < estimate[active]]
        changed = estimate != previous
        state = {
            "estimate": estimate.astype(np.min_scalar_type(bound)),
            "bins": bins[bin_mask],
            "changed": float(changed.sum()),
        }
        return state, [changed * (previous * (bound + 1) + estimate)]

    def to_columns(block: Block) -> Block:
        core = block["estimate"].astype(np.int64)
        return {"id": block["id"], "links": block["links"], "core": core}

    vertices = checkpointed(matrix.load(graph.vertices.select("id", "links")))
    messages = matrix.step(vertices, init_estimates, tally=True)
    while True:
        for _ in range(_STEPS_PER_CHECKPOINT):
            messages = matrix.step(messages, update_estimates, tally=True)
        messages, metrics = materialize_with_metrics(
            messages, changed=expr("sum(notes.changed)")
        )
        if not metrics["changed"]:
            schema = "id bigint, links bigint, core bigint"
            return graph.by_name(
                matrix.unload(messages.union(vertices), to_columns, schema)
            )
