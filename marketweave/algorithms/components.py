"""Connected components by repeated graph contraction, in a few passes regardless of path length.

In each pass, every task contracts its edges to one root per local component. A vertex assigned
different roots by different tasks creates edges between those roots, and these form the much
smaller graph for the next pass. No task ever needs all of a hub's edges.
"""

from collections.abc import Iterator
from datetime import timedelta
from math import ceil, inf

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, split

from marketweave.algorithms.links import build_edge_pairs
from marketweave.functions.measures import all_not_null, sum_columns
from marketweave.functions.times import time_bucket_index, time_bucket_start
from marketweave.model import SLOT_DURATION
from marketweave.operators.joins import spread_join
from marketweave.session import MAX_ROWS_PER_TASK, choose_partition_count
from marketweave.storage.scratch import checkpointed, materialize_with_metrics, staged

# Contracting this many pairs in arrays costs about as much as shuffling one row.
_PAIRS_PER_ROW = 8

# Contracting a block takes several times its size in memory, regardless of id length.
BLOCK_BYTES = 48 << 20


def _find_local_components(
    pairs: DataFrame, block_rows: int, block_bytes: float = inf
) -> DataFrame:
    """Return ``(id, root)`` for each vertex in each block of up to roughly ``block_rows`` pairs.

    A block is also flushed once it reaches ``block_bytes``. A local component's root is its vertex
    with the lowest hash, so sequential ids along a path do not degrade performance.
    UDFs are nested so that executors do not need this package installed.
    """

    def find_roots(block: pa.Table) -> pa.RecordBatch:
        endpoints = pa.chunked_array(
            block["a"].chunks + block["b"].chunks
        ).combine_chunks()
        encoded = endpoints.dictionary_encode()
        codes = encoded.indices.to_numpy()
        ids = encoded.dictionary
        hashes = np.empty(len(ids), np.int64)
        hashes[codes] = np.concatenate(
            [block["hash_a"].to_numpy(), block["hash_b"].to_numpy()]
        )
        hash_order = np.argsort(hashes, kind="stable")
        left, right = np.argsort(hash_order)[codes].reshape(2, -1)

        parent = np.arange(len(ids))
        while (unmerged := left != right).any():
            left, right = left[unmerged], right[unmerged]
            np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(grandparent := parent[parent], parent):
                parent = grandparent
            left, right = parent[left], parent[right]
        return pa.record_batch(
            {"id": ids.take(hash_order), "root": ids.take(hash_order[parent])}
        )

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, num_rows, num_bytes = [], 0, 0
        for batch in batches:
            buffer.append(batch)
            num_rows = num_rows + len(batch)
            num_bytes = num_bytes + batch.nbytes
            if num_rows >= block_rows or num_bytes >= block_bytes:
                yield find_roots(pa.Table.from_batches(buffer))
                buffer, num_rows, num_bytes = [], 0, 0
        if num_rows:
            yield find_roots(pa.Table.from_batches(buffer))

    # Sort so that blocks are deterministic across task retries.
    hashed_pairs = pairs.sortWithinPartitions("a", "b").selectExpr(
        "a", "b", "xxhash64(a) AS hash_a", "xxhash64(b) AS hash_b"
    )
    return hashed_pairs.mapInArrow(contract_partition, "id string, root string")


def component_roots(
    pairs: DataFrame, at_most: int | None = None, block_rows: int = MAX_ROWS_PER_TASK
) -> DataFrame:
    """Return ``(id, root)``, where ``root`` is the lowest-hash id reachable via pairs ``(a, b)``.

    The pairs are checkpointed and counted first, unless ``at_most`` gives a bound on their count.
    """
    if at_most is None:
        pairs, pair_metrics = materialize_with_metrics(pairs, rows=count("*"))
        at_most = pair_metrics["rows"]
    num_partitions = max(
        choose_partition_count(pairs.sparkSession, at_most // _PAIRS_PER_ROW),
        ceil(at_most / block_rows),
    )
    if num_partitions == 1:
        return staged(
            _find_local_components(pairs.coalesce(num_partitions), block_rows)
        )
    local_roots = _find_local_components(
        pairs.repartitionByRange(num_partitions, "a", "b"), block_rows, BLOCK_BYTES
    )
    # A vertex has one row per block here, regardless of its degree.
    min_root_expr = "min(struct(xxhash64(root), root)) OVER (PARTITION BY id)"
    local_roots, root_metrics = materialize_with_metrics(
        local_roots.selectExpr(
            "id", "root AS local_root", f"({min_root_expr}).root AS root"
        ),
        ties=expr("count_if(root != local_root)"),
    )
    roots = local_roots.filter("root = local_root").select("id", "root").distinct()
    if not root_metrics["ties"]:
        return roots
    root_edges = (
        local_roots.filter("root != local_root")
        .selectExpr("root AS a", "local_root AS b")
        .distinct()
    )
    global_roots = component_roots(root_edges, block_rows=block_rows).toDF(
        "root", "top"
    )
    return checkpointed(
        spread_join(roots, global_roots, ["root"], "left").selectExpr(
            "id", "coalesce(top, root) AS root"
        )
    )


def label_groups(members: DataFrame, group_col: str) -> DataFrame:
    """Return ``(id, name, size)``: each member with its group's smallest id and member count."""
    groups = members.groupBy(group_col).agg(
        F.min("id").alias("name"), count("*").alias("size")
    )
    return spread_join(members.select("id", group_col), groups, [group_col]).select(
        "id", "name", "size"
    )


def find_connected_components(
    pairs: DataFrame, block_rows: int = MAX_ROWS_PER_TASK
) -> DataFrame:
    """Return each vertex with its ``component`` (the smallest member id) and ``component_size``."""
    roots = component_roots(pairs, block_rows=block_rows)
    return label_groups(roots, "root").toDF("id", "component", "component_size")


def find_components_by_slot(
    events: DataFrame, slot_duration: timedelta = SLOT_DURATION
) -> DataFrame:
    """Return the connected components of each time slot's graph, with vertex and edge counts.

    Prefixing ids with their slot combines all slots into one graph that is processed in one run,
    and keeps a slot's edges colocated unless there are too many for one task.
    """
    valid_events = events.filter(all_not_null("event_time"))
    slot_pairs = build_edge_pairs(
        valid_events.withColumn("slot", time_bucket_index("event_time", slot_duration)),
        "slot",
    )
    pairs, metrics = materialize_with_metrics(
        slot_pairs.selectExpr("slot || ' ' || a AS a", "slot || ' ' || b AS b"),
        rows=count("*"),
    )
    edge_counts = pairs.groupBy(col("a").alias("id")).agg(
        expr("count_if(a != b) AS links")
    )
    min_id_parts = split(F.min("id"), " ", 2)
    return (
        component_roots(pairs, at_most=metrics["rows"])
        .join(edge_counts, "id", "left")
        .groupBy("root")
        .agg(
            time_bucket_start(min_id_parts[0].cast("long"), slot_duration).alias(
                "slot_start"
            ),
            min_id_parts[1].alias("component"),
            count("*").alias("vertices"),
            *sum_columns("links"),
        )
        .drop("root")
    )
