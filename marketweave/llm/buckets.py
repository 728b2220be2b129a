"""Cluster bucketed candidate sets by exact Jaccard similarity, without enumerating all pairs.

The result is equivalent to comparing every pair of sets in each bucket. There are three stages,
each of which greatly reduces the input to the next:

1. Compare every set with one *pivot* per bucket. This merges near-duplicate groups of any size in
   linear time, and resolves each bucket whose non-pivot sets end up in a single group.
2. In the unresolved buckets, prune sets whose group shares too few shingles with all other groups
   combined. This removes sets that merely have a passage in common, also in linear time.
3. Compare the remaining sets in *tiles* of bounded size, with one matrix product per tile. Only
   this stage is quadratic, in the number of highly similar sets that have not been merged yet.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    count,
    explode,
    expr,
    size,
    struct,
)

from marketweave.algorithms.components import component_roots
from marketweave.operators.joins import spread_join
from marketweave.storage.scratch import materialize_with_metrics, written

# Target shingle count per side of a tile. A fixed overhead per set also bounds the number of sets.
BLOCK_SHINGLES = 1 << 18
_SET_OVERHEAD = 256

_PRODUCT_COLUMNS = 2048


def _find_components(links: DataFrame) -> DataFrame:
    """Return ``(node, group)`` for each endpoint of edges ``(a, b)``.

    ``group`` is the root node of the connected component.
    """
    edges, metrics = materialize_with_metrics(
        links.selectExpr("string(a) AS a", "string(b) AS b"), written, rows=count("*")
    )
    roots = component_roots(edges, at_most=metrics["rows"])
    return roots.selectExpr("bigint(id) AS node", "bigint(root) AS `group`")


def _drop_singleton_buckets(members: DataFrame) -> DataFrame:
    """Drop singleton buckets and add ``company``, the total size of a node's remaining buckets."""
    bucket_sizes = written(members.groupBy("bucket").count().filter("count > 1"))
    total_bucket_size = F.sum("count").over(Window.partitionBy("node"))
    candidates = spread_join(members, bucket_sizes, ["bucket"])
    return written(
        candidates.select("bucket", "node", total_bucket_size.alias("company"))
    )


def _followers(members: DataFrame) -> DataFrame:
    """Return non-pivot members with their bucket's ``pivot``, chosen by highest ``company``."""
    pivot_node = F.max(struct("company", "node"))["node"]
    pivots = members.groupBy("bucket").agg(pivot_node.alias("pivot"))
    return written(
        spread_join(members.drop("company"), pivots, ["bucket"]).filter("node != pivot")
    )


def _find_pivot_edges(
    non_pivots: DataFrame, sets: DataFrame, percent: int
) -> DataFrame:
    pairs = non_pivots.select("node", "pivot").distinct()
    pivots = sets.selectExpr("node AS pivot", "shingles AS pivot_shingles")
    joined = spread_join(pairs.join(sets, "node"), pivots, ["pivot"], census=non_pivots)
    intersection_size = size(array_intersect("shingles", "pivot_shingles")).cast("long")
    total_size = size("shingles").cast("long") + size("pivot_shingles")
    similar_pairs = joined.filter(
        (100 + percent) * intersection_size >= percent * total_size
    )
    return similar_pairs.selectExpr("node AS a", "pivot AS b")


def _find_unresolved_members(members: DataFrame) -> DataFrame:
    """Return members of buckets that span multiple groups, with the bucket's smallest node id."""
    mixed_buckets = (
        members.groupBy("bucket")
        .agg(
            F.min("node").alias("first_node"),
            (F.min("group") < F.max("group")).alias("mixed"),
        )
        .filter("mixed")
    )
    return spread_join(members, mixed_buckets.drop("mixed"), ["bucket"])


def _prune_by_overlap(sets: DataFrame, percent: int) -> DataFrame:
    """Keep sets whose group shares enough shingles with other groups to reach the threshold."""
    group_shingles = sets.select(
        "group", explode("shingles").alias("shingle")
    ).distinct()
    exclusive_shingles = (
        group_shingles.groupBy("shingle")
        .agg(F.min("group").alias("group"), count("*").alias("holders"))
        .filter("holders = 1")
    )
    shared_counts = (
        group_shingles.selectExpr("`group`", "1 AS change")
        .unionByName(exclusive_shingles.selectExpr("`group`", "-1 AS change"))
        .groupBy("group")
        .agg(F.sum("change").alias("public"))
    )
    can_match = 100 * col("public") >= percent * size("shingles").cast("long")
    return spread_join(sets, shared_counts, ["group"]).filter(can_match).drop("public")


def _tiles(sets: DataFrame, block_shingles: int) -> DataFrame:
    """Assign each set to a ``block`` and replicate it to every tile ``(low, high)`` of that block.

    Tiles are built per ``circle``, a connected component of unresolved candidates. Its largest
    group by weight fills the first blocks, which need not be compared with each other.
    """
    weight = F.sum(size("shingles").cast("long") + _SET_OVERHEAD)
    block_plans = (
        sets.groupBy("circle", "group")
        .agg(weight.alias("weight"))
        .groupBy("circle")
        .agg(
            F.max(struct("weight", "group")).alias("core"),
            F.sum("weight").alias("weight"),
        )
        .selectExpr(
            "circle",
            "core.`group` AS core",
            f"ceil(core.weight / {block_shingles}) AS inner_blocks",
            f"ceil((weight - core.weight) / {block_shingles}) AS outer_blocks",
        )
    )
    block_sql = """CASE WHEN `group` = core THEN pmod(xxhash64(node), inner_blocks)
               ELSE inner_blocks + pmod(xxhash64(node), outer_blocks) END"""
    partners_sql = (
        "sequence(if(`group` = core, inner_blocks, 0), inner_blocks + outer_blocks - 1)"
    )
    return (
        spread_join(sets, block_plans, ["circle"])
        .withColumns({"block": expr(block_sql), "partner": explode(expr(partners_sql))})
        .selectExpr(
            "circle",
            "least(block, partner) AS low",
            "greatest(block, partner) AS high",
            "block",
            "`group`",
            "shingles",
        )
    )


def _intersection_sizes(
    sets: pa.ListArray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes between the ``left`` and ``right`` sets."""
    _, shingle_ids, frequencies = np.unique(
        sets.flatten(), return_inverse=True, return_counts=True
    )
    is_shared = frequencies[shingle_ids] > 1
    rows = np.repeat(np.arange(len(sets)), sets.value_lengths())[is_shared]
    panels, columns = np.divmod(
        (np.cumsum(frequencies > 1) - 1)[shingle_ids[is_shared]], _PRODUCT_COLUMNS
    )
    overlaps = np.zeros((len(left), len(right)))
    for panel in range(panels.max(initial=-1) + 1):
        in_panel = panels == panel
        incidence = np.zeros((len(sets), columns[in_panel].max() + 1), np.float32)
        incidence[rows[in_panel], columns[in_panel]] = 1
        overlaps += incidence[left] @ incidence[right].T
    return overlaps


def _build_spanning_forest(
    source: np.ndarray, other: np.ndarray, node_ids: np.ndarray
) -> pa.Table:
    """Reduce edges to a spanning forest that links each non-root node to its root.

    ``source`` and ``other`` hold the edge endpoints as indices into ``node_ids``.
    """
    parent = np.arange(len(node_ids))
    while (is_unmerged := source != other).any():
        source = source[is_unmerged]
        other = other[is_unmerged]
        np.minimum.at(parent, np.maximum(source, other), np.minimum(source, other))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        source, other = parent[source], parent[other]
    return pa.table({"a": node_ids, "b": node_ids[parent]}).filter(
        node_ids != node_ids[parent]
    )


def _find_tile_edges(tiles: DataFrame, percent: int) -> DataFrame:
    def compare_tile(tile: pa.Table) -> pa.Table:
        sets = tile["shingles"].combine_chunks()
        blocks = tile["block"].to_numpy()
        left, right = (
            np.flatnonzero(blocks == tile[side].to_numpy()) for side in ("low", "high")
        )
        sizes = sets.value_lengths().to_numpy().astype(np.int64)
        overlaps = _intersection_sizes(sets, left, right)
        is_similar = (100 + percent) * overlaps >= percent * np.add.outer(
            sizes[left], sizes[right]
        )
        group_ids, group_indices = np.unique(tile["group"], return_inverse=True)
        rows, columns = np.nonzero(is_similar)
        return _build_spanning_forest(
            group_indices[left][rows], group_indices[right][columns], group_ids
        )

    return tiles.groupBy("circle", "low", "high").applyInArrow(
        compare_tile, "a long, b long"
    )


def cluster_similar_nodes(
    members: DataFrame,
    get_shingles: Callable[[DataFrame], DataFrame],
    percent: int,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Cluster ``(bucket, node)`` rows and return ``(node, group)`` for every linked node.

    Two nodes are linked if they share a bucket and their sets have a Jaccard similarity of at least
    ``percent``. ``get_shingles`` maps a DataFrame of nodes to ``(node, shingles)``. It is called
    once, with only the nodes that share a bucket.
    """
    candidates = _drop_singleton_buckets(members)
    sets = written(get_shingles(candidates.select("node").distinct()))
    non_pivots = _followers(candidates)
    groups = _find_components(_find_pivot_edges(non_pivots, sets, percent))

    grouped = non_pivots.join(groups, "node", "left").select(
        "bucket", "node", coalesce("group", "node").alias("group")
    )
    unresolved = written(_find_unresolved_members(written(grouped)).drop("first_node"))
    unresolved_sets = written(
        sets.join(unresolved.select("node", "group").distinct(), "node")
    )
    remaining_sets = written(_prune_by_overlap(unresolved_sets, percent))
    if remaining_sets.isEmpty():
        return groups

    remaining_members = _find_unresolved_members(
        written(unresolved.join(remaining_sets, "node", "left_semi"))
    )
    components = _find_components(
        remaining_members.selectExpr("node AS a", "first_node AS b").distinct()
    )
    component_sets = written(
        remaining_sets.join(components.toDF("node", "circle"), "node")
    )
    tile_edges = _find_tile_edges(_tiles(component_sets, block_shingles), percent)
    return _find_components(tile_edges.unionByName(groups.toDF("a", "b")))
