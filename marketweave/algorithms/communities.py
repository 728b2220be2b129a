"""Community detection using a parallel variant of the Louvain method (Blondel et al., 2008).

Two phases alternate: each community merges into the neighbouring one with the highest modularity
gain, then each vertex is reassigned by the same criterion. Both phases only follow edges, so a
community never spans two components. All ties are broken by id, so the result is deterministic.
"""

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from marketweave.algorithms.blocks import Block, BlockAdjacencyMatrix
from marketweave.algorithms.components import label_groups
from marketweave.algorithms.links import UndirectedGraph
from marketweave.functions.measures import sum_columns
from marketweave.operators.joins import spread_join
from marketweave.operators.ranking import with_global_rank, top_k_per_group
from marketweave.storage.scratch import materialize_with_metrics, written


def detect_communities(graph: UndirectedGraph, min_gain: float = 0.01) -> DataFrame:
    """Return each vertex's ``community``, labelled with the smallest id among its members.

    Iteration stops after the first merge phase that improves modularity by ``min_gain`` or less.
    It always terminates, because merges reduce the community count and moves never increase it.
    """
    total_degree = max(1, 2 * graph.link_count)
    matrix = BlockAdjacencyMatrix(graph)
    # Ranks break ties the same way as ids, but take less than half the bytes.
    members = with_global_rank(graph.vertices.drop("name"), ["id"]).withColumnRenamed(
        "rank", "community"
    )
    while True:
        merges, metrics = materialize_with_metrics(
            _find_best_merges(matrix, members, total_degree),
            written,
            gain=F.sum("gain"),
        )
        members = written(_apply_merges(members, merges))
        if 2 * (metrics["gain"] or 0) / total_degree <= min_gain:
            break
        members = written(_reassign_vertices(matrix, members, total_degree))
    named_members = written(graph.by_name(members))
    return label_groups(named_members, "community").selectExpr(
        "id", "name AS community"
    )


def _map_community_edges(
    matrix: BlockAdjacencyMatrix,
    members: DataFrame,
    group_col: str,
    map_fn: Callable[[Block, Block], Block],
    schema: str,
) -> DataFrame:
    """Apply ``map_fn`` to each block's vertex groups and their edge counts per community.

    A block's vertices are grouped by ``group_col``. Each group has its total degree (``links``),
    its ``community`` and that community's total degree (``volume``). Edge counts (``ties``) are
    sorted by group index (``at``) and ``target`` community, and include the ``target_volume``.
    Every group has an entry for its own community, even if the count is 0.
    """

    def send_labels(block: Block) -> tuple[Block, list[np.ndarray]]:
        state = {
            name: block[name] for name in (group_col, "links", "community", "volume")
        }
        return state, [block["community"], block["volume"]]

    def count_edges(block: Block) -> tuple[Block, list[np.ndarray]]:
        _, first_idx, codes = np.unique(
            block[group_col], return_index=True, return_inverse=True
        )
        groups = {
            name: block[name][first_idx] for name in (group_col, "community", "volume")
        }
        groups["links"] = np.bincount(codes, block["links"]).astype(np.int64)
        self_entries = (
            first_idx,
            np.zeros_like(first_idx),
            groups["community"],
            groups["volume"],
        )
        idx, counts, target, volume = map(
            np.concatenate, zip(self_entries, *block["tallies"]())
        )
        stride = target.max() + 1
        keys = codes[idx] * stride + target
        order = keys.argsort()
        starts = np.flatnonzero(np.diff(keys[order], prepend=-1))
        idx, target = np.divmod(keys[order[starts]], stride)
        counts = np.add.reduceat(counts[order], starts)
        volume = volume[order[starts]]
        edge_counts = {
            "at": idx,
            "target": target,
            "target_volume": volume,
            "ties": counts,
        }
        return map_fn(groups, edge_counts), []

    volumes = written(members.groupBy("community").agg(F.sum("links").alias("volume")))
    messages = matrix.load(spread_join(members, volumes, ["community"]))
    return matrix.rows(
        matrix.step(matrix.step(messages, send_labels, tally=True), count_edges), schema
    )


def _find_best_merges(
    matrix: BlockAdjacencyMatrix, members: DataFrame, total_degree: int
) -> DataFrame:
    """Return each community's best merge as ``(community, target, gain)``.

    Only the smaller community moves, which prevents two communities from swapping labels.
    """

    def select_candidates(groups: Block, edges: Block) -> Block:
        idx = edges.pop("at")
        community = groups["community"][idx]
        volume = groups["volume"][idx]
        is_external = edges["target"] != community
        gain = np.where(
            is_external,
            edges["ties"] - volume / total_degree * edges["target_volume"],
            -np.inf,
        )
        max_gain = np.maximum.reduceat(gain, np.flatnonzero(np.diff(idx, prepend=-1)))
        # Edge counts are complete for a community within one block, so keep only its best targets.
        is_candidate = is_external & (
            (groups["links"][idx] < volume) | (gain == max_gain[idx])
        )
        columns = {"community": community, "volume": volume} | edges
        return {name: values[is_candidate] for name, values in columns.items()}

    schema = "community bigint, volume bigint, target bigint, target_volume bigint, ties bigint"
    gains = (
        _map_community_edges(matrix, members, "community", select_candidates, schema)
        .groupBy("community", "volume", "target", "target_volume")
        .agg(*sum_columns("ties"))
        .selectExpr("*", f"ties - volume / {total_degree} * target_volume AS gain")
        .filter("gain > 0")
    )
    return (
        top_k_per_group(gains, ["community"], 1, [desc("gain"), "target"])
        .filter(
            "target_volume > volume OR (target_volume = volume AND target < community)"
        )
        .select("community", "target", "gain")
    )


def _apply_merges(members: DataFrame, merges: DataFrame) -> DataFrame:
    """Merge communities into their targets, following one more hop if the target also merges."""
    next_hops = merges.selectExpr("community AS target", "target AS onward")
    final_targets = spread_join(merges, next_hops, ["target"], "left").selectExpr(
        "community", "coalesce(onward, target) AS goal"
    )
    return spread_join(
        members, written(final_targets), ["community"], "left"
    ).selectExpr("id", "links", "coalesce(goal, community) AS community")


def _reassign_vertices(
    matrix: BlockAdjacencyMatrix, members: DataFrame, total_degree: int
) -> DataFrame:
    """Assign each vertex to the current or neighbouring community with the best modularity gain."""

    def select_community(vertices: Block, edges: Block) -> Block:
        idx, target = edges["at"], edges["target"]
        degree = vertices["links"][idx]
        is_current = target == vertices["community"][idx]
        gain = edges["ties"] - degree / total_degree * (
            edges["target_volume"] - degree * is_current
        )
        starts = np.flatnonzero(np.diff(idx, prepend=-1))
        is_best = gain == np.maximum.reduceat(gain, starts)[idx]
        best_target = np.minimum.reduceat(
            np.where(is_best, target, target.max()), starts
        )
        community = np.where(is_best[is_current], vertices["community"], best_target)
        return {
            "id": vertices["id"],
            "links": vertices["links"],
            "community": community,
        }

    return _map_community_edges(
        matrix,
        members,
        "id",
        select_community,
        "id bigint, links bigint, community bigint",
    )
