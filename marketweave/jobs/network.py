"""Network analysis jobs: components, communities, k-cores and centrality."""

from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from marketweave.algorithms import cores, paths, walks
from marketweave.algorithms.communities import detect_communities
from marketweave.algorithms.components import (
    find_connected_components,
    find_components_by_slot,
)
from marketweave.algorithms.links import UndirectedGraph, build_edge_pairs, open_graph
from marketweave.algorithms.squares import count_four_cycles
from marketweave.learning.embeddings import embeddings
from marketweave.session import bind_to_session
from marketweave.sources.tables import read_interactions


def _open_full_graph(
    spark: SparkSession, data_dir: str
) -> AbstractContextManager[UndirectedGraph]:
    return open_graph(build_edge_pairs(read_interactions(spark, data_dir)))


def connected_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the marketplace graph."""
    return find_connected_components(
        build_edge_pairs(read_interactions(spark, data_dir))
    )


def snapshot_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of each five-minute graph snapshot."""
    return find_components_by_slot(read_interactions(spark, data_dir))


def pagerank_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vertex's PageRank, which captures influence beyond direct neighbours."""
    with _open_full_graph(spark, data_dir) as graph:
        return bind_to_session(walks.compute_pagerank(graph), spark)


def seller_prospects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each user's graph proximity to the top seller, to find its likely new customers."""
    with _open_full_graph(spark, data_dir) as graph:
        return bind_to_session(
            walks.score_seller_prospects(graph, read_interactions(spark, data_dir)),
            spark,
        )


def hubs_and_authorities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute HITS hub scores for users and authority scores for products."""
    return walks.compute_hits(read_interactions(spark, data_dir))


def core_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vertex's k-core number, to separate the dense core from the periphery."""
    with _open_full_graph(spark, data_dir) as graph:
        return bind_to_session(cores.compute_core_numbers(graph), spark)


def square_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the 4-cycles (two users, two products) through each vertex, to find dense clusters."""
    return count_four_cycles(read_interactions(spark, data_dir))


def hops_from_top_vertex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vertex's shortest path to the highest-degree vertex."""
    with _open_full_graph(spark, data_dir) as graph:
        return bind_to_session(paths.compute_hops_from_top_vertex(graph), spark)


def betweenness_centrality(
    spark: SparkSession, data_dir: str, pivots: int = paths.DEFAULT_NUM_PIVOTS
) -> DataFrame:
    """Estimate betweenness centrality, to find vertices that bridge parts of the graph."""
    with _open_full_graph(spark, data_dir) as graph:
        return bind_to_session(paths.estimate_betweenness(graph, pivots), spark)


def interest_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of densely connected vertices."""
    with _open_full_graph(spark, data_dir) as graph:
        return bind_to_session(detect_communities(graph), spark)


def vertex_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute embeddings that place vertices with similar neighbourhoods close together."""
    with _open_full_graph(spark, data_dir) as graph:
        return bind_to_session(embeddings(graph), spark)
