"""Jobs that build the full interaction graph and track its changes over time."""

from pyspark.sql import DataFrame, SparkSession

from marketweave.jobs.support import resolve_output_folder
from marketweave.operators import dashboards, graph, history
from marketweave.operators.activity import max_event_time
from marketweave.sources.tables import read_interactions
from marketweave.storage.table import publish


def graph_edges(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the edge table, with one edge per user action and per distinct seller offer."""
    edges = graph.edges(read_interactions(spark, data_dir))
    return publish(edges, resolve_output_folder(spark, output))


def graph_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labelled user, seller and product vertices without computing degrees."""
    return graph.vertices(read_interactions(spark, data_dir))


def vertex_degrees(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the labelled vertex table, with degrees computed per vertex ID."""
    vertices = graph.vertex_degrees(read_interactions(spark, data_dir))
    return publish(vertices, resolve_output_folder(spark, output))


def top_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five vertices ranked by degree."""
    return graph.top_vertices_by_degree(
        graph.vertex_degrees(read_interactions(spark, data_dir))
    )


def degree_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the degree distribution of each vertex type and how heavy-tailed it is."""
    return graph.degree_distribution(read_interactions(spark, data_dir))


def display_subgraph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the subgraph of the 100 most active IDs of each type, for visualisation."""
    return graph.most_active_subgraph(read_interactions(spark, data_dir))


def latest_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ID's latest type and label, and count how many it has had."""
    return history.latest_vertices(read_interactions(spark, data_dir))


def latest_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate parallel edges, keeping the latest price."""
    return history.latest_edges(read_interactions(spark, data_dir))


def node_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return display nodes for the full history: one per ID, with its title and size."""
    nodes = history.latest_vertex_degrees(read_interactions(spark, data_dir))
    return nodes.select(*dashboards.display_node_columns())


def edge_captions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return display edges for the full history: one per relationship, with its caption."""
    return latest_edges(spark, data_dir).select(*dashboards.display_edge_columns())


def vertex_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the last two days' graphs for added vertices, removed vertices and degree changes."""
    events = read_interactions(spark, data_dir)
    return history.degree_changes(events, max_event_time(events))


def snapshot_diff_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a changelog of edges between consecutive five-minute graph snapshots."""
    return history.edge_changes(read_interactions(spark, data_dir))


def edge_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each edge's validity intervals in the rolling graph, for point-in-time lookups."""
    return history.edge_lifetimes(read_interactions(spark, data_dir))


def live_graph_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rolling graph's edges at each minute, to estimate dashboard rendering load."""
    return history.live_edge_counts(edge_lifetimes(spark, data_dir))
