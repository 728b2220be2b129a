"""Reconstruct what dashboards display from the state documents they polled.

A poll is *usable* if its body is one complete JSON object with at least one vertex. Dashboards
ignore all other polls. Each dashboard's polls are ordered by ``polled_at``, then ``poll_id``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    desc,
    posexplode,
    sort_array,
    struct,
    when,
)

from marketweave.functions.labels import edge_label, node_size, type_label
from marketweave.functions.measures import zero_if_null, all_not_null
from marketweave.model import COUNTERS, EDGE_KEY
from marketweave.operators.ranking import top_k_per_group
from marketweave.operators.timeline import Timeline
from marketweave.sources.states import parse_states, parse_usable_states

POLL_ORDER = ("polled_at", "poll_id")
_BOARD_POLL_TIMELINE = Timeline(["board_id"], "polled_at", ties=["poll_id"])


def get_latest_polls(polls: DataFrame) -> DataFrame:
    """Return the latest poll for each dashboard."""
    return top_k_per_group(
        polls, ["board_id"], 1, [desc(name) for name in POLL_ORDER]
    ).drop("rank")


def summarize_states(documents: DataFrame) -> DataFrame:
    """Replace each ``body`` with its ``status``, timestamp, counters and vertex and edge counts.

    A null body is marked ``absent`` and treated as the empty state. A malformed body is marked
    ``error`` with null values, and does not affect other rows.
    """
    count_exprs = {name: f"stats.{name}" for name in COUNTERS} | {
        "vertex_count": "if(readable, coalesce(array_size(vertices), 0), NULL)",
        "edge_count": "if(readable, coalesce(array_size(edges), 0), NULL)",
    }
    return parse_states(documents).selectExpr(
        *[name for name in documents.columns if name != "body"],
        "CASE WHEN body IS NULL THEN 'absent' WHEN readable THEN 'ok' ELSE 'error' END AS status",
        "stats.timestamp AS stats_time",
        *[
            f"if(body IS NULL, 0L, {expr}) AS {name}"
            for name, expr in count_exprs.items()
        ],
    )


def summarize_latest_states(polls: DataFrame) -> DataFrame:
    """Summarize each dashboard's latest poll without parsing earlier bodies."""
    return summarize_states(
        get_latest_polls(polls).select("board_id", "poll_id", "body")
    )


def displayed_counters(polls: DataFrame) -> DataFrame:
    """Return the counters displayed after each poll and their source poll, ``shown_poll_id``."""
    poll_stats = parse_states(polls, "stats", "vertices").select(
        "board_id",
        *POLL_ORDER,
        when(array_size("vertices") > 0, struct("poll_id", "stats")).alias("shown"),
    )
    return _BOARD_POLL_TIMELINE.filled(poll_stats, "shown").select(
        "poll_id",
        "board_id",
        col("shown.poll_id").alias("shown_poll_id"),
        *[zero_if_null(f"shown.stats.{name}").alias(name) for name in COUNTERS],
    )


def displayed_rankings(polls: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` vertices by degree for each usable poll, without a shuffle.

    Ties are broken by array position.
    """
    entries = F.expr("""transform(vertices, (vertex, place) -> struct(
            coalesce(vertex.degree, 0L) AS degree, -place AS earliness,
            vertex.id AS id, vertex.type AS type))""")
    top_entries = posexplode(F.slice(sort_array(entries, asc=False), 1, k))
    return (
        parse_usable_states(polls)
        .select("poll_id", "board_id", top_entries.alias("place", "entry"))
        .select(
            "poll_id",
            "board_id",
            (col("place") + 1).alias("rank"),
            "entry.id",
            type_label(col("entry.type")).alias("type_label"),
            "entry.degree",
        )
    )


def _deduplicate_entries(
    states: DataFrame, section: str, keys: tuple[str, ...]
) -> DataFrame:
    """Explode the ``section`` array, keeping the last entry for each dashboard and key."""
    entries = states.select("board_id", posexplode(section).alias("place", "entry"))
    flattened = entries.select("board_id", "place", "entry.*")
    return top_k_per_group(flattened, ["board_id", *keys], 1, [desc("place")])


def display_node_columns() -> list[Column | str]:
    """Return the columns needed to render a node from a vertex and its degree."""
    degree = zero_if_null("degree")
    size = node_size(col("type"), degree)
    return [
        "id",
        "type",
        col("label").alias("title"),
        degree.alias("degree"),
        size.alias("size"),
    ]


def display_edge_columns() -> list[Column | str]:
    """Return the columns needed to render an edge."""
    return [
        *EDGE_KEY,
        "price",
        edge_label(col("relationship"), col("price")).alias("label"),
    ]


def display_nodes(states: DataFrame) -> DataFrame:
    """Return one display node per vertex id, given one parsed state per dashboard."""
    vertices = _deduplicate_entries(states, "vertices", ("id",)).filter(
        all_not_null("id")
    )
    return vertices.select("board_id", *display_node_columns())


def display_edges(states: DataFrame) -> DataFrame:
    """Return display edges deduplicated by edge key, given one parsed state per dashboard."""
    return _deduplicate_entries(states, "edges", EDGE_KEY).select(
        "board_id", *display_edge_columns()
    )


def node_changes(polls: DataFrame) -> DataFrame:
    """Return the nodes added, removed or changed since the dashboard's previous usable poll."""
    nodes = parse_usable_states(polls).selectExpr(
        "board_id",
        *POLL_ORDER,
        """transform(vertices, (vertex, place) -> struct(
            vertex.id AS id, place AS place,
            struct(vertex.type AS type, vertex.label AS label,
                coalesce(vertex.degree, 0L) AS degree) AS value)) AS nodes""",
    )
    node_versions = (
        _BOARD_POLL_TIMELINE.with_previous(nodes, "nodes", "nodes_before")
        .filter("NOT nodes <=> nodes_before")
        .selectExpr("*", "stack(2, true, nodes, false, nodes_before) AS (now, side)")
        .selectExpr("board_id", "poll_id", "now", "inline(side)")
        .filter(all_not_null("id"))
        .groupBy("board_id", "poll_id", "id")
        .agg(
            F.expr("max_by(value, if(now, NULL, place)) AS old"),
            F.expr("max_by(value, if(now, place, NULL)) AS new"),
        )
    )
    return node_versions.filter("NOT old <=> new").selectExpr(
        "board_id",
        "poll_id",
        "id",
        "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END"
        " AS change",
        "old.degree AS old_degree",
        "new.degree AS new_degree",
    )
