"""Flatten state documents into rows and check their internal consistency."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    every,
    expr,
    lit,
    when,
)

from marketweave.model import INTERACTIONS_COUNTER, OFFER, VERTEX_COUNTERS
from marketweave.sources.states import parse_readable_states


def union_sections(**sections: DataFrame) -> DataFrame:
    """Union DataFrames by name, tagging each with its ``section``. Missing columns are null."""
    tagged_dfs = (df.withColumn("section", lit(name)) for name, df in sections.items())
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged_dfs
    )


def explode_states(polls: DataFrame, key: str = "poll_id") -> DataFrame:
    """Explode each readable document into one row per entry, with the columns of its ``section``.

    All three sections come from a single parse. ``entry_no`` is the 1-based array position.
    """
    entries = parse_readable_states(polls).selectExpr(
        key,
        """inline(concat(
            array(named_struct(
                'section', 'stats', 'entry_no', 1, 'stats', stats, 'vertex', NULL, 'edge', NULL)),
            transform(coalesce(vertices, array()), (vertex, place) -> named_struct(
                'section', 'vertices', 'entry_no', place + 1,
                'stats', NULL, 'vertex', vertex, 'edge', NULL)),
            transform(coalesce(edges, array()), (edge, place) -> named_struct(
                'section', 'edges', 'entry_no', place + 1,
                'stats', NULL, 'vertex', NULL, 'edge', edge))))""",
    )
    flattened = entries.select(
        key, "section", "entry_no", "stats.*", "vertex.*", "edge.*"
    )
    column_renames = {"timestamp": "stats_time", "in": "in_degree", "out": "out_degree"}
    return flattened.withColumnsRenamed(column_renames)


def audit_states(polls: DataFrame) -> DataFrame:
    """Report ``dangling_edges``, ``wrong_degrees`` and ``stats_agree`` per readable document.

    Vertices and edge endpoints are partitioned by id, so the cost is linear in document size.
    """
    vertex_refs = (
        parse_readable_states(polls)
        .withColumns({name: coalesce(name, array()) for name in ("vertices", "edges")})
        .withColumn("stats_agree", _stats_match_entries())
        .select("poll_id", "stats_agree", _explode_vertex_ids())
    )
    id_window = Window.partitionBy("poll_id", "id")
    has_id = col("id").isNotNull()
    in_degree = count_if(has_id & col("ends_here")).over(id_window)
    out_degree = count_if(has_id & ~col("ends_here")).over(id_window)
    validated = vertex_refs.withColumns(
        {
            "lacks_vertex": has_id & (count("stored").over(id_window) == 0),
            "miscounted": col("stored")
            != array(in_degree, out_degree, in_degree + out_degree),
        }
    )
    return validated.groupBy("poll_id").agg(
        count_distinct(when(col("lacks_vertex"), col("edge_no"))).alias(
            "dangling_edges"
        ),
        count_if("miscounted").alias("wrong_degrees"),
        every("stats_agree").alias("stats_agree"),
    )


def _stats_match_entries() -> Column:
    """Check that every counter in a document matches its vertex and edge arrays."""
    action_edges = f"filter(edges, edge -> NOT edge.relationship <=> '{OFFER}')"
    entries_by_counter = {INTERACTIONS_COUNTER: action_edges} | {
        counter: f"filter(vertices, vertex -> vertex.type = '{vertex_type}')"
        for vertex_type, counter in VERTEX_COUNTERS.items()
    }
    checks = [
        f"stats.{counter} <=> size({entries})"
        for counter, entries in entries_by_counter.items()
    ]
    return expr(" AND ".join(checks))


def _explode_vertex_ids() -> Column:
    """Generate one row per vertex entry, with its ``stored`` degrees, and one per edge endpoint."""
    return expr("""inline_outer(concat(
            transform(vertices, vertex -> struct(
                vertex.id AS id, NULL AS edge_no, NULL AS ends_here,
                array(vertex.`in`, vertex.out, vertex.degree) AS stored)),
            transform(edges, (edge, place) -> struct(
                edge.src AS id, place AS edge_no, false AS ends_here, NULL AS stored)),
            transform(edges, (edge, place) -> struct(
                edge.dst AS id, place AS edge_no, true AS ends_here, NULL AS stored))
        ))""")
