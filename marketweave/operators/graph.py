"""Build a directed multigraph of users, sellers and products from events.

A vertex is a distinct ``(id, type, label)``, so a user seen in two cities is two vertices with
one id. Every event is an edge from its user to its product, and every distinct
``(seller, product, price)`` is an offer edge. Degrees are computed per non-null id.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, bool_or, col, count, desc, expr, when

from marketweave.functions.labels import type_label, vertex_label
from marketweave.functions.measures import sum_columns
from marketweave.model import EDGE_KEY, OFFER, PRODUCT, SELLER, USER
from marketweave.operators.ranking import top_k, top_k_per_group

VERTEX_KEY = ("id", "type", "label")
DIRECTED_DEGREES = ("in_degree", "out_degree")


def explode_vertices() -> Column:
    """Generate three ``(type, id, detail)`` rows per event; ``detail`` determines the label."""
    return expr(f"""stack(3,
            '{USER}', user_id, user_city,
            '{SELLER}', seller_id, NULL,
            '{PRODUCT}', product_id, product_cat
        ) AS (type, id, detail)""")


def count_events_by_id(events: DataFrame) -> DataFrame:
    """Count the events referencing each user, seller and product, as ``(type, id, cnt)``."""
    vertex_refs = events.selectExpr(
        f"stack(3, '{USER}', user_id, '{SELLER}', seller_id, '{PRODUCT}', product_id) AS (type, id)"
    )
    return (
        vertex_refs.filter("id IS NOT NULL")
        .groupBy("type", "id")
        .agg(count("*").alias("cnt"))
    )


def explode_edges() -> Column:
    """Generate two ``(src, dst, relationship)`` rows per event: the user's action and the offer."""
    return expr(f"""stack(2,
            user_id, product_id, action_type,
            seller_id, product_id, '{OFFER}'
        ) AS (src, dst, relationship)""")


def mention_label() -> Column:
    """Return the ``label`` column for rows generated by ``explode_vertices``."""
    return vertex_label(col("type"), col("detail")).alias("label")


def vertices(events: DataFrame) -> DataFrame:
    """Build the ``(id, type, label)`` vertex table of users, sellers and products."""
    return (
        events.select(explode_vertices())
        .distinct()
        .select("id", "type", mention_label())
    )


def action_edges(events: DataFrame) -> DataFrame:
    """Build one user-to-product edge per event, with the action type as its relationship."""
    return events.selectExpr(
        "user_id AS src", "product_id AS dst", "action_type AS relationship", "price"
    )


def offer_edges(events: DataFrame) -> DataFrame:
    """Build one seller-to-product edge per distinct offer price."""
    return events.selectExpr(
        "seller_id AS src", "product_id AS dst", f"'{OFFER}' AS relationship", "price"
    ).distinct()


def edges(events: DataFrame) -> DataFrame:
    """Build the ``(src, dst, relationship, price)`` edge table. Only offers are shuffled."""
    return action_edges(events).unionByName(offer_edges(events))


def with_total_degree(df: DataFrame) -> DataFrame:
    """Add ``degree`` as the sum of ``in_degree`` and ``out_degree``."""
    return df.selectExpr("*", "in_degree + out_degree AS degree")


def edge_degrees(edge_table: DataFrame) -> DataFrame:
    """Compute degrees per id from a batch or streaming edge table in a single aggregation."""
    endpoints = edge_table.selectExpr(
        "stack(2, dst, 1, 0, src, 0, 1) AS (id, in_degree, out_degree)"
    )
    degrees_by_id = (
        endpoints.filter("id IS NOT NULL")
        .groupBy("id")
        .agg(*sum_columns(*DIRECTED_DEGREES))
    )
    return with_total_degree(degrees_by_id)


def with_degrees(vertex_table: DataFrame, edge_table: DataFrame) -> DataFrame:
    """Add degrees from ``edge_table`` to ``vertex_table``, using zero for isolated vertices."""
    joined = vertex_table.join(edge_degrees(edge_table), "id", "left")
    return joined.fillna(0, [*DIRECTED_DEGREES, "degree"])


def partial_degrees(events: DataFrame, *max_cols: str) -> DataFrame:
    """Return ``(id, type, label, in_degree, out_degree)`` rows that sum to each id's degrees.

    A single scan and aggregation extracts vertices, counts actions and deduplicates offers
    without building the edge table. Each offer adds to its product's in-degree through a row with
    a null type, which does not represent a vertex. Each row also includes the maximum of every
    column in ``max_cols`` over its source events.
    """
    aggregated = (
        events.selectExpr(
            *max_cols,
            f"""stack(3,
                '{USER}', user_id, user_city, NULL,
                '{SELLER}', seller_id, product_id, price,
                '{PRODUCT}', product_id, product_cat, NULL
            ) AS (type, id, detail, price)""",
        )
        .groupBy("type", "id", "detail", "price")
        .agg(
            count("*").alias("events"), *[F.max(name).alias(name) for name in max_cols]
        )
    )
    contributions = aggregated.select("*", mention_label()).selectExpr(
        *max_cols,
        f"""stack(2,
            id, type, label, if(type = '{PRODUCT}', events, 0L),
                CASE type WHEN '{USER}' THEN events WHEN '{SELLER}' THEN 1L ELSE 0L END,
            if(type = '{SELLER}', detail, NULL), NULL, NULL, 1L, 0L
        ) AS (id, type, label, in_degree, out_degree)""",
    )
    return contributions.filter("type IS NOT NULL OR id IS NOT NULL")


def vertex_degrees(events: DataFrame) -> DataFrame:
    """Build the vertex table with the ``in_degree``, ``out_degree`` and ``degree`` of each id."""
    degrees_by_vertex = (
        partial_degrees(events)
        .groupBy(*VERTEX_KEY)
        .agg(*sum_columns(*DIRECTED_DEGREES))
    )
    id_degree_exprs = [
        f"if(id IS NULL, 0L, sum({name}) OVER (PARTITION BY id)) AS {name}"
        for name in DIRECTED_DEGREES
    ]
    return with_total_degree(
        degrees_by_vertex.selectExpr(*VERTEX_KEY, *id_degree_exprs).filter(
            "type IS NOT NULL"
        )
    )


def top_vertices_by_degree(degrees: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` vertices by degree, with their dashboard type labels."""
    tiebreakers = [asc_nulls_last(name) for name in ("id", "label", "type")]
    return top_k(degrees, k, [desc("degree"), *tiebreakers]).select(
        "rank", "id", type_label(col("type")).alias("type_label"), "label", "degree"
    )


def degree_distribution(events: DataFrame) -> DataFrame:
    """Count ``ids`` per type and degree, with the share of ids at or above that degree."""
    vertex_types = (USER, SELLER, PRODUCT)
    degrees_by_id = (
        partial_degrees(events)
        .filter("id IS NOT NULL")
        .groupBy("id")
        .agg(
            expr("sum(in_degree + out_degree) AS degree"),
            *[
                bool_or(col("type") == vertex_type).alias(vertex_type)
                for vertex_type in vertex_types
            ],
        )
    )
    histogram = (
        degrees_by_id.unpivot("degree", list(vertex_types), "type", "has_type")
        .filter("has_type")
        .groupBy("type", "degree")
        .agg(count("*").alias("ids"))
    )
    # The window stays small: a graph with E edges has fewer than 2 * sqrt(E) distinct degrees.
    type_window = Window.partitionBy("type")
    cumulative_count = F.sum("ids").over(type_window.orderBy(desc("degree")))
    return histogram.withColumn(
        "share_at_least", cumulative_count / F.sum("ids").over(type_window)
    )


def most_active_subgraph(events: DataFrame, k: int = 100) -> DataFrame:
    """Return the edges among the top ``k`` users, sellers and products by event count.

    ``mentions`` is the event count per edge. The ``3 * k`` selected ids are collected into literal
    filters, so the second scan needs no join.
    """
    top_vertices = top_k_per_group(
        count_events_by_id(events), ["type"], k, [desc("cnt"), "id"]
    ).collect()

    def is_in_top_k(id_col: str, vertex_type: str) -> Column:
        return col(id_col).isin(
            [row["id"] for row in top_vertices if row["type"] == vertex_type]
        )

    subgraph_events = events.filter(is_in_top_k("product_id", PRODUCT)).withColumns(
        {
            "user_id": when(is_in_top_k("user_id", USER), col("user_id")),
            "seller_id": when(is_in_top_k("seller_id", SELLER), col("seller_id")),
        }
    )
    edge_events = subgraph_events.select(explode_edges()).filter("src IS NOT NULL")
    return edge_events.groupBy(*EDGE_KEY).agg(count("*").alias("mentions"))
