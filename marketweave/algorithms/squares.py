"""Count 4-cycles (butterflies) in the user-product graph by vertex priority (Wang et al., 2019).

Each cycle is found once, from its highest-degree vertex, ``top``. Wedges (two-edge paths) run from
``top`` through ``middle`` to ``far``, both ranked below ``top``, so the work per edge is bounded by
its smaller endpoint degree. This limits skew: a high-degree vertex, such as a crawler or a popular
product, is never the middle of a wedge between its many lower-ranked neighbours.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, greatest, least

from marketweave.functions.measures import all_not_null, sum_columns
from marketweave.model import PRODUCT, USER
from marketweave.operators.demand import USER_PRODUCT_KEY
from marketweave.operators.joins import spread_join
from marketweave.operators.lists import explode_and_repartition
from marketweave.operators.ranking import with_global_rank
from marketweave.session import choose_partition_count
from marketweave.storage.scratch import materialize_with_metrics, written

# Adjacency lists longer than this are split across multiple rows.
NEIGHBOURS_PER_LIST = 4_096


def _rank_edges(links: DataFrame, vertices: DataFrame) -> DataFrame:
    """Return candidate 4-cycle edges as the rank and degree of endpoints ``top`` and ``middle``."""
    ranked_edges = links
    for vertex_type, column in ((USER, "user_id"), (PRODUCT, "product_id")):
        ranks = vertices.filter(f"type = '{vertex_type}' AND links > 1").selectExpr(
            f"id AS {column}", f"struct(rank, links) AS {column}_end"
        )
        ranked_edges = spread_join(ranked_edges, ranks, [column], census=links).drop(
            column
        )
    return ranked_edges.select(
        greatest(*ranked_edges.columns).alias("high"),
        least(*ranked_edges.columns).alias("low"),
    ).selectExpr(
        "high.rank AS top", "high.links AS top_links", "low.rank AS middle", "low.links"
    )


def _enumerate_wedges(links: DataFrame, vertices: DataFrame) -> DataFrame:
    """Return every wedge ``(top, middle, far)`` in which ``top`` has the highest rank.

    Wedges are shuffled as arrays of ``far`` vertices. Wedges with the same endpoints have the
    same ``share`` value.
    """
    ranked_edges, metrics = materialize_with_metrics(
        _rank_edges(links, vertices), written, links=count("*"), paths=F.sum("links")
    )
    both_directions = (
        "stack(2, middle, links, top, top, top_links, middle) AS (middle, n, far)"
    )
    adjacency_lists = (
        ranked_edges.selectExpr(both_directions)
        .selectExpr(
            "middle", "far", f"pmod(hash(far), ceil(n / {NEIGHBOURS_PER_LIST})) AS page"
        )
        .repartition(
            choose_partition_count(links.sparkSession, 2 * metrics["links"]),
            "middle",
            "page",
        )
        .groupBy("middle", "page")
        .agg(collect_list("far").alias("neighbours"))
    )
    wedge_lists = (
        spread_join(ranked_edges, written(adjacency_lists), ["middle"])
        .selectExpr(
            "top", "top_links", "middle", "filter(neighbours, far -> far < top) AS far"
        )
        .selectExpr("top", "top_links", "middle", "arrays_zip(far) AS items")
    )
    return explode_and_repartition(
        wedge_lists, "top", col("top_links"), metrics["paths"] or 0
    )


def count_four_cycles(events: DataFrame) -> DataFrame:
    """Return the degree (``links``) and 4-cycle count (``squares``) of each user and product.

    Rows are keyed by ``type`` and ``id``. Vertices without edges are omitted.
    """
    edges = written(
        events.filter(all_not_null(*USER_PRODUCT_KEY))
        .select(*USER_PRODUCT_KEY)
        .distinct()
    )
    endpoints = edges.selectExpr(
        f"stack(2, '{USER}', user_id, '{PRODUCT}', product_id) AS (type, id)"
    )
    degrees = written(endpoints.groupBy("type", "id").agg(count("*").alias("links")))
    vertices = with_global_rank(degrees, ["links", "type", "id"])

    # Any two wedges with the same endpoints form a 4-cycle. Endpoints count it once per wedge,
    # so double the middle vertex's count to match and halve the totals at the end.
    cycles_per_wedge = count("*").over(Window.partitionBy("far", "top", "share")) - 1
    doubled_counts = (
        _enumerate_wedges(edges, vertices)
        .withColumn("closed", cycles_per_wedge)
        .filter("closed > 0")
        .selectExpr(
            "stack(3, top, closed, far, closed, middle, 2 * closed) AS (rank, halves)"
        )
        .groupBy("rank")
        .agg(*sum_columns("halves"))
    )
    return vertices.join(doubled_counts, "rank", "left").selectExpr(
        "type", "id", "links", "coalesce(halves DIV 2, 0) AS squares"
    )
