"""Link analysis algorithms: PageRank, personalized PageRank and HITS."""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, desc, expr, lit

from marketweave.algorithms.blocks import Block, BlockAdjacencyMatrix, BlockVisitor
from marketweave.algorithms.links import UndirectedGraph, open_graph
from marketweave.functions.measures import all_not_null
from marketweave.model import PRODUCT, USER
from marketweave.session import bind_to_session
from marketweave.storage.scratch import checkpointed, materialize_with_metrics

DAMPING = 0.85

_STEPS_PER_CHECKPOINT = 4
_MAX_BROADCAST_IDS = 1_000_000


def _chebyshev_weights(damping: float) -> Iterator[float]:
    """Yield Chebyshev acceleration weights for real eigenvalues in ``[-damping, damping]``.

    A damped random walk on an undirected graph meets this condition. At a damping of 0.85, each
    accelerated step scales the error by 0.56 instead of 0.85 (Golub and Varga, 1961), so
    convergence takes fewer than a third as many iterations.
    """
    yield 1.0
    weight = 2.0
    while True:
        weight = 1 / (1 - damping**2 * weight / 4)
        yield round(weight, 2)


def _solve_pagerank(
    graph: UndirectedGraph,
    personalization: Column,
    damping: float,
    error_bound: str,
    tolerance: float,
) -> DataFrame:
    """Solve ``score = (1 - damping) * personalization + damping * inflow`` iteratively.

    Returns ``(id, links, score)``. ``error_bound`` is a SQL aggregate over the per-block residual
    metrics. Iteration stops once it guarantees ``tolerance``, not after a fixed number of steps.
    """
    if not (0 <= damping < 1 and tolerance > 0):
        raise ValueError(
            "damping must be at least 0 and below 1, and tolerance above 0"
        )
    matrix = BlockAdjacencyMatrix(
        graph, "links", personalization.alias("start"), compact=True
    )

    def send_contributions(block: Block) -> tuple[Block, list[np.ndarray]]:
        degrees = block["links"]
        initial_scores = block["start"]
        estimate = block.get("guess", initial_scores)
        prev_estimate = block.get("earlier", initial_scores)
        return {"guess": estimate, "earlier": prev_estimate}, [
            estimate / np.maximum(degrees, 1)
        ]

    def extract_scores(block: Block) -> Block:
        return {
            "id": block["id"],
            "links": block["links"],
            "score": np.maximum(block["score"], 0),
        }

    vertices = checkpointed(matrix.load(graph.vertices.select("id", "links")))
    messages = matrix.step(vertices, send_contributions)
    for step, weight in enumerate(_chebyshev_weights(damping), start=1):
        check_convergence = step % _STEPS_PER_CHECKPOINT == 0
        messages = matrix.step(
            messages, _make_pagerank_step(damping, weight, check_convergence)
        )
        if check_convergence:
            messages, metrics = materialize_with_metrics(
                messages, error=expr(error_bound)
            )
            if (metrics["error"] or 0) * damping / (1 - damping) <= tolerance:
                break
            messages = matrix.step(messages, send_contributions)
    return matrix.unload(
        messages.union(vertices),
        extract_scores,
        "id bigint, links bigint, score double",
    )


def _make_pagerank_step(
    damping: float, weight: float, check_convergence: bool
) -> BlockVisitor:
    """Build a visitor for one accelerated PageRank iteration.

    With ``check_convergence``, each block records residual metrics instead of sending messages.
    """

    def visit(block: Block) -> tuple[Block, list[np.ndarray]]:
        degrees = block["links"]
        personalization = block["start"]
        prev_estimate = block["earlier"]
        score = personalization * (1 - damping) + block["inflow"](0) * damping
        estimate = prev_estimate + weight * (score - prev_estimate)
        state = {"guess": estimate, "earlier": block["guess"]}
        if not check_convergence:
            return state, [estimate / np.maximum(degrees, 1)]
        residual = np.where(degrees > 0, np.abs(score - block["guess"]), 0)
        metrics = {
            "residual": residual.sum(),
            "residual_per_link": (residual / np.maximum(degrees, 1)).max(),
            "links_per_score": (degrees / np.maximum(score, 1 - damping)).max(),
        }
        return state | metrics | {"score": score}, []

    return visit


def compute_pagerank(
    graph: UndirectedGraph, damping: float = DAMPING, tolerance: float = 0.001
) -> DataFrame:
    """Return each vertex's degree (``links``) and PageRank ``score`` to a relative ``tolerance``.

    The walk's stationary distribution is proportional to degree, so a residual of at most ``r``
    per edge bounds each vertex's error by ``r * links * damping / (1 - damping)``.
    """
    error_bound = "max(notes.residual_per_link) * max(notes.links_per_score)"
    return graph.by_name(
        _solve_pagerank(
            graph, lit(1.0), damping, error_bound, tolerance / (1 + tolerance)
        )
    )


def compute_personalized_pagerank(
    graph: UndirectedGraph,
    source: str,
    damping: float = DAMPING,
    tolerance: float = 0.001,
) -> DataFrame:
    """Compute PageRank with restarts at ``source``, with an L1 error below ``tolerance``."""
    personalization = (col("id") == graph.vertex(source).first()["id"]).cast("double")
    return graph.by_name(
        _solve_pagerank(
            graph, personalization, damping, "sum(notes.residual)", tolerance
        )
    )


def _get_neighbours(graph: UndirectedGraph, vertices: DataFrame) -> DataFrame:
    """Return distinct neighbour ids, broadcasting small vertex sets to avoid shuffling edges."""
    senders, metrics = materialize_with_metrics(
        vertices.selectExpr("id AS sender"), rows=count("*")
    )
    directed_edges = graph.links.selectExpr("stack(2, a, b, b, a) AS (sender, id)")
    if metrics["rows"] <= _MAX_BROADCAST_IDS:
        neighbours = directed_edges.join(broadcast(senders), "sender", "left_semi")
    else:
        neighbours = graph.scatter(senders.toDF("id"))
    return neighbours.select("id").distinct()


def score_seller_prospects(graph: UndirectedGraph, events: DataFrame) -> DataFrame:
    """Score each user by personalized PageRank from the highest-degree seller.

    ``known`` flags users who already share a product with that seller; the rest are prospects.
    """

    def select_distinct(column: str, alias: str) -> DataFrame:
        return (
            events.filter(all_not_null(column))
            .select(col(column).alias(alias))
            .distinct()
        )

    sellers = graph.vertices.join(
        select_distinct("seller_id", "name"), "name", "left_semi"
    )
    top_seller = sellers.filter("links > 0").orderBy(desc("links"), "name").first()
    if top_seller is None:
        return events.selectExpr("user_id", "false AS known", "0D AS score").limit(0)
    products = _get_neighbours(graph, graph.vertex(top_seller["name"]))
    known = graph.by_name(
        _get_neighbours(graph, products).withColumn("known", lit(True))
    )
    return checkpointed(
        compute_personalized_pagerank(graph, top_seller["name"])
        .join(select_distinct("user_id", "id"), "id", "left_semi")
        .join(known, "id", "left")
        .selectExpr("id AS user_id", "known IS NOT NULL AS known", "score")
    )


def compute_hits(events: DataFrame, iterations: int = 10) -> DataFrame:
    """Compute Kleinberg's HITS scores for users and products, each normalized to a maximum of 1.

    Scaling commutes with summation, so scores are normalized only at checkpoints.
    """
    if iterations < 1:
        raise ValueError("at least one iteration is needed")
    id_columns = {USER: "user_id", PRODUCT: "product_id"}
    endpoint_exprs = [
        f"'{vertex_type}:' || {column}" for vertex_type, column in id_columns.items()
    ]
    edges = (
        events.filter(all_not_null(*id_columns.values()))
        .selectExpr(*endpoint_exprs)
        .toDF("a", "b")
        .distinct()
    )
    with open_graph(edges) as graph:
        users = graph.vertices.filter(col("name").startswith(f"{USER}:"))
        scores = users.selectExpr("id", "1D AS score")
        for steps_left in reversed(range(2 * iterations)):
            prev_scores = scores
            scores = (
                graph.scatter(scores).groupBy("id").agg(expr("sum(score) AS score"))
            )
            if steps_left == 0 or steps_left % _STEPS_PER_CHECKPOINT == 1:
                scores, metrics = materialize_with_metrics(scores, score=F.max("score"))
                scores = scores.withColumn(
                    "score", col("score") / lit(metrics["score"])
                )
    all_scores = graph.by_name(scores.unionByName(prev_scores))
    return bind_to_session(all_scores, events.sparkSession).selectExpr(
        "substring_index(id, ':', 1) AS type", "split(id, ':', 2)[1] AS id", "score"
    )
