"""Product recommendations from item-to-item co-occurrence (Deshpande and Karypis, 2004).

Each product that a user has touched votes for its closest products with the share of its
audience that also touched them. The work is linear in the touches: no user is scored against the
whole catalog.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, when

from marketweave.functions.measures import is_action, all_not_null
from marketweave.model import INTENT, PURCHASE
from marketweave.operators.demand import USER_PRODUCT_KEY
from marketweave.operators.joins import spread_join
from marketweave.operators.lists import LISTS_PER_SHARE, explode_and_repartition
from marketweave.operators.overlap import most_shared
from marketweave.operators.ranking import with_global_rank, top_k_per_group
from marketweave.storage.scratch import written

NEIGHBOURS = 10

# How much more an intent and a purchase say about a user's taste than any other action.
INTENT_WEIGHT = 1.5
PURCHASE_WEIGHT = 2.0

_RANKS_PER_PAGE = 4_096


def recommend(events: DataFrame, k: int = 10) -> DataFrame:
    """Per user, the best ``k`` products that they have not touched, with ``rank`` and ``score``.

    Personal suggestions score above zero. Where they are too few, the most popular other
    products follow, with scores below zero.
    """
    weight = F.max(
        when(is_action(PURCHASE), PURCHASE_WEIGHT)
        .when(is_action(INTENT), INTENT_WEIGHT)
        .otherwise(1.0)
    )
    touches = written(
        events.filter(all_not_null(*USER_PRODUCT_KEY))
        .groupBy(*USER_PRODUCT_KEY)
        .agg(weight.alias("weight"))
    )
    audiences = written(touches.groupBy("product_id").agg(count("*").alias("users")))

    def best(candidates: DataFrame) -> DataFrame:
        return top_k_per_group(
            candidates, ["user_id"], k, [desc("score"), "product_id"]
        )

    personal = written(best(_score_candidates(touches, audiences)).drop("rank"))
    popular = _get_popular_fallbacks(touches, personal, audiences, k).join(
        touches, list(USER_PRODUCT_KEY), "left_anti"
    )
    # No user has more than 2 * k candidates left, so one shuffle serves both steps that follow.
    candidates = personal.unionByName(best(popular).drop("rank")).repartition("user_id")
    ranked = best(
        candidates.groupBy(*USER_PRODUCT_KEY).agg(F.max("score").alias("score"))
    )
    return ranked.select("user_id", "rank", "product_id", "score")


def _score_candidates(touches: DataFrame, audiences: DataFrame) -> DataFrame:
    """Each user's unseen candidates. Votes are summed in whole millionths, so order cannot matter.

    A touched product also casts a null vote for itself, which rules it out without a join.
    """
    closest = written(
        most_shared(touches, "product_id", "user_id", NEIGHBOURS)
        .withColumnRenamed("owner", "product_id")
        .join(audiences, "product_id")
        .groupBy("product_id")
        .agg(expr("collect_list(struct(other, common / users AS share)) AS closest"))
    )
    crawlers = written(
        touches.groupBy("user_id").count().filter(f"count > {LISTS_PER_SHARE}")
    )
    ballot = """array_append(
        transform(coalesce(closest, array()), near -> struct(
            near.other AS product_id, int(ceil(weight * near.share * 1e6)) AS vote)),
        struct(product_id, int(NULL) AS vote))"""
    voters = spread_join(touches, crawlers, ["user_id"], "left")
    ballots = spread_join(
        voters, closest, ["product_id"], "left", census=touches
    ).selectExpr("user_id", "coalesce(count, 1) AS ballots", f"{ballot} AS items")
    return (
        explode_and_repartition(
            ballots, "user_id", col("ballots"), touches.count() * (NEIGHBOURS + 1)
        )
        .groupBy(*USER_PRODUCT_KEY, "share")
        .agg(expr("sum(vote) / 1e6 AS score"), expr("any(vote IS NULL) AS seen"))
        .filter("NOT seen")
        .select(*USER_PRODUCT_KEY, "score")
    )


def _get_popular_fallbacks(
    touches: DataFrame, personal: DataFrame, audiences: DataFrame, k: int
) -> DataFrame:
    """For each user short of suggestions, enough popular products to include ``k`` unseen ones."""
    short = (
        touches.groupBy("user_id")
        .agg((count("*") + k).alias("depth"))
        .join(
            personal.groupBy("user_id").count().filter(f"count = {k}"),
            "user_id",
            "left_anti",
        )
    )
    # A crawler has to look far down the chart, so its ranks are listed page by page in parallel.
    pages = short.selectExpr(
        "*", f"explode(sequence(1L, depth, {_RANKS_PER_PAGE})) AS first"
    )
    ranks = (
        f"explode(sequence(first, least(depth, first + {_RANKS_PER_PAGE - 1}))) AS rank"
    )
    wanted = pages.repartition("user_id", "first").selectExpr("user_id", ranks)
    chart = with_global_rank(audiences, [desc("users"), "product_id"])
    return spread_join(wanted, chart, ["rank"]).selectExpr(
        *USER_PRODUCT_KEY, "-1 / users AS score"
    )
