"""Seller analytics: buyer relationships, daily performance and self-dealing detection."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, expr, when

from marketweave.functions.measures import (
    ACTION_COUNTS,
    action_counts,
    is_action,
    all_not_null,
    valid_price_or_zero,
    sum_columns,
)
from marketweave.functions.times import utc_date
from marketweave.model import PURCHASE
from marketweave.operators.joins import spread_join
from marketweave.storage.scratch import written


def _distinct_offers(events: DataFrame) -> DataFrame:
    offer_key = ("seller_id", "product_id")
    return events.filter(all_not_null(*offer_key)).select(*offer_key).distinct()


def buyer_seller_links(events: DataFrame) -> DataFrame:
    """Count how many of each seller's ``products`` each user interacted with and purchased."""
    interactions = (
        events.filter(all_not_null("user_id", "product_id"))
        .groupBy("user_id", "product_id")
        .agg(bool_or(is_action(PURCHASE)).alias("bought"))
    )
    return (
        spread_join(
            interactions, _distinct_offers(events), ["product_id"], census=events
        )
        .groupBy("user_id", "seller_id")
        .agg(count("*").alias("products"), count_if("bought").alias("products_bought"))
    )


def self_dealing(events: DataFrame) -> DataFrame:
    """Find products whose own seller acted on them as a user, with their share of all actions."""
    roles = events.filter(all_not_null("product_id")).select(
        "product_id",
        "action_type",
        expr("stack(2, user_id, true, seller_id, false) AS (seller_id, as_user)"),
    )
    account_activity = written(
        roles.groupBy("seller_id", "product_id").agg(
            count_if("as_user").alias("own_actions"),
            count_if(col("as_user") & is_action(PURCHASE)).alias("own_purchases"),
            expr("any(NOT as_user) AS offers"),
        )
    )
    own_activity = account_activity.filter(
        "offers AND own_actions > 0 AND seller_id IS NOT NULL"
    ).drop("offers")
    totals = account_activity.groupBy("product_id").agg(
        F.sum("own_actions").alias("actions")
    )
    return own_activity.join(totals, "product_id").selectExpr(
        *own_activity.columns, "own_actions / actions AS own_share"
    )


def scorecard(events: DataFrame) -> DataFrame:
    """Compute products, users, actions, revenue and cumulative revenue per seller and UTC date.

    Each event is split into a product row, which carries the action, and a user row. A single
    aggregation then deduplicates both and spreads a hot seller across all tasks.
    """
    seller_date_key = ("seller_id", "event_date")
    stacked = events.filter(all_not_null("seller_id", "event_time")).select(
        "seller_id",
        utc_date("event_time").alias("event_date"),
        "price",
        expr("""stack(2, product_id, NULL, action_type, NULL, user_id, NULL)
            AS (product_id, user_id, action_type)"""),
    )
    revenue = when(is_action(PURCHASE), valid_price_or_zero(col("price"))).otherwise(
        0.0
    )
    revenue_to_date = F.sum("revenue").over(
        Window.partitionBy("seller_id").orderBy("event_date")
    )
    return (
        stacked.groupBy(*seller_date_key, "product_id", "user_id")
        .agg(*action_counts(), F.sum(revenue).alias("revenue"))
        .groupBy(*seller_date_key)
        .agg(
            count("product_id").alias("products"),
            count("user_id").alias("users"),
            *sum_columns(*ACTION_COUNTS, "revenue"),
        )
        .withColumn("revenue_to_date", revenue_to_date)
    )
