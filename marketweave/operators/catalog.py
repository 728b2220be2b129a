"""Reconcile the product catalog with the product attributes observed in events."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, lit, struct, when

from marketweave.functions.measures import ACTION_COUNTS, action_counts, all_not_null
from marketweave.operators.joins import spread_join

LISTED_FIELDS = ("product_cat", "seller_id", "price")


def _prefix_listing_columns(listings: DataFrame) -> DataFrame:
    fields = [f"{name} AS listed_{name}" for name in LISTED_FIELDS]
    return listings.selectExpr("product_id", "true AS listed", *fields)


def _timestamped_value(field: str, seen_at: Column) -> Column:
    """Wrap a non-null value in a ``(seen_at, value)`` struct so that ``max`` picks the latest."""
    return when(
        all_not_null(field), struct(seen_at.alias("seen_at"), col(field).alias("value"))
    )


def latest_value_aggs() -> list[Column]:
    """Return aggregates that merge a product's entries regardless of order or duplicates."""
    return [F.max(name).alias(name) for name in (*LISTED_FIELDS, "last_seen")]


def _entries(df: DataFrame, seen_at: Column) -> DataFrame:
    timestamped_cols = [
        _timestamped_value(name, seen_at).alias(name) for name in LISTED_FIELDS
    ]
    return df.select("product_id", *timestamped_cols, seen_at.alias("last_seen"))


def listings_to_entries(listings: DataFrame) -> DataFrame:
    """Convert listings to catalog entries with null timestamps, so event values take precedence."""
    return _entries(listings, lit(None).cast("timestamp"))


def events_to_entries(events: DataFrame) -> DataFrame:
    """Build one catalog entry per product from the latest non-null event value of each field."""
    variants = (
        events.filter(all_not_null("product_id", "event_time"))
        .groupBy("product_id", *LISTED_FIELDS)
        .agg(F.max("event_time").alias("event_time"))
    )
    return (
        _entries(variants, col("event_time"))
        .groupBy("product_id")
        .agg(*latest_value_aggs())
    )


def catalog_changes(entries: DataFrame, listings: DataFrame) -> DataFrame:
    """Flatten entries to listings and mark each as ``inserted``, ``updated`` or ``unchanged``."""
    is_unchanged = " AND ".join(
        f"{name}.value <=> listed_{name}" for name in LISTED_FIELDS
    )
    return entries.join(
        _prefix_listing_columns(listings), "product_id", "left"
    ).selectExpr(
        "product_id",
        *[f"{name}.value AS {name}" for name in LISTED_FIELDS],
        "last_seen",
        f"CASE WHEN listed IS NULL THEN 'inserted' WHEN {is_unchanged} THEN 'unchanged' ELSE 'updated' END"
        " AS change",
    )


def catalog_conflicts(
    events: DataFrame, listings: DataFrame, price_bands: DataFrame
) -> DataFrame:
    """Count each product's events that conflict with its listing or their category's price band.

    Events are pre-aggregated by product attributes, so the joins process few rows per product.
    """
    variants = (
        events.filter(all_not_null("product_id"))
        .groupBy("product_id", *LISTED_FIELDS)
        .count()
    )
    with_listing = spread_join(
        variants, _prefix_listing_columns(listings), ["product_id"], "left"
    )
    checks = {
        "other_seller": "seller_id != listed_seller_id",
        "other_category": "product_cat != listed_product_cat",
        "other_price": "price != listed_price",
        "unknown_category": "min_price IS NULL",
        "outside_band": "price < min_price OR (price > max_price AND NOT isnan(price))",
    }
    return (
        spread_join(with_listing, price_bands, ["product_cat"], "left")
        .groupBy("product_id")
        .agg(
            F.sum("count").alias("cnt"),
            expr("count(listed) > 0 AS listed"),
            *[
                expr(f"sum(if({condition}, count, 0)) AS {name}")
                for name, condition in checks.items()
            ],
        )
    )


def listing_engagement(listings: DataFrame, events: DataFrame) -> DataFrame:
    """Return action counts, distinct users and the latest event time for each listing.

    Counts are zero for listings with no events.
    """
    engagement = (
        events.filter(all_not_null("product_id"))
        .groupBy("product_id")
        .agg(
            *action_counts(),
            count("*").alias("actions"),
            count_distinct("user_id").alias("users"),
            F.max("event_time").alias("last_seen"),
        )
        .selectExpr(
            "product_id",
            *ACTION_COUNTS,
            "actions - likes - intents - purchases AS other_actions",
            "users",
            "last_seen",
        )
    )
    return (
        listings.select("product_id", "seller_id")
        .join(engagement, "product_id", "left")
        .fillna(0)
    )
