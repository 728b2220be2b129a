"""Demand by city, category and age, plus cohort retention, conversion funnels and sales."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    expr,
    grouping_id,
    lit,
    when,
)

from marketweave.functions.measures import (
    is_action,
    all_not_null,
    valid_price_or_zero,
    sum_columns,
)
from marketweave.functions.times import (
    HOUR,
    MINUTE,
    floor_time,
    shift_time,
    time_bucket_index,
    utc_date,
)
from marketweave.model import ACTIONS, INTENT, INTENT_HORIZON, LIKE, PURCHASE
from marketweave.operators.timeline import Timeline

USER_PRODUCT_KEY = ("user_id", "product_id")
MAX_AGE = 120
AGE_BAND_YEARS = 10


def _demand_aggs() -> list[Column]:
    return [count("*").alias("cnt"), count_if(is_action(PURCHASE)).alias("purchases")]


def city_category_totals(events: DataFrame) -> DataFrame:
    """Count events, users and purchases per ``grain``: city and category, each alone, and overall.

    Events are pre-aggregated per user so that the cube does not expand every event into four rows.
    """
    grains = lit(["city_category", "city", "category", "all"])
    return (
        events.groupBy("user_city", "product_cat", "user_id")
        .agg(*_demand_aggs())
        .cube("user_city", "product_cat")
        .agg(
            grains[grouping_id().cast("int")].alias("grain"),
            count_distinct("user_id").alias("users"),
            *sum_columns("cnt", "purchases"),
        )
        .select("grain", "user_city", "product_cat", "cnt", "users", "purchases")
    )


def demand_by_age(events: DataFrame, users: DataFrame) -> DataFrame:
    """Count events, users and purchases per age band and category. Unknown ages get a null band."""
    max_user_age = F.max("age")
    age_bands = (
        users.filter(all_not_null("user_id") & col("age").between(0, MAX_AGE))
        .groupBy("user_id")
        .agg((max_user_age - max_user_age % AGE_BAND_YEARS).alias("age_band"))
    )
    return (
        events.groupBy("user_id", "product_cat")
        .agg(*_demand_aggs())
        .join(age_bands, "user_id", "left")
        .groupBy("age_band", "product_cat")
        .agg(
            *sum_columns("cnt"),
            count("user_id").alias("users"),
            *sum_columns("purchases"),
        )
    )


def retention(events: DataFrame) -> DataFrame:
    """Count active and buying users by cohort (first-seen UTC date) and days since that date.

    Users and cohorts are pre-aggregated by day, so window size is bounded by the number of days.
    """
    cohort_date = F.min("date").over(Window.partitionBy("user_id"))
    cohort_activity = (
        events.filter(all_not_null("user_id", "event_time"))
        .groupBy("user_id", utc_date("event_time").alias("date"))
        .agg(bool_or(is_action(PURCHASE)).alias("bought"))
        .withColumn("cohort_date", cohort_date)
        .groupBy("cohort_date", datediff("date", "cohort_date").alias("day_no"))
        .agg(count("*").alias("active_users"), count_if("bought").alias("buying_users"))
    )
    cohort_size = F.max("active_users").over(Window.partitionBy("cohort_date"))
    return cohort_activity.select(
        "cohort_date",
        "day_no",
        cohort_size.alias("cohort_users"),
        "active_users",
        "buying_users",
        (col("active_users") / cohort_size).alias("retention"),
    )


def _merge_milestones(partial_milestones: DataFrame, *keys: str) -> DataFrame:
    """Merge per-interval funnel milestones into one row per key.

    The milestones are the first like, the first intent, the first intent at or after that like
    (``next_intent``) and the last purchase. The merged ``next_intent`` comes from the interval
    containing the first like, falling back to the first intent of a later interval.
    """
    first_like = F.min("first_like").over(Window.partitionBy(*keys))
    intent_after_like = "if(first_intent >= first_like, first_intent, next_intent)"
    return (
        partial_milestones.withColumn("first_like", first_like)
        .groupBy(*keys)
        .agg(
            F.min("first_like").alias("first_like"),
            F.min("first_intent").alias("first_intent"),
            F.min(expr(intent_after_like)).alias("next_intent"),
            F.max("last_purchase").alias("last_purchase"),
        )
    )


def funnel(events: DataFrame, listings: DataFrame) -> DataFrame:
    """Count user-product pairs at each funnel stage (like, intent, purchase) per listed category.

    Events are scanned once and pre-aggregated by minute, so the rows shuffled per pair are bounded
    by the number of minutes rather than by event volume.
    """

    def action_time(action: str) -> Column:
        return when(is_action(action), col("event_time"))

    funnel_events = events.filter(
        all_not_null(*USER_PRODUCT_KEY, "event_time")
        & col("action_type").isin(*ACTIONS)
    ).select(
        *USER_PRODUCT_KEY,
        time_bucket_index("event_time", MINUTE).alias("minute"),
        action_time(LIKE).alias("first_like"),
        action_time(INTENT).alias("first_intent"),
        lit(None).cast("timestamp").alias("next_intent"),
        action_time(PURCHASE).alias("last_purchase"),
    )
    return (
        _merge_milestones(
            _merge_milestones(funnel_events, *USER_PRODUCT_KEY, "minute"),
            *USER_PRODUCT_KEY,
        )
        .filter(all_not_null("first_like"))
        .groupBy("product_id")
        .agg(
            count("*").alias("liked"),
            count("next_intent").alias("intended"),
            expr("count_if(next_intent <= last_purchase) AS bought"),
        )
        .join(listings.select("product_id", "product_cat"), "product_id", "left")
        .groupBy("product_cat")
        .agg(*sum_columns("liked", "intended", "bought"))
        .selectExpr("*", "bought / liked AS conversion")
    )


def distinct_action_times(events: DataFrame, action: str, output_col: str) -> DataFrame:
    """Return the distinct timestamps of ``action`` per user and product, as ``output_col``."""
    action_events = events.filter(
        all_not_null(*USER_PRODUCT_KEY, "event_time") & is_action(action)
    )
    return action_events.select(
        *USER_PRODUCT_KEY, col("event_time").alias(output_col)
    ).distinct()


def match_intents_to_purchases(
    intents: DataFrame, purchases: DataFrame, horizon: timedelta = INTENT_HORIZON
) -> DataFrame:
    """Add the first ``purchase_time`` within ``horizon`` of each ``intent_time``, if any.

    This is a forward as-of join on user and product. It unions the inputs and backward-fills
    purchase times to avoid a many-to-many join between intents and purchases.
    """
    actions = intents.selectExpr("*", "intent_time AS moment").unionByName(
        purchases.selectExpr("*", "purchase_time AS moment"), allowMissingColumns=True
    )
    reverse_timeline = Timeline(
        USER_PRODUCT_KEY, "moment", ties=["is_purchase"], backwards=True
    )
    with_next_purchase = reverse_timeline.filled(
        actions.withColumn("is_purchase", all_not_null("purchase_time")),
        "purchase_time",
    )
    purchase_time = col("purchase_time")
    purchase_within_horizon = when(
        purchase_time <= shift_time("intent_time", horizon), purchase_time
    ).alias("purchase_time")
    return with_next_purchase.filter("NOT is_purchase").select(
        *intents.columns, purchase_within_horizon
    )


def hourly_sales(events: DataFrame, listings: DataFrame) -> DataFrame:
    """Aggregate purchases and revenue per hour and category.

    Missing categories and prices are filled from the listings, and those purchases are counted in
    ``repaired``. Purchases are pre-aggregated, and only incomplete ones keep their join key.
    """
    has_missing_fields = ~all_not_null("product_cat", "price")
    amount = valid_price_or_zero(col("price"))
    partial_sales = (
        events.filter(is_action(PURCHASE) & all_not_null("event_time"))
        .groupBy(
            floor_time("event_time", HOUR).alias("hour_start"),
            col("product_cat").alias("own_cat"),
            col("price").isNull().alias("unpriced"),
            when(has_missing_fields, col("product_id")).alias("product_id"),
        )
        .agg(count("*").alias("purchases"), F.sum(amount).alias("paid"))
    )
    purchases = col("purchases")
    imputed_revenue = purchases * amount
    is_imputed = expr(
        "(own_cat IS NULL AND product_cat IS NOT NULL) OR (unpriced AND price IS NOT NULL)"
    )
    return (
        partial_sales.join(
            listings.select("product_id", "product_cat", "price"), "product_id", "left"
        )
        .select(
            "hour_start",
            coalesce("own_cat", "product_cat").alias("product_cat"),
            purchases,
            when(col("unpriced"), imputed_revenue)
            .otherwise(col("paid"))
            .alias("revenue"),
            when(is_imputed, purchases).otherwise(0).alias("repaired"),
        )
        .groupBy("hour_start", "product_cat")
        .agg(*sum_columns("purchases", "revenue", "repaired"))
    )
