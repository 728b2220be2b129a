"""Approximate aggregates from mergeable sketches, where exact results would need every id."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    desc,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
)

from marketweave.functions.measures import is_valid_price, all_not_null, sum_columns
from marketweave.functions.times import DEFAULT_WINDOWS, SlidingWindows, utc_date
from marketweave.operators.graph import count_events_by_id
from marketweave.operators.joins import spread_join
from marketweave.operators.ranking import top_k_per_group
from marketweave.storage.scratch import written

# Sketches have 2 ** bits slots and a standard error of about 1 / sqrt(slots): 1.6% and 2.3%.
SKETCH_BITS = 12
TWO_HOP_SKETCH_BITS = 11

QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}
QUANTILE_RANK_ERROR = 0.0005

SKETCHED_IDS = {"users": "user_id", "sellers": "seller_id", "products": "product_id"}


def _sketch_input(column: str) -> Column:
    """Hash non-null ids, since sketches would otherwise skip the empty string, a valid id."""
    return when(all_not_null(column), xxhash64(column))


def price_quantiles(events: DataFrame) -> DataFrame:
    """Compute the count and approximate quantiles of valid prices per category and action."""
    estimates = percentile_approx(
        "price", list(QUANTILES.values()), int(1 / QUANTILE_RANK_ERROR)
    )
    return (
        events.filter(is_valid_price(col("price")))
        .groupBy("product_cat", "action_type")
        .agg(
            count("*").alias("cnt"),
            *[estimates[index].alias(name) for index, name in enumerate(QUANTILES)],
        )
    )


def daily_audience_sketches(events: DataFrame) -> DataFrame:
    """Build one ``audience`` sketch per seller and UTC date.

    A theta sketch keeps the smallest hashes, so it depends only on the set of users, not on
    duplicates or row order, and is exact until it reaches capacity.
    """
    return (
        events.filter(all_not_null("seller_id", "user_id", "event_time"))
        .groupBy("seller_id", utc_date("event_time").alias("event_date"))
        .agg(theta_sketch_agg(_sketch_input("user_id"), SKETCH_BITS).alias("audience"))
    )


def reach_by_date(audiences: DataFrame) -> DataFrame:
    """Estimate each seller's daily ``users`` and ``users_to_date`` from daily sketches."""
    cumulative_window = Window.partitionBy("seller_id").orderBy("event_date")
    cumulative_sketch = theta_union_agg("audience", SKETCH_BITS).over(cumulative_window)
    return audiences.select(
        "seller_id",
        "event_date",
        theta_sketch_estimate("audience").alias("users"),
        theta_sketch_estimate(cumulative_sketch).alias("users_to_date"),
    )


def reach_between(audiences: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Estimate each seller's distinct ``users`` over an inclusive date range."""
    merged_sketch = theta_union_agg("audience", SKETCH_BITS)
    in_range = audiences.filter(col("event_date").between(start_date, end_date))
    return in_range.groupBy("seller_id").agg(
        theta_sketch_estimate(merged_sketch).alias("users")
    )


def two_hop_reach(events: DataFrame) -> DataFrame:
    """Count each user's ``products`` and estimate ``reach``: the users who share any of them.

    Builds one bounded-size audience sketch per product and unions the sketches of each user's
    products, as in HyperANF (Boldi et al., 2011), so user pairs are never generated.
    """
    keys = ("user_id", "product_id")
    interactions = written(events.filter(all_not_null(*keys)).select(*keys).distinct())
    audience = hll_sketch_agg(_sketch_input("user_id"), TWO_HOP_SKETCH_BITS)
    audiences = written(
        interactions.groupBy("product_id").agg(audience.alias("audience"))
    )
    return (
        spread_join(interactions, audiences, ["product_id"])
        .groupBy("user_id")
        .agg(
            count("*").alias("products"),
            hll_sketch_estimate(hll_union_agg("audience")).alias("reach"),
        )
    )


def window_sketch_merge_aggs() -> list[Column]:
    """Return the aggregate expressions that merge ``window_sketches`` rows for the same window."""
    return [
        *sum_columns("cnt"),
        *[hll_union_agg(name).alias(name) for name in SKETCHED_IDS],
    ]


def window_sketches(
    events: DataFrame, windows: SlidingWindows = DEFAULT_WINDOWS
) -> DataFrame:
    """Compute the exact ``cnt`` and user, seller and product HLL sketches per sliding window."""
    sketches = [
        hll_sketch_agg(_sketch_input(column), SKETCH_BITS).alias(name)
        for name, column in SKETCHED_IDS.items()
    ]
    return (
        events.filter(all_not_null("event_time"))
        .groupBy(windows.pane("event_time").alias("pane"))
        .agg(count("*").alias("cnt"), *sketches)
        .withColumn("window", windows.covering(col("pane")))
        .groupBy(windows.start(col("window")))
        .agg(*window_sketch_merge_aggs())
    )


def window_estimates(sketches: DataFrame) -> DataFrame:
    """Replace each sketch in the output of ``window_sketches`` with its distinct count estimate."""
    return sketches.withColumns(
        {name: hll_sketch_estimate(name) for name in SKETCHED_IDS}
    )


def update_frequent_ids(
    counters: DataFrame, events: DataFrame, resolution: int
) -> DataFrame:
    """Merge events into a Misra-Gries summary with columns ``(type, id, cnt)``.

    The summary keeps fewer than ``resolution`` ids per type. However the events are batched, each
    ``cnt`` underestimates the true count by at most the total number of events divided by
    ``resolution`` (Agarwal et al., Mergeable Summaries, 2012).
    """
    totals = (
        count_events_by_id(events)
        .unionByName(counters)
        .groupBy("type", "id")
        .agg(*sum_columns("cnt"))
    )
    cutoff_count_sql = f"max(if(rank = {resolution}, cnt, 0)) OVER (PARTITION BY type)"
    return (
        top_k_per_group(totals, ["type"], resolution, [desc("cnt"), "id"])
        .selectExpr("type", "id", f"cnt - {cutoff_count_sql} AS cnt")
        .filter("cnt > 0")
    )
