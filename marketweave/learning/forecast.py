"""Forecast event counts per action type and time slot from daily seasonality."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, expr

from marketweave.functions.measures import is_action, all_not_null
from marketweave.functions.times import DAY, time_bucket_index, time_bucket_start
from marketweave.model import ACTIONS, SLOT_DURATION
from marketweave.storage.scratch import materialize_with_metrics

# Counts this far above the median for their time of day are treated as one-off bursts and clipped.
BURST_FACTOR = 1.25
BURST_DEVIATIONS = 4

# Smoothing weight given to each of a slot's two adjacent slots.
NEIGHBOUR_WEIGHT = 0.15


def forecast_last_day(
    events: DataFrame, slot_duration: timedelta = SLOT_DURATION
) -> DataFrame:
    """Return the ``actual`` and ``forecast`` counts for each slot and action of the last day.

    The forecast uses only earlier slots. It is the mean count at the same time of day, with
    bursts clipped and light smoothing; an unseen time of day falls back to the overall mean.
    Returns no rows if the history spans one day or less.
    """
    if DAY % slot_duration:
        raise ValueError("a day must be a whole number of slots")
    spark = events.sparkSession
    slots_per_day = DAY // slot_duration
    counts, slot_bounds = materialize_with_metrics(
        events.filter(all_not_null("event_time"))
        .groupBy(time_bucket_index("event_time", slot_duration).alias("slot"))
        .agg(*[count_if(is_action(action)).alias(action) for action in ACTIONS]),
        first=expr("coalesce(min(slot), 0)"),
        end=expr("coalesce(max(slot) + 1, 0)"),
    )

    def build_series(start: int, end: int) -> DataFrame:
        slots = spark.range(start, end).selectExpr(
            "id AS slot", f"pmod(id, {slots_per_day}) AS phase"
        )
        dense_counts = slots.join(counts, "slot", "left").fillna(0)
        return dense_counts.unpivot(
            ["slot", "phase"], list(ACTIONS), "action_type", "actual"
        )

    cutoff = slot_bounds["end"] - slots_per_day
    seasonality = _compute_daily_seasonality(
        build_series(slot_bounds["first"], cutoff), slots_per_day
    )
    overall_mean_sql = "avg(expected) OVER (PARTITION BY action_type)"
    return (
        build_series(
            cutoff, slot_bounds["end"] if slot_bounds["first"] < cutoff else cutoff
        )
        .join(seasonality, ["phase", "action_type"], "left")
        .select(
            time_bucket_start(col("slot"), slot_duration).alias("slot_start"),
            "action_type",
            "actual",
            expr(f"coalesce(expected, {overall_mean_sql}) AS forecast"),
        )
    )


def _compute_daily_seasonality(training: DataFrame, slots_per_day: int) -> DataFrame:
    """Return the ``expected`` count per action and ``phase`` (the slot index within the day)."""
    median_sql = "percentile_disc(0.5) WITHIN GROUP (ORDER BY actual) OVER (PARTITION BY action_type, phase)"
    upper_bound_sql = f"{BURST_FACTOR}D * usual + {BURST_DEVIATIONS} * sqrt(usual + 1)"
    weight_sql = f"{NEIGHBOUR_WEIGHT}D"
    return (
        training.selectExpr("*", f"{median_sql} AS usual")
        .selectExpr(
            "action_type",
            "phase",
            f"least(actual, {upper_bound_sql}) AS calm",
            f"stack(3, -1, {weight_sql}, 0, 1 - 2 * {weight_sql}, 1, {weight_sql}) AS (shift, weight)",
        )
        .groupBy("action_type", expr(f"pmod(phase + shift, {slots_per_day}) AS phase"))
        .agg(expr("sum(weight * calm) / sum(weight) AS expected"))
    )
