"""Event arrival delay metrics, late event counts and clock skew detection."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    greatest,
    inline,
    lit,
    shiftright,
    struct,
    try_divide,
    unix_micros,
)

from marketweave.functions.measures import all_not_null, sum_columns
from marketweave.functions.times import MINUTE, floor_div, to_micros
from marketweave.model import ALLOWED_LATENESS
from marketweave.operators.joins import spread_join
from marketweave.storage.scratch import written

DELAY_PERCENTILES = {"median_delay_us": 50, "p99_delay_us": 99}
CANDIDATE_LIMITS_MINUTES = (0, 1, 5, 10, 30, 60, 360)

_DELAY_BUCKET_BITS = 20
_BATCHES_PER_BLOCK = 4_096


def arrival_report(
    events: DataFrame, allowed_lateness: timedelta = ALLOWED_LATENESS
) -> DataFrame:
    """Report the event-time high-water mark and exact delay percentiles per ``batch_no``.

    Uses two scans to avoid sorting whole batches. The first builds a delay histogram with buckets
    of about one second to locate each percentile; the second resolves only those buckets.
    """
    delay = unix_micros("arrived_at") - unix_micros("event_time")
    delays = events.withColumns(
        {"delay": delay, "bucket": shiftright(delay, _DELAY_BUCKET_BITS)}
    )
    histogram = written(
        delays.groupBy("batch_no", "bucket").agg(
            count("*").alias("cnt"),
            F.max("event_time").alias("newest"),
            count_if(col("delay").isNull()).alias("timeless"),
            count_if(col("delay") > to_micros(allowed_lateness)).alias(
                "over_ten_minutes"
            ),
        )
    )
    batches = histogram.groupBy("batch_no").agg(
        *sum_columns("cnt", "timeless", "over_ten_minutes"),
        F.max("newest").alias("newest"),
    )
    percentiles = _delay_percentiles(delays, histogram.filter(all_not_null("bucket")))
    return (
        _with_high_water_mark(batches)
        .join(percentiles, "batch_no", "left")
        .selectExpr(
            "batch_no",
            "cnt",
            "timeless",
            "newest",
            "high_water",
            "(newest < high_water) IS TRUE AS stale",
            *DELAY_PERCENTILES,
            "over_ten_minutes",
        )
    )


def _delay_percentiles(delays: DataFrame, histogram: DataFrame) -> DataFrame:
    """Compute nearest-rank delay percentiles per batch, at rank ``ceil(n * percent / 100)``."""

    def contains_rank(rank_col: str) -> str:
        return f"{rank_col} > below AND {rank_col} <= below + cnt"

    percentile_cols = list(DELAY_PERCENTILES)
    target_buckets = (
        histogram.selectExpr(
            "*",
            "sum(cnt) OVER (PARTITION BY batch_no ORDER BY bucket) - cnt AS below",
            *[
                f"(sum(cnt) OVER (PARTITION BY batch_no) * {percent} + 99) DIV 100 AS {name}"
                for name, percent in DELAY_PERCENTILES.items()
            ],
        )
        .filter(" OR ".join(map(contains_rank, percentile_cols)))
        .selectExpr(
            "batch_no",
            "bucket",
            *[f"{name} - below AS {name}" for name in percentile_cols],
        )
    )
    bucket_window = Window.partitionBy("batch_no", "bucket").orderBy("delay")
    candidates = delays.select("batch_no", "bucket", "delay", "event_time")
    return (
        spread_join(candidates, written(target_buckets), ["batch_no", "bucket"])
        .groupBy("batch_no", "bucket", "delay", *percentile_cols)
        .agg(count("*").alias("cnt"))
        .withColumn("below", F.sum("cnt").over(bucket_window) - col("cnt"))
        .groupBy("batch_no")
        .agg(
            *[
                expr(f"max(delay) FILTER (WHERE {contains_rank(name)}) AS {name}")
                for name in percentile_cols
            ]
        )
    )


def _with_high_water_mark(batches: DataFrame) -> DataFrame:
    """Add the running max of ``newest`` before (``reached``) and after (``high_water``) each batch.

    The running maximum is taken within blocks of batches, and then over one row per block.
    """
    batches_with_block = batches.withColumn(
        "block", floor_div(col("batch_no"), _BATCHES_PER_BLOCK)
    )
    preceding_frame = (Window.unboundedPreceding, -1)
    prior_blocks_max = F.max("newest").over(
        Window.orderBy("block").rowsBetween(*preceding_frame)
    )
    block_window = (
        Window.partitionBy("block").orderBy("batch_no").rowsBetween(*preceding_frame)
    )
    prior_max_by_block = (
        batches_with_block.groupBy("block")
        .agg(F.max("newest").alias("newest"))
        .select("block", prior_blocks_max.alias("carried"))
    )
    return (
        batches_with_block.join(prior_max_by_block, "block")
        .withColumn("reached", greatest("carried", F.max("newest").over(block_window)))
        .withColumn("high_water", greatest("reached", "newest"))
    )


def count_late_events_by_limit(
    events: DataFrame, limits_minutes: Sequence[int] = CANDIDATE_LIMITS_MINUTES
) -> DataFrame:
    """Return the count and share of ``late`` events a stream would drop at each lateness limit.

    An event is late if it trails the max event time of all earlier batches by more than the limit.
    """
    timed_events = events.filter(all_not_null("event_time")).select(
        "batch_no", "event_time"
    )
    batches = timed_events.groupBy("batch_no").agg(F.max("event_time").alias("newest"))
    high_water_marks = written(
        _with_high_water_mark(batches).select("batch_no", "reached")
    )
    lateness_us = unix_micros("reached") - unix_micros("event_time")
    late_counts = [
        struct(
            lit(limit).alias("limit_minutes"),
            count_if(lateness_us > to_micros(limit * MINUTE)).alias("late"),
        )
        for limit in limits_minutes
    ]
    return (
        spread_join(timed_events, high_water_marks, ["batch_no"])
        .agg(count("*").alias("timed"), array(*late_counts).alias("outcomes"))
        .select(inline("outcomes"), "timed")
        .select(
            "limit_minutes", "late", try_divide("late", "timed").alias("late_share")
        )
    )


def fast_clocks(events: DataFrame) -> DataFrame:
    """Find users with events timestamped after arrival, with the count (``ahead``) and max skew."""
    clock_skew_us = unix_micros("event_time") - unix_micros("arrived_at")
    return (
        events.filter(all_not_null("user_id", "event_time"))
        .groupBy("user_id")
        .agg(
            count("*").alias("cnt"),
            count_if(clock_skew_us > 0).alias("ahead"),
            F.max(clock_skew_us).alias("max_lead_us"),
        )
        .filter("ahead > 0")
    )
