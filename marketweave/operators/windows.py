"""Sliding-window counts, counters and rankings over historical events.

Each event belongs to several windows, but is never duplicated per window before a shuffle. Simple
counts are pre-aggregated per pane and then exploded. For id-level aggregates, windows are grouped
into *runs* of 32, and each event has a *mask* with one bit set per containing window in the run.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    bit_or,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    posexplode,
    sequence,
    unix_micros,
)

from marketweave.functions.measures import zero_if_null, all_not_null, sum_columns
from marketweave.functions.times import (
    DEFAULT_WINDOWS,
    HOUR,
    SlidingWindows,
    floor_div,
    to_micros,
)
from marketweave.model import INTERACTIONS_COUNTER
from marketweave.operators.activity import (
    DISTINCT_COUNTERS,
    explode_counter_entities,
    entity_count_aggs,
)
from marketweave.operators.ranking import top_k, top_k_per_group
from marketweave.storage.scratch import materialize_with_metrics

_WINDOWS_PER_RUN = 32
_WINDOWS_PER_BLOCK = 1_440


def _with_pane(events: DataFrame, windows: SlidingWindows) -> DataFrame:
    return events.filter(all_not_null("event_time")).withColumn(
        "pane", windows.pane("event_time")
    )


def _explode_runs(events: DataFrame, windows: SlidingWindows) -> DataFrame:
    """Explode timestamped events into one row per overlapping ``run``, with a window ``mask``."""
    run_size = _WINDOWS_PER_RUN
    first_window = f"(pane - {windows.panes - 1})"
    last_window = "pane"
    runs = sequence(
        floor_div(expr(first_window), run_size), floor_div(expr(last_window), run_size)
    )
    end_bit_sql = (
        f"shiftleft(2L, int(least({last_window} - run * {run_size}, {run_size - 1})))"
    )
    start_bit_sql = (
        f"shiftleft(1L, int(greatest({first_window} - run * {run_size}, 0)))"
    )
    return (
        _with_pane(events, windows)
        .withColumn("run", explode(runs))
        .withColumn("mask", expr(f"{end_bit_sql} - {start_bit_sql}"))
    )


def _counts_per_window(rows: DataFrame, *keys: str, weight: str = "1") -> DataFrame:
    """Sum ``weight`` per key and masked window; return positive sums as ``(window, *keys, cnt)``."""
    bit_sums = [
        expr(f"sum(getbit(mask, {bit}) * {weight})") for bit in range(_WINDOWS_PER_RUN)
    ]
    return (
        rows.groupBy("run", *keys)
        .agg(array(*bit_sums).alias("counts"))
        .select("run", *keys, posexplode("counts").alias("bit", "cnt"))
        .filter("cnt > 0")
        .selectExpr(f"run * {_WINDOWS_PER_RUN} + bit AS window", *keys, "cnt")
    )


def _distinct_per_run(rows: DataFrame, *keys: str) -> DataFrame:
    """Deduplicate by run and keys, combining the masks with a bitwise OR."""
    return rows.groupBy("run", *keys).agg(bit_or("mask").alias("mask"))


def sliding_counts(
    events: DataFrame, windows: SlidingWindows = DEFAULT_WINDOWS
) -> DataFrame:
    """Return the event count, ``cnt``, per window and action type."""
    window_index = col("window")
    return (
        _with_pane(events, windows)
        .groupBy("pane", "action_type")
        .agg(count("*").alias("cnt"))
        .withColumn("window", windows.covering(col("pane")))
        .groupBy("window", "action_type")
        .agg(*sum_columns("cnt"))
        .select(
            windows.start(window_index), windows.end(window_index), "action_type", "cnt"
        )
    )


def latest_window_counts(counts: DataFrame, k: int = 5) -> DataFrame:
    """Return the ``k`` latest rows of a table of window counts."""
    return top_k(counts, k, [desc("window_start"), asc_nulls_last("action_type")])


def window_counters(
    events: DataFrame, windows: SlidingWindows = DEFAULT_WINDOWS
) -> DataFrame:
    """Compute the dashboard counters for every non-empty window in a single scan.

    The event total is an extra counter that uses masks as entities, weighted by event count.
    """
    total_counter_id = len(DISTINCT_COUNTERS)
    window_index = col("window")
    entities = (
        _explode_runs(events, windows)
        .select(
            "run",
            "mask",
            explode_counter_entities(f"{total_counter_id}, string(mask), NULL"),
        )
        .groupBy("run", "counter", "id", "detail")
        .agg(
            bit_or("mask").alias("mask"),
            expr(f"if(counter = {total_counter_id}, count(*), 1) AS times"),
        )
    )
    total = expr(f"sum(cnt) FILTER (WHERE counter = {total_counter_id})").alias(
        INTERACTIONS_COUNTER
    )
    return (
        _counts_per_window(entities, "counter", weight="times")
        .groupBy(windows.start(window_index), windows.end(window_index))
        .agg(total, *entity_count_aggs(col("cnt")))
    )


def top_ids_per_window(
    events: DataFrame, k: int = 5, windows: SlidingWindows = DEFAULT_WINDOWS
) -> DataFrame:
    """Return the top ``k`` vertex ids by degree in each window's graph."""
    actions = _explode_runs(events, windows)
    offers = _distinct_per_run(actions, "seller_id", "product_id", "price")
    endpoints = actions.selectExpr(
        "run", "mask", "stack(2, user_id, product_id) AS id"
    ).union(offers.selectExpr("run", "mask", "stack(2, seller_id, product_id) AS id"))
    degrees = _counts_per_window(endpoints.filter(all_not_null("id")), "id")
    return top_k_per_group(degrees, ["window"], k, [desc("cnt"), "id"]).select(
        windows.start(col("window")), "rank", "id", col("cnt").alias("degree")
    )


def detect_bursts(
    events: DataFrame,
    factor: int = 3,
    min_count: int = 10,
    baseline: timedelta = HOUR,
    windows: SlidingWindows = DEFAULT_WINDOWS,
) -> DataFrame:
    """Find windows where an action reaches ``factor`` times its rate in the preceding ``baseline``.

    Windows whose baseline starts before the earliest event are skipped. The time range is
    partitioned into blocks that are evaluated in parallel, each including its lookback panes.
    """
    lookback = SlidingWindows(baseline, windows.slide).panes
    pane_counts, metrics = materialize_with_metrics(
        _with_pane(events, windows)
        .groupBy("pane", "action_type")
        .agg(count("*").alias("events"), F.min("event_time").alias("oldest")),
        oldest=unix_micros(F.min("oldest")),
    )
    window_index = col("window")
    window_counts = (
        pane_counts.withColumn("window", windows.covering(col("pane")))
        .groupBy("window", "action_type")
        .agg(
            F.sum("events").alias("cnt"),
            expr("sum(if(pane = window, events, 0)) AS opening"),
        )
    )
    block_index = floor_div(window_index, _WINDOWS_PER_BLOCK)
    blocks = sequence(
        block_index, floor_div(window_index + lookback, _WINDOWS_PER_BLOCK)
    )
    block_window = Window.partitionBy("action_type", "stretch").orderBy(window_index)
    baseline_window = block_window.rangeBetween(-lookback, -1)
    return (
        window_counts.withColumn("stretch", explode(blocks))
        .withColumn("prior_cnt", zero_if_null(F.sum("opening").over(baseline_window)))
        .filter(col("stretch") == block_index)
        .filter(
            (window_index - lookback) * to_micros(windows.slide)
            >= lit(metrics["oldest"])
        )
        .filter(
            f"cnt >= {min_count} AND cnt * {lookback} >= prior_cnt * {factor * windows.panes}"
        )
        .select(windows.start(window_index), "action_type", "cnt", "prior_cnt")
    )
