"""Active-window filters and counters, based on the latest event time, not wall-clock time."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, unix_micros, when

from marketweave.functions.measures import zero_if_null
from marketweave.functions.times import timestamp_literal, to_micros
from marketweave.model import ACTIVE_WINDOW, INTERACTIONS_COUNTER, VERTEX_COUNTERS

DISTINCT_COUNTERS = (*VERTEX_COUNTERS.values(), "distinct_user_ids")


def max_event_time(events: DataFrame) -> int | None:
    """Return the latest ``event_time`` in epoch microseconds, or None if no event has one."""
    return events.agg(unix_micros(F.max("event_time"))).first()[0]


def filter_active_events(
    events: DataFrame, as_of_micros: int | None, lookback: timedelta = ACTIVE_WINDOW
) -> DataFrame:
    """Return the events at or after ``as_of_micros`` minus ``lookback``.

    The lower bound is a literal so that the filter can be pushed down to the scan.
    """
    start = None if as_of_micros is None else as_of_micros - to_micros(lookback)
    return events.filter(col("event_time") >= timestamp_literal(start))


def active_events(events: DataFrame, lookback: timedelta = ACTIVE_WINDOW) -> DataFrame:
    """Return the events within ``lookback`` of the latest event, inclusive."""
    return filter_active_events(events, max_event_time(events), lookback)


def explode_counter_entities(*extra_rows: str) -> Column:
    """Unpivot each event into four ``(counter, id, detail)`` rows, one per distinct counter.

    The main counters count vertices, so a user is counted once per city and a product once per
    category, and null counts as a value. ``distinct_user_ids`` counts distinct non-null user ids.
    Each item in ``extra_rows`` adds a row, given as three comma-separated SQL expressions.
    """
    rows = [
        "0, user_id, user_city",
        "1, seller_id, NULL",
        "2, product_id, product_cat",
        "if(user_id IS NULL, NULL, 3), user_id, NULL",
        *extra_rows,
    ]
    return expr(f"stack({len(rows)}, {', '.join(rows)}) AS (counter, id, detail)")


def entity_count_aggs(weight: Column) -> list[Column]:
    """Build one aggregate per distinct counter, counting each row as ``weight`` entities."""
    return [
        zero_if_null(F.sum(when(col("counter") == counter_id, weight))).alias(name)
        for counter_id, name in enumerate(DISTINCT_COUNTERS)
    ]


def compute_summary_counters(events: DataFrame) -> DataFrame:
    """Return one row with the latest event time and all counters, computed in a single scan."""
    entities = (
        events.select("event_time", explode_counter_entities())
        .groupBy("counter", "id", "detail")
        .agg(count("*").alias("events"), F.max("event_time").alias("newest"))
    )
    return entities.agg(
        F.max("newest").alias("snapshot_time"),
        zero_if_null(expr("sum(events) FILTER (WHERE counter = 0)")).alias(
            INTERACTIONS_COUNTER
        ),
        *entity_count_aggs(lit(1)),
    )
