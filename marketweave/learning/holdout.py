"""Time-based split of events into training and holdout sets."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame

from marketweave.functions.times import DAY, timestamp_literal, shift_time
from marketweave.operators.activity import max_event_time


def holdout_start(events: DataFrame, duration: timedelta = DAY) -> Column:
    """Return the latest event time minus ``duration`` as a literal, or null if there is none."""
    return shift_time(timestamp_literal(max_event_time(events)), -duration)
