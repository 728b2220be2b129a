"""Skew-resistant, time-ordered window operations for keys that may be too large for one task.

A window partitioned only by key would sort all rows of a hot key in a single task. Instead, rows
are split into short time buckets that are processed in parallel, and only one or two boundary
rows per bucket share a per-key partition. Its size scales with the time range, not event volume.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    first,
    lag,
    last,
    lead,
    when,
)

from marketweave.functions.measures import sum_columns
from marketweave.functions.times import MINUTE, shift_time, time_bucket_index


@dataclass(frozen=True)
class Timeline:
    """Per-key row ordering by ``time`` and then ``ties``, descending if ``backwards`` is set."""

    keys: Sequence[str]
    time: str
    ties: Sequence[str] = ()
    bucket: timedelta = MINUTE
    backwards: bool = False

    def bucketed(self, df: DataFrame) -> DataFrame:
        """Add the time bucket column required by ``within_buckets``."""
        return df.withColumn("_bucket", time_bucket_index(self.time, self.bucket))

    def within_buckets(self) -> WindowSpec:
        """Return an ordered window partitioned by key and time bucket."""
        return self._ordered("_bucket")

    @staticmethod
    def with_borders(df: DataFrame, is_boundary: Column) -> DataFrame:
        """Mark the boundary rows of a bucketed DataFrame for ``across_buckets``."""
        return df.withColumn("_lane", when(~is_boundary, col("_bucket")))

    def across_buckets(self) -> WindowSpec:
        """Return an ordered window over each key's boundary rows; other rows stay bucketed."""
        return self._ordered("_lane")

    def with_previous(self, df: DataFrame, column: str, output_col: str) -> DataFrame:
        """Add the previous row's ``column`` as ``output_col``, null for each key's first row."""
        bucket_window = self.within_buckets()
        flagged_df = self.bucketed(df).withColumns(
            {
                output_col: lag(column).over(bucket_window),
                "_opens": lag(self.time).over(bucket_window).isNull(),
                "_closes": lead(self.time).over(bucket_window).isNull(),
            }
        )
        cross_bucket_lag = lag(column).over(self.across_buckets())
        return (
            self.with_borders(flagged_df, expr("_opens OR _closes"))
            .withColumn(
                output_col,
                when(col("_opens"), cross_bucket_lag).otherwise(col(output_col)),
            )
            .select(*df.columns, output_col)
        )

    def filled(self, df: DataFrame, column: str) -> DataFrame:
        """Forward-fill nulls in ``column`` with the last non-null value in timeline order."""
        bucket_window = self.within_buckets()
        last_non_null = last(column, ignorenulls=True)
        flagged_df = self.bucketed(df).withColumns(
            {
                column: last_non_null.over(
                    bucket_window.rowsBetween(Window.unboundedPreceding, 0)
                ),
                "_closes": lead(self.time).over(bucket_window).isNull(),
            }
        )
        is_bucket_end = col("_closes")
        preceding_window = self.across_buckets().rowsBetween(
            Window.unboundedPreceding, -1
        )
        full_bucket_window = Window.partitionBy(*self.keys, "_bucket")
        fill_value = first("_inherited", ignorenulls=True).over(full_bucket_window)
        return (
            self.with_borders(flagged_df, is_bucket_end)
            .withColumn(
                "_inherited", when(is_bucket_end, last_non_null.over(preceding_window))
            )
            .withColumn(column, coalesce(column, fill_value))
            .select(*df.columns)
        )

    def _ordered(self, partition_col: str) -> WindowSpec:
        direction = desc if self.backwards else asc
        sort_cols = [direction(name) for name in (self.time, *self.ties)]
        return Window.partitionBy(*self.keys, partition_col).orderBy(*sort_cols)


def merge_intervals(
    intervals: DataFrame,
    keys: Sequence[str],
    max_gap: timedelta,
    sum_cols: Sequence[str],
    with_peak: bool = False,
) -> DataFrame:
    """Merge each key's intervals (``first_time`` to ``last_time``) at most ``max_gap`` apart.

    The ``sum_cols`` columns are summed. Intervals that start in the same ``max_gap``-sized bucket
    always merge, so they are pre-aggregated to at most one row per key and bucket.
    ``with_peak`` adds ``peak``: the maximum number of source intervals starting in one bucket.
    """
    merge_aggs = [
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
        *sum_columns(*sum_cols),
    ]
    bucket = time_bucket_index("first_time", max_gap).alias("_step")
    bucketed_df = intervals.groupBy(*keys, bucket).agg(
        *merge_aggs, count("*").alias("_spans")
    )
    key_window = Window.partitionBy(*keys).orderBy("first_time")
    max_prior_end = F.max("last_time").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap_count = count_if("_after_gap").over(
        key_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    peak_aggs = [F.max("_spans").alias("peak")] if with_peak else []
    return (
        bucketed_df.withColumn(
            "_after_gap", col("first_time") > shift_time(max_prior_end, max_gap)
        )
        .withColumn("_period", gap_count)
        .groupBy(*keys, "_period")
        .agg(*merge_aggs, *peak_aggs)
        .drop("_period")
    )
