"""Action counts per sliding window, with or without a watermark for late events."""

from datetime import timedelta
from functools import cached_property
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit
from pyspark.sql.streaming import DataStreamWriter

from marketweave.functions.measures import all_not_null, sum_columns
from marketweave.functions.times import (
    DEFAULT_WINDOWS,
    SlidingWindows,
    timestamp_literal,
    to_interval_string,
    shift_time,
)
from marketweave.model import ALLOWED_LATENESS
from marketweave.operators.windows import sliding_counts
from marketweave.storage.ledgers import WINDOW_KEY
from marketweave.storage.table import Table
from marketweave.streaming.base import (
    ROCKSDB_SETTINGS,
    Batch,
    DeliveryJob,
    StreamJob,
    max_timestamp,
)
from marketweave.streaming.sinks import table_writer

COUNTS_SCHEMA = (
    "window_start timestamp, window_end timestamp, action_type string, cnt bigint"
)


def running_counts(events: DataFrame, windows: SlidingWindows) -> DataFrame:
    """Count streaming events per window and action. With no watermark, windows never close."""
    window = F.window(
        "event_time",
        to_interval_string(windows.size),
        to_interval_string(windows.slide),
    )
    return (
        events.groupBy(window, "action_type")
        .agg(count("*").alias("cnt"))
        .selectExpr(
            "window.start AS window_start",
            "window.end AS window_end",
            "* EXCEPT (window)",
        )
    )


class AllWindowCounts(StreamJob):
    """Maintain counts for every window, including all late events, in a table and a temp view.

    In ``update`` mode a batch writes only the changed counts; in ``complete`` mode it
    rewrites them all. In both modes the view exposes the full result after each batch.

    State never expires, so it is stored in RocksDB. ``state_partitions`` is fixed on the first
    run and defaults to the session's shuffle partitions. Tasks pre-aggregate before the
    shuffle, so a few partitions are enough unless ``action_type`` has very high cardinality.
    """

    columns = ("event_time", "action_type")

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        view: str = "window_counts",
        mode: Literal["update", "complete"] = "update",
        windows: SlidingWindows = DEFAULT_WINDOWS,
        state_partitions: int | None = None,
    ):
        super().__init__(spark, path)
        self.view = view
        self._mode = mode
        self._windows = windows
        self._state_partitions = state_partitions

    def sql_settings(self) -> dict[str, str]:
        if self._state_partitions is None:
            return ROCKSDB_SETTINGS
        return ROCKSDB_SETTINGS | {
            "spark.sql.shuffle.partitions": str(self._state_partitions)
        }

    def _open_table(self) -> Table:
        return Table(self.spark, self.folder / "counts", WINDOW_KEY, COUNTS_SCHEMA)

    def _refresh_view(self) -> None:
        self.result().createOrReplaceTempView(self.view)

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        self._refresh_view()
        counts = running_counts(stream, self._windows)
        return table_writer(
            counts, self._open_table(), self._mode, then=self._refresh_view
        )

    def result(self) -> DataFrame:
        return self._open_table().read()


class _WatermarkedWindowCounts(DeliveryJob):
    """Base class for counts whose windows close once event time is ``lateness`` past their end.

    The high-water mark is committed with the counts after each input batch. Spark's watermark only
    advances per micro-batch, so a backlog of input batches after downtime would admit late events.
    """

    columns = ("event_time", "action_type", "batch_no")

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        lateness: timedelta = ALLOWED_LATENESS,
        windows: SlidingWindows = DEFAULT_WINDOWS,
    ):
        super().__init__(spark, path)
        self._lateness = lateness
        self._windows = windows

    def _is_open(self, high_water: int | None) -> Column:
        if high_water is None:
            return lit(True)
        return col("window_end") > shift_time(
            timestamp_literal(high_water), -self._lateness
        )

    def _counts_in_time(self, batch: Batch, high_water: int | None) -> DataFrame:
        return sliding_counts(batch.rows, self._windows).filter(
            self._is_open(high_water)
        )


class OpenWindowCounts(_WatermarkedWindowCounts):
    """Upsert window counts, recording the last batch to increment each as ``last_batch_no``.

    Each batch reads only the windows that are still open.
    """

    @cached_property
    def _counts(self) -> Table:
        schema = f"{COUNTS_SCHEMA}, last_batch_no bigint"
        return Table(self.spark, self.folder / "counts", WINDOW_KEY, schema)

    def running_state(self) -> DataFrame:
        """Return the counts for open windows, which the next batch can still update."""
        is_open = self._is_open(self._counts.notes.get("high_water"))
        return self._counts.read(lambda df: df.filter(is_open)).drop("last_batch_no")

    def take(self, batch_no: int, batch: Batch) -> None:
        if batch.newest is None:
            return
        prev_high_water = self._counts.notes.get("high_water")
        batch_counts = self._counts_in_time(batch, prev_high_water).withColumn(
            "batch_no", lit(batch_no)
        )
        updated_counts = (
            batch_counts.unionByName(self.running_state(), allowMissingColumns=True)
            .groupBy(*WINDOW_KEY)
            .agg(
                *sum_columns("cnt"),
                F.max("batch_no").cast("long").alias("last_batch_no"),
            )
            .filter(all_not_null("last_batch_no"))
        )
        self._counts.upsert(
            updated_counts,
            batch.step,
            high_water=max_timestamp(prev_high_water, batch.newest),
        )

    def result(self) -> DataFrame:
        return self._counts.read()


class ClosedWindowCounts(_WatermarkedWindowCounts):
    """Append each window's final counts once, when the window closes. They are never updated."""

    @cached_property
    def _closed(self) -> Table:
        return Table(self.spark, self.folder / "counts", schema=COUNTS_SCHEMA)

    @cached_property
    def _open(self) -> Table:
        return Table(self.spark, self.folder / "open", schema=COUNTS_SCHEMA)

    def running_state(self) -> DataFrame:
        """Return the counts for open windows, which the next batch can still update."""
        return self._open.read()

    def take(self, batch_no: int, batch: Batch) -> None:
        if batch.newest is None:
            return
        prev_high_water = self._open.notes.get("high_water")
        high_water = max_timestamp(prev_high_water, batch.newest)
        counts = self._counts_in_time(batch, prev_high_water).unionByName(
            self.running_state()
        )
        totals = counts.groupBy(*WINDOW_KEY).agg(*sum_columns("cnt"))
        self._closed.append(totals.filter(~self._is_open(high_water)), batch.step)
        # Commit the open windows last so that a retried step closes the same windows.
        self._open.replace(
            totals.filter(self._is_open(high_water)), batch.step, high_water=high_water
        )

    def result(self) -> DataFrame:
        return self._closed.read()
