"""Event ingestion: persist the feed, capture late events and remove duplicates."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.streaming import DataStreamWriter

from marketweave.functions.measures import all_not_null
from marketweave.functions.times import timestamp_literal, shift_time, utc_date
from marketweave.model import EVENT_FIELDS, EVENT_DDL, ALLOWED_LATENESS
from marketweave.operators.activity import filter_active_events
from marketweave.storage.table import Table
from marketweave.streaming.base import Batch, DeliveryJob, StreamJob, max_timestamp
from marketweave.streaming.sinks import append_writer, read_appended_rows


class DailyEventTable(StreamJob):
    """Append every event to a Parquet table partitioned by UTC ``event_date``."""

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        with_date = stream.withColumn("event_date", utc_date("event_time"))
        return append_writer(with_date, self.folder / "events").partitionBy(
            "event_date"
        )

    def result(self) -> DataFrame:
        return read_appended_rows(
            self.spark, self.folder / "events", f"{EVENT_DDL}, event_date date"
        )


class LateEvents(DeliveryJob):
    """Capture events behind their batch's watermark (``mark``), which Spark would silently drop.

    The watermark is the latest event time of all earlier batches minus ``lateness``. That event
    time is committed together with each batch's rows, so it survives a restart.

    Batches are not cached: each is read once for its time range and again for its late rows.
    """

    caches_batches = False

    def __init__(
        self, spark: SparkSession, path: str, lateness: timedelta = ALLOWED_LATENESS
    ):
        super().__init__(spark, path)
        self._lateness = lateness
        schema = f"{EVENT_DDL}, batch_no bigint, mark timestamp"
        self._late = Table(spark, self.folder / "late", schema=schema)

    def take(self, batch_no: int, batch: Batch) -> None:
        high_water = self._late.notes.get("high_water")
        watermark = shift_time(timestamp_literal(high_water), -self._lateness)
        late_events = batch.rows.filter(col("event_time") < watermark).withColumn(
            "mark", watermark
        )
        self._late.append(
            late_events, batch.step, high_water=max_timestamp(high_water, batch.newest)
        )

    def result(self) -> DataFrame:
        return self._late.read()


class DeduplicatedEvents(DeliveryJob):
    """Deduplicate events, recording each one's first on-time batch as ``first_batch_no``.

    Events with a null time or more than ``lateness`` behind earlier batches are dropped. The cutoff
    has microsecond precision, unlike Spark's millisecond watermark. Only events since the cutoff
    can still be duplicated, so those are kept in ``remembered`` and older ones are evicted.
    """

    def __init__(
        self, spark: SparkSession, path: str, lateness: timedelta = ALLOWED_LATENESS
    ):
        super().__init__(spark, path)
        self._lateness = lateness
        schema = f"{EVENT_DDL}, first_batch_no bigint"
        self._passed = Table(spark, self.folder / "events", schema=schema)
        self.remembered = Table(spark, self.folder / "remembered", schema=EVENT_DDL)

    def take(self, batch_no: int, batch: Batch) -> None:
        if batch.newest is None:
            return
        high_water = self.remembered.notes.get("high_water", batch.oldest)
        on_time_events = filter_active_events(batch.rows, high_water, self._lateness)
        # Previously seen events get a null batch_no, so one aggregation identifies the new events.
        combined = on_time_events.unionByName(
            self.remembered.read(), allowMissingColumns=True
        )
        first_batch_no = expr(
            "if(any(batch_no IS NULL), NULL, min(batch_no)) AS first_batch_no"
        )
        events = combined.groupBy(*EVENT_FIELDS).agg(first_batch_no)
        self._passed.append(events.filter(all_not_null("first_batch_no")), batch.step)

        # Commit the deduplication state last so that a retried step treats the same events as new.
        high_water = max(high_water, batch.newest)
        recent_events = (
            filter_active_events(combined, high_water, self._lateness)
            .drop("batch_no")
            .distinct()
        )
        self.remembered.replace(recent_events, batch.step, high_water=high_water)

    def result(self) -> DataFrame:
        return self._passed.read()
