"""Jobs that publish a snapshot of the live graph after each batch."""

from collections.abc import Callable
from datetime import timedelta
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from marketweave.functions.times import to_micros
from marketweave.model import ACTIVE_WINDOW, EVENT_FIELDS, EVENT_SCHEMA
from marketweave.operators.activity import filter_active_events
from marketweave.storage.snapshots import BatchProgress, SnapshotStore
from marketweave.storage.table import Table
from marketweave.streaming.base import Batch, DeliveryJob, max_timestamp


class BatchGraphs(DeliveryJob):
    """Build one graph per batch from its events within ``span`` of its latest event time.

    A batch with no event times publishes nothing and leaves the current snapshot in place.
    ``on_batch`` is called after each batch is recorded. The input can be events or parsed
    feed lines. With feed lines, even a batch containing only blank lines is recorded.
    """

    optional_columns = ("blank",)

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        span: timedelta = ACTIVE_WINDOW,
        on_batch: Callable[[BatchProgress], None] | None = None,
    ):
        super().__init__(spark, path)
        self.snapshots = SnapshotStore(spark, self.folder / "snapshots")
        self._span = span
        self._on_batch = on_batch

    def take(self, batch_no: int, batch: Batch) -> None:
        snapshot_time, active_events = self._active(batch)
        events_read = batch.size - batch.blank_lines
        if snapshot_time is None:
            self.snapshots.pass_over(batch.step, batch_no, events_read)
        else:
            self.snapshots.publish(
                active_events, snapshot_time, batch.step, batch_no, events_read
            )
        if self._on_batch:
            self._on_batch(self.snapshots.last_progress())

    def _active(self, batch: Batch) -> tuple[int | None, DataFrame]:
        """Return the snapshot time and the active events after this batch."""
        return batch.newest, filter_active_events(batch.rows, batch.newest, self._span)

    def result(self) -> DataFrame:
        """Return the vertices of all published snapshots."""
        return self.snapshots.history().vertices


class RollingGraph(BatchGraphs):
    """After each batch, build the graph of all events within ``span`` of the high-water mark.

    A small or stale batch therefore adds to the graph instead of replacing it. Only events
    that are still active are retained between batches.
    """

    @cached_property
    def carried(self) -> Table:
        """State table of active events, with the latest event time as ``high_water`` metadata."""
        return Table(self.spark, self.folder / "active", schema=EVENT_SCHEMA)

    def _active(self, batch: Batch) -> tuple[int | None, DataFrame]:
        high_water = max_timestamp(self.carried.notes.get("high_water"), batch.newest)
        if batch.newest is not None and batch.newest >= high_water - to_micros(
            self._span
        ):
            combined = batch.rows.select(*EVENT_FIELDS).unionByName(self.carried.read())
            active_events = filter_active_events(combined, high_water, self._span)
            self.carried.replace(active_events, batch.step, high_water=high_water)
        return high_water, self.carried.read()
