"""Base classes for streaming jobs: storage, checkpointing and exactly-once batch processing."""

from abc import ABC, abstractmethod
from collections.abc import Collection
from dataclasses import dataclass, replace
from threading import Lock
from typing import Any, ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from marketweave.functions.times import HOUR, to_micros
from marketweave.model import EVENT_FIELDS
from marketweave.session import REPEATED_PLAN_SETTINGS, coalesce_if_small, settings
from marketweave.storage.commits import Step
from marketweave.storage.files import Folder
from marketweave.storage.parquet import PARQUET_SETTINGS
from marketweave.storage.scratch import scratch_scope

_STREAM_SETTINGS = PARQUET_SETTINGS | REPEATED_PLAN_SETTINGS

# Renames on a mounted disk are already atomic; Spark's default manager spawns processes to be safe.
_MOUNTED_DISK_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing."
        "FileSystemBasedCheckpointFileManager"
    )
}

# For state that never expires: store it off-heap and checkpoint only each batch's changes.
ROCKSDB_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_HOUR_START = (
    f"unix_micros(event_time) - pmod(unix_micros(event_time), {to_micros(HOUR)})"
)

# Statistics computed before a batch is processed, keyed by the input column they require.
_STATS_BY_COLUMN = {
    "event_time": (
        "unix_micros(min(event_time)) AS oldest",
        "unix_micros(max(event_time)) AS newest",
        f"collect_set({_HOUR_START}) AS hour_starts",
    ),
    "batch_no": (
        "collect_set(batch_no) AS deliveries",
        "count_if(batch_no IS NULL) AS unnumbered",
    ),
    "blank": ("count_if(blank) AS blank_lines",),
}

# Jobs that start concurrently must not see each other's settings.
_START_LOCK = Lock()


class StreamJob(ABC):
    """A streaming query that stores its checkpoint and outputs under ``path``.

    A job restarted on the same path resumes from its checkpoint. Spark then replays the
    unfinished micro-batch, and each output skips the steps it has already committed.
    """

    # Required input columns, and optional columns that are used when present.
    columns: ClassVar[tuple[str, ...]] = EVENT_FIELDS
    optional_columns: ClassVar[tuple[str, ...]] = ()

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)

    def start(self, stream: DataFrame, **trigger: Any) -> StreamingQuery:
        """Start the query. ``trigger`` takes Spark trigger options, such as ``availableNow=True``."""
        self.folder.make()
        extra_cols = [name for name in self.optional_columns if name in stream.columns]
        writer = self.writer(stream.select(*self.columns, *extra_cols))
        writer = writer.option("checkpointLocation", self.folder / "checkpoint")
        disk_settings = _MOUNTED_DISK_SETTINGS if self.folder.is_mounted else {}
        # A query copies the session's settings at startup, so these apply to this query only.
        with _START_LOCK, settings(
            self.spark, _STREAM_SETTINGS | disk_settings | self.sql_settings()
        ):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def sql_settings(self) -> dict[str, str]:
        """Return the session setting overrides for this job's query."""
        return {}

    @abstractmethod
    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Build the writer from the input stream to the job's outputs, without starting it."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output that the job has stored so far."""


@dataclass(frozen=True)
class Batch:
    """A batch of rows with statistics computed in a single pass.

    Attributes:
        rows: the batch data, cached during processing if the job enables caching.
        step: the batch's position in the stream, which outputs use to detect replays.
        size: the row count.
        oldest, newest: the minimum and maximum event time in epoch microseconds, if any.
        hour_starts: the start of each hour that contains an event.
        deliveries: the distinct ``batch_no`` values.
        unnumbered: the number of rows with a null ``batch_no``.
        blank_lines: the number of rows that represent blank feed lines rather than events.
    """

    rows: DataFrame
    step: Step
    size: int
    oldest: int | None = None
    newest: int | None = None
    hour_starts: Collection[int] = ()
    deliveries: Collection[int] = ()
    unnumbered: int = 0
    blank_lines: int = 0

    @classmethod
    def of(cls, df: DataFrame, step: Step) -> "Batch":
        """Build a batch from ``df``, computing its statistics in a single Spark job."""
        stat_exprs = [
            expr for name in df.columns for expr in _STATS_BY_COLUMN.get(name, ())
        ]
        with settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
            stats = df.selectExpr("count(*) AS size", *stat_exprs).first().asDict()
        return cls(df, step, **stats)

    @property
    def hours(self) -> list[tuple[int, int]]:
        """The inclusive bounds, in epoch microseconds, of each hour that contains an event."""
        return [(start, start + to_micros(HOUR) - 1) for start in self.hour_starts]


class TableJob(StreamJob):
    """A job that persists its state in tables and updates them from each micro-batch.

    Use this for state that must not be evicted by a watermark, or that readers need to query.
    """

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.foreachBatch(self.process)

    def process(self, df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch idempotently, so replays and retries after a failure are safe."""
        with scratch_scope():
            self.update(df, (batch_id,))

    @abstractmethod
    def update(self, df: DataFrame, step: Step) -> None:
        """Update the job's tables, passing ``step`` to every write."""


class BatchJob(TableJob):
    """A table job that caches each micro-batch for repeated reads and computes its statistics."""

    # Caching makes each task hold all of its input. Jobs with few, narrow reads disable it.
    caches_batches: ClassVar[bool] = True

    def update(self, df: DataFrame, step: Step) -> None:
        if self.caches_batches:
            df.persist()
        try:
            batch = Batch.of(df, step)
            self.apply(replace(batch, rows=coalesce_if_small(df, batch.size)))
        finally:
            df.unpersist()

    @abstractmethod
    def apply(self, batch: Batch) -> None:
        """Update the job's tables, passing ``batch.step`` to every write."""


class DeliveryJob(BatchJob):
    """A job whose result depends on the boundaries between input batches (deliveries).

    Rows are split by ``batch_no``, so a backlog built up during downtime gives the same result as
    processing each delivery separately. A null ``batch_no`` defaults to the micro-batch ID.
    """

    columns = (*EVENT_FIELDS, "batch_no")

    def apply(self, batch: Batch) -> None:
        (batch_id,) = batch.step
        df = batch.rows
        batch_numbers = set(batch.deliveries)
        if batch.unnumbered:
            df = df.fillna(batch_id, ["batch_no"])
            batch_numbers = batch_numbers | {batch_id}
        for batch_no in sorted(batch_numbers):
            step = (batch_id, batch_no)
            if len(batch_numbers) == 1:
                self.take(batch_no, replace(batch, rows=df, step=step))
            else:
                self.take(batch_no, Batch.of(df.filter(f"batch_no = {batch_no}"), step))

    @abstractmethod
    def take(self, batch_no: int, delivery: Batch) -> None:
        """Update the job's tables from one delivery, passing ``delivery.step`` to every write."""


def max_timestamp(*timestamps: int | None) -> int | None:
    """Return the latest non-null timestamp, or ``None`` if there is none."""
    return max((ts for ts in timestamps if ts is not None), default=None)
