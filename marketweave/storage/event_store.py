"""Event storage partitioned by UTC hour, with a small live store and an archive for expired data."""

from datetime import timedelta
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit
from pyspark.sql.types import StructType

from marketweave.functions.times import (
    HOUR,
    to_micros,
    time_bucket_index,
    time_bucket_start,
)
from marketweave.model import ACTIVE_WINDOW, ALLOWED_LATENESS
from marketweave.operators.activity import max_event_time
from marketweave.operators.loads import find_new_rows
from marketweave.storage.files import Folder
from marketweave.storage.parquet import write_parquet

LIVE, ARCHIVE = "live", "archive"

# The folder where Spark writes rows with a null partition value.
_NULL_HOUR_PARTITION = "hour=__HIVE_DEFAULT_PARTITION__"


class EventStore:
    """Events stored as Parquet in ``<path>/live/hour=<n>`` and ``<path>/archive/hour=<n>``.

    ``n`` is hours since the epoch. Files are only ever moved, each with a single rename, so a row
    is always in exactly one location and an interrupted run can be completed by rerunning it.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._schema = StructType(list(schema)).add("hour", "long")
        for store in (LIVE, ARCHIVE, "loads"):
            self._folder.make(store)

    def load(self, events: DataFrame, load_id: str) -> None:
        """Append events to the live store. Idempotent for a given ``load_id``."""
        load_dir = f"loads/{load_id}"
        if not self._folder.exists(load_dir):
            # Rebalance to write few files per hour while still splitting skewed partitions.
            hourly_df = events.withColumn("hour", time_bucket_index("event_time", HOUR))
            staging_dir = self._folder.new_subfolder("draft")
            write_parquet(hourly_df.hint("rebalance", "hour"), staging_dir.path, "hour")
            self._folder.move(staging_dir.name, self._folder / load_dir)
        self._finish(load_id)

    def catch_up(self, events: DataFrame) -> None:
        """Load the events that are not yet in either store. Requires a ``batch_no`` column."""
        for load_id in self._folder.names("loads"):
            self._finish(load_id)
        if self._folder.names(LIVE) or self._folder.names(ARCHIVE):
            events = find_new_rows(events, self._read(LIVE).union(self._read(ARCHIVE)))
        self.load(events, uuid4().hex)

    def _finish(self, load_id: str) -> None:
        for partition in self._folder.names(f"loads/{load_id}"):
            self._move_hour(partition, f"loads/{load_id}", LIVE)

    def archive_expired(
        self, retention: timedelta = ACTIVE_WINDOW + ALLOWED_LATENESS
    ) -> None:
        """Archive the null partition and hours ending at least ``retention`` before the latest event."""
        partitions = self._folder.names(LIVE)
        partitions_by_hour = {
            int(name.split("=")[1]): name
            for name in partitions
            if name != _NULL_HOUR_PARTITION
        }
        expired = [name for name in partitions if name == _NULL_HOUR_PARTITION]
        if partitions_by_hour:
            latest_time = max_event_time(
                self._read(f"{LIVE}/{partitions_by_hour[max(partitions_by_hour)]}")
            )
            cutoff_hour = (latest_time - to_micros(retention)) // to_micros(HOUR)
            expired += [
                name for hour, name in partitions_by_hour.items() if hour < cutoff_hour
            ]
        for name in expired:
            self._move_hour(name, LIVE, ARCHIVE)

    def read(self, store: str) -> DataFrame:
        """Read the events in ``LIVE`` or ``ARCHIVE``, adding an ``hour_start`` column."""
        hour_start = time_bucket_start(col("hour"), HOUR)
        return self._read(store).withColumn("hour_start", hour_start).drop("hour")

    def inventory(self) -> DataFrame:
        """Return the row count and the earliest and latest event times per hour and store."""
        live_df = self.read(LIVE).withColumn("store", lit(LIVE))
        archive_df = self.read(ARCHIVE).withColumn("store", lit(ARCHIVE))
        return (
            live_df.unionByName(archive_df)
            .groupBy("hour_start", "store")
            .agg(
                count("*").alias("cnt"),
                F.min("event_time").alias("oldest"),
                F.max("event_time").alias("newest"),
            )
        )

    def _read(self, name: str) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(self._folder / name)

    def _move_hour(self, partition: str, source: str, target: str) -> None:
        """Move an hourly partition, file by file if the target already has it (late events)."""
        if not self._folder.exists(f"{target}/{partition}"):
            self._folder.move(
                f"{source}/{partition}", self._folder / f"{target}/{partition}"
            )
            return
        for name in self._folder.names(f"{source}/{partition}"):
            self._folder.move(
                f"{source}/{partition}/{name}",
                self._folder / f"{target}/{partition}/{name}",
            )
