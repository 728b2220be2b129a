"""Approximate streaming aggregations whose state size is independent of id cardinality."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from marketweave.functions.times import (
    DAY,
    DEFAULT_WINDOWS,
    SlidingWindows,
    time_bucket_index,
)
from marketweave.operators import sketches
from marketweave.storage.commits import Step
from marketweave.storage.table import Table
from marketweave.streaming.base import TableJob


class EstimatedCounters(TableJob):
    """Count events exactly and estimate distinct users, sellers and products per sliding window.

    Each window stores three HyperLogLog sketches, and events are merged in however late they are.
    Sketches are partitioned by day, and a batch reads only the partitions it updates.
    """

    columns = ("event_time", *sketches.SKETCHED_IDS.values())

    def __init__(
        self, spark: SparkSession, path: str, windows: SlidingWindows = DEFAULT_WINDOWS
    ):
        super().__init__(spark, path)
        self._windows = windows
        schema = "window_start timestamp, cnt bigint, users binary, sellers binary, products binary"
        day = time_bucket_index("window_start", DAY)
        self._sketches = Table(
            spark, self.folder / "sketches", ["window_start"], schema, day
        )

    def update(self, events: DataFrame, step: Step) -> None:
        batch_sketches = sketches.window_sketches(events, self._windows)
        self._sketches.merge(batch_sketches, sketches.window_sketch_merge_aggs(), step)

    def result(self) -> DataFrame:
        return sketches.window_estimates(self._sketches.read())


class HotVertices(TableJob):
    """Find heavy hitters among users, sellers and products using a fixed number of counters.

    After ``N`` events, each ``cnt`` undercounts by at most ``N / resolution``. Every id with at
    least twice that many events is reported, and ids with fewer than that many never are.
    """

    columns = tuple(sketches.SKETCHED_IDS.values())

    def __init__(self, spark: SparkSession, path: str, resolution: int = 1_000):
        super().__init__(spark, path)
        self._resolution = resolution
        schema = "type string, id string, cnt bigint"
        self.counters = Table(spark, self.folder / "counters", schema=schema)

    def update(self, events: DataFrame, step: Step) -> None:
        counters = sketches.update_frequent_ids(
            self.counters.read(), events, self._resolution
        )
        self.counters.replace(counters, step, events=self._events() + events.count())

    def _events(self) -> int:
        return self.counters.notes.get("events", 0)

    def result(self) -> DataFrame:
        return self.counters.read().filter(
            col("cnt") * self._resolution >= self._events()
        )
