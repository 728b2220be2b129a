"""Graph snapshots whose stats, vertices and edges are published atomically."""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, expr, lit, timestamp_micros

from marketweave.functions.times import timestamp_literal
from marketweave.model import (
    COUNTERS,
    INTERACTIONS_COUNTER,
    SECTION_COLUMNS,
    VERTEX_COUNTERS,
)
from marketweave.operators import graph
from marketweave.operators.activity import compute_summary_counters
from marketweave.operators.documents import union_sections
from marketweave.operators.joins import spread_join
from marketweave.storage.commits import CommitLog, Step
from marketweave.storage.files import Folder
from marketweave.storage.parquet import read_parquet, write_parquet

_SNAPSHOT_METADATA_COLUMNS = ("batch_no", "snapshot_time")
_ENTRY_SCHEMA = """
    id string, type string, label string, in_degree bigint, out_degree bigint, degree bigint,
    src string, dst string, relationship string, price double, snapshot string, section string
"""
_COMMIT_SCHEMA = f"""batch struct<
    batch_no: bigint, events_read: bigint, snapshot: string, moment: bigint,
    {", ".join(f"{name}: bigint" for name in COUNTERS)}
>"""
_PROGRESS_SCHEMA = """progress struct<
    batch_no: bigint, status: string,
    active_events: bigint, vertices_saved: bigint, edges_saved: bigint
>"""

SAVED = "saved"
TIMELESS = "timeless"
EMPTY = "empty"


class BatchProgress(NamedTuple):
    """The outcome of a batch: ``SAVED`` if it has a snapshot, otherwise ``TIMELESS`` or ``EMPTY``."""

    batch_no: int
    status: str
    active_events: int = 0
    vertices_saved: int = 0
    edges_saved: int = 0


@dataclass(frozen=True)
class Snapshot:
    """A graph represented as stats, vertices and edges DataFrames."""

    stats: DataFrame
    vertices: DataFrame
    edges: DataFrame

    @classmethod
    def of(cls, events: DataFrame) -> "Snapshot":
        """Build a graph snapshot from events."""
        stats = compute_summary_counters(events).select(*COUNTERS)
        return cls(stats, graph.vertex_degrees(events), graph.edges(events))


class SnapshotStore:
    """Stores every snapshot published by a stream and tracks the current one.

    Vertices and edges are Parquet files in ``snapshot=<name>/section=<vertices or edges>``. The
    stats are in the JSON commit that references that folder, so all three are published atomically.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._log = CommitLog(self._folder)

    def covers(self, step: Step) -> bool:
        """Return whether this stream step is already committed."""
        return self._log.covers(step)

    def publish(
        self,
        events: DataFrame,
        moment: int,
        step: Step,
        batch_no: int,
        events_read: int,
    ) -> None:
        """Publish the graph of ``events`` as the current snapshot, timestamped with ``moment``."""
        if self.covers(step):
            return
        head = self._log.head()
        folder = self._folder.new_subfolder(f"snapshot={batch_no}")
        batch = {
            "batch_no": batch_no,
            "events_read": events_read,
            "snapshot": folder.name.removeprefix("snapshot="),
            "moment": moment,
            **_write_graph(events, folder.path),
        }
        active_count = batch[INTERACTIONS_COUNTER]
        vertex_count = sum(batch[name] for name in VERTEX_COUNTERS.values())
        progress = BatchProgress(
            batch_no, SAVED, active_count, vertex_count, active_count + batch["offers"]
        )
        self._log.commit(
            head, step, batch=batch, current=batch, progress=progress._asdict()
        )

    def pass_over(self, step: Step, batch_no: int, events_read: int) -> None:
        """Commit a batch without a snapshot, leaving the current snapshot unchanged."""
        if not self.covers(step):
            batch = {"batch_no": batch_no, "events_read": events_read}
            progress = BatchProgress(batch_no, TIMELESS if events_read else EMPTY)
            self._log.commit(
                self._log.head(), step, batch=batch, progress=progress._asdict()
            )

    def last_progress(self) -> BatchProgress:
        """Return the outcome of the most recently committed batch."""
        return BatchProgress(**self._log.head()["progress"])

    def progress(self) -> DataFrame:
        """Return one ``BatchProgress`` row per committed batch."""
        return self._log.as_rows(self._spark, _PROGRESS_SCHEMA).select("progress.*")

    def current(self) -> Snapshot:
        """Return the latest snapshot, or zero counters, a null time and empty tables if none exists."""
        batch = self._log.head().get("current", {})
        metadata_cols = {
            "batch_no": lit(batch.get("batch_no")).cast("long"),
            "snapshot_time": timestamp_literal(batch.get("moment")),
        }
        counters = {name: lit(batch.get(name, 0)).cast("long") for name in COUNTERS}
        stats = self._spark.range(1, numPartitions=1).withColumns(
            metadata_cols | counters
        )
        return _to_snapshot(
            stats, self._entries(batch.get("snapshot")).withColumns(metadata_cols)
        )

    def history(self) -> Snapshot:
        """Return the union of all snapshots, identified by ``batch_no`` and ``snapshot_time``."""
        stats = self.batches().filter("snapshot IS NOT NULL")
        # All folders are scanned; the join filters out uncommitted output from failed batches.
        entries = self._entries("*" if "current" in self._log.head() else None)
        committed_entries = spread_join(
            entries, stats.select("snapshot", *_SNAPSHOT_METADATA_COLUMNS), ["snapshot"]
        )
        return _to_snapshot(stats, committed_entries)

    def batches(self) -> DataFrame:
        """Return one row per committed batch, with ``events_read`` and any snapshot stats."""
        batches_df = self._log.as_rows(self._spark, _COMMIT_SCHEMA).select("batch.*")
        return batches_df.withColumn("snapshot_time", timestamp_micros("moment")).drop(
            "moment"
        )

    def _entries(self, pattern: str | None) -> DataFrame:
        subfolders = [f"snapshot={pattern}"] if pattern else []
        return read_parquet(self._spark, self._folder.path, subfolders, _ENTRY_SCHEMA)


def _write_graph(events: DataFrame, path: str) -> dict[str, int]:
    """Write vertices and edges in one job, and return the counters observed during the write."""
    action_obs = Observation()
    offer_obs = Observation()
    vertex_obs = Observation()
    vertex_count_exprs = [
        f"count_if(type = '{kind}') AS {name}" for kind, name in VERTEX_COUNTERS.items()
    ]
    action_count_expr = count("*").alias(INTERACTIONS_COUNTER)
    actions = graph.action_edges(events).observe(action_obs, action_count_expr)
    offers = graph.offer_edges(events).observe(offer_obs, count("*").alias("offers"))
    entries = union_sections(
        vertices=graph.vertex_degrees(events).observe(
            vertex_obs, *map(expr, vertex_count_exprs)
        ),
        edges=actions.unionByName(offers),
    )
    write_parquet(entries, path, "section")
    return action_obs.get | offer_obs.get | vertex_obs.get


def _to_snapshot(stats: DataFrame, entries: DataFrame) -> Snapshot:
    def select_section(name: str) -> DataFrame:
        return entries.filter(col("section") == name).select(
            *_SNAPSHOT_METADATA_COLUMNS, *SECTION_COLUMNS[name]
        )

    return Snapshot(
        stats.select(*_SNAPSHOT_METADATA_COLUMNS, *COUNTERS),
        select_section("vertices"),
        select_section("edges"),
    )
