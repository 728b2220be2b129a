"""Replay historical data to streaming jobs as incoming files, batch by batch."""

import json
from abc import ABC, abstractmethod
from collections.abc import Iterable, Sequence
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from marketweave.operators.loads import compute_batch_digests
from marketweave.session import MIN_ROWS_PER_TASK, settings, unsorted_write_settings
from marketweave.sources.feed import stream_lines
from marketweave.storage.files import Folder
from marketweave.storage.parquet import write_parquet

Arrival = Sequence[str]

# (batch number, row count, content digest). Each staged write lists its digests in a manifest.
Digest = tuple[int, int, str]
_DIGESTS_FILE = "_deliveries.json"

# Split the history into enough files for a single batch to keep all cores busy.
_FILES_PER_CORE = 12


class Replay(ABC):
    """Base class that stages historical data by ``batch_no`` and moves it into a streaming inbox.

    Staging is one parallel write without a shuffle. Each arrival (a group of batches) is published
    with one folder rename, so a job sees all of its files in the same micro-batch. An existing
    replay resumes where it stopped, and later batches are appended. Raises ``ValueError`` if a
    previously staged batch has changed or a new batch precedes one that is already staged.
    """

    def __init__(self, rows: DataFrame, path: str):
        self._rows = rows
        self._folder = Folder(rows.sparkSession, path)
        for name in ("inbox", "layouts", "waiting"):
            self._folder.make(name)
        self.inbox = self._folder / "inbox"
        if new_digests := self._new_deliveries():
            self._add_layout(new_digests)
        for layout in self._folder.names("layouts"):
            for name in self._folder.names(f"layouts/{layout}"):
                self._folder.move(
                    f"layouts/{layout}/{name}", self._folder / f"waiting/{name}"
                )
        self._dispatch()

    def _new_deliveries(self) -> list[Digest]:
        """Return the digests of batches that have not been staged yet."""
        staged_digests = {
            tuple(digest)
            for layout in self._folder.names("layouts")
            for digest in json.loads(
                self._folder.read_text(f"layouts/{layout}/{_DIGESTS_FILE}")
            )
        }
        new_digests = sorted(
            set(map(tuple, compute_batch_digests(self._rows).collect()))
            - staged_digests
        )
        if (
            staged_digests
            and new_digests
            and new_digests[0][0] <= max(staged_digests)[0]
        ):
            raise ValueError(
                f"delivery {new_digests[0][0]} is not as {self._folder.path} has replayed it; "
                "number new rows after all earlier ones, or use a new output folder"
            )
        return new_digests

    def _add_layout(self, digests: list[Digest]) -> None:
        spark = self._rows.sparkSession
        first_batch_no = digests[0][0]
        num_files = spark.sparkContext.defaultParallelism * _FILES_PER_CORE
        rows_per_file = max(
            MIN_ROWS_PER_TASK, sum(count for _, count, _ in digests) // num_files
        )
        staging_dir = self._folder.new_subfolder("draft")
        file_size_conf = {"spark.sql.files.maxRecordsPerFile": str(rows_per_file)}
        with settings(spark, unsorted_write_settings(spark) | file_size_conf):
            self._lay_out(
                self._rows.filter(col("batch_no") >= first_batch_no), staging_dir.path
            )
        self._folder.write_text(
            f"{staging_dir.name}/{_DIGESTS_FILE}", json.dumps(digests)
        )
        self._folder.move(
            staging_dir.name, self._folder / f"layouts/from-{first_batch_no}"
        )

    @abstractmethod
    def _lay_out(self, rows: DataFrame, path: str) -> None:
        """Write one ``<name>=<batch_no>`` partition per batch."""

    @property
    @abstractmethod
    def stream(self) -> DataFrame:
        """A streaming DataFrame that reads from the inbox."""

    def arrivals(self, max_groups: int | None = None) -> list[Arrival]:
        """Return pending batches in order, one per group or in at most ``max_groups`` groups."""
        pending = sorted(self._folder.names("waiting"), key=_parse_batch_no)
        group_size = ceil(len(pending) / max_groups) if max_groups and pending else 1
        return [
            pending[start : start + group_size]
            for start in range(0, len(pending), group_size)
        ]

    def deliver(self, arrival: Arrival) -> None:
        """Move a group of batches into the inbox atomically."""
        self._folder.make("loading")
        for name in arrival:
            self._folder.move(f"waiting/{name}", self._folder / f"loading/{name}")
        self._dispatch()

    def _dispatch(self) -> None:
        if batch_dirs := self._folder.names("loading"):
            self._folder.move(
                "loading", f"{self.inbox}/from-{min(map(_parse_batch_no, batch_dirs))}"
            )

    def play(self, arrivals: Iterable[Arrival], *queries: StreamingQuery) -> None:
        """Deliver each arrival after the running queries have processed all previous input."""

        def drain_queries() -> None:
            for query in queries:
                query.processAllAvailable()

        drain_queries()
        for arrival in arrivals:
            self.deliver(arrival)
            drain_queries()


class RowReplay(Replay):
    """Replay typed rows as Parquet files."""

    def _lay_out(self, rows: DataFrame, path: str) -> None:
        write_parquet(rows.withColumn("delivery", col("batch_no")), path, "delivery")

    @property
    def stream(self) -> DataFrame:
        reader = self._rows.sparkSession.readStream.schema(self._rows.schema)
        return reader.parquet(self.inbox, recursiveFileLookup=True)


class FeedReplay(Replay):
    """Replay raw feed lines as JSON Lines files."""

    def _lay_out(self, rows: DataFrame, path: str) -> None:
        rows.select("line", "batch_no").write.partitionBy("batch_no").text(path)

    @property
    def stream(self) -> DataFrame:
        return stream_lines(self._rows.sparkSession, self.inbox)


def _parse_batch_no(delivery: str) -> int:
    return int(delivery.partition("=")[2])
