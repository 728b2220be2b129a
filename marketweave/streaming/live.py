"""Run the window count job and the graph job concurrently on the same feed."""

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from threading import Event
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketweave.functions.times import floor_time
from marketweave.model import COUNTERS, EVENT_FIELDS, WINDOW_SLIDE
from marketweave.operators.windows import latest_window_counts
from marketweave.sources.feed import parse_lines
from marketweave.storage.snapshots import SAVED, BatchProgress
from marketweave.storage.state_document import write_state_document
from marketweave.streaming.graphs import BatchGraphs, RollingGraph
from marketweave.streaming.window_counts import AllWindowCounts

_POLL_INTERVAL_SECONDS = 0.25


def print_rows(rows: DataFrame) -> None:
    """Print the first rows as a table."""
    rows.show(truncate=False)


def print_progress(batch: BatchProgress) -> None:
    """Print a one-line summary of a batch's outcome."""
    counts = (
        f"{batch.active_events} active events; "
        f"saved {batch.vertices_saved} vertices and {batch.edges_saved} edges"
    )
    outcome = counts if batch.status == SAVED else f"no data ({batch.status})"
    print(f"Batch {batch.batch_no}: {outcome}", flush=True)


class LiveJobs:
    """Write window counts to ``<path>/counts`` and graph snapshots to ``<path>/graph``.

    Each batch's metrics are printed, and after each snapshot the five most recent counts are passed
    to ``show``. The two queries run independently, so those counts may lead or lag the graph by a
    batch. ``rolling`` retains the graph across batches, and ``document`` also publishes each
    snapshot as a JSON file. ``state_partitions`` is passed to ``AllWindowCounts``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        rolling: bool = False,
        document: bool = False,
        show: Callable[[DataFrame], None] = print_rows,
        state_partitions: int | None = None,
    ):
        self._path = path
        self._document = document
        self._show = show
        graph_job_cls = RollingGraph if rolling else BatchGraphs
        self.counts = AllWindowCounts(
            spark, f"{path}/counts", state_partitions=state_partitions
        )
        self.graph = graph_job_cls(spark, f"{path}/graph", on_batch=self._announce)

    def _announce(self, batch: BatchProgress) -> None:
        print_progress(batch)
        if batch.status != SAVED:
            return
        if self._document:
            write_state_document(self.graph.snapshots.current(), self._path)
        self._show(latest_window_counts(self.counts.result()))

    @contextmanager
    def running(
        self, lines: DataFrame, **trigger: Any
    ) -> Iterator[list[StreamingQuery]]:
        """Start both queries on a stream of feed lines and stop them on exit, even on error."""
        queries = []
        with ExitStack() as stack:
            for job, fields in (
                (self.counts, self.counts.columns),
                (self.graph, EVENT_FIELDS),
            ):
                queries.append(job.start(parse_lines(lines, fields), **trigger))
                stack.callback(queries[-1].stop)
            yield queries

    def run(
        self, lines: DataFrame, stop_event: Event | None = None, **trigger: Any
    ) -> None:
        """Run until either query terminates or ``stop_event`` is set, then stop both."""
        stop_event = stop_event or Event()
        with self.running(lines, **trigger) as queries:
            while not (stop_event.is_set() or any(_poll_termination(queries))):
                continue

    def catch_up(self, lines: DataFrame) -> None:
        """Process all currently available files, then stop."""
        with self.running(lines, availableNow=True) as queries:
            while not all(_poll_termination(queries)):
                continue

    def report(self) -> DataFrame:
        """Return the number of events read, the snapshot metrics and ``window_cnt`` for each batch.

        ``window_cnt`` totals all actions in the latest window starting at or before snapshot time.
        """
        totals = (
            self.counts.result()
            .groupBy("window_start")
            .agg(F.sum("cnt").alias("window_cnt"))
        )
        return (
            self.graph.snapshots.batches()
            .withColumn("window_start", floor_time("snapshot_time", WINDOW_SLIDE))
            .join(totals, "window_start", "left")
            .select("batch_no", "events_read", "snapshot_time", *COUNTERS, "window_cnt")
        )


def _poll_termination(queries: list[StreamingQuery]) -> list[bool]:
    """Wait briefly on each query and return whether it has terminated. Raise if one has failed."""
    return [query.awaitTermination(_POLL_INTERVAL_SECONDS) for query in queries]
