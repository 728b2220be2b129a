"""Jobs that publish and process dashboard state documents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, unix_micros

from marketweave.functions.measures import all_not_null
from marketweave.functions.times import DAY, time_bucket_index
from marketweave.jobs.support import (
    CATCH_UP_BATCHES,
    resolve_output_folder,
    replay_rows,
)
from marketweave.model import COUNTERS, SECTION_COLUMNS
from marketweave.operators import dashboards
from marketweave.operators.activity import filter_active_events
from marketweave.operators.documents import audit_states, union_sections, explode_states
from marketweave.sources.tables import read_interactions, read_table
from marketweave.storage.exports import publish_sections
from marketweave.storage.scratch import staged
from marketweave.storage.snapshots import Snapshot
from marketweave.storage.state_document import read_state_document, write_state_document
from marketweave.streaming.displays import DisplaySync, EdgeSync, NodeSync

_LIST_COLUMNS = (*SECTION_COLUMNS["vertices"], *SECTION_COLUMNS["edges"])


def _read_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "state_polls")


def _replay_polls(job: DisplaySync, polls: DataFrame) -> DataFrame:
    daily_batches = polls.withColumn("batch_no", time_bucket_index("polled_at", DAY))
    return replay_rows(job, daily_batches, CATCH_UP_BATCHES)


def publish_graph_state(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the latest timestamped batch's graph as the dashboard JSON file; return its entries.

    If no event has a timestamp, there is no graph and nothing is written.
    """
    events = read_interactions(spark, data_dir)
    batches = events.filter(all_not_null("event_time")).groupBy("batch_no")
    latest_batch = (
        batches.agg(unix_micros(F.max("event_time"))).orderBy(desc("batch_no")).first()
    )
    batch_no, max_event_micros = latest_batch or (None, None)
    active_events = filter_active_events(
        events.filter(col("batch_no") == lit(batch_no)), max_event_micros
    )
    snapshot = Snapshot.of(staged(active_events))
    if latest_batch:
        folder = resolve_output_folder(spark, output)
        write_state_document(snapshot, folder)
        snapshot = read_state_document(spark, folder)
    counters = snapshot.stats.filter(lit(bool(latest_batch))).unpivot(
        [], list(COUNTERS), "id", "cnt"
    )
    entries = union_sections(
        stats=counters, vertices=snapshot.vertices, edges=snapshot.edges
    )
    return entries.select("section", *_LIST_COLUMNS, "cnt")


def load_latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dashboard's latest counters, or report its state as missing or unreadable."""
    return dashboards.summarize_latest_states(_read_polls(spark, data_dir))


def sync_display_nodes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Sync each dashboard's node table with its polled states."""
    return _replay_polls(
        NodeSync(spark, resolve_output_folder(spark, output)),
        _read_polls(spark, data_dir),
    )


def sync_display_edges(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Sync each dashboard's table of labelled edges with its polled states."""
    return _replay_polls(
        EdgeSync(spark, resolve_output_folder(spark, output)),
        _read_polls(spark, data_dir),
    )


def dashboard_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the counters displayed after each poll, forward-filling over unusable polls."""
    return dashboards.displayed_counters(_read_polls(spark, data_dir))


def dashboard_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five highest-degree vertices of each polled state, as listed on the dashboard."""
    return dashboards.displayed_rankings(_read_polls(spark, data_dir))


def snapshot_diff_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the nodes added, removed or changed between a dashboard's consecutive states."""
    return dashboards.node_changes(_read_polls(spark, data_dir))


def unpack_state_documents(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write polled documents to stats, vertex and edge tables; return the vertex and edge rows."""
    tables = publish_sections(
        explode_states(_read_polls(spark, data_dir)),
        {
            "stats": ("poll_id", "stats_time", *COUNTERS),
            "vertices": ("poll_id", "entry_no", *SECTION_COLUMNS["vertices"]),
            "edges": ("poll_id", "entry_no", *SECTION_COLUMNS["edges"]),
        },
        resolve_output_folder(spark, output),
    )
    entries = union_sections(vertices=tables["vertices"], edges=tables["edges"])
    return entries.select("poll_id", "section", "entry_no", *_LIST_COLUMNS)


def audit_state_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each polled document for dangling edges, incorrect degrees and inconsistent counters."""
    return audit_states(_read_polls(spark, data_dir))
