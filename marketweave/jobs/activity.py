"""Jobs that report activity for the last five minutes and for every historical sliding window."""

from pyspark.sql import DataFrame, SparkSession

from marketweave.model import EVENT_FIELDS
from marketweave.operators import windows
from marketweave.operators.activity import active_events, compute_summary_counters
from marketweave.session import bind_to_session, clone_session, small_split_settings
from marketweave.sources.tables import read_interactions

HISTORY_COUNTS_VIEW = "history_window_counts"


def active_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events within five minutes of the latest event."""
    return active_events(read_interactions(spark, data_dir)).select(*EVENT_FIELDS)


def kpi_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary counters for the five minutes ending at the latest event."""
    return compute_summary_counters(active_interactions(spark, data_dir))


def sliding_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each action per sliding window in one pass, to rebuild or validate the live counts."""
    return windows.sliding_counts(read_interactions(spark, data_dir))


def recent_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register all window counts as the view ``history_window_counts``; return the latest five."""
    sliding_window_counts(spark, data_dir).createOrReplaceTempView(HISTORY_COUNTS_VIEW)
    return windows.latest_window_counts(spark.table(HISTORY_COUNTS_VIEW))


def window_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dashboard counters for every sliding window."""
    # Use small input splits because each task holds several entities per event. The scan keeps
    # the cloned session's split size after being rebound to the original session.
    events = read_interactions(
        clone_session(spark, small_split_settings(spark)), data_dir
    )
    return windows.window_counters(bind_to_session(events, spark))


def window_top_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five highest-degree ids in each sliding window."""
    return windows.top_ids_per_window(read_interactions(spark, data_dir))


def activity_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the windows where an action is three times as frequent as in the preceding hour."""
    return windows.detect_bursts(read_interactions(spark, data_dir))
