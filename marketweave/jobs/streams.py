"""Streaming jobs that replay the stored events in their original arrival order."""

from pyspark.sql import DataFrame, SparkSession

from marketweave.jobs.support import (
    CATCH_UP_BATCHES,
    resolve_output_folder,
    replay_rows,
)
from marketweave.sources.tables import read_interactions, read_table
from marketweave.streaming.behaviour import IntentOutcomes, UserSessions
from marketweave.streaming.connectivity import ComponentGrowth, RunningDegrees
from marketweave.streaming.estimates import EstimatedCounters, HotVertices
from marketweave.streaming.graphs import RollingGraph
from marketweave.streaming.intake import DeduplicatedEvents, LateEvents
from marketweave.streaming.trade import CategorySales, TrendingProducts
from marketweave.streaming.window_counts import (
    AllWindowCounts,
    ClosedWindowCounts,
    OpenWindowCounts,
)


def stream_complete_windows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Overwrite all sliding-window counts after each batch, so readers get one set of files."""
    job = AllWindowCounts(
        spark,
        resolve_output_folder(spark, output),
        "all_window_counts",
        mode="complete",
    )
    return replay_rows(job, read_interactions(spark, data_dir), CATCH_UP_BATCHES)


def stream_closed_windows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append each sliding window's counts once it closes, using a ten-minute watermark."""
    job = ClosedWindowCounts(spark, resolve_output_folder(spark, output))
    return replay_rows(job, read_interactions(spark, data_dir))


def stream_upsert_windows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert sliding-window counts, including open windows, using a ten-minute watermark."""
    job = OpenWindowCounts(spark, resolve_output_folder(spark, output))
    return replay_rows(job, read_interactions(spark, data_dir))


def stream_late_events(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Capture events that arrive more than ten minutes late, for a backfill."""
    job = LateEvents(spark, resolve_output_folder(spark, output))
    return replay_rows(job, read_interactions(spark, data_dir))


def stream_drop_repeats(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate the stream, emitting each event once even if its file is redelivered."""
    job = DeduplicatedEvents(spark, resolve_output_folder(spark, output))
    return replay_rows(job, read_interactions(spark, data_dir))


def stream_rolling_graph(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish a rolling five-minute graph across batches; return every snapshot's vertices."""
    job = RollingGraph(spark, resolve_output_folder(spark, output))
    return replay_rows(job, read_interactions(spark, data_dir))


def stream_component_growth(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track how connected components grow and merge with each micro-batch."""
    job = ComponentGrowth(spark, resolve_output_folder(spark, output))
    return replay_rows(job, read_interactions(spark, data_dir))


def stream_running_degrees(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update each ID's cumulative degrees without rebuilding the graph."""
    job = RunningDegrees(spark, resolve_output_folder(spark, output))
    return replay_rows(job, read_interactions(spark, data_dir), CATCH_UP_BATCHES)


def stream_user_visits(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Group each user's events into sessions: continuous periods in the five-minute graph."""
    job = UserSessions(spark, resolve_output_folder(spark, output))
    return replay_rows(job, read_interactions(spark, data_dir), CATCH_UP_BATCHES)


def stream_intent_outcomes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Match intents with purchases in the following hour, and flag abandoned intents."""
    job = IntentOutcomes(spark, resolve_output_folder(spark, output))
    return replay_rows(job, read_interactions(spark, data_dir), CATCH_UP_BATCHES)


def stream_trending_products(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track the top five products by distinct users in each five-minute window."""
    job = TrendingProducts(spark, resolve_output_folder(spark, output))
    return replay_rows(job, read_interactions(spark, data_dir), CATCH_UP_BATCHES)


def stream_category_sales(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track hourly purchases and revenue per category, filling missing values from the catalog."""
    listings = read_table(spark, data_dir, "listings")
    job = CategorySales(spark, resolve_output_folder(spark, output), listings)
    return replay_rows(job, read_interactions(spark, data_dir), CATCH_UP_BATCHES)


def approx_stream_kpis(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate distinct users, sellers and products per sliding window without storing IDs."""
    job = EstimatedCounters(spark, resolve_output_folder(spark, output))
    return replay_rows(job, read_interactions(spark, data_dir), CATCH_UP_BATCHES)


def approx_stream_hot_vertices(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track the most frequent IDs (heavy hitters) with a fixed number of counters."""
    job = HotVertices(spark, resolve_output_folder(spark, output))
    return replay_rows(job, read_interactions(spark, data_dir), CATCH_UP_BATCHES)
