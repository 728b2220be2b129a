"""Jobs for the raw JSON Lines feed: live counts and graph, ingestion, validation and export."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from marketweave.jobs.support import CATCH_UP_BATCHES, resolve_output_folder, play
from marketweave.model import EVENT_FIELDS
from marketweave.operators.quality import validate_lines
from marketweave.sources.feed import parse_events, parse_lines
from marketweave.sources.replay import FeedReplay
from marketweave.sources.tables import read_interactions, read_table
from marketweave.storage.exports import export_feed, publish_sections, read_export
from marketweave.storage.ledgers import WindowCountLedger
from marketweave.streaming.graphs import BatchGraphs
from marketweave.streaming.intake import DailyEventTable
from marketweave.streaming.live import LiveJobs, print_progress
from marketweave.streaming.window_counts import AllWindowCounts


def _create_feed_replay(spark: SparkSession, data_dir: str, folder: str) -> FeedReplay:
    return FeedReplay(read_table(spark, data_dir, "feed_lines"), f"{folder}/replay")


def feed_window_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count each action per sliding window as feed files arrive, in the view ``window_counts``."""
    job = AllWindowCounts(spark, resolve_output_folder(spark, output))
    replay = _create_feed_replay(spark, data_dir, job.folder.path)
    play(job, replay, parse_events(replay.stream, job.columns), CATCH_UP_BATCHES)
    return spark.table(job.view)


def feed_graph_snapshots(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the graph of each batch's last five minutes; return every snapshot's vertices."""
    job = BatchGraphs(spark, resolve_output_folder(spark, output))
    replay = _create_feed_replay(spark, data_dir, job.folder.path)
    return play(job, replay, parse_lines(replay.stream))


def feed_batch_progress(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the graph job; print and return each batch's active event count and output summary."""
    job = BatchGraphs(
        spark, resolve_output_folder(spark, output), on_batch=print_progress
    )
    replay = _create_feed_replay(spark, data_dir, job.folder.path)
    play(job, replay, parse_lines(replay.stream))
    return job.snapshots.progress()


def run_counts_and_graph(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the window count and graph jobs together, restarting halfway, and report every batch.

    This is a deployment recovery test: the report must match that of an uninterrupted run.
    """
    folder = resolve_output_folder(spark, output)
    replay = _create_feed_replay(spark, data_dir, folder)
    batches = replay.arrivals()
    midpoint = len(batches) // 2
    for run_batches in (batches[:midpoint], batches[midpoint:]):
        with LiveJobs(spark, folder).running(replay.stream) as queries:
            replay.play(run_batches, *queries)
    return LiveJobs(spark, folder).report()


def ingest_feed(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest feed files into a typed event table by day. Malformed lines become all-null rows."""
    job = DailyEventTable(spark, resolve_output_folder(spark, output))
    replay = _create_feed_replay(spark, data_dir, job.folder.path)
    return play(job, replay, parse_events(replay.stream), CATCH_UP_BATCHES)


def quarantine_feed(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write valid feed events; quarantine and return invalid lines with a rejection reason."""
    validated_lines = validate_lines(read_table(spark, data_dir, "feed_lines"))
    tables = publish_sections(
        validated_lines.withColumn(
            "section", expr("if(reason IS NULL, 'accepted', 'quarantine')")
        ),
        {
            "accepted": ("file_name", "line_no", *EVENT_FIELDS),
            "quarantine": ("file_name", "line_no", "reason", "line"),
        },
        resolve_output_folder(spark, output),
    )
    return tables["quarantine"]


def export_json_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export stored events in the feed's JSON Lines format for replay; return the exported data."""
    folder = resolve_output_folder(spark, output)
    export_feed(read_interactions(spark, data_dir), folder)
    return read_export(spark, folder)


def backfill_window_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill the stored historical window counts with feed events and report the changes."""
    ledger = WindowCountLedger(spark, resolve_output_folder(spark, output))
    ledger.add(read_interactions(spark, data_dir), part="batch_no")
    feed_events = parse_lines(
        read_table(spark, data_dir, "feed_lines"), AllWindowCounts.columns
    )
    ledger.add(feed_events, part="file_name", backfill=True)
    return ledger.read()
