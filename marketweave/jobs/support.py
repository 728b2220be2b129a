"""Shared job helpers for output folders and stream replay."""

from pyspark.sql import DataFrame, SparkSession

from marketweave.sources.replay import Replay, RowReplay
from marketweave.storage.scratch import scratch_folder
from marketweave.streaming.base import StreamJob

# Number of micro-batches to replay history in when the result does not depend on batch boundaries.
CATCH_UP_BATCHES = 3


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Return ``output`` if provided, otherwise a new scratch folder."""
    return output or scratch_folder(spark, "job")


def play(
    job: StreamJob, replay: Replay, stream: DataFrame, batches: int | None = None
) -> DataFrame:
    """Run a job over a replay, with one micro-batch per delivery or at most ``batches`` in total."""
    query = job.start(stream)
    try:
        replay.play(replay.arrivals(batches), query)
    finally:
        query.stop()
    return job.result()


def replay_rows(job: StreamJob, df: DataFrame, batches: int | None = None) -> DataFrame:
    """Replay a stored table through a job in ``batch_no`` order, with only the required columns."""
    required_columns = dict.fromkeys([*job.columns, "batch_no"])
    replay = RowReplay(df.select(*required_columns), job.folder / "replay")
    return play(job, replay, replay.stream, batches)
