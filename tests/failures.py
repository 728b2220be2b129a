"""Running a streaming job through the failures that a cluster would give it."""

from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from marketweave.jobs.directory import Job
from marketweave.sources.replay import Replay
from marketweave.storage.commits import CommitLog

_MAX_RESTARTS = 20


class Crash(Exception):
    """The process dies in the middle of a batch."""


class Stop(Exception):
    """The job is stopped between two batches."""


def run_with_failures(
    job: Job, spark: SparkSession, data_dir: str, output: str
) -> DataFrame:
    """The result of a job that crashes after every single write of its second batch.

    Once through that batch it is stopped, and Spark forgets having finished it.
    """
    commit = CommitLog.commit
    deliver = Replay.deliver
    delivered = []

    def commit_and_crash(log, after, step, **entries):
        commit(log, after, step, **entries)
        if step and step[0] == 1:
            raise Crash

    def deliver_two(replay, arrival):
        if len(delivered) == 2:
            raise Stop
        delivered.append(arrival)
        deliver(replay, arrival)

    with (
        patch.object(CommitLog, "commit", commit_and_crash),
        patch.object(Replay, "deliver", deliver_two),
        pytest.raises(Stop),
    ):
        for _ in range(_MAX_RESTARTS):
            with pytest.raises(StreamingQueryException, match=Crash.__name__):
                job(spark, data_dir, output)

    finished = list(Path(output).glob("**/checkpoint/commits/1"))
    assert finished
    for commits in (path.parent for path in finished):
        max(commits.glob("[0-9]*"), key=lambda path: int(path.name)).unlink()
    return job(spark, data_dir, output)
