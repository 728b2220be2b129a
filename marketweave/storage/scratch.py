"""Intermediate results, materialized in the shared checkpoint folder to survive executor loss."""

import atexit
import shutil
import tempfile
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager, suppress
from contextvars import ContextVar
from typing import Any

from py4j.protocol import Py4JError
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from marketweave.session import coalesce_if_small, settings
from marketweave.storage.files import Folder, OwnFolder
from marketweave.storage.parquet import write_parquet

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scoped_folders: ContextVar[list[OwnFolder]] = ContextVar("scratch folders")
_unscoped_folders: list[OwnFolder] = []


def shared_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, or by ``setCheckpointDir`` without it.

    A single-machine session that has neither gets a temporary folder until the process ends.
    A cluster does not: its executors could not see one another's local disks.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    root = spark.conf.get(CHECKPOINT_SETTING, None) or checkpoint_dir
    if not root:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        root = _temporary_root()
    if not checkpoint_dir:
        sc.setCheckpointDir(root)
    return root


def _temporary_root() -> str:
    temp_dir = tempfile.mkdtemp(prefix="marketweave-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a new folder path under the shared root, removed when the ``scratch_scope`` exits."""
    folder = Folder(spark, shared_root(spark)).new_subfolder(prefix)
    _scoped_folders.get(_unscoped_folders).append(folder)
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Remove the block's scratch folders on exit. Unscoped folders are removed at process exit."""
    folders: list[OwnFolder] = []
    token = _scoped_folders.set(folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in folders:
            folder.remove()


@atexit.register
def _remove_unscoped() -> None:
    with suppress(Py4JError, ConnectionError):
        for folder in _unscoped_folders:
            folder.remove()


def checkpointed(rows: DataFrame) -> DataFrame:
    """Eagerly materialize ``rows`` with a reliable checkpoint, truncating the lineage."""
    shared_root(rows.sparkSession)
    return rows.checkpoint()


def written(rows: DataFrame) -> DataFrame:
    """Eagerly materialize ``rows`` as Parquet, truncating the lineage.

    This has more startup overhead than a checkpoint, but the output is compact, supports column
    pruning and gives the planner size statistics, which suits results that are reused or joined.
    """
    return _materialize_with_count(rows)[0]


def materialize_by_kind(
    rows: DataFrame, kind_col: Column, kinds: Sequence[str]
) -> dict[str, DataFrame]:
    """Like ``written``, but split in one pass into a DataFrame for each of a few ``kinds``."""
    spark = rows.sparkSession
    labeled_df = rows.withColumn("row_kind", kind_col)
    path = scratch_folder(spark, "rows")
    # Spark falls back to sorting a task's rows by partition when it runs out of concurrent writers.
    with settings(
        spark, {"spark.sql.maxConcurrentOutputFileWriters": str(len(kinds) + 1)}
    ):
        write_parquet(labeled_df, path, "row_kind")
    stored_df = spark.read.schema(labeled_df.schema).parquet(path)
    return {
        kind: stored_df.filter(stored_df["row_kind"] == kind).drop("row_kind")
        for kind in kinds
    }


def staged(rows: DataFrame) -> DataFrame:
    """Like ``written``, followed by ``coalesce_if_small``. Intended for narrow micro-batch rows."""
    return coalesce_if_small(*_materialize_with_count(rows))


def _materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    path = scratch_folder(rows.sparkSession, "rows")
    row_count = write_parquet(rows, path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path), row_count


def materialize_with_metrics(
    rows: DataFrame,
    materialize: Callable[[DataFrame], DataFrame] = checkpointed,
    /,
    **metrics: Column,
) -> tuple[DataFrame, dict[str, Any]]:
    """Store ``rows`` using ``materialize`` and compute aggregate metrics in the same pass."""
    observation = Observation()
    metric_exprs = [metric.alias(name) for name, metric in metrics.items()]
    return materialize(rows.observe(observation, *metric_exprs)), observation.get
