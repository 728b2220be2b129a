"""Session setup and task sizing. Any classic session works, but these settings are recommended."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from math import ceil
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Streaming and iterative jobs checkpoint frequently, so let Spark clean up unused checkpoints.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Micro-batches and iterations build near-identical plans. Keep their generated code cached,
    # and skip capturing the call site of each column expression.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# For streaming and iterative jobs that run many small plans: reuse compiled classes across
# identical stages, send listeners the simple plan, and leave short-lived caches uncompressed.
REPEATED_PLAN_SETTINGS = {
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
}

# Bounds for narrow rows: task overhead dominates below the minimum; tasks overload above the maximum.
MIN_ROWS_PER_TASK = 25_000
MAX_ROWS_PER_TASK = 2_000_000

# Maximum split size for tasks that buffer their input, since rows are over ten times larger
# in memory than in Parquet.
HELD_SPLIT_BYTES = 8 << 20

# Maximum concurrent writers per task before Spark falls back to sorting by output partition.
_MAX_OPEN_WRITERS = 32


def session_builder(app_name: str = "marketweave") -> SparkSession.Builder:
    """Return a builder with the recommended settings; the caller sets master and resources."""
    return SparkSession.Builder().appName(app_name).config(map=RECOMMENDED_SETTINGS)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override SQL settings, restoring the original values on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    changed_keys = [key for key in values if original_values[key] != values[key]]
    try:
        for key in changed_keys:
            spark.conf.set(key, values[key])
        yield
    finally:
        for key in changed_keys:
            if original_values[key] is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, original_values[key])


def clone_session(spark: SparkSession, values: Mapping[str, str]) -> SparkSession:
    """Create an isolated session with this session's SQL settings plus the given overrides."""
    new_session = spark.newSession()
    inherited_conf = new_session.conf.getAll
    for key, value in {**spark.conf.getAll, **values}.items():
        if inherited_conf.get(key) != value and new_session.conf.isModifiable(key):
            new_session.conf.set(key, value)
    return new_session


def bind_to_session(df: DataFrame, session: SparkSession) -> DataFrame:
    """Rebind a DataFrame to run with the settings of another session in the same application."""
    view_name = f"rows_{uuid4().hex}"
    df.createGlobalTempView(view_name)
    try:
        return session.table(
            f"{session.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        session.catalog.dropGlobalTempView(view_name)


def small_split_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings that cap input splits at ``HELD_SPLIT_BYTES``."""
    split_bytes = min(spark._jconf.filesMaxPartitionBytes(), HELD_SPLIT_BYTES)
    return {"spark.sql.files.maxPartitionBytes": str(split_bytes)}


def unsorted_write_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings for a partitioned write whose memory use is independent of table size."""
    return small_split_settings(spark) | {
        "spark.sql.maxConcurrentOutputFileWriters": str(_MAX_OPEN_WRITERS)
    }


def choose_partition_count(spark: SparkSession, row_count: int) -> int:
    """Choose a partition count for narrow rows, using all cores if the task size bounds allow."""
    parallelism = min(
        spark.sparkContext.defaultParallelism, ceil(row_count / MIN_ROWS_PER_TASK)
    )
    return max(1, parallelism, ceil(row_count / MAX_ROWS_PER_TASK))


def coalesce_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Coalesce to one partition if ``row_count`` is too small to be worth parallelizing.

    Spark plans no shuffles over a single partition, which reduces latency for low-volume streams.
    """
    return df.coalesce(1) if row_count <= MIN_ROWS_PER_TASK else df
