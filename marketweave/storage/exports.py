"""Versioned, multi-folder outputs that later runs replace atomically."""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.types import LongType, StructField, StructType, TimestampType

from marketweave.model import EVENT_FIELDS, EVENT_SCHEMA, FEED_TIME_KEY
from marketweave.session import settings, unsorted_write_settings
from marketweave.storage.commits import CommitLog
from marketweave.storage.files import Folder
from marketweave.storage.parquet import write_parquet

# Spark's defaults would truncate timestamps to milliseconds and omit null fields.
_LOSSLESS_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
    "ignoreNullFields": "false",
    "lineSep": "\n",
}
_EXPORTED_SCHEMA = StructType(
    [
        StructField(FEED_TIME_KEY, TimestampType()),
        *EVENT_SCHEMA.fields[1:],
        StructField("batch_no", LongType()),
    ]
)


@contextmanager
def new_edition(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a new output folder and commit it as the current version of ``path`` on success."""
    folder = Folder(spark, path)
    commit_log = CommitLog(folder)
    version_dir = folder.new_subfolder("edition")
    try:
        yield version_dir.path
    except BaseException:
        version_dir.remove()
        raise
    commit_log.commit(commit_log.head(), None, current=version_dir.name)


def current_version_path(spark: SparkSession, path: str) -> str:
    """Return the folder of the latest committed version under ``path``."""
    folder = Folder(spark, path)
    head = CommitLog(folder).head()
    if not head:
        raise FileNotFoundError(f"nothing has been written to {path}")
    return folder / head["current"]


def export_feed(events: DataFrame, path: str) -> str:
    """Write events in the feed format, partitioned by ``batch_no``, without a shuffle.

    Returns the output folder, which streaming jobs can use as their inbox.
    """
    export_df = events.select(*EVENT_FIELDS, "batch_no").toDF(*_EXPORTED_SCHEMA.names)
    spark = events.sparkSession
    with new_edition(spark, path) as output_dir, settings(
        spark, unsorted_write_settings(spark)
    ):
        export_df.write.options(**_LOSSLESS_JSON_OPTIONS).partitionBy("batch_no").json(
            output_dir
        )
    return output_dir


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest export. Malformed lines fail the read instead of being parsed as null."""
    reader = spark.read.schema(_EXPORTED_SCHEMA).options(mode="FAILFAST", lineSep="\n")
    return reader.json(current_version_path(spark, path)).toDF(
        *EVENT_FIELDS, "batch_no"
    )


def publish_sections(
    df: DataFrame, sections: Mapping[str, Sequence[str]], path: str
) -> dict[str, DataFrame]:
    """Split rows by ``section`` into tables, write them in one pass and publish them atomically.

    ``sections`` maps each table name to its columns. Returns the stored tables, keyed by name.
    """
    spark, section = df.sparkSession, col("section")
    column_names = dict.fromkeys(
        name for columns in sections.values() for name in columns
    )

    def null_if_unused(name: str) -> Column:
        tables_with_column = [
            table for table, columns in sections.items() if name in columns
        ]
        return when(section.isin(tables_with_column), col(name)).alias(name)

    projected_df = df.select(*map(null_if_unused, column_names), section)
    with new_edition(spark, path) as output_dir:
        write_parquet(projected_df, output_dir, "section")
    stored_df = spark.read.schema(projected_df.schema).parquet(output_dir)
    return {
        name: stored_df.filter(section == name).select(*cols)
        for name, cols in sections.items()
    }
