"""Exactly-once table and file sinks for streaming queries."""

from collections.abc import Callable
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from marketweave.storage.files import Folder
from marketweave.storage.parquet import empty_dataframe
from marketweave.storage.table import Table


def table_writer(
    df: DataFrame,
    table: Table,
    mode: Literal["update", "complete"] = "update",
    then: Callable[[], None] | None = None,
) -> DataStreamWriter:
    """Sync a streaming aggregation to a table, calling ``then`` after each batch."""
    write = {"update": table.upsert, "complete": table.replace}[mode]

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.covers((batch_id,)):
            # Already committed, but the state store only advances if the batch is evaluated.
            batch_df.write.format("noop").mode("append").save()
        else:
            write(batch_df, (batch_id,))
        if then:
            then()

    return df.writeStream.outputMode(mode).foreachBatch(write_batch)


def append_writer(df: DataFrame, path: str) -> DataStreamWriter:
    """Append a stream to a Parquet directory using Spark's built-in file sink."""
    return df.writeStream.outputMode("append").format("parquet").option("path", path)


def read_appended_rows(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the rows committed by ``append_writer``. The result is empty before its first batch."""
    if Folder(spark, path).exists():
        return spark.read.schema(schema).parquet(path)
    return empty_dataframe(spark, schema)
