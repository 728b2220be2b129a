"""Parquet read and write helpers used for all stored results."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StructType

from marketweave.session import settings

# Spark's default timestamp encoding has no statistics, so time filters would scan every file.
PARQUET_SETTINGS = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}

# A table schema, as a StructType or a DDL string such as "id string, cnt bigint".
SchemaLike = StructType | str


def as_schema(schema: SchemaLike) -> StructType:
    """Convert a schema to a new ``StructType`` that the caller can safely extend."""
    return (
        StructType.fromDDL(schema)
        if isinstance(schema, str)
        else StructType(list(schema))
    )


def empty_dataframe(spark: SparkSession, schema: SchemaLike) -> DataFrame:
    """Return a DataFrame that the optimizer recognizes as an empty relation."""
    columns = [
        lit(None).cast(field.dataType).alias(field.name) for field in as_schema(schema)
    ]
    return spark.range(1).select(*columns).limit(0)


def write_parquet(df: DataFrame, path: str, *partition_by: str) -> int:
    """Write ``df`` to ``path``, which must not exist yet, and return the row count."""
    observation = Observation()
    observed_df = df.observe(observation, expr("count(*) AS rows"))
    with settings(df.sparkSession, PARQUET_SETTINGS):
        observed_df.write.parquet(path, partitionBy=list(partition_by))
    return observation.get["rows"]


def read_parquet(
    spark: SparkSession, base_path: str, subfolders: Sequence[str], schema: SchemaLike
) -> DataFrame:
    """Read subfolders of ``base_path``, treating ``key=value`` path segments as partition columns."""
    if not subfolders:
        return empty_dataframe(spark, schema)
    reader = spark.read.schema(schema).option("basePath", base_path)
    return reader.parquet(*[f"{base_path}/{name}" for name in subfolders])
