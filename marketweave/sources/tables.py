"""Readers for the marketplace tables stored at ``<data_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from marketweave.model import EVENT_DDL

# Explicit schemas are enforced on read and avoid running a schema inference job each time.
TABLE_SCHEMAS = {
    "interactions": f"{EVENT_DDL}, batch_no bigint, arrived_at timestamp",
    "feed_lines": "file_name string, line_no bigint, batch_no bigint, line string",
    "state_polls": "poll_id bigint, board_id bigint, polled_at timestamp, body string",
    "listings": "product_id string, product_cat string, seller_id string, price double",
    "people": "name string, age bigint, city string, user_id string",
    "price_bands": "product_cat string, min_price double, max_price double",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table defined in ``TABLE_SCHEMAS`` from a Parquet file or folder."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed event history, including each event's batch number and arrival time."""
    return read_table(spark, data_dir, "interactions")
