"""Helpers for building test rows, DataFrames and Parquet tables."""

import json
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from marketweave.sources.tables import TABLE_SCHEMAS
from tests.compare import query_duckdb

NOON = datetime(2024, 1, 1, 12)

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def time_after_noon(minutes: float = 0, micros: int = 0) -> datetime:
    """Return the naive UTC timestamp at the given offset from ``NOON``."""
    return NOON + timedelta(minutes=minutes, microseconds=micros)


class Event(NamedTuple):
    """A row of the interactions table, with a default for every field."""

    event_time: datetime | None = NOON
    user_id: str | None = "usr_1"
    user_city: str | None = "Brest"
    product_id: str | None = "prod_1"
    product_cat: str | None = "Mode"
    seller_id: str | None = "sel_1"
    action_type: str | None = "AIME"
    price: float | None = 10.0
    batch_no: int | None = 0
    arrived_at: datetime = NOON

    def line(self) -> str:
        """Serialize the event as a JSON feed line."""
        timestamp = self.event_time and f"{self.event_time.isoformat()}Z"
        return json.dumps(
            {"timestamp": timestamp, **dict(zip(self._fields[1:8], self[1:8]))}
        )


def _to_arrow_table(rows: Iterable[Sequence], schema_ddl: str) -> pa.Table:
    fields = [column.split() for column in schema_ddl.split(",")]
    schema = pa.schema([(name, _ARROW_TYPES[data_type]) for name, data_type in fields])
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def create_df(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a DataFrame from rows, treating naive timestamps as UTC."""
    return spark.createDataFrame(_to_arrow_table(rows, schema_ddl))


def create_events_df(spark: SparkSession, events: Iterable[Event]) -> DataFrame:
    """Create a DataFrame with the interactions table schema."""
    return create_df(spark, events, TABLE_SCHEMAS["interactions"])


def write_tables(data_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write all input tables to a directory as Parquet; omitted tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name, schema_ddl in TABLE_SCHEMAS.items():
        pq.write_table(
            _to_arrow_table(tables.get(name, ()), schema_ddl),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def read_events(data_dir: str) -> list[Event]:
    """Read the interactions table in ``data_dir`` as a list of events."""
    return [Event(*row) for row in query_duckdb(data_dir, "SELECT * FROM interactions")]
