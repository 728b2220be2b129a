"""Parse published graph states: JSON documents with ``stats``, ``vertices`` and ``edges``."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_size, col
from pyspark.sql.types import StructType

from marketweave.functions.json_text import parse_json_object
from marketweave.model import STATE_SCHEMA


def parse_states(polls: DataFrame, *sections: str) -> DataFrame:
    """Add ``sections`` parsed from each ``body``, flagging complete JSON objects as ``readable``.

    The parser skips all other sections. If none are specified, all three are parsed.
    """
    schema = StructType([STATE_SCHEMA[name] for name in sections or STATE_SCHEMA.names])
    parsed_df = polls.withColumn("_state", parse_json_object(col("body"), schema))
    return parsed_df.select(
        *polls.columns, "_state.*", col("_state").isNotNull().alias("readable")
    )


def parse_readable_states(polls: DataFrame) -> DataFrame:
    """The polls whose body is one complete JSON object, with its sections in place of it."""
    return parse_states(polls).filter("readable").drop("body", "readable")


def parse_usable_states(polls: DataFrame, *sections: str) -> DataFrame:
    """Parse vertices and ``sections``, dropping polls without vertices, which dashboards ignore."""
    parsed_df = parse_states(polls, "vertices", *sections)
    return parsed_df.filter(array_size("vertices") > 0).drop("body", "readable")
