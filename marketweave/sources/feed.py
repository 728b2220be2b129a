"""Read and parse the event feed: a folder of incoming JSON Lines files, one event per line.

Files may be placed directly in the folder or grouped into batch subfolders named
``batch_no=<n>``. Producers write to a staging location, then move completed files or folders in.
"""

from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_extract
from pyspark.sql.types import StringType, StructField, StructType

from marketweave.functions.json_text import is_blank, parse_iso_time, parse_json_object
from marketweave.model import EVENT_FIELDS, EVENT_SCHEMA, FEED_TIME_KEY

# Raw schema of a line's eight fields. The timestamp is read as a string and parsed afterwards,
# because Spark's JSON reader would also accept bare years and numbers as timestamps.
LINE_SCHEMA = StructType(
    [StructField(FEED_TIME_KEY, StringType()), *EVENT_SCHEMA.fields[1:]]
)


def batch_no_from_path() -> Column:
    """Extract ``batch_no`` from the source file's parent folder name, or null if absent."""
    digits = regexp_extract("_metadata.file_path", r"/batch_no=(-?\d+)/[^/]*$", 1)
    return digits.try_cast("long").alias("batch_no")


def parse_lines(lines: DataFrame, fields: Sequence[str] = EVENT_FIELDS) -> DataFrame:
    """Parse ``fields`` from each ``line`` and add them with ``blank`` and ``broken`` flags.

    Keys must match exactly and unknown keys are dropped. Missing or invalid fields are null, as
    are all fields of a line that is not one complete JSON object. Other fields are not decoded.
    """
    line = col("line")
    json_fields = dict(zip(EVENT_FIELDS, LINE_SCHEMA))
    parsed_df = lines.withColumn(
        "_event", parse_json_object(line, StructType([json_fields[n] for n in fields]))
    )
    columns = {name: col("_event")[json_fields[name].name] for name in fields}
    if "event_time" in columns:
        columns["event_time"] = parse_iso_time(columns["event_time"])
    parse_failed = col("_event").isNull()
    return parsed_df.select(
        *lines.columns,
        *[column.alias(name) for name, column in columns.items()],
        (parse_failed & is_blank(line)).alias("blank"),
        (parse_failed & ~is_blank(line)).alias("broken"),
    )


def parse_events(lines: DataFrame, fields: Sequence[str] = EVENT_FIELDS) -> DataFrame:
    """Parse each non-blank line into an event, keeping its ``batch_no``."""
    return parse_lines(lines, fields).filter("NOT blank").select(*fields, "batch_no")


def stream_lines(spark: SparkSession, input_dir: str, **options: Any) -> DataFrame:
    """Stream ``line`` and ``batch_no`` from the files in ``input_dir``, which must exist.

    ``options``, such as ``maxFilesPerTrigger``, are passed to Spark's file source.
    """
    reader = spark.readStream.options(**options)
    raw_df = reader.text(input_dir, lineSep="\n", recursiveFileLookup=True)
    return raw_df.select(col("value").alias("line"), batch_no_from_path())
