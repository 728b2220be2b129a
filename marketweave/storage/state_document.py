"""The single JSON file polled by a dashboard: ``{"stats": ..., "vertices": ..., "edges": ...}``.

The file has one entry per line. Executors serialize the lines and can read them back in parallel,
so no process holds the whole graph in memory.
"""

import json
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat,
    from_json,
    inline,
    lit,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import StructField, StructType

from marketweave.functions.json_text import is_single_json_value
from marketweave.model import (
    COUNTERS,
    EDGE_SCHEMA,
    SECTION_COLUMNS,
    STATS_SCHEMA,
    VERTEX_SCHEMA,
)
from marketweave.sources.states import parse_readable_states
from marketweave.storage.files import Folder
from marketweave.storage.scratch import written
from marketweave.storage.snapshots import Snapshot

DOCUMENT_NAME = "graph_state.json"

# The entry schema of each JSON array, and the line prefix that identifies each section.
_ENTRY_SCHEMAS = {"vertices": VERTEX_SCHEMA, "edges": EDGE_SCHEMA}
_LINE_PREFIXES = {"stats": '{"stats":', "vertices": '{"id":', "edges": '{"src":'}

# The lines that open and close the two arrays, with commas stripped.
_DELIMITER_LINES = '"vertices": [', "]", '"edges": [', "]}"


def write_state_document(
    snapshot: Snapshot, path: str, filename: str = DOCUMENT_NAME
) -> None:
    """Publish a snapshot as ``filename`` under ``path``, timestamped with the write time.

    The file is assembled in a staging folder and then atomically replaces the previous one, so
    readers never see a partial file and a failure leaves the previous one intact.
    """
    folder = Folder(snapshot.stats.sparkSession, path)
    staging = folder.new_subfolder("draft")
    try:
        _assemble_document(
            snapshot, Folder(snapshot.stats.sparkSession, staging.path), filename
        )
        folder.swap_in(f"{staging.name}/{filename}", filename)
    finally:
        staging.remove()


def _assemble_document(snapshot: Snapshot, staging: Folder, filename: str) -> None:
    written_at = (
        datetime.now(UTC).replace(tzinfo=None).isoformat(timespec="microseconds")
    )
    stats = {
        "timestamp": written_at,
        **snapshot.stats.select(*COUNTERS).first().asDict(),
    }
    staging.write_text("opening", f'{{"stats": {json.dumps(stats)},\n"vertices": [\n')
    staging.write_text("middle", '],\n"edges": [\n')
    staging.write_text("closing", "]}\n")
    vertex_files, edge_files = (
        _write_section(snapshot, section, staging) for section in _ENTRY_SCHEMAS
    )
    staging.concatenate(
        ["opening", *vertex_files, "middle", *edge_files, "closing"], filename
    )


def _write_section(snapshot: Snapshot, section: str, staging: Folder) -> list[str]:
    """Write a section's entries as part files in ``staging``, and return their names in order."""
    section_df = getattr(snapshot, section).select(*SECTION_COLUMNS[section])
    entries = section_df.toDF(*_ENTRY_SCHEMAS[section].names)
    # JSON numbers cannot represent NaN or infinity, so Spark writes those prices as strings.
    line = concat(lit(","), to_json(struct("*"), {"ignoreNullFields": "false"}))
    entries.select(line).write.text(staging / section, compression="none")

    # Tasks cannot tell which entry is first, so all get a leading comma. Strip the first one here.
    part_files = [
        part for part in staging.names(section) if staging.size(f"{section}/{part}")
    ]
    for index, part in enumerate(part_files):
        if index:
            staging.move(f"{section}/{part}", staging / f"{section}-{index}")
        else:
            staging.copy_from(f"{section}/{part}", offset=1, name=f"{section}-0")
    return [f"{section}-{index}" for index in range(len(part_files))]


def read_state_document(
    spark: SparkSession, path: str, filename: str = DOCUMENT_NAME
) -> Snapshot:
    """Read a state document with any JSON formatting; ``stats`` includes its ``timestamp``.

    Documents formatted by ``write_state_document`` are read in parallel, and others by a single
    task. Raises ``ValueError`` if the file is not one complete JSON object.
    """
    file_path = f"{path}/{filename}"
    lines = spark.read.text(file_path, lineSep="\n").selectExpr(
        "trim(BOTH ',' FROM value) AS line"
    )
    if _has_an_entry_per_line(lines):
        return _snapshot_from_lines(lines)
    state = written(
        parse_readable_states(spark.read.text(file_path, wholetext=True).toDF("body"))
    )
    if state.isEmpty():
        raise ValueError(f"{file_path} is not one complete JSON object")
    section_dfs = (
        state.select(inline(section)).toDF(*SECTION_COLUMNS[section])
        for section in _ENTRY_SCHEMAS
    )
    return Snapshot(state.select("stats.*"), *section_dfs)


def _has_an_entry_per_line(lines: DataFrame) -> bool:
    """Return whether the stats and delimiter lines each occur once and the rest are whole entries."""
    line = col("line")
    is_stats = line.startswith(_LINE_PREFIXES["stats"]) & is_single_json_value(
        concat(line, lit("}"))
    )
    is_entry = line.startswith(_LINE_PREFIXES["vertices"]) | line.startswith(
        _LINE_PREFIXES["edges"]
    )
    non_entry_lines = lines.filter(~(is_entry & is_single_json_value(line)))
    sample = non_entry_lines.select(when(is_stats, "stats").otherwise(line)).take(
        len(_DELIMITER_LINES) + 2
    )
    return sorted(text for (text,) in sample) == sorted(["stats", *_DELIMITER_LINES])


def _snapshot_from_lines(lines: DataFrame) -> Snapshot:
    def filter_lines(section: str) -> DataFrame:
        return lines.filter(col("line").startswith(_LINE_PREFIXES[section]))

    def parse_entries(section: str) -> DataFrame:
        parsed = array(from_json("line", _ENTRY_SCHEMAS[section]))
        return (
            filter_lines(section).select(inline(parsed)).toDF(*SECTION_COLUMNS[section])
        )

    header_schema = StructType([StructField("stats", STATS_SCHEMA)])
    header = from_json(concat("line", lit("}")), header_schema)
    stats = (
        filter_lines("stats").select(header["stats"].alias("stats")).select("stats.*")
    )
    return Snapshot(stats, parse_entries("vertices"), parse_entries("edges"))
