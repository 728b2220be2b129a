"""Read ZIP-packaged web archives (WACZ) without extracting them.

A package contains WARC files, stored without ZIP compression, and CDXJ indexes of their records.
One task per package reads its ZIP directory and indexes, and groups the records into byte ranges.
The ranges are repartitioned across the cluster and each is fetched with a single read, so even
one very large package is read in parallel.
"""

import json
import zlib
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from itertools import chain
from posixpath import basename

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, struct

from marketweave.llm.warc_records import GZIP_MAGIC, parse_record
from marketweave.llm.zip_directory import STORED, iter_content, data_offset, members
from marketweave.operators.joins import spread_join
from marketweave.storage.scratch import materialize_with_metrics, written

RANGE_BYTES = 4 << 20
RANGES_PER_TASK = 32

WARC_SUFFIXES = ".warc", ".warc.gz"
INDEX_SUFFIXES = ".cdx", ".cdxj", ".cdx.gz", ".cdxj.gz"

# Maps each output column to the WARC header field it is copied from.
_HEADER_COLUMNS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "url": "warc-target-uri",
    "refers_to_id": "warc-refers-to",
}
_RECORD_DDL = (
    "path string, offset long, record_id string, record_type string, url string, "
    "refers_to_id string, headers map<string, string>, http_head string, payload binary"
)
_RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        **dict.fromkeys(_HEADER_COLUMNS, pa.string()),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_head": pa.string(),
        "payload": pa.binary(),
    }
)


@contextmanager
def _open_package(path: str) -> Iterator[pa.NativeFile]:
    """Open a package for range reads, re-raising read and parse errors with its path."""
    fs, fs_path = FileSystem.from_uri(path)
    with fs.open_input_file(fs_path) as file:
        try:
            yield file
        except (ValueError, EOFError, OSError, zlib.error) as error:
            raise ValueError(f"cannot read {path}: {error}") from error


def _decompress_blocks(blocks: Iterator[bytes]) -> Iterator[bytes]:
    """Decompress a stream of one or more gzip members; pass other data through unchanged."""
    first_block = next(blocks, b"")
    if not first_block.startswith(GZIP_MAGIC):
        yield from chain([first_block], blocks)
        return
    decompressor = zlib.decompressobj(16 + zlib.MAX_WBITS)
    for block in chain([first_block], blocks):
        while block:
            if decompressor.eof:
                decompressor = zlib.decompressobj(16 + zlib.MAX_WBITS)
            yield decompressor.decompress(block)
            block = decompressor.unused_data
    if not decompressor.eof:
        raise ValueError("a gzipped index is cut short")


def _iter_lines(blocks: Iterable[bytes]) -> Iterator[bytes]:
    remainder = b""
    for block in blocks:
        *lines, remainder = (remainder + block).split(b"\n")
        yield from lines
    yield remainder


def _parse_index_line(line: bytes) -> tuple[str, int, int]:
    """Parse the file name, offset and length from a CDXJ index line."""
    try:
        entry = json.loads(line.split(b" ", 2)[-1])
        return basename(entry["filename"]), int(entry["offset"]), int(entry["length"])
    except (KeyError, TypeError, ValueError) as error:
        raise ValueError(
            f"an index line does not locate its record: {line[:200]!r}"
        ) from error


def _iter_record_locations(file: pa.NativeFile) -> Iterator[tuple[int, int]]:
    """Yield the offset within the package and the length of every indexed record."""
    zip_members = members(file)
    indexes = [member for member in zip_members if member.name.endswith(INDEX_SUFFIXES)]
    if not indexes:
        raise ValueError("the package has no index")
    warc_locations = {
        basename(member.name): (data_offset(file, member), member.size)
        for member in zip_members
        if member.name.endswith(WARC_SUFFIXES) and member.method == STORED
    }
    for line in chain.from_iterable(
        _iter_lines(_decompress_blocks(iter_content(file, index))) for index in indexes
    ):
        if not line.strip() or line.startswith(b"!"):
            continue
        name, offset, length = _parse_index_line(line)
        start, size = warc_locations.get(name, (0, 0))
        if not 0 <= offset < offset + length <= size:
            raise ValueError(f"no stored member {name} has {length} bytes at {offset}")
        yield start + offset, length


def _plan_read_ranges(packages: DataFrame, range_bytes: int) -> DataFrame:
    def plan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
            with _open_package(path) as file:
                locations = np.unique(
                    np.fromiter(_iter_record_locations(file), (np.int64, 2)), axis=0
                )
            boundaries = np.flatnonzero(
                np.diff(locations[:, 0] // range_bytes, prepend=-1)
            )
            for chunk in np.split(locations, boundaries)[1:]:
                offsets, lengths = chunk.T.tolist()
                yield pa.record_batch(
                    {"path": [path], "offsets": [offsets], "lengths": [lengths]}
                )

    return packages.mapInArrow(
        plan_partition, "path string, offsets array<long>, lengths array<long>"
    )


def _read_range(path: str, offsets: list[int], lengths: list[int]) -> pa.RecordBatch:
    start, rows = offsets[0], []
    with _open_package(path) as file:
        data = file.read_at(max(np.add(offsets, lengths)) - start, start)
        for offset, length in zip(offsets, lengths):
            record = parse_record(data[offset - start : offset - start + length])
            fields = {
                column: record.headers.get(name)
                for column, name in _HEADER_COLUMNS.items()
            }
            rows.append({"path": path, "offset": offset, **fields, **record._asdict()})
    return pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def find_packages(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the ``path`` of every ``.wacz`` file in a folder, without opening any."""
    files = spark.read.load(
        folder, "binaryFile", pathGlobFilter="*.wacz", recursiveFileLookup=True
    )
    return files.select(col("_metadata.file_path").alias("path"))


def read_packages(packages: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Read the packages whose URIs are in the ``path`` column into one row per indexed record.

    The columns are ``path``, ``offset``, ``record_id``, ``record_type``, ``url``, ``refers_to_id``,
    ``headers`` (keyed by lowercase name), ``http_head`` and ``payload``, which may be empty.

    Null paths are ignored, and repeated packages and index lines are deduplicated. A record larger
    than a range is read in full. A corrupt package, a missing index or ZIP-compressed WARC files
    fail the job with the package's path, so records are never silently dropped.
    """
    parallelism = packages.sparkSession.sparkContext.defaultParallelism
    paths = packages.select("path").dropna().repartition(parallelism, "path").distinct()
    ranges, metrics = materialize_with_metrics(
        _plan_read_ranges(paths, range_bytes), written, rows=count("*")
    )
    num_partitions = max(
        min(parallelism, metrics["rows"]), metrics["rows"] // RANGES_PER_TASK, 1
    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_struct_array():
                yield _read_range(**row.as_py())

    return ranges.repartition(num_partitions).mapInArrow(read_partition, _RECORD_DDL)


def with_originals(records: DataFrame, *columns: str) -> DataFrame:
    """Add an ``original`` struct with the given columns of the response each revisit refers to.

    The struct is null for other record types and when the response is missing from the input. The
    input is materialized, so select only the columns you need plus ``record_type``, ``record_id``
    and ``refers_to_id``.
    """
    materialized = written(records)
    originals = (
        materialized.filter("record_type = 'response'")
        .select(
            col("record_id").alias("refers_to_id"), struct(*columns).alias("original")
        )
        .dropDuplicates(["refers_to_id"])
    )
    is_revisit = expr("record_type <=> 'revisit' AND refers_to_id IS NOT NULL")
    resolved = spread_join(
        materialized.filter(is_revisit), originals, ["refers_to_id"], "left"
    )
    return materialized.filter(~is_revisit).unionByName(
        resolved, allowMissingColumns=True
    )
