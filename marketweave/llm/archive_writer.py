"""Write pages as ZIP-packaged web archives (WACZ), deduplicating identical payloads."""

import gzip
import hashlib
import json
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid4, uuid5
from zipfile import ZIP_DEFLATED, ZipFile

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, sha2, struct, when

from marketweave.llm.columns import empty_if_null
from marketweave.llm.warc_records import format_record
from marketweave.operators.joins import spread_join
from marketweave.storage.files import Folder
from marketweave.storage.parquet import write_parquet
from marketweave.storage.scratch import written

# Below this size, a revisit record takes more space than the payload it would replace.
MIN_REVISIT_BYTES = 100

# Broadcast the table of duplicated payloads up to this size; above it, the pages are shuffled.
ORIGINALS_BROADCAST_BYTES = 16 << 20

# Roll over to a new package at either limit. The record limit bounds the task's in-memory index.
PACKAGE_BYTES = 1 << 30
PACKAGE_RECORDS = 100_000

# WARC extension header that stores the page id.
PAGE_ID_FIELD = "Page-ID"

MANIFEST = "manifest"

_MANIFEST_SCHEMA = "path string, records long"
_WARC_NAME = "data.warc.gz"
_GZIP_LEVEL = 3
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


def _target_uri(page: dict) -> str:
    """Return the page's percent-encoded URL, or ``about:blank`` if it has none."""
    return quote(page["url"] or "about:blank", safe="%/:?#[]@$&'()*+,;=")


def _record_id(page: dict, digest: str) -> str:
    return f"<{uuid5(NAMESPACE_URL, repr((page['page_id'], page['url'], digest))).urn}>"


def _surt_key(url: str) -> str:
    """Return a URL's SURT index key: ``https://www.example.org/a`` becomes ``org,example)/a``."""
    host, _, path = url.lower().partition("#")[0].split("://", 1)[-1].partition("/")
    return f"{','.join(reversed(host.removeprefix('www.').split('.')))})/{path}"


def _build_warc_record(page: dict, timestamp: str) -> bytes:
    original = page["original"]
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page, page["digest"]),
        "WARC-Date": timestamp,
        "WARC-Target-URI": _target_uri(page),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        PAGE_ID_FIELD: page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original, page["digest"]),
            "WARC-Refers-To-Target-URI": _target_uri(original),
            "WARC-Refers-To-Date": timestamp,
        }
    block = _HTTP_HEADER_TEMPLATE % len(page["payload"]) + (
        b"" if original else page["payload"]
    )
    return gzip.compress(format_record(headers, block), _GZIP_LEVEL, mtime=0)


def _format_index_line(page: dict, timestamp: str, offset: int, length: int) -> str:
    entry = {
        "url": _target_uri(page),
        "mime": "warc/revisit" if page["original"] else "text/html",
        "status": 200,
        "digest": f"sha256:{page['digest']}",
        "offset": offset,
        "length": length,
        "filename": _WARC_NAME,
    }
    return f"{_surt_key(entry['url'])} {''.join(filter(str.isdigit, timestamp))} {json.dumps(entry)}"


def _build_resource_entry(path: str, digest: str, size: int) -> dict:
    return {
        "name": path.partition("/")[2],
        "path": path,
        "hash": f"sha256:{digest}",
        "bytes": size,
    }


def _write_package(
    package: ZipFile, pages: Iterator[dict], timestamp: str, max_bytes: int
) -> int:
    """Write pages up to the package limits, then the index and metadata; return the page count."""
    index_lines = []
    page_lines = [
        json.dumps({"format": "json-pages-1.0", "id": "pages", "title": "Pages"})
    ]
    size, digest = 0, hashlib.sha256()
    with package.open(f"archive/{_WARC_NAME}", "w", force_zip64=True) as warc:
        for page in pages:
            record = _build_warc_record(page, timestamp)
            index_lines.append(_format_index_line(page, timestamp, size, len(record)))
            page_lines.append(json.dumps({"url": _target_uri(page), "ts": timestamp}))
            size += warc.write(record)
            digest.update(record)
            if size >= max_bytes or len(index_lines) >= PACKAGE_RECORDS:
                break
    resources = [
        _build_resource_entry(f"archive/{_WARC_NAME}", digest.hexdigest(), size)
    ]
    for path, lines in (
        ("indexes/index.cdxj", sorted(index_lines)),
        ("pages/pages.jsonl", page_lines),
    ):
        data = "".join(f"{line}\n" for line in lines).encode()
        package.writestr(path, data, ZIP_DEFLATED)
        resources.append(
            _build_resource_entry(path, hashlib.sha256(data).hexdigest(), len(data))
        )
    metadata = {
        "profile": "data-package",
        "wacz_version": "1.1.1",
        "resources": resources,
    }
    package.writestr("datapackage.json", json.dumps(metadata), ZIP_DEFLATED)
    return len(index_lines)


def _with_originals(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return pages with their ``payload``, ``digest`` and, for revisits, the ``original`` page."""
    payloads = pages.select(
        col("page_id").cast("long"),
        "url",
        empty_if_null("html").cast("binary").alias("payload"),
    ).withColumn("digest", sha2("payload", 256))
    page_key = struct(col("page_id").isNull().alias("unnamed"), "page_id", "url")
    is_large = F.length("payload") >= min_revisit_bytes
    digests = written(
        payloads.select("digest", page_key.alias("page"), is_large.alias("large"))
    )
    originals = written(
        digests.filter("large")
        .groupBy("digest")
        .agg(F.min("page").alias("original"), count("*").alias("copies"))
        .filter("copies > 1")
        .drop("copies")
    )
    joined = spread_join(
        payloads, originals, ["digest"], "left", digests, ORIGINALS_BROADCAST_BYTES
    )
    return joined.withColumn(
        "original", when(col("original") != page_key, col("original"))
    )


def write_packages(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    package_bytes: int = PACKAGE_BYTES,
) -> DataFrame:
    """Write one WARC record per ``(page_id, url, html)`` row and return the manifest.

    Among pages with identical payloads of at least ``min_revisit_bytes``, the smallest id becomes
    a response record and the rest become revisits. Null ids sort last and ties go to the smaller
    URL; exact duplicate rows produce duplicate records. A null ``html`` is written as an empty
    payload and a null URL as ``about:blank``. Empty input produces no packages.

    Executors write through PyArrow, so ``folder`` must be on shared storage. It must not already
    contain a manifest. A retried task writes new files, and the manifest lists only those from the
    committed attempt.
    """
    output_folder = Folder(pages.sparkSession, folder)
    output_folder.make()
    base_uri = output_folder.uri()
    timestamp = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row.as_py() for batch in batches for row in batch.to_struct_array())
        for first_row in rows:
            path = f"{base_uri}/{uuid4().hex}.wacz"
            fs, fs_path = FileSystem.from_uri(path)
            with fs.open_output_stream(fs_path) as stream, ZipFile(
                stream, "w"
            ) as package:
                num_records = _write_package(
                    package, chain([first_row], rows), timestamp, package_bytes
                )
            yield pa.record_batch({"path": [path], "records": [num_records]})

    manifest = _with_originals(pages, min_revisit_bytes).mapInArrow(
        write_partition, _MANIFEST_SCHEMA
    )
    write_parquet(manifest, output_folder / MANIFEST)
    return read_manifest(pages.sparkSession, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``path`` and ``records`` count of each package committed by ``write_packages``."""
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(Folder(spark, folder) / MANIFEST)
