"""Serialization and parsing of individual WARC records (ISO 28500)."""

import gzip
from collections.abc import Mapping
from typing import NamedTuple

GZIP_MAGIC = b"\x1f\x8b"

_BLANK_LINE = b"\r\n\r\n"


class Record(NamedTuple):
    """A parsed WARC record: headers keyed by lowercase name, optional HTTP head, and payload."""

    headers: dict[str, str]
    http_head: str | None
    payload: bytes


def format_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize headers and a content block as a WARC record, omitting ``None`` headers."""
    fields = {**headers, "Content-Length": len(block)}
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return b"".join(
        ["\r\n".join(["WARC/1.1", *lines]).encode(), _BLANK_LINE, block, _BLANK_LINE]
    )


def parse_record(data: bytes) -> Record:
    """Parse a WARC record from optionally gzipped bytes. The payload is not decoded."""
    uncompressed = gzip.decompress(data) if data.startswith(GZIP_MAGIC) else data
    head, _, rest = uncompressed.partition(_BLANK_LINE)
    unfolded = (
        head.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    )
    version, *lines = unfolded.split("\r\n")
    fields = (line.partition(":") for line in lines)
    headers = {name.strip().lower(): value.strip() for name, _, value in fields}
    length = headers.get("content-length", "")
    if (
        not version.startswith("WARC/")
        or not length.isdigit()
        or len(rest) < int(length)
    ):
        raise ValueError("not a WARC record, or one that is cut short")
    block = rest[: int(length)]
    if not headers.get("content-type", "").startswith("application/http"):
        return Record(headers, None, block)
    http_head, _, payload = block.partition(_BLANK_LINE)
    return Record(headers, http_head.decode("latin-1"), payload)
