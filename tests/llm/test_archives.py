"""Tests for WACZ web archives: round trips and packages written by external tools."""

import gzip
import hashlib
import json
import zipfile
from pathlib import Path

import pyarrow as pa
import pytest

from marketweave.llm.archive_reader import find_packages, read_packages, with_originals
from marketweave.llm.archive_writer import write_packages
from marketweave.llm.jobs import archived_pages
from marketweave.llm.zip_directory import iter_content, members
from tests.compare import assert_rows, collect_rows
from tests.llm.corpus import (
    create_corpus_df,
    generate_text,
    read_table_rows,
    write_corpus_tables,
)

# Synthetic pages, including some that contain WARC or ZIP syntax.
EDGE_CASE_PAGES = [
    *[
        (5, "https://example.org/5", "é" * 50),
        (4, None, "é" * 50),
        (None, "", "é" * 50),
    ],
    *[(6, "https://example.org/6", "x" * 99), (7, "https://example.org/7", "x" * 99)],
    *[
        (8, "https://example.org/a b\r\nWARC-Type: revisit", None),
        (9, "https://例え.example/", ""),
    ],
    (
        10,
        "https://example.org/10",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\nPK\x05\x06\x00",
    ),
    (11, "https://example.org/11", generate_text(600_000, "long page")),
    *[(12, "https://example.org/12", "row " * 30)] * 2,
]


def compute_expected_report(pages: list[tuple]) -> list[tuple]:
    first_id_by_payload, rows = {}, []
    for page_id, _, html in sorted(pages, key=lambda page: (page[0] is None, page[0])):
        payload = (html or "").encode()
        original_id = (
            first_id_by_payload.setdefault(payload, page_id)
            if len(payload) >= 100
            else page_id
        )
        record_fields = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        rows.append(
            (page_id, len(payload), hashlib.sha256(payload).hexdigest(), *record_fields)
        )
    return rows


def write_external_package(
    path: Path, warc_compression: int = zipfile.ZIP_STORED
) -> None:
    """Write a package with one gzipped WARC, one plain WARC and a multi-member gzip index."""
    index_lines = [b'!meta 0 {"format": "cdxj"}\n']
    with zipfile.ZipFile(path, "w") as package:
        package.comment = (
            b"a comment with PK\x05\x06 and more than twenty bytes after it"
        )
        for name, encode in (("é.warc.gz", gzip.compress), ("plain.warc", bytes)):
            data = b""
            for body in (f"{name} one".encode(), f"{name} two".encode()):
                header = (
                    b"WARC/1.0\r\nwarc-type:\r\n resource\r\nContent-Length: %d\r\n\r\n"
                )
                record = encode(header % len(body) + body + b"\r\n\r\n")
                entry = {
                    "filename": name,
                    "offset": str(len(data)),
                    "length": str(len(record)),
                }
                index_lines.append(f"org,example)/ 2020 {json.dumps(entry)}\n".encode())
                data += record
            package.writestr(f"archive/{name}", data, warc_compression)
        package.writestr(
            "indexes/index.cdx.gz",
            b"".join(map(gzip.compress, index_lines + index_lines[-1:])),
        )


def test_round_trip_resolves_revisit_records(
    spark, as_if_large, tmp_path, small_sample
):
    sample = read_table_rows(small_sample, "pages", "page_id", "url", "html")
    pages = [*EDGE_CASE_PAGES, *[(100 + i, url, html) for i, url, html in sample]]
    pages += [
        (1_000 + i, f"https://example.org/{i}", generate_text(40, "hot"))
        for i in range(300)
    ]
    assert_rows(
        archived_pages(spark, write_corpus_tables(tmp_path, pages=pages)),
        compute_expected_report(pages),
    )


def test_restores_all_payloads_with_small_packages_and_ranges(spark, tmp_path):
    output_dir = tmp_path / "with space"
    pages = [
        (i, f"https://example.org/{i}", generate_text(200, i % 40)) for i in range(60)
    ]
    manifest_df = write_packages(
        create_corpus_df(spark, pages, "pages"), str(output_dir), package_bytes=5_000
    )
    (output_dir / "left-by-a-lost-task.wacz").write_bytes(b"PK")
    records_df = read_packages(manifest_df.union(manifest_df), range_bytes=2_000).drop(
        "headers"
    )
    restored_df = with_originals(records_df, "payload").selectExpr(
        "url", "nvl(original.payload, payload)"
    )
    assert_rows(restored_df, [(url, html.encode()) for _, url, html in pages])
    assert (
        manifest_df.count() > 6
        and sum(n for (n,) in collect_rows(manifest_df, "records")) == 60
    )


def test_package_is_readable_by_external_tools(spark, tmp_path):
    write_packages(
        create_corpus_df(spark, EDGE_CASE_PAGES[:3], "pages").coalesce(1), str(tmp_path)
    )
    with zipfile.ZipFile(*tmp_path.glob("*.wacz")) as package:
        assert (
            gzip.decompress(package.read("archive/data.warc.gz")).count(b"WARC/1.1\r\n")
            == 3
        )
        for resource in json.loads(package.read("datapackage.json"))["resources"]:
            digest = hashlib.sha256(package.read(resource["path"])).hexdigest()
            assert resource["hash"] == f"sha256:{digest}"


@pytest.mark.parametrize("zip64_from", [10, zipfile.ZIP64_LIMIT])
def test_reads_external_packages(spark, tmp_path, monkeypatch, zip64_from):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", zip64_from)
    write_external_package(path := tmp_path / "other tool.wacz")
    assert (b"PK\x06\x06" in path.read_bytes()) == (zip64_from == 10)
    records_df = read_packages(find_packages(spark, str(tmp_path)))
    bodies = [
        f"{name} {n}" for name in ("é.warc.gz", "plain.warc") for n in ("one", "two")
    ]
    result_df = records_df.select("record_type", "http_head", "payload")
    assert_rows(result_df, [("resource", None, body.encode()) for body in bodies])


def test_corrupt_package_raises(spark, tmp_path):
    # Deliberately invalid: members that must be stored are deflated, then the package is
    # truncated and a checksum is altered.
    write_external_package(path := tmp_path / "spoilt.wacz", zipfile.ZIP_DEFLATED)
    with pytest.raises(Exception, match="spoilt.wacz: no stored member"):
        read_packages(find_packages(spark, str(tmp_path)))
    with pytest.raises(ValueError, match="cut short"):
        members(pa.BufferReader(path.read_bytes()[:-5]))
    file = pa.BufferReader(path.read_bytes())
    with pytest.raises(ValueError, match="checksum"):
        list(iter_content(file, members(file)[-1]._replace(crc32=1)))


def test_index_truncated_at_line_boundary_raises(spark, tmp_path):
    # Deliberately truncate the index just after the header of its second gzip member.
    index = (
        gzip.compress(b"!meta 0 {}\n")
        + gzip.compress(b"the lines that are lost\n")[:10]
    )
    with zipfile.ZipFile(tmp_path / "cut.wacz", "w") as package:
        package.writestr("indexes/index.cdx.gz", index)
    with pytest.raises(Exception, match="cut.wacz: a gzipped index is cut short"):
        read_packages(find_packages(spark, str(tmp_path)))


@pytest.mark.parametrize(
    "entry", ['{"filename": "a.warc"}', '{"filename": null}', "[]", "{"]
)
def test_index_entry_without_location_raises(spark, tmp_path, entry):
    # The index entries are synthetic and deliberately incomplete.
    with zipfile.ZipFile(tmp_path / "vague.wacz", "w") as package:
        package.writestr(
            "indexes/index.cdxj", f"org,example)/ 20200101000000 {entry}\n"
        )
    with pytest.raises(Exception, match="vague.wacz: an index line does not locate"):
        read_packages(find_packages(spark, str(tmp_path)))
