"""Locate ZIP archive members with a few range reads, following PKWARE's APPNOTE specification."""

import struct
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa

STORED, DEFLATED = 0, 8

# Signature and struct format of each record type. Unused fields are skipped as padding.
_END, _END_LAYOUT = b"PK\x05\x06", "<4s6xHIIH"
_LOCATOR64 = b"PK\x06\x07"
_LOCATOR64_LAYOUT = "<4s4xQ4x"
_END64, _END64_LAYOUT = b"PK\x06\x06", "<4s28xQQQ"
_ENTRY = b"PK\x01\x02"
_ENTRY_LAYOUT = "<4s4xHH4xIIIHHH8xI"
_LOCAL, _LOCAL_LAYOUT = b"PK\x03\x04", "<4s22xHH"

_ZIP64_EXTRA, _IN_ZIP64 = 0x0001, 0xFFFFFFFF
_ENCRYPTED, _UTF8_NAME = 0x0001, 0x0800
_MAX_COMMENT = 0xFFFF
_READ_BYTES = 1 << 16


class Member(NamedTuple):
    """A central directory entry. ``size`` is the compressed size in bytes."""

    name: str
    method: int
    crc32: int
    size: int
    header_offset: int


def _unpack(
    signature: bytes, layout: str, data: bytes, offset: int = 0
) -> tuple[int, ...]:
    if not data.startswith(signature, offset) or len(data) < offset + struct.calcsize(
        layout
    ):
        raise ValueError(
            f"damaged ZIP file: a record {signature!r} is missing or cut short"
        )
    return struct.unpack_from(layout, data, offset)[1:]


def _read(
    file: pa.NativeFile, signature: bytes, layout: str, offset: int
) -> tuple[int, ...]:
    return _unpack(signature, layout, file.read_at(struct.calcsize(layout), offset))


def _directory_extent(file: pa.NativeFile) -> tuple[int, ...]:
    """Return the central directory's entry count, size and offset."""
    end_size = struct.calcsize(_END_LAYOUT)
    locator_size = struct.calcsize(_LOCATOR64_LAYOUT)
    tail_size = min(file.size(), locator_size + end_size + _MAX_COMMENT)
    tail = file.read_at(tail_size, file.size() - tail_size)
    # The archive comment may also contain the signature, but only the real record ends at EOF.
    pos = max(len(tail) - end_size + len(_END), 0)
    while (pos := tail.rfind(_END, 0, pos)) >= 0:
        *extent, comment_size = _unpack(_END, _END_LAYOUT, tail, pos)
        if pos + end_size + comment_size != len(tail):
            continue
        if pos < locator_size or not tail.startswith(_LOCATOR64, pos - locator_size):
            return tuple(extent)
        (offset,) = _unpack(_LOCATOR64, _LOCATOR64_LAYOUT, tail, pos - locator_size)
        return _read(file, _END64, _END64_LAYOUT, offset)
    raise ValueError("not a ZIP file, or one that is cut short")


def _zip64_values(extra: bytes) -> Iterator[int]:
    """Yield the 64-bit values in an entry's extra field that replace overflowed 32-bit fields."""
    pos = 0
    while pos + 4 <= len(extra):
        tag, size = struct.unpack_from("<HH", extra, pos)
        if tag == _ZIP64_EXTRA:
            yield from struct.unpack_from(f"<{size // 8}Q", extra, pos + 4)
        pos += 4 + size
    raise ValueError("damaged ZIP file: an entry lacks its ZIP64 sizes")


def members(file: pa.NativeFile) -> list[Member]:
    """List all central directory entries. Raise ``ValueError`` for a corrupt or encrypted file."""
    count, size, offset = _directory_extent(file)
    directory = file.read_at(size, offset)
    pos = 0
    entries = []
    for _ in range(count):
        entry = _unpack(_ENTRY, _ENTRY_LAYOUT, directory, pos)
        (
            flags,
            method,
            crc32,
            compressed_size,
            original_size,
            name_size,
            extra_size,
            comment_size,
            header_offset,
        ) = entry
        name_offset = pos + struct.calcsize(_ENTRY_LAYOUT)
        extra_offset = name_offset + name_size
        name = directory[name_offset:extra_offset].decode(
            "utf-8" if flags & _UTF8_NAME else "cp437"
        )
        if flags & _ENCRYPTED:
            raise ValueError(f"{name} is encrypted")
        zip64_fields = _zip64_values(
            directory[extra_offset : extra_offset + extra_size]
        )
        _, compressed_size, header_offset = [
            next(zip64_fields) if n == _IN_ZIP64 else n
            for n in (original_size, compressed_size, header_offset)
        ]
        entries.append(Member(name, method, crc32, compressed_size, header_offset))
        pos = extra_offset + extra_size + comment_size
    return entries


def data_offset(file: pa.NativeFile, member: Member) -> int:
    """Return the offset of a member's data, which follows its variable-length local header."""
    name_size, extra_size = _read(file, _LOCAL, _LOCAL_LAYOUT, member.header_offset)
    return (
        member.header_offset + struct.calcsize(_LOCAL_LAYOUT) + name_size + extra_size
    )


def iter_content(file: pa.NativeFile, member: Member) -> Iterator[bytes]:
    """Yield a stored or deflated member's uncompressed blocks, then verify its CRC-32."""
    if member.method not in (STORED, DEFLATED):
        raise ValueError(
            f"{member.name} is compressed by the unknown method {member.method}"
        )
    start = data_offset(file, member)
    inflater = zlib.decompressobj(-zlib.MAX_WBITS)
    crc32 = 0
    for bytes_read in range(0, member.size, _READ_BYTES):
        block = file.read_at(
            min(_READ_BYTES, member.size - bytes_read), start + bytes_read
        )
        block = inflater.decompress(block) if member.method == DEFLATED else block
        crc32 = zlib.crc32(block, crc32)
        yield block
    if crc32 != member.crc32:
        raise ValueError(f"{member.name} does not match its checksum")
