"""Locate the members of a ZIP file from its central directory using a few range reads (PKWARE APPNOTE 4.3)."""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa

from skymart.errors import SkymartError

STORED, DEFLATED = 0, 8
READ_BYTES = 1 << 20
# Signature and struct layout of each ZIP record type. Unused fields are skipped.
END_OF_CENTRAL_DIRECTORY = b"PK\x05\x06", struct.Struct("<4s6xHIIH")
ZIP64_LOCATOR = b"PK\x06\x07", struct.Struct("<4s4xQ4x")
ZIP64_END_OF_CENTRAL_DIRECTORY = b"PK\x06\x06", struct.Struct("<4s28xQQQ")
DIRECTORY_ENTRY = b"PK\x01\x02", struct.Struct("<4s4xHH8xIIHHH8xI")
LOCAL_HEADER = b"PK\x03\x04", struct.Struct("<4s22xHH")
ZIP64_FIELD = 0x0001
SEE_ZIP64 = 0xFFFFFFFF
MAX_COMMENT = 0xFFFF
ENCRYPTED_FLAG, UTF8_FLAG = 0x0001, 0x0800


class CorruptArchiveError(SkymartError):
    """Raised when a package or one of its records is malformed or uses an unsupported format."""


@dataclass(frozen=True)
class Member:
    """A file in a ZIP package, whose ``stored_size`` bytes begin at ``offset`` in the package."""

    name: str
    method: int
    size: int
    stored_size: int
    offset: int


def read_directory(package: pa.NativeFile) -> list[Member]:
    """Return the members in central directory order without reading their contents."""
    num_entries, directory_size, directory_offset = _find_central_directory(package)
    directory = package.read_at(directory_size, directory_offset)
    position = 0
    members = []
    for _ in range(num_entries):
        flags, method, stored_size, size, *lengths, header_offset = _unpack(
            DIRECTORY_ENTRY, directory, position
        )
        name_offset = position + DIRECTORY_ENTRY[1].size
        extra_offset = name_offset + lengths[0]
        position = name_offset + sum(lengths)
        name = directory[name_offset:extra_offset].decode(
            "utf-8" if flags & UTF8_FLAG else "cp437"
        )
        if flags & ENCRYPTED_FLAG:
            raise CorruptArchiveError(f"{name} is encrypted.")
        size, stored_size, header_offset = _apply_zip64_extra(
            [size, stored_size, header_offset],
            directory[extra_offset : extra_offset + lengths[1]],
        )
        # The local header repeats the name, but its extra field length may differ from the central directory's.
        local_lengths = _unpack(
            LOCAL_HEADER, package.read_at(LOCAL_HEADER[1].size, header_offset)
        )
        members.append(
            Member(
                name,
                method,
                size,
                stored_size,
                header_offset + LOCAL_HEADER[1].size + sum(local_lengths),
            )
        )
    return members


def read_lines(package: pa.NativeFile, member: Member) -> Iterator[bytes]:
    """Stream the lines of a member, which may be ZIP-deflated, gzipped (detected by a ``.gz`` suffix), or both."""
    if member.method not in (STORED, DEFLATED):
        raise CorruptArchiveError(
            f"{member.name} has the unknown compression method {member.method}."
        )
    end = member.offset + member.stored_size
    chunks = (
        package.read_at(min(READ_BYTES, end - offset), offset)
        for offset in range(member.offset, end, READ_BYTES)
    )
    if member.method == DEFLATED:
        chunks = _inflate(chunks, -zlib.MAX_WBITS)
    if member.name.endswith(".gz"):
        chunks = _inflate(chunks, zlib.MAX_WBITS | 16)
    partial_line = b""
    for chunk in chunks:
        *lines, partial_line = (partial_line + chunk).split(b"\n")
        yield from lines
    yield partial_line


def _find_central_directory(package: pa.NativeFile) -> tuple[int, ...]:
    """Return the entry count, size and offset of the central directory."""
    signature, layout = END_OF_CENTRAL_DIRECTORY
    locator_size = ZIP64_LOCATOR[1].size
    tail_size = min(package.size(), locator_size + layout.size + MAX_COMMENT)
    tail = package.read_at(tail_size, package.size() - tail_size)
    # The signature can also appear in the ZIP comment. The valid record is the one whose comment ends at EOF.
    position = tail.rfind(
        signature, 0, max(tail_size - layout.size + len(signature), 0)
    )
    while (
        position >= 0
        and position
        + layout.size
        + _unpack(END_OF_CENTRAL_DIRECTORY, tail, position)[-1]
        != tail_size
    ):
        position = tail.rfind(signature, 0, position)
    if position < 0:
        raise CorruptArchiveError(
            "There is no ZIP directory; the file is cut off or is no ZIP file."
        )
    if position >= locator_size and tail.startswith(
        ZIP64_LOCATOR[0], position - locator_size
    ):
        (offset,) = _unpack(ZIP64_LOCATOR, tail, position - locator_size)
        return _unpack(
            ZIP64_END_OF_CENTRAL_DIRECTORY,
            package.read_at(ZIP64_END_OF_CENTRAL_DIRECTORY[1].size, offset),
        )
    return _unpack(END_OF_CENTRAL_DIRECTORY, tail, position)[:-1]


def _unpack(
    record_format: tuple[bytes, struct.Struct], data: bytes, position: int = 0
) -> tuple[int, ...]:
    signature, layout = record_format
    if not data.startswith(signature, position) or len(data) < position + layout.size:
        raise CorruptArchiveError(
            f"A ZIP record with the signature {signature!r} is missing."
        )
    return layout.unpack_from(data, position)[1:]


def _apply_zip64_extra(values: list[int], extra: bytes) -> list[int]:
    """Replace values that overflowed 32 bits with those from the ZIP64 extra field, which stores them in order."""
    num_overflowed = values.count(SEE_ZIP64)
    while num_overflowed and len(extra) >= 4:
        header_id, length = struct.unpack_from("<HH", extra)
        if header_id == ZIP64_FIELD:
            zip64_values = iter(struct.unpack_from(f"<{num_overflowed}Q", extra, 4))
            return [
                next(zip64_values) if value == SEE_ZIP64 else value for value in values
            ]
        extra = extra[4 + length :]
    return values


def _inflate(chunks: Iterable[bytes], window_bits: int) -> Iterator[bytes]:
    """Decompress one or more concatenated streams."""
    decompressor = zlib.decompressobj(window_bits)
    for chunk in chunks:
        while chunk:
            if decompressor.eof:
                decompressor = zlib.decompressobj(window_bits)
            yield decompressor.decompress(chunk)
            chunk = decompressor.unused_data
    if not decompressor.eof:
        raise CorruptArchiveError("A compressed member is cut off.")
