"""Executor-side I/O for downloading, validating and extracting a single archive.

Spark has no ZIP reader and doesn't support custom output file names, so these steps run in Python.
Data is streamed in chunks, and files are renamed to their final path only when complete, so task retries are safe.
"""

from __future__ import annotations

import hashlib
import http.client
import io
import lzma
import re
import shutil
import string
import struct
import time
import urllib.request
import uuid
import zipfile
import zlib
from collections.abc import Mapping
from typing import BinaryIO
from urllib.parse import quote

from pyarrow import fs

# An archive's bytes, or a mapping with the ``uri`` of its file.
Payload = bytes | Mapping

CHUNK_BYTES = 1 << 20
# File names are limited to 255 bytes, and Hadoop's checksum file name adds five.
MAX_NAME_BYTES = 250
# Raised by corrupt or encrypted archives and unsupported compression. MemoryError is excluded: it must fail the task.
DAMAGE = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)


class StorageError(Exception):
    """A file system failure that doesn't imply a corrupt archive. The task must be retried."""


class _StoredFile(io.RawIOBase):
    """A seekable file that uses range reads, so it doesn't have to fit in memory."""

    def __init__(self, uri: str):
        filesystem, path = resolve_uri(uri)
        self._file = filesystem.open_input_file(path)
        self._position = 0

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        position = offset + (0, self._position, self._file.size())[whence]
        if position < 0:
            raise OSError("The position lies before the start of the file.")
        self._position = position
        return position

    def readinto(self, buffer) -> int:
        bytes_to_read = min(len(buffer), self._file.size() - self._position)
        try:
            data = (
                self._file.read_at(bytes_to_read, self._position)
                if bytes_to_read > 0
                else b""
            )
        except OSError as exc:
            raise StorageError(str(exc)) from exc
        buffer[: len(data)] = data
        self._position += len(data)
        return len(data)


def resolve_uri(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the file system and path for a URI. Arrow needs non-ASCII characters escaped, which Spark doesn't do."""
    return fs.FileSystem.from_uri(quote(uri, safe=string.punctuation))


def safe_file_name(name: str) -> str:
    """Return the name unchanged, or its SHA-256 hash if a file system would reject it or Spark would ignore it."""
    if (
        name
        and len(name.encode()) <= MAX_NAME_BYTES
        and not re.search(r"\A[_.]|[/:\x00-\x1f]", name)
    ):
        return name
    return hashlib.sha256(name.encode()).hexdigest() + (
        ".csv" if name.endswith(".csv") else ""
    )


def inspect_archive(payload: Payload | None) -> dict:
    """Validate an archive by decompressing every member. Return the ``error``, if any, and the CSV ``members``."""
    if payload is None:
        return {"error": "no payload", "members": []}
    members, source = [], _open(payload)
    try:
        with zipfile.ZipFile(source) as archive:
            for position, entry in enumerate(archive.infolist()):
                with archive.open(entry) as stream:
                    if entry.filename.endswith(".csv"):
                        name = entry.filename.rpartition("/")[2]
                        metadata = {
                            "position": position,
                            "csv_name": name,
                            "file_name": safe_file_name(name),
                        }
                        members.append(metadata | _compute_content_stats(stream))
                    while stream.read(CHUNK_BYTES):
                        pass
    except DAMAGE as exc:
        return {"error": f"{type(exc).__name__}: {exc}", "members": []}
    return {"error": None, "members": members}


def extract_members(
    payload: Payload, file_names: Mapping[int, str], folder_uri: str
) -> int:
    """Extract the members at the given positions, skipping identical existing files. Return the number written."""
    filesystem, folder = resolve_uri(folder_uri)
    written_count = 0
    with zipfile.ZipFile(_open(payload)) as archive:
        for position, name in file_names.items():
            entry, path = archive.infolist()[position], f"{folder}/{name}"
            if filesystem.get_file_info(path).size == entry.file_size:
                with archive.open(entry) as stream, filesystem.open_input_stream(
                    path, compression=None
                ) as existing:
                    if _compute_content_stats(stream) == _compute_content_stats(
                        existing
                    ):
                        continue
            with archive.open(entry) as stream:
                filesystem.move(
                    _write_temp_file(stream, filesystem, path.rpartition("/")[0]), path
                )
            written_count += 1
    return written_count


def download(
    url: str, folder_uri: str, name: str, max_attempts: int, pause_seconds: float
) -> dict:
    """Download a ZIP file with retries, unless it already exists. Return the ``status`` and the last ``error``."""
    filesystem, folder = resolve_uri(folder_uri)
    if filesystem.get_file_info(f"{folder}/{name}").is_file:
        return {"status": "present", "error": None}
    error = None
    for attempt in range(max_attempts):
        time.sleep(pause_seconds * attempt)
        try:
            with urllib.request.urlopen(url, timeout=120) as response:
                temp_path = _write_temp_file(response, filesystem, folder)
        except (OSError, http.client.HTTPException) as exc:
            error = f"{type(exc).__name__}: {exc}"
            continue
        # Discard error pages and truncated files, or the next run would treat the month as already downloaded.
        error = inspect_archive({"uri": folder_uri + temp_path.removeprefix(folder)})[
            "error"
        ]
        if error is None:
            filesystem.move(temp_path, f"{folder}/{name}")
            return {"status": "downloaded", "error": None}
        filesystem.delete_file(temp_path)
    return {"status": "failed", "error": error}


def _open(payload: Payload) -> BinaryIO:
    return (
        io.BytesIO(payload)
        if isinstance(payload, bytes)
        else _StoredFile(payload["uri"])
    )


def _compute_content_stats(stream: BinaryIO) -> dict:
    digest, size, line_feeds = hashlib.sha256(), 0, 0
    while chunk := stream.read(CHUNK_BYTES):
        digest.update(chunk)
        size += len(chunk)
        line_feeds += chunk.count(b"\n")
    return {"size_bytes": size, "line_feeds": line_feeds, "sha256": digest.hexdigest()}


def _write_temp_file(source: BinaryIO, filesystem: fs.FileSystem, folder: str) -> str:
    """Copy a stream to a hidden temporary file and return its path."""
    filesystem.create_dir(folder)
    temp_path = f"{folder}/.{uuid.uuid4().hex}.part"
    target = filesystem.open_output_stream(temp_path, compression=None)
    try:
        with target:
            shutil.copyfileobj(source, target, CHUNK_BYTES)
    except Exception:
        filesystem.delete_file(temp_path)
        raise
    return temp_path
