"""Read and write WACZ packages: ZIP files with WARC files under ``archive/`` and indexes under ``indexes/``.

Archives are stored without ZIP compression and each record is gzipped separately. A record can therefore be fetched with
one range read at the member's offset (from the ZIP directory) plus the record's offset (from the index). No extraction
is needed, filtering the index avoids reading excluded records, and many tasks can read one large package in parallel.
"""

from __future__ import annotations

import gzip
import hashlib
import json
import uuid
import zipfile
import zlib
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import asdict
from datetime import UTC, datetime
from itertools import batched, chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from skymart.llm import warc_records
from skymart.llm.batches import Columns, iter_chunks, map_batches
from skymart.llm.zip_directory import (
    STORED,
    CorruptArchiveError,
    read_directory,
    read_lines,
)
from skymart.operators.relational import lookup_join, summarise, with_group_totals
from skymart.sources import files
from skymart.sources.scratch import spill
from skymart.sources.task_io import resolve_uri

ARCHIVE_FOLDER = "archive/"
INDEX_FOLDER = "indexes/"
INDEX_SUFFIXES = (".cdx", ".cdxj", ".cdx.gz", ".cdxj.gz")
# Indexes are sorted in memory, so a package rolls over to a new archive and index after this many records.
ARCHIVE_RECORDS = 50_000
# Records that start within the same block of this size are fetched by one task in a single read.
STRETCH_BYTES = 1 << 20
MEMBERS = "package string, name string, method int, size bigint, stored_size bigint, offset bigint"
INDEX = "package string, offset bigint, length bigint, url string, timestamp string, mime string, digest string"
RECORDS = """
    record_id string, record_type string, page_id bigint, url string, date string, refers_to_record string,
    payload_digest string, payload binary
"""


def write_packages(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    archive_records: int = ARCHIVE_RECORDS,
) -> None:
    """Write a record for each row of ``page_id``, ``url`` and ``html`` to a new folder, one package per task.

    The payload is the UTF-8 encoded HTML, with null treated as empty. Payloads are deduplicated, including empty ones:
    the page with the highest id is written as a response and the others as revisits of it. Rows that tie on that id are
    all responses. Pages without a URL use ``urn:page:ID``. Other columns are ignored, and empty input produces an empty
    folder.

    Each archive holds at most ``archive_records`` records, which bounds task memory. A package is renamed to its final
    path only once complete, and a retried task overwrites its own output.
    """
    spark = pages.sparkSession
    if files.list_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty.")
    files.create_folder(spark, folder)
    folder_uri, captured_at = files.to_pyarrow_uri(spark, folder), (
        captured_at or datetime.now(UTC)
    ).astimezone(UTC)
    payloads = pages.selectExpr(
        "bigint(page_id) AS page_id", "url", "binary(coalesce(html, '')) AS payload"
    )
    hashed = payloads.selectExpr("*", "unhex(sha1(payload)) AS sha1")
    by_payload = summarise(
        hashed, ["sha1"], "max(struct(page_id, url)) AS original", "count(*) AS pages"
    )
    records = lookup_join(
        hashed, by_payload.filter("pages > 1").drop("pages"), ["sha1"], "left"
    ).selectExpr(
        "page_id",
        "url",
        "sha1",
        "length(payload) AS payload_bytes",
        "if(original.page_id <=> page_id, NULL, original) AS original",
        "if(original IS NULL OR original.page_id <=> page_id, payload, NULL) AS payload",
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        rows = (
            row
            for chunk in iter_chunks(batches, "payload")
            for row in chunk.to_pylist()
        )
        if (first_row := next(rows, None)) is None:
            return
        filesystem, root = resolve_uri(folder_uri)
        temp_path = f"{root}/.{uuid.uuid4().hex}.part"
        path = f"{root}/pages-{TaskContext.get().partitionId():06}.wacz"
        with filesystem.open_output_stream(
            temp_path, compression=None, buffer_size=STRETCH_BYTES
        ) as target:
            _write_package(
                target, chain([first_row], rows), captured_at, archive_records
            )
        filesystem.move(temp_path, path)
        yield {"package": [path]}

    map_batches(records, write_partition, "package string").write.format("noop").mode(
        "append"
    ).save()


def list_members(spark: SparkSession, folder: str) -> DataFrame:
    """List the members of every ``.wacz`` package in a folder, with the byte ``offset`` of each member's data."""

    def read_members(package: pa.NativeFile) -> Iterator[dict]:
        return map(asdict, read_directory(package))

    return _read_packages(spark, folder, read_members, MEMBERS)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per indexed record of the ``.wacz`` packages in a folder, with its byte range in the package.

    If a package is corrupt, has no index or has ZIP-compressed archives, the job fails with an error naming it.
    """
    return _read_packages(spark, folder, _iter_index_entries, INDEX)


def read_records(index: DataFrame) -> DataFrame:
    """Fetch the record for each row of ``read_index``, or of any subset of it. Revisits have a null ``payload``."""

    def fetch_records(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        entries = (entry for batch in batches for entry in batch.to_pylist())
        for uri, package_entries in groupby(entries, itemgetter("package")):
            with _open_package(uri) as package:
                for _, block_entries in groupby(package_entries, itemgetter("stretch")):
                    ranges = [
                        (entry["offset"], entry["offset"] + entry["length"])
                        for entry in block_entries
                    ]
                    base_offset = ranges[0][0]
                    data = package.read_at(
                        max(end for _, end in ranges) - base_offset, base_offset
                    )
                    records = (
                        data[start - base_offset : end - base_offset]
                        for start, end in ranges
                    )
                    yield _columns(
                        [warc_records.parse_record(record) for record in records]
                    )

    ranges = index.selectExpr(
        "package", "offset", "length", f"offset DIV {STRETCH_BYTES} AS stretch"
    )
    # Index rows are much smaller than their records. Set the partition count so AQE doesn't coalesce to too few tasks.
    num_partitions = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sorted_ranges = ranges.repartition(
        num_partitions, "package", "stretch"
    ).sortWithinPartitions("package", "offset")
    return map_batches(sorted_ranges, fetch_records, RECORDS)


def describe_captures(records: DataFrame) -> DataFrame:
    """Return each record's ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``, ``refers_to`` and ``url``.

    For a revisit, ``payload_bytes`` and ``refers_to`` are the payload size and page id of the original record.
    Both are null if the original is not in ``records``.
    """
    is_revisit = "record_type <=> 'revisit'"
    original_id_expr = (
        f"coalesce(if({is_revisit}, refers_to_record, NULL), record_id) AS holder"
    )
    size_expr = "bigint(length(payload)) AS payload_bytes"
    captures = spill(
        records.selectExpr(
            "page_id",
            size_expr,
            "payload_digest",
            "record_type",
            "url",
            original_id_expr,
        )
    )
    original = F.max(
        expr(f"if({is_revisit}, NULL, struct(page_id, payload_bytes, payload_digest))")
    )
    return with_group_totals(captures, ["holder"], original=original).selectExpr(
        "page_id",
        "coalesce(payload_bytes, original.payload_bytes) AS payload_bytes",
        "coalesce(payload_digest, original.payload_digest) AS payload_digest",
        "record_type",
        f"if({is_revisit}, original.page_id, NULL) AS refers_to",
        "url",
    )


def _read_packages(
    spark: SparkSession,
    folder: str,
    read: Callable[[pa.NativeFile], Iterable[dict]],
    schema: str,
) -> DataFrame:
    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for uri in (uri for batch in batches for uri in batch["package"].to_pylist()):
            with _open_package(uri) as package:
                for rows in batched(read(package), 10_000):
                    yield {"package": [uri] * len(rows)} | _columns(rows)

    # Only the file listing is needed; column pruning avoids reading the file contents.
    listing = (
        spark.read.format("binaryFile").option("pathGlobFilter", "*.wacz").load(folder)
    )
    packages = listing.selectExpr(f"{files.FILE_URI} AS package")
    return map_batches(packages, read_partition, schema)


@contextmanager
def _open_package(uri: str) -> Iterator[pa.NativeFile]:
    filesystem, path = resolve_uri(uri)
    with filesystem.open_input_file(path) as package:
        try:
            yield package
        except (
            CorruptArchiveError,
            gzip.BadGzipFile,
            zlib.error,
            EOFError,
            ValueError,
            KeyError,
        ) as error:
            raise CorruptArchiveError(f"{uri}: {error}") from error


def _columns(rows: list[dict] | tuple[dict, ...]) -> dict[str, list]:
    return {name: [row[name] for row in rows] for name in rows[0]}


def _iter_index_entries(package: pa.NativeFile) -> Iterator[dict]:
    members = read_directory(package)
    archives = {
        member.name: member
        for member in members
        if member.name.startswith(ARCHIVE_FOLDER) and member.size
    }
    indexes = [
        m
        for m in members
        if m.name.startswith(INDEX_FOLDER) and m.name.endswith(INDEX_SUFFIXES)
    ]
    if archives and not indexes:
        raise CorruptArchiveError("There is no index.")
    for line in (line for index in indexes for line in read_lines(package, index)):
        if not line.strip() or line.startswith(b"!"):
            continue
        _, timestamp, entry_json = line.split(b" ", 2)
        entry = json.loads(entry_json)
        archive = archives[
            ARCHIVE_FOLDER + entry["filename"].removeprefix(ARCHIVE_FOLDER)
        ]
        offset = int(entry["offset"])
        length = int(entry["length"])
        if archive.method != STORED:
            raise CorruptArchiveError(
                f"{archive.name} is compressed, so its records can't be read by range."
            )
        if not 0 <= offset < offset + length <= archive.size:
            raise CorruptArchiveError(f"The index points outside {archive.name}.")
        location = {
            "offset": archive.offset + offset,
            "length": length,
            "timestamp": timestamp.decode(),
        }
        yield location | {name: entry.get(name) for name in ("url", "mime", "digest")}


def _write_package(
    target: pa.NativeFile,
    pages: Iterator[dict],
    captured_at: datetime,
    archive_records: int,
) -> None:
    resources = []

    def write_member(path: str, chunks: Iterable[bytes], compression: int) -> None:
        entry = zipfile.ZipInfo(path)
        digest = hashlib.sha256()
        entry.compress_type = compression
        with package.open(entry, "w", force_zip64=True) as member:
            for chunk in chunks:
                member.write(chunk)
                digest.update(chunk)
        name = path.rpartition("/")[2]
        checksum = f"sha256:{digest.hexdigest()}"
        resources.append(
            {"name": name, "path": path, "hash": checksum, "bytes": entry.file_size}
        )

    with zipfile.ZipFile(target, "w") as package:
        for archive_number, first_page in enumerate(pages):
            archive_pages = chain([first_page], islice(pages, archive_records - 1))
            for member in _iter_archive_members(
                archive_pages,
                f"-{archive_number}" if archive_number else "",
                captured_at,
            ):
                write_member(*member)
        manifest = {
            "profile": "data-package",
            "wacz_version": "1.1.1",
            "resources": resources,
        }
        write_member(
            "datapackage.json", [json.dumps(manifest).encode()], zipfile.ZIP_DEFLATED
        )


def _iter_archive_members(
    pages: Iterable[dict], suffix: str, captured_at: datetime
) -> Iterator[tuple[str, Iterable[bytes], int]]:
    """Yield the path, content and ZIP compression method of an archive, its index and its page list.

    Consume the archive's content before advancing, as doing so populates the index and page list.
    """
    name, index = f"data{suffix}.warc.gz", []
    page_list = [
        {
            "format": "json-pages-1.0",
            "id": f"pages{suffix}",
            "title": f"Pages of {name}",
        }
    ]

    def iter_records() -> Iterator[bytes]:
        offset = 0
        for page in pages:
            fields, record = warc_records.build_page_record(page, captured_at)
            index.append(
                warc_records.format_index_line(
                    fields, name, offset, len(record)
                ).encode()
            )
            page_list.append(
                {"url": fields["WARC-Target-URI"], "ts": fields["WARC-Date"]}
            )
            offset += len(record)
            yield record

    yield ARCHIVE_FOLDER + name, iter_records(), zipfile.ZIP_STORED
    yield f"{INDEX_FOLDER}index{suffix}.cdxj", sorted(index), zipfile.ZIP_DEFLATED
    yield f"pages/pages{suffix}.jsonl", (
        f"{json.dumps(page)}\n".encode() for page in page_list
    ), zipfile.ZIP_DEFLATED
