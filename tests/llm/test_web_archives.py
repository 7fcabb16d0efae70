"""Tests for WACZ round trips and compatibility with Python's zipfile and gzip. Pages and corruption are synthetic."""

import gzip
import hashlib
import io
import json
import zipfile

import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from skymart.llm import queries, warc_records, web_archives, zip_directory
from skymart.llm.zip_directory import CorruptArchiveError
from tests.llm.corpus import (
    SCHEMAS,
    assert_columns_match_sql,
    make_dataframe,
    add_conflicting_columns,
)

PAGES = [
    (1, "http://a.example/1", "<p>same</p>"),
    (7, "http://a.example/7", "<p>same</p>"),
    (7, "http://a.example/7", "<p>same</p>"),
    (None, "http://a.example/none", "<p>same</p>"),
    (2, "http://b.example/é x\r\nWARC-Type: forged", "\r\n\r\nWARC/1.1\r\n\r\né"),
    (3, None, None),
    (4, "", ""),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("packages") / "año 2024"
    web_archives.write_packages(
        add_conflicting_columns(
            make_dataframe(spark, SCHEMAS["pages"], PAGES), "payload", "sha1"
        ),
        str(path),
    )
    return path


def make_resource_record(payload: bytes, *extra_headers: str) -> bytes:
    headers = [
        "WARC/1.0",
        "warc-type: resource",
        "WARC-Record-ID: <urn:x>",
        f"Content-Length: {len(payload)}",
        *extra_headers,
    ]
    return "\r\n".join(headers).encode() + b"\r\n\r\n" + payload + b"\r\n\r\n"


def make_third_party_package(compression=zipfile.ZIP_STORED, indexed=True) -> bytes:
    """Simulate a third-party WACZ package with non-gzipped records in two WARC files and a multi-member gzip index."""
    buffer = io.BytesIO()
    index = gzip.compress(b"!meta 0 {}\n")
    with zipfile.ZipFile(buffer, "w") as package:
        package.comment = (
            b"PK\x05\x06 looks like the end of the directory, but is a comment"
        )
        for name in ("one", "twö"):
            record = make_resource_record(name.encode())
            package.writestr(f"archive/{name}.warc", b"unindexed" + record, compression)
            entry = {
                "url": name,
                "offset": "9",
                "length": str(len(record)),
                "filename": f"{name}.warc",
            }
            index += gzip.compress(f"{name} 2024 {json.dumps(entry)}\n".encode())
        package.writestr(
            "indexes/index.cdx.gz" if indexed else "other", index, zipfile.ZIP_DEFLATED
        )
    return buffer.getvalue()


def test_all_pages_round_trip(spark, corpus_dir):
    assert_columns_match_sql(
        queries.archived_pages(spark, corpus_dir),
        queries.ARCHIVED_PAGES_SQL,
        corpus_dir,
    )


def test_duplicate_payloads_round_trip_without_broadcast(
    spark, odd_corpus, nothing_is_small
):
    assert_columns_match_sql(
        queries.archived_pages(spark, odd_corpus),
        queries.ARCHIVED_PAGES_SQL,
        odd_corpus,
    )


def test_payloads_round_trip_and_revisits_reference_originals(spark, folder):
    records = web_archives.read_records(web_archives.read_index(spark, str(folder)))
    payloads = {row.page_id: row.payload for row in records.collect()}
    assert payloads == {
        1: None,
        7: b"<p>same</p>",
        None: None,
        2: PAGES[4][2].encode(),
        3: None,
        4: b"",
    }
    captures = web_archives.describe_captures(records).collect()
    assert len(captures) == len(PAGES)
    revisits = {
        (row.page_id, row.refers_to, row.payload_bytes)
        for row in captures
        if row.record_type == "revisit"
    }
    assert revisits == {(1, 7, 11), (None, 7, 11), (3, 4, 0)}


def test_packages_are_readable_by_zipfile_and_gzip(spark, folder):
    warc_bytes = b""
    for path in folder.iterdir():
        with zipfile.ZipFile(path) as package:
            warc_bytes += gzip.decompress(package.read("archive/data.warc.gz"))
            for resource in json.loads(package.read("datapackage.json"))["resources"]:
                assert (
                    resource["hash"]
                    == "sha256:"
                    + hashlib.sha256(package.read(resource["path"])).hexdigest()
                )
    assert warc_bytes.count(b"\r\nWARC-Type: ") == len(PAGES)
    members = web_archives.list_members(spark, str(folder)).filter(
        "name LIKE 'archive/%'"
    )
    assert {row.method for row in members.collect()} == {zip_directory.STORED}


@pytest.mark.parametrize("count", [6, 7])
def test_large_partition_is_split_into_multiple_archives_and_indexes(
    spark, tmp_path, count
):
    pages = make_dataframe(
        spark,
        SCHEMAS["pages"],
        [(page_id, None, f"page {page_id}") for page_id in range(count)],
    ).coalesce(1)
    web_archives.write_packages(pages, str(tmp_path), archive_records=3)
    (path,) = tmp_path.iterdir()
    with zipfile.ZipFile(path) as package:
        line_counts = [
            package.read(name).count(b"\n")
            for name in package.namelist()
            if name.startswith("indexes/")
        ]
    assert line_counts == {6: [3, 3], 7: [3, 3, 1]}[count]
    records = web_archives.read_records(web_archives.read_index(spark, str(tmp_path)))
    assert sorted(records.select("page_id", "payload").collect()) == [
        (page_id, b"page %d" % page_id) for page_id in range(count)
    ]


def test_records_from_small_index_are_distributed_across_partitions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(web_archives, "STRETCH_BYTES", 1000)
    pages = make_dataframe(
        spark,
        SCHEMAS["pages"],
        [(page_id, None, f"page {page_id}") for page_id in range(200)],
    ).coalesce(1)
    web_archives.write_packages(pages, str(tmp_path))
    records = web_archives.read_records(web_archives.read_index(spark, str(tmp_path)))
    partition_ids = records.selectExpr("spark_partition_id()").collect()
    assert len(partition_ids) == 200 and len(set(partition_ids)) > 4


def test_rejects_non_empty_output_directory(spark, folder):
    with pytest.raises(FileExistsError):
        web_archives.write_packages(
            make_dataframe(spark, SCHEMAS["pages"], PAGES), str(folder)
        )


@pytest.mark.parametrize(
    "limit", [zipfile.ZIP64_LIMIT, 120, 1], ids=["plain", "wide offsets", "all wide"]
)
def test_read_directory_returns_member_byte_ranges(monkeypatch, limit):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", limit)
    content = make_third_party_package()
    assert (b"PK\x06\x06" in content) == (limit < 1000)
    members = zip_directory.read_directory(pa.BufferReader(content))
    # zipfile mistakes the signature in the archive comment for the end-of-central-directory record.
    package = zipfile.ZipFile(
        io.BytesIO(content.replace(b"PK\x05\x06 looks", b"This looks"))
    )
    assert [(m.name, m.size) for m in members] == [
        (entry.filename, entry.file_size) for entry in package.infolist()
    ]
    assert all(
        content[m.offset : m.offset + m.stored_size] == package.read(m.name)
        for m in members[:2]
    )


def test_reads_only_selected_records(spark, tmp_path):
    (tmp_path / "a.wacz").write_bytes(
        make_third_party_package().replace(
            make_resource_record(b"one"), b"?" * len(make_resource_record(b"one"))
        )
    )
    index = web_archives.read_index(spark, str(tmp_path))
    assert [
        row.payload
        for row in web_archives.read_records(index.filter("url = 'twö'")).collect()
    ] == ["twö".encode()]
    with pytest.raises(PythonException, match="a.wacz.*no complete WARC record"):
        web_archives.read_records(index).collect()


@pytest.mark.parametrize(
    ("content", "complaint"),
    [
        (make_third_party_package()[:-90], "no ZIP directory"),
        (make_third_party_package(zipfile.ZIP_DEFLATED), "is compressed"),
        (make_third_party_package(indexed=False), "no index"),
    ],
    ids=["cut off", "deflated", "unindexed"],
)
def test_error_includes_package_name_when_range_reads_are_unsupported(
    spark, tmp_path, content, complaint
):
    (tmp_path / "bad.wacz").write_bytes(content)
    with pytest.raises(PythonException, match=f"bad.wacz.*{complaint}"):
        web_archives.read_index(spark, str(tmp_path)).collect()


def test_rejects_payload_digest_mismatch():
    with pytest.raises(CorruptArchiveError, match="digest"):
        warc_records.parse_record(
            make_resource_record(b"changed", f"WARC-Payload-Digest: sha1:{'A' * 32}")
        )
