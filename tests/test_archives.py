"""Tests for archive download, extraction and end-to-end ETL, checked against a pure Python reference."""

import csv
import hashlib
import io
import itertools
import os
import re
import zipfile
from collections import defaultdict
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import pytest

from skymart import model
from skymart.errors import MissingInputError
from skymart.model import Period
from skymart.plans import extract
from skymart.plans.etl import Workspace, run_etl
from skymart.queries import source_files, streams
from skymart.sources.archives import download_archives, read_archive_folder
from tests.builders import make_archive_row, make_dataframe, read_rows, make_zip_archive
from tests.compare import assert_same_rows

CSV_FIELD_PATTERN = r'(?:"(?:[^"]|"")*"|[^",]*)'


def read_csv_members(payload):
    """Return (name, content) pairs for an archive's CSV members, or None if the archive is unreadable."""
    try:
        with zipfile.ZipFile(io.BytesIO(payload)) as archive:
            members = [
                (entry.filename.split("/")[-1], archive.read(entry))
                for entry in archive.infolist()
            ]
    except zipfile.BadZipFile:
        return None
    return [(name, content) for name, content in members if name.endswith(".csv")]


def get_deduplicated_members(data_dir):
    members_by_name = {}
    for archive in sorted(
        read_rows(data_dir, model.ARCHIVES),
        key=lambda row: row["archive_name"].encode(),
    ):
        for name, content in read_csv_members(archive["payload"]) or ():
            members_by_name.setdefault(name, (archive["archive_name"], content))
    return members_by_name


def parse_csv_records(content):
    lines = [line.removesuffix("\r") for line in content.decode().split("\n")]
    records = [
        next(csv.reader([line]))
        for line in lines
        if line and re.fullmatch(f"{CSV_FIELD_PATTERN}(?:,{CSV_FIELD_PATTERN})*", line)
    ]
    column_names = [name.strip(" ") for name in records[0]] if records else []
    for fields in records[1:]:
        if len(fields) <= len(column_names):
            first_value_by_column = dict(reversed(list(zip(column_names, fields))))
            yield {
                name: value
                for name, value in first_value_by_column.items()
                if value not in model.MISSING_TOKENS
            }


def number(record, column_name):
    text = record.get(column_name, "")
    return Decimal(text) if re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", text) else None


def parse_rounded_decimal(record, column_name):
    return (number(record, column_name) or Decimal(0)).quantize(
        Decimal("0.01"), ROUND_HALF_UP
    )


def get_flight_date_if_valid(record):
    try:
        flight_date = date.fromisoformat(record.get("FlightDate", ""))
    except ValueError:
        return None
    duration_columns = [
        name
        for name in model.SOURCE_COLUMNS
        if name.endswith(("Delay", "AirTime", "TaxiOut", "TaxiIn"))
    ]
    checks = [
        str(flight_date) == record["FlightDate"] and flight_date.year in (2023, 2024),
        all(
            0 < len(record.get(name, "")) <= 10
            for name in ("IATA_Code_Marketing_Airline", "Origin", "Dest")
        ),
        number(record, "Cancelled") in (0, 1) and number(record, "Diverted") in (0, 1),
        len(record.get("CancellationCode", "")) <= 5,
        all(
            abs(parse_rounded_decimal(record, name)) < 100_000
            for name in duration_columns
        )
        and abs(parse_rounded_decimal(record, "Distance")) < 1_000_000,
    ]
    return flight_date if all(checks) else None


def test_extraction_writes_deduplicated_members_unchanged(spark, data_dir, tmp_path):
    members_by_name = get_deduplicated_members(data_dir)
    manifest = source_files.extract_monthly_archives(spark, data_dir, str(tmp_path))
    assert_same_rows(
        manifest.collect(),
        [
            (name, archive, len(content), hashlib.sha256(content).hexdigest())
            for name, (archive, content) in members_by_name.items()
        ],
    )
    extraction_store = Workspace(spark, str(tmp_path)).extraction()
    expected_files = {
        row.file_name: members_by_name[row.csv_name][1]
        for row in extraction_store.read(extract.MANIFEST).collect()
    }
    assert {
        path.name: path.read_bytes() for path in (tmp_path / "csv").iterdir()
    } == expected_files
    archives = read_rows(data_dir, model.ARCHIVES)
    unreadable_archives = {
        row["archive_name"]
        for row in archives
        if read_csv_members(row["payload"]) is None
    }
    assert {
        row.archive_name
        for row in extraction_store.read(extract.UNREADABLE_ARCHIVES).collect()
    } == unreadable_archives


def test_extraction_resumes_and_overwrites_from_higher_priority_archive(
    spark, tmp_path
):
    workspace = Workspace(spark, str(tmp_path))

    def extract_and_count_writes(*archives):
        report = extract.extract(
            make_dataframe(spark, model.ARCHIVES, archives),
            workspace.csv_folder,
            workspace.extraction(),
        )
        return report.files_written

    (tmp_path / "csv").mkdir()
    (tmp_path / "csv" / "one.csv").write_text("1")
    original_stat = (tmp_path / "csv" / "one.csv").stat()
    low_priority_archive = make_archive_row(
        "b.zip", make_zip_archive(("one.csv", "1"), ("two.csv", "2"))
    )
    assert extract_and_count_writes(low_priority_archive) == 1
    assert extract_and_count_writes(low_priority_archive) == 0
    assert (
        extract_and_count_writes(
            low_priority_archive,
            make_archive_row("a.zip", make_zip_archive(("two.csv", "3"))),
        )
        == 1
    )
    assert (tmp_path / "csv" / "two.csv").read_text() == "3"
    assert (
        tmp_path / "csv" / "one.csv"
    ).stat().st_mtime_ns == original_stat.st_mtime_ns


def test_month_coverage(spark, data_dir):
    archives = read_rows(data_dir, model.ARCHIVES)
    expected = []
    for month in itertools.product((2023, 2024), range(1, 13)):
        members_per_archive = [
            read_csv_members(row["payload"])
            for row in archives
            if (row["anio"], row["mes"]) == month
        ]
        failed_count = members_per_archive.count(None)
        member_count = sum(len(members or ()) for members in members_per_archive)
        status = (
            "missing"
            if not members_per_archive
            else (
                "failed"
                if failed_count == len(members_per_archive)
                else "ok" if member_count else "empty"
            )
        )
        expected.append(
            (*month, len(members_per_archive), failed_count, member_count, status)
        )
    assert_same_rows(
        source_files.extract_month_coverage(spark, data_dir).collect(), expected
    )


def test_streaming_extracts_each_archive_to_separate_directory(
    spark, data_dir, tmp_path
):
    expected_rows, expected_contents = [], []
    for archive in read_rows(data_dir, model.ARCHIVES):
        members = read_csv_members(archive["payload"])
        contents = [content for _, content in members or ()]
        stats = (
            len(contents),
            sum(map(len, contents)),
            b"".join(contents).count(b"\n"),
        )
        expected_rows.append(
            (archive["archive_name"], "failed" if members is None else "ok", *stats)
        )
        expected_contents += [sorted(contents)] if contents else []
    assert_same_rows(
        streams.stream_new_archives(spark, data_dir, 1, str(tmp_path)).collect(),
        expected_rows,
    )
    actual_contents = [
        sorted(path.read_bytes() for path in folder.iterdir())
        for folder in (tmp_path / "csv").iterdir()
    ]
    assert sorted(actual_contents) == sorted(expected_contents)


def test_etl_loads_exactly_the_valid_rows(spark, data_dir):
    totals = defaultdict(lambda: [0, 0, Decimal(0)])
    for _, content in get_deduplicated_members(data_dir).values():
        for record in parse_csv_records(content):
            if flight_date := get_flight_date_if_valid(record):
                metrics = totals[
                    flight_date.replace(day=1), record["IATA_Code_Marketing_Airline"]
                ]
                metrics[0] += 1
                metrics[1] += number(record, "Cancelled") == 1
                metrics[2] += parse_rounded_decimal(record, "ArrDelay")
    assert totals
    result = source_files.etl_archives_to_warehouse(spark, data_dir)
    assert_same_rows(
        result.collect(), [(*key, *metrics) for key, metrics in totals.items()]
    )


def test_etl_without_readable_archives_leaves_warehouse_unchanged(spark, tmp_path):
    workspace = Workspace(spark, str(tmp_path))
    with pytest.raises(MissingInputError, match="no CSV file"):
        run_etl(
            make_dataframe(spark, model.ARCHIVES, [make_archive_row("a.zip", None)]),
            workspace,
        )
    assert workspace.warehouse().release == 0


def test_download_skips_existing_valid_archives_and_retries_failures(spark, tmp_path):
    source = tmp_path / "source"
    target = str(tmp_path / "archives")
    source.mkdir()
    (source / "2023-1.zip").write_bytes(make_zip_archive(("a.csv", "1")))
    (source / "2023-2.zip").write_text("<html>A made-up error page</html>")

    def download_and_get_statuses():
        period = Period(date(2023, 1, 1), date(2023, 3, 31))
        downloads_df = download_archives(
            spark,
            source.as_uri() + "/{year}-{month}.zip",
            period,
            target,
            pause_seconds=0,
        )
        return [row.status for row in sorted(downloads_df.collect())]

    assert download_and_get_statuses() == ["downloaded", "failed", "failed"]
    (source / "2023-2.zip").write_bytes(make_zip_archive(("b.csv", "2")))
    assert download_and_get_statuses() == ["present", "downloaded", "failed"]
    archives = read_archive_folder(spark, target).drop("payload")
    assert_same_rows(
        archives.collect(),
        [("flights_2023_01.zip", 2023, 1), ("flights_2023_02.zip", 2023, 2)],
    )
    assert len(list((tmp_path / "archives").iterdir())) == 2


def make_single_flight_csv(airline_name: str) -> str:
    header = "FlightDate,IATA_Code_Marketing_Airline,Marketing_Airline_Network,Origin,Dest,Cancelled,Diverted"
    return f"{header}\n2023-01-05,Q1,{airline_name},ZAA,ZBB,0,0"


def test_stale_file_of_same_size_is_overwritten_after_crash(
    spark, tmp_path, monkeypatch
):
    workspace = Workspace(spark, str(tmp_path))

    def extract_and_read(content: str, simulate_crash: bool) -> str:
        extraction_store = workspace.extraction()
        if simulate_crash:
            monkeypatch.setattr(extraction_store, "publish", lambda: None)
        archives = make_dataframe(
            spark,
            model.ARCHIVES,
            [make_archive_row("a.zip", make_zip_archive(("a.csv", content)))],
        )
        extract.extract(archives, workspace.csv_folder, extraction_store)
        return (tmp_path / "csv" / "a.csv").read_text()

    for content, simulate_crash in [
        ("OLD", True),
        ("NEW", False),
        ("ODD", True),
        ("NEW", False),
    ]:
        assert extract_and_read(content, simulate_crash) == content


def test_extraction_reads_zip_files_in_place_and_skips_unchanged_archives(
    spark, tmp_path
):
    workspace = Workspace(spark, str(tmp_path))
    archive = tmp_path / "archives" / "año 50%.zip"
    archive.parent.mkdir()
    archive.write_bytes(make_zip_archive(("año,1.csv", "1"), ("b.csv", "2")))
    (archive.parent / "empty.zip").write_bytes(make_zip_archive())
    (archive.parent / "short.zip").write_bytes(b"PK")

    def run_extraction() -> extract.ExtractReport:
        archives = read_archive_folder(spark, workspace.archive_folder)
        assert "binary" not in dict(archives.dtypes).values()
        return extract.extract(archives, workspace.csv_folder, workspace.extraction())

    assert run_extraction() == extract.ExtractReport(3, 1, 2)
    (tmp_path / "csv" / "año,1.csv").unlink()
    assert run_extraction() == extract.ExtractReport(3, 1, 1)
    # Corrupt the archive but preserve its size and mtime. If reopened, it would be counted as unreadable.
    original_stat = archive.stat()
    archive.write_bytes(bytes(original_stat.st_size))
    os.utime(archive, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))
    assert run_extraction() == extract.ExtractReport(3, 1, 0)


def test_etl_loads_only_current_members_ordered_by_original_name(spark, tmp_path):
    workspace = Workspace(spark, str(tmp_path))
    names = ["_first.csv", "z" * 300 + ".csv", "zé.csv", "ñ:last.csv"]
    for members in (["ÿ-renamed-since.csv"], names):
        archive = make_archive_row(
            "a.zip",
            make_zip_archive(
                *((name, make_single_flight_csv(name[:6])) for name in members)
            ),
        )
        run_etl(make_dataframe(spark, model.ARCHIVES, [archive]), workspace)
    assert (
        sorted(
            row.file_name for row in workspace.staging().read(model.STAGED).collect()
        )
        == names
    )
    assert workspace.warehouse().read(model.FACTS).count() == 4
    assert workspace.warehouse().read(model.AIRLINES).collect() == [(1, "Q1", "ñ:last")]
