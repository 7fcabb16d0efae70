"""Round-trip tests for bulk-load files and database packages, using DuckDB's CSV reader."""

import csv
import re
from datetime import date
from pathlib import Path

import duckdb

from skymart import model
from skymart.plans import export
from skymart.queries import warehouse as queries
from skymart.sources.store import TableStore
from tests.builders import DIMENSIONS, make_fact_row, read_rows, write_tables
from tests.compare import assert_same_rows


def get_published_path(spark, root: Path, name: str) -> Path:
    (folder,) = TableStore(spark, str(root)).folders(name)
    return root / name / folder


def read_records(path: Path, column_types: dict[str, str]) -> list[tuple]:
    return duckdb.sql(rf"""
        FROM read_csv('{path}', columns = {column_types}, header = false, auto_detect = false, quote = '"', escape = '"',
                      new_line = '\n', nullstr = '\N', allow_quoted_nulls = false, hive_partitioning = false)
        """).fetchall()


def test_bulk_load_files_round_trip_facts_and_overwrite_previous_export(
    spark, awkward_dir, tmp_path
):
    for source_dir in (
        write_tables(
            tmp_path / "earlier", fact_vuelo=[make_fact_row(1, date(2020, 1, 1))]
        ),
        awkward_dir,
    ):
        queries.export_bulk_load_files(spark, source_dir, str(tmp_path / "export"))
    export_dir = get_published_path(spark, tmp_path / "export", export.BULK_FILES)
    expected_rows = [
        list(row.values())[1:] for row in read_rows(awkward_dir, model.FACTS)
    ]
    assert_same_rows(
        read_records(export_dir / "*/part-*", model.FACT_TYPES), expected_rows
    )
    for path in export_dir.glob("*/part-*"):
        with path.open(newline="", encoding="utf-8") as csv_file:
            assert {
                f"{model.MONTH_COLUMN}={fields[4][:7]}-01"
                for fields in csv.reader(csv_file)
            } == {path.parent.name}


def test_package_exports_all_tables_and_quarantines_constraint_violations(
    spark, awkward_dir, tmp_path
):
    invalid_airlines = [
        {"aerolinea_sk": 8, "iata_code": "Q1"},
        {"aerolinea_sk": 9, "iata_code": "X" * 11},
    ]
    airlines = [
        *DIMENSIONS[model.AIRLINES],
        *(row | {"nombre_aerolinea": "Other"} for row in invalid_airlines),
    ]
    facts = [
        *(
            make_fact_row(1, cancellation_code='a,"\nb'),
            make_fact_row(2, date(2024, 12, 31), cancellation_code="longer"),
        ),
        *(make_fact_row(3, aerolinea_sk=8), make_fact_row(4, date(2025, 1, 1))),
    ]
    source_dir = write_tables(
        tmp_path / "in", fact_vuelo=facts, **DIMENSIONS | {model.AIRLINES: airlines}
    )
    for data_dir in (awkward_dir, source_dir):
        queries.export_database_package(
            spark, data_dir, output_dir=str(tmp_path / "out")
        )
    package_dir = get_published_path(spark, tmp_path / "out", export.PACKAGE)

    rows_by_table = {}
    load_script = (package_dir / "2_load.sql").read_text()
    for table, columns, path in re.findall(
        r"\\copy dw\.(\w+) \((.*?)\) FROM '(.*?)'", load_script
    ):
        assert columns.split(", ") == list(export.EXPORTED_COLUMNS[table])
        rows_by_table.setdefault(table, []).extend(
            read_records(package_dir / path, export.EXPORTED_COLUMNS[table])
        )
    assert list(rows_by_table) == [*model.DIMENSION_TABLES, model.FACTS]
    assert_same_rows(
        rows_by_table[model.FACTS],
        [list(row.values())[1:] for row in read_rows(source_dir, model.FACTS)[:2]],
    )
    for table in (model.AIRLINES, model.AIRPORTS):
        assert_same_rows(
            rows_by_table[table], (row.values() for row in DIMENSIONS[table])
        )
    assert (
        7,
        date(2023, 1, 5),
        5,
        1,
        "January",
        1,
        2023,
        4,
        "Thursday",
        False,
    ) in rows_by_table[model.DAYS]

    counts = {
        name: count
        for name, _, count in csv.reader(
            (package_dir / "expected_counts.csv").read_text().splitlines()
        )
    }
    assert all(counts[table] == str(len(rows)) for table, rows in rows_by_table.items())
    assert [counts[f"fact_vuelo_2024_{month}"] for month in (11, 12)] == ["0", "1"]
    tables_ddl, keys_ddl = (
        (package_dir / name).read_text() for name in ("1_tables.sql", "3_keys.sql")
    )
    assert (
        tables_ddl.count("PARTITION OF") == 24
        and "AS IDENTITY" in tables_ddl
        and "cancellation_code varchar(6)" in tables_ddl
    )
    assert [
        keys_ddl.count(keyword)
        for keyword in ("PRIMARY KEY", "UNIQUE", "FOREIGN KEY", "CREATE INDEX")
    ] == [4, 3, 4, 3]
    rejected_df = (
        TableStore(spark, str(tmp_path / "out"))
        .read(export.REJECTED_ROWS)
        .drop("table_name")
    )
    assert dict(rejected_df.collect()) == {
        8: "unique",
        9: "length",
        3: "foreign_key",
        4: "date_range",
    }
