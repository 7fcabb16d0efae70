"""Tests for parsing CSV lines and for reading and transforming folders of CSV files."""

import csv
import itertools
import re

import pytest

from skymart import model
from skymart.errors import MissingInputError
from skymart.functions.csv_text import unquote
from skymart.operators.csv_records import with_fields
from skymart.plans.transform import REJECTED_LINES, TransformReport, transform_folder
from skymart.queries import source_files
from skymart.session import setting
from skymart.sources.csv_folder import read_csv_lines
from skymart.sources.store import TableStore
from tests.compare import assert_same_rows

CSV_FIELD_PATTERN = r'(?:"(?:[^"]|"")*"|[^",]*)'
UNQUOTED_FIELDS_SQL = f"transform(fields, field -> {unquote('field')})"


def test_parsing_matches_csv_standard_for_all_short_lines(spark):
    lines = [
        "".join(chars)
        for length in range(8)
        for chars in itertools.product('",;a', repeat=length)
    ]
    parsed_df = with_fields(
        spark.createDataFrame(zip(lines), "line_text string")
    ).selectExpr("line_text", UNQUOTED_FIELDS_SQL)
    for line, fields in parsed_df.collect():
        well_formed = line and re.fullmatch(
            f"{CSV_FIELD_PATTERN}(?:,{CSV_FIELD_PATTERN})*", line
        )
        assert fields == (next(csv.reader([line])) if well_formed else None), line


def test_very_long_lines_are_parsed_without_truncation(spark):
    fields = ['a,"b"' * 20_000, *["x,y"] * 20_000, *["plain"] * 20_000]
    line = ",".join('"' + field.replace('"', '""') + '"' for field in fields)
    assert (
        with_fields(spark.createDataFrame([(line,)], "line_text string"))
        .selectExpr(UNQUOTED_FIELDS_SQL)
        .first()[0]
        == fields
    )


def test_line_numbers_are_consecutive_across_input_splits(spark, tmp_path):
    texts = [f"línea {index}" * (index % 4) for index in range(3000)]
    (tmp_path / "long (1)+.csv").write_bytes("\r\n".join(texts).encode())
    (tmp_path / "short.csv").write_bytes("\ufeffonly\rone\n".encode())
    (tmp_path / "readme.txt").write_text("not a CSV file")
    with setting(spark, "spark.sql.files.maxPartitionBytes", "4096"):
        lines = read_csv_lines(spark, str(tmp_path)).collect()
    expected = [
        ("long (1)+.csv", line_number, text)
        for line_number, text in enumerate(texts, 1)
    ]
    assert_same_rows(lines, [*expected, ("short.csv", 1, "only\rone")])


@pytest.fixture
def csv_folder(tmp_path):
    """Return a folder of synthetic CSV files with different headers. Month 10 is read before month 2."""
    folder = tmp_path / "csv"
    folder.mkdir()
    (folder / "f_2023_10.csv").write_text(
        "FlightDate,IATA_Code_Marketing_Airline,Marketing_Airline_Network,"
        "Origin ,Dest,DestCityName,Cancelled,Diverted,\n"
        '2023-10-01,Q1,Old Name,ZBB,ZAA,"Seen, as destination",0.00,0.00,\n'
        "2023-10-02,Q2,Second,ZBB,ZCC,Cedar,2.00,0.00,\n"
        '2023-10-03,"cut off\n'
    )
    (folder / "f_2023_2.csv").write_text(
        "Diverted,Cancelled,Dest,OriginCityName,Origin,"
        "Marketing_Airline_Network,IATA_Code_Marketing_Airline,FlightDate\n"
        "0,1,ZBB,Alder,ZAA,New Name,Q1,2023-02-04\n"
        "0,0,ZBB,Alder,ZAA,Ignored,Q1,2023-02-30\n"
        "0,0,ZBB,Alder,ZAA,Ignored,Q1,2023-02-04,too wide\n"
    )
    return str(folder)


def test_transform_stages_star_schema_and_accounts_for_every_line(
    spark, csv_folder, tmp_path
):
    report = transform_folder(csv_folder, TableStore(spark, str(tmp_path / "staging")))
    assert report == TransformReport(
        4, 3, 2, {"bad_flag": 1, "broken": 1, "bad_date": 1, "wide": 1}
    )

    staging = TableStore(spark, str(tmp_path / "staging"))
    assert_same_rows(
        staging.read(model.AIRLINES).collect(),
        [(1, "Q1", "New Name"), (2, "Q2", "Second")],
    )
    airports_df = staging.read(model.AIRPORTS).select(
        "aeropuerto_sk", "iata_code", "ciudad"
    )
    assert_same_rows(
        airports_df.collect(),
        [(1, "ZBB", None), (2, "ZAA", "Alder"), (3, "ZCC", "Cedar")],
    )
    days_df = staging.read(model.DAYS).select(
        "tiempo_sk", "nombre_dia", "es_fin_semana"
    )
    assert_same_rows(
        days_df.collect(),
        [(1, "Saturday", True), (2, "Sunday", True), (3, "Monday", False)],
    )
    assert [folder.split("=")[-1] for folder in staging.folders(model.STAGED)] == [
        "2023-02-01",
        "2023-10-01",
    ]
    malformed_df = staging.read(REJECTED_LINES).filter("reason = 'broken'")
    assert_same_rows(
        malformed_df.collect(), [("f_2023_10.csv", 4, "broken", '2023-10-03,"cut off')]
    )


def test_read_quarantines_lines_with_malformed_or_extra_fields(
    spark, csv_folder, tmp_path
):
    assert (
        source_files.csv_read_flights(spark, csv_folder, str(tmp_path / "out")).count()
        == 4
    )
    rejected_df = (
        TableStore(spark, str(tmp_path / "out")).read(REJECTED_LINES).drop("line_text")
    )
    assert_same_rows(
        rejected_df.collect(),
        [("f_2023_10.csv", 4, "broken"), ("f_2023_2.csv", 4, "wide")],
    )


def test_transform_raises_when_no_csv_files_exist(spark, empty_dir, tmp_path):
    for data_dir in (empty_dir, str(tmp_path), str(tmp_path / "absent")):
        with pytest.raises(MissingInputError, match="no CSV file"):
            source_files.transform_csv_to_star(spark, data_dir)
