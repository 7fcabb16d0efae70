"""End-to-end CLI tests, from downloading archives to querying the warehouse."""

import pyarrow.parquet as pq

from skymart.cli import main
from skymart.queries.catalog import all_queries
from tests.builders import make_zip_archive

# Synthetic monthly source file.
MONTHLY_CSV = """FlightDate,IATA_Code_Marketing_Airline,Marketing_Airline_Network,Origin,Dest,ArrDelay,Cancelled,Diverted
2030-05-01,Q1,Quill Air,ZAA,ZBB,10.00,0.00,0.00
2030-05-02,Q1,Quill Air,ZBB,ZAA,,1.00,0.00
"""


def test_stages_run_separately_and_warehouse_is_queryable(spark, tmp_path, capsys):
    (tmp_path / "2030_5.zip").write_bytes(
        make_zip_archive(("flights_2030_5.csv", MONTHLY_CSV))
    )
    workspace = str(tmp_path / "work")
    window_args = ["--window", "2030-05-01..2030-05-31"]
    assert (
        main(
            [
                "download",
                workspace,
                tmp_path.as_uri() + "/{year}_{month}.zip",
                *window_args,
            ]
        )
        == 0
    )
    assert main(["extract", workspace]) == 0
    assert main(["transform", workspace]) == 0
    assert main(["load", workspace, *window_args]) == 0
    assert "accepted_rows=2" in capsys.readouterr().out

    query = [
        "query",
        "avg_delay_by_airline_in_quarter",
        f"{workspace}/warehouse",
        "period=2030-05-01..2030-05-02",
    ]
    assert main([*query, "--save", str(tmp_path / "answer")]) == 0
    result = pq.read_table(tmp_path / "answer").to_pylist()
    assert result == [
        {"nombre_aerolinea": "Quill Air", "avg_arr_delay": 5.0, "delay_rank": 1}
    ]
    assert main(["sql", workspace, "SELECT max(nombre_dia) FROM dw.dim_tiempo"]) == 0
    assert "Wednesday" in capsys.readouterr().out
    assert main(["sql", workspace, "SELECT nothing FROM dw.dim_tiempo"]) == 1


def test_append_loads_only_new_files_and_reload_rejects_mismatched_staging(
    spark, tmp_path, capsys
):
    window_args = ["--window", "2030-01-01..2030-12-31"]
    june_csv = MONTHLY_CSV.replace("-05-", "-06-") + '"cut off\n'
    for name, text in [("work", MONTHLY_CSV), ("other", june_csv)]:
        (tmp_path / name / "csv").mkdir(parents=True)
        (tmp_path / name / "csv" / "first.csv").write_text(text)
        assert main(["transform", str(tmp_path / name)]) == 0
    workspace = str(tmp_path / "work")
    assert main(["load", workspace, *window_args]) == 0

    (tmp_path / "work" / "csv" / "second.csv").write_text(june_csv)
    assert main(["append", workspace, f"{workspace}/csv", *window_args]) == 0
    assert "added_rows=2, rejected_rows=1" in capsys.readouterr().out
    assert main(["reload", workspace, f"{workspace}/staging", "2030-05"]) == 0
    assert (
        main(["reload", workspace, str(tmp_path / "other" / "staging"), "2030-06"]) == 1
    )
    assert "not those of the warehouse" in capsys.readouterr().err


def test_user_errors_print_message_and_return_nonzero_exit_code(
    spark, tmp_path, capsys
):
    assert main(["load", str(tmp_path)]) == 1
    assert "run the transformation first" in capsys.readouterr().err
    assert main(["query", "top_airlines_by_delay", str(tmp_path), "bottom=3"]) == 1
    assert "it takes top" in capsys.readouterr().err


def test_list_command_prints_every_query(capsys):
    assert main(["list"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        all_queries()
    )
