"""Synthetic data for all tables, with a high rate of malformed and boundary values."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from pathlib import Path

from skymart import model
from tests.builders import (
    DIMENSIONS,
    make_archive_row,
    get_date_key,
    make_fact_row,
    make_raw_row,
    make_staged_row,
    write_tables,
    make_zip_archive,
)

NAN, INF = float("nan"), float("inf")
DAYS = [
    *(date(2023, 7, 1) + timedelta(offset) for offset in (0, 1, 2, 6, 7, 30)),
    *(
        date(2023, 1, 1),
        date(2023, 1, 15),
        date(2023, 12, 31),
        date(2024, 1, 1),
        date(2024, 1, 15),
    ),
    *(
        date(2024, 2, 29),
        date(2024, 3, 31),
        date(2024, 4, 1),
        date(2024, 7, 4),
        date(2024, 12, 31),
    ),
]
OUT_OF_RANGE_DAYS = [date(2022, 12, 31), date(2025, 1, 1), date(1903, 12, 17)]
BAD_DATES = [
    "",
    "2023-02-29",
    "2023-1-05",
    "2023-01-5 ",
    " 2023-01-05",
    "2023-01-05 10:00",
    "2023-01-05T",
    "0000-01-01",
    "20230105",
    "+023-01-05",
    "２０２３-01-05",
]
EDGE_CASE_CODES = ["", "q1", "Q1 ", "zaa", "Ñ" * 10, "X" * 11, "😀", "\uff5e"]
EDGE_CASE_NUMBERS = [
    None,
    NAN,
    INF,
    -INF,
    0.125,
    -0.125,
    1.005,
    99999.994,
    99999.995,
    -99999.995,
    999999.994,
    999999.995,
]
EDGE_CASE_NAMES = [None, "", "Other", "other", "é" * 100, "é" * 101]


class EdgeCaseGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def pick(self, values, edge_cases=(), edge_case_rate: float = 0.1):
        return self.random.choice(
            list(
                edge_cases
                if edge_cases and self.random.random() < edge_case_rate
                else values
            )
        )

    def raw_flights(self) -> list[dict]:
        files = [
            "a_2023_7.csv",
            "a_2023_07.csv",
            "a_2024_10.csv",
            "a_2024_2.csv",
            "b_2024_13.csv",
            "Ü.csv",
            "",
        ]
        rows = []
        for row_seq in sorted(self.random.sample(range(-50, 10**12), 900)):
            row = make_raw_row(
                row_seq,
                flightdate=self.pick(
                    map(str, DAYS),
                    [None, "2023-01-05\n", *BAD_DATES, *map(str, OUT_OF_RANGE_DAYS)],
                    0.15,
                ),
                tail_number=self.pick(["T1", "T2", "T3"], [None]),
                crsdeptime=self.pick(range(500, 2400, 50), [None, 1275, -5, 9999]),
                cancelled=self.pick([0.0, 0.0, 0.0, 1.0], [None, NAN, 2.0, 0.5]),
                diverted=self.pick([0.0, 0.0, 0.0, 1.0], [None, NAN, 2.0]),
                cancellationcode=self.pick([None, "A"], ["", "ñññññ", "sixsix"]),
            )
            row[model.AIRLINE_CODE] = self.pick(
                ["Q1", "Q2", "Q3", "N1", "N2"], [None, *EDGE_CASE_CODES]
            )
            row[model.AIRLINE_NAME] = self.pick(["Quill Air"], EDGE_CASE_NAMES, 0.4)
            row[model.FLIGHT_NUMBER] = self.pick(["1", "2", "01"], [None, ""])
            for airport_col in ("origin", "dest"):
                row[airport_col] = self.pick(
                    ["ZAA", "ZAA", "ZBB", "ZCC"],
                    [None, "NEW", airport_col.upper(), *EDGE_CASE_CODES],
                )
                row[f"{airport_col}cityname"] = self.pick(
                    ["Alder"], EDGE_CASE_NAMES, 0.4
                )
                row[f"{airport_col}state"] = self.pick(
                    ["ZA"], [None, "ZZZZZ", "ZZZZZZ"], 0.4
                )
                row[f"{airport_col}statename"] = self.pick(
                    ["Zant"], EDGE_CASE_NAMES, 0.4
                )
            row |= {
                model.raw_name(name): self.pick(range(-10, 60), EDGE_CASE_NUMBERS, 0.08)
                for name in model.MEASURES
            }
            row |= {
                name: self.pick([None], ["ZAA", "ZBB", ""], 0.3)
                for name in model.DIVERSION_COLUMNS
            }
            if rows and self.random.random() < 0.2:
                row = (
                    self.pick(rows)
                    | {"row_seq": row_seq}
                    | self.pick([{}, {"taxiin": None}, {"taxiin": NAN}])
                )
            delivered_at = self.pick(
                [
                    datetime(2023, 8, 1),
                    datetime(2024, 1, 1),
                    datetime(2024, 3, 10, 2, 30),
                ]
            )
            rows.append(
                row | {"source_file": self.pick(files), "delivered_at": delivered_at}
            )
        return rows

    def _keys(self, day: date) -> dict:
        return {
            "tiempo_sk": self.pick([get_date_key(day)], [0, 200], 0.05),
            "aerolinea_sk": self.pick([1, 1, 2, 3], [-4, 99], 0.05),
            "origen_sk": self.pick([1, 1, 2, 3, 4], [-70, 2**40], 0.05),
            "destino_sk": self.pick([1, 2, 3, 4], [64, 63], 0.05),
        }

    def staged_flights(self) -> list[dict]:
        rows = []
        for _ in range(600):
            day = self.pick(DAYS, OUT_OF_RANGE_DAYS)
            row = make_staged_row(
                day,
                **self._keys(day),
                cancellation_code=self.pick(["N/A"], ["", "ñññññ", "sixsix"]),
            )
            row |= {
                flag: self.pick([0, 0, 1], [2, -1], 0.05) for flag in model.FLAG_COLUMNS
            }
            row |= {
                name: self.pick(range(-10, 60), EDGE_CASE_NUMBERS, 0.08)
                for name in model.MEASURES
            }
            rows += [
                {name: self.pick([value], [None], 0.02) for name, value in row.items()}
            ] * self.pick([1], [3])
        return rows

    def fact_vuelo(self) -> list[dict]:
        edge_case_codes = [
            None,
            "",
            " A ",
            "\\N",
            "a,b",
            'a"b',
            "a\nb",
            "a\rb",
            "\\N\n",
            "ñ",
        ]
        rows = []
        for flight_sk in self.random.sample(range(-100, 5000), 800):
            day = self.pick(DAYS, OUT_OF_RANGE_DAYS, 0.03)
            edge_case_measures = [None, None, -0.5, 14.99, 15, -15, 99999.99, -99999.99]
            values = {
                name: self.pick(range(-10, 30), edge_case_measures, 0.15)
                for name in model.MEASURES
            }
            if self.random.random() < 0.5:
                values |= dict.fromkeys(model.DELAY_CAUSE_COLUMNS, 0) | {
                    "nas_delay": self.pick([0, values["arr_delay"]])
                }
            values |= {
                "cancelled": self.pick([0] * 8 + [1], [2], 0.02),
                "diverted": self.pick([0], [1]),
            }
            code = self.pick(["N/A", "A"], edge_case_codes, 0.3)
            rows.append(
                make_fact_row(
                    flight_sk, day, **self._keys(day), **values, cancellation_code=code
                )
            )
        # Add an airline with only null arrival delays, and two whose means tie only under exact arithmetic.
        rows += [
            make_fact_row(6000, DAYS[0], aerolinea_sk=7, arr_delay=None, destino_sk=500)
        ]
        rows += [
            make_fact_row(6001 + index, aerolinea_sk=50 + (index > 0), arr_delay=0.1)
            for index in range(4)
        ]
        return rows

    def unchecked_fact_vuelo(self) -> list[dict]:
        rows = self.fact_vuelo()[:300]
        for _ in range(200):
            overrides = [
                {},
                {},
                {"taxi_in": None},
                {"flight_date": DAYS[0]},
                {"aerolinea_sk": self.pick(range(12))},
            ]
            null_overrides = [
                {name: None}
                for name in ("flight_sk", "flight_date", *model.KEY_COLUMNS)
            ]
            rows.append(self.pick(rows) | self.pick(overrides, null_overrides, 0.3))
        return rows

    def unchecked_dimension(self, table: str) -> list[dict]:
        """Return the valid dimension plus a duplicate row, a smaller key for a code, a key with two codes, and nulls."""
        (surrogate_key, natural_key), (first, second, third, *_, last) = (
            model.DIMENSION_KEYS[table],
            DIMENSIONS[table],
        )
        invalid_rows = [
            first,
            second | {surrogate_key: -4},
            last | {surrogate_key: third[surrogate_key]},
            first | {surrogate_key: None},
            first | {natural_key: None},
        ]
        return [*DIMENSIONS[table], *invalid_rows]

    def dashboard_filters(self) -> list[dict]:
        months = [{"anio": day.year, "mes": day.month} for day in DAYS]
        invalid_months = [
            None,
            {"anio": None, "mes": 7},
            {"anio": 2023, "mes": 13},
            {"anio": 2022, "mes": 19},
        ]
        return [
            {
                "filter_id": filter_id,
                "date_from": self.pick(DAYS, [None, None, date.min], 0.5),
                "date_to": self.pick(DAYS, [None, None, date.max], 0.5),
                "airline_code": self.pick([None, None, "Q1", "Q2", "Q7"], ["q1", ""]),
                "origin_code": self.pick(
                    [None, None, "ZAA", "ZDD"], ["ZII", "nowhere"]
                ),
                "selected_months": self.pick(
                    [[self.pick(months, invalid_months) for _ in range(filter_id % 4)]],
                    [None],
                ),
            }
            for filter_id in range(150)
        ]

    def _cell(self, column_name: str) -> str:
        null_markers = ["", "NA", "N/A", "NULL", "NaN", "None", "na", " "]
        column_name = column_name.strip().lower()
        if column_name == "flightdate":
            return self.pick(
                map(str, DAYS),
                [*null_markers, *BAD_DATES, *map(str, OUT_OF_RANGE_DAYS)],
                0.15,
            )
        if column_name in model.FLAG_COLUMNS:
            return self.pick(
                ["0.00", "0", "1.00"], [*null_markers, "-0", "+1", "2", "1.", "0e0"]
            )
        if column_name in map(model.raw_name, model.MEASURES):
            edge_cases = [
                "12 min",
                "1,204.00",
                ".5",
                "1e3",
                " 4",
                "+7",
                "0.125",
                "-1.005",
                "99999.995",
                "٣",
                "Infinity",
            ]
            return self.pick(
                ["-3.00", "15.00", "41"], [*null_markers, *edge_cases], 0.2
            )
        if column_name in (model.AIRLINE_CODE, "origin", "dest"):
            return self.pick(
                ["Q1", "ZAA", "ZBB", column_name[:3]], [*null_markers, *EDGE_CASE_CODES]
            )
        return self.pick(
            ["", "", "A", "7"],
            [*null_markers, 'a "b", c', '"', ",", '","', ';";', "back\\", "a\rb"],
            0.3,
        )

    def _line(self, fields: list[str]) -> str:
        def format_field(field: str) -> str:
            should_quote = (
                any(char in field for char in ',"\r') or self.random.random() < 0.3
            )
            return '"' + field.replace('"', '""') + '"' if should_quote else field

        return ",".join(map(format_field, fields))

    def csv_file(self) -> list[str]:
        misquoted_lines = ['"cut off', 'a"b,c', '"a"b,c', '"a" ,b', ' "a",b', '"""']
        header = [
            *model.SOURCE_COLUMNS,
            "Div1Airport",
            "Div5TailNum",
            "Div6",
            "DivDistance",
            'Odd, "name"',
            "",
            "",
        ]
        self.random.shuffle(header)
        header = [
            self.pick([name], [f" {name} ", f"{name} "], 0.1)
            for name in header[self.pick([0], [1, 2], 0.3) :]
        ]
        header += self.pick([[], ["ArrDelay "], ["arrdelay"]])
        lines = self.pick([[], [], [""], misquoted_lines[:2]]) + [self._line(header)]
        for _ in range(self.pick([40], [0], 0.15)):
            fields = [self._cell(name) for name in header]
            bad_lines = [
                "",
                " ",
                lines[-1],
                self._line(header),
                self._line(fields[:9]),
                self._line([*fields, ""]),
                *misquoted_lines,
            ]
            lines.append(self.pick([self._line(fields)], bad_lines, 0.2))
        return lines

    def csv_lines(self) -> list[dict]:
        files = {
            f"{prefix}_2023_{month}.csv": self.csv_file()
            for prefix in ("f", "É")
            for month in (1, 2, 3, 10, 11)
        }
        files |= {
            "no_header.csv": ["", '"cut off'],
            "lower.csv": ["flightdate,ORIGIN", "2023-01-01,ZAA"],
        }
        return [
            {"file_name": name, "line_no": first_line_no + 2 * index, "line_text": text}
            for name, lines in files.items()
            for first_line_no in [self.pick([1, 1, 0, -2, 40])]
            for index, text in enumerate(lines)
        ]

    def monthly_archives(self) -> list[dict]:
        def generate_csv(line_end: str = "\n") -> str:
            return line_end.join(self.csv_file()) + self.pick(["", line_end])

        valid_archive = make_zip_archive(
            ("lost.csv", generate_csv()), ("readme.txt", "read me")
        )
        return [
            make_archive_row(
                "b.zip",
                make_zip_archive(
                    ("same.csv", generate_csv()), ("b_2023_1.csv", generate_csv("\r\n"))
                ),
            ),
            make_archive_row(
                "a.zip",
                make_zip_archive(
                    ("x/same.csv", generate_csv()),
                    ("y/z/same.csv", generate_csv()),
                    ("x/", ""),
                ),
            ),
            make_archive_row(
                "c/../.zip",
                make_zip_archive(
                    ("../up.csv", generate_csv()),
                    ("_under.csv", generate_csv()),
                    (".csv", generate_csv()),
                ),
            ),
            make_archive_row(
                "d.zip",
                make_zip_archive(
                    ("a b+(c)%20:[ñ]*.csv", generate_csv()),
                    (f"{'long' * 80}.csv", generate_csv()),
                ),
                mes=2,
            ),
            make_archive_row(
                "e.zip",
                make_zip_archive(("LOUD.CSV", generate_csv()), ("readme.txt", "")),
                mes=3,
            ),
            make_archive_row("f.zip", make_zip_archive(("nothing.csv", "")), mes=4),
            make_archive_row(
                "g.zip",
                make_zip_archive(("early.csv", generate_csv())),
                anio=2022,
                mes=12,
            ),
            make_archive_row("h.zip", make_zip_archive(), mes=13),
            make_archive_row("null.zip", None, mes=5),
            make_archive_row("cut.zip", valid_archive[:-30], mes=5),
            make_archive_row("page.zip", b"<html>Not found</html>", mes=2),
            make_archive_row("void.zip", b"", anio=2024, mes=12),
            make_archive_row(
                "0flipped.zip", valid_archive.replace(b"read me", b"read us"), mes=3
            ),
        ]


def write_edge_case_tables(output_dir: Path, seed: int = 0) -> str:
    """Write all tables, shuffling each generated table across two files so tests cannot rely on row order."""
    generator = EdgeCaseGenerator(seed)
    tables = (
        model.RAW,
        model.STAGED,
        model.FACTS,
        model.FILTERS,
        model.CSV_LINES,
        model.ARCHIVES,
    )
    for table in (*tables, model.UNCHECKED_TABLES[model.FACTS]):
        rows = getattr(generator, table)()
        generator.random.shuffle(rows)
        write_tables(output_dir, **{table: rows[::2]})
        write_tables(output_dir, **{table: rows[1::2]})
    unchecked_dimensions = {
        model.UNCHECKED_TABLES[table]: generator.unchecked_dimension(table)
        for table in DIMENSIONS
    }
    return write_tables(output_dir, **DIMENSIONS, **unchecked_dimensions)
