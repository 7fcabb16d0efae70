"""Queries that extract, profile, read and transform downloaded archives and monthly CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skymart.analytics.star import with_airline
from skymart.functions.aggregates import FLIGHTS, minutes_sum
from skymart.model import (
    AIRLINES,
    ARCHIVES,
    CSV_LINES,
    FACTS,
    LOAD_WINDOW,
    MONTH_COLUMN,
    STAGED,
    Period,
)
from skymart.operators import csv_profile
from skymart.operators.relational import summarise
from skymart.plans import extract, transform
from skymart.plans.etl import Workspace, run_etl
from skymart.queries.shared import day_sql, output_store
from skymart.sources.archives import read_archive_folder
from skymart.sources.csv_folder import read_csv_lines
from skymart.sources.scratch import new_scratch_path
from skymart.sources.tables import open_tables


def _read_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archives table in ``data_dir``, falling back to the directory's ZIP files."""
    tables = open_tables(spark, data_dir)
    return (
        tables.read(ARCHIVES)
        if tables.has(ARCHIVES)
        else read_archive_folder(spark, data_dir)
    )


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the CSV lines table in ``data_dir``, falling back to the lines of the directory's CSV files."""
    tables = open_tables(spark, data_dir)
    return (
        tables.read(CSV_LINES)
        if tables.has(CSV_LINES)
        else read_csv_lines(spark, data_dir)
    )


# CTEs that parse well-formed lines into unquoted fields, then split each file into its header and data rows.
# Missing-value markers in data rows become null.
_RECORDS = """
records AS MATERIALIZED (
    SELECT file_name, line_no, list_transform(
        regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
        lambda field: if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
    ) AS fields
    FROM csv_lines WHERE line_text <> '' AND regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)+')
), headers AS (
    SELECT file_name, line_no AS header_no, fields AS written,
           list_transform(fields, lambda name: trim(name, ' ')) AS names
    FROM records QUALIFY line_no = min(line_no) OVER (PARTITION BY file_name)
), data_rows AS (
    SELECT file_name, line_no, names, list_transform(
        fields, lambda field: if(field IN ('', 'NA', 'N/A', 'NULL', 'NaN', 'None'), NULL, field)
    ) AS cells
    FROM records JOIN headers USING (file_name) WHERE line_no > header_no AND len(fields) <= len(names)
)"""


def _text_sql(name: str) -> str:
    return f"cells[list_position(names, '{name}')]"


def _number_sql(name: str) -> str:
    return (
        rf"nullif(regexp_extract({_text_sql(name)}, '^[+-]?\d+(\.\d+)?$'), '')::DOUBLE"
    )


def extract_monthly_archives(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract the archives into one CSV directory, skipping existing files, and return the manifest."""
    workspace = Workspace(spark, output_dir or new_scratch_path(spark, "extract"))
    extraction_store = workspace.extraction()
    extract.extract(
        _read_archives(spark, data_dir), workspace.csv_folder, extraction_store
    )
    return extraction_store.read(extract.MANIFEST).select(
        "csv_name", "archive_name", "size_bytes", "sha256"
    )


def extract_month_coverage(
    spark: SparkSession, data_dir: str, period: Period = LOAD_WINDOW
) -> DataFrame:
    """Report whether each expected month's archive arrived, failed, contains no CSV file or is missing."""
    return extract.month_coverage(_read_archives(spark, data_dir), period)


def etl_archives_to_warehouse(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract, transform and load the archives, and return the new warehouse's totals per month and airline."""
    workspace = Workspace(spark, output_dir or new_scratch_path(spark, "etl"))
    run_etl(
        _read_archives(spark, data_dir),
        workspace,
        allow_empty=not workspace.warehouse().has(FACTS),
    )
    warehouse = workspace.warehouse()
    totals = summarise(
        warehouse.read(FACTS),
        [MONTH_COLUMN, "aerolinea_sk"],
        FLIGHTS,
        "count_if(cancelled = 1) AS cancelled_flights",
        f"{minutes_sum('arr_delay')} AS arr_delay_sum",
    )
    totals_with_airline = with_airline(
        totals, warehouse.read(AIRLINES), "iata_code AS airline_code"
    )
    return totals_with_airline.select(
        MONTH_COLUMN, "airline_code", "flights", "cancelled_flights", "arr_delay_sum"
    )


def csv_read_flights(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read the required columns of CSV files with varying headers into one typed table, quarantining bad lines."""
    return transform.read_flights(
        _lines(spark, data_dir), output_store(spark, output_dir, "csv")
    )


_TEXTS = """
    flightdate marketing_airline_network iata_code_marketing_airline origin origincityname originstate originstatename
    dest destcityname deststate deststatename
""".split()
_LEADING_NUMBERS = "depdelay arrdelay airtime distance cancelled".split()
_TRAILING_NUMBERS = "diverted carrierdelay weatherdelay nasdelay securitydelay lateaircraftdelay taxiout taxiin".split()

CSV_READ_FLIGHTS_SQL = f"""
WITH {_RECORDS}
SELECT file_name, line_no,
       {', '.join(f'{_text_sql(name)} AS {name}' for name in _TEXTS)},
       {', '.join(f'{_number_sql(name)} AS {name}' for name in _LEADING_NUMBERS)},
       {_text_sql('cancellationcode')} AS cancellationcode,
       {', '.join(f'{_number_sql(name)} AS {name}' for name in _TRAILING_NUMBERS)}
FROM (SELECT * REPLACE (list_transform(names, lambda name: lower(name)) AS names) FROM data_rows)
"""


def transform_csv_to_star(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Transform the CSV files into staged dimensions and monthly facts, and return the staged facts."""
    staging = output_store(spark, output_dir, "staging")
    transform.transform(_lines(spark, data_dir), staging)
    return staging.read(STAGED).drop(MONTH_COLUMN)


TRANSFORM_CSV_TO_STAR_SQL = f"""
WITH {_RECORDS}, flights AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY file_name, line_no) AS place,
           dense_rank() OVER (ORDER BY flight_date) AS tiempo_sk,
           {_text_sql('IATA_Code_Marketing_Airline')} AS airline,
           {_text_sql('Origin')} AS origin, {_text_sql('Dest')} AS dest,
           {_number_sql('Cancelled')} AS cancelled_flag, {_number_sql('Diverted')} AS diverted_flag
    FROM (SELECT *, {day_sql(_text_sql('FlightDate'))} AS flight_date FROM data_rows) WHERE flight_date IS NOT NULL
), airlines AS (
    SELECT airline, row_number() OVER (ORDER BY min(place)) AS aerolinea_sk
    FROM flights WHERE airline IS NOT NULL GROUP BY airline
), airports AS (
    SELECT code, row_number() OVER (ORDER BY min(seen)) AS sk
    FROM (SELECT origin AS code, [0, place] AS seen FROM flights UNION ALL SELECT dest, [1, place] FROM flights)
    WHERE code IS NOT NULL GROUP BY code
)
SELECT file_name, line_no, tiempo_sk, aerolinea_sk, departure.sk AS origen_sk, arrival.sk AS destino_sk, flight_date,
       coalesce({_number_sql('DepDelay')}, 0) AS dep_delay,
       coalesce({_number_sql('ArrDelay')}, 0) AS arr_delay,
       coalesce({_number_sql('AirTime')}, 0) AS air_time,
       {_number_sql('Distance')} AS distance,
       cancelled_flag::SMALLINT AS cancelled,
       coalesce({_text_sql('CancellationCode')}, 'N/A') AS cancellation_code,
       diverted_flag::SMALLINT AS diverted,
       coalesce({_number_sql('CarrierDelay')}, 0) AS carrier_delay,
       coalesce({_number_sql('WeatherDelay')}, 0) AS weather_delay,
       coalesce({_number_sql('NASDelay')}, 0) AS nas_delay,
       coalesce({_number_sql('SecurityDelay')}, 0) AS security_delay,
       coalesce({_number_sql('LateAircraftDelay')}, 0) AS late_aircraft_delay,
       coalesce({_number_sql('TaxiOut')}, 0) AS taxi_out,
       coalesce({_number_sql('TaxiIn')}, 0) AS taxi_in
FROM flights JOIN airlines USING (airline)
JOIN airports departure ON departure.code = origin JOIN airports arrival ON arrival.code = dest
WHERE cancelled_flag IN (0, 1) AND diverted_flag IN (0, 1)
"""


def csv_header_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift and malformed lines per CSV file, for review before the transform step."""
    return csv_profile.header_audit(_lines(spark, data_dir))


CSV_HEADER_AUDIT_SQL = f"""
WITH {_RECORDS}, counts AS (
    SELECT file_name, count(*) FILTER (line_text = '') AS empty_lines,
           count(*) FILTER (line_text <> '' AND fields IS NULL) AS broken_lines,
           count(*) FILTER (len(fields) < len(names)) AS short_lines,
           count(*) FILTER (len(fields) = len(names) AND line_no > header_no) AS full_lines,
           count(*) FILTER (len(fields) > len(names)) AS wide_lines,
           (SELECT coalesce(list_sort(list_distinct(flatten(list(names)))), []) FROM headers) AS known
    FROM csv_lines LEFT JOIN records USING (file_name, line_no) LEFT JOIN headers USING (file_name) GROUP BY file_name
)
SELECT file_name, coalesce(len(names), 0)::INT AS column_count,
       coalesce(list_filter(written, lambda name: name LIKE ' %' OR name LIKE '% '), []) AS padded_names,
       list_filter(known, lambda name: name <> '' AND NOT list_contains(coalesce(names, []), name)) AS absent_columns,
       empty_lines, broken_lines, short_lines, full_lines, wide_lines
FROM counts LEFT JOIN headers USING (file_name)
"""


def profile_quality_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per CSV file, the data quality issues that the cleaning rules address."""
    return csv_profile.quality_issues(_lines(spark, data_dir))


PROFILE_QUALITY_ISSUES_SQL = f"""
WITH {_RECORDS}, cases AS (
    SELECT file_name, 'padded_names' AS issue, unnest(written) <> unnest(names) AS hit FROM headers
    UNION ALL SELECT file_name, 'unnamed_columns', unnest(names) = '' FROM headers
    UNION ALL SELECT file_name, 'diversion_nulls', cell IS NULL
              FROM (SELECT file_name, unnest(names) AS name, unnest(cells) AS cell FROM data_rows)
              WHERE regexp_matches(name, '^Div[1-5]')
    UNION ALL SELECT file_name, 'code_null_when_flown', {_text_sql('CancellationCode')} IS NULL
              FROM data_rows WHERE {_number_sql('Cancelled')} = 0
    UNION ALL SELECT file_name, 'arr_delay_null_when_cancelled', {_text_sql('ArrDelay')} IS NULL
              FROM data_rows WHERE {_number_sql('Cancelled')} = 1
    UNION ALL SELECT file_name, 'dep_delay_null_when_cancelled', {_text_sql('DepDelay')} IS NULL
              FROM data_rows WHERE {_number_sql('Cancelled')} = 1
    UNION ALL SELECT file_name, 'bad_dates', {day_sql(_text_sql('FlightDate'))} IS NULL FROM data_rows
    UNION ALL SELECT file_name, unnest([
                  'padded_names', 'unnamed_columns', 'diversion_nulls', 'code_null_when_flown',
                  'arr_delay_null_when_cancelled', 'dep_delay_null_when_cancelled', 'bad_dates'
              ]), NULL FROM headers
)
SELECT file_name, issue, count(*) FILTER (hit) AS affected, count(hit) AS total,
       (coalesce((20000 * affected + total) // (2 * nullif(total, 0)), 0) * 0.01)::DECIMAL(5, 2) AS pct
FROM cases GROUP BY file_name, issue
"""


def profile_emptiest_columns(
    spark: SparkSession, data_dir: str, top: int = 15
) -> DataFrame:
    """Return the source columns with the most missing values across all CSV files."""
    return csv_profile.top_missing_columns(_lines(spark, data_dir), top)


PROFILE_EMPTIEST_COLUMNS_SQL = f"""
WITH {_RECORDS}, header_columns AS (
    SELECT file_name, if(name = '', 'Unnamed: ' || (place - 1), name) AS column_name, min(place) AS place
    FROM (SELECT file_name, unnest(names) AS name, generate_subscripts(names, 1) AS place FROM headers) GROUP BY ALL
), counts AS (
    SELECT column_name, count(line_no) - count(cells[place]) AS null_count, count(line_no) AS row_count
    FROM header_columns LEFT JOIN data_rows USING (file_name) GROUP BY column_name
)
SELECT column_name, row_number() OVER (ORDER BY null_count DESC, column_name)::INT AS null_rank, null_count, row_count
FROM counts QUALIFY null_rank <= 15
"""


def profile_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each source column's type from all its values, revealing date strings and numbers mixed with text."""
    return csv_profile.infer_column_types(_lines(spark, data_dir))


PROFILE_COLUMN_TYPES_SQL = rf"""
WITH {_RECORDS}, header_columns AS (
    SELECT file_name, column_name, min(place) AS place
    FROM (SELECT file_name, unnest(names) AS column_name, generate_subscripts(names, 1) AS place FROM headers)
    WHERE column_name <> '' GROUP BY ALL
), counts AS (
    SELECT column_name, count(cell) AS all_values,
           count(*) FILTER (regexp_full_match(cell, '[+-]?\d+')) AS integer_values,
           count(*) FILTER (regexp_full_match(cell, '[+-]?\d+\.\d+')) AS decimal_values,
           count({day_sql('cell')}) AS date_values
    FROM (SELECT column_name, cells[place] AS cell FROM header_columns LEFT JOIN data_rows USING (file_name))
    GROUP BY column_name
)
SELECT column_name, integer_values, decimal_values, date_values,
       all_values - integer_values - decimal_values - date_values AS text_values,
       CASE all_values WHEN 0 THEN 'empty' WHEN integer_values THEN 'integer'
            WHEN integer_values + decimal_values THEN 'decimal' WHEN date_values THEN 'date' ELSE 'text'
       END AS inferred_type
FROM counts
"""
