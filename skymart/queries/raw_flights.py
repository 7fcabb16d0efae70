"""Raw flight queries: profiling, cleaning, and building dimension and fact tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skymart.model import AIRLINE_CODE, MONTH_COLUMN, RAW
from skymart.operators import cleaning, dimensions, raw_profile
from skymart.operators.facts import build_facts
from skymart.operators.months import with_month
from skymart.operators.numbering import number_rows
from skymart.operators.sampling import first_rows_per_group
from skymart.queries.shared import (
    VALID_DATE_RAW_SQL,
    PARSED_RAW_SQL,
    fill_zero_sql,
    month_sql,
    nan_to_null_sql,
)
from skymart.sources.tables import open_tables, read_dimensions, read_table

# Origin and destination airports of flights with a valid date. `place` sorts origins first, then by row_seq.
AIRPORT_SIGHTINGS = f"""(
    SELECT origin AS iata_code, origincityname AS ciudad, originstate AS estado_codigo,
           originstatename AS estado_nombre, row_seq, [0, row_seq] AS place FROM {VALID_DATE_RAW_SQL}
    UNION ALL SELECT dest, destcityname, deststate, deststatename, row_seq, [1, row_seq] FROM {VALID_DATE_RAW_SQL}
)"""


def raw_file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source file's read position, row count, date range and counts of rows outside its month."""
    return raw_profile.build_file_manifest(read_table(spark, data_dir, RAW))


RAW_FILE_MANIFEST_SQL = rf"""
WITH flights AS (
    SELECT source_file, flight_date,
           try_strptime(regexp_extract(source_file, '_(\d{{4}}_\d\d?)\.csv$', 1), '%Y_%m')::DATE AS file_month
    FROM {PARSED_RAW_SQL}
)
SELECT source_file, row_number() OVER (ORDER BY source_file) AS read_position, file_month, count(*) AS row_count,
       count(*) - count(flight_date) AS bad_date_rows, min(flight_date) AS first_date, max(flight_date) AS last_date,
       count(*) FILTER (flight_date < file_month) AS late_rows,
       count(*) FILTER (flight_date > last_day(file_month)) AS early_rows
FROM flights GROUP BY source_file, file_month
"""


def sample_first_rows_per_file(
    spark: SparkSession, data_dir: str, size: int = 500
) -> DataFrame:
    """Return the first ``size`` raw rows of each source file as a sample for inspection."""
    sample = first_rows_per_group(
        read_table(spark, data_dir, RAW),
        "source_file",
        "row_seq",
        size,
        "file_position",
    )
    return sample.selectExpr(
        "row_seq",
        "source_file",
        "file_position",
        "flightdate",
        AIRLINE_CODE,
        "origin",
        "dest",
        "cancellationcode",
    )


SAMPLE_FIRST_ROWS_PER_FILE_SQL = """
SELECT row_seq, source_file, row_number() OVER (PARTITION BY source_file ORDER BY row_seq)::INT AS file_position,
       flightdate, iata_code_marketing_airline, origin, dest, cancellationcode
FROM raw_flights QUALIFY file_position <= 500
"""


def profile_nulls_by_flight_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing values by flight status (e.g. cancelled or diverted) to justify the null-filling rules."""
    return raw_profile.missing_by_flight_status(read_table(spark, data_dir, RAW))


PROFILE_NULLS_BY_FLIGHT_STATUS_SQL = """
WITH marked AS (
    SELECT CASE WHEN cancelled = 1 THEN 'cancelled' WHEN diverted = 1 THEN 'diverted'
                WHEN cancelled = 0 AND diverted = 0 THEN 'completed' ELSE 'unknown' END AS status,
           cancellationcode IS NULL AS cancellationcode,
           coalesce(isnan(COLUMNS('delay$|^taxi|^airtime$|^distance$')), true)
    FROM raw_flights
)
SELECT status, column_name, count(*) AS row_count, count(*) FILTER (missing) AS null_count,
       ((20000 * null_count + row_count) // (2 * row_count) * 0.01)::DECIMAL(5, 2) AS null_pct
FROM (UNPIVOT marked ON COLUMNS(* EXCLUDE (status)) INTO NAME column_name VALUE missing)
GROUP BY status, column_name
"""


def duplicate_flight_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate flight keys, distinguishing exact duplicates from conflicting versions."""
    return raw_profile.find_duplicate_flights(read_table(spark, data_dir, RAW))


DUPLICATE_FLIGHT_KEYS_SQL = """
WITH keyed AS (
    SELECT * RENAME (iata_code_marketing_airline AS airline_code, flight_number_marketing_airline AS flight_number)
    FROM raw_flights
), repeats AS (
    SELECT flightdate, airline_code, flight_number, origin, count(*) AS row_count,
           count(DISTINCT source_file) AS file_count, min(row_seq) AS first_row_seq, max(row_seq) AS last_row_seq
    FROM keyed GROUP BY ALL HAVING count(*) > 1
), versions AS (
    SELECT flightdate, airline_code, flight_number, origin, count(*) AS distinct_versions
    FROM (SELECT DISTINCT * EXCLUDE (row_seq, source_file, delivered_at) FROM keyed) GROUP BY ALL
)
SELECT * FROM repeats JOIN versions USING (flightdate, airline_code, flight_number, origin)
"""


def transform_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile raw and fact row counts per source file, breaking down dropped rows by reason."""
    return raw_profile.reconcile_row_counts(read_table(spark, data_dir, RAW))


TRANSFORM_RECONCILIATION_SQL = f"""
WITH funnel AS (
    SELECT source_file, flight_date, flight_date IS NOT NULL AS dated,
           dated AND iata_code_marketing_airline IS NOT NULL AS has_airline,
           has_airline AND origin IS NOT NULL AND dest IS NOT NULL AS has_route,
           has_route AND coalesce(cancelled IN (0, 1) AND diverted IN (0, 1), false) AS is_fact
    FROM {PARSED_RAW_SQL}
)
SELECT source_file, count(*) AS raw_rows, count(flight_date) AS cleaned_rows,
       count(*) FILTER (NOT dated) AS bad_date_rows, count(*) FILTER (dated AND NOT has_airline) AS no_airline_rows,
       count(*) FILTER (has_airline AND NOT has_route) AS no_airport_rows,
       count(*) FILTER (has_route AND NOT is_fact) AS bad_flag_rows, count(*) FILTER (is_fact) AS fact_rows,
       count(*) FILTER (is_fact AND year(flight_date) NOT IN (2023, 2024)) AS out_of_range_rows
FROM funnel GROUP BY source_file
"""


def clean_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean raw flights: select required columns, parse dates, and fill missing durations and cancellation codes."""
    return cleaning.clean(read_table(spark, data_dir, RAW))


CLEAN_FLIGHTS_SQL = f"""
SELECT row_seq, flight_date AS flightdate, marketing_airline_network, iata_code_marketing_airline,
       origin, origincityname, originstate, originstatename, dest, destcityname, deststate, deststatename,
       {fill_zero_sql('depdelay')} AS depdelay, {fill_zero_sql('arrdelay')} AS arrdelay, {fill_zero_sql('airtime')} AS airtime,
       {nan_to_null_sql('distance')} AS distance, {nan_to_null_sql('cancelled')} AS cancelled,
       coalesce(cancellationcode, 'N/A') AS cancellationcode, {nan_to_null_sql('diverted')} AS diverted,
       {fill_zero_sql('carrierdelay')} AS carrierdelay, {fill_zero_sql('weatherdelay')} AS weatherdelay,
       {fill_zero_sql('nasdelay')} AS nasdelay, {fill_zero_sql('securitydelay')} AS securitydelay,
       {fill_zero_sql('lateaircraftdelay')} AS lateaircraftdelay,
       {fill_zero_sql('taxiout')} AS taxiout, {fill_zero_sql('taxiin')} AS taxiin
FROM {VALID_DATE_RAW_SQL}
"""


def build_date_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension, with surrogate keys and calendar attributes, from the distinct raw flight dates."""
    return dimensions.build_date_dim(read_table(spark, data_dir, RAW))


BUILD_DATE_DIMENSION_SQL = f"""
SELECT row_number() OVER (ORDER BY fecha) AS tiempo_sk, fecha, day(fecha)::SMALLINT AS dia,
       month(fecha)::SMALLINT AS mes, monthname(fecha) AS nombre_mes, quarter(fecha)::SMALLINT AS trimestre,
       year(fecha)::SMALLINT AS anio, isodow(fecha)::SMALLINT AS dia_semana, dayname(fecha) AS nombre_dia,
       dayname(fecha) IN ('Saturday', 'Sunday') AS es_fin_semana
FROM (SELECT DISTINCT flight_date AS fecha FROM {VALID_DATE_RAW_SQL})
"""


def build_airline_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the airline dimension with surrogate keys in first-seen order and each airline's latest name."""
    return dimensions.build_airline_dim(read_table(spark, data_dir, RAW))


BUILD_AIRLINE_DIMENSION_SQL = f"""
SELECT row_number() OVER (ORDER BY min(row_seq)) AS aerolinea_sk, iata_code_marketing_airline AS iata_code,
       last(marketing_airline_network ORDER BY row_seq) AS nombre_aerolinea
FROM {VALID_DATE_RAW_SQL} WHERE iata_code IS NOT NULL GROUP BY iata_code
"""


def build_airport_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one airport dimension for origins and destinations, keeping each airport's first-seen attributes."""
    return dimensions.build_airport_dim(read_table(spark, data_dir, RAW))


BUILD_AIRPORT_DIMENSION_SQL = f"""
SELECT row_number() OVER (ORDER BY place) AS aeropuerto_sk, iata_code, ciudad, estado_codigo, estado_nombre
FROM (FROM {AIRPORT_SIGHTINGS} WHERE iata_code IS NOT NULL QUALIFY place = min(place) OVER (PARTITION BY iata_code))
"""


def dimension_attribute_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find airline and airport codes with conflicting names, cities or states that deduplication would hide."""
    return dimensions.find_attribute_conflicts(read_table(spark, data_dir, RAW))


DIMENSION_ATTRIBUTE_CONFLICTS_SQL = f"""
WITH airports AS {AIRPORT_SIGHTINGS}, seen AS (
    SELECT 'airline' AS dimension, iata_code_marketing_airline AS iata_code, 'name' AS attribute,
           marketing_airline_network AS attribute_value, row_seq FROM {VALID_DATE_RAW_SQL}
    UNION ALL SELECT 'airport', iata_code, 'city', ciudad, row_seq FROM airports
    UNION ALL SELECT 'airport', iata_code, 'state_code', estado_codigo, row_seq FROM airports
    UNION ALL SELECT 'airport', iata_code, 'state_name', estado_nombre, row_seq FROM airports
)
SELECT dimension, iata_code, attribute, attribute_value, count(*) AS sightings,
       min(row_seq) AS first_row_seq, max(row_seq) AS last_row_seq
FROM seen WHERE iata_code IS NOT NULL AND attribute_value IS NOT NULL
GROUP BY dimension, iata_code, attribute, attribute_value
QUALIFY count(*) OVER (PARTITION BY dimension, iata_code, attribute) > 1
"""


def dimension_constraint_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report dimension values derived from raw flights that violate the warehouse's column constraints."""
    return dimensions.find_limit_violations(read_table(spark, data_dir, RAW))


DIMENSION_CONSTRAINT_REPORT_SQL = f"""
WITH entries AS (
    SELECT 'airline' AS dimension, iata_code, unnest(['iata_code', 'nombre_aerolinea']) AS column_name,
           unnest([iata_code, nombre_aerolinea]) AS entry, unnest([10, 100]) AS longest
    FROM ({BUILD_AIRLINE_DIMENSION_SQL})
    UNION ALL
    SELECT 'airport', iata_code, unnest(['iata_code', 'ciudad', 'estado_codigo', 'estado_nombre']),
           unnest([iata_code, ciudad, estado_codigo, estado_nombre]), unnest([10, 100, 5, 100])
    FROM ({BUILD_AIRPORT_DIMENSION_SQL})
)
SELECT dimension, iata_code, column_name, 'length' AS rule_name, length(entry)::INT AS value_length
FROM entries WHERE length(entry) > longest
UNION ALL
SELECT dimension, iata_code, column_name, 'not_null', NULL FROM entries WHERE dimension = 'airline' AND entry IS NULL
"""


def fact_key_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build facts from raw flights, looking up date, airline and airport surrogate keys in the existing dimensions."""
    tables = open_tables(spark, data_dir)
    return build_facts(tables.read(RAW), read_dimensions(tables))


FACT_KEY_LOOKUP_SQL = f"""
SELECT row_seq, tiempo_sk, aerolinea_sk, departure.aeropuerto_sk AS origen_sk, arrival.aeropuerto_sk AS destino_sk,
       flightdate AS flight_date, depdelay AS dep_delay, arrdelay AS arr_delay, airtime AS air_time, distance,
       cancelled::SMALLINT AS cancelled, cancellationcode AS cancellation_code, diverted::SMALLINT AS diverted,
       carrierdelay AS carrier_delay, weatherdelay AS weather_delay, nasdelay AS nas_delay,
       securitydelay AS security_delay, lateaircraftdelay AS late_aircraft_delay, taxiout AS taxi_out, taxiin AS taxi_in
FROM ({CLEAN_FLIGHTS_SQL}) cleaned
JOIN dim_tiempo ON fecha = flightdate
JOIN dim_aerolinea airline ON airline.iata_code = iata_code_marketing_airline
JOIN dim_aeropuerto departure ON departure.iata_code = origin
JOIN dim_aeropuerto arrival ON arrival.iata_code = dest
WHERE cleaned.cancelled IN (0, 1) AND cleaned.diverted IN (0, 1)
"""


def assign_flight_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign gapless surrogate keys, by month then read order, to raw flights with a valid date and non-null codes."""
    flights = cleaning.filter_valid_dates(read_table(spark, data_dir, RAW)).dropna(
        subset=[AIRLINE_CODE, "origin", "dest"]
    )
    keyed_flights = number_rows(
        with_month(flights).select("row_seq", MONTH_COLUMN),
        "flight_sk",
        [MONTH_COLUMN, "row_seq"],
    )
    return keyed_flights.select("row_seq", MONTH_COLUMN, "flight_sk")


ASSIGN_FLIGHT_KEYS_SQL = f"""
SELECT row_seq, {month_sql()} AS flight_month, row_number() OVER (ORDER BY flight_month, row_seq) AS flight_sk
FROM {VALID_DATE_RAW_SQL} WHERE iata_code_marketing_airline IS NOT NULL AND origin IS NOT NULL AND dest IS NOT NULL
"""
