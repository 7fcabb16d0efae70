"""Queries that validate, load, update, export and verify the warehouse."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from skymart.analytics.airports import rank_airports_by_cancellations
from skymart.functions.aggregates import FLIGHTS, minutes_sum
from skymart.model import (
    AIRLINES,
    AIRPORTS,
    DIMENSION_TABLES,
    FACT_TYPES,
    FACTS,
    FLAG_COLUMNS,
    KEY_COLUMNS,
    LOAD_WINDOW,
    MEASURES,
    MONTH_COLUMN,
    RAW,
    STAGED,
    UNCHECKED_TABLES,
    Period,
    raw_name,
)
from skymart.operators import constraints, verification
from skymart.operators.dimensions import AIRPORT_COLUMNS
from skymart.operators.key_repair import FACT_KEY
from skymart.operators.months import list_partitions, collect_months
from skymart.operators.relational import (
    broadcast_if_small,
    single_partition_if_small,
    summarise,
)
from skymart.plans import export, maintenance, repair, restatements, summaries
from skymart.plans.load import LAST_FLIGHT_KEY, load
from skymart.plans.publish import publish
from skymart.queries.airports import TOP_CANCELLATION_ORIGINS_SQL
from skymart.queries.raw_flights import BUILD_AIRPORT_DIMENSION_SQL
from skymart.queries.shared import (
    VALID_DATE_RAW_SQL,
    LOAD_MONTHS_SQL,
    NEW_YEAR_2024,
    PARSED_RAW_SQL,
    PARTITION_NAME_SQL,
    delay_sum_sql,
    month_sql,
    nan_to_null_sql,
    output_store,
    rounded_sql,
    overflow_check_sql,
)
from skymart.sources.bulk_files import to_bulk_records
from skymart.sources.database import Database, get_configured_database
from skymart.sources.store import TableStore
from skymart.sources.tables import (
    SCHEMAS,
    Tables,
    open_tables,
    read_dimensions,
    read_table,
)

YEAR_2023 = Period(date(2023, 1, 1), date(2023, 12, 31))
THROUGH_2025 = Period(date(2023, 1, 1), date(2025, 12, 31))

_DELAY_SUM = f"{minutes_sum('arr_delay')} AS arr_delay_sum"

# SQL predicates that match invalid staged rows, keyed by validation rule and column.
_BROKEN = {
    "not_null": {
        column: f"{column} IS NULL"
        for column in (*KEY_COLUMNS, "flight_date", *FLAG_COLUMNS)
    },
    "date_range": {"flight_date": "year(flight_date) NOT IN (2023, 2024)"},
    "foreign_key": {
        "tiempo_sk": "tiempo_sk NOTNULL AND tiempo_sk NOT IN (SELECT tiempo_sk FROM dim_tiempo)",
        "aerolinea_sk": "aerolinea_sk NOTNULL AND aerolinea_sk NOT IN (SELECT aerolinea_sk FROM dim_aerolinea)",
        "origen_sk": "origen_sk NOTNULL AND origen_sk NOT IN (SELECT aeropuerto_sk FROM dim_aeropuerto)",
        "destino_sk": "destino_sk NOTNULL AND destino_sk NOT IN (SELECT aeropuerto_sk FROM dim_aeropuerto)",
    },
    "flag": {flag: f"{flag} NOT IN (0, 1)" for flag in FLAG_COLUMNS},
    "length": {"cancellation_code": "length(cancellation_code) > 5"},
    "numeric_range": {measure: overflow_check_sql(measure) for measure in MEASURES},
}
_REASONS = ", ".join(
    f"if({' OR '.join(predicates.values())}, '{rule}', NULL)"
    for rule, predicates in _BROKEN.items()
)
_CHECKED = f"""(
    SELECT * EXCLUDE (outcomes), list_filter(outcomes, lambda rule: rule IS NOT NULL) AS reasons
    FROM (SELECT *, [{_REASONS}] AS outcomes FROM staged_flights)
)"""
_LOADABLE = f"""(
    SELECT {month_sql()} AS flight_month, row_number() OVER (ORDER BY flight_month) AS flight_sk, cancelled,
           {rounded_sql('arr_delay')} AS arr_delay
    FROM {_CHECKED} WHERE reasons = []
)"""


def _get_or_create_warehouse(tables: Tables, output_dir: str | None) -> TableStore:
    """Open the warehouse at ``output_dir``, bootstrapping it from the input facts and dimensions if needed."""
    warehouse = output_store(tables.spark, output_dir, "warehouse")
    if not warehouse.has(FACTS):
        maintenance.bootstrap_warehouse(
            tables.read(FACTS), read_dimensions(tables), warehouse
        )
    return warehouse


def _get_or_create_dimension_store(
    tables: Tables, output_dir: str | None, dimension: str
) -> TableStore:
    """Open the store at ``output_dir``, seeding it with a copy of the dimension if that table is missing."""
    store = output_store(tables.spark, output_dir, "dimension")
    if not store.has(dimension):
        store.replace(dimension, tables.read(dimension))
    return store


def load_constraint_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count constraint violations in the staged facts by rule and column."""
    tables = open_tables(spark, data_dir)
    return constraints.violation_counts(tables.read(STAGED), read_dimensions(tables))


LOAD_CONSTRAINT_REPORT_SQL = " UNION ALL ".join(
    f"SELECT '{rule}' AS rule_name, '{column}' AS column_name, count(*) AS violations FROM staged_flights WHERE {predicate}"
    for rule, predicates in _BROKEN.items()
    for column, predicate in predicates.items()
)


def load_rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged facts that fail validation, with all rejection reasons so that they can be repaired."""
    tables = open_tables(spark, data_dir)
    return constraints.rejected_rows(
        constraints.check_staged(tables.read(STAGED), read_dimensions(tables))
    )


LOAD_REJECTED_ROWS_SQL = f"""
SELECT * REPLACE ({', '.join(f'{nan_to_null_sql(measure)} AS {measure}' for measure in MEASURES)})
FROM {_CHECKED} WHERE reasons <> []
"""


def load_warehouse(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the warehouse from the staged tables and return statistics for each monthly partition."""
    warehouse = output_store(spark, output_dir, "warehouse")
    load(open_tables(spark, data_dir), warehouse)
    return list_partitions(warehouse.read(FACTS), LOAD_WINDOW).selectExpr(
        "partition_name",
        "flights",
        "min_flight_sk",
        "max_flight_sk",
        "cancelled_flights",
        "arr_delay_sum",
    )


LOAD_WAREHOUSE_SQL = f"""
SELECT {PARTITION_NAME_SQL} AS partition_name, count(flight_sk) AS flights, min(flight_sk) AS min_flight_sk,
       max(flight_sk) AS max_flight_sk, count(*) FILTER (cancelled = 1) AS cancelled_flights, {delay_sum_sql()}
FROM {LOAD_MONTHS_SQL} LEFT JOIN {_LOADABLE} USING (flight_month) GROUP BY flight_month
"""


def load_restart_after_stop(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Test recovery by stopping a load after half of its months and resuming it; return monthly statistics."""
    staging = open_tables(spark, data_dir)
    interrupted_store = output_store(spark, output_dir, "warehouse")
    load(staging, interrupted_store, steps=2, stop_after_steps=1)
    # Reopen the store so that the second run resumes from persisted state only.
    resumed_store = TableStore(spark, interrupted_store.root)
    load(staging, resumed_store)
    return summarise(
        resumed_store.read(FACTS),
        [MONTH_COLUMN],
        FLIGHTS,
        "count(DISTINCT flight_sk) AS distinct_keys",
        _DELAY_SUM,
    )


LOAD_RESTART_AFTER_STOP_SQL = f"""
SELECT flight_month, count(*) AS flights, count(DISTINCT flight_sk) AS distinct_keys, {delay_sum_sql()}
FROM {_LOADABLE} GROUP BY flight_month
"""


def publish_to_database(
    spark: SparkSession,
    data_dir: str,
    database: Database | None = None,
    replace: bool = False,
    output_dir: str | None = None,
) -> DataFrame:
    """Load the staged tables into a database, add keys and indexes, and return the database's row counts.

    Defaults to the database at ``spark.skymart.jdbc.url``, falling back to an embedded database in local mode.
    """
    database = database or get_configured_database(spark)
    warehouse = output_store(spark, output_dir, "warehouse")
    load(open_tables(spark, data_dir), warehouse)
    return publish(warehouse, database, replace=replace)


PUBLISH_TO_DATABASE_SQL = f"""
WITH loaded AS {_LOADABLE}
SELECT {PARTITION_NAME_SQL} AS object_name, 'partition' AS kind, count(*) AS row_count FROM loaded GROUP BY flight_month
UNION ALL SELECT 'fact_vuelo', 'table', count(*) FROM loaded
UNION ALL SELECT 'dim_tiempo', 'table', count(*) FROM dim_tiempo
UNION ALL SELECT 'dim_aerolinea', 'table', count(*) FROM dim_aerolinea
UNION ALL SELECT 'dim_aeropuerto', 'table', count(*) FROM dim_aeropuerto
"""


def verify_warehouse_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each warehouse table and monthly fact partition for post-load verification."""
    tables = open_tables(spark, data_dir)
    return verification.row_counts(tables.read(FACTS), read_dimensions(tables))


VERIFY_WAREHOUSE_COUNTS_SQL = f"""
SELECT {PARTITION_NAME_SQL} AS object_name, 'partition' AS kind, count(*) AS row_count
FROM (SELECT {month_sql()} AS flight_month FROM fact_vuelo) GROUP BY flight_month
UNION ALL SELECT 'fact_vuelo', 'table', count(*) FROM fact_vuelo
UNION ALL SELECT 'dim_tiempo', 'table', count(*) FROM dim_tiempo
UNION ALL SELECT 'dim_aerolinea', 'table', count(*) FROM dim_aerolinea
UNION ALL SELECT 'dim_aeropuerto', 'table', count(*) FROM dim_aeropuerto
"""


def verify_warehouse_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that violate each primary, unique and foreign key constraint in the warehouse."""
    tables = open_tables(spark, data_dir)
    return verification.key_violations(tables.read(FACTS), read_dimensions(tables))


VERIFY_WAREHOUSE_KEYS_SQL = """
SELECT 'pk_fact_vuelo' AS constraint_name, 'primary_key' AS kind,
       count(*) - count(DISTINCT (flight_sk, flight_date)) AS violations
FROM fact_vuelo
UNION ALL SELECT 'pk_dim_tiempo', 'primary_key', count(*) - count(DISTINCT tiempo_sk) FROM dim_tiempo
UNION ALL SELECT 'pk_dim_aerolinea', 'primary_key', count(*) - count(DISTINCT aerolinea_sk) FROM dim_aerolinea
UNION ALL SELECT 'pk_dim_aeropuerto', 'primary_key', count(*) - count(DISTINCT aeropuerto_sk) FROM dim_aeropuerto
UNION ALL SELECT 'uq_dim_tiempo', 'unique', count(*) - count(DISTINCT fecha) FROM dim_tiempo
UNION ALL SELECT 'uq_dim_aerolinea', 'unique', count(*) - count(DISTINCT iata_code) FROM dim_aerolinea
UNION ALL SELECT 'uq_dim_aeropuerto', 'unique', count(*) - count(DISTINCT iata_code) FROM dim_aeropuerto
UNION ALL SELECT 'fk_fact_tiempo', 'foreign_key', count(*) FROM fact_vuelo ANTI JOIN dim_tiempo USING (tiempo_sk)
UNION ALL SELECT 'fk_fact_aerolinea', 'foreign_key', count(*)
          FROM fact_vuelo ANTI JOIN dim_aerolinea USING (aerolinea_sk)
UNION ALL SELECT 'fk_fact_origen', 'foreign_key', count(*)
          FROM fact_vuelo ANTI JOIN dim_aeropuerto ON aeropuerto_sk = origen_sk
UNION ALL SELECT 'fk_fact_destino', 'foreign_key', count(*)
          FROM fact_vuelo ANTI JOIN dim_aeropuerto ON aeropuerto_sk = destino_sk
"""


def foreign_key_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fact foreign keys with no matching dimension row. An empty result means all four constraints hold."""
    tables = open_tables(spark, data_dir)
    return verification.orphan_keys(tables.read(FACTS), read_dimensions(tables))


FOREIGN_KEY_ORPHANS_SQL = """
SELECT constraint_name, key_value, count(*) AS flights, min(flight_sk) AS first_flight_sk
FROM (
    SELECT 'fk_fact_tiempo' AS constraint_name, tiempo_sk AS key_value, flight_sk
    FROM fact_vuelo ANTI JOIN dim_tiempo USING (tiempo_sk)
    UNION ALL SELECT 'fk_fact_aerolinea', aerolinea_sk, flight_sk
    FROM fact_vuelo ANTI JOIN dim_aerolinea USING (aerolinea_sk)
    UNION ALL SELECT 'fk_fact_origen', origen_sk, flight_sk
    FROM fact_vuelo ANTI JOIN dim_aeropuerto ON aeropuerto_sk = origen_sk
    UNION ALL SELECT 'fk_fact_destino', destino_sk, flight_sk
    FROM fact_vuelo ANTI JOIN dim_aeropuerto ON aeropuerto_sk = destino_sk
) GROUP BY ALL
"""


def partition_fact_by_month(
    spark: SparkSession,
    data_dir: str,
    period: Period = LOAD_WINDOW,
    output_dir: str | None = None,
) -> DataFrame:
    """Write a period's facts partitioned by month and sorted for day and airline lookups; list the partitions."""
    warehouse = output_store(spark, output_dir, "warehouse")
    maintenance.bootstrap_warehouse(
        read_table(spark, data_dir, FACTS), {}, warehouse, period
    )
    partitions = list_partitions(warehouse.read(FACTS), period)
    return partitions.selectExpr(
        "partition_name", "range_from", "range_to", "flights", "first_date", "last_date"
    )


PARTITION_FACT_BY_MONTH_SQL = f"""
SELECT {PARTITION_NAME_SQL} AS partition_name, flight_month AS range_from, last_day(flight_month) + 1 AS range_to,
       count(flight_sk) AS flights, min(flight_date) AS first_date, max(flight_date) AS last_date
FROM {LOAD_MONTHS_SQL} LEFT JOIN fact_vuelo ON {month_sql()} = flight_month GROUP BY flight_month
"""


def reload_one_month(
    spark: SparkSession,
    data_dir: str,
    month: date = NEW_YEAR_2024,
    output_dir: str | None = None,
) -> DataFrame:
    """Overwrite one monthly partition with the staged flights and return updated statistics for all months."""
    tables = open_tables(spark, data_dir)
    warehouse = _get_or_create_warehouse(tables, output_dir)
    maintenance.reload_month(tables.read(STAGED), warehouse, month)
    key_range_exprs = (
        "min(flight_sk) AS min_flight_sk",
        "max(flight_sk) AS max_flight_sk",
    )
    return summarise(
        warehouse.read(FACTS), [MONTH_COLUMN], FLIGHTS, *key_range_exprs, _DELAY_SUM
    )


RELOAD_ONE_MONTH_SQL = f"""
SELECT flight_month, count(*) AS flights, min(flight_sk) AS min_flight_sk, max(flight_sk) AS max_flight_sk,
       {delay_sum_sql()}
FROM (
    SELECT {month_sql()} AS flight_month, flight_sk, arr_delay FROM fact_vuelo WHERE flight_month <> DATE '2024-01-01'
    UNION ALL
    SELECT flight_month, (SELECT coalesce(max(flight_sk), 0) FROM fact_vuelo) + row_number() OVER (), arr_delay
    FROM {_LOADABLE} WHERE flight_month = DATE '2024-01-01'
) GROUP BY flight_month
"""


def append_raw_delivery(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append the raw flights to the warehouse and return existing and added flight counts by month and airline."""
    tables = open_tables(spark, data_dir)
    warehouse = _get_or_create_warehouse(tables, output_dir)
    last_key = warehouse.notes[LAST_FLIGHT_KEY]
    maintenance.append_delivery(tables.read(RAW), warehouse)
    return summarise(
        warehouse.read(FACTS),
        [MONTH_COLUMN, "aerolinea_sk"],
        f"count_if(flight_sk <= {last_key}) AS flights_before",
        f"count_if(flight_sk > {last_key}) AS flights_added",
        _DELAY_SUM,
    )


APPEND_RAW_DELIVERY_SQL = f"""
WITH accepted AS (
    SELECT row_seq, flight_date, iata_code_marketing_airline AS iata_code, {rounded_sql('arrdelay')} AS arr_delay
    FROM {VALID_DATE_RAW_SQL}
    WHERE year(flight_date) IN (2023, 2024) AND length(iata_code) BETWEEN 1 AND 10
      AND length(origin) BETWEEN 1 AND 10 AND length(dest) BETWEEN 1 AND 10
      AND cancelled IN (0, 1) AND diverted IN (0, 1) AND coalesce(length(cancellationcode), 0) <= 5
      AND NOT ({' OR '.join(overflow_check_sql(raw_name(measure)) for measure in MEASURES)})
), airlines AS (
    SELECT iata_code, aerolinea_sk FROM dim_aerolinea
    UNION ALL
    SELECT iata_code,
           (SELECT coalesce(max(aerolinea_sk), 0) FROM dim_aerolinea) + row_number() OVER (ORDER BY min(row_seq))
    FROM accepted ANTI JOIN dim_aerolinea USING (iata_code) GROUP BY iata_code
)
SELECT {month_sql()} AS flight_month, aerolinea_sk, count(*) FILTER (NOT added) AS flights_before,
       count(*) FILTER (added) AS flights_added, {delay_sum_sql()}
FROM (
    SELECT flight_date, aerolinea_sk, arr_delay, false AS added FROM fact_vuelo
    UNION ALL SELECT flight_date, aerolinea_sk, arr_delay, true FROM accepted JOIN airlines USING (iata_code)
) GROUP BY ALL
"""


def retry_quarantined_flights(
    spark: SparkSession,
    data_dir: str,
    first_window: Period = YEAR_2023,
    window: Period = THROUGH_2025,
    output_dir: str | None = None,
) -> DataFrame:
    """Load raw flights strictly, retry rejects allowing a wider window and new codes, and return each row's outcome."""
    tables = open_tables(spark, data_dir)
    warehouse = output_store(spark, output_dir, "warehouse")
    if not warehouse.has(FACTS):
        maintenance.bootstrap_warehouse(
            spark.read.schema(SCHEMAS[FACTS]).parquet(),
            read_dimensions(tables),
            warehouse,
        )
    maintenance.append_delivery(
        tables.read(RAW), warehouse, first_window, admit_unknown_codes=False
    )
    maintenance.retry_quarantined(warehouse, window)
    loaded = warehouse.read(maintenance.FACT_SOURCES).join(
        warehouse.read(FACTS), "flight_sk"
    )
    quarantine = warehouse.read(maintenance.REJECTED_DELIVERIES)
    rejected = quarantine.selectExpr(
        "row_seq", "first_reason", "reason AS final_reason"
    )
    return rejected.unionByName(
        loaded.select("row_seq", "first_reason", "flight_date", "arr_delay"), True
    )


RETRY_QUARANTINED_FLIGHTS_SQL = f"""
WITH judged AS (
    SELECT *, [iata_code_marketing_airline, origin, dest] AS codes,
           list_count([code FOR code IN codes IF length(code) BETWEEN 1 AND 10]) < 3 AS bad_code,
           codes[1] NOT IN (SELECT iata_code FROM dim_aerolinea) OR origin NOT IN (SELECT iata_code FROM dim_aeropuerto)
               OR dest NOT IN (SELECT iata_code FROM dim_aeropuerto) AS unknown_code,
           (cancelled IN (0, 1) AND diverted IN (0, 1)) IS NOT TRUE OR length(cancellationcode) > 5
               OR {' OR '.join(overflow_check_sql(raw_name(measure)) for measure in MEASURES)} AS bad_value
    FROM {PARSED_RAW_SQL}
)
SELECT row_seq,
       CASE WHEN flight_date IS NULL THEN 'bad_date' WHEN year(flight_date) <> 2023 THEN 'date_range'
            WHEN bad_code THEN 'bad_code' WHEN unknown_code THEN 'unknown_code' WHEN bad_value THEN 'bad_value'
       END AS first_reason,
       CASE WHEN flight_date IS NULL THEN 'bad_date' WHEN year(flight_date) NOT BETWEEN 2023 AND 2025 THEN 'date_range'
            WHEN bad_code THEN 'bad_code' WHEN bad_value THEN 'bad_value' END AS final_reason,
       if(final_reason IS NULL, flight_date, NULL) AS flight_date,
       if(final_reason IS NULL, coalesce({rounded_sql('arrdelay')}, 0), NULL)::DECIMAL(7, 2) AS arr_delay
FROM judged
"""


def repair_warehouse_keys(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Repair key violations to build a valid warehouse; return the deduplicated facts with their source row counts.

    Reads the directory's ``unchecked_`` tables where present, falling back to the regular tables.
    """
    tables = open_tables(spark, data_dir)
    warehouse = output_store(spark, output_dir, "warehouse")
    inputs = {
        name: tables.read(unchecked_name if tables.has(unchecked_name) else name)
        for name, unchecked_name in UNCHECKED_TABLES.items()
    }
    repair.repair_keys(
        inputs[FACTS].drop(MONTH_COLUMN),
        {name: inputs[name] for name in DIMENSION_TABLES},
        warehouse,
    )
    facts = warehouse.read(FACTS).join(
        broadcast_if_small(warehouse.read(repair.MERGED_COPIES)), list(FACT_KEY), "left"
    )
    return facts.selectExpr(
        *FACT_KEY, *KEY_COLUMNS, "arr_delay", "coalesce(copies, 1) AS copies"
    )


def _key_mapping_sql(table: str, key: str, natural_key: str) -> str:
    return f"""(
        SELECT {key} AS old, min({key}) OVER (PARTITION BY min({natural_key})) AS new FROM unchecked_{table}
        WHERE {key} IS NOT NULL GROUP BY {key} HAVING count(DISTINCT {natural_key}) = 1
    )"""


REPAIR_WAREHOUSE_KEYS_SQL = f"""
WITH versions AS (SELECT *, count(*) AS copies FROM unchecked_fact_vuelo GROUP BY ALL),
alone AS (FROM versions QUALIFY count(*) OVER (PARTITION BY flight_sk, flight_date) = 1)
SELECT flight_sk, flight_date, day.new AS tiempo_sk, airline.new AS aerolinea_sk, departure.new AS origen_sk,
       arrival.new AS destino_sk, arr_delay, copies
FROM alone
JOIN {_key_mapping_sql('dim_tiempo', 'tiempo_sk', 'fecha')} AS day ON day.old = tiempo_sk
JOIN {_key_mapping_sql('dim_aerolinea', 'aerolinea_sk', 'iata_code')} AS airline ON airline.old = aerolinea_sk
JOIN {_key_mapping_sql('dim_aeropuerto', 'aeropuerto_sk', 'iata_code')} AS departure ON departure.old = origen_sk
JOIN {_key_mapping_sql('dim_aeropuerto', 'aeropuerto_sk', 'iata_code')} AS arrival ON arrival.old = destino_sk
WHERE flight_sk IS NOT NULL AND flight_date IS NOT NULL
"""


def upsert_airline_dimension(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert incoming airlines into the dimension: preserve keys, use the latest name and insert new codes."""
    tables = open_tables(spark, data_dir)
    return maintenance.upsert_airlines(
        tables.read(RAW), _get_or_create_dimension_store(tables, output_dir, AIRLINES)
    )


UPSERT_AIRLINE_DIMENSION_SQL = f"""
WITH delivered AS (
    SELECT iata_code_marketing_airline AS iata_code, arg_max(marketing_airline_network, row_seq) AS latest,
           min(row_seq) AS place
    FROM {VALID_DATE_RAW_SQL}
    WHERE length(iata_code) BETWEEN 1 AND 10 AND length(marketing_airline_network) BETWEEN 1 AND 100 GROUP BY ALL
)
SELECT coalesce(aerolinea_sk, coalesce(max(aerolinea_sk) OVER (), 0) + row_number() OVER newcomers) AS aerolinea_sk,
       iata_code, coalesce(latest, nombre_aerolinea) AS nombre_aerolinea,
       CASE WHEN aerolinea_sk IS NULL THEN 'inserted' WHEN latest <> nombre_aerolinea THEN 'updated' ELSE 'unchanged'
       END AS action
FROM dim_aerolinea FULL JOIN delivered USING (iata_code)
WINDOW newcomers AS (PARTITION BY aerolinea_sk ORDER BY place)
"""


def upsert_airport_dimension(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge incoming airports into the dimension, inserting new codes and leaving existing rows unchanged."""
    tables = open_tables(spark, data_dir)
    return maintenance.upsert_airports(
        tables.read(RAW), _get_or_create_dimension_store(tables, output_dir, AIRPORTS)
    )


UPSERT_AIRPORT_DIMENSION_SQL = f"""
SELECT *, 'kept' AS action FROM dim_aeropuerto
UNION ALL
SELECT (SELECT coalesce(max(aeropuerto_sk), 0) FROM dim_aeropuerto) + row_number() OVER (ORDER BY aeropuerto_sk),
       iata_code, if(length(ciudad) <= 100, ciudad, NULL), if(length(estado_codigo) <= 5, estado_codigo, NULL),
       if(length(estado_nombre) <= 100, estado_nombre, NULL), 'inserted'
FROM ({BUILD_AIRPORT_DIMENSION_SQL}) ANTI JOIN dim_aeropuerto USING (iata_code) WHERE length(iata_code) BETWEEN 1 AND 10
"""


def upsert_restated_flights(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = NEW_YEAR_2024,
    output_dir: str | None = None,
) -> DataFrame:
    """Upsert the rows delivered before ``cutoff``, then the rest, and return the latest version of each flight."""
    tables = open_tables(spark, data_dir)
    store = output_store(spark, output_dir, "current-flights")
    for batch_filter in (
        f"delivered_at < TIMESTAMP_NTZ '{cutoff}'",
        f"delivered_at >= TIMESTAMP_NTZ '{cutoff}'",
    ):
        restatements.merge_delivery(tables.read(RAW).filter(batch_filter), store)
    return store.read(restatements.CURRENT_FLIGHTS).drop("delivered_at", MONTH_COLUMN)


UPSERT_RESTATED_FLIGHTS_SQL = f"""
SELECT flight_date, iata_code_marketing_airline AS airline_code, flight_number_marketing_airline AS flight_number,
       origin, row_seq, dest, {nan_to_null_sql('depdelay')} AS depdelay, {nan_to_null_sql('arrdelay')} AS arrdelay,
       {nan_to_null_sql('cancelled')} AS cancelled, count(*) OVER flight AS versions
FROM {VALID_DATE_RAW_SQL} WHERE airline_code IS NOT NULL AND flight_number IS NOT NULL AND origin IS NOT NULL
WINDOW flight AS (PARTITION BY flight_date, airline_code, flight_number, origin)
QUALIFY row_number() OVER (flight ORDER BY delivered_at DESC, row_seq DESC) = 1
"""


def cancellation_summary_table(
    spark: SparkSession,
    data_dir: str,
    first_refreshed_month: date = NEW_YEAR_2024,
    output_dir: str | None = None,
) -> DataFrame:
    """Build the cancellation summary by month and origin, then refresh it from ``first_refreshed_month`` onwards."""
    facts = read_table(spark, data_dir, FACTS)
    store = output_store(spark, output_dir, "cancellations")
    refresh_filter = f"flight_date >= DATE '{first_refreshed_month}'"
    summaries.refresh_cancellations(facts.filter(f"NOT {refresh_filter}"), store)
    return summaries.refresh_cancellations(
        facts, store, collect_months(facts.filter(refresh_filter))
    )


CANCELLATION_SUMMARY_TABLE_SQL = f"""
SELECT {month_sql()} AS flight_month, origen_sk, count(*) AS cancellations
FROM fact_vuelo WHERE cancelled = 1 GROUP BY ALL
"""


def top_cancellation_origins_from_summary(
    spark: SparkSession, data_dir: str, top: int = 20, output_dir: str | None = None
) -> DataFrame:
    """Rank origins by cancellations using the warehouse's summary table, without scanning the facts.

    A plain table directory has no summary, so one is materialised at ``output_dir`` and rebuilt if the facts change.
    """
    tables = open_tables(spark, data_dir)
    counts = summaries.stored_cancellation_counts(tables, tables)
    if counts is None:
        counts = summaries.keep_cancellation_counts(
            tables, output_store(spark, output_dir, "cancellations")
        )
    counts_by_origin = summarise(
        single_partition_if_small(counts),
        ["origen_sk"],
        "sum(cancellations) AS cancellations",
    )
    return rank_airports_by_cancellations(counts_by_origin, tables.read(AIRPORTS), top)


TOP_CANCELLATION_ORIGINS_FROM_SUMMARY_SQL = TOP_CANCELLATION_ORIGINS_SQL


def export_bulk_load_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the facts as headerless bulk-load CSV files by month, and return each flight's record."""
    facts = read_table(spark, data_dir, FACTS)
    export.export_facts(facts, output_store(spark, output_dir, "bulk-files"))
    return to_bulk_records(facts)


def _record_sql(*exprs: str) -> str:
    needs_quotes = r"""text IN ('', '\N') OR regexp_matches(text, '[,"\r\n]')"""
    escaped_field = (
        f"""if({needs_quotes}, '"' || replace(text, '"', '""') || '"', text)"""
    )
    fields = ", ".join(f"({expr})::VARCHAR" for expr in exprs)
    return rf"array_to_string([coalesce({escaped_field}, '\N') FOR text IN [{fields}]], ',') AS csv_record"


EXPORT_BULK_LOAD_FILES_SQL = (
    f"SELECT flight_sk, {_record_sql(*FACT_TYPES)} FROM fact_vuelo"
)


def export_database_package(
    spark: SparkSession,
    data_dir: str,
    period: Period = LOAD_WINDOW,
    output_dir: str | None = None,
) -> DataFrame:
    """Export all four tables as bulk-load files with database setup scripts, and return the exported records."""
    tables = open_tables(spark, data_dir)
    store = output_store(spark, output_dir, "database-package")
    return export.export_package(
        tables.read(FACTS), read_dimensions(tables), store, period
    )


_DAY_PARTS = [
    f"{part}(fecha)"
    for part in ("day", "month", "monthname", "quarter", "year", "isodow", "dayname")
]

EXPORT_DATABASE_PACKAGE_SQL = f"""
WITH days AS (SELECT DISTINCT ON (fecha) * FROM dim_tiempo ORDER BY tiempo_sk),
airlines AS (
    SELECT DISTINCT ON (iata_code) * FROM dim_aerolinea
    WHERE length(iata_code) <= 10 AND length(nombre_aerolinea) <= 100 ORDER BY aerolinea_sk
), airports AS (
    SELECT DISTINCT ON (iata_code) * FROM dim_aeropuerto
    WHERE length(iata_code) <= 10 AND coalesce(length(estado_codigo), 0) <= 5
      AND greatest(0, length(ciudad), length(estado_nombre)) <= 100
    ORDER BY aeropuerto_sk
)
SELECT 'dim_tiempo' AS table_name, tiempo_sk AS row_key,
       {_record_sql('tiempo_sk', 'fecha', *_DAY_PARTS, "if(isodow(fecha) > 5, 'True', 'False')")} FROM days
UNION ALL SELECT 'dim_aerolinea', aerolinea_sk, {_record_sql('aerolinea_sk', 'iata_code', 'nombre_aerolinea')}
FROM airlines
UNION ALL SELECT 'dim_aeropuerto', aeropuerto_sk, {_record_sql(*AIRPORT_COLUMNS)} FROM airports
UNION ALL SELECT 'fact_vuelo', flight_sk, {_record_sql(*FACT_TYPES)} FROM fact_vuelo
WHERE year(flight_date) IN (2023, 2024) AND tiempo_sk IN (SELECT tiempo_sk FROM days)
  AND aerolinea_sk IN (SELECT aerolinea_sk FROM airlines) AND origen_sk IN (SELECT aeropuerto_sk FROM airports)
  AND destino_sk IN (SELECT aeropuerto_sk FROM airports)
"""
