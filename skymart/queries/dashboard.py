"""Queries that compute the dashboard sheets individually, all at once, or in batch for a table of user requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skymart.analytics import dashboard, filtered_sheets, requests
from skymart.analytics.dashboard import MonthSelection
from skymart.model import AIRLINES, AIRPORTS, DAYS, FACTS, FILTERS, Period
from skymart.plans import summaries
from skymart.queries.shared import (
    FIRST_QUARTER_2024,
    JULY_2023,
    delay_sum_sql,
    mean_sql,
    month_sql,
    output_store,
)
from skymart.sources.tables import read_table, read_tables

_DATED_FACTS = "fact_vuelo JOIN dim_tiempo USING (tiempo_sk)"
_FIGURES = "count(flight_sk) AS total_flights, avg(arr_delay) AS avg_arr_delay, 100 * avg(cancelled) AS pct_cancelled"


def dashboard_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total flights, mean arrival delay and percentage cancelled over all facts."""
    return dashboard.compute_kpis(read_table(spark, data_dir, FACTS))


DASHBOARD_KPIS_SQL = f"SELECT {_FIGURES} FROM fact_vuelo"


def dashboard_selected_kpis(
    spark: SparkSession, data_dir: str, selection: MonthSelection = JULY_2023
) -> DataFrame:
    """Compute the three KPIs for the months selected in the trend chart."""
    return dashboard.compute_kpis(read_table(spark, data_dir, FACTS), selection)


DASHBOARD_SELECTED_KPIS_SQL = (
    f"SELECT {_FIGURES} FROM fact_vuelo WHERE {month_sql()} = DATE '2023-07-01'"
)


def monthly_delay_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly trend of mean arrival delay."""
    return dashboard.compute_monthly_trend(*read_tables(spark, data_dir, FACTS, DAYS))


MONTHLY_DELAY_TREND_SQL = f"""
SELECT year(fecha)::INT AS anio, month(fecha)::INT AS mes, count(*) AS flights, avg(arr_delay) AS avg_arr_delay
FROM {_DATED_FACTS} GROUP BY ALL
"""


def delay_causes_avg_by_quarter(
    spark: SparkSession, data_dir: str, selection: MonthSelection = None
) -> DataFrame:
    """Compute mean minutes per flight for the four main delay causes by quarter, for a stacked bar chart."""
    return dashboard.compute_delay_cause_means(
        *read_tables(spark, data_dir, FACTS, DAYS), selection
    )


DELAY_CAUSES_AVG_BY_QUARTER_SQL = f"""
SELECT trimestre, cause, cause_order, avg(minutes) AS avg_minutes
FROM (
    SELECT quarter(fecha)::INT AS trimestre, unnest([1, 2, 3, 4]) AS cause_order,
           unnest(['carrier_delay', 'late_aircraft_delay', 'nas_delay', 'weather_delay']) AS cause,
           unnest([carrier_delay, late_aircraft_delay, nas_delay, weather_delay]) AS minutes
    FROM {_DATED_FACTS}
) GROUP BY ALL
"""


def delay_causes_share_by_quarter(
    spark: SparkSession, data_dir: str, selection: MonthSelection = None
) -> DataFrame:
    """Compute the total minutes and share of each of the five delay causes by quarter."""
    return dashboard.compute_delay_cause_shares(
        *read_tables(spark, data_dir, FACTS, DAYS), selection
    )


DELAY_CAUSES_SHARE_BY_QUARTER_SQL = f"""
WITH sums AS (
    SELECT quarter(fecha)::INT AS trimestre, cause, coalesce(sum(minutes), 0)::DECIMAL(18, 2) AS total_minutes
    FROM (FROM {_DATED_FACTS}) UNPIVOT INCLUDE NULLS (
        minutes FOR cause IN (carrier_delay, weather_delay, nas_delay, security_delay, late_aircraft_delay)
    ) GROUP BY ALL
)
SELECT *, total_minutes::DOUBLE / nullif(sum(total_minutes) OVER (PARTITION BY trimestre), 0) AS share FROM sums
"""


def dashboard_refresh(
    spark: SparkSession, data_dir: str, selection: MonthSelection = JULY_2023
) -> DataFrame:
    """Build all dashboard sheets in one pass.

    ``selection`` holds the (year, month) pairs selected in the trend chart; no selection means all months.
    """
    return dashboard.build_dashboard_sheets(
        *read_tables(spark, data_dir, FACTS, DAYS, AIRLINES), selection
    )


DASHBOARD_REFRESH_SQL = f"""
WITH selected AS (FROM {_DATED_FACTS} WHERE year(fecha) = 2023 AND month(fecha) = 7)
SELECT 'trend' AS sheet, strftime(fecha, '%Y-%m') AS item, avg(arr_delay) AS value FROM {_DATED_FACTS} GROUP BY item
UNION ALL SELECT 'kpi', 'total_flights', count(*) FROM selected
UNION ALL SELECT 'kpi', 'avg_arr_delay', avg(arr_delay) FROM selected
UNION ALL SELECT 'kpi', 'pct_cancelled', 100 * avg(cancelled) FROM selected
UNION ALL SELECT 'airline', nombre_aerolinea, avg(arr_delay)
          FROM selected JOIN dim_aerolinea USING (aerolinea_sk) GROUP BY nombre_aerolinea
UNION ALL SELECT 'causes', 'carrier_delay', avg(carrier_delay) FROM selected
UNION ALL SELECT 'causes', 'late_aircraft_delay', avg(late_aircraft_delay) FROM selected
UNION ALL SELECT 'causes', 'nas_delay', avg(nas_delay) FROM selected
UNION ALL SELECT 'causes', 'weather_delay', avg(weather_delay) FROM selected
"""


def dashboard_month_selections(
    spark: SparkSession, data_dir: str, requests_dir: str | None = None
) -> DataFrame:
    """Rank airlines by delay for each requested set of months. Requests are read from ``requests_dir`` if given."""
    filters = read_table(spark, requests_dir or data_dir, FILTERS)
    return requests.rank_airlines_per_request(
        filters, *read_tables(spark, data_dir, FACTS, DAYS, AIRLINES)
    )


DASHBOARD_MONTH_SELECTIONS_SQL = f"""
WITH months AS (
    SELECT year(fecha) AS anio, month(fecha) AS mes, nombre_aerolinea, count(*) AS flights,
           sum(arr_delay) AS minutes, count(arr_delay) AS delays
    FROM {_DATED_FACTS} JOIN dim_aerolinea USING (aerolinea_sk) GROUP BY ALL
), pooled AS (
    SELECT filter_id, nombre_aerolinea, sum(flights)::BIGINT AS flights,
           (sum(minutes) * 100)::DOUBLE / (100 * nullif(sum(delays), 0)) AS avg_arr_delay
    FROM dashboard_filters JOIN months
      ON coalesce(len(selected_months), 0) = 0 OR list_contains(selected_months, {{anio: anio::INT, mes: mes::INT}})
    GROUP BY ALL
)
SELECT *, row_number() OVER (
    PARTITION BY filter_id ORDER BY avg_arr_delay DESC NULLS FIRST, nombre_aerolinea
)::INT AS delay_rank
FROM pooled
"""


def dashboard_filtered_kpis(
    spark: SparkSession, data_dir: str, requests_dir: str | None = None
) -> DataFrame:
    """Compute the KPIs for each request's date range, airline and origin filters."""
    filters = read_table(spark, requests_dir or data_dir, FILTERS)
    return requests.compute_kpis_per_request(
        filters, *read_tables(spark, data_dir, FACTS, AIRLINES, AIRPORTS)
    )


DASHBOARD_FILTERED_KPIS_SQL = f"""
WITH flights AS (
    SELECT flight_sk, flight_date, arr_delay, cancelled, airline.iata_code AS airline, departure.iata_code AS origin
    FROM fact_vuelo
    LEFT JOIN dim_aerolinea airline USING (aerolinea_sk)
    LEFT JOIN dim_aeropuerto departure ON aeropuerto_sk = origen_sk
)
SELECT filter_id, {_FIGURES}
FROM dashboard_filters LEFT JOIN flights
  ON (date_from IS NULL OR flight_date >= date_from) AND (date_to IS NULL OR flight_date <= date_to)
 AND (airline_code IS NULL OR airline = airline_code) AND (origin_code IS NULL OR origin = origin_code)
GROUP BY filter_id
"""


def dashboard_filtered_sheets(
    spark: SparkSession, data_dir: str, requests_dir: str | None = None
) -> DataFrame:
    """Build the trend, airline ranking, causes and delay histogram for each request's filters and selected months."""
    filters = read_table(spark, requests_dir or data_dir, FILTERS)
    return filtered_sheets.build_sheets_for_requests(
        filters, *read_tables(spark, data_dir, FACTS, AIRLINES, AIRPORTS)
    )


def _sheets_sql(requests: str) -> str:
    causes = "\n".join(
        f"""UNION ALL SELECT filter_id, 'causes', 'Q' || quarter(flight_date) || ' {cause}', count(*), {mean_sql(cause)}
        FROM selected GROUP BY ALL"""
        for cause in dashboard.CHARTED_CAUSES
    )
    return f"""
    WITH flights AS (
        SELECT fact_vuelo.*, nombre_aerolinea, airline.iata_code AS airline, departure.iata_code AS origin
        FROM fact_vuelo
        LEFT JOIN dim_aerolinea airline USING (aerolinea_sk)
        LEFT JOIN dim_aeropuerto departure ON aeropuerto_sk = origen_sk
    ), matches AS (
        FROM {requests} JOIN flights
          ON (date_from IS NULL OR flight_date >= date_from) AND (date_to IS NULL OR flight_date <= date_to)
         AND (airline_code IS NULL OR airline = airline_code) AND (origin_code IS NULL OR origin = origin_code)
    ), selected AS (
        FROM matches WHERE coalesce(len(selected_months), 0) = 0
           OR list_contains(selected_months, {{anio: year(flight_date)::INT, mes: month(flight_date)::INT}})
    ), bars AS (
        SELECT filter_id, 'trend' AS sheet, strftime(flight_date, '%Y-%m') AS item, count(*) AS flights,
               {mean_sql('arr_delay')} AS mean
        FROM matches GROUP BY ALL
        UNION ALL SELECT filter_id, 'airline', nombre_aerolinea, count(*), {mean_sql('arr_delay')}
        FROM selected WHERE nombre_aerolinea IS NOT NULL GROUP BY ALL
        UNION ALL SELECT filter_id, 'histogram', (15 * floor(arr_delay / 15))::BIGINT::TEXT, count(*), NULL
        FROM selected WHERE arr_delay IS NOT NULL GROUP BY ALL
        {causes}
    )
    SELECT * EXCLUDE (mean), if(sheet = 'histogram', 100 * flights / sum(flights) OVER chart, mean) AS value,
           if(sheet = 'airline', row_number() OVER (chart ORDER BY mean DESC NULLS FIRST, item), NULL)::INT
               AS delay_rank
    FROM bars WINDOW chart AS (PARTITION BY filter_id, sheet)
    """


DASHBOARD_FILTERED_SHEETS_SQL = _sheets_sql("dashboard_filters")


def dashboard_request_sheets(
    spark: SparkSession,
    data_dir: str,
    period: Period = FIRST_QUARTER_2024,
    airline_code: str | None = None,
    origin_code: str | None = None,
    selection: MonthSelection = None,
) -> DataFrame:
    """Build the four charts for a single request, reading only the months in its date range."""
    tables = read_tables(spark, data_dir, FACTS, AIRLINES, AIRPORTS)
    return filtered_sheets.build_filtered_sheets(
        *tables, period, airline_code, origin_code, selection
    )


_QUARTER_REQUEST = """(
    SELECT 0 AS filter_id, DATE '2024-01-01' AS date_from, DATE '2024-03-31' AS date_to, NULL::TEXT AS airline_code,
           NULL::TEXT AS origin_code, NULL::STRUCT(anio INT, mes INT)[] AS selected_months
)"""

DASHBOARD_REQUEST_SHEETS_SQL = (
    f"SELECT * EXCLUDE (filter_id) FROM ({_sheets_sql(_QUARTER_REQUEST)})"
)


def dashboard_summary_cube(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a cube of dashboard metrics by month, airline and origin, with subtotals, as an extract for BI tools."""
    return summaries.refresh_cube(
        read_table(spark, data_dir, FACTS), output_store(spark, output_dir, "cube")
    )


DASHBOARD_SUMMARY_CUBE_SQL = f"""
SELECT flight_month, aerolinea_sk, origen_sk, count(*) AS flights, count(*) FILTER (cancelled = 1) AS cancelled_flights,
       count(arr_delay) AS delay_values, {delay_sum_sql()}, {mean_sql('arr_delay')} AS avg_arr_delay
FROM (SELECT *, {month_sql()} AS flight_month FROM fact_vuelo)
GROUP BY CUBE (flight_month, aerolinea_sk, origen_sk) HAVING count(*) > 0
"""
