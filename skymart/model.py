"""The flight star schema: its tables, columns, constraints and load window."""

from __future__ import annotations

import calendar
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame

ARCHIVES = "monthly_archives"
CSV_LINES = "csv_lines"
RAW = "raw_flights"
STAGED = "staged_flights"
FACTS = "fact_vuelo"
DAYS = "dim_tiempo"
AIRLINES = "dim_aerolinea"
AIRPORTS = "dim_aeropuerto"
FILTERS = "dashboard_filters"
DIMENSION_TABLES = (DAYS, AIRLINES, AIRPORTS)
# Maps each warehouse table to its counterpart written without enforcing key constraints.
UNCHECKED_TABLES = {name: f"unchecked_{name}" for name in (FACTS, *DIMENSION_TABLES)}

# Partition column of all tables partitioned by month. Holds the first day of the flight's month.
MONTH_COLUMN = "flight_month"

# Columns to read from the monthly on-time files, as named in their headers. The raw table lowercases these names.
SOURCE_COLUMNS = (
    "FlightDate",
    "Marketing_Airline_Network",
    "IATA_Code_Marketing_Airline",
    "Origin",
    "OriginCityName",
    "OriginState",
    "OriginStateName",
    "Dest",
    "DestCityName",
    "DestState",
    "DestStateName",
    "DepDelay",
    "ArrDelay",
    "AirTime",
    "Distance",
    "Cancelled",
    "CancellationCode",
    "Diverted",
    "CarrierDelay",
    "WeatherDelay",
    "NASDelay",
    "SecurityDelay",
    "LateAircraftDelay",
    "TaxiOut",
    "TaxiIn",
)
AIRLINE_CODE = "iata_code_marketing_airline"
AIRLINE_NAME = "marketing_airline_network"
FLIGHT_NUMBER = "flight_number_marketing_airline"
# Raw columns that form a flight's natural key, and those that only hold ingestion metadata.
FLIGHT_KEY = ("flightdate", AIRLINE_CODE, FLIGHT_NUMBER, "origin")
DELIVERY_COLUMNS = ("row_seq", "source_file", "delivered_at")
DIVERSION_COLUMNS = tuple(f"div{landing}airport" for landing in range(1, 6))

# Strings that represent null in the source files.
MISSING_TOKENS = ("", "NA", "N/A", "NULL", "NaN", "None")
# Default value for flights without a cancellation code.
NO_CANCELLATION = "N/A"

# Fact table columns and types after flight_sk, in schema order.
FACT_TYPES = {
    "tiempo_sk": "bigint",
    "aerolinea_sk": "bigint",
    "origen_sk": "bigint",
    "destino_sk": "bigint",
    "flight_date": "date",
    "dep_delay": "decimal(7,2)",
    "arr_delay": "decimal(7,2)",
    "air_time": "decimal(7,2)",
    "distance": "decimal(8,2)",
    "cancelled": "smallint",
    "cancellation_code": "string",
    "diverted": "smallint",
    "carrier_delay": "decimal(7,2)",
    "weather_delay": "decimal(7,2)",
    "nas_delay": "decimal(7,2)",
    "security_delay": "decimal(7,2)",
    "late_aircraft_delay": "decimal(7,2)",
    "taxi_out": "decimal(7,2)",
    "taxi_in": "decimal(7,2)",
}
FLAG_COLUMNS = ("cancelled", "diverted")
DELAY_CAUSE_COLUMNS = (
    "carrier_delay",
    "weather_delay",
    "nas_delay",
    "security_delay",
    "late_aircraft_delay",
)
MINUTE_MEASURES = (
    "dep_delay",
    "arr_delay",
    "air_time",
    *DELAY_CAUSE_COLUMNS,
    "taxi_out",
    "taxi_in",
)
MEASURES = (*MINUTE_MEASURES, "distance")
AIRPORT_ATTRIBUTES = ("ciudad", "estado_codigo", "estado_nombre")

# Maximum length in characters of each string column in the warehouse.
MAX_LENGTH = {
    "iata_code": 10,
    "nombre_aerolinea": 100,
    "ciudad": 100,
    "estado_codigo": 5,
    "estado_nombre": 100,
    "nombre_mes": 20,
    "nombre_dia": 20,
    "cancellation_code": 5,
}

# Each dimension's surrogate key and natural key.
DIMENSION_KEYS = {
    DAYS: ("tiempo_sk", "fecha"),
    AIRLINES: ("aerolinea_sk", "iata_code"),
    AIRPORTS: ("aeropuerto_sk", "iata_code"),
}


class ForeignKey(NamedTuple):
    """A fact column that references a dimension. ``found_by`` is the raw column used to look up the dimension row."""

    name: str
    column: str
    dimension: str
    found_by: str


FOREIGN_KEYS = (
    ForeignKey("fk_fact_tiempo", "tiempo_sk", DAYS, "flight_date"),
    ForeignKey("fk_fact_aerolinea", "aerolinea_sk", AIRLINES, AIRLINE_CODE),
    ForeignKey("fk_fact_origen", "origen_sk", AIRPORTS, "origin"),
    ForeignKey("fk_fact_destino", "destino_sk", AIRPORTS, "dest"),
)
KEY_COLUMNS = tuple(key.column for key in FOREIGN_KEYS)

# The three dimension DataFrames, keyed by table name.
Dimensions = dict[str, DataFrame]


def raw_name(fact_column: str) -> str:
    """Return the raw source column for a fact measure, flag or cancellation code."""
    return fact_column.replace("_", "")


def partition_name(month: date) -> str:
    return f"{FACTS}_{month.year:04d}_{month.month:02d}"


@dataclass(frozen=True)
class Period:
    """An inclusive date range."""

    first: date
    last: date

    @classmethod
    def month_of(cls, day: date) -> Period:
        return cls(
            day.replace(day=1),
            day.replace(day=calendar.monthrange(day.year, day.month)[1]),
        )

    def months(self) -> list[date]:
        """Return the first day of every month that overlaps the period."""
        start, end = (day.year * 12 + day.month - 1 for day in (self.first, self.last))
        return [date(index // 12, index % 12 + 1, 1) for index in range(start, end + 1)]

    def contains(self, date_expr: str) -> str:
        """Return a SQL predicate that is true when ``date_expr`` falls within the period."""
        return f"({date_expr} BETWEEN DATE '{self.first}' AND DATE '{self.last}')"


# Default date range covered by the warehouse partitions. Jobs can override it.
LOAD_WINDOW = Period(date(2023, 1, 1), date(2024, 12, 31))
