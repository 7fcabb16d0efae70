"""JDBC database access and DDL for the star schema."""

from __future__ import annotations

import atexit
import shutil
import tempfile
from collections.abc import Iterable, Iterator, Mapping
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from datetime import date, timedelta
from itertools import compress

from pyspark.sql import DataFrame, SparkSession

from skymart import model
from skymart.errors import MissingInputError
from skymart.sources.scratch import is_local_mode

URL_SETTING = "spark.skymart.jdbc.url"
ROWS_PER_BATCH = 10_000

COLUMN_TYPES = {
    model.DAYS: {
        "tiempo_sk": "bigint",
        "fecha": "date",
        "dia": "smallint",
        "mes": "smallint",
        "nombre_mes": "string",
        "trimestre": "smallint",
        "anio": "smallint",
        "dia_semana": "smallint",
        "nombre_dia": "string",
        "es_fin_semana": "boolean",
    },
    model.AIRLINES: {
        "aerolinea_sk": "bigint",
        "iata_code": "string",
        "nombre_aerolinea": "string",
    },
    model.AIRPORTS: {
        "aeropuerto_sk": "bigint",
        **dict.fromkeys(("iata_code", *model.AIRPORT_ATTRIBUTES), "string"),
    },
    model.FACTS: {"flight_sk": "bigint", **model.FACT_TYPES},
}
NULLABLE = {*model.AIRPORT_ATTRIBUTES, *model.MEASURES, "cancellation_code"}

# One index per dashboard query, as (standard SQL definition, optimised PostgreSQL definition).
INDEXES = {
    "ix_delay_by_airline": (
        "(aerolinea_sk, arr_delay)",
        "(aerolinea_sk) INCLUDE (arr_delay)",
    ),
    "ix_day_and_airline": (
        "(flight_date, aerolinea_sk)",
        "(flight_date, aerolinea_sk)",
    ),
    "ix_cancelled_by_origin": (
        "(cancelled, origen_sk)",
        "(origen_sk) WHERE cancelled = 1",
    ),
}


def _column_definition(
    name: str, data_type: str, lengths: Mapping[str, int], assigns_keys: bool
) -> str:
    sql_type = f"varchar({lengths[name]})" if data_type == "string" else data_type
    if assigns_keys and name == "flight_sk":
        return f"{name} {sql_type} GENERATED BY DEFAULT AS IDENTITY"
    return f"{name} {sql_type}{' DEFAULT 0' if name in model.FLAG_COLUMNS else ''}{'' if name in NULLABLE else ' NOT NULL'}"


def _split_by_null_strings(df: DataFrame) -> Iterator[DataFrame]:
    """Yield one DataFrame per combination of null string columns (at most eight), with those columns dropped.

    Spark binds null strings as CLOBs on Derby, which rejects them for VARCHAR columns.
    """
    string_columns = [
        name
        for name, data_type in df.dtypes
        if data_type == "string" and name in NULLABLE
    ]
    null_masks = (
        df.selectExpr(*(f"isnull({name})" for name in string_columns))
        .distinct()
        .collect()
        if string_columns
        else [()]
    )
    for null_mask in null_masks:
        predicates = [
            f"isnull({name}) = {is_null}"
            for name, is_null in zip(string_columns, null_mask)
        ]
        yield df.filter(" AND ".join(predicates) or "true").drop(
            *compress(string_columns, null_mask)
        )


@dataclass(frozen=True)
class Database:
    """A target JDBC database. ``connections`` caps concurrent write tasks to limit database load.

    PostgreSQL uses monthly range partitions and covering and partial indexes; other databases use standard SQL.
    """

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    schema: str = "dw"
    connections: int = 8

    @property
    def is_postgres(self) -> bool:
        return self.url.startswith("jdbc:postgresql:")

    def table_statements(
        self,
        months: Iterable[date],
        *,
        assigns_keys: bool = False,
        lengths: Mapping[str, int] = model.MAX_LENGTH,
    ) -> list[str]:
        """Return the CREATE TABLE statements. Keys and indexes are added after the load to keep inserts fast."""
        statements = []
        for table, column_types in COLUMN_TYPES.items():
            columns = ", ".join(
                _column_definition(name, data_type, lengths, assigns_keys)
                for name, data_type in column_types.items()
            )
            partition_clause = (
                " PARTITION BY RANGE (flight_date)"
                if self.is_postgres and table == model.FACTS
                else ""
            )
            statements.append(
                f"CREATE TABLE {self.schema}.{table} ({columns}){partition_clause}"
            )
        for month in months if self.is_postgres else ():
            next_month = model.Period.month_of(month).last + timedelta(days=1)
            statements.append(
                f"CREATE TABLE {self.schema}.{model.partition_name(month)} PARTITION OF {self.schema}.{model.FACTS}"
                f" FOR VALUES FROM ('{month}') TO ('{next_month}')"
            )
        return statements

    def key_statements(self) -> list[str]:
        """Return DDL for the indexes and the primary, unique and foreign keys, which are validated on creation."""
        constraints = []
        for table, (key, natural_key) in model.DIMENSION_KEYS.items():
            constraints += [
                (table, f"pk_{table} PRIMARY KEY ({key})"),
                (table, f"uq_{table} UNIQUE ({natural_key})"),
            ]
        # A partitioned table's primary key must include the partition column.
        constraints.append(
            (model.FACTS, f"pk_{model.FACTS} PRIMARY KEY (flight_sk, flight_date)")
        )
        for key in model.FOREIGN_KEYS:
            target = f"{self.schema}.{key.dimension} ({model.DIMENSION_KEYS[key.dimension][0]})"
            constraints.append(
                (
                    model.FACTS,
                    f"{key.name} FOREIGN KEY ({key.column}) REFERENCES {target}",
                )
            )
        indexes = {
            name: postgres if self.is_postgres else standard
            for name, (standard, postgres) in INDEXES.items()
        }
        return [
            *(
                f"ALTER TABLE {self.schema}.{table} ADD CONSTRAINT {constraint}"
                for table, constraint in constraints
            ),
            *(
                f"CREATE INDEX {name} ON {self.schema}.{model.FACTS} {columns}"
                for name, columns in indexes.items()
            ),
        ]

    def existing_tables(self, spark: SparkSession) -> set[str] | None:
        """Return the schema's table names in lowercase, or None if the schema doesn't exist."""
        with self._connect(spark) as connection:
            metadata = connection.getMetaData()
            schema = (
                self.schema.upper()
                if metadata.storesUpperCaseIdentifiers()
                else self.schema.lower()
            )
            if not metadata.getSchemas(None, schema).next():
                return None
            result_set = metadata.getTables(None, schema, "%", None)
            table_names = set()
            while result_set.next():
                table_names.add(result_set.getString("TABLE_NAME").lower())
            return table_names

    def execute(self, spark: SparkSession, statements: Iterable[str]) -> None:
        """Run the statements in one transaction."""
        with self._connect(spark) as connection, closing(
            connection.createStatement()
        ) as jdbc_statement:
            for statement in statements:
                jdbc_statement.execute(statement)
            connection.commit()

    def insert(self, table: str, df: DataFrame) -> None:
        """Append the rows in batches, using one transaction per task."""
        df = df.selectExpr(*COLUMN_TYPES[table])
        options = {
            "batchsize": str(ROWS_PER_BATCH),
            "numPartitions": str(self.connections),
        }
        if self.is_postgres:
            options["reWriteBatchedInserts"] = "true"
        for subset_df in (
            _split_by_null_strings(df) if self.url.startswith("jdbc:derby:") else [df]
        ):
            subset_df.write.jdbc(
                self.url,
                f"{self.schema}.{table}",
                "append",
                {**options, **self.properties},
            )

    def query(self, spark: SparkSession, sql: str) -> DataFrame:
        """Push a query down to the database and return the result as a DataFrame."""
        return spark.read.jdbc(
            self.url, f"({sql}) answer", properties=dict(self.properties)
        )

    @contextmanager
    def _connect(self, spark: SparkSession) -> Iterator:
        """Open a connection through Spark's JDBC connection factory. Uncommitted changes are rolled back on exit."""
        jvm_sql = spark._jvm.org.apache.spark.sql
        properties = spark._jvm.PythonUtils.toScalaMap(dict(self.properties))
        options = jvm_sql.execution.datasources.jdbc.JDBCOptions(
            self.url, self.schema, properties
        )
        with closing(
            jvm_sql.jdbc.JdbcDialects.get(self.url)
            .createConnectionFactory(options)
            .apply(-1)
        ) as connection:
            connection.setAutoCommit(False)
            try:
                yield connection
            finally:
                connection.rollback()


def create_embedded_database(
    spark: SparkSession, folder: str | None = None
) -> Database:
    """Create an in-process database using the Derby engine bundled with Spark. No network port is opened."""
    if not is_local_mode(spark):
        raise MissingInputError(
            f"Executors can't reach an embedded database; set {URL_SETTING} to a shared one."
        )
    if folder is None:
        folder = tempfile.mkdtemp(prefix="skymart-database-")
        atexit.register(shutil.rmtree, folder, ignore_errors=True)
    spark._jvm.System.setProperty("derby.stream.error.file", f"{folder}/derby.log")
    return Database(f"jdbc:derby:{folder}/warehouse;create=true", connections=4)


def get_configured_database(spark: SparkSession) -> Database:
    """Return the database at ``spark.skymart.jdbc.url``, falling back to an embedded database for local testing."""
    url = spark.conf.get(URL_SETTING, None)
    return Database(url) if url else create_embedded_database(spark)
