"""Run the warehouse jobs and queries from the command line."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from skymart.errors import MissingInputError, SkymartError
from skymart.model import LOAD_WINDOW, RAW, STAGED, Period
from skymart.operators.csv_records import to_raw_flights
from skymart.plans import maintenance
from skymart.plans.compaction import TARGET_FILE_BYTES, compact_facts
from skymart.plans.etl import Workspace, run_etl
from skymart.plans.extract import extract
from skymart.plans.load import leftover_folders, load
from skymart.plans.publish import publish
from skymart.plans.transform import transform_folder
from skymart.queries.catalog import all_queries
from skymart.session import build_session
from skymart.sources.archives import download_archives, read_archive_folder
from skymart.sources.csv_folder import read_csv_lines
from skymart.sources.database import Database
from skymart.sources.scratch import checkpoint
from skymart.sources.tables import open_tables
from skymart.sources.views import register_views


def parse_period(text: str) -> Period:
    """``2024-01-01..2024-03-31``"""
    first, last = text.split("..")
    return Period(date.fromisoformat(first), date.fromisoformat(last))


def parse_month(text: str) -> date:
    """``2024-01``"""
    return date.fromisoformat(f"{text}-01")


def parse_selection(text: str) -> list[tuple[int, int]]:
    """``2023-07,2023-08``; an empty text selects all months."""
    return [
        (month.year, month.month)
        for month in map(parse_month, filter(None, text.split(",")))
    ]


# How a query's parameter is read from text, by its annotation.
PARSERS: dict[str, Callable[[str], object]] = {
    "int": int,
    "int | None": int,
    "float": float,
    "str | None": str,
    "date": date.fromisoformat,
    "Period": parse_period,
    "Selection": parse_selection,
}


def parse_query_arguments(
    query: Callable, settings: Sequence[str]
) -> dict[str, object]:
    """The keyword arguments that ``NAME=VALUE`` texts stand for."""
    parameters = inspect.signature(query).parameters.values()
    known = {
        p.name: PARSERS[p.annotation]
        for p in parameters
        if p.default is not p.empty and p.annotation in PARSERS
    }
    arguments = {}
    for name, _, value in (setting.partition("=") for setting in settings):
        if name not in known:
            raise SkymartError(
                f"{query.__name__} has no parameter {name}; it takes {', '.join(known) or 'none'}."
            )
        try:
            arguments[name] = known[name](value)
        except ValueError as error:
            raise SkymartError(f"{value!r} is no value for {name}: {error}") from error
    return arguments


def _download(workspace: Workspace, options: argparse.Namespace) -> DataFrame:
    """Fetch the monthly archives that the workspace lacks."""
    fetched = download_archives(
        workspace.spark, options.url_template, options.window, workspace.archive_folder
    )
    return checkpoint(fetched).orderBy("anio", "mes")


def _extract(workspace: Workspace, _: argparse.Namespace) -> object:
    """Unpack the archives into CSV files."""
    archives = read_archive_folder(workspace.spark, workspace.archive_folder)
    return extract(archives, workspace.csv_folder, workspace.extraction())


def _transform(workspace: Workspace, _: argparse.Namespace) -> object:
    """Turn the CSV files into staged dimensions and facts."""
    return transform_folder(
        workspace.csv_folder, workspace.staging(), workspace.manifest()
    )


def _load(workspace: Workspace, options: argparse.Namespace) -> object:
    """Rebuild the warehouse from the staged tables, or go on with a load that stopped."""
    return load(
        workspace.staging(), workspace.warehouse(), options.window, steps=options.steps
    )


def _etl(workspace: Workspace, options: argparse.Namespace) -> object:
    """Extract, transform and load in one go."""
    return run_etl(
        read_archive_folder(workspace.spark, workspace.archive_folder),
        workspace,
        options.window,
    )


def _reload(workspace: Workspace, options: argparse.Namespace) -> object:
    """Replace one month of the warehouse with staged flights that carry the warehouse's keys."""
    staging = open_tables(workspace.spark, options.data_dir)
    warehouse = workspace.warehouse()
    maintenance.require_same_keys(staging, warehouse)
    return maintenance.reload_month(staging.read(STAGED), warehouse, options.month)


def _append(workspace: Workspace, options: argparse.Namespace) -> object:
    """Add the flights of all files that the warehouse doesn't have yet."""
    tables = open_tables(workspace.spark, options.data_dir)
    raw = (
        tables.read(RAW)
        if tables.has(RAW)
        else to_raw_flights(read_csv_lines(workspace.spark, options.data_dir))
    )
    if raw.isEmpty():
        raise MissingInputError(f"There are no flights in {options.data_dir}.")
    return maintenance.append_delivery(raw, workspace.warehouse(), options.window)


def _retry(workspace: Workspace, options: argparse.Namespace) -> object:
    """Add the quarantined flights of earlier deliveries that the warehouse now takes."""
    return maintenance.retry_quarantined(workspace.warehouse(), options.window)


def _compact(workspace: Workspace, options: argparse.Namespace) -> str:
    """Merge the small files that appends have left in the warehouse's months."""
    return f"{len(compact_facts(workspace.warehouse(), options.target_mib << 20))} months rewritten"


def _publish(workspace: Workspace, options: argparse.Namespace) -> DataFrame:
    """Copy the warehouse into a database, with keys and indexes."""
    database = Database(
        options.jdbc_url, schema=options.schema, connections=options.connections
    )
    return publish(
        workspace.warehouse(), database, options.window, replace=options.replace
    ).orderBy("object_name")


def _sql(workspace: Workspace, options: argparse.Namespace) -> DataFrame:
    """Run a SQL query on the warehouse's tables."""
    register_views(workspace.warehouse())
    try:
        return workspace.spark.sql(options.statement)
    except AnalysisException as error:
        raise SkymartError(str(error).strip().splitlines()[0]) from error


def _superseded(workspace: Workspace, _: argparse.Namespace) -> str:
    """List the data folders that no table uses any more. Nothing is deleted."""
    stores = (workspace.extraction(), workspace.staging(), workspace.warehouse())
    unused = [folder for store in stores for folder in store.superseded_folders()]
    return "\n".join([*unused, *leftover_folders(workspace.warehouse())])


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="skymart", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master; leave out under spark-submit"
    )
    parser.add_argument(
        "--rows", type=int, default=50, help="how many rows of a result to show"
    )
    commands = parser.add_subparsers(dest="command", required=True)

    def job(run: Callable, windowed: bool = True) -> argparse.ArgumentParser:
        command = commands.add_parser(
            run.__name__.lstrip("_"), help=run.__doc__, description=run.__doc__
        )
        command.add_argument(
            "workspace", help="the folder under which each stage keeps its output"
        )
        if windowed:
            command.add_argument(
                "--window",
                type=parse_period,
                default=LOAD_WINDOW,
                metavar="FIRST..LAST",
            )
        command.set_defaults(job=run)
        return command

    job(_download).add_argument(
        "url_template",
        help="where the archives are, with the fields {year} and {month}",
    )
    job(_extract, windowed=False)
    job(_transform, windowed=False)
    job(_load).add_argument(
        "--steps", type=int, help="in how many restartable steps to write the months"
    )
    job(_etl)
    reloading = job(_reload, windowed=False)
    reloading.add_argument("data_dir", help=f"the folder that holds {STAGED}")
    reloading.add_argument("month", type=parse_month, metavar="YYYY-MM")
    job(_append).add_argument(
        "data_dir", help=f"a folder of CSV files, or one that holds {RAW}"
    )
    job(_retry)
    job(_compact, windowed=False).add_argument(
        "--target-mib", type=int, default=TARGET_FILE_BYTES >> 20
    )
    publishing = job(_publish)
    publishing.add_argument("jdbc_url")
    publishing.add_argument("--schema", default=Database.schema)
    publishing.add_argument("--connections", type=int, default=Database.connections)
    publishing.add_argument(
        "--replace",
        action="store_true",
        help="drop the tables of an earlier publication",
    )
    job(_superseded, windowed=False)

    commands.add_parser("list", help="List the ready-made queries.")
    querying = commands.add_parser("query", help="Run a ready-made query.")
    querying.add_argument("name", choices=all_queries(), metavar="name")
    querying.add_argument(
        "data_dir", help="a folder of tables, or a published warehouse"
    )
    querying.add_argument(
        "settings", nargs="*", metavar="NAME=VALUE", help="the query's own parameters"
    )
    asking = job(_sql, windowed=False)
    asking.add_argument("statement")
    for command in (querying, asking):
        command.add_argument(
            "--save",
            metavar="FOLDER",
            help="write the whole result to a new folder as Parquet",
        )
        command.add_argument(
            "--explain", action="store_true", help="show the plan instead of the result"
        )
    return parser


def run(spark: SparkSession, options: argparse.Namespace) -> None:
    if options.command == "query":
        query = all_queries()[options.name]
        result = query(
            spark, options.data_dir, **parse_query_arguments(query, options.settings)
        )
    else:
        result = options.job(Workspace(spark, options.workspace), options)

    if not isinstance(result, DataFrame):
        print(result)
    elif getattr(options, "explain", False):
        result.explain("formatted")
    elif getattr(options, "save", None):
        result.write.parquet(options.save)
    else:
        result.show(options.rows, truncate=False)


def main(arguments: Sequence[str] | None = None) -> int:
    options = build_parser().parse_args(arguments)
    if options.command == "list":
        for name, query in all_queries().items():
            print(f"{name:38} {query.__doc__.splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("skymart").setLevel(logging.INFO)
    try:
        run(build_session(options.master), options)
    except SkymartError as error:
        print(f"skymart: {error}", file=sys.stderr)
        return 1
    return 0
