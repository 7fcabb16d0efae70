"""A versioned store of Parquet tables that follows the write-audit-publish pattern.

Every write goes to a new folder, and a numbered JSON release manifest lists the folders that make up each table::

    ROOT/fact_vuelo/write=w3f2a.../flight_month=2023-01-01/part-....parquet
    ROOT/_releases/00000007.json

Readers see only the latest release. A failed job therefore has no visible effect, a table can be rewritten from its
own contents, and facts are published atomically with their dimension rows and ledger entry. Nothing is deleted;
``superseded_folders`` lists the folders that a retention job can remove.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from skymart.errors import ConcurrentWriteError, MissingInputError
from skymart.model import MONTH_COLUMN
from skymart.sources import files

RELEASES = "_releases"
DRAFTS = "_drafts"


def month_of_folder(folder: str) -> date:
    return date.fromisoformat(folder.rpartition("=")[2])


class TableStore:
    """A snapshot of a store's latest release, plus any unpublished changes made through this instance.

    ``notes`` holds metadata that must be committed atomically with the tables, such as the last assigned key.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = files.qualify_path(spark, root)
        self.release, manifest = self._latest(RELEASES)
        self._tables: dict[str, dict] = manifest["tables"]
        self.notes: dict = manifest["notes"]

    def has(self, table: str) -> bool:
        return table in self._tables

    def read(self, table: str, folders: Iterable[str] | None = None) -> DataFrame:
        """Read a table, optionally restricted to the given ``folders``."""
        columns = self._columns(table)
        paths = [
            self.path(table, folder)
            for folder in (self.folders(table) if folders is None else folders)
        ]
        reader = self.spark.read.schema(
            ", ".join(f"{name} {dtype}" for name, dtype in columns.items())
        )
        return (
            reader.option("basePath", f"{self.root}/{table}")
            .parquet(*paths)
            .selectExpr(*columns)
        )

    def stream(self, table: str, files_per_batch: int | None = None) -> DataFrame:
        """Stream the table's files in this release. Restarting on a later release picks up newly added files."""
        schema = ", ".join(
            f"{name} {dtype}"
            for name, dtype in self._columns(table).items()
            if name != MONTH_COLUMN
        )
        pattern = self.path(table, f"{{{','.join(self.folders(table))}}}")
        return files.stream_reader(self.spark, schema, files_per_batch).parquet(
            f"{pattern}/part-*"
        )

    def path(self, table: str, folder: str) -> str:
        return f"{self.root}/{table}/{folder}"

    def folders(self, table: str, months: Iterable[date] | None = None) -> list[str]:
        """Return the table's current data folders relative to ``ROOT/table``, optionally filtered by month."""
        folders = self._tables[table]["folders"] if self.has(table) else []
        month_filter = None if months is None else set(months)
        return [
            folder
            for folder in folders
            if month_filter is None or month_of_folder(folder) in month_filter
        ]

    def months(self, table: str) -> list[date]:
        """Return the sorted partition values of a table partitioned by month."""
        return sorted(set(map(month_of_folder, self.folders(table))))

    def fingerprint(self, table: str) -> str:
        """Return a fingerprint that changes whenever the table changes."""
        return " ".join(self.folders(table))

    def replace(self, table: str, df: DataFrame, *, monthly: bool = False) -> None:
        self._write(table, df, monthly, kept=[])

    def append(self, table: str, df: DataFrame, *, monthly: bool = False) -> None:
        self._write(table, df, monthly, kept=self.folders(table))

    def replace_months(self, table: str, df: DataFrame, months: Iterable[date]) -> None:
        """Overwrite the given month partitions, even those with no rows in ``df``. Other months keep their files."""
        self.replace_folders(table, df, self.folders(table, months))

    def replace_folders(
        self, table: str, df: DataFrame, folders: Iterable[str], *, monthly: bool = True
    ) -> list[str]:
        """Replace the given folders of a table with ``df`` and return the new folders."""
        replaced = set(folders)
        return self._write(
            table,
            df,
            monthly,
            [folder for folder in self.folders(table) if folder not in replaced],
        )

    @contextmanager
    def replacing_files(self, name: str) -> Iterator[str]:
        """Yield a new folder path for files of any format. On success, it replaces the files stored under ``name``."""
        write_folder = f"write=w{uuid.uuid4().hex}"
        yield self.path(name, write_folder)
        self._tables[name] = {"columns": {}, "folders": [write_folder]}

    def start_over(self) -> None:
        """Exclude all current tables and notes from the next release."""
        self._tables, self.notes = {}, {}

    def publish(self) -> None:
        """Atomically publish all pending changes as a new release."""
        self._save(RELEASES, self.release + 1)
        self.release += 1

    def save_draft(self) -> None:
        """Save unpublished changes so that a restarted job can resume. Drafts are not visible to readers."""
        self._save(self._draft_folder, self._latest(self._draft_folder)[0] + 1)

    def resume_draft(self) -> bool:
        """Restore the last draft saved since the latest release, and return whether one was found."""
        version, manifest = self._latest(self._draft_folder)
        if version:
            self._tables, self.notes = manifest["tables"], manifest["notes"]
        return version > 0

    def superseded_folders(self) -> list[str]:
        """Return the data folders that no table references. Call only while no job is writing or waiting to resume."""
        unused = []
        for table in set(files.list_names(self.spark, self.root)) - {RELEASES, DRAFTS}:
            used = set(self.folders(table))
            used_writes = {folder.split("/")[0] for folder in used}
            for name in files.list_names(self.spark, f"{self.root}/{table}"):
                if name.startswith("write="):
                    folders = (
                        self._month_folders(table, name)
                        if name in used_writes
                        else [name]
                    )
                    unused += [
                        f"{self.root}/{table}/{folder}"
                        for folder in folders
                        if folder not in used
                    ]
        return sorted(unused)

    @property
    def _draft_folder(self) -> str:
        return f"{DRAFTS}/{self.release + 1:08d}"

    def _columns(self, table: str) -> dict[str, str]:
        if not self.has(table):
            raise MissingInputError(f"There is no table {table} in {self.root}.")
        return self._tables[table]["columns"]

    def _write(
        self, table: str, df: DataFrame, monthly: bool, kept: list[str]
    ) -> list[str]:
        write_folder = f"write=w{uuid.uuid4().hex}"
        df.write.parquet(
            f"{self.root}/{table}/{write_folder}",
            partitionBy=MONTH_COLUMN if monthly else None,
        )
        new_folders = (
            self._month_folders(table, write_folder) if monthly else [write_folder]
        )
        self._tables[table] = {
            "columns": dict(df.dtypes),
            "folders": kept + new_folders,
        }
        return new_folders

    def _month_folders(self, table: str, write_folder: str) -> list[str]:
        names = files.list_names(self.spark, f"{self.root}/{table}/{write_folder}")
        return [
            f"{write_folder}/{name}"
            for name in names
            if name.startswith(f"{MONTH_COLUMN}=")
        ]

    def _latest(self, folder: str) -> tuple[int, dict]:
        name = files.last_glob_match(self.spark, f"{self.root}/{folder}/*.json")
        if name is None:
            return 0, {"tables": {}, "notes": {}}
        return int(name.removesuffix(".json")), json.loads(
            files.read_text(self.spark, f"{self.root}/{folder}/{name}")
        )

    def _save(self, folder: str, version: int) -> None:
        manifest_json = json.dumps({"tables": self._tables, "notes": self.notes})
        try:
            files.create_text(
                self.spark, f"{self.root}/{folder}/{version:08d}.json", manifest_json
            )
        except FileExistsError as exc:
            raise ConcurrentWriteError(
                f"Another job changed {self.root} meanwhile; run this one again."
            ) from exc
