"""End-to-end ETL pipeline, from downloaded archives to a verified warehouse."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from skymart.model import LOAD_WINDOW, Period
from skymart.plans.extract import MANIFEST, ExtractReport, extract
from skymart.plans.load import LoadReport, load
from skymart.plans.transform import TransformReport, transform_folder
from skymart.sources.store import TableStore


@dataclass(frozen=True)
class Workspace:
    """Output locations for each stage under one root folder, so that stages can also run independently."""

    spark: SparkSession
    root: str

    @property
    def archive_folder(self) -> str:
        return f"{self.root}/archives"

    @property
    def csv_folder(self) -> str:
        return f"{self.root}/csv"

    def extraction(self) -> TableStore:
        return TableStore(self.spark, f"{self.root}/extraction")

    def manifest(self) -> DataFrame | None:
        """Return the file manifest of the last extraction, or None if the CSV files came from elsewhere."""
        metadata_store = self.extraction()
        return metadata_store.read(MANIFEST) if metadata_store.has(MANIFEST) else None

    def staging(self) -> TableStore:
        return TableStore(self.spark, f"{self.root}/staging")

    def warehouse(self) -> TableStore:
        return TableStore(self.spark, f"{self.root}/warehouse")


def run_etl(
    archives: DataFrame,
    workspace: Workspace,
    window: Period = LOAD_WINDOW,
    *,
    allow_empty: bool = False,
) -> tuple[ExtractReport, TransformReport, LoadReport]:
    """Extract, transform and load. A run without CSV files leaves the warehouse unchanged unless ``allow_empty`` is set."""
    return (
        extract(archives, workspace.csv_folder, workspace.extraction()),
        transform_folder(
            workspace.csv_folder,
            workspace.staging(),
            workspace.manifest(),
            allow_empty=allow_empty,
        ),
        load(workspace.staging(), workspace.warehouse(), window),
    )
