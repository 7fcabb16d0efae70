"""Helpers for running vectorized Arrow functions on full texts in Spark tasks, in size-bounded chunks."""

from __future__ import annotations

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skymart.sources import files, scratch

# Column values by name, as numpy arrays, Arrow arrays or lists.
Columns = Mapping[str, Any]

CHUNK_BYTES = 1 << 20
# Per-row overhead added to the text size, which also bounds the row count of a chunk of very short texts.
ROW_BYTES = 256
# Keep Arrow batches small, because a task holds several off-heap copies of each one.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 6 << 20
LIBRARY_ARCHIVE = "skymart-library.zip"


def ship_library(spark: SparkSession) -> None:
    """Make this package importable on Python workers even if it isn't installed there. Runs once per application."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parents[1]
    if not package_dir.is_dir() or any(
        name.endswith(LIBRARY_ARCHIVE) for name in sc.listFiles
    ):
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    path = files.qualify_path(
        spark, f"{scratch.new_scratch_path(spark, 'library')}/{LIBRARY_ARCHIVE}"
    )
    files.create_file_atomically(spark, path, buffer.getvalue())
    sc.addPyFile(path)


def split_into_chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> list[slice]:
    """Split a text column into contiguous slices of about ``chunk_bytes``. Individual texts are never split."""
    end_offsets = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + ROW_BYTES
    )
    boundaries = np.flatnonzero(np.diff(end_offsets // chunk_bytes)) + 1
    return [
        slice(start, stop)
        for start, stop in pairwise([0, *boundaries.tolist(), len(texts)])
        if start < stop
    ]


def iter_chunks(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    return (
        batch[chunk] for batch in batches for chunk in split_into_chunks(batch[column])
    )


def make_temp_column_name() -> str:
    """Return a temporary column name that won't collide with any input column."""
    return f"_{uuid.uuid4().hex}"


def annotate(
    df: DataFrame,
    func: Callable[..., Columns],
    schema: str,
    *inputs: Column | str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``func`` to chunks of ``inputs``. The first input must be the text.

    Only the input columns are serialized to Python; all other columns stay in the JVM.
    """
    arrow_schema = _prepare_arrow_udf(df, schema)

    def compute_chunks(*columns: pa.Array) -> pa.Array:
        results = [
            func(*(column[chunk] for column in columns))
            for chunk in split_into_chunks(columns[0], chunk_bytes)
        ]
        structs = [
            _to_record_batch(result, arrow_schema).to_struct_array()
            for result in results
        ]
        return pa.chunked_array(structs, pa.struct(arrow_schema)).combine_chunks()

    # Mark the UDF nondeterministic so the optimizer doesn't re-evaluate it for every filter on its result.
    udf = arrow_udf(compute_chunks, StructType.fromDDL(schema)).asNondeterministic()
    result_col = make_temp_column_name()
    new_columns = {name: col(result_col)[name] for name in arrow_schema.names}
    return (
        df.withColumn(result_col, udf(*inputs))
        .withColumns(new_columns)
        .drop(result_col)
    )


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition's Arrow batches, producing any number of rows."""
    arrow_schema = _prepare_arrow_udf(df, schema)
    return df.mapInArrow(
        lambda batches: (
            _to_record_batch(columns, arrow_schema) for columns in func(batches)
        ),
        schema,
    )


def map_groups(
    df: DataFrame, keys: Iterable[str], func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to each group, producing any number of rows. The caller must bound the group size."""
    arrow_schema = _prepare_arrow_udf(df, schema)
    return df.groupBy(*keys).applyInArrow(
        lambda group: pa.table(_to_record_batch(func(group), arrow_schema)), schema
    )


def _prepare_arrow_udf(df: DataFrame, schema: str) -> pa.Schema:
    ship_library(df.sparkSession)
    if df.sparkSession.conf.get(BATCH_SETTING, None) is None:
        df.sparkSession.conf.set(BATCH_SETTING, BATCH_BYTES)
    return to_arrow_schema(StructType.fromDDL(schema))


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    def to_arrow_array(values: Any, data_type: pa.DataType) -> pa.Array:
        return (
            values.cast(data_type)
            if isinstance(values, pa.Array)
            else pa.array(values, data_type)
        )

    return pa.record_batch(
        [to_arrow_array(columns[field.name], field.type) for field in schema],
        schema=schema,
    )
