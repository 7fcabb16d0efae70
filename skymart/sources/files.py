"""File utilities built on the Hadoop FileSystem API, so they work with any storage Spark can access."""

from __future__ import annotations

import os
import uuid
from contextlib import closing, suppress
from typing import NamedTuple

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader

# The name of a row's source file. Spark returns it URL-encoded.
FILE_NAME = "url_decode(replace(_metadata.file_name, '+', '%2B'))"
# The URI that Python tasks use to open the source file with ``pyarrow.fs``.
FILE_URI = "regexp_replace(_metadata.file_path, '^s3a:', 's3:')"


class FileStats(NamedTuple):
    files: int
    size: int


def resolve_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path string."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path, including its scheme, so it resolves the same way on every node."""
    filesystem, hadoop_path = resolve_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def to_pyarrow_uri(spark: SparkSession, path: str) -> str:
    """Convert a path to a URI that Python tasks can open with ``pyarrow.fs``."""
    filesystem, hadoop_path = resolve_path(spark, path)
    return (
        filesystem.makeQualified(hadoop_path)
        .toUri()
        .toASCIIString()
        .replace("s3a://", "s3://", 1)
    )


def exists(spark: SparkSession, path: str) -> bool:
    filesystem, hadoop_path = resolve_path(spark, path)
    return filesystem.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    filesystem, hadoop_path = resolve_path(spark, path)
    return filesystem.isFile(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's direct children, or an empty list if it doesn't exist."""
    filesystem, hadoop_path = resolve_path(spark, folder)
    if not filesystem.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in filesystem.listStatus(hadoop_path)
    )


def last_glob_match(spark: SparkSession, pattern: str) -> str | None:
    """Return the name of the last glob match in sort order, without fetching the others from the JVM."""
    filesystem, hadoop_path = resolve_path(spark, pattern)
    matches = filesystem.globStatus(hadoop_path)
    return matches[-1].getPath().getName() if matches else None


def get_file_stats(spark: SparkSession, path: str) -> FileStats:
    """Return a folder's file count and total size in bytes."""
    filesystem, hadoop_path = resolve_path(spark, path)
    summary = filesystem.getContentSummary(hadoop_path)
    return FileStats(summary.getFileCount(), summary.getLength())


def stream_reader(
    spark: SparkSession, schema: str, files_per_batch: int | None
) -> DataStreamReader:
    reader = spark.readStream.schema(schema)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def get_file_fingerprint(spark: SparkSession, path: str) -> str:
    """Return the size and modification time of a file or folder as a fingerprint for change detection."""
    filesystem, hadoop_path = resolve_path(spark, path)
    return f"{filesystem.getContentSummary(hadoop_path).getLength()}@{filesystem.getFileStatus(hadoop_path).getModificationTime()}"


def read_text(spark: SparkSession, path: str) -> str:
    filesystem, hadoop_path = resolve_path(spark, path)
    with closing(filesystem.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def create_folder(spark: SparkSession, path: str) -> None:
    filesystem, hadoop_path = resolve_path(spark, path)
    filesystem.mkdirs(hadoop_path)


def create_text(spark: SparkSession, path: str, text: str) -> None:
    create_file_atomically(spark, path, text.encode())


def create_file_atomically(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file atomically. Raises ``FileExistsError`` if the path already exists.

    On HDFS and on mounted file systems with hard links, exactly one concurrent writer succeeds. Object stores
    implement rename as a copy, so they don't provide this guarantee.
    """
    filesystem, hadoop_path = resolve_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.part")
    with closing(filesystem.create(temp_path, False)) as stream:
        stream.write(content)
    try:
        if not _rename_if_absent(filesystem, temp_path, hadoop_path):
            raise FileExistsError(path)
    finally:
        filesystem.delete(temp_path, False)


def _rename_if_absent(filesystem, source, target) -> bool:
    """Rename a file unless the target exists. Local files try a hard link first, because a local rename overwrites."""
    if filesystem.getUri().getScheme() == "file":
        with suppress(OSError):
            os.link(
                *(
                    filesystem.makeQualified(path).toUri().getPath()
                    for path in (source, target)
                )
            )
            return True
    return not filesystem.exists(target) and filesystem.rename(source, target)
