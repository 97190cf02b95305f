"""File operations that Spark has no API for, on any Hadoop-compatible filesystem."""

import os
from collections.abc import Callable, Iterator
from contextlib import closing, suppress
from uuid import uuid4

from pyspark.sql import DataFrame, Row, SparkSession


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists."""
    fs, path = _resolve_hadoop_path(spark, location)
    return fs.exists(path)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified URI of a location, without a trailing slash."""
    fs, path = _resolve_hadoop_path(spark, location)
    return fs.makeQualified(path).toString().rstrip("/")


def depth(spark: SparkSession, location: str) -> int:
    """Return the number of segments in a location's absolute path."""
    fs, path = _resolve_hadoop_path(spark, location)
    return fs.makeQualified(path).depth()


def iter_child_names(spark: SparkSession, directory: str) -> Iterator[str]:
    """Lazily yield the names of a directory's direct children, or nothing if it is missing."""
    fs, path = _resolve_hadoop_path(spark, directory)
    if fs.exists(path):
        children = fs.listStatusIterator(path)
        while children.hasNext():
            yield children.next().getPath().getName()


def touch(spark: SparkSession, location: str) -> None:
    """Create an empty marker file."""
    fs, path = _resolve_hadoop_path(spark, location)
    fs.createNewFile(path)


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small text file, returning an empty string if it is missing."""
    fs, path = _resolve_hadoop_path(spark, location)
    if not fs.exists(path):
        return ""
    with closing(fs.open(path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text(spark: SparkSession, location: str, text: str) -> None:
    """Write a small text file, overwriting any existing content."""
    fs, path = _resolve_hadoop_path(spark, location)
    with closing(fs.create(path)) as stream:
        stream.write(text.encode())


def create_local_partition_dirs(root: str, entries: DataFrame) -> None:
    """Create each ``location`` under a ``file:`` root in Spark tasks; no-op for other schemes.

    The catalog creates missing directories sequentially, and on a mounted disk Hadoop spawns a
    process for each. This is only an optimization, so failures are left for the catalog to handle.
    """
    if not root.startswith("file:"):
        return
    local_root = root.removeprefix("file:")

    def create_dir(entry: Row) -> None:
        with suppress(OSError, ValueError):
            os.makedirs(f"{local_root}/{entry.location}", 0o755, exist_ok=True)

    num_tasks = entries.sparkSession.sparkContext.defaultParallelism
    entries.select("location").repartition(num_tasks).foreach(create_dir)


def create_temp_dir(
    spark: SparkSession, parent: str, prefix: str, *, remove_on_exit: bool
) -> tuple[str, Callable[[], None]]:
    """Create a uniquely named directory and return its location and a cleanup callback.

    This is the library's only direct delete, so it can only remove directories it has created.
    """
    location = f"{parent.rstrip('/')}/{prefix}-{uuid4().hex}"
    fs, path = _resolve_hadoop_path(spark, location)
    fs.mkdirs(path)
    if remove_on_exit:
        fs.deleteOnExit(path)

    def cleanup() -> None:
        fs.delete(path, True)
        fs.cancelDeleteOnExit(path)

    return location, cleanup
