"""Directory operations for any Hadoop-compatible file system (local, HDFS or an object store)."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_subfolders(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of the directories directly under ``path``, or an empty list if it doesn't exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName()
        for status in fs.listStatus(hadoop_path)
        if status.isDirectory()
    )


def files(spark: SparkSession, path: str) -> set[str]:
    """Return the names of the files directly under ``path``, or an empty set if it doesn't exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return set()
    return {
        status.getPath().getName()
        for status in fs.listStatus(hadoop_path)
        if status.isFile()
    }


def require_different_paths(
    spark: SparkSession, source_dir: str, output_dir: str
) -> None:
    """Raise ``ValueError`` if source and output are the same path, as Spark would delete the data before reading it."""
    qualified_source, qualified_output = (
        fs.makeQualified(path)
        for fs, path in (
            _get_filesystem_and_path(spark, source_dir),
            _get_filesystem_and_path(spark, output_dir),
        )
    )
    if qualified_source.equals(qualified_output):
        raise ValueError(
            f"The output must not be the folder that is read: {output_dir}."
        )


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.create(hadoop_path).close()


@contextmanager
def own_folder(spark: SparkSession, path: str) -> Iterator[None]:
    """Create a temporary directory for a ``with`` block and delete it if the block succeeds.

    Raises ``FileExistsError`` if the path already exists, so pre-existing data is never deleted.
    """
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    fs.mkdirs(hadoop_path)
    yield
    fs.delete(hadoop_path, True)
