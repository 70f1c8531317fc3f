"""File and path utilities for any Hadoop file system that Spark is configured to use."""

from __future__ import annotations

from typing import NamedTuple

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class FileInfo(NamedTuple):
    """The path and size of a file or folder."""

    path: str
    size_bytes: int


def hadoop_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path or URI."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()), jvm_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified ``path``, including its scheme, so it resolves identically on every executor."""
    fs, jvm_path = hadoop_path(spark, path)
    return fs.makeQualified(jvm_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, jvm_path = hadoop_path(spark, path)
    return fs.exists(jvm_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a regular file."""
    fs, jvm_path = hadoop_path(spark, path)
    return fs.isFile(jvm_path)


def is_local(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is on a locally mounted file system."""
    return hadoop_path(spark, path)[0].getUri().getScheme() == "file"


def glob(spark: SparkSession, pattern: str) -> list[FileInfo]:
    """List the files and folders that match a glob pattern, sorted by path."""
    fs, jvm_path = hadoop_path(spark, pattern)
    statuses = fs.globStatus(jvm_path) or ()
    return sorted(
        FileInfo(status.getPath().toString(), status.getLen()) for status in statuses
    )


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, jvm_path = hadoop_path(spark, path)
    fs.mkdirs(jvm_path)


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or folder."""
    fs, jvm_path = hadoop_path(spark, path)
    if not fs.rename(jvm_path, hadoop_path(spark, new_path)[1]):
        raise OSError(f"Could not rename {path} to {new_path}")


def reserve_output_path(spark: SparkSession, folder: str, name: str) -> str:
    """Reserve and return ``<folder>/<name>`` for an output that is overwritten on each run.

    A sibling marker file records that this library owns the path. An existing path without a marker
    raises ``FileExistsError``, so a mistyped folder cannot cause data loss.
    """
    path = f"{folder}/{name}"
    marker_path = f"{folder}/_watchweir_{name}"
    if not exists(spark, marker_path):
        if exists(spark, path):
            raise FileExistsError(
                f"{path} exists and is not the output of an earlier run"
            )
        write_small_file(spark, marker_path, "")
    return path


def write_small_file(spark: SparkSession, path: str, text: str) -> FileInfo:
    """Write a short string, such as a table definition, to a UTF-8 file."""
    fs, jvm_path = hadoop_path(spark, path)
    content = text.encode()
    stream = fs.create(jvm_path)
    try:
        stream.write(content)
    finally:
        stream.close()
    return FileInfo(path, len(content))


def read_small_file(spark: SparkSession, path: str) -> str | None:
    """Read a file written by :func:`write_small_file`, or return ``None`` if it does not exist."""
    fs, jvm_path = hadoop_path(spark, path)
    if not fs.exists(jvm_path):
        return None
    stream = fs.open(jvm_path)
    try:
        return stream.readAllBytes().decode()
    finally:
        stream.close()
