"""File utilities built on the Hadoop FileSystem API, so they support any path that Spark can read."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from py4j.java_gateway import JavaObject, is_instance_of
from pyspark.sql import SparkSession


class DirectoryEntry(NamedTuple):
    """A file or subdirectory. `uri_name` is its name, URI-encoded as in Spark's `_metadata` paths."""

    name: str
    uri_name: str
    modified_millis: int
    is_file: bool


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def escape_glob(path: str) -> str:
    """Escape the characters that Spark's readers would interpret as a glob pattern."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def uri_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path without scheme or host, URI-encoded as in Spark's `_metadata` paths."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().getRawPath()


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getFileStatus(hadoop_path).isDirectory()


def total_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a directory and its parents if they don't exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)


def list_entries(spark: SparkSession, folder: str) -> list[DirectoryEntry]:
    """List the files and subdirectories of a directory, non-recursively."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    entries = []
    for status in fs.listStatus(hadoop_path):
        path = status.getPath()
        uri_name = path.toUri().getRawPath().rpartition("/")[2]
        entries.append(
            DirectoryEntry(
                path.getName(), uri_name, status.getModificationTime(), status.isFile()
            )
        )
    return entries


def matching_names(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the names in a directory that match a glob pattern, or an empty list if the directory is missing."""
    return [status.getPath().getName() for status in _glob(spark, folder, pattern)]


def last_matching_name(spark: SparkSession, folder: str, pattern: str) -> str | None:
    """Return the lexicographically last matching name, if any, without fetching the others from the JVM."""
    matches = _glob(spark, folder, pattern)
    return matches[-1].getPath().getName() if matches else None


def _glob(spark: SparkSession, folder: str, pattern: str) -> list[JavaObject]:
    fs, hadoop_path = _resolve_hadoop_path(spark, f"{escape_glob(folder)}/{pattern}")
    return fs.globStatus(hadoop_path) or []


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


@contextmanager
def open_lines(spark: SparkSession, path: str) -> Iterator[Iterator[str]]:
    """Yield a lazy line iterator for inspecting the start of a file. Unlike a Spark scan, it accepts any file name."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if is_instance_of(
        spark.sparkContext._gateway, fs, "org.apache.hadoop.fs.ChecksumFileSystem"
    ):
        # ChecksumFileSystem cannot build the checksum path for a file name that contains a colon.
        fs = fs.getRawFileSystem()
    stream = fs.open(hadoop_path)
    java_io = spark._jvm.java.io
    try:
        yield iter(
            java_io.BufferedReader(java_io.InputStreamReader(stream, "UTF-8")).readLine,
            None,
        )
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a new UTF-8 file, failing if it already exists."""
    write_bytes(spark, path, text.encode())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a new small binary file, failing if it already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def publish(spark: SparkSession, draft: str, path: str) -> None:
    """Rename a staged file to its final path, which must not already exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if fs.exists(hadoop_path) or not fs.rename(
        _resolve_hadoop_path(spark, draft)[1], hadoop_path
    ):
        raise FileExistsError(path)
