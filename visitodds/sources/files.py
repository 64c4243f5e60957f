"""Small-file I/O and directory listings on any Hadoop-compatible file system (HDFS, S3, local, ...)."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system's scheme and host."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_child_names(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of a directory's direct children, or an empty list if it doesn't exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def iter_file_names(spark: SparkSession, path: str) -> Iterator[str]:
    """Lazily yield the names of all files at or under a path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    file_statuses = fs.listFiles(hadoop_path, True)
    while file_statuses.hasNext():
        yield file_statuses.next().getPath().getName()


def size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files at or under a path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def make_temporary_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a uniquely named directory that is deleted when the application exits."""
    temp_dir = f"{parent}/{prefix}-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, temp_dir)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return temp_dir


@contextmanager
def temporary_folder(spark: SparkSession, parent: str, prefix: str) -> Iterator[str]:
    """Create a uniquely named directory that is deleted when the context exits."""
    temp_dir = make_temporary_folder(spark, parent, prefix)
    try:
        yield temp_dir
    finally:
        fs, hadoop_path = _get_fs_and_path(spark, temp_dir)
        fs.delete(hadoop_path, True)
        fs.cancelDeleteOnExit(hadoop_path)


def read_json(spark: SparkSession, path: str) -> Any:
    """Parse a UTF-8 JSON file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write bytes to a file, overwriting it if it exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(bytearray(content))
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    """Write a UTF-8 JSON file, overwriting it if it exists."""
    write_bytes(spark, path, json.dumps(document, ensure_ascii=False).encode())


def rename(spark: SparkSession, path: str, new_path: str) -> bool:
    """Rename a file. Return False without overwriting if the destination already exists."""
    fs, destination = _get_fs_and_path(spark, new_path)
    return not fs.exists(destination) and fs.rename(
        _get_fs_and_path(spark, path)[1], destination
    )


def publish_json(spark: SparkSession, path: str, document: Any) -> bool:
    """Atomically create a JSON file by renaming a temporary file. Return False if the path already exists."""
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    write_json(spark, temp_path, document)
    return rename(spark, temp_path, path)
