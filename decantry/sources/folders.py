"""File utilities for any Hadoop-compatible file system.

These never delete or overwrite data. Superseded files remain until a retention policy removes them.
"""

from __future__ import annotations

import re

from pyspark.sql import SparkSession

_NUMBERED_ENTRY_PATTERN = re.compile(r"[0-9]{9}(-.+)?")


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).isFile()


def size_in_bytes(spark: SparkSession, folder: str) -> int:
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def get_file_version(spark: SparkSession, path: str) -> str:
    """Return a version string based on the file's modification time and size."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    status = fs.getFileStatus(hadoop_path)
    return f"{status.getModificationTime()}-{status.getLen()}"


def create_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, path: str, new_path: str) -> None:
    """Move a file or directory. Fail if the destination already exists."""
    (fs, src), (_, dst) = _get_filesystem_and_path(
        spark, path
    ), _get_filesystem_and_path(spark, new_path)
    fs.mkdirs(dst.getParent())
    if fs.exists(dst) or not fs.rename(src, dst):
        raise OSError(f"{path} cannot be moved to {new_path}")


def create_file(spark: SparkSession, path: str, content: str | bytes = "") -> None:
    """Write a small file, encoding text as UTF-8. Fail if the file already exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content.encode() if isinstance(content, str) else content)
    finally:
        stream.close()


def list_numbered_entries(spark: SparkSession, folder: str) -> list[str]:
    """List the entry names in ``folder`` that start with a sequence number, oldest first."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (entry.getPath().getName() for entry in fs.listStatus(hadoop_path))
    return sorted(filter(_NUMBERED_ENTRY_PATTERN.fullmatch, names))


def next_entry_path(spark: SparkSession, folder: str) -> str:
    """Return the path for the next sequence number in ``folder``."""
    entries = list_numbered_entries(spark, folder)
    last_seq = int(entries[-1].partition("-")[0]) if entries else 0
    return f"{folder}/{last_seq + 1:09d}"
