"""Helpers for listing paths and accessing small metadata files on Hadoop file systems."""

import re

from pyspark.sql import SparkSession


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _glob_status(spark: SparkSession, folder: str, pattern: str):
    escaped_folder = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", folder)
    fs, hadoop_path = _resolve_path(spark, f"{escaped_folder}/{pattern}")
    return fs.globStatus(hadoop_path) or ()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths under ``folder`` that match a glob pattern."""
    return sorted(
        status.getPath().toString() for status in _glob_status(spark, folder, pattern)
    )


def count(spark: SparkSession, folder: str, pattern: str) -> int:
    """Count the paths that :func:`glob_paths` would return."""
    return len(_glob_status(spark, folder, pattern))


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _resolve_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        content = spark._jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
    finally:
        stream.close()
    return bytes(content).decode("utf-8-sig")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file, overwriting any existing file."""
    write_bytes(spark, path, text.encode())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small binary file, overwriting any existing file."""
    fs, hadoop_path = _resolve_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


class ManagedFolder:
    """Creates and owns a new folder. Existing paths are rejected, so they can't be deleted."""

    def __init__(self, spark: SparkSession, parent: str, name: str):
        self._spark = spark
        self.path = f"{parent}/{name}"
        self._filesystem, self._location = _resolve_path(spark, self.path)
        if self._filesystem.exists(self._location):
            raise FileExistsError(self.path)
        self._filesystem.mkdirs(self._location)

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._filesystem.delete(self._location, True)
        self._filesystem.cancelDeleteOnExit(self._location)

    def remove_matching(self, pattern: str) -> None:
        """Delete the files and subfolders that match a glob pattern."""
        for status in _glob_status(self._spark, self.path, pattern):
            self._filesystem.delete(status.getPath(), True)

    def remove_at_exit(self) -> None:
        """Mark the folder for deletion when the Spark application exits."""
        self._filesystem.deleteOnExit(self._location)
