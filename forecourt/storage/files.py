"""File utilities for any Hadoop-compatible file system."""

import re
import uuid

from pyspark.sql import SparkSession


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of `path`, including its scheme, as it appears in file listings."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the direct children of `folder`, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def list_file_statuses(spark: SparkSession, path: str) -> list[tuple[str, int, int]]:
    """Return (path, size, modification time) for every file at or under `path`, including hidden files.

    The list is empty if `path` does not exist.
    """
    fs, hadoop_path = _resolve(spark, path)
    if not fs.exists(hadoop_path):
        return []
    pending, file_statuses = [hadoop_path], []
    while pending:
        for status in fs.listStatus(pending.pop()):
            if status.isDirectory():
                pending.append(status.getPath())
            else:
                file_statuses.append(
                    (
                        status.getPath().toString(),
                        status.getLen(),
                        status.getModificationTime(),
                    )
                )
    return sorted(file_statuses)


def size(spark: SparkSession, pattern: str) -> int:
    """Return the total size in bytes of all files at or under the paths matching a glob pattern."""
    fs, _ = _resolve(spark, pattern)
    return sum(
        fs.getContentSummary(status.getPath()).getLength()
        for status in _glob(spark, pattern)
    )


def as_pattern(path: str) -> str:
    """Escape glob metacharacters so that `path` is matched literally."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def list_hidden_files(spark: SparkSession, folder: str) -> list[str]:
    """List the files under `folder` whose relative path has a component starting with '_' or '.'.

    Globs one directory level at a time to avoid inspecting visible files individually.
    """
    hidden_paths = set()
    level_pattern = as_pattern(folder)
    while _glob(spark, f"{level_pattern}/*"):
        for status in _glob(spark, f"{level_pattern}/[_.]*"):
            hidden_paths.update(
                path
                for path, _, _ in list_file_statuses(spark, status.getPath().toString())
            )
        level_pattern += "/*"
    return sorted(hidden_paths)


def _glob(spark: SparkSession, pattern: str):
    fs, hadoop_path = _resolve(spark, pattern)
    return fs.globStatus(hadoop_path) or []


def copy(spark: SparkSession, path: str, target: str) -> None:
    """Copy a file to `target`, which must not already exist."""
    hadoop_conf = spark._jsc.hadoopConfiguration()
    source_and_target = *_resolve(spark, path), *_resolve(spark, target)
    spark._jvm.org.apache.hadoop.fs.FileUtil.copy(
        *source_and_target, False, False, hadoop_conf
    )


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text_atomically(
    spark: SparkSession, folder: str, name: str, text: str
) -> bool:
    """Create a small text file atomically. Return False if it already exists."""
    fs, hadoop_path = _resolve(spark, f"{folder}/{name}")
    _, temp_path = _resolve(spark, f"{folder}/_draft-{uuid.uuid4().hex}")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if not fs.exists(hadoop_path) and fs.rename(temp_path, hadoop_path):
        return True
    fs.delete(temp_path, False)
    return False


class ManagedFolders:
    """Tracks the uniquely named folders allocated in this run. The library never deletes any other folder."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._paths: set[str] = set()

    def new(self, parent: str, prefix: str) -> str:
        """Allocate and track a unique path under `parent`."""
        path = f"{parent}/{prefix}-{uuid.uuid4().hex}"
        self._paths.add(path)
        return path

    def remove_all_but(self, keep: set[str]) -> None:
        """Delete the folders allocated by `new`, except those in `keep`."""
        for path in self._paths - keep:
            fs, hadoop_path = _resolve(self._spark, path)
            fs.delete(hadoop_path, True)
            self._paths.remove(path)
