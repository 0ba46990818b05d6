"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from playmart.session import scratch_folder


def _resolve(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _glob(spark: SparkSession, folder: str, pattern: str):
    fs, hadoop_path = _resolve(spark, f"{escape_glob(folder)}/{pattern}")
    return fs.globStatus(hadoop_path) or ()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve(spark, path)
    return fs.isDirectory(hadoop_path)


def find(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted, qualified paths under ``folder`` that match a glob ``pattern``."""
    return [status.getPath().toString() for status in _glob(spark, folder, pattern)]


def find_last(spark: SparkSession, folder: str, pattern: str) -> str | None:
    """Return the last path :func:`find` would list, without fetching the others from the JVM."""
    statuses = _glob(spark, folder, pattern)
    return statuses[-1].getPath().toString() if statuses else None


class Size(NamedTuple):
    files: int
    bytes: int


def size(spark: SparkSession, folder: str) -> Size:
    """Return the recursive file count (excluding top-level marker files) and total bytes."""
    fs, hadoop_path = _resolve(spark, folder)
    summary = fs.getContentSummary(hadoop_path)
    return Size(
        summary.getFileCount() - len(_glob(spark, folder, "_*")), summary.getLength()
    )


def write_text(spark: SparkSession, path: str, text: str = "") -> None:
    """Atomically create a small text file."""
    fs, temp_path = _resolve(spark, f"{path}.{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path, True)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    move(spark, temp_path.toString(), path)


def read_text(spark: SparkSession, path: str) -> str:
    """Return the contents of a small text file."""
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory. The target must not already exist."""
    fs, target_path = _resolve(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    if not fs.exists(target_path.getParent()):
        fs.mkdirs(target_path.getParent())
    if not fs.rename(_resolve(spark, source)[1], target_path):
        raise OSError(f"cannot move {source} to {target}")


def remove(spark: SparkSession, folder: str) -> None:
    """Recursively delete a directory. Use only on directories that the caller created."""
    fs, hadoop_path = _resolve(spark, folder)
    fs.delete(hadoop_path, True)


@contextmanager
def temporary_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a new path in the shared checkpoint directory and delete it recursively on exit."""
    folder = scratch_folder(spark)
    try:
        yield folder
    finally:
        remove(spark, folder)


@contextmanager
def temporary_table(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``rows`` in a :func:`temporary_folder` instead of on executor-local disks."""
    with temporary_folder(rows.sparkSession) as folder:
        rows.write.parquet(folder)
        yield rows.sparkSession.read.schema(rows.schema).parquet(folder)
