"""Hadoop file system operations that Spark's readers and writers do not provide.

Apart from letting Spark overwrite a job's previous output, the library deletes only what it created in
the same run. All deletes go through ``remove_if_owned``, which enforces that rule.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_created_in_this_run: set[str] = set()


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str, prefix: str) -> list[str]:
    """Return the sorted entry names that start with ``prefix``, or an empty list if the folder is missing."""
    file_system, hadoop_path = _resolve(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    names = (
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )
    return sorted(name for name in names if name.startswith(prefix))


def find_max_name(spark: SparkSession, folder: str, pattern: str) -> str | None:
    """Return the lexicographically greatest name that matches a glob pattern, or None if nothing matches.

    Only that name is fetched from the JVM, regardless of the number of matches.
    """
    escaped_folder = re.sub(r"[*?\[\]{}]", r"\\\g<0>", folder)
    file_system, hadoop_path = _resolve(spark, f"{escaped_folder}/{pattern}")
    sorted_matches = file_system.globStatus(hadoop_path)
    return sorted_matches[-1].getPath().getName() if sorted_matches else None


def count_input_files(df: DataFrame) -> int:
    """Count a DataFrame's input files without fetching each name from the JVM as ``inputFiles`` does."""
    return len(df._jdf.inputFiles())


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of a file or folder, including subfolders."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def make_folder(spark: SparkSession, folder: str) -> str:
    """If the folder is missing, create it and mark it and its contents as owned by this run."""
    file_system, hadoop_path = _resolve(spark, folder)
    if not file_system.exists(hadoop_path):
        file_system.mkdirs(hadoop_path)
        _created_in_this_run.add(hadoop_path.toString())
    return folder


@contextmanager
def appearing_at_once(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a staging path hidden from Spark's readers, then rename it to ``folder`` once the write succeeds."""
    staging_path = f"{folder.rpartition('/')[0]}/_writing-{uuid.uuid4().hex}"
    yield staging_path
    move(spark, staging_path, folder)


def move(spark: SparkSession, folder: str, target: str) -> None:
    """Rename a folder within the same file system."""
    file_system, source = _resolve(spark, folder)
    if not file_system.rename(source, _resolve(spark, target)[1]):
        raise OSError(f"Could not rename {folder} to {target}")


def remove_if_owned(spark: SparkSession, folder: str) -> bool:
    """Delete a folder if this run created it or one of its ancestors. Return whether it was deleted."""
    file_system, hadoop_path = _resolve(spark, folder)
    parts = hadoop_path.toString().split("/")
    if all(
        "/".join(parts[: depth + 1]) not in _created_in_this_run
        for depth in range(len(parts))
    ):
        return False
    _created_in_this_run.discard(hadoop_path.toString())
    return file_system.delete(hadoop_path, True)


def _resolve(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
