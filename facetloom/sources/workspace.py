"""Storage for job outputs and intermediate results."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from facetloom.session import configure, get_shared_folder
from facetloom.sources import files

Result = TypeVar("Result")

logger = logging.getLogger(__name__)

_open_scratch: ContextVar[list[str] | None] = ContextVar("open_scratch", default=None)


class Workspace:
    """The root folder for a job's tables, each stored in a subfolder named after the table.

    ``root`` defaults to a new folder under the cluster's shared folder.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = configure(spark)
        self.root = str(root).rstrip("/") if root else _make_unique_folder(spark, "job")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def save(
        self, name: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a table, overwriting any previous output, and return it read back from storage."""
        rows.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(
            self.path(name), partitionBy=list(partition_by)
        )
        return (
            self.spark.read.schema(rows.schema)
            .parquet(self.path(name))
            .select(*rows.columns)
        )


def report_superseded_folders(folders: Sequence[str]) -> None:
    """Log a warning for each superseded folder left in storage, since it may contain personal data."""
    for folder in folders:
        logger.warning("%s is no longer read, and is yours to remove.", folder)


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to the shared folder and read it back, so it is computed only once.

    The result survives executor loss and has no lineage. Spark also knows its actual size, so it
    broadcasts the result only if it is under the broadcast threshold and shuffles it otherwise.
    """
    return materialize_with_cleanup(rows.sparkSession, lambda: rows)


def materialize_with_cleanup(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` and delete any intermediate results it materialized."""
    folder = _make_unique_folder(spark, "scratch")
    if (scratch_folders := _open_scratch.get()) is not None:
        scratch_folders.append(folder)
    with temporary_scratch(spark):
        rows = compute()
        rows.write.mode("append").parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """On exit, delete everything that ``materialize`` wrote inside the block."""
    folders: list[str] = []
    token = _open_scratch.set(folders)
    try:
        yield
    finally:
        _open_scratch.reset(token)
        for folder in folders:
            files.remove_if_owned(spark, folder)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for the duration of the block, for reuse across multiple writes."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


@contextmanager
def alongside(
    spark: SparkSession,
) -> Iterator[Callable[[Callable[[], Result]], Future[Result]]]:
    """Yield a function that submits a Spark action to a background thread, to make use of idle cores.

    On exit, wait for all submitted actions to finish, then raise the first failure, if any.
    """
    futures: list[Future] = []
    with ThreadPoolExecutor() as pool:

        def submit(action: Callable[[], Result]) -> Future[Result]:
            futures.append(
                pool.submit(
                    copy_context().run, inheritable_thread_target(spark)(action)
                )
            )
            return futures[-1]

        yield submit
    for future in futures:
        future.result()


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent Spark actions concurrently and return their results; see ``alongside``."""
    with alongside(spark) as submit:
        futures = [submit(action) for action in actions]
    return [future.result() for future in futures]


def _make_unique_folder(spark: SparkSession, kind: str) -> str:
    return files.make_folder(
        spark, f"{get_shared_folder(spark)}/facetloom-{kind}-{uuid.uuid4().hex}"
    )
