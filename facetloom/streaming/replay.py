"""Replay a retained log through a service to backfill its tables.

Spark's file source is unsuitable: it does not order files by log position, cannot split a file across batches, and
never rereads a file. Instead, a service streams *claims*, each identifying a range of rows in one file.
A *delivery* consists of one claim per file and a range of log positions, and a join reads the matching records
in place. No data is copied or sorted, and the result does not depend on the log's file layout.

The range filter is pushed down to the Parquet scan, so a log written roughly in order is read about once overall.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from itertools import pairwise
from typing import TypeVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    bit_xor,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    percentile_approx,
    substring_index,
    timestamp_micros,
    unix_micros,
    when,
    xxhash64,
)

from facetloom.operators.relational import latest_per_key
from facetloom.sources import files
from facetloom.sources.inputs import read_table, repartition_for_parsing, table_path
from facetloom.sources.topics import EARLIEST, FileTopic
from facetloom.sources.workspace import alongside, run_concurrently
from facetloom.streaming.service import Service

AnyService = TypeVar("AnyService", bound=Service)

# The column that defines arrival order for each log.
ARRIVAL_ORDER = {
    "facet_changes": "log_offset",
    "business_events": "log_offset",
    "change_envelopes": "change_seq",
    "wide_updates": "write_no",
    "user_activity": "received_at",
}

# Spark session config. A higher value gives smaller batches, with less to reprocess after a failure.
MIN_BATCHES_SETTING = "spark.facetloom.replay.minBatches"
_DEFAULT_MIN_BATCHES = 2
_BATCH_BYTES_PER_CORE = 128 << 20

# Claims are stored in their own topic, where ``log_offset`` is the delivery number.
_CLAIMS_SCHEMA = "shard int, log_offset bigint, file bigint, first_row bigint, end_row bigint, checksum bigint"
_MAX_BROADCAST_CLAIMS = 1_000_000
_FIRST, _LAST = -(2**63), 2**63 - 1


def get_max_batch_bytes(spark: SparkSession) -> int:
    """Return the maximum number of on-disk bytes that one replay batch should read."""
    return spark.sparkContext.defaultParallelism * _BATCH_BYTES_PER_CORE


class RetainedLog:
    """An input table replayed to a service in order, in deliveries sized to the cluster.

    The service stops after each delivery and resumes with the next. Claims are stored with its checkpoint, so
    a later replay delivers only new files and rows appended to known files. A file that was renamed or
    otherwise rewritten is delivered again, producing duplicates.

    Records that match the ``backlog`` predicate form the first delivery, regardless of their position.
    """

    repeats_records = True

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        name: str,
        *,
        backlog: Column | None = None,
    ):
        self._spark = spark
        self._order = ARRIVAL_ORDER[name]
        self._backlog = backlog
        source_df = read_table(spark, data_dir, name)
        self._columns = source_df.columns
        self._file_count = files.count_input_files(source_df)
        self._is_timed = dict(source_df.dtypes)[self._order] == "timestamp"
        file_id = xxhash64(
            substring_index("_metadata.file_path", f"/{name}.parquet", -1)
        )
        self._rows = source_df.select(
            "*", file_id.alias("file"), col("_metadata.row_index").alias("row")
        )

        self._size = files.get_size_bytes(spark, table_path(data_dir, name))
        min_batches = int(
            spark.conf.get(MIN_BATCHES_SETTING, str(_DEFAULT_MIN_BATCHES))
        )
        self._batches = max(
            min_batches, math.ceil(self._size / get_max_batch_bytes(spark))
        )

    def replay(
        self, service: Service, after_each: Callable[[], None] = lambda: None
    ) -> None:
        """Resume any unfinished deliveries, then deliver all records the service has not yet received."""

        def catch_up() -> None:
            service.catch_up(self)
            after_each()

        def run_deliveries(plan_dir: str) -> None:
            for delivery in files.list_names(self._spark, plan_dir, "delivery="):
                files.move(
                    self._spark,
                    f"{plan_dir}/{delivery}",
                    f"{claims_topic.path}/{delivery}",
                )
                catch_up()

        claims_topic = self._claims(service.progress)
        with alongside(self._spark) as submit:
            submit(service.warm_up)
            if self._last_delivery(claims_topic):
                catch_up()
            if interrupted_plan := files.find_max_name(
                self._spark, service.progress, "planned-*"
            ):
                run_deliveries(f"{service.progress}/{interrupted_plan}")
            if plan_dir := self._plan(claims_topic, service.progress):
                run_deliveries(plan_dir)

    def stream(self, progress_dir: str, start_at: str = EARLIEST) -> DataFrame:
        """Stream the records of the latest delivery, the only one the service may not have finished."""
        claims_topic = self._claims(progress_dir)
        _, min_pos, max_pos = self._last_delivery(claims_topic) or (0, _FIRST, _LAST)
        df = self._rows.where(self._position().between(min_pos, max_pos))
        if self._backlog is None or min_pos > _FIRST:
            df = df.where(self._between(min_pos, max_pos))
        df = repartition_for_parsing(df, self._file_count, self._size // self._batches)

        claims_df = claims_topic.stream(progress_dir, start_at).drop(
            "shard", "log_offset"
        )
        if self._file_count <= _MAX_BROADCAST_CLAIMS:
            claims_df = broadcast(claims_df)
        in_row_range = (col("row") >= col("first_row")) & (col("row") < col("end_row"))
        return df.join(claims_df, "file").where(in_row_range).select(*self._columns)

    def _claims(self, progress_dir: str) -> FileTopic:
        return FileTopic(self._spark, f"{progress_dir}/claims", _CLAIMS_SCHEMA)

    def _last_delivery(self, claims_topic: FileTopic) -> tuple[int, ...] | None:
        """Return the latest delivery's number and its minimum and maximum positions, if there is one."""
        name = files.find_max_name(self._spark, claims_topic.path, "delivery=*")
        return name and tuple(map(int, name.removeprefix("delivery=").split("_")))

    def _position(self) -> Column:
        position = unix_micros(self._order) if self._is_timed else col(self._order)
        return coalesce(
            position if self._backlog is None else when(~self._backlog, position),
            lit(_FIRST),
        )

    def _between(self, min_pos: int, max_pos: int) -> Column:
        """Build a position range filter that supports Parquet predicate pushdown."""
        order_col = col(self._order)
        low, high = (
            timestamp_micros(lit(pos)) if self._is_timed else lit(pos)
            for pos in (min_pos, max_pos)
        )
        lower_filter = lit(True) if min_pos == _FIRST else order_col >= low
        return (
            lower_filter
            if max_pos == _LAST
            else lower_filter & ((order_col <= high) | order_col.isNull())
        )

    def _plan(self, claims_topic: FileTopic, progress_dir: str) -> str | None:
        """Split unclaimed rows into similarly sized deliveries. Return their directory, or None if no rows are new."""
        last_delivery = self._last_delivery(claims_topic)
        next_number = last_delivery[0] + 1 if last_delivery else 0
        df = self._rows.withColumn("checksum", xxhash64("row", self._order))
        df = (
            self._with_first_new_row(df, claims_topic)
            if last_delivery
            else df.withColumn("first_row", expr("0L"))
        )

        aggregates = count("*").alias("end_row"), bit_xor("checksum").alias("checksum")
        claims_df = (
            df.groupBy("file", "first_row")
            .agg(*aggregates)
            .where(col("first_row") < col("end_row"))
        )
        new_claims, starts = run_concurrently(
            self._spark, claims_df.toArrow, lambda: self._delivery_starts(df)
        )
        if not new_claims:
            return None

        ranges = enumerate(pairwise([*starts, _LAST + 1]), next_number)
        names = lit(
            [
                f"{number:010d}_{start}_{next_start - 1}"
                for number, (start, next_start) in ranges
            ]
        )
        plan_df = (
            self._spark.createDataFrame(new_claims)
            .coalesce(1)
            .withColumn("delivery", explode(names))
        )
        position_columns = {
            "shard": lit(0),
            "log_offset": substring_index("delivery", "_", 1).cast("bigint"),
        }
        plan_dir = f"{progress_dir}/planned-{next_number:010d}"
        with files.appearing_at_once(self._spark, plan_dir) as staging_dir:
            plan_df.withColumns(position_columns).write.partitionBy("delivery").parquet(
                staging_dir
            )
        return plan_dir

    def _delivery_starts(self, df: DataFrame) -> list[int]:
        """Return each delivery's start position. The number of deliveries scales with the fraction of new rows."""
        is_new = col("row") >= col("first_row")
        probabilities = [i / self._batches for i in range(1, self._batches + 1)]
        quantiles = percentile_approx(when(is_new, self._position()), probabilities)
        new_fraction, boundaries = df.agg(avg(is_new.cast("int")), quantiles).first()
        ends = (
            boundaries[int(1 / new_fraction) - 1 : -1 : int(1 / new_fraction)]
            if new_fraction
            else []
        )
        if self._backlog is not None:
            ends.append(_FIRST)
        return sorted({_FIRST, *(end + 1 for end in ends if end < _LAST)})

    def _with_first_new_row(self, df: DataFrame, claims_topic: FileTopic) -> DataFrame:
        """Add ``first_row``: the end of the file's latest claim if its checksum still matches, otherwise 0."""
        claims_df = latest_per_key(claims_topic.read(), ["file"], ["log_offset"])
        claims_df = claims_df.select(
            "file", col("end_row").alias("first_row"), col("checksum").alias("expected")
        )
        delivered_df = df.join(claims_df, "file").where(col("row") < col("first_row"))
        verified_df = delivered_df.groupBy("file", "first_row", "expected").agg(
            bit_xor("checksum").alias("found")
        )
        verified_df = verified_df.where(col("found") == col("expected")).select(
            "file", "first_row"
        )
        return df.join(verified_df, "file", "left").fillna(0, ["first_row"])


def replay(service: AnyService, data_dir: str, log_name: str) -> AnyService:
    """Replay an entire retained log through a service and return the service."""
    RetainedLog(service.spark, data_dir, log_name).replay(service)
    return service
