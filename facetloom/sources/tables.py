"""Idempotent micro-batch appends and upserts on plain Parquet folders.

Every write is named after its source batch. Each table supports one writer process at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_set,
    expr,
    format_string,
    lit,
    max_by,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from facetloom.sources import files
from facetloom.sources.workspace import materialize

BATCH_COLUMN = "batch"
_BUCKET, _BUCKETS = "key_bucket", 4096
# A row's partition, batch and file name, which stay the same if the table is moved.
_RELATIVE_FILE_PATH_EXPR = "substring_index(_metadata.file_path, '/', -3)"


def make_unique_batch_name(prefix: str) -> str:
    """Return a unique batch name for a non-streaming write, so it is never mistaken for a replay."""
    return f"{prefix}-{uuid.uuid4().hex[:8]}"


def _write_batch(df: DataFrame, folder: str, partition_by: Sequence[str] = ()) -> None:
    """Write a DataFrame that has a ``batch`` column, using dynamic partition overwrite."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*partition_by, BATCH_COLUMN).parquet(folder)


def _to_sql_relation(folder: str) -> str:
    return f"parquet.`{folder.replace('`', '``')}`"


class VersionedLocation:
    """A storage location that is reset by switching to a new generation subfolder, without deleting data."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def current(self) -> str:
        """Return the current generation's folder, creating it if needed."""
        return self._open(self._newest())

    def advance(self) -> str:
        """Start a new, empty generation. Return the superseded folder for its owner to delete."""
        superseded = self.current()
        self._open(self._newest() + 1)
        return superseded

    def _newest(self) -> int:
        names = files.list_names(self.spark, self.path, "generation-")
        return max((int(name.removeprefix("generation-")) for name in names), default=1)

    def _open(self, generation: int) -> str:
        return files.make_folder(self.spark, f"{self.path}/generation-{generation}")


class _ParquetTable:
    """A Parquet table with a declared schema, created empty if it does not exist."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.schema = schema
        self.columns = StructType.fromDDL(schema).fieldNames()
        self.partition_by = list(partition_by)
        self._generations = VersionedLocation(spark, path)
        self.folder = self._generations.current()

    def truncate(self) -> list[str]:
        """Empty the table, keeping its schema and partitioning. Return the folders containing the old data."""
        superseded = self._generations.advance()
        self.folder = self._generations.current()
        return [superseded]

    def _stored_sql(self, condition: str) -> str:
        """Build a SQL query for the stored rows that match ``condition``."""
        fields = [
            (field.name, field.dataType.simpleString())
            for field in StructType.fromDDL(self.schema)
        ]
        if not files.count_input_files(self._scan([""])):
            return f"SELECT {', '.join(f'CAST(NULL AS {dtype}) AS {name}' for name, dtype in fields)} LIMIT 0"
        columns = ", ".join(
            f"CAST({name} AS {dtype}) AS {name}" for name, dtype in fields
        )
        return (
            f"SELECT {columns} FROM {_to_sql_relation(self.folder)} WHERE {condition}"
        )

    def _scan(self, subfolders: Sequence[str], *internal_fields: str) -> DataFrame:
        schema = ", ".join([self.schema, *internal_fields, f"{BATCH_COLUMN} string"])
        if not subfolders:
            return self.spark.createDataFrame([], schema).limit(0)
        reader = self.spark.read.schema(schema).option("basePath", self.folder)
        return reader.parquet(*(f"{self.folder}/{name}" for name in subfolders))


class AppendTable(_ParquetTable):
    """An append-only table, laid out as ``<partition>=<value>/batch=<name>``."""

    def append(self, df: DataFrame, batch: str) -> None:
        """Append a batch. A replay overwrites the batch's files instead of duplicating them."""
        _write_batch(
            df.select(*self.columns, lit(batch).alias(BATCH_COLUMN)),
            self.folder,
            self.partition_by,
        )

    def read(self, partition_filter: Callable[[str], bool] | None = None) -> DataFrame:
        """Read the table. ``partition_filter`` prunes partitions by value before their files are listed."""
        return self._live(self._subfolders(partition_filter)).select(*self.columns)

    def as_sql(self) -> str:
        """Build a SQL query equivalent to ``read``."""
        if not files.exists(self.spark, self._retired):
            return self._stored_sql("true")
        return self._stored_sql(
            f"{_RELATIVE_FILE_PATH_EXPR} NOT IN (SELECT file FROM {_to_sql_relation(self._retired)})"
        )

    def partition_values(self) -> list[str]:
        """List the stored values of the first partition column, as strings."""
        prefix = f"{self.partition_by[0]}="
        return [
            name.removeprefix(prefix)
            for name in files.list_names(self.spark, self.folder, prefix)
        ]

    def retain(
        self,
        partition_filter: Callable[[str], bool],
        row_filter: Callable[[DataFrame], DataFrame],
    ) -> list[str]:
        """Rewrite the selected partitions, keeping only the rows returned by ``row_filter``.

        Folders with no remaining rows are deleted if this run created them. Otherwise they are excluded
        from reads and returned for their owner to delete.
        """
        (column,) = self.partition_by
        partitions = self._subfolders(partition_filter)
        retained_df = materialize(row_filter(self._live(partitions)))
        _write_batch(retained_df, self.folder, self.partition_by)
        folders_df = retained_df.select(
            format_string(
                f"{column}=%s/{BATCH_COLUMN}=%s",
                col(column).cast("string"),
                BATCH_COLUMN,
            )
        )
        rewritten = {row[0] for row in folders_df.distinct().collect()}
        obsolete = [
            f"{partition}/{batch}"
            for partition in partitions
            for batch in files.list_names(
                self.spark, f"{self.folder}/{partition}", f"{BATCH_COLUMN}="
            )
            if f"{partition}/{batch}" not in rewritten
        ]
        unowned = [
            name
            for name in obsolete
            if not files.remove_if_owned(self.spark, f"{self.folder}/{name}")
        ]
        if unowned:
            retired_df = self._scan(unowned).select(
                expr(_RELATIVE_FILE_PATH_EXPR).alias("file")
            )
            retired_df.distinct().write.mode("append").parquet(self._retired)
        return [f"{self.folder}/{name}" for name in unowned]

    @property
    def _retired(self) -> str:
        """Path to the manifest of files that are logically deleted but still in storage."""
        return f"{self.folder.rpartition('/')[0]}/retired-files"

    def _live(self, subfolders: Sequence[str]) -> DataFrame:
        df = self._scan(subfolders)
        if not subfolders or not files.exists(self.spark, self._retired):
            return df
        retired_df = self.spark.read.parquet(self._retired)
        return (
            df.select("*", expr(_RELATIVE_FILE_PATH_EXPR).alias("file"))
            .join(retired_df, "file", "left_anti")
            .drop("file")
        )

    def _subfolders(self, partition_filter: Callable[[str], bool] | None) -> list[str]:
        if partition_filter is None:
            return [""]
        return [
            f"{self.partition_by[0]}={value}"
            for value in self.partition_values()
            if partition_filter(value)
        ]


class _MergeOutput(NamedTuple):
    """A keyed table's folder containing the result of merges ``first`` through ``last``."""

    last: int
    first: int
    batch: str

    @classmethod
    def named(cls, name: str) -> _MergeOutput:
        last, first, batch = name.removeprefix(f"{BATCH_COLUMN}=").split("_", 2)
        return cls(int(last), int(first), batch)

    @property
    def name(self) -> str:
        return f"{BATCH_COLUMN}={self.last:010d}_{self.first:010d}_{self.batch}"


class KeyedTable(_ParquetTable):
    """A merge-on-read table with one row per key, updated by upserting batches.

    Parquet has no MERGE, and rewriting a large table for every batch would be too expensive.
    Instead, each merge writes only the batch's result, reads resolve each key across the stored folders,
    and the small recent folders are compacted into one when the count reaches ``max_folders``.

    ``combine`` reduces rows to one per key, and must give the same result however the rows are
    batched. Without it, each batch must have one row per key and the last write wins.

    Set ``clustered_by`` to the lookup columns if batches look up keys in the table. Files are then
    sorted by a hash of those columns, so a lookup reads only the Parquet pages with matching hashes.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        *,
        combine: Callable[[DataFrame], DataFrame] | None = None,
        partition_by: Sequence[str] = (),
        clustered_by: Sequence[str] = (),
        max_folders: int = 16,
    ):
        super().__init__(spark, path, schema, partition_by)
        self.key = list(key)
        self._combine = combine
        self._bucket = (
            pmod(xxhash64(*clustered_by), lit(_BUCKETS)).cast("int")
            if clustered_by
            else None
        )
        self._max_folders = max(2, max_folders)

    def merge(self, df: DataFrame, batch: str) -> None:
        """Upsert a batch atomically. A replay of the last batch is skipped."""
        active, superseded = self._writes()
        if active and active[-1].batch == batch:
            return
        if len(active) >= self._max_folders:
            self._compact(active, superseded)
        version = active[-1].last + 1 if active else 1
        self._store(self._one_per_key(df), _MergeOutput(version, version, batch))

    def replace(self, df: DataFrame) -> list[str]:
        """Replace the table with ``df``. Truncate it first unless it is empty or holds only an earlier load."""
        load = _MergeOutput(1, 1, "load")
        superseded = (
            [] if self._writes() in (([], []), ([load], [])) else self.truncate()
        )
        self._store(self._one_per_key(df), load)
        return superseded

    def has_merged(self, batch: str) -> bool:
        """Return whether ``batch`` is the most recently merged batch."""
        active, _ = self._writes()
        return bool(active) and active[-1].batch == batch

    def read(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Read the table, optionally keeping only rows that match the key columns in ``keys_df``."""
        active, _ = self._writes()
        return self._resolve(active, keys_df)

    def merged_before(self, batch: str) -> DataFrame:
        """Return the rows stored by all batches except ``batch``, without deduplicating by key."""
        active, _ = self._writes()
        return self._scan(
            [write.name for write in active if write.batch != batch]
        ).select(*self.columns)

    def newest_sql(self, order_by: Sequence[str]) -> str:
        """Build a SQL query for the latest row per key by ``order_by``, over the batches merged so far."""
        batches = [
            "",
            *(
                write.name.removeprefix(f"{BATCH_COLUMN}=")
                for write in self._writes()[0]
            ),
        ]
        subquery = self._stored_sql(
            f"{BATCH_COLUMN} IN ({', '.join(map(repr, batches))})"
        )
        latest_row = (
            f"max_by(struct({', '.join(self.columns)}), struct({', '.join(order_by)}))"
        )
        return f"SELECT newest.* FROM (SELECT {latest_row} AS newest FROM ({subquery}) GROUP BY {', '.join(self.key)})"

    def last_merged(self) -> DataFrame:
        """Return the rows written by the last merge, for updating downstream tables."""
        active, _ = self._writes()
        return self._resolve(active[-1:])

    def is_new(self) -> bool:
        """Return whether no batch has been merged yet."""
        return not self._writes()[0]

    def _one_per_key(self, df: DataFrame) -> DataFrame:
        df = df.select(*self.columns)
        return self._combine(df) if self._combine else df

    def _resolve(
        self, writes: Sequence[_MergeOutput], keys_df: DataFrame | None = None
    ) -> DataFrame:
        df = self._scan([write.name for write in writes], f"{_BUCKET} int")
        if keys_df is not None and writes:
            df = self._in_buckets_of(keys_df, df).join(
                keys_df, keys_df.columns, "left_semi"
            )
        if len(writes) > 1 and self._combine:
            df = self._combine(df.select(*self.columns))
        elif len(writes) > 1:
            latest_row = max_by(struct(*self.columns), BATCH_COLUMN).alias("newest")
            df = df.groupBy(*self.key).agg(latest_row).select("newest.*")
        return df.select(*self.columns)

    def _in_buckets_of(self, keys_df: DataFrame, df: DataFrame) -> DataFrame:
        """Prune the scan to the keys' buckets, unless there are so many that nearly every page would match."""
        if self._bucket is None:
            return df
        buckets = keys_df.agg(collect_set(self._bucket)).first()[0] or [-1]
        return (
            df
            if len(buckets) > _BUCKETS // 8
            else df.where(f"{_BUCKET} IN ({', '.join(map(str, buckets))})")
        )

    def _compact(
        self, active: Sequence[_MergeOutput], superseded: Sequence[_MergeOutput]
    ) -> None:
        """Compact the recent folders into one, stopping at a folder much larger than their combined size.

        Folders superseded by the previous compaction are only deleted now, so in-flight reads can finish.
        """
        for write in superseded:
            files.remove_if_owned(self.spark, f"{self.folder}/{write.name}")
        sizes = [
            files.get_size_bytes(self.spark, f"{self.folder}/{write.name}")
            for write in active
        ]
        start = len(active) - 2
        while start > 0 and sizes[start - 1] <= 2 * sum(sizes[start:]):
            start -= 1
        self._store(
            self._resolve(active[start:]),
            active[-1]._replace(first=active[start].first),
        )

    def _store(self, df: DataFrame, write: _MergeOutput) -> None:
        df = df.select(*self.columns)
        if self._bucket is not None:
            df = df.withColumn(_BUCKET, self._bucket).sortWithinPartitions(
                *self.partition_by, _BUCKET
            )
        writer = df.write.mode("overwrite").partitionBy(*self.partition_by)
        writer.option("partitionOverwriteMode", "static")
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
        writer.parquet(files.make_folder(self.spark, f"{self.folder}/{write.name}"))

    def _writes(self) -> tuple[list[_MergeOutput], list[_MergeOutput]]:
        """Return the committed writes, split into active (oldest first) and superseded by compaction."""
        committed = [
            _MergeOutput.named(name)
            for name in files.list_names(self.spark, self.folder, f"{BATCH_COLUMN}=")
            if files.exists(self.spark, f"{self.folder}/{name}/_SUCCESS")
        ]
        active: list[_MergeOutput] = []
        for write in sorted(committed, key=lambda write: (-write.last, write.first)):
            if not active or write.last < active[0].first:
                active.insert(0, write)
        return active, [write for write in committed if write not in active]


def open_quarantine_table(
    spark: SparkSession, path: str, schema: str, key: Sequence[str]
) -> KeyedTable:
    """Open a table of rejected records with a ``reason`` column, deduplicated by ``key``."""
    return KeyedTable(
        spark,
        path,
        f"{schema}, reason string",
        key,
        combine=lambda df: df.dropDuplicates(list(key)),
    )
