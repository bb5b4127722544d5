"""Topics that services read from and publish to, backed by Parquet files or Kafka."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    current_timestamp,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    xxhash64,
)

from facetloom.functions.facets import parse_key_user_id
from facetloom.sources import files

EARLIEST = "earliest"
LATEST = "latest"

# Spark numbers the rows of a partition in the low 33 bits of monotonically_increasing_id.
_OFFSETS_PER_BATCH = 1 << 33


class Publisher(Protocol):
    """A sink for keyed records."""

    def publish(self, records: DataFrame, batch: str) -> None:
        """Append ``msg_key`` and ``payload``, routed by ``topic`` and ordered by ``log_offset`` if present."""


class Source(Protocol):
    """A log of keyed records that a service can read."""

    repeats_records: bool
    """Whether the record at a given log position can be delivered more than once."""

    def stream(self, checkpoint_dir: str, start_at: str) -> DataFrame:
        """Read the records as a stream. ``start_at`` is ignored once ``checkpoint_dir`` has a checkpoint."""


class FileTopic:
    """A topic stored as Parquet files at any depth under a folder. ``options`` are passed to Spark's file source.

    A topic written only by ``publish`` has no duplicates; set ``repeats_records=False`` so readers
    need no deduplication state.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        options: Mapping[str, str] | None = None,
        *,
        repeats_records: bool = True,
    ):
        self.spark = spark
        self.repeats_records = repeats_records
        self.path = files.make_folder(spark, path)
        self.schema = schema
        self._options = {"recursiveFileLookup": "true", **(options or {})}

    def read(self) -> DataFrame:
        """Read all records currently in the topic."""
        return (
            self.spark.read.schema(self.schema)
            .options(**self._options)
            .parquet(self.path)
        )

    def stream(self, checkpoint_dir: str, start_at: str = EARLIEST) -> DataFrame:
        """Read the topic as a stream. With ``LATEST``, skip backlog files and drop redelivered backlog records."""
        records = (
            self.spark.readStream.schema(self.schema)
            .options(**self._options)
            .parquet(self.path)
        )
        shard_cols = [name for name in ("topic", "shard") if name in records.columns]
        backlog_path = f"{checkpoint_dir}/backlog"
        path_hash = xxhash64("_metadata.file_path")
        has_started = files.exists(self.spark, backlog_path) or files.exists(
            self.spark, f"{checkpoint_dir}/metadata"
        )
        if start_at == LATEST and not has_started:
            if "log_offset" not in records.columns:
                raise ValueError("Only a log with offsets can be read from its end.")
            backlog = (
                self.read()
                .select(*shard_cols, "log_offset", path_hash.alias("file"))
                .groupBy(*shard_cols, "file")
            )
            with files.appearing_at_once(self.spark, backlog_path) as staging_path:
                backlog.agg(F.max("log_offset").alias("last")).write.parquet(
                    staging_path
                )
        if not files.exists(self.spark, backlog_path):
            return records
        backlog = self.spark.read.parquet(backlog_path)
        backlog_hashes = backlog.agg(collect_set("file")).first()[0]
        # Safe to broadcast: the number of shards is fixed, regardless of the record count.
        end_offsets = broadcast(
            backlog.groupBy(*shard_cols).agg(F.max("last").alias("backlog_end"))
        )
        is_new = col("backlog_end").isNull() | (col("log_offset") > col("backlog_end"))
        return (
            records.where(~path_hash.isin(backlog_hashes))
            .join(end_offsets, shard_cols, "left")
            .where(is_new)
            .select(*records.columns)
        )

    def deliver(self, records: DataFrame) -> None:
        """Append records that already have log positions assigned."""
        records.write.mode("append").parquet(self.path)

    def publish(self, records: DataFrame, batch: str) -> None:
        """Append a batch atomically, partitioned by ``topic``. A replayed batch is skipped.

        Records without a ``log_offset`` are assigned one higher than those of all earlier batches.
        """
        if files.find_max_name(self.spark, self.path, f"published_*_{batch}"):
            return
        latest_folder = files.find_max_name(self.spark, self.path, "published_*")
        batch_seq = int(latest_folder.split("_")[1]) + 1 if latest_folder else 0
        defaults = {
            "shard": spark_partition_id(),
            "log_offset": monotonically_increasing_id() % _OFFSETS_PER_BATCH
            + batch_seq * _OFFSETS_PER_BATCH,
            "msg_ts": current_timestamp(),
        }
        records = records.withColumns(
            {k: v for k, v in defaults.items() if k not in records.columns}
        )
        writer = records.write
        if "topic" in records.columns:
            writer = records.withColumn("log", col("topic")).write.partitionBy("log")
        with files.appearing_at_once(
            self.spark, f"{self.path}/published_{batch_seq:010d}_{batch}"
        ) as staging_path:
            writer.parquet(staging_path)


class KafkaTopic:
    """One or more Kafka topics. Requires the spark-sql-kafka package; ``options`` are passed to the connector.

    By default, a micro-batch is capped at ten million records, which bounds the load a hot key can put on a task.
    """

    repeats_records = False

    def __init__(
        self,
        spark: SparkSession,
        servers: str,
        topics: Sequence[str],
        options: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.topics = list(topics)
        self._options = {"kafka.bootstrap.servers": servers, **(options or {})}

    def stream(self, checkpoint_dir: str, start_at: str = EARLIEST) -> DataFrame:
        reader = self.spark.readStream.format("kafka").option(
            "maxOffsetsPerTrigger", 10_000_000
        )
        reader = reader.options(**self._options)
        return from_kafka(
            reader.options(
                subscribe=",".join(self.topics), startingOffsets=start_at
            ).load()
        )

    def publish(self, records: DataFrame, batch: str) -> None:
        """Publish a batch with at-least-once delivery: a replayed batch is sent again."""
        to_kafka(records, self.topics[0]).write.format("kafka").options(
            **self._options
        ).save()


class ConsoleTopic:
    """A debugging sink that prints each record as ``key|payload``, fetching one partition at a time."""

    def publish(self, records: DataFrame, batch: str) -> None:
        for key, payload in (
            records.select("msg_key", "payload").fillna("null").toLocalIterator()
        ):
            print(f"{key}|{payload}")


def from_kafka(messages: DataFrame) -> DataFrame:
    """Decode binary Kafka messages into records, parsing ``user_id`` from the JSON key."""
    key = col("key").cast("string")
    return messages.select(
        parse_key_user_id(key, signed=True).alias("user_id"),
        "topic",
        col("partition").alias("shard"),
        col("offset").alias("log_offset"),
        col("timestamp").alias("msg_ts"),
        key.alias("msg_key"),
        col("value").cast("string").alias("payload"),
    )


def to_kafka(records: DataFrame, default_topic: str) -> DataFrame:
    """Encode records for the Kafka sink.

    Kafka preserves per-key ordering only within a single producer, so records with a ``log_offset``
    are repartitioned by key and sorted, and each key is sent by one task.
    """
    if "log_offset" in records.columns:
        records = records.repartition("msg_key").sortWithinPartitions("log_offset")
    topic = col("topic") if "topic" in records.columns else lit(default_topic)
    return records.select(
        topic.alias("topic"), col("msg_key").alias("key"), col("payload").alias("value")
    )
