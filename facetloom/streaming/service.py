"""Base classes for streaming services: query lifecycle, checkpointing and deduplication."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, expr
from pyspark.sql.streaming import StreamingQuery

from facetloom.session import enabled
from facetloom.sources.tables import VersionedLocation, KeyedTable
from facetloom.sources.topics import EARLIEST, LATEST, Source
from facetloom.sources.workspace import Workspace, alongside, cached, temporary_scratch


@dataclass(frozen=True, kw_only=True)
class StreamSettings:
    """Settings for consuming a topic.

    Attributes:
        progress: Root directory for checkpoints and state. Defaults to a directory in the workspace.
        interval: Trigger interval between micro-batches.
        start_at: Starting offsets for the first run, 'earliest' or 'latest'. Later runs resume from the checkpoint.
        repeat_horizon: How long record keys are retained for deduplication, such as '7 days'.
            By default they never expire.
    """

    progress: str | None = None
    interval: str = "30 seconds"
    start_at: str = EARLIEST
    repeat_horizon: str | None = None

    def __post_init__(self) -> None:
        if self.start_at not in (EARLIEST, LATEST):
            raise ValueError(
                f"start_at must be '{EARLIEST}' or '{LATEST}', not {self.start_at!r}"
            )


class Service(ABC):
    """A streaming query: ``plan`` transforms the stream, then ``prepare`` and ``write`` process each micro-batch.

    After a failure, Spark replays the last batch with the same batch ID, which tables and file topics
    use to make writes idempotent. A failed write terminates the query with the error.
    """

    output_mode = "append"
    reads_batch_once = False
    """Whether ``write`` makes a single pass over the batch, in which case caching is skipped."""

    def __init__(self, workspace: Workspace, settings: StreamSettings | None = None):
        self.workspace = workspace
        self.spark = workspace.spark
        self.settings = settings or StreamSettings()
        checkpoint_root = self.settings.progress or workspace.path("progress")
        self._progress = VersionedLocation(
            self.spark, f"{checkpoint_root}/{type(self).__name__}"
        )
        self._source: Source | None = None
        self._alongside_batch: Callable | None = None

    @property
    def progress(self) -> str:
        """The checkpoint directory holding the offsets and state saved since the last reset."""
        return self._progress.current()

    def warm_up(self) -> None:
        """Preload resources for the first batch. Call this early, from any thread, to reduce that batch's latency."""

    def plan(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations, including any stateful operators."""
        return stream_df

    def prepare(self, batch_df: DataFrame, batch_id: str) -> DataFrame:
        """Apply transformations that need a whole batch, such as ``without_repeats``, and any downstream steps."""
        return batch_df

    @abstractmethod
    def write(self, batch_df: DataFrame, batch_id: str) -> None:
        """Write a prepared micro-batch to the sink."""

    def start(self, topic: Source) -> StreamingQuery:
        """Start the query and run it in the background until stopped."""
        self.warm_up()
        return self._start(topic, processingTime=self.settings.interval)

    def catch_up(self, topic: Source) -> None:
        """Process all records currently available in the topic, checkpoint, and stop."""
        self._start(topic, availableNow=True).awaitTermination()

    def reset(self) -> list[str]:
        """Reset the checkpoint and state so the next run starts from scratch. Stop the service first.

        Returns the obsolete directories. They may contain personal data, and the caller must delete them.
        """
        return [self._progress.advance()]

    def without_repeats(
        self, batch_df: DataFrame, key_cols: Sequence[str], batch_id: str
    ) -> DataFrame:
        """Deduplicate records within a batch and against earlier batches. Kafka sources do not need this check.

        Duplicates within the batch are dropped map-side before the shuffle. Keys from earlier batches are stored
        in a table in the checkpoint directory. The first key column should increase with log position, because
        the table scan is limited to the batch's min/max range of that column.
        """
        if not self._source.repeats_records:
            return batch_df
        retention, key_cols = self.settings.repeat_horizon, list(key_cols)
        # Retention is based on processing time, so records are never dropped for arriving late.
        is_retained = expr(
            f"seen_at > current_timestamp() - INTERVAL {retention}"
            if retention
            else "true"
        )

        def compact_seen_keys(keys_df: DataFrame) -> DataFrame:
            latest_df = (
                keys_df.where(is_retained)
                .groupBy(*key_cols)
                .agg(F.max("seen_at").alias("seen_at"))
            )
            return latest_df.sortWithinPartitions(*key_cols)

        keys_df = batch_df.select(*key_cols, current_timestamp().alias("seen_at"))
        schema = ", ".join(map(" ".join, keys_df.dtypes))
        seen = KeyedTable(
            batch_df.sparkSession,
            f"{self.progress}/seen",
            schema,
            key_cols,
            combine=compact_seen_keys,
        )
        deduped_df = batch_df.dropDuplicates(key_cols)
        if not seen.is_new():
            min_key, max_key = batch_df.agg(
                F.min(key_cols[0]), F.max(key_cols[0])
            ).first()
            seen_df = seen.merged_before(batch_id).where(
                is_retained & col(key_cols[0]).between(min_key, max_key)
            )
            deduped_df = deduped_df.join(seen_df, key_cols, "left_anti")
        self._alongside_batch(lambda: seen.merge(keys_df, batch_id))
        return deduped_df

    def _start(self, topic: Source, **trigger: str | bool) -> StreamingQuery:
        checkpoint_dir, self._source = self.progress, topic
        return (
            self.plan(topic.stream(checkpoint_dir, self.settings.start_at))
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", checkpoint_dir)
            .trigger(**trigger)
            .foreachBatch(self._run_batch)
            .start()
        )

    def _run_batch(self, batch_df: DataFrame, epoch_id: int) -> None:
        self.warm_up()
        # Epoch IDs restart after a reset. The query ID changes too, so including it keeps batch IDs unique.
        query_id = self.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        batch_id = f"{query_id[:8]}-{epoch_id}"
        # Spark disables AQE for stateful streams, but the batch writes need its skew join optimization.
        adaptive = enabled(batch_df.sparkSession, "spark.sql.adaptive.enabled")
        with adaptive, temporary_scratch(self.spark), alongside(self.spark) as submit:
            self._alongside_batch = submit
            batch_df = self.prepare(batch_df, batch_id)
            if self.reads_batch_once:
                self.write(batch_df, batch_id)
                return
            with cached(batch_df):
                # count() materializes the cache so that concurrent writes do not each recompute the plan.
                if batch_df.count():
                    self.write(batch_df, batch_id)


class AggregateService(Service):
    """A service that runs a streaming aggregation by ``key`` and upserts the updated groups."""

    output_mode = "update"
    reads_batch_once = True
    table_name: str
    key: Sequence[str]
    schema: str

    def __init__(self, workspace: Workspace, settings: StreamSettings | None = None):
        super().__init__(workspace, settings)
        self._table = KeyedTable(
            self.spark, workspace.path(self.table_name), self.schema, self.key
        )

    def write(self, batch_df: DataFrame, batch_id: str) -> None:
        if self._table.has_merged(batch_id):
            # The table skips a replayed batch, but the plan must still execute for Spark to commit its state.
            batch_df.write.format("noop").mode("append").save()
        self._table.merge(batch_df, batch_id)

    def read(self) -> DataFrame:
        return self._table.read()
