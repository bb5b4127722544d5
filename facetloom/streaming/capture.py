"""Services that consume the change data capture (CDC) stream."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, coalesce, col, current_timestamp, lit, when

from facetloom.domain import FACETS, TOPIC_PREFIX, USER_NAMESPACE
from facetloom.functions import documents as doc
from facetloom.operators import capture, changelog
from facetloom.operators.relational import latest_per_key
from facetloom.sources.inputs import SCHEMAS
from facetloom.sources.sql_names import register_view
from facetloom.sources.tables import KeyedTable, open_quarantine_table
from facetloom.sources.topics import Publisher
from facetloom.sources.workspace import Workspace, run_concurrently
from facetloom.streaming.service import Service, StreamSettings

MIRRORED_VIEW = f"{USER_NAMESPACE}.full_user_view"


class CaptureRouter(Service):
    """Unwraps CDC envelopes for ``tables`` and publishes each change as a keyed record to its table's topic."""

    def __init__(
        self,
        workspace: Workspace,
        publisher: Publisher,
        settings: StreamSettings | None = None,
        *,
        tables: Sequence[str] = capture.CAPTURED_TABLES,
        topic_prefix: str = TOPIC_PREFIX,
    ):
        super().__init__(workspace, settings)
        self.quarantine = _get_quarantine_table(workspace, "capture_quarantine")
        self._topics = publisher
        self._unwrap = partial(capture.unwrap, tables=tables, topic_prefix=topic_prefix)

    def prepare(self, rows: DataFrame, batch: str) -> DataFrame:
        return self._unwrap(self.without_repeats(rows, ["change_seq"], batch))

    def write(self, rows: DataFrame, batch: str) -> None:
        is_rejected = col("reason").isNotNull()
        # The CDC log is totally ordered, so its sequence numbers serve as the offsets of a single shard.
        position_cols = (lit(0).alias("shard"), col("change_seq").alias("log_offset"))
        records = rows.where(~is_rejected).select(
            "topic", "user_id", "msg_key", "kind", "payload", *position_cols
        )
        run_concurrently(
            self.spark,
            lambda: self._topics.publish(records, batch),
            lambda: self.quarantine.merge(rows.where(is_rejected), batch),
        )


class TableMirror(Service):
    """Maintains replicas of the four source tables, keeping the change with the highest ``change_seq`` per user.

    Deletes are stored as tombstones with a null document, so an older change cannot restore the row.
    ``load_time`` is the fallback for changes without an ``updated_at``; it defaults to the batch timestamp.
    """

    def __init__(
        self,
        workspace: Workspace,
        settings: StreamSettings | None = None,
        *,
        load_time: datetime | None = None,
    ):
        super().__init__(workspace, settings)
        self.quarantine = _get_quarantine_table(workspace, "mirror_quarantine")
        self._load_time = lit(load_time) if load_time else current_timestamp()
        self._is_attached = False
        self._tables = {
            facet: KeyedTable(
                self.spark,
                workspace.path(f"user_{facet}"),
                SCHEMAS[f"user_{facet}"] + ", change_seq bigint, was_loaded boolean",
                ["user_id"],
                combine=_get_latest_changes,
            )
            for facet in FACETS
        }

    def load(self, tables: Mapping[str, DataFrame]) -> None:
        """Bootstrap uninitialized replicas from a source snapshot. Any CDC change takes precedence over it."""
        metadata_cols = {
            "change_seq": lit(None).cast("bigint"),
            "was_loaded": lit(True),
        }
        snapshots = {
            facet: df.withColumns(metadata_cols)
            for facet, df in tables.items()
            if self._tables[facet].is_new()
        }
        self._merge(snapshots, "load")

    def attach(self) -> None:
        """Register SQL views for the replicas and their join, ``full_user_view``. Each later batch refreshes them."""
        self._is_attached = True
        for facet, table in self._tables.items():
            active_sql = (
                f"({table.newest_sql(['change_seq'])}) WHERE {facet} IS NOT NULL"
            )
            register_view(
                self.workspace,
                _qualified_table_name(facet),
                f"SELECT user_id, {facet}, updated_at FROM {active_sql}",
            )
        joins = " ".join(
            f"LEFT JOIN {_qualified_table_name(facet)} USING (user_id)"
            for facet in FACETS
            if facet != "profile"
        )
        joined_sql = f"SELECT user_id, {', '.join(FACETS)} FROM {_qualified_table_name('profile')} {joins}"
        register_view(self.workspace, MIRRORED_VIEW, joined_sql)

    def read(self, facet: str) -> DataFrame:
        """Read a replica's non-deleted rows, with each row's ``change_seq`` and whether it was in the snapshot."""
        return self._tables[facet].read().where(col(facet).isNotNull())

    def plan(self, records: DataFrame) -> DataFrame:
        changes = changelog.with_document(
            changelog.with_row(changelog.facet_records(capture.unwrap(records)))
        )
        is_non_object = ~changelog.is_tombstone() & ~doc.is_object("document")
        return changes.select(
            *records.columns,
            "facet",
            changelog.document_json().alias("document"),
            coalesce(
                doc.epoch_micros_field("row", "updated_at"), self._load_time
            ).alias("updated_at"),
            lit(False).alias("was_loaded"),
            coalesce("reason", when(is_non_object, "document_not_object")).alias(
                "reason"
            ),
        )

    def write(self, rows: DataFrame, batch: str) -> None:
        is_rejected = col("reason").isNotNull()
        changes = {
            facet: rows.where(~is_rejected & (col("facet") == facet)).withColumnRenamed(
                "document", facet
            )
            for facet in FACETS
        }
        run_concurrently(
            self.spark,
            lambda: self._merge(changes, batch),
            lambda: self.quarantine.merge(rows.where(is_rejected), batch),
        )
        if self._is_attached:
            self.attach()

    def _merge(self, changes: Mapping[str, DataFrame], batch: str) -> None:
        run_concurrently(
            self.spark,
            *(
                partial(self._tables[facet].merge, df, batch)
                for facet, df in changes.items()
            ),
        )


def _qualified_table_name(facet: str) -> str:
    return f"{USER_NAMESPACE}.user_{facet}"


def _get_latest_changes(rows: DataFrame) -> DataFrame:
    latest_df = latest_per_key(
        rows, ["user_id"], ["change_seq"], bool_or("was_loaded").alias("ever_loaded")
    )
    return latest_df.withColumn("was_loaded", col("ever_loaded"))


def _get_quarantine_table(workspace: Workspace, name: str) -> KeyedTable:
    return open_quarantine_table(
        workspace.spark,
        workspace.path(name),
        SCHEMAS["change_envelopes"],
        ["change_seq"],
    )
