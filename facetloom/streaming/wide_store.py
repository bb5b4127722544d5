"""Streaming services that consume the wide store's write log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from facetloom.functions.facets import record_key
from facetloom.operators import wide
from facetloom.sources.tables import AppendTable, KeyedTable
from facetloom.sources.workspace import Workspace
from facetloom.streaming.service import Service, StreamSettings


class WideRowMerger(Service):
    """Merges cell-level writes into one row per user. Tolerates late and duplicate writes."""

    reads_batch_once = True

    def __init__(self, workspace: Workspace, settings: StreamSettings | None = None):
        super().__init__(workspace, settings)
        self.table = KeyedTable(
            self.spark,
            workspace.path("wide_rows"),
            wide.ROW_SCHEMA,
            ["user_id"],
            combine=wide.newest_cells,
        )

    def plan(self, stream_df: DataFrame) -> DataFrame:
        return wide.to_partial_rows(stream_df)

    def write(self, batch_df: DataFrame, batch_id: str) -> None:
        self.table.merge(batch_df, batch_id)

    def read(self) -> DataFrame:
        """Read the full table in its consumer-facing form, without internal metadata."""
        return wide.to_published_rows(self.table.read())


class FacetFeedSplitter(Service):
    """Splits the write log into one keyed change feed per public cell."""

    reads_batch_once = True

    def __init__(self, workspace: Workspace, settings: StreamSettings | None = None):
        super().__init__(workspace, settings)
        self.table = AppendTable(
            self.spark,
            workspace.path("facet_feeds"),
            "write_no bigint, facet string, user_id bigint, write_ts timestamp, is_delete boolean, "
            "document string, msg_key string",
            ["facet"],
        )

    def plan(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.drop("internal_metadata")

    def prepare(self, batch_df: DataFrame, batch_id: str) -> DataFrame:
        deduped_df = self.without_repeats(batch_df, ["write_no"], batch_id)
        return wide.to_facet_feed(deduped_df).withColumn(
            "msg_key", record_key(col("user_id"))
        )

    def write(self, batch_df: DataFrame, batch_id: str) -> None:
        self.table.append(batch_df, batch_id)

    def read(self) -> DataFrame:
        return self.table.read().drop("msg_key")
