"""The table service and the tables it maintains from the merged events topic.

In addition to the user id, the four facets as strings and the two timestamps, each row stores the log
position of its source record. This makes "latest" deterministic. Processing time alone would not, because
it is the same for every record in a batch.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime, timedelta
from functools import partial
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, current_timestamp, lit, to_date, when

from facetloom.domain import FACETS, LOG_ORDER
from facetloom.functions import documents as doc
from facetloom.functions.facets import parse_key_user_id
from facetloom.functions.text import parse_id
from facetloom.operators import event_history, events, marketing, segments
from facetloom.operators.relational import latest_per_key
from facetloom.sources.inputs import SCHEMAS
from facetloom.sources.tables import (
    AppendTable,
    KeyedTable,
    open_quarantine_table,
    make_unique_batch_name,
)
from facetloom.sources.workspace import Workspace, run_concurrently
from facetloom.streaming.service import Service, StreamSettings

_USER_FACET_COLUMNS_DDL = ", ".join(f"{name} string" for name in ("user_id", *FACETS))
_METADATA_COLUMNS_DDL = "event_time timestamp, ingestion_ts timestamp, shard int, log_offset bigint, msg_ts timestamp, ingest_day date"
_PARTITION_COLUMNS = ["ingest_day"]
_ORDERING_COLUMNS = ("ranked_at", *LOG_ORDER, "revision")
_ONE_MICROSECOND = timedelta(microseconds=1)


class EventSink(Protocol):
    """A table that the table service writes to."""

    needs_distinct_records: bool
    """Whether records must be deduplicated before they are written."""
    passes: int
    """Number of times ``absorb`` reads its input."""

    def absorb(self, df: DataFrame, batch: str) -> None:
        """Write a batch of records with the schema returned by ``events.to_table_rows``."""

    def truncate(self) -> list[str]:
        """Remove all rows, keeping the schema and partitioning. Return the directories that hold the old data."""


class HistoryTable(AppendTable):
    """Every record in the topic, partitioned by the date of ``ingestion_ts``."""

    name = "user_profile_snapshot"
    needs_distinct_records = True
    passes = 1

    def __init__(self, workspace: Workspace):
        schema = f"{_USER_FACET_COLUMNS_DDL}, {_METADATA_COLUMNS_DDL}"
        super().__init__(
            workspace.spark, workspace.path(self.name), schema, _PARTITION_COLUMNS
        )

    def absorb(self, df: DataFrame, batch: str) -> None:
        self.append(df, batch)

    def backfill(self, records: DataFrame) -> None:
        """Backfill full days of retained records, partitioned by the date of ``msg_ts``.

        Replaces any previous backfill of the same days and leaves all other days unchanged.
        """
        dated_df = (
            records.distinct()
            .withColumn("ingest_day", to_date("msg_ts"))
            .hint("rebalance", *_PARTITION_COLUMNS)
        )
        self.append(events.to_table_rows(dated_df, col("msg_ts")), "backfill")

    def between(self, start: datetime, end: datetime) -> DataFrame:
        """Return the rows ingested in ``[start, end)``, reading only the matching partitions."""
        df = self.read(
            lambda day: _format_utc_date(start)
            <= day
            <= _format_utc_date(end - _ONE_MICROSECOND)
        )
        return df.where((col("ingestion_ts") >= start) & (col("ingestion_ts") < end))

    def expire(self, cut: datetime) -> list[str]:
        """Remove rows older than ``cut``, except each user's latest. Later partitions are unchanged.

        Returns the directories from earlier runs that hold only expired rows, which the caller may delete.
        """
        return self.retain(
            lambda day: day <= _format_utc_date(cut - _ONE_MICROSECOND),
            partial(event_history.unexpired, cut=cut),
        )


class _LatestPerUserTable(KeyedTable):
    """Base class for tables that hold the latest record for each user.

    Users are soft-deleted so that an older event cannot restore them. ``revision`` counts the corrections
    to a row, so each correction takes precedence over the record it corrects. Records are ordered by
    ``ranked_at``, if set, and then by log position.
    """

    name: str
    needs_distinct_records = False
    passes = 1

    def __init__(self, workspace: Workspace, columns_ddl: str, key: str = "user_id"):
        super().__init__(
            workspace.spark,
            workspace.path(self.name),
            f"{columns_ddl}, {_METADATA_COLUMNS_DDL}, ranked_at timestamp, revision int, is_deleted boolean",
            [key],
            combine=lambda df: latest_per_key(
                df.where(col(key).isNotNull()), [key], _ORDERING_COLUMNS
            ),
            partition_by=_PARTITION_COLUMNS,
        )

    def read(self, keys_df: DataFrame | None = None) -> DataFrame:
        return super().read(keys_df).where(~col("is_deleted"))

    def as_sql(self) -> str:
        """Return a SQL query for the current snapshot of the table."""
        latest_sql = self.newest_sql(_ORDERING_COLUMNS)
        return f"SELECT * EXCEPT (ranked_at, revision, is_deleted) FROM ({latest_sql}) WHERE NOT is_deleted"

    def _one_per_key(self, df: DataFrame) -> DataFrame:
        defaults = {
            "ranked_at": lit(None).cast("timestamp"),
            "revision": lit(0),
            "is_deleted": lit(False),
        }
        missing_columns = {
            name: value for name, value in defaults.items() if name not in df.columns
        }
        return super()._one_per_key(df.withColumns(missing_columns))


class LatestTable(_LatestPerUserTable):
    """The latest event for each user. Each upsert replaces the whole row.

    Events are ordered by log position. With ``guarded`` they are ordered by ``msg_ts``, so a replayed or
    late event cannot overwrite a newer one. With ``by_id``, users are keyed by their numeric id rather than
    the raw string. With ``deletes``, which implies ``by_id``, a tombstone deletes the user in its message key.
    ``signed_ids`` allows negative ids, for events whose ids are known to be database keys. ``followers``
    are downstream tables, refreshed from the rows that each batch changes in this one.
    """

    name = "user_profile_latest"
    passes = 2

    def __init__(
        self,
        workspace: Workspace,
        *,
        guarded: bool = False,
        by_id: bool = False,
        deletes: bool = False,
        signed_ids: bool = False,
        followers: Sequence[EventSink] = (),
    ):
        super().__init__(workspace, _USER_FACET_COLUMNS_DDL)
        self.quarantine = open_quarantine_table(
            self.spark,
            workspace.path("event_quarantine"),
            SCHEMAS["business_events"],
            events.LOG_POSITION_COLUMNS,
        )
        self._guarded = guarded
        self._by_id = by_id or deletes
        self._deletes = deletes
        self._signed = signed_ids
        self._followers = followers

    def absorb(self, df: DataFrame, batch: str) -> None:
        is_tombstone = col("payload").isNull()
        user_id = (
            parse_id(col("user_id"), signed=self._signed)
            if self._by_id
            else col("user_id")
        )
        if self._deletes:
            user_id = when(
                is_tombstone, parse_key_user_id(col("msg_key"), signed=self._signed)
            ).otherwise(user_id)
        reason = (
            when(is_tombstone, "tombstone_without_id" if self._deletes else "tombstone")
            .when(col("user_id").isNotNull(), "user_not_an_id")
            .when(doc.is_object(doc.parse("payload")), "no_user")
            .otherwise("payload_not_object")
        )
        keyed_df = df.withColumns(
            {"user_id": user_id.cast("string"), "is_deleted": is_tombstone}
        )
        if self._guarded:
            keyed_df = keyed_df.withColumn("ranked_at", col("msg_ts"))
        rejected_df = df.where(user_id.isNull()).withColumn("reason", reason)
        run_concurrently(
            self.spark,
            lambda: self.merge(keyed_df, batch),
            lambda: self.quarantine.merge(rejected_df, batch),
        )
        self._refresh_followers(batch)

    def load(self, records: DataFrame) -> None:
        """Upsert retained records into the table in a single batch."""
        self.absorb(
            events.to_table_rows(records, current_timestamp()),
            make_unique_batch_name("load"),
        )

    def correct(self, df: DataFrame) -> None:
        """Replace rows with corrected copies. The user's next event overwrites the correction."""
        batch = make_unique_batch_name("correction")
        self.merge(df.withColumn("revision", col("revision") + 1), batch)
        self._refresh_followers(batch)

    def truncate(self) -> list[str]:
        return super().truncate() + [
            path for sink in self._followers for path in sink.truncate()
        ]

    def _refresh_followers(self, batch: str) -> None:
        for sink in self._followers:
            sink.absorb(self.last_merged(), batch)


class MarketingTable(_LatestPerUserTable):
    """Contact details, preferred times and consent for every user with a numeric id."""

    name = "marketing_profile_latest"

    def __init__(self, workspace: Workspace, *, signed_ids: bool = False):
        super().__init__(
            workspace,
            "user_id bigint, email string, zipcode string, notification_time string, "
            "marketing_consent string, eligibleAt timestamp",
        )
        self._signed = signed_ids

    def absorb(self, df: DataFrame, batch: str) -> None:
        self.merge(self._profiles(df), batch)

    def fill(self, records: DataFrame) -> list[str]:
        """Overwrite the table with each user's latest event in the retained records; see ``replace``."""
        latest_df = events.to_table_rows(
            events.get_latest_records(records), current_timestamp()
        )
        return self.replace(self._profiles(latest_df))

    def _profiles(self, df: DataFrame) -> DataFrame:
        output_columns = {
            "user_id": parse_id(col("user_id"), signed=self._signed),
            "marketing_consent": col("marketing_consent").cast("string"),
            "eligibleAt": col("eligible_at"),
        }
        return marketing.with_profile_columns(df).withColumns(output_columns)


class CampaignProfileTable(_LatestPerUserTable):
    """Marketing profiles in the schema the campaign tools expect: string ids and boolean consent.

    Segments are assigned by ``segment_model``, the output of ``segments.fit``, and are null without a model.
    """

    name = "marketing_campaign_profile"

    def __init__(self, workspace: Workspace, segment_model: DataFrame | None = None):
        super().__init__(
            workspace,
            "userId string, email string, zipcode string, preferredTime string, marketingConsent boolean, "
            "campaignSegment string, eligibleAt timestamp",
            key="userId",
        )
        self._segment_model = segment_model

    def absorb(self, df: DataFrame, batch: str) -> None:
        if self._segment_model is None:
            df = df.withColumn("segment", lit(None))
        else:
            df = segments.assign_segments(segments.with_traits(df), self._segment_model)
        output_columns = {
            "userId": col("user_id"),
            "preferredTime": col("notification_time"),
            "marketingConsent": col("marketing_consent"),
            "campaignSegment": col("segment").cast("string"),
            "eligibleAt": col("eligible_at"),
        }
        self.merge(
            marketing.with_profile_columns(df).withColumns(output_columns), batch
        )


class TableService(Service):
    """Parses and timestamps each event once, then writes the batch to all ``tables``.

    A single query feeds every table, so they start at the same record and share the same timestamps.
    Any failed write stops the service.
    """

    def __init__(
        self,
        workspace: Workspace,
        tables: Sequence[EventSink],
        settings: StreamSettings | None = None,
    ):
        super().__init__(workspace, settings)
        self._tables = tables
        self.reads_batch_once = sum(table.passes for table in tables) == 1

    def plan(self, records: DataFrame) -> DataFrame:
        # In a streaming query this is the batch timestamp, which is stable across retries.
        return records.withColumn("ingestion_ts", current_timestamp())

    def prepare(self, df: DataFrame, batch: str) -> DataFrame:
        # Upserts into keyed tables are idempotent, so only history tables need deduplication state.
        if any(table.needs_distinct_records for table in self._tables):
            df = self.without_repeats(df, LOG_ORDER, batch)
        return events.to_table_rows(df, col("ingestion_ts"))

    def write(self, df: DataFrame, batch: str) -> None:
        run_concurrently(
            self.spark, *(partial(table.absorb, df, batch) for table in self._tables)
        )

    def reset(self) -> list[str]:
        """Reset the service and truncate its tables so that the next run rebuilds them."""
        return [
            path for table in self._tables for path in table.truncate()
        ] + super().reset()


def _format_utc_date(timestamp: datetime) -> str:
    return timestamp.astimezone(UTC).date().isoformat()
