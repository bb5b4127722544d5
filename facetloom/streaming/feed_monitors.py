"""Monitoring services for the facet topics. Late-arriving records are never dropped for being late."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    count_if,
    date_trunc,
    greatest,
    least,
    lit,
    max_by,
    octet_length,
    struct,
    when,
)

from facetloom.domain import FACETS, LOG_ORDER
from facetloom.functions.facets import facet_list
from facetloom.operators import bursts, changelog, facet_history, schema_checks
from facetloom.operators.changelog import LOG_POSITION
from facetloom.operators.relational import union_all
from facetloom.sources.inputs import SCHEMAS
from facetloom.sources.tables import AppendTable, KeyedTable
from facetloom.sources.workspace import Workspace, run_concurrently, materialize
from facetloom.streaming.service import AggregateService, Service, StreamSettings

_USER_KEY = ["user_id"]
_FACET_USER_KEY = ["facet", "user_id"]


class SchemaValidator(Service):
    """Forwards valid facet changes unchanged and routes the rest, with their violations, to a dead-letter table."""

    def __init__(self, workspace: Workspace, settings: StreamSettings | None = None):
        super().__init__(workspace, settings)
        schema = SCHEMAS["facet_changes"]
        self.accepted = AppendTable(
            self.spark, workspace.path("accepted_changes"), schema
        )
        self.dead_letters = AppendTable(
            self.spark,
            workspace.path("dead_letters"),
            f"{schema}, violations {schema_checks.VIOLATIONS_TYPE}",
        )

    def plan(self, records: DataFrame) -> DataFrame:
        return changelog.facet_records(records).select(*self.accepted.columns)

    def prepare(self, df: DataFrame, batch: str) -> DataFrame:
        return schema_checks.validate_changes(
            self.without_repeats(df, [*LOG_ORDER, "topic"], batch)
        )

    def write(self, df: DataFrame, batch: str) -> None:
        run_concurrently(
            self.spark,
            lambda: self.accepted.append(df.where("is_valid"), batch),
            lambda: self.dead_letters.append(df.where(~col("is_valid")), batch),
        )

    def read(self) -> DataFrame:
        """Return accepted and rejected counts per facet and user, and whether the latest change was rejected."""
        outputs = {True: self.accepted, False: self.dead_letters}
        records = union_all(
            table.read().withColumn("passed", lit(passed))
            for passed, table in outputs.items()
        )
        passed = col("passed")
        return (
            changelog.facet_records(records)
            .groupBy(*_FACET_USER_KEY)
            .agg(
                count_if(passed).alias("accepted"),
                count_if(~passed).alias("rejected"),
                F.max(when(passed, col("log_offset"))).alias("last_accepted_offset"),
                max_by(~passed, struct(*LOG_ORDER)).alias("is_behind"),
            )
        )


class ThroughputMonitor(Service):
    """Counts deliveries, distinct records, tombstones, unreadable records and bytes per topic and hour."""

    _KEY = ("topic", "window_start")
    _TOTALS = ("deliveries", "records", "tombstones", "unreadable", "payload_bytes")

    def __init__(self, workspace: Workspace, settings: StreamSettings | None = None):
        super().__init__(workspace, settings)
        self._table = KeyedTable(
            self.spark,
            workspace.path("change_throughput"),
            ", ".join(
                [
                    "topic string",
                    "window_start timestamp",
                    *(f"{name} bigint" for name in self._TOTALS),
                ]
            ),
            self._KEY,
            combine=lambda df: df.groupBy(*self._KEY).agg(
                *(F.sum(name).alias(name) for name in self._TOTALS)
            ),
        )

    def plan(self, records: DataFrame) -> DataFrame:
        deliveries_df = changelog.with_row(records).withColumn(
            "window_start", date_trunc("hour", "msg_ts")
        )
        return deliveries_df.select(
            *self._KEY,
            *LOG_ORDER,
            "is_readable",
            octet_length("payload").alias("bytes"),
        )

    def write(self, df: DataFrame, batch: str) -> None:
        increments = {
            "records": lit(1),
            "tombstones": col("bytes").isNull(),
            "unreadable": ~col("is_readable"),
            "payload_bytes": col("bytes"),
        }
        deduplicated_df = self.without_repeats(df, [*LOG_ORDER, "topic"], batch)
        metrics_df = deduplicated_df.withColumns(
            {name: value.cast("bigint") for name, value in increments.items()}
        )
        self._table.merge(
            union_all([metrics_df, df.withColumn("deliveries", lit(1))]).fillna(0),
            batch,
        )

    def read(self) -> DataFrame:
        return self._table.read()


class FacetCompletionMonitor(AggregateService):
    """Tracks when each user first had all four facets, and which are missing or arrived before the profile."""

    table_name = "facet_completion"
    key = ("user_id",)
    schema = "user_id bigint, first_seen timestamp, completed_at timestamp, missing string, before_profile string"

    def plan(self, records: DataFrame) -> DataFrame:
        def arrived_before_profile(facet: str) -> Column:
            return coalesce(col(facet) < col("profile"), col(facet).isNotNull())

        missing_facets = facet_list(lambda facet: col(facet).isNull())
        return (
            changelog.readable_records(records.where(~changelog.is_tombstone()))
            .groupBy("user_id")
            .agg(
                *(
                    F.min(when(col("facet") == facet, col("msg_ts"))).alias(facet)
                    for facet in FACETS
                )
            )
            .select(
                "user_id",
                least(*FACETS).alias("first_seen"),
                when(missing_facets == "", greatest(*FACETS)).alias("completed_at"),
                missing_facets.alias("missing"),
                facet_list(arrived_before_profile).alias("before_profile"),
            )
        )


class StaleOverwriteMonitor(Service):
    """Alerts on every record whose source timestamp is older than that of an earlier record in the log.

    Records must arrive in log order. This keeps the state to one high-water mark per facet and user, and
    any record at or before that log position is treated as a duplicate.
    """

    def __init__(self, workspace: Workspace, settings: StreamSettings | None = None):
        super().__init__(workspace, settings)
        schema = "facet string, shard int, log_offset bigint, user_id bigint, updated_at timestamp"
        self._alerts = AppendTable(
            self.spark,
            workspace.path("stale_overwrites"),
            f"{schema}, newest_before timestamp",
        )
        self._seen = KeyedTable(
            self.spark,
            workspace.path("newest_changes"),
            schema,
            _FACET_USER_KEY,
            combine=_aggregate_timestamps,
            clustered_by=_USER_KEY,
        )

    def plan(self, records: DataFrame) -> DataFrame:
        return facet_history.extract_source_timestamps(records).drop("msg_ts")

    def write(self, df: DataFrame, batch: str) -> None:
        # The state table is written last, so a batch already merged into it is fully processed.
        if self._seen.has_merged(batch):
            return
        state_df = materialize(self._seen.read(df.select(*_FACET_USER_KEY).distinct()))
        last_positions_df = state_df.select(
            *_FACET_USER_KEY, struct(*LOG_ORDER).alias("reached")
        )
        is_new = col("reached").isNull() | (struct(*LOG_ORDER) > col("reached"))
        new_df = (
            df.distinct()
            .join(last_positions_df, _FACET_USER_KEY, "left")
            .where(is_new)
            .drop("reached")
        )
        self._alerts.append(
            facet_history.find_stale_overwrites(new_df, state_df), batch
        )
        self._seen.merge(df, batch)

    def read(self) -> DataFrame:
        return self._alerts.read()


class EditSessionizer(Service):
    """Sessionizes each user's changes into bursts, in which consecutive changes are at most ``gap_seconds`` apart.

    Spark's session windows require a watermark, which would drop late records. Here a late record reopens
    stored bursts and may merge them. Superseded bursts remain in the table with a null ``changes`` value.
    """

    def __init__(
        self,
        workspace: Workspace,
        settings: StreamSettings | None = None,
        *,
        gap_seconds: int = 300,
    ):
        super().__init__(workspace, settings)
        self._gap = gap_seconds
        self._table = KeyedTable(
            self.spark,
            workspace.path("edit_bursts"),
            "user_id bigint, burst_start timestamp, burst_end timestamp, changes bigint, facets array<string>",
            ["user_id", "burst_start"],
            clustered_by=_USER_KEY,
        )

    def plan(self, records: DataFrame) -> DataFrame:
        return changelog.facet_records(records).select(
            *LOG_POSITION, "user_id", "msg_ts"
        )

    def prepare(self, df: DataFrame, batch: str) -> DataFrame:
        return bursts.build_partial_bursts(
            self.without_repeats(df, [*LOG_ORDER, "facet"], batch), self._gap
        )

    def write(self, df: DataFrame, batch: str) -> None:
        stored_df = materialize(
            bursts.find_affected_bursts(
                self._live(df.select("user_id").distinct()), df, self._gap
            )
        )
        merged_df = bursts.merge_bursts(df.unionByName(stored_df), self._gap)
        previous_df = stored_df.select(
            *self._table.key, col("changes").alias("changes_before")
        )
        joined_df = merged_df.join(previous_df, self._table.key, "full")
        self._table.merge(
            joined_df.where(~col("changes").eqNullSafe(col("changes_before"))), batch
        )

    def read(self) -> DataFrame:
        return self._live().withColumn("facets", array_join("facets", ","))

    def _live(self, users: DataFrame | None = None) -> DataFrame:
        return self._table.read(users).where(col("changes").isNotNull())


def _aggregate_timestamps(stamps: DataFrame) -> DataFrame:
    grouped = stamps.groupBy(*_FACET_USER_KEY)
    aggregated_df = grouped.agg(
        F.max(struct(*LOG_ORDER)).alias("last"), F.max("updated_at").alias("updated_at")
    )
    return aggregated_df.select("*", "last.*")
