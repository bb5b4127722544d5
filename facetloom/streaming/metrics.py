"""Services that maintain marketing metrics incrementally, without dropping late-arriving records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    struct,
    when,
)

from facetloom.domain import (
    CONVERSION_COMPLETED,
    CONVERSION_INITIATED,
    LOG_ORDER,
    LOGIN,
)
from facetloom.functions.facets import has_consent, typed_field
from facetloom.operators import changelog, engagement
from facetloom.operators.engagement import is_type
from facetloom.operators.marketing import MARKETING_FACETS
from facetloom.operators.relational import cache_partitioned, union_all
from facetloom.sources.tables import KeyedTable
from facetloom.sources.workspace import Workspace, materialize
from facetloom.streaming.service import Service, StreamSettings

_COUNTED_TYPES = {
    "login_count": LOGIN,
    "initiated": CONVERSION_INITIATED,
    "completed": CONVERSION_COMPLETED,
}


class EngagementCounts(Service):
    """Counts logins and conversion steps per user."""

    reads_batch_once = True

    def __init__(self, workspace: Workspace, settings: StreamSettings | None = None):
        super().__init__(workspace, settings)
        schema = "user_id bigint, login_count bigint, initiated bigint, completed bigint, last_login_at timestamp"
        self._table = KeyedTable(
            self.spark,
            workspace.path("engagement_counts"),
            schema,
            ["user_id"],
            combine=_aggregate_engagement,
        )

    def plan(self, records: DataFrame) -> DataFrame:
        valid_df = records.where(col("user_id").isNotNull())
        return valid_df.select("activity_id", "user_id", "activity_type", "occurred_at")

    def write(self, df: DataFrame, batch: str) -> None:
        counts = {
            name: when(is_type(activity_type), 1).otherwise(0)
            for name, activity_type in _COUNTED_TYPES.items()
        }
        metric_columns = counts | {
            "last_login_at": when(is_type(LOGIN), col("occurred_at"))
        }
        self._table.merge(
            self.without_repeats(df, ["activity_id"], batch).withColumns(
                metric_columns
            ),
            batch,
        )

    def read(self) -> DataFrame:
        return self._table.read()


class ActiveUserTable(KeyedTable):
    """The estimated active user count and its HyperLogLog sketch for each time zone."""

    def __init__(self, workspace: Workspace):
        schema = "preferences_timezone string, active_users bigint, sketch binary"
        super().__init__(
            workspace.spark,
            workspace.path("active_user_estimates"),
            schema,
            ["preferences_timezone"],
        )


class ActiveUserEstimates(Service):
    """Estimates active users with one HyperLogLog sketch per time zone.

    Adding a user to a sketch is idempotent, so no deduplication state is kept for users or activities.
    """

    reads_batch_once = True

    def __init__(
        self,
        workspace: Workspace,
        preferences: DataFrame,
        settings: StreamSettings | None = None,
    ):
        super().__init__(workspace, settings)
        self._zones = cache_partitioned(
            materialize(engagement.preferred_timezones(preferences)), "user_id"
        )
        self._table = ActiveUserTable(workspace)

    def plan(self, records: DataFrame) -> DataFrame:
        return engagement.logins(records).select("user_id")

    def write(self, df: DataFrame, batch: str) -> None:
        batch_sketches_df = (
            df.distinct()
            .join(self._zones, "user_id")
            .groupBy(col("timezone").alias("preferences_timezone"))
            .agg(hll_sketch_agg("user_id", engagement.SKETCH_PRECISION).alias("sketch"))
        )
        grouped = union_all([batch_sketches_df, self._table.read()]).groupBy(
            "preferences_timezone"
        )
        merged_df = grouped.agg(hll_union_agg("sketch").alias("sketch"))
        self._table.merge(
            merged_df.withColumn("active_users", hll_sketch_estimate("sketch")), batch
        )

    def read(self) -> DataFrame:
        return self._table.read().drop("sketch")


class ConversionMatcher(Service):
    """Matches each conversion's earliest start with its first completion within ``hours``.

    An earlier start may arrive late and change which completion matches. Completions are therefore stored
    in a table, and each batch recomputes the matches for the conversions it affects.
    """

    def __init__(
        self,
        workspace: Workspace,
        settings: StreamSettings | None = None,
        *,
        hours: int = 24,
    ):
        super().__init__(workspace, settings)
        self._hours = hours
        self._completions = KeyedTable(
            self.spark,
            workspace.path("conversion_completions"),
            "conversion_id bigint, completed_at timestamp",
            ["conversion_id", "completed_at"],
            combine=lambda df: df.distinct(),
            clustered_by=["conversion_id"],
        )
        self._conversions = KeyedTable(
            self.spark,
            workspace.path("conversions"),
            "conversion_id bigint, user_id bigint, initiated_at timestamp, completed_at timestamp, activity_id bigint",
            ["conversion_id"],
            clustered_by=["conversion_id"],
        )

    def plan(self, records: DataFrame) -> DataFrame:
        is_step = is_type(CONVERSION_INITIATED) | is_type(CONVERSION_COMPLETED)
        steps_df = records.where(
            is_step & col("conversion_id").isNotNull() & col("occurred_at").isNotNull()
        )
        return steps_df.drop("channel", "received_at")

    def write(self, df: DataFrame, batch: str) -> None:
        keys_df = materialize(df.select("conversion_id").distinct())
        completed_df = df.where(is_type(CONVERSION_COMPLETED)).withColumnRenamed(
            "occurred_at", "completed_at"
        )
        initiated_df = df.where(is_type(CONVERSION_INITIATED)).withColumnRenamed(
            "occurred_at", "initiated_at"
        )
        self._completions.merge(completed_df, batch)
        starts_df = materialize(
            engagement.earliest_conversion_starts(
                union_all([initiated_df, self._conversions.read(keys_df)])
            )
        )
        matched_df = engagement.match_completions(
            starts_df, self._completions.read(keys_df), self._hours
        )
        self._conversions.merge(matched_df, batch)

    def read(self) -> DataFrame:
        return (
            self._conversions.read()
            .drop("activity_id")
            .withColumn("converted", isnotnull("completed_at"))
        )


class TimezonePopulation(Service):
    """Counts users with a profile, and how many of them have consented, per preferred time zone.

    Counts are updated incrementally: each batch subtracts its users' previous state and adds their current
    state, so unaffected users are never recounted.
    """

    def __init__(self, workspace: Workspace, settings: StreamSettings | None = None):
        super().__init__(workspace, settings)
        version_type = "struct<log_offset: bigint, shard: int, is_live: boolean, timezone: string, consents: boolean>"
        self._users = KeyedTable(
            self.spark,
            workspace.path("timezone_members"),
            ", ".join(
                [
                    "user_id bigint",
                    *(f"{facet} {version_type}" for facet in MARKETING_FACETS),
                ]
            ),
            ["user_id"],
            combine=_get_latest_facets,
            clustered_by=["user_id"],
        )
        self._counts = KeyedTable(
            self.spark,
            workspace.path("timezone_population"),
            "timezone string, users bigint, consented_users bigint",
            ["timezone"],
        )

    def plan(self, records: DataFrame) -> DataFrame:
        version = struct(
            *LOG_ORDER,
            (~changelog.is_tombstone()).alias("is_live"),
            typed_field("timezone", "document").alias("timezone"),
            has_consent("document").alias("consents"),
        )
        versions_df = changelog.documents(records, MARKETING_FACETS).withColumn(
            "version", version
        )
        facet_columns = (
            when(col("facet") == facet, col("version")).alias(facet)
            for facet in MARKETING_FACETS
        )
        return versions_df.select("user_id", *facet_columns)

    def write(self, df: DataFrame, batch: str) -> None:
        before_df = materialize(self._users.read(df.select("user_id").distinct()))
        after_df = _get_latest_facets(df.unionByName(before_df))
        combined_df = union_all(
            [
                _compute_count_deltas(after_df, 1),
                _compute_count_deltas(before_df, -1),
                self._counts.read(),
            ]
        )
        counts_df = combined_df.groupBy("timezone").agg(
            *(F.sum(name).alias(name) for name in ("users", "consented_users"))
        )
        # Merge counts first: on a retry they skip this batch, whether or not the user state was updated.
        self._counts.merge(counts_df, batch)
        self._users.merge(df, batch)

    def read(self) -> DataFrame:
        return self._counts.read().where(col("users") > 0)


def _aggregate_engagement(shares: DataFrame) -> DataFrame:
    counts = (F.sum(name).alias(name) for name in _COUNTED_TYPES)
    return shares.groupBy("user_id").agg(
        *counts, F.max("last_login_at").alias("last_login_at")
    )


def _get_latest_facets(users: DataFrame) -> DataFrame:
    return users.groupBy("user_id").agg(
        *(F.max(facet).alias(facet) for facet in MARKETING_FACETS)
    )


def _compute_count_deltas(users: DataFrame, sign: int) -> DataFrame:
    """Return each user's signed contribution to the counts for their time zone."""
    eligible_df = users.where(
        col("profile.is_live") & col("preferences.timezone").isNotNull()
    )
    return eligible_df.select(
        "preferences.timezone",
        lit(sign).alias("users"),
        when(col("privacy.consents"), sign).otherwise(0).alias("consented_users"),
    )
