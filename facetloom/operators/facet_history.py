"""History derived from the facet topics: versions, field changes and point-in-time views."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    explode,
    inline,
    lit,
    struct,
    unix_micros,
    when,
)

from facetloom.domain import FACETS, LOG_ORDER, FIELDS_BY_NAME, TIME_ORDER
from facetloom.functions import documents as doc
from facetloom.functions.facets import facet_list, merged_event, record_key, typed_field
from facetloom.operators import changelog
from facetloom.operators.changelog import LOG_POSITION, is_tombstone
from facetloom.operators.relational import with_columns_once, union_all
from facetloom.operators.timeline import (
    Timeline,
    lead,
    max_before,
    last_non_null,
    lag,
    running_count,
)

AUDITED_MEMBERS = (
    "email",
    "phone",
    "address",
    "language",
    "timezone",
    "gdpr_consent",
    "marketing_consent",
    "kyc_status",
)

# One representative field per facet, used in summaries of a user's state.
SUMMARY_MEMBERS = ("email", "language", "marketing_consent", "kyc_status")

_MICROS_PER_HOUR = 3_600_000_000


def build_version_history(changes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with the validity interval and end reason of each facet version."""
    records = (
        changelog.readable_records(changes)
        .select("facet", "user_id", *TIME_ORDER, "payload")
        .distinct()
    )
    change_event = struct(
        "msg_ts", when(is_tombstone(), "delete").otherwise("update").alias("kind")
    )
    return (
        Timeline.of(records, ["facet", "user_id"], TIME_ORDER)
        .add(version_no=running_count(~is_tombstone()), ending=lead(change_event))
        .rows()
        .where(~is_tombstone())
        .select(
            "facet",
            "user_id",
            "version_no",
            col("msg_ts").alias("valid_from"),
            col("ending.msg_ts").alias("valid_to"),
            col("ending.kind").alias("ended_by"),
            "payload",
        )
    )


def build_view_as_of(changes: DataFrame, as_of_times: Sequence[datetime]) -> DataFrame:
    """Build a snapshot of the merged view at each of ``as_of_times``, for users with a live profile."""
    records = changelog.documents(changes.where(col("msg_ts") <= max(as_of_times)))
    version = struct(
        *TIME_ORDER,
        (~is_tombstone()).alias("is_live"),
        *_extract_facet_members(SUMMARY_MEMBERS),
    )
    states = (
        records.select("user_id", "facet", "msg_ts", version.alias("version"))
        .withColumn("as_of", explode(lit(sorted(set(as_of_times)))))
        .where(col("msg_ts") <= col("as_of"))
        .groupBy("as_of", "user_id")
        .agg(*changelog.latest_facet_aggregates(col("version")))
    )
    return states.where("profile.is_live").select(
        "as_of",
        "user_id",
        facet_list(lambda facet: col(facet)["is_live"]).alias("facets"),
        *(f"{FIELDS_BY_NAME[name][0]}.{name}" for name in SUMMARY_MEMBERS),
    )


def build_events_per_change(changes: DataFrame) -> DataFrame:
    """Build a merged event, with a key and sequence number, for each change to a user with a profile.

    Deleting a live profile emits a tombstone, with ``is_deleted`` set and a null ``payload``. The other
    facets are retained and included again if the profile is recreated.
    """
    document_cols = changelog.document_json().alias(
        "json"
    ), changelog.profile_updated_at().alias("updated_at")
    state = struct(*document_cols, *_extract_facet_members(SUMMARY_MEMBERS))
    records = (
        changelog.usable_records(changes)
        .select("user_id", *LOG_POSITION, state.alias("state"))
        .distinct()
    )

    def when_facet(facet: str, value: Column) -> Column:
        return when(col("facet") == facet, value)

    is_profile_upsert = when_facet("profile", col("state.json").isNotNull())
    has_profile = col("has_profile")
    emits_event = has_profile | col("had_profile")
    # Forward-fill documents only in the last step, so each materialized or shuffled row holds just its own document.
    events = (
        Timeline.of(records, ["user_id"], [*LOG_ORDER, "facet"])
        .add(
            has_profile=last_non_null(is_profile_upsert),
            had_profile=last_non_null(is_profile_upsert, before=True),
        )
        .add(
            event_no=running_count(emits_event),
            **{
                facet: last_non_null(when_facet(facet, col("state")))
                for facet in FACETS
            },
        )
        .rows()
        .where(emits_event)
        .select(
            "user_id",
            "event_no",
            "facet",
            "log_offset",
            (~has_profile).alias("is_deleted"),
            *(
                when(has_profile, col(FIELDS_BY_NAME[name][0])[name]).alias(name)
                for name in SUMMARY_MEMBERS
            ),
            *(col(facet)["json"].alias(facet) for facet in FACETS),
            "profile.updated_at",
        )
    )
    message_cols = {
        "msg_key": record_key(col("user_id")),
        "payload": when(~col("is_deleted"), merged_event()),
    }
    return events.withColumns(message_cols).drop(*FACETS, "updated_at")


def detect_member_changes(
    changes: DataFrame, fields: Sequence[str] = AUDITED_MEMBERS
) -> DataFrame:
    """Return one row per record and field whose value differs from the user's previous record for that facet."""
    records = (
        changelog.documents(changes)
        .select("user_id", *LOG_POSITION, "msg_ts", *_extract_facet_members(fields))
        .distinct()
    )
    comparisons = [
        struct(
            lit(name).alias("member"),
            col("before")[name].cast("string").alias("old_value"),
            col(name).cast("string").alias("new_value"),
        )
        for name in fields
    ]
    return (
        Timeline.of(records, ["facet", "user_id"], LOG_ORDER)
        .add(before=lag(struct(*fields)))
        .rows()
        .select("user_id", "shard", "log_offset", "msg_ts", inline(array(*comparisons)))
        .where(~col("old_value").eqNullSafe(col("new_value")))
        .select(
            "user_id",
            "member",
            "shard",
            "log_offset",
            "msg_ts",
            "old_value",
            "new_value",
        )
    )


def summarize_kyc_transitions(changes: DataFrame) -> DataFrame:
    """Count KYC status transitions and compute the mean time spent in the previous status."""
    statuses = (
        changelog.documents(changes, ["compliance"])
        .select(
            "user_id",
            *TIME_ORDER,
            typed_field("kyc_status", "document").alias("to_status"),
        )
        .where(col("to_status").isNotNull())
        .distinct()
    )
    wait_micros = unix_micros("msg_ts") - unix_micros("entered_at")
    return (
        Timeline.of(statuses, ["user_id"], TIME_ORDER)
        .add(from_status=lag(col("to_status")))
        .where(~col("from_status").eqNullSafe(col("to_status")))
        .add(entered_at=lag(col("msg_ts")))
        .rows()
        .where(col("from_status").isNotNull())
        .groupBy("from_status", "to_status")
        .agg(
            count("*").alias("transitions"),
            count_distinct("user_id").alias("users"),
            (avg(wait_micros) / _MICROS_PER_HOUR).alias("mean_wait_hours"),
        )
    )


def extract_source_timestamps(changes: DataFrame) -> DataFrame:
    """Extract the source row's ``updated_at`` from each facet record, dropping records without one."""
    records = changelog.facet_records(changes).withColumn("row", doc.parse("payload"))
    timestamped = with_columns_once(
        records, updated_at=doc.epoch_micros_field("row", "updated_at")
    )
    return timestamped.where(col("updated_at").isNotNull()).select(
        *LOG_POSITION, "user_id", "msg_ts", "updated_at"
    )


def find_stale_overwrites(
    new_records: DataFrame, high_watermarks: DataFrame
) -> DataFrame:
    """Find out-of-order records, whose ``updated_at`` is older than that of an earlier record for the same key.

    ``high_watermarks`` holds the latest log position and maximum ``updated_at`` processed so far for each
    facet and user. ``new_records`` must be deduplicated and come after those positions.
    """
    records = union_all(
        [
            high_watermarks.withColumn("is_new", lit(False)),
            new_records.withColumn("is_new", lit(True)),
        ]
    )
    return (
        Timeline.of(records, ["facet", "user_id"], LOG_ORDER)
        .add(newest_before=max_before(col("updated_at")))
        .rows()
        .where(col("is_new") & (col("updated_at") < col("newest_before")))
        .select(*LOG_POSITION, "user_id", "updated_at", "newest_before")
    )


def _extract_facet_members(fields: Sequence[str]) -> list[Column]:
    """Extract typed fields from a record's document. Fields that belong to another facet are null."""
    return [
        when(
            col("facet") == FIELDS_BY_NAME[name][0], typed_field(name, "document")
        ).alias(name)
        for name in fields
    ]
