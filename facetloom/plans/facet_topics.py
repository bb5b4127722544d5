"""Jobs that compact, normalise and build history from the four facet topics."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from facetloom.operators import changelog, facet_history
from facetloom.sources.inputs import read_for_parsing
from facetloom.sources.workspace import Workspace

AS_OF_TIMESTAMPS = (datetime(2025, 2, 1, tzinfo=UTC), datetime(2025, 3, 1, tzinfo=UTC))


def facet_latest_state(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compact each facet topic to a table with the latest record per user, excluding deletes."""
    state = changelog.compact(read_for_parsing(spark, data_dir, "facet_changes"))
    return Workspace(spark, output).save("facet_latest_state", state, ["facet"])


def profile_record_restructure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise profiles: rename ``id`` to ``user_id``, validate it against the key, and nest embedded JSON."""
    return changelog.restructure_profiles(
        read_for_parsing(spark, data_dir, "facet_changes")
    )


def facet_merge_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each non-profile record's contribution to a merged event, regardless of its input format."""
    return changelog.merge_forms(read_for_parsing(spark, data_dir, "facet_changes"))


def business_event_per_change(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish a keyed event or tombstone per change, for consumers that need every intermediate state."""
    events = facet_history.build_events_per_change(
        read_for_parsing(spark, data_dir, "facet_changes")
    )
    return (
        Workspace(spark, output)
        .save("business_event_per_change", events)
        .drop("msg_key", "payload")
    )


def facet_history_intervals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write an SCD Type 2 table with a validity interval for every facet version."""
    versions = facet_history.build_version_history(
        read_for_parsing(spark, data_dir, "facet_changes")
    )
    return Workspace(spark, output).save("facet_versions", versions)


def user_view_as_of(
    spark: SparkSession,
    data_dir: str,
    *,
    moments: Sequence[datetime] = AS_OF_TIMESTAMPS,
) -> DataFrame:
    """Rebuild the merged user view as of each timestamp in ``moments``, in one pass over the topics."""
    return facet_history.build_view_as_of(
        read_for_parsing(spark, data_dir, "facet_changes"), moments
    )


def member_change_log(
    spark: SparkSession,
    data_dir: str,
    *,
    members: Sequence[str] = facet_history.AUDITED_MEMBERS,
) -> DataFrame:
    """Derive an audit trail of field-level changes, with old and new values, from the full-row records."""
    return facet_history.detect_member_changes(
        read_for_parsing(spark, data_dir, "facet_changes"), members
    )


def kyc_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count KYC status transitions and measure the time spent in the previous status."""
    return facet_history.summarize_kyc_transitions(
        read_for_parsing(spark, data_dir, "facet_changes")
    )
