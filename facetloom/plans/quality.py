"""Jobs that validate documents against their schemas and monitor feed health.

The four table contract checks accept a JSON Schema file as ``schema`` for testing a new schema version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline, when

from facetloom.domain import SERVED_CITY
from facetloom.operators import changelog, monitoring, schema_checks
from facetloom.sources.inputs import read_facet_tables, read_for_parsing, read_table
from facetloom.sources.json_schema import read_json_schema
from facetloom.sources.workspace import Workspace
from facetloom.streaming.feed_monitors import (
    EditSessionizer,
    FacetCompletionMonitor,
    SchemaValidator,
    StaleOverwriteMonitor,
    ThroughputMonitor,
)
from facetloom.streaming.replay import replay


def profile_contract_check(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    schema: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Split profiles into clean and quarantined records; return all violations, including exempted ones.

    Unless ``strict`` is set, a profile may omit ``id`` or use ``name`` instead of ``full_name``.
    """
    return _run_contract_check(
        Workspace(spark, output), data_dir, "profile", schema, strict
    )


def preferences_contract_check(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    schema: str | None = None,
) -> DataFrame:
    """Split preferences into clean and quarantined records; return the violations, including those in array items."""
    return _run_contract_check(
        Workspace(spark, output), data_dir, "preferences", schema
    ).drop("excused")


def privacy_contract_check(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    schema: str | None = None,
) -> DataFrame:
    """Split privacy documents into clean and quarantined records; return the violations."""
    return _run_contract_check(
        Workspace(spark, output), data_dir, "privacy", schema
    ).drop("excused")


def compliance_contract_check(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    schema: str | None = None,
) -> DataFrame:
    """Split compliance documents into clean and quarantined records; return the violations."""
    return _run_contract_check(
        Workspace(spark, output), data_dir, "compliance", schema
    ).drop("excused")


def malformed_record_triage(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Write facet records that cannot be parsed or enriched, with the reason, partitioned by ``handling``.

    With ``strict``, the job fails on any record that would be quarantined.
    """
    validated_df = changelog.validate_records(
        read_for_parsing(spark, data_dir, "facet_changes"), strict=strict
    )
    malformed_df = changelog.with_limit_reasons(
        validated_df.where(col("reason").isNotNull())
    )
    report_df = malformed_df.select(
        *changelog.LOG_POSITION, "user_id", "reason", "handling", "payload"
    )
    return Workspace(spark, output).save(
        "malformed_records", report_df.distinct(), ["handling"]
    )


def business_event_quality_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily counts of facets in published events that conform to their schemas."""
    return monitoring.compute_daily_event_quality(
        read_for_parsing(spark, data_dir, "business_events")
    )


def zipcode_quality_daily(
    spark: SparkSession, data_dir: str, *, city: str = SERVED_CITY
) -> DataFrame:
    """Report daily counts of published events with a valid zipcode, and failure reasons for the rest."""
    return monitoring.compute_daily_zipcode_quality(
        read_for_parsing(spark, data_dir, "business_events"), city
    )


def event_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily counts of event key formats and of user ID mismatches between key and payload.

    Compaction and tombstones operate on the message key, so a user with two different keys is never fully deleted.
    """
    return monitoring.audit_keys_by_day(
        read_for_parsing(spark, data_dir, "business_events")
    )


def schema_drift_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fields and JSON types observed in the schemaless documents, and when each was first seen."""
    return monitoring.build_member_inventory(
        read_for_parsing(spark, data_dir, "facet_changes")
    )


def feed_source_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the topics with the source tables, reporting matches and mismatches per facet and user."""
    changes_df = read_for_parsing(spark, data_dir, "facet_changes")
    return monitoring.reconcile(changes_df, read_facet_tables(spark, data_dir))


def capture_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quantiles of the lag between a source change and its topic record, per facet and day."""
    return monitoring.compute_capture_lag_quantiles(
        read_for_parsing(spark, data_dir, "facet_changes")
    )


def aml_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of AML scores for each KYC status."""
    return monitoring.compute_aml_distribution(
        read_for_parsing(spark, data_dir, "user_compliance")
    )


def hot_users_approx(
    spark: SparkSession, data_dir: str, *, share: float = 0.02
) -> DataFrame:
    """Find hot keys: users who account for at least ``share`` of a facet topic's rows."""
    return monitoring.find_hot_users(
        read_table(spark, data_dir, "facet_changes"), share
    )


def stream_contract_gate(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Split the facet streams into valid changes and dead-letter records; return a per-user routing summary."""
    return replay(
        SchemaValidator(Workspace(spark, output)), data_dir, "facet_changes"
    ).read()


def stream_change_throughput(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Monitor hourly volume, deletes, unparseable records and redeliveries for each change topic."""
    return replay(
        ThroughputMonitor(Workspace(spark, output)), data_dir, "facet_changes"
    ).read()


def stream_facet_completion(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track when each user first has all four facets, and which facets are missing or arrived early."""
    return replay(
        FacetCompletionMonitor(Workspace(spark, output)), data_dir, "facet_changes"
    ).read()


def stream_stale_overwrites(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Emit an alert whenever an out-of-order source change overwrites a newer one."""
    return replay(
        StaleOverwriteMonitor(Workspace(spark, output)), data_dir, "facet_changes"
    ).read()


def stream_edit_bursts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    gap_seconds: int = 300,
) -> DataFrame:
    """Sessionize each user's changes by inactivity gap, so consumers get one notification per session."""
    return replay(
        EditSessionizer(Workspace(spark, output), gap_seconds=gap_seconds),
        data_dir,
        "facet_changes",
    ).read()


def _run_contract_check(
    workspace: Workspace,
    data_dir: str,
    facet: str,
    schema_file: str | None,
    strict: bool = False,
) -> DataFrame:
    """Write the ``verdict=clean`` and ``verdict=quarantine`` partitions in one pass; return the schema violations."""
    facet_df = read_for_parsing(workspace.spark, data_dir, f"user_{facet}")
    schema = read_json_schema(workspace.spark, schema_file) if schema_file else None
    validated_df = schema_checks.validate_table(facet_df, facet, schema, strict=strict)
    classified_df = validated_df.withColumn(
        "verdict", when(col("is_valid"), "clean").otherwise("quarantine")
    )
    saved_df = workspace.save(
        f"checked_{facet}", classified_df.drop("is_valid"), ["verdict"]
    )
    return saved_df.select("user_id", inline("violations"))
