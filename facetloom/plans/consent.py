"""Jobs that maintain the do-not-sell flag and track marketing consent over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from facetloom.operators import changelog, consent
from facetloom.operators.events import LOG_POSITION_COLUMNS
from facetloom.operators.policy_client import TASKS, PolicyClient, choose_policy
from facetloom.sources.inputs import read_for_parsing, read_table
from facetloom.sources.workspace import Workspace, materialize
from facetloom.streaming.event_tables import LatestTable


def consent_policy_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set the do-not-sell flag in every privacy document from the policy service's logged responses."""
    responses = read_table(spark, data_dir, "policy_answers")
    flagged = consent.apply_policy(
        read_for_parsing(spark, data_dir, "user_privacy"), responses
    )
    return flagged.select("user_id", "outcome", "do_not_sell", "privacy")


def consent_policy_live_lookup(
    spark: SparkSession,
    data_dir: str,
    *,
    policy_url: str | None = None,
    ask: PolicyClient | None = None,
    policy_tasks: int = TASKS,
) -> DataFrame:
    """Set the do-not-sell flag in every privacy change by querying the policy service.

    Calls ``policy_url`` with three-second timeouts, or uses the ``ask`` client instead. If neither is given,
    each change gets the latest response in ``policy_answers`` as of its timestamp. Changes without a
    valid response pass through unchanged.
    """
    records = changelog.documents(
        read_for_parsing(spark, data_dir, "facet_changes"), ["privacy"]
    )
    changes = records.select(
        *LOG_POSITION_COLUMNS,
        "user_id",
        "msg_ts",
        changelog.document_json().alias("privacy"),
    )
    changes = materialize(changes.distinct())
    lookup_flags = choose_policy(
        lambda: read_table(spark, data_dir, "policy_answers"),
        policy_url,
        ask,
        policy_tasks,
    )
    flags = lookup_flags(changes.where(col("privacy").isNotNull()).drop("privacy"))
    flagged = consent.with_flags(
        changes.join(
            flags.select(*LOG_POSITION_COLUMNS, "flag"), LOG_POSITION_COLUMNS, "left"
        )
    )
    return flagged.select(
        *LOG_POSITION_COLUMNS, "user_id", "outcome", "do_not_sell", "privacy"
    )


def policy_flag_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update stored flags that are stale because the policy changed without a privacy facet update."""
    latest_table = LatestTable(Workspace(spark, output), by_id=True)
    latest_table.load(read_for_parsing(spark, data_dir, "business_events"))
    corrections = materialize(
        consent.find_stale_flags(
            latest_table.read(), read_for_parsing(spark, data_dir, "policy_answers")
        )
    )
    latest_table.correct(corrections)
    return corrections.select(
        col("user_id").cast("bigint"), "published_flag", "policy_flag", "answered_at"
    )


def consent_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the periods in which each user had granted both consents, and why each period ended."""
    return consent.periods(read_for_parsing(spark, data_dir, "facet_changes"))


def consented_users_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the size of the marketable audience at the end of every day, with gains and losses."""
    return consent.daily_consent_counts(
        read_for_parsing(spark, data_dir, "facet_changes")
    )


def consent_at_send_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit every marketing message against the user's consent as of its send time."""
    changes = read_for_parsing(spark, data_dir, "facet_changes")
    return consent.audit_messages(read_table(spark, data_dir, "user_activity"), changes)
