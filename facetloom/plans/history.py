"""Jobs that maintain stored history: backfill, export, deduplication, retention and erasure."""

from __future__ import annotations

from datetime import UTC, date, datetime, time
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from facetloom.operators import erasure, event_history, events
from facetloom.operators.events import LOG_POSITION_COLUMNS
from facetloom.sources.inputs import read_for_parsing, read_table
from facetloom.sources.workspace import (
    Workspace,
    run_concurrently,
    materialize,
    report_superseded_folders,
)
from facetloom.streaming.event_tables import HistoryTable

EXPORT_START = datetime(2025, 3, 1, 6, tzinfo=UTC)
EXPORT_END = datetime(2025, 3, 8, 6, tzinfo=UTC)
RETENTION_CUTOFF = datetime(2025, 3, 1, tzinfo=UTC)


def snapshot_backfill_by_day(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    day: date | None = None,
) -> DataFrame:
    """Backfill the history table's daily partitions from the retained topic and return a daily summary.

    If ``day`` is given, only that partition is reloaded. A full backfill ends by reloading the latest
    partition, which may have received more records during the run.
    """
    history = HistoryTable(Workspace(spark, output))
    if day is None:
        history.backfill(read_table(spark, data_dir, "business_events"))
        day = max(map(date.fromisoformat, history.partition_values()), default=None)
    if day is not None:
        day_filter = col("msg_ts").between(
            datetime.combine(day, time.min, UTC), datetime.combine(day, time.max, UTC)
        )
        history.backfill(
            read_table(spark, data_dir, "business_events").where(day_filter)
        )
    return event_history.summarize_by_day(history.read())


def snapshot_range_export(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    start: datetime = EXPORT_START,
    end: datetime = EXPORT_END,
) -> DataFrame:
    """Export the latest state of each user who changed in a time range, reading only that range's partitions."""
    workspace = Workspace(spark, output)
    states = event_history.get_latest_states(
        _get_or_backfill_history(workspace, data_dir).between(start, end)
    )
    return workspace.save("range_export", states)


def snapshot_drop_unchanged(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a deduplicated history, dropping events that repeat the user's previous state."""
    changes = event_history.detect_state_changes(
        read_for_parsing(spark, data_dir, "business_events")
    )
    history_rows = events.to_table_rows(changes, col("msg_ts")).drop(
        "msg_key", "payload"
    )
    reduced_history = Workspace(spark, output).save(
        "reduced_history", history_rows.hint("rebalance", "ingest_day"), ["ingest_day"]
    )
    return reduced_history.select(
        "user_id", *LOG_POSITION_COLUMNS, "msg_ts", "run_length"
    )


def snapshot_retention(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    cut: datetime = RETENTION_CUTOFF,
) -> DataFrame:
    """Expire history before ``cut``, keeping each user's last state as a baseline; return the retained rows."""
    history = _get_or_backfill_history(Workspace(spark, output), data_dir)
    report_superseded_folders(history.expire(cut))
    return history.read().select(
        *LOG_POSITION_COLUMNS,
        "user_id",
        "ingestion_ts",
        (col("ingestion_ts") < cut).alias("is_baseline"),
    )


def user_erasure(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the personal data logs without users whose profile was deleted, then verify and report the erasure."""
    workspace = Workspace(spark, output)
    erased_users = materialize(
        erasure.erased_users(read_for_parsing(spark, data_dir, "facet_changes"))
    )
    logs = {name: read_table(spark, data_dir, name) for name in erasure.PERSONAL_LOGS}

    def write_purged_log(name: str) -> DataFrame:
        return workspace.save(
            f"purged/{name}.parquet",
            erasure.purge_erased_users(name, logs[name], erased_users),
        )

    purged_logs = dict(
        zip(
            logs,
            run_concurrently(
                spark, *(partial(write_purged_log, name) for name in logs)
            ),
        )
    )
    if remaining := erasure.find_erased_user_rows(purged_logs, erased_users).count():
        raise RuntimeError(
            f"{remaining} rows of erased users remain in {workspace.path('purged')}"
        )
    return workspace.save(
        "erasure_report", erasure.build_erasure_report(logs, erased_users)
    )


def _get_or_backfill_history(workspace: Workspace, data_dir: str) -> HistoryTable:
    """Return the workspace's history table, backfilling it from the retained topic if it is empty."""
    history = HistoryTable(workspace)
    if not history.partition_values():
        history.backfill(read_table(workspace.spark, data_dir, "business_events"))
    return history
