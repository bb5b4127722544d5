"""Right-to-erasure operators: identify erased users, then find and purge their rows in the logs."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count_if, lit, when

from facetloom.domain import LOG_ORDER
from facetloom.functions.facets import parse_key_user_id
from facetloom.functions.text import parse_id
from facetloom.operators import changelog, events
from facetloom.operators.relational import with_columns_once, latest_per_key, union_all


def _with_owner_from_column(rows: DataFrame) -> DataFrame:
    return rows.withColumn("owner", col("user_id"))


def _with_owner_from_payload_or_key(records: DataFrame) -> DataFrame:
    owner = coalesce(parse_id(col("user_id")), parse_key_user_id(col("msg_key")))
    return with_columns_once(events.with_user_id(records), owner=owner).drop("user_id")


@dataclass(frozen=True)
class PersonalDataLog:
    """Erasure settings for a log with personal data: its row key, report column and owner extraction."""

    row_key: tuple[str, ...]
    reported_as: str
    with_owner: Callable[[DataFrame], DataFrame] = _with_owner_from_column


PERSONAL_LOGS = {
    "business_events": PersonalDataLog(
        tuple(events.LOG_POSITION_COLUMNS),
        "history_rows",
        _with_owner_from_payload_or_key,
    ),
    "wide_updates": PersonalDataLog(("write_no",), "wide_rows"),
    "policy_answers": PersonalDataLog(("answer_id",), "policy_rows"),
    "user_activity": PersonalDataLog(("activity_id",), "activity_rows"),
}


def erased_users(changes: DataFrame) -> DataFrame:
    """Return users whose latest profile record is a tombstone, with its timestamp as ``erased_at``."""
    profiles = changelog.readable_records(changes, ["profile"]).select(
        "user_id",
        *LOG_ORDER,
        when(changelog.is_tombstone(), col("msg_ts")).alias("erased_at"),
    )
    latest_profiles = latest_per_key(profiles, ["user_id"], LOG_ORDER)
    return latest_profiles.where(col("erased_at").isNotNull()).select(
        "user_id", "erased_at"
    )


def purge_erased_users(
    log_name: str, rows: DataFrame, erasures: DataFrame
) -> DataFrame:
    """Deduplicate a personal data log and drop the rows that belong to erased users."""
    log = PERSONAL_LOGS[log_name]
    rows_with_owner = log.with_owner(rows.dropDuplicates(list(log.row_key)))
    return rows_with_owner.join(_owners(erasures), "owner", "left_anti").select(
        *rows.columns
    )


def find_erased_user_rows(
    logs: Mapping[str, DataFrame], erasures: DataFrame
) -> DataFrame:
    """Return ``owner`` and ``log`` for each distinct log row that belongs to an erased user."""

    def find_in_log(log_name: str, rows: DataFrame) -> DataFrame:
        log = PERSONAL_LOGS[log_name]
        matched_rows = (
            log.with_owner(rows)
            .select("owner", *log.row_key)
            .join(_owners(erasures), "owner", "left_semi")
        )
        return matched_rows.distinct().select("owner", lit(log_name).alias("log"))

    return union_all(find_in_log(log_name, rows) for log_name, rows in logs.items())


def build_erasure_report(
    logs: Mapping[str, DataFrame], erasures: DataFrame
) -> DataFrame:
    """Count the distinct rows in each log for every erased user."""
    count_exprs = {
        PERSONAL_LOGS[log_name].reported_as: count_if(col("log") == log_name)
        for log_name in logs
    }
    totals = find_erased_user_rows(logs, erasures).groupBy(
        col("owner").alias("user_id")
    )
    totals = totals.agg(*(expr.alias(column) for column, expr in count_exprs.items()))
    return erasures.join(totals, "user_id", "left").fillna(0, list(count_exprs))


def _owners(erasures: DataFrame) -> DataFrame:
    return erasures.select(col("user_id").alias("owner"))
