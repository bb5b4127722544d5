"""Operations on the history of merged events: summaries, exports, compaction and retention."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    sha2,
    to_json,
    unhex,
    when,
)

from facetloom.domain import FACETS, LOG_ORDER
from facetloom.functions import documents as doc
from facetloom.functions.facets import parsed_name, typed_columns
from facetloom.operators import events
from facetloom.operators.relational import latest_per_key, lookup_join
from facetloom.operators.timeline import Timeline, lead, lag, running_count
from facetloom.operators.views import parse_facets


def summarize_by_day(history: DataFrame) -> DataFrame:
    """Compute row counts, user counts and the ingestion time range per ``ingest_day``."""
    return history.groupBy("ingest_day").agg(
        count("*").alias("row_count"),
        count_distinct("user_id").alias("users"),
        count_if(col("user_id").isNull()).alias("rows_without_user"),
        F.min("ingestion_ts").alias("first_ts"),
        F.max("ingestion_ts").alias("last_ts"),
    )


def get_latest_states(history: DataFrame) -> DataFrame:
    """Return each user's latest state and event count (``events``) within the given history rows."""
    rows = history.where(col("user_id").isNotNull())
    rows = rows.select(
        "user_id", *events.LOG_POSITION_COLUMNS, "ingestion_ts", "profile", "privacy"
    )
    latest_rows = latest_per_key(
        rows, ["user_id"], LOG_ORDER, count("*").alias("events")
    )
    return parse_facets(latest_rows, ["profile", "privacy"]).select(
        "user_id",
        "events",
        *events.LOG_POSITION_COLUMNS,
        "ingestion_ts",
        *typed_columns("email", "zipcode", "marketing_consent"),
    )


def unexpired(history: DataFrame, cut: datetime) -> DataFrame:
    """Return rows ingested at or after the cutoff ``cut``, plus each user's latest earlier row as a baseline."""
    is_expired = col("ingestion_ts") < cut
    expired_rows = history.where(is_expired & col("user_id").isNotNull())
    baselines = latest_per_key(expired_rows, ["user_id"], ["ingestion_ts", *LOG_ORDER])
    return history.where(~is_expired).unionByName(baselines)


def detect_state_changes(records: DataFrame) -> DataFrame:
    """Return records that change a user's state, with the ``run_length`` of consecutive records in that state.

    A state consists of the four facet documents, compared as JSON values. Only state hashes go through
    the window functions; payloads are joined back afterwards for the retained records.
    """
    parsed = events.with_event_documents(
        events.with_user_id(records).where(col("user_id").isNotNull())
    )
    serialized = parsed.withColumn(
        "rendered", to_json(array(*map(parsed_name, FACETS)))
    )
    state_hash = unhex(sha2(doc.canonical_json(col("rendered")), 256))
    states = serialized.select(
        "user_id", *LOG_ORDER, state_hash.alias("state")
    ).distinct()

    state = col("state")
    row_number = col("number")
    is_run_start = ~state.eqNullSafe(col("before"))
    is_run_end = ~state.eqNullSafe(col("after"))
    run_length = (
        when(is_run_end, row_number).otherwise(col("next_number")) - row_number + 1
    )
    runs = (
        Timeline.of(states, ["user_id"], LOG_ORDER)
        .add(before=lag(state), after=lead(state), number=running_count())
        .where(is_run_start | is_run_end)
        .add(next_number=lead(row_number))
        .rows()
        .where(is_run_start)
        .select(*events.LOG_POSITION_COLUMNS, run_length.alias("run_length"))
    )
    return lookup_join(
        records, runs, events.LOG_POSITION_COLUMNS, "inner"
    ).dropDuplicates(events.LOG_POSITION_COLUMNS)
