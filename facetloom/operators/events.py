"""Parse the merged events topic and build rows for the tables derived from it.

An event's ``user_id`` is extracted from its payload as a string, so 17 and "17" are the same user. It is
null for tombstones and for payloads that are not JSON objects or have no user ID.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, to_date, window

from facetloom.domain import FACETS, LOG_ORDER
from facetloom.functions import documents as doc
from facetloom.functions.facets import parsed_name
from facetloom.operators.relational import with_columns_once, latest_per_key

# Rows with the same values in these columns are duplicate deliveries of one record.
LOG_POSITION_COLUMNS = ["shard", "log_offset"]


def with_user_id(records: DataFrame, facets: Sequence[str] = ()) -> DataFrame:
    """Add ``user_id`` and any ``facets`` as string columns. JSON strings are unquoted; other values stay JSON."""
    extracted = with_columns_once(
        records, members=doc.extract_fields_as_text("payload", ["user_id", *facets])
    )
    facet_cols = {
        facet: doc.reparse_on_overflow(col("members")[facet], col("payload"), facet)
        for facet in facets
    }
    return extracted.withColumns(
        {"user_id": col("members.user_id"), **facet_cols}
    ).drop("members")


def with_event_documents(
    records: DataFrame, facets: Sequence[str] = FACETS
) -> DataFrame:
    """Add the parsed payload as ``event`` and a parsed document column for each facet."""
    parsed = records.withColumn("event", doc.parse("payload")).withColumns(
        {parsed_name(facet): doc.member("event", facet) for facet in facets}
    )
    document_cols = {
        name: doc.parse_if_json_string(col(name)) for name in map(parsed_name, facets)
    }
    return with_columns_once(parsed, event=col("event"), **document_cols)


def to_table_rows(records: DataFrame, timestamp: Column) -> DataFrame:
    """Add the event table columns: the user ID and facets as strings, plus the time columns."""
    time_cols = {
        "event_time": timestamp,
        "ingestion_ts": timestamp,
        "ingest_day": to_date(timestamp),
    }
    return with_user_id(records, FACETS).withColumns(time_cols)


def get_latest_records(records: DataFrame) -> DataFrame:
    """Return each user's latest record in log order. Only ``user_id`` is extracted from the payloads."""
    events = with_user_id(records).where(col("user_id").isNotNull())
    return latest_per_key(events, ["user_id"], LOG_ORDER).select(*records.columns)


def get_latest_documents(records: DataFrame, facets: Sequence[str]) -> DataFrame:
    """Return the parsed documents for ``facets`` from each user's latest event."""
    return with_event_documents(
        get_latest_records(records.select(*LOG_POSITION_COLUMNS, "payload")), facets
    )


def get_latest_per_interval(records: DataFrame, interval: str) -> DataFrame:
    """Return each user's latest log position and event count per tumbling ``interval`` window of ``msg_ts``."""
    events = (
        with_user_id(records)
        .where(col("user_id").isNotNull())
        .select("user_id", "msg_ts", *LOG_POSITION_COLUMNS)
    )
    return (
        events.distinct()
        .groupBy("user_id", window("msg_ts", interval)["start"].alias("interval_start"))
        .agg(F.max(struct(*LOG_ORDER)).alias("last"), count("*").alias("events"))
        .select("user_id", "interval_start", "last.shard", "last.log_offset", "events")
    )
