"""Tests for TableService and its sink tables. All users and emails are synthetic."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException, UnsupportedOperationException
from pyspark.sql.functions import lit, timestamp_micros

from facetloom.operators import events
from facetloom.sources.inputs import SCHEMAS
from facetloom.sources.topics import FileTopic
from facetloom.streaming.catalog_tables import COLUMNS, CatalogHistory, CatalogLatest
from facetloom.streaming.event_tables import (
    HistoryTable,
    LatestTable,
    MarketingTable,
    TableService,
)
from facetloom.streaming.service import StreamSettings
from tests.support.data import DAY, assert_same_rows, create_df
from tests.support.records import START, event


@pytest.fixture
def topic(workspace) -> FileTopic:
    return FileTopic(
        workspace.spark, workspace.path("events"), SCHEMAS["business_events"]
    )


def deliver(topic, *records) -> None:
    topic.deliver(create_df(topic.spark, "business_events", records))


def create_batch_df(spark, *records, stamp: int = START):
    return events.to_table_rows(
        create_df(spark, "business_events", records), timestamp_micros(lit(stamp))
    )


def create_parquet_table(spark, table_name: str) -> str:
    spark.sql(
        f"CREATE TABLE {table_name} ({', '.join(map(' '.join, COLUMNS.items()))}) USING parquet"
    )
    return f"spark_catalog.default.{table_name}"


def test_history_and_latest_share_timestamps_and_are_partitioned_by_day(
    workspace, topic
):
    history = HistoryTable(workspace)
    latest = LatestTable(workspace)
    query = TableService(
        workspace, [history, latest], StreamSettings(interval="200 milliseconds")
    ).start(topic)
    try:
        deliver(
            topic,
            event(1, 7, "old@post.test"),
            event(2, 7, "new@post.test"),
            event(3, 7, None),
        )
        query.processAllAvailable()
    finally:
        query.stop()

    (row,) = latest.read().select(*history.columns).collect()
    assert (
        row.log_offset == 2
        and row in history.read().collect()
        and history.read().count() == 3
    )
    assert row.event_time == row.ingestion_ts != row.msg_ts
    assert all(
        f"ingest_day={row.ingest_day}" in file
        for t in (history, latest)
        for file in t.read().inputFiles()
    )
    assert_same_rows(
        latest.quarantine.read().select("log_offset", "reason"), [(3, "tombstone")]
    )


def test_table_write_failure_terminates_service(workspace, topic, monkeypatch):
    def raise_disk_full(batch_df, batch_id):
        raise OSError("a full disk, made up for the test")

    latest = LatestTable(workspace)
    monkeypatch.setattr(latest, "absorb", raise_disk_full)
    deliver(topic, event(1, 7, "ana@post.test"))
    with pytest.raises(StreamingQueryException, match="full disk"):
        TableService(workspace, [HistoryTable(workspace), latest]).catch_up(topic)


def test_dedup_window_drops_duplicates_but_keeps_late_records(workspace, topic):
    history = HistoryTable(workspace)
    service = TableService(
        workspace, [history], StreamSettings(repeat_horizon="1 hour")
    )
    for new_event in (
        event(2, 8, "bo@post.test"),
        event(3, 9, "late@post.test", START - 900 * DAY),
    ):
        deliver(topic, event(1, 7, "ana@post.test"), new_event)
        service.catch_up(topic)
    assert_same_rows(history.read().select("log_offset"), [(1,), (2,), (3,)])


def test_start_at_latest_does_not_read_backlog_files(workspace, topic):
    history = HistoryTable(workspace)
    service = TableService(workspace, [history], StreamSettings(start_at="latest"))
    deliver(topic, event(1, 7, "backlog@post.test"))
    topic.stream(service.progress, "latest")
    for file in Path(topic.path).glob("*.parquet"):
        file.write_text("Damage made up for the test, which fails any reader.")
    deliver(topic, event(1, 7, "backlog@post.test"), event(2, 7, "new@post.test"))
    service.catch_up(topic)
    assert_same_rows(history.read().select("log_offset"), [(2,)])


def test_guarded_table_exposes_same_latest_record_to_readers_and_downstream_tables(
    spark, workspace
):
    marketing = MarketingTable(workspace)
    latest = LatestTable(workspace, guarded=True, deletes=True, followers=[marketing])
    latest.absorb(
        create_batch_df(
            spark, event(1, 7, "new@post.test"), event(2, 8, "bo@post.test")
        ),
        "first",
    )
    latest.absorb(
        create_batch_df(
            spark, event(3, 7, "replayed@post.test", START - DAY), event(4, 8, None)
        ),
        "second",
    )
    assert_same_rows(
        marketing.read().select("user_id", "email"), [(7, "new@post.test")]
    )
    assert_same_rows(
        LatestTable(workspace).read().select("user_id", "log_offset"), [("7", 1)]
    )


def test_payload_user_id_takes_precedence_over_kafka_key(spark):
    events_df = create_df(
        spark, "business_events", [event(1, 7, "ana@post.test")]
    ).withColumn("user_id", lit(8))
    assert_same_rows(events.with_user_id(events_df).select("user_id"), [("7",)])


def test_rejects_invalid_start_position():
    with pytest.raises(ValueError, match="start_at"):
        StreamSettings(start_at="middle")


def test_catalog_history_append_is_idempotent(spark):
    history = CatalogHistory(spark, create_parquet_table(spark, "history"))
    first_df = create_batch_df(spark, event(1, 7, "ana@post.test"), event(2, 7, None))
    for batch_df in (
        first_df,
        first_df,
        create_batch_df(spark, event(3, 7, "ana@post.test"), stamp=START + 1),
    ):
        history.absorb(batch_df, "any")
    assert_same_rows(
        history.read().select("user_id", "ingestion_ts"),
        [("7", START), (None, START), ("7", START + 1)],
    )
    history.truncate()
    assert history.read().isEmpty()


def test_catalog_merge_passes_analysis_but_is_unsupported_on_parquet(spark):
    latest = CatalogLatest(spark, create_parquet_table(spark, "latest"))
    with pytest.raises(UnsupportedOperationException, match="MERGE INTO"):
        latest.absorb(create_batch_df(spark, event(1, 7, "ana@post.test")), "any")
