"""Jobs that build merged events from the facet topics, and tables from the merged events."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, create_map, lit

from facetloom.domain import DO_NOT_SELL, FACETS, LOG_ORDER, FIELDS_BY_NAME
from facetloom.functions import documents as doc
from facetloom.functions.facets import (
    facet_list,
    parsed_name,
    typed_field,
    typed_columns,
)
from facetloom.functions.text import parse_id
from facetloom.operators import capture, events, segments
from facetloom.operators.events import LOG_POSITION_COLUMNS
from facetloom.operators.policy_client import TASKS, PolicyClient, choose_policy
from facetloom.operators.relational import with_columns_once, latest_per_key, union_all
from facetloom.operators.views import parse_facets
from facetloom.sources.inputs import (
    SCHEMAS,
    read_facet_tables,
    read_for_parsing,
    read_table,
)
from facetloom.sources.topics import LATEST, FileTopic
from facetloom.sources.workspace import Workspace, report_superseded_folders
from facetloom.streaming.capture import CaptureRouter
from facetloom.streaming.event_builder import EventBuilder
from facetloom.streaming.event_tables import (
    CampaignProfileTable,
    HistoryTable,
    LatestTable,
    MarketingTable,
    TableService,
)
from facetloom.streaming.replay import RetainedLog, get_max_batch_bytes, replay
from facetloom.streaming.service import StreamSettings
from facetloom.streaming.warehouse import Warehouse

EVENT_LOG = "business_events"
LATE_START = datetime(2025, 2, 15, tzinfo=UTC)


def business_event_builder(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the facet topics into merged, enriched events; return the latest event per non-deleted user."""
    workspace = Workspace(spark, output)
    event_topic = _open_event_topic(workspace)
    address_lines_df = read_for_parsing(spark, data_dir, "address_lines")
    replay(
        EventBuilder(workspace, address_lines_df, event_topic),
        data_dir,
        "facet_changes",
    )
    return _read_latest_events(event_topic)


def source_to_business_events(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build merged events from a source database snapshot followed by its CDC records.

    Both are published to the facet topics, since the event builder consumes only those topics. Returns the
    latest published event for each non-deleted user.
    """
    workspace = Workspace(spark, output)
    facet_topics = _open_internal_topic(workspace, "facet_topics", "facet_changes")
    facet_topics.publish(
        capture.snapshot_records(read_facet_tables(spark, data_dir)), "snapshot"
    )
    replay(CaptureRouter(workspace, facet_topics), data_dir, "change_envelopes")
    event_topic = _open_event_topic(workspace)
    EventBuilder(
        workspace, read_for_parsing(spark, data_dir, "address_lines"), event_topic
    ).catch_up(facet_topics)
    return _read_latest_events(event_topic)


def events_to_tables(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain the history and latest tables from one event stream; return a per-user summary of both."""
    workspace = Workspace(spark, output)
    history = HistoryTable(workspace)
    latest = LatestTable(workspace)
    service = TableService(workspace, [history, latest])
    log = RetainedLog(spark, data_dir, EVENT_LOG)
    # Start the service before the first chunk of the log arrives.
    service.catch_up(log)
    log.replay(service)

    history_by_user = history.read().groupBy("user_id")
    totals_df = history_by_user.agg(
        count("*").alias("history_rows"), F.min("log_offset").alias("first_offset")
    )
    return totals_df.join(
        _select_with_members(
            latest.read(), ["user_id", *LOG_POSITION_COLUMNS], "email"
        ),
        "user_id",
    )


def profile_snapshot_append(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append every record of the event stream to the history table; return the table."""
    workspace = Workspace(spark, output)
    history = HistoryTable(workspace)
    replay(TableService(workspace, [history]), data_dir, EVENT_LOG)
    columns = [*LOG_POSITION_COLUMNS, "user_id", *FACETS]
    return _select_with_members(
        history.read(), columns, "email", "language", "gdpr_consent", "kyc_status"
    )


def profile_latest_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert each user's last event in the stream into the latest table; return the table."""
    latest_df = _stream_to_latest_table(Workspace(spark, output), data_dir)
    return _select_with_members(
        latest_df,
        ["user_id", *LOG_POSITION_COLUMNS, *FACETS],
        "email",
        "language",
        "gdpr_consent",
        "kyc_status",
    )


def profile_latest_guarded(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert into the latest table without letting replayed or late-arriving events overwrite newer ones."""
    latest_df = _stream_to_latest_table(
        Workspace(spark, output), data_dir, guarded=True
    )
    return _select_with_members(
        latest_df,
        ["user_id", "msg_ts", *LOG_POSITION_COLUMNS],
        "email",
        "language",
        "marketing_consent",
        "kyc_status",
    )


def profile_latest_with_deletes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert into the latest table, applying tombstones to remove deleted users."""
    latest_df = _stream_to_latest_table(
        Workspace(spark, output), data_dir, deletes=True
    )
    return _select_with_members(
        latest_df.withColumn("user_id", col("user_id").cast("bigint")),
        ["user_id", *LOG_POSITION_COLUMNS],
        "email",
    )


def newest_event_per_interval(
    spark: SparkSession, data_dir: str, *, interval: str = "30 seconds"
) -> DataFrame:
    """Return each user's latest event per interval, mirroring the per-batch deduplication of an upsert."""
    return events.get_latest_per_interval(
        read_for_parsing(spark, data_dir, EVENT_LOG), interval
    )


def marketing_profile_latest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Overwrite the marketing table in a single batch, using each user's latest retained event."""
    table = MarketingTable(Workspace(spark, output))
    report_superseded_folders(table.fill(read_for_parsing(spark, data_dir, EVENT_LOG)))
    return _read_marketing_rows(table)


def marketing_profile_campaign_layout(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain marketing profiles from the event stream, in the schema used by campaign tools."""
    workspace = Workspace(spark, output)
    table = CampaignProfileTable(workspace)
    replay(TableService(workspace, [table]), data_dir, EVENT_LOG)
    return _read_campaign_rows(table)


def campaign_profile_segments(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain the campaign profile table, assigning segments with a model trained on user preferences."""
    workspace = Workspace(spark, output)
    traits_df = segments.extract_preference_traits(
        read_for_parsing(spark, data_dir, "user_preferences")
    )
    table = CampaignProfileTable(
        workspace, workspace.save("segment_model", segments.fit(traits_df))
    )
    replay(TableService(workspace, [table]), data_dir, EVENT_LOG)
    return _read_campaign_rows(table)


def changes_to_marketing_end_to_end(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the pipeline end to end: facet topics, merged events, history and latest tables, marketing table."""
    workspace = Workspace(spark, output)
    event_topic = _open_event_topic(workspace)
    builder = EventBuilder(
        workspace, read_for_parsing(spark, data_dir, "address_lines"), event_topic
    )
    marketing = MarketingTable(workspace, signed_ids=True)
    latest = LatestTable(
        workspace, deletes=True, signed_ids=True, followers=[marketing]
    )
    service = TableService(workspace, [HistoryTable(workspace), latest])
    RetainedLog(spark, data_dir, "facet_changes").replay(
        builder, lambda: service.catch_up(event_topic)
    )
    return _read_marketing_rows(marketing)


def policy_event_chain(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    policy_url: str | None = None,
    ask: PolicyClient | None = None,
    policy_tasks: int = TASKS,
) -> DataFrame:
    """Propagate the policy service response for each privacy change through the merged events to the tables.

    Responses come from the same source as in ``consent_policy_live_lookup``. Returns the latest table with the
    ``updated_at`` of each row's source event.
    """
    workspace = Workspace(spark, output)
    event_topic = _open_event_topic(workspace)
    latest = LatestTable(workspace, deletes=True, signed_ids=True)
    policy = choose_policy(
        lambda: read_table(spark, data_dir, "policy_answers"),
        policy_url,
        ask,
        policy_tasks,
    )
    builder = EventBuilder(
        workspace,
        read_for_parsing(spark, data_dir, "address_lines"),
        event_topic,
        policy=policy,
    )
    service = TableService(workspace, [HistoryTable(workspace), latest])
    RetainedLog(spark, data_dir, "facet_changes").replay(
        builder, lambda: service.catch_up(event_topic)
    )

    timestamps_df = event_topic.read().select(
        *LOG_POSITION_COLUMNS,
        doc.epoch_micros_field(doc.parse("payload"), "updated_at").alias("updated_at"),
    )
    return parse_facets(latest.read().join(timestamps_df, LOG_POSITION_COLUMNS)).select(
        col("user_id").cast("bigint"),
        *typed_columns("email", "zipcode", "language", "marketing_consent"),
        typed_field(DO_NOT_SELL).alias("do_not_sell"),
        *typed_columns("kyc_status"),
        "updated_at",
    )


def warehouse_sql_tables(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain the history, latest and both marketing tables in the SQL catalog; return a joined per-user summary."""
    warehouse = Warehouse(Workspace(spark, output))
    warehouse.attach()
    replay(warehouse, data_dir, EVENT_LOG)
    history_df = spark.table("user_domain.user_profile_snapshot")
    preferred_times_df = spark.table("marketing.marketing_campaign_profile").select(
        "userId", "preferredTime"
    )
    profiles_df = spark.table("marketing.marketing_profile_latest").select(
        col("user_id").alias("id"),
        "email",
        "zipcode",
        "marketing_consent",
        col("eligibleAt").alias("eligible_at"),
    )
    return (
        _select_with_members(
            spark.table("user_domain.user_profile_latest"),
            ["user_id"],
            "language",
            "kyc_status",
        )
        .join(
            history_df.groupBy("user_id").agg(count("*").alias("history_rows")),
            "user_id",
        )
        .join(preferred_times_df.toDF("user_id", "preferred_time"), "user_id")
        .join(profiles_df, col("id") == parse_id(col("user_id")), "left")
        .drop("id")
    )


def start_at_latest_and_resume(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    started_at: datetime = LATE_START,
) -> DataFrame:
    """Build the history table with a service that starts at a non-empty topic's latest offsets and later restarts.

    Each shard's backlog ends before its first record at or after ``started_at``. The remaining records arrive
    while the service is stopped, and it resumes from its checkpoint rather than the configured start position.
    """
    workspace = Workspace(spark, output)
    after_start_df = (
        read_table(spark, data_dir, EVENT_LOG)
        .where(col("msg_ts") >= started_at)
        .dropna(subset="shard")
    )
    # Safe to collect: a topic has a fixed number of shards regardless of its record count.
    shard_offsets = [
        lit(value)
        for row in after_start_df.groupBy("shard").agg(F.min("log_offset")).collect()
        for value in row
    ]
    start_offset = create_map(*shard_offsets).cast("map<int, bigint>")[col("shard")]

    history = HistoryTable(workspace)
    service = TableService(workspace, [history], StreamSettings(start_at=LATEST))
    RetainedLog(
        spark,
        data_dir,
        EVENT_LOG,
        backlog=start_offset.isNull() | (col("log_offset") < start_offset),
    ).replay(service)
    return history.read().select(*LOG_POSITION_COLUMNS, "msg_ts", "user_id")


def reset_and_rebuild(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    started_at: datetime = LATE_START,
) -> DataFrame:
    """Truncate the history, latest and marketing tables, clear the service's checkpoint, and replay the log.

    A workspace without tables is first seeded as if the service had missed the events before ``started_at``,
    so the recovery can be tested. Returns each table's row counts before the reset, after it, and after the rebuild.
    """
    workspace = Workspace(spark, output)
    history = HistoryTable(workspace)
    log = RetainedLog(spark, data_dir, EVENT_LOG)
    tables = [history, LatestTable(workspace), MarketingTable(workspace)]
    service = TableService(workspace, tables)
    if not history.partition_values():
        seed_topic = FileTopic(spark, workspace.path("late_start"), SCHEMAS[EVENT_LOG])
        seed_topic.deliver(
            read_for_parsing(spark, data_dir, EVENT_LOG).where(
                col("msg_ts") >= started_at
            )
        )
        service.catch_up(seed_topic)

    counts_before = [table.read().count() for table in tables]
    report_superseded_folders(service.reset())
    counts_after_reset = [table.read().count() for table in tables]
    log.replay(service)
    return union_all(
        table.read().agg(
            lit(table.name).alias("table_name"),
            lit(rows_before).cast("bigint").alias("rows_before"),
            lit(rows_after_reset).cast("bigint").alias("rows_after_reset"),
            count("*").alias("rows_rebuilt"),
        )
        for table, rows_before, rows_after_reset in zip(
            tables, counts_before, counts_after_reset
        )
    )


def _open_event_topic(workspace: Workspace) -> FileTopic:
    return _open_internal_topic(workspace, "business_event", EVENT_LOG)


def _open_internal_topic(workspace: Workspace, name: str, log: str) -> FileTopic:
    """Open a topic between two job stages. The upstream stage is its only producer, so it has no duplicates."""
    options = {"maxBytesPerTrigger": str(get_max_batch_bytes(workspace.spark))}
    return FileTopic(
        workspace.spark,
        workspace.path(name),
        SCHEMAS[log],
        options,
        repeats_records=False,
    )


def _read_latest_events(topic: FileTopic) -> DataFrame:
    latest_df = latest_per_key(topic.read(), ["msg_key"], LOG_ORDER).where(
        col("payload").isNotNull()
    )
    parsed_df = with_columns_once(latest_df, event=doc.parse("payload"))
    return parsed_df.withColumns(
        {parsed_name(facet): doc.member("event", facet) for facet in FACETS}
    ).select(
        doc.member("event", "user_id").cast("bigint").alias("user_id"),
        col("payload").alias("event"),
        facet_list(lambda facet: col(parsed_name(facet)).isNotNull()).alias("facets"),
        *typed_columns("email", "zipcode", "language", "marketing_consent"),
        typed_field(DO_NOT_SELL).alias("do_not_sell"),
        *typed_columns("kyc_status", "aml_score"),
    )


def _stream_to_latest_table(
    workspace: Workspace, data_dir: str, **table_options: bool
) -> DataFrame:
    latest = LatestTable(workspace, **table_options)
    replay(TableService(workspace, [latest]), data_dir, EVENT_LOG)
    return latest.read()


def _select_with_members(df: DataFrame, columns: list[str], *members: str) -> DataFrame:
    """Select ``columns``, followed by the facet fields in ``members`` as typed columns."""
    facets = sorted({FIELDS_BY_NAME[name][0] for name in members})
    return parse_facets(df, facets).select(*columns, *typed_columns(*members))


def _read_marketing_rows(table: MarketingTable) -> DataFrame:
    columns = ("user_id", "email", "zipcode", "notification_time", "marketing_consent")
    return table.read().select(*columns, col("eligibleAt").alias("eligible_at"))


def _read_campaign_rows(table: CampaignProfileTable) -> DataFrame:
    return table.read().select(
        col("userId").alias("user_id"),
        "email",
        "zipcode",
        col("preferredTime").alias("preferred_time"),
        col("marketingConsent").alias("marketing_consent"),
        col("campaignSegment").alias("campaign_segment"),
        col("eligibleAt").alias("eligible_at"),
    )
