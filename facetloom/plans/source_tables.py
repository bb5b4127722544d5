"""Source database jobs: views over its four tables, and change data capture (CDC)."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnotnull, lit, when

from facetloom.domain import FACETS, TOPIC_PREFIX
from facetloom.functions import documents as doc
from facetloom.functions.facets import facet_list, typed_columns
from facetloom.operators import capture, changelog, views
from facetloom.operators.relational import union_all
from facetloom.sources.inputs import SCHEMAS, read_facet_tables, read_for_parsing
from facetloom.sources.topics import FileTopic
from facetloom.sources.workspace import Workspace
from facetloom.streaming.capture import MIRRORED_VIEW, CaptureRouter, TableMirror
from facetloom.streaming.replay import replay

LOAD_TIME = datetime(2025, 5, 1, tzinfo=UTC)


def full_user_view(
    spark: SparkSession, data_dir: str, *, view_name: str = "full_user_view"
) -> DataFrame:
    """Join each profile to the user's other three documents and register the result as a temporary view."""
    views.build_full_view(read_facet_tables(spark, data_dir)).createOrReplaceTempView(
        view_name
    )
    return spark.table(view_name)


def user_view_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the four documents into one typed row per user; invalid fields become null instead of raising."""
    tables = read_facet_tables(spark, data_dir) | {
        "profile": read_for_parsing(spark, data_dir, "user_profile")
    }
    return views.build_typed_view(views.build_full_view(tables))


def facet_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users by facet combination, exposing the orphan records that the merged view excludes."""
    return views.compute_facet_coverage(read_facet_tables(spark, data_dir))


def facet_tables_initial_publish(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Seed the facet topics with a one-time snapshot of the source tables; return the decoded records."""
    topics = _open_facet_topics(Workspace(spark, output))
    topics.publish(
        capture.snapshot_records(read_facet_tables(spark, data_dir)), "snapshot"
    )
    return changelog.with_row(topics.read().where(col("kind").isNull())).select(
        "topic",
        doc.member("row", "user_id").cast("bigint").alias("user_id"),
        "msg_key",
        "payload",
        coalesce(*(doc.text_field("row", facet) for facet in FACETS)).alias("document"),
        doc.epoch_micros_field("row", "updated_at").alias("updated_at"),
    )


def change_capture_unwrap(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    tables: Sequence[str] = capture.CAPTURED_TABLES,
    topic_prefix: str = TOPIC_PREFIX,
) -> DataFrame:
    """Unwrap CDC envelopes into flat keyed records on one topic per table; return the published records."""
    workspace = Workspace(spark, output)
    topics = _open_facet_topics(workspace)
    replay(
        CaptureRouter(workspace, topics, tables=tables, topic_prefix=topic_prefix),
        data_dir,
        "change_envelopes",
    )
    return changelog.with_row(topics.read().where(col("kind").isNotNull())).select(
        col("log_offset").alias("change_seq"),
        "topic",
        "user_id",
        "kind",
        "payload",
        doc.epoch_micros_field("row", "updated_at").alias("updated_at"),
    )


def facet_tables_merge_changes(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    load_time: datetime = LOAD_TIME,
) -> DataFrame:
    """Merge CDC records into replicas of the source tables; return the rows labelled kept, updated or inserted."""
    mirror = TableMirror(Workspace(spark, output), load_time=load_time)
    mirror.load(read_facet_tables(spark, data_dir))
    replay(mirror, data_dir, "change_envelopes")
    origin = (
        when(col("change_seq").isNull(), "kept")
        .when(col("was_loaded"), "updated")
        .otherwise("inserted")
    )
    return union_all(
        mirror.read(facet).select(
            lit(facet).alias("facet"),
            "user_id",
            origin.alias("origin"),
            "change_seq",
            col(facet).alias("document"),
            "updated_at",
        )
        for facet in FACETS
    )


def mirrored_user_view(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Register a SQL view that joins CDC-maintained replicas of the four source tables."""
    mirror = TableMirror(Workspace(spark, output), load_time=LOAD_TIME)
    mirror.load(read_facet_tables(spark, data_dir))
    mirror.attach()
    replay(mirror, data_dir, "change_envelopes")
    return views.parse_facets(spark.table(MIRRORED_VIEW)).select(
        "user_id",
        *FACETS,
        facet_list(isnotnull).alias("facets"),
        *typed_columns("email", "language", "marketing_consent", "kyc_status"),
    )


def _open_facet_topics(workspace: Workspace) -> FileTopic:
    schema = f"{SCHEMAS['facet_changes']}, msg_key string, kind string"
    return FileTopic(workspace.spark, workspace.path("facet_topics"), schema)
