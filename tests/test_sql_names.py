"""Tests for querying stored tables through their SQL views. All users and emails are synthetic."""

from __future__ import annotations

import json

from facetloom.sources.inputs import SCHEMAS, read_facet_tables
from facetloom.sources.topics import FileTopic
from facetloom.sources.workspace import Workspace
from facetloom.streaming.capture import TableMirror
from facetloom.streaming.warehouse import Warehouse
from tests.support.data import assert_same_rows, create_df, write_tables
from tests.support.records import event

EMAILS_QUERY = "SELECT user_id, email FROM marketing.marketing_profile_latest"


def ingest_records(service, log_name: str, *records) -> None:
    topic = FileTopic(
        service.spark, service.workspace.path(log_name), SCHEMAS[log_name]
    )
    topic.deliver(create_df(service.spark, log_name, records))
    service.catch_up(topic)


def test_views_reflect_each_batch_and_can_be_registered_in_new_session(
    spark, workspace
):
    warehouse = Warehouse(workspace)
    warehouse.attach()
    assert spark.sql(EMAILS_QUERY).isEmpty()
    for offset, email in enumerate(["old@post.test", "new@post.test"]):
        ingest_records(warehouse, "business_events", event(offset, 7, email))
        assert_same_rows(spark.sql(EMAILS_QUERY), [(7, email)])
        assert_same_rows(
            spark.sql("SELECT log_offset FROM user_domain.user_profile_latest"),
            [(offset,)],
        )
        assert spark.table("user_domain.user_profile_snapshot").count() == offset + 1

    spark.sql("DROP VIEW marketing.marketing_profile_latest")
    new_session = spark.newSession()
    Warehouse(Workspace(new_session, workspace.root)).attach()
    assert_same_rows(new_session.sql(EMAILS_QUERY), [(7, "new@post.test")])
    assert len(warehouse.reset()) == 5 and new_session.sql(EMAILS_QUERY).isEmpty()


def test_view_excludes_user_until_deleted_profile_is_recreated(
    spark, workspace, tmp_path
):
    def query_user_view():
        return spark.sql(
            "SELECT user_id, profile, privacy FROM user_domain.full_user_view"
        )

    mirror = TableMirror(workspace)
    snapshot_dir = write_tables(
        tmp_path, user_profile=[(7, "not JSON", None)], user_privacy=[(7, "{ }", None)]
    )
    mirror.load(read_facet_tables(spark, snapshot_dir))
    mirror.attach()
    assert_same_rows(query_user_view(), [(7, "not JSON", "{ }")])
    ingest_records(mirror, "change_envelopes", (1, "public.user_profile", 7, None))
    assert query_user_view().isEmpty()
    ingest_records(
        mirror,
        "change_envelopes",
        (2, "public.user_profile", 7, json.dumps({"profile": "{}"})),
    )

    mirror.load(
        read_facet_tables(
            spark, write_tables(tmp_path / "later", user_profile=[(8, "{}", None)])
        )
    )
    mirror.attach()
    assert_same_rows(query_user_view(), [(7, "{}", "{ }")])
