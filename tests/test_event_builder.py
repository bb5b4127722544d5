"""Tests for the event builder's output per micro-batch. Users and malformed records are synthetic."""

from __future__ import annotations

import json

import pytest
from pyspark.errors import StreamingQueryException

from facetloom.domain import DO_NOT_SELL
from facetloom.operators.policy_client import make_live_policy
from facetloom.sources.inputs import SCHEMAS
from facetloom.sources.topics import FileTopic
from facetloom.streaming.event_builder import EventBuilder
from tests.support.data import assert_same_rows, create_df
from tests.support.records import make_change_record, feature

PROFILE = {"name": "Ana Bell", "address": "93 Larch Road, San Jose, CA"}
ENRICHED_PROFILE = PROFILE | {"zipcode": "95102"}


class EventBuilderHarness:
    """Test harness that runs an EventBuilder and captures its output in memory."""

    def __init__(self, workspace, **options):
        self.spark, self.published = workspace.spark, []
        self.source = FileTopic(
            self.spark, workspace.path("changes"), SCHEMAS["facet_changes"]
        )
        register_df = create_df(
            self.spark, "address_lines", [(1, feature("93", "Larch Road", "95102"))]
        )
        self.builder = EventBuilder(workspace, register_df, self, **options)

    def publish(self, records_df, batch):
        self.published = records_df.collect()

    def events_after(self, *changes) -> dict:
        """Start the builder, process the changes, and stop it. Return the new events keyed by user ID."""
        self.published = []
        self.source.deliver(create_df(self.spark, "facet_changes", changes))
        self.builder.catch_up(self.source)
        events = {
            json.loads(key)["user_id"]: payload and json.loads(payload)
            for key, payload in self.published
        }
        assert len(events) == len(self.published)
        return events


def test_events_reflect_facet_changes_across_restarts(workspace):
    harness = EventBuilderHarness(workspace)
    preferences = {"language": "fr"}
    assert (
        harness.events_after(
            make_change_record(1, 7, "preferences", preferences),
            make_change_record(1, 8, "profile", None),
        )
        == {}
    )

    merged_event = {
        "user_id": 7,
        "profile": ENRICHED_PROFILE,
        "preferences": preferences,
    }
    event_with_privacy = merged_event | {
        "privacy": {"gdpr_consent": True, DO_NOT_SELL: "OPT_IN"}
    }
    changes = [
        make_change_record(5, 7, "profile", PROFILE),
        make_change_record(5, 7, "privacy", {"gdpr_consent": True}),
    ]
    assert harness.events_after(*changes) == {7: event_with_privacy}

    assert (
        harness.events_after(
            *changes, make_change_record(3, 7, "profile", {"name": "An older state"})
        )
        == {}
    )
    assert harness.events_after(
        make_change_record(6, 7, "profile", None),
        make_change_record(6, 7, "privacy", None),
    ) == {7: None}
    assert harness.events_after(make_change_record(7, 7, "profile", PROFILE)) == {
        7: merged_event
    }


def test_bad_records_are_quarantined_without_affecting_events(workspace):
    harness = EventBuilderHarness(workspace)
    events = harness.events_after(
        make_change_record(1, 7, "profile", PROFILE),
        make_change_record(2, 7, "profile", '{"profile": "{cut'),
        make_change_record(3, 7, "profile", '{"profile": null}'),
        make_change_record(4, 7, "privacy", "[1]"),
        make_change_record(5, None, "privacy", {}),
        make_change_record(6, 7, "compliance", '{"compliance": "under review"}'),
    )
    assert events == {
        7: {"user_id": 7, "profile": ENRICHED_PROFILE, "compliance": "under review"}
    }
    reasons = [
        (2, "payload_not_json"),
        (3, "document_not_object"),
        (4, "payload_not_object"),
        (5, "no_key"),
    ]
    assert_same_rows(
        harness.builder.quarantine.read().select("log_offset", "reason"), reasons
    )


def test_strict_mode_fails_on_bad_record(workspace):
    with pytest.raises(
        StreamingQueryException,
        match="Bad privacy record at shard 0, offset 4: payload_not_json",
    ):
        EventBuilderHarness(workspace, strict=True).events_after(
            make_change_record(4, 7, "privacy", "{cut")
        )


def test_do_not_sell_flag_is_set_only_when_policy_call_succeeds(workspace):
    responses = {
        1: (200, json.dumps({DO_NOT_SELL: "OPT_OUT"})),
        2: (503, None),
        3: (None, None),
    }
    changes = [
        make_change_record(user_id, user_id, facet, {})
        for user_id in responses
        for facet in ("profile", "privacy")
    ]
    events = EventBuilderHarness(
        workspace, policy=make_live_policy(responses.get)
    ).events_after(*changes)
    assert {user_id: event["privacy"] for user_id, event in events.items()} == {
        1: {DO_NOT_SELL: "OPT_OUT"},
        2: {},
        3: {},
    }


def test_do_not_sell_flag_persists_until_next_privacy_record(workspace):
    def make_harness(response) -> EventBuilderHarness:
        return EventBuilderHarness(
            workspace, policy=make_live_policy(lambda user_id: response, tasks=1)
        )

    opt_out_response = (200, json.dumps({DO_NOT_SELL: "OPT_OUT"}))
    error_response = (503, None)
    assert (
        make_harness(opt_out_response).events_after(
            make_change_record(1, 7, "privacy", {})
        )
        == {}
    )
    assert make_harness(error_response).events_after(
        make_change_record(2, 7, "profile", {})
    )[7]["privacy"] == {DO_NOT_SELL: "OPT_OUT"}
    assert (
        make_harness(error_response).events_after(
            make_change_record(3, 7, "privacy", {})
        )[7]["privacy"]
        == {}
    )


def test_event_preserves_profile_timestamp_and_extreme_numeric_literals(workspace):
    harness = EventBuilderHarness(workspace)
    long_decimal = "-0." + "123456789" * 6
    harness.events_after(
        make_change_record(
            1,
            7,
            "profile",
            '{"updated_at": 5, "profile": {"zipcode": "old", "a": 1e400, "b": "1e400"}}',
        ),
        make_change_record(
            2,
            7,
            "compliance",
            f'{{"updated_at": 6, "compliance": {{"c": [1.5, {long_decimal}, 2E-999]}}}}',
        ),
    )
    assert harness.published[0].payload == (
        '{"user_id":7,"updated_at":5,"profile":{"a":1e400,"b":"1e400","zipcode":"00000"},'
        f'"compliance":{{"c":[1.5,{long_decimal},2E-999]}}}}'
    )
