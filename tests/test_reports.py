"""Tests for job reports and quarantine tables. The malformed records are synthetic."""

from __future__ import annotations

import json
from datetime import date

import pytest

from facetloom.plans import (
    addresses,
    facet_topics,
    marketing,
    merged_events,
    quality,
    source_tables,
)
from facetloom.streaming.capture import CaptureRouter, TableMirror
from facetloom.streaming.feed_monitors import SchemaValidator
from tests.support.data import DAY, HOUR, assert_same_rows, write_tables
from tests.support.records import START, make_change_record, feature

LARCH_ROAD = feature("93", "Larch Road", "95102")
ENVELOPES = [
    (1, "public.user_profile", 7, '{"op": "c", "after": {"profile": "{}"}}'),
    (2, "public.user_profile", None, '{"op": "c", "after": {}}'),
    (3, "public.user_profile", 7, "[1]"),
    (3, "public.user_profile", 7, "[1]"),
    (4, "public.user_privacy", 7, '{"op": "u", "after": null}'),
    (5, "public.user_privacy", 7, '{"op": "m"}'),
    (6, "public.user_privacy", 7, '{"op": "u", "after": {"privacy": "plain text"}}'),
    (7, "public.other", 7, "[1]"),
]
EXPECTED_QUARANTINE_ROWS = [
    (2, "no_key"),
    (3, "envelope_not_object"),
    (4, "no_after_image"),
    (5, "unknown_operation"),
]


def test_skipped_address_lines_are_reported(spark, workspace, tmp_path):
    lines = [LARCH_ROAD, '{"properties": {', "[]", '{"properties": null}']
    addresses.address_register_load(
        spark, write_tables(tmp_path, address_lines=enumerate(lines)), workspace.root
    )
    expected = [
        (1, lines[1], "not_json"),
        (2, lines[2], "not_object"),
        (3, lines[3], "no_properties"),
    ]
    assert_same_rows(
        spark.read.parquet(workspace.path("skipped_address_lines")), expected
    )


@pytest.mark.parametrize(
    "job",
    [
        addresses.address_collection_load,
        addresses.postcode_exact_lookup,
        addresses.standardised_postcode_lookup,
    ],
)
def test_unreadable_address_files_are_reported(spark, workspace, tmp_path, job):
    geojson = f'{{"features": [{LARCH_ROAD}]}}'
    valid_files = [geojson, '{"features": []}', f'{{"features": 1, {geojson[1:]}']
    invalid_files = [
        geojson[:-1],
        f"{geojson} junk",
        f"[{geojson}]",
        '{"features": {}}',
        "{}",
    ]
    job(
        spark,
        write_tables(
            tmp_path, address_collections=enumerate(invalid_files + valid_files)
        ),
        workspace.root,
    )
    reasons = ["not_json", "not_json", "not_object", "no_features", "no_features"]
    assert_same_rows(
        spark.read.parquet(workspace.path("unreadable_address_files")),
        enumerate(reasons),
    )


def test_capture_router_quarantines_invalid_changes(spark, workspace, tmp_path):
    source_tables.change_capture_unwrap(
        spark, write_tables(tmp_path, change_envelopes=ENVELOPES), workspace.root
    )
    assert_same_rows(
        CaptureRouter(workspace, None).quarantine.read().select("change_seq", "reason"),
        EXPECTED_QUARANTINE_ROWS,
    )


def test_cdc_unwrap_preserves_numbers_outside_double_range(spark, tmp_path):
    envelopes = [(1, "public.user_profile", 7, '{"op": "c", "after": {"n": 1e400}}')]
    published_df = source_tables.change_capture_unwrap(
        spark, write_tables(tmp_path, change_envelopes=envelopes)
    )
    assert_same_rows(published_df.select("payload"), [('{"n":1e400}',)])


def test_history_table_preserves_numbers_outside_double_range(spark, tmp_path):
    payload = (
        '{"user_id": 7, "profile": {"a": [-1e400], "b": "Infinity"}, "privacy": 2E999}'
    )
    data_dir = write_tables(tmp_path, business_events=[(1, 0, START, None, payload)])
    stored_df = merged_events.profile_snapshot_append(spark, data_dir).select(
        "profile", "privacy", "compliance"
    )
    assert_same_rows(stored_df, [('{"a":[-1e400],"b":"Infinity"}', "2E999", None)])


def test_restructure_preserves_extreme_numeric_literals(spark, tmp_path):
    document = f'{{"address":1e400,"b":0.{"123456789" * 6}}}'
    payloads = [
        f'{{"id":7,"n":2e-999,"profile":{profile}}}'
        for profile in (document, json.dumps(document))
    ]
    changes = [
        make_change_record(offset, 7, "profile", payload)
        for offset, payload in enumerate([*payloads, document])
    ]
    result_df = facet_topics.profile_record_restructure(
        spark, write_tables(tmp_path, facet_changes=changes)
    )
    nested = f'{{"n":2e-999,"profile":{document},"user_id":7}}'
    assert_same_rows(
        result_df.select("address", "restructured"),
        [(None, nested), (None, nested), (None, document)],
    )


def test_json_exceeding_parser_limits_is_not_reported_as_malformed(spark, tmp_path):
    deeply_nested = '{"a":' * 1000 + "1" + "}" * 1000
    over_limit = [
        deeply_nested,
        f'{{"a": {"9" * 1200}}}',
        json.dumps({"é\n" * 30_000: 1}),
    ]
    malformed = [
        *(text[:-1] for text in over_limit),
        '{"a": "\\q"}',
        '{"a": "\n"}',
        '{"a": 0123}',
        "[" + "{}" * 1000 + "]",
    ]
    payloads = [*over_limit, json.dumps({"privacy": deeply_nested}), *malformed]
    changes = [
        make_change_record(offset, 7, "privacy", payload)
        for offset, payload in enumerate(payloads)
    ]
    triage_df = quality.malformed_record_triage(
        spark, write_tables(tmp_path, facet_changes=changes)
    )
    reasons = (
        ["payload_over_limit"] * len(over_limit)
        + ["document_over_limit"]
        + ["payload_not_json"] * len(malformed)
    )
    assert_same_rows(triage_df.select("log_offset", "reason"), enumerate(reasons))


def test_table_mirror_quarantines_invalid_changes(spark, workspace, tmp_path):
    source_tables.facet_tables_merge_changes(
        spark, write_tables(tmp_path, change_envelopes=ENVELOPES), workspace.root
    )
    quarantined_df = (
        TableMirror(workspace).quarantine.read().select("change_seq", "reason")
    )
    assert_same_rows(
        quarantined_df, [*EXPECTED_QUARANTINE_ROWS, (6, "document_not_object")]
    )


def test_dead_letter_records_include_schema_violations(spark, workspace, tmp_path):
    changes = [
        make_change_record(
            1, 7, "preferences", {"language": "fr", "timezone": "Europe/Paris"}
        ),
        make_change_record(2, 7, "preferences", {"language": "xx"}),
        make_change_record(
            3,
            7,
            "compliance",
            {"kyc_status": "failed", "aml_score": 101, "last_checked": "yesterday"},
        ),
    ]
    quality.stream_contract_gate(
        spark, write_tables(tmp_path, facet_changes=changes), workspace.root
    )
    dead_letters = SchemaValidator(workspace).dead_letters.read().collect()
    assert {
        row.log_offset: {violation[:2] for violation in row.violations}
        for row in dead_letters
    } == {
        2: {("language", "enum"), ("timezone", "required")},
        3: {("aml_score", "range"), ("last_checked", "format")},
    }


def test_strict_triage_fails_only_on_records_requiring_quarantine(spark, tmp_path):
    passing_changes = [make_change_record(1, 7, "privacy", '{"privacy": "plain text"}')]
    triage_df = quality.malformed_record_triage(
        spark, write_tables(tmp_path, facet_changes=passing_changes), strict=True
    )
    assert_same_rows(
        triage_df.select("reason", "handling"), [("document_not_json", "pass")]
    )
    failing_dir = write_tables(
        tmp_path / "failing",
        facet_changes=[*passing_changes, make_change_record(2, 7, "profile", "{cut")],
    )
    with pytest.raises(
        Exception, match="Bad profile record at shard 0, offset 2: payload_not_json"
    ):
        quality.malformed_record_triage(spark, failing_dir, strict=True)


def test_key_audit_counts_key_formats_and_mismatches(spark, tmp_path):
    keys = [
        '{"user_id":7}',
        '{"user_id":8}',
        '{"id":"7"}',
        '{"user_id":"x","id":8}',
        "7",
        None,
    ]
    rows = [(offset, 0, START, key, '{"user_id":7}') for offset, key in enumerate(keys)]
    rows += [rows[0], (9, 0, START + DAY, keys[0], None)]
    first_day = date(2025, 1, 1)
    second_day = date(2025, 1, 2)
    expected = [
        (first_day, "user_id", 2, 1, 1),
        (first_day, "id", 2, 1, 1),
        (first_day, "unusable", 2, 0, 0),
    ]
    audit_df = quality.event_key_audit(
        spark, write_tables(tmp_path, business_events=rows)
    )
    assert_same_rows(audit_df, [*expected, (second_day, "user_id", 1, 0, 0)])


def test_attributed_conversions_are_reported_by_channel(spark, workspace, tmp_path):
    def make_activity(
        activity_id: int,
        activity_type: str,
        hour: float,
        channel: str | None = None,
        user_id: int | None = 7,
    ) -> tuple:
        return (
            activity_id,
            user_id,
            activity_type,
            None,
            channel,
            START + int(hour * HOUR),
            START,
        )

    messages = [
        make_activity(1, "marketing_sent", 0, "sms"),
        make_activity(2, "marketing_sent", 0, "email"),
    ]
    conversions = [
        make_activity(activity_id, "conversion_completed", hour)
        for activity_id, hour in enumerate((-1, 0, 168, 169), 3)
    ]
    rows = [
        *messages,
        *messages,
        *conversions,
        make_activity(7, "conversion_completed", 1, user_id=None),
    ]
    attributed_df = marketing.conversion_attribution(
        spark, write_tables(tmp_path, user_activity=rows), workspace.root
    )
    assert_same_rows(
        attributed_df.select("activity_id", "message_id"),
        [(3, None), (4, 2), (5, 2), (6, None), (7, None)],
    )
    assert_same_rows(
        spark.read.parquet(workspace.path("channel_credits")),
        [("sms", 1, 0), ("email", 1, 2)],
    )
