"""End-to-end tests from the source tables to the marketing table, with hand-verified results for five sample users."""

from __future__ import annotations

import json

from facetloom.plans import merged_events, quality
from facetloom.sources.inputs import SCHEMAS
from facetloom.sources.topics import FileTopic
from facetloom.streaming.event_tables import MarketingTable, TableService
from tests.support.data import assert_same_rows, iso_to_micros, write_tables
from tests.support.records import feature

CONSENTED_AT = "2025-05-12T16:00:00"

# user_id -> (address, GDPR consent, marketing consent, preferred notification times)
USERS = {
    1001: ("123 Market Street, San Jose, CA", True, True, ["evening"]),
    1002: ("456 Santa Clara St, San Jose, CA", True, False, ["morning", "daytime"]),
    1003: ("789 Almaden Blvd, San Jose, CA", False, False, ["night"]),
    1004: ("321 San Carlos St, San Jose, CA", True, True, ["daytime"]),
    1005: ("654 Willow St, San Jose, CA 95125", True, True, ["evening"]),
}
# user_id -> (KYC status, AML score, last checked timestamp)
KYC_CHECKS = {
    1001: ("verified", 12.5, "2025-05-12T14:20:00Z"),
    1002: ("pending", 35.0, "2025-05-10T09:45:00Z"),
    1003: ("failed", 82.3, "2025-05-08T12:30:00Z"),
    1004: ("verified", 5.4, "2025-05-11T16:10:00Z"),
    1005: ("verified", 9.8, "2025-05-12T18:05:00Z"),
}
ADDRESS_REGISTER = [
    feature("3", "Market Street", "95110"),
    feature("123", "MARKET STREET", "95113"),
    feature("123", "Market Street", "95199"),
    feature("456", "Santa Clara St", "95112"),
    feature("789", "Almaden Boulevard", "95110"),
    feature("654", "Willow St", "95125"),
]


def write_source_tables(data_dir, **extra_tables) -> str:
    tables = {}
    for user_id, (address, gdpr, marketing, notification_times) in USERS.items():
        documents = {
            "profile": {
                "name": f"User {user_id}",
                "email": f"{user_id}@post.test",
                "address": address,
            },
            "preferences": {
                "language": "en",
                "timezone": "America/Los_Angeles",
                "notification_time": notification_times,
            },
            "privacy": {
                "gdpr_consent": gdpr,
                "marketing_consent": marketing,
                "consent_timestamp": f"{CONSENTED_AT}Z",
            },
            "compliance": dict(
                zip(("kyc_status", "aml_score", "last_checked"), KYC_CHECKS[user_id])
            ),
        }
        for facet, document in documents.items():
            tables.setdefault(f"user_{facet}", []).append(
                (user_id, json.dumps(document, indent=2), None)
            )
    return write_tables(
        data_dir,
        address_lines=list(enumerate(ADDRESS_REGISTER)),
        **tables,
        **extra_tables,
    )


def test_marketing_table_reflects_snapshot_and_later_consent_withdrawal(
    spark, workspace, tmp_path
):
    withdrawal = {
        "op": "u",
        "after": {"user_id": 1004, "privacy": '{"marketing_consent": false}'},
    }
    data_dir = write_source_tables(
        tmp_path,
        change_envelopes=[(1, "public.user_privacy", 1004, json.dumps(withdrawal))],
    )
    published_df = merged_events.source_to_business_events(
        spark, data_dir, workspace.root
    )
    assert_same_rows(
        published_df["user_id", "kyc_status", "aml_score"],
        [(user_id, *KYC_CHECKS[user_id][:2]) for user_id in USERS],
    )
    table = MarketingTable(workspace)
    events_topic = FileTopic(
        spark, workspace.path("business_event"), SCHEMAS["business_events"]
    )
    TableService(workspace, [table]).catch_up(events_topic)

    assert_same_rows(
        table.read().select(
            "user_id", "zipcode", "notification_time", "marketing_consent", "eligibleAt"
        ),
        [
            (1001, "95113", "evening", "true", iso_to_micros(CONSENTED_AT)),
            (1002, "95112", "morning,daytime", "false", None),
            (1003, "00000", "night", "false", None),
            (1004, "00000", "daytime", "false", None),
            (1005, "95125", "evening", "true", iso_to_micros(CONSENTED_AT)),
        ],
    )


def test_profiles_have_only_waived_contract_violations(spark, tmp_path):
    expected = [
        (user_id, field, "required", True)
        for user_id in USERS
        for field in ("id", "full_name")
    ]
    assert_same_rows(
        quality.profile_contract_check(spark, write_source_tables(tmp_path)), expected
    )


def test_compliance_documents_have_no_contract_violations(spark, tmp_path):
    assert quality.compliance_contract_check(
        spark, write_source_tables(tmp_path)
    ).isEmpty()
