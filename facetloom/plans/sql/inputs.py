"""Common table expressions that deduplicate the inputs and parse their JSON documents."""

from __future__ import annotations

from facetloom.plans.sql.values import (
    as_digits,
    as_micros,
    as_string,
    as_text,
    is_object,
    member,
    member_named,
    parse,
    parse_embedded_json,
    to_id,
    trim,
    typed_members,
)

_FACETS = ("profile", "preferences", "privacy", "compliance")
_FACET_MEMBERS = ", ".join(
    f"{member('event', facet)} AS {facet}_member" for facet in _FACETS
)
_FACET_DOCUMENTS = ", ".join(
    f"{parse_embedded_json(f'{facet}_member')} AS {facet}" for facet in _FACETS
)
_DOCUMENT_MEMBERS = typed_members("document", "document", "document", "document")

ORDER_BY_OFFSET_DESC = "ORDER BY log_offset DESC, shard DESC"
ORDER_BY_TIME_DESC = "ORDER BY msg_ts DESC, log_offset DESC, shard DESC"


def _extract_property(name: str) -> str:
    return f"coalesce({as_string(member('properties', name))}, {as_digits(member('properties', name))})"


def _coalesce_properties(*names: str) -> str:
    return ", ".join(
        f"coalesce({_extract_property(name)}, '') AS {name}" for name in names
    )


SOURCE_ROWS = f"""
source_texts AS (
    SELECT 'profile' AS facet, user_id, profile AS text, updated_at FROM user_profile
    UNION ALL SELECT 'preferences', user_id, preferences, updated_at FROM user_preferences
    UNION ALL SELECT 'privacy', user_id, privacy, updated_at FROM user_privacy
    UNION ALL SELECT 'compliance', user_id, compliance, updated_at FROM user_compliance),
source_rows AS (
    SELECT * REPLACE (timezone('UTC', updated_at) AS updated_at), {_DOCUMENT_MEMBERS}
    FROM (SELECT *, {parse("text")} AS document FROM source_texts)),
profiles AS (FROM source_rows WHERE facet = 'profile'),
wishes AS (FROM source_rows WHERE facet = 'preferences'),
privacies AS (FROM source_rows WHERE facet = 'privacy'),
checks AS (FROM source_rows WHERE facet = 'compliance')"""

FACET_RECORDS = f"""
topic_records AS (
    SELECT * REPLACE (timezone('UTC', msg_ts) AS msg_ts),
        regexp_extract(topic, '^user_domain[.]public[.]user_({"|".join(_FACETS)})$', 1) AS facet,
        payload IS NULL AS deleted, {parse("payload")} AS parsed, deleted OR {is_object("parsed")} AS readable
    FROM (SELECT *, count(*) AS deliveries FROM facet_changes GROUP BY ALL)),
facet_members AS (SELECT *, {member_named("parsed", "facet")} AS own FROM topic_records WHERE facet <> ''),
all_records AS (
    SELECT *, {as_micros(member("parsed", "updated_at"))} AS updated_at, {_DOCUMENT_MEMBERS}
    FROM (SELECT *, coalesce({parse_embedded_json("own")}, if(readable, parsed, NULL)) AS document FROM facet_members)),
records AS (FROM all_records WHERE readable),
last_records AS (FROM records QUALIFY row_number() OVER (PARTITION BY facet, user_id {ORDER_BY_OFFSET_DESC}) = 1),
live_records AS (FROM last_records WHERE NOT deleted)"""

MERGED_EVENTS = f"""
event_members AS (
    SELECT *, {as_text(member("event", "user_id"))} AS user_text, {to_id("user_text")} AS id,
        {to_id(as_text(member("parsed_key", "user_id")))} AS new_key_id,
        coalesce(new_key_id, {to_id(as_text(member("parsed_key", "id")))}) AS key_id,
        {_FACET_MEMBERS}
    FROM (
        SELECT * REPLACE (timezone('UTC', msg_ts) AS msg_ts),
            {parse("payload")} AS event, {parse("msg_key")} AS parsed_key
        FROM (SELECT DISTINCT * FROM business_events))),
merged_events AS (
    SELECT *, {typed_members(*_FACETS)}
    FROM (SELECT *, {_FACET_DOCUMENTS} FROM event_members)),
user_events AS (FROM merged_events WHERE user_text IS NOT NULL),
latest_by_text AS (FROM user_events QUALIFY row_number() OVER (PARTITION BY user_text {ORDER_BY_OFFSET_DESC}) = 1),
latest_by_id AS (
    FROM user_events WHERE id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY id {ORDER_BY_OFFSET_DESC}) = 1)"""

REGISTER_LINES = f"""
line_properties AS (
    SELECT line_no, {member("feature", "properties")} AS properties
    FROM (SELECT line_no, {parse("line_text")} AS feature FROM address_lines)),
lines AS (
    SELECT *, number || ' ' || street AS address_key
    FROM (
        SELECT line_no, lower({trim("number")}) AS number, lower({trim("street")}) AS street,
            lower({trim("city")}) AS city, {trim("postcode")} AS postcode
        FROM (
            SELECT line_no, {_coalesce_properties("number", "street", "city", "postcode")}
            FROM line_properties WHERE {is_object("properties")})))"""

COLLECTION_FEATURES = f"""
feature_lists AS (
    SELECT file_no, json_extract({member("collection", "features")}, '$[*]') AS items
    FROM (SELECT file_no, {parse("file_text")} AS collection FROM address_collections)),
feature_properties AS (
    SELECT file_no, feature_position, {member("feature", "properties")} AS properties
    FROM (SELECT file_no, unnest(items) AS feature, generate_subscripts(items, 1) AS feature_position
        FROM feature_lists)),
features AS (
    SELECT file_no, feature_position, {_coalesce_properties("number", "street", "city", "region")},
        {_extract_property("postcode")} AS postcode,
        lower(number || ' ' || street || ',' || city || ',' || region) AS address_key
    FROM feature_properties WHERE {is_object("properties")}),
last_features AS (
    SELECT *, count(*) OVER (PARTITION BY address_key) AS feature_count FROM features
    QUALIFY row_number() OVER (PARTITION BY address_key ORDER BY file_no DESC, feature_position DESC) = 1)"""

POLICY_ANSWERS = f"""
answers AS (
    SELECT answer_id, user_id, timezone('UTC', answered_at) AS answered_at,
        if(status_code = 200, {as_string(member("body", "doNotSellMyDataConsent"))}, NULL) AS flag
    FROM (SELECT *, {parse("response")} AS body FROM policy_answers))"""

ACTIVITIES = """
activities AS (SELECT DISTINCT * REPLACE (timezone('UTC', occurred_at) AS occurred_at) FROM user_activity)"""
