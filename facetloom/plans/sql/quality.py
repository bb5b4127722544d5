"""SQL queries for schema validation and data quality monitoring of the feeds."""

from __future__ import annotations

from facetloom.plans.sql.inputs import (
    FACET_RECORDS,
    MERGED_EVENTS,
    ORDER_BY_OFFSET_DESC,
    SOURCE_ROWS,
)
from facetloom.plans.sql.values import (
    as_number,
    as_string,
    as_strings,
    is_object,
    kind,
    member,
    member_named,
    parse,
    parse_embedded_json,
    to_date,
    to_instant,
    trim,
)

# Defines ``violations`` and ``verdicts``. Requires a ``documents`` relation with ``place``, ``facet`` and ``document``.
_VIOLATIONS_CTE = rf"""
rules (facet, member, wanted, required, format, allowed) AS (VALUES
    ('profile', 'id', 'string', true, NULL, NULL),
    ('profile', 'name', 'string', false, NULL, NULL),
    ('profile', 'full_name', NULL, true, NULL, NULL),
    ('profile', 'email', 'string', true, 'email', NULL),
    ('profile', 'dob', 'string', false, 'date', NULL),
    ('profile', 'phone', 'string', false, NULL, NULL),
    ('profile', 'address', 'string', false, NULL, NULL),
    ('preferences', 'language', 'string', true, NULL, ['en', 'fr', 'de', 'es']),
    ('preferences', 'timezone', 'string', true, NULL, NULL),
    ('preferences', 'notification_channels', 'array', false, NULL, ['email', 'sms', 'push']),
    ('preferences', 'notification_time', 'array', false, NULL, ['morning', 'daytime', 'evening', 'night']),
    ('privacy', 'gdpr_consent', 'boolean', true, NULL, NULL),
    ('privacy', 'marketing_consent', 'boolean', false, NULL, NULL),
    ('privacy', 'consent_timestamp', 'string', true, 'date-time', NULL),
    ('compliance', 'kyc_status', 'string', true, NULL, ['pending', 'verified', 'failed']),
    ('compliance', 'aml_score', 'number', false, NULL, NULL),
    ('compliance', 'last_checked', 'string', true, 'date-time', NULL)),
ruled AS (
    SELECT *, {as_string("found")} AS text, {as_strings("found")} AS items
    FROM (
        SELECT *, {member_named("document", "member")} AS found
        FROM documents JOIN rules USING (facet) WHERE {is_object("document")})),
violations AS (
    SELECT place, facet, '$' AS member, 'type' AS rule, false AS excused
    FROM documents WHERE NOT {is_object("document")}
    UNION ALL
    SELECT place, facet, member,
        unnest(CASE
            WHEN found IS NULL THEN if(required, ['required'], [])
            WHEN {kind("found")} <> wanted THEN ['type']
            WHEN wanted = 'array' THEN if(len(items) < json_array_length(found), ['item_type'], [])
                || if(list_has_all(allowed, items), [], ['item_enum'])
            WHEN NOT list_contains(allowed, text) THEN ['enum']
            WHEN wanted = 'number' AND {as_number("found")} NOT BETWEEN 0 AND 100 THEN ['range']
            WHEN format = 'date' AND {to_date("text")} IS NULL THEN ['format']
            WHEN format = 'date-time' AND {to_instant("text")} IS NULL THEN ['format']
            WHEN format = 'email' AND NOT regexp_full_match(text, '[^@\x00-\x20]+@[^@\x00-\x20]+[.][^@\x00-\x20]+')
                THEN ['format']
        END),
        found IS NULL
            AND (member = 'id' OR (member = 'full_name' AND {as_string(member("document", "name"))} IS NOT NULL))
    FROM ruled),
verdicts AS (
    SELECT place, facet, count(rule) FILTER (NOT excused) AS broken
    FROM documents LEFT JOIN violations USING (place, facet) GROUP BY ALL)"""

_COMPARED_MEMBERS = {
    "profile": ("address", "dob", "email", "full_name", "name", "phone"),
    "preferences": (
        "language",
        "notification_channels",
        "notification_time",
        "timezone",
    ),
    "privacy": ("consent_timestamp", "gdpr_consent", "marketing_consent"),
    "compliance": ("aml_score", "kyc_status", "last_checked"),
}
_DIFFERING_MEMBER_NAMES = ", ".join(
    f"if(facet = '{facet}' AND feed.{name} IS DISTINCT FROM source.{name}, '{name}', NULL)"
    for facet, names in _COMPARED_MEMBERS.items()
    for name in names
)


def _build_contract_check_sql(facet: str, columns: str = "member, rule") -> str:
    return f"""
WITH {SOURCE_ROWS},
documents AS (SELECT user_id AS place, facet, document FROM source_rows WHERE facet = '{facet}'),
{_VIOLATIONS_CTE}
SELECT place AS user_id, {columns} FROM violations"""


PROFILE_CONTRACT_CHECK = _build_contract_check_sql("profile", "member, rule, excused")
PREFERENCES_CONTRACT_CHECK = _build_contract_check_sql("preferences")
PRIVACY_CONTRACT_CHECK = _build_contract_check_sql("privacy")
COMPLIANCE_CONTRACT_CHECK = _build_contract_check_sql("compliance")

MALFORMED_RECORD_TRIAGE = f"""
WITH {FACET_RECORDS}
SELECT facet, shard, log_offset, user_id,
    CASE WHEN parsed IS NULL THEN 'payload_not_json'
        WHEN NOT readable THEN 'payload_not_object'
        WHEN json_type(own) = 'VARCHAR' AND {parse(as_string("own"))} IS NULL THEN 'document_not_json'
        WHEN NOT {is_object("document")} THEN 'document_not_object'
        WHEN facet = 'profile' AND address IS NULL THEN 'no_address' END AS reason,
    if(NOT readable OR (facet = 'profile' AND reason <> 'no_address'), 'quarantine', 'pass') AS handling, payload
FROM all_records WHERE NOT deleted AND reason IS NOT NULL"""

BUSINESS_EVENT_QUALITY_DAILY = f"""
WITH {MERGED_EVENTS},
slots AS (
    SELECT [shard, log_offset] AS place, msg_ts::DATE AS event_day, facet, {member_named("event", "facet")} AS own
    FROM (SELECT *, unnest(['profile', 'preferences', 'privacy', 'compliance']) AS facet FROM merged_events)
    WHERE {is_object("event")}),
documents AS (SELECT place, facet, {parse_embedded_json("own")} AS document FROM slots WHERE json_type(own) <> 'NULL'),
{_VIOLATIONS_CTE}
SELECT event_day, facet, count(*) - count(broken) AS absent_count, count(*) FILTER (broken = 0) AS valid_count,
    count(*) FILTER (broken > 0) AS invalid_count, coalesce(sum(broken), 0)::BIGINT AS violations
FROM slots LEFT JOIN verdicts USING (place, facet) GROUP BY ALL"""

ZIPCODE_QUALITY_DAILY = f"""
WITH {MERGED_EVENTS}
SELECT event_day, count(*) AS events, count(*) FILTER (outcome = 'resolved') AS resolved,
    count(*) FILTER (outcome = 'no_address') AS no_address, count(*) FILTER (outcome = 'outside') AS outside_city,
    count(*) FILTER (outcome IS NULL) AS unmatched, resolved / count(*) AS resolved_share
FROM (
    SELECT msg_ts::DATE AS event_day,
        CASE WHEN {trim("zipcode")} <> '' AND zipcode <> '00000' THEN 'resolved'
            WHEN coalesce({trim("address")}, '') = '' THEN 'no_address'
            WHEN NOT contains(replace(lower(address), ',', ''), 'san jose') THEN 'outside' END AS outcome
    FROM merged_events WHERE {is_object("profile")})
GROUP BY event_day"""

EVENT_KEY_AUDIT = f"""
WITH {MERGED_EVENTS}
SELECT msg_ts::DATE AS event_day,
    CASE WHEN new_key_id IS NOT NULL THEN 'user_id' WHEN key_id IS NOT NULL THEN 'id' ELSE 'unusable' END AS key_form,
    count(*) AS records, count(*) FILTER (id = key_id) AS same_user, count(*) FILTER (id <> key_id) AS other_user
FROM merged_events GROUP BY ALL"""

SCHEMA_DRIFT_INVENTORY = f"""
WITH {FACET_RECORDS},
carried AS (
    SELECT *, {member_named("document", "member")} AS found
    FROM (SELECT facet, user_id, msg_ts, document, unnest(list_distinct(json_keys(document))) AS member FROM records))
SELECT facet, member, {kind("found")} AS json_type, count(*) AS records, count(DISTINCT user_id) AS users,
    min(msg_ts) AS first_seen, max(msg_ts) AS last_seen
FROM carried GROUP BY ALL"""

FEED_SOURCE_RECONCILIATION = f"""
WITH {FACET_RECORDS}, {SOURCE_ROWS}
SELECT facet, user_id, status, if(status = 'differs', names, NULL) AS differing
FROM (
    SELECT facet, user_id, concat_ws(',', {_DIFFERING_MEMBER_NAMES}) AS names,
        CASE WHEN feed.user_id IS NULL THEN 'source_only' WHEN source.user_id IS NULL THEN 'feed_only'
            WHEN names = '' THEN 'same' ELSE 'differs' END AS status
    FROM live_records feed FULL JOIN source_rows source USING (facet, user_id))"""

STREAM_CONTRACT_GATE = f"""
WITH {FACET_RECORDS},
placed AS (SELECT *, [shard, log_offset] AS place FROM all_records),
documents AS (SELECT place, facet, document FROM placed WHERE NOT deleted),
{_VIOLATIONS_CTE}
SELECT facet, user_id, count(*) FILTER (passed) AS accepted, count(*) FILTER (NOT passed) AS rejected,
    max(log_offset) FILTER (passed) AS last_accepted_offset, first(NOT passed {ORDER_BY_OFFSET_DESC}) AS is_behind
FROM (SELECT *, deleted OR broken = 0 AS passed FROM placed LEFT JOIN verdicts USING (place, facet))
GROUP BY facet, user_id"""

STREAM_CHANGE_THROUGHPUT = f"""
WITH {FACET_RECORDS}
SELECT topic, date_trunc('hour', msg_ts) AS window_start, sum(deliveries)::BIGINT AS deliveries, count(*) AS records,
    count(*) FILTER (deleted) AS tombstones, count(*) FILTER (NOT readable) AS unreadable,
    coalesce(sum(strlen(payload)), 0)::BIGINT AS payload_bytes
FROM topic_records GROUP BY ALL"""

STREAM_FACET_COMPLETION = f"""
WITH {FACET_RECORDS},
firsts AS (
    SELECT *, min(first_time) FILTER (facet = 'profile') OVER (PARTITION BY user_id) AS profile_time
    FROM (SELECT user_id, facet, min(msg_ts) AS first_time FROM records WHERE NOT deleted GROUP BY ALL))
SELECT user_id, min(first_time) AS first_seen, if(count(*) = 4, max(first_time), NULL) AS completed_at,
    concat_ws(',', {", ".join(f"if(bool_or(facet = '{f}'), NULL, '{f}')" for f in sorted(_COMPARED_MEMBERS))})
        AS missing,
    coalesce(string_agg(facet, ',' ORDER BY facet) FILTER (coalesce(first_time < profile_time, true)), '')
        AS before_profile
FROM firsts GROUP BY user_id"""

STREAM_STALE_OVERWRITES = f"""
WITH {FACET_RECORDS}
SELECT facet, shard, log_offset, user_id, updated_at,
    max(updated_at) OVER (PARTITION BY facet, user_id ORDER BY log_offset, shard) AS newest_before
FROM records QUALIFY updated_at < newest_before"""

STREAM_EDIT_BURSTS = f"""
WITH {FACET_RECORDS},
gaps AS (
    SELECT user_id, facet, msg_ts, msg_ts - lag(msg_ts) OVER (PARTITION BY user_id ORDER BY msg_ts) AS gap
    FROM all_records),
numbered AS (
    SELECT *, count(*) FILTER (gap > INTERVAL 5 MINUTES) OVER (PARTITION BY user_id ORDER BY msg_ts) AS burst FROM gaps)
SELECT user_id, min(msg_ts) AS burst_start, max(msg_ts) AS burst_end, count(*) AS changes,
    string_agg(DISTINCT facet, ',' ORDER BY facet) AS facets
FROM numbered GROUP BY user_id, burst"""
