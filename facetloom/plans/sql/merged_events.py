"""SQL queries for the tables derived from merged events."""

from facetloom.plans.sql.addresses import build_containment_hits_cte
from facetloom.plans.sql.inputs import (
    FACET_RECORDS,
    MERGED_EVENTS,
    ORDER_BY_OFFSET_DESC,
    ORDER_BY_TIME_DESC,
    REGISTER_LINES,
)

EVENTS_TO_TABLES = f"""
WITH {MERGED_EVENTS}
SELECT user_text AS user_id, count(*) OVER own AS history_rows, min(log_offset) OVER own AS first_offset,
    shard, log_offset, email
FROM user_events
WINDOW own AS (PARTITION BY user_text)
QUALIFY row_number() OVER (own {ORDER_BY_OFFSET_DESC}) = 1"""

PROFILE_LATEST_GUARDED = f"""
WITH {MERGED_EVENTS}
SELECT user_text AS user_id, msg_ts, shard, log_offset, email, language, marketing_consent, kyc_status
FROM user_events QUALIFY row_number() OVER (PARTITION BY user_text {ORDER_BY_TIME_DESC}) = 1"""

PROFILE_LATEST_WITH_DELETES = f"""
WITH {MERGED_EVENTS}
SELECT if(payload IS NULL, key_id, id) AS user_id, shard, log_offset, email
FROM merged_events WHERE user_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id {ORDER_BY_OFFSET_DESC}) = 1 AND payload IS NOT NULL"""

NEWEST_EVENT_PER_INTERVAL = f"""
WITH {MERGED_EVENTS}
SELECT user_text AS user_id, time_bucket(INTERVAL 30 SECONDS, msg_ts) AS interval_start, shard, log_offset,
    count(*) OVER own AS events
FROM user_events
WINDOW own AS (PARTITION BY user_text, interval_start)
QUALIFY row_number() OVER (own {ORDER_BY_OFFSET_DESC}) = 1"""

MARKETING_PROFILE_LATEST = f"""
WITH {MERGED_EVENTS}
SELECT id AS user_id, email, zipcode, array_to_string(notification_time, ',') AS notification_time,
    marketing_consent::TEXT AS marketing_consent, if(consents, consent_timestamp, NULL) AS eligible_at
FROM latest_by_id"""

MARKETING_PROFILE_CAMPAIGN_LAYOUT = f"""
WITH {MERGED_EVENTS}
SELECT user_text AS user_id, email, zipcode, array_to_string(notification_time, ',') AS preferred_time,
    marketing_consent, NULL::TEXT AS campaign_segment, if(consents, consent_timestamp, NULL) AS eligible_at
FROM latest_by_text"""

CHANGES_TO_MARKETING_END_TO_END = f"""
WITH {FACET_RECORDS}, {REGISTER_LINES},
live_profiles AS (
    FROM records WHERE facet = 'profile' AND (deleted OR json_type(document) = 'OBJECT')
    QUALIFY row_number() OVER (PARTITION BY user_id {ORDER_BY_OFFSET_DESC}) = 1 AND NOT deleted),
{build_containment_hits_cte("live_profiles")}
SELECT user_id, p.email, coalesce(hits.postcode, '00000') AS zipcode,
    array_to_string(w.notification_time, ',') AS notification_time,
    v.marketing_consent::TEXT AS marketing_consent, if(v.consents, v.consent_timestamp, NULL) AS eligible_at
FROM live_profiles p
LEFT JOIN hits ON hits.address = p.address
LEFT JOIN (FROM live_records WHERE facet = 'preferences') w USING (user_id)
LEFT JOIN (FROM live_records WHERE facet = 'privacy') v USING (user_id)"""

START_AT_LATEST_AND_RESUME = f"""
WITH {MERGED_EVENTS}
SELECT shard, log_offset, msg_ts, user_text AS user_id
FROM merged_events
QUALIFY log_offset >= min(log_offset) FILTER (msg_ts >= '2025-02-15') OVER (PARTITION BY shard)"""

RESET_AND_REBUILD = f"""
WITH {MERGED_EVENTS},
marked AS (SELECT user_text, id, msg_ts >= '2025-02-15' AS is_late FROM merged_events)
SELECT 'user_profile_snapshot' AS table_name, count(*) FILTER (is_late) AS rows_before,
    0::BIGINT AS rows_after_reset, count(*) AS rows_rebuilt
FROM marked
UNION ALL
SELECT 'user_profile_latest', count(DISTINCT user_text) FILTER (is_late), 0, count(DISTINCT user_text) FROM marked
UNION ALL
SELECT 'marketing_profile_latest', count(DISTINCT id) FILTER (is_late), 0, count(DISTINCT id) FROM marked"""
