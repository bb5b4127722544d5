"""SQL queries for history maintenance: backfill, export, retention and user erasure."""

from facetloom.plans.sql.inputs import (
    FACET_RECORDS,
    MERGED_EVENTS,
    ORDER_BY_OFFSET_DESC,
    ORDER_BY_TIME_DESC,
)

SNAPSHOT_BACKFILL_BY_DAY = f"""
WITH {MERGED_EVENTS}
SELECT msg_ts::DATE AS ingest_day, count(*) AS row_count, count(DISTINCT user_text) AS users,
    count(*) - count(user_text) AS rows_without_user, min(msg_ts) AS first_ts, max(msg_ts) AS last_ts
FROM merged_events GROUP BY ALL"""

SNAPSHOT_RANGE_EXPORT = f"""
WITH {MERGED_EVENTS}
SELECT user_text AS user_id, count(*) OVER own AS events, shard, log_offset, msg_ts AS ingestion_ts,
    email, zipcode, marketing_consent
FROM user_events WHERE msg_ts >= '2025-03-01 06:00:00' AND msg_ts < '2025-03-08 06:00:00'
WINDOW own AS (PARTITION BY user_text)
QUALIFY row_number() OVER (own {ORDER_BY_OFFSET_DESC}) = 1"""

SNAPSHOT_RETENTION = f"""
WITH {MERGED_EVENTS}
SELECT shard, log_offset, user_text AS user_id, msg_ts AS ingestion_ts, msg_ts < '2025-03-01' AS is_baseline
FROM merged_events
QUALIFY NOT is_baseline
    OR (user_text IS NOT NULL AND row_number() OVER (PARTITION BY user_text, is_baseline {ORDER_BY_TIME_DESC}) = 1)"""

USER_ERASURE = f"""
WITH {FACET_RECORDS}, {MERGED_EVENTS}
SELECT user_id, msg_ts AS erased_at,
    (SELECT count(*) FROM merged_events WHERE coalesce(id, key_id) = erased.user_id) AS history_rows,
    (SELECT count(DISTINCT write_no) FROM wide_updates WHERE user_id = erased.user_id) AS wide_rows,
    (SELECT count(*) FROM policy_answers WHERE user_id = erased.user_id) AS policy_rows,
    (SELECT count(DISTINCT activity_id) FROM user_activity WHERE user_id = erased.user_id) AS activity_rows
FROM last_records erased WHERE facet = 'profile' AND deleted"""
