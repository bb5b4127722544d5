"""Reference queries for consent history and the do-not-sell flag."""

from facetloom.plans.sql.inputs import (
    ACTIVITIES,
    FACET_RECORDS,
    MERGED_EVENTS,
    ORDER_BY_TIME_DESC,
    POLICY_ANSWERS,
)
from facetloom.plans.sql.values import is_object

_PRIVACY_RECORDS = f"{FACET_RECORDS}, stances AS (FROM records WHERE facet = 'privacy')"

POLICY_FLAG_REFRESH = f"""
WITH {MERGED_EVENTS}, {POLICY_ANSWERS}
SELECT user_id, doNotSellMyDataConsent AS published_flag, flag AS policy_flag, answered_at
FROM latest_by_id JOIN answers ON user_id = id
WHERE {is_object("privacy")} AND flag IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY answered_at DESC, answer_id DESC) = 1
    AND published_flag IS DISTINCT FROM policy_flag"""

CONSENT_PERIODS = f"""
WITH {_PRIVACY_RECORDS},
turns AS (
    FROM stances
    QUALIFY consents <> lag(consents, 1, false) OVER (PARTITION BY user_id ORDER BY msg_ts, log_offset, shard))
SELECT user_id, count(*) FILTER (consents) OVER history AS period_no, msg_ts AS granted_at,
    lead(msg_ts) OVER history AS ended_at,
    lead(CASE WHEN deleted THEN 'deleted' WHEN NOT gdpr_consent OR NOT marketing_consent THEN 'withdrawn'
        ELSE 'unclear' END) OVER history AS ended_by
FROM turns
WINDOW history AS (PARTITION BY user_id ORDER BY msg_ts, log_offset, shard)
QUALIFY consents"""

CONSENTED_USERS_DAILY = f"""
WITH {_PRIVACY_RECORDS},
calendar AS (
    SELECT unnest(generate_series(min(msg_ts)::DATE, max(msg_ts)::DATE, INTERVAL 1 DAY))::DATE AS report_day
    FROM stances),
day_ends AS (
    SELECT report_day, user_id, first(consents {ORDER_BY_TIME_DESC}) AS today
    FROM calendar JOIN stances ON msg_ts::DATE <= report_day GROUP BY ALL)
SELECT report_day, count(*) FILTER (today) AS consented, count(*) FILTER (today AND NOT yesterday) AS gained,
    count(*) FILTER (yesterday AND NOT today) AS lost
FROM (SELECT *, lag(today, 1, false) OVER (PARTITION BY user_id ORDER BY report_day) AS yesterday FROM day_ends)
GROUP BY report_day"""

CONSENT_AT_SEND_AUDIT = f"""
WITH {_PRIVACY_RECORDS}, {ACTIVITIES}
SELECT activity_id, sent.user_id,
    CASE WHEN sent.user_id IS NULL OR occurred_at IS NULL THEN 'unknown' WHEN msg_ts IS NULL THEN 'no_record'
        WHEN deleted THEN 'deleted' WHEN consents THEN 'allowed' ELSE 'not_consented' END AS verdict,
    msg_ts AS consent_msg_ts
FROM activities sent LEFT JOIN stances ON stances.user_id = sent.user_id AND msg_ts <= occurred_at
WHERE activity_type = 'marketing_sent'
QUALIFY row_number() OVER (PARTITION BY activity_id {ORDER_BY_TIME_DESC}) = 1"""
