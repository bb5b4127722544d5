"""Reference queries for the current state and change history of the facet topics."""

from facetloom.plans.sql.inputs import FACET_RECORDS, ORDER_BY_TIME_DESC

FACET_LATEST_STATE = f"""
WITH {FACET_RECORDS}
SELECT facet, user_id, shard, log_offset, msg_ts, payload, counted.records
FROM live_records
JOIN (SELECT facet, user_id, count(*) AS records FROM records GROUP BY ALL) counted USING (facet, user_id)"""

BUSINESS_EVENT_PER_CHANGE = f"""
WITH {FACET_RECORDS},
usable AS (
    SELECT *, struct_pack(deleted, email, language, marketing_consent, kyc_status) AS state
    FROM records WHERE deleted OR facet <> 'profile' OR json_type(document) = 'OBJECT'),
states AS (
    SELECT user_id, facet, shard, log_offset,
        last_value(if(facet = 'profile', state, NULL) IGNORE NULLS) OVER log AS p,
        last_value(if(facet = 'preferences', state, NULL) IGNORE NULLS) OVER log AS w,
        last_value(if(facet = 'privacy', state, NULL) IGNORE NULLS) OVER log AS v,
        last_value(if(facet = 'compliance', state, NULL) IGNORE NULLS) OVER log AS c
    FROM usable WINDOW log AS (PARTITION BY user_id ORDER BY log_offset, shard, facet)),
published AS (
    FROM states
    QUALIFY NOT p.deleted OR NOT lag(p.deleted) OVER (PARTITION BY user_id ORDER BY log_offset, shard, facet))
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY log_offset, shard, facet) AS event_no,
    facet, log_offset, p.deleted AS is_deleted, p.email, if(p.deleted, NULL, w.language) AS language,
    if(p.deleted, NULL, v.marketing_consent) AS marketing_consent, if(p.deleted, NULL, c.kyc_status) AS kyc_status
FROM published"""

FACET_HISTORY_INTERVALS = f"""
WITH {FACET_RECORDS}
SELECT facet, user_id, count(payload) OVER history AS version_no, msg_ts AS valid_from,
    lead(msg_ts) OVER history AS valid_to, lead(if(deleted, 'delete', 'update')) OVER history AS ended_by, payload
FROM records
WINDOW history AS (PARTITION BY facet, user_id ORDER BY msg_ts, log_offset, shard)
QUALIFY NOT deleted"""

USER_VIEW_AS_OF = f"""
WITH {FACET_RECORDS},
in_force AS (
    FROM records
    JOIN (VALUES (TIMESTAMP '2025-02-01'), (TIMESTAMP '2025-03-01')) moments (as_of) ON msg_ts <= as_of
    QUALIFY row_number() OVER (PARTITION BY as_of, facet, user_id {ORDER_BY_TIME_DESC}) = 1 AND NOT deleted)
SELECT as_of, user_id, string_agg(facet, ',' ORDER BY facet) AS facets,
    max(email) FILTER (facet = 'profile') AS email,
    max(language) FILTER (facet = 'preferences') AS language,
    max(marketing_consent) FILTER (facet = 'privacy') AS marketing_consent,
    max(kyc_status) FILTER (facet = 'compliance') AS kyc_status
FROM in_force GROUP BY as_of, user_id HAVING bool_or(facet = 'profile')"""

MEMBER_CHANGE_LOG = f"""
WITH {FACET_RECORDS},
tracked AS (
    SELECT user_id, shard, log_offset, msg_ts, unnest(map_entries(CASE facet
        WHEN 'profile' THEN MAP {{'email': email, 'phone': phone, 'address': address}}
        WHEN 'preferences' THEN MAP {{'language': language, 'timezone': timezone}}
        WHEN 'privacy' THEN MAP {{'gdpr_consent': gdpr_consent::TEXT, 'marketing_consent': marketing_consent::TEXT}}
        ELSE MAP {{'kyc_status': kyc_status}} END)) AS entry
    FROM records)
SELECT user_id, entry.key AS member, shard, log_offset, msg_ts,
    lag(entry.value) OVER (PARTITION BY user_id, entry.key ORDER BY log_offset, shard) AS old_value,
    entry.value AS new_value
FROM tracked QUALIFY old_value IS DISTINCT FROM new_value"""

KYC_STATUS_TRANSITIONS = f"""
WITH {FACET_RECORDS},
run_starts AS (
    FROM records WHERE facet = 'compliance' AND kyc_status IS NOT NULL
    QUALIFY kyc_status IS DISTINCT FROM lag(kyc_status) OVER (PARTITION BY user_id ORDER BY msg_ts, log_offset, shard)),
moves AS (
    SELECT user_id, lag(kyc_status) OVER history AS from_status, kyc_status AS to_status,
        epoch_us(msg_ts) - lag(epoch_us(msg_ts)) OVER history AS waited
    FROM run_starts WINDOW history AS (PARTITION BY user_id ORDER BY msg_ts, log_offset, shard))
SELECT from_status, to_status, count(*) AS transitions, count(DISTINCT user_id) AS users,
    sum(waited)::DOUBLE / count(*) / 3600000000 AS mean_wait_hours
FROM moves WHERE from_status IS NOT NULL GROUP BY ALL"""
