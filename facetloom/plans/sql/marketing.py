"""SQL queries for marketing audiences and for engagement and conversion metrics."""

from facetloom.plans.sql.inputs import (
    ACTIVITIES,
    FACET_RECORDS,
    MERGED_EVENTS,
    ORDER_BY_OFFSET_DESC,
    SOURCE_ROWS,
)

_INITIATED_COUNT = (
    "count(*) FILTER (activity_type = 'conversion_initiated') AS initiated"
)
_COMPLETED_COUNT = (
    "count(*) FILTER (activity_type = 'conversion_completed') AS completed"
)
# Round half up to six decimal places with integer arithmetic, because DuckDB divides decimals as doubles.
_CONVERSION_RATE = """
(((2000000 * completed + initiated) // nullif(2 * initiated, 0)) * 0.000001)::DECIMAL(18, 6) AS conversion_rate"""

CAMPAIGN_AUDIENCE = f"""
WITH {SOURCE_ROWS},
reachable AS (
    SELECT user_id, p.email, p.phone, w.language, w.timezone,
        unnest(list_intersect(w.notification_channels, ['email', 'sms', 'push'])) AS channel,
        list_intersect(w.notification_time, ['morning', 'daytime', 'evening', 'night']) AS slots
    FROM profiles p JOIN wishes w USING (user_id) JOIN privacies v USING (user_id) WHERE v.consents)
SELECT user_id, channel, unnest(if(len(slots) > 0, slots, ['any'])) AS slot,
    CASE channel WHEN 'email' THEN email WHEN 'sms' THEN phone END AS contact, language, timezone
FROM reachable"""

AUDIENCE_SIZE_ROLLUP = f"""
WITH {MERGED_EVENTS}
SELECT ['zipcode_language', 'zipcode', 'language', 'total'][grouping(area, tongue) + 1] AS grain,
    coalesce(area, '*') AS zipcode, coalesce(tongue, '*') AS language, count(*) AS users,
    count(*) FILTER (consents) AS eligible_users, eligible_users / users AS eligible_share
FROM (SELECT coalesce(zipcode, '00000') AS area, coalesce(language, 'unknown') AS tongue, consents FROM latest_by_text)
GROUP BY CUBE (area, tongue) HAVING users > 0"""

MARKETING_AUDIENCE_DELTA = f"""
WITH {MERGED_EVENTS},
exported AS (
    FROM user_events WHERE msg_ts < '2025-03-01'
    QUALIFY row_number() OVER (PARTITION BY user_text {ORDER_BY_OFFSET_DESC}) = 1 AND consents)
SELECT user_text AS user_id,
    CASE WHEN exported.consents IS NULL THEN 'add' WHEN today.consents IS NULL THEN 'remove'
        WHEN [exported.email, exported.zipcode] IS DISTINCT FROM [today.email, today.zipcode] THEN 'update'
    END AS change_kind,
    if(today.consents, today.email, exported.email) AS email,
    if(today.consents, today.zipcode, exported.zipcode) AS zipcode
FROM exported FULL JOIN (FROM latest_by_text WHERE consents) today USING (user_text)
WHERE change_kind IS NOT NULL"""

STREAM_ENGAGEMENT_METRICS = f"""
WITH {ACTIVITIES}
SELECT user_id, count(*) FILTER (activity_type = 'login') AS login_count, {_INITIATED_COUNT}, {_COMPLETED_COUNT},
    max(occurred_at) FILTER (activity_type = 'login') AS last_login_at
FROM activities WHERE user_id IS NOT NULL GROUP BY user_id"""

USER_ENGAGEMENT_METRICS = f"SELECT user_id, login_count::INT AS login_count FROM ({STREAM_ENGAGEMENT_METRICS})"

ACTIVE_USER_METRICS = f"""
WITH {SOURCE_ROWS}
SELECT timezone AS preferences_timezone, count(*)::INT AS active_users
FROM wishes
WHERE timezone IS NOT NULL AND user_id IN (SELECT user_id FROM user_activity WHERE activity_type = 'login')
GROUP BY ALL"""

CONVERSION_METRICS = f"WITH {ACTIVITIES} SELECT {_COMPLETED_COUNT}, {_INITIATED_COUNT}, {_CONVERSION_RATE} FROM activities"

CONVERSION_BY_PREFERENCE = f"""
WITH {SOURCE_ROWS}, {ACTIVITIES}
SELECT language, channel, {_INITIATED_COUNT}, {_COMPLETED_COUNT}, {_CONVERSION_RATE}
FROM (
    SELECT activity_type, coalesce(language, 'unknown') AS language,
        unnest(if(len(notification_channels) > 0, list_distinct(notification_channels), ['none'])) AS channel
    FROM activities LEFT JOIN wishes USING (user_id)
    WHERE activity_type IN ('conversion_initiated', 'conversion_completed'))
GROUP BY language, channel"""

DAILY_ACTIVE_USERS_LOCAL = f"""
WITH {SOURCE_ROWS}, {ACTIVITIES},
zoned AS (
    SELECT user_id, occurred_at,
        if(timezone IN (SELECT name FROM pg_timezone_names() WHERE name LIKE '%/%'), timezone, 'UTC') AS zone
    FROM activities LEFT JOIN wishes USING (user_id)
    WHERE activity_type = 'login' AND user_id IS NOT NULL AND occurred_at IS NOT NULL)
SELECT zone AS timezone, timezone(zone, timezone('UTC', occurred_at))::DATE AS local_day,
    count(DISTINCT user_id) AS active_users, count(*) AS logins
FROM zoned GROUP BY ALL"""

STREAM_CONVERSION_MATCHING = f"""
WITH {ACTIVITIES},
starts AS (
    SELECT conversion_id, user_id, occurred_at AS initiated_at FROM activities
    WHERE activity_type = 'conversion_initiated' AND conversion_id IS NOT NULL AND occurred_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY conversion_id ORDER BY occurred_at, activity_id) = 1)
SELECT starts.*, min(occurred_at) AS completed_at, count(occurred_at) > 0 AS converted
FROM starts LEFT JOIN activities ON activities.conversion_id = starts.conversion_id
    AND activity_type = 'conversion_completed' AND occurred_at BETWEEN initiated_at AND initiated_at + INTERVAL 24 HOURS
GROUP BY ALL"""

STREAM_TIMEZONE_POPULATION = f"""
WITH {FACET_RECORDS}
SELECT zone AS timezone, count(*) AS users, count(*) FILTER (consented) AS consented_users
FROM (
    SELECT max(timezone) FILTER (facet = 'preferences') AS zone, bool_or(facet = 'privacy' AND consents) AS consented
    FROM live_records GROUP BY user_id HAVING bool_or(facet = 'profile') AND zone IS NOT NULL)
GROUP BY zone"""
