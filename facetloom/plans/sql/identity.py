"""SQL queries for identity resolution: duplicate profiles and clusters of linked accounts."""

from facetloom.plans.sql.inputs import SOURCE_ROWS
from facetloom.plans.sql.values import trim, words

DUPLICATE_PROFILE_PAIRS = f"""
WITH {SOURCE_ROWS},
texts AS (
    SELECT user_id, coalesce(full_name, name) AS person, {words("person || ' ' || address")} AS said
    FROM profiles WHERE {trim("person")} <> '' AND {trim("address")} <> ''),
grams AS (
    SELECT *, count(*) OVER (PARTITION BY user_id) AS size
    FROM (SELECT DISTINCT user_id, unnest([said[i:i + 2] FOR i IN range(1, length(said) - 1)]) AS gram FROM texts))
SELECT a.user_id AS user_a, b.user_id AS user_b, count(*) / (a.size + b.size - count(*)) AS similarity
FROM grams a JOIN grams b ON a.gram = b.gram AND a.user_id < b.user_id
GROUP BY a.user_id, b.user_id, a.size, b.size HAVING similarity >= 0.8"""

IDENTITY_CLUSTERS = f"""
WITH RECURSIVE {SOURCE_ROWS},
contacts AS (
    SELECT user_id, lower({trim("email")}) AS contact FROM profiles WHERE len(string_split(email, '@')) = 2
    UNION ALL
    SELECT user_id, regexp_replace(phone, '[^0-9]', '', 'g') AS digits FROM profiles WHERE length(digits) >= 7),
spokes AS (SELECT user_id, min(user_id) OVER (PARTITION BY contact) AS hub FROM contacts),
links AS (SELECT user_id AS one, hub AS other FROM spokes UNION SELECT hub, user_id FROM spokes),
reached AS (
    SELECT user_id, user_id AS peer FROM user_profile
    UNION
    SELECT user_id, other FROM reached JOIN links ON one = peer)
SELECT reached.user_id, min(peer) AS cluster_id, count(*) AS cluster_size,
    count(*) FILTER (NOT gdpr_consent OR NOT marketing_consent) > 0 AS cluster_refused
FROM reached LEFT JOIN privacies ON privacies.user_id = peer GROUP BY ALL"""
