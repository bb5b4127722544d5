"""Views over the four source tables."""

from facetloom.plans.sql.inputs import SOURCE_ROWS

FULL_USER_VIEW = """
SELECT user_id, profile, preferences, privacy, compliance
FROM user_profile
LEFT JOIN user_preferences USING (user_id)
LEFT JOIN user_privacy USING (user_id)
LEFT JOIN user_compliance USING (user_id)"""

USER_VIEW_TYPED = f"""
WITH {SOURCE_ROWS}
SELECT user_id, coalesce(p.full_name, p.name) AS display_name, p.email, p.dob, p.phone, p.address,
    w.language, w.timezone, w.notification_channels, w.notification_time,
    v.gdpr_consent, v.marketing_consent, v.consent_timestamp, c.kyc_status, c.aml_score, c.last_checked
FROM profiles p
LEFT JOIN wishes w USING (user_id)
LEFT JOIN privacies v USING (user_id)
LEFT JOIN checks c USING (user_id)"""

FACET_COVERAGE = f"""
WITH {SOURCE_ROWS}
SELECT has_profile, has_preferences, has_privacy, has_compliance, count(*) AS users,
    count(*) / (SELECT count(DISTINCT user_id) FROM source_rows) AS user_share, max(updated_at) AS last_updated_at
FROM (
    SELECT bool_or(facet = 'profile') AS has_profile, bool_or(facet = 'preferences') AS has_preferences,
        bool_or(facet = 'privacy') AS has_privacy, bool_or(facet = 'compliance') AS has_compliance,
        max(updated_at) AS updated_at
    FROM source_rows GROUP BY user_id)
GROUP BY 1, 2, 3, 4"""
