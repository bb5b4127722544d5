"""Reference queries for the address register and user postcode lookups."""

from __future__ import annotations

from facetloom.plans.sql.inputs import (
    COLLECTION_FEATURES,
    MERGED_EVENTS,
    REGISTER_LINES,
    SOURCE_ROWS,
)
from facetloom.plans.sql.values import is_object, trim, words


def build_containment_hits_cte(relation: str) -> str:
    """Build the ``hits`` CTE: the longest register key matching each ``address`` in ``relation`` by substring."""
    return f"""
hits AS (
    SELECT address, address_key, postcode
    FROM (SELECT DISTINCT address, replace(lower(address), ',', '') AS plain FROM {relation})
    JOIN (
        SELECT address_key, arg_min(postcode, line_no) AS postcode
        FROM lines WHERE number <> '' AND street <> '' GROUP BY ALL)
    ON contains(plain, 'san jose') AND (contains(plain, address_key) OR contains(address_key, plain))
    QUALIFY row_number() OVER (PARTITION BY address ORDER BY length(address_key) DESC, address_key) = 1)"""


_WORD_HITS_CTE = f"""
word_hits AS (
    SELECT user_id, line_no, postcode
    FROM (SELECT user_id, ' ' || {words("address")} || ' ' AS said FROM profiles)
    JOIN (
        SELECT line_no, postcode, {words("address_key")} AS house, {words("city")} AS place
        FROM lines WHERE '' NOT IN ({words("number")}, {words("street")}, place, postcode))
    ON contains(said, ' ' || house || ' ') AND contains(said, ' ' || place || ' ')
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY len(string_split(house, ' ')) DESC, line_no) = 1)"""

ADDRESS_REGISTER_LOAD = f"""
WITH {REGISTER_LINES}
SELECT address_key, arg_min(postcode, line_no) AS postcode, min(line_no) AS line_no, count(*) AS line_count
FROM lines GROUP BY address_key"""

ADDRESS_COLLECTION_LOAD = f"""
WITH {COLLECTION_FEATURES}
SELECT address_key, coalesce(postcode, '') AS postcode, file_no, feature_position::INT AS feature_position,
    feature_count
FROM last_features"""

CITY_STREET_POSTCODES = f"""
WITH {REGISTER_LINES}
SELECT street, arg_min(postcode, line_no) AS postcode, count(*) AS line_count,
    count(DISTINCT postcode) AS postcode_count
FROM lines WHERE city = 'san jose' AND '' NOT IN (street, postcode) GROUP BY street"""

ADDRESS_POSTCODE_CONFLICTS = f"""
WITH {REGISTER_LINES}
SELECT address_key, count(*) AS line_count, count(DISTINCT postcode) AS postcode_count,
    count(DISTINCT nullif(city, '')) AS city_count,
    arg_min(postcode, line_no) AS first_postcode, arg_max(postcode, line_no) AS last_postcode
FROM lines WHERE '' NOT IN (number, street, postcode) GROUP BY address_key HAVING postcode_count > 1"""

ZIPCODE_ENRICHMENT = f"""
WITH {SOURCE_ROWS}, {REGISTER_LINES}, {build_containment_hits_cte("profiles")}
SELECT user_id, address_key AS matched_key, coalesce(postcode, '00000') AS zipcode
FROM profiles LEFT JOIN hits USING (address)"""

ZIPCODE_ENRICHMENT_ALL_CITIES = f"""
WITH {SOURCE_ROWS}, {REGISTER_LINES}, {_WORD_HITS_CTE}
SELECT user_id, line_no, postcode AS zipcode FROM profiles LEFT JOIN word_hits USING (user_id)"""

ZIPCODE_RULE_DISAGREEMENTS = f"""
WITH {SOURCE_ROWS}, {REGISTER_LINES}, {build_containment_hits_cte("profiles")}, {_WORD_HITS_CTE}
SELECT user_id, address_key AS matched_key, nullif(hits.postcode, '') AS by_characters, word_hits.postcode AS by_words,
    CASE WHEN by_characters IS NULL THEN 'gained' WHEN by_words IS NULL THEN 'lost' ELSE 'changed' END AS effect
FROM profiles LEFT JOIN hits USING (address) LEFT JOIN word_hits USING (user_id)
WHERE by_characters IS DISTINCT FROM by_words"""

POSTCODE_EXACT_LOOKUP = f"""
WITH {SOURCE_ROWS}, {COLLECTION_FEATURES},
keyed AS (
    SELECT user_id,
        if(len(pieces) >= 3, lower(concat_ws(',', pieces[1], pieces[-2], split_part(pieces[-1], ' ', 1))), NULL)
            AS lookup_key
    FROM (SELECT user_id, [{trim("piece")} FOR piece IN string_split(address, ',')] AS pieces FROM profiles))
SELECT user_id, lookup_key, coalesce(postcode, 'UNKNOWN') AS postcode
FROM keyed LEFT JOIN last_features ON address_key = lookup_key"""

ZIPCODE_BACKFILL = f"""
WITH {MERGED_EVENTS}, {REGISTER_LINES}, {build_containment_hits_cte("latest_by_text")}
SELECT user_text AS user_id, zipcode AS old_zipcode, coalesce(postcode, '00000') AS new_zipcode
FROM latest_by_text LEFT JOIN hits USING (address)
WHERE {is_object("profile")} AND old_zipcode IS DISTINCT FROM new_zipcode"""
