"""SQL queries for the wide store: upserts, change feeds and point lookups."""

from facetloom.plans.sql.inputs import SOURCE_ROWS

_CELLS_CTE = """
cell_writes AS (
    SELECT write_no, facet, user_id, timezone('UTC', write_ts) AS write_ts,
        write_kind = 'delete' OR coalesce(list_contains(cleared, facet), false) AS is_delete,
        if(is_delete, NULL, cell) AS document
    FROM (SELECT DISTINCT * FROM wide_updates)
    UNPIVOT INCLUDE NULLS (cell FOR facet IN (profile, preferences, auth, privacy, compliance, internal_metadata))
    WHERE write_kind IN ('update', 'delete') AND (is_delete OR cell IS NOT NULL)),
cells AS (
    FROM cell_writes
    QUALIFY row_number() OVER (PARTITION BY user_id, facet ORDER BY write_ts DESC, write_no DESC) = 1
        AND NOT is_delete)"""

WIDE_ROW_UPSERT = f"""
WITH {_CELLS_CTE}
SELECT * FROM (SELECT user_id, facet, document FROM cells)
PIVOT (max(document) FOR facet IN ('profile', 'preferences', 'auth', 'privacy', 'compliance'))"""

WIDE_UPDATES_TO_FACET_FEED = f"""
WITH {_CELLS_CTE}
SELECT * FROM cell_writes WHERE facet <> 'internal_metadata'"""

USER_POINT_LOOKUP = f"""
WITH {SOURCE_ROWS}, {_CELLS_CTE}
SELECT * FROM (
    SELECT user_id, 'relational' AS store, facet, text AS document, updated_at AS written_at FROM source_rows
    UNION ALL
    SELECT user_id, 'wide', facet, document, write_ts FROM cells WHERE facet <> 'internal_metadata')
WHERE user_id = (SELECT min(user_id) FROM wide_updates)"""
