"""DuckDB reference queries for the pre-merge change audits."""

from citelake.schema import RECORD_FIELDS
from citelake.terms_sql import FIELDS

_COMPARED_FIELDS = RECORD_FIELDS[1:]
_CHANGED_FIELDS = ", ".join(
    f"if(o.{n} IS DISTINCT FROM s.{n}, '{n}', NULL)" for n in _COMPARED_FIELDS
)
_NULLED_FIELD_COUNT = " + ".join(
    f"(o.{n} IS NOT NULL AND s.{n} IS NULL)::INT" for n in _COMPARED_FIELDS
)

CHANGE_FEED = f"""
WITH used AS (
    SELECT ds, {FIELDS} FROM staged_citations WHERE uid IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY ds, uid) = 1
), earlier AS (
    SELECT * FROM used UNION ALL SELECT DATE '0001-01-01', {FIELDS} FROM citations
), compared AS (
    SELECT s.ds, s.uid, o.uid IS NULL AS is_new, concat_ws(',', {_CHANGED_FIELDS}) AS differing,
        {_NULLED_FIELD_COUNT} AS n_nulled
    FROM used AS s ASOF LEFT JOIN earlier AS o ON s.uid = o.uid AND s.ds > o.ds
)
SELECT ds, uid,
    CASE WHEN is_new THEN 'insert' WHEN differing = '' THEN 'same' ELSE 'update' END AS change,
    if(is_new, '', differing) AS changed_fields, n_nulled
FROM compared
"""

OVERWRITE_COUNTS = "UNION ALL".join(f"""
    SELECT '{name}' AS column_name,
        count(o.{name}) FILTER (s.{name} IS NULL) AS n_erased,
        count(s.{name}) FILTER (o.{name} IS NULL) AS n_filled,
        count(*) FILTER (o.{name} <> s.{name}) AS n_altered,
        count(*) FILTER (o.{name} IS NOT DISTINCT FROM s.{name}) AS n_same
    FROM staged_citations AS s JOIN citations AS o USING (uid)
    """ for name in _COMPARED_FIELDS)
