"""DuckDB reference queries for the outputs derived from landed response bodies."""

from citelake.schema import RECORD_FIELDS, wire_name
from citelake.terms_sql import BATCHES_CTES, COPIES, FIELDS, RESPONSES

ARCHIVED_BODIES = """
SELECT ds, row_number() OVER (PARTITION BY ds ORDER BY response_id) - 1 AS item_no,
    length(body) AS n_chars, md5(body) AS body_md5
FROM (SELECT DISTINCT * FROM summary_responses) WHERE body IS NOT NULL
"""

FLAT_COPIES = (
    f"WITH {COPIES} SELECT response_id, entry_no, entry_name, ds, {FIELDS} FROM copies"
)

DAILY_BATCHES = f"WITH {BATCHES_CTES} SELECT * FROM batches"

UNREADABLE_RESPONSES = f"""
WITH {RESPONSES}
SELECT response_id, search_id, ds, chunk_no,
    CASE WHEN coalesce(body, '') = '' THEN 'empty' WHEN NOT json_valid(body) THEN 'not_json'
         WHEN json_type(body) = 'OBJECT' THEN 'no_result' ELSE 'not_json' END AS reason,
    coalesce(length(body), 0) AS n_chars,
    EXISTS (
        SELECT 1 FROM responses AS retry
        WHERE retry.readable AND retry.search_id = bad.search_id AND retry.chunk_no = bad.chunk_no
            AND retry.response_id > bad.response_id
    ) AS recovered
FROM responses AS bad WHERE NOT readable
"""

KEY_DRIFT = f"""
WITH {COPIES}, looked_at AS (
    SELECT ds, list_distinct(json_keys(entry)) AS present,
        {[wire_name(name) for name in RECORD_FIELDS]} AS expected,
        count(*) OVER (PARTITION BY ds) AS day_copies
    FROM copies WHERE NOT is_error
), off AS (
    SELECT ds, day_copies, 'unknown' AS drift,
        unnest([k FOR k IN present IF NOT list_contains(expected, k)]) AS key_name
    FROM looked_at
    UNION ALL
    SELECT ds, day_copies, 'missing', unnest([k FOR k IN expected IF NOT list_contains(present, k)])
    FROM looked_at
)
SELECT ds, key_name, drift, count(*) AS n_copies, day_copies FROM off GROUP BY ALL
"""
