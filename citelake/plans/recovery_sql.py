"""DuckDB reference queries for the expected results of a rebuild, a rollback and a reload."""

from citelake.terms_sql import (
    COPIES,
    HAS_REQUIRED_DATES,
    FIELDS,
    STAGED_MERGE_CTES,
    cleaned_records_sql,
    first_per_group,
)


def _batches_sql(source_table: str) -> str:
    """Return a subquery of the cleaned, deduplicated daily batches from ``source_table``."""
    dedupe_clause = first_per_group("ds, uid_text", "response_id DESC, entry_no DESC")
    return f"(SELECT ds, response_id, {FIELDS} FROM {cleaned_records_sql(source_table)} {dedupe_clause} AND {HAS_REQUIRED_DATES})"


def _before_first_failure_sql(source_table: str) -> str:
    """Return a predicate matching the days before the first batch that fails validation."""
    failed_days = f"SELECT ds FROM {_batches_sql(source_table)} GROUP BY ds HAVING count(*) <> count(DISTINCT uid)"
    return f"ds < ALL ({failed_days})"


def _passing_batches_sql(source_table: str) -> str:
    return f"(SELECT * FROM {_batches_sql(source_table)} WHERE {_before_first_failure_sql(source_table)})"


REBUILT_STORE = f"""
WITH {COPIES}, items AS (
    SELECT response_id, row_number() OVER (PARTITION BY ds ORDER BY response_id) - 1 AS item_no
    FROM responses WHERE body IS NOT NULL
)
SELECT {FIELDS}, ds AS loaded_ds, item_no
FROM {_passing_batches_sql("copies")} JOIN items USING (response_id) {first_per_group("uid", "ds DESC")}
"""

ROLLBACK_EFFECTS = f"""
WITH {STAGED_MERGE_CTES}, restored AS (
    SELECT * FROM writes WHERE (loaded_ds >= '2031-01-04') IS NOT TRUE
    {first_per_group("uid", "loaded_ds DESC NULLS LAST")}
), undone AS (
    SELECT uid, max(loaded_ds) FILTER (loaded_ds >= '2031-01-04') AS undone_ds
    FROM writes GROUP BY uid
)
SELECT {FIELDS}, loaded_ds,
    CASE WHEN restored.uid IS NULL THEN 'removed' WHEN undone_ds IS NOT NULL THEN 'restored'
         ELSE 'kept' END AS action,
    undone_ds,
    (SELECT max(ds) FROM statuses WHERE status = 'merged' AND ds < '2031-01-04') AS ledger_ds
FROM undone LEFT JOIN restored USING (uid)
"""

REPAIRS = f"""
WITH {COPIES}, late AS (
    SELECT ds, response_id FROM responses WHERE fetched_at::DATE > ds
), on_time AS (
    SELECT * FROM copies ANTI JOIN late USING (response_id)
), grown AS (
    SELECT * FROM copies SEMI JOIN late USING (ds) WHERE {_before_first_failure_sql("on_time")}
), writes AS (
    SELECT 0 AS pass, NULL::DATE AS ds, NULL::BIGINT AS response_id, uid,
        struct_pack({FIELDS}) AS content FROM citations
    UNION ALL
    SELECT 1, ds, response_id, uid, struct_pack({FIELDS}) FROM {_passing_batches_sql("on_time")}
    UNION ALL
    SELECT 2, ds, response_id, uid, struct_pack({FIELDS}) FROM {_passing_batches_sql("grown")}
)
SELECT n.ds, n.uid, n.response_id,
    CASE WHEN o.uid IS NULL THEN 'added' WHEN o.ds > n.ds THEN 'older'
         WHEN o.content IS NOT DISTINCT FROM n.content THEN 'same' ELSE 'changed' END AS outcome
FROM writes AS n LEFT JOIN writes AS o ON o.uid = n.uid AND (o.pass < 2 OR o.ds < n.ds)
WHERE n.pass = 2 {first_per_group("n.ds, n.uid", "o.ds DESC NULLS LAST, o.pass DESC")}
"""
