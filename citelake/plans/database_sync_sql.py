"""DuckDB SQL for the contents of the summary and staging tables after the batches are synced."""

from citelake.terms_sql import LISTS_AS_JSON, STAGED_MERGE_CTES

SUMMARY_AND_STAGING = f"""
WITH {STAGED_MERGE_CTES}
SELECT * REPLACE ({LISTS_AS_JSON}) FROM (
    SELECT 'summary' AS table_name, * RENAME (loaded_ds AS sent_ds) FROM store
    UNION ALL
    SELECT 'staging', * FROM batches
    WHERE ds = (SELECT max(ds) FROM statuses WHERE status <> 'blocked'))
"""
