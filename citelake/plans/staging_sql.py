"""DuckDB reference queries for the expected results of staging, validation, merge and export."""

from citelake.terms_sql import CSV_ROWS_CTES, FIELDS, LISTS_AS_JSON, STAGED_MERGE_CTES

STAGED_CSV_ROWS = f"WITH {CSV_ROWS_CTES} SELECT ds, {FIELDS} FROM csv_rows"

CHECK_REPORT = """
WITH measured AS (
    SELECT ds,
        unnest(['uid', 'pubdate', 'epubdate', 'sortpubdate', 'uid']) AS column_name,
        unnest(['null', 'null', 'null', 'null', 'unique']) || '_check' AS check_name,
        unnest([count(*) - count(uid), count(*) - count(pubdate), count(*) - count(epubdate),
                count(*) - count(sortpubdate), count(uid) - count(DISTINCT uid)]) AS observed
    FROM staged_citations GROUP BY ds
)
SELECT *, 0::BIGINT AS expected, observed = 0 AS passed,
    max(observed) OVER (PARTITION BY ds) = 0 AS batch_passed
FROM measured
"""

MERGED_STORE = f"WITH {STAGED_MERGE_CTES} SELECT * FROM store"

MERGE_LEDGER = f"WITH {STAGED_MERGE_CTES} SELECT * FROM ledger"

SIDE_TABLE_ROWS = f"""
SELECT * RENAME (pages AS page) FROM citations UNION ALL SELECT {FIELDS} FROM staged_citations
"""

FLAT_STORE = f"SELECT * REPLACE ({LISTS_AS_JSON}) FROM citations"
