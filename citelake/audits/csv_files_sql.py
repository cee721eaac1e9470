"""DuckDB reference queries for the daily CSV file audits."""

from citelake.terms_sql import CSV_ROWS_CTES

DISTINCT_UIDS_OF_LATEST_DAYS = f"""
WITH {CSV_ROWS_CTES}, days AS (SELECT DISTINCT ds FROM csv_lines ORDER BY ds DESC LIMIT 3)
SELECT min(ds) AS first_ds, max(ds) AS last_ds, count(line_id) AS n_lines,
    count(DISTINCT uid) AS distinct_uids
FROM days LEFT JOIN csv_rows USING (ds)
"""

FIRST_ROWS = f"""
WITH {CSV_ROWS_CTES}
SELECT ds, (row_number() OVER (PARTITION BY ds ORDER BY line_id) - 1)::INT AS row_no,
    line_id, uid, pubdate, source, title, count(*) OVER (PARTITION BY ds) AS day_rows
FROM csv_rows QUALIFY row_no < 5
"""
