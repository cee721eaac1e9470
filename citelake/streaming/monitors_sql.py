"""DuckDB reference queries for the expected results of the streaming monitors."""

from citelake.terms_sql import COPIES, CSV_ROWS_CTES

LANDING_HOURS = f"""
WITH {COPIES}
SELECT date_trunc('hour', fetched_at) AS hour_start, count(*) AS n_responses,
    count(*) FILTER (NOT readable) AS n_unreadable, coalesce(sum(n), 0)::BIGINT AS n_copies,
    count(*) FILTER (fetched_at::DATE > ds) AS n_late
FROM responses LEFT JOIN (SELECT response_id, count(*) AS n FROM members GROUP BY ALL)
    USING (response_id)
GROUP BY ALL
"""

LIVE_CHECKS = f"""
WITH {CSV_ROWS_CTES}
SELECT l.ds, count(r.ds) AS n_rows, count(*) - n_rows AS n_malformed,
    n_rows - count(uid) AS null_uid, n_rows - count(pubdate) AS null_pubdate,
    n_rows - count(epubdate) AS null_epubdate, n_rows - count(sortpubdate) AS null_sortpubdate,
    count(uid) - count(DISTINCT uid) AS repeated_uid,
    greatest(null_uid, null_pubdate, null_epubdate, null_sortpubdate, repeated_uid) = 0 AS passed
FROM csv_lines AS l LEFT JOIN csv_rows AS r USING (line_id) GROUP BY l.ds
"""
