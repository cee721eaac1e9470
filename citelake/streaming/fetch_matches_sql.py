"""DuckDB reference query for the expected result of matching searches to responses."""

from citelake.terms_sql import RESPONSES, SEARCHES

FETCH_MATCHES = f"""
WITH {SEARCHES}, {RESPONSES}, asked AS (
    SELECT search_id, fetched_at AS asked_at, ceil(n_ids / 100)::INT AS n_expected
    FROM searches WHERE n_ids > 0
)
SELECT a.search_id, n_expected, count(DISTINCT chunk_no)::INT AS n_on_time,
    max(fetched_at) AS last_fetched_at, n_on_time = n_expected AS complete
FROM asked AS a LEFT JOIN responses AS r
    ON r.search_id = a.search_id AND readable AND chunk_no BETWEEN 0 AND n_expected - 1
        AND fetched_at BETWEEN asked_at AND asked_at + INTERVAL 60 MINUTE
GROUP BY a.search_id, n_expected
"""
