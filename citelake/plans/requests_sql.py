"""DuckDB reference queries for the expected request plans."""

from citelake.terms_sql import COPIES, SEARCHES, valid_uid

SEARCH_REQUESTS = """
WITH runs AS (
    SELECT *, unnest(generate_series(start_date, least(end_date, horizon), INTERVAL 1 DAY)) AS day
    FROM feeds, (SELECT max(ds) AS horizon FROM search_responses) WHERE horizon IS NOT NULL
)
SELECT feed_id, day::DATE AS ds,
    strftime(ds - 2, '%Y/%m/%d') AS mindate, strftime(ds - 1, '%Y/%m/%d') AS maxdate,
    format('db={}&term={}&mindate={}&maxdate={}&datetype={}&retmax=10000&retmode=json',
           db, term, mindate, maxdate, datetype) AS query,
    'raw-data/' || ds || '.json' AS raw_path, 'transformed-data/' || ds || '.csv' AS csv_path
FROM runs
"""

SUMMARY_REQUESTS = f"""
WITH {SEARCHES}, listed AS (
    SELECT search_id, feed_id, ds, unnest(ids) AS id, unnest(range(n_ids)) AS place FROM searches
), chunks AS (
    SELECT search_id, (place // 100)::INT AS chunk_no, ds, count(*)::INT AS n_ids,
        string_agg(id, ',' ORDER BY place) AS ids, feed_id
    FROM listed GROUP BY ALL
)
SELECT search_id, chunk_no, ds, n_ids, ids,
    'db=' || db || '&id=' || ids || '&retmax=10000&retmode=json' AS query
FROM chunks LEFT JOIN feeds USING (feed_id)
"""

SEARCH_OUTCOMES = f"""
WITH {SEARCHES}
SELECT search_id, feed_id, ds,
    CASE WHEN http_status <> 200 THEN 'http_error' WHEN ids IS NULL THEN 'unreadable'
         ELSE 'ok' END AS status,
    found_count, n_ids, len(list_distinct(ids)) AS n_distinct_ids, truncated,
    CASE WHEN ids IS NOT NULL THEN greatest(found_count - n_ids, 0) END AS n_lost
FROM searches
"""

REFETCH_REQUESTS = f"""
WITH {SEARCHES}, {COPIES}, listed AS (
    SELECT feed_id, {valid_uid("id")} AS wanted, max(ds) AS listed_on
    FROM searches, unnest(ids) AS i(id) GROUP BY ALL
), owed AS (
    SELECT *, row_number() OVER (PARTITION BY feed_id ORDER BY wanted) - 1 AS place
    FROM listed ANTI JOIN (SELECT {valid_uid("uid")} AS got, ds FROM copies WHERE NOT is_error)
        ON got = wanted AND ds >= listed_on
    WHERE wanted IS NOT NULL
)
SELECT feed_id, (place // 100)::INT AS chunk_no, count(*)::INT AS n_ids,
    string_agg(wanted, ',' ORDER BY wanted) AS ids
FROM owed GROUP BY ALL
"""

LINK_REQUESTS = """
WITH linked AS (
    SELECT DISTINCT try_cast(split_part(ref, ' ', 2) AS BIGINT) AS target
    FROM citations, unnest(refs) AS r(ref)
    WHERE regexp_full_match(ref, '(cites|updates|corrects|retracts) [0-9]{1,18}')
), lacking AS (
    SELECT target, row_number() OVER (ORDER BY target) - 1 AS place
    FROM linked WHERE target NOT IN (SELECT uid FROM citations)
)
SELECT (place // 100)::INT AS chunk_no, count(*)::INT AS n_ids,
    string_agg(target, ',' ORDER BY target) AS ids
FROM lacking GROUP BY ALL
"""
