"""DuckDB reference queries that give the expected results of the daily run audits."""

from citelake.terms_sql import (
    BATCHES_CTES,
    COPIES,
    HAS_REQUIRED_DATES,
    RESPONSES,
    SEARCHES,
    cleaned_records_sql,
    first_per_group,
)

RUN_VERDICTS = f"""
WITH {SEARCHES}, {COPIES}, runs AS (
    SELECT *, count(*) OVER (PARTITION BY feed_id, ds) AS n_calls, ceil(n_ids / 100) AS n_chunks
    FROM searches {first_per_group("feed_id, ds", "search_id DESC")}
), kept AS (
    SELECT * FROM {cleaned_records_sql("copies")}
    {first_per_group("search_id, uid_text", "response_id DESC, entry_no DESC")}
), batches AS (
    SELECT search_id, count(*) AS n_rows, count(DISTINCT uid) AS n_uids
    FROM kept WHERE {HAS_REQUIRED_DATES} GROUP BY search_id
), fetched AS (
    SELECT search_id, count(DISTINCT chunk_no) AS n_fetched
    FROM runs JOIN responses USING (search_id)
    WHERE readable AND chunk_no BETWEEN 0 AND n_chunks - 1 GROUP BY search_id
)
SELECT feed_id, ds, n_calls, search_id,
    CASE WHEN ids IS NULL THEN 'search_failed' WHEN n_ids = 0 THEN 'empty'
         WHEN n_fetched IS DISTINCT FROM n_chunks THEN 'fetch_failed'
         WHEN n_rows <> n_uids THEN 'check_failed' ELSE 'ok' END AS verdict,
    CASE WHEN verdict IN ('check_failed', 'ok') THEN coalesce(n_rows, 0) END AS batch_rows
FROM runs LEFT JOIN fetched USING (search_id) LEFT JOIN batches USING (search_id)
"""

STAGE_COUNTS = f"""
WITH {SEARCHES}, {BATCHES_CTES}, counted AS (
    SELECT * FROM searches WHERE ids IS NOT NULL {first_per_group("feed_id, ds", "search_id DESC")}
)
SELECT ds,
    (SELECT coalesce(sum(found_count), 0) FROM counted WHERE ds = d.ds)::BIGINT AS n_found,
    (SELECT coalesce(sum(n_ids), 0) FROM counted WHERE ds = d.ds)::BIGINT AS n_listed,
    (SELECT count(*) FROM responses WHERE ds = d.ds) AS n_responses,
    (SELECT count(*) FROM responses WHERE ds = d.ds AND NOT readable) AS n_unreadable,
    (SELECT count(*) FROM members WHERE ds = d.ds) AS n_copies,
    (SELECT count(*) FROM kept WHERE ds = d.ds) AS n_kept,
    (SELECT count(*) FROM batches WHERE ds = d.ds) AS n_dated
FROM (SELECT ds FROM search_responses UNION SELECT ds FROM summary_responses) AS d
"""

CALL_OUTCOMES = f"""
WITH {SEARCHES}, {RESPONSES}, requests AS (
    SELECT ds, 'search' AS kind, list(ids IS NOT NULL ORDER BY search_id) AS calls
    FROM searches GROUP BY ds, feed_id
    UNION ALL
    SELECT ds, 'summary', list(readable ORDER BY response_id)
    FROM responses GROUP BY ds, search_id, chunk_no
)
SELECT ds, kind, sum(len(calls))::BIGINT AS n_calls,
    sum(len([good FOR good IN calls IF NOT good]))::BIGINT AS n_failed_calls,
    count(*) AS n_requests,
    count(*) FILTER (list_contains(calls[list_position(calls, false):], true)) AS n_recovered,
    count(*) FILTER (NOT list_contains(calls, true)) AS n_unanswered
FROM requests GROUP BY ds, kind
"""

RECONCILED_FETCHES = f"""
WITH {SEARCHES}, {COPIES}, entries AS (
    SELECT search_id, list(DISTINCT entry_name) AS names,
        list(DISTINCT entry_name) FILTER (NOT is_error) AS good_names
    FROM copies GROUP BY search_id
), counted AS (
    SELECT *, len(list_distinct(ids)) AS n_listed,
        len(list_intersect(ids, coalesce(good_names, []))) AS n_delivered,
        len(list_intersect(ids, coalesce(names, []))) AS n_answered
    FROM searches LEFT JOIN entries USING (search_id) WHERE ids IS NOT NULL
)
SELECT search_id, feed_id, ds, n_listed, n_delivered, n_answered - n_delivered AS n_error,
    n_listed - n_answered AS n_missing, coalesce(len(names), 0) - n_answered AS n_unrequested,
    n_delivered = n_listed AND NOT truncated AS complete
FROM counted
"""
