"""DuckDB reference queries for the feed health audits."""

from citelake.terms_sql import SEARCHES, first_per_group, valid_uid

COVERAGE_GAPS = f"""
WITH {SEARCHES}, spans AS (
    SELECT feed_id, start_date, least(end_date, horizon) AS last_run
    FROM feeds, (SELECT max(ds) AS horizon FROM search_responses) WHERE horizon IS NOT NULL
), owed AS (
    SELECT feed_id,
        unnest(generate_series(start_date - 2, last_run - 1, INTERVAL 1 DAY))::DATE AS day
    FROM spans WHERE start_date <= last_run
), uncovered AS (
    SELECT *, day - (row_number() OVER (PARTITION BY feed_id ORDER BY day))::INT AS stretch
    FROM owed WHERE NOT EXISTS (
        SELECT 1 FROM searches AS s
        WHERE s.feed_id = owed.feed_id AND NOT truncated AND ds IN (day + 1, day + 2))
)
SELECT feed_id, min(day) AS gap_start, max(day) AS gap_end, count(*)::INT AS n_days
FROM uncovered GROUP BY feed_id, stretch
"""

BACKFILL_SEARCHES = f"""
WITH days AS (
    SELECT feed_id, unnest(generate_series(gap_start, gap_end, INTERVAL 1 DAY))::DATE AS day
    FROM ({COVERAGE_GAPS})
)
SELECT feed_id, day,
    'db=' || db || '&term=' || term || strftime(day, '&mindate=%Y/%m/%d&maxdate=%Y/%m/%d')
        || '&datetype=' || datetype || '&retmax=10000&retmode=json' AS query
FROM days JOIN feeds USING (feed_id)
"""

OVERLAPS = f"""
WITH {SEARCHES}, members AS (
    SELECT *, count(*) OVER (PARTITION BY feed_id) AS n
    FROM (SELECT DISTINCT feed_id, {valid_uid("id")} AS uid FROM searches, unnest(ids) AS i(id))
    WHERE uid IS NOT NULL
)
SELECT a.feed_id AS feed_a, b.feed_id AS feed_b, a.n AS n_a, b.n AS n_b, count(*) AS n_shared,
    count(*) / (a.n + b.n - count(*)) AS jaccard
FROM members AS a JOIN members AS b ON a.uid = b.uid AND a.feed_id < b.feed_id
GROUP BY a.feed_id, b.feed_id, a.n, b.n
"""

CONTRIBUTIONS = f"""
WITH {SEARCHES}, members AS (
    SELECT *, count(*) OVER (PARTITION BY uid) AS n_feeds
    FROM (SELECT DISTINCT feed_id, {valid_uid("id")} AS uid FROM searches, unnest(ids) AS i(id))
    WHERE uid IS NOT NULL
)
SELECT feed_id, count(uid) AS n_listed, count(*) FILTER (n_feeds = 1) AS n_only,
    n_only / nullif(n_listed, 0) AS only_share
FROM (SELECT feed_id FROM feeds UNION SELECT feed_id FROM searches)
LEFT JOIN members USING (feed_id) GROUP BY feed_id
"""

VOLUME_ANOMALIES = f"""
WITH {SEARCHES}, latest AS (
    SELECT * FROM searches WHERE ids IS NOT NULL {first_per_group("feed_id, ds", "search_id DESC")}
), centred AS (
    SELECT feed_id, ds, found_count, median(found_count) OVER (PARTITION BY feed_id) AS median_count
    FROM latest WHERE found_count IS NOT NULL QUALIFY count(*) OVER (PARTITION BY feed_id) >= 7
)
SELECT *, median(abs(found_count - median_count)) OVER (PARTITION BY feed_id) AS mad,
    if(found_count > median_count, 'high', 'low') AS direction
FROM centred QUALIFY abs(found_count - median_count) > 5 * greatest(mad, 1)
"""
