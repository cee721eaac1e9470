"""DuckDB reference query for the uids requested when traversing the store's links."""

from citelake.terms_sql import HAS_REQUIRED_DATES, DELIVERIES_CTES, first_per_group

REQUESTED_LINKS = f"""
WITH RECURSIVE {DELIVERIES_CTES}, answers AS (
    SELECT *, {HAS_REQUIRED_DATES} AS dated FROM keyed ANTI JOIN citations USING (uid)
    {first_per_group("uid", "ds DESC, copy_id DESC")}
), links AS (
    SELECT DISTINCT uid AS origin, stored, try_cast(split_part(ref, ' ', 2) AS BIGINT) AS target
    FROM (SELECT uid, true AS stored, unnest(refs) AS ref FROM citations
          UNION ALL SELECT uid, false, unnest(refs) FROM answers WHERE dated)
    WHERE regexp_full_match(ref, '(cites|updates|corrects|retracts) [0-9]{{1,18}}')
        AND target <> uid AND target NOT IN (SELECT uid FROM citations)
), requested(uid, round_no) AS (
    SELECT DISTINCT target, 1 FROM links WHERE stored
    UNION
    SELECT target, round_no + 1 FROM requested JOIN links ON origin = uid
    WHERE target NOT IN (SELECT uid FROM recurring.requested)
), link_counts AS (
    SELECT target AS uid, count(*) AS n_linked_from FROM links
    WHERE stored OR origin IN (SELECT uid FROM requested) GROUP BY target
)
SELECT uid, round_no,
    CASE WHEN copy_id IS NULL THEN 'not_found' WHEN dated THEN 'added'
         ELSE 'undated' END AS outcome,
    copy_id, title, pubdate, n_linked_from
FROM requested JOIN link_counts USING (uid) LEFT JOIN answers USING (uid)
"""
