"""DuckDB reference queries defining the expected results of the link reports."""

from citelake.terms_sql import first_per_group, links

RETRACTION_IMPACT = f"""
WITH notices AS (
    SELECT target, uid AS notice_uid, epubdate AS retracted_at
    FROM {links("retracts")} JOIN citations USING (uid)
    {first_per_group("target", "epubdate NULLS LAST, uid")}
), citing AS (SELECT target, uid, epubdate FROM {links("cites")} JOIN citations USING (uid))
SELECT target AS uid, notice_uid, retracted_at, count(citing.uid) AS n_citing,
    count(*) FILTER (epubdate > retracted_at) AS n_after
FROM notices LEFT JOIN citing USING (target) GROUP BY target, notice_uid, retracted_at
"""

_ITERATIONS = ", ".join(
    f"""scores{i + 1} AS MATERIALIZED (
    SELECT uid, n_out, n, 0.15 / n + 0.85 * (coalesce(passed, 0)
        + (SELECT coalesce(sum(score), 0) FROM scores{i} WHERE n_out = 0) / n) AS score
    FROM scores{i} LEFT JOIN (
        SELECT target AS uid, sum(score / n_out) AS passed
        FROM edges JOIN scores{i} USING (uid) GROUP BY target) USING (uid))"""
    for i in range(20)
)

INFLUENCE = f"""
WITH edges AS MATERIALIZED {links("cites")}, scores0 AS MATERIALIZED (
    SELECT uid, count(target) AS n_out, (count(*) OVER ())::DOUBLE AS n, 1 / n AS score
    FROM citations LEFT JOIN edges USING (uid) GROUP BY uid
), {_ITERATIONS}
SELECT uid, score, (SELECT count(*) FROM edges WHERE target = s.uid) AS n_citing FROM scores20 AS s
"""

UPDATE_FAMILIES = f"""
WITH RECURSIVE parents AS (
    SELECT uid, max(target) AS parent_uid FROM {links("updates")} WHERE target < uid GROUP BY uid
), family AS (
    SELECT DISTINCT parent_uid AS uid, NULL::BIGINT AS parent_uid, p.parent_uid AS root_uid,
        0 AS depth
    FROM parents AS p WHERE p.parent_uid NOT IN (SELECT uid FROM parents)
    UNION ALL
    SELECT p.uid, p.parent_uid, root_uid, depth + 1
    FROM family JOIN parents AS p ON p.parent_uid = family.uid
)
SELECT *, max(uid) OVER kin AS newest_uid, count(*) OVER kin AS family_size
FROM family WINDOW kin AS (PARTITION BY root_uid)
"""
