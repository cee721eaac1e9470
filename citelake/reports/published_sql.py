"""DuckDB reference query defining the expected journal report for every version of the store."""

from citelake.terms_sql import AUTHOR_NAMES, STAGED_MERGE_CTES, first_per_group

JOURNALS_BY_VERSION = f"""
WITH {STAGED_MERGE_CTES}, versions AS (
    SELECT 0 AS version_no, NULL::DATE AS ds
    UNION ALL
    SELECT row_number() OVER (ORDER BY ds)::INT, ds FROM statuses WHERE status = 'merged'
), contents AS (
    SELECT * FROM versions JOIN writes ON loaded_ds IS NULL OR loaded_ds <= ds
    {first_per_group("version_no, uid", "loaded_ds DESC NULLS LAST")}
)
SELECT version_no, ds, coalesce(nlmuniqueid, '') AS journal, count(*) AS n_records,
    count(*) FILTER (loaded_ds = ds) AS n_loaded,
    count(*) FILTER (recordstatus = 'indexed') AS n_indexed,
    count(*) FILTER (list_contains(pubtype, 'Retracted')) AS n_retracted,
    len(list_distinct(flatten(list({AUTHOR_NAMES})))) AS n_authors
FROM contents GROUP BY version_no, ds, journal
"""
