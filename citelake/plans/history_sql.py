"""DuckDB reference queries for the tables built from the history of delivered copies."""

from citelake.terms_sql import (
    HAS_REQUIRED_DATES,
    DELIVERIES_CTES,
    FIELDS,
    first_per_group,
)

_DAY_WINDOW = "WINDOW by_day AS (PARTITION BY uid ORDER BY ds)"

STORE_FROM_ALL_COPIES = f"""
WITH {DELIVERIES_CTES}
SELECT {FIELDS}, ds AS loaded_ds FROM daily WHERE {HAS_REQUIRED_DATES} {first_per_group("uid", "ds DESC")}
"""

STORE_WITHOUT_REPLAYS = f"""
WITH {DELIVERIES_CTES}, judged AS (
    SELECT *, max(ds) OVER (PARTITION BY uid ORDER BY copy_id) > ds AS rejected
    FROM keyed WHERE {HAS_REQUIRED_DATES}
), tallies AS (
    SELECT uid, max(copy_id) FILTER (NOT rejected) AS held,
        count(*) FILTER (NOT rejected) AS n_applied, count(*) FILTER (rejected) AS n_rejected,
        arg_max(rejected, copy_id) AS would_regress
    FROM judged GROUP BY uid
)
SELECT t.uid, copy_id, ds, title, recordstatus, pubdate, n_applied, n_rejected, would_regress
FROM tallies AS t JOIN judged ON copy_id = held
"""

STORE_AT_DEFAULT_SNAPSHOT_TIME = f"""
WITH {DELIVERIES_CTES}, arrived AS (
    SELECT * FROM keyed WHERE fetched_at < '2031-02-11' {first_per_group("ds, uid", "copy_id DESC")}
)
SELECT uid, title, source, recordstatus, pubdate, epubdate, ds AS loaded_ds, copy_id
FROM (SELECT * FROM citations UNION ALL BY NAME SELECT * FROM arrived WHERE {HAS_REQUIRED_DATES})
{first_per_group("uid", "ds DESC NULLS LAST")}
"""

RECORD_VERSIONS = f"""
WITH {DELIVERIES_CTES}, compared AS (
    SELECT *, ({FIELDS}) IS DISTINCT FROM lag(({FIELDS})) OVER by_day AS differs
    FROM daily WHERE {HAS_REQUIRED_DATES} {_DAY_WINDOW}
), numbered AS (
    SELECT *, (count(*) FILTER (differs) OVER by_day)::INT AS version_no FROM compared {_DAY_WINDOW}
)
SELECT uid, version_no, min(ds) AS valid_from,
    lead(min(ds)) OVER (PARTITION BY uid ORDER BY version_no) AS valid_to,
    count(*) AS n_days, title, recordstatus, pubdate
FROM numbered GROUP BY uid, version_no, title, recordstatus, pubdate
"""
