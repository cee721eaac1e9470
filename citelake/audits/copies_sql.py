"""DuckDB reference queries for the raw record cleaning audits."""

from citelake.schema import TEXT_FIELDS
from citelake.terms_sql import (
    HAS_REQUIRED_DATES,
    DELIVERIES_CTES,
    FIELDS,
    NULL_MARKERS_SQL,
    first_per_group,
    timestamp_sql,
)

LAST_COPIES = f"""
SELECT copy_id, ds, count(DISTINCT copy_id) OVER (PARTITION BY ds, uid) AS n_copies, {FIELDS}
FROM raw_records {first_per_group("ds, uid", "copy_id DESC")}
"""

TYPED_DATES = f"""
WITH {DELIVERIES_CTES}
SELECT copy_id, pubdate, epubdate, sortpubdate, srcdate, docdate, {HAS_REQUIRED_DATES} AS is_dated FROM delivered
"""

OPTIONAL_DATE_FAILURES = f"""
WITH cells AS (
    SELECT ds, copy_id, unnest(['srcdate', 'docdate']) AS column_name,
        unnest([srcdate, docdate]) AS cell
    FROM (SELECT * FROM raw_records {first_per_group("ds, uid", "copy_id DESC")})
), judged AS (
    SELECT *, coalesce(trim(cell, ' '), '') = '' AS blank, {timestamp_sql("cell")} IS NOT NULL AS readable,
        NOT blank AND NOT readable AS failed
    FROM cells
)
SELECT ds, column_name, count(*) FILTER (blank) AS n_blank,
    count(*) FILTER (readable) AS n_readable, count(*) FILTER (failed) AS n_failed,
    NOT bool_or(failed) AS converts, arg_min(cell, copy_id) FILTER (failed) AS first_failed
FROM judged GROUP BY ALL
"""

UNDATED_REJECTS = f"""
WITH {DELIVERIES_CTES}
SELECT copy_id, ds, uid_text,
    concat_ws(',', if(pubdate IS NULL, 'pubdate', NULL), if(epubdate IS NULL, 'epubdate', NULL),
              if(sortpubdate IS NULL, 'sortpubdate', NULL)) AS bad_fields,
    bool_or({HAS_REQUIRED_DATES}) OVER (PARTITION BY ds, uid_text) AS had_dated_copy
FROM delivered {first_per_group("ds, uid_text", "copy_id DESC")} AND NOT {HAS_REQUIRED_DATES}
"""

NORMALIZED_TEXT = f"""
WITH {DELIVERIES_CTES}, marks AS (
    SELECT DISTINCT copy_id, len([v FOR v IN [{", ".join(TEXT_FIELDS)}] IF v IN ({NULL_MARKERS_SQL})]) AS n
    FROM raw_records
)
SELECT copy_id, {", ".join(TEXT_FIELDS)}, n::INT AS n_nulled
FROM delivered JOIN marks USING (copy_id)
"""

UID_PROBLEMS = f"""
WITH {DELIVERIES_CTES}
SELECT copy_id, uid_text, uid,
    CASE WHEN coalesce(trim(uid_text, ' '), '') = '' THEN 'missing'
         WHEN regexp_full_match(trim(uid_text, ' '), '[0-9]{{19,}}') THEN 'too_long'
         WHEN uid IS NULL THEN 'not_digits'
         WHEN count(DISTINCT uid_text) OVER (PARTITION BY ds, uid) > 1 THEN 'collides'
         ELSE 'none' END AS problem
FROM delivered
"""

LOSS_BY_JOURNAL = f"""
WITH {DELIVERIES_CTES}, records AS (
    SELECT coalesce(arg_max(nlmuniqueid, ds), '') AS journal, NOT bool_or({HAS_REQUIRED_DATES}) AS lost,
        bool_or(pubdate IS NOT NULL AND sortpubdate IS NOT NULL) AS nearly
    FROM daily GROUP BY uid
)
SELECT journal, count(*) AS n_records, count(*) FILTER (lost) AS n_lost,
    count(*) FILTER (lost AND nearly) AS n_only_epubdate, n_lost / n_records AS lost_share
FROM records GROUP BY journal
"""
