"""DuckDB reference queries for the redelivery audits."""

from citelake.terms_sql import DELIVERIES_CTES, FIELDS, valid_uid

_UID_WINDOW = "WINDOW by_day AS (PARTITION BY uid ORDER BY ds)"

DELIVERY_COUNTS = f"""
WITH keyed AS (
    SELECT *, count(DISTINCT copy_id) OVER (PARTITION BY uid, ds) AS day_copies
    FROM (SELECT {valid_uid("uid")} AS uid, ds, copy_id FROM raw_records) WHERE uid IS NOT NULL
)
SELECT uid, count(*) AS n_rows, count(DISTINCT copy_id) AS n_copies, count(DISTINCT ds) AS n_days,
    max(day_copies) AS max_day_copies, min(ds) AS first_ds, max(ds) AS last_ds
FROM keyed GROUP BY uid
"""

REDELIVERIES = f"""
WITH {DELIVERIES_CTES}, compared AS (
    SELECT ds, lag(ds) OVER by_day AS ds_before,
        ({FIELDS}) IS NOT DISTINCT FROM lag(({FIELDS})) OVER by_day AS same
    FROM daily {_UID_WINDOW}
)
SELECT ds, count(*) AS n_records, count(*) - count(ds_before) AS n_first,
    count(*) FILTER (same) AS n_same, count(ds_before) FILTER (NOT same) AS n_changed,
    count(*) FILTER (ds_before = ds - 1) AS n_overlap
FROM compared GROUP BY ds
"""

DISTINCT_UIDS_OVER_TIME = f"""
WITH {DELIVERIES_CTES}
SELECT d.ds, count(DISTINCT uid) FILTER (k.ds = d.ds) AS day_uids,
    count(DISTINCT uid) FILTER (k.ds >= d.ds - 2) AS three_day_uids,
    count(DISTINCT uid) AS total_uids,
    count(DISTINCT uid) - count(DISTINCT uid) FILTER (k.ds < d.ds) AS new_uids
FROM (SELECT DISTINCT ds FROM keyed) AS d JOIN keyed AS k ON k.ds <= d.ds GROUP BY d.ds
"""

STATUS_TRANSITIONS = f"""
WITH {DELIVERIES_CTES}, spells AS (
    SELECT uid, ds, recordstatus FROM daily WHERE recordstatus IS NOT NULL {_UID_WINDOW}
    QUALIFY recordstatus IS DISTINCT FROM lag(recordstatus) OVER by_day
), moves AS (
    SELECT uid, recordstatus AS from_status, lead(recordstatus) OVER by_day AS to_status,
        lead(ds) OVER by_day - ds AS length
    FROM spells {_UID_WINDOW}
)
SELECT from_status, to_status, count(*) AS n_transitions, count(DISTINCT uid) AS n_records,
    avg(length) AS mean_days, max(length)::INT AS max_days
FROM moves WHERE to_status IS NOT NULL GROUP BY ALL
"""
