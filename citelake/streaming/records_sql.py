"""DuckDB reference queries for the expected results of the record streaming jobs."""

from citelake.terms_sql import (
    COPIES,
    HAS_REQUIRED_DATES,
    DELIVERIES_CTES,
    FIELDS,
    cleaned_records_sql,
    first_per_group,
    valid_uid,
)

LIVE_STORE = f"""
WITH {COPIES}, kept AS (
    SELECT * FROM {cleaned_records_sql("copies")} WHERE uid IS NOT NULL
    {first_per_group("response_id, uid", "entry_no DESC")}
)
SELECT {FIELDS}, ds AS loaded_ds, response_id
FROM (SELECT * FROM citations UNION ALL BY NAME SELECT * FROM kept WHERE {HAS_REQUIRED_DATES})
{first_per_group("uid", "ds DESC NULLS LAST, response_id DESC")}
"""

DISTINCT_CONTENTS = f"WITH {DELIVERIES_CTES} SELECT DISTINCT {FIELDS} FROM keyed WHERE {HAS_REQUIRED_DATES}"

RECORD_ALERTS = f"""
WITH keyed AS (
    SELECT * FROM (SELECT * REPLACE ({valid_uid("uid")} AS uid) FROM raw_records)
    WHERE uid IS NOT NULL
), qualifying AS (
    SELECT 'new' AS alert, * FROM keyed WHERE uid NOT IN (SELECT uid FROM citations)
    UNION ALL
    SELECT 'indexed', * FROM keyed WHERE recordstatus = 'indexed'
        AND uid NOT IN (SELECT uid FROM citations WHERE recordstatus = 'indexed')
    UNION ALL
    SELECT 'retracted', * FROM keyed WHERE list_contains(pubtype, 'Retracted')
        AND uid NOT IN (SELECT uid FROM citations WHERE list_contains(pubtype, 'Retracted'))
)
SELECT uid, alert, copy_id, ds, title FROM qualifying {first_per_group("uid, alert", "copy_id")}
"""
