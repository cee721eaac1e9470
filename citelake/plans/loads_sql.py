"""DuckDB reference queries for the expected store and run ledger after a load."""

from citelake.terms_sql import BATCHES_CTES, MERGE_CTES

_ALL_DAYS = (
    f"{BATCHES_CTES}, days AS (SELECT DISTINCT ds FROM summary_responses), {MERGE_CTES}"
)

STORE_AFTER_LATEST_DAY = f"""
WITH {BATCHES_CTES}, days AS (SELECT max(ds) AS ds FROM summary_responses), {MERGE_CTES}
SELECT * FROM store
"""

STORE_AFTER_ALL_DAYS = f"WITH {_ALL_DAYS} SELECT * FROM store"

RUN_LEDGER = f"""
WITH {_ALL_DAYS}
SELECT ds, status, batch_rows, inserted, updated, rows_after AS store_rows FROM ledger
"""
