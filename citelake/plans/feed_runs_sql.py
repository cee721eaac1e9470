"""DuckDB SQL for the contents of the store after replaying the recorded calls for all feed runs."""

from citelake.terms_sql import (
    COPIES,
    HAS_REQUIRED_DATES,
    FIELDS,
    SEARCHES,
    cleaned_records_sql,
    first_per_group,
)

STORE_AFTER_ALL_RUNS = f"""
WITH {SEARCHES}, {COPIES}, usable AS (
    SELECT * FROM searches WHERE ids IS NOT NULL {first_per_group("feed_id, ds", "search_id")}
), runs AS (
    SELECT feed_id, ds, search_id, n_ids
    FROM feeds JOIN (SELECT DISTINCT ds FROM usable)
        ON ds BETWEEN start_date AND coalesce(end_date, ds)
    LEFT JOIN usable USING (feed_id, ds)
), chunks AS (
    SELECT feed_id, c.ds, chunk_no, min(response_id) FILTER (readable) AS response_id
    FROM (SELECT *, unnest(range((n_ids + 99) // 100)) AS chunk_no FROM runs) AS c
    LEFT JOIN responses USING (search_id, chunk_no) GROUP BY ALL
), kept AS (
    SELECT feed_id, chunks.ds, {FIELDS} FROM chunks JOIN {cleaned_records_sql("copies")} USING (response_id)
    {first_per_group("feed_id, chunks.ds, uid_text", "chunk_no DESC, entry_no DESC")}
), batches AS (
    SELECT * FROM kept WHERE {HAS_REQUIRED_DATES}
), failed AS (
    SELECT feed_id, ds FROM runs WHERE search_id IS NULL
    UNION SELECT feed_id, ds FROM chunks WHERE response_id IS NULL
    UNION SELECT feed_id, ds FROM batches
    GROUP BY feed_id, ds HAVING count(*) <> count(DISTINCT uid)
), writes AS (
    SELECT *, NULL::DATE AS loaded_ds, NULL::BIGINT AS feed_id FROM citations
    UNION ALL
    SELECT {FIELDS}, ds, feed_id
    FROM batches AS b ANTI JOIN failed AS f ON f.feed_id = b.feed_id AND f.ds <= b.ds
)
SELECT * FROM writes {first_per_group("uid", "loaded_ds DESC NULLS LAST, feed_id DESC")}
"""
