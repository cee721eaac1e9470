"""Shared DuckDB SQL definitions: uid validation, date parsing, record copies, valid searches, etc.

The ``*_sql`` modules use these to build simple reference queries that define the expected output
of the corresponding Spark queries. They share no logic with the Spark code, and the tests compare
the two. Functions return SQL fragments; constants of the form ``name AS (...)`` are CTEs.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from citelake.functions.text import NULL_MARKERS
from citelake.schema import (
    DATE_FIELDS,
    LIST_TYPES,
    RECORD_FIELDS,
    TEXT_FIELDS,
    wire_name,
)

FIELDS = ", ".join(RECORD_FIELDS)
HAS_REQUIRED_DATES = (
    "(pubdate IS NOT NULL AND epubdate IS NOT NULL AND sortpubdate IS NOT NULL)"
)
NULL_MARKERS_SQL = ", ".join(f"'{marker}'" for marker in NULL_MARKERS)
LISTS_AS_JSON = ", ".join(f"to_json({name})::VARCHAR AS {name}" for name in LIST_TYPES)

AUTHOR_NAMES = """[trim(a.name, ' ') FOR a IN coalesce(authors, [])
    IF a.authtype = 'Person' AND trim(a.name, ' ') <> '']"""

_DATE_PATTERN = r"\d{4}( [A-Za-z]{3}( \d\d?)?|/\d\d?/\d\d?( \d\d:\d\d)?|-\d\d?-\d\d?( \d\d:\d\d:\d\d)?)?"
_DATE_FORMATS = "['%Y %b %d', '%Y %b', '%Y', '%Y/%m/%d', '%Y/%m/%d %H:%M', '%Y-%m-%d', '%Y-%m-%d %H:%M:%S']"


def number(expr: str) -> str:
    """Return SQL that casts a string of 1 to 18 digits to BIGINT, or NULL for any other input."""
    return f"CASE WHEN regexp_full_match({expr}, '[0-9]{{1,18}}') THEN ({expr})::BIGINT END"


def valid_uid(expr: str) -> str:
    """Return SQL that parses a uid string as BIGINT, or NULL if it is invalid."""
    return number(f"trim({expr}, ' ')")


def timestamp_sql(expr: str) -> str:
    """Return SQL that parses a date string as a timestamp, or NULL if invalid or out of range."""
    parsed = f"try_strptime(trim({expr}, ' '), {_DATE_FORMATS})"
    return f"""CASE WHEN regexp_full_match(trim({expr}, ' '), '{_DATE_PATTERN}')
        AND {parsed}::DATE BETWEEN '1753-01-01' AND '2262-04-11' THEN {parsed} END"""


def milestone_date_sql(status: str) -> str:
    """Return SQL for the earliest valid date among a record's history items with this status."""
    timestamps = (
        f"[{timestamp_sql('h.date')} FOR h IN history IF h.pubstatus = '{status}']"
    )
    return f"list_min({timestamps})::DATE"


def ascii_lower_sql(expr: str) -> str:
    """Return SQL that lowercases only the ASCII letters of a string."""
    return f"translate({expr}, '{ascii_uppercase}', '{ascii_lowercase}')"


def distinct_words_sql(expr: str) -> str:
    """Return SQL for the distinct lowercased words of a string."""
    return (
        f"list_distinct([lower(w) FOR w IN regexp_extract_all({expr}, '[A-Za-z0-9]+')])"
    )


def links(relation: str) -> str:
    """Return a subquery of distinct ``uid`` to ``target`` links between different stored records."""
    return f"""(SELECT DISTINCT uid, target FROM (
        SELECT uid, try_cast(split_part(ref, ' ', 2) AS BIGINT) AS target
        FROM citations, unnest(refs) AS r(ref)
        WHERE regexp_full_match(ref, '{relation} [0-9]{{1,18}}'))
    WHERE target <> uid AND target IN (SELECT uid FROM citations))"""


def cleaned_records_sql(
    table: str, null_marker_fields: tuple[str, ...] = TEXT_FIELDS
) -> str:
    """Return a subquery that cleans a raw table's records, keeping the raw uid as ``uid_text``."""
    replacements = [
        f"{valid_uid('raw.uid')} AS uid",
        *(f"{timestamp_sql(name)} AS {name}" for name in DATE_FIELDS),
        *(
            f"CASE WHEN {name} NOT IN ({NULL_MARKERS_SQL}) THEN {name} END AS {name}"
            for name in null_marker_fields
        ),
    ]
    return f"(SELECT raw.uid AS uid_text, * REPLACE ({', '.join(replacements)}) FROM {table} AS raw)"


def first_per_group(partition_by: str, order_by: str) -> str:
    """Return a QUALIFY clause that keeps the first row per partition, sorted by ``order_by``."""
    return f"QUALIFY row_number() OVER (PARTITION BY {partition_by} ORDER BY {order_by}) = 1"


def _copy_field(name: str) -> str:
    value = f"(entry -> '{wire_name(name)}')"
    if name not in LIST_TYPES:
        return f"entry ->> '{name}' AS {name}"
    struct_fields = getattr(LIST_TYPES[name].elementType, "names", None)
    if not struct_fields:
        return f"""json_transform({value}, '["VARCHAR"]') AS {name}"""
    schema = ", ".join(
        f'"{field}": "{"INTEGER" if field == "idtypen" else "VARCHAR"}"'
        for field in struct_fields
    )
    type_mismatch = "json_type(item) NOT IN ('OBJECT', 'NULL')"
    if "idtypen" in struct_fields:
        type_mismatch += (
            " OR json_type(item, 'idtypen') NOT IN ('UBIGINT', 'BIGINT', 'NULL')"
        )
    return f"""CASE WHEN [1 FOR item IN json_extract({value}, '$[*]') IF {type_mismatch}] = []
        THEN json_transform({value}, '[{{{schema}}}]') END AS {name}"""


# ``ids`` is null unless the search returned HTTP 200 and valid JSON with an id list.
SEARCHES = f"""answers AS (
    SELECT *, CASE WHEN http_status = 200 AND json_valid(body)
                   THEN json_extract(body, '$.esearchresult') END AS answer
    FROM search_responses
), searches AS (
    SELECT search_id, feed_id, ds, fetched_at, http_status,
        [id FOR id IN json_transform(answer -> 'idlist', '["VARCHAR"]') IF id IS NOT NULL] AS ids,
        len(ids) AS n_ids,
        CASE WHEN ids IS NOT NULL THEN {number("answer ->> 'count'")} END AS found_count,
        coalesce(found_count, 0) > n_ids AS truncated
    FROM answers
)"""

RESPONSES = """responses AS (
    SELECT DISTINCT *, CASE WHEN json_valid(body)
        THEN json_type(body, '$.result') IS NOT DISTINCT FROM 'OBJECT' ELSE false END AS readable
    FROM summary_responses
)"""

COPIES = f"""{RESPONSES}, members AS MATERIALIZED (
    SELECT response_id, search_id, ds, m.key AS entry_name, m.value AS entry,
        (row_number() OVER (PARTITION BY response_id ORDER BY m.id) - 1)::INT AS entry_no
    FROM responses, json_each(CASE WHEN readable THEN body END, '$.result') AS m
    WHERE m.key <> 'uids' AND m.type = 'OBJECT'
), copies AS (
    SELECT *, list_contains(json_keys(entry), 'error') AS is_error,
        {", ".join(map(_copy_field, RECORD_FIELDS))}
    FROM members
)"""

# One deduplicated batch per run date, parsed from the response bodies.
BATCHES_CTES = f"""{COPIES}, kept AS (
    SELECT * FROM {cleaned_records_sql("copies")} {first_per_group("ds, uid_text", "response_id DESC, entry_no DESC")}
), batches AS (SELECT ds, {FIELDS} FROM kept WHERE {HAS_REQUIRED_DATES})"""

# Upserts ``batches`` into the citations for each ``ds`` in ``days``.
MERGE_CTES = f"""verdicts AS (
    SELECT ds, count(b.ds) AS batch_rows,
        count(b.ds) <> count(DISTINCT uid) OR count(b.ds) <> count(*) FILTER ({HAS_REQUIRED_DATES}) AS faulty
    FROM days LEFT JOIN batches AS b USING (ds) GROUP BY ds
), statuses AS (
    SELECT ds, batch_rows, CASE WHEN ds > (SELECT min(ds) FROM verdicts WHERE faulty)
        THEN 'blocked' WHEN faulty THEN 'failed' ELSE 'merged' END AS status
    FROM verdicts
), writes AS (
    SELECT *, NULL::DATE AS loaded_ds FROM citations
    UNION ALL
    SELECT {FIELDS}, ds FROM batches JOIN statuses USING (ds) WHERE status = 'merged'
), store AS (
    SELECT * FROM writes {first_per_group("uid", "loaded_ds DESC NULLS LAST")}
), sizes AS (
    SELECT *,
        (SELECT count(DISTINCT uid) FROM writes WHERE (loaded_ds >= ds) IS NOT TRUE) AS rows_before,
        (SELECT count(DISTINCT uid) FROM writes WHERE (loaded_ds > ds) IS NOT TRUE) AS rows_after
    FROM statuses
), ledger AS (
    SELECT ds, status, batch_rows, rows_before, rows_after - rows_before AS inserted,
        CASE WHEN status = 'merged' THEN batch_rows - inserted ELSE 0 END AS updated, rows_after
    FROM sizes
)"""

# The same upsert, applied to the staged batches.
STAGED_MERGE_CTES = f"""batches AS (SELECT * FROM staged_citations),
    days AS (SELECT DISTINCT ds FROM batches), {MERGE_CTES}"""

# Cleaned raw_records, the subset with a valid uid, and the latest copy per uid and run date.
DELIVERIES_CTES = f"""delivered AS (
    SELECT * FROM {cleaned_records_sql("(SELECT DISTINCT * FROM raw_records)")}
), keyed AS (
    SELECT * FROM delivered WHERE uid IS NOT NULL
), daily AS (SELECT * FROM keyed {first_per_group("ds, uid", "copy_id DESC")})"""

_CSV_FIELD_PATTERN = r'("(?:[^"]|"")*"|[^",\r\n]*)'

# Parses and cleans the well-formed CSV lines.
CSV_ROWS_CTES = f"""cells AS (
    SELECT line_id, ds, [CASE WHEN c[1] = '"' THEN replace(c[2:-2], '""', '"') ELSE c END
                         FOR c IN regexp_extract_all(',' || line, ',{_CSV_FIELD_PATTERN}', 1)] AS cell
    FROM csv_lines WHERE regexp_full_match(',' || line, '(,{_CSV_FIELD_PATTERN})*')
), texts AS (
    SELECT line_id, ds,
        {", ".join(f"cell[{i}] AS {name}" for i, name in enumerate(RECORD_FIELDS, start=1))}
    FROM cells WHERE len(cell) = {len(RECORD_FIELDS)}
), csv_rows AS (SELECT * FROM {cleaned_records_sql("texts", (*TEXT_FIELDS, *LIST_TYPES))})"""

# Labels each ``node`` with the smallest node in its connected component.
# ``edges`` (``a``, ``b``) must be symmetric.
CONNECTED_COMPONENTS_CTES = """reached(node, label) AS (
    SELECT a, a FROM edges GROUP BY a HAVING a <= min(b)
    UNION
    SELECT b, label FROM reached JOIN edges ON a = node WHERE label < b
), components AS (SELECT node, min(label) AS label FROM reached GROUP BY node)"""
