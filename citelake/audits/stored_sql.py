"""DuckDB reference queries that give the expected results of the stored record audits."""

from citelake.schema import LIST_TYPES, RECORD_FIELDS, TEXT_FIELDS
from citelake.terms_sql import (
    CONNECTED_COMPONENTS_CTES,
    HAS_REQUIRED_DATES,
    AUTHOR_NAMES,
    ascii_lower_sql,
    milestone_date_sql,
    valid_uid,
)

_LENGTHS = {name: f"length({name})" for name in (*TEXT_FIELDS, *LIST_TYPES)}
_FIRST_ID = """[trim(i.value, ' ') FOR i IN articleids
    IF i.idtype = '{}' AND trim(i.value, ' ') <> ''][1]"""

COLUMN_PROFILE = "UNION ALL".join(f"""
    SELECT '{name}' AS column_name, count(*) AS n_rows, count(*) - count({name}) AS n_null,
        count(*) FILTER ({_LENGTHS.get(name, "NULL")} = 0) AS n_empty,
        count(DISTINCT {name}) AS n_distinct,
        max({_LENGTHS.get(name, "NULL")})::BIGINT AS max_length
    FROM citations
    """ for name in RECORD_FIELDS)

RULE_VIOLATIONS = f"""
WITH records AS (SELECT *, {AUTHOR_NAMES} AS names FROM citations)
SELECT uid, 'last_author' AS rule FROM records
WHERE names <> [] AND trim(lastauthor, ' ') IS DISTINCT FROM names[-1]
UNION ALL
SELECT uid, 'first_author' FROM records
WHERE names <> [] AND trim(sortfirstauthor, ' ') IS DISTINCT FROM names[1]
UNION ALL
SELECT uid, 'self_id' FROM records
WHERE [1 FOR i IN coalesce(articleids, [])
       IF i.idtype = 'self' AND {valid_uid("i.value")} = uid] = []
UNION ALL
SELECT uid, 'accepted_before_received' FROM records
WHERE {milestone_date_sql("accepted")} < {milestone_date_sql("received")}
UNION ALL
SELECT uid, 'missing_date' FROM records WHERE NOT {HAS_REQUIRED_DATES}
"""

ID_CROSSWALK = f"""
WITH ids AS (
    SELECT uid, {ascii_lower_sql(_FIRST_ID.format("doi"))} AS doi, {_FIRST_ID.format("pii")} AS pii,
        {_FIRST_ID.format("archive")} AS archive_id
    FROM citations
)
SELECT *, count(doi) OVER (PARTITION BY doi) AS n_same_doi FROM ids
"""

SAME_WORK_CLUSTERS = f"""
WITH RECURSIVE held AS (
    SELECT uid, i.idtype, {ascii_lower_sql("trim(i.value, ' ')")} AS id
    FROM citations, unnest(articleids) AS items(i) WHERE i.idtype IN ('doi', 'pii')
), edges AS (
    SELECT DISTINCT x.uid AS a, y.uid AS b
    FROM held AS x JOIN held AS y USING (idtype, id) WHERE id <> '' AND x.uid <> y.uid
), {CONNECTED_COMPONENTS_CTES}
SELECT node AS uid, label AS cluster_uid, count(*) OVER (PARTITION BY label) AS cluster_size
FROM components
"""
