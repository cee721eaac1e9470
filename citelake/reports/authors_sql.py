"""DuckDB reference queries defining the expected results of the author reports."""

from citelake.terms_sql import CONNECTED_COMPONENTS_CTES, AUTHOR_NAMES, links

_TEAM_MEMBERSHIPS = f"""seats AS (
    SELECT *, unnest(list_distinct(names)) AS name, len(list_distinct(names)) AS team_size
    FROM (SELECT uid, year(pubdate)::INT AS pub_year, {AUTHOR_NAMES} AS names FROM citations)
)"""

AUTHORSHIPS = """
WITH items AS (
    SELECT uid, unnest(authors) AS item, unnest(range(len(authors)))::INT AS author_no
    FROM citations
)
SELECT uid, author_no, trim(item.name, ' ') AS name, nullif(item.clusterid, '') AS clusterid,
    (count(*) OVER byline)::INT AS n_persons,
    CASE WHEN count(*) OVER byline = 1 THEN 'sole'
         WHEN author_no = min(author_no) OVER byline THEN 'first'
         WHEN author_no = max(author_no) OVER byline THEN 'last' ELSE 'middle' END AS role
FROM items WHERE item.authtype = 'Person' AND trim(item.name, ' ') <> ''
WINDOW byline AS (PARTITION BY uid)
"""

PRODUCTIVITY = f"""
WITH {_TEAM_MEMBERSHIPS}, cited AS (
    SELECT target AS uid, count(*) AS n FROM {links("cites")} GROUP BY target
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY name ORDER BY n DESC NULLS LAST) AS place
    FROM seats LEFT JOIN cited USING (uid)
)
SELECT name, count(*) AS n_records, count(*) FILTER (name = names[1]) AS n_first,
    count(*) FILTER (name = names[-1]) AS n_last, min(pub_year) AS first_year,
    max(pub_year) AS last_year, coalesce(sum(n), 0)::BIGINT AS n_cites,
    (count(*) FILTER (n >= place))::INT AS h_index
FROM ranked GROUP BY name
"""

REPEAT_COLLABORATIONS = f"""
WITH {_TEAM_MEMBERSHIPS}
SELECT a.name AS name_a, b.name AS name_b, count(*) AS n_shared,
    sum(1 / (a.team_size - 1)) AS strength, max(a.pub_year) AS last_year
FROM seats AS a JOIN seats AS b ON a.uid = b.uid AND a.name < b.name
GROUP BY ALL HAVING count(*) >= 2
"""

COLLABORATION_GROUPS = f"""
WITH RECURSIVE {_TEAM_MEMBERSHIPS}, edges AS (
    SELECT name AS a, names[1] AS b FROM seats UNION SELECT names[1], name FROM seats
), {CONNECTED_COMPONENTS_CTES}, sizes AS (
    SELECT label, count(DISTINCT name) AS n_names, count(DISTINCT uid) AS n_records
    FROM components JOIN seats ON name = node GROUP BY label
)
SELECT node AS name, label AS component, n_names, n_records FROM components JOIN sizes USING (label)
"""
