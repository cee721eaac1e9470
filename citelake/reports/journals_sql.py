"""DuckDB reference queries defining the expected results of the journal reports."""

from citelake.terms_sql import AUTHOR_NAMES, milestone_date_sql

_MOST_FREQUENT_TEMPLATE = """(SELECT {0} FROM citations WHERE nlmuniqueid = c.nlmuniqueid AND {0} <> ''
    GROUP BY {0} ORDER BY count(*) DESC, {0} LIMIT 1) AS {0}"""

DIRECTORY = f"""
SELECT nlmuniqueid AS journal,
    {", ".join(map(_MOST_FREQUENT_TEMPLATE.format, ("source", "fulljournalname", "issn", "essn")))},
    count(DISTINCT nullif(c.source, '')) AS n_spellings, count(*) AS n_records,
    min(pubdate) AS first_pubdate, max(pubdate) AS last_pubdate
FROM citations AS c WHERE nlmuniqueid <> '' GROUP BY nlmuniqueid
"""

OUTPUT_ROLLUP = f"""
WITH records AS (
    SELECT nlmuniqueid AS j, year(sortpubdate)::INT AS y, month(sortpubdate)::INT AS m,
        list_contains(pubtype, 'Review Article') AS is_review, {AUTHOR_NAMES} AS names
    FROM citations WHERE nlmuniqueid <> '' AND sortpubdate IS NOT NULL
)
SELECT ['month', 'year', 'journal', 'total'][bit_count(grouping(j, y, m)) + 1] AS level,
    coalesce(j, '') AS journal, coalesce(y, 0) AS pub_year, coalesce(m, 0) AS pub_month,
    count(*) AS n_records, count(*) FILTER (is_review) AS n_reviews,
    len(list_distinct(flatten(list(names)))) AS n_authors
FROM records GROUP BY ROLLUP (j, y, m) HAVING count(*) > 0
"""

REVIEW_LAGS = f"""
WITH lags AS (
    SELECT nlmuniqueid AS journal, ({milestone_date_sql("accepted")} - {milestone_date_sql("received")})::INT AS lag
    FROM citations WHERE nlmuniqueid <> ''
), journals AS (
    SELECT journal, count(*) AS n_records, avg(lag) AS mean_days,
        list(lag ORDER BY lag)[(count(*) + 1) // 2] AS median_days,
        list(lag ORDER BY lag)[(9 * count(*) + 9) // 10] AS p90_days
    FROM lags WHERE lag >= 0 GROUP BY journal
)
SELECT *, rank() OVER (ORDER BY median_days) AS speed_rank FROM journals
"""
