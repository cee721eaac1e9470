"""DuckDB reference queries defining the expected results of the subject reports."""

from citelake.terms_sql import timestamp_sql, distinct_words_sql

TERM_SEARCHES = f"""
WITH records AS MATERIALIZED (
    SELECT uid, {distinct_words_sql("title")} AS title_words,
        list_max([{timestamp_sql("h.date")} FOR h IN history])::DATE AS modified
    FROM citations
), terms AS MATERIALIZED (
    SELECT term, {distinct_words_sql("term")} AS wanted FROM (SELECT DISTINCT term FROM feeds)
), found AS (
    SELECT term, uid, modified + unnest([1, 2]) AS ds FROM terms, records
    WHERE wanted <> [] AND modified IS NOT NULL AND list_has_all(title_words, wanted)
)
SELECT term, ds, count(*) AS found_count,
    array_to_string(list(uid ORDER BY uid DESC)[:10000], ',') AS ids, count(*) > 10000 AS truncated
FROM found GROUP BY term, ds
"""

FACET_SHARES = """
WITH records AS (
    SELECT year(pubdate)::INT AS pub_year, count(*) OVER (PARTITION BY year(pubdate)) AS total,
        unnest(['pubtype', 'lang']) AS facet, unnest([pubtype, lang]) AS items
    FROM citations WHERE pubdate IS NOT NULL
), labelled AS (
    SELECT *,
        unnest(coalesce(nullif(list_distinct([i FOR i IN items IF i <> '']), []), [''])) AS label
    FROM records
), shares AS (
    SELECT pub_year, facet, label, count(*) AS n_records, count(*) / total AS share
    FROM labelled GROUP BY pub_year, facet, label, total
)
SELECT s.*, CASE WHEN s.pub_year - 1 IN (SELECT pub_year FROM shares)
                 THEN coalesce(b.share, 0) END AS share_before
FROM shares AS s LEFT JOIN shares AS b
    ON b.pub_year = s.pub_year - 1 AND b.facet = s.facet AND b.label = s.label
"""

RISING_WORDS = f"""
WITH titles AS (
    SELECT date_trunc('quarter', epubdate)::DATE AS q, title
    FROM citations WHERE title IS NOT NULL AND epubdate IS NOT NULL
), sizes AS (
    SELECT q, count(*) AS n FROM titles GROUP BY q
), counts AS (
    SELECT q, word, count(*) AS n FROM titles, unnest({distinct_words_sql("title")}) AS t(word) GROUP BY ALL
), compared AS (
    SELECT c.q AS quarter_start, c.word, c.n AS n_titles, coalesce(b.n, 0) AS n_before,
        ((n_titles + 1) / this.n) / ((n_before + 1) / prior.n) AS lift
    FROM counts AS c JOIN sizes AS this ON this.q = c.q
        JOIN sizes AS prior ON prior.q = c.q - INTERVAL 3 MONTH
        LEFT JOIN counts AS b ON b.q = prior.q AND b.word = c.word
    WHERE c.n >= 3
)
SELECT quarter_start, (row_number() OVER rising)::INT AS place, word, n_titles, n_before, lift
FROM compared
WINDOW rising AS (
    PARTITION BY quarter_start ORDER BY (n_titles + 1) / (n_before + 1) DESC, n_titles DESC, word)
QUALIFY place <= 10
"""
