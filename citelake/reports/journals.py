"""Reports by journal. Records are always pre-aggregated before being shuffled by journal."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citelake.functions.records import (
    has_pubtype,
    earliest_status_date,
    distinct_person_names,
)
from citelake.functions.sql import evaluate_once
from citelake.layout import OutputLayout
from citelake.plans.store import read_citations
from citelake.runtime import checkpoint

_DESCRIPTIVE_COLUMNS = ("source", "fulljournalname", "issn", "essn")


def build_directory(citations: DataFrame) -> DataFrame:
    """Return one row per journal, with the most frequent value of each name and ISSN column."""
    mode_sql = (
        "min(struct(-n AS rarity, value)) FILTER (WHERE field = '{0}' AND value <> '')"
    )
    return (
        _filter_journal_records(citations)
        .unpivot(["journal", "pubdate"], list(_DESCRIPTIVE_COLUMNS), "field", "value")
        .groupBy("journal", "field", "value")
        .agg(
            F.expr("count(*) AS n"),
            F.expr("min(pubdate) AS earliest"),
            F.expr("max(pubdate) AS latest"),
        )
        .groupBy("journal")
        .agg(
            *(
                F.expr(f"({mode_sql.format(col)}).value AS {col}")
                for col in _DESCRIPTIVE_COLUMNS
            ),
            F.expr("count_if(field = 'source' AND value <> '') AS n_spellings"),
            F.expr("sum(n) FILTER (WHERE field = 'source') AS n_records"),
            F.expr("min(earliest) AS first_pubdate"),
            F.expr("max(latest) AS last_pubdate"),
        )
    )


def compute_output_rollup(citations: DataFrame) -> DataFrame:
    """Count records, reviews and distinct authors by journal, year and month, with subtotals.

    Records are exploded to one row per author, so record and review counts use only the first row.
    """
    return (
        _filter_journal_records(citations)
        .filter("sortpubdate IS NOT NULL")
        .selectExpr(
            "journal",
            "year(sortpubdate) AS year",
            "month(sortpubdate) AS month",
            f"{has_pubtype('Review Article')} AS is_review",
            f"posexplode_outer({distinct_person_names()}) AS (place, name)",
        )
        .rollup("journal", "year", "month")
        .agg(
            F.expr("count_if(coalesce(place, 0) = 0) AS n_records"),
            F.expr("count_if(coalesce(place, 0) = 0 AND is_review) AS n_reviews"),
            F.expr("count(DISTINCT name) AS n_authors"),
        )
        .filter("n_records > 0")
        .selectExpr(
            """CASE WHEN journal IS NULL THEN 'total' WHEN year IS NULL THEN 'journal'
                    WHEN month IS NULL THEN 'year' ELSE 'month' END AS level""",
            "coalesce(journal, '') AS journal",
            "coalesce(year, 0) AS pub_year",
            "coalesce(month, 0) AS pub_month",
            "n_records",
            "n_reviews",
            "n_authors",
        )
    )


def compute_review_lags(citations: DataFrame) -> DataFrame:
    """Compute the mean, exact median and p90 of days from receipt to acceptance per journal.

    Lags are whole days, so quantiles and ranks are computed from histograms whose size is bounded
    by the date range rather than by the number of records or journals.
    """
    lag_expr = f"datediff({earliest_status_date('accepted')}, {earliest_status_date('received')})"
    lag_stats = checkpoint(
        _filter_journal_records(citations)
        .selectExpr("journal", evaluate_once(lag_expr, "lag"))
        .filter("lag >= 0")
        .groupBy("journal", "lag")
        .agg(F.expr("count(*) AS n"))
        .selectExpr(
            "*",
            "sum(n) OVER (PARTITION BY journal ORDER BY lag) AS so_far",
            "sum(n) OVER (PARTITION BY journal) AS total",
        )
        .groupBy("journal")
        .agg(
            F.expr("sum(n) AS n_records"),
            F.expr("sum(n * lag) / sum(n) AS mean_days"),
            F.expr("min(lag) FILTER (WHERE 2 * so_far >= total) AS median_days"),
            F.expr("min(lag) FILTER (WHERE 10 * so_far >= 9 * total) AS p90_days"),
        )
    )
    ranks = (
        lag_stats.groupBy("median_days")
        .agg(F.expr("count(*) AS n"))
        .selectExpr(
            "median_days", "sum(n) OVER (ORDER BY median_days) - n + 1 AS speed_rank"
        )
    )
    return lag_stats.join(F.broadcast(ranks), "median_days").selectExpr(
        *lag_stats.columns, "speed_rank"
    )


def journal_directory(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write and return one row per journal, with its most frequent names and ISSNs."""
    journals = build_directory(read_citations(spark, data_dir))
    return OutputLayout.at(spark, out_dir).table("journals").replace(journals)


def journal_output_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count publications by journal, year and month, with subtotals."""
    return compute_output_rollup(read_citations(spark, data_dir))


def journal_review_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per journal how long manuscripts take from receipt to acceptance."""
    return compute_review_lags(read_citations(spark, data_dir))


def _filter_journal_records(citations: DataFrame) -> DataFrame:
    return citations.filter("nlmuniqueid <> ''").withColumnRenamed(
        "nlmuniqueid", "journal"
    )
