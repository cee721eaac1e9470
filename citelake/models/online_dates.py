"""Impute missing online publication dates for records that would otherwise be dropped.

Each journal has a fairly constant lag between a work's online publication and its entry or print
date. The model is the median of that offset in days, per journal and across all journals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citelake.functions.records import earliest_status_date
from citelake.layout import OutputLayout
from citelake.models import IS_HELD_OUT
from citelake.operators.cleaning import clean_records, filter_valid_uids
from citelake.operators.dedupe import keep_last
from citelake.operators.joins import salted_join
from citelake.plans.store import read_citations
from citelake.sources.tables import read_table

# Reference dates that an estimate can be based on, most reliable first.
_ANCHOR_DATES = {
    "entered": earliest_status_date("entered"),
    "sorted": "date(sortpubdate)",
    "issued": "date(pubdate)",
}
_JOURNAL = "coalesce(nlmuniqueid, '') AS journal"


def fit_offsets(citations: DataFrame) -> DataFrame:
    """Compute median days from each anchor to ``epubdate``, per ``journal`` and overall (null)."""
    date_diffs = [
        f"datediff(date(epubdate), {expr}) AS {name}"
        for name, expr in _ANCHOR_DATES.items()
    ]
    medians = ", ".join(
        f"percentile_approx({name}, 0.5, 1000) AS {name}" for name in _ANCHOR_DATES
    )
    return (
        citations.selectExpr(_JOURNAL, *date_diffs)
        .rollup("journal")
        .agg(F.expr(f"struct({medians}) AS offsets"))
    )


def select_anchor_dates(records: DataFrame, *extra_cols: str) -> DataFrame:
    """Select ``extra_cols`` and the model inputs (never ``epubdate``) from cleaned records."""
    anchors = (f"{expr} AS {name}" for name, expr in _ANCHOR_DATES.items())
    return records.selectExpr(*extra_cols, _JOURNAL, *anchors)


def estimate_days(anchor_dates: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``estimated_day`` to ``select_anchor_dates`` output; null only if every anchor is."""
    global_offsets = (
        model.filter("journal IS NULL").selectExpr("first(offsets)").scalar()
    )
    estimates = ", ".join(
        f"date_add({name}, coalesce(offsets.{name}, overall.{name}, 0))"
        for name in _ANCHOR_DATES
    )
    return (
        salted_join(anchor_dates, model, ["journal"], "left")
        .withColumn("overall", global_offsets)
        .selectExpr(*anchor_dates.columns, f"coalesce({estimates}) AS estimated_day")
    )


def impute_epubdate(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit and save the offsets, then impute the online date where a record's latest copy lacks it.

    Held-out records are also estimated and returned with their ``known_day`` for evaluation.
    """
    offsets = fit_offsets(read_citations(spark, data_dir).filter(f"NOT {IS_HELD_OUT}"))
    model = (
        OutputLayout.at(spark, out_dir).table("models/online-dates").replace(offsets)
    )

    records = clean_records(
        filter_valid_uids(read_table(spark, data_dir, "raw_records"))
    )
    anchor_dates = select_anchor_dates(
        records, "uid", "copy_id", "date(epubdate) AS known_day"
    )
    to_estimate = keep_last(anchor_dates, ["uid"], ["copy_id"]).filter(
        f"known_day IS NULL OR {IS_HELD_OUT}"
    )
    return estimate_days(to_estimate, model).selectExpr(
        "uid", "known_day", "estimated_day"
    )
