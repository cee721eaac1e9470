"""Feed health audits: coverage gaps, redundant searches and volume anomalies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citelake.functions.dates import format_search_date
from citelake.operators.joins import salted_join, union_by_name
from citelake.operators.pairs import compute_co_occurrences
from citelake.plans.requests import (
    SEARCH_PARAMETERS,
    get_active_spans,
    build_request_columns,
)
from citelake.runtime import checkpoint
from citelake.sources.searches import extract_listed_uids, get_usable_searches
from citelake.sources.tables import read_for_parsing, read_table


def find_coverage_gaps(feeds: DataFrame, searches: DataFrame) -> DataFrame:
    """Return one row per feed and range of modification dates not covered by a complete search.

    A search covers the two days before its run day. Gaps are the intervals between a feed's covered
    days, with sentinel dates added one day before and one day after its expected date range.
    """
    covered = (
        get_usable_searches(searches)
        .filter("NOT truncated")
        .selectExpr(
            "feed_id", "explode(array(date_sub(ds, 2), date_sub(ds, 1))) AS day"
        )
        .groupBy("feed_id")
        .agg(
            F.expr("sort_array(collect_set(day)) AS days")
        )  # At most one element per calendar day
    )
    days_in_range = "filter(coalesce(days, array()), day -> day > day_before AND day < last_run_day)"
    gaps = """transform(posts, (post, i) -> named_struct(
        'gap_start', date_add(post, 1), 'gap_end', date_sub(get(posts, i + 1), 1)))"""
    return (
        get_active_spans(feeds, searches)
        .selectExpr("*", "date_sub(start_date, 3) AS day_before")
        .join(covered, "feed_id", "left")
        .selectExpr(
            "*",
            f"concat(array(day_before), {days_in_range}, array(last_run_day)) AS posts",
        )
        .selectExpr(*feeds.columns, f"inline({gaps})")
        .filter("gap_start <= gap_end")
        .selectExpr("*", "datediff(gap_end, gap_start) + 1 AS n_days")
    )


def build_backfill_searches(feeds: DataFrame, searches: DataFrame) -> DataFrame:
    """Build a search request (``query`` and ``parameters``) for each uncovered ``day`` of a feed.

    Each request spans one day, so it may fit within the result limit when a two-day window did not.
    """
    gap_days = find_coverage_gaps(feeds, searches).selectExpr(
        "*",
        "explode(transform(sequence(0, n_days - 1), i -> date_add(gap_start, i))) AS day",
    )
    date_bounds = (
        f"{format_search_date('day')} AS {bound}" for bound in ("mindate", "maxdate")
    )
    return gap_days.selectExpr("*", *date_bounds).selectExpr(
        "feed_id", "day", *build_request_columns(SEARCH_PARAMETERS)
    )


def compute_feed_overlaps(searches: DataFrame) -> DataFrame:
    """Compute the Jaccard similarity of each pair of feeds with records in common."""
    feed_uids = checkpoint(
        extract_listed_uids(searches).selectExpr("feed_id", "uid").distinct()
    )
    uid_counts = feed_uids.groupBy("feed_id").agg(F.expr("count(*) AS n"))
    memberships = salted_join(feed_uids, uid_counts, ["feed_id"]).selectExpr(
        "uid", "struct(feed_id, n) AS feed", "1L AS n_shared"
    )
    return compute_co_occurrences(
        memberships, "uid", "feed", {"n_shared": "sum"}
    ).selectExpr(
        "a.feed_id AS feed_a",
        "b.feed_id AS feed_b",
        "a.n AS n_a",
        "b.n AS n_b",
        "n_shared",
        "n_shared / (a.n + b.n - n_shared) AS jaccard",
    )


def compute_feed_contributions(feeds: DataFrame, searches: DataFrame) -> DataFrame:
    """Count the records each feed lists and how many are exclusive to that feed.

    Feeds with no records, which are the safest to retire, get zero counts and a null share.
    """
    feed_uids = checkpoint(
        extract_listed_uids(searches).select("feed_id", "uid").distinct()
    )
    exclusive = (
        feed_uids.groupBy("uid")
        .agg(F.expr("min(feed_id) AS feed_id"), F.expr("count(*) AS n_feeds"))
        .filter("n_feeds = 1")
    )
    return (
        union_by_name(
            feeds.select("feed_id"),
            searches.select("feed_id"),
            feed_uids,
            exclusive.drop("uid"),
        )
        .groupBy("feed_id")
        .agg(F.expr("count(uid) AS n_listed"), F.expr("count(n_feeds) AS n_only"))
        .selectExpr("*", "try_divide(n_only, n_listed) AS only_share")
    )


def get_daily_hit_counts(searches: DataFrame) -> DataFrame:
    """Return the latest usable search's ``found_count`` per feed and run day, dropping nulls."""
    return (
        get_usable_searches(searches)
        .groupBy("feed_id", "ds")
        .agg(F.expr("max_by(found_count, search_id) AS found_count"))
        .filter("found_count IS NOT NULL")
    )


def detect_volume_anomalies(
    searches: DataFrame, min_days: int = 7, threshold: int = 5
) -> DataFrame:
    """Detect outliers in each feed's daily hit counts using the median absolute deviation (MAD).

    Medians prevent a spike from inflating the baseline and going undetected. Each feed's window
    partition has one row per run day.
    """
    window = "OVER (PARTITION BY feed_id)"
    abs_deviation = "abs(found_count - median_count)"
    return (
        get_daily_hit_counts(searches)
        .selectExpr(
            "*",
            f"median(found_count) {window} AS median_count",
            f"count(*) {window} AS days",
        )
        .filter(f"days >= {min_days}")
        .selectExpr("* EXCEPT (days)", f"median({abs_deviation}) {window} AS mad")
        .filter(f"{abs_deviation} > {threshold} * greatest(mad, 1)")
        .selectExpr("*", "IF(found_count > median_count, 'high', 'low') AS direction")
    )


def feed_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the modification dates not covered by any complete search."""
    feeds = read_table(spark, data_dir, "feeds")
    gaps = find_coverage_gaps(
        feeds, read_for_parsing(spark, data_dir, "search_responses")
    )
    return gaps.select("feed_id", "gap_start", "gap_end", "n_days")


def plan_gap_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan single-day searches to backfill gaps caused by outages or the result limit."""
    feeds = read_table(spark, data_dir, "feeds")
    searches = read_for_parsing(spark, data_dir, "search_responses")
    return build_backfill_searches(feeds, searches).drop("parameters")


def feed_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure record overlap between feeds to identify redundant searches."""
    return compute_feed_overlaps(read_for_parsing(spark, data_dir, "search_responses"))


def feed_contribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records exclusive to each feed, which would be lost if it were retired."""
    feeds = read_table(spark, data_dir, "feeds")
    return compute_feed_contributions(
        feeds, read_for_parsing(spark, data_dir, "search_responses")
    )


def feed_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag run days on which a feed's hit count spikes or drops relative to its baseline."""
    return detect_volume_anomalies(
        read_for_parsing(spark, data_dir, "search_responses")
    )
