"""Forecast each feed's next hit count, so a search can be split before the service truncates it.

Consecutive searches cover two-day windows that overlap by one day. Records that were new in the
latest search will be returned again, so only the other day is estimated, from the feed's baseline.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citelake.operators.dedupe import keep_last, top_n_per_group
from citelake.operators.joins import broadcast_if_small
from citelake.runtime import checkpoint, checkpoint_and_count
from citelake.sources.searches import MAX_LISTED_IDS, get_usable_searches
from citelake.sources.tables import read_for_parsing, read_table

# Maximum fraction of the result limit that a planned search should use.
_TARGET_FILL_RATIO = 0.8


def summarize_feed_history(searches: DataFrame) -> DataFrame:
    """Return each feed's hit count median (``level``), spread (``noise``) and last two searches.

    The statistics cover all days, but id lists are shuffled only for the last two searches.
    """
    counts = get_usable_searches(searches).select(
        "feed_id", "ds", "search_id", "found_count"
    )
    daily_counts = checkpoint(
        keep_last(counts, ["feed_id", "ds"], ["search_id"]).dropna()
    )
    robust_stddev = (
        "(percentile(found_count, 0.75) - percentile(found_count, 0.25)) / 1.35"
    )
    feed_stats = daily_counts.groupBy("feed_id").agg(
        F.expr("count(*) AS n_days"),
        F.expr("median(found_count) AS level"),
        F.expr(f"greatest({robust_stddev}, sqrt(median(found_count) + 1)) AS noise"),
        F.expr("max(found_count) AS peak_count"),
    )

    recent_ids = top_n_per_group(
        daily_counts, ["feed_id"], ["ds DESC"], 2, "age"
    ).select("search_id", "age")
    recent_searches = searches.join(
        broadcast_if_small(*checkpoint_and_count(recent_ids)), "search_id"
    )
    return (
        get_usable_searches(recent_searches)
        .groupBy("feed_id")
        .agg(
            F.expr(
                "first(struct(ds, found_count, ids)) FILTER (WHERE age = 1) AS latest"
            ),
            F.expr("first(struct(ds, ids)) FILTER (WHERE age = 2) AS previous"),
        )
        .join(feed_stats, "feed_id")
    )


def forecast_hits(feeds: DataFrame, searches: DataFrame) -> DataFrame:
    """Forecast the hit count of every feed that is active on the day after the latest search.

    ``high_count`` is ``expected_count`` plus a noise margin. ``n_searches`` is the number of splits
    needed to keep the worst-case count safely under the result limit. The counts are null for
    feeds with no history.
    """
    new_id_ratio = (
        "try_divide(size(array_except(latest.ids, previous.ids)), size(latest.ids))"
    )
    overlap_count = f"""CASE WHEN datediff(ds, latest.ds) > 1 THEN level / 2
        WHEN datediff(ds, previous.ds) = 2 THEN latest.found_count * coalesce({new_id_ratio}, 0.5)
        ELSE least(latest.found_count, level + noise) / 2 END"""
    max_count = "greatest(high_count, peak_count, 1)"
    return (
        feeds.withColumn("ds", searches.selectExpr("date_add(max(ds), 1)").scalar())
        .filter("ds BETWEEN start_date AND coalesce(end_date, ds)")
        .join(summarize_feed_history(searches), "feed_id", "left")
        .selectExpr("*", f"{overlap_count} + level / 2 AS expected_count")
        .selectExpr(
            "feed_id",
            "term",
            "ds",
            "coalesce(n_days, 0) AS n_days",
            "expected_count",
            "ceil(expected_count + 3 * noise) AS high_count",
            "peak_count",
        )
        .selectExpr(
            "*",
            f"ceil({max_count} / {_TARGET_FILL_RATIO * MAX_LISTED_IDS}D) AS n_searches",
        )
    )


def forecast_feed_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each active feed's next daily hit count and the number of searches it needs."""
    feeds = read_table(spark, data_dir, "feeds")
    return forecast_hits(feeds, read_for_parsing(spark, data_dir, "search_responses"))
