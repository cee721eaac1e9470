"""Approximate reports that use sketches to avoid keeping a row per uid, lag or name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citelake.functions.records import earliest_status_date, distinct_person_names
from citelake.functions.sql import evaluate_once, sql_literals
from citelake.layout import OutputLayout
from citelake.operators import bloom
from citelake.operators.cleaning import filter_valid_uids
from citelake.operators.dedupe import deduplicate_by_id
from citelake.operators.upsert import upsert
from citelake.plans.store import read_citations
from citelake.runtime import checkpoint
from citelake.sources.snapshots import SnapshotTable
from citelake.sources.tables import read_table

# 2^15 registers take 16 KB and give a relative standard error of 0.6 percent.
_HLL_REGISTER_BITS = 15
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000


def build_daily_uid_sketches(raw_records: DataFrame) -> DataFrame:
    """Build one HyperLogLog ``sketch`` of the valid uids per run day."""
    uids = filter_valid_uids(raw_records.selectExpr("ds", "uid"))
    return uids.groupBy("ds").agg(
        F.expr(f"hll_sketch_agg(uid, {_HLL_REGISTER_BITS}) AS sketch")
    )


def estimate_distinct_uids_by_period(sketches: DataFrame) -> DataFrame:
    """Estimate distinct uids per day, per week and overall by merging the daily sketches."""
    periods_expr = "stack(3, 'day', ds, 'week', date_sub(ds, weekday(ds)), 'all', NULL)"
    return (
        sketches.selectExpr("*", f"{periods_expr} AS (grain, start)")
        .groupBy("grain", "start")
        .agg(
            F.expr("coalesce(start, min(ds)) AS period_start"),
            F.expr("count(*) AS n_days"),
            F.expr("hll_sketch_estimate(hll_union_agg(sketch)) AS approx_uids"),
        )
        .drop("start")
    )


def estimate_publication_lag(citations: DataFrame) -> DataFrame:
    """Estimate quantiles of the days from acceptance to ``epubdate``, by year and overall."""
    lag_expr = f"datediff(date(epubdate), {earliest_status_date('accepted')})"
    quantiles_expr = (
        f"percentile_approx(lag, array(0.5, 0.9, 0.99), {_QUANTILE_ACCURACY})"
    )
    return (
        citations.selectExpr("epubdate", evaluate_once(lag_expr, "lag"))
        .filter("lag IS NOT NULL")
        .selectExpr("lag", "explode(array(string(year(epubdate)), 'all')) AS period")
        .groupBy("period")
        .agg(F.expr("count(*) AS n_records"), F.expr(f"{quantiles_expr} AS q"))
        .selectExpr("period", "n_records", "q[0] AS p50", "q[1] AS p90", "q[2] AS p99")
    )


def find_frequent_names(
    raw_records: DataFrame, inverse_support: int = 500
) -> DataFrame:
    """Return the names that account for at least 1 / ``inverse_support`` of all author mentions.

    A Misra-Gries summary with 2 * ``inverse_support`` counters finds every such name, plus some
    false positives. A second pass counts only these candidates, so the reported counts are exact.
    """
    teams = deduplicate_by_id(
        raw_records.selectExpr("copy_id", f"{distinct_person_names()} AS names"),
        "copy_id",
    )
    mentions = checkpoint(teams).selectExpr("explode(names) AS name")
    (candidates,) = mentions.stat.freqItems(["name"], 0.5 / inverse_support).first()
    group_key = f"IF(name IN ({sql_literals(['', *candidates])}), name, NULL) AS name"
    return (
        mentions.groupBy(F.expr(group_key))
        .agg(F.expr("count(*) AS approx_mentions"))
        # The unpartitioned window is small: one row per candidate, plus one for all other names.
        .selectExpr("*", "sum(approx_mentions) OVER () AS n_mentions")
        .filter(
            f"name IS NOT NULL AND approx_mentions * {inverse_support} >= n_mentions"
        )
    )


def save_uid_filter(citations: DataFrame, table: SnapshotTable) -> None:
    """Publish a Bloom filter of the store's uids."""
    n_blocks = bloom.compute_block_count(citations.count())
    blocks = bloom.build_filter(citations, "uid", n_blocks)
    table.publish(
        table.current(), blocks.schema, [table.write(blocks)], {"n_blocks": n_blocks}
    )


def screen_uids(raw_records: DataFrame, table: SnapshotTable) -> DataFrame:
    """Return each incoming uid's copy count and whether the saved Bloom filter may contain it."""
    incoming_uids = (
        filter_valid_uids(raw_records.selectExpr("uid", "copy_id"))
        .groupBy("uid")
        .agg(F.expr("count(DISTINCT copy_id) AS n_copies"))
    )
    snapshot = table.current()
    return bloom.probe_filter(
        incoming_uids,
        "uid",
        table.read(snapshot),
        snapshot.notes["n_blocks"],
        "maybe_known",
    )


def approx_distinct_ids(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert one sketch per run day, then estimate distinct uids per period from all sketches."""
    sketches = build_daily_uid_sketches(read_table(spark, data_dir, "raw_records"))
    sketch_table = OutputLayout.at(spark, out_dir).table("uid-sketches")
    if sketch_table.current():
        sketches = upsert(sketch_table.read(), checkpoint(sketches), ["ds"])
    return estimate_distinct_uids_by_period(sketch_table.replace(sketches))


def approx_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, p90 and p99 of the lag from acceptance to online publication."""
    return estimate_publication_lag(read_citations(spark, data_dir))


def approx_frequent_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent author names in the raw records without counting every name."""
    return find_frequent_names(read_table(spark, data_dir, "raw_records"))


def approx_known_uid_screen(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Check incoming uids against a Bloom filter of the store to identify definite inserts."""
    table = OutputLayout.at(spark, out_dir).table("uid-filter")
    save_uid_filter(read_citations(spark, data_dir), table)
    return screen_uids(read_table(spark, data_dir, "raw_records"), table)
