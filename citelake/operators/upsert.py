"""Upserts by key, and the ledger for merging daily batches in date order."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citelake.functions.sql import sql_literals
from citelake.operators.joins import (
    broadcast_if_small,
    prefilter_for_join,
    union_by_name,
)
from citelake.operators.quality import evaluate_batch_checks


def upsert(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    source_rows: int | None = None,
) -> DataFrame:
    """Return ``target`` with new source rows inserted and matching rows fully replaced.

    Nulls overwrite values and nothing is deleted. Source keys must be unique and non-null.
    ``source_rows`` is an upper bound on the source row count; a small bound avoids shuffling the
    target.
    """
    source_keys = broadcast_if_small(source.select(*keys), source_rows)
    unchanged = target.join(source_keys, list(keys), "left_anti")
    return unchanged.unionByName(source).selectExpr(*target.columns)


def drop_stale_rows(
    source: DataFrame,
    target: DataFrame,
    keys: Sequence[str],
    stale_condition: str,
    source_rows: int,
) -> DataFrame:
    """Drop source rows that are stale relative to the target row with the same key.

    ``stale_condition`` is a SQL predicate over the aliases ``new`` (source) and ``old`` (target).
    """
    existing = prefilter_for_join(target, source, keys, source_rows)
    keys_match = " AND ".join(f"new.{key} = old.{key}" for key in keys)
    join_condition = F.expr(f"{keys_match} AND ({stale_condition})")
    return source.alias("new").join(existing.alias("old"), join_condition, "left_anti")


def build_merge_ledger(
    staged: DataFrame, stored: DataFrame, days: Sequence[date] = ()
) -> DataFrame:
    """Compute the outcome of merging the staged batches in date order, one row per ``ds``.

    ``status`` is ``failed`` for the first batch that fails its checks, ``blocked`` for all later
    ones, and ``merged`` otherwise. ``days`` lists run days to include even if nothing is staged.

    No merge is executed: a uid missing from the store counts as inserted on the first day it
    appears, so one lookup of the staged uids covers any number of days.
    """
    first_seen = staged.groupBy("uid").agg(F.expr("min(ds) AS ds"))
    existing_uids = stored.select("uid").join(first_seen, "uid", "left_semi")
    days_expr = f"CAST(array({sql_literals(map(str, days))}) AS array<date>)"
    # Only a few rows per run day. The store's initial row count has a null ds, which sorts first.
    metrics = union_by_name(
        evaluate_batch_checks(staged).select("ds", "batch_rows", "failed_checks"),
        first_seen.join(existing_uids, "uid", "left_anti")
        .groupBy("ds")
        .agg(F.expr("count(*) AS n_new")),
        stored.selectExpr("count(*) AS n_new"),
        staged.sparkSession.sql(f"SELECT explode({days_expr}) AS ds"),
    )
    preceding_days = "ORDER BY ds ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    return (
        metrics.repartition(1)
        .groupBy("ds")
        .agg(
            F.expr("coalesce(sum(batch_rows), 0) AS batch_rows"),
            F.expr("coalesce(sum(n_new), 0) AS n_new"),
            F.expr("coalesce(max(failed_checks), array()) AS failed_checks"),
        )
        .selectExpr(
            "*",
            f"""CASE WHEN max(size(failed_checks)) OVER ({preceding_days}) > 0 THEN 'blocked'
                     WHEN size(failed_checks) > 0 THEN 'failed' ELSE 'merged' END AS status""",
        )
        .selectExpr("*", "IF(status = 'merged', n_new, 0) AS inserted")
        .selectExpr("*", "sum(inserted) OVER (ORDER BY ds) AS rows_after")
        .filter("ds IS NOT NULL")
        .selectExpr(
            "ds",
            "status",
            "batch_rows",
            "rows_after - inserted AS rows_before",
            "inserted",
            "IF(status = 'merged', batch_rows - inserted, 0) AS updated",
            "rows_after",
            "failed_checks",
        )
    )
