"""Pre-merge audits of the changes that staged rows would make to the store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citelake.functions.sql import sql_literals
from citelake.layout import OutputLayout
from citelake.operators.dedupe import keep_last
from citelake.operators.joins import prefilter_for_join, salted_join
from citelake.plans.store import read_citations
from citelake.schema import RECORD_FIELDS
from citelake.sources.day_folders import write_and_read_days
from citelake.sources.tables import read_table, list_run_days

_COMPARED_FIELDS = [name for name in RECORD_FIELDS if name != "uid"]
_FIELD_NAMES = f"array({sql_literals(_COMPARED_FIELDS)})"
_CONTENT_STRUCT = f"struct({', '.join(_COMPARED_FIELDS)})"
_CHANGE_TYPES = ("erased", "filled", "altered", "same")

# Change type of each field when record ``new`` replaces ``old``, in schema order.
_FIELD_CHANGE_TYPES = "array({})".format(
    ", ".join(
        f"""CASE WHEN old.{name} <=> new.{name} THEN 'same' WHEN new.{name} IS NULL THEN 'erased'
                 WHEN old.{name} IS NULL THEN 'filled' ELSE 'altered' END"""
        for name in _COMPARED_FIELDS
    )
)


def build_change_feed(staged: DataFrame, stored: DataFrame) -> DataFrame:
    """Classify each staged row as ``insert``, ``update`` or ``same`` and list its changed fields.

    Each row is compared with the previous staged row for its uid, falling back to the stored row.
    Rows whose uid is null or duplicated within their batch have no defined effect and are excluded.
    """
    keyed = staged.filter("uid IS NOT NULL").selectExpr(
        "ds", "uid", f"{_CONTENT_STRUCT} AS new"
    )
    duplicates = keyed.groupBy("ds", "uid").count().filter("count > 1")
    valid = keep_last(keyed, ["ds", "uid"], ["ds"]).join(
        duplicates, ["ds", "uid"], "left_anti"
    )
    existing = prefilter_for_join(stored, staged, ["uid"], staged.count())
    changed_fields = f"filter({_FIELD_NAMES}, (name, i) -> effects[i] <> 'same')"
    return (
        valid.selectExpr(
            "*", "lag(new) OVER (PARTITION BY uid ORDER BY ds) AS staged_before"
        )
        .join(existing.selectExpr("uid", f"{_CONTENT_STRUCT} AS held"), "uid", "left")
        .selectExpr("ds", "uid", "new", "coalesce(staged_before, held) AS old")
        .selectExpr(
            "ds", "uid", f"IF(old IS NULL, NULL, {_FIELD_CHANGE_TYPES}) AS effects"
        )
        .selectExpr("*", f"array_join({changed_fields}, ',') AS changed_fields")
        .selectExpr(
            "ds",
            "uid",
            """CASE WHEN effects IS NULL THEN 'insert' WHEN changed_fields = '' THEN 'same'
                    ELSE 'update' END AS change""",
            "changed_fields",
            "coalesce(array_size(filter(effects, effect -> effect = 'erased')), 0) AS n_nulled",
        )
    )


def count_overwrites(staged: DataFrame, stored: DataFrame) -> DataFrame:
    """Count, per column, the stored values that staged rows would erase, fill, alter or preserve."""
    existing = prefilter_for_join(stored, staged, ["uid"], staged.count())
    incoming = staged.selectExpr("uid", f"{_CONTENT_STRUCT} AS new")
    pattern_counts = (
        salted_join(
            incoming, existing.selectExpr("uid", f"{_CONTENT_STRUCT} AS old"), ["uid"]
        )
        .selectExpr(f"{_FIELD_CHANGE_TYPES} AS effects")
        .groupBy("effects")
        .agg(F.expr("count(*) AS n"))
    )
    zero_count_row = staged.sparkSession.sql(
        f"SELECT array_repeat('same', {len(_COMPARED_FIELDS)}) AS effects, 0L AS n"
    )
    return (
        pattern_counts.unionByName(zero_count_row)
        .selectExpr(
            "n", f"inline(arrays_zip({_FIELD_NAMES}, effects)) AS (column_name, effect)"
        )
        .groupBy("column_name")
        .agg(
            *(
                F.expr(f"sum(IF(effect = '{kind}', n, 0)) AS n_{kind}")
                for kind in _CHANGE_TYPES
            )
        )
    )


def merge_change_feed(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the change feed for the staged rows, partitioned by run day, and return it."""
    staged = read_table(spark, data_dir, "staged_citations")
    change_feed = build_change_feed(staged, read_citations(spark, data_dir))
    output_path = OutputLayout.at(spark, out_dir).folder("change-feed")
    return write_and_read_days(
        change_feed.hint("rebalance"), output_path, list_run_days(staged)
    )


def null_overwrite_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per column, the stored values that staged rows would erase, fill or alter."""
    staged = read_table(spark, data_dir, "staged_citations")
    return count_overwrites(staged, read_citations(spark, data_dir))
