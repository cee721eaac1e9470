"""Build the store, point-in-time snapshots and version history from all delivered copies."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citelake.functions.records import IS_DATED
from citelake.functions.text import uid_number
from citelake.layout import OutputLayout
from citelake.operators.cleaning import (
    clean_records,
    clean_and_drop_undated,
    conform_to_schema,
    filter_valid_uids,
)
from citelake.operators.dedupe import (
    deduplicate_by_id,
    fetch_rows_by_id,
    keep_last_copy_per_day,
)
from citelake.operators.joins import broadcast_if_small, salted_join, union_by_name
from citelake.plans.store import STORE_SCHEMA, open_store
from citelake.runtime import checkpoint, checkpoint_and_count, run_concurrently
from citelake.schema import RECORD_FIELDS, REQUIRED_DATES
from citelake.sources.keyed_table import KeyedTable
from citelake.sources.tables import read_table

DEFAULT_SNAPSHOT_TIME = datetime(2031, 2, 11)

# The only columns needed to decide which copy of a record to keep.
_DEDUPE_COLUMNS = ("copy_id", "ds", "uid", *REQUIRED_DATES)
_DAY_WINDOW = "(PARTITION BY uid ORDER BY ds)"


def get_latest_copy_ids(copies: DataFrame) -> DataFrame:
    """Return the final ``copy_id`` for each ``uid``, as if the raw copies were loaded day by day.

    Only each day's last copy is considered. Of those, the latest with the required dates is kept.
    """
    return (
        clean_records(filter_valid_uids(copies.select(*_DEDUPE_COLUMNS)))
        .groupBy("uid", "ds")
        .agg(
            F.expr("max(copy_id) AS last_id"),
            F.expr(f"max_by({IS_DATED}, copy_id) AS dated"),
        )
        .filter("dated")
        .groupBy("uid")
        .agg(F.expr("max_by(last_id, ds) AS copy_id"))
    )


def create_store(copies: DataFrame, layout: OutputLayout) -> KeyedTable:
    """Create the store from all delivered copies, quarantining those without a valid uid."""
    store = open_store(layout)

    def populate_store() -> None:
        latest_ids, n_records = checkpoint_and_count(
            get_latest_copy_ids(copies).drop("uid")
        )
        records = clean_records(
            fetch_rows_by_id(copies, "copy_id", latest_ids, n_records)
        )
        store.replace(
            conform_to_schema(records, STORE_SCHEMA, {"ds": "loaded_ds"}), n_records
        )

    invalid_copies = deduplicate_by_id(
        copies.filter(f"{uid_number('uid')} IS NULL"), "copy_id"
    )
    run_concurrently(
        layout.spark,
        populate_store,
        lambda: layout.table("quarantine/copies").replace(invalid_copies),
    )
    return store


def apply_in_arrival_order(copies: DataFrame) -> DataFrame:
    """Return the store that results from upserting copies in arrival order, rejecting stale ones.

    Copies without the required dates are ignored. A copy is stale if and only if a copy from a
    later run day arrived before it. Each (uid, day) therefore has a cutoff: the earliest arrival
    among its later days. Comparing against that cutoff avoids sorting each record's copies.
    """
    valid_copies = clean_and_drop_undated(
        filter_valid_uids(copies.select(*_DEDUPE_COLUMNS))
    )
    arrivals = checkpoint(valid_copies.select("uid", "ds", "copy_id").distinct())
    later_days_frame = (
        "ORDER BY ds DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    cutoffs = (
        arrivals.groupBy("uid", "ds")
        .agg(F.expr("min(copy_id) AS first_id"))
        .selectExpr(
            "uid",
            "ds",
            f"min(first_id) OVER (PARTITION BY uid {later_days_frame}) AS cutoff",
        )
    )
    upsert_results, n_records = checkpoint_and_count(
        salted_join(arrivals, cutoffs, ["uid", "ds"])
        .selectExpr(
            "uid", "copy_id AS arrival", "coalesce(copy_id > cutoff, false) AS rejected"
        )
        .groupBy("uid")
        .agg(
            F.expr("max(arrival) FILTER (WHERE NOT rejected) AS copy_id"),
            F.expr("count_if(NOT rejected) AS n_applied"),
            F.expr("count_if(rejected) AS n_rejected"),
            F.expr("max_by(rejected, arrival) AS would_regress"),
        )
    )
    return clean_records(
        fetch_rows_by_id(copies, "copy_id", upsert_results.drop("uid"), n_records)
    )


def snapshot_at(copies: DataFrame, citations: DataFrame, moment: datetime) -> DataFrame:
    """Return a point-in-time snapshot of the store, applying copies fetched before ``moment``."""
    fetched_copies = copies.filter(f"fetched_at < TIMESTAMP_NTZ '{moment}'")
    latest_ids, n_records = checkpoint_and_count(get_latest_copy_ids(fetched_copies))
    latest_records = clean_records(
        fetch_rows_by_id(fetched_copies, "copy_id", latest_ids.drop("uid"), n_records)
    )
    upserted_uids = broadcast_if_small(latest_ids.select("uid"), n_records)
    return union_by_name(
        citations.join(upserted_uids, "uid", "left_anti"),
        latest_records.drop("fetched_at").withColumnRenamed("ds", "loaded_ds"),
    )


def build_record_versions(copies: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history: every record version with all fields and its validity range.

    A new version starts when a day's accepted copy differs from the previous one. Copies are
    deduplicated to one per day first, so each window spans only one record's run days.
    """
    content_expr = f"struct({', '.join(RECORD_FIELDS)})"
    return (
        clean_and_drop_undated(keep_last_copy_per_day(copies))
        .selectExpr("uid", "ds", f"{content_expr} AS content")
        .selectExpr(
            "*",
            f"NOT content <=> lag(content) OVER {_DAY_WINDOW} AS starts_version",
            f"row_number() OVER {_DAY_WINDOW} AS day_no",
            "count(*) OVER (PARTITION BY uid) AS all_days",
        )
        .filter("starts_version")
        .selectExpr(
            "content",
            f"row_number() OVER {_DAY_WINDOW} AS version_no",
            "ds AS valid_from",
            f"lead(ds) OVER {_DAY_WINDOW} AS valid_to",
            f"coalesce(lead(day_no) OVER {_DAY_WINDOW}, all_days + 1) - day_no AS n_days",
        )
        .selectExpr("content.*", "version_no", "valid_from", "valid_to", "n_days")
    )


def bootstrap_store(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Create the store from the full history of delivered copies, and return it."""
    copies = read_table(spark, data_dir, "raw_records")
    return create_store(copies, OutputLayout.at(spark, out_dir)).read()


def merge_reject_older(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a store that rejects late replays of older days; return upsert stats per record."""
    store = apply_in_arrival_order(read_table(spark, data_dir, "raw_records"))
    written = OutputLayout.at(spark, out_dir).table("guarded-store").replace(store)
    stats_columns = ("n_applied", "n_rejected", "would_regress")
    return written.select(
        "uid", "copy_id", "ds", "title", "recordstatus", "pubdate", *stats_columns
    )


def store_as_of(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    moment: datetime = DEFAULT_SNAPSHOT_TIME,
) -> DataFrame:
    """Write a snapshot of the store as of ``moment``, and return its main fields."""
    copies = read_table(spark, data_dir, "raw_records")
    snapshot = snapshot_at(copies, read_table(spark, data_dir, "citations"), moment)
    written = OutputLayout.at(spark, out_dir).table("store-as-of").replace(snapshot)
    return written.selectExpr(
        "uid",
        "title",
        "source",
        "recordstatus",
        "pubdate",
        "epubdate",
        "loaded_ds",
        "copy_id",
    )


def record_version_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each distinct record version with its validity range; return the main fields."""
    history = build_record_versions(read_table(spark, data_dir, "raw_records"))
    written = OutputLayout.at(spark, out_dir).table("version-history").replace(history)
    return written.selectExpr(
        "uid",
        "version_no",
        "valid_from",
        "valid_to",
        "n_days",
        "title",
        "recordstatus",
        "pubdate",
    )
