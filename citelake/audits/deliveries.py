"""Audits of record delivery frequency and changes between deliveries.

Records are deduplicated per day first, so each uid window partition has at most one row per run day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citelake.functions.records import content_digest
from citelake.operators.cleaning import clean_records, filter_valid_uids
from citelake.operators.dedupe import keep_last, keep_last_copy_per_day
from citelake.sources.tables import read_for_parsing, read_table

_UID_WINDOW = "(PARTITION BY uid ORDER BY ds)"


def count_deliveries(records: DataFrame) -> DataFrame:
    """Count the rows, copies, delivery days and maximum daily copies for each valid uid."""
    return (
        filter_valid_uids(records.selectExpr("uid", "ds", "copy_id"))
        .groupBy("uid", "ds")
        .agg(
            F.expr("count(*) AS day_rows"),
            F.expr("count(DISTINCT copy_id) AS day_copies"),
        )
        .groupBy("uid")
        .agg(
            F.expr("sum(day_rows) AS n_rows"),
            F.expr("sum(day_copies) AS n_copies"),
            F.expr("count(*) AS n_days"),
            F.expr("max(day_copies) AS max_day_copies"),
            F.expr("min(ds) AS first_ds"),
            F.expr("max(ds) AS last_ds"),
        )
    )


def count_redeliveries(records: DataFrame) -> DataFrame:
    """Count, per run day, records that are new, unchanged or changed since their previous delivery.

    Each copy's content is hashed before any shuffle.
    """
    digests = clean_records(filter_valid_uids(records)).selectExpr(
        "ds", "uid", "copy_id", f"{content_digest()} AS digest"
    )
    return (
        keep_last(digests, ["ds", "uid"], ["copy_id"])
        .selectExpr(
            "ds",
            f"digest = lag(digest) OVER {_UID_WINDOW} AS same",
            f"datediff(ds, lag(ds) OVER {_UID_WINDOW}) AS days_since",
        )
        .groupBy("ds")
        .agg(
            F.expr("count(*) AS n_records"),
            F.expr("count_if(same IS NULL) AS n_first"),
            F.expr("count_if(same) AS n_same"),
            F.expr("count_if(NOT same) AS n_changed"),
            F.expr("count_if(days_since = 1) AS n_overlap"),
        )
    )


def count_distinct_uids_over_time(records: DataFrame) -> DataFrame:
    """Compute exact daily, rolling three-day and cumulative distinct uid counts per run day.

    Each occurrence counts toward its own day and the next two, stopping at the uid's next
    occurrence. A uid therefore counts at most once per day, so sums can replace distinct counts.
    """
    return (
        filter_valid_uids(records.selectExpr("uid", "ds"))
        .groupBy("uid")
        .agg(F.expr("sort_array(collect_set(ds)) AS days"))  # One element per run day
        .selectExpr(
            """inline(transform(days, (day, i) -> named_struct('seen', day, 'is_new', i = 0,
                'span', least(3, datediff(get(days, i + 1), day)))))"""
        )
        .selectExpr("*", "explode(sequence(0, span - 1)) AS age")
        .groupBy(F.expr("date_add(seen, age) AS ds"))
        .agg(
            F.expr("count_if(age = 0) AS day_uids"),
            F.expr("count(*) AS three_day_uids"),
            F.expr("count_if(age = 0 AND is_new) AS new_uids"),
        )
        .filter("day_uids > 0")
        # The unpartitioned running total only processes one row per run day.
        .selectExpr(
            "ds",
            "day_uids",
            "three_day_uids",
            "sum(new_uids) OVER (ORDER BY ds) AS total_uids",
            "new_uids",
        )
    )


def count_status_transitions(records: DataFrame) -> DataFrame:
    """Count transitions between processing statuses, with the mean and maximum days elapsed."""
    projected = records.selectExpr("copy_id", "ds", "uid", "recordstatus")
    return (
        clean_records(keep_last_copy_per_day(projected))
        .filter("recordstatus IS NOT NULL")
        .selectExpr(
            "uid",
            "ds",
            f"lag(recordstatus) OVER {_UID_WINDOW} AS from_status",
            "recordstatus AS to_status",
        )
        .filter("NOT from_status <=> to_status")
        .selectExpr("*", f"datediff(ds, lag(ds) OVER {_UID_WINDOW}) AS days")
        .filter("days IS NOT NULL")
        .groupBy("from_status", "to_status")
        .agg(
            F.expr("count(*) AS n_transitions"),
            F.expr("count(DISTINCT uid) AS n_records"),
            F.expr("avg(days) AS mean_days"),
            F.expr("max(days) AS max_days"),
        )
    )


def uid_multiplicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each record was delivered, in total and within a single day."""
    return count_deliveries(read_table(spark, data_dir, "raw_records"))


def redelivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the new, changed and unchanged records in each day's delivery."""
    return count_redeliveries(read_for_parsing(spark, data_dir, "raw_records"))


def rolling_distinct_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily, rolling three-day and cumulative distinct record counts."""
    return count_distinct_uids_over_time(read_table(spark, data_dir, "raw_records"))


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the frequency and duration of transitions between processing statuses."""
    return count_status_transitions(read_table(spark, data_dir, "raw_records"))
