"""Audits and previews of the daily CSV files."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citelake.functions.list_literals import parse_list_literal
from citelake.functions.sql import count_true
from citelake.functions.text import without_missing_mark
from citelake.operators.cleaning import clean_records
from citelake.operators.dedupe import top_n_per_group
from citelake.schema import LIST_TYPES
from citelake.sources.daily_csv import (
    IS_WELL_FORMED,
    read_csv_text,
    split_lines,
    parse_well_formed_lines,
)
from citelake.sources.day_folders import list_file_days
from citelake.sources.tables import (
    filter_by_days,
    read_for_parsing,
    read_table,
    list_run_days,
)


def count_distinct_uids(records: DataFrame, days: Sequence[date]) -> DataFrame:
    """Return one row with the row count and distinct valid uid count across the given run days."""
    first_ds, last_ds = (
        f"DATE '{agg(days)}'" if days else "date(NULL)" for agg in (min, max)
    )
    return clean_records(filter_by_days(records, days).selectExpr("uid")).selectExpr(
        f"{first_ds} AS first_ds",
        f"{last_ds} AS last_ds",
        "count(*) AS n_lines",
        "count(DISTINCT uid) AS distinct_uids",
    )


def parse_list_columns(lines: DataFrame) -> DataFrame:
    """Parse the nine list columns of each well-formed line into typed arrays.

    Malformed lists become null and are counted in ``n_broken``.
    """
    cleaned = clean_records(parse_well_formed_lines(lines, ["uid", *LIST_TYPES]))
    parsed = cleaned.selectExpr(
        "line_id",
        "uid",
        *(
            f"{parse_list_literal(name, dtype)} AS {name}"
            for name, dtype in LIST_TYPES.items()
        ),
        count_true(f"{without_missing_mark(name)} IS NOT NULL" for name in LIST_TYPES)
        + " AS n_given",
    )
    n_parsed = count_true(f"{name} IS NOT NULL" for name in LIST_TYPES)
    return parsed.selectExpr("* EXCEPT (n_given)", f"n_given - {n_parsed} AS n_broken")


def preview_rows(lines: DataFrame, limit: int = 5) -> DataFrame:
    """Return each day's first ``limit`` well-formed lines, with its well-formed line count.

    Only the returned lines are parsed.
    """
    well_formed = lines.filter(IS_WELL_FORMED)
    daily_counts = well_formed.groupBy("ds").agg(F.expr("count(*) AS day_rows"))
    preview_columns = ("uid", "pubdate", "source", "title")
    first_lines = top_n_per_group(well_formed, ["ds"], ["line_id"], limit, "place")
    return (
        clean_records(split_lines(first_lines, preview_columns))
        .join(daily_counts, "ds")
        .selectExpr(
            "ds", "place - 1 AS row_no", "line_id", *preview_columns, "day_rows"
        )
    )


def distinct_ids_three_days(
    spark: SparkSession,
    data_dir: str,
    days: Sequence[date] | None = None,
    csv_dir: str | None = None,
) -> DataFrame:
    """Count distinct records in the CSV files for the given run days (default: the latest three).

    Reads the daily files in ``csv_dir`` if provided, otherwise the ``csv_lines`` table.
    """
    if csv_dir:
        days = days or list_file_days(spark, csv_dir)[-3:]
        return count_distinct_uids(read_csv_text(spark, csv_dir), days)
    lines = read_table(spark, data_dir, "csv_lines")
    return count_distinct_uids(
        parse_well_formed_lines(lines, ["uid"]), days or list_run_days(lines)[-3:]
    )


def parse_list_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deserialize the list columns of the daily CSV files into typed nested arrays."""
    return parse_list_columns(read_for_parsing(spark, data_dir, "csv_lines"))


def preview_daily_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five records and the row count of each daily CSV file."""
    return preview_rows(read_table(spark, data_dir, "csv_lines"))
