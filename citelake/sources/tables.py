"""Read input tables from a data directory and filter them by run date."""

from __future__ import annotations

import json
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from citelake.folders import Folder
from citelake.functions.sql import literal
from citelake.runtime import estimated_bytes
from citelake.schema import TABLE_SCHEMAS

# Spark's default minimum file split size.
_MIN_SPLIT_BYTES = 4 << 20
# Below this size, parsing in a single task is faster than shuffling.
_MIN_REPARTITION_BYTES = 256 << 10


def table_path(data_dir: str, table_name: str) -> str:
    """Return a table's path: a Parquet file, or a directory optionally partitioned by ``ds``."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table from the data directory with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def read_if_present(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table, or return an empty DataFrame with its schema if it does not exist yet."""
    if Folder(spark, table_path(data_dir, table_name)).exists():
        return read_table(spark, data_dir, table_name)
    return create_literal_table(spark, [], TABLE_SCHEMAS[table_name].toDDL())


def read_days(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    start_date: date | None,
    end_date: date | None,
) -> tuple[DataFrame, list[date]]:
    """Return a table's rows within an inclusive run date range, and the run dates found."""
    df = read_table(spark, data_dir, table_name)
    run_dates = list_run_days(df, start_date, end_date)
    return filter_by_days(df, run_dates), run_dates


def read_for_parsing(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table for CPU-heavy processing, repartitioning if needed to use all cores."""
    return ensure_parallelism(read_table(spark, data_dir, table_name))


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition ``df`` across all cores if most would be idle; otherwise return it unchanged.

    Text compresses about 10x, so a table too small to be split can still take seconds to process.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    if _MIN_REPARTITION_BYTES < estimated_bytes(df) < n_cores * _MIN_SPLIT_BYTES / 2:
        return df.repartition(n_cores)
    return df


def create_literal_table(
    spark: SparkSession, rows: list[dict], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame as a literal in the query plan, so it needs no Python worker."""
    json_literal = literal(json.dumps(rows, default=str))
    return spark.sql(
        f"SELECT inline(from_json({json_literal}, 'array<struct<{schema_ddl}>>'))"
    )


def list_run_days(
    df: DataFrame, start_date: date | None = None, end_date: date | None = None
) -> list[date]:
    """Return the sorted distinct ``ds`` values from ``start_date`` to ``end_date``, inclusive."""
    for comparison, bound in ((">=", start_date), ("<=", end_date)):
        df = df.filter(f"ds {comparison} DATE '{bound}'") if bound else df
    return sorted(row.ds for row in df.select("ds").distinct().collect())


def filter_by_days(df: DataFrame, run_dates: Sequence[date]) -> DataFrame:
    """Filter to the given run dates, using predicate pushdown to skip files for other dates."""
    date_literals = ", ".join(f"DATE '{run_date}'" for run_date in run_dates)
    return df.filter(f"ds IN ({date_literals})" if run_dates else "false")
