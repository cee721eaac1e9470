"""Directories partitioned by run day, with per-partition overwrite."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from citelake.folders import Folder
from citelake.functions.sql import literal
from citelake.sources.tables import filter_by_days, list_run_days

# Extract the run day from an input file path like .../2031-03-11.json or
# .../ds=2031-03-11/part-0.json. Other paths yield null.
_DATED_PATH_PATTERN = literal(r"[/=](\d{4}-\d\d-\d\d)[./][^/]*$")
DAY_IN_PATH = (
    f"try_cast(regexp_extract(_metadata.file_path, {_DATED_PATH_PATTERN}) AS DATE)"
)

_MAX_DAYS_PER_TASK = 31
_SMALL_DAY_BYTES = 32 << 20


def list_file_days(
    spark: SparkSession,
    folder: str,
    start_date: date | None = None,
    end_date: date | None = None,
) -> list[date]:
    """List the run days in the file paths under ``folder`` without opening any files."""
    files_df = spark.read.load(folder, "binaryFile", recursiveFileLookup=True)
    return list_run_days(
        files_df.selectExpr(f"{DAY_IN_PATH} AS ds").dropna(), start_date, end_date
    )


def repartition_by_day(
    df: DataFrame, days: Sequence[date], n_bytes: int | None = None
) -> DataFrame:
    """Rebalance by ``ds`` when a partitioned write would otherwise produce small files.

    Each task writes one file per day, so files are small when there are many days or the total
    ``n_bytes`` is low. Adaptive execution still splits large partitions after the rebalance.
    """
    has_small_partitions = (
        n_bytes is not None and len(days) > 1 and n_bytes < len(days) * _SMALL_DAY_BYTES
    )
    return (
        df.hint("rebalance", "ds")
        if has_small_partitions or len(days) > _MAX_DAYS_PER_TASK
        else df
    )


def write_days(
    df: DataFrame,
    folder: str,
    days: Sequence[date],
    file_format: str = "parquet",
    **options: object,
) -> list[date]:
    """Write ``df`` to ``<folder>/ds=<day>``, overwriting only the partitions for ``days``.

    Any of those partitions that already exists but receives no rows is emptied. Returns the days
    that have rows.
    """
    existing_days = list_existing_days(df.sparkSession, folder, days)
    observation = Observation()
    output_df = repartition_by_day(df, days).observe(
        observation, F.expr("collect_set(string(ds)) AS days")
    )
    writer = output_df.write.format(file_format).options(
        partitionOverwriteMode="dynamic", **options
    )
    writer.save(
        folder, mode="overwrite" if existing_days else "append", partitionBy="ds"
    )
    written_days = sorted(map(date.fromisoformat, observation.get["days"]))
    write_empty_partitions(
        df.sparkSession, folder, set(existing_days).difference(written_days)
    )
    return written_days


def list_existing_days(
    spark: SparkSession, folder: str, days: Sequence[date]
) -> list[date]:
    """Return the subset of ``days`` that already have a partition in ``folder``."""
    existing_names = set(Folder(spark, folder).names())
    return [day for day in days if f"ds={day}" in existing_names]


def write_empty_partitions(
    spark: SparkSession, folder: str, days: Iterable[date]
) -> None:
    """Overwrite the partitions for ``days`` with an empty dataset."""
    for day in days:
        # A partitioned write of an empty DataFrame produces no data files, not even empty ones.
        empty_writer = spark.range(0).selectExpr("id", "id AS ds").write
        empty_writer.option("partitionOverwriteMode", "static").parquet(
            f"{folder}/ds={day}", "overwrite", "ds"
        )


def write_and_read_days(df: DataFrame, folder: str, days: Sequence[date]) -> DataFrame:
    """Overwrite the Parquet partitions for ``days`` and read them back."""
    write_days(df, folder, days)
    written_df = df.sparkSession.read.schema(df.schema).parquet(folder)
    return filter_by_days(written_df, days).selectExpr(*df.columns)
