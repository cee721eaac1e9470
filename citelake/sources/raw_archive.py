"""Archive of unmodified response bodies, stored as JSON string arrays and partitioned by day."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citelake.folders import Folder
from citelake.functions.sql import literal
from citelake.operators.joins import broadcast_if_small
from citelake.runtime import checkpoint_and_count
from citelake.sources.day_folders import (
    DAY_IN_PATH,
    list_existing_days,
    write_empty_partitions,
)
from citelake.sources.tables import filter_by_days

# Target file size. JSON arrays are not splittable, so large days are written as multiple files.
BYTES_PER_FILE = 16 << 20
# Cumulative sizes are computed per id range of this width, so a large day cannot overload one task.
_IDS_PER_RANGE = 1 << 22

# File names encode the first response id (offset to unsigned and zero-padded) and the body count.
_FILE_NAME = f"""concat('ds=', ds, '/part-', lpad(items[0].response_id + {1 << 63}BD, 20, '0'),
    '-of', size(items), '.json')"""
_COUNT_IN_NAME = (
    f"""try_cast(regexp_extract(file, {literal(r"-of(\d+)\.json$")}) AS bigint)"""
)


def build_archive_files(responses_df: DataFrame) -> DataFrame:
    """Return the ``name`` and ``content`` of each archive file.

    Sorted by name, a day's files contain its bodies in ascending ``response_id`` order. Duplicate
    rows and null bodies are dropped. Files are assigned using only body sizes, so the bodies
    themselves are shuffled just once.
    """
    bodies_df = responses_df.filter("body IS NOT NULL").select(
        "ds", "response_id", "body"
    )
    id_range = f"floor(response_id / {_IDS_PER_RANGE})"
    byte_offset = f"sum(n_bytes) OVER (PARTITION BY ds, {id_range} ORDER BY response_id) - n_bytes"
    file_assignments_df = (
        bodies_df.selectExpr(
            "ds", "response_id", """octet_length(body) + length('"",') AS n_bytes"""
        )
        .distinct()
        .selectExpr(
            "response_id", f"({id_range}, ({byte_offset}) DIV {BYTES_PER_FILE}) AS file"
        )
    )
    return (
        bodies_df.join(
            broadcast_if_small(*checkpoint_and_count(file_assignments_df)),
            "response_id",
        )
        .repartition("ds", "file")
        .groupBy("ds", "file")
        .agg(F.expr("sort_array(collect_set(struct(response_id, body))) AS items"))
        .selectExpr(f"{_FILE_NAME} AS name", "to_json(items.body) AS content")
    )


def write_archive(responses_df: DataFrame, folder: str, days: Sequence[date]) -> None:
    """Write ``build_archive_files`` output to ``<folder>/ds=<day>``, overwriting ``days``."""
    spark = responses_df.sparkSession
    existing_days = list_existing_days(spark, folder, days)
    files_df = build_archive_files(responses_df)
    Folder(spark, folder).write_files(
        files_df, make_room=lambda: write_empty_partitions(spark, folder, existing_days)
    )


def read_archive(spark: SparkSession, folder: str, days: Sequence[date]) -> DataFrame:
    """Read the bodies for ``days``, with ``ds`` and a zero-based ``item_no`` within each day.

    Each day is either a partition written by ``write_archive`` or one file like 2031-03-11.json.
    A file is read twice only if its name does not include the body count.
    """
    metadata_exprs = (f"{DAY_IN_PATH} AS ds", "_metadata.file_name AS file")
    binary_df = spark.read.load(folder, "binaryFile", recursiveFileLookup=True)
    files_df = filter_by_days(
        binary_df.selectExpr(*metadata_exprs, "string(content) AS text"), days
    )
    known_counts_df = files_df.selectExpr(
        "ds", "file", f"{_COUNT_IN_NAME} AS n"
    ).dropna()
    uncounted_df = files_df.filter(f"{_COUNT_IN_NAME} IS NULL")
    offsets_df = known_counts_df.union(
        uncounted_df.selectExpr("ds", "file", "json_array_length(text)")
    ).selectExpr(
        "ds", "file", "sum(n) OVER (PARTITION BY ds ORDER BY file) - n AS first_item"
    )
    bodies_expr = "from_json(text, 'array<string>', map('mode', 'FAILFAST'))"
    return (
        files_df.join(
            broadcast_if_small(*checkpoint_and_count(offsets_df)), ["ds", "file"]
        )
        .selectExpr("ds", "first_item", f"posexplode({bodies_expr}) AS (place, body)")
        .selectExpr("ds", "first_item + place AS item_no", "body")
    )
