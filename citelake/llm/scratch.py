"""Materialize intermediate tables in shared storage to truncate lineage and measure their size."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from citelake.folders import Folder
from citelake.runtime import settings, get_shared_dir

MAX_BROADCAST_BYTES = 32 << 20

# Upstream shuffle files are no longer needed once a table is written.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


@dataclass(frozen=True)
class MaterializedTable:
    """A materialized table with its row count and estimated in-memory size in bytes."""

    rows: DataFrame
    n_rows: int
    n_bytes: int
    path: str

    def for_join(self) -> DataFrame:
        """Return the rows hinted for the right side of a join: broadcast if small, else sort-merge.

        Without a hint, Spark would use the file size, which may be a thousand times smaller than
        the in-memory size. The rows are read directly from the files, so adaptive query execution
        can split a skewed key on the left side.
        """
        return self.rows.hint(
            "broadcast" if self.n_bytes <= MAX_BROADCAST_BYTES else "merge"
        )


def store(rows: DataFrame, purpose: str) -> MaterializedTable:
    """Write ``rows`` to a temporary table that lasts until the application ends."""
    spark = rows.sparkSession
    path = Folder(spark, get_shared_dir(spark)).temporary_path(purpose)
    row_bytes = sum(
        (_estimate_size_bytes(F.col(f"`{f.name}`"), f.dataType) for f in rows.schema),
        F.lit(8),
    )
    observation = Observation()
    observed_df = rows.observe(
        observation, F.count("*").alias("n_rows"), F.sum(row_bytes).alias("n_bytes")
    )
    with settings(spark, _SHUFFLE_CLEANUP_CONF):
        observed_df.write.parquet(path, mode="append", compression="zstd")
    metrics = observation.get
    materialized_df = spark.read.schema(rows.schema).parquet(path)
    return MaterializedTable(
        materialized_df, metrics["n_rows"], metrics["n_bytes"] or 0, path
    )


class Workspace:
    """Context manager for the temporary tables of one operator step. Deletes them on exit."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._made: list[MaterializedTable] = []

    def __enter__(self) -> Workspace:
        return self

    def __exit__(self, *_: object) -> None:
        for table in self._made:
            Folder(self._spark, table.path).remove_temporary()

    def store(self, rows: DataFrame, purpose: str) -> MaterializedTable:
        """Write ``rows`` to a temporary table that is deleted when the workspace exits."""
        self._made.append(store(rows, purpose))
        return self._made[-1]


def _estimate_size_bytes(value: Column, kind: DataType) -> Column:
    """Estimate a value's size in bytes in Spark's row format, ignoring alignment."""
    if isinstance(kind, StructType):
        return sum(
            (_estimate_size_bytes(value[field.name], field.dataType) for field in kind),
            F.lit(16),
        )
    if isinstance(kind, (StringType, BinaryType)):
        return F.coalesce(F.octet_length(value), F.lit(0)).cast("bigint") + 8
    if not isinstance(kind, ArrayType):
        return F.lit(8)
    if isinstance(kind.elementType, (StructType, StringType, BinaryType, ArrayType)):
        zero = F.lit(0).cast("bigint")
        element_bytes = F.aggregate(
            value, zero, lambda acc, x: acc + _estimate_size_bytes(x, kind.elementType)
        )
    else:
        element_bytes = F.array_size(value).cast("bigint") * 8
    return F.coalesce(element_bytes, F.lit(0)) + 24
