"""Distributed row numbering within groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citelake.runtime import checkpoint


def number_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], index_col: str
) -> DataFrame:
    """Add each row's 0-based index in its group as ``index_col`` and group size as ``group_rows``.

    A window would sort a whole group in one task. Instead, range partitioning splits large groups
    across ordered partitions, and a window over the partition sizes gives each partition's offset.
    Keys must not be null, and ``order_by`` must be unique within a group.
    """
    partitioned = checkpoint(
        df.repartitionByRange(*keys, *order_by)
        .sortWithinPartitions(*keys, *order_by)
        .selectExpr(
            "*",
            "spark_partition_id() AS _piece",
            "monotonically_increasing_id() AS _slot",
        )
    )
    partition_by = f"PARTITION BY {', '.join(keys)}" if keys else ""
    offsets = (
        partitioned.groupBy(*keys, "_piece")
        .agg(F.expr("count(*) AS n"), F.expr("min(_slot) AS first_slot"))
        .selectExpr(
            *keys,
            "_piece",
            f"sum(n) OVER ({partition_by} ORDER BY _piece) - n - first_slot AS _shift",
            f"sum(n) OVER ({partition_by}) AS group_rows",
        )
    )
    return partitioned.join(offsets, [*keys, "_piece"]).selectExpr(
        *df.columns, f"_slot + _shift AS {index_col}", "group_rows"
    )
