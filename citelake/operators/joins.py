"""Join and union helpers that keep partitions balanced under key skew."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from heapq import nlargest
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citelake.runtime import is_broadcastable, write_scratch_table

# This many rows of one or two short keys make a hash table of roughly 100 MB.
MAX_BROADCAST_ROWS = 2_000_000
# A key with more rows than this is split into salt buckets.
ROWS_PER_SLICE = 1_000
MAX_SALT_BUCKETS = 4096
# Any key outside the 10,000 most frequent accounts for less than 0.01% of the rows.
MAX_HOT_KEYS = 10_000
_MAX_LISTED_KEYS = 200_000
_MAX_GAPS = 31


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def broadcast_if_small(narrow_df: DataFrame, n_rows: int | None) -> DataFrame:
    """Add a broadcast hint if the upper bound ``n_rows`` is within the broadcast threshold."""
    is_small = n_rows is not None and n_rows <= MAX_BROADCAST_ROWS
    return F.broadcast(narrow_df) if is_small else narrow_df


def prefilter_for_join(
    table: DataFrame, batch: DataFrame, keys: Sequence[str], n_rows: int
) -> DataFrame:
    """Prefilter a large ``table`` for a join with a ``batch`` of at most ``n_rows`` rows.

    For a small batch, a broadcast semi join filters the scan so only matching rows are shuffled.
    For a large batch that would require an extra shuffle, so the table is returned unfiltered.
    """
    if n_rows > MAX_BROADCAST_ROWS:
        return table
    return table.join(F.broadcast(batch.select(*keys)), list(keys), "left_semi")


def build_key_range_filter(batch: DataFrame, key: str, n_rows: int) -> str:
    """Build a range predicate covering every integer ``key`` in a batch of ``n_rows`` rows.

    Unlike a join, it is pushed down to the scan, which skips most of a table clustered by key. A
    small batch is covered by a few ranges that exclude its widest gaps, a large one by one range.
    """
    if n_rows > _MAX_LISTED_KEYS:
        ranges = [batch.agg(F.min(key), F.max(key)).first()]
    else:
        keys = sorted(set(batch.select(key).dropna().toArrow()[key].to_pylist()))
        splits = sorted(
            nlargest(_MAX_GAPS, range(1, len(keys)), lambda i: keys[i] - keys[i - 1])
        )
        ranges = [
            (keys[a], keys[b - 1]) for a, b in pairwise([0, *splits, len(keys)]) if keys
        ]
    predicates = (
        f"({key} >= {low}L AND {key} <= {high}L)"
        for low, high in ranges
        if low is not None
    )
    return " OR ".join(predicates) or "false"


def salted_join(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    costly: bool = False,
) -> DataFrame:
    """Run an inner or left ``rows.join(other, keys, how)``, salting any hot keys in ``rows``.

    Adaptive query execution splits a skewed join only if both sides come directly from a shuffle
    and no downstream operator needs their partitioning. This function counts the hot keys, spreads
    their rows across salt buckets, and replicates only their rows of ``other`` per bucket. That
    scans ``rows`` twice; set ``costly`` to materialize it first if it is expensive to recompute.
    """
    keys = list(keys)
    if is_broadcastable(other) or is_broadcastable(rows):
        return rows.join(other, keys, how)

    rows = write_scratch_table(rows, "join-input") if costly else rows
    hot_keys = _find_hot_keys(rows, keys)
    replicated = other.join(hot_keys, keys, "left").selectExpr(
        *other.columns, "explode(sequence(0L, coalesce(_slices, 1) - 1)) AS _slice"
    )
    return (
        _add_salt(rows, hot_keys, keys)
        .join(replicated, [*keys, "_slice"], how)
        .drop("_slice")
    )


def salted_repartition(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by ``keys``, spreading each hot key across several salt buckets."""
    return (
        _add_salt(rows, _find_hot_keys(rows, keys), keys)
        .repartition(*keys, "_slice")
        .drop("_slice")
    )


def _find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    return F.broadcast(
        rows.groupBy(*keys)
        .agg(F.expr("count(*) AS _rows"))
        .filter(f"_rows > {ROWS_PER_SLICE}")
        .orderBy(F.desc("_rows"), *keys)
        .limit(MAX_HOT_KEYS)
        .selectExpr(
            *keys,
            f"least(ceil(_rows / {ROWS_PER_SLICE}), {MAX_SALT_BUCKETS}) AS _slices",
        )
    )


def _add_salt(rows: DataFrame, hot_keys: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the salt column ``_slice``, using a hash so that task retries are deterministic."""
    row_hash = f"xxhash64(spark_partition_id(), {', '.join(rows.columns)})"
    has_null_key = " OR ".join(f"{key} IS NULL" for key in keys)
    return rows.join(hot_keys, list(keys), "left").selectExpr(
        *rows.columns,
        f"IF({has_null_key}, {row_hash}, pmod({row_hash}, coalesce(_slices, 1))) AS _slice",
    )
