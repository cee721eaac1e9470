"""Deduplication and top-N selection by explicit ordering, independent of row order in files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from citelake.operators.cleaning import filter_valid_uids
from citelake.operators.joins import broadcast_if_small, prefilter_for_join
from citelake.runtime import checkpoint_and_count


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with a 1-based row number in ``rank_col``.

    For limits up to 1,000, Spark also applies the limit before the shuffle (``WindowGroupLimit``),
    so even a huge group shuffles at most ``limit`` rows from each input partition.
    """
    window = f"PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order_by)}"
    ranked = df.selectExpr("*", f"row_number() OVER ({window}) AS {rank_col}")
    return ranked.filter(f"{rank_col} <= {limit}")


def keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row of each group by ``order_by``. Null keys form their own group."""
    return top_n_per_group(df, keys, order_by, 1, "_place").drop("_place")


def keep_last(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the row of each group with the highest ``order_cols``; nulls rank lowest."""
    return keep_first(df, keys, [f"{column} DESC" for column in order_cols])


def deduplicate_by_id(df: DataFrame, id_col: str) -> DataFrame:
    """Return one row per id, assuming that rows with the same id are identical."""
    return keep_first(df, [id_col], [id_col])


def deduplicate_wide_rows(df: DataFrame, id_col: str) -> DataFrame:
    """Apply ``deduplicate_by_id`` to wide rows, shuffling only the rows with duplicate ids."""
    duplicate_ids, n_duplicate_ids = checkpoint_and_count(
        df.groupBy(id_col).count().filter("count > 1")
    )
    if not n_duplicate_ids:
        return df
    duplicate_ids = broadcast_if_small(duplicate_ids.select(id_col), n_duplicate_ids)
    deduplicated = deduplicate_by_id(
        df.join(duplicate_ids, id_col, "left_semi"), id_col
    )
    return df.join(duplicate_ids, id_col, "left_anti").union(deduplicated)


def fetch_rows_by_id(
    df: DataFrame, id_col: str, selected: DataFrame, n_selected: int
) -> DataFrame:
    """Return one row for each id in ``selected``, joined with the other columns of ``selected``.

    Selecting on a narrow projection and then joining back shuffles the full records only once, by
    an evenly distributed id, rather than at every selection step.
    """
    candidates = prefilter_for_join(df, selected, [id_col], n_selected)
    return deduplicate_by_id(candidates, id_col).join(selected, id_col)


def keep_last_copy_per_day(copies: DataFrame) -> DataFrame:
    """Return the latest raw copy for each run day and numeric uid.

    This leaves at most one row per record and day, so windows over a record's days stay small
    regardless of how often it was delivered.
    """
    return keep_last(filter_valid_uids(copies), ["ds", "uid"], ["copy_id"])
