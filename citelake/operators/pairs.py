"""Weighted co-occurrence for reports that output one row per pair."""

from __future__ import annotations

from collections.abc import Mapping
from math import isqrt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citelake.operators.joins import salted_join
from citelake.runtime import PARTITIONS_SETTING, write_scratch_table

# Larger groups are split into blocks of about this many members.
BLOCK_MEMBERS = 256
# With uniform tiling, each task gets about this many tiles, which balances task sizes.
_TILES_PER_TASK = 4


def compute_co_occurrences(
    memberships: DataFrame,
    group_col: str,
    member_col: str,
    measures: Mapping[str, str],
    large_groups: bool = False,
) -> DataFrame:
    """Return member pairs ``a`` < ``b`` with measures aggregated over the groups they share.

    ``memberships`` has one row per group and member. ``measures`` maps columns that are constant
    within a group to ``sum``, ``min`` or ``max``.

    Groups with identical members are merged before being exploded, so a member set that occurs a
    million times is exploded only once, and every generated pair appears in the result. A large
    group is split into tiles of two blocks each, which are distributed across tasks.

    Set ``large_groups`` if large groups may produce most pairs. Tiles are then spread across all
    tasks regardless of their size in bytes. If a cost estimate favors it, all groups also use the
    same blocks (uniform tiling), so a given pair always falls in the same tile and is aggregated
    there without a shuffle.
    """
    agg_exprs = [
        F.expr(f"{agg_func}({name}) AS {name}") for name, agg_func in measures.items()
    ]
    memberships = write_scratch_table(memberships, "memberships")
    n_tasks = int(memberships.sparkSession.conf.get(PARTITIONS_SETTING))
    n_common_blocks = isqrt(2 * _TILES_PER_TASK * n_tasks)
    group_sizes = (
        memberships.groupBy(group_col)
        .agg(
            F.expr("count(*) AS n_members"),
            F.expr(
                f"collect_set(pmod(xxhash64({member_col}), {n_common_blocks})) AS common_blocks"
            ),
        )
        .filter("n_members > 1")
    )
    use_uniform_tiling = large_groups and _should_use_tiles(group_sizes)
    if use_uniform_tiling:
        n_blocks = n_common_blocks
        paired_blocks = "common_blocks"
    else:
        n_blocks = f"ceil(n_members / {BLOCK_MEMBERS})"
        paired_blocks = "sequence(0, n_blocks - 1)"
        group_sizes = group_sizes.drop("common_blocks")
    tile_keys = ["tile_no"] if use_uniform_tiling else []
    tiles = (
        salted_join(memberships, group_sizes, [group_col])
        .selectExpr("*", f"{n_blocks} AS n_blocks")
        .selectExpr(
            "*",
            f"pmod(xxhash64({member_col}), n_blocks) AS block",
            f"explode({paired_blocks}) AS partner",
        )
        .groupBy(
            group_col, *measures, F.expr("sort_array(array(block, partner)) AS tile")
        )
        .agg(
            F.expr("bool_and(block = partner) AS within_block"),
            F.expr(
                f"sort_array(collect_list(IF(block <= partner, {member_col}, NULL))) AS lefts"
            ),
            F.expr(
                f"sort_array(collect_list(IF(block > partner, {member_col}, NULL))) AS rights"
            ),
        )
        .selectExpr("*", "int(tile[1] * (tile[1] + 1) DIV 2 + tile[0]) AS tile_no")
        .groupBy(*tile_keys, "within_block", "lefts", "rights")
        .agg(*agg_exprs)
    )
    if use_uniform_tiling:
        tiles = tiles.repartitionById(n_tasks, "tile_no")
    elif large_groups:
        tiles = tiles.repartition(n_tasks)
    return (
        tiles.selectExpr("*", "posexplode(lefts) AS (place, one)")
        .selectExpr(
            *tile_keys,
            "one",
            "explode(IF(within_block, slice(lefts, place + 2, size(lefts)), rights)) AS other",
            *measures,
        )
        .groupBy(
            *tile_keys,
            F.expr("least(one, other) AS a"),
            F.expr("greatest(one, other) AS b"),
        )
        .agg(*agg_exprs)
        .select("a", "b", *measures)
    )


def _should_use_tiles(group_sizes: DataFrame) -> bool:
    """Return whether the pair count exceeds the number of members uniform tiling would shuffle.

    A tile is shuffled three times: to build it, to merge identical tiles, and to repartition it.
    """
    n_pairs = "sum(n_members * (n_members - 1) / 2)"
    n_tile_members = "sum(n_members * size(common_blocks))"
    return bool(group_sizes.selectExpr(f"{n_pairs} > 3 * {n_tile_members}").first()[0])
