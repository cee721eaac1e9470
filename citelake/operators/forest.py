"""Roots and depths in a forest defined by parent links."""

from __future__ import annotations

from pyspark.sql import DataFrame

from citelake.operators.joins import salted_join, union_by_name
from citelake.runtime import observe_count, write_scratch_table

# Each pass multiplies a node's resolved path length by this value plus one.
_HOPS_PER_PASS = 2


def find_roots(parents: DataFrame) -> DataFrame:
    """Add ``root`` and ``depth`` to the edges (``node``, ``parent``), which must be acyclic.

    Uses pointer jumping, so the number of passes is logarithmic in the depth. Nodes whose root is
    already resolved are not rewritten.
    """
    pending = write_scratch_table(
        parents.selectExpr(
            "node", "parent", "parent AS root", "1 AS depth", "false AS arrived"
        ),
        "paths",
    )
    resolved: list[DataFrame] = []
    while True:
        ancestors = union_by_name(pending, *resolved).selectExpr(
            "node AS root", "root AS higher", "depth AS steps", "arrived AS at_top"
        )
        for _ in range(_HOPS_PER_PASS):
            pending = salted_join(pending, ancestors, ["root"], "left").selectExpr(
                "node",
                "parent",
                "coalesce(higher, root) AS root",
                "depth + coalesce(steps, 0) AS depth",
                "coalesce(at_top, true) AS arrived",
            )
        observed, get_pending_count = observe_count(pending, "NOT arrived")
        paths = write_scratch_table(observed, "paths")
        resolved.append(paths.filter("arrived"))
        if not get_pending_count():
            return union_by_name(*resolved).drop("arrived")
        pending = paths.filter("NOT arrived")
