"""PageRank with a fixed number of iterations.

Each iteration gives every node the same base score and propagates scores along the edges. By
linearity, the final score is the sum over k of the base score from k iterations earlier times the
damped weight of the length-k walks ending at the node. Walk weights need no global aggregate
between steps, and few nodes in a citation graph end a long walk, so each step processes less data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from citelake.operators.joins import union_by_name
from citelake.runtime import checkpoint, checkpoint_and_count, choose_partition_count

_BYTES_PER_LINK = 32


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Return each ``node`` with its ``score`` and ``in_degree``. Scores start uniform and sum to 1.

    ``edges`` holds distinct (``source``, ``target``) pairs of nodes. The score of dangling nodes is
    redistributed to all nodes. Highly cited targets are partially aggregated before each shuffle.
    """
    weighted_edges, n_edges = checkpoint_and_count(
        edges.selectExpr(
            "*", f"{damping}D / count(*) OVER (PARTITION BY source) AS share"
        )
    )
    n_partitions = choose_partition_count(
        weighted_edges.sparkSession, n_edges * _BYTES_PER_LINK
    )
    walks, totals = _compute_walk_weights(
        weighted_edges.repartition(n_partitions, "source"), iterations
    )
    base_scores = _compute_base_scores(max(nodes.count(), 1), totals, iterations)
    contributions = [nodes.selectExpr("node", f"{base_scores[-1]}D AS score")]
    contributions += [
        walk.selectExpr("node", f"weight * {base_scores[-1 - length]}D AS score")
        for length, walk in enumerate(walks, start=1)
    ]
    contributions.append(weighted_edges.selectExpr("target AS node", "1 AS incoming"))
    return (
        union_by_name(*contributions)
        .groupBy("node")
        .agg(F.expr("sum(score) AS score"), F.expr("count(incoming) AS in_degree"))
    )


def _compute_walk_weights(
    edges: DataFrame, max_length: int
) -> tuple[list[DataFrame], list[float]]:
    """Return the walk weights per end node and their total, for each walk length from 1."""
    edges_by_source = edges.sortWithinPartitions("source").persist()
    walks: list[DataFrame] = []
    totals: list[float] = []
    contributions = edges_by_source.selectExpr("target", "share AS amount")
    try:
        for _ in range(max_length):
            observation = Observation()
            weights = contributions.groupBy(F.expr("target AS node")).agg(
                F.expr("sum(amount) AS weight")
            )
            walk = checkpoint(
                weights.observe(observation, F.expr("sum(weight) AS total"))
            )
            if (total := observation.get["total"]) is None:
                break
            walks.append(walk)
            totals.append(total)
            contributions = edges_by_source.join(
                walk, F.expr("source = node")
            ).selectExpr("target", "share * weight AS amount")
    finally:
        edges_by_source.unpersist()
    return walks, totals


def _compute_base_scores(
    n_nodes: int, totals: list[float], iterations: int
) -> list[float]:
    """Return each iteration's base score: an equal share of the mass not propagated by edges."""
    base_scores: list[float] = []
    for _ in range(iterations + 1):
        propagated = sum(
            base * total for base, total in zip(reversed(base_scores), totals)
        )
        base_scores.append((1 - propagated) / n_nodes)
    return base_scores
