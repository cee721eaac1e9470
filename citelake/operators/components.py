"""Connected components by iterative graph contraction.

Each iteration runs union-find within bounded blocks of edges and assigns every node one label per
block. Labels assigned to the same node belong to the same component, and the edges between them
form the next, much smaller graph. Labels are ranked by a hash that is reseeded in each iteration,
so the iteration count is logarithmic even for long chains (Boegeholz, Brand and Todor, "In-database
connected component analysis", 2020). A high-degree node simply spans many blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from citelake.operators.joins import salted_join, salted_repartition
from citelake.runtime import (
    checkpoint_and_count,
    write_scratch_table,
    register_pickle_by_value,
)

register_pickle_by_value(__name__)

BLOCK_EDGES = 2_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` of the non-null edges (``a``, ``b``) with its component ``label``.

    The label is an arbitrary node of the component. Use a self-loop to include an isolated node.
    """
    node_type = edges.schema["a"].dataType.simpleString()
    label_blocks = partial(_label_blocks, limit=BLOCK_EDGES)
    levels = []
    for seed in count():
        # Sorting keeps a label's edges in one block and makes blocks deterministic on task retry.
        local_labels = edges.sortWithinPartitions("a", "b").mapInArrow(
            label_blocks, f"node {node_type}, local {node_type}"
        )
        label_expr = (
            f"min_by(local, xxhash64({seed}, local)) OVER (PARTITION BY node) AS label"
        )
        labels, n_label_edges = checkpoint_and_count(
            local_labels.selectExpr("*", label_expr), "local <> label"
        )
        levels.append(
            labels.filter("local = label").selectExpr("node", "label").distinct()
        )
        if not n_label_edges:
            break
        label_edges = salted_repartition(labels.filter("local <> label"), ["label"])
        edges = label_edges.selectExpr("label AS a", "local AS b")

    resolved = levels.pop()
    for level in reversed(levels):
        label_mapping = resolved.selectExpr("node AS label", "label AS top")
        relabelled = salted_join(level, label_mapping, ["label"], "left")
        resolved = write_scratch_table(
            relabelled.selectExpr("node", "coalesce(top, label) AS label"), "components"
        )
    return resolved


def _label_blocks(
    batches: Iterator[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    block: list[pa.RecordBatch] = []
    n_edges = 0
    for batch in batches:
        block.append(batch)
        n_edges += batch.num_rows
        if n_edges >= limit:
            yield _label_block(pa.concat_batches(block))
            block, n_edges = [], 0
    if n_edges:
        yield _label_block(pa.concat_batches(block))


def _label_block(edges: pa.RecordBatch) -> pa.RecordBatch:
    """Label each node with the smallest node of its connected component within the block."""
    nodes = pc.unique(pa.concat_arrays([edges["a"], edges["b"]])).sort()
    a, b = (pc.index_in(edges[endpoint], nodes).to_numpy() for endpoint in ("a", "b"))
    parent = np.arange(len(nodes))
    while len(a):
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        unmerged = parent[a] != parent[b]
        a, b = parent[a[unmerged]], parent[b[unmerged]]
    return pa.record_batch({"node": nodes, "local": nodes.take(parent)})
