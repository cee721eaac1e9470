"""Compute exact Jaccard similarity within cells (candidate groups), with bounded task size.

Each cell is hash-partitioned into blocks, and documents are first compared within each block. Most
cells fit in one block. In larger cells, the most central document (the *anchor*) is replicated to
every block. Documents connected to the anchor need no further comparison with each other, so a
large cluster of near-duplicates takes linear time. The rest are compared across block pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citelake.llm.pigeonhole import JaccardSimilarity
from citelake.llm.scratch import Workspace
from citelake.llm.shingles import count_shared_shingles

BLOCK_BYTES = 2 << 20
# Minimum size counted per document, which also bounds the number of documents in a block.
_MIN_BYTES = 2 << 10

_LINK_SCHEMA = "cell bigint, a bigint, b bigint, n_common bigint, n_union bigint"


def verify_candidate_pairs(
    members: DataFrame,
    texts: DataFrame,
    similarity: JaccardSimilarity,
    workspace: Workspace,
    spanning: bool,
    block_bytes: int,
) -> DataFrame:
    """Return similar pairs ``a`` < ``b`` among each cell's ``members``, possibly with duplicates.

    With ``spanning``, return a sparse set of edges with the same connected components instead,
    about one per document and block. These edges need not be similar pairs and have null counts.
    """
    doc_sizes = texts.selectExpr(
        "doc_id", f"greatest(octet_length(text), {_MIN_BYTES}) weight"
    )
    members = workspace.store(members.join(doc_sizes, "doc_id"), "cell-members").rows
    n_blocks = F.expr(f"ceil(sum(weight) / {block_bytes}) AS n_blocks")
    anchor = F.expr("max_by(doc_id, cost) AS anchor")
    large_cells = workspace.store(
        members.groupBy("cell").agg(n_blocks, anchor).filter("n_blocks > 1"), "cells"
    )

    def verify_tiles(tiles: DataFrame) -> DataFrame:
        def compute_tile_links(docs: pa.Table) -> pa.Table:
            return _compute_links(docs, similarity, spanning)

        with_texts = tiles.select("cell", "tile", "doc_id", "anchor").join(
            texts, "doc_id"
        )
        links = with_texts.groupBy("cell", "tile").applyInArrow(
            compute_tile_links, _LINK_SCHEMA
        )
        return workspace.store(links, "links").rows

    block_index = "pmod(xxhash64(doc_id), coalesce(n_blocks, 1))"
    tile_expr = f"explode(IF(doc_id = anchor, sequence(0, n_blocks - 1), array({block_index}))) AS tile"
    links = verify_tiles(
        members.join(large_cells.for_join(), "cell", "left").selectExpr("*", tile_expr)
    )
    if not large_cells.n_rows:
        return links

    anchor_links = links.filter(F.lit(spanning)).selectExpr(
        "cell", "a anchor", "b doc_id", "true tied"
    )
    large_cell_members = (
        members.join(large_cells.for_join(), "cell")
        .join(anchor_links.distinct(), ["cell", "anchor", "doc_id"], "left")
        .withColumn("kind", F.expr("struct(cost > 0 AS probes, tied IS NULL AS loose)"))
        .select("cell", "doc_id", "anchor", "weight", "kind")
    )
    large_cell_members = workspace.store(large_cell_members, "large-cell-members").rows
    block_counts = large_cell_members.groupBy("cell", "kind").agg(n_blocks)
    block_counts = block_counts.groupBy("cell").agg(
        F.expr("map_from_entries(collect_list((kind, n_blocks))) kinds")
    )
    return links.union(
        verify_tiles(
            _assign_block_pairs(
                large_cell_members.join(
                    workspace.store(block_counts, "kinds").for_join(), "cell"
                )
            )
        )
    )


def _assign_block_pairs(members: DataFrame) -> DataFrame:
    """Replicate each member to the block pairs (tiles) in which it must be compared.

    A pair needs at least one ``probes`` side and one ``loose`` side (not linked to the anchor).
    """
    return (
        members.selectExpr(
            "*", "struct(kind, pmod(xxhash64(doc_id), kinds[kind]) AS n) AS own"
        )
        .selectExpr("*", "explode(kinds) AS (other, n_others)")
        .filter("(kind.probes OR other.probes) AND (kind.loose OR other.loose)")
        .selectExpr("*", "explode(sequence(0, n_others - 1)) AS n")
        .selectExpr(
            "*", "string(sort_array(array(own, struct(other AS kind, n)))) AS tile"
        )
    )


def _compute_links(
    docs: pa.Table, similarity: JaccardSimilarity, spanning: bool
) -> pa.Table:
    doc_ids = docs["doc_id"].to_numpy()
    sizes, overlaps = count_shared_shingles(
        docs["text"].combine_chunks(), similarity.width
    )
    is_similar = np.array(
        [
            row >= similarity.min_common(size + sizes)
            for size, row in zip(sizes, overlaps)
        ]
    )
    if spanning:
        anchors = np.flatnonzero(doc_ids == docs["anchor"][0].as_py())
        roots = _find_component_roots(is_similar | is_similar.T, anchors)
        non_roots = np.flatnonzero(roots != np.arange(len(roots)))
        null_counts = pa.nulls(len(non_roots), pa.int64())
        links = [
            doc_ids[roots[non_roots]],
            doc_ids[non_roots],
            null_counts,
            null_counts,
        ]
    else:
        left, right = np.nonzero(is_similar)
        n_common = overlaps[left, right].astype(np.int64)
        endpoints = np.sort([doc_ids[left], doc_ids[right]], axis=0)
        links = [*endpoints, n_common, sizes[left] + sizes[right] - n_common]
    cells = np.full(len(links[0]), docs["cell"][0].as_py())
    return pa.table([cells, *links], ["cell", "a", "b", "n_common", "n_union"])


def _find_component_roots(
    adjacency: np.ndarray, preferred_roots: np.ndarray
) -> np.ndarray:
    """Return each node's component root in a small graph, using a preferred root if possible."""
    roots = np.full(len(adjacency), -1)
    for start in (*preferred_roots, *range(len(adjacency))):
        frontier = [start] if roots[start] < 0 else []
        while len(frontier):
            roots[frontier] = start
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    return roots
