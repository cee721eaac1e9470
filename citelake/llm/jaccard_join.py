"""Exact self-join of documents on the Jaccard similarity of their word shingles.

``pigeonhole`` generates candidates with no false negatives, and ``verification`` compares their
words. Documents with identical shingle sets are represented by the one with the smallest id, so
duplicates are never compared.

For all functions in this module: null and empty texts have no shingles and match nothing, and long
texts are never truncated. The threshold is inclusive. Null and duplicate ids are handled by
``deduplicate_by_key``. Other columns are ignored, and empty input produces no rows.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citelake.llm.corpus import deduplicate_by_key, read_corpus
from citelake.llm.pigeonhole import (
    JaccardSimilarity,
    build_candidate_cells,
    filter_candidate_documents,
    segment_documents,
)
from citelake.llm.scratch import MaterializedTable, Workspace, store
from citelake.llm.verification import BLOCK_BYTES, verify_candidate_pairs
from citelake.operators.components import connected_components

_SET_HASH_COLUMNS = ["set_a", "set_b"]


def find_similar_pairs(
    docs_df: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    block_bytes: int = BLOCK_BYTES,
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets, and each document's representative.

    The first DataFrame has ``a`` < ``b``, ``n_common`` and ``n_union``. The second has every
    ``doc_id`` with its ``n_shingles`` and ``representative``, the smallest id with the same set.
    """
    with Workspace(docs_df.sparkSession) as workspace:
        result = _run_similarity_join(
            deduplicate_by_key(docs_df),
            JaccardSimilarity(width, threshold),
            workspace,
            False,
            block_bytes,
        )
        pairs_df = store(result.links.drop("cell").distinct(), "similar-pairs").rows
        return pairs_df, _map_sets_to_documents(
            result.sets, result.representatives, "representative"
        )


def cluster_by_similarity(
    docs_df: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Cluster documents, returning ``doc_id``, ``n_shingles`` and ``component_id`` for each.

    ``component_id`` is the smallest id in the document's connected component of the similarity
    graph. The full set of similar pairs is never materialized.
    """
    with Workspace(docs_df.sparkSession) as workspace:
        result = _run_similarity_join(
            deduplicate_by_key(docs_df),
            JaccardSimilarity(width, threshold),
            workspace,
            True,
            block_bytes,
        )
        labels_df = connected_components(result.links.select("a", "b"))
        min_ids = workspace.store(
            labels_df.groupBy("label").agg(F.expr("min(node) smallest")), "labels"
        )
        clusters_df = (
            result.representatives.rows.withColumnRenamed("representative", "node")
            .join(labels_df.join(min_ids.for_join(), "label"), "node", "left")
            .selectExpr(*_SET_HASH_COLUMNS, "coalesce(smallest, node) AS component_id")
        )
        return _map_sets_to_documents(
            result.sets, workspace.store(clusters_df, "set-classes"), "component_id"
        )


def keep_one_per_class(
    docs_df: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the lowest-id document of each ``cluster_by_similarity`` cluster, with all columns."""
    duplicates_df = cluster_by_similarity(docs_df, width, threshold).filter(
        "doc_id <> component_id"
    )
    duplicate_ids = store(duplicates_df.select("doc_id"), "near-copies")
    unique_df = deduplicate_by_key(docs_df)
    return unique_df.join(duplicate_ids.for_join(), "doc_id", "left_anti").select(
        unique_df["*"]
    )


def group_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose 3-word shingle sets have a Jaccard similarity of at least 0.9."""
    return cluster_by_similarity(read_corpus(spark, data_dir), width=3, threshold=0.9)


class _JoinResult(NamedTuple):
    """Each document's set hash, the representatives of candidate sets, and their verified pairs."""

    sets: DataFrame
    representatives: MaterializedTable
    links: DataFrame


def _run_similarity_join(
    docs_df: DataFrame,
    similarity: JaccardSimilarity,
    workspace: Workspace,
    spanning: bool,
    block_bytes: int,
) -> _JoinResult:
    texts_df = docs_df.selectExpr("bigint(doc_id)", "text")
    segments_df = workspace.store(
        segment_documents(texts_df, similarity), "segments"
    ).rows
    min_ids_df = (
        filter_candidate_documents(segments_df)
        .groupBy(_SET_HASH_COLUMNS)
        .agg(F.expr("min(doc_id) representative"))
    )
    representatives = workspace.store(min_ids_df, "representatives")

    candidate_ids_df = representatives.for_join().selectExpr("representative AS doc_id")
    candidates_df = workspace.store(
        texts_df.join(candidate_ids_df, "doc_id", "left_semi"), "crowded-texts"
    ).rows
    cell_members = build_candidate_cells(candidates_df, similarity, workspace)
    pairs_df = verify_candidate_pairs(
        cell_members, candidates_df, similarity, workspace, spanning, block_bytes
    )
    return _JoinResult(segments_df.filter("NOT visiting"), representatives, pairs_df)


def _map_sets_to_documents(
    sets_df: DataFrame, lookup: MaterializedTable, column: str
) -> DataFrame:
    """Look up ``column`` by each document's set hash, defaulting to its own ``doc_id``."""
    joined_df = sets_df.join(lookup.for_join(), _SET_HASH_COLUMNS, "left")
    result_df = joined_df.selectExpr(
        "doc_id", "n_shingles", f"coalesce({column}, doc_id) AS {column}"
    )
    return store(result_df, "document-classes").rows
