"""Reports on the links between records: citations, retractions and updates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citelake.functions.records import link_targets
from citelake.operators.dedupe import keep_first
from citelake.operators.forest import find_roots
from citelake.operators.joins import salted_join, union_by_name
from citelake.operators.pagerank import page_rank
from citelake.plans.store import read_citations
from citelake.runtime import checkpoint


def extract_links(citations: DataFrame, relation: str, *extra_cols: str) -> DataFrame:
    """Return each record's distinct links of type ``relation`` as (``uid``, ``target``) edges."""
    return citations.selectExpr(
        "uid", *extra_cols, f"explode({link_targets(relation)}) AS target"
    )


def filter_stored_targets(links: DataFrame, citations: DataFrame) -> DataFrame:
    """Return the links whose target exists in the store."""
    return salted_join(links, citations.selectExpr("uid AS target"), ["target"])


def compute_retraction_impact(citations: DataFrame) -> DataFrame:
    """Return each retracted record's first notice and total and post-retraction citation counts."""
    notices = extract_links(citations, "retracts", "epubdate")
    retracted = checkpoint(
        keep_first(notices, ["target"], ["epubdate NULLS LAST", "uid"])
        .join(citations.selectExpr("uid AS target"), "target", "left_semi")
        .selectExpr("target", "uid AS notice_uid", "epubdate AS retracted_at")
    )
    citation_links = extract_links(citations, "cites", "epubdate")
    return (
        union_by_name(salted_join(citation_links, retracted, ["target"]), retracted)
        .groupBy("target", "notice_uid", "retracted_at")
        .agg(
            F.expr("count(uid) AS n_citing"),
            F.expr("count_if(epubdate > retracted_at) AS n_after"),
        )
        .withColumnRenamed("target", "uid")
    )


def compute_influence(
    citations: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each record's PageRank and in-degree in the citation graph of stored records."""
    citation_links = filter_stored_targets(extract_links(citations, "cites"), citations)
    edges = citation_links.selectExpr("uid AS source", "target")
    ranks = page_rank(citations.selectExpr("uid AS node"), edges, iterations, damping)
    return ranks.selectExpr("node AS uid", "score", "in_degree AS n_citing")


def find_update_families(citations: DataFrame) -> DataFrame:
    """Return the parent, root, depth and latest version of each record in an update chain.

    A record's parent is the highest stored uid below its own that it updates.
    """
    parents = (
        filter_stored_targets(
            extract_links(citations, "updates").filter("target < uid"), citations
        )
        .groupBy(F.expr("uid AS node"))
        .agg(F.expr("max(target) AS parent"))
    )
    descendants = find_roots(parents)
    families = descendants.groupBy("root").agg(
        F.expr("max(node) AS newest_uid"), F.expr("count(*) + 1 AS family_size")
    )
    roots = families.selectExpr("*", "root AS node", "0 AS depth")
    return union_by_name(
        salted_join(descendants, families, ["root"]), roots
    ).selectExpr(
        "node AS uid",
        "parent AS parent_uid",
        "root AS root_uid",
        "depth",
        "newest_uid",
        "family_size",
    )


def cites_after_retraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """List retracted records and count the citations they received after retraction."""
    return compute_retraction_impact(read_citations(spark, data_dir))


def citation_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the stored records by PageRank in the citation graph."""
    return compute_influence(read_citations(spark, data_dir))


def update_chain_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the original and latest version of each updated review."""
    return find_update_families(read_citations(spark, data_dir))
