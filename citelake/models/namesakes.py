"""Author name disambiguation.

A name is ambiguous if its mentions have more than one cluster id. All mentions of an unambiguous
name resolve to one person. For an ambiguous name, each co-author with an unambiguous name is a
feature (``clue``), and a mention is assigned to the cluster its features support most. If they
support none, it is resolved through its connected component (``circle``) of mentions linked by
shared features.

Author lists of any length are weighted the same way: a record contributes 1 / (number of authors)
to a feature, since co-authorship in a large team is weak evidence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citelake.models import IS_HELD_OUT
from citelake.operators.components import connected_components
from citelake.operators.joins import salted_join
from citelake.plans.store import read_citations
from citelake.reports.authors import extract_authorships
from citelake.runtime import write_scratch_table


def disambiguate_mentions(mentions: DataFrame) -> DataFrame:
    """Label each row of an authorship table with its resolved ``person``."""
    ambiguous_names = (
        mentions.groupBy("name")
        .agg(F.expr("min(clusterid) <> max(clusterid) AS is_shared"))
        .filter("is_shared")
    )
    flagged = write_scratch_table(
        salted_join(mentions, ambiguous_names, ["name"], "left"), "mentions"
    )
    unambiguous = flagged.filter("is_shared IS NULL")
    ambiguous = flagged.filter("is_shared").selectExpr(
        "*", "concat(uid, '/', author_no) AS node"
    )

    evidence = _compute_weighted_evidence(ambiguous, unambiguous)
    # A feature seen with multiple cluster ids must not merge their components.
    edges = evidence.filter("n_ids <= 1").selectExpr("clue AS a", "node AS b")
    components = (
        ambiguous.join(_select_best_cluster(evidence), "node", "left")
        .join(connected_components(edges), "node", "left")
        .withColumn("clusterid", F.coalesce("clusterid", "supported_id"))
        .selectExpr(
            "uid", "author_no", "name", "clusterid", "coalesce(label, node) AS circle"
        )
    )
    components = write_scratch_table(components, "circles")
    identities = (
        components.groupBy("circle", "clusterid")
        .agg(
            F.expr("count(clusterid) AS votes"),
            F.expr("min(struct(uid, author_no)) AS first"),
        )
        .groupBy("circle")
        .agg(
            F.expr("max(struct(votes, clusterid)).clusterid AS usual_id"),
            F.expr("min(first) AS first"),
        )
    )
    identity_expr = """coalesce(concat('id ', coalesce(clusterid, usual_id)),
        concat('as in ', first.uid, '/', first.author_no))"""
    resolved = salted_join(components, identities, ["circle"])
    return _label_mentions(resolved, identity_expr).unionByName(
        _label_mentions(unambiguous, "'sole bearer'")
    )


def disambiguate_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Disambiguate author names, masking the cluster ids of held-out records."""
    mentions = extract_authorships(read_citations(spark, data_dir)).selectExpr(
        "uid",
        "author_no",
        "name",
        f"IF({IS_HELD_OUT}, NULL, clusterid) AS clusterid",
        "n_persons",
    )
    return disambiguate_mentions(mentions)


def _compute_weighted_evidence(
    ambiguous: DataFrame, unambiguous: DataFrame
) -> DataFrame:
    """Return each ambiguous ``node``'s shared features (``clue``) and each feature's top cluster.

    Mentions are never compared pairwise, so the cost per mention is the same for common and rare
    names.
    """
    coauthors = unambiguous.selectExpr("uid", "xxhash64(name) AS colleague").distinct()
    features = ambiguous.join(coauthors, "uid").selectExpr(
        "node", "concat(colleague, ' ', name) AS clue", "clusterid", "n_persons"
    )
    features = write_scratch_table(features, "sightings")
    # Use integer weights so that the sum does not depend on row order.
    weight_expr = "sum(IF(clusterid IS NULL, 0, 1000000000 DIV n_persons)) AS weight"
    evidence = (
        features.groupBy("clue", "clusterid")
        .agg(F.expr(weight_expr), F.expr("count(*) AS n"))
        .groupBy("clue")
        .agg(
            F.expr("max(struct(weight, clusterid)) AS best"),
            F.expr("count(clusterid) AS n_ids"),
            F.expr("sum(n) AS n_mentions"),
        )
        .filter("n_mentions > 1")
    )
    return write_scratch_table(
        salted_join(features.select("node", "clue"), evidence, ["clue"]), "clues"
    )


def _select_best_cluster(evidence: DataFrame) -> DataFrame:
    return (
        evidence.groupBy("node", "best.clusterid")
        .agg(F.expr("sum(best.weight) AS weight"))
        .groupBy("node")
        .agg(F.expr("max(struct(weight, clusterid)).clusterid AS supported_id"))
    )


def _label_mentions(mentions: DataFrame, identity_expr: str) -> DataFrame:
    person = f"to_json(array(name, {identity_expr}))"
    return mentions.selectExpr("uid", "author_no", "name", f"{person} AS person")
