"""Data quality audits for stored records: column profiles, consistency checks and duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField

from citelake.functions.records import (
    IS_DATED,
    identifiers,
    earliest_status_date,
    person_names,
)
from citelake.functions.sql import evaluate_once, let, sql_literals, names_where
from citelake.functions.text import ascii_lower, uid_number
from citelake.layout import OutputLayout
from citelake.operators.components import connected_components
from citelake.operators.joins import salted_join, union_by_name
from citelake.plans.store import read_citations


def profile_columns(table: DataFrame) -> DataFrame:
    """Compute each column's row, null, empty and exact distinct counts, and its maximum length.

    A single scan unpivots the table into (column, value) cells, which are partially aggregated
    before the shuffle.
    """
    cells = table.selectExpr(
        f"posexplode(array({', '.join(map(_profile_cell_expr, table.schema))}))"
    )
    value_counts = cells.groupBy("pos", "col.value", "col.length").agg(
        F.expr("count(*) AS n")
    )
    zero_counts = table.sparkSession.range(
        len(table.columns), numPartitions=1
    ).selectExpr("int(id) AS pos", "0L AS n")
    return (
        union_by_name(value_counts, zero_counts)
        .groupBy("pos")
        .agg(
            F.expr("sum(n) AS n_rows"),
            F.expr("sum(IF(value IS NULL, n, 0)) AS n_null"),
            F.expr("sum(IF(length = 0, n, 0)) AS n_empty"),
            F.expr("count(value) AS n_distinct"),
            F.expr("bigint(max(length)) AS max_length"),
        )
        .selectExpr(
            f"array({sql_literals(table.columns)})[pos] AS column_name",
            "* EXCEPT (pos)",
        )
    )


def find_rule_violations(citations: DataFrame) -> DataFrame:
    """Return one row per record and violated consistency ``rule``."""
    self_uids = f"transform({identifiers('self')}, text -> {uid_number('text')})"
    rules = {
        "last_author": "size(names) > 0 AND NOT trim(lastauthor) <=> try_element_at(names, -1)",
        "first_author": "size(names) > 0 AND NOT trim(sortfirstauthor) <=> get(names, 0)",
        "self_id": f"array_contains({self_uids}, uid) IS NOT TRUE",
        "accepted_before_received": f"{earliest_status_date('accepted')} < {earliest_status_date('received')}",
        "missing_date": f"NOT {IS_DATED}",
    }
    violated_rules = let("names", person_names(), names_where(rules))
    return citations.selectExpr("uid", f"explode({violated_rules}) AS rule")


def build_id_crosswalk(citations: DataFrame) -> DataFrame:
    """Return each record's first DOI, PII and archive id, and the record count for that DOI."""

    def first_identifier(idtype: str) -> str:
        return f"get({identifiers(idtype)}, 0)"

    ids = citations.selectExpr(
        "uid",
        evaluate_once(ascii_lower(first_identifier("doi")), "doi"),
        f"{first_identifier('pii')} AS pii",
        f"{first_identifier('archive')} AS archive_id",
    )
    duplicate_dois = ids.groupBy("doi").agg(F.expr("count(doi) AS n")).filter("n > 1")
    return salted_join(ids, duplicate_dois, ["doi"], "left").selectExpr(
        *ids.columns, "IF(doi IS NULL, 0, coalesce(n, 1)) AS n_same_doi"
    )


def cluster_by_shared_ids(citations: DataFrame) -> DataFrame:
    """Cluster records transitively linked by shared DOIs or PIIs, labeled by their minimum uid.

    Each record is linked only to the minimum uid with the same identifier, so the edge count
    grows linearly with the number of records that share it.
    """
    prefixed_ids = ", ".join(
        f"transform({identifiers(idtype)}, id -> concat('{idtype}:', {ascii_lower('id')}))"
        for idtype in ("doi", "pii")
    )
    record_ids = citations.selectExpr(
        "uid", f"explode(array_distinct(concat({prefixed_ids}))) AS identifier"
    )
    shared_ids = (
        record_ids.groupBy("identifier")
        .agg(F.expr("min(uid) AS a"), F.expr("count(*) AS n_holders"))
        .filter("n_holders > 1")
    )
    edges = (
        salted_join(record_ids, shared_ids, ["identifier"])
        .filter("a <> uid")
        .selectExpr("a", "uid AS b")
    )
    members = connected_components(edges)
    clusters = members.groupBy("label").agg(
        F.expr("min(node) AS cluster_uid"), F.expr("count(*) AS cluster_size")
    )
    return salted_join(members, clusters, ["label"]).selectExpr(
        "node AS uid", "cluster_uid", "cluster_size"
    )


def store_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile all 43 store columns: null, empty and distinct counts, and maximum length."""
    return profile_columns(read_citations(spark, data_dir))


def record_consistency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored records whose derived fields, ids or dates contradict the rest of the record."""
    return find_rule_violations(read_citations(spark, data_dir))


def article_id_crosswalk(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write and return each record's external identifiers, showing which DOIs are shared."""
    crosswalk = build_id_crosswalk(read_citations(spark, data_dir))
    return OutputLayout.at(spark, out_dir).table("article-ids").replace(crosswalk)


def duplicate_citation_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster duplicate records that describe the same work under different uids."""
    return cluster_by_shared_ids(read_citations(spark, data_dir))


def _profile_cell_expr(column: StructField) -> str:
    """Build a struct of the value as an equality-preserving string and its length, if any."""
    name = column.name
    if isinstance(column.dataType, ArrayType):
        value = f"to_json({name})"
        length = f"array_size({name})"
    elif isinstance(column.dataType, StringType):
        value, length = name, f"length({name})"
    else:
        value, length = f"string({name})", "int(NULL)"
    return f"named_struct('value', {value}, 'length', {length})"
