"""Reports by author name: authorships, productivity, citation impact and co-authorship."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citelake.functions.records import (
    link_targets,
    person_names,
    person_authors,
    distinct_person_names,
)
from citelake.functions.sql import evaluate_once
from citelake.layout import OutputLayout
from citelake.operators.components import connected_components
from citelake.operators.joins import salted_join
from citelake.operators.pairs import compute_co_occurrences
from citelake.plans.store import read_citations
from citelake.runtime import checkpoint, write_scratch_table

# Up to this team size, generating all author pairs has a small, bounded cost per member.
MAX_SMALL_TEAM_SIZE = 24

# Each team's contribution to an author pair's measures, and how they are aggregated across teams.
_TEAM_CONTRIBUTION = ("1L AS n_shared", "1 / (team_size - 1) AS strength", "last_year")
_MEASURES = {"n_shared": "sum", "strength": "sum", "last_year": "max"}


def extract_authorships(citations: DataFrame) -> DataFrame:
    """Return one row per record and person author, with the author's byline position and role."""
    return (
        citations.selectExpr("uid", evaluate_once(person_authors(), "people"))
        .selectExpr("uid", "people", evaluate_once("size(people)", "n_persons"))
        .selectExpr("uid", "n_persons", "posexplode(people) AS (place, person)")
        .selectExpr(
            "uid",
            "person.*",
            "n_persons",
            """CASE WHEN n_persons = 1 THEN 'sole' WHEN place = 0 THEN 'first'
                    WHEN place = n_persons - 1 THEN 'last' ELSE 'middle' END AS role""",
        )
    )


def compute_productivity(citations: DataFrame) -> DataFrame:
    """Compute record, first/last-author and citation counts, active years and h-index per name.

    The h-index is derived from a histogram of each name's records by citation count, so the window
    sorts only a few rows even for the most common name.
    """
    citation_counts = (
        citations.selectExpr(f"explode({link_targets('cites')}) AS uid")
        .groupBy("uid")
        .agg(F.expr("count(*) AS cites"))
    )
    roles_expr = """transform(array_distinct(names), name -> named_struct(
        'name', name, 'is_first', name = names[0], 'is_last', name = element_at(names, -1)))"""
    return (
        citations.selectExpr(
            "uid", "year(pubdate) AS year", f"{person_names()} AS names"
        )
        .join(citation_counts, "uid", "left")
        .selectExpr("year", "coalesce(cites, 0) AS cites", f"inline({roles_expr})")
        .groupBy("name", "cites")
        .agg(
            F.expr("count(*) AS n"),
            F.expr("count_if(is_first) AS n_first"),
            F.expr("count_if(is_last) AS n_last"),
            F.expr("min(year) AS first_year"),
            F.expr("max(year) AS last_year"),
        )
        .selectExpr(
            "*", "sum(n) OVER (PARTITION BY name ORDER BY cites DESC) AS n_at_least"
        )
        .groupBy("name")
        .agg(
            F.expr("sum(n) AS n_records"),
            F.expr("sum(n_first) AS n_first"),
            F.expr("sum(n_last) AS n_last"),
            F.expr("min(first_year) AS first_year"),
            F.expr("max(last_year) AS last_year"),
            F.expr("sum(n * cites) AS n_cites"),
            F.expr("int(max(least(cites, n_at_least))) AS h_index"),
        )
    )


def find_repeat_collaborations(citations: DataFrame) -> DataFrame:
    """Return name pairs sharing at least two records, weighting each record by 1 / (team size - 1).

    Most co-author pairs occur only once, so candidates are pruned before pairs are generated.
    Names with a single record are dropped. Within large teams, only names that appear in multiple
    large teams (``is_regular``) are paired; any other repeat pair must share a small team. If a
    name in such a pair appears in exactly one large team (``guest_of``), that team's contribution
    is joined in afterwards. The result is exact.
    """
    # Apply the join's null filter up front so the name counts can be reused to detect hot keys.
    memberships = _get_team_memberships(citations).filter("name IS NOT NULL")
    recurring_names = (
        memberships.groupBy("name").count().filter("count > 1").select("name")
    )
    large_team_authors = (
        _get_team_memberships(
            citations.filter(f"size(authors) > {MAX_SMALL_TEAM_SIZE}")
        )
        .filter(f"team_size > {MAX_SMALL_TEAM_SIZE}")
        .groupBy("name")
        .agg(
            F.expr("count(*) > 1 AS is_regular"),
            F.expr("IF(count(*) = 1, max(uid), NULL) AS guest_of"),
        )
    )
    names = recurring_names.join(large_team_authors, "name", "left").fillna(
        {"is_regular": False}
    )
    candidates = write_scratch_table(
        salted_join(memberships, names, ["name"]), "team-seats"
    ).filter("uid IS NOT NULL")

    regular_members = candidates.filter("is_regular").selectExpr(
        "uid", "name", *_TEAM_CONTRIBUTION
    )
    regular_pairs = compute_co_occurrences(
        regular_members, "uid", "name", _MEASURES, large_groups=True
    )
    other_pairs = _add_large_team_contributions(
        _get_small_team_pairs(candidates), candidates
    )
    return (
        regular_pairs.unionByName(other_pairs)
        .filter("n_shared > 1")
        .selectExpr("a AS name_a", "b AS name_b", *_MEASURES)
    )


def find_collaboration_groups(citations: DataFrame) -> DataFrame:
    """Return each name's connected component in the co-author graph, with name and record counts.

    A component is identified by its minimum name. Each team is modelled as a star centred on its
    own minimum name, so it needs only one edge per member.
    """
    edges = checkpoint(
        citations.selectExpr(evaluate_once(distinct_person_names(), "names"))
        .selectExpr("names", evaluate_once("array_min(names)", "a"))
        .selectExpr("a", "explode(names) AS b")
    )
    record_counts = (
        edges.filter("a = b").groupBy(F.expr("a AS node")).agg(F.expr("count(*) AS n"))
    )
    node_labels = connected_components(edges)
    components = (
        node_labels.join(record_counts, "node", "left")
        .groupBy("label")
        .agg(
            F.expr("min(node) AS component"),
            F.expr("count(*) AS n_names"),
            F.expr("sum(n) AS n_records"),
        )
    )
    return salted_join(node_labels, components, ["label"]).selectExpr(
        "node AS name", "component", "n_names", "n_records"
    )


def authorship_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Flatten the store's author lists into the ``authorships`` table, write it and return it."""
    authorships = extract_authorships(read_citations(spark, data_dir))
    return OutputLayout.at(spark, out_dir).table("authorships").replace(authorships)


def author_productivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each author name's output and citation impact within the store."""
    return compute_productivity(read_citations(spark, data_dir))


def coauthor_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the weighted co-authorship network of repeat collaborations."""
    return find_repeat_collaborations(read_citations(spark, data_dir))


def coauthor_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all author names into connected components of the co-authorship graph."""
    return find_collaboration_groups(read_citations(spark, data_dir))


def _get_team_memberships(citations: DataFrame) -> DataFrame:
    """Return one row per record and distinct author name, for records with multiple names."""
    return (
        citations.selectExpr(
            "uid", "pubdate", evaluate_once(distinct_person_names(), "names")
        )
        .selectExpr("*", evaluate_once("size(names)", "team_size"))
        .filter("team_size > 1")
        .selectExpr(
            "uid", "team_size", "year(pubdate) AS last_year", "explode(names) AS name"
        )
    )


def _get_small_team_pairs(memberships: DataFrame) -> DataFrame:
    """Return candidate repeat pairs (``a`` < ``b``) from small teams.

    Pairs where both names have ``is_regular`` set are excluded. If either name is in exactly one
    large team, ``seat`` holds the join key for a later lookup: that team's uid and the other name.
    """
    key_expr = """CASE WHEN a.guest_of IS NOT NULL THEN struct(a.guest_of AS uid, b.name AS name)
        WHEN b.guest_of IS NOT NULL THEN struct(b.guest_of AS uid, a.name AS name) END"""
    return (
        memberships.filter(
            f"team_size <= {MAX_SMALL_TEAM_SIZE} AND NOT uid <=> guest_of"
        )
        .repartition("uid")
        .groupBy("uid", "team_size", "last_year")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(name, guest_of, is_regular))) AS members"
            )
        )
        .selectExpr("*", "posexplode(members) AS (place, a)")
        .selectExpr("*", "explode(slice(members, place + 2, size(members))) AS b")
        .filter("NOT (a.is_regular AND b.is_regular)")
        .selectExpr(
            "a.name AS a", "b.name AS b", f"{key_expr} AS seat", *_TEAM_CONTRIBUTION
        )
        .groupBy("a", "b", "seat")
        .agg(
            *(
                F.expr(f"{agg_func}({name}) AS {name}")
                for name, agg_func in _MEASURES.items()
            )
        )
        .filter("n_shared > 1 OR seat IS NOT NULL")
    )


def _add_large_team_contributions(
    pairs: DataFrame, memberships: DataFrame
) -> DataFrame:
    """Add large-team contributions by joining on ``seat``. Pairs without one skip the shuffle."""
    pairs = write_scratch_table(pairs, "small-team-pairs")
    large_teams = memberships.filter(f"team_size > {MAX_SMALL_TEAM_SIZE}").selectExpr(
        "struct(uid, name) AS seat", f"struct({', '.join(_TEAM_CONTRIBUTION)}) AS extra"
    )
    enriched_pairs = (
        pairs.filter("seat.uid IS NOT NULL")
        .join(large_teams, "seat", "left")
        .selectExpr(
            "a",
            "b",
            "n_shared + coalesce(extra.n_shared, 0) AS n_shared",
            "strength + coalesce(extra.strength, 0) AS strength",
            "greatest(last_year, extra.last_year) AS last_year",
        )
    )
    return pairs.filter("seat IS NULL").drop("seat").unionByName(enriched_pairs)
