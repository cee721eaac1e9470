"""Tests for the reusable operators, checked against brute-force results on skewed data."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from citelake.operators import components, joins, pairs
from citelake.operators.cleaning import conform_to_schema
from citelake.operators.dedupe import keep_last
from citelake.operators.forest import find_roots
from citelake.operators.numbering import number_rows
from citelake.operators.pagerank import page_rank
from citelake.operators.quality import (
    Check,
    KeyViolation,
    build_check_report,
    require_unique_key,
)
from citelake.operators.upsert import upsert
from citelake.schema import BIGINT, TEXT, struct_of
from tests.rows import create_df, values

SKEWED_ROWS = [(0 if n % 2 else n % 97, n) for n in range(4000)]


@pytest.fixture
def skewed(spark, configure):
    """Return a DataFrame where half the rows have key 0; disable auto-broadcast and coalescing."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "8",
        }
    )
    return create_df(spark, SKEWED_ROWS, "key bigint, n bigint")


def get_max_partition_fraction(df) -> float:
    partition_sizes = Counter(values(df, "spark_partition_id()"))
    return max(partition_sizes.values()) / partition_sizes.total()


def group_by_key(items) -> dict:
    groups = defaultdict(list)
    for key, value in items:
        groups[key].append(value)
    return groups


def test_keep_last_respects_ordering_and_groups_null_keys(spark):
    df = create_df(
        spark, [("a", 2), ("a", 9), ("a", 5), (None, 1), (None, 3)], "key string, n int"
    )
    assert values(keep_last(df, ["key"], ["n"])) == [(None, 3), ("a", 9)]


def test_row_numbers_are_correct_when_group_spans_partitions(skewed):
    groups = group_by_key(SKEWED_ROWS)
    expected = [
        (key, n, i, len(group))
        for key, group in groups.items()
        for i, n in enumerate(group)
    ]
    assert values(number_rows(skewed, ["key"], ["n"], "place")) == sorted(expected)


@pytest.mark.parametrize("hot_key", ["0", "NULL"])
def test_salted_join_distributes_hot_key_across_partitions(
    spark, skewed, monkeypatch, hot_key
):
    monkeypatch.setattr(joins, "ROWS_PER_SLICE", 30)
    left_df = skewed.selectExpr(f"IF(key = 0, {hot_key}, key) AS key", "n")
    right_df = create_df(
        spark, [(0, "a"), (0, "b"), (5, "c"), (None, "d")], "key bigint, note string"
    )

    joined_df = joins.salted_join(left_df, right_df, ["key"], "left")

    assert values(joined_df) == values(left_df.join(right_df, "key", "left"))
    assert (
        get_max_partition_fraction(joined_df)
        < 0.25
        < get_max_partition_fraction(left_df.join(right_df, "key", "left"))
    )


def test_upsert_replaces_whole_rows_and_is_idempotent(spark):
    target_df = create_df(spark, [(1, "kept"), (2, "erased")], "uid int, title string")
    source_df = create_df(spark, [(None, 2), ("added", 3)], "title string, uid int")
    merged_df = upsert(target_df, source_df, ["uid"])
    assert values(merged_df) == [(1, "kept"), (2, None), (3, "added")]
    assert values(upsert(merged_df, source_df, ["uid"], source_rows=2)) == values(
        merged_df
    )


def test_conform_matches_columns_by_name(spark):
    df = create_df(spark, [("12-14", "x", 7)], "pages string, unknown string, uid int")
    conformed_df = conform_to_schema(
        df, struct_of(uid=BIGINT, title=TEXT, page=TEXT), {"pages": "page"}
    )
    assert conformed_df.dtypes == [
        ("uid", "bigint"),
        ("title", "string"),
        ("page", "string"),
    ]
    assert values(conformed_df) == [(7, None, "12-14")]


def test_check_tolerance_is_relative_to_expected_value(spark):
    df = create_df(spark, [(1, None)] * 9, "ds int, title string")
    checks = [
        Check("title", "null_check", 10, tolerance) for tolerance in (0, 0.05, 0.1)
    ]
    assert values(build_check_report(df, checks=checks), "passed") == [
        (False,),
        (False,),
        (True,),
    ]
    with pytest.raises(ValueError, match="unknown check"):
        Check("title", "spelling_check")


@pytest.mark.parametrize("uids", [[1, 1], [1, None]])
def test_null_and_duplicate_keys_are_rejected(spark, uids):
    with pytest.raises(KeyViolation):
        require_unique_key(
            create_df(spark, [(uid,) for uid in uids], "uid int"), ["uid"]
        )


def test_co_occurrences_in_large_groups_are_counted_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(pairs, "BLOCK_MEMBERS", 4)
    rng = random.Random(2)
    teams = [sorted(rng.sample(range(30), size)) for size in (1, 2, 4, 5, 9, 30)] * 2
    memberships = [
        (team, member, 1) for team, members in enumerate(teams) for member in members
    ]
    df = create_df(spark, memberships, "team int, member int, n bigint")
    expected = Counter(pair for members in teams for pair in combinations(members, 2))
    actual = values(pairs.compute_co_occurrences(df, "team", "member", {"n": "sum"}))
    assert actual == sorted((*pair, n) for pair, n in expected.items())


@pytest.mark.usefixtures("skewed")
def test_connected_components_span_blocks_and_partitions(spark, configure, monkeypatch):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "40"})
    monkeypatch.setattr(components, "BLOCK_EDGES", 40)
    chain = random.Random(3).sample(range(400), 400)
    edges = [
        *zip(chain, chain[1:]),
        *((1000, n) for n in range(1001, 1300)),
        (2000, 2000),
    ]

    labels_df = components.connected_components(
        create_df(spark, edges, "a int, b int").repartition(8)
    )

    nodes_by_label = group_by_key(values(labels_df, "label", "node"))
    assert sorted(nodes_by_label.values()) == [
        [*range(400)],
        [*range(1000, 1300)],
        [2000],
    ]


def test_find_roots_resolves_every_node_in_deep_tree(spark):
    parents = [*((n, n - 1) for n in range(1, 100)), (200, 50), (301, 300)]
    roots_df = find_roots(create_df(spark, parents, "node int, parent int"))
    expected = [*((n, 0, n) for n in range(1, 100)), (200, 0, 51), (301, 300, 1)]
    assert values(roots_df, "node", "root", "depth") == expected


def test_page_rank_matches_reference_power_iteration(spark):
    rng = random.Random(4)
    nodes = range(40)
    edges = {(rng.randrange(30), rng.choice([0, *nodes])) for _ in range(90)}
    adjacency = group_by_key(edges)
    scores = [1 / 40] * 40
    for _ in range(7):
        dangling_mass = sum(scores[node] for node in nodes if node not in adjacency)
        contributions = [
            sum(scores[src] / len(adjacency[src]) for src, dst in edges if dst == n)
            for n in nodes
        ]
        scores = [
            0.15 / 40 + 0.85 * (contribution + dangling_mass / 40)
            for contribution in contributions
        ]

    edges_df = create_df(spark, list(edges), "source bigint, target bigint")
    ranks_df = page_rank(
        spark.range(40).toDF("node"), edges_df, iterations=7, damping=0.85
    )

    assert dict(values(ranks_df, "node", "score")) == pytest.approx(
        dict(enumerate(scores)), rel=1e-12
    )
