"""Tests for co-authorship network results and shuffle counts. All names are fictional."""

from __future__ import annotations

import random
import re
from collections import defaultdict
from itertools import combinations

import pytest

from citelake.reports.authors import MAX_SMALL_TEAM_SIZE, coauthor_pairs
from tests.rows import make_authors, make_citation, get_physical_plan, values


def compute_repeat_coauthor_pairs(teams: list[list[str]]) -> list[tuple]:
    weights_by_pair = defaultdict(list)
    for names in teams:
        for pair in combinations(sorted(names), 2):
            weights_by_pair[pair].append(1 / (len(names) - 1))
    return [
        (*pair, len(weights), pytest.approx(sum(weights)), 2030)
        for pair, weights in sorted(weights_by_pair.items())
        if len(weights) > 1
    ]


@pytest.mark.parametrize(
    ("size", "n_shuffles"), [(120, 0), (MAX_SMALL_TEAM_SIZE + 1, 1)]
)
def test_aggregates_large_team_pairs_without_shuffle_when_cheaper(
    spark, data_dir_with, configure, size, n_shuffles
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rng = random.Random(4)
    names = [f"Member {n}" for n in range(size * 3 // 2)]
    teams = [
        rng.sample(names, n) for n in [size] * 3 + [2, 3, 5, MAX_SMALL_TEAM_SIZE] * 4
    ]
    citations = [
        make_citation(uid, authors=make_authors(*team))
        for uid, team in enumerate(teams)
    ]

    pairs_df = coauthor_pairs(spark, data_dir_with(citations=citations))

    plan_after_explode, _ = get_physical_plan(pairs_df).split(
        "Generate explode(if (within_block"
    )
    assert len(re.findall(r"\bExchange", plan_after_explode)) == n_shuffles
    assert values(pairs_df) == compute_repeat_coauthor_pairs(teams)


def test_handles_edge_case_uids_names_and_dates(spark, data_dir_with):
    teams = [
        (1, ["Abe K", "Zed", None, " ", "Abe K"]),
        (2, [" Zed ", "Abe K", "Once"]),
        (None, ["Abe K", "Zed"]),
        (3, ["Twin A", "Twin B"]),
        (3, ["Twin A", "Twin B"]),
        (4, []),
    ]
    citations = [
        make_citation(uid, authors=make_authors(*names), pubdate=None)
        for uid, names in teams
    ]

    assert values(
        coauthor_pairs(spark, data_dir_with(citations=[*citations, make_citation(5)]))
    ) == [
        ("Abe K", "Zed", 2, 1.5, None),
        ("Twin A", "Twin B", 4, 4.0, None),
    ]
