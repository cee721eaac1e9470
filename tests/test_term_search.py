"""Tests for the results and shuffle behavior of store term searches. All records are synthetic."""

from __future__ import annotations

import re

import pytest

from citelake.reports.subjects import search_store, find_term_matches
from citelake.sources.tables import read_table
from tests.rows import make_citation, day, feed, get_physical_plan, values

parametrize_broadcast_limit = pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])


def make_titled_citation(uid, title, day_no=1) -> dict:
    return make_citation(
        uid, title=title, history=[{"pubstatus": "listed", "date": str(day(day_no))}]
    )


@pytest.fixture
def tables(spark, data_dir_with):
    def create_tables(terms, citations):
        feeds = [feed(feed_id, term) for feed_id, term in enumerate(terms)]
        data_dir = data_dir_with(feeds=feeds, citations=citations)
        return [read_table(spark, data_dir, name) for name in ("feeds", "citations")]

    return create_tables


def test_small_term_set_shuffles_only_matches_by_term_and_month(tables):
    feeds_df, citations_df = tables(
        ["fever", "rash fever"], [make_titled_citation(1, "Fever and rash")]
    )

    assert not re.search(
        r"\bExchange", get_physical_plan(find_term_matches(feeds_df, citations_df))
    )
    (partitioning,) = re.findall(
        r"\bExchange (.*)", get_physical_plan(search_store(feeds_df, citations_df))
    )
    assert re.findall(r"(\w+)#", partitioning) == ["term", "month"]


@parametrize_broadcast_limit
def test_search_windows_span_high_and_low_volume_months(
    tables, configure, broadcast_limit
):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    citations = [
        make_titled_citation(1, "fever", 29),
        make_titled_citation(2, "fever", 29),
        make_titled_citation(3, "Rash, fever", 30),
    ]
    citations += [
        make_titled_citation(10, "FEVER fever", 31),
        make_titled_citation(None, "fever", 30),
        make_titled_citation(5, None, 30),
    ]
    citations += [make_citation(6, title="fever"), make_titled_citation(7, "rash", 30)]
    terms = ["fever", "fever", "rash+fever", "+", "", None]

    assert values(search_store(*tables(terms, citations), cap=2)) == [
        ("fever", day(30), 2, "2,1", False),
        ("fever", day(31), 3, "3,2", True),
        ("fever", day(32), 2, "10,3", False),
        ("fever", day(33), 1, "10", False),
        ("rash+fever", day(31), 1, "3", False),
        ("rash+fever", day(32), 1, "3", False),
    ]


def test_duplicate_uid_fans_out_title_matches(tables):
    citations = [
        make_titled_citation(1, "fever"),
        make_titled_citation(1, "fever"),
        make_titled_citation(1, "rash", 9),
        make_titled_citation(2, "fever"),
    ]

    assert values(search_store(*tables(["fever"], citations)), "ds", "ids") == [
        (day(2), "2,1,1,1,1"),
        (day(3), "2,1,1,1,1"),
    ]


@parametrize_broadcast_limit
def test_empty_store_returns_no_results(tables, configure, broadcast_limit):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    assert values(search_store(*tables(["fever"], []))) == []
