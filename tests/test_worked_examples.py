"""Small edge-case tests with hand-computed results. All records are synthetic."""

from __future__ import annotations

import pytest

from citelake.audits.changes import merge_change_feed
from citelake.audits.feeds import feed_coverage_gaps, plan_gap_searches
from citelake.audits.runs import run_verdicts, stage_row_counts
from citelake.plans.history import merge_reject_older, record_version_history
from citelake.reports.authors import (
    MAX_SMALL_TEAM_SIZE,
    author_productivity,
    coauthor_pairs,
)
from citelake.reports.journals import journal_review_lag
from citelake.reports.subjects import windowed_term_search
from tests.rows import (
    make_authors,
    make_citation,
    copy,
    day,
    make_raw_record,
    feed,
    make_summary_response,
    make_search_response,
    values,
)


def test_term_search_counts_all_matches_but_lists_only_highest_uids(
    spark, data_dir_with
):
    history = [{"pubstatus": "listed", "date": "2031/03/01 23:59"}]
    citations = [
        make_citation(uid, title="Rash, FEVER", history=history)
        for uid in range(1, 10_001)
    ]
    citations.append(make_citation(0, title="fever", history=history))
    data_dir = data_dir_with(
        citations=citations, feeds=[feed(1, "Fever"), feed(2, "fever+rash")]
    )

    expected_ids = ",".join(map(str, range(10_000, 0, -1)))
    assert values(windowed_term_search(spark, data_dir)) == [
        ("Fever", day(2), 10_001, expected_ids, True),
        ("Fever", day(3), 10_001, expected_ids, True),
        ("fever+rash", day(2), 10_000, expected_ids, False),
        ("fever+rash", day(3), 10_000, expected_ids, False),
    ]


def test_coverage_gap_requires_two_consecutive_missed_runs(spark, data_dir_with):
    searches = [
        make_search_response(1, 1, []),
        make_search_response(3, 3, []),
        make_search_response(4, 4, [7], count=2),
        make_search_response(6, 6, []),
    ]
    data_dir = data_dir_with(feeds=[feed(1)], search_responses=searches)

    assert values(feed_coverage_gaps(spark, data_dir)) == [(1, day(3), day(3), 1)]
    ((query,),) = values(plan_gap_searches(spark, data_dir), "query")
    assert "&mindate=2031/03/03&maxdate=2031/03/03&" in query


def test_run_verdict_reports_first_failed_stage(spark, data_dir_with):
    searches = [
        make_search_response(1, 1, [1], http_status=500),
        make_search_response(2, 2, []),
        make_search_response(3, 3, range(101)),
    ]
    searches += [make_search_response(4, 4, [7]), make_search_response(5, 5, [7])]
    responses = [
        make_summary_response(3, 3, copy("1"), search_id=3),
        make_summary_response(4, 4, copy("7"), copy("07"), search_id=4),
        make_summary_response(5, 5, copy("7"), copy("07", pubdate=""), search_id=5),
    ]
    data_dir = data_dir_with(search_responses=searches, summary_responses=responses)

    assert values(
        run_verdicts(spark, data_dir), "search_id", "verdict", "batch_rows"
    ) == [
        (1, "search_failed", None),
        (2, "empty", None),
        (3, "fetch_failed", None),
        (4, "check_failed", 2),
        (5, "ok", 1),
    ]
    assert values(stage_row_counts(spark, data_dir))[0] == (day(1), 0, 0, 0, 0, 0, 0, 0)


def test_reverting_to_earlier_content_creates_new_version(spark, data_dir_with):
    raw_records = [
        make_raw_record(n, n, "1", title=title)
        for n, title in enumerate("aaba", start=1)
    ]
    raw_records[1].update(uid="01", pubdate="2031-01-05", issue="NA")
    history_df = record_version_history(spark, data_dir_with(raw_records=raw_records))
    assert values(
        history_df, "version_no", "valid_from", "valid_to", "n_days", "title"
    ) == [
        (1, day(1), day(3), 2, "a"),
        (2, day(3), day(4), 1, "b"),
        (3, day(4), None, 1, "a"),
    ]


def test_merge_rejects_older_replay_but_accepts_same_day_replay(spark, data_dir_with):
    raw_records = [
        make_raw_record(copy_id, day_no, "1")
        for copy_id, day_no in enumerate([1, 3, 2, 3, 1])
    ]
    store_df = merge_reject_older(spark, data_dir_with(raw_records=raw_records * 2))
    assert values(store_df, "copy_id", "n_applied", "n_rejected", "would_regress") == [
        (3, 3, 2, True)
    ]


def test_change_feed_compares_staged_row_with_previous_version(spark, data_dir_with):
    cleared_citation = make_citation(1, title=None, lang=[])
    staged = [
        {**cleared_citation, "ds": day(1)},
        {**cleared_citation, "ds": day(2)},
        make_citation(2, ds=day(2)),
    ]
    data_dir = data_dir_with(
        citations=[make_citation(1, title="")], staged_citations=staged
    )
    assert values(merge_change_feed(spark, data_dir)) == [
        (day(1), 1, "update", "title,lang", 1),
        (day(2), 1, "same", "", 0),
        (day(2), 2, "insert", "", 0),
    ]


def test_h_index_ignores_duplicate_links_and_self_citations(spark, data_dir_with):
    refs = ["cites 1", "cites 1", "cites 2"]
    citations = [
        make_citation(uid, authors=make_authors("Abe K"), refs=refs)
        for uid in (1, 2, 3)
    ]
    report_df = author_productivity(spark, data_dir_with(citations=citations))
    assert values(report_df, "n_records", "n_cites", "h_index") == [(3, 4, 2)]


def test_large_team_record_counts_for_pair_that_also_shares_small_team(
    spark, data_dir_with
):
    other_authors = [f"Member {n}" for n in range(MAX_SMALL_TEAM_SIZE)]
    teams = [
        ["Abe K", "Zed", *other_authors],
        ["Zed", "Abe K", "Zed"],
        ["Abe K", "Stranger"],
    ]
    citations = [
        make_citation(uid, authors=make_authors(*team))
        for uid, team in enumerate(teams)
    ]
    assert values(coauthor_pairs(spark, data_dir_with(citations=citations))) == [
        ("Abe K", "Zed", 2, pytest.approx(1 + 1 / (MAX_SMALL_TEAM_SIZE + 1)), 2030)
    ]


def test_review_lag_percentiles_are_not_interpolated_and_ties_share_rank(
    spark, data_dir_with
):
    def make_reviewed_citation(uid: int, journal_id: str, lag_days: int) -> dict:
        status_dates = {"received": day(1), "accepted": day(1 + lag_days)}
        history = [
            {"pubstatus": status, "date": str(status_date)}
            for status, status_date in status_dates.items()
        ]
        return make_citation(uid, nlmuniqueid=journal_id, history=history)

    lags = [("a", 1), ("a", 2), ("a", 3), ("a", 10), ("a", -1), ("b", 2), ("c", 9)]
    citations = [make_reviewed_citation(uid, *case) for uid, case in enumerate(lags)]
    assert values(journal_review_lag(spark, data_dir_with(citations=citations))) == [
        ("a", 4, 4.0, 2, 10, 1),
        ("b", 1, 2.0, 2, 2, 1),
        ("c", 1, 9.0, 9, 9, 3),
    ]
