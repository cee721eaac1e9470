"""Tests for merges, fetch plans and API call audits on synthetic rows with hand-computed results."""

from __future__ import annotations

from datetime import datetime

from citelake.audits.feeds import feed_contribution
from citelake.audits.runs import service_reliability
from citelake.plans.history import bootstrap_store, store_as_of
from citelake.plans.requests import plan_link_fetches, refetch_plan
from citelake.plans.staging import append_to_temp, merge_metrics, merge_staging
from tests.rows import (
    make_citation,
    copy,
    day,
    make_raw_record,
    feed,
    make_summary_response,
    make_search_response,
    values,
)


def test_merge_upserts_full_rows_until_first_invalid_batch(spark, data_dir_with):
    citations = [
        make_citation(1, title="stored", pages="7"),
        make_citation(2, title="stored"),
    ]
    staged = [
        make_citation(1, ds=day(1), title="new"),
        make_citation(3, ds=day(1), title="new"),
    ]
    staged += [
        make_citation(3, ds=day(2)),
        make_citation(4, ds=day(3), epubdate=None),
        make_citation(5, ds=day(4)),
    ]
    data_dir = data_dir_with(citations=citations, staged_citations=staged)

    assert values(
        merge_staging(spark, data_dir), "uid", "title", "pages", "loaded_ds"
    ) == [
        (1, "new", None, day(1)),
        (2, "stored", None, None),
        (3, None, None, day(2)),
    ]
    assert values(merge_metrics(spark, data_dir)) == [
        (day(1), "merged", 2, 2, 1, 1, 3),
        (day(2), "merged", 1, 3, 0, 1, 3),
        (day(3), "failed", 1, 3, 0, 0, 3),
        (day(4), "blocked", 1, 3, 0, 0, 3),
    ]
    temp_table_rows = values(append_to_temp(spark, data_dir), "uid", "page")
    assert temp_table_rows == [
        (1, None),
        (1, "7"),
        *((uid, None) for uid in (2, 3, 3, 4, 5)),
    ]


def test_store_uses_latest_daily_last_copy_with_valid_dates(spark, data_dir_with):
    raw_records = [
        make_raw_record(1, 1, "1", title="first"),
        make_raw_record(2, 1, "01", title="last of day 1"),
    ]
    raw_records += [
        make_raw_record(3, 2, "1", title="shadowed"),
        make_raw_record(4, 2, "1", pubdate="2031 Spring"),
    ]
    raw_records += [
        make_raw_record(5, 2, "2", title="day 2"),
        make_raw_record(6, 1, "2", title="replay"),
    ]
    citations = [make_citation(2, title="stored"), make_citation(3, title="stored")]
    data_dir = data_dir_with(
        raw_records=[*raw_records, make_raw_record(7, 1, "x")], citations=citations
    )

    assert values(bootstrap_store(spark, data_dir), "uid", "title") == [
        (1, "last of day 1"),
        (2, "day 2"),
    ]
    before_day_2_df = store_as_of(spark, data_dir, moment=datetime(2031, 3, 2, 6))
    assert values(before_day_2_df, "uid", "title") == [
        (1, "last of day 1"),
        (2, "replay"),
        (3, "stored"),
    ]


def test_refetches_ids_not_delivered_on_or_after_last_listing(spark, data_dir_with):
    searches = [
        make_search_response(1, 1, [1, 2, 3, "x"]),
        make_search_response(2, 3, [1, 10]),
    ]
    responses = [
        make_summary_response(1, 1, copy("1"), copy("2"), {"uid": "3", "error": "gone"})
    ]
    requests_df = refetch_plan(
        spark, data_dir_with(search_responses=searches, summary_responses=responses)
    )
    assert values(requests_df, "feed_id", "chunk_no", "n_ids", "ids") == [
        (1, 0, 3, "1,3,10")
    ]


def test_plans_missing_link_targets_in_sorted_chunks_of_100(spark, data_dir_with):
    links = [
        *(f"cites {uid}" for uid in range(103, 0, -1)),
        "retracts 003",
        "likes 999",
    ]
    requests_df = plan_link_fetches(
        spark, data_dir_with(citations=[make_citation(1, refs=links), make_citation(2)])
    )
    assert values(requests_df) == [
        (0, 100, ",".join(map(str, range(3, 103)))),
        (1, 1, "103"),
    ]


def test_recovery_requires_successful_call_after_failure(spark, data_dir_with):
    statuses = [(1, 200), (1, 500), (2, 500), (2, 200), (3, 500)]
    searches = [
        make_search_response(n, ds, [], http_status=status)
        for n, (ds, status) in enumerate(statuses)
    ]
    report_df = service_reliability(spark, data_dir_with(search_responses=searches))
    assert values(report_df, "ds", "n_failed_calls", "n_recovered", "n_unanswered") == [
        (day(1), 1, 0, 0),
        (day(2), 1, 1, 0),
        (day(3), 1, 0, 1),
    ]


def test_feed_without_results_has_zero_contribution(spark, data_dir_with):
    searches = [
        make_search_response(1, 1, [1, 2]),
        make_search_response(2, 1, [2], feed_id=2),
        make_search_response(3, 1, [], feed_id=3),
    ]
    data_dir = data_dir_with(
        feeds=[*map(feed, (1, 2, 3, 4))], search_responses=searches
    )
    assert values(feed_contribution(spark, data_dir)) == [
        (1, 2, 1, 0.5),
        (2, 1, 0, 0.0),
        (3, 0, 0, None),
        (4, 0, 0, None),
    ]
