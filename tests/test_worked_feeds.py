"""Tests for search requests and responses against hand-computed results. All data is synthetic."""

from __future__ import annotations

from citelake.audits.feeds import feed_overlap, feed_volume_anomalies
from citelake.audits.runs import fetch_reconciliation
from citelake.plans.landing import response_schema_drift
from citelake.plans.requests import parse_search_responses, plan_search_requests
from citelake.schema import RECORD_FIELDS, wire_name
from tests.rows import (
    copy,
    day,
    feed,
    make_summary_response,
    make_search_response,
    values,
)


def test_plans_searches_up_to_latest_search_date(spark, data_dir_with):
    feeds = [
        feed(1, "R&D", end_date=day(1)),
        feed(2, start_date=day(2), end_date=day(9)),
        feed(3, start_date=day(4)),
    ]
    data_dir = data_dir_with(
        feeds=feeds, search_responses=[make_search_response(1, 3, [])]
    )
    requests_df = plan_search_requests(spark, data_dir)
    assert values(requests_df, "feed_id", "ds", "mindate", "maxdate") == [
        (1, day(1), "2031/02/27", "2031/02/28"),
        (2, day(2), "2031/02/28", "2031/03/01"),
        (2, day(3), "2031/03/01", "2031/03/02"),
    ]
    assert values(
        requests_df.filter("feed_id = 1"), "query", "raw_path", "csv_path"
    ) == [
        (
            "db=biblio&term=R&D&mindate=2031/02/27&maxdate=2031/02/28&datetype=mdat"
            "&retmax=10000&retmode=json",
            "raw-data/2031-03-01.json",
            "transformed-data/2031-03-01.csv",
        )
    ]


def test_truncated_search_counts_unlisted_matches_as_lost(spark, data_dir_with):
    searches = [
        make_search_response(1, 1, ["7", "7", "07"], count=10),
        make_search_response(2, 1, [], count="many"),
        make_search_response(3, 1, [7], http_status=500),
        make_search_response(4, 1, [], body='{"esearchresult": {"idlist": ["7"]}'),
    ]
    parsed_df = parse_search_responses(spark, data_dir_with(search_responses=searches))
    assert values(parsed_df.drop("feed_id", "ds")) == [
        (1, "ok", 10, 3, 2, True, 7),
        (2, "ok", None, 0, 0, False, 0),
        (3, "http_error", *[None] * 5),
        (4, "unreadable", *[None] * 5),
    ]


def test_schema_drift_reports_key_case_mismatch_as_unknown_and_missing(
    spark, data_dir_with
):
    complete_record = dict.fromkeys(map(wire_name, RECORD_FIELDS)) | {"uid": "1"}
    drifted_record = {
        "Title" if key == "title" else key: value
        for key, value in complete_record.items()
    }
    response = make_summary_response(
        1, 1, complete_record, drifted_record, {"uid": "2", "error": "not found"}
    )
    assert values(
        response_schema_drift(spark, data_dir_with(summary_responses=[response] * 2))
    ) == [
        (day(1), "Title", "unknown", 1, 2),
        (day(1), "title", "missing", 1, 2),
    ]


def test_feed_overlap_compares_numeric_ids_from_successful_searches(
    spark, data_dir_with
):
    searches = [
        make_search_response(1, 1, [1, 2, "x"]),
        make_search_response(2, 2, [2, 3]),
        make_search_response(3, 1, ["03", 4, "x"], feed_id=2),
        make_search_response(4, 1, [1], feed_id=3, http_status=500),
    ]
    overlap_df = feed_overlap(spark, data_dir_with(search_responses=searches))
    assert values(overlap_df) == [(1, 2, 3, 2, 1, 0.25)]


def test_volume_anomaly_requires_over_five_deviations_and_seven_days_of_counts(
    spark, data_dir_with
):
    counts_by_feed = {1: [20, 20, 20, 20, 25, 26, 14], 2: [20, 20, 20, 20, 20, 999]}
    searches = [
        make_search_response(10 * feed_id + day_no, day_no, [], count, feed_id=feed_id)
        for feed_id, daily_counts in counts_by_feed.items()
        for day_no, count in enumerate(daily_counts, 1)
    ]
    data_dir = data_dir_with(
        search_responses=[make_search_response(0, 1, [], 999), *searches]
    )
    assert values(feed_volume_anomalies(spark, data_dir)) == [
        (1, day(6), 26, 20.0, 0.0, "high"),
        (1, day(7), 14, 20.0, 0.0, "low"),
    ]


def test_reconciliation_classifies_listed_ids_as_delivered_errored_or_missing(
    spark, data_dir_with
):
    searches = [
        make_search_response(1, 1, [1, 1, 2, 3]),
        make_search_response(2, 1, []),
        make_search_response(3, 1, [], count=5),
    ]
    error_entries = [{"uid": uid, "error": "not found"} for uid in "12"]
    responses = [
        make_summary_response(1, 1, *error_entries),
        make_summary_response(2, 1, copy("1"), copy("03")),
        make_summary_response(3, 1, copy("3"), search_id=9),
    ]
    data_dir = data_dir_with(search_responses=searches, summary_responses=responses)
    assert values(fetch_reconciliation(spark, data_dir).drop("feed_id", "ds")) == [
        (1, 3, 1, 1, 1, 1, False),
        (2, 0, 0, 0, 0, 0, True),
        (3, 0, 0, 0, 0, 0, False),
    ]
