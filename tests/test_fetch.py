"""Tests for fetching from a fake service. No network access is required."""

from __future__ import annotations

import io
import urllib.request
from urllib.error import HTTPError

import pytest

from citelake.plans import fetch
from citelake.plans.loads import backfill_load
from citelake.runtime import register_pickle_by_value
from citelake.schema import TABLE_SCHEMAS
from citelake.sources import service
from citelake.sources.service import (
    NO_RESPONSE_STATUS,
    FetchPolicy,
    HttpTransport,
    send_with_retries,
)
from citelake.sources.tables import read_table
from tests import rows
from tests.rows import copy, day, feed, make_search_response, make_summary_body, values

register_pickle_by_value(__name__)
register_pickle_by_value(rows.__name__)

OK_RESPONSE = (200, make_summary_body())


def made_up_service(request: dict) -> tuple[int, str]:
    """Return the requested summaries, N IDs for search term N, or 400 for a non-numeric term."""
    params = request["parameters"]
    if request["kind"] == "summary":
        return 200, make_summary_body(*map(copy, params["id"].split(",")))
    if not params["term"].isdigit():
        return 400, f"bad term: {params['term']}"
    return 200, make_search_response(0, 1, range(int(params["term"])))["body"]


@pytest.mark.parametrize(
    ("replies", "waits", "answered"),
    [
        ([OK_RESPONSE], [1], True),
        (
            [(NO_RESPONSE_STATUS, None), (429, ""), (200, '{"result": {'), OK_RESPONSE],
            [1, 6, 11, 21],
            True,
        ),
        ([(503, "")] * 4, [1, 6, 11, 21], False),
        ([(404, "")], [1], False),
    ],
)
def test_retries_transient_failures_with_exponential_backoff(
    monkeypatch, replies, waits, answered
):
    actual_waits = []
    monkeypatch.setattr(service.time, "sleep", actual_waits.append)
    response = send_with_retries(
        {"kind": "summary"}, lambda r: replies[r["attempt"]], FetchPolicy()
    )
    assert actual_waits == waits
    assert (response["attempts"], response["answered"]) == (len(replies), answered)
    assert (response["http_status"], response["body"]) == replies[-1]


def test_http_transport_encodes_parameters_and_maps_errors_to_statuses(monkeypatch):
    ok_response = io.BytesIO(b"found")
    ok_response.status = 200
    outcomes = [
        ok_response,
        HTTPError("", 429, "", {}, io.BytesIO(b"slow down")),
        TimeoutError(),
    ]
    calls = []

    def fake_urlopen(request, timeout):
        calls.append((request.get_method(), request.full_url, request.data))
        if isinstance(outcome := outcomes.pop(0), Exception):
            raise outcome
        return outcome

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    send = HttpTransport(
        "https://service.invalid/search", "https://service.invalid/summary"
    )

    assert send(
        {"kind": "search", "parameters": {"db": "x", "term": "R&D CD4+ 5% é"}}
    ) == (200, "found")
    assert send({"kind": "summary", "parameters": {"id": "1,2"}}) == (429, "slow down")
    assert send({"kind": "summary", "parameters": {"id": "1,2"}}) == (
        NO_RESPONSE_STATUS,
        None,
    )
    assert calls[:2] == [
        (
            "GET",
            "https://service.invalid/search?db=x&term=R%26D+CD4%2B+5%25+%C3%A9",
            None,
        ),
        ("POST", "https://service.invalid/summary", b"id=1,2"),
    ]


def test_fetched_days_are_written_in_request_order_and_can_be_loaded(
    spark, data_dir_with, monkeypatch
):
    feeds = [
        feed(1, "250"),
        feed(2, "0"),
        feed(3, "R&D CD4+"),
        feed(4, "3", start_date=day(2)),
    ]
    feeds[0]["end_date"] = day(1)
    data_dir = data_dir_with(**dict.fromkeys(TABLE_SCHEMAS) | {"feeds": feeds})
    monkeypatch.setattr(fetch, "HttpTransport", lambda *urls: made_up_service)
    monkeypatch.setattr(service, "REQUESTS_PER_WAVE", 2)

    calls_df = fetch.fetch_day(spark, data_dir, day(1), "", "", requests_per_second=0)
    fetch.fetch_day(spark, data_dir, day(2), "", "", requests_per_second=0)

    assert values(calls_df.filter("NOT answered"), "feed_id", "http_status") == [
        (3, 400)
    ]
    searches = values(
        read_table(spark, data_dir, "search_responses"), "search_id", "feed_id"
    )
    assert searches == [(1, 1), (2, 2), (3, 3), (4, 2), (5, 3), (6, 4)]
    bad_requests_df = read_table(spark, data_dir, "search_responses").filter(
        "http_status = 400"
    )
    assert set(values(bad_requests_df, "body")) == {("bad term: R&D CD4+",)}
    summaries_df = read_table(spark, data_dir, "summary_responses")
    response_order = values(summaries_df, "response_id", "search_id", "chunk_no")
    assert response_order == [(1, 1, 0), (2, 1, 1), (3, 1, 2), (4, 6, 0)]
    daily_counts_df = backfill_load(spark, data_dir).groupBy("loaded_ds").count()
    assert values(daily_counts_df) == [(day(1), 247), (day(2), 3)]
