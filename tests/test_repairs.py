"""Tests for refetching data that earlier runs missed, using a fake API."""

from __future__ import annotations

from functools import partial

from citelake.plans import repairs
from citelake.plans.loads import catch_up_load
from citelake.plans.requests import refetch_plan
from citelake.plans.store import read_store
from citelake.runtime import register_pickle_by_value
from citelake.sources.tables import read_table
from tests import rows
from tests.rows import (
    copy,
    day,
    feed,
    make_summary_response,
    make_search_response,
    make_summary_body,
    values,
    write_tables,
)

register_pickle_by_value(__name__)
register_pickle_by_value(rows.__name__)

REQUEST_COLUMNS = (
    "kind",
    "ds",
    "regexp_extract(query, '(id|mindate)=([^&]*)', 2) AS asked",
    "answered",
)


def made_up_service(request: dict, refused: str | None) -> tuple[int, str]:
    """Simulate the API: searches return UIDs 3 and 4; requests of kind ``refused`` get HTTP 400."""
    if request["kind"] == refused:
        return 400, "refused"
    if request["kind"] == "search":
        return 200, make_search_response(0, 1, [3, 4])["body"]
    return 200, make_summary_body(*map(copy, request["parameters"]["id"].split(",")))


def test_refetches_missing_days_and_records_until_complete(
    spark, tmp_path, monkeypatch
):
    # Runs 2 and 3 were missed, so no search covers day 1. UID 2 was listed but never delivered.
    data_dir = write_tables(
        tmp_path,
        by_day=True,
        feeds=[feed(1)],
        search_responses=[
            make_search_response(1, 1, [1, 2]),
            make_search_response(2, 4, [4]),
        ],
        summary_responses=[
            make_summary_response(1, 1, copy("1")),
            make_summary_response(2, 4, copy("4"), search_id=2),
        ],
    )
    run_load = partial(catch_up_load, spark, data_dir, out_dir=str(tmp_path / "out"))

    def run_refetch(refused: str | None = None) -> list[tuple]:
        transport = partial(made_up_service, refused=refused)
        monkeypatch.setattr(repairs, "HttpTransport", lambda *urls: transport)
        request_log_df = repairs.fetch_missed(
            spark, data_dir, day(4), "", "", requests_per_second=0
        )
        return values(request_log_df, *REQUEST_COLUMNS)

    run_load()
    assert run_refetch(refused="search") == [
        ("search", day(2), "2031/03/01", False),
        ("summary", day(4), "2", True),
    ]
    assert run_refetch(refused="summary") == [
        ("search", day(2), "2031/03/01", True),
        ("summary", day(4), "3", False),
    ]
    assert run_refetch() == [("summary", day(4), "3", True)]
    assert run_refetch() == []

    assert refetch_plan(spark, data_dir).collect() == []
    assert read_table(spark, data_dir, "search_responses").count() == 2
    run_load()
    assert values(read_store(spark, str(tmp_path / "out")), "uid") == [
        (1,),
        (2,),
        (3,),
        (4,),
    ]
