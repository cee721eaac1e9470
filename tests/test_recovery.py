"""Tests for rebuilds, rollbacks and late data, using synthetic records and hand-computed results."""

from __future__ import annotations

from pathlib import Path

import pytest

from citelake.layout import OutputLayout
from citelake.plans import loads, recovery, store
from tests.rows import make_citation, copy, day, make_summary_response, values


def read_stored_titles(spark, out_dir: str) -> list[tuple]:
    return values(store.read_store(spark, out_dir), "uid", "title")


def make_late_response(response_id: int, day_no: int, *records: dict) -> dict:
    return make_summary_response(response_id, day_no + 1, *records, ds=day(day_no))


def test_rebuild_replaces_store_and_leaves_archive_unchanged(
    spark, data_dir_with, out_dir
):
    responses = [
        make_summary_response(1, 1, body=None),
        make_summary_response(2, 1, body="<p>"),
        make_summary_response(3, 1, copy("1")),
    ]
    responses += [
        make_summary_response(4, 2, copy("x")),
        make_summary_response(5, 3, copy("3")),
    ]
    data_dir = data_dir_with(summary_responses=responses, citations=[make_citation(9)])
    alerts = []
    rebuilt_df = recovery.load_from_archive(
        spark, data_dir, out_dir, lambda *args: alerts.append(args)
    )
    assert values(rebuilt_df, "uid", "loaded_ds", "item_no") == [(1, day(1), 1)]
    assert alerts == [(day(2), ["uid null_check"])]

    archive_dir = OutputLayout(spark, out_dir).raw
    original_files = {
        path: path.read_bytes() for path in Path(archive_dir).rglob("*.json")
    }
    assert values(recovery.rebuild_store(spark, archive_dir, out_dir)) == values(
        rebuilt_df
    )
    assert {
        path: path.read_bytes() for path in Path(archive_dir).rglob("*.json")
    } == original_files


def test_rollback_removes_restores_or_keeps_each_row(spark, data_dir_with, out_dir):
    uids_by_day = {1: [2], 2: [1, 3], 3: [3], 4: [None]}
    staged_rows = [
        make_citation(uid, ds=day(n), title=f"day {n}")
        for n in uids_by_day
        for uid in uids_by_day[n]
    ]
    data_dir = data_dir_with(
        citations=[make_citation(1, title="stored")], staged_citations=staged_rows
    )

    rollback_df = recovery.roll_back_store(spark, data_dir, out_dir, bad_day=day(2))

    assert values(rollback_df, "uid", "title", "action", "undone_ds", "ledger_ds") == [
        (1, "stored", "restored", day(2), day(1)),
        (2, "day 1", "kept", None, day(1)),
        (3, None, "removed", day(3), day(1)),
    ]
    restored_version = OutputLayout(spark, out_dir).table("store").current()
    assert values(store.undo_days(spark, out_dir, day(2)), "ds") == [(day(1),)]
    assert OutputLayout(spark, out_dir).table("store").current() == restored_version


def test_late_responses_are_reloaded_without_overwriting_newer_rows(
    spark, data_dir_with, out_dir
):
    responses = [
        make_summary_response(
            1, 1, copy("1", title="a"), copy("2", title="a"), copy("3", title="a")
        ),
        make_summary_response(2, 3, copy("3", title="newest")),
        make_late_response(3, 1, copy("2", title="b"), copy("4", title="b")),
        make_late_response(4, 2, copy("4", title="b")),
    ]
    data_dir = data_dir_with(summary_responses=responses)

    assert values(recovery.reload_late_days(spark, data_dir, out_dir)) == [
        (day(1), 1, 1, "same"),
        (day(1), 2, 3, "changed"),
        (day(1), 3, 1, "older"),
        (day(1), 4, 3, "added"),
        (day(2), 4, 4, "same"),
    ]
    assert read_stored_titles(spark, out_dir) == [
        (1, "a"),
        (2, "b"),
        (3, "newest"),
        (4, "b"),
    ]
    assert recovery.reload_grown_days(spark, data_dir, out_dir).collect() == []


def test_catch_up_loads_late_response_for_already_merged_day(
    spark, data_dir_with, out_dir
):
    responses = [
        make_summary_response(1, 1, copy("1", title="day 1")),
        make_summary_response(2, 2, copy("1", title="day 2")),
    ]
    loads.catch_up_load(spark, data_dir_with(summary_responses=responses), out_dir)
    responses.append(make_late_response(3, 1, copy("2", title="late")))
    loads.catch_up_load(spark, data_dir_with(summary_responses=responses), out_dir)
    assert read_stored_titles(spark, out_dir) == [(1, "day 2"), (2, "late")]


def test_in_order_load_raises_when_earlier_day_failed(spark, data_dir_with, out_dir):
    data_dir = data_dir_with(
        summary_responses=[
            make_summary_response(1, 1, copy("x")),
            make_summary_response(2, 2, copy("2")),
        ]
    )
    loads.daily_load(spark, data_dir, out_dir, day(1))
    with pytest.raises(loads.EarlierDayNotMergedError, match="2031-03-01"):
        loads.daily_load(spark, data_dir, out_dir, day(2), in_order=True)
    assert read_stored_titles(spark, out_dir) == []
