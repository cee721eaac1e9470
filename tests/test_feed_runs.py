"""Tests for replaying API calls into the store, with synthetic data and hand-computed results."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq

from citelake.layout import OutputLayout
from citelake.plans import feed_runs, fetch
from citelake.plans.feed_runs import (
    feed_run_ledger,
    evaluate_feed_runs,
    search_to_store,
)
from citelake.plans.fetch import REPLAYED_FOLDER, FetchResult, fetch_summaries
from citelake.plans.linked_records import fetch_linked_records
from citelake.plans.store import read_store
from citelake.runtime import write_scratch_table
from citelake.sources.daily_csv import read_daily_csv
from citelake.sources.tables import read_table
from tests.rows import (
    make_citation,
    copy,
    day,
    make_raw_record,
    feed,
    create_df,
    get_physical_plan,
    make_summary_response,
    make_search_response,
    values,
)


def wrap_with_row_counter(spark, step):
    """Return a wrapped ``step`` and an accumulator counting its output rows on every evaluation."""
    row_counter = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            row_counter.add(batch.num_rows)
            yield batch

    def wrapped_step(*args):
        df = step(*args)
        return df.mapInArrow(count_rows, df.schema)

    return wrapped_step, row_counter


def test_replays_recorded_calls_until_first_success(spark, data_dir_with, out_dir):
    searches = [
        make_search_response(10, 1, range(101)),
        *(make_search_response(n, 1, [], http_status=500) for n in range(11, 16)),
    ]
    searches += [
        *(make_search_response(n, 3, [], http_status=500) for n in range(20, 26)),
        make_search_response(26, 3, []),
    ]
    valid_response = make_summary_response(8, 1, copy("1"), search_id=10)
    responses = [
        make_summary_response(7, 1, search_id=10, body="{"),
        valid_response,
        valid_response,
        make_summary_response(9, 1, search_id=10),
    ]
    data_dir = data_dir_with(
        feeds=[feed(1)], search_responses=searches, summary_responses=responses
    )

    calls_df = fetch_summaries(spark, data_dir, out_dir)

    assert values(calls_df, "ds", "chunk_no", "attempts", "answered") == [
        (day(1), None, 1, True),
        (day(1), 0, 2, True),
        (day(1), 1, 0, False),
        (day(2), None, 0, False),
        (day(3), None, 7, True),
    ]
    landed_df = read_table(spark, f"{out_dir}/{REPLAYED_FOLDER}", "summary_responses")
    assert values(landed_df, "search_id", "body") == [(1, valid_response["body"])]


def test_failed_run_blocks_only_its_own_feed_across_jobs(spark, data_dir_with, out_dir):
    runs = [(feed_id, n) for feed_id in (1, 2, 3) for n in (1, 2, 3)]
    searches = [make_search_response(10 * f + n, n, [n], feed_id=f) for f, n in runs]
    responses = [
        make_summary_response(
            10 * f + n,
            n,
            copy("x" if (f, n) == (3, 1) else str(n)),
            search_id=10 * f + n,
        )
        for f, n in runs
        if (f, n) != (2, 2)
    ]
    feeds = [feed(1), feed(2), feed(3)]
    data_dir = data_dir_with(
        feeds=feeds, search_responses=searches, summary_responses=responses
    )

    search_to_store(spark, data_dir, out_dir, last=day(2))
    store_df = search_to_store(spark, data_dir, out_dir, first=day(3))

    assert values(store_df, "uid", "loaded_ds", "feed_id") == [
        (1, day(1), 2),
        (2, day(2), 1),
        (3, day(3), 1),
    ]
    unmerged_runs_df = feed_run_ledger(spark, out_dir).filter("status <> 'merged'")
    assert values(unmerged_runs_df, "feed_id", "ds", "status", "causes") == [
        (2, day(2), "failed", ["summary unanswered"]),
        (2, day(3), "blocked", ["waits for 2031-03-02"]),
        (3, day(1), "failed", ["uid null_check"]),
        (3, day(2), "blocked", ["waits for 2031-03-01"]),
        (3, day(3), "blocked", ["waits for 2031-03-01"]),
    ]
    layout = OutputLayout(spark, out_dir)
    assert [
        len([*Path(folder).glob("ds=*")]) for folder in (layout.raw, layout.csv)
    ] == [3, 3]


def test_planned_requests_and_accepted_rows_are_computed_once(
    spark, data_dir_with, out_dir, monkeypatch
):
    runs = [(1, 1), (1, 2), (2, 1), (3, 1), (4, 1)]
    searches = [make_search_response(10 * f + n, n, [7], feed_id=f) for f, n in runs]
    responses = [
        make_summary_response(
            10 * f + n,
            n,
            copy(None if f == 3 else "7", title=f"{f}"),
            search_id=10 * f + n,
        )
        for f, n in runs[:-1]
    ]
    feeds = [feed(feed_id) for feed_id in (1, 2, 3, 4)]
    data_dir = data_dir_with(
        feeds=feeds, search_responses=searches, summary_responses=responses * 2
    )
    id_chunks, planned_counter = wrap_with_row_counter(spark, fetch.id_chunks)
    salted_join, accepted_counter = wrap_with_row_counter(spark, feed_runs.salted_join)
    monkeypatch.setattr(fetch, "id_chunks", id_chunks)
    monkeypatch.setattr(feed_runs, "salted_join", salted_join)
    failures = []

    store_df = search_to_store(
        spark, data_dir, out_dir, on_failure=lambda *args: failures.append(args)
    )

    assert values(store_df, "uid", "title", "loaded_ds", "feed_id") == [
        (7, "1", day(2), 1)
    ]
    assert values(
        read_daily_csv(spark, OutputLayout(spark, out_dir).csv), "ds", "title"
    ) == [(day(1), "2"), (day(2), "1")]
    assert failures == [
        (day(1), ["summary unanswered", "uid null_check"]),
        (day(2), ["search unanswered"]),
    ]
    assert (planned_counter.value, accepted_counter.value) == (5, 3)


def test_responses_are_read_once_and_written_in_request_order(spark, out_dir):
    rows = [(feed_id, day(n)) for feed_id in range(25) for n in (2, 1)]
    requests_df = create_df(spark, rows, "feed_id bigint, ds date")
    response_exprs = [
        "1 AS attempts",
        "200 AS http_status",
        "localtimestamp() AS fetched_at",
        "'' AS body",
    ]
    service, response_counter = wrap_with_row_counter(
        spark, lambda _, df: df.selectExpr("*", *response_exprs).repartition(3)
    )

    numbered_df = fetch.assign_call_ids(
        "search", requests_df, ["ds", "feed_id"], out_dir
    )
    fetch.send_and_land("search", numbered_df, service, out_dir)

    files = sorted(Path(out_dir).glob("search_responses.parquet/ds=*/*.parquet"))
    landed_ids = [
        n for file in files for n in pq.read_table(file)["search_id"].to_pylist()
    ]
    assert landed_ids == [*range(1, 51)]
    assert response_counter.value == 50


def test_finds_unresolved_failures_with_single_scan_of_searches(spark, empty_dir):
    calls_schema = "feed_id bigint, ds date, kind string, answered boolean"
    scheduled_runs = [(1, 1), (1, 1), (2, 2), (None, 1)]
    searches_df = create_df(
        spark,
        [(feed_id, day(n), "search", True) for feed_id, n in scheduled_runs],
        calls_schema,
    )
    fetch_result = FetchResult(
        write_scratch_table(searches_df, "searches"), create_df(spark, [], calls_schema)
    )
    staged_df = read_table(spark, empty_dir, "staged_citations").selectExpr(
        "*", "1L AS feed_id"
    )
    failed_runs = [
        (feed_id, day(1), "failed", ["uid null_check"]) for feed_id in (1, 2, None)
    ]
    previous_runs_df = create_df(
        spark,
        failed_runs,
        "feed_id bigint, ds date, status string, causes array<string>",
    )

    runs_df = evaluate_feed_runs(fetch_result, staged_df, previous_runs_df)

    assert get_physical_plan(runs_df).count("FileScan parquet [feed_id") == 1
    assert values(runs_df) == [
        (None, day(1), "failed", ["uid null_check"], 0),
        (1, day(1), "merged", [], 0),
        (2, day(2), "blocked", ["waits for 2031-03-01"], 0),
    ]


def test_link_traversal_follows_dated_records_and_terminates_on_cycles(
    spark, data_dir_with, out_dir
):
    citations = [
        make_citation(
            1, title="stored", refs=["cites 2", "updates 02", "cites 8", "cites 9"]
        )
    ]
    raw_records = [
        make_raw_record(1, 2, "2", refs=["cites 3", "cites 2", "cites 1"]),
        make_raw_record(2, 1, "2", refs=["cites 7"]),
        make_raw_record(3, 1, "3", refs=["retracts 2"]),
        make_raw_record(4, 1, "8", pubdate="", refs=["cites 7", "cites 3"]),
        make_raw_record(5, 1, "1", title="newer"),
    ]

    requested_df = fetch_linked_records(
        spark, data_dir_with(citations=citations, raw_records=raw_records), out_dir
    )

    assert values(
        requested_df, "uid", "round_no", "outcome", "copy_id", "n_linked_from"
    ) == [
        (2, 1, "added", 1, 2),
        (3, 2, "added", 3, 1),
        (8, 1, "undated", 4, 1),
        (9, 1, "not_found", None, 1),
    ]
    assert values(read_store(spark, out_dir), "uid", "title") == [
        (1, "stored"),
        (2, None),
        (3, None),
    ]
