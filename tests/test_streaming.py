"""Tests for streaming from live landing directories: restarts, late data and batch replays.

All records, including the corrupt bodies and lines, are synthetic.
"""

from __future__ import annotations

import pytest
from pyspark.errors import StreamingQueryException

from citelake.layout import OutputLayout
from citelake.schema import TABLE_SCHEMAS
from citelake.sources.snapshots import SnapshotTable
from citelake.sources.tables import table_path
from citelake.streaming import (
    fetch_matches,
    fetch_matches_sql,
    monitors,
    monitors_sql,
    records,
    records_sql,
)
from tests.rows import (
    assert_same_table,
    make_citation,
    copy,
    make_raw_record,
    create_df,
    make_summary_response,
    run_sql,
    make_search_response,
    values,
)


@pytest.fixture
def live_dir(data_dir_with):
    landing_tables = dict.fromkeys(
        ["search_responses", "summary_responses", "raw_records"]
    )
    return data_dir_with(citations=[make_citation(1, title="stored")], **landing_tables)


@pytest.fixture
def land(spark, live_dir):
    def append_rows(table_name: str, *rows: dict) -> None:
        writer = (
            create_df(spark, list(rows), TABLE_SCHEMAS[table_name]).coalesce(1).write
        )
        writer.parquet(
            table_path(live_dir, table_name), mode="append", partitionBy="ds"
        )

    return append_rows


def test_late_response_does_not_overwrite_newer_record(spark, live_dir, land, out_dir):
    land(
        "summary_responses",
        make_summary_response(1, 2, copy("1", title="newer"), copy("x")),
    )
    records.stream_upsert_store(spark, live_dir, out_dir, live=True)
    late_response = make_summary_response(
        2, 1, copy("1", title="older"), copy("2", title="late")
    )
    land("summary_responses", late_response, make_summary_response(3, 1, body="{"))

    store_df = records.stream_upsert_store(spark, live_dir, out_dir, live=True)

    assert values(store_df, "uid", "title", "response_id") == [
        (1, "newer", 1),
        (2, "late", 2),
    ]
    quarantine_df = spark.read.parquet(
        OutputLayout(spark, out_dir).quarantine("streamed-responses")
    )
    reasons = values(quarantine_df, "response_id", "reason", "entry_nos")
    assert reasons == [(1, "invalid_uid", [1]), (3, "not_json", None)]


def test_batch_upsert_is_idempotent(spark, out_dir):
    layout = OutputLayout(spark, out_dir)
    citations_df = create_df(
        spark, [make_citation(uid) for uid in range(9)], TABLE_SCHEMAS["citations"]
    )
    store = records.open_live_store(layout, citations_df)
    batch_df = create_df(
        spark,
        [make_summary_response(1, 1, copy("1"), copy("20"))],
        TABLE_SCHEMAS["summary_responses"],
    )

    records.upsert_responses(batch_df, 0, store, layout)
    snapshot = store.snapshots.current()
    records.upsert_responses(batch_df, 0, store, layout)

    assert store.snapshots.current() == snapshot


def test_restart_does_not_duplicate_contents_or_alerts(spark, live_dir, land, out_dir):
    def run_streams() -> tuple[list, list]:
        contents_df = records.stream_drop_redeliveries(
            spark, live_dir, out_dir, live=True
        )
        alerts_df = records.stream_record_alerts(spark, live_dir, out_dir, live=True)
        return values(contents_df, "uid", "recordstatus"), values(
            alerts_df, "uid", "alert", "copy_id"
        )

    land("raw_records", make_raw_record(5, 1, "2"), make_raw_record(6, 1, "1"))
    assert run_streams() == ([(1, None), (2, None)], [(2, "new", 5)])
    reformatted_record = make_raw_record(3, 1, "02", pubdate="2031-01-05", issue="NA")
    land(
        "raw_records",
        reformatted_record,
        make_raw_record(7, 1, "1", recordstatus="indexed"),
    )
    assert run_streams() == (
        [(1, None), (1, "indexed"), (2, None)],
        [(1, "indexed", 7), (2, "new", 3)],
    )


def test_matches_response_that_arrives_before_its_search(
    spark, live_dir, land, out_dir
):
    def run_match_stream() -> list[tuple]:
        matches_df = fetch_matches.stream_search_fetch_match(
            spark, live_dir, out_dir, live=True
        )
        return values(matches_df, "search_id", "complete")

    land("search_responses", make_search_response(2, 9, [1]))
    land("summary_responses", make_summary_response(1, 1, search_id=1))
    unmatched_table = OutputLayout(spark, out_dir).table("unmatched-responses")
    assert (run_match_stream(), unmatched_table.current().n_rows) == ([(2, False)], 1)
    land("search_responses", make_search_response(1, 1, [1]))
    assert (run_match_stream(), unmatched_table.current().n_rows) == (
        [(1, True), (2, False)],
        0,
    )


def test_second_replay_ingests_new_rows_and_keeps_one_state_row_per_key(
    spark, data_dir_with, out_dir
):
    raw_records = [
        make_raw_record(n, 1, "1", title=f"content {n % 2}") for n in range(300)
    ]
    records.stream_drop_redeliveries(
        spark, data_dir_with(raw_records=raw_records), out_dir
    )
    updated_dir = data_dir_with(
        raw_records=[*raw_records, make_raw_record(300, 2, "2", title="new")]
    )

    contents_df = records.stream_drop_redeliveries(spark, updated_dir, out_dir)

    assert values(contents_df, "title") == [("content 0",), ("content 1",), ("new",)]
    assert (
        OutputLayout(spark, out_dir).table("streams/contents/seen").current().n_rows
        == 3
    )


def test_small_batch_lookup_prunes_scan_of_multi_file_store(spark, out_dir, configure):
    configure(
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "10"}
    )
    store = records.open_live_store(
        OutputLayout(spark, out_dir), spark.range(5000).toDF("uid").repartition(3)
    )
    store.compact()

    matched_df = store.read_near(
        create_df(spark, [(17,), (4999,), (None,)], "uid bigint"), 3
    )

    assert sorted(row.uid for row in matched_df.collect()) == [17, 4999]
    scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert len(matched_df.inputFiles()) == 10
    assert scan.metrics().apply("numOutputRows").value() < 1500


def test_small_replay_limits_state_partitions(spark, awkward_dir, out_dir, configure):
    configure({"spark.sql.shuffle.partitions": "200"})
    monitors.stream_landing_monitor(spark, awkward_dir, out_dir)
    state_metadata_df = spark.read.load(
        f"{out_dir}/streams/landing/progress", "state-metadata"
    )
    assert set(values(state_metadata_df, "numPartitions")) == {
        (spark.sparkContext.defaultParallelism,)
    }
    assert spark.conf.get("spark.sql.shuffle.partitions") == "200"


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (monitors.stream_landing_monitor, monitors_sql.LANDING_HOURS),
        (monitors.stream_quality_gate, monitors_sql.LIVE_CHECKS),
        (fetch_matches.stream_search_fetch_match, fetch_matches_sql.FETCH_MATCHES),
        (records.stream_record_alerts, records_sql.RECORD_ALERTS),
        (records.stream_drop_redeliveries, records_sql.DISTINCT_CONTENTS),
    ],
    ids=["landing", "quality", "fetches", "alerts", "contents"],
)
def test_crash_between_publish_and_checkpoint_does_not_double_count(
    spark, awkward_dir, out_dir, monkeypatch, job, expected
):
    original_publish = SnapshotTable.publish

    def publish_and_crash(table, *args):
        snapshot = original_publish(table, *args)
        if snapshot.n_rows and not table.root.endswith("answered-alerts"):
            raise OSError("made-up outage")
        return snapshot

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(SnapshotTable, "publish", publish_and_crash)
        job(spark, awkward_dir, out_dir)

    assert_same_table(job(spark, awkward_dir, out_dir), run_sql(expected, awkward_dir))
