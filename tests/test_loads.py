"""End-to-end load tests: reruns, quality checks, crashes and rollback. All records are synthetic."""

from __future__ import annotations

import json
from dataclasses import replace
from pathlib import Path

import pytest

from citelake.audits.csv_files import distinct_ids_three_days
from citelake.layout import OutputLayout
from citelake.plans import loads, recovery, staging, store
from citelake.plans.landing import transform_to_csv
from citelake.schema import RECORD_FIELDS, TABLE_SCHEMAS, wire_name
from citelake.sources.snapshots import SnapshotTable
from tests.rows import (
    assert_same_table,
    make_authors,
    make_citation,
    copy,
    csv_line,
    day,
    fail_first_task_attempts,
    create_df,
    make_summary_response,
    values,
)

STORED_CITATIONS = [make_citation(1, title="stored"), make_citation(9, title="stored")]
THREE_DAY_RESPONSES = [
    make_summary_response(
        1,
        1,
        copy("1", title="early"),
        copy("2", title="day 1"),
        copy("3", title="day 1"),
    ),
    make_summary_response(
        2, 1, copy("1", title="late"), copy("4", title="dated"), copy("4", epubdate="")
    ),
    make_summary_response(
        3, 2, copy("2", title="NA"), copy("3", title="undated", pubdate="2031 Spring")
    ),
    make_summary_response(4, 2, body="<html>made-up error page"),
    make_summary_response(
        5, 3, copy("5", title="day 3", srcdate="soon"), {"uid": "6", "error": "unknown"}
    ),
]
EXPECTED_AFTER_THREE_DAYS = [
    (1, "late", day(1)),
    (2, None, day(2)),
    (3, "day 1", day(1)),
    (5, "day 3", day(3)),
    (9, "stored", None),
]
UID_COLLISION_RESPONSE = make_summary_response(6, 2, copy("02"))


@pytest.fixture
def loader(spark, out_dir):
    layout = OutputLayout(spark, out_dir)
    return loads.Loader(
        layout,
        store.open_store(
            layout, create_df(spark, STORED_CITATIONS, TABLE_SCHEMAS["citations"])
        ),
    )


@pytest.fixture
def landed(spark):
    return lambda *rows: create_df(
        spark, list(rows), TABLE_SCHEMAS["summary_responses"]
    )


def collect_titles(df) -> list[tuple]:
    return values(df, "uid", "title", "loaded_ds")


def test_backfill_matches_daily_loads(spark, loader, landed, data_dir_with):
    outcomes = [
        loader.load_day(landed(*THREE_DAY_RESPONSES), day(n)) for n in (1, 2, 3, 4)
    ]

    assert collect_titles(loader.store.read()) == EXPECTED_AFTER_THREE_DAYS
    row_counts = [
        (o.rows_before, o.inserted, o.updated, o.rows_after) for o in outcomes
    ]
    assert row_counts == [(2, 2, 1, 4), (4, 0, 1, 4), (4, 1, 0, 5), (5, 0, 0, 5)]
    data_dir = data_dir_with(
        citations=STORED_CITATIONS, summary_responses=THREE_DAY_RESPONSES
    )
    assert_same_table(
        loads.backfill_load(spark, data_dir), loader.store.read().toArrow()
    )
    assert (
        collect_titles(recovery.load_archived_days(spark, data_dir, loader.layout.raw))
        == EXPECTED_AFTER_THREE_DAYS
    )


def test_daily_load_is_idempotent(loader, landed):
    def load_and_get_state() -> tuple:
        loader.load_day(landed(*THREE_DAY_RESPONSES), day(2))
        output_dirs = (
            loader.layout.raw,
            loader.layout.csv,
            loader.layout.quarantine("responses"),
        )
        return collect_titles(loader.store.read()), [
            len([*Path(d).rglob("part-*")]) for d in output_dirs
        ]

    first_state = load_and_get_state()
    assert first_state[1] == [1, 1, 1]
    assert load_and_get_state() == first_state


def test_failed_batch_stays_in_staging_and_leaves_store_unchanged(loader, landed):
    alerts = []
    alerting_loader = replace(loader, on_failure=lambda *args: alerts.append(args))

    outcome = alerting_loader.load_day(
        landed(
            *THREE_DAY_RESPONSES,
            UID_COLLISION_RESPONSE,
            make_summary_response(7, 2, copy("x")),
        ),
        day(2),
    )

    assert outcome.status == "failed"
    assert alerts == [(day(2), ["uid null_check", "uid unique_check"])]
    assert collect_titles(loader.store.read()) == [
        (1, "stored", None),
        (9, "stored", None),
    ]
    assert values(loader.layout.table("staging").read(), "uid") == [(None,), (2,), (2,)]


def test_strict_load_raises_on_unparseable_response(loader, landed):
    with pytest.raises(loads.UnreadableBodiesError, match="2031-03-02"):
        replace(loader, strict=True).load_days(
            landed(*THREE_DAY_RESPONSES), [day(1), day(2)]
        )
    assert loader.store.read().count() == len(STORED_CITATIONS)


@pytest.mark.parametrize(("reject_older", "title"), [(False, "day 1"), (True, None)])
def test_replay_overwrites_newer_rows_unless_reject_older_is_set(
    loader, landed, reject_older, title
):
    loader.load_days(landed(*THREE_DAY_RESPONSES), [day(2)])
    replace(loader, reject_older=reject_older).load_days(
        landed(*THREE_DAY_RESPONSES), [day(1)]
    )
    assert values(loader.store.read().filter("uid < 3"), "uid", "title") == [
        (1, "late"),
        (2, title),
    ]


def test_catch_up_retries_failed_and_blocked_days(loader, landed):
    outcomes = loader.catch_up(landed(*THREE_DAY_RESPONSES, UID_COLLISION_RESPONSE))
    assert [outcome.status for outcome in outcomes] == ["merged", "failed", "blocked"]

    assert [
        outcome.ds for outcome in loader.catch_up(landed(*THREE_DAY_RESPONSES))
    ] == [day(2), day(3)]
    assert collect_titles(loader.store.read()) == EXPECTED_AFTER_THREE_DAYS
    assert loader.catch_up(landed(*THREE_DAY_RESPONSES)) == []


def test_late_arriving_batch_does_not_overwrite_newer_rows(loader, landed):
    loader.catch_up(landed(*THREE_DAY_RESPONSES[2:]))
    loader.catch_up(landed(*THREE_DAY_RESPONSES))
    assert collect_titles(loader.store.read()) == EXPECTED_AFTER_THREE_DAYS


@pytest.mark.parametrize("stop", [1, 3])
def test_resumed_load_produces_same_ledger_for_any_stop_point(
    spark, data_dir_with, out_dir, stop
):
    data_dir = data_dir_with(
        citations=STORED_CITATIONS, summary_responses=THREE_DAY_RESPONSES
    )
    ledger_df = loads.resume_after_stop(spark, data_dir, out_dir, stop_at=day(stop))
    assert values(ledger_df) == [
        (day(1), "merged", 3, 2, 1, 4),
        (day(2), "merged", 1, 0, 1, 4),
        (day(3), "merged", 1, 1, 0, 5),
    ]
    assert collect_titles(store.read_store(spark, out_dir)) == EXPECTED_AFTER_THREE_DAYS


def test_crash_before_publish_causes_no_data_loss(spark, loader, landed, monkeypatch):
    loader.catch_up(landed(*THREE_DAY_RESPONSES), stop_at=day(2))
    assert values(loader.layout.table("staging").read(), "max(ds)") == [(day(2),)]
    published_titles = collect_titles(loader.store.read())
    original_publish = SnapshotTable.publish

    def fail_store_publish(table, *args):
        if table is loader.store.snapshots:
            raise OSError("made-up outage")
        return original_publish(table, *args)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(SnapshotTable, "publish", fail_store_publish)
        loader.catch_up(landed(*THREE_DAY_RESPONSES))
    assert (
        collect_titles(store.read_store(spark, loader.layout.root)) == published_titles
    )

    restarted_loader = loads.Loader(loader.layout, store.open_store(loader.layout))
    assert [
        outcome.ds
        for outcome in restarted_loader.catch_up(landed(*THREE_DAY_RESPONSES))
    ] == [day(2), day(3)]
    assert collect_titles(restarted_loader.store.read()) == EXPECTED_AFTER_THREE_DAYS


def test_task_retries_do_not_change_rows_or_counts(loader, landed):
    outcome = loader.load_day(
        fail_first_task_attempts(landed(*THREE_DAY_RESPONSES)), day(1)
    )
    assert (outcome.batch_rows, outcome.rows_after) == (3, 4)

    copy_table = loader.layout.table("copy")
    assert collect_titles(
        copy_table.replace(fail_first_task_attempts(loader.store.read()))
    ) == collect_titles(loader.store.read())
    assert copy_table.current().n_rows == 4


def test_rollback_restores_rows_and_ledger(spark, loader, landed, out_dir):
    loader.load_days(landed(*THREE_DAY_RESPONSES), [day(1)])
    day_one_titles = collect_titles(loader.store.read())
    loader.load_days(landed(*THREE_DAY_RESPONSES), [day(2)])

    versions_df = store.store_versions(spark, out_dir).filter(
        f"last_merged_ds = '{day(1)}'"
    )
    store.restore_store_version(spark, out_dir, values(versions_df, "version")[0][0])
    assert values(store.store_ledger(spark, out_dir), "ds") == [(day(1),)]
    assert collect_titles(store.read_store(spark, out_dir)) == day_one_titles

    expired_dirs = {
        path for (path,) in values(store.compact_store(spark, out_dir, kept_versions=1))
    }
    (remaining_dir,) = {
        str(path) for path in Path(out_dir, "store/data").iterdir()
    } - expired_dirs
    assert collect_titles(spark.read.parquet(remaining_dir)) == day_one_titles


def test_load_from_exported_csv_matches_load_from_responses(
    spark, awkward_dir, out_dir
):
    transform_to_csv(spark, awkward_dir, out_dir)
    loaded_df = staging.load_store_from_csv(
        spark, awkward_dir, csv_dir=OutputLayout(spark, out_dir).csv
    )
    assert_same_table(loaded_df, loads.backfill_load(spark, awkward_dir).toArrow())


def test_csv_load_stops_at_first_failed_batch(spark, data_dir_with):
    records = [(1, copy("1", title="a", lang=["eng"])), (2, copy("x")), (3, copy("3"))]
    lines = [
        {"line_id": n, "ds": day(n), "line": csv_line(record)} for n, record in records
    ]
    loaded_df = staging.load_store_from_csv(
        spark, data_dir_with(citations=STORED_CITATIONS, csv_lines=lines)
    )
    assert values(loaded_df, "uid", "title", "lang") == [
        (1, "a", ["eng"]),
        (9, "stored", None),
    ]


def test_loads_files_named_by_date(spark, data_dir_with, tmp_path):
    data_dir = data_dir_with(citations=STORED_CITATIONS)
    raw_dir = tmp_path / "raw"
    csv_dir = tmp_path / "csv"
    raw_dir.mkdir()
    csv_dir.mkdir()
    for ds in map(day, (1, 2, 3)):
        bodies = [row["body"] for row in THREE_DAY_RESPONSES if row["ds"] == ds]
        (raw_dir / f"{ds}.json").write_text(json.dumps(bodies))
    header = ",".join(map(wire_name, RECORD_FIELDS))
    line = csv_line(copy("2", title="two\nlines", authors=make_authors("D'Or L")))
    (csv_dir / f"{day(1)}.csv").write_text(f"{header}\n{line}\n")

    assert (
        collect_titles(recovery.load_archived_days(spark, data_dir, str(raw_dir)))
        == EXPECTED_AFTER_THREE_DAYS
    )
    loaded_df = staging.load_store_from_csv(
        spark, data_dir, csv_dir=str(csv_dir)
    ).filter("uid = 2")
    assert values(loaded_df, "title", "authors.name") == [("two\nlines", ["D'Or L"])]
    counts_df = distinct_ids_three_days(spark, data_dir, csv_dir=str(csv_dir))
    assert values(counts_df) == [(day(1), day(1), 1, 1)]


def test_on_failure_is_called_for_each_failed_batch(spark, data_dir_with):
    staged_rows = [make_citation(None, ds=day(1)), make_citation(1, ds=day(2))]
    staged_rows.append(make_citation(1, ds=day(3), pubdate=None))
    data_dir = data_dir_with(staged_citations=staged_rows)
    alerts = []
    staging.staging_column_checks(
        spark, data_dir, on_failure=lambda *args: alerts.append(args)
    )
    assert alerts == [(day(1), ["uid null_check"]), (day(3), ["pubdate null_check"])]
