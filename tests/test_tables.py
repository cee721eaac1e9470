"""Tests for atomically published snapshot tables and keyed tables."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest

from citelake.operators import joins
from citelake.operators.quality import KeyViolation
from citelake.runtime import get_shared_dir
from citelake.sources import keyed_table
from citelake.sources.keyed_table import KeyedTable
from citelake.sources.snapshots import Part, SnapshotTable
from tests.rows import create_df, get_physical_plan, values


@pytest.fixture
def table(spark, out_dir):
    return SnapshotTable(spark, out_dir)


@pytest.fixture
def rows(spark):
    return lambda *pairs: create_df(spark, list(pairs), "uid bigint, title string")


@pytest.fixture
def store(table, rows):
    return KeyedTable(table, ["uid"], rows(*((uid, "seed") for uid in range(20))))


def test_reading_unpublished_table_raises(table):
    assert table.current() is None
    with pytest.raises(FileNotFoundError):
        table.read()


def test_current_returns_highest_version(table, rows):
    for version in range(1, 11):
        table.publish(table.current(), rows().schema, [])
        assert table.current().number == version


def test_failed_write_leaves_previous_version_readable(spark, table, rows):
    table.replace(rows((1, "old")))
    failing_df = spark.range(9).selectExpr(
        "id AS uid", "IF(id = 8, raise_error('lost'), '') AS title"
    )
    with pytest.raises(Exception, match="lost"):
        table.replace(failing_df)
    assert values(table.read()) == [(1, "old")]


def test_publish_rejects_conflicting_write(table, rows):
    table.replace(rows((1, "first")))
    with pytest.raises(FileExistsError):
        table.publish(None, rows().schema, [])
    assert values(table.read()) == [(1, "first")]


def test_append_does_not_modify_existing_files(table, rows):
    table.append(rows((1, "a")))
    mtimes_before = {
        path: path.stat().st_mtime_ns for path in Path(table.root).rglob("*.parquet")
    }
    table.append(rows((1, "a"), (None, "b")))
    assert values(table.read()) == [(None, "b"), (1, "a"), (1, "a")]
    assert mtimes_before == {path: path.stat().st_mtime_ns for path in mtimes_before}


def test_expires_only_folders_unreferenced_by_retained_versions(table, rows):
    for title in "abc":
        table.replace(rows((1, title)))
    table.restore(1)
    assert values(table.read()) == [(1, "a")]
    assert table.expired_folders(2) == [
        f"{table.root}/{table.version(2).parts[0].folder}"
    ]


def test_restore_raises_when_data_files_are_missing(table, rows):
    table.publish(None, rows().schema, [Part("data/gone", 1)])
    table.replace(rows((1, "kept")))
    with pytest.raises(FileNotFoundError):
        table.restore(1)
    assert values(table.read()) == [(1, "kept")]


def test_upsert_writes_only_batch_rows(store, table, rows):
    store.upsert(rows((1, "first"), (50, "first")))
    previous_parts = table.current().parts
    store.upsert(rows((50, None)), notes={"done": True})

    assert table.current().parts[:-1] == previous_parts
    assert [part.n_rows for part in table.current().parts] == [20, 2, 1]
    subset_df = store.read().filter("uid IN (0, 1, 50)")
    assert values(subset_df) == [(0, "seed"), (1, "first"), (50, None)]
    assert store.notes() == {"done": True}
    assert values(store.read(1).filter("uid = 1")) == [(1, "seed")]


def test_compaction_preserves_rows(store, table, rows, monkeypatch):
    monkeypatch.setattr(keyed_table, "MAX_BATCH_FOLDERS", 2)
    expected = dict.fromkeys(range(20), "seed")
    for batch_id, uids in enumerate([[1, 2], [2, 30], [30], range(10, 25), [1]]):
        batch = dict.fromkeys(uids, f"batch {batch_id}")
        store.upsert(rows(*batch.items()))
        expected |= batch
        assert values(store.read()) == sorted(expected.items())
        assert len(table.current().parts) <= 3
    assert [part.n_rows for part in table.current().parts] == [26, 1]


def test_invalid_rows_are_not_published(store, rows):
    with pytest.raises(KeyViolation):
        store.upsert(rows((1, "a"), (1, "b")))
    with pytest.raises(KeyViolation):
        store.replace(rows((None, "a")), at_most=1)
    with pytest.raises(ValueError, match="title"):
        store.upsert(rows((1, "a")).drop("title"))
    assert values(store.read()) == [(uid, "seed") for uid in range(20)]


def test_large_base_is_bucketed_and_read_without_shuffle(
    store, rows, configure, monkeypatch
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(keyed_table, "MIN_BUCKETED_ROWS", 10)
    monkeypatch.setattr(keyed_table, "ROWS_PER_BUCKET", 4)
    store.upsert(rows((19, "new"), (20, "new")))

    current_df = store.read()

    assert values(current_df) == [
        (uid, "seed" if uid < 19 else "new") for uid in range(21)
    ]
    plan = get_physical_plan(current_df)
    assert "Bucketed: true" in plan
    assert plan.count("Exchange hashpartitioning") == 1


def test_cluster_requires_shared_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
