"""Tests for materialized intermediate tables."""

from __future__ import annotations

from citelake.folders import Folder
from citelake.llm import scratch
from citelake.llm.scratch import MAX_BROADCAST_BYTES, Workspace, store
from citelake.runtime import estimated_bytes
from citelake.runtime import get_shared_dir
from tests.rows import get_physical_plan


def test_broadcast_uses_in_memory_size_not_file_size(spark, configure, monkeypatch):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(scratch, "MAX_BROADCAST_BYTES", 100_000)
    keys_df = spark.range(10)
    nested_df = keys_df.selectExpr(
        "id", "array(struct(repeat('x', 20000) AS text)) AS texts"
    )
    for df, expect_broadcast in ((keys_df, True), (nested_df, False)):
        plan = get_physical_plan(keys_df.join(store(df, "test").for_join(), "id"))
        assert ("BroadcastHashJoin" in plan) == expect_broadcast


def test_workspace_deletes_only_its_own_tables_and_preserves_config(spark):
    get_shared_dir(spark)
    original_conf = spark.conf.getAll
    with Workspace(spark) as workspace:
        temp_table = workspace.store(spark.range(3), "test")
        persistent_table = store(spark.range(3), "test")
    assert not Folder(spark, temp_table.path).exists()
    assert persistent_table.rows.count() == persistent_table.n_rows == 3
    assert spark.conf.getAll == original_conf


def test_large_table_is_not_broadcast_despite_small_files(spark):
    compressible_table = store(
        spark.range(400).selectExpr("id", "repeat('x', 100000) AS marks"), "test"
    )
    assert (
        estimated_bytes(compressible_table.rows)
        < 1 << 20
        < MAX_BROADCAST_BYTES
        < compressible_table.n_bytes
    )

    joined_df = spark.range(1 << 30).join(compressible_table.for_join(), "id", "left")
    assert "Broadcast" not in get_physical_plan(joined_df)
