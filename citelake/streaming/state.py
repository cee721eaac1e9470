"""Stateful operations shared by the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from citelake.operators.dedupe import keep_first
from citelake.operators.upsert import drop_stale_rows
from citelake.runtime import checkpoint_and_count
from citelake.sources.keyed_table import KeyedTable
from citelake.sources.snapshots import SnapshotTable
from citelake.sources.tables import create_literal_table


def open_seen_keys_table(
    snapshot_table: SnapshotTable, key_schema_ddl: str
) -> KeyedTable:
    """Open a state table with one row per seen key. The first key column must be an integer."""
    seed_df = create_literal_table(
        snapshot_table.spark, [], f"{key_schema_ddl}, batch_id bigint"
    )
    return KeyedTable(snapshot_table, seed_df.columns[:-1], seed_df, in_key_order=True)


def deduplicate_across_batches(
    batch: DataFrame, batch_id: int, seen: KeyedTable
) -> DataFrame:
    """Return one row per key not seen in an earlier batch. A retried batch returns the same keys.

    Spark's streaming deduplication has no map-side aggregation, so all duplicates of a hot key go
    to one task. This reduces duplicates before the shuffle, and shuffles the rows only once.
    """
    deduplicated_df, n_rows = checkpoint_and_count(
        keep_first(batch, seen.keys, seen.keys)
    )
    existing_keys = seen.read_near(deduplicated_df, n_rows)
    unseen_df = drop_stale_rows(
        deduplicated_df, existing_keys, seen.keys, f"old.batch_id < {batch_id}", n_rows
    )
    seen.upsert(
        unseen_df.selectExpr(*seen.keys, f"{batch_id}L AS batch_id"), check_keys=False
    )
    return unseen_df


def publish_totals(totals: DataFrame, table: SnapshotTable) -> DataStreamWriter:
    """Build the writer that syncs a table with an hourly or daily running aggregate.

    Each micro-batch commits the complete result, so retries do not double count.
    """
    if table.current() is None:
        table.publish(None, totals.schema, [])

    def publish_batch(batch: DataFrame, _: int) -> None:
        table.publish(
            table.current(), batch.schema, [table.write(batch.repartition(1))]
        )

    return totals.writeStream.outputMode("complete").foreachBatch(publish_batch)
