"""Streaming jobs that write records to the store, downstream consumers and the alert table."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from citelake.folders import Folder
from citelake.functions.records import content_digest, has_pubtype
from citelake.functions.sql import evaluate_once, let, names_where
from citelake.functions.text import uid_number
from citelake.layout import OutputLayout
from citelake.operators.cleaning import clean_and_drop_undated, filter_valid_uids
from citelake.operators.dedupe import keep_first, keep_last
from citelake.operators.joins import build_key_range_filter, union_by_name
from citelake.operators.upsert import drop_stale_rows
from citelake.runtime import checkpoint, checkpoint_and_count, run_concurrently
from citelake.schema import RECORD_FIELDS, TABLE_SCHEMAS
from citelake.sources.keyed_table import KeyedTable
from citelake.sources.summaries import UNREADABLE_REASON, explode_copies, parse_copies
from citelake.sources.tables import (
    read_for_parsing,
    read_if_present,
    read_table,
    create_literal_table,
)
from citelake.streaming.landing_zone import run_stream
from citelake.streaming.state import deduplicate_across_batches, open_seen_keys_table

# The alerts a copy qualifies for. Those that the stored record also qualifies for are suppressed.
_ALERTS = names_where(
    {
        "new": "true",
        "indexed": "recordstatus = 'indexed'",
        "retracted": has_pubtype("Retracted"),
    }
)
_ALERT_INPUTS = ("copy_id", "ds", "uid", "title", "recordstatus", "pubtype")

_UIDS = f"transform(copies, copy -> {uid_number('copy.value.uid')})"
_IS_INVALID = "(entry_nos IS NULL OR size(entry_nos) > 0)"


def open_live_store(layout: OutputLayout, citations: DataFrame) -> KeyedTable:
    """Open the live record store, which tracks each row's source run date and response id."""
    seed_df = citations.selectExpr(
        "*", "date(NULL) AS loaded_ds", "bigint(NULL) AS response_id"
    )
    return KeyedTable(layout.table("live-store"), ["uid"], seed_df, in_key_order=True)


def parse_response_bodies(responses: DataFrame) -> DataFrame:
    """Add the parsed ``copies`` and the positions (``entry_nos``) of those without a valid uid.

    ``body`` is kept only for invalid responses: those that are unreadable or contain such copies.
    """
    invalid_uid_positions = f"transform({_UIDS}, (uid, i) -> IF(uid IS NULL, i, NULL))"
    return (
        responses.selectExpr("*", evaluate_once(parse_copies(), "copies"))
        .selectExpr("*", f"array_compact({invalid_uid_positions}) AS entry_nos")
        .withColumn("body", F.expr(f"IF({_IS_INVALID}, body, NULL)"))
    )


def get_latest_records(responses: DataFrame) -> DataFrame:
    """Return the latest dated record per valid uid, using only its last copy in each parsed body."""
    reverse_position = "size(copies) - i"
    is_last = f"array_position(backwards, element_at(backwards, {reverse_position})) = {reverse_position}"
    last_copies_expr = let(
        "backwards", f"reverse({_UIDS})", f"filter(copies, (c, i) -> {is_last})"
    )
    copies = explode_copies(responses, last_copies_expr, ["ds", "response_id"])
    records = clean_and_drop_undated(copies.drop("entry_no", "entry_name"))
    return keep_last(records, ["uid"], ["ds", "response_id"]).withColumnRenamed(
        "ds", "loaded_ds"
    )


def get_invalid_responses(responses: DataFrame) -> DataFrame:
    """Return the invalid responses from ``parse_response_bodies``, with a ``reason`` column."""
    reason_expr = f"IF(entry_nos IS NULL, {UNREADABLE_REASON}, 'invalid_uid') AS reason"
    return responses.filter(_IS_INVALID).drop("copies").selectExpr("*", reason_expr)


def upsert_responses(
    batch: DataFrame, batch_id: int, store: KeyedTable, layout: OutputLayout
) -> None:
    """Upsert a micro-batch of responses into the store and quarantine the invalid ones.

    A stored row is replaced only by a copy that is newer by run date and response id, so the
    upsert is idempotent and independent of batch order.
    """
    quarantine_path = f"{layout.quarantine('streamed-responses')}/batch={batch_id}"
    responses, _ = run_concurrently(
        layout.spark, lambda: checkpoint(parse_response_bodies(batch)), store.compact
    )
    (candidates, n_rows), _ = run_concurrently(
        layout.spark,
        lambda: checkpoint_and_count(get_latest_records(responses)),
        lambda: get_invalid_responses(responses).write.parquet(
            quarantine_path, mode="overwrite"
        ),
    )
    is_stale = "(old.loaded_ds, old.response_id) >= (new.loaded_ds, new.response_id)"
    existing_records = store.read_near(candidates, n_rows)
    store.upsert(
        drop_stale_rows(candidates, existing_records, ["uid"], is_stale, n_rows),
        check_keys=False,
    )


def keep_store_current(
    responses: DataFrame, store: KeyedTable, layout: OutputLayout
) -> DataStreamWriter:
    """Build the writer that upserts a stream of summary responses into the store."""
    return responses.writeStream.foreachBatch(
        partial(upsert_responses, store=store, layout=layout)
    )


def pass_new_contents(
    copies: DataFrame, sink: str, seen: KeyedTable
) -> DataStreamWriter:
    """Build the writer that emits each distinct cleaned, dated record to ``sink`` exactly once.

    ``seen`` stores a uid and a 32-byte content digest per distinct record. Each micro-batch
    overwrites its own subdirectory, so retries are idempotent.
    """

    def write_new_records(batch: DataFrame, batch_id: int) -> None:
        new_records = deduplicate_across_batches(batch, batch_id, seen).select(
            *RECORD_FIELDS
        )
        new_records.write.parquet(f"{sink}/batch={batch_id}", mode="overwrite")

    records = clean_and_drop_undated(filter_valid_uids(copies))
    records_with_digest = records.selectExpr("*", f"{content_digest()} AS digest")
    return records_with_digest.writeStream.foreachBatch(write_new_records)


def open_alert_table(layout: OutputLayout) -> KeyedTable:
    """Open the alert table, which has one row per record and alert type."""
    schema_ddl = "uid bigint, alert string, copy_id bigint, ds date, title string"
    seed_df = create_literal_table(layout.spark, [], schema_ddl)
    return KeyedTable(
        layout.table("alerts"), ["uid", "alert"], seed_df, in_key_order=True
    )


def open_baseline_alerts(layout: OutputLayout, citations: DataFrame) -> KeyedTable:
    """Open the table of alerts that stored records already qualify for, written once in key order."""
    seed_df = citations.selectExpr("uid", f"explode({_ALERTS}) AS alert")
    baseline_alerts = KeyedTable(
        layout.table("answered-alerts"), seed_df.columns, seed_df, in_key_order=True
    )
    baseline_alerts.compact()
    return baseline_alerts


def raise_alerts(
    copies: DataFrame, answered: KeyedTable, alerts: KeyedTable
) -> DataStreamWriter:
    """Build the writer that raises an alert when a record is first seen, indexed or retracted.

    Alerts in the ``answered`` baseline are suppressed. Each alert references its earliest copy;
    if an earlier one arrives late, the alert is updated rather than raised again.
    """

    def upsert_alerts(batch: DataFrame, _: int) -> None:
        candidates, n_rows = checkpoint_and_count(
            keep_first(batch, alerts.keys, ["copy_id"])
        )
        key_range_filter = build_key_range_filter(candidates, "uid", n_rows)
        existing_alerts = union_by_name(alerts.read(), answered.read()).filter(
            key_range_filter
        )
        is_stale = "old.copy_id IS NULL OR old.copy_id <= new.copy_id"
        alert_updates = drop_stale_rows(
            candidates, existing_alerts, alerts.keys, is_stale, n_rows
        )
        alerts.upsert(alert_updates, check_keys=False)

    alert_events = filter_valid_uids(copies).selectExpr(
        "uid", f"explode({_ALERTS}) AS alert", "copy_id", "ds", "title"
    )
    return alert_events.writeStream.foreachBatch(upsert_alerts)


def stream_upsert_store(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, live: bool = False
) -> DataFrame:
    """Stream responses into the store, resuming across restarts, and return its contents."""
    layout = OutputLayout.at(spark, out_dir)
    store = open_live_store(layout, read_if_present(spark, data_dir, "citations"))
    responses = read_for_parsing(spark, data_dir, "summary_responses")
    job = partial(keep_store_current, store=store, layout=layout)
    run_stream(
        "store", job, layout, data_dir if live else None, summary_responses=responses
    )
    return store.read()


def stream_drop_redeliveries(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, live: bool = False
) -> DataFrame:
    """Stream record copies, deduplicate them by content and return the rows written to the sink."""
    layout = OutputLayout.at(spark, out_dir)
    sink = layout.folder("contents")
    copies = read_for_parsing(spark, data_dir, "raw_records")
    seen = open_seen_keys_table(
        layout.table("streams/contents/seen"), "uid bigint, digest binary"
    )
    job = partial(pass_new_contents, sink=sink, seen=seen)
    run_stream("contents", job, layout, data_dir if live else None, raw_records=copies)
    sink_paths = [sink] if Folder(spark, sink).exists() else []
    return (
        spark.read.schema(TABLE_SCHEMAS["citations"])
        .parquet(*sink_paths)
        .select(*RECORD_FIELDS)
    )


def stream_record_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, live: bool = False
) -> DataFrame:
    """Stream record copies and return the alerts for new, indexed and retracted records."""
    layout = OutputLayout.at(spark, out_dir)
    alerts = open_alert_table(layout)
    copies = read_table(spark, data_dir, "raw_records").select(*_ALERT_INPUTS)
    baseline_alerts = open_baseline_alerts(
        layout, read_table(spark, data_dir, "citations")
    )
    job = partial(raise_alerts, answered=baseline_alerts, alerts=alerts)
    run_stream("alerts", job, layout, data_dir if live else None, raw_records=copies)
    return alerts.read()
