"""Fetch linked records that are missing from the store."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, SparkSession

from citelake.functions.records import ALL_LINK_TARGETS, IS_DATED
from citelake.layout import OutputLayout
from citelake.operators.cleaning import (
    clean_records,
    conform_to_schema,
    filter_valid_uids,
)
from citelake.operators.dedupe import fetch_rows_by_id, keep_last
from citelake.operators.joins import prefilter_for_join, union_by_name
from citelake.operators.quality import require_checks
from citelake.plans.requests import chunk_uids
from citelake.plans.store import open_store
from citelake.runtime import checkpoint_and_count, run_concurrently, write_scratch_table
from citelake.schema import REQUIRED_DATES
from citelake.sources.snapshots import SnapshotTable
from citelake.sources.tables import read_table, create_literal_table

_LOG_SCHEMA = "uid bigint, round_no int, chunk_no int, outcome string, copy_id bigint"


def get_recorded_responses(copies: DataFrame) -> DataFrame:
    """Return each uid's recorded response: its latest copy id, ``dated`` flag and link targets."""
    valid_copies = filter_valid_uids(
        copies.select("copy_id", "ds", "uid", "refs", *REQUIRED_DATES)
    )
    return clean_records(
        keep_last(valid_copies, ["uid"], ["ds", "copy_id"])
    ).selectExpr(
        "uid", "copy_id", f"{IS_DATED} AS dated", f"{ALL_LINK_TARGETS} AS targets"
    )


def follow_links(
    stored: DataFrame, responses: DataFrame, request_log: SnapshotTable
) -> DataFrame:
    """Traverse links breadth-first from the stored records, requesting each missing uid.

    Publishes and returns the request log, with one row per requested uid. No uid is requested
    twice, so the traversal terminates even with cycles. Only ids are carried between rounds.
    """
    schema = create_literal_table(
        request_log.spark, [], f"{_LOG_SCHEMA}, targets array<bigint>"
    ).schema
    frontier = stored.selectExpr(f"{ALL_LINK_TARGETS} AS targets")
    parts = []
    for round_no in count(1):
        linked, n_linked = checkpoint_and_count(
            frontier.selectExpr("explode(targets) uid").distinct()
        )
        visited = union_by_name(stored, request_log.read_parts(parts, schema)).select(
            "uid"
        )
        missing = linked.join(
            prefilter_for_join(visited, linked, ["uid"], n_linked), "uid", "left_anti"
        )
        missing, n_missing = checkpoint_and_count(missing)
        if not n_missing:
            return request_log.read(
                request_log.publish(request_log.current(), schema, parts)
            ).drop("targets")

        requests = chunk_uids(missing, []).selectExpr(
            "chunk_no", "explode(CAST(split(ids, ',') AS array<bigint>)) AS uid"
        )
        results = requests.join(
            prefilter_for_join(responses, missing, ["uid"], n_missing), "uid", "left"
        )
        outcome_expr = "CASE WHEN dated THEN 'added' WHEN NOT dated THEN 'undated' ELSE 'not_found' END"
        log_rows = results.selectExpr(
            "*", f"{round_no} AS round_no", f"{outcome_expr} AS outcome"
        )
        parts.append(request_log.write(conform_to_schema(log_rows, schema)))
        frontier = request_log.read_parts(parts[-1:], schema).filter(
            "outcome = 'added'"
        )


def fetch_linked_records(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Insert missing linked records into the store, transitively; return every requested uid.

    The delivered copies are used in place of the live service. Existing rows are never updated.
    """
    layout = OutputLayout.at(spark, out_dir)
    store = open_store(layout, read_table(spark, data_dir, "citations"))
    copies = read_table(spark, data_dir, "raw_records")
    responses, _ = run_concurrently(
        spark,
        lambda: write_scratch_table(get_recorded_responses(copies), "answers"),
        store.compact,
    )
    request_log = layout.table("link-requests")
    requested = follow_links(store.read(), responses, request_log)
    n_requested = request_log.current().n_rows

    copy_ids = requested.select("copy_id").dropna()
    records = write_scratch_table(
        clean_records(fetch_rows_by_id(copies, "copy_id", copy_ids, n_requested)),
        "records",
    )
    new_records = conform_to_schema(
        records.filter(IS_DATED), store.columns(), {"ds": "loaded_ds"}
    )
    require_checks(new_records)
    store.upsert(new_records, check_keys=False)

    links = store.read().selectExpr(f"explode({ALL_LINK_TARGETS}) AS uid")
    link_counts = (
        prefilter_for_join(links, requested, ["uid"], n_requested)
        .groupBy("uid")
        .count()
    )
    return (
        requested.join(records.select("uid", "title", "pubdate"), "uid", "left")
        .join(link_counts.withColumnRenamed("count", "n_linked_from"), "uid")
        .select(
            "uid", "round_no", "outcome", "copy_id", "title", "pubdate", "n_linked_from"
        )
    )
