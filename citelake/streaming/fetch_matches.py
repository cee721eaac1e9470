"""Match the stream of searches to the stream of their responses.

Either side can arrive first or be days late, so a stream-stream join would have to keep every row
of both in state indefinitely. Instead, each search is stored as its output row, and a response is
buffered only until its search arrives.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from citelake.layout import OutputLayout
from citelake.operators.dedupe import keep_last
from citelake.operators.joins import (
    broadcast_if_small,
    build_key_range_filter,
    salted_join,
    union_by_name,
)
from citelake.runtime import checkpoint, checkpoint_and_count, run_concurrently
from citelake.sources.keyed_table import KeyedTable
from citelake.sources.searches import read_searches, requests_needed
from citelake.sources.snapshots import Part, SnapshotTable, Version
from citelake.sources.summaries import IS_READABLE
from citelake.sources.tables import read_table, create_literal_table
from citelake.streaming.landing_zone import run_stream

_SEARCH_COLUMNS = ("search_id", "asked_at", "n_expected")
_RESPONSE_COLUMNS = ("search_id", "chunk_no", "fetched_at")
_IS_ON_TIME = """chunk_no BETWEEN 0 AND n_expected - 1
    AND fetched_at BETWEEN asked_at AND asked_at + INTERVAL 60 MINUTES"""
_MAX_PENDING_FOLDERS = 64


def open_match_table(layout: OutputLayout) -> KeyedTable:
    """Open the match table, which has one row per search with its set of on-time ``chunks``."""
    schema_ddl = (
        "search_id bigint, asked_at timestamp_ntz, n_expected int, "
        "chunks array<int>, last_fetched_at timestamp_ntz"
    )
    seed_df = create_literal_table(layout.spark, [], schema_ddl)
    return KeyedTable(
        layout.table("fetch-matches"), ["search_id"], seed_df, in_key_order=True
    )


def match_batch(
    batch: DataFrame, match_table: KeyedTable, pending_table: SnapshotTable
) -> None:
    """Upsert the searches affected by a micro-batch and buffer its unmatched responses.

    Matches are merged by set union and max, so reprocessing a batch is idempotent. They are
    committed before pending responses are evicted, so a crash in between loses no data.
    """
    events, n_events = checkpoint_and_count(batch)
    key_range_filter = build_key_range_filter(events, "search_id", n_events)
    responses = events.filter("chunk_no IS NOT NULL").select(*_RESPONSE_COLUMNS)
    new_searches = events.filter("chunk_no IS NULL").select(*_SEARCH_COLUMNS)

    pending_version = pending_table.current() or pending_table.publish(
        None, responses.schema, [], {"n_met": 0}
    )
    search_lookup = broadcast_if_small(new_searches, n_events)
    newly_matched, n_newly_matched = checkpoint_and_count(
        pending_table.read().filter(key_range_filter).join(search_lookup, "search_id")
    )
    affected_ids = broadcast_if_small(events.select("search_id").distinct(), n_events)
    existing_searches = (
        match_table.read()
        .filter(key_range_filter)
        .join(affected_ids, "search_id", "left_semi")
    )
    searches = checkpoint(
        keep_last(
            union_by_name(new_searches, existing_searches), ["search_id"], ["chunks"]
        )
    )
    joined_responses = salted_join(
        responses, searches.select(*_SEARCH_COLUMNS), ["search_id"], "left"
    )

    existing_chunks = searches.selectExpr(
        *_SEARCH_COLUMNS,
        "explode_outer(chunks) AS chunk_no",
        "last_fetched_at AS fetched_at",
    )
    updated_matches = (
        union_by_name(
            existing_chunks,
            union_by_name(joined_responses, newly_matched).filter(_IS_ON_TIME),
        )
        .groupBy(*_SEARCH_COLUMNS)
        .agg(
            F.expr(
                "collect_set(chunk_no) AS chunks"
            ),  # Set size is bounded by n_expected
            F.expr("max(fetched_at) AS last_fetched_at"),
        )
    )
    unmatched_responses = joined_responses.filter("asked_at IS NULL").select(
        *_RESPONSE_COLUMNS
    )
    _, new_part = run_concurrently(
        match_table.spark,
        lambda: match_table.upsert(updated_matches, check_keys=False),
        lambda: pending_table.write(
            unmatched_responses.sortWithinPartitions("search_id")
        ),
    )
    _append_pending_responses(
        pending_table, pending_version, new_part, n_newly_matched, match_table
    )


def _append_pending_responses(
    pending_table: SnapshotTable,
    version: Version,
    new_part: Part,
    n_newly_matched: int,
    match_table: KeyedTable,
) -> None:
    """Append pending responses, compacting when over half are matched or there are too many parts."""
    parts = [part for part in (*version.parts, new_part) if part.n_rows]
    n_matched = version.notes["n_met"] + n_newly_matched
    if (
        2 * n_matched > sum(part.n_rows for part in parts)
        or len(parts) > _MAX_PENDING_FOLDERS
    ):
        unmatched_responses = pending_table.read_parts(parts, version.schema).join(
            match_table.read(), "search_id", "left_anti"
        )
        parts, n_matched = [
            pending_table.write(unmatched_responses.orderBy("search_id"))
        ], 0
    pending_table.publish(version, version.schema, parts, {"n_met": n_matched})


def watch_fetches(
    searches: DataFrame, responses: DataFrame, layout: OutputLayout
) -> DataStreamWriter:
    """Build the writer that updates the match table. Both streams drop ``body`` up front."""
    search_events = read_searches(searches).selectExpr(
        "search_id",
        "fetched_at AS asked_at",
        f"{requests_needed('n_ids')} AS n_expected",
    )
    events = union_by_name(
        search_events, responses.filter(IS_READABLE).select(*_RESPONSE_COLUMNS)
    )
    match_table = open_match_table(layout)
    pending_table = layout.table("unmatched-responses")
    return events.writeStream.foreachBatch(
        lambda batch, _: match_batch(batch, match_table, pending_table)
    )


def stream_search_fetch_match(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, live: bool = False
) -> DataFrame:
    """Stream searches and responses, and report which searches were fully fetched within an hour."""
    layout = OutputLayout.at(spark, out_dir)
    run_stream(
        "fetches",
        partial(watch_fetches, layout=layout),
        layout,
        data_dir if live else None,
        search_responses=read_table(spark, data_dir, "search_responses"),
        summary_responses=read_table(spark, data_dir, "summary_responses"),
    )
    non_empty_searches = open_match_table(layout).read().filter("n_expected > 0")
    return non_empty_searches.selectExpr(
        "search_id",
        "n_expected",
        "size(chunks) AS n_on_time",
        "last_fetched_at",
        "size(chunks) = n_expected AS complete",
    )
