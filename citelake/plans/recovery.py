"""Store recovery: rebuild from the archive, roll back run days, and reload late-arriving data."""

from __future__ import annotations

from collections import deque
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from citelake.functions.records import content_digest
from citelake.layout import OutputLayout
from citelake.operators.joins import prefilter_for_join
from citelake.plans.landing import extract_batches, quarantine_unreadable
from citelake.plans.loads import Loader, count_responses_by_day, stage_responses
from citelake.plans.store import (
    STORE_SCHEMA,
    FailureCallback,
    merge_sequentially,
    open_store,
    replace_with_accepted,
    undo_days,
    warn_of_failure,
)
from citelake.runtime import run_concurrently
from citelake.sources.day_folders import list_file_days
from citelake.sources.raw_archive import read_archive, write_archive
from citelake.sources.tables import (
    filter_by_days,
    read_if_present,
    read_table,
    list_run_days,
    create_literal_table,
)

DEFAULT_BAD_DAY = date(2031, 1, 4)

# The archive has no response ids, so they are derived from the run day and the position within it.
_IDS_PER_DAY = 1 << 40
_REPAIRS_SCHEMA = "ds date, uid bigint, response_id bigint, outcome string"


def classify_repairs(
    reloaded: DataFrame, stored: DataFrame, n_reloaded: int
) -> DataFrame:
    """Classify each reloaded row against the state of the store just before its batch.

    The outcome is ``added``, ``older`` (rejected because the stored row is from a later day),
    ``same`` or ``changed``. If an earlier reloaded row for the same uid was accepted, the next
    one is compared with that row.
    """
    digest_expr = f"{content_digest()} AS digest"
    stored_digests = prefilter_for_join(
        stored, reloaded, ["uid"], n_reloaded
    ).selectExpr("uid", "loaded_ds", digest_expr)
    accepted_digest = "IF(loaded_ds > ds, NULL, digest)"
    return (
        reloaded.selectExpr("ds", "uid", "response_id", digest_expr)
        .join(stored_digests.withColumnRenamed("digest", "held"), "uid", "left")
        .selectExpr(
            "*",
            f"coalesce(lag({accepted_digest}) OVER (PARTITION BY uid ORDER BY ds), held) AS met",
        )
        .selectExpr(
            "ds",
            "uid",
            "response_id",
            """CASE WHEN met IS NULL THEN 'added' WHEN loaded_ds > ds THEN 'older'
                    WHEN met = digest THEN 'same' ELSE 'changed' END AS outcome""",
        )
    )


def reload_grown_days(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    on_failure: FailureCallback = warn_of_failure,
) -> DataFrame:
    """Reload merged days that have new responses and return the outcome of each reloaded row.

    Rows loaded from later days are not overwritten.
    """
    layout = OutputLayout.at(spark, out_dir)
    loader = Loader(layout, open_store(layout), on_failure, reject_older=True)
    responses = read_table(spark, data_dir, "summary_responses")
    if not (days := loader.grown_days(count_responses_by_day(responses))):
        return create_literal_table(spark, [], _REPAIRS_SCHEMA)

    store_before = loader.store.read()
    merged = [
        outcome
        for outcome in loader.load_days(responses, days)
        if outcome.status == "merged"
    ]
    reloaded = filter_by_days(
        layout.table("staging").read(), [outcome.ds for outcome in merged]
    )
    return classify_repairs(
        reloaded, store_before, sum(outcome.batch_rows for outcome in merged)
    )


def reload_late_days(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    on_failure: FailureCallback = warn_of_failure,
) -> DataFrame:
    """Load on-time responses, reload days with late arrivals, and return the reload outcomes."""
    layout = OutputLayout.at(spark, out_dir)
    store = open_store(layout, read_if_present(spark, data_dir, "citations"))
    responses = read_table(spark, data_dir, "summary_responses")
    on_time = responses.filter("date(fetched_at) <= ds")
    Loader(layout, store, on_failure).load_days(on_time, list_run_days(responses))
    return reload_grown_days(spark, data_dir, layout.root, on_failure)


def load_archived_days(
    spark: SparkSession,
    data_dir: str,
    archive_dir: str,
    out_dir: str | None = None,
    first: date | None = None,
    last: date | None = None,
    on_failure: FailureCallback = warn_of_failure,
) -> DataFrame:
    """Load run days from a raw archive into the existing store and return the full store."""
    layout = OutputLayout.at(spark, out_dir)
    days = list_file_days(spark, archive_dir, first, last)
    store = open_store(layout, read_if_present(spark, data_dir, "citations"))
    Loader(layout, store, on_failure).load_days(
        _read_archived_responses(spark, archive_dir, days), days
    )
    return store.read()


def rebuild_store(
    spark: SparkSession,
    archive_dir: str,
    out_dir: str,
    on_failure: FailureCallback = warn_of_failure,
) -> DataFrame:
    """Rebuild the store from a raw archive alone and return it.

    Merging stops at the first day that fails validation. ``item_no`` is the position of a row's
    source response within that day's archive.
    """
    layout = OutputLayout.at(spark, out_dir)
    days = list_file_days(spark, archive_dir)
    parsed_responses = stage_responses(
        _read_archived_responses(spark, archive_dir, days), layout, days
    )
    store = open_store(layout)
    staged = extract_batches(parsed_responses).selectExpr(
        "*", f"pmod(response_id, {_IDS_PER_DAY}) AS item_no"
    )
    empty_store = create_literal_table(
        spark, [], f"{STORE_SCHEMA.toDDL()}, item_no bigint"
    )
    run_concurrently(
        spark,
        lambda: replace_with_accepted(store, empty_store, staged, days, on_failure),
        lambda: quarantine_unreadable(parsed_responses, layout, days),
    )
    return store.read()


def load_from_archive(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    on_failure: FailureCallback = warn_of_failure,
) -> DataFrame:
    """Archive all landed responses, rebuild the store from that archive alone, and return it."""
    layout = OutputLayout.at(spark, out_dir)
    responses = read_table(spark, data_dir, "summary_responses")
    write_archive(responses, layout.raw, list_run_days(responses))
    return rebuild_store(spark, layout.raw, layout.root, on_failure)


def roll_back_store(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    bad_day: date = DEFAULT_BAD_DAY,
) -> DataFrame:
    """Merge the staged batches, roll back ``bad_day`` and all later days, and report the changes.

    Each uid stored before the rollback is labelled ``removed``, ``restored`` or ``kept``.
    """
    layout = OutputLayout.at(spark, out_dir)
    store = open_store(layout, read_if_present(spark, data_dir, "citations"))
    deque(
        merge_sequentially(store, read_table(spark, data_dir, "staged_citations")),
        maxlen=0,
    )
    before_rollback = store.read().selectExpr(
        "uid", f"IF(loaded_ds >= DATE '{bad_day}', loaded_ds, NULL) AS undone_ds"
    )

    ledger = undo_days(spark, layout.root, bad_day)
    restored = store.read()
    action_expr = """CASE WHEN remains IS NULL THEN 'removed' WHEN undone_ds IS NULL THEN 'kept'
        ELSE 'restored' END AS action"""
    return (
        before_rollback.join(restored.selectExpr("*", "true AS remains"), "uid", "left")
        .selectExpr(*restored.columns, action_expr, "undone_ds")
        .withColumn(
            "ledger_ds",
            ledger.filter("status = 'merged'").selectExpr("max(ds)").scalar(),
        )
    )


def _read_archived_responses(
    spark: SparkSession, archive_dir: str, days: list[date]
) -> DataFrame:
    return read_archive(spark, archive_dir, days).selectExpr(
        f"unix_date(ds) * {_IDS_PER_DAY} + item_no AS response_id", "ds", "body"
    )
