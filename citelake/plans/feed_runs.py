"""End-to-end job that processes every feed's daily runs, from search to merge."""

from __future__ import annotations

from collections import defaultdict
from datetime import date, timedelta

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from citelake.layout import OutputLayout
from citelake.operators.cleaning import clean_and_drop_undated, conform_to_schema
from citelake.operators.dedupe import keep_last
from citelake.operators.joins import salted_join, union_by_name
from citelake.operators.quality import evaluate_batch_checks
from citelake.plans.fetch import (
    REPLAYED_FOLDER,
    FetchResult,
    fetch_and_land,
    load_recorded_service,
    get_active_runs,
)
from citelake.plans.store import FailureCallback, open_store, warn_of_failure
from citelake.runtime import checkpoint, run_concurrently, write_scratch_table
from citelake.sources.daily_csv import write_daily_csv
from citelake.sources.day_folders import repartition_by_day
from citelake.sources.keyed_table import KeyedTable
from citelake.sources.raw_archive import write_archive
from citelake.sources.searches import get_usable_searches
from citelake.sources.service import HttpTransport, LiveService
from citelake.sources.summaries import read_copies
from citelake.sources.tables import (
    read_if_present,
    read_table,
    list_run_days,
    create_literal_table,
)

_RUN_KEYS = ["feed_id", "ds"]
_LEDGER_SCHEMA = (
    "feed_id bigint, ds date, status string, causes array<string>, batch_rows bigint"
)


def run_ledger(layout: OutputLayout) -> KeyedTable:
    """Return the table of run statuses (merged, failed or blocked) by feed and run day."""
    return KeyedTable(
        layout.table("run-ledger"),
        _RUN_KEYS,
        create_literal_table(layout.spark, [], _LEDGER_SCHEMA),
    )


def build_run_batches(summaries: DataFrame) -> DataFrame:
    """Keep the latest copy per run and raw uid string, then clean and drop undated records."""
    copies = read_copies(summaries.select(*_RUN_KEYS, "chunk_no", "body"))
    latest = keep_last(copies, [*_RUN_KEYS, "uid"], ["chunk_no", "entry_no"])
    return clean_and_drop_undated(latest.drop("chunk_no", "entry_no", "entry_name"))


def evaluate_feed_runs(
    fetched: FetchResult, staged: DataFrame, previous_ledger: DataFrame
) -> DataFrame:
    """Return the ledger rows for the fetched runs.

    A run fails if its search or any of its responses is missing, or if its batch fails a check.
    A failure blocks the feed's later runs, as does a failed run in ``previous_ledger`` until it is
    rerun.
    """
    check_results = evaluate_batch_checks(
        staged.withColumn("run", F.struct(*_RUN_KEYS)), "run"
    )
    unanswered_expr = "IF(NOT answered, array(kind || ' unanswered'), NULL) AS causes"
    run_details = union_by_name(
        fetched.searches.selectExpr(*_RUN_KEYS, "true AS is_due", unanswered_expr),
        fetched.summaries.filter("NOT answered").selectExpr(
            *_RUN_KEYS, unanswered_expr
        ),
        check_results.selectExpr("run.*", "batch_rows", "failed_checks AS causes"),
        previous_ledger.filter("status <> 'merged'").selectExpr(
            *_RUN_KEYS, "causes AS earlier_causes"
        ),
    )
    # Rerunning a feed's run discards its previous failure causes.
    causes_expr = """IF(bool_or(is_due) AND feed_id IS NOT NULL,
        collect_set(causes), collect_set(coalesce(causes, earlier_causes)))"""
    first_failure_expr = (
        "min(IF(size(causes) > 0, ds, NULL)) OVER (PARTITION BY feed_id)"
    )
    return (
        run_details.groupBy(_RUN_KEYS)
        .agg(
            F.expr("bool_or(is_due) AS is_due"),
            F.expr(f"sort_array(flatten({causes_expr})) AS causes"),
            F.expr("coalesce(sum(batch_rows), 0) AS batch_rows"),
        )
        .selectExpr("*", f"{first_failure_expr} AS stop")
        .filter("is_due")
        .selectExpr(
            *_RUN_KEYS,
            "IF(ds > stop, 'blocked', IF(ds = stop, 'failed', 'merged')) AS status",
            "IF(ds > stop, array(concat('waits for ', stop)), causes) AS causes",
            "batch_rows",
        )
    )


def merge_runs(
    fetched: FetchResult,
    days: list[date],
    layout: OutputLayout,
    store: KeyedTable,
    on_failure: FailureCallback,
) -> None:
    """Archive, stage and validate the fetched runs, and merge those that pass in one upsert."""
    spark, ledger = layout.spark, run_ledger(layout)
    batches = repartition_by_day(build_run_batches(fetched.summaries), days)
    staged, *_ = run_concurrently(
        spark,
        lambda: layout.table("staging").replace(batches, "ds"),
        lambda: write_archive(fetched.summaries, layout.raw, days),
        store.compact,
    )
    runs, failures = _save_runs(evaluate_feed_runs(fetched, staged, ledger.read()))
    accepted = salted_join(
        staged, runs.filter("status = 'merged'").select(_RUN_KEYS), _RUN_KEYS
    )
    daily = checkpoint(keep_last(accepted, ["ds", "uid"], ["feed_id"]))
    latest = keep_last(daily, ["uid"], ["ds"])
    write_daily_csv(daily, layout.csv, days)

    # Record unmerged runs first, so a failed run still blocks its feed after a crash between writes.
    ledger.upsert(runs.filter("status <> 'merged'"), check_keys=False)
    store.upsert(
        conform_to_schema(latest, store.columns(), {"ds": "loaded_ds"}),
        check_keys=False,
    )
    ledger.upsert(runs.filter("status = 'merged'"), check_keys=False)

    for day, causes in sorted(failures.items()):
        on_failure(day, sorted(causes))


def search_to_store(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    first: date | None = None,
    last: date | None = None,
    search_url: str | None = None,
    summary_url: str | None = None,
    on_failure: FailureCallback = warn_of_failure,
) -> DataFrame:
    """Process every feed's runs from search to merge in date order, and return the store.

    If both URLs are given, the live service is called for each day from ``first`` to ``last``.
    Without them, recorded calls are replayed for the days that have at least one usable search.
    """
    layout = OutputLayout.at(spark, out_dir)
    feeds = read_table(spark, data_dir, "feeds")
    if search_url or summary_url:
        if not (search_url and summary_url and first and last):
            raise ValueError(
                "calling the service takes both URLs and the first and last run day"
            )
        service = LiveService(HttpTransport(search_url, summary_url))
        landing_dir = data_dir
        days = [first + timedelta(n) for n in range((last - first).days + 1)]
    else:
        service = load_recorded_service(spark, data_dir)
        landing_dir = layout.folder(REPLAYED_FOLDER)
        days = list_run_days(get_usable_searches(service.searches), first, last)

    store = open_store(
        layout, read_if_present(spark, data_dir, "citations"), feed_id="bigint"
    )
    fetched = fetch_and_land(get_active_runs(feeds, days), feeds, service, landing_dir)
    merge_runs(fetched, days, layout, store, on_failure)
    return store.read()


def feed_run_ledger(spark: SparkSession, out_dir: str) -> DataFrame:
    """Return the status and failure causes of every run attempted by ``search_to_store``."""
    return run_ledger(OutputLayout.at(spark, out_dir)).read()


def _save_runs(runs: DataFrame) -> tuple[DataFrame, dict[date, set[str]]]:
    """Write the evaluated runs to a table and collect each day's failure causes in the same pass.

    Each day has only a few distinct lists of causes, regardless of the number of feeds.
    """
    observation = Observation()
    failure_expr = "IF(status = 'failed', array_prepend(causes, string(ds)), NULL)"
    saved = write_scratch_table(
        runs.observe(observation, F.expr(f"collect_set({failure_expr}) AS failed")),
        "runs",
    )
    failures = defaultdict(set)
    for day, *causes in observation.get["failed"]:
        failures[date.fromisoformat(day)].update(causes)
    return saved, failures
