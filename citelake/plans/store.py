"""The citation store: validation and merging of daily batches, and table maintenance."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from citelake.layout import OutputLayout
from citelake.operators.cleaning import conform_to_schema
from citelake.operators.dedupe import keep_last
from citelake.operators.upsert import build_merge_ledger, drop_stale_rows
from citelake.runtime import run_concurrently
from citelake.schema import DATE, RECORD_TYPES, struct_of
from citelake.sources.keyed_table import KeyedTable
from citelake.sources.tables import (
    filter_by_days,
    read_table,
    list_run_days,
    create_literal_table,
)

log = logging.getLogger(__name__)

# The 43 record fields, plus the run day each row was loaded from.
STORE_SCHEMA = struct_of(**RECORD_TYPES, loaded_ds=DATE)

# Called with a failed batch's run day and the names of the checks it failed.
FailureCallback = Callable[[date, list[str]], None]

_LEDGER_SCHEMA = (
    "ds date, status string, batch_rows bigint, rows_before bigint, inserted bigint, "
    "updated bigint, rows_after bigint, failed_checks array<string>, n_responses bigint"
)


@dataclass(frozen=True)
class DayOutcome:
    """The merge outcome of one run day's batch: ``merged``, ``failed`` or ``blocked``.

    ``n_responses`` is the number of source responses, if the batch was built from responses.
    """

    ds: date
    status: str
    batch_rows: int
    rows_before: int
    inserted: int
    updated: int
    rows_after: int
    failed_checks: list[str]
    n_responses: int | None = None


def warn_of_failure(day: date, failed_checks: list[str]) -> None:
    """Log a warning for a failed batch. This is the default failure callback."""
    log.warning("the batch of %s failed its checks: %s", day, ", ".join(failed_checks))


def open_store(
    layout: OutputLayout, citations: DataFrame | None = None, **lineage_types: str
) -> KeyedTable:
    """Open the store, using ``citations`` as seed data until its first version is published.

    ``lineage_types`` maps the names of extra lineage columns for a new store to their types.
    """
    null_columns = (
        f"{dtype}(NULL) AS {name}"
        for name, dtype in {"loaded_ds": "date", **lineage_types}.items()
    )
    seed = None if citations is None else citations.selectExpr("*", *null_columns)
    return KeyedTable(layout.table("store"), ["uid"], seed)


def read_citations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read records from the store published in ``data_dir``, falling back to ``citations``."""
    store = open_store(OutputLayout.at(spark, data_dir))
    if store.snapshots.current():
        return store.read().select(*RECORD_TYPES)
    return read_table(spark, data_dir, "citations")


def evaluate_days(
    store: KeyedTable, staged: DataFrame, days: Sequence[date] = ()
) -> list[DayOutcome]:
    """Validate the staged batches and compute their merge outcomes in day order, without merging.

    ``days`` adds run days that may have no staged rows.
    """
    return evaluate_days_against(store.read(), staged, days)


def evaluate_days_against(
    stored: DataFrame, staged: DataFrame, days: Sequence[date]
) -> list[DayOutcome]:
    """Evaluate batches as in ``evaluate_days``, against any DataFrame of ``stored`` uids."""
    ledger = build_merge_ledger(staged, stored, days).collect()
    return sorted(
        (DayOutcome(**row.asDict()) for row in ledger), key=lambda outcome: outcome.ds
    )


def merge_accepted(
    store: KeyedTable,
    staged: DataFrame,
    outcomes: Sequence[DayOutcome],
    on_failure: FailureCallback = warn_of_failure,
    reject_older: bool = False,
) -> None:
    """Merge the batches accepted by ``evaluate_days``, then report any failed batch.

    All days are applied in a single upsert of the latest accepted row per uid. The outcomes are
    saved in the same commit, so the ledger and the data stay consistent. Replaying an old day
    overwrites rows from later days unless ``reject_older`` is set.
    """
    rows = conform_to_schema(
        _get_latest_accepted(staged, outcomes), store.columns(), {"ds": "loaded_ds"}
    )
    if reject_older:
        max_rows = sum(outcome.batch_rows for outcome in outcomes)
        rows = drop_stale_rows(
            rows, store.read(), ["uid"], "old.loaded_ds > new.loaded_ds", max_rows
        )
    store.upsert(rows, check_keys=False, notes=serialize_outcomes(outcomes))
    report_outcomes(outcomes, on_failure)


def replace_with_accepted(
    store: KeyedTable,
    empty_store: DataFrame,
    staged: DataFrame,
    days: Sequence[date],
    on_failure: FailureCallback,
) -> None:
    """Evaluate staged batches against ``empty_store``; overwrite the store with accepted rows."""
    outcomes = evaluate_days_against(empty_store, staged, days)
    rows = conform_to_schema(
        _get_latest_accepted(staged, outcomes), empty_store.schema, {"ds": "loaded_ds"}
    )
    store.replace(
        rows, outcomes[-1].rows_after if outcomes else 0, serialize_outcomes(outcomes)
    )
    report_outcomes(outcomes, on_failure)


def merge_sequentially(
    store: KeyedTable, staged: DataFrame, on_failure: FailureCallback = warn_of_failure
) -> Iterator[DayOutcome]:
    """Publish a store and ledger version per pending batch, yielding each merged outcome.

    Stops at the first batch that fails validation.
    """
    merged_days = set(get_merged_days(store.notes()))
    pending = (
        filter_by_days(
            staged, [day for day in list_run_days(staged) if day not in merged_days]
        )
        if merged_days
        else staged
    )
    outcomes, _ = run_concurrently(
        store.spark, lambda: evaluate_days(store, pending), store.compact
    )
    for index, outcome in enumerate(outcomes):
        if outcome.status != "merged":
            merge_accepted(store, pending, outcomes[index:], on_failure)
            return
        merge_accepted(store, pending, [outcome])
        yield outcome


def report_outcomes(
    outcomes: Sequence[DayOutcome], on_failure: FailureCallback
) -> None:
    """Log row counts for the merged days and call ``on_failure`` for any failed day."""
    for outcome in outcomes:
        if outcome.status == "merged":
            log.info(
                "%s: the table went from %d to %d rows",
                outcome.ds,
                outcome.rows_before,
                outcome.rows_after,
            )
        elif outcome.status == "failed":
            on_failure(outcome.ds, outcome.failed_checks)


def serialize_outcomes(outcomes: Sequence[DayOutcome]) -> dict[str, Any]:
    """Serialize the outcomes as table version metadata, keyed by run day."""
    return {
        str(outcome.ds): asdict(outcome) | {"ds": str(outcome.ds)}
        for outcome in outcomes
    }


def get_merged_days(metadata: Mapping[str, Any]) -> list[date]:
    """Return the sorted days marked as merged in a store version's metadata."""
    return sorted(
        date.fromisoformat(ds)
        for ds, outcome in metadata.items()
        if outcome["status"] == "merged"
    )


def load_outcomes(store: KeyedTable) -> list[DayOutcome]:
    """Load the latest outcome of every attempted run day from the published store's metadata."""
    entries = sorted(store.notes().items())
    return [
        DayOutcome(**fields | {"ds": date.fromisoformat(day)})
        for day, fields in entries
    ]


def read_ledger(store: KeyedTable) -> DataFrame:
    """Return the saved outcomes as a DataFrame with one row per run day."""
    return create_literal_table(
        store.spark, [*map(asdict, load_outcomes(store))], _LEDGER_SCHEMA
    )


def read_store(
    spark: SparkSession, out_dir: str, version: int | None = None
) -> DataFrame:
    """Return the published store as of ``version``, defaulting to the current version."""
    return open_store(OutputLayout.at(spark, out_dir)).read(version)


def store_ledger(spark: SparkSession, out_dir: str) -> DataFrame:
    """Return the load outcome of every attempted run day."""
    return read_ledger(open_store(OutputLayout.at(spark, out_dir)))


def store_versions(spark: SparkSession, out_dir: str) -> DataFrame:
    """List the store's versions with their latest merged day and base and upserted row counts."""
    snapshots = open_store(OutputLayout.at(spark, out_dir)).snapshots
    versions = [
        {
            "version": version.number,
            "last_merged_ds": max(get_merged_days(version.notes), default=None),
            "base_rows": version.parts[0].n_rows,
            "upserted_rows": version.n_rows - version.parts[0].n_rows,
        }
        for version in snapshots.history()
    ]
    schema = "version int, last_merged_ds date, base_rows bigint, upserted_rows bigint"
    return create_literal_table(spark, versions, schema)


def restore_store_version(spark: SparkSession, out_dir: str, version: int) -> DataFrame:
    """Restore the store and its ledger to an earlier version, and return the version history."""
    open_store(OutputLayout.at(spark, out_dir)).snapshots.restore(version)
    return store_versions(spark, out_dir)


def undo_days(spark: SparkSession, out_dir: str, bad_day: date) -> DataFrame:
    """Roll back the store and ledger to the latest version before ``bad_day``; return the ledger.

    ``bad_day`` and all later days become pending again. This operation is idempotent.
    """
    store = open_store(OutputLayout.at(spark, out_dir))
    for versions_back, version in enumerate(store.snapshots.history()):
        if max(get_merged_days(version.notes), default=date.min) < bad_day:
            if versions_back:
                store.snapshots.restore(version.number)
            return read_ledger(store)
    raise FileNotFoundError(
        f"no version of {store.snapshots.root} is from before {bad_day}"
    )


def compact_store(
    spark: SparkSession, out_dir: str, kept_versions: int = 7
) -> DataFrame:
    """Compact the store into one Parquet folder and list expired folders that can be deleted."""
    store = open_store(OutputLayout.at(spark, out_dir))
    store.compact(fold_share=0)
    expired = store.snapshots.expired_folders(kept_versions)
    return create_literal_table(
        spark, [{"expired": folder} for folder in expired], "expired string"
    )


def _get_latest_accepted(
    staged: DataFrame, outcomes: Sequence[DayOutcome]
) -> DataFrame:
    accepted_days = [outcome.ds for outcome in outcomes if outcome.status == "merged"]
    rows = filter_by_days(staged, accepted_days)
    return keep_last(rows, ["uid"], ["ds"]) if len(accepted_days) > 1 else rows
