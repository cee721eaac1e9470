"""Daily, backfill and catch-up loads of landed responses into the store."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citelake.layout import OutputLayout
from citelake.plans.landing import (
    extract_batches,
    quarantine_unreadable,
    parse_responses_for_days,
)
from citelake.plans.store import (
    DayOutcome,
    FailureCallback,
    evaluate_days,
    read_ledger,
    merge_accepted,
    open_store,
    load_outcomes,
    warn_of_failure,
)
from citelake.runtime import observe_count, run_concurrently
from citelake.sources.daily_csv import write_daily_csv
from citelake.sources.keyed_table import KeyedTable
from citelake.sources.raw_archive import write_archive
from citelake.sources.snapshots import Part
from citelake.sources.tables import (
    filter_by_days,
    read_if_present,
    read_table,
    list_run_days,
)


class LoadRefused(ValueError):
    """Raised when a load is aborted before modifying the store."""


class UnreadableBodiesError(LoadRefused):
    """Raised when a strict load encounters unreadable response bodies."""


class EarlierDayNotMergedError(LoadRefused):
    """Raised when an in-order load finds an earlier day that has not been merged."""


def count_responses_by_day(responses: DataFrame) -> dict[date, int]:
    """Count the distinct landed responses for each run day."""
    return dict(responses.groupBy("ds").agg(F.count_distinct("response_id")).collect())


def stage_responses(
    responses: DataFrame, layout: OutputLayout, days: Sequence[date]
) -> DataFrame:
    """Overwrite the staging table with the batches for ``days``; return the parsed rows.

    A single job writes both the batches and the unreadable responses, partitioned by day.
    """
    staging = layout.table("staging")
    previous_snapshot = staging.current()
    parsed = parse_responses_for_days(responses, days)
    observed, get_record_count = observe_count(parsed, "readable")
    written_part = staging.write(observed, "readable", "ds")
    parts = (
        [Part(f"{written_part.folder}/readable=true", get_record_count())]
        if get_record_count()
        else []
    )
    staged = staging.read_parts([written_part], parsed.schema)
    staging.publish(previous_snapshot, extract_batches(staged).schema, parts)
    return staged


@dataclass(frozen=True)
class Loader:
    """Stages summary responses, runs the quality checks and merges them into a store.

    A batch that fails its checks stays in staging for inspection, changes no stored row, and is
    passed to ``on_failure``. Unreadable bodies are quarantined; if ``strict``, they also abort
    the load before anything is merged. ``reject_older`` prevents overwriting rows from later days.
    """

    layout: OutputLayout
    store: KeyedTable
    on_failure: FailureCallback = warn_of_failure
    strict: bool = False
    reject_older: bool = False

    def load_day(self, responses: DataFrame, day: date) -> DayOutcome:
        """Archive, transform, stage, validate and merge one day. The load is idempotent."""
        days = [day]
        parsed, response_counts, _ = self._stage(
            responses,
            days,
            lambda: write_archive(
                filter_by_days(responses, days), self.layout.raw, days
            ),
        )
        outcomes = self._judge(
            parsed,
            days,
            response_counts,
            lambda: write_daily_csv(extract_batches(parsed), self.layout.csv, days),
        )
        merge_accepted(
            self.store,
            extract_batches(parsed),
            outcomes,
            self.on_failure,
            self.reject_older,
        )
        return outcomes[0]

    def load_days(self, responses: DataFrame, days: Sequence[date]) -> list[DayOutcome]:
        """Load several days with one pass over their bodies and one upsert.

        The result is the same as loading them sequentially: the first day that fails its checks
        and all later days are skipped.
        """
        parsed, response_counts = self._stage(responses, days)
        outcomes = self._judge(parsed, days, response_counts)
        merge_accepted(
            self.store,
            extract_batches(parsed),
            outcomes,
            self.on_failure,
            self.reject_older,
        )
        return outcomes

    def catch_up(
        self, responses: DataFrame, stop_at: date | None = None
    ) -> list[DayOutcome]:
        """Load every landed day that is unmerged or has received new responses since its merge.

        Progress is read only from the published store, so the same call resumes after a crash at
        any point without skipping a day or merging one twice. A late-arriving day does not
        overwrite rows from later days. With ``stop_at``, the load stops once that day is staged,
        before it is published.
        """
        previous_outcomes = load_outcomes(self.store)
        landed_counts = count_responses_by_day(responses)
        completed_days = {
            outcome.ds for outcome in previous_outcomes if outcome.status == "merged"
        } - set(self.grown_days(landed_counts))
        pending_days = sorted(
            day
            for day in landed_counts.keys() - completed_days
            if day <= (stop_at or date.max)
        )
        if not pending_days:
            return []
        parsed, response_counts = self._stage(responses, pending_days)
        outcomes = self._judge(
            parsed, [day for day in pending_days if day != stop_at], response_counts
        )
        reject_older = self.reject_older or any(
            outcome.ds > pending_days[0] for outcome in previous_outcomes
        )
        merge_accepted(
            self.store, extract_batches(parsed), outcomes, self.on_failure, reject_older
        )
        return outcomes

    def grown_days(self, landed_counts: dict[date, int]) -> list[date]:
        """Return the merged days with more landed responses than the ledger has recorded."""
        merged = (
            outcome
            for outcome in load_outcomes(self.store)
            if outcome.status == "merged"
        )
        return [
            outcome.ds
            for outcome in merged
            if landed_counts.get(outcome.ds, 0) > (outcome.n_responses or 0)
        ]

    def require_earlier_days(self, day: date) -> None:
        """Raise ``EarlierDayNotMergedError`` if the ledger has an earlier failed or blocked day."""
        for outcome in load_outcomes(self.store):
            if outcome.ds < day and outcome.status != "merged":
                raise EarlierDayNotMergedError(
                    f"{day} waits for {outcome.ds}, which is {outcome.status}"
                )

    def _stage(
        self, responses: DataFrame, days: Sequence[date], *extra_tasks: Callable
    ) -> list:
        """Compact the store, stage and count the responses, and run ``extra_tasks`` concurrently.

        Returns the parsed rows, the response count per day, and the result of each extra task.
        """
        return run_concurrently(
            self.layout.spark,
            self.store.compact,
            lambda: stage_responses(responses, self.layout, days),
            lambda: count_responses_by_day(filter_by_days(responses, days)),
            *extra_tasks,
        )[1:]

    def _judge(
        self,
        parsed: DataFrame,
        days: Sequence[date],
        response_counts: dict[date, int],
        *extra_tasks: Callable,
    ) -> list[DayOutcome]:
        parsed = filter_by_days(parsed, days)
        outcomes, quarantined_days, *_ = run_concurrently(
            self.layout.spark,
            lambda: evaluate_days(self.store, extract_batches(parsed), days),
            lambda: quarantine_unreadable(parsed, self.layout, days),
            *extra_tasks,
        )
        if self.strict and quarantined_days:
            raise UnreadableBodiesError(
                f"unreadable bodies on {', '.join(map(str, quarantined_days))}; "
                f"see {self.layout.quarantine('responses')}"
            )
        return [
            replace(outcome, n_responses=response_counts.get(outcome.ds, 0))
            for outcome in outcomes
        ]


def daily_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    day: date | None = None,
    strict: bool = False,
    reject_older: bool = False,
    on_failure: FailureCallback = warn_of_failure,
    in_order: bool = False,
) -> DataFrame:
    """Load one run day (default: the latest) if it passes quality checks; return the full store."""
    loader = Loader(
        *_open_layout_and_store(spark, data_dir, out_dir),
        on_failure,
        strict,
        reject_older,
    )
    responses = read_table(spark, data_dir, "summary_responses")
    if day := day or max(list_run_days(responses), default=None):
        if in_order:
            loader.require_earlier_days(day)
        loader.load_day(responses, day)
    return loader.store.read()


def backfill_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    first: date | None = None,
    last: date | None = None,
    strict: bool = False,
    reject_older: bool = False,
    on_failure: FailureCallback = warn_of_failure,
) -> DataFrame:
    """Load a range of run days (default: all) in one job; return the full store."""
    loader = Loader(
        *_open_layout_and_store(spark, data_dir, out_dir),
        on_failure,
        strict,
        reject_older,
    )
    responses = read_table(spark, data_dir, "summary_responses")
    loader.load_days(responses, list_run_days(responses, first, last))
    return loader.store.read()


def catch_up_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    strict: bool = False,
    on_failure: FailureCallback = warn_of_failure,
) -> DataFrame:
    """Load every run day that is unmerged or has new responses; write and return the run ledger."""
    loader = Loader(
        *_open_layout_and_store(spark, data_dir, out_dir), on_failure, strict
    )
    loader.catch_up(read_table(spark, data_dir, "summary_responses"))
    return loader.layout.table("ledger").replace(read_ledger(loader.store))


def resume_after_stop(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    stop_at: date | None = None,
) -> DataFrame:
    """Simulate crash recovery: interrupt a load, resume it, and return the run ledger."""
    interrupted_loader = Loader(*_open_layout_and_store(spark, data_dir, out_dir))
    responses = read_table(spark, data_dir, "summary_responses")
    if days := list_run_days(responses):
        interrupted_loader.catch_up(responses, stop_at or days[len(days) // 2])

    return catch_up_load(spark, data_dir, interrupted_loader.layout.root).selectExpr(
        "ds", "status", "batch_rows", "inserted", "updated", "rows_after AS store_rows"
    )


def _open_layout_and_store(
    spark: SparkSession, data_dir: str, out_dir: str | None
) -> tuple[OutputLayout, KeyedTable]:
    layout = OutputLayout.at(spark, out_dir)
    return layout, open_store(layout, read_if_present(spark, data_dir, "citations"))
