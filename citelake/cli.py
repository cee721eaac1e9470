"""Command-line interface: ``python -m citelake JOB --data-dir DIR [options]``.

Every job is a library function, and its options are that function's parameters.
"""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame

from citelake.audits import changes, copies, csv_files, deliveries, feeds, runs, stored
from citelake.models import (
    feed_volume,
    namesakes,
    online_dates,
    review_articles,
    topics,
)
from citelake.plans import (
    database_sync,
    feed_runs,
    fetch,
    history,
    landing,
    linked_records,
    loads,
    recovery,
    repairs,
    requests,
    staging,
    store,
)
from citelake.reports import authors, journals, links, published, sketches, subjects
from citelake.session import build_session, local_session
from citelake.streaming import fetch_matches, monitors, records

log = logging.getLogger(__name__)

# Exit code for a job that failed on bad data, so that a scheduler blocks downstream tasks.
EXIT_REJECTED = 3

Job = Callable[..., DataFrame]

JOBS: tuple[Job, ...] = (
    feed_runs.search_to_store,
    feed_runs.feed_run_ledger,
    fetch.fetch_day,
    fetch.fetch_summaries,
    repairs.fetch_missed,
    linked_records.fetch_linked_records,
    loads.daily_load,
    loads.backfill_load,
    loads.catch_up_load,
    loads.resume_after_stop,
    recovery.reload_grown_days,
    recovery.reload_late_days,
    recovery.load_archived_days,
    recovery.rebuild_store,
    recovery.load_from_archive,
    recovery.roll_back_store,
    store.read_store,
    store.store_ledger,
    store.store_versions,
    store.undo_days,
    store.restore_store_version,
    store.compact_store,
    requests.plan_search_requests,
    requests.parse_search_responses,
    requests.plan_summary_requests,
    requests.refetch_plan,
    requests.plan_link_fetches,
    landing.archive_raw_responses,
    landing.flatten_responses,
    landing.quarantine_bad_responses,
    landing.response_schema_drift,
    landing.transform_to_csv,
    staging.load_staging_from_csv,
    staging.load_store_from_csv,
    staging.staging_column_checks,
    staging.merge_staging,
    staging.merge_metrics,
    staging.append_to_temp,
    staging.relational_export,
    staging.export_to_database,
    database_sync.sync_database_batches,
    history.bootstrap_store,
    history.merge_reject_older,
    history.store_as_of,
    history.record_version_history,
    records.stream_upsert_store,
    records.stream_drop_redeliveries,
    records.stream_record_alerts,
    monitors.stream_landing_monitor,
    monitors.stream_quality_gate,
    fetch_matches.stream_search_fetch_match,
    feeds.feed_coverage_gaps,
    feeds.plan_gap_searches,
    feeds.feed_overlap,
    feeds.feed_contribution,
    feeds.feed_volume_anomalies,
    runs.run_verdicts,
    runs.stage_row_counts,
    runs.fetch_reconciliation,
    runs.service_reliability,
    copies.keep_last_copy,
    copies.parse_record_dates,
    copies.optional_date_report,
    copies.reject_undated_records,
    copies.normalize_missing_values,
    copies.cast_uid,
    copies.date_filter_loss,
    deliveries.uid_multiplicity,
    deliveries.redelivery_report,
    deliveries.rolling_distinct_ids,
    deliveries.status_transitions,
    csv_files.distinct_ids_three_days,
    csv_files.parse_list_text,
    csv_files.preview_daily_rows,
    changes.merge_change_feed,
    changes.null_overwrite_audit,
    stored.store_column_profile,
    stored.record_consistency_audit,
    stored.article_id_crosswalk,
    stored.duplicate_citation_clusters,
    authors.authorship_table,
    authors.author_productivity,
    authors.coauthor_pairs,
    authors.coauthor_components,
    journals.journal_directory,
    journals.journal_output_rollup,
    journals.journal_review_lag,
    published.report_store,
    published.report_published_store,
    links.cites_after_retraction,
    links.citation_rank,
    links.update_chain_roots,
    subjects.windowed_term_search,
    subjects.pubtype_language_shares,
    subjects.title_word_trends,
    sketches.approx_distinct_ids,
    sketches.approx_lag_quantiles,
    sketches.approx_frequent_authors,
    sketches.approx_known_uid_screen,
    review_articles.classify_review_articles,
    online_dates.impute_epubdate,
    namesakes.disambiguate_authors,
    topics.title_topics,
    feed_volume.forecast_feed_volume,
)

# argparse settings by type annotation. Parameters of any other type are not exposed in the CLI.
_OPTIONS_BY_TYPE = {
    "str": {"type": str},
    "int": {"type": int},
    "float": {"type": float},
    "bool": {"action": "store_true"},
    "date": {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    "Sequence[date]": {
        "type": date.fromisoformat,
        "metavar": "YYYY-MM-DD",
        "nargs": "+",
    },
    "datetime": {"type": datetime.fromisoformat, "metavar": "YYYY-MM-DDThh:mm"},
}

_HELP = {
    "data_dir": "folder of the input tables; reports also read a store that is published there",
    "out_dir": "folder of the store and all other output",
    "archive_dir": "folder of raw JSON files",
    "csv_dir": "read daily CSV files from this folder instead of the table of lines",
    "first": "first run day to take",
    "last": "last run day to take",
    "strict": "stop at an unreadable body instead of only setting it aside",
    "reject_older": "keep stored rows that came from a later run day",
    "in_order": "refuse the day while an earlier one is failed or blocked",
    "bad_day": "first run day to undo",
    "live": "follow the input folders as files land instead of replaying them",
}


def build_parser(jobs: Sequence[Job] = JOBS) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser("citelake", description="Run one job on Spark.")
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in jobs:
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job.__name__, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        for parameter in inspect.signature(job).parameters.values():
            _add_option(subparser, parameter)
        subparser.add_argument(
            "--local", type=int, metavar="CORES", help="run on this machine"
        )
        subparser.add_argument(
            "--show", type=int, default=10, metavar="N", help="rows to print"
        )
        subparser.add_argument(
            "--save", metavar="DIR", help="write the result to a new folder"
        )
    return parser


def main(argv: Sequence[str] | None = None, jobs: Sequence[Job] = JOBS) -> int:
    """Run one job, print or save its result, and return the exit code."""
    options = vars(build_parser(jobs).parse_args(argv))
    job, cores, n_preview_rows, save_dir = (
        options.pop(name) for name in ("job", "local", "show", "save")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("citelake").setLevel(logging.INFO)

    failed_days = []

    def on_failure(day: date, failed_checks: list[str]) -> None:
        store.warn_of_failure(day, failed_checks)
        failed_days.append(day)

    if "on_failure" in inspect.signature(job).parameters:
        options["on_failure"] = on_failure
    try:
        result = job(local_session(cores) if cores else build_session(), **options)
    except loads.LoadRefused as error:
        log.error("%s", error)
        return EXIT_REJECTED

    if save_dir:
        result.write.parquet(save_dir)
    elif n_preview_rows:
        result.show(n_preview_rows)
    return EXIT_REJECTED if failed_days else 0


def _add_option(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    if option_kwargs := _OPTIONS_BY_TYPE.get(
        parameter.annotation.removesuffix(" | None")
    ):
        subparser.add_argument(
            f"--{parameter.name.replace('_', '-')}",
            # Require out_dir, as output in the default scratch folder would be hard to find.
            required=parameter.default is parameter.empty
            or parameter.name == "out_dir",
            default=argparse.SUPPRESS,
            help=_HELP.get(parameter.name),
            **option_kwargs,
        )
