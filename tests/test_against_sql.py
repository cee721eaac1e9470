"""Check that every deterministic query matches its DuckDB reference SQL."""

from __future__ import annotations

import pytest

from citelake.audits import (
    changes,
    changes_sql,
    copies,
    copies_sql,
    csv_files,
    csv_files_sql,
    deliveries,
    deliveries_sql,
    feeds,
    feeds_sql,
    runs,
    runs_sql,
    stored,
    stored_sql,
)
from citelake.operators import joins
from citelake.plans import (
    database_sync,
    database_sync_sql,
    feed_runs,
    feed_runs_sql,
    history,
    history_sql,
    landing,
    landing_sql,
    linked_records,
    linked_records_sql,
    loads,
    loads_sql,
    recovery,
    recovery_sql,
    requests,
    requests_sql,
    staging,
    staging_sql,
)
from citelake.reports import (
    authors,
    authors_sql,
    journals,
    journals_sql,
    links,
    links_sql,
    published,
    published_sql,
    subjects,
    subjects_sql,
)
from citelake.streaming import (
    fetch_matches,
    fetch_matches_sql,
    monitors,
    monitors_sql,
    records,
    records_sql,
)
from tests.rows import assert_same_table, run_sql

REFERENCE_SQL_BY_QUERY = {
    loads.daily_load: loads_sql.STORE_AFTER_LATEST_DAY,
    loads.backfill_load: loads_sql.STORE_AFTER_ALL_DAYS,
    loads.resume_after_stop: loads_sql.RUN_LEDGER,
    feed_runs.search_to_store: feed_runs_sql.STORE_AFTER_ALL_RUNS,
    recovery.load_from_archive: recovery_sql.REBUILT_STORE,
    recovery.roll_back_store: recovery_sql.ROLLBACK_EFFECTS,
    recovery.reload_late_days: recovery_sql.REPAIRS,
    linked_records.fetch_linked_records: linked_records_sql.REQUESTED_LINKS,
    database_sync.sync_database_batches: database_sync_sql.SUMMARY_AND_STAGING,
    published.report_published_store: published_sql.JOURNALS_BY_VERSION,
    requests.plan_search_requests: requests_sql.SEARCH_REQUESTS,
    requests.plan_summary_requests: requests_sql.SUMMARY_REQUESTS,
    requests.parse_search_responses: requests_sql.SEARCH_OUTCOMES,
    requests.refetch_plan: requests_sql.REFETCH_REQUESTS,
    requests.plan_link_fetches: requests_sql.LINK_REQUESTS,
    landing.archive_raw_responses: landing_sql.ARCHIVED_BODIES,
    landing.transform_to_csv: landing_sql.DAILY_BATCHES,
    landing.flatten_responses: landing_sql.FLAT_COPIES,
    landing.quarantine_bad_responses: landing_sql.UNREADABLE_RESPONSES,
    landing.response_schema_drift: landing_sql.KEY_DRIFT,
    staging.load_staging_from_csv: staging_sql.STAGED_CSV_ROWS,
    staging.staging_column_checks: staging_sql.CHECK_REPORT,
    staging.merge_staging: staging_sql.MERGED_STORE,
    staging.merge_metrics: staging_sql.MERGE_LEDGER,
    staging.append_to_temp: staging_sql.SIDE_TABLE_ROWS,
    staging.relational_export: staging_sql.FLAT_STORE,
    history.bootstrap_store: history_sql.STORE_FROM_ALL_COPIES,
    history.merge_reject_older: history_sql.STORE_WITHOUT_REPLAYS,
    history.record_version_history: history_sql.RECORD_VERSIONS,
    history.store_as_of: history_sql.STORE_AT_DEFAULT_SNAPSHOT_TIME,
    records.stream_upsert_store: records_sql.LIVE_STORE,
    records.stream_drop_redeliveries: records_sql.DISTINCT_CONTENTS,
    records.stream_record_alerts: records_sql.RECORD_ALERTS,
    monitors.stream_landing_monitor: monitors_sql.LANDING_HOURS,
    monitors.stream_quality_gate: monitors_sql.LIVE_CHECKS,
    fetch_matches.stream_search_fetch_match: fetch_matches_sql.FETCH_MATCHES,
    feeds.feed_coverage_gaps: feeds_sql.COVERAGE_GAPS,
    feeds.plan_gap_searches: feeds_sql.BACKFILL_SEARCHES,
    feeds.feed_overlap: feeds_sql.OVERLAPS,
    feeds.feed_contribution: feeds_sql.CONTRIBUTIONS,
    feeds.feed_volume_anomalies: feeds_sql.VOLUME_ANOMALIES,
    runs.run_verdicts: runs_sql.RUN_VERDICTS,
    runs.stage_row_counts: runs_sql.STAGE_COUNTS,
    runs.fetch_reconciliation: runs_sql.RECONCILED_FETCHES,
    runs.service_reliability: runs_sql.CALL_OUTCOMES,
    copies.keep_last_copy: copies_sql.LAST_COPIES,
    copies.parse_record_dates: copies_sql.TYPED_DATES,
    copies.optional_date_report: copies_sql.OPTIONAL_DATE_FAILURES,
    copies.reject_undated_records: copies_sql.UNDATED_REJECTS,
    copies.normalize_missing_values: copies_sql.NORMALIZED_TEXT,
    copies.cast_uid: copies_sql.UID_PROBLEMS,
    copies.date_filter_loss: copies_sql.LOSS_BY_JOURNAL,
    deliveries.redelivery_report: deliveries_sql.REDELIVERIES,
    deliveries.rolling_distinct_ids: deliveries_sql.DISTINCT_UIDS_OVER_TIME,
    deliveries.status_transitions: deliveries_sql.STATUS_TRANSITIONS,
    deliveries.uid_multiplicity: deliveries_sql.DELIVERY_COUNTS,
    csv_files.distinct_ids_three_days: csv_files_sql.DISTINCT_UIDS_OF_LATEST_DAYS,
    csv_files.preview_daily_rows: csv_files_sql.FIRST_ROWS,
    changes.merge_change_feed: changes_sql.CHANGE_FEED,
    changes.null_overwrite_audit: changes_sql.OVERWRITE_COUNTS,
    stored.store_column_profile: stored_sql.COLUMN_PROFILE,
    stored.record_consistency_audit: stored_sql.RULE_VIOLATIONS,
    stored.article_id_crosswalk: stored_sql.ID_CROSSWALK,
    stored.duplicate_citation_clusters: stored_sql.SAME_WORK_CLUSTERS,
    authors.authorship_table: authors_sql.AUTHORSHIPS,
    authors.author_productivity: authors_sql.PRODUCTIVITY,
    authors.coauthor_pairs: authors_sql.REPEAT_COLLABORATIONS,
    authors.coauthor_components: authors_sql.COLLABORATION_GROUPS,
    journals.journal_directory: journals_sql.DIRECTORY,
    journals.journal_output_rollup: journals_sql.OUTPUT_ROLLUP,
    journals.journal_review_lag: journals_sql.REVIEW_LAGS,
    links.cites_after_retraction: links_sql.RETRACTION_IMPACT,
    links.citation_rank: links_sql.INFLUENCE,
    links.update_chain_roots: links_sql.UPDATE_FAMILIES,
    subjects.windowed_term_search: subjects_sql.TERM_SEARCHES,
    subjects.pubtype_language_shares: subjects_sql.FACET_SHARES,
    subjects.title_word_trends: subjects_sql.RISING_WORDS,
}

parametrize_queries = pytest.mark.parametrize(
    "query", REFERENCE_SQL_BY_QUERY, ids=lambda query: query.__name__
)


@parametrize_queries
def test_matches_sql_on_sample_tables(spark, sample_dir, query):
    assert_same_table(
        query(spark, sample_dir), run_sql(REFERENCE_SQL_BY_QUERY[query], sample_dir)
    )


@parametrize_queries
def test_matches_sql_on_edge_case_tables_with_large_data_plans(
    spark, awkward_dir, query, configure, monkeypatch
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.session.timeZone": "CET",
        }
    )
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(joins, "ROWS_PER_SLICE", 3)
    assert_same_table(
        query(spark, awkward_dir), run_sql(REFERENCE_SQL_BY_QUERY[query], awkward_dir)
    )


@parametrize_queries
def test_matches_sql_on_empty_tables(spark, empty_dir, query):
    assert_same_table(
        query(spark, empty_dir), run_sql(REFERENCE_SQL_BY_QUERY[query], empty_dir)
    )
