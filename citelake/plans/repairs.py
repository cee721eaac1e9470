"""Backfill data missed by the daily runs: search coverage gaps and undelivered records."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from citelake.audits.feeds import build_backfill_searches
from citelake.operators.joins import salted_join
from citelake.plans.fetch import FetchResult, send_and_land, assign_call_ids
from citelake.plans.requests import (
    SUMMARY_PARAMETERS,
    build_refetch_requests,
    build_request_columns,
)
from citelake.sources.searches import get_usable_searches
from citelake.sources.service import FetchPolicy, HttpTransport, LiveService, Service
from citelake.sources.tables import read_if_present, read_table

# One-day backfill searches are stored separately, as audits assume daily searches cover two days.
GAP_FOLDER = "gaps"


def search_gaps(feeds: DataFrame, service: Service, data_dir: str) -> DataFrame:
    """Send a one-day backfill search for every uncovered day that has no usable response yet.

    Each response lands with ``ds`` set to the day after the searched day: the first run day that
    could have delivered the listed records.
    """
    daily_searches, backfill_searches = _read_landed_searches(
        feeds.sparkSession, data_dir
    )
    requests = (
        build_backfill_searches(feeds, daily_searches)
        .selectExpr("feed_id", "date_add(day, 1) AS ds", "query", "parameters")
        .join(get_usable_searches(backfill_searches), ["feed_id", "ds"], "left_anti")
    )
    gap_dir = f"{data_dir}/{GAP_FOLDER}"
    requests_with_ids = assign_call_ids("search", requests, ["ds", "feed_id"], gap_dir)
    return send_and_land("search", requests_with_ids, service, gap_dir)


def fetch_missing_records(
    feeds: DataFrame, service: Service, data_dir: str, day: date
) -> DataFrame:
    """Request every record not delivered since a daily or backfill search last listed it.

    The responses land under run day ``day``. They have no parent daily search, so ``search_id`` is
    set to the negated ``response_id``. Feeds that are no longer in ``feeds`` are skipped.
    """
    spark = feeds.sparkSession
    daily_searches, backfill_searches = _read_landed_searches(spark, data_dir)
    responses = read_if_present(spark, data_dir, "summary_responses")
    refetch_chunks = build_refetch_requests(
        daily_searches.unionByName(backfill_searches), responses
    )
    requests = salted_join(
        refetch_chunks, feeds.select("feed_id", "db"), ["feed_id"], costly=True
    ).selectExpr(
        "feed_id",
        f"DATE '{day}' AS ds",
        "chunk_no",
        *build_request_columns(SUMMARY_PARAMETERS),
    )
    requests_with_ids = assign_call_ids(
        "summary", requests, ["feed_id", "chunk_no"], data_dir
    )
    return send_and_land(
        "summary",
        requests_with_ids.selectExpr("*", "-response_id AS search_id"),
        service,
        data_dir,
    )


def fetch_missed(
    spark: SparkSession,
    data_dir: str,
    day: date,
    search_url: str,
    summary_url: str,
    connections: int = FetchPolicy.connections,
    requests_per_second: float = FetchPolicy.requests_per_second,
) -> DataFrame:
    """Search the uncovered days and fetch all undelivered records over HTTP; return the call log.

    Summary responses are appended to the current run day, ``day``, for the next load to pick up.
    A rerun requests only what is still missing.
    """
    feeds = read_table(spark, data_dir, "feeds")
    policy = FetchPolicy(connections, requests_per_second)
    service = LiveService(HttpTransport(search_url, summary_url), policy)
    searches = search_gaps(feeds, service, data_dir)
    return FetchResult(
        searches, fetch_missing_records(feeds, service, data_dir, day)
    ).call_log()


def _read_landed_searches(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read the daily and backfill search responses, in that order."""
    folders = (data_dir, f"{data_dir}/{GAP_FOLDER}")
    return [read_if_present(spark, folder, "search_responses") for folder in folders]
