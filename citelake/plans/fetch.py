"""Send the planned search requests, then fetch summaries for the ids they return."""

from __future__ import annotations

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citelake.layout import OutputLayout
from citelake.operators.joins import union_by_name
from citelake.operators.numbering import number_rows
from citelake.plans.requests import (
    SEARCH_PARAMETERS,
    SUMMARY_PARAMETERS,
    id_chunks,
    build_request_columns,
    get_runs_to_date,
    with_search_window,
)
from citelake.runtime import checkpoint, estimated_bytes, choose_partition_count
from citelake.schema import TABLE_SCHEMAS
from citelake.sources.recorded_calls import RecordedService
from citelake.sources.service import FetchPolicy, HttpTransport, LiveService, Service
from citelake.sources.tables import read_if_present, read_table, table_path

# Replayed responses land in their own folder to keep them separate from the recorded ones.
REPLAYED_FOLDER = "replayed"
# Approximate ratio of uncompressed to on-disk size. Response bodies are sorted uncompressed.
_TEXT_EXPANSION_FACTOR = 10


class FetchResult(NamedTuple):
    """The search and summary requests that were sent, each with its final response."""

    searches: DataFrame
    summaries: DataFrame

    def call_log(self) -> DataFrame:
        """Return one row per request, without the response body."""
        return union_by_name(*self).selectExpr(
            "kind",
            "feed_id",
            "ds",
            "search_id",
            "chunk_no",
            "response_id",
            "query",
            "attempts",
            "http_status",
            "answered",
            "bigint(length(body)) AS n_chars",
        )


def get_active_runs(feeds: DataFrame, days: list[date]) -> DataFrame:
    """Return one row per feed and run day (``ds``) in ``days`` on which the feed is active."""
    day_literals = ", ".join(f"'{day}'" for day in days)
    runs = feeds.selectExpr(
        "*", f"explode(CAST(array({day_literals}) AS array<date>)) AS ds"
    )
    return runs.filter("ds BETWEEN start_date AND coalesce(end_date, ds)")


def assign_call_ids(
    kind: str, requests: DataFrame, order_by: list[str], data_dir: str
) -> DataFrame:
    """Assign requests the next ids in the response table for ``kind`` (``search`` or ``summary``).

    Ids are assigned before sending, so they follow ``order_by`` regardless of task scheduling.
    ``share_before`` is the fraction of preceding requests, used to range-partition the responses.
    """
    table = f"{kind}_responses"
    id_column = TABLE_SCHEMAS[table].names[0]
    existing = read_if_present(requests.sparkSession, data_dir, table)
    (first_id,) = existing.selectExpr(f"coalesce(max({id_column}), 0) + 1").first()
    return number_rows(requests, [], order_by, "place").selectExpr(
        *requests.columns,
        f"'{kind}' AS kind",
        f"{first_id} + place AS {id_column}",
        "place / group_rows AS share_before",
    )


def send_and_land(
    kind: str, requests: DataFrame, service: Service, data_dir: str
) -> DataFrame:
    """Send requests with assigned ids and append the responses to their table, partitioned by day.

    Requests that fail permanently are written as is, so the audits can detect them.
    """
    table = f"{kind}_responses"
    columns = TABLE_SCHEMAS[table].names
    responses = service(kind, requests)
    # Partition into equal id ranges. A global sort would scan every body to compute range bounds.
    n_partitions = choose_partition_count(
        responses.sparkSession, _TEXT_EXPANSION_FACTOR * estimated_bytes(responses)
    )
    calls = (
        responses.filter("attempts > 0")
        .repartitionById(n_partitions, F.expr(f"int(share_before * {n_partitions})"))
        .select(*columns)
        .sortWithinPartitions("ds", columns[0])
    )
    calls.write.parquet(table_path(data_dir, table), mode="append", partitionBy="ds")
    return responses.drop("parameters", "share_before")


def fetch_and_land(
    runs: DataFrame, feeds: DataFrame, service: Service, data_dir: str
) -> FetchResult:
    """Send the search request for each feed run in ``runs``, followed by its summary requests.

    Responses are appended to the two response tables in ``data_dir``, which the batch and
    streaming loads read.
    """

    def send(kind: str, requests: DataFrame, order_by: list[str]) -> DataFrame:
        return send_and_land(
            kind, assign_call_ids(kind, requests, order_by, data_dir), service, data_dir
        )

    search_requests = with_search_window(runs).selectExpr(
        "feed_id", "ds", *build_request_columns(SEARCH_PARAMETERS)
    )
    searches = send("search", search_requests, ["ds", "feed_id"])
    search_responses = searches.selectExpr(
        *TABLE_SCHEMAS["search_responses"].names, "call_id AS search_call_id"
    )
    chunks = id_chunks(search_responses, feeds, "search_call_id").selectExpr(
        "feed_id",
        "ds",
        "search_id",
        "search_call_id",
        "chunk_no",
        *build_request_columns(SUMMARY_PARAMETERS),
    )
    # Checkpoint because assigning ids takes two passes, each of which would parse the search bodies.
    return FetchResult(
        searches, send("summary", checkpoint(chunks), ["search_id", "chunk_no"])
    )


def load_recorded_service(spark: SparkSession, data_dir: str) -> RecordedService:
    """Build a service that replays the response tables in ``data_dir``."""
    tables = ("search_responses", "summary_responses")
    return RecordedService(*(read_table(spark, data_dir, table) for table in tables))


def fetch_day(
    spark: SparkSession,
    data_dir: str,
    day: date,
    search_url: str,
    summary_url: str,
    connections: int = FetchPolicy.connections,
    requests_per_second: float = FetchPolicy.requests_per_second,
) -> DataFrame:
    """Fetch one run day of all active feeds over HTTP, land the bodies, and return the call log."""
    feeds = read_table(spark, data_dir, "feeds")
    policy = FetchPolicy(connections, requests_per_second)
    service = LiveService(HttpTransport(search_url, summary_url), policy)
    return fetch_and_land(
        get_active_runs(feeds, [day]), feeds, service, data_dir
    ).call_log()


def fetch_summaries(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replay every planned run from the recorded calls, including retries; return the call log.

    Writes one body per request, in request order, omitting failed attempts and duplicate calls.
    """
    feeds = read_table(spark, data_dir, "feeds")
    service = load_recorded_service(spark, data_dir)
    landing_dir = OutputLayout.at(spark, out_dir).folder(REPLAYED_FOLDER)
    return fetch_and_land(
        get_runs_to_date(feeds, service.searches), feeds, service, landing_dir
    ).call_log()
