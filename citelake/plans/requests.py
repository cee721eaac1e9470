"""Plan search and summary requests to the citation service."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citelake.functions.dates import format_search_date
from citelake.functions.records import ALL_LINK_TARGETS
from citelake.layout import CSV_FOLDER, RAW_FOLDER, OutputLayout
from citelake.operators.cleaning import filter_valid_uids
from citelake.operators.joins import salted_join
from citelake.operators.numbering import number_rows
from citelake.plans.store import read_citations
from citelake.sources.searches import (
    IDS_PER_REQUEST,
    MAX_LISTED_IDS,
    extract_listed_uids,
    read_searches,
    requests_needed,
)
from citelake.sources.summaries import read_copies
from citelake.sources.tables import read_for_parsing, read_table

log = logging.getLogger(__name__)

# Ordered parameters for search and summary requests, as SQL expressions over a request row.
_RESULT_FORMAT = {"retmax": f"'{MAX_LISTED_IDS}'", "retmode": "'json'"}
_SEARCH_FIELDS = ("db", "term", "mindate", "maxdate", "datetype")
SEARCH_PARAMETERS = {name: name for name in _SEARCH_FIELDS} | _RESULT_FORMAT
SUMMARY_PARAMETERS = {"db": "db", "id": "ids"} | _RESULT_FORMAT


def query_text(parameters: Mapping[str, str]) -> str:
    """Return a SQL expression for a request's human-readable query string.

    Values are not URL-encoded, so this is not the string that is sent.
    """
    pairs = (f"'{name}=', {value}" for name, value in parameters.items())
    return f"""concat({", '&', ".join(pairs)})"""


def build_request_columns(parameters: Mapping[str, str]) -> list[str]:
    """Return expressions for ``query`` (log text) and ``parameters`` (the transport's struct)."""
    struct_fields = ", ".join(
        f"{value} AS {name}" for name, value in parameters.items()
    )
    return [
        f"{query_text(parameters)} AS query",
        f"struct({struct_fields}) AS parameters",
    ]


SEARCH_QUERY, SUMMARY_QUERY = map(query_text, (SEARCH_PARAMETERS, SUMMARY_PARAMETERS))


def get_active_spans(feeds: DataFrame, searches: DataFrame) -> DataFrame:
    """Return the feeds that started by the latest searched day, with their ``last_run_day``."""
    return (
        feeds.withColumn("horizon", searches.selectExpr("max(ds)").scalar())
        .filter("horizon IS NOT NULL")
        .selectExpr(*feeds.columns, "least(end_date, horizon) AS last_run_day")
        .filter("start_date <= last_run_day")
    )


def with_search_window(runs: DataFrame) -> DataFrame:
    """Add the inclusive search window, which covers the two days before run day ``ds``.

    Consecutive windows overlap by a day, so a single missed run loses no records.
    """
    return runs.selectExpr(
        "*",
        f"{format_search_date('date_sub(ds, 2)')} AS mindate",
        f"{format_search_date('date_sub(ds, 1)')} AS maxdate",
    )


def get_runs_to_date(feeds: DataFrame, searches: DataFrame) -> DataFrame:
    """Return one row per feed and run day (``ds``), up to the latest searched day."""
    runs = get_active_spans(feeds, searches).selectExpr(
        "*",
        "explode(sequence(unix_date(start_date), unix_date(last_run_day))) AS day_no",
    )
    return runs.selectExpr("*", "date_from_unix_date(day_no) AS ds")


def build_search_requests(feeds: DataFrame, searches: DataFrame) -> DataFrame:
    """Build one search request per feed and run day to date, with that day's output paths."""
    return with_search_window(get_runs_to_date(feeds, searches)).selectExpr(
        "feed_id",
        "ds",
        "mindate",
        "maxdate",
        f"{SEARCH_QUERY} AS query",
        f"concat('{RAW_FOLDER}/', string(ds), '.json') AS raw_path",
        f"concat('{CSV_FOLDER}/', string(ds), '.csv') AS csv_path",
    )


def id_chunks(searches: DataFrame, feeds: DataFrame, *kept: str) -> DataFrame:
    """Split each usable search's ids into consecutive chunks of 100 and add its feed's ``db``.

    Each array is sliced within its row, which preserves order without a sort.
    """
    slice_expr = f"slice(ids, i * {IDS_PER_REQUEST} + 1, {IDS_PER_REQUEST})"
    chunks_expr = (
        f"transform(sequence(0, {requests_needed('size(ids)')} - 1), i -> {slice_expr})"
    )
    chunks = (
        read_searches(searches)
        .selectExpr(
            "*", f"posexplode(IF(n_ids > 0, {chunks_expr}, NULL)) AS (chunk_no, chunk)"
        )
        .selectExpr(
            "feed_id",
            "search_id",
            "chunk_no",
            "ds",
            *kept,
            "size(chunk) AS n_ids",
            "array_join(chunk, ',') AS ids",
        )
    )
    return salted_join(
        chunks, feeds.selectExpr("feed_id", "db"), ["feed_id"], "left", costly=True
    )


def get_search_outcomes(searches: DataFrame) -> DataFrame:
    """Return each search's ``status`` and, if ``ok``, its counts of found, listed and lost ids."""
    return read_searches(searches).selectExpr(
        "search_id",
        "feed_id",
        "ds",
        """CASE WHEN http_status <> 200 THEN 'http_error' WHEN ids IS NULL THEN 'unreadable'
                ELSE 'ok' END AS status""",
        "found_count",
        "n_ids",
        "bigint(array_size(array_distinct(ids))) AS n_distinct_ids",
        "truncated",
        "CASE WHEN truncated THEN found_count - n_ids WHEN NOT truncated THEN 0 END AS n_lost",
    )


def build_refetch_requests(searches: DataFrame, responses: DataFrame) -> DataFrame:
    """Return each feed's uids not delivered since they were last listed, in sorted chunks of 100.

    An error record does not count as delivered. A record delivered through another feed does,
    because all feeds share one store.
    """
    listed_uids = (
        extract_listed_uids(searches)
        .groupBy("feed_id", "uid")
        .agg(F.expr("max(ds) AS listed_on"))
    )
    records = read_copies(responses.select("ds", "body"), ["uid", "error"]).filter(
        "error IS NULL"
    )
    delivered_uids = (
        filter_valid_uids(records).groupBy("uid").agg(F.expr("max(ds) AS delivered_on"))
    )
    missing_uids = (
        salted_join(listed_uids, delivered_uids, ["uid"], "left", costly=True)
        .filter("delivered_on IS NULL OR delivered_on < listed_on")
        .selectExpr("feed_id", "uid")
    )
    return chunk_uids(missing_uids, ["feed_id"])


def build_link_requests(citations: DataFrame) -> DataFrame:
    """Return the linked uids that are missing from the store, in sorted chunks of 100."""
    linked_uids = citations.selectExpr(f"explode({ALL_LINK_TARGETS}) AS uid").distinct()
    return chunk_uids(linked_uids.join(citations, "uid", "left_anti"), [])


def chunk_uids(uids: DataFrame, group_keys: list[str]) -> DataFrame:
    """Split each group's uids, assumed distinct, into ascending chunks, one per request."""
    return (
        number_rows(uids, group_keys, ["uid"], "place")
        .groupBy(*group_keys, F.expr(f"int(place DIV {IDS_PER_REQUEST}) AS chunk_no"))
        .agg(
            F.expr("int(count(*)) AS n_ids"),
            F.expr(
                "array_join(CAST(sort_array(collect_list(uid)) AS array<string>), ',') AS ids"
            ),
        )
    )


def plan_search_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan every feed's daily search with its two-day window and the run's output paths."""
    feeds = read_table(spark, data_dir, "feeds")
    return build_search_requests(feeds, read_table(spark, data_dir, "search_responses"))


def plan_summary_requests(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Split each search response into requests of 100 ids; write a report of unusable searches."""
    searches = read_for_parsing(spark, data_dir, "search_responses")
    unusable = get_search_outcomes(searches).filter("status <> 'ok'")
    report = OutputLayout.at(spark, out_dir).table("unusable-searches")
    report.replace(unusable.selectExpr("search_id", "feed_id", "ds", "status"))
    if n_unusable := report.current().n_rows:
        log.warning(
            "%d searches are not usable; they are listed in %s", n_unusable, report.root
        )
    return id_chunks(searches, read_table(spark, data_dir, "feeds")).selectExpr(
        "search_id", "chunk_no", "ds", "n_ids", "ids", f"{SUMMARY_QUERY} AS query"
    )


def parse_search_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each search response's count and ids, and flag results truncated by the id limit."""
    return get_search_outcomes(read_for_parsing(spark, data_dir, "search_responses"))


def refetch_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan requests of 100 ids for the records that were listed but never delivered."""
    searches = read_for_parsing(spark, data_dir, "search_responses")
    return build_refetch_requests(
        searches, read_for_parsing(spark, data_dir, "summary_responses")
    )


def plan_link_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan requests of 100 ids for the linked records that are missing from the store."""
    return build_link_requests(read_citations(spark, data_dir))
