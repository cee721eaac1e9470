"""Daily run audits: completeness, row counts per stage and service reliability."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citelake.functions.dates import readable_date
from citelake.functions.text import uid_number
from citelake.operators.dedupe import keep_last
from citelake.operators.joins import union_by_name
from citelake.runtime import checkpoint
from citelake.schema import REQUIRED_DATES
from citelake.sources.searches import (
    read_searches,
    requests_needed,
    get_usable_searches,
)
from citelake.sources.summaries import IS_READABLE, parse_copies, read_copies
from citelake.sources.tables import read_for_parsing


def classify_runs(searches: DataFrame, responses: DataFrame) -> DataFrame:
    """Assign a ``verdict`` to each feed and run day based on its latest search.

    The first match applies: ``search_failed``, ``empty``, ``fetch_failed`` if a chunk has no
    parseable response, ``check_failed`` if the batch has a null or duplicate uid, otherwise ``ok``.
    """
    runs = (
        read_searches(searches)
        .groupBy("feed_id", "ds")
        .agg(
            F.expr("count(*) AS n_calls"),
            F.expr("max(search_id) AS search_id"),
            F.expr(f"max_by({requests_needed('n_ids')}, search_id) AS n_chunks"),
        )
    )
    parsed_responses = _summarize_responses(responses)
    fetched_chunks = parsed_responses.filter("copies IS NOT NULL").selectExpr(
        "search_id", "chunk_no"
    )
    batch_counts = (
        _get_latest_copies(parsed_responses, "search_id")
        .filter("dated")
        .selectExpr("search_id", f"{uid_number('uid')} AS uid")
        .groupBy("search_id")
        .agg(F.expr("count(*) AS n_rows"), F.expr("count(DISTINCT uid) AS n_uids"))
    )
    return (
        runs.join(_find_first_missing_chunk(fetched_chunks), "search_id", "left")
        .join(batch_counts, "search_id", "left")
        .selectExpr(
            "*",
            """CASE WHEN n_chunks IS NULL THEN 'search_failed' WHEN n_chunks = 0 THEN 'empty'
                    WHEN coalesce(first_unanswered, 0) < n_chunks THEN 'fetch_failed'
                    WHEN n_uids < n_rows THEN 'check_failed' ELSE 'ok' END AS verdict""",
        )
        .selectExpr(
            "feed_id",
            "ds",
            "n_calls",
            "search_id",
            "verdict",
            "IF(verdict IN ('check_failed', 'ok'), coalesce(n_rows, 0), NULL) AS batch_rows",
        )
    )


def count_rows_by_stage(searches: DataFrame, responses: DataFrame) -> DataFrame:
    """Count rows per run day at each stage, from search hits to records with all required dates."""
    latest_usable = keep_last(
        read_searches(searches).drop("ids"),
        ["feed_id", "ds"],
        ["n_ids IS NOT NULL", "search_id"],
    )
    parsed_responses = _summarize_responses(responses)
    copy_counts = parsed_responses.selectExpr(
        "response_id", "ds", "array_size(copies) AS n"
    ).distinct()
    stage_counts = union_by_name(
        latest_usable.selectExpr("ds", "found_count AS n_found", "n_ids AS n_listed"),
        copy_counts.selectExpr(
            "ds", "1 AS n_responses", "int(n IS NULL) AS n_unreadable", "n AS n_copies"
        ),
        _get_latest_copies(parsed_responses, "ds").selectExpr(
            "ds", "1 AS n_kept", "int(dated) AS n_dated"
        ),
    )
    return stage_counts.groupBy("ds").agg(
        *(
            F.expr(f"coalesce(sum({name}), 0) AS {name}")
            for name in stage_counts.columns[1:]
        )
    )


def reconcile_fetches(searches: DataFrame, responses: DataFrame) -> DataFrame:
    """Count the listed, delivered, errored, missing and unrequested ids for each usable search.

    Listed ids and response entries are unioned and aggregated by search and id, so each response
    body is read once and a search with many entries is distributed across tasks, avoiding skew.
    """
    listed_ids = get_usable_searches(searches).selectExpr(
        "search_id", "feed_id", "ds", "truncated", "explode_outer(ids) AS id"
    )
    entries = read_copies(responses.select("search_id", "body"), ["error"]).selectExpr(
        "search_id", "entry_name AS id", "error IS NULL AS delivered"
    )
    metadata_aggs = [
        F.expr(f"max({name}) AS {name}") for name in ("feed_id", "ds", "truncated")
    ]
    return (
        union_by_name(listed_ids, entries)
        .groupBy("search_id", "id")
        .agg(*metadata_aggs, F.expr("bool_or(delivered) AS delivered"))
        .selectExpr("*", "feed_id IS NOT NULL AND id IS NOT NULL AS listed")
        .groupBy("search_id")
        .agg(
            *metadata_aggs,
            F.expr("count_if(listed) AS n_listed"),
            F.expr("count_if(listed AND delivered) AS n_delivered"),
            F.expr("count_if(listed AND NOT delivered) AS n_error"),
            F.expr("count_if(listed AND delivered IS NULL) AS n_missing"),
            F.expr("count_if(feed_id IS NULL) AS n_unrequested"),
        )
        .filter("feed_id IS NOT NULL")
        .selectExpr(
            "* EXCEPT (truncated)",
            "n_delivered = n_listed AND NOT truncated AS complete",
        )
    )


def summarize_call_outcomes(searches: DataFrame, responses: DataFrame) -> DataFrame:
    """Summarize failed calls and retry outcomes per run day and request ``kind``.

    A request is a feed's daily search or one chunk of a search, and may take several calls.
    It is recovered if a successful call followed a failed one, and unanswered if all calls failed.
    """
    search_calls = read_searches(searches).selectExpr(
        "ds",
        "'search' AS kind",
        "feed_id",
        "search_id AS call_id",
        "ids IS NOT NULL AS good",
    )
    summary_calls = responses.selectExpr(
        "ds",
        "'summary' AS kind",
        "search_id",
        "chunk_no",
        "response_id AS call_id",
        f"{IS_READABLE} AS good",
    )
    return (
        union_by_name(search_calls, summary_calls.distinct())
        .groupBy("ds", "kind", "feed_id", "search_id", "chunk_no")
        .agg(
            F.expr("count(*) AS calls"),
            F.expr("count_if(NOT good) AS failures"),
            F.expr(
                "max(IF(good, call_id, NULL)) > min(IF(good, NULL, call_id)) AS recovered"
            ),
        )
        .groupBy("ds", "kind")
        .agg(
            F.expr("sum(calls) AS n_calls"),
            F.expr("sum(failures) AS n_failed_calls"),
            F.expr("count(*) AS n_requests"),
            F.expr("count_if(recovered) AS n_recovered"),
            F.expr("count_if(failures = calls) AS n_unanswered"),
        )
    )


def run_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify daily feed runs, treating HTTP errors, malformed bodies and failed checks as fatal."""
    return classify_runs(*_read_searches_and_responses(spark, data_dir))


def stage_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per run day at each stage, from search hits to records with all required dates."""
    return count_rows_by_stage(*_read_searches_and_responses(spark, data_dir))


def fetch_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the summaries delivered for each search against the ids it listed."""
    return reconcile_fetches(*_read_searches_and_responses(spark, data_dir))


def service_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report service failures and requests recovered by retries for each run day."""
    return summarize_call_outcomes(*_read_searches_and_responses(spark, data_dir))


def _read_searches_and_responses(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    searches = read_for_parsing(spark, data_dir, "search_responses")
    return searches, read_for_parsing(spark, data_dir, "summary_responses")


def _summarize_responses(responses: DataFrame) -> DataFrame:
    """Reduce each response body to a ``copies`` array of raw uids and required-date flags.

    The result is about 1% of the body size and is checkpointed so aggregations share one parse.
    """
    dates = (readable_date(f"copy.value.{name}") for name in REQUIRED_DATES)
    copy_struct = f"struct(copy.value.uid, {' AND '.join(f'{d} IS NOT NULL' for d in dates)} AS dated)"
    copies = (
        f"transform({parse_copies(['uid', *REQUIRED_DATES])}, copy -> {copy_struct})"
    )
    return checkpoint(
        responses.selectExpr(
            "response_id", "search_id", "ds", "chunk_no", f"{copies} AS copies"
        )
    )


def _get_latest_copies(parsed_responses: DataFrame, group_key: str) -> DataFrame:
    copies = parsed_responses.selectExpr(
        group_key, "response_id", "posexplode(copies) AS (entry_no, copy)"
    )
    flattened = copies.selectExpr(group_key, "response_id", "entry_no", "copy.*")
    return keep_last(flattened, [group_key, "uid"], ["response_id", "entry_no"])


def _find_first_missing_chunk(answered: DataFrame) -> DataFrame:
    """Return the lowest non-negative chunk number missing from ``answered`` for each search.

    It must be 0 or immediately follow a fetched chunk, so only those candidates are checked.
    """
    candidates = "stack(3, bigint(chunk_no), true, chunk_no + 1L, false, 0L, false)"
    return (
        answered.filter("chunk_no >= 0")
        .selectExpr("search_id", f"{candidates} AS (candidate, is_answered)")
        .groupBy("search_id", "candidate")
        .agg(F.expr("bool_or(is_answered) AS is_answered"))
        .filter("NOT is_answered")
        .groupBy("search_id")
        .agg(F.expr("min(candidate) AS first_unanswered"))
    )
