"""Replay recorded responses instead of calling the live service."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citelake.operators.dedupe import deduplicate_by_id
from citelake.operators.joins import salted_join
from citelake.runtime import write_scratch_table
from citelake.sources.searches import read_searches
from citelake.sources.service import NO_RESPONSE_STATUS
from citelake.sources.summaries import IS_READABLE


@dataclass(frozen=True)
class RecordedService:
    """A ``Service`` that replays rows from the search and summary response tables.

    A request's attempts are its recorded calls in order, up to and including the first success.
    Requests with no recorded calls get zero attempts and a null body.
    """

    searches: DataFrame
    responses: DataFrame

    def __call__(self, kind: str, requests_df: DataFrame) -> DataFrame:
        if kind == "search":
            request_keys = ["feed_id", "ds"]
            calls_df = self.searches.withColumnRenamed("search_id", "call_id")
            outcomes_df = read_searches(calls_df).selectExpr(
                *request_keys, "call_id", "ids IS NOT NULL AS good"
            )
        else:
            request_keys = ["search_call_id", "chunk_no"]
            column_mapping = {"response_id": "call_id", "search_id": "search_call_id"}
            calls_df = self.responses.withColumnsRenamed(column_mapping).withColumn(
                "http_status", F.lit(200)
            )
            outcomes_df = calls_df.selectExpr(
                *request_keys, "call_id", f"{IS_READABLE} AS good"
            )

        responses_df = deduplicate_by_id(
            calls_df.select("call_id", "http_status", "fetched_at", "body"), "call_id"
        )
        results_df = (
            requests_df.join(
                _get_last_attempts(outcomes_df, request_keys), request_keys, "left"
            )
            .join(responses_df, "call_id", "left")
            .fillna(
                {"attempts": 0, "answered": False, "http_status": NO_RESPONSE_STATUS}
            )
        )
        return write_scratch_table(results_df, "answers")


def _get_last_attempts(calls_df: DataFrame, request_keys: list[str]) -> DataFrame:
    """Return the final ``call_id``, ``attempts`` count and ``answered`` flag for each request."""
    calls_df = write_scratch_table(calls_df.distinct(), "calls")
    first_success_df = (
        calls_df.filter("good")
        .groupBy(request_keys)
        .agg(F.expr("min(call_id) AS good_id"))
    )
    return (
        salted_join(calls_df, first_success_df, request_keys, "left")
        .filter("good_id IS NULL OR call_id <= good_id")
        .groupBy(request_keys)
        .agg(
            F.expr("max(call_id) AS call_id"),
            F.expr("int(count(*)) AS attempts"),
            F.expr("bool_or(good) AS answered"),
        )
    )
