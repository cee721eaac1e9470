"""Send a DataFrame of requests to the citation service with configurable parallelism."""

from __future__ import annotations

import json
import math
import time
import urllib.request
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from http.client import HTTPException
from typing import Any
from urllib.error import HTTPError
from urllib.parse import urlencode

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from citelake.folders import Folder
from citelake.runtime import (
    checkpoint_and_count,
    get_shared_dir,
    register_pickle_by_value,
)

register_pickle_by_value(__name__)

# Takes a request row with ``kind``, ``parameters`` and ``attempt``; returns HTTP status and body.
Transport = Callable[[Mapping[str, Any]], tuple[int, str | None]]

# Takes the kind (``search`` or ``summary``) and a DataFrame of requests. Adds the ``attempts``
# count, the ``answered`` flag and the last response with its recorded ``call_id``, if any.
Service = Callable[[str, DataFrame], DataFrame]

NO_RESPONSE_STATUS = 0
_RETRYABLE_STATUSES = frozenset({NO_RESPONSE_STATUS, 200, 408, 429, 500, 502, 503, 504})
_REQUESTS_PER_BATCH = 64
REQUESTS_PER_WAVE = 3000
_REPLY_SCHEMA = pa.schema(
    {
        "attempts": pa.int32(),
        "answered": pa.bool_(),
        "http_status": pa.int32(),
        "fetched_at": pa.timestamp("us"),
        "body": pa.string(),
    }
)


@dataclass(frozen=True)
class FetchPolicy:
    """Concurrency, rate limit (across all tasks) and retry settings for service requests."""

    connections: int = 3
    requests_per_second: float | None = 3.0
    retries: int = 3
    first_retry_seconds: float = 5.0


@dataclass(frozen=True)
class HttpTransport:
    """A ``Transport`` that uses GET for search requests and POST for summary requests."""

    search_url: str
    summary_url: str
    timeout_seconds: float = 60.0

    def __call__(self, request: Mapping[str, Any]) -> tuple[int, str | None]:
        query = urlencode(request["parameters"], safe=",/")
        if request["kind"] == "search":
            http_request = urllib.request.Request(f"{self.search_url}?{query}")
        else:
            http_request = urllib.request.Request(self.summary_url, data=query.encode())
        try:
            with urllib.request.urlopen(
                http_request, timeout=self.timeout_seconds
            ) as response:
                return response.status, response.read().decode(errors="replace")
        except HTTPError as error:
            return error.code, error.read().decode(errors="replace")
        except (OSError, HTTPException):
            return NO_RESPONSE_STATUS, None


@dataclass(frozen=True)
class LiveService:
    """A ``Service`` that sends requests through a transport.

    Requests are sent in batches of about ``REQUESTS_PER_WAVE``, and each batch's responses are
    persisted to the shared directory immediately. Losing an executor therefore resends only its
    share of one batch, and reusing the result sends no further requests.
    """

    transport: Transport
    policy: FetchPolicy = FetchPolicy()

    def __call__(self, kind: str, requests_df: DataFrame) -> DataFrame:
        spark = requests_df.sparkSession
        send_partition = partial(
            _send_batches, transport=self.transport, policy=self.policy
        )
        schema = StructType(
            [
                *requests_df.schema,
                *from_arrow_schema(_REPLY_SCHEMA, prefer_timestamp_ntz=True),
            ]
        )
        path = Folder(spark, get_shared_dir(spark)).temporary_path(f"{kind}-answers")
        requests_df, n_requests = checkpoint_and_count(requests_df)
        n_batches = math.ceil(n_requests / REQUESTS_PER_WAVE)
        for batch_index in range(n_batches):
            batch_df = requests_df.where(
                f"pmod(xxhash64(*), {n_batches}) = {batch_index}"
            )
            responses_df = batch_df.repartition(self.policy.connections).mapInArrow(
                send_partition, schema
            )
            responses_df.write.parquet(path, mode="append")
        return (
            spark.read.schema(schema)
            .parquet(path)
            .selectExpr("*", "bigint(NULL) AS call_id")
        )


def send_with_retries(
    request: Mapping[str, Any], transport: Transport, policy: FetchPolicy
) -> dict[str, Any]:
    """Send a request until it succeeds, gets a non-retryable status or exhausts its retries.

    Uses exponential backoff. A response with incomplete JSON or a missing result is a failure.
    """
    throttle_seconds = (
        policy.connections / policy.requests_per_second
        if policy.requests_per_second
        else 0
    )
    for attempt in range(policy.retries + 1):
        time.sleep(
            throttle_seconds
            + (policy.first_retry_seconds * 2 ** (attempt - 1) if attempt else 0)
        )
        status, body = transport({**request, "attempt": attempt})
        succeeded = status == 200 and _has_result(request["kind"], body)
        if succeeded or status not in _RETRYABLE_STATUSES:
            break
    return {
        "attempts": attempt + 1,
        "answered": succeeded,
        "http_status": status,
        "fetched_at": datetime.now(UTC).replace(tzinfo=None),
        "body": body,
    }


def _has_result(kind: str, body: str | None) -> bool:
    try:
        payload = json.loads(body)
        if kind == "search":
            return isinstance(payload["esearchresult"]["idlist"], list)
        return isinstance(payload["result"], dict)
    except (ValueError, TypeError, KeyError):
        return False


def _send_batches(
    batches: Iterator[pa.RecordBatch], transport: Transport, policy: FetchPolicy
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for offset in range(0, batch.num_rows, _REQUESTS_PER_BATCH):
            chunk = batch.slice(offset, _REQUESTS_PER_BATCH)
            responses = [
                send_with_retries(request, transport, policy)
                for request in chunk.to_pylist()
            ]
            for field in _REPLY_SCHEMA:
                values = [response[field.name] for response in responses]
                chunk = chunk.append_column(field, pa.array(values, field.type))
            yield chunk
