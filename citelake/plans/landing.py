"""Archive, flatten, quarantine and transform landed response bodies."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from citelake.functions.records import IS_DATED
from citelake.functions.sql import evaluate_once, sql_literals
from citelake.layout import OutputLayout
from citelake.operators.cleaning import clean_records
from citelake.operators.dedupe import (
    deduplicate_wide_rows,
    deduplicate_by_id,
    keep_last,
)
from citelake.operators.joins import salted_join
from citelake.runtime import checkpoint, estimated_bytes, run_concurrently
from citelake.schema import RECORD_FIELDS, wire_name
from citelake.sources import summaries
from citelake.sources.daily_csv import read_daily_csv, write_daily_csv
from citelake.sources.day_folders import (
    repartition_by_day,
    write_and_read_days,
    write_days,
)
from citelake.sources.raw_archive import read_archive, write_archive
from citelake.sources.tables import (
    filter_by_days,
    read_days,
    read_for_parsing,
    read_table,
    ensure_parallelism,
)

log = logging.getLogger(__name__)


def parse_responses(responses: DataFrame) -> DataFrame:
    """Parse every body once, for both ``extract_batches`` and ``extract_unreadable``.

    Each row is either a record in its day's batch (``readable``) or an entire unreadable
    response. Bodies are parsed in their input partitions, and the rows are shuffled once.
    """
    parsed = responses.selectExpr(
        "ds",
        "response_id",
        "struct(*) AS whole",
        evaluate_once(summaries.parse_copies(), "copies"),
    ).selectExpr(
        "*",
        "IF(copies IS NULL, response_id, NULL) AS unreadable_id",
        "IF(copies IS NULL, whole, NULL) AS unreadable",
    )
    passthrough_columns = ["ds", "response_id", "unreadable_id", "unreadable"]
    exploded = summaries.explode_copies(
        parsed, "coalesce(copies, array(NULL))", passthrough_columns
    )
    deduplicated = keep_last(
        exploded, ["ds", "uid", "unreadable_id"], ["response_id", "entry_no"]
    )
    return (
        clean_records(
            deduplicated.withColumn("readable", F.expr("unreadable_id IS NULL"))
        )
        .filter(f"NOT readable OR {IS_DATED}")
        .drop("entry_no", "entry_name", "unreadable_id")
    )


def parse_responses_for_days(responses: DataFrame, days: Sequence[date]) -> DataFrame:
    """Parse the responses for the given run days and repartition them for writing by day."""
    day_responses = filter_by_days(responses, days)
    return repartition_by_day(
        parse_responses(ensure_parallelism(day_responses)),
        days,
        estimated_bytes(day_responses),
    )


def extract_batches(parsed: DataFrame) -> DataFrame:
    """Return each day's batch: the last copy per raw uid, cleaned, if it has the required dates.

    Copies are ordered by ``response_id``, which is retained, then by position within the body.
    """
    return parsed.filter("readable").drop("readable", "unreadable")


def extract_unreadable(parsed: DataFrame) -> DataFrame:
    """Return each unreadable response once, unchanged, with a ``reason`` column."""
    responses = parsed.filter("NOT readable").select("unreadable.*")
    return responses.selectExpr("*", f"{summaries.UNREADABLE_REASON} AS reason")


def quarantine_unreadable(
    parsed: DataFrame, layout: OutputLayout, days: Sequence[date]
) -> list[date]:
    """Overwrite the quarantine partitions for ``days``; return the days with unreadable bodies."""
    return write_days(extract_unreadable(parsed), layout.quarantine("responses"), days)


def flatten(responses: DataFrame, observation: Observation) -> DataFrame:
    """Flatten responses into one raw record per copy, with its response id and position.

    The same pass collects the ``n_responses`` and ``n_unreadable`` metrics in ``observation``.
    """
    parsed = (
        ensure_parallelism(
            deduplicate_wide_rows(
                responses.select("response_id", "ds", "body"), "response_id"
            )
        )
        .selectExpr("response_id", "ds", f"{summaries.parse_copies()} AS copies")
        .observe(
            observation,
            F.expr("count(*) AS n_responses"),
            F.expr("count_if(copies IS NULL) AS n_unreadable"),
        )
    )
    return summaries.explode_copies(parsed, "copies", ["response_id", "ds"]).selectExpr(
        "response_id", "entry_no", "entry_name", "ds", *RECORD_FIELDS
    )


def get_unreadable_with_recovery(responses: DataFrame) -> DataFrame:
    """Return unreadable responses with the ``reason`` and whether a retry ``recovered`` them."""
    flagged = responses.selectExpr(
        "*", evaluate_once(summaries.IS_READABLE, "readable")
    )
    classified = checkpoint(
        flagged.withColumn("body", F.expr("IF(readable, NULL, body)"))
    )
    latest_readable = (
        classified.filter("readable")
        .groupBy("search_id", "chunk_no")
        .agg(F.expr("max(response_id) AS last_good_id"))
    )
    unreadable = deduplicate_by_id(classified.filter("NOT readable"), "response_id")
    return salted_join(
        unreadable, latest_readable, ["search_id", "chunk_no"], "left"
    ).selectExpr(
        *responses.columns,
        f"{summaries.UNREADABLE_REASON} AS reason",
        "coalesce(last_good_id > response_id, false) AS recovered",
    )


def detect_key_drift(responses: DataFrame) -> DataFrame:
    """Detect schema drift by counting the copies with each unknown or missing key per run day.

    Each body is reduced to its drifted keys before any shuffle. Each copy also emits one null
    key, so the null count is the total number of copies checked.
    """
    expected_keys = f"array({sql_literals(map(wire_name, RECORD_FIELDS))})"
    drifted_keys = f"""IF(keys = {expected_keys}, array(NULL),
        concat(array(NULL), array_except(keys, {expected_keys}), array_except({expected_keys}, keys)))"""
    record_keys = f"filter({summaries.extract_copy_keys()}, keys -> NOT array_contains(keys, 'error'))"
    response_drift = responses.selectExpr(
        "response_id",
        "ds",
        f"flatten(transform({record_keys}, keys -> {drifted_keys})) AS key_names",
    )
    key_counts = checkpoint(
        deduplicate_by_id(response_drift, "response_id")
        .selectExpr("ds", "explode(key_names) AS key_name")
        .groupBy("ds", "key_name")
        .agg(F.expr("count(*) AS n_copies"))
    )
    daily_totals = key_counts.filter("key_name IS NULL").selectExpr(
        "ds", "n_copies AS day_copies"
    )
    return (
        key_counts.filter("key_name IS NOT NULL")
        .join(F.broadcast(daily_totals), "ds")
        .selectExpr(
            "ds",
            "key_name",
            f"IF(array_contains({expected_keys}, key_name), 'missing', 'unknown') AS drift",
            "n_copies",
            "day_copies",
        )
    )


def archive_raw_responses(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    first: date | None = None,
    last: date | None = None,
) -> DataFrame:
    """Archive the bodies as JSON files, and return the length and MD5 of each as read back."""
    archive_dir = OutputLayout.at(spark, out_dir).raw
    responses, days = read_days(spark, data_dir, "summary_responses", first, last)
    write_archive(responses, archive_dir, days)
    return read_archive(spark, archive_dir, days).selectExpr(
        "ds", "item_no", "bigint(length(body)) AS n_chars", "md5(body) AS body_md5"
    )


def flatten_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten all bodies into raw records with their positions; log how many are unreadable."""
    observation = Observation()
    copies = checkpoint(
        flatten(read_table(spark, data_dir, "summary_responses"), observation)
    )
    level = logging.WARNING if observation.get["n_unreadable"] else logging.INFO
    log.log(
        level,
        "%(n_unreadable)d of %(n_responses)d responses are unreadable",
        observation.get,
    )
    return copies


def quarantine_bad_responses(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    first: date | None = None,
    last: date | None = None,
) -> DataFrame:
    """Quarantine unreadable bodies as is; return each reason and whether a retry succeeded."""
    quarantine_dir = OutputLayout.at(spark, out_dir).quarantine("responses")
    responses, days = read_days(spark, data_dir, "summary_responses", first, last)
    return write_and_read_days(
        get_unreadable_with_recovery(responses), quarantine_dir, days
    ).selectExpr(
        "response_id",
        "search_id",
        "ds",
        "chunk_no",
        "reason",
        "bigint(coalesce(length(body), 0)) AS n_chars",
        "recovered",
    )


def response_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the keys that the service has added or stopped sending, per run day."""
    return detect_key_drift(read_for_parsing(spark, data_dir, "summary_responses"))


def transform_to_csv(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    first: date | None = None,
    last: date | None = None,
) -> DataFrame:
    """Write each run day's batch as CSV, and read the files back as a typed DataFrame."""
    layout = OutputLayout.at(spark, out_dir)
    responses, days = read_days(spark, data_dir, "summary_responses", first, last)
    parsed = checkpoint(parse_responses_for_days(responses, days))
    run_concurrently(
        spark,
        lambda: write_daily_csv(extract_batches(parsed), layout.csv, days),
        lambda: quarantine_unreadable(parsed, layout, days),
    )
    return filter_by_days(read_daily_csv(spark, layout.csv), days)
