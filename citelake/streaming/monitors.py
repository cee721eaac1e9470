"""Streaming monitors for hourly ingestion metrics and daily data quality checks."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import BooleanType

from citelake.layout import OutputLayout
from citelake.operators.cleaning import clean_records
from citelake.operators.joins import union_by_name
from citelake.runtime import checkpoint
from citelake.schema import BIGINT, DATE, REQUIRED_DATES, struct_of
from citelake.sources.daily_csv import IS_WELL_FORMED, split_lines
from citelake.sources.keyed_table import KeyedTable
from citelake.sources.snapshots import SnapshotTable
from citelake.sources.summaries import parse_copies
from citelake.sources.tables import read_table
from citelake.streaming.landing_zone import run_stream
from citelake.streaming.state import (
    deduplicate_across_batches,
    publish_totals,
    open_seen_keys_table,
)

_CHECKED_COLUMNS = ("uid", *REQUIRED_DATES)


def watch_landing(responses: DataFrame, table: SnapshotTable) -> DataStreamWriter:
    """Build the writer for hourly counts of responses, unreadable bodies, copies and late arrivals."""
    response_metrics = responses.selectExpr(
        "response_id",
        "timestampadd(HOUR, hour(fetched_at), to_timestamp_ntz(date(fetched_at))) AS hour_start",
        f"array_size({parse_copies(['uid'])}) AS n_copies",
        "date(fetched_at) > ds AS late",
    )
    hourly_counts = (
        response_metrics.dropDuplicates(["response_id"])
        .groupBy("hour_start")
        .agg(
            F.expr("count(*) AS n_responses"),
            F.expr("count_if(n_copies IS NULL) AS n_unreadable"),
            F.expr("coalesce(sum(n_copies), 0) AS n_copies"),
            F.expr("count_if(late) AS n_late"),
        )
    )
    return publish_totals(hourly_counts, table)


def watch_quality(
    lines: DataFrame, table: SnapshotTable, seen: KeyedTable
) -> DataStreamWriter:
    """Build the writer that updates each run date's data quality checks as CSV lines arrive.

    A uid counts as a duplicate after its first occurrence on a run date, so all metrics are
    additive across batches. Totals are committed with the batch id to avoid double counting.
    """
    violation_exprs = {
        **{
            f"null_{name}": f"count_if(well_formed AND {name} IS NULL)"
            for name in _CHECKED_COLUMNS
        },
        "repeated_uid": "count(uid) - count(new_uid)",
    }
    row_count_exprs = {
        "n_rows": "count_if(well_formed)",
        "n_malformed": "count_if(NOT well_formed)",
    }
    metric_exprs = row_count_exprs | violation_exprs
    if table.current() is None:
        schema = struct_of(
            ds=DATE, **dict.fromkeys(metric_exprs, BIGINT), passed=BooleanType()
        )
        table.publish(None, schema, [], {"batch_id": -1})

    def update_totals(batch: DataFrame, batch_id: int) -> None:
        previous = table.current()
        if previous.notes["batch_id"] >= batch_id:
            return
        df = checkpoint(batch)
        new_keys = deduplicate_across_batches(
            df.select("uid", "ds").dropna(), batch_id, seen
        )
        grouped_by_date = union_by_name(
            df, new_keys.selectExpr("ds", "uid AS new_uid")
        ).groupBy("ds")
        batch_counts = grouped_by_date.agg(
            *(F.expr(f"{expr} AS {name}") for name, expr in metric_exprs.items())
        )
        totals = (
            union_by_name(table.read(previous), batch_counts)
            .groupBy("ds")
            .agg(*(F.expr(f"sum({name}) AS {name}") for name in metric_exprs))
            .selectExpr("*", f"{' + '.join(violation_exprs)} = 0 AS passed")
        )
        table.publish(
            previous, totals.schema, [table.write(totals)], {"batch_id": batch_id}
        )

    flagged_lines = lines.selectExpr("ds", "line", f"{IS_WELL_FORMED} AS well_formed")
    sanitized_lines = flagged_lines.withColumn(
        "line", F.expr("IF(well_formed, line, NULL)")
    )
    return clean_records(
        split_lines(sanitized_lines, _CHECKED_COLUMNS)
    ).writeStream.foreachBatch(update_totals)


def stream_landing_monitor(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, live: bool = False
) -> DataFrame:
    """Stream responses and return hourly counts of volume, unreadable bodies and late arrivals."""
    layout = OutputLayout.at(spark, out_dir)
    table = layout.table("landing-hours")
    responses = read_table(spark, data_dir, "summary_responses")
    job = partial(watch_landing, table=table)
    run_stream(
        "landing", job, layout, data_dir if live else None, summary_responses=responses
    )
    return table.read()


def stream_quality_gate(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, live: bool = False
) -> DataFrame:
    """Stream CSV lines and return the final data quality results for each run date."""
    layout = OutputLayout.at(spark, out_dir)
    table = layout.table("live-checks")
    lines = read_table(spark, data_dir, "csv_lines")
    seen = open_seen_keys_table(
        layout.table("streams/checks/seen"), "uid bigint, ds date"
    )
    job = partial(watch_quality, table=table, seen=seen)
    run_stream("checks", job, layout, data_dir if live else None, csv_lines=lines)
    return table.read()
