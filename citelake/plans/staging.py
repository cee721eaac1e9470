"""Staging tables: load them from CSV, validate them, and merge or export their rows."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citelake.layout import OutputLayout
from citelake.operators.cleaning import clean_records, conform_to_schema
from citelake.operators.quality import build_check_report
from citelake.operators.upsert import build_merge_ledger
from citelake.plans.store import (
    FailureCallback,
    evaluate_days,
    merge_accepted,
    open_store,
    read_citations,
    warn_of_failure,
)
from citelake.runtime import run_concurrently
from citelake.schema import FLAT_TYPES, RECORD_TYPES, struct_of
from citelake.sources.daily_csv import (
    IS_WELL_FORMED,
    read_csv_text,
    parse_well_formed_lines,
)
from citelake.sources.day_folders import list_file_days, repartition_by_day, write_days
from citelake.sources.relational import lists_from_literals, lists_to_json, write_jdbc
from citelake.sources.snapshots import Part, SnapshotTable
from citelake.sources.tables import (
    filter_by_days,
    read_days,
    read_if_present,
    read_table,
    ensure_parallelism,
)

log = logging.getLogger(__name__)

_SIDE_TABLE_RENAMES = {"pages": "page"}
SIDE_TABLE_SCHEMA = struct_of(
    **{
        _SIDE_TABLE_RENAMES.get(name, name): dtype
        for name, dtype in RECORD_TYPES.items()
    }
)
FLAT_TABLE_SCHEMA = struct_of(**FLAT_TYPES)


def stage_csv_records(
    raw_records: DataFrame, layout: OutputLayout, days: Sequence[date]
) -> DataFrame:
    """Load each day's CSV records into staging in turn and return the staged rows for all days.

    A single job cleans and writes all days, partitioned by ``ds``. Each partition is then published
    as a full snapshot of the staging table, with its row count, so staging never mixes days. No
    records are dropped, and list columns remain strings.
    """
    staging = layout.table("staging")
    records = clean_records(raw_records)
    written_part = staging.write(repartition_by_day(records, days), "ds")
    staged = staging.read_parts([written_part], records.schema)
    row_counts = dict(staged.groupBy("ds").count().collect())

    version = staging.current()
    schema = records.drop("ds").schema
    for day in days:
        n_rows = row_counts.get(day, 0)
        parts = [Part(f"{written_part.folder}/ds={day}", n_rows)] if n_rows else []
        version = staging.publish(
            version, schema, parts, {"ds": str(day), "n_rows": n_rows}
        )
        log.info("%s: staged %d rows", day, n_rows)
    return staged


def stage_csv_lines(
    lines: DataFrame, layout: OutputLayout, days: Sequence[date]
) -> DataFrame:
    """Parse CSV lines and stage them with ``stage_csv_records``, quarantining malformed lines."""
    raw_records = parse_well_formed_lines(
        ensure_parallelism(lines).select("ds", "line")
    )
    malformed = lines.filter(f"NOT {IS_WELL_FORMED}").hint("rebalance")
    staged, _ = run_concurrently(
        layout.spark,
        lambda: stage_csv_records(raw_records, layout, days),
        lambda: write_days(malformed, layout.quarantine("csv-lines"), days),
    )
    return staged


def append_to_side_table(table: SnapshotTable, *batches: DataFrame) -> None:
    """Append batches to the unkeyed side table by column name, without validation.

    The ``pages`` column is renamed to ``page``.
    """
    table.append(
        *(
            conform_to_schema(batch, SIDE_TABLE_SCHEMA, _SIDE_TABLE_RENAMES)
            for batch in batches
        )
    )


def load_staging_from_csv(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    first: date | None = None,
    last: date | None = None,
    csv_dir: str | None = None,
) -> DataFrame:
    """Overwrite the staging table with each daily CSV in turn; return every day's staged rows.

    Reads the daily files in ``csv_dir`` if it is given, otherwise the ``csv_lines`` table.
    """
    layout = OutputLayout.at(spark, out_dir)
    if csv_dir:
        days = list_file_days(spark, csv_dir, first, last)
        return stage_csv_records(
            filter_by_days(read_csv_text(spark, csv_dir), days), layout, days
        )
    lines, days = read_days(spark, data_dir, "csv_lines", first, last)
    return stage_csv_lines(lines, layout, days)


def load_store_from_csv(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    first: date | None = None,
    last: date | None = None,
    csv_dir: str | None = None,
    on_failure: FailureCallback = warn_of_failure,
) -> DataFrame:
    """Stage the daily CSV files and merge them until one fails validation; return the store."""
    layout = OutputLayout.at(spark, out_dir)
    store = open_store(layout, read_if_present(spark, data_dir, "citations"))
    staged, _ = run_concurrently(
        spark,
        lambda: load_staging_from_csv(
            spark, data_dir, layout.root, first, last, csv_dir
        ),
        store.compact,
    )
    merge_accepted(
        store, lists_from_literals(staged), evaluate_days(store, staged), on_failure
    )
    return store.read()


def staging_column_checks(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    on_failure: FailureCallback = warn_of_failure,
) -> DataFrame:
    """Run the five column checks on every staged batch, and write and return the report.

    Staging is not modified, so a batch reported to ``on_failure`` remains available for inspection.
    """
    staged = read_table(spark, data_dir, "staged_citations")
    report = (
        OutputLayout.at(spark, out_dir)
        .table("check-report")
        .replace(build_check_report(staged))
    )
    check_names = F.expr(
        "sort_array(collect_list(concat(column_name, ' ', check_name)))"
    )
    for day, failed_checks in sorted(
        report.filter("NOT passed").groupBy("ds").agg(check_names).collect()
    ):
        on_failure(day, failed_checks)
    return report


def merge_staging(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    on_failure: FailureCallback = warn_of_failure,
) -> DataFrame:
    """Upsert the staged batches in day order until one fails validation; return the full store."""
    store = open_store(
        OutputLayout.at(spark, out_dir), read_if_present(spark, data_dir, "citations")
    )
    staged = read_table(spark, data_dir, "staged_citations")
    outcomes, _ = run_concurrently(
        spark, lambda: evaluate_days(store, staged), store.compact
    )
    merge_accepted(store, staged, outcomes, on_failure)
    return store.read()


def merge_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the store's row count before and after each staged batch, with inserts and updates."""
    staged = read_table(spark, data_dir, "staged_citations")
    return build_merge_ledger(staged, read_table(spark, data_dir, "citations")).drop(
        "failed_checks"
    )


def append_to_temp(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append all staged rows to a side table seeded from ``citations``; return the side table."""
    table = OutputLayout.at(spark, out_dir).table("temp")
    seed_batches = [] if table.current() else [read_table(spark, data_dir, "citations")]
    append_to_side_table(
        table, *seed_batches, read_table(spark, data_dir, "staged_citations")
    )
    return table.read()


def relational_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the store as a flat table with list columns serialized as JSON, and read it back."""
    flat_rows = lists_to_json(read_citations(spark, data_dir))
    return (
        OutputLayout.at(spark, out_dir)
        .table("flat-store")
        .replace(conform_to_schema(flat_rows, FLAT_TABLE_SCHEMA))
    )


def export_to_database(
    spark: SparkSession, data_dir: str, url: str, table: str
) -> DataFrame:
    """Truncate and reload a JDBC table with the store's flat rows, and return them."""
    flat_rows = lists_to_json(read_citations(spark, data_dir))
    write_jdbc(flat_rows, url, table)
    return flat_rows
