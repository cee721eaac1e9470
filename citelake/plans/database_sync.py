"""Incremental sync of daily batches to a relational replica of the store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from citelake.layout import OutputLayout
from citelake.operators.cleaning import conform_to_schema
from citelake.operators.joins import union_by_name
from citelake.plans.store import (
    FailureCallback,
    report_outcomes,
    serialize_outcomes,
    evaluate_days_against,
    get_merged_days,
    warn_of_failure,
)
from citelake.schema import DATE, FLAT_TYPES, struct_of
from citelake.sources.flat_database import FlatDatabase, JdbcDatabase, ParquetDatabase
from citelake.sources.relational import lists_to_json
from citelake.sources.snapshots import SnapshotTable
from citelake.sources.tables import filter_by_days, read_if_present, read_table

SENT_SCHEMA = struct_of(**FLAT_TYPES, sent_ds=DATE)


def send_batches(
    database: FlatDatabase,
    staged: DataFrame,
    progress: SnapshotTable,
    on_failure: FailureCallback,
) -> None:
    """Load and merge pending batches via staging in date order, stopping at the first failure.

    Checks run on the rows read back from staging. The notes of ``progress`` record each day's sent
    row count and the summary table's row count before and after. Resending a batch is idempotent.
    """
    version = progress.current() or progress.publish(None, struct_of(), [])
    row_counts = dict(staged.groupBy("ds").count().collect())
    for day in sorted(row_counts.keys() - get_merged_days(version.notes)):
        database.refill_staging(_flatten_records(filter_by_days(staged, [day])))
        loaded = database.read("staging").withColumnRenamed("sent_ds", "ds")
        (outcome,) = evaluate_days_against(database.read("summary"), loaded, [day])
        if outcome.batch_rows != row_counts[day]:
            raise OSError(
                f"{day}: {row_counts[day]} rows were sent, and staging has {outcome.batch_rows}"
            )
        if outcome.status == "merged":
            database.merge()
        version = progress.publish(
            version, version.schema, [], version.notes | serialize_outcomes([outcome])
        )
        report_outcomes([outcome], on_failure)
        if outcome.status != "merged":
            return


def sync_database_batches(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    url: str | None = None,
    on_failure: FailureCallback = warn_of_failure,
) -> DataFrame:
    """Merge the staged batches into a summary table via a flat staging table; return both.

    The tables are stored in the database at the JDBC ``url`` if given, else in the output folder.
    """
    layout = OutputLayout.at(spark, out_dir)
    folder = layout.folder("database")
    database = JdbcDatabase(spark, url) if url else ParquetDatabase(spark, folder)
    database.create(_flatten_records(read_if_present(spark, data_dir, "citations")))
    staged = read_table(spark, data_dir, "staged_citations")
    send_batches(database, staged, layout.table("database-progress"), on_failure)
    tables = ("summary", "staging")
    return union_by_name(
        *(database.read(t).selectExpr(f"'{t}' AS table_name", "*") for t in tables)
    )


def _flatten_records(records: DataFrame) -> DataFrame:
    return conform_to_schema(lists_to_json(records), SENT_SCHEMA, {"ds": "sent_ds"})
