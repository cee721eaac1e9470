"""Per-journal metrics for the published store, recorded after each load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citelake.functions.records import has_pubtype, distinct_person_names
from citelake.layout import OutputLayout
from citelake.plans.store import (
    FailureCallback,
    merge_sequentially,
    get_merged_days,
    open_store,
    warn_of_failure,
)
from citelake.sources.tables import read_if_present, read_table

_FOLDER = "journal-report"
_REPORT_SCHEMA = (
    "ds date, journal string, n_records bigint, n_loaded bigint, n_indexed bigint, "
    "n_retracted bigint, n_authors bigint, version_no int"
)


def compute_journal_metrics(store: DataFrame, loaded_condition: str) -> DataFrame:
    """Count total, loaded, indexed and retracted records and distinct authors per journal."""
    conditions = {
        "n_records": "true",
        "n_loaded": loaded_condition,
        "n_indexed": "recordstatus = 'indexed'",
        "n_retracted": has_pubtype("Retracted"),
    }
    # Count each record only on its first author row, so all metrics come from a single scan.
    authorships = store.selectExpr(
        "coalesce(nlmuniqueid, '') AS journal",
        *(f"{condition} AS {name}" for name, condition in conditions.items()),
        f"posexplode_outer({distinct_person_names()}) AS (place, author)",
    )
    return authorships.groupBy("journal").agg(
        *(
            F.expr(f"count_if({name} AND zeroifnull(place) = 0) AS {name}")
            for name in conditions
        ),
        F.expr("count(DISTINCT author) AS n_authors"),
    )


def report_store(spark: SparkSession, out_dir: str) -> DataFrame:
    """Write journal metrics for the store's current snapshot and return the full report.

    ``version_no`` is the number of days merged into the store, and ``ds`` is the latest of them.
    """
    layout = OutputLayout.at(spark, out_dir)
    store = open_store(layout)
    merged_days = get_merged_days(store.notes())
    latest_ds = f"DATE '{merged_days[-1]}'" if merged_days else "date(NULL)"
    metrics = compute_journal_metrics(
        store.read(), f"loaded_ds = {latest_ds}"
    ).selectExpr(f"{latest_ds} ds", "*")
    metrics.write.parquet(
        layout.folder(f"{_FOLDER}/version_no={len(merged_days)}"), mode="overwrite"
    )

    report = spark.read.schema(_REPORT_SCHEMA).parquet(layout.folder(_FOLDER))
    return report.filter(f"version_no <= {len(merged_days)}").select(
        "version_no", *metrics.columns
    )


def report_published_store(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    on_failure: FailureCallback = warn_of_failure,
) -> DataFrame:
    """Merge the staged batches sequentially, updating the journal report after each merge."""
    layout = OutputLayout.at(spark, out_dir)
    store = open_store(layout, read_if_present(spark, data_dir, "citations"))
    store.compact()
    report = report_store(spark, layout.root)
    for _ in merge_sequentially(
        store, read_table(spark, data_dir, "staged_citations"), on_failure
    ):
        report = report_store(spark, layout.root)
    return report
