"""Tests for downstream reports, exports and syncs, using synthetic records and a mock database."""

from __future__ import annotations

from pyspark.sql import DataFrameReader, DataFrameWriter

from citelake.layout import OutputLayout
from citelake.plans.database_sync import sync_database_batches
from citelake.plans.loads import daily_load
from citelake.plans.staging import relational_export
from citelake.reports.authors import authorship_table
from citelake.reports.published import report_published_store
from citelake.sources.flat_database import JdbcDatabase
from tests.rows import (
    make_authors,
    make_citation,
    copy,
    day,
    make_summary_response,
    values,
)

STORED_CITATIONS = [
    make_citation(1, nlmuniqueid="a", authors=make_authors("Li X", "Wu Y")),
    make_citation(2, nlmuniqueid="a"),
]
STAGED_CITATIONS = [
    make_citation(
        1, ds=day(1), recordstatus="indexed", authors=make_authors("Li X", " Li X")
    ),
    make_citation(3, ds=day(2), nlmuniqueid="a", pubtype=["Retracted"]),
    *[make_citation(4, ds=day(3))] * 2,
    make_citation(5, ds=day(4)),
]


def test_reports_and_exports_read_loaded_day_from_published_store(
    spark, data_dir_with, out_dir
):
    responses = [make_summary_response(1, 1, copy("7", authors=make_authors("Ito M")))]
    daily_load(
        spark,
        data_dir_with(citations=STORED_CITATIONS, summary_responses=responses),
        out_dir,
    )
    assert values(relational_export(spark, out_dir), "uid") == [(1,), (2,), (7,)]
    assert (7, "Ito M") in values(authorship_table(spark, out_dir), "uid", "name")


def test_journal_report_covers_every_store_version(spark, data_dir_with):
    report_df = report_published_store(
        spark,
        data_dir_with(citations=STORED_CITATIONS, staged_citations=STAGED_CITATIONS),
    )
    assert values(report_df) == [
        (0, None, "a", 2, 0, 0, 0, 2),
        (1, day(1), "", 1, 1, 1, 0, 1),
        (1, day(1), "a", 1, 0, 0, 0, 0),
        (2, day(2), "", 1, 0, 1, 0, 1),
        (2, day(2), "a", 2, 1, 0, 1, 0),
    ]


def test_database_sync_merges_valid_batches_once_and_rejects_invalid_ones(
    spark, data_dir_with, out_dir, monkeypatch
):
    tables, writes, statements = {}, [], []

    def fake_jdbc_write(writer, url, table, mode, options):
        if mode == "overwrite" or table not in tables:
            tables[table] = writer._df
            writes.append((table, [uid for (uid,) in values(writer._df, "uid")]))

    monkeypatch.setattr(DataFrameWriter, "jdbc", fake_jdbc_write)
    monkeypatch.setattr(
        DataFrameReader, "jdbc", lambda reader, url, table: tables[table]
    )
    monkeypatch.setattr(
        JdbcDatabase, "execute", lambda database, sql: statements.append(sql)
    )
    data_dir = data_dir_with(
        citations=STORED_CITATIONS, staged_citations=STAGED_CITATIONS
    )

    for _ in range(2):
        sync_database_batches(spark, data_dir, out_dir, url="jdbc:x:y")

    assert writes == [
        ("summary", [1, 2]),
        *(("staging", uids) for uids in ([], [1], [3], [4, 4], [4, 4])),
    ]
    assert (
        len(statements) == 2 and '"references" = staging."references"' in statements[0]
    )
    progress = (
        OutputLayout(spark, out_dir).table("database-progress").current().notes.values()
    )
    batch_metrics = [
        (d["status"], d["batch_rows"], d["rows_before"], d["rows_after"])
        for d in progress
    ]
    assert batch_metrics == [
        ("merged", 1, 2, 2),
        ("merged", 1, 2, 3),
        ("failed", 2, 2, 2),
    ]
