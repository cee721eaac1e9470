"""Tests for the raw archive, daily CSV files and flat exports. Corrupted input is synthetic."""

from __future__ import annotations

import ast
import csv
import io
import json
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from citelake.audits.csv_files import distinct_ids_three_days, parse_list_text
from citelake.functions.text import NULL_MARKERS
from citelake.layout import OutputLayout
from citelake.plans.landing import (
    archive_raw_responses,
    quarantine_bad_responses,
    transform_to_csv,
)
from citelake.plans.staging import export_to_database, load_staging_from_csv
from citelake.schema import LIST_TYPES, RECORD_FIELDS, TABLE_SCHEMAS, wire_name
from citelake.sources import raw_archive
from citelake.sources.day_folders import list_file_days, write_days
from citelake.sources.relational import lists_from_json, lists_to_json
from citelake.sources.tables import read_table
from citelake.terms_sql import CSV_ROWS_CTES
from tests.awkward import TEXTS
from tests.rows import (
    assert_same_table,
    make_citation,
    copy,
    csv_line,
    day,
    create_df,
    make_summary_response,
    run_sql,
    values,
)


def list_data_files(folder: str) -> list[Path]:
    return sorted(Path(folder).rglob("part-*"))


def test_large_partition_is_archived_as_multiple_ordered_json_arrays(
    spark, out_dir, configure, monkeypatch
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    monkeypatch.setattr(raw_archive, "BYTES_PER_FILE", 60)
    bodies = [text for text in TEXTS * 4 if text is not None]
    responses = [
        make_summary_response(n, 1, body=body)
        for n, body in enumerate(bodies, start=-12)
    ]

    responses_df = create_df(
        spark, responses[::-1] + responses[:9], TABLE_SCHEMAS["summary_responses"]
    )
    raw_archive.write_archive(responses_df, out_dir, [day(1)])

    files = list_data_files(out_dir)
    assert len(files) > 8 and {file.suffix for file in files} == {".json"}
    assert [body for file in files for body in json.loads(file.read_text())] == bodies
    archived_df = raw_archive.read_archive(spark, out_dir, [day(1)])
    assert values(archived_df, "item_no", "body") == list(enumerate(bodies))


@pytest.mark.parametrize("job", [archive_raw_responses, transform_to_csv])
def test_rerun_overwrites_only_its_own_partitions(spark, data_dir_with, out_dir, job):
    initial_responses = [
        make_summary_response(n, n, copy("1", title="outdated")) for n in (1, 2, 3)
    ]
    rerun_responses = [
        make_summary_response(2, 2, copy("1", title="current")),
        make_summary_response(3, 3, body=None),
    ]
    job(spark, data_dir_with(summary_responses=initial_responses), out_dir)

    result_df = job(spark, data_dir_with(summary_responses=rerun_responses), out_dir)

    assert values(result_df, "ds") == [(day(2),)]
    layout = OutputLayout(spark, out_dir)
    files = list_data_files(layout.raw) + list_data_files(layout.csv)
    assert [(file.parent.name, "current" in file.read_text()) for file in files] == [
        ("ds=2031-03-01", False),
        ("ds=2031-03-02", True),
    ]


def test_read_archive_opens_only_files_for_requested_days(spark, tmp_path):
    (tmp_path / f"{day(1)}.json").write_text('["a", "b"]')
    (tmp_path / f"{day(2)}.json.gz").write_text("not compressed, and so unreadable")
    assert list_file_days(spark, str(tmp_path)) == [day(1), day(2)]
    archived_df = raw_archive.read_archive(spark, str(tmp_path), [day(1)])
    assert values(archived_df, "body") == [("a",), ("b",)]


def test_writing_many_days_produces_one_file_per_day(spark, out_dir):
    days = [day(n) for n in range(33)]
    df = create_df(spark, [(ds, n) for ds in days for n in range(8)], "ds date, n int")
    assert write_days(df.repartition(4, "n").distinct(), out_dir, days) == days
    assert len(list_data_files(out_dir)) == len(days)


def test_daily_files_are_readable_by_standard_csv_reader(spark, data_dir_with, out_dir):
    title = ' a "quoted", two-line\r\ntitle\\ '
    responses = [
        make_summary_response(
            1, 1, copy("007", title=title, lang=[], references=["cites 1"], issue="NA")
        )
    ]
    transform_to_csv(spark, data_dir_with(summary_responses=responses), out_dir)

    (file,) = list_data_files(OutputLayout(spark, out_dir).csv)
    with file.open(newline="") as csv_file:
        (row,) = csv.DictReader(csv_file)
    assert list(row) == [wire_name(name) for name in RECORD_FIELDS]
    columns = ("uid", "pubdate", "title", "lang", "references", "issue", "authors")
    expected = ["7", "2031-01-05 00:00:00", title, "[]", '["cites 1"]', "", ""]
    assert [row[name] for name in columns] == expected


def test_bad_bodies_are_quarantined_unchanged(spark, data_dir_with, out_dir):
    responses = [
        make_summary_response(1, 1, body=" <html>\n"),
        make_summary_response(2, 1, copy("1")),
        make_summary_response(3, 1, body="{"),
    ]
    report_df = quarantine_bad_responses(
        spark, data_dir_with(summary_responses=responses), out_dir
    )
    assert values(report_df, "response_id", "recovered") == [(1, True), (3, False)]
    quarantined_df = spark.read.parquet(
        OutputLayout(spark, out_dir).quarantine("responses")
    )
    assert values(quarantined_df, "body") == [(" <html>\n",), ("{",)]


def test_staging_holds_one_day_at_a_time(spark, data_dir_with, out_dir):
    days_and_lines = [
        (1, csv_line(copy("1"))),
        (1, csv_line(copy("1"))),
        (2, '"cut off'),
    ]
    days_and_lines.append((3, csv_line(copy("3", lang="nan"))))
    lines = [
        {"line_id": n, "ds": day(d), "line": t}
        for n, (d, t) in enumerate(days_and_lines)
    ]
    data_dir = data_dir_with(csv_lines=lines)

    load_staging_from_csv(spark, data_dir, out_dir)

    layout = OutputLayout(spark, out_dir)
    staging = layout.table("staging")
    assert values(staging.read(), "uid", "lang") == [(3, None)]
    assert [version.notes["n_rows"] for version in staging.history()] == [1, 0, 2]
    assert staging.read(staging.version(2)).count() == 0
    assert values(spark.read.parquet(layout.quarantine("csv-lines")), "line") == [
        ('"cut off',)
    ]
    uid_counts_df = distinct_ids_three_days(spark, data_dir, [day(1), day(2)])
    assert values(uid_counts_df) == [(day(1), day(2), 2, 1)]


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
def test_list_column_parsing_matches_literal_eval(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    well_formed_sql = (
        f"WITH {CSV_ROWS_CTES} SELECT * FROM csv_rows JOIN csv_lines USING (line_id)"
    )
    expected = []
    for row in run_sql(well_formed_sql, data_dir).to_pylist():
        cells = dict(
            zip(RECORD_FIELDS, next(csv.reader(io.StringIO(row["line"], newline=""))))
        )
        parsed_lists = dict.fromkeys(LIST_TYPES)
        n_malformed = 0
        for name in (name for name in LIST_TYPES if cells[name] not in NULL_MARKERS):
            try:
                parsed_lists[name] = ast.literal_eval(cells[name])
            except (SyntaxError, ValueError):
                n_malformed += 1
        expected.append(
            (row["line_id"], row["uid"], *parsed_lists.values(), n_malformed)
        )
    assert values(parse_list_text(spark, data_dir)) == sorted(expected)


def test_list_columns_round_trip_through_json(spark, awkward_dir):
    citations_df = read_table(spark, awkward_dir, "citations")
    assert_same_table(
        lists_from_json(lists_to_json(citations_df)), citations_df.toArrow()
    )


def test_export_truncates_and_reloads_database_table(spark, data_dir_with, monkeypatch):
    calls = []
    monkeypatch.setattr(DataFrameWriter, "jdbc", lambda *args: calls.append(args))
    data_dir = data_dir_with(citations=[make_citation(1, refs=[])])
    # Placeholder JDBC URL; no connection is opened.
    export_to_database(spark, data_dir, "jdbc:x:y", "staging")

    ((writer, url, table, mode, options),) = calls
    assert (url, table, mode, options["truncate"]) == (
        "jdbc:x:y",
        "staging",
        "overwrite",
        "true",
    )
    assert values(writer._df, "uid", "`references`") == [(1, "[]")]
