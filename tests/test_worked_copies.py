"""Tests for raw record audits against hand-computed results. All records are synthetic."""

from __future__ import annotations

from datetime import datetime

from citelake.audits import copies, csv_files, deliveries
from tests.rows import copy, csv_line, day, make_raw_record, values


def test_deduplication_keeps_last_copy_per_raw_uid_even_if_less_complete(
    spark, data_dir_with
):
    rows = [
        make_raw_record(1, 1, "7", title="full"),
        make_raw_record(2, 1, "07", title="padded"),
        *[make_raw_record(3, 1, "7", pubdate=None)] * 2,
        make_raw_record(4, 1, None),
        make_raw_record(5, 1, None),
        make_raw_record(6, 2, "7", title="next day"),
    ]
    deduplicated_df = copies.keep_last_copy(spark, data_dir_with(raw_records=rows))
    assert values(deduplicated_df, "copy_id", "uid", "title", "n_copies") == [
        (2, "07", "padded", 1),
        (3, "7", None, 2),
        (5, None, None, 2),
        (6, "7", "next day", 1),
    ]


def test_parses_each_date_independently(spark, data_dir_with):
    rows = [
        make_raw_record(
            1,
            1,
            "1",
            pubdate=" 2031 mAR ",
            srcdate="2031 Spring",
            docdate="2262/4/11 23:59",
        ),
        *[
            make_raw_record(
                2, 1, "2", pubdate="2031 Feb 29", srcdate="1753", docdate="1752-12-31"
            )
        ]
        * 2,
    ]
    parsed_df = copies.parse_record_dates(spark, data_dir_with(raw_records=rows))
    assert values(
        parsed_df, "copy_id", "pubdate", "srcdate", "docdate", "is_dated"
    ) == [
        (1, datetime(2031, 3, 1), None, datetime(2262, 4, 11, 23, 59), True),
        (2, None, datetime(1753, 1, 1), None, False),
    ]


def test_one_unparseable_value_after_deduplication_invalidates_optional_date_column(
    spark, data_dir_with
):
    rows = [
        make_raw_record(1, 1, "1", srcdate="replaced"),
        make_raw_record(2, 1, "1", srcdate="2030"),
        make_raw_record(3, 1, "2", srcdate=" ", docdate=" NA"),
        make_raw_record(4, 1, None, docdate="soon"),
    ]
    assert values(
        copies.optional_date_report(spark, data_dir_with(raw_records=rows))
    ) == [
        (day(1), "docdate", 1, 0, 2, False, " NA"),
        (day(1), "srcdate", 2, 1, 0, True, None),
    ]


def test_rejects_records_only_for_invalid_required_dates(spark, data_dir_with):
    rows = [
        make_raw_record(1, 1, "1"),
        make_raw_record(2, 1, "1", pubdate=None, sortpubdate="soon"),
        make_raw_record(3, 1, "x", srcdate="soon"),
        make_raw_record(4, 2, "1", epubdate=""),
    ]
    assert values(
        copies.reject_undated_records(spark, data_dir_with(raw_records=rows))
    ) == [
        (2, day(1), "1", "pubdate,sortpubdate", True),
        (4, day(2), "1", "epubdate", False),
    ]


def test_null_markers_require_exact_match(spark, data_dir_with):
    fields = {
        "title": "NA",
        "source": " NA",
        "volume": "007",
        "issue": "",
        "pages": "none",
    }
    data_dir = data_dir_with(raw_records=[make_raw_record(1, 1, "1", **fields)] * 2)
    normalized_df = copies.normalize_missing_values(spark, data_dir)
    assert values(normalized_df, *fields, "n_nulled") == [
        (None, " NA", "007", None, "none", 2)
    ]


def test_uid_collision_requires_different_raw_strings_on_same_day(spark, data_dir_with):
    raw_uids = ["7", "07", "8", "8", " ", "1" * 19, "-3"]
    rows = [
        *(make_raw_record(n, 1, raw_uid) for n, raw_uid in enumerate(raw_uids)),
        make_raw_record(7, 2, " 7"),
    ]
    typed_df = copies.cast_uid(spark, data_dir_with(raw_records=rows))
    assert values(typed_df, "copy_id", "uid", "problem") == [
        (0, 7, "collides"),
        (1, 7, "collides"),
        (2, 8, "none"),
        (3, 8, "none"),
        (4, None, "missing"),
        (5, None, "too_long"),
        (6, None, "not_digits"),
        (7, 7, "none"),
    ]


def test_record_counts_as_lost_when_no_daily_last_copy_passes_date_filter(
    spark, data_dir_with
):
    rows = [
        make_raw_record(1, 1, "1", epubdate=None, nlmuniqueid="A"),
        make_raw_record(2, 2, "1", nlmuniqueid="NA"),
        make_raw_record(3, 1, "2", nlmuniqueid="B"),
        make_raw_record(4, 1, "02", epubdate=None, nlmuniqueid="A"),
        make_raw_record(5, 1, "3", pubdate=None),
        make_raw_record(6, 1, "x", pubdate=None),
    ]
    assert values(copies.date_filter_loss(spark, data_dir_with(raw_records=rows))) == [
        ("", 1, 1, 0, 1.0),
        ("A", 2, 1, 1, 0.5),
    ]


def test_change_detection_ignores_formatting_but_not_array_order(spark, data_dir_with):
    rows = [
        make_raw_record(1, 1, "1", title="NA"),
        make_raw_record(2, 2, "01", title="", pubdate="2031-01-05"),
        make_raw_record(3, 2, "2", lang=["eng", "ger"]),
        make_raw_record(4, 4, "2", lang=["ger", "eng"]),
    ]
    assert values(
        deliveries.redelivery_report(spark, data_dir_with(raw_records=rows))
    ) == [
        (day(1), 1, 1, 0, 0, 0),
        (day(2), 2, 1, 1, 0, 1),
        (day(4), 1, 0, 0, 1, 0),
    ]


def test_rolling_window_includes_days_without_records(spark, data_dir_with):
    arrivals = [(1, "1"), (1, "2"), (2, "01"), (2, "3"), (4, "x"), (5, "2")]
    data_dir = data_dir_with(
        raw_records=[make_raw_record(n, *row) for n, row in enumerate(arrivals)]
    )
    assert values(deliveries.rolling_distinct_ids(spark, data_dir)) == [
        (day(1), 2, 2, 2, 2),
        (day(2), 2, 3, 3, 1),
        (day(5), 1, 1, 3, 0),
    ]


def test_transition_duration_is_measured_between_status_start_dates(
    spark, data_dir_with
):
    statuses = {1: "new", 2: "new", 3: "NA", 5: "indexed", 6: "new", 8: "indexed"}
    rows = [
        make_raw_record(n, n, "1", recordstatus=status)
        for n, status in statuses.items()
    ]
    assert values(
        deliveries.status_transitions(spark, data_dir_with(raw_records=rows))
    ) == [
        ("indexed", "new", 1, 1, 1.0, 1),
        ("new", "indexed", 2, 1, 3.0, 4),
    ]


def test_uid_multiplicity_counts_rows_copies_and_days_separately(spark, data_dir_with):
    rows = [
        make_raw_record(1, 1, "7"),
        make_raw_record(2, 1, "07"),
        make_raw_record(3, 4, "7"),
        make_raw_record(4, 4, "x"),
    ]
    counts_df = deliveries.uid_multiplicity(
        spark, data_dir_with(raw_records=[*rows, rows[0]])
    )
    assert values(counts_df) == [(7, 4, 3, 2, 2, day(1), day(4))]


def test_preview_excludes_malformed_lines(spark, data_dir_with):
    lines = ["too,few", *(csv_line(copy(uid, title="NA")) for uid in "x22345")]
    rows = [{"line_id": n, "ds": day(1), "line": line} for n, line in enumerate(lines)]
    rows.append({"line_id": 9, "ds": day(2), "line": '"unclosed'})
    preview_df = csv_files.preview_daily_rows(spark, data_dir_with(csv_lines=rows))
    assert values(preview_df, "row_no", "line_id", "uid", "title", "day_rows") == [
        (row_no, row_no + 1, uid, None, 6)
        for row_no, uid in enumerate([None, 2, 2, 3, 4])
    ]
