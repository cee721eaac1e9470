"""Tests that physical plans use the scans, shuffles and joins needed to scale to large tables."""

from __future__ import annotations

import re

import pytest

from citelake.audits.copies import get_latest_copies
from citelake.audits.deliveries import count_deliveries
from citelake.operators.joins import MAX_BROADCAST_ROWS
from citelake.operators.quality import build_check_report
from citelake.operators.upsert import upsert
from citelake.plans.history import get_latest_copy_ids
from citelake.plans.landing import extract_batches, parse_responses
from citelake.plans.requests import id_chunks
from citelake.schema import REQUIRED_DATES
from citelake.sources.raw_archive import build_archive_files
from citelake.sources.tables import filter_by_days, read_table
from tests.rows import day, get_physical_plan


@pytest.fixture
def table(spark, sample_dir, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.maxMetadataStringLength": "10000",
        }
    )
    return lambda name: read_table(spark, sample_dir, name)


def get_scanned_columns(plan: str) -> list[set[str]]:
    return [
        set(re.findall(r"(\w+):", scan))
        for scan in re.findall(r"ReadSchema: (.*)", plan)
    ]


def test_batch_extraction_uses_one_filtered_scan_one_shuffle_and_no_python_udfs(table):
    plan = get_physical_plan(
        extract_batches(
            parse_responses(filter_by_days(table("summary_responses"), [day(2)]))
        )
    )
    assert get_scanned_columns(plan) == [{"response_id", "ds", "body"}]
    assert "EqualTo(ds,2031-03-02)" in plan
    assert plan.count("Exchange") == 1
    assert "Python" not in plan and "Arrow" not in plan


def test_archive_uses_one_shuffle_and_no_python_udfs(table):
    plan = get_physical_plan(build_archive_files(table("summary_responses")))
    assert len(re.findall(r"\bExchange", plan)) == 1
    assert "Python" not in plan and "Arrow" not in plan


def test_salted_join_does_not_reparse_input(table):
    plan = get_physical_plan(id_chunks(table("search_responses"), table("feeds")))
    assert not any("body" in columns for columns in get_scanned_columns(plan))


def test_deduplication_applies_window_group_limit_before_shuffle(table):
    for df in (
        parse_responses(table("summary_responses")),
        get_latest_copies(table("raw_records")),
    ):
        assert re.search(
            r"Exchange .*\n.*WindowGroupLimit .*Partial", get_physical_plan(df)
        )


def test_scans_prune_unused_columns(table):
    checked_columns = {"ds", "uid", *REQUIRED_DATES}
    raw_records_df = table("raw_records")
    assert get_scanned_columns(
        get_physical_plan(build_check_report(table("staged_citations")))
    ) == [checked_columns]
    assert get_scanned_columns(
        get_physical_plan(get_latest_copy_ids(raw_records_df))
    ) == [{"copy_id", *checked_columns}]
    assert get_scanned_columns(get_physical_plan(count_deliveries(raw_records_df))) == [
        {"copy_id", "ds", "uid"}
    ]


@pytest.mark.parametrize(
    ("bound", "broadcast"), [(10, True), (MAX_BROADCAST_ROWS + 1, False), (None, False)]
)
def test_upsert_broadcasts_keys_only_when_source_is_known_to_be_small(
    table, bound, broadcast
):
    batch_df = table("staged_citations").drop("ds")
    plan = get_physical_plan(upsert(table("citations"), batch_df, ["uid"], bound))
    assert ("BroadcastHashJoin" in plan) == broadcast
    assert ("Exchange hashpartitioning" in plan) != broadcast
