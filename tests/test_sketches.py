"""Tests that sketch estimates stay within their error bounds of the exact results."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from pathlib import Path

import pytest

from citelake.reports import sketches
from citelake.sources.snapshots import SnapshotTable
from citelake.terms_sql import DELIVERIES_CTES, AUTHOR_NAMES, milestone_date_sql
from tests.rows import make_raw_record, run_sql, values


@pytest.fixture(params=["large_sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def run_sql_as_dict(sql: str, data_dir: str) -> dict:
    """Run a two-column query and return a dict mapping the first column to the second."""
    return dict(tuple(row.values()) for row in run_sql(sql, data_dir).to_pylist())


def test_approx_distinct_uid_counts_are_within_tolerance(spark, data_dir):
    exact_counts = run_sql_as_dict(
        f"""WITH {DELIVERIES_CTES}
        SELECT period, [count(DISTINCT ds), count(DISTINCT uid)] FROM (
            SELECT *, unnest(['day ' || ds, 'week ' || date_trunc('week', ds)::DATE,
                              'all ' || (SELECT min(ds) FROM keyed)]) AS period FROM keyed)
        GROUP BY period""",
        data_dir,
    )
    estimates = values(sketches.approx_distinct_ids(spark, data_dir))
    assert len(estimates) == len(exact_counts)
    for grain, start, n_days, estimate in estimates:
        expected_days, expected_uids = exact_counts[f"{grain} {start}"]
        assert (n_days, estimate) == (
            expected_days,
            pytest.approx(expected_uids, rel=0.03, abs=1),
        )


def test_daily_sketches_are_merged_across_runs(spark, data_dir_with, out_dir):
    for day_no, uids in ((1, range(50)), (2, range(9)), (2, range(40, 70))):
        records = [make_raw_record(uid, day_no, str(uid)) for uid in uids]
        estimates_df = sketches.approx_distinct_ids(
            spark, data_dir_with(raw_records=records), out_dir
        )
    assert values(estimates_df.filter("grain = 'all'"), "n_days", "approx_uids") == [
        (2, 70)
    ]


def test_approx_quantiles_are_observed_lags_within_rank_error(spark, data_dir):
    lags_by_period = run_sql_as_dict(
        f"""SELECT period, list(lag ORDER BY lag) FROM (
            SELECT unnest([year(epubdate)::VARCHAR, 'all']) AS period,
                epubdate::DATE - {milestone_date_sql("accepted")} AS lag FROM citations)
        WHERE lag IS NOT NULL GROUP BY period""",
        data_dir,
    )
    estimates = values(sketches.approx_lag_quantiles(spark, data_dir))
    assert [row[:2] for row in estimates] == sorted(
        (p, len(lags)) for p, lags in lags_by_period.items()
    )
    for period, n, *quantiles in estimates:
        for probability, lag in zip((0.5, 0.9, 0.99), quantiles):
            lower_rank = bisect_left(lags_by_period[period], lag)
            upper_rank = bisect_right(lags_by_period[period], lag)
            assert lower_rank < upper_rank
            assert lower_rank / n - 0.01 <= probability <= upper_rank / n + 0.01


def test_frequent_authors_match_exact_heavy_hitters(spark, data_dir):
    exact_counts = run_sql_as_dict(
        f"""SELECT name, count(*) FROM (
            SELECT DISTINCT copy_id, unnest({AUTHOR_NAMES}) AS name FROM raw_records) GROUP BY name""",
        data_dir,
    )
    total = sum(exact_counts.values())
    heavy_hitters = [
        (name, n, total) for name, n in exact_counts.items() if n * 500 >= total
    ]
    assert values(sketches.approx_frequent_authors(spark, data_dir)) == sorted(
        heavy_hitters
    )


def test_uid_filter_checks_every_delivered_uid_without_false_negatives(spark, data_dir):
    exact_counts = run_sql_as_dict(
        f"WITH {DELIVERIES_CTES} SELECT uid, count(*) FROM keyed GROUP BY uid", data_dir
    )
    stored_uids = run_sql_as_dict("SELECT uid, true FROM citations", data_dir)
    results = values(sketches.approx_known_uid_screen(spark, data_dir))
    assert [row[:2] for row in results] == sorted(exact_counts.items())
    assert all(maybe_known for uid, _, maybe_known in results if uid in stored_uids)


def test_full_uid_filter_is_compact_with_low_false_positive_rate(spark, out_dir):
    n_stored = 400_000
    table = SnapshotTable(spark, out_dir)
    sketches.save_uid_filter(spark.range(0, 2 * n_stored, 2).toDF("uid"), table)
    delivered_df = spark.range(100_000).selectExpr("string(id) AS uid", "id AS copy_id")

    matches_df = sketches.screen_uids(delivered_df, table).filter("maybe_known")

    ((true_positives, false_positives),) = values(
        matches_df, "count_if(uid % 2 = 0)", "count_if(uid % 2 = 1)"
    )
    assert true_positives == 50_000
    assert false_positives < 250
    assert (
        sum(file.stat().st_size for file in Path(out_dir).rglob("part-*"))
        < 4 * n_stored
    )
