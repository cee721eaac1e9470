"""Tests for the command-line interface. All records are synthetic."""

from __future__ import annotations

from pathlib import Path

import pytest

from citelake.cli import JOBS, EXIT_REJECTED, build_parser, main
from tests.rows import copy, day, make_summary_response, values

LANDED_RESPONSES = [
    make_summary_response(1, 1, copy("1")),
    make_summary_response(2, 2, copy("7"), copy("07")),
    make_summary_response(3, 3, body="<html>made-up error page"),
]


@pytest.fixture
def load(spark, data_dir_with, out_dir):
    dir_args = [
        "--data-dir",
        data_dir_with(summary_responses=LANDED_RESPONSES),
        "--out-dir",
        out_dir,
    ]
    return lambda *options: main(["daily_load", *dir_args, "--show", "0", *options])


def test_loads_day_and_saves_store(spark, load, out_dir, tmp_path, capsys):
    assert load("--day", "2031-03-01") == 0
    assert (
        main(["read_store", "--out-dir", out_dir, "--save", str(tmp_path / "saved")])
        == 0
    )
    assert values(spark.read.parquet(str(tmp_path / "saved")), "uid", "loaded_ds") == [
        (1, day(1))
    ]
    assert main(["store_ledger", "--out-dir", out_dir]) == 0
    assert "merged" in capsys.readouterr().out


def test_invalid_data_returns_rejected_exit_code(load):
    assert load("--day", "2031-03-02") == EXIT_REJECTED
    assert load("--day", "2031-03-03", "--strict") == EXIT_REJECTED


def test_options_match_job_parameters():
    parse_args = build_parser().parse_args
    args = parse_args(
        "distinct_ids_three_days --data-dir d --days 2031-03-01 2031-03-03".split()
    )
    assert args.days == [day(1), day(3)]
    with pytest.raises(SystemExit):
        parse_args(["restore_store_version", "--out-dir", "lacks-a-version"])


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    assert [job.__name__ for job in JOBS if f"`{job.__name__}`" not in readme] == []
