"""Tests for the command-line interface."""

import re
from datetime import date, datetime
from pathlib import Path

import pytest

from shelflift.cli import build_parser, main
from shelflift.functions.dates import DayRange
from shelflift.jobs import discover_jobs
from tests.support.tables import list_data_files, day, product, make_sale, values


def _parse_options(command_line: str) -> dict:
    return vars(build_parser().parse_args(command_line.split()))


def test_every_job_has_a_help_page(capsys):
    parser = build_parser()
    assert all(name in parser.format_help() for name in discover_jobs())
    for name in discover_jobs():
        with pytest.raises(SystemExit) as exc_info:
            parser.parse_args([name, "--help"])
        assert exc_info.value.code == 0


def test_readme_job_list_matches_discovered_jobs():
    readme = Path(__file__).parents[1].joinpath("README.md").read_text("utf-8")
    jobs_section = readme[
        readme.index("## Jobs") : readme.index("## Reading the figures")
    ]
    assert set(re.findall(r"^\| `(\w+)`", jobs_section, re.MULTILINE)) == set(
        discover_jobs()
    )


@pytest.mark.parametrize(
    "line, expected",
    [
        (
            "warehouse_backfill in --days 2025-03-01 2025-03-04",
            {"days": DayRange(day(1), day(4))},
        ),
        (
            "sale_customer_product_daily in --days 2025-03-01",
            {"days": DayRange.single(day(1))},
        ),
        (
            "campaign_report in --campaign-ids 3 5 --append",
            {"campaign_ids": [3, 5], "append": True},
        ),
        (
            "campaign_reports_backfill in --first-id 2 --window-length 9",
            {"first_id": 2, "window_length": 9},
        ),
        (
            "late_sales_refresh in --cutoff 2025-03-01T06:00",
            {"cutoff": datetime(2025, 3, 1, 6)},
        ),
        (
            "sales_by_day_type in --holidays 2025-12-25",
            {"holidays": [date(2025, 12, 25)]},
        ),
    ],
)
def test_parses_options_by_type(line, expected):
    options = _parse_options(line)
    assert {name: options[name] for name in expected} == expected


@pytest.mark.parametrize(
    "line",
    [
        "warehouse_backfill in --days 2025-03-02 2025-03-01",
        "absorb_into_sales_layer in",
    ],
)
def test_rejects_invalid_or_missing_options(line):
    with pytest.raises(SystemExit):
        _parse_options(line)


def test_nightly_run_writes_tables_and_audit(
    spark, make_sources, warehouse_dir, tmp_path
):
    source_dir = make_sources(dim_product=[product(1)], dwd_sale=[make_sale(1)])
    output = str(tmp_path / "audit")
    command = [
        "nightly_warehouse_run",
        source_dir,
        "--job-date",
        "2025-03-01",
        "--warehouse-dir",
        warehouse_dir,
    ]
    assert main([*command, "--output", output]) == 0
    assert len(list_data_files(warehouse_dir)) == 2
    assert values(spark.read.parquet(output), "amount") == [(0.0,), (10.0,), (10.0,)]


def test_invalid_input_logs_error_and_returns_nonzero_exit_code(
    spark, make_sources, caplog
):
    assert (
        main(
            [
                "nightly_warehouse_run",
                make_sources(dim_product=[product(1), product(1)]),
            ]
        )
        == 1
    )
    assert "dim_product has the id 1 in 2 rows" in caplog.text
