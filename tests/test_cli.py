"""Tests for the command-line interface."""

from datetime import date
from pathlib import Path

import pytest

from gridtide import cli
from gridtide.catalog import JOBS
from gridtide.plans.cross_border.arbitrage import TradingTerms
from tests.support import at, read_csv_rows, read_parquet_files


def test_list_prints_every_job_with_description(capsys):
    cli.main(["list"])
    listed_jobs = {
        line.split()[0]
        for line in capsys.readouterr().out.splitlines()
        if line.endswith(".")
    }
    assert listed_jobs == set(JOBS)


def test_readme_documents_every_job():
    readme = (Path(__file__).parent.parent / "README.md").read_text()
    assert [name for name in JOBS if f"`{name}`" not in readme] == []


def test_options_are_cast_to_job_parameter_types():
    raw_options = {
        "start": "2026-03-01",
        "end": "2026-04-01T02:00+02:00",
        "terms.auction_cost": "20",
        "terms.capacity_mw": "5",
    }
    assert cli.parse_job_options(JOBS["cross_border_study"], raw_options) == {
        "start": at("2026-03-01"),
        "end": at("2026-04-01"),
        "terms": TradingTerms(auction_cost=20, capacity_mw=5),
    }
    assert cli.parse_job_options(JOBS["daily_bid_report"], {"retrain": "false"}) == {
        "retrain": False
    }
    assert cli.parse_job_options(
        JOBS["realtime_generation_load"], {"quarter": "2025-04-01"}
    ) == {"quarter": date(2025, 4, 1)}


@pytest.mark.parametrize("option", ["colour=red", "by_year=maybe", "by_year"])
def test_invalid_option_exits_before_starting_spark(option):
    with pytest.raises(SystemExit, match="2"):
        cli.main(
            ["run", "monthly_negative_prices", "--input", "nowhere", "--set", option]
        )


def test_run_prints_and_saves_result_and_files_lists_output(
    spark, sample_dir, tmp_path, capsys, monkeypatch
):
    monkeypatch.setattr(cli, "build_session", lambda master, settings: spark)
    path_args = ["--input", sample_dir, "--output", str(tmp_path)]
    cli.main(
        ["run", "day_ahead_histogram", *path_args, "--set", "bins=3", "--save", "csv"]
    )
    assert "lower_edge" in capsys.readouterr().out
    csv_rows = read_csv_rows(tmp_path / "csv" / "results" / "day_ahead_histogram")
    assert {row["bin_no"] for row in csv_rows} == {"0", "1", "2"}

    cli.main(
        [
            "run",
            "day_ahead_histogram",
            *path_args,
            "--set",
            "bins=3",
            "--save",
            "parquet",
        ]
    )
    capsys.readouterr()
    cli.main(["files", str(tmp_path / "results" / "day_ahead_histogram")])
    assert set(
        read_parquet_files(capsys.readouterr().out.splitlines())["bin_no"].to_pylist()
    ) == {0, 1, 2}
