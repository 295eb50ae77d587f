"""Tests for the command-line interface."""

from __future__ import annotations

from datetime import datetime

import pytest

from shelfcast.cli import main
from shelfcast.sources.run_folder import RunFolder
from tests.support.panels import make_seasonal_panel, write_sales_csv
from tests.support.warehouses import create_table_df

pytestmark = pytest.mark.usefixtures("spark")

PANEL = make_seasonal_panel(customers=2, items=2)


def test_forecast_then_report(spark, tmp_path, capsys):
    sales_path = write_sales_csv(PANEL, tmp_path / "sales.csv")
    run_dir = str(tmp_path / "run")
    report_dir = str(tmp_path / "report")

    assert (
        main(["forecast", sales_path, run_dir, "--learner", "ridge", "--horizon", "3"])
        == 0
    )
    assert main(["report", run_dir, report_dir]) == 0

    assert "safety_factor" in capsys.readouterr().out
    assert RunFolder(spark, run_dir).read_table("forecast_monthly").count() == 4 * 3


def test_invalid_input_prints_error_and_returns_exit_code_two(tmp_path, capsys):
    assert main(["report", str(tmp_path), str(tmp_path / "report")]) == 2
    assert "lacks the tables" in capsys.readouterr().err


def test_ingest_reports_rejected_files(spark, tmp_path, capsys):
    write_sales_csv(PANEL, tmp_path / "good.csv")
    (tmp_path / "bad.csv").write_text("Date,Amount\n")

    assert main(["ingest", str(tmp_path / "*.csv"), str(tmp_path / "loaded")]) == 0

    assert "bad.csv" in capsys.readouterr().out
    assert spark.read.parquet(str(tmp_path / "loaded" / "clean_lines")).count() == len(
        PANEL
    )


def test_follow_succeeds_before_and_after_first_upload(
    spark, empty_warehouse, tmp_path, capsys
):
    inbox_dir = str(tmp_path / "inbox")
    command = [
        "follow",
        empty_warehouse,
        inbox_dir,
        str(tmp_path / "job"),
        "--job",
        "daily_demand",
    ]
    feed_row = (1, datetime(2024, 5, 2), "01-05-2024", "I0", "R", "C0", "5", "0")

    assert main(command) == 0
    create_table_df(spark, "sales_feed", [feed_row]).write.parquet(
        inbox_dir, mode="append"
    )
    assert main(command) == 0

    assert capsys.readouterr().out.count("2024-05-01") == 1


def test_query_writes_full_result(spark, small_warehouse, tmp_path):
    output_dir = str(tmp_path / "seasons")
    assert main(["query", small_warehouse, "seasonality", "--output", output_dir]) == 0
    assert spark.read.parquet(output_dir).count() == 12
