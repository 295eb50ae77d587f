"""Tests for a run's CSV output tables. The edge-case codes are synthetic."""

from __future__ import annotations

import csv
from datetime import date

import pytest
from shelfcast.sources.run_folder import OUTPUT_TABLES, RunFolder
from shelfcast.sources.scratch import create_literal_table
from tests.support.compare import to_sorted_rows

SCORES = "validation_r2_by_series"


@pytest.fixture
def folder(spark, tmp_path):
    return RunFolder(spark, str(tmp_path))


def write(folder, **rows_by_table):
    folder.write(
        {
            name: create_literal_table(folder.spark, rows, OUTPUT_TABLES[name].columns)
            for name, rows in rows_by_table.items()
        }
    )


def test_csv_round_trip_preserves_values(folder):
    codes = [
        "0042",
        " a ",
        "",
        " ",
        "NA",
        "a,b",
        '"',
        '""',
        "a\nb",
        "a\r\nb",
        "a\r",
        "\\",
        "#",
    ]
    codes += [
        "é",
        "Customer Code",
        "\N{BYTE ORDER MARK}a",
        "a\0b",
        "\0",
        "x" * 50_000,
        None,
    ]
    values = [0.1 + 0.2, 5e-324, -1.7976931348623157e308, None]
    scores = [(code, code, value) for code in codes for value in values]
    totals = [(date(1678, 1, 1), 1 / 3), (date(2262, 12, 1), None)]

    write(folder, validation_r2_by_series=scores, viz_total_history=totals)

    assert to_sorted_rows(folder.read_table(SCORES)) == to_sorted_rows(scores)
    assert to_sorted_rows(folder.read_table("viz_total_history")) == to_sorted_rows(
        totals
    )


@pytest.mark.usefixtures("many_partitions")
def test_write_overwrites_existing_table_and_sorts_by_series(folder, tmp_path):
    write(folder, validation_r2_by_series=[("old", "I", 0.0)])
    customers = [f"C{k * 37 % 200}" for k in range(200)]

    write(
        folder, validation_r2_by_series=[(customer, "I", 1.0) for customer in customers]
    )

    part_files = sorted((tmp_path / SCORES).glob("*.csv"))
    rows = [
        row
        for path in part_files
        for row in csv.DictReader(path.read_text().splitlines())
    ]
    assert len(part_files) > 1
    assert [row["Customer Code"] for row in rows] == sorted(customers)
