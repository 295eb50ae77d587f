"""Tests for parsing codes, dates and quantities. All malformed values are synthetic."""

from __future__ import annotations

from datetime import date
from itertools import product

import pytest
from hypothesis import given
from hypothesis import strategies as st

from shelfcast.functions.cells import (
    MISSING_TOKENS,
    parse_code,
    parse_date,
    parse_quantity,
)
from shelfcast.sources.scratch import create_literal_table
from tests.support.brute_force import read_date, read_quantity


def parse_cells(spark, parser, texts):
    cells_df = create_literal_table(
        spark, [(text,) for text in texts], "cell string"
    ).repartition(2)
    return dict(cells_df.select("cell", parser("cell")).collect())


def generate_misspellings(text, alphabet):
    """Return all variants of `text` with up to two characters replaced or deleted."""
    replacements = [*alphabet, ""]
    return {
        text[:i] + first + text[i + 1 : j] + second + text[j + 1 :]
        for j in range(len(text))
        for i in range(j)
        for first, second in product([text[i], *replacements], [text[j], *replacements])
    }


def test_parse_date_accepts_only_valid_day_first_dates_in_range(spark):
    expected = {
        "09-03-2024": date(2024, 3, 9),
        " 9-03-2024": date(2024, 3, 9),
        "  9-3-2024 ": date(2024, 3, 9),
        "29-02-2024": date(2024, 2, 29),
        "01-01-1678": date(1678, 1, 1),
        "31-12-2261": date(2261, 12, 31),
        "29-02-2023": None,
        "03-13-2024": None,
        "31-12-1677": None,
        "1-1-2262": None,
        "2024-03-09": None,
        "09/03/2024": None,
        "09-03-24": None,
        "09-03-2024\n": None,
        "09-03-2024 10:00": None,
        None: None,
    }
    assert parse_cells(spark, parse_date, expected) == expected


def test_parse_quantity_accepts_only_finite_decimals(spark):
    expected = {
        "007": 7.0,
        " -2.5 ": -2.5,
        "+.5": 0.5,
        "5.": 5.0,
        "1E3": 1e3,
        "9" * 10: 1e10 - 1,
    }
    expected |= dict.fromkeys(
        ["12 pcs", "5d", "6,5", "inf", "NaN", "1e999", "0x10", "\t5", None]
    )
    assert parse_cells(spark, parse_quantity, expected) == expected


@pytest.mark.parametrize("ansi", [True, False])
def test_parsers_match_python_reference_on_mutated_input(spark, configure, ansi):
    configure("spark.sql.ansi.enabled", ansi)
    dates = generate_misspellings("19-03-2024", "039 -+T\t/é٣")
    numbers = generate_misspellings(
        "-12.5e+3", "09 -+.eEdf_\n٣"
    ) | generate_misspellings("120", "09 -+.ed\n٣")

    assert parse_cells(spark, parse_date, dates) == {
        text: read_date(text) for text in dates
    }
    assert parse_cells(spark, parse_quantity, numbers) == {
        text: read_quantity(text) for text in numbers
    }


@given(
    st.lists(
        st.text(max_size=12) | st.text("0123456789-+.e ", max_size=12), min_size=200
    )
)
def test_arbitrary_text_never_raises(spark, texts):
    assert parse_cells(spark, parse_date, texts) == {
        text: read_date(text) for text in texts
    }
    assert parse_cells(spark, parse_quantity, texts) == {
        text: read_quantity(text) for text in texts
    }


def test_parse_quantity_does_not_truncate_long_values(spark):
    expected = {
        "0" * 200_000 + "7": 7.0,
        "1" * 200_000 + "x": None,
        " " * 200_000 + "3": 3.0,
    }
    assert parse_cells(spark, parse_quantity, expected) == expected


def test_parse_code_preserves_values_except_missing_tokens(spark):
    valid_codes = ["0042", "42", " NA", "na", "NONE", " ", "Ünal"]
    expected = {code: code for code in valid_codes} | dict.fromkeys(
        [*MISSING_TOKENS, None]
    )
    assert parse_cells(spark, parse_code, expected) == expected


def test_parse_date_accepts_only_configured_formats(spark):
    valid_dates = [
        "9-3-2024 23:59",
        " 09/03/2024 00:00:59 ",
        "9-03-24",
        "2024-3-09",
        "09-03-2024",
    ]
    invalid_dates = [
        "09.03.2024",
        "9/3/2024 24:00",
        "9/3/2024  10:00",
        "03/27/2024",
        "31-02-24",
    ]
    invalid_dates += [
        "1677-12-31",
        "1/1/2262",
        "2024-03-09T10:00",
        "9/3/24",
        "9/3/2024\n",
        None,
    ]
    formats = ["hyphen", "slash", "short_year", "iso"]

    actual = parse_cells(
        spark, lambda cell: parse_date(cell, formats), valid_dates + invalid_dates
    )

    assert actual == dict.fromkeys(valid_dates, date(2024, 3, 9)) | dict.fromkeys(
        invalid_dates
    )
