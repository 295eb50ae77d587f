"""Test warehouse builders. All codes, malformed values and corrupt files are synthetic."""

from __future__ import annotations

import csv
import io
import math
from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta
from itertools import product
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from shelfcast.sources.scratch import create_literal_table
from shelfcast.sources.warehouse import TABLE_SCHEMAS
from tests.support.brute_force import add_months

HEADER = "Date,Item Code,Route Code,Customer Code,Sales Quantity,Stales Quantity"

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

_CUSTOMERS = [
    "HOT",
    "hot",
    " padded ",
    'say "a,b"',
    "two\r\nlines",
    "Ünal",
    "～",
    "\U0001f95b",
]
_ITEMS = ["0042", "42", "#1", "back\\"]
_ROUTES = ["R1", "R2", "r1", None, "N/A"]
_SERIES = list(product(_CUSTOMERS, _ITEMS))
_MALFORMED_VALUES = [
    None,
    "",
    " ",
    "NA",
    "null",
    "31-02-2024",
    "2024-03-09",
    "12 pcs",
    "5d",
    "inf",
    "1e999",
]
_NOT_FINITE = [None, math.nan, math.inf, -math.inf]

# Run 6 is in the archive but not in forecast_runs; run 2 is in forecast_runs but not archived.
_RUNS = {
    1: date(2023, 12, 1),
    2: date(2021, 1, 1),
    4: date(2024, 6, 1),
    5: date(2024, 11, 1),
}
_ARCHIVED_RUNS = {1: _RUNS[1], 4: _RUNS[4], 5: _RUNS[5], 6: date(2024, 12, 1)}


def create_table_df(
    spark: SparkSession, table_name: str, rows: Sequence[tuple]
) -> DataFrame:
    """Create a DataFrame from `rows` with the schema of the given warehouse table."""
    return create_literal_table(spark, rows, TABLE_SCHEMAS[table_name])


def write_warehouse(warehouse_dir: Path, tables: Mapping[str, Sequence[tuple]]) -> str:
    """Write every warehouse table as Parquet. Tables missing from `tables` are written empty."""
    for name, schema_ddl in TABLE_SCHEMAS.items():
        fields = (column.split() for column in schema_ddl.split(","))
        schema = pa.schema(
            [(column, _ARROW_TYPES[data_type]) for column, data_type in fields]
        )
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), warehouse_dir / f"{name}.parquet"
        )
    return str(warehouse_dir)


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Generate malformed, duplicated and skewed rows that still satisfy the table constraints."""
    rng = Random(11)
    tables = {
        "route_sales": _make_history_rows(rng),
        "sales_feed": _make_feed_rows(rng),
        "sales_exports": _make_export_rows(rng),
        "forecast_runs": [
            (run_id, datetime(2025, 1, run_id), end, "gbt")
            for run_id, end in _RUNS.items()
        ],
        "forecast_archive": _make_archived_rows(rng, range(1, 13), n_values=1),
        "holdout_predictions": _make_archived_rows(rng, range(-4, 1), n_values=2),
        "item_specs": [
            (1, "42", 9, 6),
            (5, "42", None, 2),
            (2, "0042", 14, 0),
            (3, "#1", -1, 4),
        ],
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _make_sales_line(rng: Random, series: tuple[str, str], day: date) -> tuple:
    date_text = rng.choice(
        [f"{day:%d-%m-%Y}"] * 4 + [f" {day.day}-{day.month}-{day.year} "]
    )
    sales = rng.choice([*map(str, range(-2, 40)), "2.5", " +7 ", "1e1", "-0"])
    stales = rng.choice(["0", "0", "0", "1", "0.25", "-1", "9", None])
    cells = [date_text, series[1], rng.choice(_ROUTES), series[0], sales, stales]
    if rng.random() < 0.1:
        cells[rng.randrange(6)] = rng.choice(_MALFORMED_VALUES)
    return tuple(cells)


def _make_history_rows(rng: Random) -> list[tuple]:
    rows = []
    for series in _SERIES:
        last_month = add_months(date(2024, 12, 1), -rng.choice([0, 0, 0, 1, 7]))
        for months_ago in range(rng.choice([1, 12, 14, 25, 36, 36])):
            days = rng.choices(range(1, 29), k=rng.choice([0, 1, 2, 2, 2, 3, 3, 3]))
            rows += [
                _make_sales_line(
                    rng, series, add_months(last_month, -months_ago).replace(day=day)
                )
                for day in days
            ]
    month_starts = (f"{add_months(date(2022, 1, 1), k):%d-%m-%Y}" for k in range(36))
    rows += [
        (day, "42", "R3", customer, "5", "0")
        for day in month_starts
        for customer in ("S1", "S2")
    ]
    rows += [
        (day, "42", "R4", "far", "0", "0")
        for day in ("01-01-1678", "31-12-2261", "1-1-2262")
    ]
    rows.append((None,) * 6)
    return rows + [("31-10-2024", "0042", "R1", "HOT", "3", "1")] * (len(rows) // 2)


def _make_feed_rows(rng: Random) -> list[tuple]:
    rows = []
    for line_id in range(-3, 900, 3):
        uploaded_at = datetime(2025, 1, 1, 23, 59) + timedelta(
            hours=rng.randrange(2000)
        )
        day = uploaded_at.date() - timedelta(days=rng.choice([0, 0, 1, 40, 400, -3]))
        rows.append(
            (
                line_id,
                uploaded_at,
                *_make_sales_line(rng, rng.choice([*_SERIES, ("new", "42")]), day),
            )
        )
    rows.append((2**62, datetime(2024, 12, 20), *[None] * 6))
    rows.append((1, datetime(2025, 2, 1), "02-01-1678", "42", "R9", "far", "1", "1"))
    return rows + rng.sample(rows, 30) + [rows[1]] * 150


def _make_export_rows(rng: Random) -> list[tuple]:
    def make_well_formed_csv(**dialect: object) -> str:
        column_order = rng.sample(range(6), 6)
        buffer = io.StringIO()
        lines = [
            _make_sales_line(rng, rng.choice(_SERIES), date(2024, 3, day))
            for day in range(1, 20)
        ]
        rows = ([row[i] for i in column_order] for row in [HEADER.split(","), *lines])
        csv.writer(buffer, **dialect).writerows(rows)
        return buffer.getvalue()

    line = "09-03-2024,I1,R1,C1,10,2"
    contents = [
        None,
        "",
        "\N{BYTE ORDER MARK}",
        "\r\n\n",
        HEADER,
        line,
        f"\N{BYTE ORDER MARK}\n\r\n{HEADER}\r\n\r\n{line}\r\n{line}",
        f"{HEADER.upper().replace(' ', '_').replace(',', ' , ')}\n{line}\n",
        f"{HEADER.replace('Item Code', 'ItemCode')}\n{line}\n",
        f"{HEADER},date,Note\n{line},01-01-2020,x\n{line}\n{line},,,\n09-03-2024,I1,R1,C1,4\n",
        f"{HEADER}\n{line}\n{HEADER}\n{line},\n",
        f'{HEADER}\n09-03-2024,5" tub,R1, C1 ,10,2\n09-03-2024,"I\n\n1",R1,"C""1",3,\n',
        f'{HEADER}\n{line}\n09-03-2024,"I1,R1,C1,10,2\n{line}\n',
        *(make_well_formed_csv() for _ in range(4)),
        *(
            make_well_formed_csv(quoting=csv.QUOTE_ALL, lineterminator="\n")
            for _ in range(3)
        ),
    ]
    file_names = ["a.csv", "A.csv", "b.csv", "../c d.csv", "e.csv", "f.csv", "g.csv"]
    timestamps = [datetime(2024, month, 1) for month in (1, 1, 2, 6, 12)]
    return [
        (export_id, rng.choice(file_names), rng.choice(timestamps), content)
        for export_id, content in enumerate(contents, start=-2)
    ]


def _make_archived_rows(
    rng: Random, month_offsets: range, n_values: int
) -> list[tuple]:
    def make_value(customer: str) -> float | None:
        if customer in ("S1", "S2"):
            return 5.0 if customer == "S1" or n_values == 1 else 6.0
        return (
            rng.choice(_NOT_FINITE)
            if rng.random() < 0.05
            else rng.randrange(-40, 400) / 4
        )

    rows = []
    for run_id, last_month in _ARCHIVED_RUNS.items():
        for series in [
            *rng.sample(_SERIES, 28),
            ("S1", "42"),
            ("S2", "42"),
            ("", "NA"),
        ]:
            origin = add_months(last_month, -rng.choice([0, 0, 0, 5]))
            months = [
                add_months(origin, k) for k in month_offsets if rng.random() < 0.97
            ]
            for month in months:
                rows.append(
                    (
                        run_id,
                        *series,
                        month,
                        *(make_value(series[0]) for _ in range(n_values)),
                    )
                )
    return rows + rng.sample(rows, 40) + [rows[-20]] * (len(rows) // 2)
