"""Order-insensitive result comparison with float tolerance, and physical plan checks."""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from shelfcast.sources.warehouse import TABLE_SCHEMAS

Rows = DataFrame | pa.Table | Iterable[Sequence]

written_plans: ContextVar[list[str]] = ContextVar("written_plans")


def run_sql(warehouse: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the warehouse tables and return an Arrow table."""
    with duckdb.connect() as conn:
        for name in TABLE_SCHEMAS:
            conn.read_parquet(f"{warehouse}/{name}.parquet").create_view(name)
        return conn.sql(sql).to_arrow_table()


def to_sorted_rows(table: Rows) -> list[tuple]:
    """Convert a table to tuples, sorted by non-float values and then by floats."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    if isinstance(table, pa.Table):
        table = zip(*(column.to_pylist() for column in table.columns), strict=True)

    def sort_key(row: tuple) -> tuple[list[str], list[float]]:
        non_float_key = [
            "" if isinstance(value, float) else repr(value) for value in row
        ]
        return non_float_key, [value for value in row if isinstance(value, float)]

    return sorted(map(tuple, table), key=sort_key)


def assert_same_rows(actual: Rows, expected: Rows, tolerance: float = 1e-9) -> None:
    """Assert that both inputs contain the same rows in any order, including duplicates."""

    def values_match(actual_value: object, expected_value: object) -> bool:
        if isinstance(actual_value, float) and isinstance(expected_value, float):
            return math.isclose(
                actual_value, expected_value, rel_tol=tolerance, abs_tol=tolerance
            )
        return actual_value == expected_value

    actual = to_sorted_rows(actual)
    expected = to_sorted_rows(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def get_physical_plan(df: DataFrame) -> str:
    """Return the output of `explain("formatted")` as a string."""
    explain = df.sparkSession._jvm.PythonSQLUtils.explainString
    return explain(df._jdf.queryExecution(), "formatted")


@contextmanager
def noting_written_plans() -> Iterator[None]:
    """Record each written DataFrame's physical plan in the calling context's `written_plans`."""
    original_init = DataFrameWriter.__init__

    def record_plan_and_init(writer: DataFrameWriter, df: DataFrame) -> None:
        if (plans := written_plans.get(None)) is not None:
            plans.append(get_physical_plan(df))
        else:
            # Micro-batches are written on a Spark-managed thread where `written_plans` is unset,
            # so an unscalable plan fails the streaming query instead.
            assert find_unscalable_operators(get_physical_plan(df)) == []
        original_init(writer, df)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "__init__", record_plan_and_init)
        yield


def find_unscalable_operators(plan: str) -> list[str]:
    """Return the kinds of operator in a physical plan that do not scale to large tables."""
    patterns = {
        "all pairs": "CartesianProduct|BroadcastNestedLoopJoin",
        "row-by-row Python": "BatchEvalPython",
        "unpartitioned window": r"windowspecdefinition\((\S+ (ASC|DESC)|specifiedwindowframe)",
    }
    return [kind for kind, pattern in patterns.items() if re.search(pattern, plan)]
