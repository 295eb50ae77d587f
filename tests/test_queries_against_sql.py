"""Compare each query that has a SQL equivalent to DuckDB on typical, edge-case and empty tables."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from shelfcast.queries.catalog import all_queries
from tests.support.compare import (
    assert_same_rows,
    noting_written_plans,
    get_physical_plan,
    run_sql,
    find_unscalable_operators,
    written_plans,
)

QUERIES = all_queries()
SQL = {
    name: sql
    for name, query in QUERIES.items()
    if (sql := getattr(import_module(f"{query.__module__}_sql"), name.upper(), None))
}
WAREHOUSES = ["small_warehouse", "awkward_warehouse", "empty_warehouse"]


@pytest.fixture(scope="module")
def outcomes(request, spark, small_warehouse, awkward_warehouse, empty_warehouse):
    """Yield futures of each selected case's plans and rows. The small queries run concurrently."""
    warehouse_dirs = dict(
        zip(
            WAREHOUSES,
            [small_warehouse, awkward_warehouse, empty_warehouse],
            strict=True,
        )
    )

    def run_query(name, warehouse):
        written_plans.set([])
        result_df = QUERIES[name](spark, warehouse_dirs[warehouse])
        return (
            "\n".join([*written_plans.get(), get_physical_plan(result_df)]),
            result_df.toArrow(),
        )

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    with noting_written_plans():
        yield {
            (case["name"], case["warehouse"]): pool.submit(run_query, **case)
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("warehouse", WAREHOUSES)
@pytest.mark.parametrize("name", SQL)
def test_query_matches_reference_sql_and_has_scalable_plan(
    request, outcomes, name, warehouse
):
    plan, actual = outcomes[name, warehouse].result()
    expected = run_sql(request.getfixturevalue(warehouse), SQL[name])

    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)
    assert find_unscalable_operators(plan) == []
