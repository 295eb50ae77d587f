"""Test that high-cardinality aggregations run on bounded-size partitions, not per input split."""

from __future__ import annotations

import re

import pytest

from shelfcast.operators import grouping
from shelfcast.queries import forecasts, sales
from shelfcast.sources.warehouse import read_table
from tests.support.compare import assert_same_rows, get_physical_plan, to_sorted_rows


def assert_repartitioned_before_grouping(df, n_tasks, aggregate_name):
    plan = get_physical_plan(df)
    repartition_match = re.search(
        rf"hashpartitioning\(.*, {n_tasks}\), REPARTITION_BY_NUM", plan
    )
    assert repartition_match and repartition_match.start() < plan.index(aggregate_name)


@pytest.mark.parametrize(
    ("n_rows", "n_tasks"), [(10**8, 200), (8 * 10**8, 200), (10**10, 2500)]
)
def test_partition_count_scales_with_row_count(spark, n_rows, n_tasks):
    repartitioned_df = grouping.repartition_for_grouping(spark.range(9), ["id"], n_rows)
    assert f", {n_tasks}), REPARTITION_BY_NUM" in get_physical_plan(repartitioned_df)


def test_skips_repartition_when_rows_fit_one_task(spark):
    df = spark.range(9)
    assert grouping.repartition_for_grouping(df, ["id"], 9) is df


def test_duplicate_detection_uses_bounded_partitions(
    spark, awkward_warehouse, monkeypatch
):
    expected = to_sorted_rows(sales.quantity_reconciliation(spark, awkward_warehouse))
    n_rows = read_table(spark, awkward_warehouse, "route_sales").count()
    n_tasks = spark.sparkContext.defaultParallelism + 5
    monkeypatch.setattr(grouping, "USUAL_TASK_ROWS", n_rows / (n_tasks - 0.5))

    result_df = sales.quantity_reconciliation(spark, awkward_warehouse)

    assert_repartitioned_before_grouping(result_df, n_tasks, "partial_count")
    assert_same_rows(result_df, expected)


def test_forecast_revisions_use_bounded_partitions(
    spark, awkward_warehouse, monkeypatch
):
    expected = to_sorted_rows(forecasts.forecast_revisions(spark, awkward_warehouse))
    n_rows = 2 * read_table(spark, awkward_warehouse, "forecast_archive").count()
    n_tasks = spark.sparkContext.defaultParallelism + 5
    monkeypatch.setattr(grouping, "USUAL_TASK_ROWS", n_rows / (n_tasks - 0.5))

    result_df = forecasts.forecast_revisions(spark, awkward_warehouse)

    assert_repartitioned_before_grouping(result_df, n_tasks, "partial_max")
    assert_same_rows(result_df, expected)
