"""Tests comparing approximate distinct counts and quantiles with exact results."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfcast.operators import sketches
from shelfcast.queries import sales, sales_sql
from shelfcast.sources.scratch import create_literal_table
from tests.support.compare import to_sorted_rows, run_sql


@pytest.fixture(params=["medium_warehouse", "awkward_warehouse", "empty_warehouse"])
def warehouse(request):
    return request.getfixturevalue(request.param)


def assert_rank_within(estimate, values, percentile, error):
    values = np.array(values)
    quantile = percentile / 100
    assert (values < estimate).sum() <= (quantile + error) * len(values) + 1
    assert (values <= estimate).sum() >= (quantile - error) * len(values) - 1


def test_approx_quantiles_are_within_rank_error(spark):
    values = [
        *np.random.default_rng(6).lognormal(size=40_000).tolist(),
        *[0.0] * 20_000,
    ]
    df = create_literal_table(
        spark, [("I", y) for y in values], "item_code string, y double"
    )

    score_quantiles = sketches.estimate_score_quantiles(
        df.selectExpr("y AS r2").repartition(7)
    ).collect()
    demand_stats = sketches.estimate_item_demand_quantiles(df.repartition(7)).first()

    assert [row.percent for row in score_quantiles] == [5, 25, 50, 75, 95]
    for row in score_quantiles:
        assert_rank_within(row.r2, values, row.percent, error=0.001)
    assert (demand_stats.n_rows, demand_stats.mean_y) == (
        60_000,
        pytest.approx(np.mean(values)),
    )
    for percentile in (50, 90, 99):
        assert_rank_within(
            demand_stats[f"p{percentile}"], values, percentile, error=0.001
        )


def test_approx_distinct_counts_are_within_tolerance_and_ignore_duplicates(spark):
    sales_df = spark.range(120_000).selectExpr(
        "make_date(2024, 3 + id % 2, 1) AS sale_date",
        "string(id div 4) AS customer_code",
        "string(id % 4) AS item_code",
        "if(id % 2 = 0, string(id % 100), NULL) AS route_code",
    )
    exact = {"2024-03": (30_000, 2, 50, 60_000), "2024-04": (30_000, 2, 0, 60_000)}
    exact |= {"2024Q1": exact["2024-03"], "2024Q2": exact["2024-04"]}
    exact |= dict.fromkeys(["2024", "all"], (30_000, 4, 50, 120_000))

    estimates = to_sorted_rows(
        sketches.estimate_active_counts(sales_df).drop("n_lines")
    )
    duplicated_df = (
        sales_df.union(sales_df)
        .repartition(5)
        .sortWithinPartitions(F.desc("customer_code"))
    )

    assert {
        period: pytest.approx(counts, rel=0.03) for period, *counts in estimates
    } == {period: list(counts) for period, counts in exact.items()}
    assert (
        to_sorted_rows(sketches.estimate_active_counts(duplicated_df).drop("n_lines"))
        == estimates
    )


def test_approx_active_counts_match_sql_for_every_period(spark, warehouse):
    exact_sql = f"""
        SELECT period, count(*), count(DISTINCT customer_code), count(DISTINCT item_code),
            count(DISTINCT route_code), count(DISTINCT (customer_code, item_code))
        FROM (SELECT *, unnest([strftime(sale_date, '%Y-%m'), strftime(sale_date, '%Y'), 'all',
                                year(sale_date) || 'Q' || quarter(sale_date)]) AS period
              FROM ({sales_sql.CLEAN_SALES_LINES}))
        GROUP BY period"""
    estimates = sorted(to_sorted_rows(sales.approx_active_counts(spark, warehouse)))

    for actual, expected in zip(
        estimates, sorted(to_sorted_rows(run_sql(warehouse, exact_sql))), strict=True
    ):
        assert actual[:2] == expected[:2]
        assert actual[2:] == pytest.approx(expected[2:], rel=0.03)


def test_approx_demand_quantiles_are_within_rank_error_for_every_item(spark, warehouse):
    demand_sql = (
        f"SELECT item_code, list(y) FROM ({sales_sql.MONTHLY_DEMAND}) GROUP BY 1"
    )
    demand_by_item = dict(to_sorted_rows(run_sql(warehouse, demand_sql)))

    estimates = sales.approx_item_demand_quantiles(spark, warehouse).collect()

    assert sorted(row.item_code for row in estimates) == sorted(demand_by_item)
    for row in estimates:
        for percentile in (50, 90, 99):
            assert_rank_within(
                row[f"p{percentile}"],
                demand_by_item[row.item_code],
                percentile,
                error=0.001,
            )
