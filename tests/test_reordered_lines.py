"""Tests for reordering the input lines for the second run of the reproducibility check."""

from __future__ import annotations

from pyspark.sql import functions as F

from shelfcast.operators import grouping
from shelfcast.plans import forecasting


def generate_synthetic_lines(spark, n_series, n_splits):
    columns = (
        f"string(id % {n_series}) customer_code",
        "'I' item_code",
        "string(id % 700) quantity",
    )
    return spark.range(0, 2000, 1, n_splits).selectExpr(*columns)


def test_reorder_changes_row_order_but_keeps_locality_for_partial_aggregation(spark):
    lines_df = generate_synthetic_lines(spark, n_series=50, n_splits=2)

    reordered_df = forecasting.reorder_lines(lines_df, 5)

    before = lines_df.collect()
    after = reordered_df.collect()
    assert after != before and sorted(after) == sorted(before)
    assert reordered_df.rdd.getNumPartitions() == 5
    assert (
        reordered_df.select("customer_code", F.spark_partition_id()).distinct().count()
        <= 50 * 2
    )


def test_partition_count_scales_with_row_count_for_single_series(spark, monkeypatch):
    monkeypatch.setattr(grouping, "USUAL_TASK_ROWS", 100)

    reordered_df = forecasting.reorder_lines(
        generate_synthetic_lines(spark, n_series=1, n_splits=20), 5
    )

    assert reordered_df.rdd.getNumPartitions() == 20
    assert (
        max(
            n for _, n in reordered_df.groupBy(F.spark_partition_id()).count().collect()
        )
        <= 500
    )
