"""Tests for partitioning model training across Spark tasks."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
from pyspark.sql import functions as F

from shelfcast.models import boosting
from shelfcast.models.presets import GBT, RANDOM_FOREST
from shelfcast.models.training_shards import SHARD_SCHEMA
from shelfcast.sources.scratch import create_literal_table, materialize
from tests.support.compare import get_physical_plan


def create_tiny_shards(spark, n_shards):
    rows = [(shard_id, bytes(12), np.ones(1).tobytes()) for shard_id in range(n_shards)]
    return materialize(
        create_literal_table(spark, rows, SHARD_SCHEMA).coalesce(1), "shards"
    )


def test_forest_trains_in_small_tasks_when_shards_exceed_cores_by_one(
    spark, monkeypatch
):
    shards_df = create_tiny_shards(spark, 3)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 2)

    trees_df = replace(RANDOM_FOREST, trees=30)._grown(shards_df, 3)

    assert [
        n for _, n in trees_df.groupBy(F.spark_partition_id()).count().collect()
    ] == [2] * 15


def test_colocated_proposer_shards_get_dedicated_leading_partitions(spark):
    boosting_pass = boosting._BoostingPass(GBT, 7, to_grow=range(16), number=1)

    assignments = (
        boosting_pass.spread(create_tiny_shards(spark, 7))
        .select("shard", F.spark_partition_id())
        .collect()
    )

    assert sorted(assignments) == [
        (0, 3),
        (1, 4),
        (2, 4),
        (3, 4),
        (4, 0),
        (5, 1),
        (6, 2),
    ]


def test_reads_one_shard_per_partition_when_shards_exceed_cores(spark):
    n_shards = 3 * spark.sparkContext.defaultParallelism
    shards_df = create_tiny_shards(spark, n_shards).repartitionById(n_shards, "shard")

    materialized_df = boosting._materialize_shards(shards_df, "shards", n_shards)

    assert sorted(materialized_df.collect()) == sorted(shards_df.collect())
    partitioned_df = boosting._BoostingPass(GBT, n_shards, to_grow=range(16)).spread(
        materialized_df
    )
    assert partitioned_df.select(F.spark_partition_id()).distinct().count() == n_shards


def test_proposer_shard_filter_is_pushed_down(spark):
    boosting_pass = boosting._BoostingPass(GBT, 7, to_grow=range(16), number=1)

    plan = get_physical_plan(boosting_pass.spread(create_tiny_shards(spark, 7)))

    assert "PushedFilters: [In(shard, [0,4,5,6])]" in plan
