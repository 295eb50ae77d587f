"""Tests for table upserts. Batch order, replays and restarts must not affect the result."""

from __future__ import annotations

import math
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from shelfcast.queries.inputs import Inputs
from shelfcast.queries.streams import STREAM_JOBS
from shelfcast.sources.change_log import ChangeLog
from shelfcast.sources.scratch import create_literal_table
from tests.support.compare import assert_same_rows
from tests.support.warehouses import create_table_df

JANUARY, FEBRUARY, MARCH = (date(2024, month, 1) for month in (1, 2, 3))
COUNTER_SCHEMA = "part int, n bigint"
MANY_KEYS = range(5_000)


def upsert_counts(table, batch_id, rows):
    updates_df = create_literal_table(table.spark, rows, COUNTER_SCHEMA)
    total = F.sum("n").alias("n")
    table.merge(
        batch_id,
        updates_df,
        lambda current_df: current_df.union(updates_df).groupBy("part").agg(total),
    )


def test_change_log_preserves_data_when_slots_are_reused(spark, tmp_path):
    log = ChangeLog(spark, str(tmp_path), COUNTER_SCHEMA, key=["part"], cycle=2)
    initial_df = create_literal_table(spark, [(1, 100), (2, 200)], COUNTER_SCHEMA)
    batches = {1: [(2, 1)], 2: [(3, 1)], 3: [], 4: [(2, 1)], 5: [(3, 1), (4, 1)]}

    for version in (1, 2, 3, 4, 4, 5):
        log.create(initial_df)
        updates_df = create_literal_table(spark, batches[version], COUNTER_SCHEMA)
        combined_df = log.lookup(updates_df, version - 1).union(updates_df)
        log.write(version, combined_df.groupBy("part").agg(F.sum("n").alias("n")))

    assert_same_rows(log.read(), [(1, 100), (2, 202), (3, 2), (4, 1)])
    assert len(list(tmp_path.glob("slot=*"))) == 4
    assert spark.read.parquet(str(tmp_path / "slot=1")).count() == len(batches[5])


def get_written_rows(folder, action):
    """Run `action` and count the rows in the new Parquet files it writes under `folder`."""
    existing_files = set(folder.rglob("*.parquet"))
    action()
    return sum(
        pq.read_metadata(file).num_rows
        for file in set(folder.rglob("*.parquet")) - existing_files
    )


@pytest.mark.parametrize("name", ["daily_demand", "forecast_tracking"])
def test_late_arriving_data_writes_only_changed_rows(
    spark, empty_warehouse, tmp_path, name
):
    job = STREAM_JOBS[name](
        Inputs(spark, empty_warehouse), f"{tmp_path}/inbox", f"{tmp_path}/job"
    )

    def ingest(line_ids):
        sales = (
            (k, "09-01-2024", "I", "R", f"C{k % len(MANY_KEYS)}", "5", "1")
            for k in line_ids
        )
        rows = [(k, datetime(2024, 6, 1), *fields) for k, *fields in sales]
        create_table_df(spark, "sales_feed", rows).write.parquet(
            job.inbox, mode="append"
        )
        return get_written_rows(tmp_path / "job", job.catch_up)

    assert (ingest(MANY_KEYS), ingest([-1, -2])) == (len(MANY_KEYS), 2)
    assert job.result().count() == len(MANY_KEYS)
