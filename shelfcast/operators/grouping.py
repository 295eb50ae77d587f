"""Partitioning for aggregations on high-cardinality keys."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

USUAL_TASK_ROWS = 500_000
MOST_TASK_ROWS = 4_000_000
# Spark's bypass merge threshold: up to this many partitions, shuffle writes skip the in-memory sort.
_STREAMED_PARTITIONS = 200


def compute_partition_count(n_rows: int) -> int:
    """Return a partition count that keeps the number of rows per task bounded."""
    preferred_count = min(math.ceil(n_rows / USUAL_TASK_ROWS), _STREAMED_PARTITIONS)
    return max(preferred_count, math.ceil(n_rows / MOST_TASK_ROWS))


def repartition_for_grouping(
    rows: DataFrame, keys: Sequence[str], n_rows: int
) -> DataFrame:
    """Repartition up to `n_rows` rows by a subset of their grouping keys to bound task size.

    Otherwise Spark partially aggregates each input split in one hash table. With nearly unique
    keys this reduces nothing and holds the whole split, which can be tens of millions of rows for
    well-compressed input.
    """
    if n_rows <= USUAL_TASK_ROWS:
        return rows
    n_partitions = max(
        rows.sparkSession.sparkContext.defaultParallelism,
        compute_partition_count(n_rows),
    )
    return rows.repartition(n_partitions, *keys)
