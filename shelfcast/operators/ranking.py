"""Row numbers, ranks, running sums and medians without sorting a whole group in one task.

Rows are range-partitioned into slices of similar size. Each slice is sorted independently, and
its offset is computed from the totals of the preceding slices.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.sources.scratch import materialize

_SLICE_KEY = ["_group", "_slice"]


def _assign_slices(
    df: DataFrame, by: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    # Range boundaries are sampled, so materialize the result to keep slice IDs stable across reads.
    partitioned = df.repartitionByRange(*by, *order_by)
    group_key = F.struct(*by) if by else F.lit(0)
    sliced = partitioned.withColumns(
        {"_group": group_key, "_slice": F.spark_partition_id()}
    )
    return materialize(sliced, "slices")


def _accumulate_slices(
    sliced: DataFrame, order_by: Sequence[Column | str], measures: Mapping[str, Column]
) -> DataFrame:
    """Add `running_<name>` and `total_<name>` for each measure, within each group."""
    group_window = Window.partitionBy("_group")
    offset_window = group_window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    running_window = (
        Window.partitionBy(*_SLICE_KEY)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )

    slice_totals = sliced.groupBy(*_SLICE_KEY).agg(
        *(F.sum(x).alias(name) for name, x in measures.items())
    )
    offsets = slice_totals.select(
        *_SLICE_KEY,
        *(
            F.sum(name).over(offset_window).alias(f"running_{name}")
            for name in measures
        ),
        *(F.sum(name).over(group_window).alias(f"total_{name}") for name in measures),
    )
    return sliced.join(offsets, _SLICE_KEY, "left").withColumns(
        {
            f"running_{name}": F.coalesce(f"running_{name}", F.lit(0))
            + F.sum(x).over(running_window)
            for name, x in measures.items()
        }
    )


def with_running_sums(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column | str],
    summed: Sequence[str] = (),
) -> DataFrame:
    """Number each group's rows from 1, sorted by `order_by`, which must have no ties.

    Adds `position` and `group_size`, plus `running_<name>` and `total_<name>` for each column in
    `summed`.
    """
    measures = {"rows": F.lit(1)} | {name: F.col(name) for name in summed}
    accumulated = _accumulate_slices(
        _assign_slices(df, by, order_by), order_by, measures
    ).drop(*_SLICE_KEY)
    return accumulated.withColumnsRenamed(
        {"running_rows": "position", "total_rows": "group_size"}
    )


def with_rank(df: DataFrame, rank_col: str, score: Column, key: str) -> DataFrame:
    """Add a rank by descending score: 1 plus the number of rows with a greater score.

    Ties share a rank. The unique column `key` prevents skew by letting a very common score span
    several slices.
    """
    score_desc = F.desc("_score")
    sliced = _assign_slices(df.withColumn("_score", score), [], [score_desc, key])
    score_counts = sliced.groupBy(*_SLICE_KEY, "_score").count()
    first_position = F.col("running_rows") - F.col("count") + 1
    ranks = _accumulate_slices(
        score_counts, [score_desc], {"rows": F.col("count")}
    ).select(
        "_slice",
        "_score",
        F.min(first_position).over(Window.partitionBy("_score")).alias(rank_col),
    )
    return sliced.join(ranks, ["_slice", "_score"], "left").select(
        *df.columns, rank_col
    )


def median_of(value_col: str) -> Column:
    """Return an exact median aggregate for rows numbered by `with_running_sums` in value order."""
    midpoint_distance = F.abs(2 * F.col("position") - F.col("group_size") - 1)
    return F.avg(F.when(midpoint_distance <= 1, F.col(value_col)))


def take_first_n_per_group(
    df: DataFrame, sort_keys: Sequence[Column | str], n: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return the first `n` rows of each group by ascending `sort_keys`, with their `position`.

    Each task applies the limit locally before the shuffle.
    """
    if by:
        position = F.row_number().over(Window.partitionBy(*by).orderBy(*sort_keys))
        return df.withColumn("position", position).filter(F.col("position") <= n)
    keyed_row = F.struct(
        F.struct(*sort_keys).alias("key"), F.struct(*df.columns).alias("row")
    )
    top_rows = (
        df.orderBy(*sort_keys).limit(n).agg(F.collect_list(keyed_row).alias("winners"))
    )
    numbered = top_rows.select(
        F.posexplode(F.sort_array("winners")).alias("index", "winner")
    )
    return numbered.select("winner.row.*", (F.col("index") + 1).alias("position"))
