"""Queries over the run registry, archived forecasts and holdout predictions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.columns import SERIES_KEY, SERIES_MONTH_KEY
from shelfcast.functions.cells import finite_or_null, is_finite
from shelfcast.functions.metrics import GOOD_R2, blend, r2_score
from shelfcast.functions.months import trailing_window_start
from shelfcast.operators.features import explode_feature_months
from shelfcast.operators.series import build_series_table
from shelfcast.operators.splits import HOLDOUT_MONTHS

RUN_KEY = ["run_id"]


def is_latest_run(runs: DataFrame) -> Column:
    """Return a predicate for the latest registered `run_id` that is pushed down to the scan."""
    return F.col("run_id") == runs.agg(F.max("run_id")).scalar()


def get_valid_forecasts(archive: DataFrame) -> DataFrame:
    """Filter archived forecasts to finite values and deduplicate them."""
    return archive.filter(is_finite("yhat_monthly")).distinct()


def latest_forecasts(archive: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the valid forecasts from the latest run."""
    return get_valid_forecasts(archive.filter(is_latest_run(runs)).drop("run_id"))


def upcoming_forecasts(archive: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the latest run's forecasts after its last observed month, for use in planning."""
    last_month = runs.orderBy(F.desc("run_id")).limit(1).select("last_month").scalar()
    return latest_forecasts(archive.filter(F.col("month_start") > last_month), runs)


def is_holdout_month(predictions: DataFrame) -> Column:
    """Return a predicate for `month_start` on or after the earliest holdout prediction."""
    return F.col("month_start") >= predictions.agg(F.min("month_start")).scalar()


def join_predictions_to_actuals(predictions: DataFrame, panel: DataFrame) -> DataFrame:
    """Join deduplicated holdout predictions with a finite `yhat_base` to actual demand.

    Months before the first prediction are filtered out before the shuffle that builds the panel.
    """
    valid_predictions = predictions.filter(is_finite("yhat_base")).distinct()
    actuals = panel.filter(is_holdout_month(predictions)).select(*SERIES_MONTH_KEY, "y")
    joined = valid_predictions.join(actuals, SERIES_MONTH_KEY)
    return joined.withColumn("yhat_ridge", finite_or_null("yhat_ridge"))


def compute_series_scores(predictions: DataFrame) -> DataFrame:
    """Compute the base model's R-squared per run and series."""
    return predictions.groupBy("run_id", *SERIES_KEY).agg(
        F.count("*").alias("n_rows"),
        r2_score(F.col("y"), F.col("yhat_base")).alias("r2"),
    )


def compute_run_scores(runs: DataFrame, predictions: DataFrame) -> DataFrame:
    """Add each run's pooled `r2`, `r2_blend` and their maximum, `r2_overall`, to the registry.

    `r2_blend` is null unless `r2` is below `GOOD_R2`.
    """
    actual, base = F.col("y"), F.col("yhat_base")
    base_r2 = r2_score(actual, base)
    blend_r2 = F.when(
        base_r2 < GOOD_R2, r2_score(actual, blend(base, F.col("yhat_ridge")))
    )
    scores = predictions.groupBy("run_id").agg(
        base_r2.alias("r2"), blend_r2.alias("r2_blend")
    )
    best_r2 = F.greatest("r2", "r2_blend")
    return runs.join(scores, "run_id", "left").withColumn("r2_overall", best_r2)


def count_rows_by_month(df: DataFrame) -> Column:
    """Return monthly row counts as a scalar subquery holding an array of (`month_start`, `count`).

    With one entry per month the array stays small, and each run can sum its own date range
    without a non-equi join.
    """
    counts = df.groupBy("month_start").count()
    return counts.agg(F.collect_list(F.struct("month_start", "count"))).scalar()


def sum_counts_between(counts_col: str, start: Column | None, end: Column) -> Column:
    """Sum a `count_rows_by_month` array from `start` (unbounded if None) to `end`, inclusive."""

    def add_count(acc: Column, entry: Column) -> Column:
        month = entry["month_start"]
        in_range = month <= end if start is None else month.between(start, end)
        return acc + F.when(in_range, entry["count"]).otherwise(0)

    return F.aggregate(counts_col, F.lit(0).cast("long"), add_count)


def summarize_runs(
    scores: DataFrame, panel: DataFrame, holdout_months: int = HOLDOUT_MONTHS
) -> DataFrame:
    """Summarize each run in `compute_run_scores`: best R-squared, model and feature row counts."""
    last_month = F.col("last_month")
    last_feature_month = F.array_max(
        F.filter("months.month_start", lambda month: month <= last_month)
    )
    with_counts = (
        scores.withColumn(
            "months",
            count_rows_by_month(explode_feature_months(build_series_table(panel))),
        )
        .withColumn("cutoff", trailing_window_start(last_feature_month, holdout_months))
        .withColumn("total_rows", sum_counts_between("months", None, last_month))
        .withColumn(
            "valid_rows", sum_counts_between("months", F.col("cutoff"), last_month)
        )
        .withColumn("train_rows", F.col("total_rows") - F.col("valid_rows"))
    )
    return with_counts.select(
        "run_id", "r2_overall", "model", "train_rows", "valid_rows", "total_rows"
    )
