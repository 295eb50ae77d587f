"""Evaluate archived forecasts for completeness, accuracy and revisions between runs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.columns import SERIES_KEY, SERIES_MONTH_KEY
from shelfcast.functions.cells import finite_or_null, is_finite
from shelfcast.functions.months import months_apart
from shelfcast.operators.archive import (
    RUN_KEY,
    sum_counts_between,
    count_rows_by_month,
    get_valid_forecasts,
)
from shelfcast.operators.demand import latest_month, sale_month
from shelfcast.operators.grouping import repartition_for_grouping
from shelfcast.operators.joins import join_salted_lookup
from shelfcast.sources.scratch import materialize


def _with_last_month(forecasts: DataFrame, runs: DataFrame) -> DataFrame:
    lookup = runs.select("run_id", "last_month")
    return join_salted_lookup(
        forecasts, lookup, on=RUN_KEY, spread_by=SERIES_KEY, how="inner"
    )


def get_due_forecasts(
    archive: DataFrame, runs: DataFrame, actuals: DataFrame
) -> DataFrame:
    """Return forecasts dated after their run's last month, up to the latest observed month.

    Actual demand `y` is left-joined. The `actuals` panel is read twice, so it should be
    materialized.
    """
    due_forecasts = get_valid_forecasts(
        archive.filter(F.col("month_start") <= latest_month(actuals))
    )
    with_horizon = _with_last_month(due_forecasts, runs).withColumn(
        "months_ahead", months_apart("last_month", "month_start")
    )
    demand = actuals.select(*SERIES_MONTH_KEY, "y")
    return with_horizon.filter(F.col("months_ahead") >= 1).join(
        demand, SERIES_MONTH_KEY, "left"
    )


def compute_accuracy_by_horizon(
    archive: DataFrame, runs: DataFrame, panel: DataFrame
) -> DataFrame:
    """Compute forecast error per run and horizon, up to the latest observed month.

    Actual demand is treated as 0 for months in which a series had no sales.
    """
    after_first_run = F.col("month_start") > runs.agg(F.min("last_month")).scalar()
    due_forecasts = get_due_forecasts(
        archive, runs, materialize(panel.filter(after_first_run), "observed")
    )
    actual = F.coalesce("y", F.lit(0.0))
    abs_error = F.abs(F.col("yhat_monthly") - actual)
    return due_forecasts.groupBy("run_id", "months_ahead").agg(
        F.count("*").alias("n_forecasts"),
        F.count_if(F.col("y").isNull()).alias("n_unobserved"),
        F.sum("yhat_monthly").alias("forecast_total"),
        F.sum(actual).alias("actual_total"),
        F.avg(abs_error).alias("mae"),
        F.try_divide(F.sum(abs_error), F.sum(actual)).alias("wape"),
    )


def _pair_consecutive_runs(runs: DataFrame) -> DataFrame:
    """Return two rows per pair of consecutive runs, one keyed by each run's `run_id`.

    The runs table has one row per retraining regardless of sales volume, so its IDs fit in one
    array.
    """
    run_ids = runs.agg(F.sort_array(F.collect_list("run_id")).alias("ids"))
    pairs = run_ids.select("ids", F.posexplode("ids").alias("index", "newer")).filter(
        "index > 0"
    )
    pairs = pairs.select("newer", F.get("ids", F.col("index") - 1).alias("older"))
    return pairs.withColumn("run_id", F.explode(F.array("older", "newer")))


def compute_forecast_revisions(archive: DataFrame, runs: DataFrame) -> DataFrame:
    """Compare each run's forecasts with the previous run's, aggregated by item."""
    valid_forecasts = archive.filter(is_finite("yhat_monthly"))
    comparisons = join_salted_lookup(
        valid_forecasts,
        _pair_consecutive_runs(runs),
        on=RUN_KEY,
        spread_by=SERIES_KEY,
        how="inner",
    )
    # Each forecast appears in at most two comparisons.
    comparisons = repartition_for_grouping(
        comparisons, SERIES_MONTH_KEY, 2 * archive.count()
    )

    def get_run_forecast(run_col: str) -> Column:
        return F.max(F.when(F.col("run_id") == F.col(run_col), F.col("yhat_monthly")))

    # Deduplicate and pivot the two runs into columns in a single aggregation.
    paired = comparisons.groupBy("newer", "older", *SERIES_MONTH_KEY).agg(
        get_run_forecast("older").alias("previous"),
        get_run_forecast("newer").alias("current"),
    )
    previous = F.col("previous")
    current = F.col("current")
    in_both_runs = previous.isNotNull() & current.isNotNull()

    def sum_matched(value: Column) -> Column:
        return F.sum(F.when(in_both_runs, value).otherwise(0.0))

    return paired.groupBy(
        F.col("newer").alias("run_id"),
        "item_code",
        F.col("older").alias("previous_run_id"),
    ).agg(
        F.count_if(in_both_runs).alias("n_common"),
        F.count_if(previous.isNull()).alias("n_added"),
        F.count_if(current.isNull()).alias("n_removed"),
        sum_matched(previous).alias("previous_total"),
        sum_matched(current).alias("current_total"),
        sum_matched(F.abs(current - previous)).alias("abs_change"),
    )


def _audit_series(archive: DataFrame, runs: DataFrame) -> DataFrame:
    deduplicated = _with_last_month(archive.groupBy(*archive.columns).count(), runs)
    prediction = finite_or_null("yhat_monthly")
    valid_month = F.when(prediction.isNotNull(), F.col("month_start"))
    n_calendar_months = F.bit_count(
        F.bit_or(F.pow(2, F.month(valid_month)).cast("int"))
    )
    spans_a_year = months_apart(F.min(valid_month), F.max(valid_month)) == 11
    return deduplicated.groupBy("run_id", "last_month", *SERIES_KEY).agg(
        F.sum("count").alias("n_rows"),
        F.sum(F.col("count") - 1).alias("n_repeats"),
        F.count_if(prediction.isNull()).alias("n_unusable"),
        F.count_if(prediction < 0).alias("n_negative"),
        F.count_if(valid_month <= F.col("last_month")).alias("n_past"),
        ((F.count(valid_month) == 12) & (n_calendar_months == 12) & spans_a_year).alias(
            "is_complete"
        ),
    )


def audit_forecasts(archive: DataFrame, runs: DataFrame, lines: DataFrame) -> DataFrame:
    """Count duplicate, invalid, negative and past-dated rows and incomplete or missing series per run.

    The missing count is the number of series known by the run's last month minus how many of those
    it forecast, which avoids a cross join of series and runs.
    """
    sales_by_series = lines.select(*SERIES_KEY, sale_month()).groupBy(*SERIES_KEY)
    first_months = materialize(
        sales_by_series.agg(F.min("month_start").alias("month_start")), "starts"
    )
    count_cols = ["n_rows", "n_repeats", "n_unusable", "n_negative", "n_past"]
    series_audits = _audit_series(archive, runs).join(first_months, SERIES_KEY, "left")
    run_audits = series_audits.groupBy("run_id").agg(
        *(F.sum(name).alias(name) for name in count_cols),
        F.count("*").alias("n_series"),
        F.count_if(~F.col("is_complete")).alias("n_incomplete_series"),
        F.count_if(F.col("month_start") <= F.col("last_month")).alias("n_covered"),
    )
    audited_runs = runs.join(run_audits, "run_id", "left").fillna(0)
    n_known_series = sum_counts_between("starts", None, F.col("last_month"))
    return audited_runs.withColumn("starts", count_rows_by_month(first_months)).select(
        *run_audits.drop("n_covered").columns,
        (n_known_series - F.col("n_covered")).alias("n_missing_series"),
    )
