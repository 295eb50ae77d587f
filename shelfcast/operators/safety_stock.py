"""Compute safety stock from stale rates and forecast accuracy, overall and per series."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.columns import SERIES_KEY, SERIES_MONTH_KEY
from shelfcast.functions.metrics import GOOD_R2
from shelfcast.functions.stock import (
    error_factor,
    pooled_stale_rate,
    safety_factor,
    stale_rate,
)
from shelfcast.operators.archive import is_latest_run, is_holdout_month
from shelfcast.operators.cleaning import clean_uploads
from shelfcast.operators.demand import sale_month
from shelfcast.operators.joins import join_salted_lookup
from shelfcast.operators.profile import delivery_sums
from shelfcast.operators.rollups import compute_series_totals

REESTIMATE_DAYS = 28
SHORTAGE_TOLERANCE = 1e-6


def aggregate_holdout_deliveries(lines: DataFrame, predictions: DataFrame) -> DataFrame:
    """Aggregate the quantities needed both to compute stale rates and to score `predictions`.

    The result is the monthly panel plus delivered and returned units, except that a series' months
    before the first prediction are collapsed into one row with a null month.
    """
    holdout_month = F.when(is_holdout_month(predictions), F.col("month_start"))
    with_month = lines.select("*", sale_month()).withColumn(
        "month_start", holdout_month
    )
    return with_month.groupBy(*SERIES_MONTH_KEY).agg(
        F.sum("net_qty").alias("y"), *delivery_sums()
    )


def compute_run_safety_factors(scores: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Compute each run's safety factor from `r2_overall` and the stale rate of all `deliveries`."""
    rate = F.col("stale_rate")
    r2 = F.col("r2_overall")
    with_stale_rate = scores.withColumn(
        "stale_rate", deliveries.agg(pooled_stale_rate()).scalar()
    )
    return with_stale_rate.select(
        "run_id",
        rate,
        r2,
        error_factor(r2).alias("error_factor"),
        safety_factor(rate, r2).alias("safety_factor"),
    )


def compute_series_safety_stock(
    forecast: DataFrame, deliveries: DataFrame, scores: DataFrame
) -> DataFrame:
    """Compute one run's safety factors and quantities from each series' stale rate and R-squared."""
    prediction = F.col("yhat_monthly")
    variance = F.when(F.min(prediction) == F.max(prediction), 0.0).otherwise(
        F.var_pop(prediction)
    )
    forecast_stats = forecast.groupBy(*SERIES_KEY).agg(
        F.sum(prediction).alias("forecast_total"), variance.alias("forecast_variance")
    )
    stale_rates = deliveries.groupBy(*SERIES_KEY).agg(
        pooled_stale_rate().alias("stale_rate")
    )
    return (
        forecast_stats.join(stale_rates, SERIES_KEY, "left")
        .fillna(0.0, "stale_rate")
        .join(scores.select(*SERIES_KEY, "r2"), SERIES_KEY, "left")
        .withColumn("safety_factor", safety_factor(F.col("stale_rate"), F.col("r2")))
        .withColumn(
            "safety_qty",
            F.col("safety_factor") * F.greatest("forecast_total", F.lit(0.0)),
        )
    )


def _stale_rate_as_of_run(monthly_deliveries: Column | str) -> Column:
    """Return the stale rate of an array of monthly deliveries up to `last_month`, or 0 if none."""
    past_deliveries = F.filter(
        monthly_deliveries, lambda month: month["month_start"] <= F.col("last_month")
    )
    sales, stales = (
        F.aggregate(
            past_deliveries[name], F.lit(0.0), lambda total, quantity: total + quantity
        )
        for name in ("sales_qty", "stales_qty")
    )
    return F.coalesce(stale_rate(sales, stales), F.lit(0.0))


def backtest_safety_stock(
    due_forecasts: DataFrame,
    deliveries: DataFrame,
    run_scores: DataFrame,
    series_scores: DataFrame,
) -> DataFrame:
    """Simulate shortage and surplus per run and policy on the output of `get_due_forecasts`.

    The policies apply no safety stock, the run-level factor, or per-series factors. Factors use
    only data available at the time of the run, and no stock carries over to the next month.
    """
    monthly_deliveries = F.collect_list(
        F.struct("month_start", "sales_qty", "stales_qty")
    ).alias("months")
    monthly_totals = (
        deliveries.groupBy("month_start")
        .agg(*delivery_sums())
        .agg(monthly_deliveries)
        .scalar()
    )
    run_factors = run_scores.withColumn("months", monthly_totals).select(
        "run_id",
        safety_factor(_stale_rate_as_of_run("months"), F.col("r2_overall")).alias(
            "overall"
        ),
    )
    outcome = F.expr(
        "struct(greatest(yhat_monthly, 0) AS forecast, coalesce(y, 0) AS actual)"
    )
    series_factors = (
        due_forecasts.groupBy("run_id", "last_month", *SERIES_KEY)
        .agg(F.collect_list(outcome).alias("outcomes"))
        .join(series_scores, ["run_id", *SERIES_KEY], "left")
        .join(
            deliveries.groupBy(*SERIES_KEY).agg(monthly_deliveries), SERIES_KEY, "left"
        )
        .withColumn(
            "per_series", safety_factor(_stale_rate_as_of_run("months"), F.col("r2"))
        )
    )
    policies = "stack(3, 'none', 0D, 'overall', overall, 'per_series', per_series) AS (policy, f)"
    policy_outcomes = (
        join_salted_lookup(
            series_factors, run_factors, on=["run_id"], spread_by=SERIES_KEY
        )
        .selectExpr("run_id", "outcomes", policies)
        .select("run_id", "policy", "f", F.inline("outcomes"))
    )
    stock = F.col("forecast") * (1 + F.col("f"))
    actual = F.col("actual")
    shortage = F.sum(F.greatest(actual - stock, F.lit(0.0)))
    return policy_outcomes.groupBy("run_id", "policy").agg(
        F.count("*").alias("n_forecasts"),
        F.count_if(actual - stock > SHORTAGE_TOLERANCE).alias("n_short"),
        F.sum(stock).alias("stock_qty"),
        shortage.alias("short_qty"),
        F.sum(F.greatest(stock - actual, F.lit(0.0))).alias("surplus_qty"),
        (1 - F.try_divide(shortage, F.sum(actual))).alias("fill_rate"),
    )


def find_weak_series(
    scores: DataFrame, runs: DataFrame, latest_forecast: DataFrame
) -> DataFrame:
    """Return series scoring below `GOOD_R2` in the latest run, with run counts and forecast totals."""
    r2 = F.col("r2")
    score_summary = scores.groupBy(*SERIES_KEY).agg(
        F.max(F.when(is_latest_run(runs), r2)).alias("r2"),
        F.count(r2).alias("n_scored_runs"),
        F.count_if(r2 < GOOD_R2).alias("n_weak_runs"),
    )
    return score_summary.join(
        compute_series_totals(latest_forecast), SERIES_KEY, "left"
    ).filter(r2 < GOOD_R2)


def reestimate_stale_rates(
    history: DataFrame, feed: DataFrame, period_days: int = REESTIMATE_DAYS
) -> DataFrame:
    """Compute each series' stale rate before and after every period with lines in the raw `feed`.

    Periods start on the date of the first upload. The cleaned `history` lines are treated as one
    initial period, so a single aggregation and window cover both sources.
    """
    upload_date = F.col("uploaded_at").cast("date")
    days_into_period = (
        F.datediff(upload_date, feed.agg(F.min(upload_date)).scalar()) % period_days
    )
    uploads = clean_uploads(feed.distinct())
    lines = uploads.withColumn(
        "period_start", F.date_sub(upload_date, days_into_period)
    ).unionByName(history, allowMissingColumns=True)
    period_totals = lines.groupBy(*SERIES_KEY, "period_start").agg(
        F.count("*").alias("n_new_lines"), *delivery_sums()
    )

    series_window = Window.partitionBy(*SERIES_KEY).orderBy(
        F.asc_nulls_first("period_start")
    )
    previous_rate, current_rate = (
        stale_rate(F.sum("sales_qty").over(frame), F.sum("stales_qty").over(frame))
        for frame in (
            series_window.rowsBetween(Window.unboundedPreceding, end) for end in (-1, 0)
        )
    )
    return period_totals.select(
        *SERIES_KEY,
        "period_start",
        "n_new_lines",
        previous_rate.alias("previous_rate"),
        current_rate.alias("stale_rate"),
    ).filter(F.col("period_start").isNotNull())
