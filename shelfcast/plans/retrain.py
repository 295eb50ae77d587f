"""Monthly refresh: union the uploaded lines with the history, retrain and republish."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.columns import RAW_COLUMNS, SERIES_KEY
from shelfcast.config import ForecastConfig
from shelfcast.operators.cleaning import clean_lines
from shelfcast.operators.demand import sale_month
from shelfcast.operators.profile import monthly_subtotals
from shelfcast.plans.forecast_job import forecast_from_subtotals
from shelfcast.plans.validation import ROLLING_HOLDOUT_MONTHS
from shelfcast.sources.run_folder import RunFolder
from shelfcast.sources.scratch import (
    materialize,
    create_scratch_folder,
    scratch_scope,
    store,
)

MONTHLY_REFRESH = ForecastConfig(holdout_months=ROLLING_HOLDOUT_MONTHS)


def retrain(
    history: DataFrame,
    feed: DataFrame,
    output_folder: str,
    config: ForecastConfig = MONTHLY_REFRESH,
) -> DataFrame:
    """Retrain on the raw `history` and deduplicated `feed`, overwriting the run in `output_folder`.

    Returns one row per series with its observed month count, whether it appears only in the feed,
    and a summary of its published forecast.
    """
    spark = history.sparkSession
    raw = history.select(*RAW_COLUMNS, F.lit(False).alias("is_new")).union(
        feed.distinct().select(*RAW_COLUMNS, F.lit(True))
    )
    only_in_feed = F.bool_and("is_new").alias("is_new")
    lines = clean_lines(raw, ["is_new"], config.date_formats)

    folder = RunFolder(spark, output_folder)
    scratch_path = create_scratch_folder(spark, "observed")
    with scratch_scope(spark):
        subtotals = materialize(monthly_subtotals(lines, only_in_feed), "subtotals")
        forecast_from_subtotals(subtotals, folder, uuid4().hex, config)
        n_months = F.count_distinct(sale_month()).alias("n_months")
        series_stats = store(
            subtotals.groupBy(*SERIES_KEY).agg(n_months, only_in_feed),
            f"{scratch_path}/table",
        )

    forecast = folder.read()["forecast_monthly"]
    forecast_stats = forecast.groupBy(*SERIES_KEY).agg(
        F.min("month_start").alias("first_forecast_month"),
        F.count("*").alias("n_forecasts"),
        F.sum("yhat_monthly").alias("forecast_total"),
    )
    return series_stats.join(forecast_stats, SERIES_KEY)
