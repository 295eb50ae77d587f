"""Train on the full history and generate forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.columns import SERIES_KEY, SERIES_MONTH_KEY
from shelfcast.concurrency import map_concurrently
from shelfcast.config import ForecastConfig
from shelfcast.errors import NoTrainingRowsError
from shelfcast.models.base import Model
from shelfcast.models.boosting import BoostedTrees
from shelfcast.models.ensemble import TreeEnsemble
from shelfcast.operators.cleaning import clean_lines
from shelfcast.operators.demand import latest_month, aggregate_monthly_demand
from shelfcast.operators.evaluation import score_steps
from shelfcast.operators.features import encode_series, build_feature_table
from shelfcast.operators.grouping import compute_partition_count
from shelfcast.operators.recursion import (
    build_first_step_features,
    recursive_forecast,
    build_series_states,
)
from shelfcast.operators.series import build_series_table
from shelfcast.sources.scratch import (
    create_literal_table,
    materialize,
    create_scratch_folder,
    scratch_scope,
    store,
)

REPRODUCIBILITY_TOLERANCE = 1e-6

FORECAST_SCHEMA = (
    "customer_code string, item_code string, step int, month_start date, is_fallback boolean, "
    "yhat_monthly double"
)


def prepare_series(panel: DataFrame, location: str | None = None) -> DataFrame:
    """Build the encoded series table and materialize it for reuse, by default in a scratch folder."""
    location = (
        location or f"{create_scratch_folder(panel.sparkSession, 'encoded')}/table"
    )
    with scratch_scope(panel.sparkSession):
        return store(
            encode_series(materialize(build_series_table(panel), "series")), location
        )


def refit_and_forecast(encoded: DataFrame, config: ForecastConfig) -> DataFrame:
    """Refit the learner on all feature rows and forecast every series."""
    model = config.learner.fit(build_feature_table(encoded, leak_free=config.leak_free))
    states = build_series_states(encoded, seed_all_months=config.seed_all_months)
    return recursive_forecast(states, model, config.horizon)


def forecast_if_possible(encoded: DataFrame, config: ForecastConfig) -> DataFrame:
    """Fit and forecast, returning an empty DataFrame if no series has enough history."""
    try:
        return refit_and_forecast(encoded, config)
    except NoTrainingRowsError:
        return create_literal_table(encoded.sparkSession, [], FORECAST_SCHEMA)


def backtest(panel: DataFrame, config: ForecastConfig) -> DataFrame:
    """Hold out the last `horizon` months of a materialized panel, then forecast and score them."""
    is_holdout = F.col("month_start") > F.add_months(
        latest_month(panel), -config.horizon
    )
    forecast = forecast_if_possible(prepare_series(panel.filter(~is_holdout)), config)
    return score_steps(forecast, panel.filter(is_holdout))


def score_next_month(encoded: DataFrame, model: Model) -> DataFrame:
    """Predict the next month for each series using a fitted model."""
    predictions = model.predict(build_first_step_features(build_series_states(encoded)))
    return predictions.select(*SERIES_MONTH_KEY, "is_fallback", "yhat")


def _sort_by_row_hash(df: DataFrame) -> DataFrame:
    return df.sortWithinPartitions(F.xxhash64(*df.columns))


def reorder_lines(raw: DataFrame, min_partitions: int) -> DataFrame:
    """Redistribute the lines into partitions of bounded size and reorder them by row hash.

    Lines with the same series key and input partition stay colocated, so they can still be partially
    aggregated by month before the next shuffle. A series that spans many input splits is spread
    over many partitions.
    """
    n_partitions = max(min_partitions, compute_partition_count(raw.count()))
    return _sort_by_row_hash(
        raw.repartition(n_partitions, *SERIES_KEY, F.spark_partition_id())
    )


def compare_repeated_forecasts(raw: DataFrame, learner: BoostedTrees) -> DataFrame:
    """Check reproducibility by joining two independent forecasts of the same raw lines.

    The second pass reorders the lines and uses a different partition count to clean, fit and
    forecast. If the models differ in tree count or training row count, the minimum is reported.
    """
    spark = raw.sparkSession
    n_partitions = spark.sparkContext.defaultParallelism + 3

    def run_pass(output_col: str) -> tuple[TreeEnsemble, DataFrame]:
        is_second_pass = output_col == "yhat_second"
        lines = reorder_lines(raw, n_partitions) if is_second_pass else raw
        encoded = prepare_series(aggregate_monthly_demand(clean_lines(lines)))
        if is_second_pass:
            encoded = _sort_by_row_hash(encoded.repartition(n_partitions))
        model = learner.fit(build_feature_table(encoded))
        forecast = recursive_forecast(build_series_states(encoded), model)
        return model, forecast.select(
            *SERIES_MONTH_KEY, F.col("yhat_monthly").alias(output_col)
        )

    models, (first, second) = zip(
        *map_concurrently(spark, run_pass, ["yhat_first", "yhat_second"])
    )
    tolerance = REPRODUCIBILITY_TOLERANCE * F.greatest(F.lit(1.0), F.abs("yhat_first"))
    within_tolerance = F.abs(F.col("yhat_first") - F.col("yhat_second")) <= tolerance
    return first.join(second, SERIES_MONTH_KEY, "full").withColumns(
        {
            "is_same": F.coalesce(within_tolerance, F.lit(False)),
            "n_trees": F.lit(min(len(model.trees) for model in models)),
            "fit_rows": F.lit(min(model.train_rows for model in models)).cast("long"),
        }
    )
