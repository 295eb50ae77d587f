"""The forecasting job: reads sales data and writes nine output tables.

It runs in two stages. The first profiles the sales and validates a model. The second refits the
model on all history and forecasts. A run that stopped between stages resumes at the second.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import replace
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.columns import SALES_HEADERS
from shelfcast.config import ForecastConfig
from shelfcast.errors import NoValidRowsError
from shelfcast.models.base import Learner
from shelfcast.models.presets import get_learner
from shelfcast.operators import rollups
from shelfcast.operators.cleaning import clean_lines, validate_lines
from shelfcast.operators.demand import aggregate_monthly_demand, aggregate_total_history
from shelfcast.operators.profile import monthly_subtotals, build_sales_profile
from shelfcast.operators.series import as_panel
from shelfcast.plans.forecasting import prepare_series, refit_and_forecast
from shelfcast.plans.validation import score_series_holdouts, validate
from shelfcast.sources.filesystem import ManagedFolder
from shelfcast.sources.run_folder import FINISHED, STARTED, VALIDATED, RunFolder
from shelfcast.sources.sales_files import read_sales_csv
from shelfcast.sources.scratch import materialize, scratch_scope, get_shared_folder

log = logging.getLogger(__name__)


def run_forecast(
    spark: SparkSession,
    input_path: str,
    output_folder: str,
    learner: Learner | str = "gbt",
    *,
    validate_only: bool = False,
    **config_overrides: object,
) -> RunFolder:
    """Forecast from the sales CSV at `input_path`, overwriting the tables in `output_folder`.

    Args:
        input_path: a CSV file, a folder of CSV files or a glob.
        learner: a learner, or the name of a full-size preset.
        validate_only: stop after the validation stage so the scores can be reviewed. Rerunning
            without it, with the same input and config, resumes at the forecast stage.
        config_overrides: any other fields of `ForecastConfig`.

    Raises:
        InputError: if the sales data is unreadable or insufficient. Raised before the output
            folder is modified.
    """
    resolved_learner = get_learner(learner) if isinstance(learner, str) else learner
    config = replace(ForecastConfig(resolved_learner), **config_overrides)
    folder = RunFolder(spark, output_folder)
    run = _compute_run_fingerprint(spark, input_path, config)
    with scratch_scope(spark):
        if not (checkpoint_path := folder.kept_series(run)):
            raw_sales = read_sales_csv(spark, input_path)
            lines = clean_lines(raw_sales, date_formats=config.date_formats)
            subtotals = materialize(monthly_subtotals(lines), "subtotals")
            if subtotals.isEmpty():
                _report_top_drop_column(raw_sales, config.date_formats)
            forecast_from_subtotals(
                subtotals, folder, run, config, validate_only=validate_only
            )
        elif not validate_only:
            log.info("Resuming the validated run in %s", output_folder)
            _run_forecast_stage(
                spark.read.parquet(checkpoint_path), folder, run, config
            )
    return folder


def _report_top_drop_column(raw_sales: DataFrame, date_formats: Sequence[str]) -> None:
    """Raise `NoValidRowsError` for the column that caused the most dropped lines, if any."""
    drop_counts = (
        validate_lines(raw_sales, [], date_formats).groupBy("charged_to").count()
    )
    if top_cause := drop_counts.orderBy(F.desc("count"), "charged_to").first():
        raise NoValidRowsError(SALES_HEADERS[top_cause.charged_to], top_cause["count"])


def forecast_from_subtotals(
    subtotals: DataFrame,
    folder: RunFolder,
    run: str,
    config: ForecastConfig,
    *,
    validate_only: bool = False,
) -> None:
    """Run the job from materialized `monthly_subtotals`, regardless of their source.

    The series table is checkpointed once to the shared folder. It is retained only if this call
    stops between stages, so that a resumed run does not have to reread the sales.
    """
    checkpoint = ManagedFolder(
        folder.spark, get_shared_folder(folder.spark), "validated-series"
    )
    try:
        encoded_series = prepare_series(
            aggregate_monthly_demand(subtotals), f"{checkpoint.location}/table"
        )
        _run_validation_stage(subtotals, encoded_series, folder, run, config)
        folder.mark(run, VALIDATED, series=f"{checkpoint.location}/table")
        if not validate_only:
            _run_forecast_stage(encoded_series, folder, run, config)
    finally:
        if not folder.kept_series(run):
            checkpoint.remove()


def _run_validation_stage(
    subtotals: DataFrame,
    encoded_series: DataFrame,
    folder: RunFolder,
    run: str,
    config: ForecastConfig,
) -> None:
    validation = validate(encoded_series, config)
    folder.mark(run, STARTED)
    folder.write(
        {
            "eda_summary": build_sales_profile(subtotals),
            "viz_total_history": aggregate_total_history(as_panel(encoded_series)),
            "validation_metrics": validation.metrics,
            "run_summary": validation.summary,
            "validation_r2_by_series": score_series_holdouts(
                encoded_series, validation.model, config
            ),
        }
    )


def build_forecast_tables(forecast: DataFrame) -> dict[str, DataFrame]:
    """Materialize the monthly forecast once and derive the four output tables from it."""
    monthly = materialize(forecast, "forecast")
    return {
        "forecast_monthly": rollups.add_periods(monthly),
        "forecast_quarterly": rollups.roll_up_quarterly(monthly),
        "forecast_yearly": rollups.roll_up_yearly(monthly),
        "viz_total_forecast": rollups.total_forecast(monthly),
    }


def _run_forecast_stage(
    encoded_series: DataFrame, folder: RunFolder, run: str, config: ForecastConfig
) -> None:
    folder.write(build_forecast_tables(refit_and_forecast(encoded_series, config)))
    folder.mark(run, FINISHED)
    log.info("Wrote a forecast of %d months to %s", config.horizon, folder.location)


def _compute_run_fingerprint(
    spark: SparkSession, input_path: str, config: ForecastConfig
) -> str:
    """Hash the config and the input files' paths, sizes and modification times."""
    files = (
        spark.read.option("recursiveFileLookup", "true")
        .format("binaryFile")
        .load(input_path)
    )
    files_hash = files.agg(
        F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    ).first()[0]
    return sha256(repr((files_hash, config)).encode()).hexdigest()
