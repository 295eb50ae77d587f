"""Demand forecasting and stock planning for perishable goods, on Apache Spark."""

import sys

from pyspark import cloudpickle

from shelfcast.config import ForecastConfig
from shelfcast.plans.forecast_job import run_forecast
from shelfcast.plans.report import run_report
from shelfcast.session import get_session

__all__ = ["ForecastConfig", "get_session", "run_forecast", "run_report"]

# Pickle this package by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
