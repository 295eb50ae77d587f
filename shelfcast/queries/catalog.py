"""Look up predefined queries by name."""

from __future__ import annotations

from collections.abc import Callable
from inspect import getmembers, isfunction

from pyspark.sql import DataFrame, SparkSession

from shelfcast.queries import (
    features,
    forecasts,
    jobs,
    loading,
    modelling,
    planning,
    sales,
    scores,
    streams,
)

TOPICS = (
    sales,
    loading,
    features,
    modelling,
    jobs,
    forecasts,
    scores,
    planning,
    streams,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the topic modules, keyed by name."""
    return {
        name: function
        for topic in TOPICS
        for name, function in getmembers(topic, isfunction)
        if function.__module__ == topic.__name__ and not name.startswith("_")
    }
