"""Configuration for a forecasting run."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from shelfcast.errors import InputError
from shelfcast.functions.metrics import GOOD_R2
from shelfcast.models.base import Learner
from shelfcast.models.presets import GBT
from shelfcast.operators.recursion import HORIZON_MONTHS
from shelfcast.operators.splits import HOLDOUT_MONTHS


@dataclass(frozen=True)
class ForecastConfig:
    """Model, validation and forecast horizon settings for a run.

    Attributes:
        learner: the regressor that is validated, refitted and used to forecast.
        holdout_months: calendar months held out for validation.
        horizon: months to forecast after each series' last observed month.
        blend_threshold: below this R-squared, a blend with ridge regression is also evaluated.
        leak_free: exclude the target month from the rolling means to avoid target leakage.
        seed_all_months: seed forecasts with all observed months, including the first twelve.
        date_formats: keys of `DATE_FORMATS` accepted for sale dates. If empty, dates must be
            day-month-year with hyphens.
    """

    learner: Learner = GBT
    holdout_months: int = HOLDOUT_MONTHS
    horizon: int = HORIZON_MONTHS
    blend_threshold: float = GOOD_R2
    leak_free: bool = False
    seed_all_months: bool = False
    date_formats: Sequence[str] = ()

    def __post_init__(self) -> None:
        if self.holdout_months < 1 or self.horizon < 1:
            raise InputError(
                "The holdout and the horizon must each span at least one month."
            )
