"""Tests for sharding training rows without retaining raw feature values."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from shelfcast.columns import FEATURES
from shelfcast.models import training_shards
from shelfcast.models.training_shards import (
    binned,
    build_shards,
    profile_rows,
    read_shards,
)
from shelfcast.operators.features import build_feature_table
from shelfcast.plans.forecasting import prepare_series
from tests.support.compare import get_physical_plan
from tests.support.memory import measure_peak_bytes
from tests.support.panels import create_panel_df, make_seasonal_panel


def test_rows_are_binned_before_shuffle(spark):
    features_df = build_feature_table(
        prepare_series(create_panel_df(spark, make_seasonal_panel()))
    )
    edges = profile_rows(features_df).edges
    table = features_df.toArrow()
    expected = binned([table[name].to_numpy() for name in FEATURES], edges)

    shards_df = build_shards(features_df, edges, 3)

    (shuffle_input,) = re.findall(r"\) Exchange\nInput.*", get_physical_plan(shards_df))
    assert not any(name in shuffle_input for name in FEATURES)
    actual = np.vstack(
        [bins for _, bins, _ in read_shards(shards_df.toArrow().to_batches())]
    )
    assert sorted(actual.tolist()) == sorted(expected.tolist())


def test_binning_upcasts_one_feature_at_a_time_to_limit_memory():
    columns = [np.linspace(0, 255, 100_000)] * 12
    edges = [np.arange(255.0)] * 12
    assert measure_peak_bytes(binned, columns, edges) < 64 * 100_000


def test_rounding_matches_log_formula_exactly_and_skips_it_for_typical_values(
    spark, monkeypatch
):
    offsets = [
        0,
        2**-22,
        -(2**-22),
        2**-21,
        -(2**-21),
        2**-20,
        -(2**-20),
        2**-40,
        -(2**-40),
        0.3,
    ]
    near_ties = np.add.outer(np.arange(2048, 4096.5, 0.5), offsets).ravel()
    typical = np.multiply.outer(
        near_ties, [0, 1, -1, 2.0**-70, 2.0**18, 2.0**900, 0.1]
    ).ravel()
    extreme = [5e-324, 1e-33, -1.2345e-30, 1e300, -1.7e308, np.inf, np.nan]

    def apply_rounding(values, rounding_expr):
        return (
            spark.createDataFrame(pa.table({"value": values}))
            .select(rounding_expr)
            .toArrow()[0]
        )

    log_rounding_expr = F.expr(training_shards._ROUNDED)
    all_values = np.append(typical, extreme)
    expected = apply_rounding(all_values, log_rounding_expr).to_numpy()
    assert np.array_equal(
        apply_rounding(all_values, training_shards._rounded_value()),
        expected,
        equal_nan=True,
    )
    monkeypatch.setattr(training_shards, "_ROUNDED", "NULL")
    assert np.array_equal(
        apply_rounding(typical, training_shards._rounded_value()),
        expected[: len(typical)],
    )
