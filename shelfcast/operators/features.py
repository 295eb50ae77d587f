"""The model's twelve features, built from the series table.

Frequency encoding scans the series table several times, so materialize it first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.columns import FEATURES, SERIES_KEY, SERIES_MONTH_KEY
from shelfcast.functions.history import history_features
from shelfcast.functions.months import calendar_parts
from shelfcast.operators.joins import join_salted_lookup
from shelfcast.operators.series import explode_latest_months

CODE_KINDS = ("customer", "item")


def add_calendar_features(df: DataFrame) -> DataFrame:
    """Add the year, month and quarter of `month_start`."""
    return df.withColumns(calendar_parts("month_start"))


def explode_feature_months(series: DataFrame) -> DataFrame:
    """Explode each series into the months where every lag exists: its 13th observation onward."""
    return explode_latest_months(series, "n_feature_rows")


def build_feature_rows(series: DataFrame, *, leak_free: bool = False) -> DataFrame:
    """Build monthly rows with lags, rolling means and calendar features, without a shuffle.

    Lags count observed months, so gaps are skipped. By default the rolling means include the
    current month and so leak the target: y = 3 * rolling_3 - lag_1 - lag_2. This inflates
    validation scores. With `leak_free` they end at the previous month, using only data available
    at forecast time.
    """
    history_cols = history_features("demand", "age", leak_free=leak_free)
    feature_rows = add_calendar_features(
        explode_feature_months(series).withColumns(history_cols)
    )
    return feature_rows.drop("months", "demand", "age")


def compute_code_frequency(series: DataFrame, kind: str) -> DataFrame:
    """Compute the count and share of feature rows per customer or item, as selected by `kind`."""
    n_rows = F.sum("n_feature_rows").alias("n_feature_rows")
    share = F.try_divide("n_feature_rows", series.agg(n_rows).scalar())
    code_counts = series.groupBy(f"{kind}_code").agg(n_rows)
    return code_counts.withColumn(f"{kind}_freq", F.coalesce(share, F.lit(0.0)))


def build_frequency_lookup(series: DataFrame) -> DataFrame:
    """Union the customer and item frequency lookups, with `kind` as the discriminator column."""
    customers, items = (
        compute_code_frequency(series, kind)
        .select(F.lit(kind), "*")
        .toDF("kind", "code", "n_feature_rows", "freq")
        for kind in CODE_KINDS
    )
    return customers.union(items)


def encode_series(series: DataFrame) -> DataFrame:
    """Add the frequency encodings `customer_freq` and `item_freq` to the series table.

    Only the item join needs salting, as a customer has at most one series per catalog item.
    """
    customers, items = (
        compute_code_frequency(series, kind).drop("n_feature_rows")
        for kind in CODE_KINDS
    )
    encoded = series.join(customers, "customer_code", "left")
    return join_salted_lookup(encoded, items, on=["item_code"], spread_by=SERIES_KEY)


def build_feature_table(encoded: DataFrame, *, leak_free: bool = False) -> DataFrame:
    """Build the training table from `encode_series`: `y` and the twelve features, all non-null."""
    return build_feature_rows(encoded, leak_free=leak_free).select(
        *SERIES_MONTH_KEY, "y", *FEATURES
    )
