"""Adapter for using any Spark MLlib regressor as a learner."""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from dataclasses import dataclass
from functools import cached_property

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RegressionModel, Regressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.columns import FEATURES, SERIES_KEY, SERIES_MONTH_KEY
from shelfcast.errors import NoTrainingRowsError
from shelfcast.sources.scratch import get_shared_folder

# MLlib keeps about 100 bytes per row in memory and runs one task per partition for every level of
# every tree. Below the minimum size, task overhead dominates; above the maximum, executors come
# under memory pressure.
FEWEST_ROWS_PER_TASK = 25_000
MOST_ROWS_PER_TASK = 2_000_000
DEFAULT_NUM_TASKS = 64


def _feature_vector() -> Column:
    return array_to_vector(F.array(*FEATURES)).alias("features")


@dataclass(frozen=True)
class MLlibModel:
    """An MLlib regression model fitted on the twelve unscaled features."""

    regression: RegressionModel

    @cached_property
    def _features(self) -> Column:
        return _feature_vector()

    def predict(self, df: DataFrame, output: str = "yhat") -> DataFrame:
        """Add the prediction as column `output`."""
        predictions_df = self.regression.transform(df.select("*", self._features))
        return predictions_df.selectExpr(
            "* EXCEPT (features, prediction)", f"prediction AS {output}"
        )

    def save(self, path: str) -> None:
        """Save the model as an MLlib pipeline that any Spark application can load and apply."""
        assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
        PipelineModel([assembler, self.regression]).save(path)

    @classmethod
    def load(cls, path: str) -> MLlibModel:
        """Load a model written by `save`."""
        return cls(PipelineModel.load(path).stages[-1])


class MLlibLearner(ABC):
    """Base class for MLlib-backed learners. Subclasses define `name` and `regressor`."""

    @abstractmethod
    def regressor(self) -> Regressor:
        """Return the estimator, which must use MLlib's default column names."""

    def fit(self, df: DataFrame) -> MLlibModel:
        """Fit a new model. The result is deterministic regardless of row order or core count."""
        n_rows = df.count()
        if n_rows == 0:
            raise NoTrainingRowsError
        # Ensure Spark's checkpoint directory is set, as long fits use it to truncate lineage.
        get_shared_folder(df.sparkSession)
        return MLlibModel(self.regressor().fit(_prepare_training_data(df, n_rows)))


def _prepare_training_data(df: DataFrame, n_rows: int) -> DataFrame:
    """Return `features` and `label` columns with deterministic partitioning and row order.

    MLlib samples within partitions and pairs rows with their residuals by position, so a partition
    must be identical when it is recomputed or built on another cluster.
    """
    preferred_partitions = min(
        DEFAULT_NUM_TASKS, math.ceil(n_rows / FEWEST_ROWS_PER_TASK)
    )
    n_partitions = max(preferred_partitions, math.ceil(n_rows / MOST_ROWS_PER_TASK))
    sorted_df = df.repartition(n_partitions, *SERIES_KEY).sortWithinPartitions(
        *SERIES_MONTH_KEY
    )
    return sorted_df.select(_feature_vector(), F.col("y").alias("label"))
