"""Scoring and persistence for fitted tree ensembles."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.columns import FEATURES
from shelfcast.errors import ModelTooLargeError
from shelfcast.models.base import ArrayScorer
from shelfcast.models.routing import TreeRouter
from shelfcast.models.training_shards import binned
from shelfcast.models.tree import NODE_BYTES, TREE_SCHEMA, Tree
from shelfcast.sources.scratch import create_literal_table

MAX_MODEL_BYTES = 256 << 20


def is_broadcastable(n_nodes: float) -> bool:
    """Return whether a model with `n_nodes` nodes fits within the per-task size limit."""
    return n_nodes * NODE_BYTES <= MAX_MODEL_BYTES


def require_broadcastable(n_nodes: float) -> None:
    """Raise `ModelTooLargeError` if a model with `n_nodes` nodes is too large to broadcast."""
    if not is_broadcastable(n_nodes):
        raise ModelTooLargeError(
            f"The trees would take {n_nodes * NODE_BYTES / 2**20:,.0f} MB in every task, and the "
            f"limit is {MAX_MODEL_BYTES / 2**20:,.0f} MB. Lower the depth or raise min_leaf_rows."
        )


@dataclass(frozen=True, eq=False)
class TreeEnsemble:
    """An additive model that bins features at `edges` and sums `base` and all tree predictions."""

    edges: Sequence[np.ndarray]
    base: float
    trees: Sequence[Tree]
    train_rows: int

    @cached_property
    def array_scorer(self) -> ArrayScorer:
        """A scoring function for executors. The trees are broadcast once, after a size check."""
        require_broadcastable(sum(len(tree.values) for tree in self.trees))
        edges, base = self.edges, self.base
        broadcast_trees = SparkSession.active().sparkContext.broadcast(
            list(map(tuple, self.trees))
        )
        router = None

        def score(columns: Sequence[np.ndarray]) -> np.ndarray:
            nonlocal router
            router = router or TreeRouter(
                [Tree(*tree) for tree in broadcast_trees.value]
            )
            return base + router.total(binned(columns, edges))

        return score

    def predict(self, df: DataFrame, output: str = "yhat") -> DataFrame:
        """Add the prediction as column `output`."""
        score = self.array_scorer

        def predict_batch(features: pa.Array) -> pa.Array:
            return pa.array(
                score([np.asarray(column) for column in features.flatten()])
            )

        return df.withColumn(
            output, F.arrow_udf(predict_batch, "double")(F.struct(*FEATURES))
        )

    def save(self, path: str) -> None:
        """Save the model to a new directory as the Parquet tables `trees` and `summary`."""
        spark = SparkSession.active()
        tree_rows = [
            (tree_index, *tree.to_record().values())
            for tree_index, tree in enumerate(self.trees)
        ]
        create_literal_table(
            spark, tree_rows, f"number long, {TREE_SCHEMA}"
        ).write.parquet(f"{path}/trees")
        write_summary(path, self.edges, self.base, self.train_rows)

    @classmethod
    def load(cls, path: str) -> TreeEnsemble:
        """Load a model written by `save`, first checking that it is small enough to broadcast."""
        edges, base, train_rows = read_summary(path)
        trees_df = SparkSession.active().read.parquet(f"{path}/trees")
        require_broadcastable(count_nodes(trees_df))
        return cls(edges, base, collect_trees(trees_df), train_rows)


def write_summary(
    path: str, edges: Sequence[np.ndarray], base: float, train_rows: int
) -> None:
    """Write the model metadata (everything except the trees) to the `summary` table."""
    schema = "edges array<array<double>>, base double, train_rows long"
    summary_df = create_literal_table(
        SparkSession.active(), [(list(edges), base, train_rows)], schema
    )
    summary_df.write.parquet(f"{path}/summary")


def read_summary(path: str) -> tuple[list[np.ndarray], float, int]:
    """Read the bin edges, base prediction and training row count written by `write_summary`."""
    edges, base, train_rows = (
        SparkSession.active().read.parquet(f"{path}/summary").first()
    )
    return list(map(np.array, edges)), base, train_rows


def count_nodes(trees_df: DataFrame) -> int:
    """Return the total node count of a DataFrame of `TREE_SCHEMA` rows."""
    return trees_df.agg(F.sum(F.length("features"))).first()[0]


def collect_trees(trees_df: DataFrame) -> list[Tree]:
    """Collect `TREE_SCHEMA` rows to the driver as trees, ordered by `number`."""
    return list(map(Tree.from_record, trees_df.toArrow().sort_by("number").to_pylist()))
