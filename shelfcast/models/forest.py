"""A random forest that grows trees in parallel, each on a bootstrap sample of one random shard."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.columns import FEATURES
from shelfcast.errors import ModelTooLargeError
from shelfcast.models.base import SEED
from shelfcast.models.ensemble import TreeEnsemble, collect_trees, is_broadcastable
from shelfcast.models.stored_ensemble import StoredEnsemble, store_trees
from shelfcast.models.training_shards import (
    FEWEST_SHARDS,
    build_shards,
    select_sampled_rows,
    profile_rows,
    read_shards,
)
from shelfcast.models.tree import TREE_SCHEMA, grow_tree
from shelfcast.sources.scratch import create_scratch_folder

# Expected fraction of distinct rows in a bootstrap sample, and so leaves per row in a full tree.
_BOOTSTRAP_UNIQUE_FRACTION = 0.632
# With only one task per shard, having one more shard than cores would double the runtime.
_TASKS_PER_CORE = 8


@dataclass(frozen=True)
class RandomForest:
    """A learner that averages regression trees grown on bootstrap samples using all features.

    If `depth` is None, trees grow until their leaves are pure. Tree size then scales with shard
    size, up to about 18 MB each. A forest too large to broadcast is stored in a table, not pruned.
    """

    name: str = "random_forest"
    trees: int = 600
    depth: int | None = None
    min_leaf_rows: int = 1
    seed: int = SEED

    def fit(self, df: DataFrame) -> TreeEnsemble | StoredEnsemble:
        """Fit a new model. The result is deterministic for the same data and settings."""
        profile = profile_rows(df)
        n_shards = profile.n_shards(min(FEWEST_SHARDS, self.trees))
        if n_shards > self.trees:
            raise ModelTooLargeError(
                f"It takes at least {n_shards} trees to use all these rows."
            )
        trees_df = self._grown(build_shards(df, profile.edges, n_shards), n_shards)

        n_leaves = (
            profile.n_rows
            / n_shards
            * min(_BOOTSTRAP_UNIQUE_FRACTION, 1 / self.min_leaf_rows)
        )
        if is_broadcastable(2 * self.trees * min(n_leaves, 2 ** (self.depth or 64))):
            return TreeEnsemble(
                profile.edges, 0.0, collect_trees(trees_df), profile.n_rows
            )
        stored_trees_df = store_trees(
            trees_df, f"{create_scratch_folder(df.sparkSession, 'forest')}/trees"
        )
        return StoredEnsemble(profile.edges, 0.0, stored_trees_df, profile.n_rows)

    def _grown(self, shards_df: DataFrame, n_shards: int) -> DataFrame:
        """Grow the forest and return one row per tree.

        Each shard is replicated and its trees are split among the replicas, so that all cores stay
        busy even with few shards.
        """
        n_cores = shards_df.sparkSession.sparkContext.defaultParallelism
        n_tasks = n_shards * max(
            1, min(_TASKS_PER_CORE * n_cores, self.trees) // n_shards
        )
        replica_ids = F.expr(f"explode(sequence(shard, {n_tasks - 1}, {n_shards}))")
        replicated_df = shards_df.withColumn("shard", replica_ids).repartitionById(
            n_tasks, "shard"
        )
        grow = partial(
            _grow_trees, self.trees, self.depth, self.min_leaf_rows, self.seed, n_tasks
        )
        return replicated_df.mapInArrow(grow, f"number long, {TREE_SCHEMA}")


def _grow_trees(
    n_trees: int,
    depth: int | None,
    min_leaf_rows: int,
    seed: int,
    n_tasks: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for replica_id, bins, labels in read_shards(batches):
        for tree_index in range(replica_id, n_trees, n_tasks):
            rng = np.random.default_rng([seed, tree_index])
            sample_indices = rng.integers(len(labels), size=len(labels))
            bootstrap_sample = (
                select_sampled_rows(bins, sample_indices),
                labels[sample_indices],
            )
            features = rng.permutation(len(FEATURES))
            max_depth = depth or len(labels)
            tree = grow_tree(*bootstrap_sample, features, max_depth, min_leaf_rows)
            scaled_tree = tree._replace(values=tree.values / n_trees)
            yield pa.RecordBatch.from_pylist(
                [{"number": tree_index, **scaled_tree.to_record()}]
            )
