"""Gradient boosting that adds a batch of trees in each pass over the data.

Finding every split on the full dataset takes one pass per level of each tree: 7,200 Spark jobs for
1,200 trees of depth 6. Instead, a few proposer shards each boost locally to propose the splits for
the next batch of trees. In the following pass, every shard applies that batch in order, and the
per-leaf residuals are aggregated across shards to compute the leaf values. Leaf values therefore
use all rows, while each tree's splits come from a single shard that rotates from tree to tree.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.columns import FEATURES
from shelfcast.models.base import SEED
from shelfcast.models.ensemble import TreeEnsemble, require_broadcastable
from shelfcast.models.routing import TreeRouter
from shelfcast.models.training_shards import (
    FEWEST_SHARDS,
    SHARD_SCHEMA,
    build_shards,
    iter_sampled_blocks,
    select_sampled_rows,
    profile_rows,
    read_shards,
)
from shelfcast.models.tree import (
    BLOCK_ROWS,
    TREE_SCHEMA,
    Tree,
    iter_block_slices,
    grow_tree,
)
from shelfcast.sources.scratch import materialize_in_partitions, scratch_scope

_REPORT = f"leaf_sums binary, grown array<struct<number long, {TREE_SCHEMA}>>"
_FITTED_TREES_TYPE = pa.list_(
    pa.struct({"number": pa.int64(), **dict.fromkeys(Tree._fields, pa.binary())})
)
_REPORTS_PER_TASK = 64
_TASKS_PER_CORE = 8


@dataclass(frozen=True)
class BoostingSettings:
    """Hyperparameters for `BoostedTrees`, serialized to each task. Depth 6 allows 64 leaves.

    Attributes:
        l2: L2 regularization term added to a leaf's row count, which shrinks small leaves' values.
        min_leaf_rows: minimum number of rows per leaf, counted on the proposer shard.
        proposers: number of shards that propose trees in parallel; also the minimum shard count.
        batch_trees: maximum number of trees added per pass. The first batches are smaller because
            they matter most.
    """

    name: str = "gbt"
    trees: int = 1200
    learning_rate: float = 0.05
    depth: int = 6
    row_fraction: float = 1.0
    feature_fraction: float = 0.8
    l2: float = 1.0
    min_leaf_rows: int = 5
    proposers: int = FEWEST_SHARDS
    batch_trees: int = 240
    seed: int = SEED

    def batch_from(self, start: int) -> range:
        """Return the tree indices of the batch that begins at index `start`."""
        batch_size = min(self.batch_trees, max(start, 4 * self.proposers))
        return range(start, min(start + batch_size, self.trees))


class BoostedTrees(BoostingSettings):
    """Gradient-boosted regression trees with squared error loss."""

    def fit(self, df: DataFrame) -> TreeEnsemble:
        """Fit a new model. The result is deterministic for the same data and settings."""
        profile = profile_rows(df)
        n_shards = profile.n_shards(self.proposers)
        require_broadcastable(
            2 * self.trees * min(2**self.depth, profile.n_rows / n_shards)
        )

        trees: list[Tree] = []
        settings = BoostingSettings(**asdict(self))
        current_pass = _BoostingPass(
            settings, n_shards, to_grow=self.batch_from(0), offset=profile.mean_label
        )
        with scratch_scope(df.sparkSession):
            shards_df = _materialize_shards(
                build_shards(df, profile.edges, n_shards), "shards", n_shards
            )
            while len(trees) < self.trees:
                result_df = current_pass.spread(shards_df).mapInArrow(
                    current_pass.run, f"{SHARD_SCHEMA}, {_REPORT}"
                )
                result_df = _materialize_shards(result_df, "residuals", n_shards)
                shards_df = result_df.drop("leaf_sums", "grown")
                current_pass = current_pass.after(
                    _tree_reduce_reports(result_df, n_shards)
                )
                trees += current_pass.finished
        return TreeEnsemble(profile.edges, profile.mean_label, trees, profile.n_rows)


def _materialize_shards(shards_df: DataFrame, label: str, n_shards: int) -> DataFrame:
    """Materialize shards in small partitions, as long tasks queued after proposers delay a pass."""
    shards_per_core = math.ceil(
        n_shards / shards_df.sparkSession.sparkContext.defaultParallelism
    )
    return materialize_in_partitions(
        shards_df, label, "shard", min(shards_per_core, _TASKS_PER_CORE)
    )


@dataclass(frozen=True)
class _BoostingPass:
    """A single boosting pass over all shards.

    Each shard subtracts `offset` and the `finished` trees' predictions from its residuals, sums the
    residuals per leaf of the `proposed` trees, then grows its share of the trees in `to_grow`.
    """

    settings: BoostingSettings
    n_shards: int
    to_grow: range
    number: int = 0
    offset: float = 0.0
    finished: Sequence[Tree] = ()
    proposed: Sequence[Tree] = ()

    def spread(self, shards_df: DataFrame) -> DataFrame:
        """Put each proposer in its own partition, scheduled first as it runs by far the longest."""
        n_proposers = min(self._n_proposers, len(self.to_grow))
        if not n_proposers:
            return shards_df
        first_proposer = self.number * self._n_proposers
        proposer_rank = F.pmod(F.col("shard") - first_proposer, F.lit(self.n_shards))
        # Filter on literal shard IDs so Spark can find the proposers without scanning other shards.
        is_proposer = F.col("shard").isin(
            [(first_proposer + k) % self.n_shards for k in range(n_proposers)]
        )
        proposers_df = shards_df.filter(is_proposer).repartitionById(
            n_proposers, proposer_rank
        )
        non_proposers_df = shards_df.filter(~is_proposer)
        return (
            proposers_df.union(non_proposers_df)
            if n_proposers < self.n_shards
            else proposers_df
        )

    def run(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each shard with its updated residuals, leaf statistics and newly grown trees."""
        finished_router = TreeRouter(self.finished)
        proposed_router = TreeRouter(self.proposed)
        for shard_id, bins, residuals in read_shards(batches):
            residuals -= finished_router.total(bins, self.offset)
            rng = np.random.default_rng([self.settings.seed, self.number, shard_id])
            local_residuals = residuals.copy()
            leaf_sums = [
                self._step(*route, local_residuals, rng)
                for route in proposed_router.routes(bins)
            ]
            tree_records = list(self._proposals(shard_id, bins, local_residuals, rng))
            yield pa.record_batch(
                {
                    "shard": pa.array([shard_id], pa.int32()),
                    "bins": [bins.T.tobytes()],
                    "targets": [residuals.tobytes()],
                    "leaf_sums": [b"".join(sums.tobytes() for sums in leaf_sums)],
                    "grown": pa.array([tree_records], _FITTED_TREES_TYPE),
                }
            )

    def after(self, report: dict) -> _BoostingPass:
        """Build the next pass from this pass's merged shard reports."""
        sums, counts = np.frombuffer(report["leaf_sums"]).reshape(-1, 2).T
        leaf_values = (
            self.settings.learning_rate
            * sums
            / np.maximum(counts + self.settings.l2, 1)
        )
        values_by_tree = np.split(
            leaf_values,
            np.cumsum([len(tree.values) for tree in self.proposed], dtype=int),
        )
        tree_records = sorted(report["grown"], key=lambda record: record["number"])
        return replace(
            self,
            to_grow=self.settings.batch_from(self.to_grow.stop),
            number=self.number + 1,
            offset=0.0,
            finished=[
                tree._replace(values=values)
                for tree, values in zip(self.proposed, values_by_tree)
            ],
            proposed=list(map(Tree.from_record, tree_records)),
        )

    @property
    def _n_proposers(self) -> int:
        return min(self.settings.proposers, self.n_shards)

    def _sample(self, n_rows: int, rng: np.random.Generator) -> np.ndarray | slice:
        sample_size = max(1, round(self.settings.row_fraction * n_rows))
        return (
            slice(None)
            if sample_size == n_rows
            else rng.permutation(n_rows)[:sample_size]
        )

    def _step(
        self,
        tree: Tree,
        paths: np.ndarray,
        path_to_leaf: np.ndarray,
        local_residuals: np.ndarray,
        rng: np.random.Generator,
    ) -> np.ndarray:
        """Return per-leaf residual sums and counts, and update `local_residuals` in place."""
        sample_indices = self._sample(len(paths), rng)
        path_stats = np.zeros(len(path_to_leaf), np.complex128)
        weights = np.full(BLOCK_ROWS, 1j)
        for block_paths, block_residuals in zip(
            iter_sampled_blocks(paths, sample_indices),
            iter_sampled_blocks(local_residuals, sample_indices),
        ):
            weights.real[: len(block_residuals)] = block_residuals
            np.add.at(
                path_stats, block_paths.astype(np.intp), weights[: len(block_residuals)]
            )
        sums = np.bincount(path_to_leaf, path_stats.real, len(tree.values))
        counts = np.bincount(path_to_leaf, path_stats.imag, len(tree.values))
        means = sums / np.maximum(counts + self.settings.l2 / self.n_shards, 1)
        path_updates = (self.settings.learning_rate * means).take(path_to_leaf)
        for block in iter_block_slices(len(paths), BLOCK_ROWS):
            local_residuals[block] -= path_updates.take(paths[block], mode="wrap")
        return np.column_stack([sums, counts])

    def _proposals(
        self,
        shard_id: int,
        bins: np.ndarray,
        local_residuals: np.ndarray,
        rng: np.random.Generator,
    ) -> Iterator[dict]:
        """Grow the trees assigned to this shard and yield them as records.

        Trees are assigned round-robin, so each local update uses the learning rate compounded over
        all proposers to account for the other proposers' trees.
        """
        settings = self.settings
        n_proposers = self._n_proposers
        proposer_rank = (shard_id - self.number * n_proposers) % self.n_shards
        effective_rate = 1 - (1 - settings.learning_rate) ** n_proposers
        n_features = max(1, round(settings.feature_fraction * len(FEATURES)))
        for tree_index in (
            self.to_grow[proposer_rank::n_proposers]
            if proposer_rank < n_proposers
            else ()
        ):
            sample_indices = self._sample(len(bins), rng)
            features = rng.permutation(len(FEATURES))[:n_features]
            limits = settings.depth, settings.min_leaf_rows
            tree = grow_tree(
                select_sampled_rows(bins, sample_indices),
                local_residuals[sample_indices],
                features,
                *limits,
            )
            local_residuals -= effective_rate * TreeRouter([tree]).total(bins)
            yield {"number": tree_index, **tree.to_record()}


def _merged(reports: pa.Table) -> pa.Table:
    """Merge shard reports, summing in shard order for deterministic floating-point results."""
    reports = reports.sort_by("shard")
    leaf_sums = sum(map(np.frombuffer, reports["leaf_sums"].to_pylist()))
    tree_records = [
        record
        for shard_records in reports["grown"].to_pylist()
        for record in shard_records
    ]
    merged = {
        "leaf_sums": [leaf_sums.tobytes()],
        "grown": pa.array([tree_records], _FITTED_TREES_TYPE),
    }
    return pa.table({"shard": reports["shard"][:1], **merged})


def _tree_reduce_reports(result_df: DataFrame, n_shards: int) -> dict:
    """Tree-reduce the shard reports, merging at most `_REPORTS_PER_TASK` at a time."""
    reports_df = result_df.select("shard", "leaf_sums", "grown")
    shards_per_group = _REPORTS_PER_TASK
    while shards_per_group < n_shards:
        grouped = reports_df.withColumn(
            "group", F.floor(F.col("shard") / shards_per_group)
        ).groupBy("group")
        reports_df = grouped.applyInArrow(_merged, f"shard int, {_REPORT}")
        shards_per_group *= _REPORTS_PER_TASK
    return _merged(reports_df.toArrow()).to_pylist()[0]
