"""A table-backed tree ensemble for models that are too large to broadcast.

Input rows are hash-partitioned into blocks and the trees are split into parts, both of bounded
size. Each block's deduplicated binned rows (12 bytes each) are scored against every part, and the
partial predictions are summed.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfcast.columns import FEATURES
from shelfcast.models.ensemble import count_nodes, read_summary, write_summary
from shelfcast.models.training_shards import binned
from shelfcast.models.tree import NODE_BYTES, Tree
from shelfcast.sources.scratch import materialize

PART_BYTES = 128 << 20
BLOCK_ROWS = 250_000
# Number of blocks that share one replica of a part. Caps binned data at 192 MB per task.
BLOCKS_PER_TILE = 64
_TREES_PER_FILE = 8


@dataclass(frozen=True, eq=False)
class StoredEnsemble:
    """A table-backed ensemble with the same predictions and storage format as `TreeEnsemble`.

    `trees` is a materialized table with a `number` column and the columns of `TREE_SCHEMA`.
    """

    edges: Sequence[np.ndarray]
    base: float
    trees: DataFrame
    train_rows: int

    def predict(self, rows: DataFrame, output: str = "yhat") -> DataFrame:
        """Add the prediction as column `output`. Eagerly writes `rows` to a scratch table."""
        rows = materialize(rows.drop(output), "to-predict")
        edges = self.edges
        n_blocks = max(1, math.ceil(rows.count() / BLOCK_ROWS))
        block_id = F.pmod(F.hash(*rows.columns), F.lit(n_blocks))
        keyed_df = rows.withColumn("block", block_id)

        features_by_block = keyed_df.select("block", *FEATURES).groupBy("block")
        requests_df = features_by_block.applyInArrow(
            lambda table: _build_scoring_request(edges, table), "block int, bins binary"
        )
        partial_sums_df = self._partial_sums(
            requests_df, math.ceil(n_blocks / BLOCKS_PER_TILE)
        )
        cogrouped = keyed_df.groupBy("block").cogroup(partial_sums_df.groupBy("block"))
        schema = StructType(list(rows.schema)).add(output, "double")
        return cogrouped.applyInArrow(
            partial(_sum_partial_predictions, edges, self.base, output), schema
        )

    def save(self, path: str) -> None:
        """Save the model to a new directory as the Parquet tables `trees` and `summary`."""
        store_trees(self.trees, f"{path}/trees")
        write_summary(path, self.edges, self.base, self.train_rows)

    @classmethod
    def load(cls, path: str) -> StoredEnsemble:
        """Load a saved model, reading its trees lazily from `path` rather than collecting them."""
        edges, base, train_rows = read_summary(path)
        return cls(
            edges, base, SparkSession.active().read.parquet(f"{path}/trees"), train_rows
        )

    @cached_property
    def _n_parts(self) -> int:
        return min(
            self.trees.count(),
            math.ceil(count_nodes(self.trees) * NODE_BYTES / PART_BYTES),
        )

    def _partial_sums(self, requests_df: DataFrame, n_tiles: int) -> DataFrame:
        """Compute partial predictions, returning one row per (block, part) pair."""
        blocks_df = requests_df.withColumn("tile", F.col("block") % n_tiles)
        blocks_df = blocks_df.withColumn("part", _explode_range(self._n_parts))
        trees_df = self.trees.withColumn(
            "part", (F.col("number") % self._n_parts).cast("int")
        )
        trees_df = trees_df.withColumn("tile", _explode_range(n_tiles))
        cogrouped = blocks_df.groupBy("tile", "part").cogroup(
            trees_df.groupBy("tile", "part")
        )
        return cogrouped.applyInArrow(
            _score_ensemble_part, "block int, part int, sums binary"
        )


def store_trees(trees_df: DataFrame, path: str) -> DataFrame:
    """Write trees to Parquet and return a DataFrame backed by the written files.

    Each file holds only a few trees, because they are large and readers batch thousands of rows.
    """
    trees_df.write.option("maxRecordsPerFile", _TREES_PER_FILE).parquet(path)
    return trees_df.sparkSession.read.schema(trees_df.schema).parquet(path)


def _explode_range(count: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))


def _deduplicate_binned_rows(
    edges: Sequence[np.ndarray], rows: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's sorted distinct binned rows and each input row's index into them."""
    bins = binned([rows[name].to_numpy() for name in FEATURES], edges)
    return np.unique(
        np.frombuffer(bins.tobytes(), f"V{len(FEATURES)}"), return_inverse=True
    )


def _build_scoring_request(edges: Sequence[np.ndarray], rows: pa.Table) -> pa.Table:
    distinct_rows, _ = _deduplicate_binned_rows(edges, rows)
    return pa.table({"block": rows["block"][:1], "bins": [distinct_rows.tobytes()]})


def _score_ensemble_part(blocks: pa.Table, part: pa.Table) -> pa.Table:
    trees = list(map(Tree.from_record, part.sort_by("number").to_pylist()))

    def score_block(packed_bins: pa.Scalar) -> bytes:
        bins = np.frombuffer(packed_bins.as_py(), np.uint8).reshape(-1, len(FEATURES))
        return sum(tree.predict(bins) for tree in trees).tobytes()

    sums = pa.array(map(score_block, blocks["bins"]), pa.binary())
    return blocks.select(["block", "part"]).append_column("sums", sums)


def _sum_partial_predictions(
    edges: Sequence[np.ndarray],
    base: float,
    output: str,
    rows: pa.Table,
    partial_sums: pa.Table,
) -> pa.Table:
    """Append the final prediction, summing in part order for deterministic rounding."""
    _, inverse_indices = _deduplicate_binned_rows(edges, rows)
    total = sum(
        np.frombuffer(sums.as_py()) for sums in partial_sums.sort_by("part")["sums"]
    )
    return rows.drop_columns("block").append_column(
        output, pa.array(base + total[inverse_indices])
    )
