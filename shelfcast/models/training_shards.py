"""Training data preparation for the tree learners: feature binning and hash sharding.

Bin edges, shard assignment and row order within a shard depend only on the data. Training is
therefore deterministic regardless of input order, core count or executor failures.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.columns import FEATURES, SERIES_MONTH_KEY
from shelfcast.errors import NoTrainingRowsError
from shelfcast.models.tree import BLOCK_ROWS, N_BINS, iter_block_slices

SHARD_SCHEMA = "shard int, bins binary, targets binary"
FEWEST_SHARDS = 4
# Each row takes 20 bytes in a shard, and about 100 bytes during tree training.
FEWEST_SHARD_ROWS = 100
MOST_SHARD_ROWS = 1_000_000
_PACKED_ROW = np.dtype([("bins", "u1", len(FEATURES)), ("label", "<f8")])

# Values are quantized to 12 significant bits, which keeps every calendar year distinct.
_STEP = "pow(2, floor(log2(greatest(abs(value), 1e-30))) - 11)"
# The low-order bits of a sum depend on summation order and must not affect binning or splits.
_NOISY_BITS = 21
_ROUNDED = f"rint(rint(value / {_STEP} * {2**20}) / {2**20}) * {_STEP}"


@dataclass(frozen=True)
class TrainingProfile:
    """Training data statistics: row count, approximate mean label and per-feature bin edges."""

    n_rows: int
    mean_label: float
    edges: list[np.ndarray]

    def n_shards(self, requested: int) -> int:
        """Return the requested shard count, adjusted to avoid empty or oversized shards."""
        min_shards = math.ceil(self.n_rows / MOST_SHARD_ROWS)
        return max(min_shards, min(requested, self.n_rows // FEWEST_SHARD_ROWS))


def profile_rows(rows: DataFrame) -> TrainingProfile:
    """Profile the training data from a histogram of its quantized values.

    The histogram has at most 2,048 entries per column for each power of two.

    Raises:
        NoTrainingRowsError: if there are no rows.
    """
    values = rows.select(F.posexplode(F.array(*FEATURES, "y")).alias("column", "value"))
    rounded_df = values.withColumn("value", _rounded_value())
    histogram = rounded_df.groupBy("column", "value").count().toArrow().sort_by("value")
    if not len(histogram):
        raise NoTrainingRowsError
    column_indices, values, counts = (column.to_numpy() for column in histogram.columns)
    *feature_masks, label_mask = (column_indices == i for i in range(len(FEATURES) + 1))
    n_rows = int(counts[label_mask].sum())
    mean_label = math.fsum(values[label_mask] * (counts[label_mask] / n_rows))
    return TrainingProfile(
        n_rows,
        mean_label,
        [_compute_bin_edges(values[mask], counts[mask]) for mask in feature_masks],
    )


def _rounded_value() -> Column:
    """Return an equivalent of `_ROUNDED` that needs its costly log and pow only for extremes."""

    def round_low_bits(n_bits: int, column: Column) -> Column:
        # Veltkamp splitting, which rounds half to even like `rint`.
        scaled = column * (2.0**n_bits + 1)
        return scaled - (scaled - column)

    value = F.col("value")
    in_safe_range = F.abs(value).between(1e-29, 1e290) | (value == 0)
    quantized = round_low_bits(53 - 12, round_low_bits(_NOISY_BITS, value))
    return F.when(in_safe_range, quantized).otherwise(F.expr(_ROUNDED))


def _compute_bin_edges(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Compute bin edges at value midpoints, weighting row counts and distinct values equally.

    Quantiles alone would put the few largest series, which cause most of the error, in one bin.
    """
    midpoints = values[:-1] / 2 + values[1:] / 2
    if len(values) <= N_BINS:
        return midpoints
    cumulative_weights = (counts / counts.sum() + 1 / len(values)).cumsum() / 2
    edge_indices = np.searchsorted(cumulative_weights, np.arange(1, N_BINS) / N_BINS)
    return np.unique(midpoints.take(edge_indices, mode="clip"))


def _round_mantissa(values: np.ndarray) -> np.ndarray:
    """Round values to 32 significant bits (more than nine decimal digits)."""
    bits = np.ascontiguousarray(values, np.float64).view(np.int64) + (
        1 << _NOISY_BITS - 1
    )
    return (bits >> _NOISY_BITS << _NOISY_BITS).view(np.float64)


def binned(columns: Sequence[np.ndarray], edges: Sequence[np.ndarray]) -> np.ndarray:
    """Convert feature columns to a matrix of bin indices with one row per input row."""
    bins = map(np.searchsorted, edges, map(_round_mantissa, columns))
    return np.stack([column.astype(np.uint8) for column in bins]).T


def build_shards(
    rows: DataFrame, edges: Sequence[np.ndarray], n_shards: int
) -> DataFrame:
    """Build one `SHARD_SCHEMA` row per shard, with column-major bins and the labels as targets.

    Rows are binned batch by batch before the shuffle, so no task holds a shard's raw values.
    """

    def pack_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shard_ids, labels, *features = map(
                np.asarray, batch.sort_by("shard").columns
            )
            packed = np.empty(len(batch), _PACKED_ROW)
            packed["bins"], packed["label"] = binned(features, edges), _round_mantissa(
                labels
            )
            unique_shard_ids, offsets = np.unique(shard_ids, return_index=True)
            chunks = pa.array(
                map(np.ndarray.tobytes, np.split(packed, offsets)[1:]), pa.binary()
            )
            yield pa.record_batch({"shard": unique_shard_ids, "piece": chunks})

    def merge_chunks(table: pa.Table) -> pa.Table:
        shard_rows = np.frombuffer(b"".join(table["piece"].to_pylist()), _PACKED_ROW)
        columns = shard_rows["bins"].T.copy()
        labels = shard_rows["label"]
        order = np.lexsort([labels, *columns])
        packed = {
            "bins": [columns.take(order, 1).tobytes()],
            "targets": [labels[order].tobytes()],
        }
        return pa.table({"shard": table["shard"][:1], **packed})

    shard_id = F.pmod(F.hash(*SERIES_MONTH_KEY), F.lit(n_shards)).alias("shard")
    chunks_df = rows.select(shard_id, "y", *FEATURES).mapInArrow(
        pack_chunks, "shard int, piece binary"
    )
    partitioned_df = chunks_df.repartitionById(n_shards, "shard")
    return partitioned_df.groupBy("shard").applyInArrow(merge_chunks, SHARD_SCHEMA)


def read_shards(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Deserialize Arrow batches, yielding the ID, bins and targets of each shard."""
    for batch in batches:
        for shard_id, bins, targets in zip(
            batch["shard"], batch["bins"], batch["targets"]
        ):
            bins = (
                np.frombuffer(bins.as_buffer(), np.uint8).reshape(len(FEATURES), -1).T
            )
            yield shard_id.as_py(), bins, np.frombuffer(targets.as_buffer()).copy()


def select_sampled_rows(bins: np.ndarray, indices: np.ndarray | slice) -> np.ndarray:
    """Return `bins[indices]`, preserving the column-major layout."""
    return (
        bins[indices]
        if isinstance(indices, slice)
        else bins.T.take(indices, axis=1, mode="wrap").T
    )


def iter_sampled_blocks(
    values: np.ndarray, indices: np.ndarray | slice
) -> Iterator[np.ndarray]:
    """Iterate over `values[indices]` one block at a time for CPU cache locality."""
    if isinstance(indices, slice):
        return (
            values[indices][block]
            for block in iter_block_slices(len(values[indices]), BLOCK_ROWS)
        )
    return (
        values.take(indices[block], mode="wrap")
        for block in iter_block_slices(len(indices), BLOCK_ROWS)
    )
