"""Group near-duplicate vectors into bundles that each pass through a similarity join as one row.

A bundle has a quantized `centre` (one byte per dimension) and a `radius` that covers all its
members. By the triangle inequality, these resolve most comparisons of two bundles for all members
at once, so many exact or near duplicates cost little more than a single vector.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.cross_polytope import CrossPolytopeHash, l2_normalize
from shelfcast.llm.groups import find_group_starts
from shelfcast.sources.scratch import materialize

MAX_MEMBERS = 2_048
_LEADERS_PER_BUCKET = 8
_BUNDLE_SCHEMA = (
    "ids array<long>, members binary, centre binary, radius double, probes array<int>"
)


def to_scaled_matrix(vectors: pa.Array, dimensions: int) -> np.ndarray:
    """Build a zero-padded matrix, scaling each row by a power of two so squares cannot overflow."""
    matrix = np.zeros((len(vectors), dimensions))
    has_value = np.arange(dimensions) < vectors.value_lengths().to_numpy()[:, None]
    matrix[has_value] = vectors.flatten().to_numpy()
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def safe_arccos(cosines: np.ndarray) -> np.ndarray:
    """Return the arc cosine, clipping inputs to [-1, 1] to tolerate rounding errors."""
    return np.arccos(np.clip(cosines, -1, 1))


def bundle_vectors(
    vectors: DataFrame, dimensions: int, hashing: CrossPolytopeHash, max_angle: float
) -> DataFrame:
    """Assign each row (`vec_id`, `embedding`) to one bundle, within `max_angle` of its leader.

    Rows are range-partitioned and sorted by hash bucket and id, so a skewed bucket can span
    partitions. Each slice of `MAX_MEMBERS` rows is bundled independently. An output row holds the
    `bundle` id, its members' `ids` and full vectors, and the `probes` of its centre.
    """
    single_table_hash = replace(hashing, n_tables=1, seed=hashing.seed + 1)

    def assign_buckets(embeddings: pa.Array) -> pa.Array:
        return pa.array(
            single_table_hash.probes(to_scaled_matrix(embeddings, dimensions))[:, 0, 0]
        )

    def bundle_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), MAX_MEMBERS):
                yield _build_bundle_batch(
                    batch.slice(start, MAX_MEMBERS), dimensions, hashing, max_angle
                )

    hashed = vectors.withColumn(
        "bucket", F.arrow_udf(assign_buckets, "int")("embedding")
    )
    partitioned = hashed.repartitionByRange("bucket", "vec_id").sortWithinPartitions(
        "bucket", "vec_id"
    )
    bundles = partitioned.mapInArrow(bundle_partition, _BUNDLE_SCHEMA)
    return materialize(
        bundles.withColumn("bundle", F.monotonically_increasing_id()), "bundles"
    )


def _assign_leaders(
    unit_vectors: np.ndarray, buckets: np.ndarray, max_angle: float
) -> np.ndarray:
    """Return each row's leader index, using greedy leader clustering within each bucket.

    In each round, a bucket's first unassigned row becomes the leader of the unassigned rows within
    `max_angle` of it. Rows still unassigned after the last round are their own leaders.
    """
    leaders = np.arange(len(unit_vectors))
    unassigned = leaders.copy()
    for _ in range(_LEADERS_PER_BUCKET):
        starts = find_group_starts(buckets[unassigned])
        candidates = unassigned[starts].repeat(np.diff(starts, append=len(unassigned)))
        is_close = (
            safe_arccos(
                (unit_vectors[unassigned] * unit_vectors[candidates]).sum(axis=1)
            )
            <= max_angle
        )
        leaders[unassigned[is_close]] = candidates[is_close]
        unassigned = unassigned[~is_close]
    return leaders


def _build_bundle_batch(
    batch: pa.RecordBatch, dimensions: int, hashing: CrossPolytopeHash, max_angle: float
) -> pa.RecordBatch:
    matrix = to_scaled_matrix(batch["embedding"], dimensions)
    unit_vectors = l2_normalize(matrix)
    leaders = _assign_leaders(unit_vectors, batch["bucket"].to_numpy(), max_angle)
    order = np.argsort(leaders, kind="stable")
    starts = find_group_starts(leaders[order])
    unique_leaders = leaders[order[starts]]

    quantized = np.rint(127 * matrix / np.abs(matrix).max(axis=1, keepdims=True))
    angles_to_centre = safe_arccos(
        (unit_vectors * l2_normalize(quantized)[leaders]).sum(axis=1)
    )
    offsets = np.append(starts, len(order))
    return pa.record_batch(
        {
            "ids": pa.ListArray.from_arrays(offsets, batch["vec_id"].take(order)),
            "members": [
                matrix[indices].tobytes() for indices in np.split(order, starts[1:])
            ],
            "centre": [
                centre.tobytes() for centre in quantized[unique_leaders].astype(np.int8)
            ],
            "radius": np.maximum.reduceat(angles_to_centre[order], starts),
            "probes": list(
                hashing.probes(quantized[unique_leaders]).reshape(
                    len(unique_leaders), -1
                )
            ),
        }
    )
