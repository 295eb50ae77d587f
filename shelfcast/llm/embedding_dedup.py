"""Find near-duplicate embeddings with multiprobe cross-polytope LSH and cosine verification."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.components import DisjointSets, with_component_roots
from shelfcast.llm.cross_polytope import (
    N_PROBES,
    CrossPolytopeHash,
    l2_normalize,
    probes_home_bucket,
)
from shelfcast.llm.groups import map_groups_in_batches, with_group_minimum
from shelfcast.llm.vector_bundles import safe_arccos, bundle_vectors
from shelfcast.sources.scratch import materialize

MIN_COSINE = 0.9
RECALL = 0.99
TILE_ROWS = 2_048
_ANGLE_TOLERANCE = 1e-6
_PAIRS_PER_BATCH = 100_000
_TILE_KEY = ["table", "bucket", "visitor_slice", "resident_slice"]

# Record types emitted by a tile comparison: a link count shared by all members of a bundle, a
# spanning forest link, or a pair of bundles whose members need pairwise verification.
_COUNT, _LINK, _UNDECIDED = range(3)
_MATCHES_SCHEMA = "kind long, bundle long, value long"
_VERIFIED_SCHEMA = (
    "left long, right long, left_links array<long>, right_links array<long>"
)


def embedding_groups(
    embeddings: DataFrame,
    min_cosine: float = MIN_COSINE,
    recall: float = RECALL,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Cluster near-duplicates, returning `vec_id`, `n_links`, `component_id` and `kept` per row.

    Two vectors are linked if their cosine similarity is at least `min_cosine` and one probes the
    other's bucket. Pairs at the threshold are found with probability `recall`, and closer pairs with
    higher probability. `component_id` is the smallest id in the connected component, and that row
    is marked `kept`. Buckets with more than `tile_rows` rows are split into tiles across tasks.
    Tasks emit only counts, spanning forests and borderline pairs that need exact verification.

    A row has no links if its id or vector is null, or if the vector is empty, zero or has a null or
    non-finite element. Shorter vectors are zero-padded. Duplicate rows are treated as separate
    vectors linked to each other. Other columns are ignored, and empty input produces an empty
    result.
    """
    if not (0 < min_cosine < 1 and 0 < recall < 1):
        raise ValueError("min_cosine and recall must lie between 0 and 1.")
    rows = embeddings.select(F.col("vec_id").cast("long"), "embedding")
    # Upcast float32 embeddings inside the tasks instead of here to halve the shuffle size.
    if dict(rows.dtypes)["embedding"] != "array<float>":
        rows = rows.withColumn("embedding", F.col("embedding").cast("array<double>"))
    valid_rows = rows.filter(_is_valid_embedding())
    invalid_rows = rows.filter(~_is_valid_embedding())
    n_vectors, dimensions = valid_rows.agg(
        F.count("*"), F.max(F.size("embedding"))
    ).first()

    result = invalid_rows.selectExpr(
        "vec_id", "0L AS n_links", "vec_id AS component_id"
    )
    if n_vectors:
        angle = math.acos(min_cosine)
        hashing = CrossPolytopeHash.tuned(dimensions, n_vectors, angle, recall)
        bundles = bundle_vectors(valid_rows, dimensions, hashing, max_angle=angle / 4)
        compare = partial(_compare_tiles, hashing=hashing, max_angle=angle)
        matches = map_groups_in_batches(
            _assign_tiles(bundles, tile_rows), _TILE_KEY, compare, _MATCHES_SCHEMA
        )
        matches = materialize(matches, "findings")
        verified = materialize(
            _verify_candidate_pairs(matches, bundles, dimensions, min_cosine),
            "verified",
        )
        result = _count_links_per_vector(bundles, matches, verified).unionByName(result)
    return result.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def _is_valid_embedding() -> Column:
    is_finite = F.forall("embedding", lambda x: F.abs(x) < math.inf)
    is_valid = (
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda x: x != 0)
    )
    return F.coalesce(is_valid, F.lit(False))


def _assign_tiles(bundles: DataFrame, tile_rows: int) -> DataFrame:
    """Replicate each bundle to the buckets it probes and assign it to tiles.

    A bundle is a query (`is_visitor`) in every probed bucket and is indexed (`is_resident`) only in
    its home bucket in each table. In skewed buckets, both sides are split into slices, and each
    pair of slices forms a tile. Rows omit the bundle's other probes, which would make the shuffle
    size quadratic in the number of tables.
    """
    probes = bundles.select(
        "bundle",
        "centre",
        "radius",
        F.size("ids").alias("n_members"),
        F.posexplode("probes").alias("probe", "bucket"),
    ).withColumn("table", F.expr(f"probe DIV {N_PROBES}"))
    slice_counts = probes.groupBy("table", "bucket").agg(
        F.ceil(F.count("*") / tile_rows).alias("slices")
    )
    skewed_buckets = materialize(slice_counts.filter("slices > 1"), "crowded-buckets")

    n_slices = F.coalesce("slices", F.lit(1))
    slice_id = F.pmod(F.xxhash64("bundle"), n_slices)
    all_slices = F.sequence(F.lit(0), n_slices - 1)
    is_home_bucket = F.col("probe") % N_PROBES == 0
    query_tiles = F.transform(all_slices, lambda other: F.array(slice_id, other))
    indexed_tiles = F.transform(all_slices, lambda other: F.array(other, slice_id))
    tile = F.explode(
        F.when(is_home_bucket, F.array_union(query_tiles, indexed_tiles)).otherwise(
            query_tiles
        )
    )
    tiled = probes.join(skewed_buckets, ["table", "bucket"], "left").withColumn(
        "tile", tile
    )
    tile_columns = {
        "visitor_slice": F.col("tile")[0],
        "resident_slice": F.col("tile")[1],
        "is_visitor": F.col("tile")[0] == slice_id,
        "is_resident": is_home_bucket & (F.col("tile")[1] == slice_id),
    }
    return tiled.withColumns(tile_columns).drop("tile", "probe", "slices")


def _candidates(
    rows: pa.Table, quantized_centres: np.ndarray, starts: np.ndarray, max_angle: float
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield query rows, indexed rows and centre cosines for bundle pairs whose members may link."""
    cosine_threshold = np.cos(
        max_angle + 2 * rows["radius"].to_numpy().max() + _ANGLE_TOLERANCE
    )
    ends = np.append(starts[1:], len(rows))
    is_query = rows["is_visitor"].to_numpy()
    is_indexed = rows["is_resident"].to_numpy()
    can_pair = (ends - starts > 1) & np.logical_or.reduceat(is_indexed, starts)

    buffer, n_buffered = [], 0
    for start, end in zip(starts[can_pair].tolist(), ends[can_pair].tolist()):
        centres = l2_normalize(quantized_centres[start:end].astype(float))
        query_rows = np.flatnonzero(is_query[start:end])
        indexed_rows = np.flatnonzero(is_indexed[start:end])
        batch_size = 1 + _PAIRS_PER_BATCH // len(indexed_rows)
        for offset in range(0, len(query_rows), batch_size):
            query_batch = query_rows[offset : offset + batch_size]
            cosines = centres[query_batch] @ centres[indexed_rows].T
            i, j = (cosines >= cosine_threshold).nonzero()
            buffer.append(
                (start + query_batch[i], start + indexed_rows[j], cosines[i, j])
            )
            n_buffered += len(i)
            if n_buffered >= _PAIRS_PER_BATCH:
                yield tuple(map(np.concatenate, zip(*buffer)))
                buffer, n_buffered = [], 0
    if buffer:
        yield tuple(map(np.concatenate, zip(*buffer)))


def _build_match_batch(
    kind: int, bundle_ids: np.ndarray, values: np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch(
        {"kind": np.full(len(values), kind), "bundle": bundle_ids, "value": values}
    )


def _compute_pair_probes(
    quantized_centres: np.ndarray,
    a: np.ndarray,
    b: np.ndarray,
    hashing: CrossPolytopeHash,
) -> np.ndarray:
    """Recompute the probes for both sides of each pair, hashing only the referenced centres."""
    unique_rows, inverse = np.unique(np.append(a, b), return_inverse=True)
    return hashing.probes(quantized_centres[unique_rows])[inverse.reshape(2, -1)]


def _compare_tiles(
    rows: pa.Table, starts: np.ndarray, hashing: CrossPolytopeHash, max_angle: float
) -> Iterator[pa.RecordBatch]:
    """Evaluate each pair once: in the first table where it collides, and in one direction only."""
    bundle, table, radius, n_members = (
        rows[name].to_numpy() for name in ("bundle", "table", "radius", "n_members")
    )
    quantized_centres = np.frombuffer(
        b"".join(rows["centre"].to_pylist()), np.int8
    ).reshape(len(rows), -1)
    components = DisjointSets(len(rows))
    n_links = np.zeros(len(rows), np.int64)
    for a, b, cosines in _candidates(rows, quantized_centres, starts, max_angle):
        a, b, cosines = a[a != b], b[a != b], cosines[a != b]
        if not len(a):
            continue
        a_probes, b_probes = _compute_pair_probes(quantized_centres, a, b, hashing)
        a_hits_b = probes_home_bucket(a_probes, b_probes)
        b_hits_a = probes_home_bucket(b_probes, a_probes)
        is_reverse_duplicate = b_hits_a[np.arange(len(a)), table[a]] & (
            bundle[a] > bundle[b]
        )
        is_first = (
            (a_hits_b | b_hits_a).argmax(axis=1) == table[a]
        ) & ~is_reverse_duplicate
        a = a[is_first]
        b = b[is_first]
        angles = safe_arccos(cosines[is_first])

        error_bound = radius[a] + radius[b] + _ANGLE_TOLERANCE
        is_linked = angles + error_bound <= max_angle
        is_undecided = ~is_linked & (angles - error_bound <= max_angle)
        yield _build_match_batch(
            _UNDECIDED, bundle[a[is_undecided]], bundle[b[is_undecided]]
        )
        a, b = a[is_linked], b[is_linked]
        np.add.at(n_links, np.append(a, b), n_members[np.append(b, a)].astype(np.int64))
        components.merge(a, b)
    members, roots = components.spanning_links()
    yield _build_match_batch(_LINK, bundle[members], bundle[roots])
    yield _build_match_batch(_COUNT, bundle[n_links > 0], n_links[n_links > 0])


def _select_pairs(matches: DataFrame, kind: int) -> DataFrame:
    return matches.filter(F.col("kind") == kind).selectExpr(
        "bundle AS left", "value AS right"
    )


def _verify_candidate_pairs(
    matches: DataFrame, bundles: DataFrame, dimensions: int, min_cosine: float
) -> DataFrame:
    """Verify undecided bundle pairs and return the linked ones with per-member link counts."""

    def compare_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = {"left_links": [], "right_links": []}
            for pair in zip(batch["left_members"], batch["right_members"]):
                left, right = (
                    np.frombuffer(side.as_py()).reshape(-1, dimensions) for side in pair
                )
                norms = np.outer(
                    np.linalg.norm(left, axis=1), np.linalg.norm(right, axis=1)
                )
                is_linked = left @ right.T / norms >= min_cosine
                counts["left_links"].append(is_linked.sum(axis=1))
                counts["right_links"].append(is_linked.sum(axis=0))
            yield pa.record_batch(
                {"left": batch["left"], "right": batch["right"], **counts}
            )

    pairs = _select_pairs(matches, _UNDECIDED)
    for side in ("left", "right"):
        members = bundles.selectExpr(f"bundle AS {side}", f"members AS {side}_members")
        pairs = pairs.join(members, side)
    return pairs.mapInArrow(compare_members, _VERIFIED_SCHEMA).filter(
        F.array_max("left_links") > 0
    )


def _count_links_per_vector(
    bundles: DataFrame, matches: DataFrame, verified: DataFrame
) -> DataFrame:
    """Sum each vector's intra-bundle, bundle-level and individually verified links."""
    links = _select_pairs(matches, _LINK).union(verified.select("left", "right"))
    nodes = bundles.select("bundle", "ids", F.array_min("ids").alias("first_id"))
    nodes_with_roots = with_component_roots(nodes, "bundle", links)
    components = with_group_minimum(
        nodes_with_roots, "root", "first_id", "component_id"
    )

    counts = matches.filter(F.col("kind") == _COUNT)
    bundle_counts = counts.groupBy("bundle").agg(F.sum("value").alias("shared"))
    unpivoted = verified.selectExpr(
        "stack(2, left, left_links, right, right_links) AS (bundle, links)"
    )
    pair_counts = unpivoted.select(
        "bundle", F.posexplode("links").alias("member", "own")
    )
    member_counts = (
        pair_counts.filter("own > 0")
        .groupBy("bundle", "member")
        .agg(F.sum("own").alias("own"))
    )

    members = components.join(bundle_counts, "bundle", "left").select(
        "bundle",
        "component_id",
        (F.size("ids") - 1 + F.zeroifnull("shared")).alias("shared"),
        F.posexplode("ids").alias("member", "vec_id"),
    )
    n_links = (F.col("shared") + F.zeroifnull("own")).alias("n_links")
    return members.join(member_counts, ["bundle", "member"], "left").select(
        "vec_id", n_links, "component_id"
    )
