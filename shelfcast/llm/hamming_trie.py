"""Self-join 64-bit fingerprints within a Hamming distance using pairwise binary trie traversal.

Pairs of nodes at the same depth are traversed together and pruned as soon as the Hamming distance
between their prefixes exceeds the budget. Pairs too large for one task are expanded with Spark
joins; the rest are traversed down to the leaves within tasks.

Two fingerprints within distance k must agree on at least one of k + 1 blocks. Each block gets its
own trie with that block rotated to the front, so the dense top levels only need exact matching.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.components import DisjointSets
from shelfcast.llm.groups import map_groups_in_batches
from shelfcast.sources.scratch import materialize

BITS = 64
MAX_LEAVES_PER_TASK = 500_000
_LEVELS_PER_JOIN = 4
_PAIRS_PER_BATCH = 100_000
_PAIR_KEY = ["turn", "depth", "left", "right"]


def hamming_links(
    fingerprints: DataFrame, max_distance: int, max_leaves: int = MAX_LEAVES_PER_TASK
) -> DataFrame:
    """Return (`left`, `right`) links with the same connectivity as all pairs within `max_distance`.

    Values in `fingerprint` must be unique. Each task reduces its matching pairs to a spanning
    forest, and each node pair assigned to a task has at most `max_leaves` leaves.
    """
    if not 0 <= max_distance < BITS or max_leaves < 2:
        raise ValueError(
            "max_distance must be from 0 to 63, and task_leaves at least 2."
        )
    depth = BITS // (max_distance + 1)
    rotations = [block * depth for block in range(max_distance + 1)]
    leaves = fingerprints.select(
        "fingerprint", F.explode(F.lit(rotations)).alias("turn")
    ).selectExpr(
        "turn",
        f"shiftleft(fingerprint, turn) | shiftrightunsigned(fingerprint, {BITS} - turn) key",
    )
    pair_leaves = _partition_node_pairs(leaves, depth, max_distance, max_leaves)
    link_leaves = partial(_link_leaves, budget=max_distance)
    return map_groups_in_batches(
        pair_leaves, _PAIR_KEY, link_leaves, "left long, right long", order=["key"]
    )


def _with_node_at_depth(leaves: DataFrame, depth: int) -> DataFrame:
    node = F.shiftrightunsigned("key", BITS - depth)
    return leaves.withColumns({"node": node, "depth": F.lit(depth)})


def _explode_pair_nodes(pairs: DataFrame) -> DataFrame:
    return pairs.withColumn(
        "node", F.explode(F.array_distinct(F.array("left", "right")))
    )


def _partition_node_pairs(
    leaves: DataFrame, depth: int, budget: int, max_leaves: int
) -> DataFrame:
    """Return the leaves of each candidate node pair at the first depth where it fits in a task."""
    is_oversized = F.col("count") > max_leaves
    self_pair_columns = {"left": F.col("node"), "right": F.col("node")}
    leaves = _with_node_at_depth(leaves, depth)
    large_nodes = materialize(
        leaves.groupBy("turn", "node").count().filter(is_oversized), "large-nodes"
    )
    large_pairs = large_nodes.withColumns(self_pair_columns)
    pair_leaves = leaves.join(large_nodes, ["turn", "node"], "anti").withColumns(
        self_pair_columns
    )
    pair_leaves = pair_leaves.select(*_PAIR_KEY, "key")
    while not large_pairs.isEmpty():
        levels = min(_LEVELS_PER_JOIN, BITS - depth)
        depth += levels
        remaining_leaves = leaves.join(
            _explode_pair_nodes(large_pairs), ["turn", "node"], "semi"
        )
        leaves = materialize(_with_node_at_depth(remaining_leaves, depth), "leaves")
        pairs = materialize(
            _expand_child_pairs(large_pairs, leaves, levels, budget), "node-pairs"
        )
        small_pair_leaves = leaves.join(
            _explode_pair_nodes(pairs.filter(~is_oversized)), ["turn", "node"]
        )
        pair_leaves = pair_leaves.union(small_pair_leaves.select(*_PAIR_KEY, "key"))
        large_pairs = pairs.filter(is_oversized)
    return pair_leaves


def _expand_child_pairs(
    pairs: DataFrame, leaves: DataFrame, levels: int, budget: int
) -> DataFrame:
    """Return descendant pairs `levels` deeper that are within the budget, with their leaf counts."""
    children = leaves.groupBy("turn", "node").count()
    pairs = pairs.select("turn", "left", "right")
    for side in ("left", "right"):
        side_children = children.select(
            "turn",
            F.shiftrightunsigned("node", levels).alias(side),
            F.struct("node", "count").alias(f"{side}_child"),
        )
        pairs = pairs.join(side_children, ["turn", side])
    left = F.col("left_child.node")
    right = F.col("right_child.node")
    n_leaves = F.col("left_child.count") + F.col("right_child.count") * (
        left != right
    ).cast("int")
    candidates = pairs.filter(
        (left <= right) & (F.bit_count(left.bitwiseXOR(right)) <= budget)
    )
    return candidates.select(
        "turn", left.alias("left"), right.alias("right"), n_leaves.alias("count")
    )


def _link_leaves(
    leaves: pa.Table, starts: np.ndarray, budget: int
) -> Iterator[pa.RecordBatch]:
    """Traverse a batch of node pairs. Within each pair, left leaves precede right leaves."""
    keys, rotation, depth, left, right = (
        leaves[name].to_numpy().astype(np.uint64) for name in ("key", *_PAIR_KEY)
    )
    ends = np.append(starts[1:], len(keys))
    left_ends = starts + np.add.reduceat((keys >> (BITS - depth)) == left, starts)
    distances = np.bitwise_count(left ^ right)[starts]
    pairs = np.array(
        [starts, left_ends, np.where(distances, left_ends, starts), ends, distances]
    )

    components = DisjointSets(len(keys))
    for level in np.unique(depth[starts]):
        for matches in _traverse_trie(
            keys, pairs[:, depth[starts] == level], int(level), budget
        ):
            components.merge(*matches)
    fingerprints = ((keys >> rotation) | (keys << ((BITS - rotation) % BITS))).view(
        np.int64
    )
    members, roots = components.spanning_links()
    yield pa.record_batch({"left": fingerprints[members], "right": fingerprints[roots]})


def _traverse_trie(
    keys: np.ndarray, pairs: np.ndarray, depth: int, budget: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index pairs of keys within Hamming distance `budget`. Nodes are ranges of sorted keys.

    Each column of `pairs` holds the start and end of two nodes and their prefix Hamming distance.
    """
    stack = [(depth, pairs)]
    while stack:
        depth, pairs = stack.pop()
        is_leaf_pair = (pairs[1] - pairs[0] == 1) & (pairs[3] - pairs[2] == 1)
        a = pairs[0, is_leaf_pair]
        b = pairs[2, is_leaf_pair]
        is_match = (a != b) & (np.bitwise_count(keys[a] ^ keys[b]) <= budget)
        yield a[is_match], b[is_match]
        if is_leaf_pair.all():
            continue

        a, a_end, b, b_end, distances = pairs[:, ~is_leaf_pair]
        bit_cumsum = np.append(
            0, np.cumsum((keys >> (BITS - 1 - depth)) & 1, dtype=np.int64)
        )
        a_split = a_end - (bit_cumsum[a_end] - bit_cumsum[a])
        b_split = b_end - (bit_cumsum[b_end] - bit_cumsum[b])
        children = np.hstack(
            [
                [a, a_split, b, b_split, distances],
                [a, a_split, b_split, b_end, distances + 1],
                [a_split, a_end, b, b_split, distances + 1],
                [a_split, a_end, b_split, b_end, distances],
            ]
        )
        a, a_end, b, b_end, distances = children
        children = children[
            :, (a < a_end) & (b < b_end) & (a <= b) & (distances <= budget)
        ]
        for start in range(0, children.shape[1], _PAIRS_PER_BATCH):
            stack.append(
                (depth + 1, children[:, start : start + _PAIRS_PER_BATCH].copy())
            )
