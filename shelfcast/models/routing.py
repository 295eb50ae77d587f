"""Bit-parallel traversal of many shallow trees, processing 64 rows per machine word.

Sets of rows are stored as bitsets, so a split is a single AND with the bitset of rows above its
threshold bin. A row's path is encoded as a byte in which bit `k` is set if the row took the right
branch at level `k`.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import chain

import numpy as np

from shelfcast.models.tree import N_BINS, Tree, iter_block_slices

_MAX_DEPTH = 8
_BIT_WEIGHTS = 1 << np.arange(8, dtype=np.uint8)
# Rows per block and total paths per group of trees, sized to fit in the CPU cache.
_BLOCK_ROWS, _PATHS_AT_ONCE = 16_384, 512
# Maximum number of tree levels whose branch bitsets are cached, at one bit per row per level.
_MAX_CACHED_LEVELS = 480


class TreeRouter:
    """Evaluates trees in order, using node-by-node traversal if paths do not fit in one byte."""

    def __init__(self, trees: Sequence[Tree]) -> None:
        self._trees = trees
        self._depth = max((_depth(tree) for tree in trees), default=0)
        self._is_shallow = 0 < self._depth <= _MAX_DEPTH
        if self._is_shallow:
            splits, self._ends = zip(*(_pad_tree(tree, self._depth) for tree in trees))
            self._cuts = np.column_stack(splits)
            self._values = [
                tree.values[path_to_leaf]
                for tree, path_to_leaf in zip(trees, self._ends)
            ]

    def total(self, bins: np.ndarray, offset: float = 0.0) -> np.ndarray:
        """Return `offset` plus the sum of all tree predictions for each row."""
        totals = np.full(len(bins), offset)
        if not self._is_shallow:
            return sum((tree.predict(bins) for tree in self._trees), totals)
        for block in iter_block_slices(len(bins), _BLOCK_ROWS):
            block_totals = totals[block]
            path_groups = (
                _decode_paths(branches, len(block_totals))
                for _, branches in _iter_branch_bitsets(bins[block], self._cuts)
            )
            for values, paths in zip(self._values, chain.from_iterable(path_groups)):
                block_totals += values.take(paths, mode="wrap")
        return totals

    def routes(self, bins: np.ndarray) -> Iterator[tuple[Tree, np.ndarray, np.ndarray]]:
        """Yield each tree with its per-row paths and its path-to-leaf lookup array."""
        if not self._is_shallow:
            yield from (
                (t, t.leaves(bins), np.arange(len(t.values))) for t in self._trees
            )
            return
        n_cached_trees = min(_MAX_CACHED_LEVELS // self._depth, len(self._trees))
        branch_cache = np.empty(
            (self._depth, n_cached_trees, -(-len(bins) // 64)), np.uint64
        )
        for group in iter_block_slices(len(self._trees), n_cached_trees):
            for word_slice in iter_block_slices(
                branch_cache.shape[2], _BLOCK_ROWS // 64
            ):
                block_bins = bins[64 * word_slice.start : 64 * word_slice.stop]
                for tree_slice, branches in _iter_branch_bitsets(
                    block_bins, self._cuts[:, group]
                ):
                    branch_cache[:, tree_slice, word_slice] = branches
            paths = (
                _decode_paths(branches, len(bins))
                for branches in branch_cache.swapaxes(0, 1)
            )
            yield from zip(self._trees[group], paths, self._ends[group])


def _depth(tree: Tree) -> int:
    """Return the depth of the tree, capped at `_MAX_DEPTH + 1`."""
    depth, level_end = 0, 1
    while level_end < len(tree.values) and depth <= _MAX_DEPTH:
        depth = depth + 1
        level_end = tree.left_children[:level_end].max() + 2
    return depth


def _pad_tree(tree: Tree, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Pad a tree to `depth`; return its encoded (feature, bin) splits by level and path leaves."""
    nodes, splits = np.zeros(1, np.intp), []
    for _ in range(depth):
        splits.append(
            tree.features[nodes].astype(np.intp) * N_BINS + tree.last_left_bins[nodes]
        )
        left_children = tree.left_children[nodes]
        nodes = np.concatenate(
            [left_children, left_children + (left_children != nodes)]
        )
    return np.concatenate(splits), nodes


def _pack_bits(mask: np.ndarray) -> np.ndarray:
    return np.packbits(mask, axis=-1).view(np.uint64)


def _build_split_bitsets(
    bins: np.ndarray, splits: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return row bitsets and, for each split, the index of the bitset of rows it sends right."""
    columns = np.zeros((bins.shape[1], -(-len(bins) // 64) * 64), np.uint8)
    columns[:, : len(bins)] = bins.T
    if splits.size <= N_BINS:
        unique_splits, bitset_indices = np.unique(splits, return_inverse=True)
        features, thresholds = np.divmod(unique_splits, N_BINS)
        feature_bins = columns[features]
        mask = np.greater(
            feature_bins,
            thresholds.astype(np.uint8)[:, None],
            out=feature_bins.view(bool),
        )
        return _pack_bits(mask), bitset_indices.reshape(splits.shape)

    # Comparing bit by bit, least significant first, builds the bitsets for all thresholds at once.
    # No row exceeds a feature's maximum bin, so bitsets for higher thresholds are skipped.
    max_bins = columns.max(axis=1)
    bitsets = np.empty((len(columns), N_BINS, columns.shape[1] // 64), np.uint64)
    bitsets[:, 0] = 0
    for column, feature_bitsets, max_bin in zip(columns, bitsets, max_bins):
        bit_weights = _BIT_WEIGHTS[_BIT_WEIGHTS <= max_bin]
        for weight, has_bit in zip(
            bit_weights.tolist(), _pack_bits(column & bit_weights[:, None])
        ):
            np.bitwise_and(
                feature_bitsets[:weight],
                has_bit,
                out=feature_bitsets[weight : 2 * weight],
            )
            feature_bitsets[:weight] |= has_bit
    max_indices = N_BINS * np.arange(len(columns)) + max_bins
    return bitsets.reshape(-1, bitsets.shape[2]), np.minimum(
        splits, max_indices.take(splits >> 8)
    )


def _iter_branch_bitsets(
    bins: np.ndarray, splits: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield slices of trees (columns of `splits`) with right-branch bitsets by level and tree."""
    bitsets, bitset_indices = _build_split_bitsets(bins, splits)
    depth = len(splits).bit_length()
    n_trees = splits.shape[1]
    for group in iter_block_slices(n_trees, _PATHS_AT_ONCE >> depth):
        group_indices = bitset_indices[:, group]
        path_bitsets = np.empty(
            (1 << depth, group_indices.shape[1], bitsets.shape[1]), np.uint64
        )
        path_bitsets[0] = ~np.uint64(0)
        branches = np.empty_like(path_bitsets[:depth])
        for level, level_branches in enumerate(branches):
            width = 1 << level
            left = path_bitsets[:width]
            right = path_bitsets[width : 2 * width]
            bitsets.take(
                group_indices[width - 1 : 2 * width - 1], axis=0, out=right, mode="wrap"
            )
            right &= left
            if level + 1 < depth:
                left ^= right
            np.bitwise_or.reduce(right, out=level_branches)
        yield slice(group.start, min(group.stop, n_trees)), branches


def _decode_paths(branches: np.ndarray, n_rows: int) -> np.ndarray:
    """Decode per-level right-branch bitsets into one path byte per row."""
    levels = (
        np.unpackbits(level_branches.view(np.uint8), axis=-1)
        for level_branches in branches[::-1]
    )
    paths = next(levels)
    for went_right in levels:
        paths += paths
        paths |= went_right
    return paths[..., :n_rows]
