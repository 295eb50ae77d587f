"""A regression tree on binned features, stored as four parallel arrays."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

N_BINS = 256
TREE_SCHEMA = (
    "features binary, last_left_bins binary, left_children binary, values binary"
)
_ARRAY_TYPES = [np.dtype(code) for code in ("u1", "u1", "<i4", "<f8")]
NODE_BYTES = sum(dtype.itemsize for dtype in _ARRAY_TYPES)
# Tolerance for treating targets as equal, relative to the largest absolute target.
_ROUNDING = 1e-13
# Process rows in blocks so that temporary arrays fit in the CPU cache.
BLOCK_ROWS = 16_384
# Levels with more nodes than this are sorted by node and searched in batches.
_MOST_UNSORTED_NODES = 128
# Batch limits that let a (node, feature, bin, row) key fit in 32 bits.
_RUN_ROWS, _RUN_NODES = 4096, 340
# Minimum average rows per node for a dense histogram to be worthwhile.
_TABLE_ROWS = 192


def iter_block_slices(length: int, size: int) -> Iterator[slice]:
    """Yield consecutive slices of at most `size` elements covering `range(length)`."""
    return (slice(start, start + size) for start in range(0, length, size))


class Tree(NamedTuple):
    """A regression tree with nodes stored in breadth-first order.

    A right child directly follows its left sibling. A leaf points to itself as its left child.
    """

    features: np.ndarray
    last_left_bins: np.ndarray
    left_children: np.ndarray
    values: np.ndarray

    def leaves(self, bins: np.ndarray) -> np.ndarray:
        """Return the leaf index for each row of `bins`."""
        # Pack each node into one integer. Adding a bin above the split threshold carries into
        # the left child index, which selects the right child.
        packed_nodes = self.left_children.astype(np.intp)
        for byte in (N_BINS - 1 - self.last_left_bins, self.features):
            packed_nodes <<= 8
            packed_nodes |= byte
        leaf_ids = np.empty(len(bins), np.intp)
        for block in iter_block_slices(len(bins), BLOCK_ROWS):
            flat_bins = bins[block].ravel()
            block_leaves = leaf_ids[block]
            rows = np.arange(len(block_leaves))
            packed = np.full(len(block_leaves), packed_nodes[0])
            while len(rows):
                row_starts = rows * bins.shape[1]
                # Filtering out finished rows costs as much as descending one level, so do it
                # only every few levels.
                for _ in range(4):
                    row_bins = flat_bins.take(row_starts + (packed & 0xFF), mode="wrap")
                    node_ids = (packed >> 8) + row_bins >> 8
                    packed = packed_nodes.take(node_ids, mode="wrap")
                block_leaves[rows] = node_ids
                active = np.flatnonzero(packed >> 16 != node_ids)
                rows = rows.take(active)
                packed = packed.take(active)
        return leaf_ids

    def predict(self, bins: np.ndarray) -> np.ndarray:
        """Return the leaf value for each row of `bins`."""
        return self.values.take(self.leaves(bins))

    def to_record(self) -> dict[str, bytes]:
        """Serialize the tree to a record matching `TREE_SCHEMA`."""
        buffers = (
            array.astype(dtype).tobytes() for array, dtype in zip(self, _ARRAY_TYPES)
        )
        return dict(zip(self._fields, buffers))

    @classmethod
    def from_record(cls, record: dict[str, bytes]) -> Tree:
        """Deserialize a tree from a record produced by `to_record`."""
        return cls(
            *(
                np.frombuffer(record[name], t)
                for name, t in zip(cls._fields, _ARRAY_TYPES)
            )
        )


def grow_tree(
    bins: np.ndarray,
    targets: np.ndarray,
    features: np.ndarray,
    depth: int,
    min_leaf_rows: int,
) -> Tree:
    """Grow a tree level by level, greedily splitting on `features` to minimize squared error."""
    columns = np.ascontiguousarray(bins.T[features])
    scale = np.abs(targets).max() or 1.0
    node_ids = np.zeros(len(targets), np.intp)
    sizes = np.array([len(targets)])
    level_offset, levels = 0, []
    while True:
        means = np.bincount(node_ids, targets)[: len(sizes)] / sizes
        splits, n_left = np.full(len(sizes), -1), sizes
        if len(levels) < depth:
            errors = means.take(node_ids, mode="clip")
            np.subtract(targets, errors, out=errors)
            errors /= scale
            splits, n_left = _find_best_splits(
                columns, node_ids, errors, sizes, min_leaf_rows
            )

        is_split = splits >= 0
        split_features, last_left_bins = np.divmod(
            np.where(is_split, splits, N_BINS - 1), N_BINS
        )
        left_ids = 2 * (np.cumsum(is_split) - 1)
        children = level_offset + np.where(
            is_split, len(sizes) + left_ids, np.arange(len(sizes))
        )
        level = features[split_features], last_left_bins, children, means
        levels.append(
            [array.astype(dtype) for array, dtype in zip(level, _ARRAY_TYPES)]
        )
        level_offset += len(sizes)

        sizes = np.column_stack([n_left, sizes - n_left])[is_split].ravel()
        if not len(sizes):
            break
        # Assign rows in leaves to a trailing sentinel node until filtering them out is worthwhile.
        left_ids = np.append(np.where(is_split, left_ids, len(sizes)), len(sizes))
        _descend(columns, node_ids, split_features, last_left_bins, left_ids)
        if (
            len(levels) < depth
            and (active := _select_active_rows(node_ids, sizes)) is not None
        ):
            columns = columns.take(active, axis=1, mode="wrap")
            targets = targets.take(active, mode="wrap")
            node_ids = node_ids.take(active, mode="wrap")
    return Tree(*map(np.concatenate, zip(*levels)))


def _descend(
    columns: np.ndarray,
    node_ids: np.ndarray,
    split_features: np.ndarray,
    last_left_bins: np.ndarray,
    left_ids: np.ndarray,
) -> None:
    """Update `node_ids` in place with each row's node on the next level."""
    column_offsets = np.append(split_features, 0) * len(node_ids)
    packed_nodes = left_ids << 8 | np.append(N_BINS - 1 - last_left_bins, 0)
    flat_bins = columns.ravel()
    row_offsets = np.arange(min(len(node_ids), BLOCK_ROWS))
    for block in iter_block_slices(len(node_ids), BLOCK_ROWS):
        block_nodes = node_ids[block]
        indices = column_offsets.take(block_nodes, mode="wrap")
        indices += row_offsets[: len(block_nodes)]
        packed = packed_nodes.take(block_nodes, mode="wrap")
        packed += flat_bins[block.start :].take(indices, mode="wrap")
        np.right_shift(packed, 8, out=block_nodes)


def _select_active_rows(node_ids: np.ndarray, sizes: np.ndarray) -> np.ndarray | None:
    """Return active row indices, preserving order within each node, or None to skip compaction."""
    if len(sizes) > _MOST_UNSORTED_NODES:
        return (
            np.sort(node_ids << 32 | np.arange(len(node_ids)))[: sizes.sum()]
            & 0xFFFFFFFF
        )
    return (
        np.flatnonzero(node_ids < len(sizes))
        if sizes.sum() < 0.8 * len(node_ids)
        else None
    )


def _iter_node_batches(sizes: np.ndarray) -> Iterator[tuple[slice, slice]]:
    """Yield a (node slice, row slice) pair for each batch in a level's split search."""
    if len(sizes) <= _MOST_UNSORTED_NODES:
        yield slice(0, len(sizes)), slice(None)
        return
    row_offsets = np.append(0, sizes.cumsum())
    start = 0
    while start < len(sizes):
        row_limit_end = (
            row_offsets.searchsorted(row_offsets[start] + _RUN_ROWS, "right") - 1
        )
        end = min(max(row_limit_end, start + 1), start + _RUN_NODES)
        yield slice(start, end), slice(row_offsets[start], row_offsets[end])
        start = end


def _find_best_splits(
    columns: np.ndarray,
    node_ids: np.ndarray,
    errors: np.ndarray,
    sizes: np.ndarray,
    min_leaf_rows: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's best split and the row count of its left child.

    A split is encoded as `feature * N_BINS + last_left_bin`, or -1 if the node is not split.
    Residuals sum to 0 within a node, so one cumulative sum covers all nodes and features.
    """
    splits, n_left, is_impure = (
        np.empty(len(sizes), dtype) for dtype in (np.intp, np.intp, bool)
    )
    node_stride, carry = len(columns) * N_BINS, 0.0
    for batch, rows in _iter_node_batches(sizes):
        local_ids = node_ids[rows] - batch.start if batch.start else node_ids[rows]
        n_nodes = len(sizes[batch])
        build_histogram = (
            _build_dense_histogram
            if n_nodes * _TABLE_ROWS <= len(local_ids)
            else _build_sparse_histogram
        )
        bin_ids, cum_counts, sums = build_histogram(
            columns[:, rows], local_ids, errors[rows], n_nodes
        )
        cum_errors = sums.copy()
        cum_errors[0] += carry
        carry = cum_errors.cumsum(out=cum_errors)[-1]

        hist_sizes = sizes[batch].astype(float).repeat(len(columns))
        hist_ids = bin_ids >> 8
        right = hist_sizes.cumsum().take(hist_ids, mode="wrap")
        right -= cum_counts
        left = hist_sizes.take(hist_ids, mode="wrap")
        left -= right
        gains = _compute_split_gains(cum_errors, left, right, min_leaf_rows)

        node_starts = bin_ids.searchsorted(
            np.arange(0, n_nodes * node_stride, node_stride)
        )
        max_gains = np.maximum.reduceat(gains, node_starts).repeat(len(columns))
        (candidates,) = (gains == max_gains.take(hist_ids, mode="wrap")).nonzero()
        best = candidates[candidates.searchsorted(node_starts)]
        midpoints = (bin_ids[best] + bin_ids.take(best + 1, mode="clip")) // 2
        splits[batch], n_left[batch] = (
            np.where(gains[best] >= 0, midpoints % node_stride, -1),
            left[best],
        )
        is_impure[batch] = np.abs(sums[best]) > 2 * _ROUNDING * sizes[batch]

    # Residuals can cancel within a bin, so confirming that a node is pure needs a row-level check.
    if not is_impure[splits >= 0].all():
        is_impure = (
            np.bincount(node_ids, np.abs(errors))[: len(sizes)] > _ROUNDING * sizes
        )
    return np.where(is_impure, splits, -1), n_left


def _compute_split_gains(
    cum_errors: np.ndarray, left: np.ndarray, right: np.ndarray, min_leaf_rows: int
) -> np.ndarray:
    """Return the gain of splitting after each bin, or -inf if a child would have too few rows."""
    gains = np.square(cum_errors, out=cum_errors)
    with np.errstate(divide="ignore", invalid="ignore"):
        gains /= left * right
    upper_bounds = np.minimum(left, right)
    upper_bounds -= min_leaf_rows - 0.5
    upper_bounds *= np.inf
    return np.fmin(gains, upper_bounds, out=gains)


def _build_dense_histogram(
    columns: np.ndarray, node_ids: np.ndarray, errors: np.ndarray, n_nodes: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the flat indices, cumulative row counts and residual sums of all non-empty bins.

    A complex accumulator counts rows in its imaginary part and sums residuals in its real part.
    """
    node_stride = len(columns) * N_BINS
    histogram = np.zeros((n_nodes + 1) * node_stride, np.complex128)
    for block in iter_block_slices(len(node_ids), BLOCK_ROWS):
        weights = errors[block] + 1j
        keys = (node_ids[block] * node_stride).astype("<i8", copy=False)
        low_bytes = keys.view(np.uint8)[::8]
        for feature, column in enumerate(columns):
            low_bytes[:] = column[block]
            np.add.at(histogram[feature * N_BINS :], keys, weights)
    bin_ids = np.flatnonzero(histogram.imag[: n_nodes * node_stride] > 0)
    bin_stats = histogram.take(bin_ids)
    return bin_ids, bin_stats.imag.astype(np.intp).cumsum(), bin_stats.real.copy()


def _build_sparse_histogram(
    columns: np.ndarray, node_ids: np.ndarray, errors: np.ndarray, n_nodes: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort-based equivalent of `_build_dense_histogram` for small nodes with mostly empty bins."""
    node_stride = len(columns) * N_BINS
    row_bits = (len(node_ids) - 1).bit_length()
    dtype = (
        np.uint32 if (n_nodes + 1) * node_stride << row_bits <= 1 << 32 else np.int64
    )
    keys = columns.astype(dtype)
    keys += np.arange(0, node_stride, N_BINS, dtype)[:, None]
    keys <<= row_bits
    keys += (node_ids * node_stride << row_bits | np.arange(len(node_ids))).astype(
        dtype
    )
    keys = keys.ravel()
    keys.sort()
    keys = keys[: keys.searchsorted(dtype(n_nodes * node_stride << row_bits))]
    errors = errors.take(keys & (1 << row_bits) - 1, mode="wrap")
    bin_ids = np.right_shift(keys, row_bits, out=keys)
    is_boundary = np.ones(len(bin_ids) + 1, bool)
    np.not_equal(bin_ids[1:], bin_ids[:-1], out=is_boundary[1:-1])
    (boundaries,), (repeats,) = is_boundary.nonzero(), (~is_boundary).nonzero()
    # Initialize each bin's sum with its first residual, then add the rest in row order.
    sums = errors.take(boundaries[:-1], mode="wrap")
    np.add.at(
        sums,
        repeats - np.arange(1, len(repeats) + 1),
        errors.take(repeats, mode="wrap"),
    )
    return (
        bin_ids.take(boundaries[:-1], mode="wrap").astype(np.intp),
        boundaries[1:],
        sums,
    )
