"""Tests that tree growth uses bounded memory on large inputs and is independent of batching."""

from __future__ import annotations

import numpy as np
import pytest

from shelfcast.models import tree
from tests.support.memory import measure_peak_bytes


def generate_noisy_rows(n_rows, n_values=256):
    rng = np.random.default_rng(n_rows)
    bins = rng.integers(n_values, size=(n_rows, 12), dtype=np.uint8)
    return bins, bins[:, 0] + rng.normal(size=n_rows)


def test_shallow_tree_peak_memory_is_under_100_bytes_per_row():
    bins, targets = generate_noisy_rows(300_000)
    assert measure_peak_bytes(
        tree.grow_tree, bins, targets, np.arange(10), 6, 5
    ) < 100 * len(bins)


@pytest.mark.parametrize("n_values", [2, 256])
def test_tree_is_independent_of_batch_sizes(monkeypatch, n_values):
    args = *generate_noisy_rows(3000, n_values), np.arange(12), 3000, 1
    monkeypatch.setattr(tree, "_MOST_UNSORTED_NODES", 3000)
    unbatched_tree = tree.grow_tree(*args)
    for name, size in {
        "BLOCK_ROWS": 70,
        "_MOST_UNSORTED_NODES": 2,
        "_RUN_ROWS": 50,
    }.items():
        monkeypatch.setattr(tree, name, size)

    assert tree.grow_tree(*args).to_record() == unbatched_tree.to_record()


def test_node_splits_even_when_residuals_sum_to_zero_in_every_bin():
    bins = np.array([[0, 0], [0, 1], [1, 0], [1, 1]], np.uint8)
    targets = np.array([0.0, 1, 1, 0])
    assert list(
        tree.grow_tree(bins, targets, np.arange(2), 2, 1).predict(bins)
    ) == list(targets)


def test_fully_grown_tree_fits_exactly_using_under_200_bytes_per_row():
    bins, targets = generate_noisy_rows(200_000, n_values=16)

    def grow_and_check():
        fitted_tree = tree.grow_tree(bins, targets, np.arange(12), len(bins), 1)
        assert np.array_equal(fitted_tree.predict(bins), targets)

    assert measure_peak_bytes(grow_and_check) < 200 * len(bins)


def test_node_batches_keep_sort_keys_within_32_bits():
    node_sizes = np.array([1] * 5000 + [9000] + [30] * 1000)

    batches = [node_sizes[nodes] for nodes, _ in tree._iter_node_batches(node_sizes)]

    assert np.array_equal(np.concatenate(batches), node_sizes)
    for batch in batches:
        assert (len(batch) + 1) * 12 * tree.N_BINS << int(
            batch.sum() - 1
        ).bit_length() <= 2**32


@pytest.mark.parametrize(
    ("n_rows", "n_nodes"), [(1, 1), (4096, 348), (4096, 349), (9000, 2000)]
)
def test_sparse_and_dense_histograms_match_exactly(n_rows, n_nodes):
    bins, residuals = generate_noisy_rows(n_rows, n_values=4)
    args = 85 * bins.T, np.arange(n_rows) % (n_nodes + 1), residuals, n_nodes

    histograms = tree._build_sparse_histogram(*args), tree._build_dense_histogram(*args)

    assert all(map(np.array_equal, *histograms))
