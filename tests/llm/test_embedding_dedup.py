"""Tests for embedding deduplication, with all-pairs cosine similarity as the reference."""

from __future__ import annotations

import math

import numpy as np
import pytest

from shelfcast.llm.cross_polytope import (
    CrossPolytopeHash,
    l2_normalize,
    hadamard_transform,
    probes_home_bucket,
)
from tests.llm.corpora import find_connected_components

RNG = np.random.default_rng(5)
COLUMNS = "vec_id", "n_links", "component_id", "kept"


def make_vectors_at_cosine(vectors, cosines):
    noise = RNG.normal(size=vectors.shape)
    orthogonal = l2_normalize(
        noise - vectors * (noise * vectors).sum(axis=1, keepdims=True)
    )
    return cosines * vectors + np.sqrt(1 - cosines**2) * orthogonal


def make_cluster(size, min_cosine):
    centre = l2_normalize(RNG.normal(size=(1, 48))).repeat(size, axis=0)
    return make_vectors_at_cosine(
        centre, np.cos(RNG.uniform(0, math.acos(min_cosine), (size, 1)))
    )


CLUSTERED_VECTORS = RNG.permutation(
    np.vstack(
        [
            make_cluster(100, 1),
            make_cluster(100, 0.99),
            make_cluster(150, 0.85),
            RNG.normal(size=(50, 48)),
        ]
    )
)
BASE_VECTORS = l2_normalize(RNG.normal(size=(600, 64)))
NEAR_THRESHOLD_VECTORS = make_vectors_at_cosine(
    BASE_VECTORS[:400], 0.900001
), make_vectors_at_cosine(BASE_VECTORS[400:], 0.899999)
PAIRED_VECTORS = np.vstack([BASE_VECTORS, *NEAR_THRESHOLD_VECTORS])
# Using few distinct values produces ties for the nearest axis after rotation.
SPARSE_VECTORS = [
    *RNG.choice([1.0, 3.0], (80, 5)).tolist(),
    [0.0],
    [math.inf],
    [1.0, None],
]
INVALID_VECTORS = [
    None,
    [],
    [0.0, 0.0],
    [1.0, None],
    [1.0, math.nan],
    [math.inf, 1.0],
] * 2
EDGE_CASE_ROWS = [
    *enumerate(INVALID_VECTORS),
    (None, [3.0, 4.0]),
    *[(20, [3.0, 4.0])] * 2,
    (21, [3e300, 4e300, 0.0]),
    (22, [3e-300, 4e-300]),
    (23, [-3.0, -4.0]),
]


def brute_force_dedup(vectors):
    adjacency = l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.9
    roots = find_connected_components(
        range(len(adjacency)), lambda a, b: adjacency[a, b]
    )
    return [
        (k, int(row.sum()) - 1, roots[k], roots[k] == k)
        for k, row in enumerate(adjacency)
    ]


def test_fast_transform_matches_hadamard_matrix():
    expected = [[(-1) ** (i & j).bit_count() for j in range(16)] for i in range(16)]
    assert hadamard_transform(np.eye(16)).tolist() == expected


def test_tuning_for_large_table_uses_finer_buckets_and_preserves_recall():
    hasher = CrossPolytopeHash.tuned(
        64, n_vectors=10**10, angle=math.acos(0.9), recall=0.99
    )
    a = hasher.probes(PAIRED_VECTORS[:400])
    b = hasher.probes(PAIRED_VECTORS[600:1000])

    assert hasher.n_polytopes == 4
    assert (probes_home_bucket(a, b) | probes_home_bucket(b, a)).any(
        axis=1
    ).mean() >= 0.97
