"""Cross-polytope locality-sensitive hashing (LSH), following Andoni et al. (2015).

Each vector is randomly rotated and hashed to the nearest signed axis. The rotation is approximated
by three rounds of sign flips and fast Hadamard transforms. A bucket key combines several hashes.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np

N_PROBES = 4
# In lower dimensions, there are too few Hadamard rotations to approximate a random rotation.
_MIN_WIDTH = 64
_MEAN_BUCKET_ROWS = 256
_N_TRIAL_PAIRS = 2_000
_CODE_BASE = 0x9E3779B1


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Apply the unnormalized Hadamard transform to columns whose length must be a power of two."""
    width, stride = len(columns), 1
    while stride < width:
        upper, lower = columns.reshape(width // (2 * stride), 2, -1).swapaxes(0, 1)
        columns = np.stack([upper + lower, upper - lower], axis=1).reshape(width, -1)
        stride *= 2
    return columns


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale each row to unit length."""
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@dataclass(frozen=True)
class CrossPolytopeHash:
    """An LSH scheme with `n_tables` independent hash tables, each keyed by `n_polytopes` hashes."""

    width: int
    n_polytopes: int
    n_tables: int
    seed: int = 42

    @classmethod
    def tuned(
        cls, dimensions: int, n_vectors: int, angle: float, recall: float
    ) -> CrossPolytopeHash:
        """Choose `n_polytopes` to keep buckets small and `n_tables` to reach `recall` at `angle`.

        The per-table collision probability is estimated from synthetic pairs, not from the data.
        """
        width = max(_MIN_WIDTH, 1 << (dimensions - 1).bit_length())
        n_buckets = max(1, n_vectors / _MEAN_BUCKET_ROWS)
        trial = cls(
            width, max(2, math.ceil(math.log(n_buckets, 2 * width))), n_tables=1
        )

        base, orthogonal = np.random.default_rng(trial.seed).normal(
            size=(2, _N_TRIAL_PAIRS, width)
        )
        base = l2_normalize(base)
        orthogonal = l2_normalize(
            orthogonal - base * (base * orthogonal).sum(axis=1, keepdims=True)
        )
        a = trial.probes(base)
        b = trial.probes(math.cos(angle) * base + math.sin(angle) * orthogonal)
        n_missed = np.count_nonzero(
            ~(probes_home_bucket(a, b) | probes_home_bucket(b, a))
        )
        miss_rate = (n_missed + 1) / (_N_TRIAL_PAIRS + 2)
        return replace(trial, n_tables=math.ceil(math.log(1 - recall, miss_rate)))

    def probes(self, vectors: np.ndarray) -> np.ndarray:
        """Return `N_PROBES` buckets per vector and table: the home bucket, then the next nearest.

        Ties are broken by lowest axis index, so probes are deterministic across batches and machines.
        """
        columns = np.zeros((self.width, len(vectors)), np.float32)
        columns[: vectors.shape[1]] = vectors.T
        table_probes = [
            self._table_probes(columns, table) for table in range(self.n_tables)
        ]
        return np.stack(table_probes, axis=1).view(np.int32)

    def _nearest_axes(
        self, columns: np.ndarray, *seed_parts: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Rotate once and return the `N_PROBES` nearest signed axes with their gaps to the best score."""
        sign_flips = np.random.default_rng([self.seed, *seed_parts]).choice(
            [-1, 1], (3, self.width, 1)
        )
        for signs in sign_flips.astype(np.float32):
            columns = hadamard_transform(signs * columns)
        rotated = np.ascontiguousarray(columns.T)
        scores = np.abs(rotated)
        axes = np.empty((len(rotated), N_PROBES), np.int64)
        for rank in range(N_PROBES):
            axes[:, rank] = scores.argmax(axis=1)
            scores[np.arange(len(axes)), axes[:, rank]] = -1
        coords = np.take_along_axis(rotated, axes, axis=1)
        return (2 * axes + (coords < 0)).astype(np.uint32), np.abs(
            coords[:, :1]
        ) - np.abs(coords)

    def _table_probes(self, columns: np.ndarray, table: int) -> np.ndarray:
        home_bucket = np.zeros((columns.shape[1], 1), np.uint32)
        deltas, costs = [], []
        for polytope in range(self.n_polytopes):
            axes, score_gaps = self._nearest_axes(columns, table, polytope)
            hash_terms = axes * np.uint32(pow(_CODE_BASE, polytope, 2**32))
            home_bucket += hash_terms[:, :1]
            deltas.append(hash_terms[:, 1:] - hash_terms[:, :1])
            costs.append(score_gaps[:, 1:])
        best_indices = np.argsort(np.hstack(costs), axis=1, kind="stable")[
            :, : N_PROBES - 1
        ]
        return np.hstack(
            [
                home_bucket,
                home_bucket
                + np.take_along_axis(np.hstack(deltas), best_indices, axis=1),
            ]
        )


def probes_home_bucket(
    query_probes: np.ndarray, indexed_probes: np.ndarray
) -> np.ndarray:
    """Check, per pair and table, whether the query probes the indexed vector's home bucket."""
    return (query_probes == indexed_probes[:, :, :1]).any(axis=2)
