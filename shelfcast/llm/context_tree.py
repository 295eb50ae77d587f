"""Byte-level context-tree weighting, based on Willems, Shtarkov and Tjalkens (1995).

Each byte is modelled as eight binary decisions. Each decision has a context tree, in which a node
at depth d represents the last d bytes and stores a Krichevsky-Trofimov estimate. A node's weighted
probability is the mean of its own estimate and the product of its children's weighted
probabilities, giving a mixture over all prunings of the tree. These depend only on counts, not on
data order, so the tree is built by bottom-up aggregation.

An n-gram packs a context and the following byte into one integer: the most recent context byte is
the most significant, and the predicted byte the least. Sorting n-grams makes subtrees contiguous.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.groups import factorize, map_groups_in_batches, find_group_starts
from shelfcast.sources.scratch import materialize

MAX_DEPTH = 6
# Sentinel byte that never occurs in UTF-8. Pads the initial context and marks the end of a text.
BOUNDARY = b"\xff"
_GRAMS_PER_ARRAY = 1 << 18
# Processing two tree levels per shuffle limits each group to 256 ** 2 n-grams.
_DEPTHS_PER_TIER = 2
_BITS = range(8)
_TIER_COLUMNS = [
    f"{name}_{bit}" for name in ("log_weighted", "own", "deeper") for bit in _BITS
]
_TIER_SCHEMA = "key long, count long, " + ", ".join(
    f"{name} double" for name in _TIER_COLUMNS
)


def extract_ngrams(data: bytes, depth: int) -> Iterator[np.ndarray]:
    """Yield batches of n-grams for each byte and the end marker, with `depth` bytes of context."""
    padded = BOUNDARY * depth + data + BOUNDARY * 8
    windows = np.ndarray(len(data) + 1, "<i8", padded, strides=(1,))
    for start in range(0, len(windows), _GRAMS_PER_ARRAY):
        chunk = windows[start : start + _GRAMS_PER_ARRAY].copy()
        yield (chunk & (256**depth - 1)) << 8 | (chunk >> 8 * depth) & 255


def code_lengths(counts: DataFrame, depth: int) -> DataFrame:
    """Compute the code length in bits (`value`) of the last byte of each n-gram (`key`, `count`).

    N-grams with a count of 0 are scored without affecting any other code length.
    """
    tiers = []
    ngrams = counts.withColumns({f"log_weighted_{bit}": F.lit(0.0) for bit in _BITS})
    for tier_depth in range(depth, -1, -_DEPTHS_PER_TIER):
        n_depths = min(_DEPTHS_PER_TIER, tier_depth + 1)
        compute_weights = partial(
            _compute_subtree_weights, n_depths=n_depths, has_leaves=tier_depth == depth
        )
        subtrees = ngrams.withColumn("subtree", F.shiftright("key", 8 * n_depths))
        weighted_df = map_groups_in_batches(
            subtrees, ["subtree"], compute_weights, _TIER_SCHEMA
        )
        tiers.append(materialize(weighted_df, "context-tier"))
        sums = (F.sum(name).alias(name) for name in ngrams.columns[1:])
        ngrams = tiers[-1].groupBy(_truncate_context("key").alias("key")).agg(*sums)

    mixed_df = tiers.pop()
    while tiers:
        mixed_df = _mix_tiers(tiers.pop(), mixed_df)
    return mixed_df.select(
        "key", (-sum(F.log2(f"own_{bit}") for bit in _BITS)).alias("value")
    )


def _truncate_context(ngram_col: str) -> Column:
    """Drop the oldest context bytes to get the n-gram key in the parent tier."""
    return (
        F.shiftleft(F.shiftright(ngram_col, 8 + 8 * _DEPTHS_PER_TIER), 8)
        + F.col(ngram_col) % 256
    )


def _mix_tiers(deep_df: DataFrame, shallow_df: DataFrame) -> DataFrame:
    """Mix in a deeper tier's estimates, scaled by the shallower tiers' remaining weight."""
    join_condition = _truncate_context("deep.key") == F.col("shallow.key")
    return (
        deep_df.alias("deep")
        .join(shallow_df.alias("shallow"), join_condition)
        .selectExpr(
            "deep.key",
            *(
                f"shallow.own_{b} + shallow.deeper_{b} * deep.own_{b} AS own_{b}"
                for b in _BITS
            ),
            *(f"shallow.deeper_{b} * deep.deeper_{b} AS deeper_{b}" for b in _BITS),
        )
    )


def _log_gamma(values: np.ndarray) -> np.ndarray:
    distinct, codes = factorize(values)
    return np.array([math.lgamma(value) for value in distinct.tolist()])[codes]


def _log_kt_estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Return the Krichevsky-Trofimov log probability of a sequence with the given bit counts."""
    log_gammas = (
        _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1)
    )
    return log_gammas - 2 * math.lgamma(0.5)


def _compute_subtree_weights(
    table: pa.Table, _: np.ndarray, n_depths: int, has_leaves: bool
) -> Iterator[pa.RecordBatch]:
    """Compute weights bottom-up for `n_depths` levels of complete subtrees.

    The probability of each bit of an n-gram is `own + deeper * p`, where p is its probability in
    the tier below. `log_weighted` stores each node's log probability in one of its n-grams and 0
    in the rest, so summing over a parent's n-grams multiplies its children's probabilities.
    """
    ngrams = table["key"].to_numpy()
    counts = table["count"].to_numpy()
    state = np.zeros((3, 8, len(ngrams)))
    state[0], state[2] = [table[f"log_weighted_{bit}"].to_numpy() for bit in _BITS], 1.0
    for n_dropped in range(n_depths):
        truncated = (ngrams >> 8 + 8 * n_dropped) << 8 | ngrams & 255
        order = np.argsort(truncated)
        ngrams = ngrams[order]
        counts = counts[order]
        truncated = truncated[order]
        log_weighted, partial_prob, deeper_weight = state = state.take(order, axis=2)
        for bit in _BITS:
            starts = find_group_starts(truncated >> 8 - bit)
            group_sizes = np.diff(starts, append=len(ngrams))
            is_one = truncated >> 7 - bit & 1
            total = np.add.reduceat(counts, starts)
            ones = np.add.reduceat(counts * is_one, starts)

            log_prob = log_kt = _log_kt_estimate(total - ones, ones)
            kt_weight = np.ones(len(ngrams))
            if n_dropped or not has_leaves:
                log_sum = np.logaddexp(
                    log_kt, np.add.reduceat(log_weighted[bit], starts)
                )
                log_prob = log_sum - math.log(2)
                kt_weight = np.exp(log_kt - log_sum).repeat(group_sizes)

            total = total.repeat(group_sizes)
            ones = ones.repeat(group_sizes)
            bit_prob = (np.where(is_one, ones, total - ones) + 0.5) / (total + 1)
            partial_prob[bit] = (
                kt_weight * bit_prob + (1 - kt_weight) * partial_prob[bit]
            )
            deeper_weight[bit] *= 1 - kt_weight
            log_weighted[bit] = 0.0
            log_weighted[bit, starts] = log_prob
    columns = [ngrams, counts, *state.reshape(-1, len(ngrams))]
    yield pa.record_batch(columns, names=["key", "count", *_TIER_COLUMNS])
