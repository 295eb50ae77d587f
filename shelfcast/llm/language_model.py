"""Score documents by their likelihood under a language model trained on the corpus."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import repeat

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.context_tree import BOUNDARY, MAX_DEPTH, code_lengths, extract_ngrams
from shelfcast.llm.corpus_counts import (
    MAX_BROADCAST_KEYS,
    LookupTable,
    count_keys,
    with_key_sums,
)
from shelfcast.llm.texts import unique_column_name
from shelfcast.llm.words import WordSpans
from shelfcast.sources.scratch import materialize

CONTEXT_BYTES = 5
WORD_SMOOTHING = 0.1


def _extract_byte_ngrams(
    texts: Sequence[bytes], depth: int
) -> Iterator[tuple[int, np.ndarray]]:
    for index, text in enumerate(texts):
        yield from zip(
            repeat(index), extract_ngrams(b" ".join(text.lower().split()), depth)
        )


def _hash_tokens(texts: Sequence[bytes]) -> Iterator[tuple[int, np.ndarray]]:
    """Return each text's index with the 64-bit hashes of its words and end-of-text marker."""
    words = WordSpans([text.lower() + b" " + BOUNDARY for text in texts])
    return enumerate(
        np.split(words.hashes().view(np.int64), np.cumsum(words.counts)[:-1])
    )


def score_documents(
    documents: DataFrame,
    learn_from: Column,
    depth: int = CONTEXT_BYTES,
    max_broadcast_keys: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Train on the rows where `learn_from` is true, then score every row.

    Each text is split on ASCII whitespace, with A-Z lowercased and an end-of-text marker appended.
    The model applies context-tree weighting to the bytes of the space-joined words, using contexts
    of up to `depth` bytes. Adds `score`, the log10 probability of the text, and `bits_per_byte`,
    its code length per byte, counting the end marker as one byte.

    A smoothed word unigram model provides a baseline: `base_score`, `n_tokens`, `n_known`
    (tokens seen in training) and `train_tokens`.

    Null and blank texts contain only the end marker, and long texts are not truncated. Duplicate
    rows each count in training and get the same score; ids are ignored. A null `learn_from` is
    treated as false. With no training data, every byte costs 8 bits. Empty input returns an empty
    result.
    """
    if not 0 <= depth <= MAX_DEPTH:
        raise ValueError(f"depth must be from 0 to {MAX_DEPTH}.")
    ngram_extractor = partial(_extract_byte_ngrams, depth=depth)
    code_lengths_df = code_lengths(
        count_keys(documents, ngram_extractor, learn_from), depth
    )

    vocabulary = materialize(
        count_keys(documents.filter(learn_from), _hash_tokens, learn_from), "words"
    )
    vocab_size, n_train_tokens = vocabulary.selectExpr(
        "count(*)", "coalesce(sum(count), 0)"
    ).first()
    log_counts = vocabulary.select(
        "key", F.log10(F.col("count") + WORD_SMOOTHING).alias("value")
    )

    byte_sums_col = unique_column_name(documents, "by_bytes")
    word_sums_col = unique_column_name(documents, "by_words")
    lookups = {
        byte_sums_col: LookupTable(
            materialize(code_lengths_df, "code-lengths"), ngram_extractor
        ),
        word_sums_col: LookupTable(log_counts, _hash_tokens),
    }
    byte_sums = F.col(byte_sums_col)
    word_sums = F.col(word_sums_col)
    oov_log_sum = (word_sums.n_keys - word_sums.n_found) * math.log10(WORD_SMOOTHING)
    log_normalizer = word_sums.n_keys * math.log10(
        n_train_tokens + WORD_SMOOTHING * (vocab_size + 1)
    )
    scores = {
        "n_tokens": word_sums.n_keys,
        "n_known": word_sums.n_found,
        "train_tokens": F.lit(n_train_tokens).cast("long"),
        "base_score": word_sums.total + oov_log_sum - log_normalizer,
        "score": -byte_sums.total * math.log10(2),
        "bits_per_byte": byte_sums.total / byte_sums.n_keys,
    }
    with_sums = with_key_sums(documents, lookups, max_broadcast_keys)
    return with_sums.withColumns(scores).drop(byte_sums_col, word_sums_col)
