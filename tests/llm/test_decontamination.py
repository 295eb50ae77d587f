"""Tests for benchmark decontamination. All benchmark items are synthetic."""

from __future__ import annotations

import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.llm import wu_manber
from tests.llm import corpora
from tests.llm.corpora import generate_text

QUESTION = generate_text(70, 30)
ITEMS = [
    *[(9, QUESTION)] * 2,
    (10, QUESTION + " Why?"),
    (11, "Who wrote it?"),
    (12, "one"),
    (13, "?!"),
    (14, None),
    (15, "Who wrote it first?"),
    (16, "who wrote it"),
    (None, generate_text(71, 13)),
]
ROWS = [
    *corpora.make_edge_case_documents(),
    (
        1,
        f"{generate_text(1, 50)} {QUESTION.replace(' ', '_').replace('a', 'A')} {generate_text(2, 50)}",
    ),
    (2, " ".join(QUESTION.split()[:12])),
    (3, " ".join(QUESTION.split()[12:])),
    (4, "WHO, wrote (it) " + "filler " * 57),
    (5, "who wrote it " + "filler " * 58),
    (6, "someone who wrote items"),
    (7, generate_text(71, 13)),
]
COLUMNS = "doc_id", "n_words", "hit_words", "n_hit", "item_ids", "contaminated"


def split_words(text):
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def compute_expected_contamination(doc_id, text):
    words = split_words(text)
    hits = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, split_words(text)) for item_id, text in ITEMS
    ):
        n = min(13, len(item_words))
        ngrams = {
            item_words[k : k + n] for k in range(len(item_words) - n + 1) if item_words
        }
        for start in range(len(words)):
            if words[start : start + n] in ngrams:
                hits.update(range(start, start + n))
                matched_ids.add(item_id)
    item_ids = sorted(map(str, matched_ids - {None}))
    return (
        doc_id,
        len(words),
        sorted(hits),
        len(hits),
        item_ids,
        0 < 20 * len(hits) >= len(words),
    )


@settings(max_examples=200)
@given(st.randoms(use_true_random=True), st.integers(0, 1500))
def test_wu_manber_matches_brute_force_search(rng, size):
    text = bytes(rng.choices(b"ab\x00", [8, 1, 1], k=size))
    starts = rng.choices(range(size + 1), k=8)
    patterns = [
        text[pos : pos + rng.choice([1, 2, 5, 6, 13, 47, 48, 90])] or b"c"
        for pos in starts
    ]
    pattern_bytes = b"".join(patterns)
    offsets = np.cumsum([0, *map(len, patterns)])
    tables = wu_manber.build_tables(pattern_bytes, offsets[:-1], offsets[1:])

    actual = wu_manber.find_occurrences(text, pattern_bytes, tables)

    candidates = (
        (pos, pos + len(pattern), k)
        for pos in range(size)
        for k, pattern in enumerate(patterns)
    )
    expected = [
        (start, end, k)
        for start, end, k in candidates
        if text[start:end] == patterns[k]
    ]
    assert sorted(actual) == sorted(expected)
