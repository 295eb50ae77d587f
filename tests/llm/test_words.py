"""Tests for array-based word splitting and hashing."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.llm.words import WordSpans

PIECES = [b"a", b"b", b"\x00", b"abcdefg", "é".encode(), b" ", b"\n", b"\x0b", b"\x1c"]


@settings(max_examples=300)
@given(
    st.lists(st.lists(st.sampled_from(PIECES), max_size=30).map(b"".join), min_size=1)
)
def test_spans_match_split_and_hashes_are_equal_iff_words_are_equal(texts):
    expected = [word for text in texts for word in text.split()]

    words = WordSpans(texts)

    assert words.counts.tolist() == [len(text.split()) for text in texts]
    assert [
        words.data[pos : pos + n] for pos, n in zip(words.starts, words.lengths)
    ] == expected
    hashes = words.hashes().tolist()
    assert len(set(hashes)) == len(set(expected)) == len(set(zip(hashes, expected)))
