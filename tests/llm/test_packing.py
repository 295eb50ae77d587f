"""Tests for tokenizing documents and splitting them into sequences of power-of-two length."""

from __future__ import annotations

import os
import sys
from pathlib import Path

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shelfcast.llm.packing import binary_chunk_lengths, pack_documents
from shelfcast.llm.tokenization import TextEncoder, pack_ids
from tests.llm import corpora
from tests.llm.corpora import create_documents_df, generate_text

ROWS = [
    *corpora.make_edge_case_documents(),
    *((k, generate_text(k, 7 * k)) for k in range(60)),
]
FRAGMENTS = [*"aZé中я1½.,'!_<   \t\n\x1c\x85\xa0\N{EM SPACE}\N{COMBINING TILDE}", "'s"]
PIECES = st.sampled_from([*FRAGMENTS, "<|endoftext|>"]) | st.text(max_size=3)
TEXTS = st.lists(PIECES, max_size=14).map("".join)


def get_tokenizer_path(filename="byte_bpe_50k.json"):
    return str(Path(os.environ["TOKENIZER_DIR"]) / filename)


def encode_text(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoders(request):
    path = get_tokenizer_path(request.param)
    return TextEncoder(Path(path).read_text()), Tokenizer.from_file(path)


@settings(max_examples=500)
@given(st.lists(TEXTS, max_size=3))
@example([" " * 100_000 + "a " + "ab" * 100_000 + " b" + " " * 100_000])
def test_per_word_encoding_matches_full_text_encoding(encoders, texts):
    encoder, tokenizer = encoders
    expected = [pack_ids(encode_text(tokenizer, text)) for text in texts]
    assert encoder.encode([text.encode() for text in texts]) == expected


def test_encoder_matches_tokenizer_across_unicode_scripts():
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x20000),
        *range(0x20000, sys.maxunicode, 97),
    ]
    # Whether the apostrophe starts a token depends on the class of the character before it.
    text = "".join(f" a{chr(code_point)}'s" for code_point in code_points)

    (ids,) = TextEncoder(Path(get_tokenizer_path()).read_text()).encode([text.encode()])

    assert ids == pack_ids(encode_text(Tokenizer.from_file(get_tokenizer_path()), text))


def test_chunk_lengths_are_full_sequences_then_powers_of_two():
    assert binary_chunk_lengths(2 * 2048 + 1029, 2048) == [2048, 2048, 1024, 4, 1]


def test_max_length_must_be_power_of_two(spark):
    with pytest.raises(ValueError, match="power of two"):
        pack_documents(
            create_documents_df(spark, []),
            get_tokenizer_path(),
            end_id=1,
            max_length=1000,
        )
