"""Surface-level text quality features for any language that separates words with spaces."""

from __future__ import annotations

import string
from collections.abc import Sequence
from itertools import compress

import numpy as np

from shelfcast.llm.groups import find_group_starts
from shelfcast.llm.words import WordSpans, combine_hashes

_SENTENCE_TERMINATORS = ".!?"
_CLAUSE_PUNCTUATION = ",;:"
_BYTE_CLASSES = {
    "upper_case": string.ascii_uppercase.encode(),
    "lower_case": string.ascii_lowercase.encode(),
    "digit": string.digits.encode(),
    "non_ascii": bytes(range(128, 256)),
    "full_stop": b".",
    "exclamation": b"!?",
    "pause": _CLAUSE_PUNCTUATION.encode(),
    "symbol": string.punctuation.encode().translate(
        None, (_SENTENCE_TERMINATORS + _CLAUSE_PUNCTUATION).encode()
    ),
    "white_space": string.whitespace.encode(),
}
_BYTE_CLASS_MASKS = np.array(
    [[b in chars for b in range(256)] for chars in _BYTE_CLASSES.values()], float
)
_IS_LETTER = bytes(b > 127 or chr(b).isalpha() for b in range(256))

FEATURE_NAMES = (
    *(f"{name}_share" for name in _BYTE_CLASSES),
    "n_words",
    "mean_word_length",
    "short_word_share",
    "long_word_share",
    "letter_first_share",
    "letter_last_share",
    "echoed_word_share",
    "top_word_share",
    "repeated_word_share",
    "repeated_triple_share",
    "words_per_line",
    "repeated_line_share",
    "repeated_line_bytes_share",
    "finished_line_share",
)


def _word_counts(words: WordSpans) -> list[np.ndarray]:
    """Return per-text numerators for `mean_word_length` through `repeated_triple_share`."""
    text_starts = np.cumsum(words.counts) - words.counts
    is_letter = np.frombuffer(words.data.translate(_IS_LETTER), bool)
    # Prefix each hash with its text index so that one sort groups equal hashes within each text.
    text_prefixes = (
        np.arange(len(text_starts), dtype=np.uint64).repeat(words.counts) << 44
    )
    hashes = words.hashes()
    trigram_hashes = combine_hashes(
        combine_hashes(np.roll(hashes, 2), np.roll(hashes, 1)), hashes
    )
    incomplete_indices = np.append(text_starts, text_starts[words.counts > 1] + 1)
    trigram_hashes[incomplete_indices] = incomplete_indices.astype(np.uint64) << 20
    word_keys = text_prefixes | hashes >> 20
    sorted_keys = np.sort(word_keys)

    def sum_per_text(values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, text_starts)

    def count_adjacent_duplicates(values: np.ndarray) -> np.ndarray:
        return sum_per_text(np.append(False, values[1:] == values[:-1]))

    run_starts = find_group_starts(sorted_keys)
    return [
        sum_per_text(words.lengths),
        sum_per_text(words.lengths <= 3),
        sum_per_text(words.lengths >= 15),
        sum_per_text(is_letter[words.starts]),
        sum_per_text(is_letter[words.starts + words.lengths - 1]),
        count_adjacent_duplicates(word_keys),
        np.maximum.reduceat(
            np.diff(run_starts, append=len(sorted_keys)),
            np.searchsorted(run_starts, text_starts),
        ),
        count_adjacent_duplicates(sorted_keys),
        count_adjacent_duplicates(np.sort(text_prefixes | trigram_hashes >> 20)),
    ]


def _line_features(text: bytes, n_words: int) -> list[float]:
    lines = list(filter(None, map(bytes.strip, text.splitlines())))
    distinct_lines = set(lines)
    return [
        n_words / len(lines),
        1 - len(distinct_lines) / len(lines),
        1 - sum(map(len, distinct_lines)) / sum(map(len, lines)),
        sum(chr(line[-1]) in _SENTENCE_TERMINATORS for line in lines) / len(lines),
    ]


def extract_text_features(texts: Sequence[bytes]) -> np.ndarray:
    """Return one row of `FEATURE_NAMES` per full text, with all zeros for texts without words."""
    features = np.zeros((len(texts), len(FEATURE_NAMES)))
    has_words = [bool(text) and not text.isspace() for text in texts]
    if texts := list(compress(texts, has_words)):
        byte_arrays = (np.frombuffer(text, np.uint8) for text in texts)
        byte_counts = np.array(
            [np.bincount(data, minlength=256) for data in byte_arrays]
        )
        words = WordSpans([text.lower() for text in texts])
        features[has_words] = np.column_stack(
            [
                byte_counts
                @ _BYTE_CLASS_MASKS.T
                / byte_counts.sum(axis=1, keepdims=True),
                words.counts,
                *(count / words.counts for count in _word_counts(words)),
                list(map(_line_features, texts, words.counts.tolist())),
            ]
        )
    return features
