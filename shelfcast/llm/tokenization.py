"""Batch tokenization that encodes each distinct word in a batch only once."""

from __future__ import annotations

import json
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

from shelfcast.llm.groups import find_group_starts

ID_BYTES = 4
_BYTES_PER_CALL = 1 << 14

# UTF-8 lead bytes that cannot start whitespace (non-ASCII whitespace starts with C2, E1, E2 or E3).
# A byte-level tokenizer always starts a new token at a space followed by one of these bytes.
_IS_WORD_START = np.array(
    [0x20 < b < 0x7F or b > 0xC2 and not 0xE1 <= b <= 0xE3 for b in range(256)]
)

# The byte-level pre-tokenization pattern, and the bytes that byte-level vocabularies map to code
# points from U+0100 onwards. Every other byte maps to the code point with the same value.
_BYTE_LEVEL_SPLIT = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
]


def pack_ids(ids: Sequence[int]) -> bytes:
    """Serialize token ids as little-endian unsigned 32-bit integers."""
    return np.asarray(ids, "<u4").tobytes()


def _byte_level_ranks(config: dict) -> dict[bytes, int]:
    """Map tokens to ids for a plain byte-level BPE with ordered merges; otherwise return `{}`."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_plain_bpe = (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and "merges" in model
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
    )
    if not is_plain_bpe:
        return {}
    merged_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    if np.any(np.diff(merged_ids) <= 0):
        return {}
    unicode_to_byte = dict(enumerate(_NON_PRINTABLE_BYTES, 256))
    added_ids = {token["id"] for token in config["added_tokens"]}
    tokens = (
        (token, rank) for token, rank in model["vocab"].items() if rank not in added_ids
    )
    return {
        token.translate(unicode_to_byte).encode("latin-1"): rank
        for token, rank in tokens
    }


def _split_buffer(data: bytes, offsets: np.ndarray) -> pa.Array:
    """Return zero-copy slices of `data` between consecutive offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def _join_slices(slices: pa.Array) -> tuple[memoryview, np.ndarray]:
    """Return the data buffer and offsets of `slices`. This is the inverse of `_split_buffer`."""
    _, offsets, data = slices.buffers()
    return memoryview(data or b""), np.frombuffer(offsets, np.int64, len(slices) + 1)


class TextEncoder:
    """Encodes texts with a `tokenizers` definition, without truncating or adding special tokens.

    Byte-level tokenizers never merge across words, so a block's distinct words are concatenated and
    encoded with rank-based BPE, which is several times faster. The ids are then mapped back to the
    words. Other tokenizers, and texts containing a special token, fall back to regular encoding.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self._added = [token.content.encode() for token in added_tokens]
        self._merger = None
        if ranks := _byte_level_ranks(json.loads(tokenizer_json)):
            self._merger = tiktoken.Encoding(
                "words",
                pat_str=_BYTE_LEVEL_SPLIT,
                mergeable_ranks=ranks,
                special_tokens={},
            )
            self._token_bytes = np.zeros(max(ranks.values()) + 1, np.int64)
            self._token_bytes[list(ranks.values())] = list(map(len, ranks))

    def encode(self, texts: Sequence[bytes]) -> list[bytes]:
        """Return the token ids of each text, serialized with `pack_ids`."""
        encoded_prefixes = []
        suffixes = []
        starts = []
        size = 0
        for text in texts:
            word_starts = self._word_starts(text)
            prefix_end = word_starts[0] if len(word_starts) else len(text)
            encoded_prefixes.append(pack_ids(self._whole(text[:prefix_end])))
            suffixes.append(memoryview(text)[prefix_end:])
            starts.append(word_starts + (size - prefix_end))
            size += len(text) - prefix_end
        if not size:
            return encoded_prefixes

        words = _split_buffer(
            b"".join(suffixes), np.concatenate([*starts, [size]])
        ).dictionary_encode()
        ids, offsets = _join_slices(
            self._word_ids(words.dictionary).take(words.indices)
        )
        ends = offsets[np.cumsum([len(word_starts) for word_starts in starts])].tolist()
        return [
            prefix + ids[start:end]
            for prefix, start, end in zip(encoded_prefixes, [0, *ends], ends)
        ]

    def _word_starts(self, text: bytes) -> np.ndarray:
        use_fast_path = self._merger and not any(token in text for token in self._added)
        data = np.frombuffer(text if use_fast_path else b"", np.uint8)
        spaces = np.flatnonzero(data[:-1] == ord(" "))
        return spaces[_IS_WORD_START.take(data.take(spaces + 1))]

    def _word_ids(self, words: pa.Array) -> pa.Array:
        data, offsets = _join_slices(words)
        splits = [*offsets[find_group_starts(offsets // _BYTES_PER_CALL)], offsets[-1]]
        ids = np.concatenate(
            [self._merged(data[start:end]) for start, end in zip(splits, splits[1:])]
        )
        token_offsets = np.searchsorted(
            self._token_bytes.take(ids).cumsum(), offsets, "right"
        )
        return _split_buffer(pack_ids(ids), ID_BYTES * token_offsets)

    def _merged(self, words: bytes) -> np.ndarray:
        # Rank-based merging is quadratic in word length, so fall back for very long words.
        if len(words) > 2 * _BYTES_PER_CALL:
            return np.array(self._whole(words), np.uint32)
        return np.array(self._merger.encode_ordinary(str(words, "utf-8")), np.uint32)

    def _whole(self, text: bytes) -> list[int]:
        return self._tokenizer.encode(str(text, "utf-8"), add_special_tokens=False).ids
