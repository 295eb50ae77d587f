"""Vectorized word splitting and hashing for blocks of texts, without a Python object per word."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import xxhash

_IS_WHITESPACE = bytes(bytes([byte]).isspace() for byte in range(256))
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
# Longer words are rare, so they are hashed individually.
_LONG_WORD_THRESHOLD = 24


def eight_byte_windows(data: bytes) -> np.ndarray:
    """Return a sliding view of the eight bytes at each offset, as little-endian integers."""
    return np.ndarray(len(data), "<u8", data + bytes(8), strides=(1,))


def combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine each ordered pair of 64-bit hashes into a single hash."""
    mixed = first >> 32
    mixed ^= first
    mixed *= _GOLDEN_RATIO
    mixed += second
    return mixed


def _mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer in which every input bit affects all output bits."""
    for shift in (32, 29):
        values ^= values >> shift
        values *= _GOLDEN_RATIO
    values ^= values >> 32
    return values


class WordSpans:
    """Words split on ASCII whitespace: `starts` and `lengths` in `data`, and `counts` per text."""

    def __init__(self, texts: Sequence[bytes]) -> None:
        self.data = b" ".join([b"", *texts, b""])
        is_whitespace = np.frombuffer(self.data.translate(_IS_WHITESPACE), bool)
        boundaries = np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1])
        self.starts = boundaries[::2] + 1
        self.lengths = boundaries[1::2] - boundaries[::2]
        text_ends = np.cumsum([len(text) + 1 for text in texts])
        self.counts = np.diff(np.searchsorted(self.starts, text_ends), prepend=0)

    def hashes(self) -> np.ndarray:
        """Return an unsigned 64-bit hash of each word, processing eight bytes at a time."""
        windows = eight_byte_windows(self.data)

        def read_chunks(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
            return windows[starts] << (8 * np.maximum(8 - lengths, 0)).view(np.uint64)

        seeds = self.lengths.view(np.uint64) * _GOLDEN_RATIO
        hashes = _mix_bits(seeds + read_chunks(self.starts, self.lengths))
        pending = np.flatnonzero(self.lengths > 8)
        for offset in range(8, _LONG_WORD_THRESHOLD, 8):
            remaining = self.lengths[pending] - offset
            hashes[pending] = _mix_bits(
                hashes[pending] + read_chunks(self.starts[pending] + offset, remaining)
            )
            pending = pending[remaining > 8]
        spans = zip(self.starts[pending].tolist(), self.lengths[pending].tolist())
        hashes[pending] = [
            xxhash.xxh3_64_intdigest(self.data[pos : pos + n]) for pos, n in spans
        ]
        return hashes
