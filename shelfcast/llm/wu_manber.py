"""Multi-pattern byte string matching, based on Wu and Manber (1994).

The block of bytes at the end of the search window determines how far the window can shift without
missing a match. When the shift is zero, the block's hash selects a bucket of patterns, which are
filtered by prefix and then verified by direct comparison.

Patterns are stored as spans of one string, so overlapping windows of a text need not be copied.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import TypedDict

import numpy as np

from shelfcast.llm.words import eight_byte_windows

_MAX_BLOCK_BYTES = 8
# Patterns are grouped by length, so that one short pattern does not shorten every shift.
_WINDOW_WIDTHS = (1, 3, 6, 12, 24, 48)
# A text is scanned with one cursor per segment of this many bytes, all advancing in lockstep.
_SEGMENT_LENGTH = 512
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class SearchTable(TypedDict):
    """Lookup tables for patterns of at least `width` bytes, built from their last `width` bytes."""

    width: int
    block: int
    shifts: np.ndarray
    # Sorted composite keys: the hash of a pattern's last block, then of its window's first block.
    buckets: np.ndarray
    # One (index, start, end) row per pattern, in the same order as `buckets`.
    patterns: np.ndarray


def _hash_blocks(blocks: np.ndarray, block_size: int, n_slots: int) -> np.ndarray:
    mixed = (blocks & np.uint64(256**block_size - 1)) * _HASH_MULTIPLIER
    return (mixed >> (65 - n_slots.bit_length())).view(np.int64)


def _build_search_table(
    blocks: np.ndarray, patterns: np.ndarray, width: int
) -> SearchTable:
    block_size = min(_MAX_BLOCK_BYTES, width - width // 4)
    n_slots = 1 << min(24, (16 * width * len(patterns)).bit_length() + 4)
    last_block_starts = patterns[:, 2].astype(np.int64) - block_size

    def compute_slots(shift: int) -> np.ndarray:
        return _hash_blocks(blocks[last_block_starts - shift], block_size, n_slots)

    shifts = np.full(n_slots, width - block_size + 1, np.uint8)
    for shift in reversed(range(width - block_size + 1)):
        shifts[compute_slots(shift)] = shift
    buckets = compute_slots(0) * n_slots + compute_slots(width - block_size)
    order = np.argsort(buckets)
    return {
        "width": width,
        "block": block_size,
        "shifts": shifts,
        "buckets": buckets[order],
        "patterns": patterns[order],
    }


def build_tables(
    source: bytes, starts: np.ndarray, ends: np.ndarray
) -> list[SearchTable]:
    """Build shift tables and buckets for patterns `source[start:end]`, which must be non-empty."""
    index_dtype = np.min_scalar_type(max(len(source), len(starts)))
    patterns = np.column_stack([np.arange(len(starts)), starts, ends]).astype(
        index_dtype
    )
    width_indices = np.searchsorted(_WINDOW_WIDTHS, ends - starts, "right") - 1
    blocks = eight_byte_windows(source)
    return [
        _build_search_table(
            blocks, patterns[width_indices == index], _WINDOW_WIDTHS[index]
        )
        for index in np.unique(width_indices)
    ]


def _find_zero_shift_positions(blocks: np.ndarray, table: SearchTable) -> np.ndarray:
    """Scan using the shift table and return the positions of visited blocks with a zero shift."""
    shifts = table["shifts"]
    block_size = table["block"]
    cursors = np.arange(
        table["width"] - block_size, len(blocks) - block_size + 1, _SEGMENT_LENGTH
    )
    limits = np.minimum(cursors + _SEGMENT_LENGTH, len(blocks) - block_size + 1)
    positions = [cursors[:0]]
    while len(cursors):
        steps = shifts[_hash_blocks(blocks[cursors], block_size, len(shifts))]
        positions.append(cursors[steps == 0])
        cursors = cursors + np.maximum(steps, 1)
        is_active = cursors < limits
        cursors = cursors[is_active]
        limits = limits[is_active]
    return np.concatenate(positions)


def _candidates(blocks: np.ndarray, table: SearchTable) -> np.ndarray:
    """Return one row per candidate match: its end offset and its index range in `buckets`."""
    block_size = table["block"]
    n_slots = len(table["shifts"])
    buckets = table["buckets"]
    ends = _find_zero_shift_positions(blocks, table) + block_size
    keys = _hash_blocks(blocks[ends - block_size], block_size, n_slots) * n_slots
    keys += _hash_blocks(blocks[ends - table["width"]], block_size, n_slots)
    # Sort the lookup keys for CPU cache locality when searching a large table.
    order = np.argsort(keys)
    ends, keys = ends[order], keys[order]
    lows = buckets.searchsorted(keys)
    found = buckets.take(lows, mode="clip") == keys
    return np.column_stack(
        [ends[found], lows[found], buckets.searchsorted(keys[found], "right")]
    )


def find_occurrences(
    text: bytes, source: bytes, tables: Sequence[SearchTable]
) -> Iterator[tuple[int, int, int]]:
    """Yield the start, end and pattern index of every occurrence, including overlapping ones."""
    blocks = eight_byte_windows(text)
    for table in tables:
        for end, low, high in _candidates(blocks, table).tolist():
            for index, pattern_start, pattern_end in table["patterns"][
                low:high
            ].tolist():
                if text.endswith(source[pattern_start:pattern_end], 0, end):
                    yield end - (pattern_end - pattern_start), end, index
