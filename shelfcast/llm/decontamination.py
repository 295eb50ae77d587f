"""Detect benchmark contamination in training documents by n-gram overlap."""

from __future__ import annotations

import math
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Sequence
from functools import reduce
from itertools import accumulate
from typing import TypedDict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.groups import factorize, find_group_starts
from shelfcast.llm.texts import (
    evaluate_once,
    map_text_blocks,
    unique_column_name,
    text_bytes,
    with_struct_fields,
)
from shelfcast.llm.wu_manber import SearchTable, build_tables, find_occurrences
from shelfcast.sources.scratch import materialize

WINDOW_WORDS = 13
MIN_HIT_PERCENT = 5
PART_BYTES = 16 << 20

# Lowercases A-Z and replaces non-alphanumeric ASCII characters with spaces.
_NORMALIZATION_TABLE = bytes(
    b if b > 127 or chr(b).isalnum() else ord(" ") for b in range(256)
).lower()
_MATCHES_SCHEMA = "n_words long, hit_words array<int>, item_ids array<string>"


class _BenchmarkIndex(TypedDict):
    """Distinct word windows of benchmark items, indexed as patterns in the concatenated `source`."""

    source: bytes
    tables: list[SearchTable]
    item_ids: list[str | None]
    # `owners[bounds[k] : bounds[k + 1]]` holds the indices of the items containing pattern k.
    owners: np.ndarray
    bounds: np.ndarray


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_size: int = WINDOW_WORDS,
    min_hit_percent: int = MIN_HIT_PERCENT,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Flag document words covered by an n-gram of `window_size` words from a benchmark item.

    `benchmark` must have `item_id` and `text` columns. Items shorter than the window are matched in
    full. Words are sequences of letters, digits and non-ASCII characters, with A-Z lowercased. Adds
    `n_words`, `hit_words` (zero-based positions), `n_hit`, `item_ids` (sorted strings) and
    `contaminated`, which is true if there are hits covering at least `min_hit_percent` of the words.

    Each row is evaluated independently on its full text, regardless of its id or any duplicates.
    Null and blank texts have no words. Items with a null id produce hits but are omitted from
    `item_ids`, and duplicate items are listed once. An empty benchmark flags nothing, and empty
    `documents` produce an empty result.

    If the benchmark has at most `part_bytes` of text, the documents are scanned once without a
    shuffle. The index needs about eight times the text size in memory. Larger benchmarks are split
    into parts of `part_bytes` that are matched separately.
    """
    if window_size < 1:
        raise ValueError("A window needs at least one word.")
    items = benchmark.select(
        F.col("item_id").cast("string"), text_bytes().alias("text")
    ).distinct()
    n_bytes = items.agg(F.sum(F.length("text") + 16)).first()[0] or 1
    n_parts = math.ceil(n_bytes / part_bytes)
    part_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_parts))
    match_exprs = (
        _search_benchmark_part(items.filter(part_id == i), window_size)
        for i in range(n_parts)
    )

    annotated = with_struct_fields(documents, next(match_exprs))
    if n_parts > 1:
        annotated = _merge_remaining_hits(
            annotated, [_materialize_hits(documents, expr) for expr in match_exprs]
        )
    n_hit = F.size("hit_words").cast("long")
    is_contaminated = (n_hit > 0) & (100 * n_hit >= min_hit_percent * F.col("n_words"))
    return annotated.withColumns({"n_hit": n_hit, "contaminated": is_contaminated})


def _join_and_pad(words: Sequence[bytes]) -> bytes:
    """Join words with spaces and pad both ends so that only whole words match."""
    return b" " + b" ".join(words) + b" "


def _search_benchmark_part(items: DataFrame, window_size: int) -> Column:
    """Return each text's matches against one benchmark part as a `_MATCHES_SCHEMA` struct."""
    index = items.sparkSession.sparkContext.broadcast(
        _build_index(items.collect(), window_size)
    )
    return evaluate_once(
        map_text_blocks(
            lambda texts: _find_matches(texts, index.value), _MATCHES_SCHEMA
        )
    )


def _build_index(
    items: Sequence[tuple[str | None, bytes]], window_size: int
) -> _BenchmarkIndex:
    """Index (id, text) rows. Each window is located by the space before its first word."""
    padded_texts = [
        _join_and_pad(bytes(text).translate(_NORMALIZATION_TABLE).split())
        for _, text in items
    ]
    source = b"".join(padded_texts)
    space_offsets = np.flatnonzero(np.frombuffer(source, np.uint8) == ord(" "))
    n_spaces = np.array([item.count(b" ") for item in padded_texts], np.int64)
    has_words = np.array([not item.isspace() for item in padded_texts], bool)

    item_indices = np.arange(len(items), dtype=np.int32).repeat(n_spaces)
    lengths = np.minimum(n_spaces - 1, window_size)[item_indices]
    in_bounds = (
        np.arange(len(space_offsets)) + lengths < n_spaces.cumsum()[item_indices]
    )
    starts = np.flatnonzero(in_bounds & has_words[item_indices])

    window_ids = _assign_window_ids(source, starts, lengths[starts])
    order = np.argsort(window_ids)
    starts = starts[order]
    bounds = find_group_starts(window_ids[order])
    distinct = starts[bounds]
    return {
        "source": source,
        "tables": build_tables(
            source,
            space_offsets[distinct],
            space_offsets[distinct + lengths[distinct]] + 1,
        ),
        "item_ids": [item_id for item_id, _ in items],
        "owners": item_indices[starts],
        "bounds": np.append(bounds, len(starts)).astype(np.int32),
    }


def _assign_window_ids(
    source: bytes, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Assign a collision-free id to each distinct window by factorizing one word at a time."""
    words = pc.split_pattern(pa.array([source], pa.binary()), b" ").flatten()[1:]
    codes = words.dictionary_encode().indices.to_numpy() + 1
    window_ids = np.zeros(len(starts), np.int32)
    for offset in range(lengths.max(initial=0)):
        next_codes = codes.take(starts + offset, mode="clip") * (offset < lengths)
        _, window_ids = factorize(window_ids.astype(np.int64) << 32 | next_codes)
    return window_ids


def _find_matches(
    texts: Sequence[bytes], index: _BenchmarkIndex
) -> list[tuple[int, list[int], list[str]]]:
    """Search a block of texts at once, delimited by double spaces so no match can span two texts."""
    padded_texts, results = [], []
    for text in texts:
        words = text.translate(_NORMALIZATION_TABLE).split()
        padded_texts.append(_join_and_pad(words))
        results.append((len(words), [], []))
    block = b"".join(padded_texts)
    offsets = [0, *accumulate(map(len, padded_texts))]

    matches_by_row = defaultdict(list)
    for match in find_occurrences(block, index["source"], index["tables"]):
        matches_by_row[bisect_right(offsets, match[0]) - 1].append(match)
    for row, matches in matches_by_row.items():
        _, hit_words, item_ids = results[row]
        start_word = 0
        position = offsets[row]
        covered_end = 0
        for start, end, _ in sorted(matches):
            start_word = start_word + block.count(b" ", position, start)
            position = start
            end_word = start_word + block.count(b" ", start, end) - 1
            hit_words.extend(range(max(start_word, covered_end), end_word))
            covered_end = max(covered_end, end_word)
        item_ids.extend(
            _matching_item_ids({pattern_id for _, _, pattern_id in matches}, index)
        )
    return results


def _matching_item_ids(pattern_ids: set[int], index: _BenchmarkIndex) -> list[str]:
    item_indices = index["owners"]
    bounds = index["bounds"]
    matched_indices = {
        i for k in pattern_ids for i in item_indices[bounds[k] : bounds[k + 1]].tolist()
    }
    return sorted({index["item_ids"][i] for i in matched_indices} - {None})


def _row_key() -> Column:
    return F.struct("doc_id", F.xxhash64("text").alias("digest"))


def _materialize_hits(documents: DataFrame, match_expr: Column) -> DataFrame:
    matches = documents.select(_row_key().alias("row"), match_expr.alias("found"))
    return materialize(matches.filter(F.size("found.hit_words") > 0), "benchmark-hits")


def _merge_remaining_hits(
    annotated: DataFrame, part_hits: Sequence[DataFrame]
) -> DataFrame:
    """Merge in the hits from the remaining parts of a large benchmark."""
    key_col = unique_column_name(annotated, "row")
    hits_col = unique_column_name(annotated, "further")
    grouped_hits = reduce(DataFrame.union, part_hits).groupBy(
        F.col("row").alias(key_col)
    )
    joined = annotated.withColumn(key_col, _row_key()).join(
        grouped_hits.agg(F.collect_set("found").alias(hits_col)), key_col, "left"
    )
    merged_columns = {
        name: F.coalesce(
            F.sort_array(F.array_union(name, F.flatten(F.col(hits_col)[name]))), name
        )
        for name in ("hit_words", "item_ids")
    }
    return joined.withColumns(merged_columns).drop(key_col, hits_col)
