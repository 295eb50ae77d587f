"""Count the words or n-grams in a corpus and sum their lookup values for each document."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.groups import factorize, find_group_starts
from shelfcast.llm.shards import DocumentShards
from shelfcast.llm.texts import iter_text_blocks, text_bytes

# Extracts (text index, keys) pairs from a block of texts, where the keys are a non-empty int64
# array. A single text may produce multiple pairs.
KeyExtractor = Callable[[Sequence[bytes]], Iterable[tuple[int, np.ndarray]]]

MAX_BROADCAST_KEYS = 5_000_000
SHARD_BYTES = 16 << 20
_KEYS_PER_BATCH = 1_000_000
_MAX_BUFFERED_KEYS = 2_000_000
_SUMS_SCHEMA = "struct<n_keys: long, n_found: long, total: double>"


def _iter_key_batches(
    texts: pa.Array, extract_keys: KeyExtractor
) -> Iterator[tuple[list[int], list[np.ndarray]]]:
    """Yield batches of about `_KEYS_PER_BATCH` keys, with the row index of each key array."""
    row_indices = []
    key_arrays = []
    n_keys = 0
    row_offset = 0
    for block in iter_text_blocks(texts):
        for text_index, keys in extract_keys(block):
            row_indices.append(row_offset + text_index)
            key_arrays.append(keys)
            n_keys += len(keys)
            if n_keys >= _KEYS_PER_BATCH:
                yield row_indices, key_arrays
                row_indices, key_arrays, n_keys = [], [], 0
        row_offset += len(block)
    if key_arrays:
        yield row_indices, key_arrays


def _merged(
    partial_counts: Sequence[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = (np.concatenate(parts) for parts in zip(*partial_counts))
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    starts = find_group_starts(keys)
    return keys[starts], np.add.reduceat(counts[order], starts)


def count_keys(
    documents: DataFrame, extract_keys: KeyExtractor, condition: Column
) -> DataFrame:
    """Return every `key` in the corpus with its `count` in the documents matching `condition`.

    Each task pre-aggregates up to two million distinct keys in memory before shuffling.
    """

    def iter_partial_counts(
        batch: pa.RecordBatch,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for weight in (0, 1):
            texts = batch["text"].filter(batch["weight"].to_numpy() == weight)
            for _, key_arrays in _iter_key_batches(texts, extract_keys):
                keys, counts = np.unique(np.concatenate(key_arrays), return_counts=True)
                yield keys, weight * counts

    def count_partition_keys(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            for partial_counts in iter_partial_counts(batch):
                buffer.append(partial_counts)
                if sum(len(keys) for keys, _ in buffer[1:]) >= _KEYS_PER_BATCH:
                    buffer = [_merged(buffer)]
                if len(buffer[0][0]) >= _MAX_BUFFERED_KEYS:
                    yield pa.record_batch(list(buffer.pop(0)), names=["key", "count"])
        if buffer:
            yield pa.record_batch(list(_merged(buffer)), names=["key", "count"])

    weight = condition.eqNullSafe(True).cast("int")
    weighted = documents.select(text_bytes().alias("text"), weight.alias("weight"))
    partition_counts = weighted.mapInArrow(count_partition_keys, "key long, count long")
    return partition_counts.groupBy("key").agg(F.sum("count").alias("count"))


@dataclass(frozen=True)
class LookupTable:
    """A materialized table with one `value` per `key`, and its key extractor."""

    table: DataFrame
    keys_of: KeyExtractor


def with_key_sums(
    documents: DataFrame,
    lookups: Mapping[str, LookupTable],
    max_broadcast_keys: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Add a struct column per lookup with each text's `n_keys`, `n_found` and `total` value.

    Tables with at most `max_broadcast_keys` rows (16 bytes each) are broadcast. Larger tables are
    joined to each document shard's distinct keys, so a shard receives only the rows it needs.
    """
    broadcast_columns = {}
    for name, lookup in lookups.items():
        if lookup.table.count() <= max_broadcast_keys:
            broadcast_columns[name] = _broadcast_sums(lookup)
        else:
            documents = _with_joined_sums(documents, name, lookup)
    return documents.withColumns(broadcast_columns) if broadcast_columns else documents


def _collect_sorted_entries(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return keys and values sorted by key, with a sentinel to keep binary searches in bounds."""
    keys = table["key"].to_numpy()
    values = table["value"].to_numpy()
    order = np.argsort(keys)
    return np.append(keys[order], np.iinfo(np.int64).max), np.append(values[order], 0.0)


def _compute_key_sums(
    texts: pa.Array,
    extract_keys: KeyExtractor,
    sorted_keys: np.ndarray,
    values: np.ndarray,
) -> pa.Array:
    n_keys, n_found = np.zeros((2, len(texts)), np.int64)
    totals = np.zeros(len(texts))
    for row_indices, key_arrays in _iter_key_batches(texts, extract_keys):
        distinct_keys, codes = factorize(np.concatenate(key_arrays))
        order = np.argsort(distinct_keys)
        positions = np.empty_like(order)
        positions[order] = np.searchsorted(sorted_keys, distinct_keys[order])
        is_found = sorted_keys[positions] == distinct_keys

        lengths = np.array([len(keys) for keys in key_arrays])
        starts = lengths.cumsum() - lengths
        np.add.at(n_keys, row_indices, lengths)
        np.add.at(n_found, row_indices, np.add.reduceat(is_found.take(codes), starts))
        np.add.at(
            totals,
            row_indices,
            np.add.reduceat((values[positions] * is_found).take(codes), starts),
        )
    return pa.StructArray.from_arrays(
        [n_keys, n_found, totals], ["n_keys", "n_found", "total"]
    )


def _broadcast_sums(lookup: LookupTable) -> Column:
    extract_keys = lookup.keys_of
    sc = lookup.table.sparkSession.sparkContext
    entries = sc.broadcast(_collect_sorted_entries(lookup.table.toArrow()))

    def compute_sums(texts: pa.Array) -> pa.Array:
        return _compute_key_sums(texts, extract_keys, *entries.value)

    return F.arrow_udf(compute_sums, _SUMS_SCHEMA)(text_bytes())


def _with_joined_sums(
    documents: DataFrame, output_col: str, lookup: LookupTable
) -> DataFrame:
    extract_keys = lookup.keys_of
    shards = DocumentShards(documents, SHARD_BYTES)

    def get_distinct_keys(rows: pa.Table) -> pa.Table:
        batches = _iter_key_batches(rows["text"].fill_null(b""), extract_keys)
        keys, _ = factorize(
            np.concatenate([factorize(np.concatenate(a))[0] for _, a in batches])
        )
        return pa.table({"shard": pa.repeat(rows["shard"][0], len(keys)), "key": keys})

    def compute_sums(rows: pa.Table, entries: pa.Table) -> pa.Table:
        sums = _compute_key_sums(
            rows["text"].fill_null(b""), extract_keys, *_collect_sorted_entries(entries)
        )
        return rows.select(["rest", "text"]).append_column(output_col, sums)

    shard_keys = shards.grouped().applyInArrow(get_distinct_keys, "shard int, key long")
    entries = shard_keys.join(lookup.table, "key")
    cogrouped = shards.grouped().cogroup(shards.dealt(entries, "shard"))
    return shards.restored(
        cogrouped.applyInArrow(
            compute_sums, shards.result_schema(f"{output_col} {_SUMS_SCHEMA}")
        )
    )
