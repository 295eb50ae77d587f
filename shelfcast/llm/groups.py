"""Utilities for batching many small groups and salting heavily skewed ones."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SALTS = 256
RUN_ROWS = 50_000


def find_group_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal keys."""
    is_start = np.zeros(len(keys[0]), bool)
    is_start[:1] = True
    for key in keys:
        is_start[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(is_start)


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in order of first appearance and each value's index into them."""
    encoded = pa.array(values).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy()


def map_groups_in_batches(
    rows: DataFrame,
    group_cols: Sequence[str],
    func: Callable[[pa.Table, np.ndarray], Iterable[pa.RecordBatch]],
    schema: str,
    order: Sequence[str] = (),
) -> DataFrame:
    """Apply `func(table, group_starts)` to sorted batches of complete groups.

    Each call processes about `RUN_ROWS` rows, avoiding one Python call per group when there are
    millions of tiny groups. Keys must be numeric and non-null, and the caller must bound group size.
    """

    def get_group_starts(table: pa.Table) -> np.ndarray:
        return find_group_starts(*(table[name].to_numpy() for name in group_cols))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, n_new_rows = [], 0
        for batch in batches:
            buffer.append(batch)
            n_new_rows += len(batch)
            if n_new_rows >= RUN_ROWS:
                table = pa.Table.from_batches(buffer)
                starts = get_group_starts(table)
                if len(starts) > 1:
                    yield from func(table.slice(0, starts[-1]), starts[:-1])
                buffer = table.slice(starts[-1]).to_batches()
                n_new_rows = 0
        if buffer:
            table = pa.Table.from_batches(buffer)
            yield from func(table, get_group_starts(table))

    return (
        rows.repartition(*group_cols)
        .sortWithinPartitions(*group_cols, *order)
        .mapInArrow(process_partition, schema)
    )


def compute_salt(*columns: Column | str) -> Column:
    """Hash the columns into one of `SALTS` buckets to spread a hot key's rows across tasks."""
    return F.pmod(F.hash(*columns), F.lit(SALTS))


def with_group_minimum(
    rows: DataFrame, group_col: str, value: str, name: str
) -> DataFrame:
    """Add each group's minimum `value` via a salted join, replicating it once per salt in use."""
    salted = rows.withColumn("group_salt", compute_salt(value))
    minima = salted.groupBy(group_col).agg(
        F.min(value).alias(name), F.collect_set("group_salt").alias("group_salts")
    )
    salted_minima = minima.select(
        group_col, name, F.explode("group_salts").alias("group_salt")
    )
    return salted.join(salted_minima, [group_col, "group_salt"]).drop("group_salt")
