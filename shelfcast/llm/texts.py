"""Helpers for passing texts to Python tasks as UTF-8 bytes, in blocks of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# Small enough for a block's arrays to fit in the CPU cache.
BLOCK_BYTES = 1 << 18


def text_bytes(name: str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, treating null as an empty string."""
    return F.coalesce(F.col(name).cast("string"), F.lit("")).cast("binary")


def batch_by_size(
    texts: Iterable[bytes], block_bytes: int = BLOCK_BYTES
) -> Iterator[list[bytes]]:
    """Batch texts into blocks of about `block_bytes` without splitting any text."""
    block, size = [], 0
    for text in texts:
        block.append(text)
        size += len(text)
        if size >= block_bytes:
            yield block
            block, size = [], 0
    if block:
        yield block


def iter_text_blocks(
    texts: pa.Array, block_bytes: int = BLOCK_BYTES
) -> Iterator[list[bytes]]:
    """Apply `batch_by_size` to an Arrow array of non-null texts."""
    return batch_by_size((text.as_py() for text in texts), block_bytes)


def map_text_blocks(
    func: Callable[[list[bytes]], Sequence], result_type: str, column: str = "text"
) -> Column:
    """Apply `func` to each block of texts in an Arrow UDF. It must return one value per text."""
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(texts: pa.Array) -> pa.Array:
        results = [
            pa.array(func(block), arrow_type) for block in iter_text_blocks(texts)
        ]
        return pa.chunked_array(results, arrow_type).combine_chunks()

    return F.arrow_udf(apply, spark_type)(text_bytes(column))


def quoted(name: str) -> str:
    """Quote a column name with backticks so that Spark reads it literally, including dots."""
    return "`" + name.replace("`", "``") + "`"


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of a struct as a column, evaluating the struct once."""
    name = unique_column_name(df, "record")
    df = df.withColumn(name, struct_col)
    fields = df.schema[name].dataType.names
    return df.withColumns({field: F.col(name)[field] for field in fields}).drop(name)


def evaluate_once(expr: Column) -> Column:
    """Prevent predicate pushdown from re-evaluating an expensive expression."""
    return F.explode_outer(F.array(expr))
