"""Partition documents into bounded-size shards that per-document results can be routed back to."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from shelfcast.llm.texts import quoted, text_bytes

SMALLEST_SHARD, LARGEST_SHARD = 4 << 20, 64 << 20
_SHARDS_PER_TASK = 4


class DocumentShards:
    """Documents hash-partitioned by id into shards of about `shard_bytes` of text.

    Duplicate texts, documents from one source and rows with null ids are distributed evenly. Tasks
    receive `shard`, `doc_id`, `text` (bytes or null) and `rest`, a struct of the other columns.

    The default shard size grows with the square root of the corpus size, from `SMALLEST_SHARD`
    bytes (up to 170 GB of text) to `LARGEST_SHARD`, so that the data exchanged between two shards
    stays large enough to justify the per-row overhead.
    """

    def __init__(self, documents: DataFrame, shard_bytes: int | None = None) -> None:
        self._documents = documents
        self._others = documents.drop("text").columns
        # Include per-row memory overhead, which applies even if the text is empty.
        n_bytes = documents.agg(F.sum(F.length(text_bytes()) + 64)).first()[0] or 0
        parallelism = documents.sparkSession.sparkContext.defaultParallelism
        default_shard_bytes = min(
            max(math.isqrt(100 * n_bytes), SMALLEST_SHARD), LARGEST_SHARD
        )
        self.count = max(
            math.ceil(n_bytes / (shard_bytes or default_shard_bytes)),
            _SHARDS_PER_TASK * parallelism,
        )

    def _rows(self) -> DataFrame:
        doc_id = F.col("doc_id").cast("long")
        shard = F.pmod(
            F.xxhash64(F.coalesce(doc_id, F.xxhash64("text"))), F.lit(self.count)
        )
        return self._documents.select(
            shard.cast("int").alias("shard"),
            doc_id.alias("doc_id"),
            F.col("text").cast("string").cast("binary").alias("text"),
            F.struct(*map(quoted, self._others)).alias("rest"),
        )

    def grouped(self) -> GroupedData:
        """Group the documents by shard. All uses within one query share the same shuffle."""
        return self.dealt(self._rows(), "shard")

    def dealt(self, df: DataFrame, partition_col: str) -> GroupedData:
        """Group by an integer column with values below `count`, balancing groups across tasks."""
        n_tasks = math.ceil(self.count / _SHARDS_PER_TASK)
        return df.repartitionById(n_tasks, partition_col).groupBy(partition_col)

    def result_schema(self, added_ddl: str) -> StructType:
        """Return a task's output schema: `rest`, `text` and the columns in `added_ddl`."""
        rest_field = StructField("rest", self._rows().schema["rest"].dataType)
        return StructType(
            [rest_field, *StructType.fromDDL(f"text binary, {added_ddl}")]
        )

    def restored(self, results: DataFrame) -> DataFrame:
        """Flatten `result_schema` rows into the original document columns plus the added ones."""
        added_columns = results.columns[2:]
        text = F.col("text").cast("string")
        original_columns = [
            (F.col("rest")[name] if name in self._others else text).alias(name)
            for name in self._documents.drop(*added_columns).columns
        ]
        return results.select(*original_columns, *added_columns)
