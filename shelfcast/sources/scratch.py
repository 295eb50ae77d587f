"""Intermediate tables, kept in the shared folder named by `spark.checkpoint.dir`.

A written table outlives any executor, gives the planner a true size, and spares every later step
from reading the raw sales again.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfcast.session import is_local_mode
from shelfcast.sources.filesystem import ManagedFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors, and make it the checkpoint directory if unset.

    Falls back to a temporary folder only in local mode when no folder is configured.
    """
    context = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    if not folder:
        if not is_local_mode(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        temp_folder = ManagedFolder(spark, f"file:{tempfile.gettempdir()}", "shelfcast")
        temp_folder.remove_at_exit()
        folder = temp_folder.location
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(folder)
    return folder


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch folders and tables created inside the block when it exits."""
    folder = ManagedFolder(spark, get_shared_folder(spark), "scratch")
    token = _scope.set(folder.location)
    try:
        yield
    finally:
        _scope.reset(token)
        folder.remove()


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty folder, deleted with the enclosing scope or otherwise at application exit."""
    scope = _scope.get()
    folder = ManagedFolder(spark, scope or get_shared_folder(spark), prefix)
    if scope is None:
        folder.remove_at_exit()
    return folder.location


def store(df: DataFrame, location: str) -> DataFrame:
    """Eagerly write `df` to a new Parquet table and return a DataFrame that reads it."""
    df.write.parquet(location)
    return df.sparkSession.read.schema(df.schema).parquet(location)


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write `df` to a scratch folder and return a DataFrame that reads it."""
    return store(df, f"{create_scratch_folder(df.sparkSession, prefix)}/table")


def materialize_in_partitions(
    df: DataFrame, prefix: str, id_col: str, n_partitions: int
) -> DataFrame:
    """Materialize rows that are expensive to process, partitioned by `id_col` mod `n_partitions`.

    Spark packs the files of a scan into about one task per core. Scanning each partition separately
    multiplies the task count by `n_partitions` without a shuffle.
    """
    if n_partitions == 1:
        return materialize(df, prefix)
    location = f"{create_scratch_folder(df.sparkSession, prefix)}/table"
    partitioned = df.withColumn("lane", F.pmod(id_col, F.lit(n_partitions)))
    partitioned.write.partitionBy("lane").parquet(location)
    table = df.sparkSession.read.schema(partitioned.schema).parquet(location)
    scans = (
        table.where(F.col("lane") == partition_id)
        for partition_id in range(n_partitions)
    )
    return reduce(DataFrame.union, scans).drop("lane")


def create_literal_table(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame from tuples that Spark can scan without starting Python workers."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
