"""A Parquet change log for batches that upsert a few rows scattered across a table.

No partitioning scheme would limit the size of a rewrite, so each batch stores only its delta.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.sources.filesystem import SparkPath
from shelfcast.sources.stored_table import read_or_empty


class ChangeLog:
    """A versioned, merge-on-read table that resolves each key to its latest row.

    Every `cycle`-th version is a full snapshot, so a reader merges at most `cycle` versions.
    Versions rotate through `2 * cycle` slot partitions, which bounds storage. `cycle` must stay the
    same for the life of the table. Rewriting the last version, e.g. after a restart, is idempotent.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        key: Sequence[str],
        cycle: int = 24,
    ) -> None:
        self._spark = spark
        self._folder = folder
        self._schema = schema
        self._key = list(key)
        self._cycle = cycle

    def create(self, df: DataFrame) -> None:
        """Write `df` as version 0, unless the table already exists."""
        created_marker = SparkPath(self._spark, f"{self._folder}/_CREATED")
        if not created_marker.exists():
            self._store(0, df)
            created_marker.write_text("")

    def write(self, version: int, upserts: DataFrame) -> None:
        """Write the rows that `version` inserts or updates."""
        if version > 0 and version % self._cycle == 0:
            unchanged = self._log_up_to(F.lit(version - 1)).join(
                upserts, self._key, "left_anti"
            )
            upserts = upserts.unionByName(self._newest(unchanged))
        self._store(version, upserts)

    def next_version(self) -> int:
        """Return the next version to write, or the latest one if its write did not complete."""
        latest = self._log().agg(F.max("version")).first()[0]
        if latest is None:
            return 0
        return latest + 1 if self._seal(latest).read_text() == str(latest) else latest

    def lookup(self, keys: DataFrame, version: int) -> DataFrame:
        """Return the rows for the given keys as of `version`."""
        return self._newest(
            self._log_up_to(F.lit(version)).join(keys, self._key, "left_semi")
        )

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return self._newest(self._log_up_to(self._log().agg(F.max("version")).scalar()))

    def _store(self, version: int, df: DataFrame) -> None:
        versioned = df.withColumn("version", F.lit(version))
        versioned.write.parquet(self._slot(version), mode="overwrite")
        self._seal(version).write_text(str(version))

    def _slot(self, version: int) -> str:
        return f"{self._folder}/slot={version % (2 * self._cycle)}"

    def _seal(self, version: int) -> SparkPath:
        return SparkPath(self._spark, f"{self._slot(version)}/_COMPLETE")

    def _log(self) -> DataFrame:
        return read_or_empty(
            self._spark, self._folder, f"{self._schema}, version int, slot int"
        )

    def _log_up_to(self, version: Column) -> DataFrame:
        last_slot = version % (2 * self._cycle)
        first_slot = last_slot - version % self._cycle
        return self._log().filter(F.col("slot").between(first_slot, last_slot))

    def _newest(self, log: DataFrame) -> DataFrame:
        row_num = F.row_number().over(
            Window.partitionBy(*self._key).orderBy(F.desc("version"))
        )
        return (
            log.withColumn("_age", row_num)
            .filter("_age = 1")
            .drop("_age", "version", "slot")
        )
