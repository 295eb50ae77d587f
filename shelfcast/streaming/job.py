"""Base classes for streaming jobs with a file source, a checkpoint and an idempotent sink."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shelfcast.session import STREAM_SETTINGS, borrowed_settings
from shelfcast.sources.filesystem import SparkPath
from shelfcast.sources.scratch import materialize, scratch_scope
from shelfcast.sources.warehouse import TABLE_SCHEMAS

INBOX_OPTIONS = {
    "recursiveFileLookup": "true",
    # Process a backlog in micro-batches of about this size.
    "maxBytesPerTrigger": str(64 * 1024**3),
    # By default Spark ignores a file that lands with a modification time over a week old.
    "maxFileAge": "36500d",
}


def deduplicate_within_partitions(uploads: DataFrame) -> DataFrame:
    """Deduplicate by `line_id` within each Arrow batch of a partition, without a shuffle.

    Streaming deduplication has no map-side step. Without this one, a van that repeatedly sends the
    same line would cause skew, with every duplicate shuffled to a single task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(batch["line_id"].to_numpy(), return_index=True)
            yield batch.take(first_indices)

    return uploads.mapInArrow(deduplicate_batches, uploads.schema)


class StreamJob(ABC):
    """Streams the files that land in `inbox` and stores its tables and checkpoint in `folder`.

    After a restart, Spark may replay the last micro-batch with the same batch ID. Every job's
    `store` is idempotent, so no data is lost or duplicated.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, inbox: str, folder: str) -> None:
        self.spark = spark
        self.inbox = inbox
        self.folder = folder

    @abstractmethod
    def changes(self) -> DataFrame:
        """Return the streaming DataFrame whose micro-batches are passed to `store`."""

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch to the stored tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current stored result."""

    def start(self, **trigger: object) -> StreamingQuery:
        """Start or resume with any Spark trigger, such as `processingTime="5 minutes"`."""
        SparkPath(self.spark, self.inbox).make_folder()
        writer = self.changes().writeStream.outputMode(self.output_mode)
        if trigger:
            writer = writer.trigger(**trigger)
        writer = writer.option("checkpointLocation", f"{self.folder}/checkpoint")
        with borrowed_settings(self.spark, STREAM_SETTINGS):
            return writer.foreachBatch(self._take_batch).start()

    def catch_up(self) -> None:
        """Resume from the checkpoint, process all available data, and stop."""
        self.start(availableNow=True).awaitTermination()

    def _take_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.store(batch_df, batch_id)


class FeedJob(StreamJob):
    """Base class for jobs that consume the sales lines uploaded by vans, landed as Parquet files.

    Duplicates and late data for any past day can arrive at any time, so there is no watermark.
    Seen IDs and running totals are kept in Spark's state store, distributed across the executors.
    """

    def uploads(self) -> DataFrame:
        """Return the stream of raw uploaded lines, deduplicated by `line_id`."""
        reader = self.spark.readStream.schema(TABLE_SCHEMAS["sales_feed"]).options(
            **INBOX_OPTIONS
        )
        return deduplicate_within_partitions(reader.parquet(self.inbox)).dropDuplicates(
            ["line_id"]
        )

    def _take_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # Materialize the batch so that the stateful operators run exactly once, even if `store`
        # reads it several times, loses an executor or skips it as already applied.
        with scratch_scope(self.spark):
            self.store(materialize(batch_df, "changes"), batch_id)
