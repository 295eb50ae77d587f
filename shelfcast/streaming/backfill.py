"""Backfill a streaming job from uploads or files that are already in a table.

Rows are written to the job's inbox in batches, in arrival order. After each batch the job resumes
from its checkpoint, processes the available data and stops, just as it does in a scheduled run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfcast.sources.batches import BACKFILL_BATCHES, in_batches
from shelfcast.sources.exports import unpack_exports
from shelfcast.streaming.job import FeedJob, StreamJob


def backfill_feed(
    job: FeedJob, feed: DataFrame, n_batches: int = BACKFILL_BATCHES
) -> DataFrame:
    """Replay all raw uploaded lines through `job` and return its result."""
    for batch_df in in_batches(feed, "uploaded_at", n_batches).values():
        batch_df.write.parquet(job.inbox, mode="append")
        job.catch_up()
    return job.result()


def backfill_exports(
    job: StreamJob, exports: DataFrame, n_batches: int = BACKFILL_BATCHES
) -> DataFrame:
    """Replay all received files through `job` and return its result."""
    for batch_df in in_batches(exports, "received_at", n_batches).values():
        unpack_exports(batch_df, job.inbox)
        job.catch_up()
    return job.result()
