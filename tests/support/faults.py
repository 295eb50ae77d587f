"""Fault injection helpers that simulate job crashes and executor loss."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from threading import Event, Thread
from typing import NoReturn

import pytest
from pyspark.sql import SparkSession

from shelfcast.sources.filesystem import SparkPath


class InjectedFailure(Exception):
    """Raised by a test to simulate a job crash."""


def cut_power(*_: object) -> NoReturn:
    """Raise `InjectedFailure`. Patch this over a function to crash the job at that call."""
    raise InjectedFailure


@contextmanager
def stopped_before_writing(marker_suffix: str) -> Iterator[None]:
    """Inject a failure just before the matching marker file is written, and assert it is raised."""
    original_write_text = SparkPath.write_text

    def write_unless_marker(path: SparkPath, text: str) -> None:
        if path.location.endswith(marker_suffix):
            cut_power()
        original_write_text(path, text)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InjectedFailure):
        patch.setattr(SparkPath, "write_text", write_unless_marker)
        yield


@contextmanager
def losing_executors(
    spark: SparkSession, times: int = 6, pause: float = 0.4
) -> Iterator[None]:
    """Drop all cached blocks and shuffle output up to `times` times while the context is active."""
    spark_env = spark._jsc.sc().env()
    finished = Event()

    def simulate_executor_loss() -> None:
        for _ in range(times):
            if finished.wait(pause):
                return
            for rdd_id in spark._jsc.getPersistentRDDs():
                spark_env.blockManager().removeRdd(rdd_id)
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())

    fault_thread = Thread(target=simulate_executor_loss)
    fault_thread.start()
    try:
        yield
    finally:
        finished.set()
        fault_thread.join()
