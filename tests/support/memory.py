"""Helpers for measuring Python and NumPy memory usage."""

from __future__ import annotations

import tracemalloc
from collections.abc import Callable


def measure_peak_bytes(func: Callable[..., object], *args: object) -> int:
    """Return the peak memory usage of a call in bytes, excluding earlier allocations."""
    tracemalloc.start()
    try:
        func(*args)
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
