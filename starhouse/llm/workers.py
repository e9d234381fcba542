"""What Spark's Python workers hold in memory while they read whole texts."""

from __future__ import annotations

import sys
from collections.abc import Callable
from types import SimpleNamespace
from typing import TypeVar

from pyspark.sql import SparkSession

BATCH_BYTES = 4 << 20
_BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"
Kept = TypeVar("Kept")


def limit_batches(spark: SparkSession) -> None:
    """Send texts to Python workers in batches of about ``BATCH_BYTES``. By
    default a batch may hold 64 MB, in the executor and in the worker alike. A
    limit that the session has set itself stays."""
    if spark.conf.get(_BATCH_LIMIT, None) is None:
        spark.conf.set(_BATCH_LIMIT, BATCH_BYTES)


def kept_in_worker(key: str, make: Callable[[], Kept]) -> Kept:
    """What ``make`` returns, kept in this Python worker from one task to the
    next under ``key``. A worker keeps one such thing: another key replaces it."""
    kept = sys.modules.setdefault("starhouse_worker_memory", SimpleNamespace(key=None, value=None))
    if kept.key != key:
        kept.key = kept.value = None  # freed before the next one is made
        kept.key, kept.value = key, make()
    return kept.value
