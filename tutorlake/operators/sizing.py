"""Broadcast only what is proven small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024
BROADCAST_LIMIT_KEYS = 500_000


def estimated_bytes(df: DataFrame) -> int:
    """Catalyst's size estimate of the optimised plan (an upper bound for scans)."""
    size = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(size) if isinstance(size, int) else int(size.toString())


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_LIMIT_BYTES) -> DataFrame:
    """Mark ``df`` for broadcast when its estimated size is within ``limit``;
    otherwise leave the join strategy to Spark (shuffle-based)."""
    return F.broadcast(df) if estimated_bytes(df) <= limit else df


def stored_keys(keys: DataFrame, limit: int = BROADCAST_LIMIT_KEYS) -> tuple[DataFrame, bool]:
    """The rows of ``keys``, computed once and kept, and whether they are few enough for a broadcast."""
    kept = keys.checkpoint(eager=True)
    return kept, kept.count() <= limit
