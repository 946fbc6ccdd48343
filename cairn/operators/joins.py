"""Joins whose build side is broadcast only after its size has been checked."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest build side, in rows, that is copied to every executor.
BROADCAST_MAX_ROWS = 200_000


def join_checked(big: DataFrame, small: DataFrame, on: str | list[str] | Column, how: str = "inner",
                 max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Join ``small`` onto ``big``, broadcasting ``small`` only when it is proven small.

    ``small`` is persisted and counted first (one cheap job over a frame that
    is expected to be tiny, and later reads hit the stored copy). Within the
    limit it is broadcast, so ``big`` is never shuffled on a key that may be
    hot; beyond it the copy is released and the planner chooses a shuffled
    join, which adaptive execution splits where a key is skewed.
    """
    kept = small.persist(StorageLevel.MEMORY_AND_DISK)
    if kept.count() <= max_rows:
        return big.join(F.broadcast(kept), on, how)
    kept.unpersist()  # too large to copy everywhere, and too large to keep cached
    return big.join(small, on, how)
