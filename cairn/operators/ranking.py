"""Ranking operators that never pull a whole table into one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cairn.session import configured_root, materialise

_POSITION_BITS = 33  # monotonically_increasing_id keeps the in-partition position in the low 33 bits


def _evaluated_once(df: DataFrame) -> DataFrame:
    """``df`` computed once, so every later read sees the same rows and ids.

    With a shared checkpoint folder the rows are written there and read back,
    which also survives lost executors; otherwise they are persisted.
    """
    if configured_root(df.sparkSession):
        return materialise(df, "row-numbers")
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    kept.count()
    return kept


def global_row_number(df: DataFrame, order: Sequence[Column], name: str = "row_number") -> DataFrame:
    """Number all rows 1..n in ``order`` without a single-partition window.

    A range-partitioned sort spreads the rows over many tasks. Each row's
    position inside its sorted partition comes from
    ``monotonically_increasing_id``; the per-partition row counts (one row per
    partition, so bounded by the partition count, not by the data) give each
    partition's starting offset, which is broadcast back. ``order`` must be a
    total order (end it with a unique key) for the numbering to be stable.

    The ids depend on how one evaluation split the sorted rows, and a second
    evaluation (a cached plan, a recomputed stage) may split them otherwise,
    so the numbered rows are evaluated once and both the counts and the rows
    are read from that single copy.
    """
    ranked = _evaluated_once(df.orderBy(*order).withColumn("__grn_id", F.monotonically_increasing_id()))
    ranked = ranked.withColumn("__grn_part", F.shiftright("__grn_id", _POSITION_BITS)) \
                   .withColumn("__grn_pos", F.col("__grn_id").bitwiseAND((1 << _POSITION_BITS) - 1))
    counts = ranked.groupBy("__grn_part").agg(F.count(F.lit(1)).alias("__grn_n"))
    offsets = counts.select(
        "__grn_part",
        (F.sum("__grn_n").over(Window.orderBy("__grn_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("__grn_offset"))
    out = ranked.join(F.broadcast(offsets), "__grn_part", "left")
    return out.withColumn(name, (F.coalesce(F.col("__grn_offset"), F.lit(0)) + F.col("__grn_pos") + 1).cast("long")) \
              .drop("__grn_id", "__grn_part", "__grn_pos", "__grn_offset")


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with their 1-based rank.

    ``limit`` after ``orderBy`` plans as ``TakeOrderedAndProject``: every task
    keeps only its own top ``k``, so the final merge sees ``k`` rows per task.
    """
    head = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return head.withColumn(rank_name, F.row_number().over(w))


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep the first row of each key in ``order``.

    Written as ``row_number() == 1`` so Spark plans a ``WindowGroupLimit``
    below the window, which drops losing rows before the full sort.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("__rn", F.row_number().over(w)).filter("__rn = 1").drop("__rn")
