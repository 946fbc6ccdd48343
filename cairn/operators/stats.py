"""Grouped statistics shared by the summary jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def round_dec(c: Column, scale: int, precision: int = 12) -> Column:
    """Round half up and store as ``DECIMAL(precision, scale)``."""
    return F.round(c, scale).cast(f"decimal({precision},{scale})")


def pct(part: Column, whole: Column, scale: int, precision: int = 5) -> Column:
    """``100 * part / whole`` in exact decimal arithmetic, rounded half up."""
    ratio = F.try_divide(part.cast("decimal(20,0)") * 100, whole.cast("decimal(20,0)"))
    return F.round(ratio, scale).cast(f"decimal({precision},{scale})")


def exact_median(df: DataFrame, keys: Sequence[str], value: str, name: str = "median") -> DataFrame:
    """Exact median of ``value`` per key (mean of the two middle values for even counts).

    Built from per-value counts, so a hot key is first collapsed by a partial
    aggregation to its distinct values; the running count is then a window
    over those distinct values, which Spark spills to disk rather than holding
    in memory. NULL values are ignored; keys with only NULLs get no row.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("__c"))
    w_run = Window.partitionBy(*keys).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    w_all = Window.partitionBy(*keys)
    ranked = (counts.withColumn("__hi", F.sum("__c").over(w_run))
              .withColumn("__n", F.sum("__c").over(w_all))
              .withColumn("__lo", F.col("__hi") - F.col("__c")))
    k1 = F.floor((F.col("__n") + 1) / 2)
    k2 = F.floor(F.col("__n") / 2) + 1
    picked = ranked.where(((F.col("__lo") < k1) & (k1 <= F.col("__hi"))) |
                          ((F.col("__lo") < k2) & (k2 <= F.col("__hi"))))
    v = F.col(value).cast("double")
    return picked.groupBy(*keys).agg(
        ((F.min(v) + F.max(v)) / 2).alias(name))
