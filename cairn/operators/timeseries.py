"""Window operators over keyed series. Offsets and frames count rows, not time.

Every window is partitioned by the series key, so the work spreads over keys.
The jobs in this package grow by adding keys (regions, tickers) over the same
span of time, so one partition never holds more than one bounded series.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def series_window(keys: Sequence[str], order: str | Sequence[str]) -> WindowSpec:
    order = [order] if isinstance(order, str) else list(order)
    return Window.partitionBy(*keys).orderBy(*order)


def trailing(w: WindowSpec, n: int, offset: int = 0) -> WindowSpec:
    """Frame of ``n`` rows ending ``offset`` rows before the current one."""
    return w.rowsBetween(-(n - 1) - offset, -offset)


def guarded(agg: Column, present: Column, w: WindowSpec, n: int) -> Column:
    """``agg`` over the frame, NULL unless ``n`` non-NULL values of ``present`` are in it."""
    return F.when(F.count(present).over(w) == n, agg.over(w))


def ratio_return(value: Column, previous: Column) -> Column:
    """``value / previous - 1``; NULL when ``previous`` is NULL or zero."""
    return F.when(previous != 0, value / previous - 1)


def running_drawdown(price: Column, w: WindowSpec) -> Column:
    """``(price - running peak) / running peak`` with the peak up to this row."""
    peak = F.max(price).over(w.rowsBetween(Window.unboundedPreceding, 0))
    return (price - peak) / peak


def latest_per_key(df: DataFrame, keys: Sequence[str], by: str, keep: Sequence[str]) -> DataFrame:
    """All ``keep`` columns of the row with the greatest ``by`` per key.

    A ``max`` over a struct led by ``by`` is an ordinary aggregate, so the map
    side keeps only one candidate per key before the shuffle, even for a key
    that holds a large share of the rows.
    """
    best = df.groupBy(*keys).agg(F.max(F.struct(by, *keep)).alias("__b"))
    return best.select(*keys, F.col(f"__b.{by}").alias(by), *[F.col(f"__b.{c}").alias(c) for c in keep])
