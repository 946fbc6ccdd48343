"""Warehouse maintenance: insert-only dimensions, keyed merges and versioned dimensions.

Parquet has no MERGE, so every operation computes the merged frame; callers
write it to a new location (never over the path being read).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OPEN_END = "9999-12-31"


def insert_missing(dim: DataFrame, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add members whose key is not yet in ``dim``; existing members stay untouched."""
    new = rows.join(dim.select(*keys), list(keys), "left_anti")
    return dim.unionByName(new.select(dim.columns))


def merge_columns(target: DataFrame, updates: DataFrame, keys: Sequence[str], replace: Sequence[str] = (),
                  greater: Sequence[str] = (), lesser: Sequence[str] = ()) -> DataFrame:
    """Keyed merge with a rule for each column.

    A new key is inserted whole and a stored key that ``updates`` lacks stays as it is. A key in both takes the
    ``replace`` columns from ``updates``, also where they are null, and the greater or lesser non-null value of the
    columns so named; all its other columns keep what was stored. Null keys are equal. Both sides have one row per
    key. One aggregate, so a merge costs one shuffle of both sides.
    """
    rules = (*replace, *greater, *lesser)
    kept = [c for c in target.columns if c not in keys and c not in rules]
    both = target.withColumn("__new", F.lit(False)).unionByName(updates.select(target.columns).withColumn("__new", F.lit(True)))
    chosen = [F.min_by(F.struct(*kept), "__new").alias("__kept")] if kept else []
    chosen += [F.max_by(F.struct(*replace), "__new").alias("__replaced")] if replace else []
    merged = both.groupBy(*keys).agg(*chosen, *[F.max(c).alias(c) for c in greater], *[F.min(c).alias(c) for c in lesser])
    source = {**{c: f"__kept.{c}" for c in kept}, **{c: f"__replaced.{c}" for c in replace}}
    return merged.select(*[F.col(source.get(c, c)).alias(c) for c in target.columns])


def upsert_latest(target: DataFrame | None, updates: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Keyed upsert where the row with the greatest ``order`` values wins; without a target, ``updates`` alone.

    Target and updates are unioned and reduced with one ``max`` over a
    struct led by the order columns, so applying the same updates again, or
    in another order, leaves the table unchanged.
    """
    both = updates if target is None else target.unionByName(updates.select(target.columns))
    rest = [c for c in both.columns if c not in keys and c not in order]
    best = both.groupBy(*keys).agg(F.max(F.struct(*order, *rest)).alias("__b"))
    return best.select(*keys, *[F.col(f"__b.{c}").alias(c) for c in both.columns if c not in keys])


def scd2_history(rows: DataFrame, key: str, attrs: Sequence[str], date: str,
                 winner: Sequence[Column], details: Column | None = None) -> DataFrame:
    """A type-2 dimension built from dated observations in one pass.

    Each key keeps one observation per date (the first in ``winner`` order).
    Ordered by date, a new version starts whenever the hash of ``attrs``, or
    ``details`` where given, differs from the previous observation's. A key's first version starts at
    its earliest date; each version ends the day before the next starts, and
    the last one is open and current, so ranges never overlap or invert. The
    windows are per key and hold one member's history.
    """
    dated = rows.where(F.col(date).isNotNull())
    w_day = Window.partitionBy(key, date).orderBy(*winner)
    per_day = dated.withColumn("__rn", F.row_number().over(w_day)).where("__rn = 1")
    h = F.md5(F.concat_ws("|", *[F.coalesce(F.col(a).cast("string"), F.lit("")) for a in attrs])) if details is None else details
    w = Window.partitionBy(key).orderBy(date)
    obs = per_day.select(key, *attrs, date, h.alias("attr_hash"))
    starts = (obs.withColumn("__prev", F.lag("attr_hash").over(w))
              .where(F.col("__prev").isNull() | (F.col("__prev") != F.col("attr_hash"))))
    versions = starts.withColumn("__next", F.lead(date).over(w))
    return versions.select(
        key, *attrs, "attr_hash",
        F.col(date).alias("valid_from"),
        F.coalesce(F.date_sub("__next", 1), F.lit(OPEN_END).cast("date")).alias("valid_to"),
        F.col("__next").isNull().alias("is_current"))


def scd2_merge(dim: DataFrame, incoming: DataFrame, key: str, attrs: Sequence[str], date: str) -> DataFrame:
    """Merge one batch into a type-2 dimension.

    ``incoming`` holds one latest observation per key. A new key opens its
    first version at its date. A changed key whose date is after the current
    version's start closes that version the day before and opens a new one;
    back-dated changes are ignored so ranges never invert.
    """
    h = F.md5(F.concat_ws("|", *[F.coalesce(F.col(a).cast("string"), F.lit("")) for a in attrs]))
    inc = incoming.select(key, *attrs, F.col(date).alias("__d"), h.alias("__h"))
    current = dim.where("is_current")
    cmp = inc.join(current.select(key, F.col("attr_hash").alias("__cur_h"), F.col("valid_from").alias("__cur_from")),
                   key, "left")
    is_new = F.col("__cur_h").isNull()
    changed = ~is_new & (F.col("__cur_h") != F.col("__h")) & (F.col("__d") > F.col("__cur_from"))
    opened = cmp.where(is_new | changed).select(
        key, *attrs, F.col("__h").alias("attr_hash"), F.col("__d").alias("valid_from"),
        F.lit(OPEN_END).cast("date").alias("valid_to"), F.lit(True).alias("is_current"))
    closing = cmp.where(changed).select(key, F.date_sub("__d", 1).alias("__close"))
    kept = dim.join(closing, key, "left")
    kept = kept.select(*[c for c in dim.columns if c not in ("valid_to", "is_current")],
                       F.when(F.col("is_current") & F.col("__close").isNotNull(), F.col("__close"))
                       .otherwise(F.col("valid_to")).alias("valid_to"),
                       (F.col("is_current") & F.col("__close").isNull()).alias("is_current"))
    return kept.select(dim.columns).unionByName(opened.select(dim.columns))


def point_in_time(fact: DataFrame, dim: DataFrame, key: str, date: str, take: Sequence[str]) -> DataFrame:
    """Attach the dimension version whose closed range holds the fact's date.

    An equi-join on the key with a range residual. Versions of a key never
    overlap (both builders above guarantee it), so each fact row matches at
    most one version and the join never fans out; no match leaves NULLs.
    """
    d = dim.select(F.col(key).alias("__k"), F.col("valid_from").alias("__from"), F.col("valid_to").alias("__to"),
                   *take)
    cond = (fact[key] == d["__k"]) & (fact[date] >= d["__from"]) & (fact[date] <= d["__to"])
    return fact.join(d, cond, "left").drop("__k", "__from", "__to")
