"""Checks of the loaded housing warehouse, with a dated history of their results."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cairn.operators.joins import join_checked
from cairn.sources.versioned import current_table, write_version

KEEP_DAYS = 90
LOW_SCORE = 40
FIRST_LOAD, NEVER = 1, 1 << 62
CHECKS = ("fact_required_values", "fact_event_hash_unique", "fact_foreign_keys_resolve", "raw_to_staging_reconciliation", "low_quality_fact_rows")
HISTORY_SCHEMA = "tested_on date, test_name string, severity string, failure_count long, passed boolean"


class FailedChecks(RuntimeError):
    """Critical checks of a load failed; their results are stored."""


def unresolved_sales(facts: DataFrame, dimensions: dict[str, DataFrame]) -> DataFrame:
    """Sales for which a dimension lacks the member, given as fact column -> frame that lists the known keys in it.

    ``replaced`` becomes the load that brought the last missing member, where one did before the sale changed. Each
    dimension is joined by its checked size, so the sales of a frequent member are not gathered in one task.
    """
    found, complete = _dated(facts, "replaced"), F.lit(FIRST_LOAD)
    for column, members in dimensions.items():
        known = _dated(members).groupBy(F.col(column).alias(f"__{column}")).agg(F.min("loaded").alias(f"__{column}_since"))
        found = join_checked(found, known, F.col(column) == F.col(f"__{column}"), "left")
        complete = F.greatest(complete, F.coalesce(f"__{column}_since", F.lit(NEVER)))
    return found.withColumn("replaced", F.least("replaced", complete)).where(F.col("loaded") < F.col("replaced")) \
        .select(*facts.columns, *(c for c in ("loaded", "replaced") if c not in facts.columns))


def _dated(df: DataFrame, *more: str) -> DataFrame:
    """``df`` with the load that brought each row and, if asked for, the one that replaced it."""
    for column, default in (("loaded", FIRST_LOAD), *((c, NEVER) for c in more)):
        df = df.withColumn(column, F.coalesce(column, F.lit(default)).cast("long") if column in df.columns else F.lit(default).cast("long"))
    return df


def _changes(df: DataFrame, *keys: str) -> DataFrame:
    """By load (and ``keys``): how many rows more, or fewer, there are than after the load before."""
    steps = F.array(F.struct(F.col("loaded").alias("load"), F.lit(1).alias("change")), F.struct(F.col("replaced").alias("load"), F.lit(-1).alias("change")))
    return df.select(*keys, F.inline(steps)).groupBy(*keys, "load").agg(F.sum("change").alias("change"))


def warehouse_checks(raw_lines: DataFrame, staged: DataFrame, facts: DataFrame, dimensions: dict[str, DataFrame], loads: int = 1) -> DataFrame:
    """``load, test_name, severity, failure_count, passed``: one row per check of the warehouse as it was after each load.

    Critical checks pass at no failure; the warning counts sales of low quality and always passes.

    Rows and members may name in ``loaded`` the load (from 1 on) that brought them, and sales in ``replaced`` the load
    that changed them into another row; without these columns they belong to every load. Each check counts what a load
    changes and adds the changes up, so the history of a growing warehouse costs one pass over it.
    """
    spark, price = facts.sparkSession, F.col("sale_price_aud")
    sales = _dated(facts, "replaced")
    so_far = Window.partitionBy("event_hash").orderBy("load")                         # one row per load that changed the sale
    repeats = F.greatest(F.sum("change").over(so_far) - 1, F.lit(0))
    copies = _changes(sales.where(F.col("event_hash").isNotNull()), "event_hash").select("event_hash", "load", repeats.alias("repeats")) \
        .select("load", (F.col("repeats") - F.coalesce(F.lag("repeats").over(so_far), F.lit(0))).alias("change"))
    unmatched = _changes(_dated(raw_lines, "replaced")).unionByName(
        _changes(_dated(staged, "replaced")).withColumn("change", -F.col("change")))
    found = dict(zip(CHECKS, (
        _changes(sales.where(F.col("listing_id").isNull() | price.isNull() | (price <= 0))),
        copies.unionByName(_changes(sales.where(F.col("event_hash").isNull()))),
        _changes(unresolved_sales(sales, dimensions)), unmatched,
        _changes(sales.where(F.col("quality_score") < LOW_SCORE)))))
    changes = spark.range(FIRST_LOAD, FIRST_LOAD + loads).select(
        F.explode(F.array(*map(F.lit, found))).alias("test_name"), F.col("id").alias("load"), F.lit(0).cast("long").alias("change"))
    for name, change in found.items():
        changes = changes.unionByName(change.select(F.lit(name).alias("test_name"), "load", "change"))
    until = Window.partitionBy("test_name").orderBy("load")                           # one row per load
    severity = F.when(F.col("test_name") == "low_quality_fact_rows", "warning").otherwise("critical")
    return changes.where(F.col("load") < FIRST_LOAD + loads).groupBy("test_name", "load").agg(F.sum("change").alias("change")).select(
        "load", "test_name", severity.alias("severity"), F.sum("change").over(until).alias("failure_count")) \
        .withColumn("passed", (F.col("severity") == "warning") | (F.col("failure_count") == 0))


def record_checks(results: DataFrame, target: str, tested_on: dt.date, keep_days: int = KEEP_DAYS) -> DataFrame:
    """Store the results of a day under ``target``, drop those too old, then fail if a critical check failed.

    Testing a day again replaces its results. Returns the history.
    """
    day = F.lit(tested_on)
    history = results.select(day.alias("tested_on"), "test_name", "severity", "failure_count", "passed")
    stored = current_table(results.sparkSession, target, HISTORY_SCHEMA)
    if stored is not None:
        recent = (F.col("tested_on") != day) & (F.col("tested_on") >= F.date_sub(day, keep_days))
        history = stored.where(recent).unionByName(history)
    table = write_version(history.coalesce(1), target)            # a few rows for each day
    failed = table.where((F.col("tested_on") == day) & ~F.col("passed")).select("test_name", "failure_count").collect()
    if failed:
        failed.sort(key=lambda r: (*CHECKS, r.test_name).index(r.test_name))
        raise FailedChecks(f"{tested_on}: " + ", ".join(f"{r.test_name} ({r.failure_count})" for r in failed))
    return table
