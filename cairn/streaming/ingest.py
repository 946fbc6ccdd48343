"""Incremental ingestion of landed dispatch report files with Structured Streaming.

A file stream picks up newly landed report lines. Each micro-batch parses the
report members it touches, appends their price and demand rows to a log, and
stores for each landing day it touches which rows won that day. A day's
snapshot of the interval table is the latest row of each (region, interval) up
to that day, so a file that arrives late changes the snapshots from its own
landing day on. The log is read only for the days of a batch; the stored days
are put together from time to time, so reading the table costs what it holds.

Replayed batches, restarts and new checkpoints store the same days again,
which changes nothing. No watermark is used, because one would drop late
corrections.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cairn.plans.dispatch import merge_intervals, parse_members
from cairn.session import checkpoint_root
from cairn.sources.versioned import version_path, versions


WINNER = ("landed_at", "member_name", "demand_mw", "dispatch_price_mwh")
LINES_PER_TASK = 100_000     # report lines that one task sorts and parses, so that its memory does not grow with the batch
COMPACT_AFTER = 20           # stored changes after which all days are written together


def append_batch(source: str, schema: StructType, target: str):
    """A ``foreachBatch`` function that adds one micro-batch of report lines to the log and the days under ``target``.

    The lines of one member may land in several batches, while its headers
    and values belong together. So every member that the batch touches is read
    again in full from ``source``; the range of member names lets the scan skip
    the other files. ``lines_read`` tells later parses of a member from earlier ones.
    """
    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        names = batch.agg(F.min("member_name").alias("low"), F.max("member_name").alias("high")).first()
        if names["low"] is None:
            return
        lines = (spark.read.schema(schema).parquet(source)
                 .where(F.col("member_name").between(names["low"], names["high"]))
                 .join(batch.select("member_name").distinct(), "member_name", "left_semi"))
        lines = lines.repartition(max(spark.sparkContext.defaultParallelism, -(-lines.count() // LINES_PER_TASK)), "member_name")
        read = lines.groupBy("member_name").agg(F.count(F.lit(1)).alias("lines_read"))
        parse_members(lines).join(read, "member_name").withColumn("landed_on", F.to_date("landed_at")) \
            .write.mode("append").parquet(f"{target}/log")
        store_days(spark, target, [r.day for r in batch.select(F.to_date("landed_at").alias("day")).distinct().collect()])
    return run


def store_days(spark: SparkSession, target: str, days: list[dt.date]) -> None:
    """Store the winning rows of these landing days, from the fullest parse of every member of the log.

    A row without a region marks each day, so that a day without any complete interval is known as well.
    """
    log = spark.read.parquet(f"{target}/log").where(F.col("landed_on").isin(days))
    fullest = log.groupBy("member_name").agg(F.max("lines_read").alias("lines_read"))
    winners = (log.join(fullest, ["member_name", "lines_read"], "left_semi")
               .groupBy("landed_on", "region_id", "settlement_date").agg(F.max(F.struct(*WINNER)).alias("row"))
               .select("landed_on", "region_id", "settlement_date", "row.*"))
    marks = spark.createDataFrame([(day,) for day in days], "landed_on date")
    taken = versions(spark, f"{target}/days", unfinished=True)
    revision = taken[-1] + 1 if taken else 1
    winners.unionByName(marks, allowMissingColumns=True).withColumn("revision", F.lit(revision)) \
        .write.parquet(version_path(f"{target}/days", revision))
    whole = versions(spark, f"{target}/all-days")
    if revision - (whole[-1] if whole else 0) >= COMPACT_AFTER:
        stored_days(spark, target).write.parquet(version_path(f"{target}/all-days", revision))


def stored_days(spark: SparkSession, target: str) -> DataFrame:
    """The winning rows of every landing day, each day as it was stored last."""
    whole = versions(spark, f"{target}/all-days")[-1:]
    since = [v for v in versions(spark, f"{target}/days") if not whole or v > whole[0]]
    rows = spark.read.parquet(*[version_path(f"{target}/all-days", v) for v in whole], *[version_path(f"{target}/days", v) for v in since])
    last = rows.groupBy("landed_on").agg(F.max("revision").alias("revision"))
    return rows.join(F.broadcast(last), ["landed_on", "revision"], "left_semi")      # one row per day


def interval_table(spark: SparkSession, target: str, as_of: dt.date | None = None) -> DataFrame:
    """The keyed interval table under ``target``, now or as made from all files landed up to a day."""
    rows = stored_days(spark, target).where(F.col("region_id").isNotNull())
    return merge_intervals(rows if as_of is None else rows.where(F.col("landed_on") <= F.lit(as_of)))


def daily_snapshots(days: DataFrame) -> DataFrame:
    """What each landing day added to the interval table and corrected in it, with the table's size and mean price.

    A key has one row per day on which it was reported, and each is compared with the one before. Sizes and means are
    running sums over the days, so no snapshot is built to describe it.
    """
    before = Window.partitionBy("region_id", "settlement_date").orderBy("landed_on")
    values, price = F.struct("demand_mw", "dispatch_price_mwh"), F.col("dispatch_price_mwh")
    changes = days.where(F.col("region_id").isNotNull()).select(
        "landed_on", F.lag(values).over(before).isNull().alias("is_new"), (F.lag(values).over(before) != values).alias("is_other"),
        (price - F.coalesce(F.lag(price).over(before), F.lit(0))).alias("gain"))
    per_day = changes.groupBy("landed_on").agg(F.count_if("is_new").alias("added"), F.count_if("is_other").alias("corrected"),
                                               F.sum("gain").alias("gain"))
    landed = days.select("landed_on").distinct().join(per_day, "landed_on", "left").na.fill(0, ["added", "corrected"])
    so_far = Window.orderBy("landed_on")                                             # one row per day
    return landed.select("landed_on", "added", "corrected", F.sum("added").over(so_far).alias("intervals"), F.sum("gain").over(so_far).alias("total")) \
        .select(F.col("landed_on").alias("snapshot_date"), "intervals", "added", "corrected",
                F.try_divide(F.col("total").cast("double"), F.col("intervals")).alias("mean_price_mwh"))


def run_incremental_ingest(spark: SparkSession, source: str, schema: StructType, target: str,
                           checkpoint: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every file landed under ``source`` that the checkpoint has not seen, then stop.

    ``source`` holds Parquet files of report lines (member_name, line_no,
    landed_at, line, ...). Returns the current interval table.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    query = (reader.parquet(source).writeStream.foreachBatch(append_batch(source, schema, target))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    if not versions(spark, f"{target}/days"):      # nothing has landed yet
        return merge_intervals(parse_members(spark.read.schema(schema).parquet(source)))
    return interval_table(spark, target)


def _stream(spark: SparkSession, root: str) -> tuple[DataFrame, str]:
    """Pass the stored report lines through the stream; returns the interval table and where its days are."""
    # As a pattern, the name may be a single file as well as a folder; a stream takes a plain path for a folder.
    source = f"{root.rstrip('/')}/{{dispatch_lines.parquet}}"
    run = f"{checkpoint_root(spark)}/dispatch-ingest-{uuid.uuid4().hex}"
    return run_incremental_ingest(spark, source, spark.read.parquet(source).schema, f"{run}/intervals", f"{run}/stream"), f"{run}/intervals"


def dispatch_intervals(spark: SparkSession, root: str) -> DataFrame:
    """The keyed interval table after the stored report lines have passed through the stream."""
    return _stream(spark, root)[0]


def dispatch_interval_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """The interval table day by day, as the stored report lines landed."""
    return daily_snapshots(stored_days(spark, _stream(spark, root)[1]))
