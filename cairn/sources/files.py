"""Landed CSV files: exact header checks, all-text scans with line lineage, and a load ledger.

Files are read by Spark's own readers on the executors; the driver only
sees per-file metadata (one row per file: header problems, checksums).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.operators.joins import join_checked
from cairn.sources.csv_records import csv_records, read_lines, split_fields
from cairn.sources.tables import path_exists


def file_headers(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """The first line of every file, as (source_path, source_file, names).

    Only the split that starts each file is searched, and only its first
    line is kept; the names are split on commas outside quotes, unquoted and
    stripped of a byte-order mark.
    """
    text = read_lines(spark, paths).withColumn("__id", F.monotonically_increasing_id())
    first = (text.where(F.col("split") == 0).groupBy("source_path", "source_file")
             .agg(F.min_by("value", "__id").alias("header")))
    return first.select("source_path", "source_file", split_fields(F.regexp_replace("header", r"\A\x{FEFF}|\r\z", "")).alias("names"))


def check_headers(spark: SparkSession, paths: Sequence[str], columns: Sequence[str]) -> None:
    """Fail unless every file's header equals ``columns`` exactly, in name and order.

    The error lists each bad file's missing and unexpected names.
    """
    expected = F.array(*[F.lit(c) for c in columns])
    bad = (file_headers(spark, paths)
           .where(~(F.col("names") == expected))
           .select("source_file", F.array_except(expected, "names").alias("missing"),
                   F.array_except("names", expected).alias("unexpected"))
           .collect())  # one row per mismatching file
    if bad:
        detail = "; ".join(f"{r.source_file}: missing {list(r.missing)}, unexpected {list(r.unexpected)}"
                           for r in bad)
        raise ValueError(f"header check failed: {detail}")


def scan_raw_csv(spark: SparkSession, paths: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Every field as text plus the lineage of its record, after checking the headers.

    A record may run over several lines. ``source_line`` is its first line and ``last_line`` its last (the header is
    line 1), ``source_row_number`` its place among the records. A blank field stays '' (it is data, not missing) while
    the absent trailing fields of a truncated record are NULL. Files of one name in different folders are numbered
    apart.
    """
    return _scan_records(spark, paths, columns).drop("source_path")


def _scan_records(spark: SparkSession, paths: Sequence[str], columns: Sequence[str]) -> DataFrame:
    check_headers(spark, paths, columns)
    return csv_records(spark, paths).where(F.col("record_number") > 1).select(
        *[F.get("fields", i).alias(c) for i, c in enumerate(columns)], "source_file",
        F.col("first_line").cast("int").alias("source_line"), F.col("last_line").cast("int").alias("last_line"),
        F.col("record_number").alias("source_row_number"), "source_path")


def scan_keyed_csv(spark: SparkSession, paths: Sequence[str], key_pattern: str, key_name: str,
                   required: Sequence[str], rename: dict[str, str] | None = None) -> DataFrame:
    """One file per key (for example a region and month): headers normalised, key taken from the file name.

    Header names are trimmed and lower-cased before ``required`` is checked
    (case is ignored); ``rename`` maps normalised names to output names. Each
    file is read by its own header, also where files share a name. Blank and
    absent fields are NULL.
    """
    heads = file_headers(spark, paths).select(
        "source_path", "source_file", F.transform("names", lambda n: F.lower(F.trim(n))).alias("names"))
    req = F.array(*[F.lit(c.lower()) for c in required])
    bad = heads.where(F.size(F.array_except(req, "names")) > 0).select(
        "source_file", F.array_except(req, "names").alias("missing")).collect()  # one row per bad file
    if bad:
        raise ValueError("missing required columns: " + "; ".join(f"{r.source_file}: {list(r.missing)}" for r in bad))
    listed = heads.select(F.posexplode("names").alias("at", "name")).groupBy("name").agg(F.min("at").alias("at")) \
        .orderBy("at", "name").collect()  # one row per column
    records = join_checked(csv_records(spark, paths).where(F.col("record_number") > 1), heads.drop("source_file"), "source_path")

    def field(name: str) -> Column:
        return F.nullif(F.get("fields", F.array_position("names", F.lit(name)).cast("int") - 1), F.lit(""))
    return records.select(*[field(c.name).alias((rename or {}).get(c.name, c.name)) for c in listed], "source_file",
                          F.regexp_extract("source_file", key_pattern, 1).alias(key_name))


def file_checksums(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """SHA-256 of each file's bytes, computed on the executors."""
    return (spark.read.format("binaryFile").load(list(paths))
            .select(F.regexp_extract("path", r"([^/]+)$", 1).alias("file_name"), F.col("path"),
                    F.col("_metadata.file_path").alias("source_path"), F.sha2("content", 256).alias("sha256"), F.col("length").alias("byte_count")))


def load_batch_once(spark: SparkSession, paths: Sequence[str], columns: Sequence[str], ledger_path: str,
                    raw_path: str, source_system: str, force: bool = False,
                    load_time: dt.datetime | None = None) -> DataFrame:
    """Store the raw rows of files whose content is not yet loaded, and record every file in the ledger.

    A file whose SHA-256 is already ``loaded`` in the ledger is skipped
    unless ``force``; of files with equal content in one run the first is
    loaded. The raw table is partitioned by that SHA-256 (``file_sha256``), so
    loading a file again, forced or after a failure, replaces its rows.
    Returns this run's ledger rows (name, SHA-256, source, load time, row
    count, status).
    """
    load_time = load_time or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    sums = file_checksums(spark, paths)
    new = sums
    if not force and path_exists(spark, ledger_path):
        seen = spark.read.parquet(ledger_path).where(F.col("status") == "loaded").select("sha256").distinct()
        new = sums.join(seen, "sha256", "left_anti")
    # One row per file to load. Kept as values, so that appending to the ledger cannot change what was chosen.
    chosen = [(r.path, r.source_path, r.sha256) for r in
              new.groupBy("sha256").agg(F.min_by(F.struct("path", "source_path"), "path").alias("f")).select("f.*", "sha256").collect()]
    todo = spark.createDataFrame(chosen, "path string, source_path string, file_sha256 string")
    counts = spark.createDataFrame([], "file_sha256 string, rows long")
    if chosen:
        (_scan_records(spark, [path for path, _, _ in chosen], columns)
         .join(todo.drop("path"), "source_path").drop("source_path")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("file_sha256").parquet(raw_path))
        counts = (spark.read.parquet(raw_path).join(todo.select("file_sha256"), "file_sha256", "left_semi")
                  .groupBy("file_sha256").agg(F.count(F.lit(1)).alias("rows")))
    loaded = todo.join(counts, "file_sha256", "left").select("path", F.coalesce("rows", F.lit(0)).alias("rows"))
    out = sums.join(loaded, "path", "left").select(
        "file_name", "sha256", F.lit(source_system).alias("source_system"),
        F.lit(load_time).cast("timestamp_ntz").alias("loaded_at"), F.coalesce("rows", F.lit(0)).cast("long").alias("row_count"),
        F.when(F.col("rows").isNotNull(), "loaded").otherwise("skipped").alias("status"))
    out.write.mode("append").parquet(ledger_path)
    return spark.read.parquet(ledger_path).where(F.col("loaded_at") == F.lit(load_time).cast("timestamp_ntz"))
