"""CSV records that may run over several lines, from files that Spark reads in splits.

Whether a line feed ends a record depends on the quotes before it, which may lie in another split. Each task counts
the quotes and lines of its splits; the counts of a file's splits, one row each, are summed up; then every line knows
whether it starts a record, and which one. Only records of several lines are shuffled to be put together, so a large
file never lands in one task. Counting works for files that double the quotes inside quoted fields, as the standard
format does.
"""

from __future__ import annotations

import sys
import uuid
from collections.abc import Iterator, Sequence
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cairn.operators.joins import join_checked

# Ship these functions to executors by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FIELD_BORDER = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'       # commas outside quotes


def split_fields(record: Column | str) -> Column:
    """The fields of a record as text: unquoted, blank fields as ''."""
    return F.transform(F.split(record, FIELD_BORDER), lambda f: F.replace(F.regexp_replace(f, r'^"|"\z', ""), F.lit('""'), F.lit('"')))


def read_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Every line with the path and name of its file and where its split starts."""
    return spark.read.option("lineSep", "\n").text(list(paths)).select(
        "value", F.col("_metadata.file_path").alias("source_path"), F.col("_metadata.file_name").alias("source_file"),
        F.col("_metadata.file_block_start").alias("split"))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the lines of each split; ``open`` tells whether the quotes before a line are odd, ``even`` how many lines
    up to this one have even quotes before them."""
    key, lines, quotes, even = None, 0, 0, 0
    for batch in batches:
        starts, paths = batch["split"].to_numpy(), batch["source_path"].dictionary_encode()
        codes, own = paths.indices.to_numpy(), pc.count_substring(batch["value"], '"').to_numpy().astype("int64")
        line, before, evens = (np.empty(len(batch), dtype="int64") for _ in range(3))
        borders = np.flatnonzero((np.diff(starts) != 0) | (np.diff(codes) != 0)) + 1
        for a, b in zip([0, *borders], [*borders, len(batch)], strict=True):
            if a == b:
                continue
            if key != (new := (paths.dictionary[codes[a]].as_py(), starts[a])):
                key, lines, quotes, even = new, 0, 0, 0
            line[a:b] = lines + np.arange(1, b - a + 1)
            before[a:b] = quotes + np.cumsum(own[a:b]) - own[a:b]
            evens[a:b] = even + np.cumsum(before[a:b] % 2 == 0)
            lines, quotes, even = lines + b - a, quotes + int(own[a:b].sum()), int(evens[b - 1])
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(line), pa.array(before % 2 == 1), pa.array(own % 2 == 1), pa.array(evens)],
                                         names=[*batch.schema.names, "line", "open", "odd", "even"])


def csv_records(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """``source_path, source_file, record_number, first_line, last_line, text, fields`` of every record of the files.

    Records and lines are numbered from 1, the header being record 1. A byte-order mark and carriage returns before
    line feeds are left out.
    """
    lines = read_lines(spark, paths).mapInArrow(
        _count, "value string, source_path string, source_file string, split long, line long, open boolean, odd boolean, even long")
    # One row per split of a file.
    splits = lines.groupBy("source_path", "split").agg(
        F.max("line").alias("lines"), F.max("even").alias("evens"), F.max_by(F.col("open") != F.col("odd"), "line").cast("int").alias("flips"))
    earlier = Window.partitionBy("source_path").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("inside", F.coalesce(F.sum("flips").over(earlier), F.lit(0)) % 2 == 1)
    begun = F.when(F.col("inside"), F.col("lines") - F.col("evens")).otherwise(F.col("evens"))
    offsets = splits.select("source_path", "split", "inside", F.coalesce(F.sum("lines").over(earlier), F.lit(0)).alias("lines_before"),
                            F.coalesce(F.sum(begun).over(earlier), F.lit(0)).alias("records_before"))
    placed = join_checked(lines, offsets, ["source_path", "split"]).select(
        "source_path", "source_file", "value", (F.col("open") == F.col("inside")).alias("begins"), "odd",
        (F.col("lines_before") + F.col("line")).alias("line"),
        (F.col("records_before") + F.when(F.col("inside"), F.col("line") - F.col("even")).otherwise(F.col("even"))).alias("record_number"))
    alone = F.col("begins") & ~F.col("odd")
    record = ["source_path", "source_file", "record_number"]
    parts = F.array_sort(F.collect_list(F.struct("line", "value")))
    joined = placed.where(~alone).groupBy(*record).agg(
        F.min("line").alias("first_line"), F.max("line").alias("last_line"), F.array_join(parts["value"], "\n").alias("text"))
    single = placed.where(alone).select(*record, F.col("line").alias("first_line"), F.col("line").alias("last_line"), F.col("value").alias("text"))
    text = F.regexp_replace("text", r"\A\x{FEFF}|\r\z", "")
    return single.unionByName(joined).select(*record, "first_line", "last_line", text.alias("text"), split_fields(text).alias("fields"))


def csv_field(value: Column | str) -> Column:
    """A value as a CSV field: '' for NULL, in quotes only where it holds a comma, a quote or a line break."""
    text = F.coalesce(value, F.lit(""))
    return F.when(text.rlike('[,"\r\n]'), F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))).otherwise(text)


def write_named_files(records: DataFrame, folder: str) -> list[str]:
    """Write one text file under ``folder`` for each ``file_name`` and return the paths.

    ``records`` has ``file_name, position, value``; a file holds its values by position, each ended by a line feed. One
    task writes a file, as a stream that is sorted on disk where it exceeds memory. An existing file is an error.
    """
    parts = f"{folder.rstrip('/')}/.parts-{uuid.uuid4().hex}"
    records.repartition("file_name").sortWithinPartitions("file_name", "position").select("file_name", "value") \
        .write.partitionBy("file_name").text(parts)
    spark = records.sparkSession
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    fs = hadoop.Path(parts).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    paths = []
    for part in fs.globStatus(hadoop.Path(f"{parts}/file_name=*/part-*")):
        name = unquote(part.getPath().getParent().getName().removeprefix("file_name="))
        paths.append(f"{folder.rstrip('/')}/{name}")
        if not fs.rename(part.getPath(), hadoop.Path(paths[-1])):
            raise FileExistsError(paths[-1])
    fs.delete(hadoop.Path(parts), True)                  # what is left are this call's own empty folders
    return paths
