"""Tables kept as complete Parquet versions under one folder.

Parquet has no in-place merge, so a keyed table is updated by writing a
complete new version to ``<target>/v=<number>``; the highest complete version
(one with a ``_SUCCESS`` marker) is current, and readers never see a partial
write.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

VERSION_PREFIX = "v="


def versions(spark: SparkSession, target: str, unfinished: bool = False) -> list[int]:
    """Complete version numbers under ``target``, or all of them (a listing of directory names, on the driver)."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(target)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    out = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(VERSION_PREFIX) and \
                (unfinished or fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS"))):
            out.append(int(name[len(VERSION_PREFIX):]))
    return sorted(out)


def version_path(target: str, version: int) -> str:
    return f"{target}/{VERSION_PREFIX}{version:010d}"


def last_version(spark: SparkSession, target: str, unfinished: bool = False) -> int | None:
    """The highest complete version number under ``target``, or the highest of all; None if there is none.

    The file system lists and sorts the names, so only the last one comes to the driver.
    """
    plain = re.sub(r"([\\\[\]{}*?])", r"\\\1", target)          # the folder's own name is no pattern
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{plain}/{VERSION_PREFIX}*" + ("" if unfinished else "/_SUCCESS"))
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    if not found:
        return None
    last = found[len(found) - 1].getPath()
    return int((last if unfinished else last.getParent()).getName()[len(VERSION_PREFIX):])


def current_table(spark: SparkSession, target: str, schema: str | None = None) -> DataFrame | None:
    """The latest complete version under ``target``, or None before the first write. A known ``schema`` spares reading it."""
    last = last_version(spark, target)
    reader = spark.read.schema(schema) if schema else spark.read
    return None if last is None else reader.parquet(version_path(target, last))


def write_version(table: DataFrame, target: str) -> DataFrame:
    """Write ``table`` as the next version under ``target`` and return it as stored.

    A broken-off write keeps its number, so the next one never meets its files. Of two writers at once one fails.
    """
    path = version_path(target, (last_version(table.sparkSession, target, unfinished=True) or 0) + 1)
    table.write.mode("errorifexists").parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)
