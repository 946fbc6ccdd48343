"""CSV members of zip archives, unpacked on the executors.

Spark has no zip reader, so this is the one place where Python runs per
record: ``mapInPandas`` hands each task a batch of archives (binary rows,
for example from the ``binaryFile`` source) and the task emits one row per
line of every CSV member, including members of zips nested one level down.
A corrupt archive or member is reported beside the lines, not fatal, and bytes
that are not UTF-8 are left out of their line. An archive cannot be split, so a
task holds one archive and one chunk of its lines.
"""

from __future__ import annotations

import io
import lzma
import re
import struct
import sys
import zipfile
import zlib

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame

# Ship these functions to executors by value; tasks need only the standard library and pandas.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CHUNK_LINES = 10_000
MEMBER_FIELDS = "member_no int, member_path string, member_name string, line_no int, line string, damage string"
DAMAGE = (zipfile.BadZipFile, zlib.error, lzma.LZMAError, struct.error, EOFError, OSError, ValueError, RuntimeError)


def _csv_members(data: bytes, folder: str = ""):
    """(path, bytes, None) of every CSV member, and (path, None, fault) of what cannot be read; nested zips one level down."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(data))
        entries = archive.infolist()
    except DAMAGE as fault:
        yield folder.rstrip("/"), None, f"no readable archive: {fault}"
        return
    for entry in entries:
        low, path = entry.filename.lower(), folder + entry.filename
        nested = low.endswith(".zip") and not folder
        if not nested and not low.endswith(".csv"):
            continue
        try:
            payload = archive.read(entry)
        except DAMAGE as fault:
            yield path, None, f"no readable member: {fault}"
            continue
        if nested:
            yield from _csv_members(payload, f"{path}/")
        else:
            yield path, payload, None


def _text_lines(payload: bytes) -> list[str]:
    lines = re.split(r"\r\n|\n|\r", payload.decode("utf-8-sig", errors="ignore"))
    return lines if lines[-1] else lines[:-1]


def _unpack(batches):
    for pdf in batches:
        for *key, content in zip(*(pdf[c] for c in pdf.columns)):
            about = dict(zip(pdf.columns, key))
            for number, (path, payload, damage) in enumerate(_csv_members(bytes(content or b"")), 1):
                about |= {"member_no": number, "member_path": path, "member_name": path.rsplit("/", 1)[-1]}
                if damage:
                    yield pd.DataFrame([{**about, "line_no": None, "line": None, "damage": damage}])
                    continue
                lines = _text_lines(payload)
                for start in range(0, len(lines), CHUNK_LINES):
                    chunk = lines[start:start + CHUNK_LINES]
                    yield pd.DataFrame({**about, "line_no": range(start + 1, start + len(chunk) + 1), "line": chunk, "damage": None})


def unpack_archives(archives: DataFrame) -> DataFrame:
    """One row per line of every CSV member, and one per archive, inner zip or member that cannot be read.

    ``archives`` has binary ``content``; its other columns are repeated on each row. Members are numbered in the
    archive's order, as a path can occur twice. Where ``damage`` is set, the row tells what was skipped and why, and
    ``member_path`` is empty for the archive itself.
    """
    about = archives.drop("content")
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in about.schema), MEMBER_FIELDS])
    return archives.select(*about.columns, "content").mapInPandas(_unpack, schema)


def extract_members(archives: DataFrame) -> DataFrame:
    """The lines of ``archives`` (``archive_name, content``) alone, each with its member's path and name."""
    return unpack_archives(archives.select("archive_name", "content")).where("damage IS NULL") \
        .select("archive_name", "member_path", "member_name", "line_no", "line")


def read_archives(spark, path_glob: str) -> DataFrame:
    """Archives from storage as (archive_name, content, landed_at) via the ``binaryFile`` source."""
    from pyspark.sql import functions as F
    return (spark.read.format("binaryFile").load(path_glob)
            .select(F.regexp_extract("path", r"([^/]+)$", 1).alias("archive_name"), "content",
                    F.col("modificationTime").cast("timestamp_ntz").alias("landed_at")))
