"""Helpers shared by the corpus operators: stored intermediate tables, words, row-wise Arrow functions."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cairn.session import configured_root, materialise

# A word is a run of characters other than space and the five ASCII line and tab controls.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Spark and Arrow types of the fields that row functions return.
TYPES = {"long": (T.LongType(), pa.int64()), "int": (T.IntegerType(), pa.int32()),
         "double": (T.DoubleType(), pa.float64()), "string": (T.StringType(), pa.string()),
         "boolean": (T.BooleanType(), pa.bool_()), "binary": (T.BinaryType(), pa.binary()),
         "array<long>": (T.ArrayType(T.LongType()), pa.list_(pa.int64())),
         "array<int>": (T.ArrayType(T.IntegerType()), pa.list_(pa.int32()))}


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back.

    Later steps then read the stored rows instead of running the text functions again, also after an executor
    is lost. A session without ``spark.checkpoint.dir`` gets a temporary folder only when it runs on one machine.
    """
    spark = df.sparkSession
    if not configured_root(spark):
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; name a folder that every executor can reach")
        spark.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="cairn-checkpoints-"))
    return materialise(df, name)


def words_of(text: str) -> list[bytes]:
    """The words of ``text`` as UTF-8 bytes; splitting bytes separates at exactly the ASCII white space."""
    return text.encode().split()


def row_function(work: Callable[[object], tuple], returns: str) -> Callable[..., Column]:
    """A column function that applies ``work`` to each value of one column and returns its tuple as a struct.

    Only that column travels to Python, in Arrow batches; all other columns stay in the JVM.
    """
    fields = [tuple(field.split()) for field in returns.split(",")]

    def run(column: pa.Array) -> pa.Array:
        rows = [work(value.as_py()) for value in column]
        values = zip(*rows, strict=True) if rows else [[] for _ in fields]
        return pa.StructArray.from_arrays(
            [pa.array(v, type=TYPES[kind][1]) for v, (_, kind) in zip(values, fields, strict=True)],
            names=[name for name, _ in fields])
    return F.arrow_udf(run, T.StructType([T.StructField(name, TYPES[kind][0]) for name, kind in fields]))


def read_columns(spark: SparkSession, tables_dir: str, table: str, columns: Sequence[str]) -> DataFrame:
    """Only ``columns`` of a stored table, so the scan reads nothing else."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{table}.parquet").select(*columns)
