"""Token counts of documents without tokenising each document.

No piece of the vocabulary continues past a space, so a text's tokens are those of its pre-tokens: runs of spaces with
the word behind them. Every distinct pre-token is tokenised once, and a document's count is the sum over its
pre-tokens of frequency times length in pieces.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.llm.common import read_columns

TOKEN_LIMIT = 4096
# The pre-tokens most frequent in a sample are sent to all tasks with their piece counts. This spares the shuffle its
# hottest keys and most of its rows; the result does not depend on which pre-tokens these are.
COMMON_PRETOKENS = 200_000
SAMPLE_DOCUMENTS = 20_000

_SPACED = re.compile(r" +[^ ]*")


@lru_cache(maxsize=1)
def piece_model(path: str) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_file=path)


def pretokens(text: str) -> list[str]:
    """The pre-tokens of a text, each without its first space, which the tokenizer puts back.

    The vocabulary writes a space as U+2581, so that character separates as well.
    """
    if not text:
        return []
    text = text.replace("▁", " ")
    parts = text.split(" ")
    return parts if "" not in parts else [p[1:] for p in _SPACED.findall(" " + text)]


def count_pieces(model: sentencepiece.SentencePieceProcessor, tokens: list[str]) -> list[int]:
    """Pieces of each pre-token; the empty one is a single space at the end of a text."""
    return [len(ids) if token else 1 for token, ids in zip(tokens, model.encode(tokens, num_threads=1), strict=True)]


def _common_pretokens(docs: DataFrame, model_path: str) -> dict[str, int]:
    """Piece counts of at most ``COMMON_PRETOKENS`` pre-tokens."""
    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = Counter()
            for text in batch.column(0):
                found.update(set(pretokens(text.as_py() or "")))
            yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.string()), pa.array(list(found.values()), pa.int64())],
                                             names=["pretoken", "n"])
    share = min(1.0, SAMPLE_DOCUMENTS / max(1, docs.count()))
    frequent = docs.select("text").sample(share, seed=7).mapInArrow(frequencies, "pretoken string, n long") \
        .groupBy("pretoken").agg(F.sum("n").alias("n")).filter("n > 1").orderBy(F.desc("n"), "pretoken") \
        .limit(COMMON_PRETOKENS).select("pretoken").toArrow().column(0).to_pylist()
    return dict(zip(frequent, count_pieces(piece_model(model_path), frequent), strict=True))


def count_tokens(docs: DataFrame, model_path: str) -> DataFrame:
    """``doc_id, n_bytes, n_tokens`` for every row of ``docs``.

    A null or empty text has 0 tokens, repeated rows are counted each, null ids stay null, and other columns are not
    read. Special strings inside a text are ordinary text to this vocabulary.
    """
    common = docs.sparkSession.sparkContext.broadcast(_common_pretokens(docs, model_path))

    def document_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row per document with what its common pre-tokens give, then a row for each of its other pre-tokens."""
        known = common.value
        for batch in batches:
            total, sizes, rest, frequency, per_document = [], [], [], [], []
            for value in batch.column("text"):
                text, tokens, before = value.as_py() or "", 0, len(rest)
                for token, n in Counter(pretokens(text)).items():
                    pieces = known.get(token)
                    if pieces is None:
                        rest.append(token)
                        frequency.append(n)
                    else:
                        tokens += n * pieces
                total.append(tokens)
                sizes.append(len(text.encode()))
                per_document.append(len(rest) - before)
            row_id = batch.column("row_id").to_numpy()
            yield pa.RecordBatch.from_arrays(
                [batch.column("row_id"), batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.nulls(len(batch), pa.string()),
                 pa.array(total, pa.int64())], names=names)
            for at in range(0, len(rest), 50_000):
                part = slice(at, at + 50_000)
                empty = pa.nulls(len(rest[part]), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(row_id, per_document)[part]), empty, empty, pa.array(rest[part], pa.string()),
                     pa.array(frequency[part], pa.int64())], names=names)

    def count_each_once(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Turn frequencies into tokens. Equal pre-tokens arrive together, so each is tokenised once."""
        model, last = piece_model(model_path), {}
        for batch in batches:
            keys = batch.column("pretoken").dictionary_encode()
            tokens = keys.dictionary.to_pylist()
            new = [t for t in tokens if t not in last]
            pieces = last | dict(zip(new, count_pieces(model, new), strict=True))
            lengths = np.array([pieces[t] for t in tokens] + [1])
            codes = keys.indices.fill_null(len(tokens)).to_numpy(zero_copy_only=False)
            last = {tokens[-1]: pieces[tokens[-1]]} if tokens else last
            yield pa.RecordBatch.from_arrays(
                [batch.column("row_id"), batch.column("doc_id"), batch.column("n_bytes"),
                 pa.array(batch.column("n").to_numpy() * lengths[codes])], names=["row_id", "doc_id", "n_bytes", "n"])

    names = ["row_id", "doc_id", "n_bytes", "pretoken", "n"]
    frequencies = docs.select(F.monotonically_increasing_id().alias("row_id"), F.col("doc_id").cast("long"), "text") \
        .mapInArrow(document_frequencies, "row_id long, doc_id long, n_bytes long, pretoken string, n long")
    key = F.when(F.col("pretoken").isNull(), F.col("row_id")).otherwise(F.xxhash64("pretoken"))
    counted = frequencies.repartition(key).sortWithinPartitions("pretoken") \
        .mapInArrow(count_each_once, "row_id long, doc_id long, n_bytes long, n long")
    return counted.groupBy("row_id").agg(F.max("doc_id").alias("doc_id"), F.max("n_bytes").alias("n_bytes"),
                                         F.sum("n").alias("n_tokens")).drop("row_id")


def document_token_counts(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Tokens of every document in the 32k piece vocabulary, and whether they exceed a context of 4096."""
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    counts = count_tokens(read_columns(spark, tables_dir, "documents", ["doc_id", "text"]), path)
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
