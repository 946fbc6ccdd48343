"""Document fingerprints that tell equal texts apart from edited ones and show where an edit lies.

A fingerprint is a hash tree. The leaves are passages (sentences, long ones cut), then come paragraphs, sections and
the root. Equal roots mean equal texts; below differing nodes only, the comparison goes on to the leaves.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.llm.common import read_columns

PASSAGE_CHARS = 48           # longer sentences are cut, counting from their start
SECTION_PARAGRAPHS = 8       # a section ends after so many paragraphs on average, or at an empty line
BLOCK_DOCUMENTS = 4_000
MAX_BLOCKS = 1_000

_SENTENCE_END = re.compile(r"(?<=[.!?]\s)")


def _digest(data: bytes) -> bytes:
    return xxhash.xxh3_128_digest(data)


def fingerprint(text: str) -> str:
    """``root/section:paragraph.passage.passage:paragraph.passage/section...``, each node in hexadecimal.

    The root has 128 bits, the nodes below it are shortened; a passage ends with two digits for its length. A
    paragraph's own text decides whether a section ends with it, so an edit does not move the later sections.
    """
    sections, paragraphs, nodes = [], [], []
    lines = text.split("\n")
    for number, line in enumerate(lines):
        parts = [part[i:i + PASSAGE_CHARS] for part in _SENTENCE_END.split(line) for i in range(0, len(part), PASSAGE_CHARS)]
        passages = [_digest(part.encode()) for part in parts]
        paragraph = _digest(b"".join(passages))
        nodes.append(paragraph)
        paragraphs.append(".".join([paragraph[:4].hex(), *(f"{p[:3].hex()}{len(part):02x}" for p, part in zip(passages, parts, strict=True))]))
        if not line or paragraph[-1] % SECTION_PARAGRAPHS == 0 or number == len(lines) - 1:
            section = _digest(b"".join(nodes))
            sections.append((section, ":".join([section[:4].hex(), *paragraphs])))
            paragraphs, nodes = [], []
    return "/".join([_digest(b"".join(s for s, _ in sections)).hex(), *(s for _, s in sections)])


def _chars(node: str) -> int:
    """Characters below a node, by the lengths of its passages."""
    return sum(int(part.partition(":")[0][-2:], 16) for part in node.split(".")[1:])


def likeness(one: str, other: str) -> float:
    """Share of the text that two fingerprints have in common, from 0 to 1."""
    if one.partition("/")[0] == other.partition("/")[0]:
        return 1.0
    mine, theirs = one.split("/")[1:], other.split("/")[1:]
    size, shared = sum(map(_chars, mine + theirs)), 0
    for children in (":", ".", None):            # sections, then paragraphs, then passages
        a, b = Counter(mine), Counter(theirs)
        common = a & b
        shared += sum(n * (_chars(node) if children else int(node[-2:], 16)) for node, n in common.items())
        if children:
            mine, theirs = ([child for node in (side - common).elements() for child in node.split(children)[1:]]
                            for side in (a, b))
    return min(1.0, 2 * shared / size) if size else 0.0


def edit_text(text: str, following: str) -> str:
    """``text`` with its last third replaced by the beginning of another text."""
    third = len(text) // 3
    return text[:len(text) - third] + following[:third]


def with_next_text(docs: DataFrame) -> DataFrame:
    """Rows of ``doc_id, text`` dealt into sorted blocks that each end with the first row of the next block.

    The order is by descending id, null ids last, equal ids by a hash of their text. The last row is followed by the
    first. Every text is moved once, and no task needs to see more than one block.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    keyed = docs.withColumn("text_key", F.xxhash64("text"))
    blocks = min(MAX_BLOCKS, docs.count() // BLOCK_DOCUMENTS + 1)
    cuts = docs.agg(F.percentile_approx("doc_id", [i / blocks for i in range(1, blocks)] or [0.5], 10_000)).first()[0] or []
    number = F.size(F.filter(F.array(*map(F.lit, sorted(set(cuts)))).cast("array<long>"), lambda cut: cut >= F.col("doc_id")))
    keyed = keyed.withColumn("block", F.when(F.col("doc_id").isNull(), blocks + 1).otherwise(number))
    first = F.struct(F.coalesce("doc_id", F.lit(-(1 << 63))).alias("sort_id"), (-F.col("text_key")).alias("k"), "doc_id", "text_key")
    starts = keyed.groupBy("block").agg(F.max(first).alias("s")).orderBy("block").collect()    # one row per block
    guests = [(at["s"]["doc_id"], at["s"]["text_key"], before["block"])
              for before, at in zip(starts, [*starts[1:], *starts[:1]], strict=True)]
    target = docs.sparkSession.createDataFrame(guests, "g_id long, g_key long, g_block int")
    borrowed = keyed.join(F.broadcast(target), F.col("doc_id").eqNullSafe(F.col("g_id")) & (F.col("text_key") == F.col("g_key"))) \
        .dropDuplicates(["g_block"]).select("doc_id", "text", "text_key", F.col("g_block").alias("block"), F.lit(1).alias("guest"))
    return keyed.withColumn("guest", F.lit(0)).unionByName(borrowed).repartition(max(1, len(starts)), "block") \
        .sortWithinPartitions("block", "guest", F.desc_nulls_last("doc_id"), "text_key")


def _fingerprint_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fingerprints along the sorted rows; each row waits for the text that follows it."""
    waiting = None
    for batch in batches:
        rows = []
        for doc_id, value, guest in zip(batch.column("doc_id").to_pylist(), batch.column("text"),
                                        batch.column("guest").to_pylist(), strict=True):
            text = value.as_py()
            mark = fingerprint(text)
            if waiting:
                before_id, before, before_mark = waiting
                edited = edit_text(before, text)
                edited_mark = fingerprint(edited)
                rows.append((before_id, len(before), hashlib.sha256(edited.encode()).hexdigest(), before_mark, edited_mark,
                             likeness(before_mark, edited_mark), likeness(before_mark, mark)))
            waiting = None if guest else (doc_id, text, mark)
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(zip(*rows, strict=True), _OUTPUT.types, strict=True)],
                                             schema=_OUTPUT)


_OUTPUT = pa.schema([("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()), ("fingerprint", pa.string()),
                     ("edited_fingerprint", pa.string()), ("near_edited", pa.float64()), ("near_next", pa.float64())])


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text and of an edited version of it, with their likeness to each other and to the next text.

    Needs ``doc_id`` and ``text``; a null text counts as empty, repeated rows each follow their copy, and an empty
    table gives no rows.
    """
    return with_next_text(docs).mapInArrow(
        _fingerprint_rows, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
                           "near_edited double, near_next double")


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document."""
    return fingerprint_documents(read_columns(spark, tables_dir, "documents", ["doc_id", "text"]))
