"""Where the passages of a test set occur in a corpus, found through a positional inverted index of the corpus.

The index holds, for each segment of documents and each word, the positions of the word. A passage is looked up as
windows of consecutive words: the positions of a window's rarest word give the places where it could start, and the
position lists of its other words, shifted by their place in the window, are intersected with them from the rarest on.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.llm.common import read_columns, stored

WINDOW_WORDS = 10
SEGMENT_BYTES = 1 << 23      # text of one segment, unless a single document is longer
BLOCK_WORDS = 1_000_000      # words of the passages that are looked up at once
CANDIDATES = 1 << 21         # possible starts that are held in memory at once

# A word is a run of ASCII digits, letters and all characters beyond ASCII; A-Z count as a-z.
_WORD_BYTES = bytes(b | 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))

INDEX = pa.schema([("segment", pa.int64()), ("word", pa.string()), ("positions", pa.list_(pa.int32())),
                   ("doc_ids", pa.list_(pa.int64()))])
MATCHES = pa.schema([("segment", pa.int64()), ("document", pa.int32()), ("doc_id", pa.int64()), ("item", pa.int64()),
                     ("first_word", pa.int32()), ("last_word", pa.int32()), ("exact", pa.bool_())])


def index_words(text: str) -> list[bytes]:
    return text.encode().translate(_WORD_BYTES).split()


def build_index(docs: DataFrame) -> DataFrame:
    """``segment, word, positions, doc_ids``: a stored row for each word of a segment, with all its positions.

    Positions count the words of a segment's documents one after the other, with an unused one behind each document. The
    row without a word has the documents' ids and first positions, and the end of the last. Needs ``doc_id, text``. Null
    texts have no words; null ids and repeated rows are documents of their own.
    """
    def segment_of(number: int, doc_ids: list[int], texts: list[list[bytes]]) -> pa.RecordBatch:
        starts = np.cumsum([0, *(len(words) + 1 for words in texts)], dtype="int32")
        words = pa.array([w for words in texts for w in words], pa.binary()).dictionary_encode()
        codes = words.indices.to_numpy()
        order = np.argsort(codes, kind="stable")
        document = np.repeat(np.arange(len(texts), dtype="int32"), [len(words) for words in texts])
        positions = (np.arange(len(codes), dtype="int32") + document)[order]
        ends = np.cumsum(np.bincount(codes, minlength=len(words.dictionary)))
        lists = pa.ListArray.from_arrays(pa.array(np.array([0, *ends, ends[-1] + len(starts) if len(ends) else len(starts)], "int32")),
                                         pa.array(np.append(positions, starts)))
        n = len(words.dictionary)
        return pa.RecordBatch.from_arrays([
            pa.array(np.full(n + 1, number)), pa.concat_arrays([words.dictionary.cast(pa.string()), pa.nulls(1, pa.string())]),
            lists, pa.array([None] * n + [doc_ids], INDEX.field("doc_ids").type)], schema=INDEX)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, doc_ids, texts, size = TaskContext.get().partitionId() << 32, [], [], 0
        for batch in batches:
            for doc_id, text in zip(*batch.columns, strict=True):
                value = text.as_py() or ""
                doc_ids.append(doc_id.as_py())
                texts.append(index_words(value))
                size += len(value)
                if size >= SEGMENT_BYTES:
                    yield segment_of(number, doc_ids, texts)
                    number, doc_ids, texts, size = number + 1, [], [], 0
        if doc_ids:
            yield segment_of(number, doc_ids, texts)

    return stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        index, "segment long, word string, positions array<int>, doc_ids array<long>"), "word-positions")


class Passages(NamedTuple):
    """Windows of a block of passages by length: the words' numbers, the passages' numbers and places in them."""

    words: list[str]
    windows: list[tuple[np.ndarray, np.ndarray, np.ndarray]]


def cut_windows(passages: list[tuple[int, str]], size: int = WINDOW_WORDS) -> Passages:
    """All windows of ``size`` words; a shorter passage is one window."""
    numbers: dict[bytes, int] = {}
    by_length = defaultdict(list)
    for item, text in passages:
        codes = [numbers.setdefault(word, len(numbers)) for word in index_words(text or "")]
        for at in range(max(1, len(codes) - size + 1) if codes else 0):
            by_length[min(size, len(codes))].append((codes[at:at + size], item, at))
    windows = [tuple(np.array(column) for column in zip(*found, strict=True)) for found in by_length.values()]
    return Passages([word.decode() for word in numbers], windows)


class Postings:
    """The position lists of one segment, for the words of the passages."""

    def __init__(self, segment: pa.Table, words: list[str]):
        codes = pc.index_in(segment["word"], value_set=pa.array(words, pa.string())).combine_chunks()
        listed = segment.filter(pc.is_valid(codes))["positions"].combine_chunks()
        documents = segment.filter(pc.is_null(segment["word"]))
        self.starts = np.array(documents["positions"][0].values)
        self.doc_ids = documents["doc_ids"][0].as_py()
        self.number = segment["segment"][0].as_py()
        codes, lengths = codes.drop_null().to_numpy(), listed.value_lengths().to_numpy()
        self.size = int(self.starts[-1]) + 1
        self.keys = np.sort(np.repeat(codes.astype("int64"), lengths) * self.size + listed.flatten().to_numpy())
        self.lengths = np.zeros(len(words), dtype="int64")
        self.lengths[codes] = lengths
        self.first = np.cumsum(self.lengths) - self.lengths

    def occurs(self, words: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Whether each word has a position from ``low`` to ``high``."""
        at = np.searchsorted(self.keys, words * self.size + low)
        found = self.keys[np.minimum(at, len(self.keys) - 1)]
        return (at < len(self.keys)) & (found <= words * self.size + high) & (high >= low)

    def starts_of(self, windows: np.ndarray, reach: int | None) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Window number, first and last position of each match.

        Without ``reach`` the words must follow each other. With it, all words of a window must stand within ``reach``
        words of its rarest one, in any order and in the same document.
        """
        lengths = self.lengths[windows]
        present = np.flatnonzero(lengths.min(axis=1) > 0)
        order = np.argsort(lengths[present], axis=1, kind="stable")
        rarest = lengths[present, order[:, 0]]
        total = np.cumsum(rarest)
        for block in np.split(np.arange(len(present)), np.searchsorted(total, np.arange(CANDIDATES, total[-1], CANDIDATES))
                              if len(total) else []):
            row = np.repeat(block, rarest[block])
            word = windows[present[row], order[row, 0]]
            nth = np.arange(len(row)) - np.repeat(np.cumsum(rarest[block]) - rarest[block], rarest[block])
            at = self.keys[self.first[word] + nth] - word * self.size
            if reach is None:
                low = high = at - order[row, 0]
            else:
                document = np.searchsorted(self.starts, at, "right") - 1
                low = np.maximum(at - reach, self.starts[document])
                high = np.minimum(at + reach, self.starts[document + 1] - 2)
            for step in range(1, windows.shape[1]):
                place = order[row, step]
                shift = place if reach is None else 0
                stays = self.occurs(windows[present[row], place], low + shift, high + shift)
                row, low, high = row[stays], low[stays], high[stays]
            yield present[row], low, low + windows.shape[1] - 1 if reach is None else high


def _runs(postings: Postings, item: np.ndarray, low: np.ndarray, high: np.ndarray, exact: bool) -> pa.Table:
    """Matches of a passage that overlap or touch become one span of words."""
    order = np.lexsort((high, low, item))
    item, low, high = item[order], low[order], high[order]
    document = np.searchsorted(postings.starts, low, "right") - 1
    reached = np.maximum.accumulate(high + item_offset(item, postings.size)) - item_offset(item, postings.size) if len(item) else high
    new = np.ones(len(item), dtype=bool)
    new[1:] = (item[1:] != item[:-1]) | (document[1:] != document[:-1]) | (low[1:] > reached[:-1] + 1)
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(item)) - 1 if len(first) else first
    start = postings.starts[document[first]]
    return pa.table([np.full(len(first), postings.number), document[first].astype("int32"),
                     pa.array([postings.doc_ids[d] for d in document[first]], pa.int64()), item[first],
                     (low[first] - start).astype("int32"), (reached[last] - start).astype("int32"),
                     np.full(len(first), exact)], schema=MATCHES)


def item_offset(item: np.ndarray, size: int) -> np.ndarray:
    """Keeps the running maximum of one passage below the positions of the next."""
    return (np.cumsum(np.diff(item, prepend=item[:1]) != 0)) * np.int64(size)


def _look_up(index: DataFrame, passages: Broadcast, reach: int | None) -> DataFrame:
    def find(segment: pa.Table) -> pa.Table:
        postings, found = Postings(segment, passages.value.words), [MATCHES.empty_table()]
        for codes, items, _ in passages.value.windows:
            for near in {None, reach}:
                matches = [(items[w], low, high) for w, low, high in postings.starts_of(codes, near)]
                if matches:
                    found.append(_runs(postings, *map(np.concatenate, zip(*matches, strict=True)), near is None))
        return pa.concat_tables(found)

    spark = index.sparkSession
    words = spark.createDataFrame(pa.table({"word": pa.array([*passages.value.words, None], pa.string())}))
    needed = index.join(F.broadcast(words), index["word"].eqNullSafe(words["word"]), "left_semi")
    return needed.groupBy("segment").applyInArrow(
        find, "segment long, document int, doc_id long, item long, first_word int, last_word int, exact boolean")


def find_passages(index: DataFrame, items: DataFrame, reach: int | None = None) -> DataFrame:
    """``segment, document, doc_id, item_id, first_word, last_word, exact``: where passages occur in indexed documents.

    A row is a span of words covered by windows of ``WINDOW_WORDS`` consecutive words of the passage; a shorter passage
    must occur as a whole. With ``reach``, places where all words of a window stand within that many words of its rarest
    one are returned as well, with ``exact`` false. ``items`` has ``item_id, text``; it is looked up in blocks of bounded
    size. Passages without words match nothing.
    """
    numbered = stored(items.select(F.monotonically_increasing_id().alias("item"), F.col("item_id").cast("string").alias("item_id"),
                                   "text"), "passages")
    size = numbered.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // (2 * BLOCK_WORDS) + 1                  # a word and what separates it take two bytes at least
    found = None
    for block in range(blocks):
        part = numbered.filter(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block).select("item", "text").toArrow()
        passages = cut_windows(list(zip(part["item"].to_pylist(), part["text"].to_pylist(), strict=True)))
        matches = _look_up(index, index.sparkSession.sparkContext.broadcast(passages), reach)
        found = matches if found is None else found.unionByName(matches)
    return found.join(numbered.select("item", "item_id"), "item").drop("item")


def covered_words(matches: DataFrame) -> DataFrame:
    """``segment, document, n_hit, item_ids``: how many words of a document its matches cover, and the matching passages."""
    def add(state: object, span: object) -> object:
        new = F.greatest(span["last_word"] - F.greatest(state["until"], span["first_word"] - 1), F.lit(0))
        return F.struct((state["n"] + new).alias("n"), F.greatest(state["until"], span["last_word"]).alias("until"))
    spans = F.array_sort(F.collect_set(F.struct("first_word", "last_word")))
    nothing = F.struct(F.lit(0).alias("n"), F.lit(-1).alias("until"))
    return matches.groupBy("segment", "document").agg(
        F.aggregate(spans, nothing, add)["n"].cast("long").alias("n_hit"), F.array_sort(F.collect_set("item_id")).alias("item_ids"))


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the number of its words that lie in benchmark passages, and which passages these are."""
    index = build_index(read_columns(spark, tables_dir, "documents", ["doc_id", "text"]))
    matches = find_passages(index, read_columns(spark, tables_dir, "benchmark", ["item_id", "text"]))
    documents = index.filter("word IS NULL").select("segment", "positions", F.posexplode("doc_ids").alias("document", "doc_id")) \
        .withColumn("n_words", F.expr("positions[document + 1] - positions[document] - 1").cast("long")).drop("positions")
    items = F.coalesce("item_ids", F.array().cast("array<string>"))
    return documents.join(covered_words(matches), ["segment", "document"], "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), (F.coalesce("n_hit", F.lit(0)) > 0).alias("contaminated"))
