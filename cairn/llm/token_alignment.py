"""Which tokens of two vocabularies cover the same bytes of a text.

Places where a token of either vocabulary ends together with one of the other cut a text into groups. Inside a group,
tokens whose byte ranges overlap are linked. A long text is cut into byte ranges that are tokenised in different tasks.
Each range gives a fragment: an open head up to its first shared end, closed groups, and an open tail. Joining two
fragments closes the group between them. Joining is associative, so the fragments of a text are joined in a tree.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache, reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cairn.llm.common import read_columns, stored
from cairn.llm.token_counts import piece_model
from cairn.llm.vocabularies import byte_bpe, byte_bpe_ids
from cairn.operators.joins import join_checked

RANGE_BYTES = 1 << 16        # longer texts are cut into ranges of this size
FAN_IN = 8                   # fragments joined by one task in a step
BLOCK_CHARS = 1 << 22        # texts aligned together, whose words are tokenised once
WORDS_AT_ONCE = 1000         # the piece encoder takes longer per word on longer texts
PAIR_TABLE_ROWS = 1_000_000  # pairs of ids that are sent to all tasks at most

ID_BITS = 16                 # a token is its end shifted by this, plus its id; both vocabularies are smaller
ID_MASK = (1 << ID_BITS) - 1

# A space where neither vocabulary has a token that reaches across: next to a visible character, and no other space.
_SAFE = re.compile(rb"[!-~] (?=[^ ])|[^ ] (?=[!-~])")
_BETWEEN_WORDS = re.compile(r"(?<=\S) (?=\S)")     # such spaces in a string; no token reaches across them either
_DIGITS = np.array([[ord(c) if c != " " else 0 for c in f"{i:5d},"] for i in range(1 << ID_BITS)], dtype="uint8")


class Groups(NamedTuple):
    """Whole groups: numbers of tokens and groups, the ids as text, and each linked pair of ids with its frequency."""

    n_a: int
    n_b: int
    n_groups: int
    text: str
    pairs: np.ndarray
    counts: np.ndarray


NO_TOKENS = Groups(0, 0, 0, "", np.array([], dtype="int64"), np.array([], dtype="int64"))


class Fragment(NamedTuple):
    """A byte range of a text. Without a shared end (``groups`` is None) all its tokens are in the head."""

    intact: bool
    head_a: np.ndarray
    head_b: np.ndarray
    groups: Groups | None
    tail_a: np.ndarray
    tail_b: np.ndarray


def shared_ends(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions in ``a`` and in ``b`` of the tokens that end together."""
    if not len(a) or not len(b):
        return np.array([], dtype="int64"), np.array([], dtype="int64")
    ends_a, ends_b = a >> ID_BITS, b >> ID_BITS
    at = np.minimum(np.searchsorted(ends_b, ends_a), len(b) - 1)
    last_a = np.flatnonzero(ends_b[at] == ends_a)
    return last_a, at[last_a]


class Layout(NamedTuple):
    """Tokens that start and end together: how many of each side end with each group, and the links and text in order."""

    last_a: np.ndarray
    last_b: np.ndarray
    ends: np.ndarray         # of the links
    links: np.ndarray
    text: str
    text_ends: np.ndarray    # of the groups


def lay_out(a: np.ndarray, b: np.ndarray) -> Layout:
    last_a, last_b = shared_ends(a, b)
    ends_a, ends_b = a >> ID_BITS, b >> ID_BITS
    ends = np.sort(np.append(ends_a, ends_b), kind="stable")    # between two ends lies the overlap of one token of each side
    ends = ends[np.append(True, ends[1:] != ends[:-1])]
    links = (a[np.searchsorted(ends_a, ends)] & ID_MASK) << ID_BITS | b[np.searchsorted(ends_b, ends)] & ID_MASK
    before_b = np.repeat(np.append(0, last_b[:-1] + 1), np.diff(last_a, prepend=-1))
    through_a = np.repeat(last_a + 1, np.diff(last_b, prepend=-1))
    place_a, place_b = np.arange(len(a)) + before_b, np.arange(len(b)) + through_a
    chars = np.empty((len(a) + len(b), 6), dtype="uint8")
    chars[place_a], chars[place_b] = _DIGITS[a & ID_MASK], _DIGITS[b & ID_MASK]
    chars[place_a[last_a], 5], chars[place_b[last_b], 5] = ord("|"), ord(";")
    used = chars != 0
    return Layout(last_a, last_b, ends, links, chars[used].tobytes().decode(), np.cumsum(used.sum(axis=1))[place_b[last_b]])


def whole_groups(a: np.ndarray, b: np.ndarray) -> Groups:
    """The groups of tokens ``a`` and ``b``, which start and end together."""
    if not len(a):
        return NO_TOKENS
    laid = lay_out(a, b)
    return Groups(len(a), len(b), len(laid.last_a), laid.text, *np.unique(laid.links, return_counts=True))


def fragment(a: np.ndarray, b: np.ndarray, intact: bool = True) -> Fragment:
    """The fragment of the tokens that end inside a byte range."""
    last_a, last_b = shared_ends(a, b)
    if not len(last_a):
        return Fragment(intact, a, b, None, a[:0], b[:0])
    (i, j), (m, n) = (last_a[0] + 1, last_b[0] + 1), (last_a[-1] + 1, last_b[-1] + 1)
    return Fragment(intact, a[:i], b[:j], whole_groups(a[i:m], b[j:n]), a[m:], b[n:])


def add_groups(*parts: Groups) -> Groups:
    pairs, at = np.unique(np.concatenate([p.pairs for p in parts]), return_inverse=True)
    counts = np.bincount(at, np.concatenate([p.counts for p in parts]), len(pairs)).astype("int64")
    return Groups(*(sum(p[i] for p in parts) for i in range(3)), "".join(p.text for p in parts), pairs, counts)


def join_fragments(left: Fragment, right: Fragment) -> Fragment:
    """The fragment of two neighbouring ranges. Any order of joining gives the same result."""
    intact = left.intact and right.intact
    if left.groups is None:
        return Fragment(intact, np.append(left.head_a, right.head_a), np.append(left.head_b, right.head_b), *right[3:])
    middle = np.append(left.tail_a, right.head_a), np.append(left.tail_b, right.head_b)
    if right.groups is None:
        return Fragment(intact, *left[1:4], *middle)
    return Fragment(intact, *left[1:3], add_groups(left.groups, whole_groups(*middle), right.groups), *right[4:])


def close(whole: Fragment) -> Groups:
    """The groups of a complete text, whose head starts at its first byte."""
    return add_groups(whole_groups(whole.head_a, whole.head_b), whole.groups)


@lru_cache(maxsize=1)
def _token_bytes(folder: str) -> tuple[np.ndarray, list[bytes], np.ndarray]:
    """Lengths of the byte-level tokens; bytes and lengths of the pieces, where U+2581 stands for a space."""
    model = piece_model(os.path.join(folder, "piece_bpe_32k.model"))
    names = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    pieces = [bytes([int(name[3:5], 16)]) if model.is_byte(i) else name.replace("▁", " ").encode()
              for i, name in enumerate(names)]
    encoding = byte_bpe(folder)
    lengths = np.array([len(encoding.decode_single_token_bytes(i)) for i in range(encoding.n_vocab)])
    return lengths, pieces, np.array([len(p) for p in pieces])


def tokens_of(folder: str, data: bytes, start: int = 0) -> tuple[np.ndarray, np.ndarray, bool]:
    """Tokens of both vocabularies for ``data``, which starts with a space at byte ``start`` of its text.

    The last value is False where the tokens of one side don't spell the text.
    """
    lengths, pieces, piece_lengths = _token_bytes(folder)
    text = data.decode()
    a = byte_bpe_ids(folder, text).astype("int64")
    ids = piece_model(os.path.join(folder, "piece_bpe_32k.model")).encode(text[1:], num_threads=1)
    b = np.array(ids, dtype="int64")
    intact = b"".join([pieces[i] for i in ids]) == data and lengths[a].sum() == len(data)
    return (start + np.cumsum(lengths[a]) << ID_BITS | a), (start + np.cumsum(piece_lengths[b]) << ID_BITS | b), intact


class WordGroups:
    """The groups of distinct words, each with a space before it, from tokenising all of them in one go."""

    def __init__(self, folder: str, words: list[str]):
        ends = np.cumsum([len(word.encode()) + 1 for word in words])
        parts = [tokens_of(folder, b" " + " ".join(words[i:i + WORDS_AT_ONCE]).encode(), int(ends[i - 1]) if i else 0)
                 for i in range(0, len(words), WORDS_AT_ONCE)]
        self.intact = bool(parts) and all(intact for _, _, intact in parts)
        if self.intact:
            a, b = (np.concatenate([part[side] for part in parts]) for side in (0, 1))
            laid = lay_out(a, b)
            last = np.searchsorted(a[laid.last_a] >> ID_BITS, ends)          # the group that each word ends with
            self.sizes = np.diff([laid.last_a[last] + 1, laid.last_b[last] + 1, last + 1], prepend=0)
            cuts = [0, *laid.text_ends[last].tolist()]
            self.texts = [laid.text[i:j] for i, j in pairwise(cuts)]
            self.links = laid.links
            self.until = np.searchsorted(laid.ends, ends, "right")
            self.n_links = np.diff(self.until, prepend=0)

    def of(self, words: np.ndarray) -> Groups:
        """The groups of a text that consists of these words."""
        n = self.n_links[words]
        links = self.links[np.arange(n.sum()) + np.repeat(self.until[words] - np.cumsum(n), n)]
        return Groups(*self.sizes[:, words].sum(axis=1).tolist(), "".join([self.texts[w] for w in words.tolist()]),
                      *np.unique(links, return_counts=True))


def align_texts(folder: str, texts: list[str]) -> list[Groups]:
    """The groups of each text. Words are fragments without open ends, so each distinct one is tokenised once.

    White space at the ends of a text would reach into other words, so the words there are tokenised by themselves.
    """
    def alone(text: str) -> Groups | None:
        a, b, intact = tokens_of(folder, b" " + text.encode())
        return whole_groups(a, b) if intact else None

    numbers, cut = {}, []
    for text in texts:
        words = _BETWEEN_WORDS.split(text)
        first = words.pop(0) if words[0][:1].isspace() else ""
        last = words.pop() if words and words[-1][-1:].isspace() else ""
        cut.append((first, np.array([numbers.setdefault(word, len(numbers)) for word in words if word], dtype="int64"), last))
    known, groups = WordGroups(folder, list(numbers)), []
    for text, (first, words, last) in zip(texts, cut, strict=True):
        if len(words) and not known.intact:      # a word is not spelled by its tokens; find the texts that it spoils
            parts = [alone(text)]
        else:
            parts = [alone(end) for end in (first, last) if end]
            parts.insert(bool(first), known.of(words) if len(words) else NO_TOKENS)
        groups.append(NO_TOKENS if None in parts else parts[0] if len(parts) == 1 else add_groups(*parts))
    return groups


def byte_ranges(data: bytes, size: int = RANGE_BYTES) -> Iterator[tuple[int, int, int, int]]:
    """Cut a text into ranges of ``size`` bytes: first and last byte, and those of the text to tokenise for it.

    A range is tokenised between the nearest safe spaces around it. It only ends elsewhere where a run without such
    a space is longer than a range, so no byte is tokenised many times.
    """
    safe = np.array([0, *(m.start() + 1 for m in _SAFE.finditer(data)), len(data)])
    first = 0
    while first < len(data):
        last = min(first + size, len(data))
        until = int(safe[np.searchsorted(safe, last)])
        last = last if until - last < size else until
        yield first, last, int(safe[np.searchsorted(safe, first, "right") - 1]), until
        first = last


GROUP_COLUMNS = "n_a long, n_b long, n_groups long, groups string, pairs array<long>, counts array<long>"
RESULT = pa.schema([("row_id", pa.int64()), ("doc_id", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()),
                    ("n_groups", pa.int64()), ("groups", pa.string()), ("pairs", pa.list_(pa.int64())),
                    ("counts", pa.list_(pa.int64()))])


def _align_long(texts: DataFrame, folder: str) -> DataFrame:
    """Texts of several ranges: a row for each range, tokenised in any task, then joined step by step."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_id, doc_id, text in zip(*batch.to_pydict().values(), strict=True):
                data = b" " + text.encode()
                for part, (first, last, start, until) in enumerate(byte_ranges(data, RANGE_BYTES)):
                    yield pa.RecordBatch.from_pylist([{"row_id": row_id, "doc_id": doc_id, "part": part, "first": first,
                                                       "last": last, "start": start, "piece": data[start:until]}], ranges)

    def read(row: object) -> Fragment:
        groups = Groups(row.n_a, row.n_b, row.n_groups, row.groups, row.pairs, row.counts) if row.shared else None
        return Fragment(row.intact, row.head_a, row.head_b, groups, row.tail_a, row.tail_b)

    def written(key: tuple, f: Fragment) -> tuple:
        return *key, f.groups is not None, f.intact, f.head_a, f.head_b, *(f.groups or NO_TOKENS), f.tail_a, f.tail_b

    def align(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for r in frame.itertuples():
                a, b, intact = tokens_of(folder, r.piece, r.start)
                a, b = (t[(t >> ID_BITS > r.first) & (t >> ID_BITS <= r.last)] for t in (a, b))
                rows.append(written((r.row_id, r.doc_id, r.part), fragment(a, b, intact)))
            yield pd.DataFrame(rows, columns=columns)

    def join(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("part")
        whole = reduce(join_fragments, map(read, frame.itertuples()))
        return pd.DataFrame([written((frame["row_id"].iloc[0], frame["doc_id"].iloc[0], frame["part"].iloc[0] // FAN_IN),
                                     whole)], columns=columns)

    def finish(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame([(r.row_id, r.doc_id, *(close(read(r)) if r.intact else NO_TOKENS))
                                for r in frame.itertuples()], columns=RESULT.names)

    ranges = pa.schema([("row_id", pa.int64()), ("doc_id", pa.int64()), ("part", pa.int64()), ("first", pa.int64()),
                        ("last", pa.int64()), ("start", pa.int64()), ("piece", pa.binary())])
    fields = ("row_id long, doc_id long, part long, shared boolean, intact boolean, head_a array<long>, "
              f"head_b array<long>, {GROUP_COLUMNS}, tail_a array<long>, tail_b array<long>")
    columns = [field.split()[0] for field in fields.split(", ")]
    pieces = texts.mapInArrow(cut, "row_id long, doc_id long, part long, first long, last long, start long, piece binary")
    fragments = stored(pieces.repartition("row_id", "part").mapInPandas(align, fields), "text-fragments")
    parts = (fragments.agg(F.max("part")).first()[0] or 0) + 1
    while parts > 1:
        fragments = fragments.groupBy("row_id", F.expr(f"part div {FAN_IN}")).applyInPandas(join, fields)
        parts = -(-parts // FAN_IN)
    return fragments.mapInPandas(finish, f"row_id long, doc_id long, {GROUP_COLUMNS}")


def align_documents(docs: DataFrame, tokenizer_dir: str) -> DataFrame:
    """Groups and linked pairs of every row of ``docs`` (``doc_id, text``; other columns are not read).

    ``groups`` lists the ids of both sides, as in ``a1,a2|b1;a3|b2,b3;``. ``pairs`` holds linked ids as
    ``a << 16 | b`` and ``counts`` how often each pair is linked in the text. A text that is null, empty or not spelled
    by its tokens has none. Repeated rows and null ids are kept; an empty table gives no rows.
    """
    def result_batch(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(zip(*rows, strict=True) if rows else [[]] * len(RESULT), RESULT.types, strict=True)
        return pa.RecordBatch.from_arrays([pa.array(values, kind) for values, kind in columns], schema=RESULT)

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = np.cumsum(pc.fill_null(pc.utf8_length(batch["text"]), 0).to_numpy(zero_copy_only=False))
            cuts = np.flatnonzero(np.diff(size // BLOCK_CHARS)) + 1
            for first, last in pairwise([0, *cuts.tolist(), len(batch)]):
                block = batch.slice(first, last - first)
                yield result_batch([(*key, *groups) for *key, groups in zip(
                    block["row_id"].to_pylist(), block["doc_id"].to_pylist(),
                    align_texts(tokenizer_dir, [text or "" for text in block["text"].to_pylist()]), strict=True)])

    long = F.coalesce(F.octet_length("text"), F.lit(0)) >= RANGE_BYTES
    row_id = (F.monotonically_increasing_id() * 2 + long.cast("long")).alias("row_id")   # unique over both kinds
    texts = docs.select(row_id, F.col("doc_id").cast("long").alias("doc_id"), "text")
    short = texts.filter(~long).mapInArrow(align, f"row_id long, doc_id long, {GROUP_COLUMNS}")
    return short.unionByName(_align_long(texts.filter(long), tokenizer_dir))


def pair_frequencies(aligned: DataFrame) -> DataFrame:
    """``pair, total, best``: the links of each pair of ids in all texts, and whether no pair of its second id has more."""
    totals = aligned.select(F.explode(F.arrays_zip("pairs", "counts")).alias("p")) \
        .groupBy(F.col("p.pairs").alias("pair")).agg(F.sum("p.counts").alias("total"))
    same_id = Window.partitionBy(F.col("pair").bitwiseAND(ID_MASK))      # at most as many rows as the first vocabulary
    return totals.withColumn("best", F.col("total") == F.max("total").over(same_id))


def document_alignments(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of two vocabularies align in every document, and how usual its links are in all documents."""
    aligned = align_documents(read_columns(spark, tables_dir, "documents", ["doc_id", "text"]),
                              tokenizer_dir or os.environ["TOKENIZER_DIR"])
    listed = F.expr("substring(groups, 1, length(groups) - 1)")
    aligned = stored(aligned.withColumn("groups_sha256", F.when(F.col("n_a") > 0, F.sha2(listed, 256)).otherwise(""))
                     .drop("groups"), "aligned-documents")
    links = aligned.select("row_id", F.explode(F.arrays_zip("pairs", "counts")).alias("p")) \
        .select("row_id", F.col("p.pairs").alias("pair"), F.col("p.counts").alias("n"))
    usual = join_checked(links, pair_frequencies(aligned), "pair", max_rows=PAIR_TABLE_ROWS).groupBy("row_id").agg(
        F.sum("n").alias("n_links"), F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("n_best"),
        F.sum(F.col("n") * F.col("total")).alias("count_sum"))
    return aligned.drop("pairs", "counts").join(usual, "row_id", "left") \
        .select("doc_id", "n_a", "n_b", "n_groups", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("n_links", "n_best", "count_sum")),
                "groups_sha256")
