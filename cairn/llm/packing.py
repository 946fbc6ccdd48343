"""Packing tokenised documents into as few fixed-length training sequences as possible.

Documents longer than a sequence are cut into full pieces, of which only the first may be shorter. Full pieces are
sequences of their own. The short ones are placed best-fit first; then a local search empties sequences by moving
documents and by exchanging one for one or two for one, each step filling the fuller sequence further.
"""

from __future__ import annotations

import os
import zlib
from collections import defaultdict

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.llm.common import read_columns, row_function, stored
from cairn.llm.vocabularies import byte_bpe_ids

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2
GROUP_DOCUMENTS = 20_000     # documents packed together in one task
SEARCH_BREADTH = 64          # sequences tried for an exchange, the nearest in free room first


def piece_starts(n_tokens: int, size: int = SEQUENCE_TOKENS) -> list[int]:
    """Where the pieces of a document start; the first piece holds what full pieces leave over."""
    return [0, *range(n_tokens % size or size, n_tokens, size)]


def encode_documents(docs: DataFrame, tokenizer_dir: str) -> DataFrame:
    """Token count and checksum of each piece for every row; ids themselves are not kept. A null text is empty."""
    def encode(text: str | None) -> tuple[int, list[int]]:
        ids = byte_bpe_ids(tokenizer_dir, text or "", special=True)
        data = np.append(ids, END_OF_DOCUMENT).astype("<u4")
        starts = piece_starts(len(data))
        return len(data), [zlib.crc32(data[a:b].tobytes()) for a, b in zip(starts, [*starts[1:], None], strict=True)]
    encoded = row_function(encode, "n_tokens long, checksums array<long>")
    return docs.select("doc_id", encoded("text").alias("e")).select("doc_id", "e.*")


class Sequences:
    """Sequences being filled; ``members[s]`` holds the item numbers of sequence ``s``."""

    def __init__(self, lengths: list[int], size: int):
        self.lengths, self.size = lengths, size
        self.members: list[list[int]] = []
        self.room: list[int] = []
        self.by_room: dict[int, set[int]] = defaultdict(set)
        self.rooms = 0                       # bit r is set while some sequence has room r

    def _set_room(self, s: int, room: int) -> None:
        old = self.room[s]
        self.by_room[old].discard(s)
        if not self.by_room[old]:
            self.rooms &= ~(1 << old)
        self.room[s] = room
        self.by_room[room].add(s)
        self.rooms |= 1 << room

    def tightest(self, length: int) -> int | None:
        """The room of the fullest sequence that still takes ``length``."""
        fitting = self.rooms >> length
        return length + (fitting & -fitting).bit_length() - 1 if fitting else None

    def place_all(self) -> None:
        """Best fit, longest first."""
        for item in sorted(range(len(self.lengths)), key=lambda i: -self.lengths[i]):
            room = self.tightest(self.lengths[item])
            if room is None:
                self.members.append([])
                self.room.append(self.size)
                s = len(self.members) - 1
            else:
                s = min(self.by_room[room])
            self.members[s].append(item)
            self._set_room(s, self.room[s] - self.lengths[item])

    def exchange(self, source: int, give: list[int], target: int, take: list[int]) -> None:
        gained = sum(self.lengths[i] for i in give) - sum(self.lengths[i] for i in take)
        self.members[source] = [i for i in self.members[source] if i not in give] + take
        self.members[target] = [i for i in self.members[target] if i not in take] + give
        self._set_room(source, self.room[source] + gained)
        self._set_room(target, self.room[target] - gained)

    def _step(self, source: int) -> bool:
        """One move or exchange that takes tokens from ``source`` and fills a fuller sequence further."""
        own = sorted(self.members[source], key=lambda i: -self.lengths[i])
        self.by_room[self.room[source]].discard(source)          # not its own target
        if not self.by_room[self.room[source]]:
            self.rooms &= ~(1 << self.room[source])
        try:
            for item in own:
                room = self.tightest(self.lengths[item])
                if room is not None and room <= self.room[source]:
                    found = ([item], min(self.by_room[room]), [])
                    break
            else:
                found = self._best_exchange(source, own)
        finally:
            self.by_room[self.room[source]].add(source)
            self.rooms |= 1 << self.room[source]
        if found:
            self.exchange(source, *found)
        return bool(found)

    def _best_exchange(self, source: int, own: list[int]) -> tuple[list[int], int, list[int]] | None:
        gifts = [[i] for i in own] + [[a, b] for n, a in enumerate(own[:32]) for b in own[n + 1:32]]
        best, gain = None, 0
        targets = [s for room in sorted(self.by_room, reverse=True) if 0 < room <= self.room[source]
                   for s in sorted(self.by_room[room])][:SEARCH_BREADTH]
        for target in targets:
            for item in self.members[target]:
                for give in gifts:
                    gained = sum(self.lengths[i] for i in give) - self.lengths[item]
                    if gain < gained <= self.room[target]:
                        best, gain = (give, target, [item]), gained
        return best

    def search(self) -> None:
        """Empty the least filled sequence as long as the free room of the others could hold it."""
        stuck: set[int] = set()
        while sum(self.room[s] for s, m in enumerate(self.members) if m) >= self.size:
            open_ones = [s for s, m in enumerate(self.members) if m and self.room[s] and s not in stuck]
            if not open_ones:
                return
            source = max(open_ones, key=lambda s: self.room[s])
            while self.members[source] and self._step(source):
                pass
            if self.members[source]:
                stuck.add(source)
            else:
                self._set_room(source, 0)       # emptied: no longer a place for anything


def pack_lengths(lengths: list[int], size: int = SEQUENCE_TOKENS) -> list[list[int]]:
    """Item numbers by sequence for items of at most ``size`` tokens."""
    sequences = Sequences(lengths, size)
    sequences.place_all()
    sequences.search()
    return [m for m in sequences.members if m]


def _pack_group(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("row_id", ignore_index=True)
    starts = [piece_starts(n) for n in rows["n_tokens"]]
    pieces = pd.DataFrame({
        "doc_id": rows["doc_id"].repeat([len(s) for s in starts]).to_numpy(),
        "piece": np.concatenate([np.arange(len(s)) for s in starts]),
        "start": np.concatenate(starts), "ids_crc32": np.concatenate(rows["checksums"].to_list())})
    ends = np.concatenate([[*s[1:], n] for s, n in zip(starts, rows["n_tokens"], strict=True)])
    pieces["length"] = ends - pieces["start"]
    short = np.flatnonzero(pieces["length"] < SEQUENCE_TOKENS)
    sequence, offset = np.arange(len(pieces)), np.zeros(len(pieces), dtype="int64")
    for members in pack_lengths(pieces["length"].to_numpy()[short].tolist()):
        at, place = short[members], 0
        sequence[at] = at[0]                    # a sequence is numbered by one of its pieces
        for i in at:
            offset[i], place = place, place + pieces["length"][i]
    pieces["sequence_id"] = (int(rows["pack_group"][0]) << 32) + sequence
    pieces["offset"] = offset
    return pieces[["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]]


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """One row per piece with its sequence and offset; needs ``doc_id`` and ``text``.

    Documents are dealt into groups of a fixed expected size, so a task's work does not grow with the corpus and
    each group leaves at most one sequence poorly filled. Repeated rows are packed as often as they occur, null ids
    stay null, and an empty table gives no pieces.
    """
    encoded = stored(encode_documents(docs.select("doc_id", "text"), tokenizer_dir or os.environ["TOKENIZER_DIR"]),
                     "encoded-documents")
    groups = max(1, round(encoded.count() / GROUP_DOCUMENTS))
    dealt = encoded.withColumn("row_id", F.monotonically_increasing_id()) \
        .withColumn("pack_group", F.pmod("row_id", F.lit(groups)))
    return dealt.groupBy("pack_group").applyInPandas(
        _pack_group, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document packed into sequences of 1024 tokens."""
    return pack_documents(read_columns(spark, tables_dir, "documents", ["doc_id", "text"]))
