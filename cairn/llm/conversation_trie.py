"""A prefix tree of conversations: which beginnings they share, and what encoding each beginning once would save.

Turns are taken in blocks of ``BLOCK_TURNS``. Conversations are grouped by the digests of successive blocks, so those
with equal beginnings meet without comparing turn by turn. Only blocks after which siblings differ are taken apart into
turns. A block that all conversations of a group share stays one edge until the nodes are listed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairn.llm.common import stored

BLOCK_TURNS = 4
IDS_PER_CHUNK = 4096         # conversation ids listed together before the list of a node is hashed
ROOT = ""                    # key of the node that holds no turn


def _blocks(turns: DataFrame) -> DataFrame:
    """The blocks of every conversation; a block's ``key`` stands for all turns up to its end.

    A conversation is read as a stream in the order of its turns, so its length is not bounded by memory. Texts stay in
    the JVM; a turn travels as its digest and size.
    """
    def chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation, parent, depth, digests, sizes = None, ROOT, 0, [], []
        for batch in batches:
            rows = []
            for conv_id, digest, size in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if digests and (conv_id != conversation or len(digests) == BLOCK_TURNS):
                    key = hashlib.md5((parent + "".join(digests)).encode()).hexdigest()
                    rows.append((conversation, parent, key, depth, digests, sizes, conv_id != conversation))
                    parent, depth, digests, sizes = key, depth + len(digests), [], []
                if conv_id != conversation:
                    conversation, parent, depth = conv_id, ROOT, 0
                digests.append(digest)
                sizes.append(size)
            yield block_batch(rows)
        if digests:
            key = hashlib.md5((parent + "".join(digests)).encode()).hexdigest()
            yield block_batch([(conversation, parent, key, depth, digests, sizes, True)])

    def block_batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([dict(zip(schema.names, row, strict=True)) for row in rows], schema)

    schema = pa.schema([("conv_id", pa.int64()), ("parent", pa.string()), ("key", pa.string()), ("depth", pa.int64()),
                        ("digests", pa.list_(pa.string())), ("sizes", pa.list_(pa.int64())), ("is_end", pa.bool_())])
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    digest = F.md5(F.concat(F.length(role), F.lit(":"), role, text))
    return turns.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", digest.alias("digest"),
                        F.octet_length(text).cast("long").alias("size")) \
        .repartition("conv_id").sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "digest") \
        .select("conv_id", "digest", "size") \
        .mapInArrow(chain, "conv_id long, parent string, key string, depth long, digests array<string>, sizes array<long>, "
                           "is_end boolean")


def _prefix_key(turns: Column) -> Column:
    """Key of the node that lies ``turns`` turns after the start of a block."""
    return F.when(turns == 0, F.col("parent")).otherwise(
        F.md5(F.concat("parent", F.array_join(F.slice("digests", F.lit(1), turns), ""))))


def _edges(blocks: DataFrame) -> DataFrame:
    """``key, parent, depth, sizes, n_convs, conv_id``: one or more turns that the same conversations share.

    ``depth`` is that of the parent, ``conv_id`` the smallest member.
    """
    distinct = blocks.groupBy("key").agg(
        F.count(F.lit(1)).alias("n_convs"), F.min("conv_id").alias("conv_id"),
        F.max(F.struct("parent", "depth", "digests", "sizes")).alias("b")).select("key", "n_convs", "conv_id", "b.*")
    siblings = distinct.groupBy("parent").agg(F.count(F.lit(1)).alias("siblings"))
    distinct = distinct.join(siblings, "parent")
    columns = ["key", "parent", "depth", "sizes", "n_convs", "conv_id"]
    shared = distinct.filter("siblings = 1").select(columns)
    turns = distinct.filter("siblings > 1").withColumn("n", F.explode(F.sequence(F.lit(1), F.size("digests"))))
    refined = turns.select(_prefix_key(F.col("n")).alias("key"), _prefix_key(F.col("n") - 1).alias("parent"),
                           (F.col("depth") + F.col("n") - 1).alias("depth"), F.element_at("sizes", F.col("n")).alias("size"),
                           "n_convs", "conv_id") \
        .groupBy("key").agg(F.max("parent").alias("parent"), F.max("depth").alias("depth"), F.array(F.max("size")).alias("sizes"),
                            F.sum("n_convs").alias("n_convs"), F.min("conv_id").alias("conv_id"))
    return shared.unionByName(refined.select(columns))


def _subtree_sums(edges: DataFrame) -> DataFrame:
    """``key, n_leaves, saved`` with both summed over the edge and all below it.

    Each step adds what lies twice as far below as the step before, so the number of steps is the logarithm of the
    tree's depth.
    """
    sums = stored(edges.select("key", F.when(F.col("parent") != ROOT, F.col("parent")).alias("above"), "n_leaves", "saved"),
                  "trie-sums")
    while not sums.filter("above IS NOT NULL").isEmpty():
        below = sums.filter("above IS NOT NULL").groupBy(F.col("above").alias("key")) \
            .agg(F.sum("n_leaves").alias("more_leaves"), F.sum("saved").alias("more_saved"))
        next_above = sums.select(F.col("key").alias("above"), F.col("above").alias("next"))
        sums = stored(sums.join(below, "key", "left").join(next_above, "above", "left").select(
            "key", F.col("next").alias("above"), (F.col("n_leaves") + F.coalesce("more_leaves", F.lit(0))).alias("n_leaves"),
            (F.col("saved") + F.coalesce("more_saved", F.lit(0))).alias("saved")), "trie-sums")
    return sums.drop("above")


def _hashed_members(ends: DataFrame) -> DataFrame:
    """``key, ends_sha256`` of each node's own conversations, for ``key, conv_id`` rows.

    Ids are joined to chunks first; the chunks of a node are hashed as a stream, so the list of a node that very many
    conversations share is never held as a whole.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None
        for batch in batches:
            done = []
            for key, ids in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if key == current:
                    state.update(b",")
                else:
                    done += [(current, state.hexdigest())] if state else []
                    current, state = key, hashlib.sha256()
                state.update(ids.encode())
            yield pa.RecordBatch.from_pylist([{"key": k, "ends_sha256": d} for k, d in done], schema)
        if state:
            yield pa.RecordBatch.from_pylist([{"key": current, "ends_sha256": state.hexdigest()}], schema)

    schema = pa.schema([("key", pa.string()), ("ends_sha256", pa.string())])
    chunks = ends.groupBy("key", F.floor(F.col("conv_id") / IDS_PER_CHUNK).alias("chunk")) \
        .agg(F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda c: c.cast("string")), ",").alias("ids"))
    return chunks.repartition("key").sortWithinPartitions("key", "chunk").select("key", "ids") \
        .mapInArrow(digest, "key string, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node of the prefix tree of ``turns`` (``conv_id, turn, role, text``).

    A node is a distinct sequence of first turns and is named by its smallest member and its depth; the root has depth 0
    and holds every conversation. ``conversations`` may list all ids, for those without any turn. ``saved_tokens`` is the
    number of bytes that its members repeat, in the node and below. Turns are ordered by ``turn``, null first, then by
    content; repeated rows are turns of their own. A null role or text counts as empty, rows without a conversation are
    left out, other columns are not read, and an empty table gives no rows.
    """
    blocks = stored(_blocks(turns.filter("conv_id IS NOT NULL")), "conversation-blocks")
    edges = stored(_edges(blocks), "trie-edges")
    children = edges.groupBy(F.col("parent").alias("key")).agg(F.count(F.lit(1)).alias("n_children"))
    edges = edges.join(children, "key", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0))) \
        .withColumn("n_leaves", (F.col("n_children") == 0).cast("long")) \
        .withColumn("saved", (F.col("n_convs") - 1) * F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b))
    edges = stored(edges, "trie-counts")

    with_turns = blocks.filter("is_end").select("key", "conv_id")
    members = with_turns.select("conv_id")
    if conversations is not None:
        members = conversations.filter("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
    turnless = members.join(with_turns.select("conv_id"), "conv_id", "left_anti").select(F.lit(ROOT).alias("key"), "conv_id")
    ends = _hashed_members(with_turns.unionByName(turnless))

    everything = edges.agg(F.sum("n_leaves").alias("n_leaves"), F.coalesce(F.sum("saved"), F.lit(0)).alias("saved"),
                           F.coalesce(F.sum((F.col("parent") == ROOT).cast("long")), F.lit(0)).alias("n_children"))
    root = members.agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")).filter("n_convs > 0") \
        .join(F.broadcast(everything)).select(       # one row each
            F.lit(ROOT).alias("key"), F.lit(None).cast("string").alias("parent"), F.lit(-1).cast("long").alias("depth"),
            F.array(F.lit(0).cast("long")).alias("sizes"), "n_convs", "conv_id", "n_children",
            F.coalesce("n_leaves", F.lit(1)).alias("n_leaves"), "saved")
    summed = edges.drop("n_leaves", "saved").join(_subtree_sums(edges), "key").unionByName(root)
    named = summed.select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv"))
    nodes = summed.join(named, "parent", "left").join(ends, "key", "left") \
        .select("*", F.posexplode("sizes").alias("i", "size"))
    is_last = F.col("i") == F.size("sizes") - 1
    passed = F.aggregate(F.slice("sizes", F.lit(1), F.col("i")), F.lit(0).cast("long"), lambda a, b: a + b)
    return nodes.select(
        "conv_id", (F.col("depth") + F.col("i") + 1).alias("depth"),
        F.when(F.col("i") == 0, F.col("parent_conv")).otherwise(F.col("conv_id")).alias("parent_conv_id"), "n_convs",
        F.when(is_last, F.col("n_children")).otherwise(1).alias("n_children"), "n_leaves",
        (F.col("saved") - (F.col("n_convs") - 1) * passed).alias("saved_tokens"),
        F.coalesce(F.when(is_last, F.col("ends_sha256")), F.sha2(F.lit(""), 256)).alias("ends_sha256"))
