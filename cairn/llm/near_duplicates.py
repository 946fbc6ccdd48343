"""Near-duplicate documents from bottom-k sketches.

A document is the set of its five-word shingles. One hash function orders all shingles, and a document's sketch holds
its ``SKETCH_SIZE`` smallest hashes. Two similar documents share a large part of their sketches, so inverted lists of
the retained values yield the candidate pairs. The sketch of a pair's union estimates its similarity, and pairs that
may reach the limit are confirmed on the full shingle sets. Linked documents form groups.

Sets that are equal are joined first, so copies are never compared with each other. Long inverted lists (large groups
of near copies, passages that many documents share) are not expanded into pairs either; see ``_link_long_lists``.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cairn.llm.common import read_columns, row_function, stored
from cairn.operators.joins import join_checked

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 75
SKETCH_SIZE = 64
# Part of a sketch that a similar document shares, but for odds of a few in a million. Sketches that hold the whole set
# share more, and small sets share at least 75 % for certain.
SHARED_PART, SHARED_PART_WHOLE = 0.5, 0.6
LEAST_ESTIMATE = 0.5             # pairs whose union sketch estimates less are not compared in full
SHORT_LIST = 64                  # lists up to this length are expanded into pairs
BLOCK_SETS = 512                 # sets on each side of a block-wise comparison
BLOCK_VALUES = 4_096             # shingles compared at once in a block
NO_ID = 1 << 62                  # rows without an id are numbered from here

_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
_BASE = np.uint64(0x9E3779B97F4A7C15)


def shingle_hashes(text: str | None) -> np.ndarray:
    """Sorted distinct 63-bit hashes of a text's shingles; a shorter text is one shingle, one without words none."""
    words = (text or "").encode().translate(_LOWER).split()
    if not words:
        return np.empty(0, dtype=np.int64)
    codes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(SHINGLE_WORDS, len(words))
    mixed = np.full(len(words) - width + 1, width, dtype=np.uint64)
    for i in range(width):
        mixed = (mixed ^ codes[i:len(codes) - width + 1 + i]) * _BASE
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed >> np.uint64(1)).view(np.int64)


def _sketch(text: str | None) -> tuple[int, bytes, list[int]]:
    hashes = shingle_hashes(text)
    return len(hashes), xxhash.xxh3_128_digest(hashes.tobytes()), hashes[:SKETCH_SIZE].tolist()


def _similar(pair: dict) -> tuple[bool]:
    a, b = (np.frombuffer(pair[side], dtype=np.int64) for side in ("set_a", "set_b"))
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return (100 * shared >= SIMILAR_PERCENT * (len(a) + len(b) - shared),)


_sketched = row_function(_sketch, "n_shingles long, set_key binary, sketch array<long>")
_full_set = row_function(lambda text: (shingle_hashes(text).tobytes(),), "hashes binary")
_values = row_function(lambda hashes: (np.frombuffer(hashes, dtype=np.int64).tolist(),), "values array<long>")
_compared = row_function(_similar, "similar boolean")


def _inverted_lists(values: DataFrame) -> DataFrame:
    """Inverted lists of the values that at least two documents hold, with their ``length``.

    ``values`` has ``value, id, n_shingles`` and how many of its ``size`` values a document shares with any similar one
    (``needed``) and with any that is not smaller (``needed_above``). Documents that share ``needed`` values also share
    one of the ``size - needed + 1`` rarest, in one order for all. Only those are listed, which keeps widespread
    passages out of most lists and loses no pair. Of a pair, the smaller document needs a place by ``needed_above``.
    """
    shared = values.groupBy("value").agg(F.count(F.lit(1)).alias("spread")).filter("spread > 1")
    own = Window.partitionBy("id")
    listed = values.join(shared, "value") \
        .withColumn("common", F.sum((F.col("spread") > SHORT_LIST).cast("int")).over(own)) \
        .withColumn("place", F.col("size") - F.count(F.lit(1)).over(own) + F.row_number().over(own.orderBy("spread", "value"))) \
        .filter("place <= size - needed + 1") \
        .select("value", "id", "n_shingles", "common", (F.col("place") <= F.col("size") - F.col("needed_above") + 1).alias("smaller"))
    listed = stored(listed, "inverted-lists")
    lengths = listed.groupBy("value").agg(F.count(F.lit(1)).alias("length"), F.max("smaller").alias("pairs"))
    return listed.join(lengths.filter("length > 1 AND pairs").drop("pairs"), "value")


def _short_list_pairs(lists: DataFrame) -> DataFrame:
    """Distinct pairs ``a, b`` of documents that meet in a short list and are similar in size; ``a`` is the smaller."""
    short = lists.filter(F.col("length") <= SHORT_LIST)
    small = short.filter("smaller").select("value", F.col("id").alias("a"), F.col("n_shingles").alias("n_a"))
    other = short.select("value", F.col("id").alias("b"), F.col("n_shingles").alias("n_b"))
    ordered = (F.col("n_a") < F.col("n_b")) | ((F.col("n_a") == F.col("n_b")) & (F.col("a") < F.col("b")))
    return small.join(other, "value").filter(ordered & (100 * F.col("n_a") >= SIMILAR_PERCENT * F.col("n_b"))) \
        .select("a", "b").distinct()


def _estimate(a: Column, b: Column) -> Column:
    """Similarity by the smallest values of the union: the part of them that both sketches hold."""
    union = F.slice(F.array_sort(F.array_union(a, b)), 1, F.greatest(F.size(a), F.size(b)))
    return F.size(F.array_intersect(F.array_intersect(a, b), union)) / F.size(union)


def _compare_sets(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Add ``similar`` to pairs ``a, b`` by their full shingle sets."""
    a, b = (sets.select(F.col("id").alias(side), F.col("hashes").alias(f"set_{side}")) for side in "ab")
    return pairs.join(a, "a").join(b, "b").select("a", "b", _compared(F.struct("set_a", "set_b"))["similar"].alias("similar"))


def _link_sketches(nodes: DataFrame, sets: DataFrame, lists: DataFrame) -> DataFrame:
    """Confirmed links between documents that meet in a short list of retained values."""
    sketches = nodes.select("id", "sketch")
    likely = _short_list_pairs(lists).join(sketches.toDF("a", "sketch_a"), "a").join(sketches.toDF("b", "sketch_b"), "b") \
        .filter(_estimate(F.col("sketch_a"), F.col("sketch_b")) >= LEAST_ESTIMATE).select("a", "b")
    return _compare_sets(likely, sets).filter("similar").select("a", "b")


def _link_long_lists(sets: DataFrame, lists: DataFrame) -> DataFrame:
    """Confirmed links that connect the similar documents of long lists.

    The members are listed anew by all their shingles, where exact bounds leave long lists only to documents that
    consist of common text almost entirely, as in a large group of near copies. There every member is compared with a
    hub, the one with the least text of its own. Members linked to the hub are connected; the others are compared with
    all members in blocks, each pair once, and only links leave a block.
    """
    members = lists.filter(F.col("length") > SHORT_LIST).select("id").distinct()
    n = F.size("values")
    values = sets.join(members, "id").select("id", _values("hashes")["values"].alias("values")).select(
        "id", n.alias("n_shingles"), n.alias("size"), F.ceil(n * SIMILAR_PERCENT / 100).cast("int").alias("needed"),
        F.ceil(n * (2 * SIMILAR_PERCENT) / (100 + SIMILAR_PERCENT)).cast("int").alias("needed_above"),
        F.explode("values").alias("value"))
    full = stored(_inverted_lists(values), "full-lists")
    links = _compare_sets(_short_list_pairs(full), sets).filter("similar").select("a", "b")
    long = full.filter(F.col("length") > SHORT_LIST)
    hubs = long.groupBy("value").agg(F.min(F.struct(F.col("n_shingles") - F.col("common"), -F.col("n_shingles"), "id"))["id"].alias("hub"))
    near = stored(_compare_sets(long.join(hubs, "value").select(F.col("hub").alias("a"), F.col("id").alias("b")).distinct(), sets),
                  "hub-links")
    return links.union(near.filter("similar AND a <> b").select("a", "b")).union(_link_blocks(near, sets))


def _link_blocks(near: DataFrame, sets: DataFrame) -> DataFrame:
    """Links between members ``b`` that are not similar to their hub ``a`` and all other members of that hub."""
    blocks = near.groupBy("a").agg(F.ceil(F.count(F.lit(1)) / BLOCK_SETS).cast("int").alias("blocks"), F.min("similar").alias("done")) \
        .filter("NOT done")
    dealt = near.join(blocks, "a").join(sets.select(F.col("id").alias("b"), "hashes"), "b") \
        .withColumn("own", F.pmod(F.xxhash64("b"), F.col("blocks")).cast("int"))
    every = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    apart = dealt.filter("NOT similar").select("a", F.col("own").alias("row"), every.alias("column"), "b", "hashes", F.lit(True).alias("apart"))
    whole = dealt.select("a", every.alias("row"), F.col("own").alias("column"), "b", "hashes", F.lit(False).alias("apart"))
    return apart.union(whole).groupBy("a", "row", "column").applyInPandas(_similar_in_block, "a long, b long")


def spanning_links(similar: np.ndarray) -> tuple[list[int], list[int]]:
    """Rows and columns of the cells that connect whatever the true cells connect; at most one per row and column."""
    rows, columns = [], []
    new_row, new_column = np.ones(similar.shape[0], dtype=bool), np.ones(similar.shape[1], dtype=bool)
    for first in range(len(new_row)):
        waiting = [first] if new_row[first] else []
        new_row[first] = False
        while waiting:
            row = waiting.pop()
            for column in np.flatnonzero(similar[row] & new_column).tolist():
                reached = np.flatnonzero(similar[:, column] & new_row).tolist()
                rows += [row, *reached]
                columns += [column] * (1 + len(reached))
                new_column[column], new_row[reached] = False, False
                waiting += reached
    return rows, columns


def _similar_in_block(rows: pd.DataFrame) -> pd.DataFrame:
    """Links that connect the similar documents of a block, found by products of membership matrices.

    Similar pairs can be as many as the square of a block, for example among pages of one template. So only links that
    connect further documents leave it.
    """
    sides = [rows[rows["apart"]], rows[~rows["apart"]]]
    sets = [[np.frombuffer(h, dtype=np.int64) for h in side["hashes"]] for side in sides]
    if not sets[0] or not sets[1]:
        return pd.DataFrame({"a": [], "b": []}, dtype="int64")
    known = np.intersect1d(*(np.concatenate(side) for side in sets))
    sizes = [np.array([len(s) for s in side]) for side in sets]
    owners = [np.repeat(np.arange(len(side)), size) for side, size in zip(sets, sizes, strict=True)]
    flat = [np.concatenate(side) for side in sets]
    places = [np.searchsorted(known, f) for f in flat]
    held = [(p < len(known)) & (known[np.minimum(p, len(known) - 1)] == f) if len(known) else np.zeros(len(f), bool)
            for p, f in zip(places, flat, strict=True)]
    shared = np.zeros((len(sets[0]), len(sets[1])), dtype=np.float32)
    for start in range(0, len(known), BLOCK_VALUES):
        matrices = []
        for side in (0, 1):
            here = held[side] & (places[side] >= start) & (places[side] < start + BLOCK_VALUES)
            matrix = np.zeros((len(sets[side]), BLOCK_VALUES), dtype=np.float32)
            matrix[owners[side][here], places[side][here] - start] = 1
            matrices.append(matrix)
        shared += matrices[0] @ matrices[1].T
    similar = 100 * shared >= SIMILAR_PERCENT * (sizes[0][:, None] + sizes[1][None, :] - shared)
    a, b = spanning_links(similar)
    found = pd.DataFrame({"a": sides[0]["b"].to_numpy()[a], "b": sides[1]["b"].to_numpy()[b]})
    return found[found["a"] != found["b"]]


def connected_components(links: DataFrame) -> DataFrame:
    """``id, component`` for every id in ``links`` (``a, b``); the component is its smallest id.

    Every round takes the least label among the neighbours and then the label of that label, so the distance covered
    doubles and long chains need few rounds.
    """
    both = stored(links.union(links.select("b", "a")).distinct().toDF("id", "neighbour"), "component-links")
    labels = stored(both.groupBy("id").agg(F.least("id", F.min("neighbour")).alias("component")), "components")
    while True:
        near = both.join(labels.toDF("neighbour", "near"), "neighbour").groupBy("id").agg(F.min("near").alias("near"))
        nearer = stored(labels.join(near, "id").select(
            "id", F.col("component").alias("before"), F.least("component", "near").alias("component")), "components")
        jumps = nearer.select(F.col("id").alias("component"), F.col("component").alias("jump"))
        after = stored(nearer.join(jumps, "component", "left").select(
            "id", "before", F.coalesce("jump", "component").alias("component")), "components")
        labels = after.select("id", "component")
        if after.filter("component <> before").isEmpty():
            return labels


def group_duplicates(docs: DataFrame) -> DataFrame:
    """Add to ``doc_id, text_key`` of every row its ``n_shingles`` and the smallest id of its group, ``component``.

    Needs ``doc_id`` and ``text``; other columns are not read. Texts without words form groups of their own. Rows with
    one id count as one document. A row without an id takes part under a number from ``NO_ID`` on, made from its text.
    """
    key = F.xxhash64("text")
    row_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID) + F.pmod(key, F.lit(NO_ID)))
    marked = stored(docs.select("doc_id", row_id.alias("id"), key.alias("text_key"), _sketched("text").alias("s"))
                    .select("doc_id", "id", "text_key", "s.*"), "sketches")
    filled = marked.filter("n_shingles > 0")
    nodes = stored(filled.groupBy("set_key").agg(F.min(F.struct("id", "text_key", "n_shingles", "sketch")).alias("n"))
                   .select("set_key", "n.*"), "distinct-sketches")
    share = F.when(F.col("n_shingles") <= SKETCH_SIZE * SIMILAR_PERCENT // 100, SIMILAR_PERCENT / 100) \
        .when(F.col("n_shingles") <= SKETCH_SIZE, SHARED_PART_WHOLE).otherwise(SHARED_PART)
    needed = F.ceil(F.size("sketch") * share).cast("int")
    lists = stored(_inverted_lists(nodes.select(
        "id", "n_shingles", F.size("sketch").alias("size"), needed.alias("needed"), needed.alias("needed_above"),
        F.explode("sketch").alias("value"))), "retained-lists")
    listed = nodes.join(lists.select("id").distinct(), "id").select(F.col("id").alias("node"), F.col("text_key").alias("node_key"))
    texts = docs.select(row_id.alias("id"), key.alias("text_key"), "text")
    sets = stored(join_checked(texts, listed, (F.col("id") == F.col("node")) & (F.col("text_key") == F.col("node_key")))
                  .select("id", "text_key", _full_set("text")["hashes"].alias("hashes"))
                  .dropDuplicates(["id", "text_key"]).select("id", "hashes"), "shingle-sets")
    joined = _link_sketches(nodes, sets, lists).union(_link_long_lists(sets, lists))
    # Rows that share an id but not a text are one document, so their sets are linked as well.
    joined = joined.union(marked.join(nodes.select("set_key", F.col("id").alias("node")), "set_key")
                          .filter("id <> node").groupBy("id").agg(F.min("node").alias("a"), F.max("node").alias("b"))
                          .filter("a <> b").select("a", "b"))
    components = connected_components(joined)
    members = marked.drop("sketch").join(nodes.select("set_key", F.col("id").alias("node")), "set_key", "left") \
        .withColumn("node", F.when(F.col("n_shingles") > 0, F.col("node")).otherwise(F.col("id")))
    return members.join(components.withColumnRenamed("id", "node"), "node", "left") \
        .select("doc_id", "id", "text_key", "n_shingles", F.coalesce("component", "node").alias("component"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One row of ``docs`` for each group of near duplicates, the one with the smallest id, with its columns unchanged.

    See ``group_duplicates`` for nulls and empty texts. Of repeated rows one stays.
    """
    grouped = group_duplicates(docs)
    keep = grouped.groupBy("component").agg(F.min(F.struct("id", "text_key")).alias("k"), F.count(F.lit(1)).alias("rows")) \
        .select(F.col("k.id").alias("keep_id"), F.col("k.text_key").alias("keep_key"), "rows")
    key = F.xxhash64("document.text")
    rows = docs.select(F.struct(*docs.columns).alias("document")).withColumns({
        "id": F.coalesce(F.col("document.doc_id").cast("long"), F.lit(NO_ID) + F.pmod(key, F.lit(NO_ID))), "text_key": key})
    kept = rows.join(keep, (F.col("id") == F.col("keep_id")) & (F.col("text_key") == F.col("keep_key")))
    # Only groups with several rows can hold a repeated one.
    single = kept.filter("rows = 1").select("document.*")
    return single.union(kept.filter("rows > 1").dropDuplicates(["id"]).select("document.*"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document, and whether the document represents it."""
    grouped = group_duplicates(read_columns(spark, tables_dir, "documents", ["doc_id", "text"]))
    return grouped.select("doc_id", "n_shingles",
                          F.when(F.col("component") < NO_ID, F.col("component")).alias("component_id"),
                          (F.col("id") == F.col("component")).alias("kept"))
