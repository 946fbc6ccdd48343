"""Mixing sources to target weights by Pareto order sampling.

Each source gets a target size in words. Where the target is above the source's own size, every document is taken
once or twice for certain; the rest of the target is a sample without replacement whose inclusion probability is the
remaining share of the source. The sample ranks documents by their random odds divided by the odds of inclusion and
takes the first ones until the target is filled, so its size is fixed instead of random.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cairn.llm.common import WORD_PATTERN, read_columns, stored
from cairn.operators.joins import join_checked

TOTAL_SHARE = 1.5        # size of the mix over the size of the corpus
MAX_COPIES = 2           # no document is taken more often
WEIGHTS = (5, 2, 1)      # by source in code point order, repeating
RANK_SLOTS = 4096        # slots of the rank scale; only the slot where a target is filled is sorted


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, total_share: float = TOTAL_SHARE) -> DataFrame:
    """Add ``target`` to one row per source with its ``source_size``.

    Sources share the total by weight. A target stops at ``MAX_COPIES`` times its source, and the excess is shared
    again by weight. All open targets then have one common level per unit of weight, which is found by adding up the
    sources in the order in which they reach their stop.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    ranked = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)),
                                                     ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int")))
    stop = MAX_COPIES * F.col("source_size")
    order = Window.orderBy(F.col("stop") / F.col("weight"), F.col("source").asc_nulls_last())
    before, everything = order.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    level = (total_share * F.sum("source_size").over(everything) - F.coalesce(F.sum("stop").over(before), F.lit(0))) \
        / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0)))
    # The first source whose stop lies above the level at that point fixes the level of all later ones.
    levels = ranked.withColumn("stop", stop).withColumn("level", level) \
        .withColumn("open_level", F.when(F.col("stop") > F.col("level") * F.col("weight"), F.col("level")))
    common = F.first("open_level", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding,
                                                                            Window.unboundedFollowing))
    return levels.withColumn("target", F.least(F.col("stop").cast("double"),
                                               F.coalesce(common * F.col("weight"), F.col("stop").cast("double")))) \
        .select("source", "source_size", "target")


def take_copies(docs: DataFrame, targets: DataFrame, seed: int = 17) -> DataFrame:
    """Add ``copies`` to rows with ``doc_id, source, size, text_key``.

    Only the order of the random ranks matters, so the sizes are first summed per source and slot of the rank scale.
    That finds the slot in which the target is filled, and only documents of that slot are sorted. A source with a
    third of all rows is thus never sorted in one task. Equal rows are separated by their text and then by chance
    alike in every run; repeated rows share one rank and are taken together.
    """
    share = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    certain = F.floor(share)
    included = share - certain
    uniform = (F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text_key"), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    pareto = (uniform / (1 - uniform)) / (included / (1 - included))
    same = F.col("source").eqNullSafe(F.col("t_source"))
    ranked = join_checked(docs, targets.withColumnRenamed("source", "t_source"), same, "left").withColumns(
        {"certain": certain, "left_over": F.col("target") - certain * F.col("source_size"),
         "rank": F.when(included > 0, pareto)}) \
        .withColumn("slot", F.floor(F.lit(RANK_SLOTS) * F.col("rank") / (1 + F.col("rank"))))
    slots = ranked.filter("rank IS NOT NULL").groupBy("source", "slot") \
        .agg(F.sum("size").alias("slot_size"), F.first("left_over").alias("wanted"))
    upto = Window.partitionBy("source").orderBy("slot")
    slots = slots.withColumn("before", F.sum("slot_size").over(upto) - F.col("slot_size"))
    filled = slots.filter((F.col("before") < F.col("wanted")) & (F.col("before") + F.col("slot_size") >= F.col("wanted"))) \
        .select(F.col("source").alias("f_source"), F.col("slot").alias("f_slot"), "before")
    placed = join_checked(ranked, filled, F.col("source").eqNullSafe(F.col("f_source")), "left")
    edge = placed.filter(F.col("slot") == F.col("f_slot"))
    within = Window.partitionBy("source").orderBy("rank", "doc_id", "text_key")
    last = F.col("before") + F.sum("size").over(within)
    # The last document is taken when that ends nearer to the target than leaving it out.
    edge = edge.withColumn("extra", (F.col("left_over") - last + F.col("size") / 2 >= 0).cast("int"))
    rest = placed.filter(~F.coalesce(F.col("slot") == F.col("f_slot"), F.lit(False))) \
        .withColumn("extra", F.when(F.col("slot") < F.coalesce(F.col("f_slot"), F.lit(RANK_SLOTS)), 1).otherwise(0))
    return rest.unionByName(edge).withColumn("copies", (F.col("certain") + F.col("extra")).cast("int")) \
        .drop("t_source", "f_source", "f_slot", "before", "certain", "left_over", "rank", "slot", "extra")


def _with_sizes(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0))
                       .cast("long").alias("size"), F.xxhash64("text").alias("text_key"))


def _mixed(sized: DataFrame) -> DataFrame:
    targets = stored(source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size"))), "mix-targets")
    return take_copies(sized, targets)


def mix_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, each as often as the mix takes it, with their columns unchanged.

    Needs ``doc_id``, ``text`` and ``source``. Null sources form one source, last in order; null and empty texts have
    size 0; rows equal in id, text and source are taken alike; an empty table gives an empty mix.
    """
    copies = _mixed(stored(_with_sizes(docs), "mix-sizes")).filter("copies > 0") \
        .select("doc_id", "source", "text_key", "copies").distinct() \
        .toDF("m_doc_id", "m_source", "m_text_key", "m_copies")
    row = docs.select(F.struct(*docs.columns).alias("document"))
    d = F.col("document")
    on = (d["doc_id"].eqNullSafe(F.col("m_doc_id")) & d["source"].eqNullSafe(F.col("m_source"))
          & (F.xxhash64(d["text"]) == F.col("m_text_key")))
    return row.join(copies, on).select("document", F.explode(F.sequence(F.lit(1), "m_copies"))).select("document.*")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the mix takes of every document."""
    docs = read_columns(spark, tables_dir, "documents", ["doc_id", "text", "source"])
    return _mixed(stored(_with_sizes(docs), "mix-sizes")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")
