"""Distributed operators against brute-force versions on small frames."""

import datetime as dt
import random
import statistics

from pyspark.sql import functions as F

from cairn.operators.ranking import global_row_number, top_k
from cairn.operators.stats import exact_median
from cairn.operators.warehouse import insert_missing, point_in_time, scd2_history, scd2_merge, upsert_latest


def test_global_row_number_matches_sorted_positions(spark):
    rnd = random.Random(7)
    rows = [(rnd.randint(0, 50), i) for i in range(2000)]
    df = spark.createDataFrame(rows, "k int, id int").repartition(13)
    got = global_row_number(df, [F.asc("k"), F.asc("id")], "rn").select("k", "id", "rn").collect()
    expected = {(k, i): n + 1 for n, (k, i) in enumerate(sorted(rows))}
    assert len(got) == len(rows)
    assert all(expected[(r.k, r.id)] == r.rn for r in got)


def test_global_row_number_is_stable_when_cached_and_reread(spark):
    # A shuffled input whose row order inside partitions varies between evaluations.
    rnd = random.Random(3)
    rows = [(rnd.choice([None, *range(20)]), i) for i in range(3000)]
    df = spark.createDataFrame(rows, "k int, id int").repartition(11, "id")
    numbered = global_row_number(df, [F.asc_nulls_first("k"), F.asc("id")], "rn").cache()
    first = {(r.k, r.id): r.rn for r in numbered.collect()}
    split = numbered.select("k", "id", F.when(F.col("rn") <= 2100, "a").otherwise("b").alias("part"))
    counts = {r.part: r.n for r in split.groupBy("part").agg(F.count(F.lit(1)).alias("n")).collect()}
    ordered = sorted(rows, key=lambda r: (r[0] is not None, r[0] if r[0] is not None else 0, r[1]))
    assert first == {r: n + 1 for n, r in enumerate(ordered)}
    assert counts == {"a": 2100, "b": 900}


def test_top_k(spark):
    df = spark.createDataFrame([(i % 7, i) for i in range(100)], "v int, id int")
    got = top_k(df, [F.desc("v"), F.asc("id")], 5).orderBy("rank").collect()
    assert [(r.v, r.id, r.rank) for r in got] == [(6, 6, 1), (6, 13, 2), (6, 20, 3), (6, 27, 4), (6, 34, 5)]


def test_exact_median_matches_statistics(spark):
    rnd = random.Random(3)
    rows = [("a" if i % 3 else "b", float(rnd.randint(0, 40))) for i in range(501)] + [("c", None), ("d", 5.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: r.median for r in exact_median(df, ["g"], "v").collect()}
    for g in ("a", "b", "d"):
        assert got[g] == statistics.median([v for k, v in rows if k == g and v is not None])
    assert "c" not in got


def test_upsert_latest_is_idempotent_and_order_free(spark):
    target = spark.createDataFrame([(1, 10, "x"), (2, 10, "y")], "k int, t int, v string")
    updates = spark.createDataFrame([(1, 20, "x2"), (3, 5, "z"), (2, 5, "old")], "k int, t int, v string")
    once = upsert_latest(target, updates, ["k"], ["t"])
    twice = upsert_latest(once, updates, ["k"], ["t"])
    assert sorted(once.collect()) == sorted(twice.collect())
    assert sorted(tuple(r) for r in once.collect()) == [(1, 20, "x2"), (2, 10, "y"), (3, 5, "z")]


def test_insert_missing_keeps_existing(spark):
    dim = spark.createDataFrame([("a", 1)], "k string, v int")
    rows = spark.createDataFrame([("a", 2), ("b", 3)], "k string, v int")
    assert sorted(tuple(r) for r in insert_missing(dim, rows, ["k"]).collect()) == [("a", 1), ("b", 3)]


def test_scd2_history_ranges_never_overlap_and_pit_join(spark):
    d = dt.date
    rows = [("k1", "A", d(2024, 1, 1), 1), ("k1", "A", d(2024, 2, 1), 1), ("k1", "B", d(2024, 3, 1), 1),
            ("k1", "B", d(2024, 3, 1), 2), ("k1", "A", d(2024, 5, 1), 1), ("k2", "Z", d(2024, 1, 5), 1)]
    df = spark.createDataFrame(rows, "key string, name string, dt date, score int")
    hist = scd2_history(df, "key", ["name"], "dt", [F.desc("score")]).orderBy("key", "valid_from").collect()
    k1 = [(r.name, r.valid_from, r.valid_to, r.is_current) for r in hist if r.key == "k1"]
    assert k1 == [("A", d(2024, 1, 1), d(2024, 2, 29), False), ("B", d(2024, 3, 1), d(2024, 4, 30), False),
                  ("A", d(2024, 5, 1), d(9999, 12, 31), True)]
    facts = spark.createDataFrame([("k1", d(2024, 3, 15)), ("k1", d(2023, 1, 1)), ("k2", d(2025, 1, 1))],
                                  "key string, sale date")
    dim = scd2_history(df, "key", ["name"], "dt", [F.desc("score")])
    got = sorted((r.key, r.sale, r.name) for r in point_in_time(facts, dim, "key", "sale", ["name"]).collect())
    assert got == [("k1", d(2023, 1, 1), None), ("k1", d(2024, 3, 15), "B"), ("k2", d(2025, 1, 1), "Z")]


def test_scd2_merge_closes_and_opens(spark):
    d = dt.date
    base = spark.createDataFrame([("k1", "A", d(2024, 1, 1))], "key string, name string, dt date")
    dim = scd2_history(base, "key", ["name"], "dt", [F.lit(1)])
    inc = spark.createDataFrame([("k1", "B", d(2024, 6, 1)), ("k2", "C", d(2024, 2, 1))],
                                "key string, name string, dt date")
    merged = scd2_merge(dim, inc, "key", ["name"], "dt").orderBy("key", "valid_from").collect()
    assert [(r.key, r.name, r.valid_from, r.valid_to, r.is_current) for r in merged] == [
        ("k1", "A", d(2024, 1, 1), d(2024, 5, 31), False), ("k1", "B", d(2024, 6, 1), d(9999, 12, 31), True),
        ("k2", "C", d(2024, 2, 1), d(9999, 12, 31), True)]
    back_dated = spark.createDataFrame([("k1", "Z", d(2023, 1, 1))], "key string, name string, dt date")
    again = scd2_merge(scd2_merge(dim, inc, "key", ["name"], "dt"), back_dated, "key", ["name"], "dt")
    assert again.count() == 3


def test_join_checked_broadcasts_only_within_the_limit(spark):
    from cairn.operators.joins import join_checked
    big = spark.range(5000).withColumn("k", F.col("id") % 50)
    small = spark.range(50).withColumnRenamed("id", "k").withColumn("label", F.col("k") * 2)
    for limit, broadcast in ((100, True), (10, False)):
        joined = join_checked(big, small, "k", max_rows=limit)
        plan = joined._jdf.queryExecution().optimizedPlan().toString()
        assert ("broadcast" in plan.lower()) == broadcast
        assert joined.count() == 5000 and joined.where("label = k * 2").count() == 5000
