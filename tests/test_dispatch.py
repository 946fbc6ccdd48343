"""Dispatch report parsing, weather alignment, features and the incremental stream."""

import datetime as dt
import os

from pyspark.sql import functions as F

from cairn.plans import dispatch
from cairn.streaming import ingest
from cairn.streaming.ingest import run_incremental_ingest

T0 = dt.datetime(2025, 3, 1, 0, 5)


def report_lines(spark, member, landed, lines):
    rows = [(member, i + 1, landed, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "member_name string, line_no int, landed_at timestamp_ntz, line string")


def test_latest_landed_file_wins_in_any_order(spark):
    head = 'I,DISPATCH,PRICE,1,SETTLEMENTDATE,RUNNO,REGIONID,X,Y,RRP'
    dem = 'I,DISPATCH,REGIONSUM,1,SETTLEMENTDATE,RUNNO,REGIONID,X,Y,TOTALDEMAND'

    def member(name, landed, price):
        return report_lines(spark, name, landed, [
            head, f'D,DISPATCH,PRICE,1,"2025/03/01 00:05:00",1,AAA1,1,0,{price}',
            dem, 'D,DISPATCH,REGIONSUM,1,"2025/03/01 00:05:00",1,AAA1,1,0,500'])
    early = member("a.CSV", T0, 10)
    late = member("b.CSV", T0 + dt.timedelta(days=3), 99)
    one = dispatch.merge_intervals(dispatch.parse_members(late.unionByName(early)))
    step = dispatch.merge_intervals(dispatch.parse_members(early))
    two = dispatch.merge_intervals(dispatch.parse_members(late), step)
    replay = dispatch.merge_intervals(dispatch.parse_members(early), two)
    for df in (one, two, replay):
        rows = df.collect()
        assert [(r.source_member, float(r.dispatch_price_mwh)) for r in rows] == [("b.CSV", 99.0)]


def test_asof_weather_matches_brute_force(spark):
    base = dt.datetime(2025, 3, 1)
    intervals = spark.createDataFrame(
        [("R1", base + dt.timedelta(hours=h), 100.0, 50.0) for h in (0, 5, 30, 31)] + [("R2", base, 1.0, 1.0)],
        "region_id string, settlement_date timestamp_ntz, demand_mw double, dispatch_price_mwh double"
    ).select("region_id", "settlement_date", F.col("demand_mw").cast("decimal(12,2)"),
             F.col("dispatch_price_mwh").cast("decimal(12,2)"))
    obs = spark.createDataFrame(
        [("R1", "S2", base + dt.timedelta(hours=5), 20.0), ("R1", "S1", base + dt.timedelta(hours=5), 21.0),
         ("R1", "S1", base + dt.timedelta(hours=7), 22.0)],
        "region_id string, station_name string, observation_date timestamp_ntz, t double"
    ).select("region_id", "station_name", "observation_date", F.col("t").cast("decimal(5,2)").alias("temperature_c"))
    got = {(r.region_id, r.settlement_date): (r.station_name, r.temperature_c and float(r.temperature_c))
           for r in dispatch.asof_weather(intervals, obs).collect()}
    assert got[("R1", base)] == (None, None)
    assert got[("R1", base + dt.timedelta(hours=5))] == ("S1", 21.0)   # same instant qualifies; first station
    assert got[("R1", base + dt.timedelta(hours=30))] == ("S1", 22.0)  # 23 hours old
    assert got[("R1", base + dt.timedelta(hours=31))] == ("S1", 22.0)  # exactly 24 hours old qualifies
    assert got[("R2", base)] == (None, None)


def test_gap_fill_limit_and_climate(spark):
    base = dt.datetime(2025, 1, 1)
    rows = [("R1", base + dt.timedelta(minutes=5 * i), 1.0, 1.0, None, 30.0 if i == 0 else None) for i in range(52)]
    df = spark.createDataFrame(rows, "region_id string, settlement_date timestamp_ntz, demand_mw double, "
                                     "dispatch_price_mwh double, station_name string, temperature_c double")
    out = dispatch.fill_gaps(df).orderBy("settlement_date").collect()
    assert [r.temperature_source for r in out[:3]] == ["observed", "filled", "filled"]
    assert out[48].temperature_c == 30.0 and out[49].temperature_source == "climate"
    assert out[49].temperature_c == dispatch.MONTHLY_CLIMATE_C[0]


def test_features_do_not_look_ahead(spark, tables_dir):
    feats = dispatch.dispatch_feature_rows(spark, tables_dir)
    assert feats.where(F.col("target_price_mwh").isNull()).count() == 0
    split = dispatch.chronological_split(feats).groupBy("split").agg(
        F.count(F.lit(1)).alias("n"), F.min("settlement_date").alias("lo"), F.max("settlement_date").alias("hi"))
    s = {r.split: r for r in split.collect()}
    n = sum(r.n for r in s.values())
    assert s["train"].n == (n * 70) // 100 and s["train"].n + s["validation"].n == (n * 85) // 100
    assert s["train"].hi <= s["test"].lo


def test_stream_equals_batch_and_survives_restart(spark, tables_dir, scratch):
    lines = spark.read.parquet(os.path.join(tables_dir, "dispatch_lines.parquet"))
    landing = os.path.join(scratch, "landing")
    archives = [r.archive_name for r in lines.select("archive_name").distinct().orderBy("archive_name").collect()]
    # Land the first archive's files, run, then land the rest and restart from the checkpoint.
    lines.where(F.col("archive_name") == archives[0]).write.parquet(os.path.join(landing, "part1"))
    target, ckpt = os.path.join(scratch, "intervals"), os.path.join(scratch, "ckpt")
    run_incremental_ingest(spark, landing + "/*", lines.schema, target, ckpt)
    lines.where(F.col("archive_name") != archives[0]).write.parquet(os.path.join(landing, "part2"))
    streamed = run_incremental_ingest(spark, landing + "/*", lines.schema, target, ckpt)
    again = run_incremental_ingest(spark, landing + "/*", lines.schema, target, ckpt)
    batch = dispatch.merge_intervals(dispatch.parse_members(lines))
    assert sorted(streamed.collect()) == sorted(batch.collect()) == sorted(again.collect())


def test_a_report_that_lands_in_parts_is_parsed_whole(spark, scratch):
    # A made-up report whose headers land before its values; the second run has lost its checkpoint.
    whole = report_lines(spark, "a.CSV", T0, [
        'I,DISPATCH,PRICE,1,SETTLEMENTDATE,RUNNO,REGIONID,X,Y,RRP',
        'I,DISPATCH,REGIONSUM,1,SETTLEMENTDATE,RUNNO,REGIONID,X,Y,TOTALDEMAND',
        'D,DISPATCH,PRICE,1,"2025/03/01 00:05:00",1,AAA1,1,0,40',
        'D,DISPATCH,REGIONSUM,1,"2025/03/01 00:05:00",1,AAA1,1,0,500',
        'D,DISPATCH,PRICE,1,"2025/03/01 00:05:00",1,AAA1,1,0,30'])
    landing, target = os.path.join(scratch, "landing"), os.path.join(scratch, "log")
    for run, lines in enumerate(("line_no <= 2", "line_no IN (3, 4)", "line_no = 5")):
        whole.where(lines).write.parquet(os.path.join(landing, f"part{run}"))
        table = run_incremental_ingest(spark, landing + "/*", whole.schema, target, os.path.join(scratch, f"checkpoint{run}"))
    assert [(r.region_id, float(r.dispatch_price_mwh), float(r.demand_mw)) for r in table.collect()] == [("AAA1", 30.0, 500.0)]


def test_split_metrics_per_split_and_saved_model_reuse(spark, tables_dir, scratch):
    rows = dispatch.chronological_split(dispatch._features(spark, tables_dir)).cache()
    n = rows.count()
    sizes = {r.split: r.n for r in rows.groupBy("split").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert sizes == {"train": n * 70 // 100, "validation": n * 85 // 100 - n * 70 // 100,
                     "test": n - n * 85 // 100}
    # A short fit keeps the test quick; the registered job uses the full rounds.
    model = dispatch.train_forecaster(rows, {"maxIter": 5})
    metrics = dispatch.regression_metrics(model.transform(rows)).collect()
    assert {m.split: m.rows for m in metrics} == sizes
    assert all(0 <= m.mae <= m.rmse and m.r2 <= 1 for m in metrics)
    folder = os.path.join(scratch, "forecaster")
    meta = {"source": tables_dir, "feature_rows": n}
    dispatch.save_forecaster(model, spark.createDataFrame(metrics), folder, meta)
    assert dispatch.load_forecaster(spark, folder, meta) is not None
    assert dispatch.load_forecaster(spark, folder, {**meta, "feature_rows": n + 1}) is None
    saved = spark.read.json(os.path.join(folder, "meta")).first()["meta"]
    assert '"target": "target_price_mwh"' in saved and '"temperature_c"' in saved


def test_training_refuses_small_inputs(spark, tables_dir):
    rows = dispatch.chronological_split(dispatch._features(spark, tables_dir)).limit(100)
    try:
        dispatch.train_forecaster(rows)
    except ValueError as exc:
        assert "refusing to train" in str(exc)
    else:
        raise AssertionError("training on 100 rows should be refused")


def test_late_files_change_the_snapshots_from_their_landing_day_on(spark, scratch, monkeypatch):
    monkeypatch.setattr(ingest, "COMPACT_AFTER", 2)

    def land(day, name, *values):
        """A made-up report file with the price of each (minute, price)."""
        lines = ['I,DISPATCH,PRICE,1,SETTLEMENTDATE,RUNNO,REGIONID,X,Y,RRP', 'I,DISPATCH,REGIONSUM,1,SETTLEMENTDATE,RUNNO,REGIONID,X,Y,TOTALDEMAND']
        for minute, price in values:
            key = f'"2025/03/01 00:{minute:02d}:00",1,AAA1,1,0'
            lines += [f"D,DISPATCH,PRICE,1,{key},{price}", f"D,DISPATCH,REGIONSUM,1,{key},500"]
        report_lines(spark, name, T0 + dt.timedelta(days=day), lines).coalesce(1).write.mode("append").parquet(scratch + "/landing")

    def snapshots():
        schema = spark.read.parquet(scratch + "/landing").schema
        ingest.run_incremental_ingest(spark, scratch + "/landing", schema, scratch + "/t", scratch + "/c")
        got = ingest.daily_snapshots(ingest.stored_days(spark, scratch + "/t")).orderBy("snapshot_date").collect()
        return [(r.snapshot_date.day, r.intervals, r.added, r.corrected, r.mean_price_mwh) for r in got]
    land(0, "a.CSV", (5, 10), (10, 20))
    land(3, "d.CSV", (5, 40), (10, 20))
    assert snapshots() == [(1, 2, 2, 0, 15.0), (4, 2, 0, 1, 30.0)]
    land(1, "b.CSV", (5, 40), (15, 60))                          # reaches the stream after d.CSV
    land(2, "c.CSV")
    for _ in range(2):
        assert snapshots() == [(1, 2, 2, 0, 15.0), (2, 3, 1, 1, 40.0), (3, 3, 0, 0, 40.0), (4, 3, 0, 0, 40.0)]
    first = ingest.interval_table(spark, scratch + "/t", as_of=dt.date(2025, 3, 1))
    assert sorted(float(r.dispatch_price_mwh) for r in first.collect()) == [10.0, 20.0]
    read = ingest.interval_table(spark, scratch + "/t").inputFiles()
    assert read and not any("/log/" in path for path in read)     # the snapshots are read without the log


def test_a_large_batch_is_parsed_in_parts_of_bounded_size(spark, scratch, monkeypatch):
    # Made-up reports of three lines each.
    reports = [(f"r{i}.CSV", n, T0, f"D,DISPATCH,PRICE,1,{n}") for i in range(400) for n in range(3)]
    lines = spark.createDataFrame(reports, "member_name string, line_no int, landed_at timestamp_ntz, line string")
    lines.write.parquet(scratch + "/landing")
    parts = []

    def parse(batch):
        parts.extend(r["count"] for r in batch.groupBy(F.spark_partition_id()).count().collect())
        return dispatch.parse_members(batch)
    monkeypatch.setattr(ingest, "parse_members", parse)
    monkeypatch.setattr(ingest, "LINES_PER_TASK", 30)
    ingest.append_batch(scratch + "/landing", lines.schema, scratch + "/t")(lines, 0)
    assert sum(parts) == 1200 and max(parts) <= 90
