"""Writers and models: the price-report tables, month reads of the stored table, per-key forests."""

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from cairn.operators.forest import forest_forecast
from cairn.plans import sector
from cairn.sources.versioned import current_table


def test_forest_beats_constant_on_planted_signal(spark):
    rnd = random.Random(11)
    rows = []
    for key in ("AAA", "BBB"):
        for i in range(260):
            x = rnd.uniform(-1, 1)
            target = None if i == 259 else 0.02 * x + rnd.gauss(0, 0.002)
            rows.append((key, dt.date(2024, 1, 1) + dt.timedelta(days=i), x, rnd.uniform(-1, 1), target))
    df = spark.createDataFrame(rows, "ticker string, date date, x double, noise double, target double")
    out = {r.ticker: r for r in forest_forecast(df, "ticker", "date", ["x", "noise"], "target",
                                                n_trees=30).collect()}
    assert set(out) == {"AAA", "BBB"}
    for key, r in out.items():
        held = [t for k, _, _, _, t in rows if k == key and t is not None][208:]
        mean = sum(held) / len(held)
        constant_mae = sum(abs(t - mean) for t in held) / len(held)
        assert r.mae < constant_mae * 0.5
        assert r.top_features[0]["feature"] == "x"
        assert r.forecast_date == dt.date(2024, 1, 1) + dt.timedelta(days=260)
        assert (r.signal == "BUY") == (r.predicted_return > 0.005)
    assert df.where(F.col("target").isNull()).count() == 2


def test_accepted_bars_store_upserts_and_keeps_market_series(spark, tables_dir, scratch):
    from cairn.plans import equity
    accepted = equity.equity_bar_validation(spark, tables_dir).cache()
    first = equity.store_accepted_bars(accepted, scratch)
    assert first["prices"].count() == accepted.count()
    # A second load with changed closes for one ticker replaces only that ticker's bars.
    one = accepted.select("ticker").where(F.col("ticker") != equity.MARKET).first().ticker
    changed = accepted.where(F.col("ticker") == one).withColumn("close", F.col("close") + 1)
    second = equity.store_accepted_bars(changed, scratch)
    prices = second["prices"]
    assert prices.count() == accepted.count()
    assert prices.groupBy("ticker", "date").count().where("count > 1").count() == 0
    before = {(r.date, round(r.close, 6)) for r in accepted.where(F.col("ticker") == one).collect()}
    after = {(r.date, round(r.close - 1, 6)) for r in prices.where(F.col("ticker") == one).collect()}
    assert before == after
    market = second["market"]
    assert market.count() == accepted.where(F.col("ticker") == equity.MARKET).count() > 0
    assert {r.ticker for r in market.select("ticker").distinct().collect()} == {equity.MARKET}


def test_a_load_replaces_the_prices_of_its_companies_only(spark, scratch):
    def load(number, bars, sectors):
        df = spark.createDataFrame([(t, dt.date(2025, 1, d), p, dt.datetime(2025, 2, number)) for t, d, p in bars],
                                   "ticker string, date date, close double, fetched_at timestamp_ntz")
        funds = spark.createDataFrame([(t, s, dt.datetime(2025, 2, number)) for t, s in sectors], "ticker string, sector string, fetched_at timestamp_ntz")
        prices = sector.publish_prices(df, funds, scratch + "/p", number)
        rows = sector.published_returns(prices, current_table(spark, scratch + "/p/companies")).collect()
        return sorted((r.ticker, r.date.day, r.sector, r.close, r.daily_return_pct and float(r.daily_return_pct), r.loaded_by) for r in rows)
    first = load(1, [("A", 1, 10.0), ("A", 2, 11.0), ("B", 1, 5.0), ("C", 1, 7.0), ("^MKT", 1, 99.0)], [("A", "Banks"), ("B", "Mines")])
    assert first == [("A", 1, "Banks", 10.0, None, 1), ("A", 2, "Banks", 11.0, 10.0, 1), ("B", 1, "Mines", 5.0, None, 1)]
    for _ in range(2):
        assert load(2, [("A", 2, 12.0), ("A", 3, 9.0), ("A", 4, 0.0), ("C", 2, 8.0)], [("A", "Retail"), ("C", "Retail")]) == [
            ("A", 2, "Banks", 12.0, None, 2), ("A", 3, "Banks", 9.0, -25.0, 2), ("B", 1, "Mines", 5.0, None, 1), ("C", 2, "Retail", 8.0, None, 2)]
