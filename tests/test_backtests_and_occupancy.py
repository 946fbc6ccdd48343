"""Hand-worked backtests, portfolio risk and bed occupancy."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from cairn.operators.forest import period_forecasts
from cairn.plans import emergency, equity, equity_backtest

D = dt.date(2025, 1, 1)


def series(spark, days=260, shift_after=None):
    """Made-up returns that follow the sign of one feature; those after a date can be changed."""
    rng = np.random.default_rng(5)
    rows = []
    for i in range(days):
        date, x = D + dt.timedelta(days=i), float(rng.normal())
        y = 0.02 * math.copysign(1, x) + float(rng.normal()) * 0.001
        rows.append(("T", date, x, -y if shift_after and date > shift_after else y))
    return spark.createDataFrame([*rows, ("NEW", D, 0.0, 0.1)], "ticker string, outcome_date date, x double, target double")


def test_quarters_are_forecast_from_earlier_ones_only(spark):
    def run(df):
        got = period_forecasts(df, "ticker", "outcome_date", ["x"], "target", n_trees=20, min_rows=80)
        return {(r.ticker, r.outcome_date): r for r in got.collect()}
    got = run(series(spark))
    assert {(t, r.test_period, r.train_rows) for (t, _), r in got.items()} == {("T", dt.date(2025, 4, 1), 90), ("T", dt.date(2025, 7, 1), 181)}
    assert np.mean([np.sign(r.prediction) == np.sign(r.target) for r in got.values()]) > 0.95
    changed = run(series(spark, shift_after=dt.date(2025, 6, 30)))
    early = [key for key, r in got.items() if r.test_period == dt.date(2025, 4, 1)]
    assert [changed[k].prediction for k in early] == [got[k].prediction for k in early]


def test_trading_counts_turnover_from_cash_and_across_quarters(spark):
    days = [dt.date(2025, 3, 31), dt.date(2025, 4, 1), dt.date(2025, 4, 2)]
    predictions = {"A": (0.01, 0.01, 0.0), "B": (0.0, 0.01, 0.0)}
    returns = {"A": (0.10, 0.02, 0.05), "B": (0.0, -0.04, 0.01)}
    rows = [(t, d.replace(month=(d.month - 1) // 3 * 3 + 1, day=1), d, returns[t][i], predictions[t][i], 100)
            for t in "AB" for i, d in enumerate(days)]
    forecasts = spark.createDataFrame(rows, "ticker string, test_quarter date, outcome_date date, target double, prediction double, train_rows long")
    first, second = (r.asDict() for r in equity_backtest.trading_results(forecasts).orderBy("test_quarter").collect())
    assert first == pytest.approx({"test_quarter": dt.date(2025, 1, 1), "trading_days": 1, "mean_positions": 1.0, "turnover": 1.0,
                                   "gross_return": 0.10, "net_return": 0.099, "benchmark_return": 0.05})
    # Half of A is sold for B, then both are sold: turnover 1 on each day. The second day holds cash.
    assert second == pytest.approx({"test_quarter": dt.date(2025, 4, 1), "trading_days": 2, "mean_positions": 1.0, "turnover": 2.0,
                                    "gross_return": -0.01, "net_return": 0.989 * 0.999 - 1, "benchmark_return": 0.99 * 1.03 - 1})
    quality = {(r.ticker, r.test_quarter.month): r for r in equity_backtest.forecast_quality(forecasts).collect()}
    assert (quality["B", 4].buys, quality["B", 4].buy_precision, quality["B", 4].hit_rate) == (1, 0.0, 0.0)
    assert quality["B", 1].hit_rate is None and quality["B", 1].buy_precision is None
    assert quality["A", 4].zero_mae == pytest.approx(0.035) and quality["A", 4].mae == pytest.approx(0.03)


def test_moves_that_cancel_out_are_no_portfolio_risk(spark):
    days = [D + dt.timedelta(days=i) for i in range(40)]
    bars = [(t, d, sign * (0.01 if i % 2 else -0.01)) for t, sign in (("A", 1), ("B", -1), ("C", 1), ("NOCAP", 5), ("^MKT", 9))
            for i, d in enumerate(days)]
    accepted = spark.createDataFrame(bars, "ticker string, date date, daily_return double")
    caps = [("A", "X", 2.0), ("B", "Y", 2.0), ("C", None, 4.0), ("NOCAP", "X", float("nan")), ("GONE", "X", 5.0)]
    for scale in (1, 1000):
        funds = spark.createDataFrame([(t, s, c * scale) for t, s, c in caps], "ticker string, sector string, market_cap double")
        got = {(r.scope, r.sector): r for r in equity.portfolio_var(accepted, funds).collect()}
        assert {k: (r.companies, r.capital_weight) for k, r in got.items()} == {
            ("portfolio", None): (3, 1.0), ("sector", "X"): (1, 0.25), ("sector", "Y"): (1, 0.25), ("sector", None): (1, 0.5)}
        alone = math.sqrt(252 * 40 / 39) * 0.01
        assert got["sector", "X"].volatility_annual == pytest.approx(alone) and got["sector", "X"].var_95 == pytest.approx(-0.01)
        assert got["portfolio", None].volatility_annual == pytest.approx(alone / 2)            # A and B cancel out, C is half


def test_signals_stand_only_where_risk_and_confidence_allow(spark):
    day = 0.01 * math.sqrt(252)                                   # a daily volatility of one percent
    cases = [("A", 0.01, 0.62, "BUY", "LOW", day, -0.02), ("B", 0.01, 0.35, "BUY", "HIGH", day, -0.02), ("C", -0.02, 0.5, "REDUCE", "MEDIUM", 2 * day, -0.02),
             ("D", 0.01, 0.9, "BUY", "LOW", day, -0.06), ("E", 0.01, 0.31, "BUY", "LOW", 0.0, -0.05), ("F", 0.0, 0.9, "HOLD", "LOW", day, -0.02)]
    df = spark.createDataFrame(cases, "ticker string, predicted_return double, confidence double, signal string, risk_level string, "
                                      "volatility_unrounded double, var_95_unrounded double")
    forecasts = df.select("ticker", F.lit(D).alias("forecast_date"), "predicted_return", "confidence", "signal",
                          F.expr("array(named_struct('feature', 'rsi_14', 'weight', 1.0D))").alias("top_features"))
    risk = df.select("ticker", "risk_level", "volatility_unrounded", "var_95_unrounded", F.col("volatility_unrounded").alias("volatility_annual"),
                     F.col("var_95_unrounded").alias("var_95"))
    ranked = equity.rank_recommendations(equity.size_positions(equity.risk_adjust(forecasts, risk)))
    got = {r.ticker: (r.priority, r.risk_adjusted_score, r.risk_action, r.signal, r.position_size, r.position_class) for r in ranked.collect()}
    assert got == {
        "A": (2, 0.62, "CONFIRM", "BUY", 0.15, "FULL"), "B": (3, 0.35, "DOWNGRADE", "HOLD", 0.0, "NONE"),
        "C": (6, -0.5, "CONFIRM", "REDUCE", 0.075, "REDUCED"), "D": (1, 0.9, "BLOCK", "HOLD", 0.0, "NONE"),
        "E": (4, 0.0, "CONFIRM", "BUY", 0.05, "MINIMAL"), "F": (5, 0.0, "CONFIRM", "HOLD", 0.0, "NONE")}
    assert tuple(equity.signal_breadth(ranked).first()) == (2, 3, 1, 6, "NEUTRAL")


def test_a_forecast_of_a_known_date_is_replaced(spark, scratch):
    def forecast(ticker, value):
        return spark.createDataFrame([(ticker, D, value)], "ticker string, forecast_date date, predicted_return double")
    for item in (("A", 0.1), ("B", 0.2), ("A", 0.3)):
        table = equity.store_forecasts(forecast(*item), scratch + "/forecasts")
    assert sorted((r.ticker, r.predicted_return) for r in table.collect()) == [("A", 0.3), ("B", 0.2)]


def test_stays_are_split_at_midnight_and_handovers_do_not_overlap(spark):
    def at(day, hour):
        return dt.datetime(2025, 1, day, hour)
    stays = [("F", at(1, 22), at(3, 0), False), ("F", at(2, 8), at(2, 10), False), ("F", at(2, 10), at(2, 12), False),
             ("F", at(2, 9), at(2, 9), False), ("F", at(2, 9), None, False), ("?", at(2, 9), at(2, 11), True), ("Z", at(2, 1), at(2, 2), False)]
    clean = spark.createDataFrame(stays, "facility_code string, arrival_ts timestamp_ntz, departure_ts timestamp_ntz, unknown_facility boolean")
    beds = spark.createDataFrame([("F", 4), ("Z", 0)], "facility_code string, bed_count int")
    got = emergency.bed_occupancy(clean, beds).orderBy("facility_code", "day").collect()
    assert [(r.facility_code, r.day.day, r.arrivals, r.patient_hours, r.peak_patients, r.peak_at, r.peak_occupancy_pct) for r in got] == [
        ("F", 1, 1, 2.0, 1, at(1, 22), 25.0), ("F", 2, 2, 28.0, 2, at(2, 8), 50.0), ("Z", 2, 1, 1.0, 1, at(2, 1), None)]


def test_patient_hours_add_up_to_all_stays(spark, tables_dir):
    clean = emergency.ed_clean_encounters(spark, tables_dir)
    stays = clean.where("NOT unknown_facility AND departure_ts > arrival_ts").agg(
        F.sum(F.expr("timestampdiff(SECOND, arrival_ts, departure_ts)")) / 3600).first()[0]
    assert emergency.ed_bed_occupancy(spark, tables_dir).agg(F.sum("patient_hours")).first()[0] == pytest.approx(stays)
