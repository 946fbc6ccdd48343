"""Queries against their reference SQL in DuckDB, and laws of the housing, equity and energy jobs."""

import decimal
import math
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from cairn.plans import dispatch, emergency, equity, housing, housing_warehouse, sector

ORACLES = [
    (equity.equity_bar_upsert, equity.BAR_UPSERT_SQL),
    (equity.equity_latest_fundamentals, equity.LATEST_FUNDAMENTALS_SQL),
    (equity.equity_bar_validation, equity.VALIDATION_SQL),
    (equity.equity_period_returns, equity.PERIOD_RETURNS_SQL),
    (equity.equity_rsi, equity.RSI_SQL),
    (equity.equity_max_drawdown, equity.MAX_DRAWDOWN_SQL),
    (sector.sector_report_refresh, sector.SECTOR_SUMMARY_SQL),
    (sector.sector_company_returns, sector.COMPANY_RETURNS_SQL),
    (sector.sector_rolling_mean_return, sector.ROLLING_MEAN_SQL),
    (sector.sector_extreme_days, sector.EXTREME_DAYS_SQL),
    (emergency.ed_clean_encounters, emergency.CLEAN_SQL),
    (emergency.ed_classify_encounters, emergency.CLASSIFY_SQL),
    (emergency.ed_kpis, emergency.KPIS_SQL),
    (emergency.ed_breakdowns, emergency.BREAKDOWNS_SQL),
    (emergency.ed_orphan_facilities, emergency.ORPHAN_FACILITIES_SQL),
    (housing.listing_duplicate_profile, housing.DUPLICATE_PROFILE_SQL),
    (dispatch.weather_observations, dispatch.WEATHER_OBSERVATIONS_SQL),
]


def canon(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    return v


@pytest.fixture(scope="module")
def duck(tables_dir):
    con = duckdb.connect()
    for f in os.listdir(tables_dir):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{tables_dir}/{f}')")
    return con


@pytest.mark.parametrize("query,sql", ORACLES, ids=[q.__name__ for q, _ in ORACLES])
def test_query_matches_reference_sql(spark, tables_dir, duck, query, sql):
    got = sorted((tuple(canon(x) for x in r) for r in query(spark, tables_dir).collect()), key=repr)
    want = sorted((tuple(canon(x) for x in r) for r in duck.execute(sql).fetchall()), key=repr)
    assert got == want


def test_dispositions_sum_to_input_and_scores_in_range(spark, tables_dir):
    raw = spark.read.parquet(os.path.join(tables_dir, "listing_rows.parquet"))
    staged = housing.staged(raw)
    lines = raw.select("source_file", "source_line").distinct().count()
    by = {r.record_disposition: r.n for r in staged.groupBy("record_disposition").agg(
        F.count(F.lit(1)).alias("n")).collect()}
    assert sum(by.values()) == lines
    assert set(by) <= {"rejected", "duplicate_exact", "duplicate_variant", "accepted_with_warning", "accepted"}
    bad = staged.where((F.col("quality_score") < 0) | (F.col("quality_score") > 100)
                       | (F.col("is_critical") != (F.col("record_disposition") == "rejected"))).count()
    assert bad == 0
    recon = housing_warehouse.reconcile_batches(raw, staged, housing_warehouse.sale_facts(
        staged, housing_warehouse.agent_dimension(staged)))
    assert recon.where(~F.col("balanced")).count() == 0


def test_raw_load_once_per_line_and_equal_hashes(spark, tables_dir):
    raw = spark.read.parquet(os.path.join(tables_dir, "listing_rows.parquet"))
    layer = housing.raw_layer(raw)
    assert layer.count() == raw.select("source_file", "source_line").distinct().count()
    per_tuple = layer.groupBy(*housing.SOURCE_COLUMNS).agg(F.count_distinct("source_row_hash").alias("h"))
    assert per_tuple.where(F.col("h") > 1).count() == 0


def test_fact_merge_replay_changes_nothing(spark, tables_dir):
    raw = spark.read.parquet(os.path.join(tables_dir, "listing_rows.parquet"))
    cands = housing_warehouse.fact_candidates(housing.staged(raw))
    once = housing_warehouse.merge_facts(cands)
    twice = housing_warehouse.merge_facts(cands, once)
    assert sorted(once.collect()) == sorted(twice.collect())
    assert once.select("event_hash").distinct().count() == once.count()


def test_indicators_match_pandas(spark, tables_dir):
    acc = equity.equity_bar_validation(spark, tables_dir)
    ticker = acc.where(F.col("ticker") != equity.MARKET).select("ticker").orderBy("ticker").first().ticker
    pdf = acc.where(F.col("ticker") == ticker).orderBy("date").toPandas()
    ind = equity.indicators(acc.where(F.col("ticker") == ticker)).orderBy("date").toPandas()
    close, change = pdf["close"], pdf["close"].diff()
    gain, loss = change.clip(lower=0), (-change).clip(lower=0)
    rs = gain.rolling(14).mean() / loss.rolling(14).mean()
    rsi = (100 - 100 / (1 + rs)).where(loss.rolling(14).mean() > 0)
    vol = pdf["daily_return"].rolling(20).std()
    ma = close.rolling(10, min_periods=1).mean() / close.rolling(50, min_periods=1).mean() - 1
    for got, want in ((ind["rsi_14"], rsi), (ind["volatility_20d"], vol), (ind["ma_crossover"], ma),
                      (ind["return_5d"], close / close.shift(5) - 1)):
        diff = (got.astype(float) - want.astype(float)).abs().fillna(0)
        assert (got.isna() == want.isna()).all() and diff.max() < 1e-9


def test_beta_and_risk_are_in_expected_ranges(spark, tables_dir):
    risk = equity.equity_return_risk(spark, tables_dir).collect()
    assert all(r.returns_used >= 30 and r.var_99 <= r.var_95 for r in risk)
    beta = equity.equity_market_beta(spark, tables_dir).collect()
    assert all((r.pairs < 30 and r.beta == 1.0) or r.pairs >= 30 for r in beta)
