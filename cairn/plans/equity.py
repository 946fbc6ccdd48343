"""Listed equities: bar store, indicators, features, per-ticker forecasts, risk and decisions.

Bars arrive as repeated fetches; ``upsert_bars`` keeps the latest fetch of
each (ticker, date). Everything after that is a per-ticker series computed
with windows partitioned by ticker, plus a market index series (``^MKT``)
joined on date.
"""

from __future__ import annotations

import math
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cairn.operators.joins import join_checked
from cairn.operators.ranking import global_row_number
from cairn.operators.timeseries import (guarded, latest_per_key, ratio_return, running_drawdown,
                                        series_window, trailing)
from cairn.operators.warehouse import merge_columns
from cairn.session import checkpoint_root, materialise
from cairn.sources.tables import read_table
from cairn.sources.versioned import current_table, version_path, versions, write_version

MARKET = "^MKT"
PRICE_COLS = ("open", "high", "low", "close")
MAX_ABS_RETURN = 0.5
RISK_WINDOW = 252
MIN_RISK_RETURNS = 30
MIN_BETA_PAIRS = 30
MIN_FOREST_ROWS = 100
FEATURES = ("return_5d", "return_10d", "return_20d", "volatility_20d", "rsi_14", "volume_ratio",
            "dist_52w_high", "dist_52w_low", "ma_crossover", "market_return", "market_return_5d")


def _by_ticker():
    return series_window(["ticker"], "date")


# Reference SQL of the keyed bar table and the latest fundamentals snapshot. NaN is
# matched by its text form, which also covers NaN payloads that isnan() misses.
BAR_UPSERT_SQL = """
SELECT ticker, date,
       CASE WHEN CAST(open AS VARCHAR) LIKE '%nan' THEN NULL ELSE open END AS open,
       CASE WHEN CAST(high AS VARCHAR) LIKE '%nan' THEN NULL ELSE high END AS high,
       CASE WHEN CAST(low AS VARCHAR) LIKE '%nan' THEN NULL ELSE low END AS low,
       CASE WHEN CAST(close AS VARCHAR) LIKE '%nan' THEN NULL ELSE close END AS close,
       CASE WHEN CAST(volume AS VARCHAR) LIKE '%nan' THEN NULL ELSE volume END AS volume,
       fetched_at
FROM (SELECT *, row_number() OVER (PARTITION BY ticker, date ORDER BY fetched_at DESC) AS rn FROM equity_bars)
WHERE rn = 1
"""

LATEST_FUNDAMENTALS_SQL = """
SELECT ticker, fetched_at, market_cap, pe_ratio, forward_pe, dividend_yield, fifty_two_week_high,
       fifty_two_week_low, beta, sector, industry
FROM (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY fetched_at DESC) AS rn FROM fundamentals)
WHERE rn = 1
"""

# Accepted bars: returns on the stored series before rejection, the first bar 0.
VALIDATION_SQL = f"""
WITH s AS ({BAR_UPSERT_SQL}),
r AS (SELECT *, row_number() OVER w AS rn, lag(close) OVER w AS prev
      FROM s WINDOW w AS (PARTITION BY ticker ORDER BY date)),
d AS (SELECT *, CASE WHEN close IS NULL THEN NULL WHEN rn = 1 THEN 0.0 WHEN prev > 0 THEN close / prev - 1 END
                  AS daily_return FROM r)
SELECT ticker, date, round_even(open, 4) AS open, round_even(high, 4) AS high, round_even(low, 4) AS low,
       round_even(close, 4) AS close, volume, round_even(daily_return, 6) AS daily_return
FROM d
WHERE open > 0 AND high > 0 AND low > 0 AND close > 0 AND daily_return IS NOT NULL AND abs(daily_return) <= 0.5
"""

PERIOD_RETURNS_SQL = f"""
WITH a AS ({VALIDATION_SQL})
SELECT ticker, date,
       close / NULLIF(lag(close, 1) OVER w, 0) - 1 AS return_1d, close / NULLIF(lag(close, 5) OVER w, 0) - 1 AS return_5d,
       close / NULLIF(lag(close, 10) OVER w, 0) - 1 AS return_10d,
       close / NULLIF(lag(close, 20) OVER w, 0) - 1 AS return_20d
FROM a WINDOW w AS (PARTITION BY ticker ORDER BY date)
"""

RSI_SQL = f"""
WITH a AS ({VALIDATION_SQL}),
c AS (SELECT ticker, date, close - lag(close) OVER (PARTITION BY ticker ORDER BY date) AS ch FROM a),
g AS (SELECT ticker, date,
             CASE WHEN count(ch) OVER w = 14 THEN avg(greatest(ch, 0)) OVER w END AS avg_gain,
             CASE WHEN count(ch) OVER w = 14 THEN avg(greatest(-ch, 0)) OVER w END AS avg_loss
      FROM c WINDOW w AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW))
SELECT ticker, date, CASE WHEN avg_loss > 0 THEN 100 - 100 / (1 + avg_gain / avg_loss) END AS rsi_14 FROM g
"""

MAX_DRAWDOWN_SQL = f"""
WITH a AS ({VALIDATION_SQL}),
p AS (SELECT ticker, close, max(close) OVER (PARTITION BY ticker ORDER BY date ROWS UNBOUNDED PRECEDING) AS peak
      FROM a)
SELECT ticker, round_even(least(min((close - peak) / peak), 0), 4) AS max_drawdown FROM p GROUP BY ticker
"""

def _nan_to_null(c: str):
    return F.nanvl(F.col(c), F.lit(None).cast("double")).alias(c)


def upsert_bars(updates: DataFrame, current: DataFrame | None = None) -> DataFrame:
    """Keyed bar table: the latest fetch of each (ticker, date) wins.

    ``current`` is an existing store to merge into; the result depends only on
    the set of rows, so replaying or reordering updates changes nothing.
    """
    cols = ["open", "high", "low", "close", "volume"]
    rows = updates.select("ticker", "date", *[_nan_to_null(c) for c in cols], "fetched_at")
    if current is not None:
        rows = rows.unionByName(current.select(rows.columns))
    return latest_per_key(rows, ["ticker", "date"], "fetched_at", cols).select(
        "ticker", "date", *cols, "fetched_at")


def with_daily_return(bars: DataFrame) -> DataFrame:
    """``close / previous close - 1`` per ticker, 0 on the first bar."""
    prev = F.lag("close").over(_by_ticker())
    first = F.row_number().over(_by_ticker()) == 1
    ret = (F.when(F.col("close").isNull(), None)
           .when(first, F.lit(0.0))
           .when(prev > 0, F.col("close") / prev - 1))
    return bars.withColumn("daily_return", ret)


def validate_bars(store: DataFrame) -> DataFrame:
    """Accepted bars: positive prices and a one-day move of at most 50%.

    Returns are computed on the stored series before rejection and are not
    recomputed afterwards. Prices are rounded to 4 places and returns to 6,
    half to even.
    """
    b = with_daily_return(store)
    ok = F.lit(True)
    for c in PRICE_COLS:
        ok = ok & F.col(c).isNotNull() & (F.col(c) > 0)
    ok = ok & F.col("daily_return").isNotNull() & (F.abs("daily_return") <= MAX_ABS_RETURN)
    return b.where(ok).select(
        "ticker", "date", *[F.bround(c, 4).alias(c) for c in PRICE_COLS], "volume",
        F.bround("daily_return", 6).alias("daily_return"))


def store_accepted_bars(accepted: DataFrame, target: str) -> dict[str, DataFrame]:
    """Upsert accepted bars into the price store under ``target``; keep ^MKT as the market series.

    ``<target>/prices`` is keyed by (ticker, date): a bar accepted now
    replaces the stored bar of its key and every other stored bar stays.
    ``<target>/market`` holds the ^MKT rows of the same version. Each call
    writes the next complete version of both tables, so a failed write never
    leaves a partial store, and storing the same bars again changes nothing.
    """
    spark = accepted.sparkSession
    keys = ["ticker", "date"]
    prices_dir, market_dir = f"{target}/prices", f"{target}/market"
    stored = current_table(spark, prices_dir)
    merged = accepted if stored is None else (
        stored.join(accepted.select(*keys), keys, "left_anti").unionByName(accepted.select(stored.columns)))
    found = versions(spark, prices_dir)
    version = (found[-1] + 1) if found else 1
    merged.write.mode("errorifexists").parquet(version_path(prices_dir, version))
    prices = spark.read.parquet(version_path(prices_dir, version))
    prices.where(F.col("ticker") == MARKET).write.mode("errorifexists").parquet(version_path(market_dir, version))
    return {"prices": prices, "market": spark.read.parquet(version_path(market_dir, version))}

def indicators(accepted: DataFrame) -> DataFrame:
    """Return, momentum and volatility indicators of every accepted bar.

    All windows share one partitioning and ordering, so Spark evaluates them
    in one pass over each ticker's sorted series.
    """
    w, close = _by_ticker(), F.col("close")
    change = close - F.lag("close").over(w)
    b = accepted.withColumn("__change", change)
    gain = F.greatest(F.col("__change"), F.lit(0.0))
    loss = F.greatest(-F.col("__change"), F.lit(0.0))
    w14 = trailing(w, 14)
    avg_gain = F.when(F.count("__change").over(w14) == 14, F.avg(F.when(F.col("__change").isNotNull(), gain)).over(w14))
    avg_loss = F.when(F.count("__change").over(w14) == 14, F.avg(F.when(F.col("__change").isNotNull(), loss)).over(w14))
    w20 = trailing(w, 20)
    mean_volume = F.when(F.count(F.lit(1)).over(w20) == 20, F.avg("volume").over(w20))
    out = b.select(
        "ticker", "date", "close", "volume", "daily_return",
        *[ratio_return(close, F.lag("close", k).over(w)).alias(f"return_{k}d") for k in (1, 5, 10, 20)],
        F.when(avg_loss > 0, 100 - 100 / (1 + avg_gain / avg_loss)).alias("rsi_14"),
        guarded(F.stddev_samp("daily_return"), F.col("daily_return"), w20, 20).alias("volatility_20d"),
        F.when(mean_volume != 0, F.col("volume") / mean_volume).alias("volume_ratio"),
        (close / F.max(close).over(trailing(w, 252)) - 1).alias("dist_52w_high"),
        (close / F.min(close).over(trailing(w, 252)) - 1).alias("dist_52w_low"),
        (F.avg(close).over(trailing(w, 10)) / F.avg(close).over(trailing(w, 50)) - 1).alias("ma_crossover"),
        F.lead("daily_return").over(w).alias("target"), F.lead("date").over(w).alias("outcome_date"),
    )
    return out


def market_context(accepted: DataFrame) -> DataFrame:
    """The index's daily return and its trailing five-row mean, one row per date."""
    w = series_window(["ticker"], "date")
    w5 = trailing(w, 5)
    return (accepted.where(F.col("ticker") == MARKET)
            .select("date", F.col("daily_return").alias("market_return"),
                    F.when(F.count(F.lit(1)).over(w5) == 5, F.avg("daily_return").over(w5))
                    .alias("market_return_5d")))


def feature_matrix(accepted: DataFrame, *more: str) -> DataFrame:
    """Eleven features per company bar and the next bar's return as target, with ``more`` columns of ``indicators``.

    The market series has one row per trading date. It is joined by its
    checked size, so the bars of all tickers are not gathered by date.
    """
    ind = indicators(accepted.where(F.col("ticker") != MARKET))
    joined = join_checked(ind, market_context(accepted), "date", "left")
    complete = F.lit(True)
    for f in FEATURES:
        complete = complete & F.col(f).isNotNull()
    return joined.where(complete).select("ticker", "date", *FEATURES, "target", *more)


def return_risk(accepted: DataFrame, n: int = RISK_WINDOW, min_returns: int = MIN_RISK_RETURNS) -> DataFrame:
    """Annualised volatility and historical VaR over each company's last ``n`` returns."""
    recent = _latest_rows(accepted.where(F.col("ticker") != MARKET), n)
    agg = recent.groupBy("ticker").agg(
        F.count("daily_return").alias("returns_used"),
        (F.stddev_samp("daily_return") * math.sqrt(252)).alias("vol"),
        F.percentile("daily_return", 0.05).alias("var95"),
        F.percentile("daily_return", 0.01).alias("var99"))
    return agg.where(F.col("returns_used") >= min_returns).select(
        "ticker", F.col("returns_used").cast("int"),
        F.bround("vol", 4).alias("volatility_annual"),
        F.bround("var95", 4).alias("var_95"), F.bround("var99", 4).alias("var_99"),
        F.when(F.col("vol") < 0.20, "LOW").when(F.col("vol") < 0.35, "MEDIUM").otherwise("HIGH").alias("risk_level"),
        F.col("vol").alias("volatility_unrounded"), F.col("var95").alias("var_95_unrounded"))


def _latest_rows(df: DataFrame, n: int) -> DataFrame:
    w = Window.partitionBy("ticker").orderBy(F.desc("date"))
    return df.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") <= n).drop("__rn")


def market_beta(accepted: DataFrame, n: int = RISK_WINDOW, min_pairs: int = MIN_BETA_PAIRS) -> DataFrame:
    """Beta of each company's last ``n`` returns to the index, paired by date."""
    stocks = _latest_rows(accepted.where(F.col("ticker") != MARKET), n).select("ticker", "date", "daily_return")
    market = accepted.where(F.col("ticker") == MARKET).select("date", F.col("daily_return").alias("m"))
    pairs = join_checked(stocks, market, "date", "left")
    has_pair = F.col("daily_return").isNotNull() & F.col("m").isNotNull()
    s = F.when(has_pair, F.col("daily_return"))
    m = F.when(has_pair, F.col("m"))
    agg = pairs.groupBy("ticker").agg(
        F.count_if(has_pair).alias("pairs"),
        F.covar_samp(s, m).alias("cov"), F.var_samp(m).alias("var"))
    raw = F.when((F.col("pairs") >= min_pairs) & (F.col("var") > 0), F.col("cov") / F.col("var")).otherwise(1.0)
    return agg.select("ticker", F.col("pairs").cast("int"), F.bround(raw, 3).alias("beta"),
                      raw.alias("beta_unrounded"))


def max_drawdown(accepted: DataFrame) -> DataFrame:
    """Worst peak-to-trough decline of each ticker's whole history."""
    dd = accepted.select("ticker", running_drawdown(F.col("close"), _by_ticker()).alias("dd"))
    return dd.groupBy("ticker").agg(F.bround(F.least(F.min("dd"), F.lit(0.0)), 4).alias("max_drawdown"))


def latest_fundamentals(fundamentals: DataFrame) -> DataFrame:
    """Each ticker's most recent snapshot, NULLs kept as they are."""
    keep = ["market_cap", "pe_ratio", "forward_pe", "dividend_yield", "fifty_two_week_high",
            "fifty_two_week_low", "beta", "sector", "industry"]
    return latest_per_key(fundamentals, ["ticker"], "fetched_at", keep)


def portfolio_risk(risk: DataFrame, beta: DataFrame, latest_fund: DataFrame) -> DataFrame:
    """Sector concentration, mean beta, volatility and VaR of the watchlist (one row).

    Tickers are first reduced to one row per sector carrying partial sums, and
    that frame (bounded by the number of sectors) is folded into the result,
    so no step joins or collects per-ticker rows.
    """
    base = (risk.select("ticker", "volatility_unrounded", "var_95_unrounded")
            .join(beta.select("ticker", "beta_unrounded"), "ticker", "left")
            .join(latest_fund.select("ticker", "sector"), "ticker", "left"))
    per_sector = base.groupBy("sector").agg(
        F.count(F.lit(1)).alias("k"),
        F.sum("beta_unrounded").alias("sb"), F.count("beta_unrounded").alias("nb"),
        F.sum("volatility_unrounded").alias("sv"), F.count("volatility_unrounded").alias("nv"),
        F.sum("var_95_unrounded").alias("sr"), F.count("var_95_unrounded").alias("nr"))
    named = F.when(F.col("sector").isNotNull(), F.struct("sector", "k"))
    folded = per_sector.agg(
        F.sum("k").alias("n"),
        F.collect_list(named).alias("entries"),
        F.min(F.when(F.col("sector").isNotNull(), F.struct((-F.col("k")).alias("nk"), "sector"))).alias("top"),
        (F.sum("sb") / F.sum("nb")).alias("mb"), (F.sum("sv") / F.sum("nv")).alias("mv"),
        (F.sum("sr") / F.sum("nr")).alias("mr"))
    n = F.col("n")
    weights = F.map_from_entries(F.transform(
        "entries", lambda e: F.struct(e["sector"], F.bround(e["k"] / n, 2))))
    top_w = -F.col("top.nk") / n
    return folded.where(n > 0).select(
        n.cast("int").alias("tickers"),
        weights.cast("map<string,double>").alias("sector_weights"),
        F.col("top.sector").alias("top_sector"),
        F.when(top_w > 0.40, "HIGH").when(top_w > 0.25, "MEDIUM").otherwise("LOW").alias("concentration_risk"),
        F.bround("mb", 3).alias("mean_beta"), F.bround("mv", 4).alias("mean_volatility"),
        F.bround("mr", 4).alias("mean_var_95"))


def portfolio_var(accepted: DataFrame, latest_fund: DataFrame, n: int = RISK_WINDOW,
                  min_returns: int = MIN_RISK_RETURNS) -> DataFrame:
    """Volatility and value at risk of the capital-weighted portfolio and of each sector in it.

    Companies are weighted by market value and averaged per day before any spread is measured, so moves that cancel
    out count as diversification. Returns are first summed per day and sector, and both grains are built from those
    sums, so the bars are read once.
    """
    value = F.col("market_cap")
    companies = latest_fund.where((value > 0) & (value < float("inf"))).select("ticker", "sector", "market_cap")
    bars = join_checked(accepted.where(F.col("ticker") != MARKET).select("ticker", "date", "daily_return"), companies, "ticker")
    per_company = bars.groupBy("ticker", "sector", "market_cap").agg(F.lit(1).alias("k")).drop("k")
    days = bars.groupBy("date", "sector").agg(F.sum(F.col("daily_return") * value).alias("gain"), F.sum(value).alias("capital"))
    # One row per trading date: bounded by the time span.
    recent = days.select("date").distinct().orderBy(F.desc("date")).limit(n)
    scopes = F.array(F.struct(F.lit("portfolio").alias("scope"), F.lit(None).cast("string").alias("sector")),
                     F.struct(F.lit("sector").alias("scope"), F.col("sector").alias("sector")))

    def by_scope(df: DataFrame, *columns: str) -> DataFrame:
        return df.withColumn("__s", F.explode(scopes)).select("__s.scope", "__s.sector", *columns)
    returns = by_scope(days.join(F.broadcast(recent), "date"), "date", "gain", "capital").groupBy("scope", "sector", "date").agg(
        (F.sum("gain") / F.sum("capital")).alias("r"))
    spread = returns.groupBy("scope", "sector").agg(
        F.count("r").alias("n"), (F.stddev_samp("r") * math.sqrt(252)).alias("volatility_annual"),
        F.percentile("r", 0.05).alias("var_95"), F.percentile("r", 0.01).alias("var_99")).where(F.col("n") >= min_returns)
    weights = by_scope(per_company, "market_cap").groupBy("scope", "sector").agg(
        F.count(F.lit(1)).alias("companies"), F.sum("market_cap").alias("capital"))
    total = weights.where(F.col("scope") == "portfolio").select(F.col("capital").alias("total"), F.lit(1).alias("__k"))
    weights = weights.withColumn("__k", F.lit(1)).join(F.broadcast(total), "__k") \
        .select(F.col("scope").alias("__scope"), F.col("sector").alias("__sector"), "companies", (F.col("capital") / F.col("total")).alias("capital_weight"))
    same = (F.col("scope") == F.col("__scope")) & F.col("sector").eqNullSafe(F.col("__sector"))
    return spread.join(weights, same).select("scope", "sector", "companies", "capital_weight", "volatility_annual", "var_95", "var_99")


def store_forecasts(forecasts: DataFrame, target: str) -> DataFrame:
    """Keep one forecast per ticker and forecast date under ``target``; forecasting a date again replaces it."""
    stored = current_table(forecasts.sparkSession, target)
    keys = ["ticker", "forecast_date"]
    return write_version(forecasts if stored is None else merge_columns(
        stored, forecasts, keys, replace=[c for c in forecasts.columns if c not in keys]), target)


def risk_adjust(forecasts: DataFrame, risk: DataFrame) -> DataFrame:
    """Risk-adjusted score and a CONFIRM / DOWNGRADE / BLOCK decision per ticker.

    score = predicted return / daily volatility x confidence (0 at zero
    volatility). BLOCK when VaR95 is below -5%; DOWNGRADE for HIGH risk with
    confidence under 0.40 or MEDIUM risk under 0.25. Unrounded risk is used.
    """
    j = forecasts.join(risk, "ticker", "inner")  # only tickers with both a forecast and a risk row
    daily_vol = F.col("volatility_unrounded") / math.sqrt(252)
    score = F.when(daily_vol > 0, F.col("predicted_return") / daily_vol * F.col("confidence")).otherwise(0.0)
    action = (F.when(F.col("var_95_unrounded") < -0.05, "BLOCK")
              .when(((F.col("risk_level") == "HIGH") & (F.col("confidence") < 0.40))
                    | ((F.col("risk_level") == "MEDIUM") & (F.col("confidence") < 0.25)), "DOWNGRADE")
              .otherwise("CONFIRM"))
    return j.select("ticker", "forecast_date", "predicted_return", "confidence", "signal", "top_features",
                    "risk_level", "volatility_annual", "var_95", F.bround(score, 4).alias("risk_adjusted_score"),
                    action.alias("risk_action"))


def size_positions(adjusted: DataFrame, base: float = 0.10, min_confidence: float = 0.30) -> DataFrame:
    """Final signal, position size and size class.

    A signal stands only when confirmed with confidence of at least 0.30;
    otherwise it becomes HOLD with size 0. Size is the base scaled by
    confidence and risk, capped at 1.5 x base, rounded half up to 3 places.
    """
    c = F.col("confidence")
    stands = (F.col("risk_action") == "CONFIRM") & (c >= min_confidence) & (F.col("signal") != "HOLD")
    conf_mult = F.when(c >= 0.60, 1.5).when(c >= 0.45, 1.0).otherwise(0.5)
    risk_mult = F.when(F.col("risk_level") == "HIGH", 0.5).when(F.col("risk_level") == "MEDIUM", 0.75).otherwise(1.0)
    raw = F.least(F.lit(base) * conf_mult * risk_mult, F.lit(1.5 * base))
    size = F.when(stands, F.round(raw.cast("decimal(10,6)"), 3).cast("double")).otherwise(0.0)
    size_class = (F.when(~stands, "NONE").when(size >= 1.2 * base, "FULL")
                  .when(size >= 0.7 * base, "REDUCED").otherwise("MINIMAL"))
    return adjusted.select("*", F.when(stands, F.col("signal")).otherwise("HOLD").alias("final_signal"),
                           size.alias("position_size"), size_class.alias("position_class"))


def rank_recommendations(sized: DataFrame) -> DataFrame:
    """Priority by score (ties by ticker), an actionable flag and a short rationale.

    Tickers are what grows, so they are ranked by a distributed sort.
    """
    top_feature = F.col("top_features")[0]["feature"]
    rationale = F.concat_ws(
        "; ",
        F.format_string("%s forecast %.4f at confidence %.3f", F.col("signal"), F.col("predicted_return"),
                        F.col("confidence")),
        F.when(top_feature.isNotNull(), F.concat(F.lit("top feature "), top_feature)),
        F.when(F.col("risk_action") != "CONFIRM", F.concat(F.lit("risk "), F.lower("risk_action"))))
    ranked = global_row_number(sized, [F.desc("risk_adjusted_score"), F.asc("ticker")], "priority")
    return ranked.select("ticker", F.col("priority").cast("int"), "forecast_date",
                         F.col("final_signal").alias("signal"), "predicted_return", "confidence",
                         "risk_level", "risk_action", "risk_adjusted_score", "position_size", "position_class",
                         (F.col("final_signal") != "HOLD").alias("actionable"), rationale.alias("rationale"))


def signal_breadth(recommendations: DataFrame, threshold: float = 0.40) -> DataFrame:
    """Counts of BUY, HOLD and REDUCE and the market call from their shares."""
    agg = recommendations.agg(
        F.count_if(F.col("signal") == "BUY").alias("buy_count"),
        F.count_if(F.col("signal") == "HOLD").alias("hold_count"),
        F.count_if(F.col("signal") == "REDUCE").alias("reduce_count"),
        F.count(F.lit(1)).alias("total"))
    buy_share = F.try_divide(F.col("buy_count"), F.col("total"))
    reduce_share = F.try_divide(F.col("reduce_count"), F.col("total"))
    call = (F.when(buy_share > threshold, "BULLISH").when(reduce_share > threshold, "BEARISH")
            .otherwise("NEUTRAL"))
    return agg.select("buy_count", "hold_count", "reduce_count", "total", call.alias("market_call"))


def decision_universe(store: DataFrame, features: DataFrame, risk: DataFrame,
                      min_rows: int = MIN_FOREST_ROWS, min_returns: int = MIN_RISK_RETURNS) -> DataFrame:
    """Which company tickers qualify for a forecast and a risk assessment, and why."""
    tickers = store.where(F.col("ticker") != MARKET).select("ticker").distinct()
    labelled = features.groupBy("ticker").agg(
        F.count_if(F.col("target").isNotNull()).alias("labelled_rows"),
        F.count_if(F.col("target").isNull()).alias("unlabelled"))
    out = (tickers.join(labelled, "ticker", "left").join(risk.select("ticker", "returns_used"), "ticker", "left")
           .select("ticker",
                   F.coalesce("labelled_rows", F.lit(0)).cast("int").alias("labelled_rows"),
                   ((F.coalesce("labelled_rows", F.lit(0)) >= min_rows)
                    & (F.coalesce("unlabelled", F.lit(0)) > 0)).alias("has_forecast"),
                   F.coalesce("returns_used", F.lit(0)).cast("int").alias("risk_returns")))
    out = out.withColumn("has_risk", F.col("risk_returns") >= min_returns)
    return out.withColumn("in_universe", F.col("has_forecast") & F.col("has_risk"))


# ---------------------------------------------------------------- entry points

def _store(spark: SparkSession, root: str) -> DataFrame:
    return upsert_bars(read_table(spark, root, "equity_bars"))


def _accepted(spark: SparkSession, root: str) -> DataFrame:
    return validate_bars(_store(spark, root))


def _forecasts(spark: SparkSession, root: str) -> DataFrame:
    from cairn.operators.forest import forest_forecast
    return forest_forecast(feature_matrix(_accepted(spark, root)), "ticker", "date", FEATURES, "target")


def _risk(spark: SparkSession, root: str) -> DataFrame:
    return return_risk(_accepted(spark, root))


def equity_bar_upsert(spark: SparkSession, root: str) -> DataFrame:
    return _store(spark, root)


def equity_bar_validation(spark: SparkSession, root: str) -> DataFrame:
    return _accepted(spark, root)


def equity_period_returns(spark: SparkSession, root: str) -> DataFrame:
    return indicators(_accepted(spark, root)).select("ticker", "date", "return_1d", "return_5d",
                                                     "return_10d", "return_20d")


def equity_rsi(spark: SparkSession, root: str) -> DataFrame:
    return indicators(_accepted(spark, root)).select("ticker", "date", "rsi_14")


def equity_technical_indicators(spark: SparkSession, root: str) -> DataFrame:
    return indicators(_accepted(spark, root)).select("ticker", "date", "volatility_20d", "volume_ratio",
                                                     "dist_52w_high", "dist_52w_low", "ma_crossover")


def equity_feature_matrix(spark: SparkSession, root: str) -> DataFrame:
    return feature_matrix(_accepted(spark, root))


def equity_forest_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Each ticker's forecast as written to the forecast table."""
    return store_forecasts(_forecasts(spark, root), f"{checkpoint_root(spark)}/forecasts-{uuid.uuid4().hex}")


def equity_return_risk(spark: SparkSession, root: str) -> DataFrame:
    return _risk(spark, root).drop("volatility_unrounded", "var_95_unrounded")


def equity_market_beta(spark: SparkSession, root: str) -> DataFrame:
    return market_beta(_accepted(spark, root)).drop("beta_unrounded")


def equity_max_drawdown(spark: SparkSession, root: str) -> DataFrame:
    return max_drawdown(_accepted(spark, root))


def equity_latest_fundamentals(spark: SparkSession, root: str) -> DataFrame:
    return latest_fundamentals(read_table(spark, root, "fundamentals"))


def equity_portfolio_risk(spark: SparkSession, root: str) -> DataFrame:
    acc = _accepted(spark, root)
    return portfolio_risk(return_risk(acc), market_beta(acc),
                          latest_fundamentals(read_table(spark, root, "fundamentals")))


def equity_portfolio_var(spark: SparkSession, root: str) -> DataFrame:
    return portfolio_var(_accepted(spark, root), latest_fundamentals(read_table(spark, root, "fundamentals")))


def equity_decision_universe(spark: SparkSession, root: str) -> DataFrame:
    store = _store(spark, root)
    acc = validate_bars(store)
    return decision_universe(store, feature_matrix(acc), return_risk(acc))


def equity_risk_adjusted_positions(spark: SparkSession, root: str) -> DataFrame:
    # Ranking reads its input more than once; stored first, each forest is fitted once.
    sized = materialise(size_positions(risk_adjust(_forecasts(spark, root), _risk(spark, root))), "positions")
    return rank_recommendations(sized)


def equity_signal_breadth(spark: SparkSession, root: str) -> DataFrame:
    return signal_breadth(equity_risk_adjusted_positions(spark, root))


def equity_recommendation_run(spark: SparkSession, root: str) -> DataFrame:
    """The whole job: store, validate, features, forecasts, risk, positions and
    the portfolio summary, returned as the ranked recommendations with the
    portfolio figures attached to each row."""
    recs = equity_risk_adjusted_positions(spark, root)
    portfolio = equity_portfolio_risk(spark, root)
    breadth = signal_breadth(recs)
    summary = portfolio.select(
        "tickers", "mean_beta", "mean_volatility", "mean_var_95", "concentration_risk", "top_sector")
    # Both summaries hold at most one row; a left join on a constant key
    # attaches them to every recommendation without multiplying rows.
    one = F.lit(1).alias("__k")
    return (recs.select("*", one)
            .join(summary.select("*", one), "__k", "left")
            .join(breadth.select("market_call", one), "__k", "left").drop("__k"))
