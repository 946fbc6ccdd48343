"""Company and sector daily return statistics.

Daily percent returns are computed per company on the latest fetch of each
bar, with unusable closes and the market index left out. A company's sector
is the sector of its latest fundamentals snapshot that names one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.operators.ranking import global_row_number, top_k
from cairn.operators.stats import round_dec
from cairn.operators.timeseries import latest_per_key, series_window, trailing
from cairn.session import checkpoint_root
from cairn.sources.tables import read_table
from cairn.sources.versioned import current_table, write_version

MARKET = "^MKT"


def _by_ticker():
    return series_window(["ticker"], "date")


def kept_bars(bars: DataFrame) -> DataFrame:
    """Latest fetch per (ticker, date) with a usable positive close, market index excluded."""
    latest = latest_per_key(bars, ["ticker", "date"], "fetched_at", ["close"])
    close = F.nanvl(F.col("close"), F.lit(None).cast("double"))
    return latest.where((F.col("ticker") != MARKET) & close.isNotNull() & (close > 0)).select("ticker", "date", "close")


def company_sectors(fundamentals: DataFrame) -> DataFrame:
    """The sector of each ticker's latest snapshot that has one."""
    named = fundamentals.where(F.col("sector").isNotNull())
    return latest_per_key(named, ["ticker"], "fetched_at", ["sector"]).select("ticker", "sector")


def daily_returns(bars: DataFrame, fundamentals: DataFrame) -> DataFrame:
    """Percent return per company and date, rounded half up to 4 places; first bar has none.

    Every kept bar stays (with a NULL return on the first) so price ranges can
    use them; the sector join is an inner join that drops unclassified tickers.
    """
    kept = kept_bars(bars)
    prev = F.lag("close").over(_by_ticker())
    ret = round_dec((F.col("close") / prev - 1) * 100, 4, 10)
    return kept.withColumn("return_pct", ret).join(company_sectors(fundamentals), "ticker", "inner")


def sector_summary(returns: DataFrame) -> DataFrame:
    """Pooled, unweighted mean and population volatility of each sector's returns."""
    r = returns.where(F.col("return_pct").isNotNull())
    return r.groupBy("sector").agg(
        F.count_distinct("ticker").alias("companies"),
        round_dec(F.avg("return_pct"), 4, 10).alias("mean_daily_return_pct"),
        round_dec(F.stddev_pop("return_pct"), 4, 10).alias("volatility_pct"))


def company_summary(returns: DataFrame) -> DataFrame:
    """Per company: mean and volatility of returns, trading days, price range, rank."""
    rc = F.col("return_pct")
    agg = returns.groupBy("ticker", "sector").agg(
        round_dec(F.avg(rc), 4, 10).alias("mean_daily_return_pct"),
        round_dec(F.stddev_pop(rc), 4, 10).alias("volatility_pct"),
        F.count_distinct(F.when(rc.isNotNull(), F.col("date"))).alias("trading_days"),
        round_dec((F.max("close") - F.min("close")) / F.min("close") * 100, 2, 12).alias("price_range_pct"))
    agg = agg.where(F.col("trading_days") > 0)
    ranked = global_row_number(agg, [F.desc("mean_daily_return_pct"), F.asc("ticker")], "return_rank")
    return ranked.select("ticker", "sector", "mean_daily_return_pct", "volatility_pct", "trading_days",
                         "price_range_pct", F.col("return_rank").cast("int"))


def rolling_mean_return(returns: DataFrame, n: int = 30) -> DataFrame:
    """Trailing ``n``-row mean of each company's returns, shorter at the start."""
    r = returns.where(F.col("return_pct").isNotNull())
    return r.select("ticker", "date", "return_pct",
                    round_dec(F.avg("return_pct").over(trailing(_by_ticker(), n)), 4, 10).alias("rolling_30_mean_pct"))


def extreme_days(returns: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best and ``k`` worst single-day company returns."""
    r = returns.where(F.col("return_pct").isNotNull()).select("ticker", "sector", "date", "return_pct")
    best = top_k(r, [F.desc("return_pct"), F.asc("ticker"), F.asc("date")], k).withColumn("kind", F.lit("best"))
    worst = top_k(r, [F.asc("return_pct"), F.asc("ticker"), F.asc("date")], k).withColumn("kind", F.lit("worst"))
    return best.unionByName(worst).select("kind", F.col("rank").cast("int"), "ticker", "sector", "date", "return_pct")


def refresh_dimensions(incoming: DataFrame, sectors: DataFrame, companies: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Add sectors and companies not yet in their dimensions; existing members stay untouched."""
    new_sectors = incoming.select("sector").distinct().join(sectors, "sector", "left_anti")
    new_companies = incoming.select("ticker", "sector").distinct().join(companies.select("ticker"), "ticker", "left_anti")
    return sectors.unionByName(new_sectors), companies.unionByName(new_companies)


def publish_prices(bars: DataFrame, fundamentals: DataFrame, target: str, load: int) -> DataFrame:
    """Replace the stored price history of every company in ``bars``, leave all others alone, and return the price table.

    New companies and sectors are added to ``<target>/companies`` and ``<target>/sectors``; a stored company keeps its
    sector, and one without any is not loaded. Each table is written as a new version, so readers see whole loads only.
    """
    spark = bars.sparkSession
    incoming = bars.where(F.col("ticker") != MARKET).select("ticker").distinct()
    known = incoming.join(company_sectors(fundamentals), "ticker")
    companies, sectors, prices = (current_table(spark, f"{target}/{name}") for name in ("companies", "sectors", "prices"))
    sectors, companies = refresh_dimensions(known, known.select("sector").limit(0) if sectors is None else sectors,
                                            known.limit(0) if companies is None else companies)
    write_version(sectors, f"{target}/sectors")
    companies = write_version(companies, f"{target}/companies")
    new = kept_bars(bars).join(companies.select("ticker"), "ticker", "left_semi").select("ticker", "date", "close", F.lit(load).alias("loaded_by"))
    if prices is not None:
        new = prices.join(incoming, "ticker", "left_anti").unionByName(new)
    return write_version(new, f"{target}/prices")


def published_returns(prices: DataFrame, companies: DataFrame) -> DataFrame:
    """The stored prices with their company's sector and the percent change since the bar before."""
    change = F.col("close") / F.lag("close").over(_by_ticker()) - 1
    return prices.withColumn("daily_return_pct", round_dec(change * 100, 4, 10)).join(companies, "ticker") \
        .select("ticker", "date", "sector", "close", "daily_return_pct", "loaded_by")


# ---------------------------------------------------------------- entry points

def _returns(spark: SparkSession, root: str) -> DataFrame:
    return daily_returns(read_table(spark, root, "equity_bars"), read_table(spark, root, "fundamentals"))


def sector_report_refresh(spark: SparkSession, root: str) -> DataFrame:
    return sector_summary(_returns(spark, root))


def sector_price_publish(spark: SparkSession, root: str, revised_from: str = "2026-04-01", extract_from: str = "2025-01-01") -> DataFrame:
    """The price table after a full load and one that brings only companies with bars revised since, in a shorter extract."""
    bars, funds = read_table(spark, root, "equity_bars"), read_table(spark, root, "fundamentals")
    target = f"{checkpoint_root(spark)}/prices-{uuid.uuid4().hex}"
    before = F.col("fetched_at") < F.lit(revised_from).cast("timestamp_ntz")
    publish_prices(bars.where(before), funds.where(before), target, 1)
    revised = bars.groupBy("ticker", "date").agg(F.count_distinct("fetched_at").alias("n"), F.max("fetched_at").alias("fetched_at")) \
        .where((F.col("n") > 1) & ~before).select("ticker").distinct()
    extract = bars.where(F.col("date") >= F.lit(extract_from).cast("date")).join(revised, "ticker", "left_semi")
    prices = publish_prices(extract, funds, target, 2)
    return published_returns(prices, current_table(spark, f"{target}/companies"))


def sector_company_returns(spark: SparkSession, root: str) -> DataFrame:
    return company_summary(_returns(spark, root))


def sector_rolling_mean_return(spark: SparkSession, root: str) -> DataFrame:
    return rolling_mean_return(_returns(spark, root))


def sector_extreme_days(spark: SparkSession, root: str) -> DataFrame:
    return extreme_days(_returns(spark, root))


# ------------------------------------------------------- reference SQL (DuckDB)

RETURNS_SQL = """
WITH latest AS (
  SELECT ticker, date, arg_max(close, fetched_at) AS close FROM equity_bars GROUP BY ticker, date
), kept AS (
  SELECT * FROM latest WHERE ticker <> '^MKT' AND close IS NOT NULL AND NOT isnan(close) AND close > 0
), sectors AS (
  SELECT ticker, arg_max(sector, fetched_at) AS sector FROM fundamentals WHERE sector IS NOT NULL GROUP BY ticker
)
SELECT k.ticker, k.date, k.close, s.sector,
       round((k.close / lag(k.close) OVER (PARTITION BY k.ticker ORDER BY k.date) - 1) * 100, 4)::DECIMAL(10,4) AS return_pct
FROM kept k JOIN sectors s USING (ticker)
"""

SECTOR_SUMMARY_SQL = f"""
WITH r AS ({RETURNS_SQL})
SELECT sector, count(DISTINCT ticker) AS companies,
       round(avg(return_pct), 4)::DECIMAL(10,4) AS mean_daily_return_pct,
       round(stddev_pop(return_pct), 4)::DECIMAL(10,4) AS volatility_pct
FROM r WHERE return_pct IS NOT NULL GROUP BY sector
"""

COMPANY_RETURNS_SQL = f"""
WITH r AS ({RETURNS_SQL}),
per_company AS (
  SELECT ticker, sector,
         -- exact half-up rounding of the mean, done on integer ten-thousandths
         (sign(sum(CAST(return_pct * 10000 AS BIGINT))) * floor((2 * abs(sum(CAST(return_pct * 10000 AS BIGINT)))
           + count(return_pct)) / (2 * count(return_pct))) / 10000)::DECIMAL(10,4) AS mean_daily_return_pct,
         round(stddev_pop(return_pct), 4)::DECIMAL(10,4) AS volatility_pct,
         count(DISTINCT date) FILTER (WHERE return_pct IS NOT NULL) AS trading_days,
         round((max(close) - min(close)) / min(close) * 100, 2)::DECIMAL(12,2) AS price_range_pct
  FROM r GROUP BY ticker, sector
)
SELECT *, CAST(row_number() OVER (ORDER BY mean_daily_return_pct DESC, ticker) AS INTEGER) AS return_rank
FROM per_company WHERE trading_days > 0
"""

ROLLING_MEAN_SQL = f"""
WITH r AS ({RETURNS_SQL})
SELECT ticker, date, return_pct,
       -- exact half-up rounding of the mean, done on integer ten-thousandths
       (sign(s) * floor((2 * abs(s) + n) / (2 * n)) / 10000)::DECIMAL(10,4) AS rolling_30_mean_pct
FROM (
  SELECT *, sum(CAST(return_pct * 10000 AS BIGINT)) OVER w AS s, count(return_pct) OVER w AS n
  FROM r WHERE return_pct IS NOT NULL
  WINDOW w AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)
)
"""

EXTREME_DAYS_SQL = f"""
WITH r AS ({RETURNS_SQL}), x AS (SELECT * FROM r WHERE return_pct IS NOT NULL)
(SELECT 'best' AS kind, CAST(row_number() OVER (ORDER BY return_pct DESC, ticker, date) AS INTEGER) AS rank,
        ticker, sector, date, return_pct FROM x ORDER BY return_pct DESC, ticker, date LIMIT 10)
UNION ALL
(SELECT 'worst', CAST(row_number() OVER (ORDER BY return_pct, ticker, date) AS INTEGER),
        ticker, sector, date, return_pct FROM x ORDER BY return_pct, ticker, date LIMIT 10)
"""
