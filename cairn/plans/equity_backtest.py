"""How the per-ticker forecaster would have done: its errors in unseen quarters, and what trading on it would have earned."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cairn.operators.forest import period_forecasts
from cairn.plans.equity import FEATURES, feature_matrix, upsert_bars, validate_bars
from cairn.session import materialise
from cairn.sources.tables import read_table

BUY_ABOVE = 0.005
COST_PER_TURNOVER = 0.001


def unseen_forecasts(accepted: DataFrame) -> DataFrame:
    """A prediction for every labelled bar from a forest trained on the ticker's earlier quarters."""
    features = feature_matrix(accepted, "outcome_date")
    return period_forecasts(features, "ticker", "outcome_date", FEATURES, "target").withColumnRenamed("test_period", "test_quarter")


def forecast_quality(forecasts: DataFrame) -> DataFrame:
    """Per ticker and quarter: errors beside those of forecasting no change, hit rate and precision of the buys."""
    target, predicted = F.col("target"), F.col("prediction")
    moved, buy = target != 0, predicted > BUY_ABOVE
    return forecasts.groupBy("ticker", "test_quarter").agg(
        F.max("train_rows").alias("train_rows"), F.count(F.lit(1)).alias("test_rows"),
        F.avg(F.abs(predicted - target)).alias("mae"), F.avg(F.abs(target)).alias("zero_mae"),
        F.avg(F.when(moved, (F.signum(target) == F.signum(predicted)).cast("int"))).alias("hit_rate"),
        F.count_if(buy).alias("buys"), F.avg(F.when(buy, (target > 0).cast("int"))).alias("buy_precision"))


def trading_results(forecasts: DataFrame) -> DataFrame:
    """Per quarter: what holding all tickers forecast to rise, in equal shares, earns before and after costs.

    A day's turnover is the change of all shares since the day before. Each holding is counted once with its own day and
    once, negatively, with the next, so no ticker's days are compared in a window.
    """
    buy = F.col("prediction") > BUY_ABOVE
    days = forecasts.groupBy("test_quarter", "outcome_date").agg(
        F.count_if(buy).alias("held"), F.coalesce(F.avg(F.when(buy, F.col("target"))), F.lit(0.0)).alias("gain"),
        F.avg("target").alias("benchmark"))
    # One row per trading date: bounded by the time span.
    days = days.withColumn("next_date", F.lead("outcome_date").over(Window.orderBy("outcome_date")))
    share = 1 / F.col("held")
    shares = forecasts.where(buy).select("ticker", "outcome_date").join(F.broadcast(days), "outcome_date").select("ticker", F.explode(F.array(
        F.struct(F.col("outcome_date").alias("day"), share.alias("change")),
        F.struct(F.col("next_date").alias("day"), (-share).alias("change")))).alias("s")).select("ticker", "s.*")
    turnover = shares.where(F.col("day").isNotNull()).groupBy("day", "ticker").agg(F.sum("change").alias("change")) \
        .groupBy(F.col("day").alias("outcome_date")).agg(F.sum(F.abs("change")).alias("turnover"))
    traded = days.join(turnover, "outcome_date", "left").withColumn("turnover", F.coalesce("turnover", F.lit(0.0)))
    return traded.groupBy("test_quarter").agg(
        F.count(F.lit(1)).alias("trading_days"), F.avg("held").alias("mean_positions"), F.sum("turnover").alias("turnover"),
        (F.product(1 + F.col("gain")) - 1).alias("gross_return"),
        (F.product(1 + F.col("gain") - COST_PER_TURNOVER * F.col("turnover")) - 1).alias("net_return"),
        (F.product(1 + F.col("benchmark")) - 1).alias("benchmark_return"))


# ---------------------------------------------------------------- entry points

def _forecasts(spark: SparkSession, root: str) -> DataFrame:
    accepted = validate_bars(upsert_bars(read_table(spark, root, "equity_bars")))
    return materialise(unseen_forecasts(accepted), "quarter-forecasts")      # stored, so that each forest is fitted once


def equity_rolling_backtest(spark: SparkSession, root: str) -> DataFrame:
    return forecast_quality(_forecasts(spark, root))


def equity_trading_backtest(spark: SparkSession, root: str) -> DataFrame:
    return trading_results(_forecasts(spark, root))
