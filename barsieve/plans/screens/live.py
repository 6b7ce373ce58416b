"""Coin screens that use prices from the spot feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit

from barsieve.functions.periods import DAY, MINUTE, period_start
from barsieve.functions.picks import max_struct
from barsieve.operators.resample import forward_fill_latest_bars, timeframe_seconds
from barsieve.operators.screening import evaluate_latest, explode_signals
from barsieve.operators.series import BARS, get_latest_n_rows
from barsieve.plans.prices import read_coin_prices, read_coin_universe, spot_quotes
from barsieve.profiles import (
    COIN_HISTORY_BARS,
    CRYPTO,
    DEFAULT_EXCHANGE,
    DEFAULT_QUOTE_CURRENCY,
)
from barsieve.sources.inputs import Locations
from barsieve.sources.spot_quotes import get_latest_quotes
from barsieve.sources.universe import join_universe

INTRADAY_TIMEFRAMES = ["minute", "hour"]


def intraday_screen(spark: SparkSession, data: Locations) -> DataFrame:
    """Apply the coin rules to minute and hour bars, forward-filling periods with no quotes."""
    series = BARS.within("timeframe")
    period_seconds = timeframe_seconds(col("timeframe"))
    quotes = _read_default_market_quotes(spark, data).withColumn(
        "minute", period_start("ts", MINUTE)
    )
    # Only the last quote of a minute can be the close of a longer period.
    period_quotes = (
        get_latest_quotes(quotes, "minute", "symbol")
        .withColumn("timeframe", explode(lit(INTRADAY_TIMEFRAMES)))
        .withColumn("start", period_start("ts", period_seconds))
    )
    closes = get_latest_quotes(period_quotes, "start", "symbol", "timeframe").select(
        "symbol", "timeframe", col("start").alias("ts"), "price"
    )
    listed_closes = join_universe(closes, read_coin_universe(spark, data))
    bars = forward_fill_latest_bars(
        listed_closes, series, period_seconds, COIN_HISTORY_BARS
    )
    signals = explode_signals(
        evaluate_latest(bars, CRYPTO, series), CRYPTO, "timeframe"
    )
    return signals.select("timeframe", "signal", "symbol", "pos", "ts")


def live_price_screen(spark: SparkSession, data: Locations) -> DataFrame:
    """Preview the coin screen using each coin's current spot price as its daily close.

    Quotes from before the day of the coin's latest bar are ignored; `is_live` marks those used.
    """
    latest_quotes = get_latest_quotes(
        _read_default_market_quotes(spark, data), "symbol"
    )
    live_bars = join_universe(latest_quotes, read_coin_universe(spark, data)).select(
        "symbol",
        period_start("ts", DAY).alias("ts"),
        "pos",
        "price",
        lit(True).alias("is_live"),
    )
    closes = read_coin_prices(spark, data).withColumn("is_live", lit(False))
    latest_key = max_struct("ts", "is_live").over(BARS.whole)
    # Keep a live row only if it is the symbol's latest, in which case it replaces that day's close.
    should_keep = col("is_live") == (
        col("newest.is_live") & (col("ts") == col("newest.ts"))
    )
    bars = (
        closes.unionByName(live_bars)
        .withColumn("newest", latest_key)
        .filter(should_keep)
        .drop("newest")
    )
    latest_bars = evaluate_latest(get_latest_n_rows(bars, COIN_HISTORY_BARS), CRYPTO)
    return explode_signals(latest_bars, CRYPTO, "price", "is_live")


def _read_default_market_quotes(spark: SparkSession, data: Locations) -> DataFrame:
    is_default_market = (col("quote") == DEFAULT_QUOTE_CURRENCY) & (
        col("exchange") == DEFAULT_EXCHANGE
    )
    return spot_quotes(spark, data).filter(is_default_market)
