"""Price series, indicators and resampled bars for coins."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, when

from barsieve.operators.resample import aggregate_bars, timeframe_seconds
from barsieve.operators.screening import build_indicator_panel, evaluate_latest
from barsieve.operators.series import BARS
from barsieve.plans.prices import read_coin_prices
from barsieve.profiles import RESAMPLE_MULTIPLES, CRYPTO, DEFAULT_QUOTE_CURRENCY
from barsieve.sources.crypto_json import (
    MARKET_KEY,
    RECORD_VALUE_COLUMNS,
    parse_history_bars,
)
from barsieve.sources.inputs import Locations, read_input


def crypto_daily_series(
    spark: SparkSession, data: Locations, quote: str = DEFAULT_QUOTE_CURRENCY
) -> DataFrame:
    """Return the coin screen's input: the latest 1000 daily closes of each listed coin."""
    prices = read_coin_prices(spark, data, quote)
    return prices.select("symbol", "ts", "pos", BARS.row_no().alias("bar_no"), "price")


def crypto_indicator_panel(
    spark: SparkSession, data: Locations, quote: str = DEFAULT_QUOTE_CURRENCY
) -> DataFrame:
    """Compute the eight moving averages and the RSI per daily close, from the oldest retained."""
    return build_indicator_panel(read_coin_prices(spark, data, quote))


def crypto_indicator_snapshot(
    spark: SparkSession, data: Locations, quote: str = DEFAULT_QUOTE_CURRENCY
) -> DataFrame:
    """Return the latest indicator values that the screen evaluates for each listed coin."""
    latest = evaluate_latest(read_coin_prices(spark, data, quote), CRYPTO)
    value_columns = ["ts", "price", "ema_50", "ema_200", "rsi"]
    return latest.select("symbol", "pos", col("bar_no").alias("n_bars"), *value_columns)


def crypto_multi_period_bars(spark: SparkSession, data: Locations) -> DataFrame:
    """Resample each market's bars to 15-minute, 4-hour and 3-day bars."""
    timeframe = col("timeframe")
    payloads = read_input(spark, data, "crypto_payloads").filter(
        timeframe.isin(*RESAMPLE_MULTIPLES)
    )
    multiple = coalesce(
        *(when(timeframe == name, n) for name, n in RESAMPLE_MULTIPLES.items())
    )
    bucket_seconds = timeframe_seconds(timeframe) * multiple
    buckets = aggregate_bars(parse_history_bars(payloads), MARKET_KEY, bucket_seconds)
    return buckets.select(
        *MARKET_KEY,
        "bucket_ts",
        multiple.alias("multiple"),
        *RECORD_VALUE_COLUMNS,
        "n_bars"
    )
