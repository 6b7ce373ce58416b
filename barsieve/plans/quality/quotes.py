"""Data quality checks for the spot quote feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, unix_micros, when

from barsieve.functions.numbers import price_ratio
from barsieve.functions.periods import DAY, MICROS_PER_SECOND, period_start, utc_date
from barsieve.functions.picks import approx_quantiles
from barsieve.operators.ticks import find_price_spikes
from barsieve.plans.prices import spot_quotes
from barsieve.sources.crypto_json import parse_history_bars
from barsieve.sources.inputs import Locations, read_input
from barsieve.sources.spot_quotes import (
    MARKET_KEY,
    PAIR_KEY,
    get_latest_quotes,
    deduplicate_quotes,
)

MATCHING_RATIO = (0.99, 1.01)

DELAY_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def quote_close_reconciliation(spark: SparkSession, data: Locations) -> DataFrame:
    """Reconcile each market's last quote of the day with the daily close in the history payloads."""
    quotes = spot_quotes(spark, data).withColumn("day", period_start("ts", DAY))
    payloads = read_input(spark, data, "crypto_payloads").filter(
        col("timeframe") == "day"
    )
    closes = parse_history_bars(payloads, ["close"]).select(
        *MARKET_KEY, col("ts").alias("day"), "close"
    )
    ratio = price_ratio(col("price"), col("close"))
    status = when(ratio.isNull(), "no_close").when(
        ratio.between(*MATCHING_RATIO), "match"
    )
    return (
        get_latest_quotes(quotes, *MARKET_KEY, "day")
        .join(closes, [*MARKET_KEY, "day"], "left")
        .select(
            *MARKET_KEY,
            utc_date("day").alias("quote_date"),
            col("price").alias("last_price"),
            col("close").alias("bar_close"),
            ratio.alias("ratio"),
            status.otherwise("mismatch").alias("status"),
        )
    )


def quote_spikes(spark: SparkSession, data: Locations) -> DataFrame:
    """Find quotes priced above twice or below half the median of the pair's previous 11 quotes."""
    quotes = spot_quotes(spark, data)
    return find_price_spikes(
        deduplicate_quotes(quotes, *PAIR_KEY, "ts", "price"), sized_by=quotes
    )


def quote_delay_quantiles(spark: SparkSession, data: Locations) -> DataFrame:
    """Compute approximate quantiles of quote arrival delay, in seconds, per exchange and day."""
    quotes = deduplicate_quotes(
        spot_quotes(spark, data), "exchange", "ts", "received_at"
    )
    delay_seconds = (unix_micros("received_at") - unix_micros("ts")) / MICROS_PER_SECOND
    return quotes.groupBy("exchange", utc_date("ts").alias("quote_date")).agg(
        count("*").alias("n_quotes"),
        F.max(delay_seconds).alias("max_delay"),
        *approx_quantiles(delay_seconds, DELAY_QUANTILES, rank_error=0.0005),
    )
