"""Latest prices, bars and indicators computed from spot quotes ordered by `ts`, then `seq`."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, row_number

from barsieve.functions import rules
from barsieve.functions.numbers import is_true
from barsieve.functions.periods import DAY, HOUR, MINUTE, period_start, add_seconds
from barsieve.functions.picks import min_struct
from barsieve.operators.joins import lookup_join
from barsieve.operators.resample import (
    downsample_for_chart,
    merge_quote_bars,
    finalise_quote_bars,
    roll_up_quote_bars,
    to_mergeable_bars,
)
from barsieve.operators.series import BARS, Series
from barsieve.operators.smoothing import (
    FAST_EMA,
    RULE_INDICATORS,
    SLOW_EMA,
    with_smoothed,
    with_smoothed_any_length,
)
from barsieve.operators.ticks import asof_join, with_tick_indicators
from barsieve.plans.prices import read_coin_prices, read_coin_universe, spot_quotes
from barsieve.profiles import CRYPTO, DEFAULT_EXCHANGE, DEFAULT_QUOTE_CURRENCY
from barsieve.sources.inputs import Locations
from barsieve.sources.outputs import Outputs
from barsieve.sources.scratch import checkpoint_reliably, spill
from barsieve.sources.spot_quotes import (
    MARKET_KEY,
    PAIR_KEY,
    get_latest_quotes,
    deduplicate_quotes,
)


def latest_quote(spark: SparkSession, data: Locations) -> DataFrame:
    """Return the latest quote per pair and exchange, flagging the most recent one for each pair."""
    pair_window = Window.partitionBy(*PAIR_KEY).orderBy(desc("ts"), desc("seq"))
    is_pair_latest = (row_number().over(pair_window) == 1).alias("is_pair_latest")
    latest = get_latest_quotes(spot_quotes(spark, data), *MARKET_KEY)
    return latest.select(*MARKET_KEY, "seq", "ts", "price", is_pair_latest)


def quote_bars(
    spark: SparkSession, data: Locations, output: str | None = None
) -> DataFrame:
    """Write minute, hour and day bars per market, rolling each timeframe up into the next."""
    quotes = deduplicate_quotes(spot_quotes(spark, data), *MARKET_KEY, "ts", "price")
    # Only minute bars need a sort to find their first and last quote, so compute them once.
    merged = merge_quote_bars(to_mergeable_bars(quotes, MARKET_KEY), MARKET_KEY, MINUTE)
    minute_bars = checkpoint_reliably(finalise_quote_bars(merged, MARKET_KEY))
    hour_bars = roll_up_quote_bars(minute_bars, MARKET_KEY, HOUR)
    bars_by_timeframe = {
        "minute": minute_bars,
        "hour": hour_bars,
        "day": roll_up_quote_bars(hour_bars, MARKET_KEY, DAY),
    }
    labelled_bars = (
        bars.select(
            *MARKET_KEY,
            lit(timeframe).alias("timeframe"),
            *bars.drop(*MARKET_KEY).columns,
        )
        for timeframe, bars in bars_by_timeframe.items()
    )
    all_bars = reduce(DataFrame.unionByName, labelled_bars)
    return Outputs(spark, output).publish(
        "quote_bars", all_bars, partition_by=["timeframe"]
    )


def price_chart_points(
    spark: SparkSession, data: Locations, width: int = 1500
) -> DataFrame:
    """Downsample each pair's quotes to points that render the same line chart at `width` pixels."""
    return downsample_for_chart(spot_quotes(spark, data), PAIR_KEY, width)


def exchange_price_spread(spark: SparkSession, data: Locations) -> DataFrame:
    """Return each pair's lowest and highest hourly close across named exchanges, and the spread."""
    quotes = spot_quotes(spark, data).filter(col("exchange") != DEFAULT_EXCHANGE)
    closes = get_latest_quotes(
        quotes.withColumn("hour_ts", period_start("ts", HOUR)), "hour_ts", *MARKET_KEY
    )
    return (
        closes.groupBy(*PAIR_KEY, "hour_ts")
        .agg(
            count("*").alias("n_exchanges"),
            min_struct("price", "exchange").exchange.alias("low_exchange"),
            F.min("price").alias("low_price"),
            min_struct(-col("price"), "exchange").exchange.alias("high_exchange"),
            F.max("price").alias("high_price"),
        )
        .filter(col("n_exchanges") >= 2)
        .withColumn("spread", col("high_price") / col("low_price") - 1)
    )


def tick_indicators(spark: SparkSession, data: Locations) -> DataFrame:
    """Compute tick-level moving averages and RSI for each pair, combining all exchanges."""
    quotes = spot_quotes(spark, data)
    ticks = deduplicate_quotes(quotes, *PAIR_KEY, "ts", "price")
    return with_tick_indicators(ticks, [200], RULE_INDICATORS, sized_by=quotes)


def minute_indicators(spark: SparkSession, data: Locations) -> DataFrame:
    """Compute the screen's EMAs and RSI on the close of every minute in which a pair traded.

    An active pair produces half a million minute bars a year. Its series is processed in blocks
    across many tasks, with results bit-identical to a single sequential pass.
    """
    quotes = spot_quotes(spark, data)
    closing_quotes = get_latest_quotes(
        quotes.withColumn("minute", period_start("ts", MINUTE)), "minute", *PAIR_KEY
    )
    closes = spill(closing_quotes.select(*PAIR_KEY, col("minute").alias("ts"), "price"))
    return with_smoothed_any_length(
        closes, RULE_INDICATORS, series=Series(PAIR_KEY, ("ts",))
    )


def quotes_against_daily_ema(spark: SparkSession, data: Locations) -> DataFrame:
    """Compare listed coins' quotes with the EMAs of the latest daily bar completed at quote time."""
    quotes = spot_quotes(spark, data).filter(col("quote") == DEFAULT_QUOTE_CURRENCY)
    ticks = deduplicate_quotes(quotes, "symbol", "ts", "price")
    listed_ticks = lookup_join(
        ticks, read_coin_universe(spark, data), ["symbol"], "left_semi"
    )
    daily_emas = checkpoint_reliably(
        _completed_daily_averages(read_coin_prices(spark, data), quotes)
    )
    joined = asof_join(listed_ticks, daily_emas, ["symbol"], "day", sized_by=quotes)
    near_ema_flags = [
        rules.is_within_band(col("price"), col("day")[ema.name], CRYPTO.band).alias(
            f"near_{ema.span}"
        )
        for ema in (FAST_EMA, SLOW_EMA)
    ]
    return joined.select(
        *ticks.columns, "day.bar_ts", "day.ema_50", "day.ema_200", *near_ema_flags
    )


def _completed_daily_averages(prices: DataFrame, quotes: DataFrame) -> DataFrame:
    """Return daily EMAs timestamped at bar end, excluding those superseded before the first quote."""
    first_quote_ts = quotes.agg(F.min("ts")).scalar()
    daily_bars = prices.withColumn("superseded_at", add_seconds(BARS.lead("ts"), DAY))
    return (
        with_smoothed(daily_bars, [FAST_EMA, SLOW_EMA])
        .filter(~is_true(col("superseded_at") <= first_quote_ts))
        .withColumns({"ts": add_seconds("ts", DAY), "bar_ts": col("ts")})
        .select("symbol", "ts", "bar_ts", FAST_EMA.name, SLOW_EMA.name)
    )
