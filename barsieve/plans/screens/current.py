"""Screens that evaluate signals on each listed symbol's latest bar."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from barsieve.operators.digest import collect_lists_per_signal
from barsieve.operators.joins import lookup_join
from barsieve.operators.screening import (
    evaluate_latest,
    screen,
    explode_signals,
    find_unscreenable_symbols,
)
from barsieve.operators.series import Series, get_latest_n_rows
from barsieve.plans.ingest.stocks import get_or_create_bar_table
from barsieve.plans.prices import (
    read_coin_history,
    read_coin_prices,
    read_coin_universe,
    evaluate_listed_symbols,
    evaluate_latest_stock_bars,
    read_stock_deliveries,
    read_stock_universe,
    read_stored_prices,
)
from barsieve.profiles import (
    COIN_HISTORY_BARS,
    CRYPTO,
    DEFAULT_EXCHANGE,
    EQUITY,
    EQUITY_START,
    DEFAULT_QUOTE_CURRENCY,
)
from barsieve.sources.crypto_json import (
    MARKET_KEY,
    deduplicate_history,
    parse_history_records,
)
from barsieve.sources.equity_bars import deduplicate_bars
from barsieve.sources.inputs import Locations, read_input
from barsieve.sources.outputs import Outputs

DEFAULT_AS_OF_DATE = date(2019, 1, 20)


def equity_screen(
    spark: SparkSession,
    data: Locations,
    output: str | None = None,
    start: date = EQUITY_START,
) -> DataFrame:
    """Apply the five stock rules to every listed stock's latest bar, and store the signals."""
    signals = explode_signals(evaluate_latest_stock_bars(spark, data, start), EQUITY)
    return Outputs(spark, output).publish("equity_signals", signals)


def stored_equity_screen(
    spark: SparkSession,
    data: Locations,
    output: str | None = None,
    start: date = EQUITY_START,
    last_day: date | None = None,
) -> DataFrame:
    """Screen the bar table in `output`, optionally up to `last_day`, without shuffling the bars.

    The table is built from the deliveries if it does not exist. Only the required years are read.
    """
    prices = read_stored_prices(
        get_or_create_bar_table(data, Outputs(spark, output)), start, last_day
    )
    return explode_signals(
        evaluate_listed_symbols(prices, read_stock_universe(spark, data)), EQUITY
    )


def crypto_screen(
    spark: SparkSession,
    data: Locations,
    output: str | None = None,
    quote: str = DEFAULT_QUOTE_CURRENCY,
    exchange: str = DEFAULT_EXCHANGE,
    timeframe: str = "day",
    multiple: int = 1,
    n_bars: int = COIN_HISTORY_BARS,
) -> DataFrame:
    """Apply the four coin rules to every listed coin's latest bar, and store the signals.

    A bar spans `multiple` units of the timeframe, and only the latest `n_bars` are read.
    """
    prices = read_coin_prices(spark, data, quote, exchange, timeframe, multiple, n_bars)
    signals = screen(prices, CRYPTO)
    return Outputs(spark, output).publish("crypto_signals", signals)


def crypto_screen_by_market(spark: SparkSession, data: Locations) -> DataFrame:
    """Run the coin screen for every quote currency, exchange and timeframe of each listed coin."""
    responses = read_input(spark, data, "crypto_payloads")
    records = parse_history_records(
        lookup_join(responses, read_coin_universe(spark, data), ["symbol"]), ["close"]
    )
    closes = deduplicate_history(records, ["close"], keys=[*MARKET_KEY, "pos"])
    prices = closes.select(*MARKET_KEY, "pos", "ts", col("close").alias("price"))
    series = Series(MARKET_KEY, ("ts",))
    latest_bars = evaluate_latest(
        get_latest_n_rows(prices, COIN_HISTORY_BARS, series), CRYPTO, series
    )
    return explode_signals(latest_bars, CRYPTO, "quote", "exchange", "timeframe")


def equity_screen_as_of(
    spark: SparkSession,
    data: Locations,
    start: date = EQUITY_START,
    run_date: date = DEFAULT_AS_OF_DATE,
) -> DataFrame:
    """Run the stock screen as of a past date, ignoring bars and corrections fetched after it."""
    return explode_signals(
        evaluate_latest_stock_bars(spark, data, start, run_date), EQUITY
    )


def signal_lists(spark: SparkSession, data: Locations) -> DataFrame:
    """Run both screens and list each signal's symbols in universe order, including empty lists."""
    stock_lists = collect_lists_per_signal(
        explode_signals(evaluate_latest_stock_bars(spark, data), EQUITY), EQUITY
    )
    coin_lists = collect_lists_per_signal(
        screen(read_coin_prices(spark, data), CRYPTO), CRYPTO
    )
    return stock_lists.unionByName(coin_lists)


def rejected_symbols(spark: SparkSession, data: Locations) -> DataFrame:
    """Report the listed stocks and coins that have no bars, or too few for the rules."""
    n_bars = count("*").alias("n_bars")
    stock_counts = (
        deduplicate_bars(read_stock_deliveries(spark, data))
        .groupBy("symbol")
        .agg(n_bars)
    )
    coin_counts = read_coin_history(spark, data).groupBy("symbol").agg(n_bars)
    rejected_stocks = find_unscreenable_symbols(
        read_stock_universe(spark, data), stock_counts, EQUITY
    )
    return rejected_stocks.unionByName(
        find_unscreenable_symbols(read_coin_universe(spark, data), coin_counts, CRYPTO)
    )
