"""Shared readers for the symbol universes and price series used by most jobs."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from barsieve.functions.periods import TIMEFRAME_SECONDS, period_start
from barsieve.functions.picks import last_non_null
from barsieve.operators.joins import lookup_join
from barsieve.operators.long_histories import evaluate_latest_blockwise
from barsieve.operators.membership import prefilter_by_keys
from barsieve.operators.screening import evaluate_daily_rules, evaluate_latest
from barsieve.operators.series import get_latest_n_rows, to_price_series
from barsieve.operators.tasks import repartition_by_row_count
from barsieve.profiles import (
    COIN_HISTORY_BARS,
    CRYPTO,
    DEFAULT_EXCHANGE,
    EQUITY,
    EQUITY_START,
    DEFAULT_QUOTE_CURRENCY,
    Profile,
)
from barsieve.sources.bar_table import BarTable
from barsieve.sources.crypto_json import (
    deduplicate_history,
    parse_history_records,
    filter_by_market,
)
from barsieve.sources.equity_bars import (
    deduplicate_bars,
    filter_by_date_range,
    filter_as_of,
)
from barsieve.sources.inputs import Locations, read_input
from barsieve.sources.spot_quotes import get_valid_quotes
from barsieve.sources.universe import coin_symbols, join_universe, watchlist_symbols


def read_stock_universe(spark: SparkSession, data: Locations) -> DataFrame:
    return watchlist_symbols(read_input(spark, data, "watchlist_lines"))


def read_stock_deliveries(
    spark: SparkSession,
    data: Locations,
    start: date = EQUITY_START,
    run_date: date | None = None,
) -> DataFrame:
    """Read the raw deliveries for bars from `start` onward, as of `run_date`."""
    return filter_as_of(
        filter_by_date_range(read_input(spark, data, "equity_bars"), start), run_date
    )


def get_current_prices(deliveries: DataFrame) -> DataFrame:
    """Return the adjusted close from the latest fetch of each bar."""
    return to_price_series(deduplicate_bars(deliveries, ["adj_close"]))


def read_stock_prices(
    spark: SparkSession,
    data: Locations,
    start: date = EQUITY_START,
    run_date: date | None = None,
) -> DataFrame:
    """Read the current adjusted close of every bar, including stocks not on the watchlist."""
    return get_current_prices(read_stock_deliveries(spark, data, start, run_date))


def read_stored_prices(
    bar_table: BarTable, start: date = EQUITY_START, last_day: date | None = None
) -> DataFrame:
    """Read prices like `read_stock_prices`, but from the bar table and partitioned by symbol."""
    return to_price_series(bar_table.read(start, last_day))


def evaluate_listed_symbols(
    prices: DataFrame, universe: DataFrame, profile: Profile = EQUITY
) -> DataFrame:
    """Run `evaluate_latest` for the symbols in `universe`, joining only their latest bars to it."""
    return join_universe(
        evaluate_latest(prefilter_by_keys(prices, universe), profile), universe
    )


def read_listed_stock_prices(
    spark: SparkSession,
    data: Locations,
    start: date = EQUITY_START,
    run_date: date | None = None,
) -> DataFrame:
    """Read watchlist stock prices with `pos`. Other symbols are filtered out at the scan."""
    deliveries = read_stock_deliveries(spark, data, start, run_date)
    return _get_listed_prices(deliveries, read_stock_universe(spark, data))


def read_replay_prices(spark: SparkSession, data: Locations) -> DataFrame:
    """Read watchlist prices partitioned by symbol, in tasks small enough to evaluate every bar."""
    deliveries = read_stock_deliveries(spark, data)
    universe = read_stock_universe(spark, data)
    bars = deduplicate_bars(prefilter_by_keys(deliveries, universe), ["adj_close"])
    # Project the price after repartitioning: a join directly after the shuffle would reset its
    # partition count.
    return join_universe(
        to_price_series(repartition_by_row_count(bars, deliveries.count(), "symbol")),
        universe,
    )


def evaluate_latest_stock_bars(
    spark: SparkSession,
    data: Locations,
    start: date = EQUITY_START,
    run_date: date | None = None,
    profile: Profile = EQUITY,
) -> DataFrame:
    """Return each watchlist stock's latest bar with rule flags, for histories of any length."""
    deliveries = read_stock_deliveries(spark, data, start, run_date)
    prices = _get_listed_prices(deliveries, read_stock_universe(spark, data))
    return evaluate_latest_blockwise(prices, profile, sized_by=deliveries)


def evaluate_all_stock_bars(spark: SparkSession, data: Locations) -> DataFrame:
    """Compute indicators and the four daily rule flags for all stocks, on the watchlist or not."""
    return evaluate_daily_rules(read_stock_prices(spark, data), EQUITY)


def read_coin_universe(spark: SparkSession, data: Locations) -> DataFrame:
    return coin_symbols(read_input(spark, data, "coin_list"))


def read_coin_history(
    spark: SparkSession,
    data: Locations,
    quote: str = DEFAULT_QUOTE_CURRENCY,
    timeframe: str = "day",
    exchange: str = DEFAULT_EXCHANGE,
) -> DataFrame:
    """Read all closes of the coin universe in one market as `price`, parsing only matching payloads."""
    payloads = filter_by_market(
        read_input(spark, data, "crypto_payloads"), quote, timeframe, exchange
    )
    listed_payloads = lookup_join(payloads, read_coin_universe(spark, data), ["symbol"])
    bars = deduplicate_history(
        parse_history_records(listed_payloads, ["close"]),
        ["close"],
        keys=["symbol", "pos"],
    )
    return bars.select("symbol", "ts", "pos", col("close").alias("price"))


def read_coin_prices(
    spark: SparkSession,
    data: Locations,
    quote: str = DEFAULT_QUOTE_CURRENCY,
    exchange: str = DEFAULT_EXCHANGE,
    timeframe: str = "day",
    multiple: int = 1,
    n_bars: int = COIN_HISTORY_BARS,
) -> DataFrame:
    """Read each coin's latest `n_bars` bars for screening, resampled to `multiple` timeframe units."""
    closes = read_coin_history(spark, data, quote, timeframe, exchange)
    return get_latest_n_rows(resample_closes(closes, timeframe, multiple), n_bars)


def bar_start(timeframe: str, multiple: int) -> Column:
    """Return the start of the resampled bar of `multiple` timeframe units that contains `ts`."""
    if multiple > 1:
        return period_start("ts", TIMEFRAME_SECONDS[timeframe] * multiple)
    return col("ts")


def resample_closes(
    closes: DataFrame, timeframe: str, multiple: int, *keys: str
) -> DataFrame:
    """Resample to `multiple` timeframe units, keeping the last non-null `price` per coin and `keys`."""
    if multiple > 1:
        grouped = closes.groupBy(
            "symbol", "pos", *keys, bar_start(timeframe, multiple).alias("ts")
        )
        return grouped.agg(last_non_null("price").alias("price"))
    return closes


def spot_quotes(spark: SparkSession, data: Locations) -> DataFrame:
    """Read valid spot quotes, including redelivered duplicates."""
    return get_valid_quotes(read_input(spark, data, "spot_quotes"))


def read_stock_and_coin_prices(spark: SparkSession, data: Locations) -> DataFrame:
    """Union stock and coin prices. `profile` distinguishes a stock and a coin that share a symbol."""
    stocks = read_stock_prices(spark, data).withColumn("profile", lit(EQUITY.name))
    coins = (
        read_coin_prices(spark, data)
        .drop("pos")
        .withColumn("profile", lit(CRYPTO.name))
    )
    return stocks.unionByName(coins)


def _get_listed_prices(deliveries: DataFrame, universe: DataFrame) -> DataFrame:
    return join_universe(
        get_current_prices(prefilter_by_keys(deliveries, universe)), universe
    )
