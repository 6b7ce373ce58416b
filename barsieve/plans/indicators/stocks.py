"""Daily and weekly indicators computed from each stock's adjusted close.

Windows are measured in bars, not days. Missing prices are null and propagate to dependent values.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from barsieve.functions import rules
from barsieve.functions.lookback import WindowLookback
from barsieve.operators.long_histories import (
    compute_moving_averages,
    with_smoothed_windows,
)
from barsieve.operators.rolling import with_price_change, with_stochastic
from barsieve.operators.screening import build_indicator_panel
from barsieve.operators.segments import with_lookback
from barsieve.operators.series import BARS, Series, get_last_rows
from barsieve.operators.smoothing import (
    DAILY_RSI,
    FAST_EMA,
    RULE_INDICATORS,
    SLOW_EMA,
    Rsi,
    with_adjusted_mean,
    with_smoothed,
    with_smoothed_any_length,
)
from barsieve.operators.weekly import (
    resample_weekly,
    get_weekly_prices,
    with_stochastic_rsi,
)
from barsieve.plans.ingest.stocks import get_or_create_bar_table, upsert_downloads
from barsieve.plans.prices import (
    get_current_prices,
    evaluate_latest_stock_bars,
    read_listed_stock_prices,
    read_stock_deliveries,
    read_stock_prices,
    read_stored_prices,
)
from barsieve.profiles import EQUITY
from barsieve.sources.equity_bars import BAR_KEY, deduplicate_bars
from barsieve.sources.inputs import Locations, read_input
from barsieve.sources.outputs import Outputs
from barsieve.sources.scratch import spill
from barsieve.sources.tables import compute_content_hash


def daily_price_change(spark: SparkSession, data: Locations) -> DataFrame:
    """Compute each bar's price change, gain, loss and return relative to the previous bar."""

    def add_price_change(df: DataFrame, series: Series) -> DataFrame:
        return with_price_change(df, series=series)

    deliveries = read_stock_deliveries(spark, data)
    changes = with_lookback(
        get_current_prices(deliveries), BARS, 1, add_price_change, sized_by=deliveries
    )
    return changes.select("symbol", "ts", "price", "change", "gain", "loss", "ret")


def moving_average_panel(spark: SparkSession, data: Locations) -> DataFrame:
    """Compute simple and exponential moving averages over 50, 100, 150 and 200 bars."""
    deliveries = read_stock_deliveries(spark, data)
    return compute_moving_averages(get_current_prices(deliveries), sized_by=deliveries)


def daily_rsi(spark: SparkSession, data: Locations, period: int = 14) -> DataFrame:
    """Compute each bar's relative strength index, from 0 (only losses) to 100 (only gains)."""
    deliveries = read_stock_deliveries(spark, data)
    bars = with_smoothed_any_length(
        get_current_prices(deliveries), [Rsi(period)], sized_by=deliveries
    )
    return bars.select("symbol", "ts", "price", "rsi")


def adjusted_exponential_mean(
    spark: SparkSession, data: Locations, period: int = 14
) -> DataFrame:
    """Smooth prices with the same weights and warm-up period the RSI uses for price changes."""
    smoothed = with_adjusted_mean(
        read_stock_prices(spark, data), "smoothed", period - 1, period
    )
    return smoothed.select("symbol", "ts", "price", "smoothed")


def price_stochastic(
    spark: SparkSession,
    data: Locations,
    period: int = 14,
    k_bars: int = 3,
    d_bars: int = 3,
) -> DataFrame:
    """Compute the stochastic oscillator on prices: the raw value and the smoothed %K and %D."""

    def add_stochastic(df: DataFrame, series: Series) -> DataFrame:
        return with_stochastic(df, period, k_bars, d_bars, series=series)

    deliveries = read_stock_deliveries(spark, data)
    lookback_bars = period + k_bars + d_bars - 3
    bars = with_lookback(
        get_current_prices(deliveries),
        BARS,
        lookback_bars,
        add_stochastic,
        sized_by=deliveries,
    )
    return bars.drop("price")


def support_forming(spark: SparkSession, data: Locations) -> DataFrame:
    """Flag bars where recent prices have mostly held above the 200-bar EMA."""
    ema_col = SLOW_EMA.name
    support_bars = EQUITY.support_bars
    support_rules = {
        "support_anchored": rules.anchored_support,
        "support_trailing": rules.trailing_support,
    }

    def add_support_flags(df: DataFrame, series: Series) -> DataFrame:
        lookback = WindowLookback(series.ordered)
        return df.withColumns(
            {
                name: support_rules[name]("price", ema_col, lookback, support_bars)
                for name in support_rules
            }
        )

    deliveries = read_stock_deliveries(spark, data)
    bars = with_smoothed_windows(
        get_current_prices(deliveries),
        [SLOW_EMA],
        support_bars - 1,
        add_support_flags,
        deliveries,
    )
    above = rules.at_or_above(col("price"), col(ema_col))
    return bars.select("symbol", "ts", above.alias("above"), *support_rules)


def weekly_bars(spark: SparkSession, data: Locations) -> DataFrame:
    """Resample daily bars into Monday-to-Sunday weeks, including empty and partial weeks."""
    return resample_weekly(
        deduplicate_bars(read_stock_deliveries(spark, data)).repartition("symbol")
    )


def weekly_stoch_rsi(spark: SparkSession, data: Locations) -> DataFrame:
    """Compute the RSI and stochastic RSI (%K and %D) of each stock's weekly closes."""
    weeks = with_stochastic_rsi(
        get_weekly_prices(read_stock_prices(spark, data).repartition("symbol"))
    )
    return weeks.select("symbol", "week_end", col("weekly_rsi").alias("rsi"), "k", "d")


def latest_indicator_snapshot(spark: SparkSession, data: Locations) -> DataFrame:
    """Return the latest daily and weekly indicators used to screen each watchlist stock."""
    latest = evaluate_latest_stock_bars(spark, data)
    daily_cols = ["ts", "price", "ema_50", "ema_200", "rsi"]
    weekly_cols = ["week_end", "weekly_rsi", "k", "d"]
    return latest.select(
        "symbol", "pos", col("bar_no").alias("n_bars"), *daily_cols, *weekly_cols
    )


def next_bar_trigger_prices(spark: SparkSession, data: Locations) -> DataFrame:
    """Compute the next closes that take each watchlist stock to the RSI threshold or an EMA band."""
    bars = with_smoothed(
        read_listed_stock_prices(spark, data), RULE_INDICATORS, keep_state=True
    )
    low, high = EQUITY.band
    band_prices = [
        ema.price_for_ratio(ratio).alias(f"{ema.name}_{bound}")
        for ema in (FAST_EMA, SLOW_EMA)
        for bound, ratio in (("from", high), ("to", low))
    ]
    rsi_price = (col("price") + DAILY_RSI.move_to(EQUITY.rsi_threshold)).alias(
        "rsi_price"
    )
    latest = get_last_rows(bars).filter(col("price") > 0)
    return latest.select("symbol", "ts", "price", rsi_price, *band_prices)


def indicator_table_refresh(
    spark: SparkSession, data: Locations, output: str | None = None
) -> DataFrame:
    """Upsert the downloads into the bar table and incrementally refresh the stored indicators.

    A new or repriced bar affects its symbol's rows from that bar onward; those rows are returned.
    Other symbols are neither recomputed nor rewritten. The recomputed rows are staged before they
    are upserted, so a rerun with the same downloads returns the same rows.
    """
    outputs = Outputs(spark, output)
    bar_table = get_or_create_bar_table(data, outputs)
    indicator_table = outputs.table("equity_indicators")
    if not indicator_table.exists():
        indicator_table.replace(build_indicator_panel(read_stored_prices(bar_table)))

    downloaded_keys = upsert_downloads(data, outputs).select(*BAR_KEY)
    staging_table = outputs.table("renewed_indicators")
    run_id = compute_content_hash(
        read_input(spark, data, "equity_downloads").drop("body")
    )
    if staging_table.latest_batch() != run_id:
        recomputed = _recompute_affected_indicators(
            read_stored_prices(bar_table), indicator_table.read(), downloaded_keys
        )
        staging_table.replace(recomputed, batch_id=run_id)
    indicator_table.upsert(staging_table.read())
    return staging_table.read()


def _recompute_affected_indicators(
    prices: DataFrame, stored_indicators: DataFrame, downloaded_keys: DataFrame
) -> DataFrame:
    join_keys = list(BAR_KEY)
    # Comparing against the indicator table's prices also detects bars upserted by an earlier run.
    previous_prices = stored_indicators.join(
        downloaded_keys, join_keys, "left_semi"
    ).select(*prices.columns)
    changed_prices = prices.join(downloaded_keys, join_keys, "left_semi").subtract(
        previous_prices
    )
    affected_symbols = spill(
        changed_prices.groupBy("symbol").agg(F.min("ts").alias("renew_from"))
    )
    panel = build_indicator_panel(
        prices.join(affected_symbols, "symbol", "left_semi")
    ).join(affected_symbols, "symbol")
    return panel.filter(col("ts") >= col("renew_from"))
