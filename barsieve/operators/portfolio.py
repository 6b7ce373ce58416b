"""Paper trading of signals: one unit of capital per position, with no costs or cash limit."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    col,
    collect_list,
    count_if,
    get,
    inline,
    lit,
    max_by,
    posexplode,
    sort_array,
    transform,
    try_element_at,
    when,
)

from barsieve.functions.folds import named_struct
from barsieve.operators.series import BARS, Series, collect_bars

ACCOUNTS = Series(("signal",), ("ts",))

# Summed returns within this tolerance of 0 are treated as floating-point error.
PROFIT_TOLERANCE = 1e-9


def get_tradable_bars(prices: DataFrame) -> DataFrame:
    """Return the bars with a positive price, adding `trade_no` and `previous_price`."""
    return prices.filter(col("price") > 0).withColumns(
        {"trade_no": BARS.row_no(), "previous_price": BARS.lag("price")}
    )


def simulate_holdings(hits: DataFrame, bars: DataFrame, holding_bars: int) -> DataFrame:
    """Return one row per position and bar, from purchase (`step` 0) to sale or the last bar.

    A hit at `trade_no` opens a position on the next bar, unless its `signal` already holds the
    symbol. This depends on earlier purchases, so it requires a fold over the symbol's hits. `bars`
    is the full output of `get_tradable_bars`. Inputs partitioned by symbol are not shuffled.
    """

    def buy_if_not_held(purchases: Column, trade_no: Column) -> Column:
        is_held = trade_no < try_element_at(purchases, lit(-1)) + holding_bars
        return when(is_held, purchases).otherwise(array_append(purchases, trade_no + 1))

    def build_position(bought_at: Column) -> Column:
        return named_struct(
            bought_at=bought_at, held=F.slice("bars", bought_at, holding_bars + 1)
        )

    sorted_hits = sort_array(collect_list("trade_no"))
    purchases = aggregate(sorted_hits, array().cast("array<long>"), buy_if_not_held)
    buy_price = get("held", 0)["price"].alias("buy_price")
    return (
        hits.groupBy("signal", "symbol")
        .agg(purchases.alias("purchases"))
        .join(collect_bars(bars, Series(("symbol",), ("trade_no",))), "symbol")
        .select("signal", "symbol", inline(transform("purchases", build_position)))
        .select("*", buy_price)
        .select("*", posexplode("held").alias("step", "bar"))
        .select("signal", "symbol", "bought_at", "step", "bar.*", "buy_price")
        .withColumn("is_sale", col("step") == holding_bars)
    )


def summarise_positions(holdings: DataFrame) -> DataFrame:
    """Return one row per position. Open positions have no sale and report unrealised returns."""
    return (
        holdings.groupBy("signal", "symbol", "bought_at")
        .agg(
            F.min("ts").alias("buy_ts"),
            F.min("buy_price").alias("buy_price"),
            F.max(when(col("is_sale"), col("ts"))).alias("sell_ts"),
            F.max(when(col("is_sale"), col("price"))).alias("sell_price"),
            (max_by("price", "step") / F.min("buy_price") - 1).alias("ret"),
        )
        .drop("bought_at")
    )


def compute_daily_accounts(holdings: DataFrame, calendar: DataFrame) -> DataFrame:
    """Compute trade counts, open positions, profit and drawdown per calendar `signal` and `ts`."""
    is_purchase = col("step") == 0
    gain = when(~is_purchase, (col("price") - col("previous_price")) / col("buy_price"))
    trades = holdings.groupBy("signal", "ts").agg(
        count_if(is_purchase).alias("n_bought"),
        count_if("is_sale").alias("n_sold"),
        F.sum(gain).alias("gain"),
    )
    running_totals = {
        "n_open": F.sum(col("n_bought") - col("n_sold")).over(ACCOUNTS.so_far),
        "profit": _snap_to_zero(F.sum("gain").over(ACCOUNTS.so_far)),
    }
    drawdown = _snap_to_zero(F.max("profit").over(ACCOUNTS.so_far) - col("profit"))
    daily_trades = calendar.join(trades, ["signal", "ts"], "left").fillna(0)
    return (
        daily_trades.withColumns(running_totals)
        .withColumn("drawdown", drawdown)
        .drop("gain")
    )


def _snap_to_zero(amount: Column) -> Column:
    return when(F.abs(amount) <= PROFIT_TOLERANCE, 0.0).otherwise(amount)
