"""Per-series pandas reference implementations of the indicators and rules."""

import numpy as np
import pandas as pd


def pandas_ema(prices, span):
    return pd.Series(prices, dtype=float).ewm(span=span, adjust=False).mean().to_numpy()


def pandas_rsi(prices, period):
    delta = pd.Series(prices, dtype=float).diff()
    ewm_kwargs = {"alpha": 1 / period, "min_periods": period, "ignore_na": True}
    avg_gain, avg_move = (
        s.ewm(**ewm_kwargs).mean() for s in (delta.clip(lower=0), delta.abs())
    )
    return (100 * avg_gain / avg_move).where(delta.notna()).to_numpy()


STOCK_RULES = {
    "RSI": "rsi_oversold",
    "EMA_200": "ema_200_cross",
    "EMA_50": "near_ema_50",
    "EMA_200_vicinity": "ema_200_support",
}
COIN_RULES = STOCK_RULES | {"EMA_200_vicinity": "near_ema_200"}


def read_pandas_input(data_dir, name):
    """Read an input with naive UTC timestamps, replacing infinities with NaN."""
    df = pd.read_parquet(f"{data_dir}/{name}.parquet").replace(
        [np.inf, -np.inf], np.nan
    )
    timestamps = df.select_dtypes("datetimetz")
    return df.assign(
        **{column: timestamps[column].dt.tz_localize(None) for column in timestamps}
    )


def current_prices(deliveries):
    """Return each stock's price series, using the latest fetch of each bar in the screen period."""
    latest = deliveries.sort_values("fetched_at").drop_duplicates(
        ["symbol", "ts"], keep="last"
    )
    in_range = latest[latest.ts >= "2017-10-01"].set_index("ts").sort_index()
    return {symbol: bars.adj_close for symbol, bars in in_range.groupby("symbol")}


def judged(prices, band=(0.98, 1.02)):
    """Compute the indicators and daily rule flags for every bar of one series."""
    emas = {f"ema_{span}": pandas_ema(prices, span) for span in (50, 100, 150, 200)}
    bars = pd.DataFrame({"price": prices, "rsi": pandas_rsi(prices, 14), **emas})
    bars["bar_no"] = np.arange(len(bars)) + 1
    above = bars.price >= bars.ema_200
    has_min_bars = bars.bar_no >= 5
    near_ema_200 = (bars.ema_200 / bars.price).between(*band) & has_min_bars
    was_below = (bars.price < bars.ema_200).shift(4, fill_value=False)
    return bars.assign(
        rsi_oversold=bars.rsi <= 30,
        rsi_recovery=(bars.rsi >= 30) & (bars.rsi.shift() < 30),
        ema_200_cross=was_below & (bars.price > bars.ema_200),
        near_ema_50=(bars.ema_50 / bars.price).between(*band) & has_min_bars,
        near_ema_200=near_ema_200,
        ema_200_support=near_ema_200
        & above
        & (above.rolling(13).sum() + above.iloc[0] >= 10),
    )


def is_weekly_oversold(prices):
    closes = prices.resample("W").last()
    # An unchanged close should leave the RSI unchanged, but pandas adds floating-point noise.
    rsi = pd.Series(pandas_rsi(closes, 14), closes.index)
    rsi = (
        rsi.groupby((closes.diff() != 0).cumsum()).transform("first").where(rsi.notna())
    )
    rsi_min = rsi.rolling(14).min()
    rsi_max = rsi.rolling(14).max()
    stoch = (100 * (rsi - rsi_min) / (rsi_max - rsi_min)).where(
        rsi_max - rsi_min >= 1e-9
    )
    k = stoch.rolling(3).mean().iloc[-1]
    d = stoch.rolling(3).mean().rolling(3).mean().iloc[-1]
    return (
        k < 1e-9 or d < 1e-9 or (k <= 20 and d <= 20 and 0.8 <= round(k / d, 9) <= 1.2)
    )


def stock_signals(prices):
    last_bar = judged(prices).iloc[-1]
    weekly = (
        {"weekly_stochRSI"}
        if len(prices) >= 5 and is_weekly_oversold(prices)
        else set()
    )
    return {signal for signal, rule in STOCK_RULES.items() if last_bar[rule]} | weekly


def coin_signals(prices, n_bars=1000):
    last_bar = judged(prices.iloc[-n_bars:], (0.97, 1.03)).iloc[-1]
    return {signal for signal, rule in COIN_RULES.items() if last_bar[rule]}
