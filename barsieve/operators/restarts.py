"""Indicators recomputed from scratch for every bar over a fixed-length sliding window.

Each bar needs its own fold, which costs about a thousand times as much as a running indicator.
The folds are independent and of equal length, so each step is vectorised across them with NumPy.
The arithmetic mirrors `Ema.formulas` and `Rsi.formulas`, operation for operation.
"""

from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, when

from barsieve.functions.folds import scan
from barsieve.operators.series import BARS, Series, collect_bars
from barsieve.operators.smoothing import (
    Ema,
    Indicator,
    Rsi,
    Smoother,
    explode_bars,
    extract_prices,
)


def with_windowed_indicators(
    df: DataFrame,
    indicators: Sequence[Indicator],
    n: int,
    column: str = "price",
    series: Series = BARS,
    **extras: tuple[Indicator, int],
) -> DataFrame:
    """Add indicators like `with_smoothed`, but over a window of `n` bars ending at each bar.

    `extras` maps additional column names to one of `indicators` and its own window length.
    """
    smoother = Smoother(indicators)
    prices = col("_prices")
    state = col("_state")
    arrays = {"_state": scan(prices, smoother.start(), smoother.step)}
    values = {"bar_no": state.bar_no}
    for name, (indicator, length) in (
        {ind.name: (ind, n) for ind in indicators} | extras
    ).items():
        arrays[f"_{name}"] = _sliding_indicator(prices, indicator, length)
        running = when(state.bar_no <= length, indicator.value(state))
        values[name] = running.otherwise(col(f"_{name}"))
    histories = collect_bars(df, series).withColumn(
        "_prices", extract_prices(col("bars"), column)
    )
    return explode_bars(histories, df.columns, series, arrays, values)


def _sliding_indicator(prices: Column, indicator: Indicator, n: int) -> Column:
    """Compute the indicator over the trailing `n` prices, for each price after the first `n`."""
    fold = _windowed_ema if isinstance(indicator, Ema) else _windowed_rsi

    def compute_windows(histories: pa.Array) -> pa.Array:
        flat = histories.flatten().to_numpy(zero_copy_only=False)
        offsets = histories.offsets.to_numpy() - histories.offsets[0].as_py()
        series_starts = np.repeat(offsets[:-1], np.diff(offsets))
        end_idx = np.flatnonzero(np.arange(len(flat)) - series_starts >= n)
        values = np.full(len(flat), np.nan)
        with np.errstate(invalid="ignore", over="ignore"):
            values[end_idx] = fold(
                indicator, (flat[end_idx - lag] for lag in reversed(range(n)))
            )
        return pa.ListArray.from_arrays(offsets, pa.array(values, from_pandas=True))

    return arrow_udf(compute_windows, "array<double>")(prices)


def _windowed_ema(ema: Ema, steps: Iterable[np.ndarray]) -> np.ndarray:
    average, gap_length = np.nan, 0
    for i, price in enumerate(steps):
        decay = ((1 - ema.weight) ** np.arange(1, i + 2))[gap_length]
        updated = (decay * average + price * ema.weight) / (decay + ema.weight)
        average = np.where(
            np.abs(average - price) > 0, updated, np.fmax(average, price)
        )
        gap_length = (gap_length + 1) * np.isnan(price)
    return average


def _windowed_rsi(rsi: Rsi, steps: Iterable[np.ndarray]) -> np.ndarray:
    previous_price = np.nan
    gains = 0.0
    losses = 0.0
    value = np.nan
    n_changes = 0
    for price in steps:
        change = price - previous_price
        previous_price = price
        is_valid = ~np.isnan(change)
        decay = np.where(is_valid, rsi.kept, 1.0)
        n_changes = n_changes + is_valid
        gains = gains * decay + np.fmax(change, 0.0)
        losses = losses * decay + np.fmax(-change, 0.0)
        updated = np.where(
            losses == 0, 100.0, np.minimum(gains * 100 / (gains + losses), 100.0)
        )
        value = np.where(np.abs(change) > 0, updated, value)
    return np.where(is_valid & (n_changes >= rsi.period), value, np.nan)
