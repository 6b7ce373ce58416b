"""Rolling indicators over a fixed number of trailing bars. Incomplete windows yield null."""

import math
import operator
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, try_divide, when

from barsieve.functions.numbers import gain, loss, price_return
from barsieve.operators.series import BARS, Series


def rolling(
    agg_func: Callable[[Column | str], Column],
    value: Column | str,
    n: int,
    series: Series = BARS,
) -> Column:
    """Aggregate the last `n` values, returning null if any are missing."""
    window = series.trailing(n)
    return when(count(value).over(window) == n, agg_func(value).over(window))


def with_price_change(
    rows: DataFrame, column: str = "price", series: Series = BARS
) -> DataFrame:
    """Add the `change` from the previous bar, its `gain` and `loss` parts, and the return `ret`."""
    price = col(column)
    previous = series.lag(column)
    changes = rows.withColumns(
        {"change": price - previous, "ret": price_return(price, previous)}
    )
    return changes.withColumns(
        {"gain": gain(col("change")), "loss": loss(col("change"))}
    )


def with_sma(
    rows: DataFrame,
    periods: Sequence[int],
    column: str = "price",
    series: Series = BARS,
) -> DataFrame:
    """Add the simple moving average `sma_<n>` for each period.

    Spark recomputes a sliding frame's sum for every row. Summing one short frame (a tile) and
    adding lagged copies of it takes about the square root of that work. A difference of running
    totals would be cheaper still, but loses all precision once a price collapses.
    """
    period_gcd = math.gcd(*periods)
    max_period = max(periods)
    divisors = [size for size in range(period_gcd, 0, -1) if period_gcd % size == 0]
    tile_size = min(divisors, key=lambda size: size + max_period // size)
    lagged_tiles = {
        f"_tile_{offset}": series.lag("_tile_0", offset)
        for offset in range(tile_size, max_period, tile_size)
    }
    tile_cols = ["_tile_0", *lagged_tiles]
    means = {
        f"sma_{n}": reduce(operator.add, map(col, tile_cols[: n // tile_size])) / n
        for n in periods
    }
    tile_sums = rows.withColumn("_tile_0", rolling(F.sum, column, tile_size, series))
    return tile_sums.withColumns(lagged_tiles).withColumns(means).drop(*tile_cols)


def with_rolling_range(
    rows: DataFrame, n: int, column: str = "price", series: Series = BARS
) -> DataFrame:
    """Add the rolling minimum `min_<n>` and maximum `max_<n>`."""
    return rows.withColumns(
        {
            f"min_{n}": rolling(F.min, column, n, series),
            f"max_{n}": rolling(F.max, column, n, series),
        }
    )


def position_in_range(
    value: Column, low: Column, high: Column, noise: float = 0.0
) -> Column:
    """Min-max scale a value to 0-100, returning null if the range width is 0 or below `noise`."""
    width = high - low
    return when(width >= noise, try_divide(value - low, width) * 100)


def snap_to_zero(value: Column, noise: float) -> Column:
    return when(value < noise, 0.0).otherwise(value)


def with_stochastic(
    rows: DataFrame,
    n: int = 14,
    k_bars: int = 3,
    d_bars: int = 3,
    column: str = "price",
    series: Series = BARS,
    noise: float = 0.0,
) -> DataFrame:
    """Add the stochastic oscillator of any column: its range, `raw`, and the lines `k` and `d`.

    For derived columns, `noise` is the tolerance below which a range width or a line value is
    treated as 0.
    """
    raw = position_in_range(col(column), col(f"min_{n}"), col(f"max_{n}"), noise)
    rows = with_rolling_range(rows, n, column, series).withColumn("raw", raw)
    for output_col, input_col, period in (("k", "raw", k_bars), ("d", "k", d_bars)):
        rows = rows.withColumn(output_col, rolling(avg, input_col, period, series))
        if noise:
            rows = rows.withColumn(output_col, snap_to_zero(col(output_col), noise))
    return rows
