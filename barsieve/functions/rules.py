"""Buy signal rules. Each evaluates to false, never null, when one of its inputs is missing.

Rules that need earlier bars take column names and a `Lookback` (`past`) to resolve them against.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, try_divide, when

from barsieve.functions.lookback import Lookback, BarExpression
from barsieve.functions.numbers import is_true


def rsi_oversold(rsi: Column, threshold: float = 30) -> Column:
    return is_true(rsi <= threshold)


def rsi_recovery(rsi: Column, previous_rsi: Column, threshold: float = 30) -> Column:
    """Check whether the RSI has just crossed up out of the oversold zone."""
    return is_true((previous_rsi < threshold) & (rsi >= threshold))


def crossed_above(
    price: str,
    average: str,
    past: Lookback,
    lookback: int = 4,
    past_average: str | None = None,
) -> Column:
    """Check whether the price was below its average `lookback` bars ago and is above it now.

    If given, `past_average` is used instead of `average` for the earlier bar.
    """
    was_below = past.back(
        lambda bar: bar(price) < bar(past_average or average), lookback
    )
    return is_true(was_below & (col(price) > col(average)))


def is_within_band(
    price: Column, average: Column, band: tuple[float | Column, float | Column]
) -> Column:
    """Check whether `average / price` is within the band, bounds inclusive."""
    return is_true(try_divide(average, price).between(*band))


def at_or_above(price: Column, average: Column) -> Column:
    return is_true(price >= average)


def trailing_support(
    price: str, average: str, past: Lookback, n: int = 14, share: float = 0.7
) -> Column:
    """Check that this bar and at least `share` of the last `n` are at or above their average."""
    is_above = _above(price, average)
    return is_above(col) & (col("bar_no") >= n) & (past.count(is_above, n) / n >= share)


def anchored_support(
    price: str, average: str, past: Lookback, n: int = 14, share: float = 0.7
) -> Column:
    """Like `trailing_support`, but the series' first bar replaces the oldest of the `n` bars.

    An exponential moving average is seeded with the first price, so that bar almost always counts.
    The stock screen uses this slightly more lenient rule.
    """
    is_above = _above(price, average)
    n_above = past.first(is_above).cast("int") + past.count(is_above, n - 1)
    return is_above(col) & (col("bar_no") >= n - 1) & (n_above / n >= share)


def stochastic_oversold_branch(
    k: Column, d: Column, threshold: float = 20, band: tuple[float, float] = (0.8, 1.2)
) -> Column:
    """Return which oversold condition the stochastic lines meet, or null if neither.

    'band' means both lines are low and close together; 'zero' means at least one is 0. The ratio
    is rounded so that floating-point error does not exclude a value exactly on the band's edge.
    """
    in_band = F.round(try_divide(k, d), 9).between(*band)
    both_low = (k <= threshold) & (d <= threshold)
    return when(both_low & in_band, "band").when((k == 0) | (d == 0), "zero")


def stochastic_oversold(k: Column, d: Column) -> Column:
    return stochastic_oversold_branch(k, d).isNotNull()


def _above(price: str, average: str) -> BarExpression:
    return lambda bar: at_or_above(bar(price), bar(average))
