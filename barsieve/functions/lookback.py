"""Access to the current and preceding bars for rules, backed by a window or an array buffer."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, lag, lit, size, try_element_at

from barsieve.functions.folds import take_last

# Builds an expression for one bar, given a function that looks up that bar's columns by name.
BarExpression = Callable[[Callable[[str], Column]], Column]


@dataclass(frozen=True)
class WindowLookback:
    """Lookback over rows, using a window partitioned by series and ordered by time."""

    bars: WindowSpec

    def back(self, expr: BarExpression, n: int) -> Column:
        return lag(expr(col), n).over(self.bars)

    def first(self, expr: BarExpression) -> Column:
        return F.first(expr(col)).over(
            self.bars.rowsBetween(Window.unboundedPreceding, 0)
        )

    def count(self, predicate: BarExpression, n: int) -> Column:
        """Count how many of the last `n` bars, including the current one, satisfy `predicate`."""
        return F.sum(predicate(col).cast("int")).over(self.bars.rowsBetween(1 - n, 0))


@dataclass(frozen=True)
class BufferedLookback:
    """Lookback over an array holding the series' first bar and the recent bars the rules need."""

    bars: Column

    def back(self, expr: BarExpression, n: int) -> Column:
        return expr(try_element_at(self.bars, lit(-1 - n)).getField)

    def first(self, expr: BarExpression) -> Column:
        return expr(get(self.bars, 0).getField)

    def count(self, predicate: BarExpression, n: int) -> Column:
        return size(
            F.filter(take_last(self.bars, n), lambda bar: predicate(bar.getField))
        )


Lookback = WindowLookback | BufferedLookback
