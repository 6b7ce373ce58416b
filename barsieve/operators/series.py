"""Ordered series in a long-format table, and their window specifications.

A window or a fold processes a whole series in one task. That suits bars, which are limited to a few
hundred per symbol per year once redeliveries are deduplicated. Unbounded series, such as the quotes
of a pair or intraday bars, go through `barsieve.operators.segments`.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    row_number,
    sort_array,
    struct,
)


@dataclass(frozen=True)
class Series:
    """A series definition: partition `keys` and a sort `order` that must be unique per series."""

    keys: tuple[str, ...]
    order: tuple[str, ...]

    def within(self, *columns: str) -> "Series":
        """Return a `Series` further partitioned by `columns`."""
        return Series((*self.keys, *columns), self.order)

    @property
    def whole(self) -> WindowSpec:
        return Window.partitionBy(*self.keys)

    @property
    def ordered(self) -> WindowSpec:
        return self.whole.orderBy(*self.order)

    @property
    def newest_first(self) -> WindowSpec:
        return self.whole.orderBy(*map(desc, self.order))

    @property
    def so_far(self) -> WindowSpec:
        """Window over all rows up to and including the current row."""
        return self.ordered.rowsBetween(Window.unboundedPreceding, 0)

    @property
    def before(self) -> WindowSpec:
        return self.ordered.rowsBetween(Window.unboundedPreceding, -1)

    @property
    def after(self) -> WindowSpec:
        """Window over all following rows.

        Sorted newest first, as a growing frame takes linear time and a shrinking one quadratic.
        """
        return self.newest_first.rowsBetween(Window.unboundedPreceding, -1)

    def trailing(self, n: int) -> WindowSpec:
        """Return a window over the last `n` rows, including the current row."""
        return self.ordered.rowsBetween(1 - n, 0)

    def row_no(self) -> Column:
        return row_number().over(self.ordered).cast("long")

    def lag(self, value: Column | str, n: int = 1) -> Column:
        return F.lag(value, n).over(self.ordered)

    def lead(self, value: Column | str, n: int = 1) -> Column:
        return F.lead(value, n).over(self.ordered)

    def is_last(self, n: int = 1) -> Column:
        """Return whether the current row is among the last `n` rows of its series."""
        return self.lead(self.order[0], n).isNull()


BARS = Series(("symbol",), ("ts",))
WEEKS = Series(("symbol",), ("week_end",))

# Unpartitioned: for tables already aggregated to one row per trading day, which fit in one task.
CALENDAR = Series((), ("ts",))


def to_price_series(bars: DataFrame, column: str = "adj_close") -> DataFrame:
    """Select `column` as the `price` on which indicators are computed."""
    return bars.select("symbol", "ts", col(column).alias("price"))


def collect_bars(rows: DataFrame, series: Series = BARS) -> DataFrame:
    """Collect each series into one row, with its non-key columns in the sorted array `bars`."""
    value_cols = (
        name for name in rows.columns if name not in series.keys + series.order
    )
    bars = sort_array(collect_list(struct(*series.order, *value_cols)))
    return rows.groupBy(*series.keys).agg(bars.alias("bars"))


def get_last_rows(rows: DataFrame, series: Series = BARS) -> DataFrame:
    """Return the last row of each series, however old. Reuses the sort of upstream windows."""
    return (
        rows.withColumn("_is_last", series.is_last())
        .filter("_is_last")
        .drop("_is_last")
    )


def get_latest_n_rows(rows: DataFrame, n: int, series: Series = BARS) -> DataFrame:
    """Return the latest `n` rows per series. For `n` <= 1000, Spark limits before the shuffle."""
    ranked = rows.withColumn("_recency", row_number().over(series.newest_first))
    return ranked.filter(col("_recency") <= n).drop("_recency")
