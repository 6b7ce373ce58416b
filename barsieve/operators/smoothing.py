"""Exponentially smoothed indicators over bars: EMA, RSI and the adjusted exponential mean.

The screening rules depend on the EMA and RSI, so both are computed from their exact recurrences,
as a JVM-side fold over each series' sorted bars. This keeps the rows partitioned by series.
Intermediate columns are prefixed with an underscore.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    arrays_zip,
    call_function,
    coalesce,
    col,
    count,
    expr,
    inline_outer,
    least,
    lit,
    nanvl,
    struct,
    transform,
    try_divide,
    when,
)

from barsieve.functions.folds import let_bind, scan
from barsieve.functions.numbers import clamp, gain, loss
from barsieve.operators.decay import Decay, with_decayed_sums
from barsieve.operators.relay import DEFAULT_BLOCK_ROWS, build_seeded_blocks
from barsieve.operators.segments import dispatch_by_length
from barsieve.operators.series import BARS, Series, collect_bars

# State fields shared by all indicators, besides `bar_no`: the last bar's price and change, the
# number of the last bar with a non-null price, and the count of non-null bar-to-bar changes.
LAST_PRICE = "_last_price"
LAST_CHANGE = "_last_change"
PRICED_AT = "_priced_at"
N_CHANGES = "_n_changes"
COUNTER_COLUMNS = ("bar_no", PRICED_AT, N_CHANGES)


@dataclass(frozen=True)
class Ema:
    """Exponential moving average, seeded with the first price and with no warm-up period.

    A null price carries the previous average forward. Its weight still decays over the gap and is
    renormalised with the next price. An average that equals the price is left exactly unchanged.
    """

    span: int

    def __post_init__(self) -> None:
        if self.span <= 1:
            raise ValueError("an EMA needs a span above 1")

    @property
    def name(self) -> str:
        return f"ema_{self.span}"

    @property
    def weight(self) -> float:
        """The smoothing factor (alpha), i.e. the weight of the latest price."""
        return 2 / (self.span + 1)

    @property
    def state(self) -> tuple[str, ...]:
        return (self.name,)

    def formulas(self) -> dict[str, str]:
        """Return each state field's SQL update, given the previous `state` and the new `price`."""
        average = f"state.{self.name}"
        weight = f"{self.weight!r}D"
        decays = (
            f"(1 - {weight})",
            f"pow(1 - {weight}, state.bar_no + 1 - state.{PRICED_AT})",
        )
        no_gap, after_gap = (
            f"({decay} * {average} + price * {weight}) / ({decay} + {weight})"
            for decay in decays
        )
        updated = f"if(state.{LAST_PRICE} IS NULL, {after_gap}, {no_gap})"
        return {
            self.name: f"if({average} <> price, {updated}, coalesce({average}, price))"
        }

    def value(self, state: Column) -> Column:
        return state[self.name]

    def price_for_ratio(self, ratio: float) -> Column:
        """Return the next price at which the updated average would be `ratio` times that price."""
        return col(self.name) * ((1 - self.weight) / (ratio - self.weight))


@dataclass(frozen=True)
class Rsi:
    """Relative strength index: smoothed gains as a percentage of gains plus losses.

    Only changes between consecutive bars with non-null prices count, and `period` of them are
    required. The index is computed from the sums while the price changes, and held once it stops.
    A flat run of any length therefore leaves it exactly unchanged, even as both sums decay to zero.
    """

    period: int = 14
    name: str = "rsi"

    def __post_init__(self) -> None:
        if self.period <= 1:
            raise ValueError("an RSI needs a period above 1")

    @property
    def kept(self) -> float:
        """The decay factor applied to both sums on each change."""
        return (self.period - 1) / self.period

    @property
    def state(self) -> tuple[str, ...]:
        """The state columns read by `value_after` and `move_to`."""
        return (
            *(f"_{self.name}_{suffix}" for suffix in ("gains", "losses", "held")),
            N_CHANGES,
        )

    def formulas(self) -> dict[str, str]:
        """Return each state field's SQL update, given the previous `state` and the new `price`."""
        gains, losses, held, _ = self.state
        prev_price, up, down = (f"state.{name}" for name in (LAST_PRICE, gains, losses))
        gain_sql = f"if(price < {prev_price}, 0, price - {prev_price})"
        loss_sql = f"if(price > {prev_price}, 0, {prev_price} - price)"
        rsi = f"if({down} > 0, least({up} * 100 / ({up} + {down}), 100), if({up} > 0, 100, NULL))"
        return {
            gains: f"coalesce({up} * {self.kept!r}D + {gain_sql}, {up}, 0)",
            losses: f"coalesce({down} * {self.kept!r}D + {loss_sql}, {down}, 0)",
            held: f"if(price <> {prev_price}, NULL, coalesce(state.{held}, {rsi}))",
        }

    def value(self, state: Column) -> Column:
        gains, losses, held, n_changes = (state[name] for name in self.state)
        is_defined = (n_changes >= self.period) & state[LAST_CHANGE].isNotNull()
        return when(
            is_defined, coalesce(held, rsi_from_gains_and_losses(gains, losses))
        )

    def value_after(self, change: Column) -> Column:
        """Return the projected RSI after one more bar with the given price change."""
        gains, losses, held, n_changes = map(col, self.state)
        current = coalesce(held, rsi_from_gains_and_losses(gains, losses))
        updated = rsi_from_gains_and_losses(
            gains * self.kept + gain(change), losses * self.kept + loss(change)
        )
        return when(
            n_changes + 1 >= self.period, when(change == 0, current).otherwise(updated)
        )

    def move_to(self, level: float) -> Column:
        """Return the price change on the next bar that would put the RSI exactly at `level`."""
        gains, losses = (col(name) * self.kept for name in self.state[:2])
        rs = level / (100 - level)
        rsi = col(self.name)
        return when(rsi < level, losses * rs - gains).when(
            rsi >= level, losses - gains / rs
        )


Indicator = Ema | Rsi

FAST_EMA = Ema(50)
SLOW_EMA = Ema(200)
DAILY_RSI = Rsi(14)
RULE_INDICATORS = (FAST_EMA, SLOW_EMA, DAILY_RSI)


@dataclass(frozen=True)
class Smoother:
    """Combines several indicators into a single recurrence over a shared state struct."""

    indicators: Sequence[Indicator]

    @property
    def fields(self) -> list[str]:
        indicator_fields = (
            name for indicator in self.indicators for name in indicator.state
        )
        return list(
            dict.fromkeys(
                [*COUNTER_COLUMNS, LAST_PRICE, LAST_CHANGE, *indicator_fields]
            )
        )

    @property
    def type(self) -> str:
        field_ddl = (
            f"{name} {'long' if name in COUNTER_COLUMNS else 'double'}"
            for name in self.fields
        )
        return f"struct<{', '.join(field_ddl)}>"

    def start(self, n_preceding: Column | int = 0) -> Column:
        """Return the initial state, as if after `n_preceding` bars with null prices."""
        defaults = ", ".join(
            "0" if name == N_CHANGES else "NULL" for name in self.fields
        )
        empty_state = expr(f"CAST(struct({defaults}) AS {self.type})")
        return empty_state.withField("bar_no", lit(n_preceding).cast("long"))

    def fold(self, prices: Column, seed: Column) -> Column:
        """Fold an array of prices into `seed` and return the final state."""
        formulas = {
            "bar_no": "state.bar_no + 1",
            PRICED_AT: f"if(price IS NULL, state.{PRICED_AT}, state.bar_no + 1)",
            N_CHANGES: f"state.{N_CHANGES} + if(price - state.{LAST_PRICE} IS NULL, 0L, 1L)",
            LAST_PRICE: "price",
            LAST_CHANGE: f"price - state.{LAST_PRICE}",
        }
        for indicator in self.indicators:
            formulas |= indicator.formulas()
        updates = ", ".join(
            f"{formula} AS {name}" for name, formula in formulas.items()
        )
        return call_function(
            "aggregate", prices, seed, expr(f"(state, price) -> ({updates})")
        )

    def step(self, state: Column, price: Column) -> Column:
        return self.fold(F.array(price), state)

    def values(self, state: Column, keep_state: bool = False) -> dict[str, Column]:
        """Return `bar_no` and each indicator's value for the bar that produced `state`."""
        indicator_columns = {
            indicator.name: indicator.value(state) for indicator in self.indicators
        }
        state_columns = (
            {name: state[name] for name in self.fields} if keep_state else {}
        )
        return {"bar_no": state.bar_no, **indicator_columns, **state_columns}

    def forgetful(self, state: Column) -> Column:
        """Return an equivalent state with the change count capped at the longest warm-up period."""
        warm_up = max(
            (rsi.period for rsi in self.indicators if isinstance(rsi, Rsi)), default=0
        )
        return state.withField(N_CHANGES, least(state[N_CHANGES], lit(warm_up)))


def rsi_from_gains_and_losses(gains: Column, losses: Column) -> Column:
    """Return gains as a percentage of gains plus losses, or null if both are zero."""
    rsi = clamp(try_divide(gains * 100, gains + losses), 0.0, 100.0)
    return when((losses == 0) & (gains > 0), 100.0).otherwise(rsi)


def with_smoothed(
    rows: DataFrame,
    indicators: Sequence[Indicator],
    column: str = "price",
    series: Series = BARS,
    keep_state: bool = False,
    carried: str | None = None,
) -> DataFrame:
    """Add `bar_no` and one column per indicator. Indicators requested together share one pass.

    Each task holds one full series in memory at a time, which suits daily and weekly bars; use
    `with_smoothed_any_length` for longer series. `keep_state` retains the state columns needed by
    the indicators' what-if methods. See `with_smoothed_from_state` for `carried`.
    """
    smoother = Smoother(indicators)
    bars = col("bars")
    seed = coalesce(bars[0][carried], smoother.start()) if carried else smoother.start()
    histories = collect_bars(rows, series).withColumn("seed", seed)
    return _smooth_and_explode(
        histories, rows.columns, smoother, column, series, keep_state
    )


def with_smoothed_any_length(
    rows: DataFrame,
    indicators: Sequence[Indicator],
    column: str = "price",
    series: Series = BARS,
    sized_by: DataFrame | None = None,
    block_rows: int = DEFAULT_BLOCK_ROWS,
) -> DataFrame:
    """Like `with_smoothed`, with bit-identical results, for series of any length.

    Rows are counted first, using `sized_by` if given. Long series are processed block by block.
    """

    def smooth_short(short_rows: DataFrame, series: Series) -> DataFrame:
        return with_smoothed(short_rows, indicators, column, series)

    def smooth_long(long_rows: DataFrame, series: Series) -> DataFrame:
        numbered = long_rows.select(*rows.columns, "row_no")
        return with_smoothed_blockwise(numbered, indicators, column, series, block_rows)

    return dispatch_by_length(rows, series, smooth_short, smooth_long, sized_by)


def with_smoothed_blockwise(
    numbered: DataFrame,
    indicators: Sequence[Indicator],
    column: str = "price",
    series: Series = BARS,
    block_rows: int = DEFAULT_BLOCK_ROWS,
    wanted: str | None = None,
) -> DataFrame:
    """Like `with_smoothed`, but each task holds one block at a time. Requires a 1-based `row_no`.

    `wanted` names a boolean column that selects the output rows. A block with no selected rows
    only propagates its state.
    """
    smoother = Smoother(indicators)

    def fold_block(seed: Column, bars: Column) -> Column:
        return let_bind(
            smoother.fold(extract_prices(bars, column), seed), smoother.forgetful
        )

    blocks = build_seeded_blocks(
        numbered, series, smoother.start, fold_block, block_rows
    )
    if wanted:
        blocks = blocks.filter(array_contains(col("bars")[wanted], True))
    rows = _smooth_and_explode(
        blocks, numbered.drop("row_no").columns, smoother, column, series
    )
    return (rows.filter(wanted) if wanted else rows).withColumn("row_no", col("bar_no"))


def with_ema(
    rows: DataFrame, span: int, column: str = "price", series: Series = BARS
) -> DataFrame:
    return with_smoothed_any_length(rows, [Ema(span)], column, series)


def with_rsi(
    rows: DataFrame, period: int = 14, column: str = "price", series: Series = BARS
) -> DataFrame:
    return with_smoothed_any_length(rows, [Rsi(period)], column, series)


def with_smoothed_from_state(
    rows: DataFrame,
    indicators: Sequence[Indicator],
    carried: str,
    column: str = "price",
    series: Series = BARS,
) -> DataFrame:
    """Like `with_smoothed`, but resume each series from saved state instead of its earlier rows.

    `carried` names a column with the `pack_state` of the last processed row, or null for a new
    series. The result retains its state columns, so it can be resumed again.
    """
    return with_smoothed(
        rows, indicators, column, series, keep_state=True, carried=carried
    )


def pack_state(indicators: Sequence[Indicator]) -> Column:
    """Pack a row's retained state columns into a single struct."""
    return struct(*Smoother(indicators).fields)


def extract_prices(bars: Column, column: str) -> Column:
    """Extract one field from an array of bars as doubles, replacing NaN with null."""
    return transform(bars, lambda bar: nanvl(bar[column].cast("double"), lit(None)))


def explode_bars(
    histories: DataFrame,
    columns: Sequence[str],
    series: Series,
    states: Mapping[str, Column],
    values: Mapping[str, Column],
) -> DataFrame:
    """Explode to one row per bar, with its `columns` and `values` derived from its `states`."""
    arrays = (array.alias(name) for name, array in states.items())
    # Use inline_outer so the optimiser does not infer a filter that would re-evaluate the folds.
    zipped = inline_outer(arrays_zip("bars", *arrays)).alias("_bar", *states)
    passthrough = (
        col(name) if name in series.keys else col("_bar")[name].alias(name)
        for name in columns
        if name not in values
    )
    derived = (value.alias(name) for name, value in values.items())
    return histories.select(*series.keys, zipped).select(*passthrough, *derived)


def with_adjusted_mean(
    rows: DataFrame,
    name: str,
    centre_of_mass: float,
    min_periods: int,
    column: str = "price",
    series: Series = BARS,
) -> DataFrame:
    """Add the exponentially weighted mean, normalised by the sum of the weights used.

    A price's weight decays by `com / (com + 1)` per bar, including bars with a null price.
    """
    price = col(column)
    has_price = price.isNotNull()
    decay = Decay(PRICED_AT, math.log1p(1 / centre_of_mass), ("_prices", "_weights"))
    temp_columns = {
        PRICED_AT: F.max(when(has_price, col("bar_no"))).over(series.so_far),
        "_n_prices": count(price).over(series.so_far),
        "_least": F.min(price).over(series.so_far),
        "_greatest": F.max(price).over(series.so_far),
        "_prices": price,
        "_weights": when(has_price, 1.0),
    }
    terms = rows.withColumn("bar_no", series.row_no()).withColumns(temp_columns)
    # Clamping only corrects rounding error, so that the mean of a constant price is exact.
    mean = clamp(try_divide("_prices", "_weights"), col("_least"), col("_greatest"))
    return (
        with_decayed_sums(terms, series, [decay])
        .withColumn(name, when(col("_n_prices") >= min_periods, mean))
        .drop(*temp_columns)
    )


def _smooth_and_explode(
    histories: DataFrame,
    columns: Sequence[str],
    smoother: Smoother,
    column: str,
    series: Series,
    keep_state: bool = False,
) -> DataFrame:
    """Smooth each `bars` array starting from its `seed`, then explode to one row per bar."""
    prices = extract_prices(col("bars"), column)
    states = let_bind(prices, lambda values: scan(values, col("seed"), smoother.step))
    values = smoother.values(col("_state"), keep_state)
    return explode_bars(histories, columns, series, {"_state": states}, values)
