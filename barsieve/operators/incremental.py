"""Fixed-size screening state for a series, updated incrementally as new bars arrive.

The state holds the smoothing accumulators as of the last bar and the last completed week, plus the
recent days and weeks in the rules' lookback window. A batch screen folds the full history into one
state; a stream persists the state and processes each bar in constant time.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_prepend,
    array_union,
    coalesce,
    element_at,
    get,
    greatest,
    lit,
    sequence,
    size,
    struct,
    when,
)

from barsieve.functions.folds import (
    let_bind,
    take_last,
    last_element,
    typed_null,
    named_struct,
)
from barsieve.functions.periods import week_no
from barsieve.operators.smoothing import RULE_INDICATORS, Smoother
from barsieve.operators.weekly import STOCHASTIC_WEEKS, WEEKLY_RSI
from barsieve.profiles import Profile

DAILY = Smoother(RULE_INDICATORS)
WEEKLY = Smoother((WEEKLY_RSI,))

_DAY_FIELDS = "ts timestamp, price double, bar_no bigint, ema_50 double, ema_200 double, rsi double"
_DAILY_STATE_TYPE = f"struct<carry {DAILY.type}, kept array<struct<{_DAY_FIELDS}>>>"
_FINISHED_WEEKS_TYPE = f"struct<carry {WEEKLY.type}, rsis array<double>>"
_WEEKLY_STATE_TYPE = (
    f"struct<week_no bigint, price double, finished {_FINISHED_WEEKS_TYPE}>"
)
STATE_TYPE = f"struct<days {_DAILY_STATE_TYPE}, weeks {_WEEKLY_STATE_TYPE}>"


def advanced(state: Column | None, bars: Column, profile: Profile) -> Column:
    """Apply one or more sorted bars of `ts` and `price` to the state, initialising it if null."""
    state = typed_null(STATE_TYPE) if state is None else state
    weeks = (
        _advance_weekly_state(state.weeks, bars)
        if profile.reads_weeks
        else typed_null(_WEEKLY_STATE_TYPE)
    )
    return named_struct(
        days=_advance_daily_state(state.days, bars, profile.bars_read), weeks=weeks
    )


def last_day(state: Column) -> Column:
    """Return the last bar's `ts`, `price`, `bar_no` and daily indicators."""
    return last_element(state.days.kept)


def recent_weekly_rsis(state: Column) -> Column:
    """Return the weekly RSIs in the stochastic lookback window, including the incomplete week."""
    return _append_week(state.weeks.finished, state.weeks.price).rsis


def _advance_daily_state(daily_state: Column, bars: Column, lookback: int) -> Column:
    """Update the accumulators with every bar, retaining only the first and the last `lookback`."""
    n_bars = size(bars)
    start_pos = greatest(n_bars - (lookback - 1), lit(1))

    def advance_to(acc: Column, pos: Column) -> Column:
        def append_day(carry: Column) -> Column:
            bar = element_at(bars, pos)
            day = named_struct(ts=bar.ts, price=bar.price, **DAILY.values(carry))
            return named_struct(carry=carry, kept=array_append(acc.kept, day))

        catch_up_prices = when(
            (pos > 2) & (pos == start_pos), F.slice(bars.price, 2, pos - 1)
        )
        prices = catch_up_prices.otherwise(array(element_at(bars, pos).price))
        return let_bind(DAILY.fold(prices, acc.carry), append_day)

    def trim_history(acc: Column) -> Column:
        tail = F.slice(
            acc.kept, greatest(size(acc.kept) - (lookback - 1), lit(2)), lookback
        )
        return named_struct(carry=acc.carry, kept=array_prepend(tail, get(acc.kept, 0)))

    positions = array_union(array(lit(1)), sequence(start_pos, n_bars))
    initial_state = named_struct(carry=DAILY.start(), kept=array()).cast(
        _DAILY_STATE_TYPE
    )
    return aggregate(
        positions, coalesce(daily_state, initial_state), advance_to, trim_history
    )


def _advance_weekly_state(weekly_state: Column, bars: Column) -> Column:
    """Update the weekly state. A bar in a later week closes the open week and any empty weeks.

    A bar is skipped if the next one is in the same week and has a price, as it has no effect.
    """
    start_week = week_no(last_element(bars).ts) - STOCHASTIC_WEEKS

    def affects_state(bar: Column, index: Column) -> Column:
        next_bar = get(bars, index + 1)
        return next_bar.price.isNull() | (week_no(next_bar.ts) != week_no(bar.ts))

    def step(acc: Column, bar: Column) -> Column:
        def close_week(finished: Column, week: Column) -> Column:
            close = when(week == acc.week_no, acc.price)
            return _append_week(finished, close, is_read=week >= start_week)

        week = week_no(bar.ts)
        closed_weeks = aggregate(
            sequence(acc.week_no, week - 1), acc.finished, close_week
        )
        close = coalesce(bar.price, acc.price)
        same_week = named_struct(
            week_no=acc.week_no, price=close, finished=acc.finished
        )
        new_week = named_struct(
            week_no=week, price=bar.price, finished=coalesce(closed_weeks, acc.finished)
        )
        return when(week == acc.week_no, same_week).otherwise(new_week)

    finished = named_struct(carry=WEEKLY.start(), rsis=array())
    initial_state = struct(lit(None), lit(None), finished).cast(_WEEKLY_STATE_TYPE)
    return aggregate(
        F.filter(bars, affects_state), coalesce(weekly_state, initial_state), step
    )


def _append_week(
    finished: Column, close: Column, is_read: Column | bool = True
) -> Column:
    """Update the accumulators with a weekly close, recording its RSI only if `is_read`."""

    def append_rsi(carry: Column) -> Column:
        previous_rsis = take_last(finished.rsis, STOCHASTIC_WEEKS - 1)
        rsis = when(lit(is_read), array_append(previous_rsis, WEEKLY_RSI.value(carry)))
        return named_struct(carry=carry, rsis=rsis.otherwise(finished.rsis))

    return let_bind(WEEKLY.step(finished.carry, close), append_rsi)
