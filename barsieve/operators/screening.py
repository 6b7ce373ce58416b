"""The pipeline shared by all screens for computing signals from price series."""

from collections.abc import Callable, Mapping
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    inline_outer,
    isnotnull,
    lit,
    when,
)

from barsieve.functions import rules
from barsieve.functions.folds import let_bind, last_element, named_struct
from barsieve.functions.lookback import WindowLookback, BufferedLookback, Lookback
from barsieve.functions.periods import week_index_to_end_date
from barsieve.operators.incremental import advanced, last_day, recent_weekly_rsis
from barsieve.operators.restarts import with_windowed_indicators
from barsieve.operators.rolling import with_sma
from barsieve.operators.series import BARS, Series, collect_bars
from barsieve.operators.smoothing import (
    DAILY_RSI,
    FAST_EMA,
    RULE_INDICATORS,
    SLOW_EMA,
    Ema,
    with_smoothed,
)
from barsieve.operators.weekly import (
    WEEKLY_RSI,
    last_stochastic_lines,
    with_week_to_date_indicators,
    with_week_price,
)
from barsieve.profiles import WEEKLY_RULE, Profile
from barsieve.sources.parsing import with_columns_no_pushdown

DAY_COLUMNS = (
    "ts",
    "price",
    "bar_no",
    *(indicator.name for indicator in RULE_INDICATORS),
)

PANEL_PERIODS = (50, 100, 150, 200)
AVERAGE_COLUMNS = tuple(f"{kind}_{n}" for kind in ("sma", "ema") for n in PANEL_PERIODS)


def build_indicator_panel(prices: DataFrame) -> DataFrame:
    """Return every bar with its four SMAs, four EMAs and RSI."""
    indicators = [*map(Ema, PANEL_PERIODS), DAILY_RSI]
    panel = with_sma(with_smoothed(prices, indicators), PANEL_PERIODS)
    return panel.select("symbol", "ts", "price", *AVERAGE_COLUMNS, "rsi")


def rule_flags(
    profile: Profile, lookback: Lookback, past_slow_ema: str | None = None
) -> dict[str, Column]:
    """Build one boolean column per daily rule in the profile, for bars with `RULE_INDICATORS`."""
    price, rsi = col("price"), col(DAILY_RSI.name)
    fast_ema = col(FAST_EMA.name)
    slow_ema = col(SLOW_EMA.name)

    def has_ema_support(support_rule: Callable[..., Column]) -> Column:
        support_holds = support_rule(
            "price", SLOW_EMA.name, lookback, profile.support_bars
        )
        return rules.is_within_band(price, slow_ema, profile.band) & support_holds

    def has_crossed_above_ema() -> Column:
        n_bars = profile.cross_lookback
        return rules.crossed_above(
            "price", SLOW_EMA.name, lookback, n_bars, past_slow_ema
        )

    def has_rsi_recovered() -> Column:
        previous_rsi = lookback.back(lambda bar: bar(DAILY_RSI.name), 1)
        return rules.rsi_recovery(rsi, previous_rsi, profile.rsi_threshold)

    rule_builders = {
        "rsi_oversold": lambda: rules.rsi_oversold(rsi, profile.rsi_threshold),
        "rsi_recovery": has_rsi_recovered,
        "ema_200_cross": has_crossed_above_ema,
        "near_ema_50": lambda: rules.is_within_band(price, fast_ema, profile.band),
        "near_ema_200": lambda: rules.is_within_band(price, slow_ema, profile.band),
        "ema_200_support": lambda: has_ema_support(rules.anchored_support),
        "ema_200_trailing_support": lambda: has_ema_support(rules.trailing_support),
    }
    has_min_bars = col("bar_no") >= profile.min_bars
    return {rule: has_min_bars & rule_builders[rule]() for rule in profile.daily_rules}


def with_weekly_flag(rows: DataFrame, profile: Profile) -> DataFrame:
    """Add the weekly rule flag to daily bars that have their week's `k` and `d` lines."""
    is_oversold = rules.stochastic_oversold(col("k"), col("d"))
    return rows.withColumn(
        WEEKLY_RULE, is_oversold & (col("bar_no") >= profile.min_bars)
    )


def join_timeframes(states: DataFrame, profile: Profile) -> DataFrame:
    """Add the latest daily values from `state`, plus weekly values if the profile uses them."""
    day = last_day(col("state"))
    daily = states.withColumns({name: day[name] for name in DAY_COLUMNS})
    return (
        daily.select("*", inline_outer(_weekly_values_from_state()))
        if profile.reads_weeks
        else daily
    )


def evaluate_daily_rules(
    prices: DataFrame, profile: Profile, series: Series = BARS
) -> DataFrame:
    """Return every bar with its indicators and daily rule flags."""
    indicators = with_smoothed(prices, RULE_INDICATORS, series=series)
    return indicators.withColumns(rule_flags(profile, WindowLookback(series.ordered)))


def evaluate_states(states: DataFrame, profile: Profile) -> DataFrame:
    """Replace each row's `state` with its last bar and the profile's indicators and rule flags."""
    evaluated = (
        join_timeframes(states, profile)
        .withColumns(_rule_flags_from_state(profile))
        .drop("state")
    )
    return with_weekly_flag(evaluated, profile) if profile.reads_weeks else evaluated


def evaluate_collected(histories: DataFrame, profile: Profile) -> DataFrame:
    """Like `evaluate_latest`, for series already collected into a non-empty `bars` array each."""
    final_states = with_columns_no_pushdown(histories, _final_state_columns(profile))
    return evaluate_states(
        final_states.select(*histories.drop("bars").columns, "_bar.*", "state"), profile
    )


def evaluate_latest(
    prices: DataFrame, profile: Profile, series: Series = BARS
) -> DataFrame:
    """Return the latest bar of each series with all of the profile's indicators and rule flags.

    Runs as a single aggregation by series key, with no shuffle if `prices` is partitioned that way.
    """
    return evaluate_collected(collect_bars(prices, series), profile)


def evaluate_history(prices: DataFrame, profile: Profile) -> DataFrame:
    """Evaluate every bar as `evaluate_latest` would have when it was its symbol's latest."""
    if not profile.reads_weeks:
        return evaluate_daily_rules(prices, profile)
    daily = with_week_price(evaluate_daily_rules(prices, profile))
    return with_weekly_flag(with_week_to_date_indicators(daily), profile)


def evaluate_rolling_history(prices: DataFrame, profile: Profile, n: int) -> DataFrame:
    """Evaluate the daily rules for every bar using only its trailing window of `n` bars."""
    # The crossover's lagged EMA must start at the evaluated bar's window, not the lagged bar's.
    indicators = with_windowed_indicators(
        prices, RULE_INDICATORS, n, _past=(SLOW_EMA, n - profile.cross_lookback)
    )
    return indicators.withColumns(
        rule_flags(profile, WindowLookback(BARS.ordered), "_past")
    ).drop("_past")


def flag_names(flags: Mapping[str, str]) -> Column:
    """Build an array holding each flag's name if its column is true, and null otherwise."""
    return array(*(when(col(flag_col), name) for name, flag_col in flags.items()))


def explode_flags(
    evaluated: DataFrame, flags: Mapping[str, str], label_col: str, *columns: str
) -> DataFrame:
    """Return one row per true flag, with its key in `flags` stored in `label_col`.

    Unlike `unpivot`, this preserves partitioning, so downstream per-symbol work needs no shuffle.
    """
    exploded = evaluated.select(explode(flag_names(flags)).alias(label_col), *columns)
    return exploded.filter(isnotnull(label_col))


def explode_signals(
    evaluated: DataFrame, profile: Profile, *extra_cols: str
) -> DataFrame:
    """Return one row per signal triggered on a bar of a listed symbol."""
    return explode_flags(
        evaluated, profile.signals, "signal", "symbol", "pos", "ts", *extra_cols
    )


def screen(listed_prices: DataFrame, profile: Profile) -> DataFrame:
    """Return the signals on each symbol's latest bar, given `symbol`, `pos`, `ts` and `price`."""
    return explode_signals(evaluate_latest(listed_prices, profile), profile)


def find_unscreenable_symbols(
    universe: DataFrame, bar_counts: DataFrame, profile: Profile, *keys: str
) -> DataFrame:
    """Return listed symbols with too few bars to evaluate, given `n_bars` per symbol and `keys`."""
    symbol_counts = universe.join(bar_counts, [*keys, "symbol"], "left").fillna(
        {"n_bars": 0}
    )
    reason = when(col("n_bars") == 0, "no_data").otherwise("short_history")
    return symbol_counts.filter(col("n_bars") < profile.min_bars).select(
        lit(profile.name).alias("profile"),
        *keys,
        "symbol",
        "n_bars",
        reason.alias("reason"),
    )


# Cached: these expressions take hundreds of JVM calls to build, and every micro-batch needs them.
@cache
def _final_state_columns(profile: Profile) -> dict[str, Column]:
    return {
        "state": advanced(None, col("bars"), profile),
        "_bar": last_element(col("bars")),
    }


@cache
def _rule_flags_from_state(profile: Profile) -> dict[str, Column]:
    return rule_flags(profile, BufferedLookback(col("state.days.kept")))


@cache
def _weekly_values_from_state() -> Column:
    def build_weekly_values(rsis: Column) -> Column:
        fields = {
            "week_end": week_index_to_end_date(col("state.weeks.week_no")),
            WEEKLY_RSI.name: last_element(rsis),
        }
        return let_bind(
            last_stochastic_lines(rsis),
            lambda lines: array(named_struct(**fields, k=lines.k, d=lines.d)),
        )

    return let_bind(recent_weekly_rsis(col("state")), build_weekly_values)
