"""Indicators and screens for tables in which a symbol has too many bars for a single task.

This never happens with daily bars, but does with intraday bars of heavily traded symbols. Rows are
counted first, using `sized_by` if given. Short histories use a single aggregation, and long ones
are processed in blocks. Both paths produce bit-identical results.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, max_by, sort_array, struct

from barsieve.functions.folds import named_struct
from barsieve.functions.periods import week_no
from barsieve.functions.picks import last_non_null
from barsieve.operators.incremental import advanced
from barsieve.operators.relay import DEFAULT_BLOCK_ROWS
from barsieve.operators.rolling import with_sma
from barsieve.operators.screening import (
    AVERAGE_COLUMNS,
    DAY_COLUMNS,
    PANEL_PERIODS,
    evaluate_latest,
    evaluate_states,
)
from barsieve.operators.segments import (
    SeriesFunction,
    dispatch_by_length,
    apply_with_overlap,
)
from barsieve.operators.series import BARS, Series, collect_bars
from barsieve.operators.smoothing import (
    RULE_INDICATORS,
    Ema,
    Indicator,
    with_smoothed_blockwise,
    with_smoothed,
)
from barsieve.profiles import Profile
from barsieve.sources.parsing import with_columns_no_pushdown


def with_smoothed_windows(
    prices: DataFrame,
    indicators: Sequence[Indicator],
    lookback: int,
    window_fn: SeriesFunction,
    sized_by: DataFrame | None = None,
    block_rows: int = DEFAULT_BLOCK_ROWS,
) -> DataFrame:
    """Add indicators, then apply windows over a symbol's first bar and `lookback` prior bars."""

    def process_short(df: DataFrame, series: Series) -> DataFrame:
        return window_fn(with_smoothed(df, indicators, series=series), series)

    def process_long(df: DataFrame, series: Series) -> DataFrame:
        smoothed = with_smoothed_blockwise(
            df, indicators, series=series, block_rows=block_rows
        )
        return apply_with_overlap(smoothed, series, lookback, window_fn, and_first=True)

    return dispatch_by_length(prices, BARS, process_short, process_long, sized_by)


def compute_moving_averages(
    prices: DataFrame,
    sized_by: DataFrame | None = None,
    block_rows: int = DEFAULT_BLOCK_ROWS,
) -> DataFrame:
    """Compute four simple and four exponential moving averages for every bar."""

    def add_smas(df: DataFrame, series: Series) -> DataFrame:
        return with_sma(df, PANEL_PERIODS, series=series)

    emas = [*map(Ema, PANEL_PERIODS)]
    lookback = max(PANEL_PERIODS) - 1
    averages = with_smoothed_windows(
        prices, emas, lookback, add_smas, sized_by, block_rows
    )
    return averages.select("symbol", "ts", "price", *AVERAGE_COLUMNS)


def evaluate_latest_blockwise(
    prices: DataFrame,
    profile: Profile,
    sized_by: DataFrame | None = None,
    block_rows: int = DEFAULT_BLOCK_ROWS,
) -> DataFrame:
    """Compute the same result as `evaluate_latest` for histories of any length.

    For long histories, only the bars the rules need and one close per week are collected.
    """

    def process_short(df: DataFrame, series: Series) -> DataFrame:
        return evaluate_latest(df, profile, series)

    def process_long(df: DataFrame, series: Series) -> DataFrame:
        retained = _collect_retained_bars(
            df, series, prices.columns, profile.bars_read, block_rows
        )
        state = {"days": struct("kept")}
        if profile.reads_weeks:
            retained = retained.join(
                _collect_weekly_closes(df, series), list(series.keys)
            )
            state["weeks"] = advanced(None, col("bars"), profile).weeks
        return evaluate_states(
            with_columns_no_pushdown(retained, {"state": named_struct(**state)}),
            profile,
        )

    return dispatch_by_length(prices, BARS, process_short, process_long, sized_by)


def _collect_retained_bars(
    numbered: DataFrame, series: Series, columns: Sequence[str], n: int, block_rows: int
) -> DataFrame:
    """Return the `columns` of each series' last bar, with its first and last `n` bars as `kept`."""
    is_retained = (col("row_no") == 1) | (col("row_no") > col("series_rows") - n)
    flagged = numbered.select(*columns, "row_no", is_retained.alias("_is_read"))
    smoothed = with_smoothed_blockwise(
        flagged, RULE_INDICATORS, "price", series, block_rows, wanted="_is_read"
    )
    latest = (
        max_by(name, "bar_no").alias(name)
        for name in columns
        if name not in series.keys
    )
    retained_bars = sort_array(collect_list(struct(*DAY_COLUMNS)))
    return smoothed.groupBy(*series.keys).agg(*latest, retained_bars.alias("kept"))


def _collect_weekly_closes(prices: DataFrame, series: Series) -> DataFrame:
    """Return one row per series, with one closing bar per week in `bars`."""
    by_week = prices.groupBy(*series.keys, week_no("ts").alias("week_no"))
    closes = by_week.agg(F.max("ts").alias("ts"), last_non_null("price").alias("price"))
    return collect_bars(closes.drop("week_no"), series)
