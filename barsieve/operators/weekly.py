"""Calendar-week resampling and the weekly stochastic RSI."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    date_add,
    datediff,
    explode,
    greatest,
    inline,
    isnotnull,
    last,
    least,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from barsieve.functions.folds import let_bind, last_element, named_struct
from barsieve.functions.periods import week_end
from barsieve.functions.picks import last_non_null
from barsieve.operators.resample import price_aggregates
from barsieve.operators.rolling import (
    position_in_range,
    rolling,
    with_stochastic,
    snap_to_zero,
)
from barsieve.operators.series import BARS, WEEKS
from barsieve.operators.smoothing import Rsi, with_smoothed

WEEKLY_RSI = Rsi(14, "weekly_rsi")
RANGE_WEEKS = 14
LINE_WEEKS = 3
# Number of weekly RSI values needed to compute one %D value.
STOCHASTIC_WEEKS = RANGE_WEEKS + 2 * (LINE_WEEKS - 1)

# Mathematically equal RSI values can differ by rounding error. Differences below this count as 0.
RSI_TOLERANCE = 1e-9


def resample_weekly(bars: DataFrame) -> DataFrame:
    """Resample to weekly bars labelled by their closing Sunday. `volume` is the daily mean."""
    weeks = _aggregate_by_week(
        bars,
        *price_aggregates(),
        last_non_null("adj_close").alias("adj_close"),
        avg("volume").alias("volume"),
        count("*").alias("n_bars"),
    )
    return weeks.withColumn("n_bars", coalesce("n_bars", lit(0)))


def get_weekly_prices(prices: DataFrame) -> DataFrame:
    """Return the last non-null price of each week."""
    return _aggregate_by_week(prices, last_non_null("price").alias("price"))


def fill_empty_weeks(weeks: DataFrame) -> DataFrame:
    """Add a row of nulls for each missing week between a symbol's first and last week."""
    days_to_next = coalesce(datediff(WEEKS.lead("week_end"), "week_end"), lit(7))
    offsets = sequence(lit(0), col("_days_to_next") - 7, lit(7))
    value_columns = [
        name for name in weeks.columns if name not in ("symbol", "week_end")
    ]
    return (
        weeks.withColumn("_days_to_next", days_to_next)
        .withColumn("_offset", explode(offsets))
        .select(
            "symbol",
            date_add("week_end", "_offset").alias("week_end"),
            *(
                when(col("_offset") == 0, col(name)).alias(name)
                for name in value_columns
            ),
        )
    )


def with_stochastic_rsi(weeks: DataFrame, keep_state: bool = False) -> DataFrame:
    """Add `weekly_rsi` and its stochastic lines `k` and `d` to weekly prices."""
    with_rsi = with_smoothed(weeks, [WEEKLY_RSI], series=WEEKS, keep_state=keep_state)
    return with_stochastic_lines(with_rsi)


def with_stochastic_lines(weeks: DataFrame) -> DataFrame:
    """Add `k` and `d` to weekly rows that already have `weekly_rsi`."""
    return with_stochastic(
        weeks,
        RANGE_WEEKS,
        LINE_WEEKS,
        LINE_WEEKS,
        WEEKLY_RSI.name,
        WEEKS,
        RSI_TOLERANCE,
    )


def last_stochastic_lines(rsis: Column) -> Column:
    """Return the latest `k` and `d` of an array of weekly RSIs, matching `with_stochastic_lines`."""

    def rolling_apply(
        values: Column, n: int, aggregate: Callable[[Column], Column]
    ) -> Column:
        def map_windows(array: Column) -> Column:
            window_ends = F.slice(array, n, size(array))
            return transform(
                window_ends, lambda _, i: let_bind(F.slice(array, i + 1, n), aggregate)
            )

        return let_bind(values, map_windows)

    def compute_raw_k(window: Column) -> Column:
        def scale_latest(ordered: Column) -> Column:
            return position_in_range(
                last_element(window), ordered[0], last_element(ordered), RSI_TOLERANCE
            )

        # Nulls sort first, so a null RSI anywhere in the window makes the range null.
        return let_bind(sort_array(window), scale_latest)

    def mean(window: Column) -> Column:
        return snap_to_zero(
            sum(window[i] for i in range(LINE_WEEKS)) / LINE_WEEKS, RSI_TOLERANCE
        )

    k_values = rolling_apply(
        rolling_apply(rsis, RANGE_WEEKS, compute_raw_k), LINE_WEEKS, mean
    )
    return let_bind(
        k_values,
        lambda k: named_struct(
            k=last_element(k), d=last_element(rolling_apply(k, LINE_WEEKS, mean))
        ),
    )


def with_week_price(days: DataFrame) -> DataFrame:
    """Add `week_price`, the last non-null price of the week to date, to daily prices."""
    last_price_ts = F.max(when(isnotnull("price"), col("ts"))).over(BARS.so_far)
    last_price = last("price", ignorenulls=True).over(BARS.so_far)
    return days.withColumn(
        "week_price", when(week_end(last_price_ts) == week_end("ts"), last_price)
    )


def with_week_to_date_indicators(days: DataFrame) -> DataFrame:
    """Add point-in-time `weekly_rsi`, `k` and `d` to daily rows that have a `week_price`.

    The weekly windows are evaluated once over complete weeks, each with its daily rows nested in a
    small array. Each day then advances the previous week's state by one step, using the
    week-to-date price.
    """
    collected_days = collect_list(struct(*days.drop("symbol").columns)).alias("days")
    weeks = _aggregate_by_week(
        days, last_non_null("price").alias("price"), collected_days
    )

    week_end_stats = {
        "_close": col("price"),
        "_least": rolling(F.min, WEEKLY_RSI.name, RANGE_WEEKS - 1, WEEKS),
        "_greatest": rolling(F.max, WEEKLY_RSI.name, RANGE_WEEKS - 1, WEEKS),
        "_raw_sum": rolling(F.sum, "raw", LINE_WEEKS - 1, WEEKS),
        "_k_sum": rolling(F.sum, "k", LINE_WEEKS - 1, WEEKS),
    }
    state_columns = [*week_end_stats, *WEEKLY_RSI.state]
    week_to_date = (
        with_stochastic_rsi(weeks, keep_state=True)
        .withColumns(week_end_stats)
        .select(
            "symbol", "days", *(WEEKS.lag(name).alias(name) for name in state_columns)
        )
        .select("symbol", inline("days"), *state_columns)
        .withColumn(
            WEEKLY_RSI.name, WEEKLY_RSI.value_after(col("week_price") - col("_close"))
        )
    )

    rsi = col(WEEKLY_RSI.name)
    raw_k = position_in_range(
        rsi, least(rsi, "_least"), greatest(rsi, "_greatest"), RSI_TOLERANCE
    )
    k = (col("_raw_sum") + when(col("_least").isNotNull(), raw_k)) / LINE_WEEKS
    d = (col("_k_sum") + col("k")) / LINE_WEEKS
    return week_to_date.withColumn("k", snap_to_zero(k, RSI_TOLERANCE)).select(
        *days.columns, rsi, "k", snap_to_zero(d, RSI_TOLERANCE).alias("d")
    )


def _aggregate_by_week(bars: DataFrame, *aggregates: Column) -> DataFrame:
    return fill_empty_weeks(
        bars.groupBy("symbol", week_end("ts").alias("week_end")).agg(*aggregates)
    )
