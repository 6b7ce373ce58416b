"""Resampling of quotes into bars and of bars into longer periods. All periods are epoch-aligned."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    explode,
    first,
    floor,
    greatest,
    inline_outer,
    lag,
    lit,
    max_by,
    min_by,
    sequence,
    struct,
    timestamp_seconds,
    unix_seconds,
    when,
)

from barsieve.functions.periods import TIMEFRAME_SECONDS, period_start
from barsieve.functions.picks import first_non_null, last_non_null
from barsieve.operators.joins import lookup_join
from barsieve.operators.series import Series, get_latest_n_rows


def timeframe_seconds(timeframe: Column) -> Column:
    """Return the length of a named timeframe in seconds, or null for an unknown name."""
    return coalesce(
        *(when(timeframe == name, n) for name, n in TIMEFRAME_SECONDS.items())
    )


def price_aggregates() -> list[Column]:
    """Return the OHLC aggregates for a group of bars, each ignoring nulls independently."""
    return [
        first_non_null("open").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        last_non_null("close").alias("close"),
    ]


def aggregate_bars(
    bars: DataFrame, keys: Sequence[str], seconds: Column | int
) -> DataFrame:
    """Aggregate bars into buckets of the given length, with the start time as `bucket_ts`."""
    return bars.groupBy(*keys, period_start("ts", seconds).alias("bucket_ts")).agg(
        *price_aggregates(), F.sum("volume").alias("volume"), count("*").alias("n_bars")
    )


def to_mergeable_bars(quotes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Convert each quote to a mergeable bar, which tracks its first and last quote."""
    tick = struct("ts", "seq", "price")
    return quotes.select(
        *keys,
        col("ts").alias("bar_ts"),
        tick.alias("first_quote"),
        tick.alias("last_quote"),
        col("price").alias("high"),
        col("price").alias("low"),
        lit(1).cast("long").alias("n_quotes"),
    )


def merge_quote_bars(bars: DataFrame, keys: Sequence[str], seconds: int) -> DataFrame:
    """Combine mergeable bars into periods of the given length. The output is also mergeable."""
    # This is a sort-based aggregate. Grouping by time first short-circuits most comparisons.
    return bars.groupBy(period_start("bar_ts", seconds).alias("bar_ts"), *keys).agg(
        F.min("first_quote").alias("first_quote"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max("last_quote").alias("last_quote"),
        F.sum("n_quotes").alias("n_quotes"),
    )


def finalise_quote_bars(bars: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Convert mergeable bars to plain OHLC bars."""
    return bars.select(
        *keys,
        "bar_ts",
        col("first_quote.price").alias("open"),
        "high",
        "low",
        col("last_quote.price").alias("close"),
        "n_quotes",
    )


def roll_up_quote_bars(bars: DataFrame, keys: Sequence[str], seconds: int) -> DataFrame:
    """Roll up plain OHLC bars into longer periods. Unique timestamps allow a hash aggregate."""
    return bars.groupBy(*keys, period_start("bar_ts", seconds).alias("bar_ts")).agg(
        min_by("open", "bar_ts").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        max_by("close", "bar_ts").alias("close"),
        F.sum("n_quotes").alias("n_quotes"),
    )


def forward_fill_latest_bars(
    bars: DataFrame, series: Series, seconds: Column, n: int
) -> DataFrame:
    """Return the last `n` periods of each series, forward-filling gaps with the previous bar.

    Only the retained periods are generated, regardless of the length of a gap.
    """
    start = unix_seconds("ts")
    next_start = lag(start).over(series.newest_first)
    cutoff = first(start).over(series.newest_first) - seconds * (n - 1)
    spans = get_latest_n_rows(bars, n, series).withColumns(
        {"_from": greatest(start, cutoff), "_to": coalesce(next_start - seconds, start)}
    )
    return (
        spans.filter(col("_from") <= col("_to"))
        .withColumn("_start", explode(sequence("_from", "_to", seconds.cast("long"))))
        .withColumn("ts", timestamp_seconds("_start"))
        .select(*bars.columns)
    )


def downsample_for_chart(
    quotes: DataFrame, keys: Sequence[str], width: int
) -> DataFrame:
    """Downsample each series to the quotes needed to draw a line chart `width` pixels wide.

    Uses M4 aggregation (Jugel et al., 2014), which preserves spikes by keeping the first, last,
    lowest and highest quote in each pixel column. Each series has its own time axis.
    """
    seconds = unix_seconds("ts")
    bounds = quotes.groupBy(*keys).agg(
        F.min(seconds).alias("first"), F.max(seconds).alias("last")
    )
    pixel = floor((seconds - col("first")) * width / (col("last") - col("first") + 1))
    tick = struct("ts", "seq", "price")
    by_price = struct("price", tick.alias("tick"))
    extrema = array(
        F.min(tick), F.max(tick), F.min(by_price).tick, F.max(by_price).tick
    )
    with_bounds = lookup_join(quotes, bounds, keys)
    per_pixel = with_bounds.groupBy(pixel, *keys).agg(
        array_distinct(extrema).alias("corners")
    )
    return per_pixel.select(*keys, inline_outer("corners"))
