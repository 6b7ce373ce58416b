"""Operators on skewed tick data, where a single series may make up a large part of the table."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    get,
    lit,
    max_by,
    nullif,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from barsieve.functions.numbers import gain, loss
from barsieve.operators.decay import Decay, with_carried_sums, with_decayed_sums
from barsieve.operators.rolling import with_sma
from barsieve.operators.segments import (
    across_segments,
    dispatch_by_length,
    per_segment,
    apply_with_overlap,
    with_lookback,
    with_preceding_aggregate,
)
from barsieve.operators.series import Series
from barsieve.operators.smoothing import (
    N_CHANGES,
    Ema,
    Indicator,
    rsi_from_gains_and_losses,
)
from barsieve.sources.scratch import checkpoint_reliably

PAIR_TICKS = Series(("symbol", "quote"), ("ts", "seq"))

# The price change since the previous tick, and the index of the last non-zero change.
CHANGE = "_change"
MOVED_AT = "_moved_at"


def with_tick_indicators(
    ticks: DataFrame,
    sma_periods: Sequence[int],
    indicators: Sequence[Indicator],
    series: Series = PAIR_TICKS,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Add moving averages and smoothed indicators to series of any length. Prices must be non-null.

    Each segment first computes its local sums. The segments' final sums form a short series whose
    decayed sum is the state carried into each next segment, so indicators do not reset at segment
    boundaries.
    """
    decays = [_indicator_decay(indicator) for indicator in indicators]
    state_columns = [
        N_CHANGES,
        MOVED_AT,
        *(name for decay in decays for name in decay.columns),
    ]
    values = {indicator.name: _indicator_value(indicator) for indicator in indicators}
    price = col("price")

    def with_change_and_sma(rows: DataFrame, partition: Series) -> DataFrame:
        changes = rows.withColumn(CHANGE, price - partition.lag(price))
        return with_sma(changes, sma_periods, series=partition)

    def forward_fill_moved_at(rows: DataFrame, partition: Series) -> DataFrame:
        return rows.withColumn(MOVED_AT, F.max(MOVED_AT).over(partition.so_far))

    def with_local_sums(rows: DataFrame, partition: Series) -> DataFrame:
        terms = rows.withColumns(_decay_terms(indicators))
        return with_decayed_sums(
            forward_fill_moved_at(terms, partition),
            partition,
            decays,
            last_term_age=MOVED_AT,
        )

    def smooth_short(rows: DataFrame, series: Series) -> DataFrame:
        numbered = with_change_and_sma(
            rows.withColumn("row_no", series.row_no()), series
        )
        return (
            with_local_sums(numbered, series)
            .withColumns(values)
            .drop("row_no", CHANGE, *state_columns)
        )

    def smooth_long(segments: DataFrame, series: Series) -> DataFrame:
        in_segment = per_segment(series)
        cross_segment = across_segments(series)
        windowed = apply_with_overlap(
            segments, series, max(sma_periods), with_change_and_sma
        )
        sums = checkpoint_reliably(with_local_sums(windowed, in_segment))
        end_states = sums.groupBy(*in_segment.keys).agg(
            *(max_by(c, "row_no").alias(c) for c in state_columns)
        )
        carry = with_decayed_sums(
            forward_fill_moved_at(end_states, cross_segment), cross_segment, decays
        ).select(
            *series.keys,
            (col("segment") + 1).alias("segment"),
            struct(*state_columns).alias("_carry"),
        )
        totals = with_carried_sums(
            sums.join(carry, list(in_segment.keys), "left"), decays, "_carry"
        )
        return totals.withColumns(values)

    return dispatch_by_length(ticks, series, smooth_short, smooth_long, sized_by)


def find_price_spikes(
    ticks: DataFrame,
    n: int = 11,
    factor: float = 2.0,
    series: Series = PAIR_TICKS,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Return ticks whose price deviates from `usual_price` by more than a ratio of `factor`.

    `usual_price` is the median price of the preceding `n` ticks.
    """
    price = col("price")
    baseline = col("usual_price")

    def detect_spikes(rows: DataFrame, partition: Series) -> DataFrame:
        recent_prices = collect_list(price).over(partition.ordered.rowsBetween(-n, -1))
        median = get("_recent", (n - 1) // 2) / 2 + get("_recent", n // 2) / 2
        return (
            rows.withColumn("_recent", sort_array(recent_prices))
            .withColumn("usual_price", when(size("_recent") == n, median))
            .filter((price > baseline * factor) | (price < baseline / factor))
            .drop("_recent")
        )

    return with_lookback(ticks, series, n, detect_spikes, sized_by)


def asof_join(
    ticks: DataFrame,
    updates: DataFrame,
    keys: Sequence[str],
    name: str,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Join each tick to the latest row of `updates` with the same keys at or before its `ts`.

    The match is added as the struct column `name`. Ties on `ts` are broken by the remaining update
    columns, left to right. Both sides are unioned into one timeline to avoid a pairwise range join.
    """
    payload = [column for column in updates.columns if column not in (*keys, "ts")]
    events = updates.select(*keys, "ts", struct("ts", *payload).alias("_update"))
    timeline = ticks.unionByName(events, allowMissingColumns=True)
    is_tick = col("_update").isNull()
    # The hash only spreads out a burst of updates with the same `ts`; their order does not matter.
    timeline = timeline.withColumns(
        {"_is_tick": is_tick, "_turn": coalesce("seq", xxhash64("_update"))}
    )
    series = Series(tuple(keys), ("ts", "_is_tick", "_turn"))
    matched = with_preceding_aggregate(
        timeline, series, name, F.max, "_update", sized_by
    )
    return matched.filter("_is_tick").select(*ticks.columns, name)


def _indicator_decay(indicator: Indicator) -> Decay:
    """Return the decay specification for an indicator.

    An EMA accumulates its gap to the price. An RSI's sums decay only at the next price move.
    """
    if isinstance(indicator, Ema):
        return Decay(
            N_CHANGES, -math.log1p(-indicator.weight), (f"_{indicator.name}_gap",)
        )
    return Decay(MOVED_AT, -math.log1p(-1 / indicator.period), indicator.state[:2])


def _decay_terms(indicators: Sequence[Indicator]) -> dict[str, Column]:
    """Return the age and term columns for the decayed sums.

    They depend only on a tick's row number and change, so segments can be processed independently.
    """
    move = nullif(CHANGE, lit(0.0))
    n_changes = col("row_no") - 1
    columns = {N_CHANGES: n_changes, MOVED_AT: when(move.isNotNull(), n_changes)}
    for indicator in indicators:
        is_ema = isinstance(indicator, Ema)
        terms = [move * (1 - indicator.weight)] if is_ema else [gain(move), loss(move)]
        columns |= zip(_indicator_decay(indicator).columns, terms)
    return columns


def _indicator_value(indicator: Indicator) -> Column:
    sums = map(col, _indicator_decay(indicator).columns)
    if isinstance(indicator, Ema):
        return col("price") - coalesce(*sums, lit(0.0))
    return when(col(N_CHANGES) >= indicator.period, rsi_from_gains_and_losses(*sums))
