"""Append-only indicator log, computed incrementally from a fixed-size state per stock."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, min_by, when

from barsieve.functions.numbers import finite_or_null, is_true
from barsieve.operators.series import BARS
from barsieve.operators.smoothing import (
    RULE_INDICATORS,
    Smoother,
    pack_state,
    with_smoothed_from_state,
)
from barsieve.profiles import EQUITY_START
from barsieve.sources.equity_bars import filter_by_date_range
from barsieve.sources.inputs import Locations
from barsieve.sources.outputs import Outputs
from barsieve.sources.scratch import checkpoint_reliably
from barsieve.streaming.feed import StreamingFeed, foreach_batch_pipeline

DELIVERY_KEY = ["symbol", "ts", "fetched_at"]

STATE_SCHEMA = (
    f"symbol string, last_ts timestamp, carry {Smoother(RULE_INDICATORS).type}"
)


def stream_daily_indicators(
    spark: SparkSession,
    data: Locations,
    output: str | None = None,
    landing: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Append each delivered bar with its point-in-time moving averages and RSI.

    A bar is `late` if an earlier fetch delivered the same or a later day. Late bars are logged with
    null indicators and do not affect the state. Fetches must land atomically and in order.
    """
    outputs = Outputs(spark, output)
    indicator_log = outputs.table("indicator_log")
    feed = StreamingFeed(
        "daily_indicators", "equity_bars", "fetched_at", depends_on_order=True
    )
    state = outputs.stream_state(feed.job, STATE_SCHEMA)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        price = finite_or_null(col("adj_close")).alias("price")
        deliveries = filter_by_date_range(batch, EQUITY_START).select(
            *DELIVERY_KEY, price
        )
        indicators = checkpoint_reliably(
            compute_incremental_indicators(deliveries, state.read())
        )
        enriched = deliveries.distinct().join(indicators, DELIVERY_KEY, "left")
        indicator_log.append(enriched.withColumn("late", isnull("bar_no")), batch_id)
        # Write the state last so that a retried batch starts from the same state.
        new_state = indicators.filter(isnotnull("carry")).withColumnRenamed(
            "ts", "last_ts"
        )
        state.upsert(new_state, batch_id=batch_id)

    feed.run(foreach_batch_pipeline(process_batch), data, outputs, landing, every)
    return indicator_log.read()


def compute_incremental_indicators(
    deliveries: DataFrame, state: DataFrame
) -> DataFrame:
    """Compute indicators for on-time bars. Each symbol's last row has its new state in `carry`."""
    first_deliveries = deliveries.groupBy("symbol", "ts").agg(
        F.min("fetched_at").alias("fetched_at"),
        min_by("price", "fetched_at").alias("price"),
    )
    is_out_of_order = is_true(F.min("fetched_at").over(BARS.after) < col("fetched_at"))
    on_time_bars = (
        first_deliveries.withColumn("overtaken", is_out_of_order)
        .join(state, "symbol", "left")
        .filter(~col("overtaken") & ~is_true(col("ts") <= col("last_ts")))
        .withColumn("is_last", BARS.is_last())
    )
    carry = when(col("is_last"), pack_state(RULE_INDICATORS)).alias("carry")
    return with_smoothed_from_state(on_time_bars, RULE_INDICATORS, "carry").select(
        *DELIVERY_KEY,
        "bar_no",
        *(indicator.name for indicator in RULE_INDICATORS),
        carry,
    )
