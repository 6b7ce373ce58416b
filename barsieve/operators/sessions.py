"""Sessionisation: group quotes into sessions, splitting where inactivity exceeds a given gap."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from barsieve.functions.numbers import is_true
from barsieve.functions.periods import period_index, add_seconds
from barsieve.operators.series import Series


def build_partial_sessions(
    quotes: DataFrame, keys: Sequence[str], gap_seconds: int
) -> DataFrame:
    """Pre-aggregate quotes into time buckets of `gap_seconds`, which cannot span two sessions.

    This leaves one row per key and bucket regardless of quote volume, which a window can handle.
    """
    buckets = quotes.groupBy(*keys, period_index("ts", gap_seconds).alias("slot"))
    return buckets.agg(
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        count("*").alias("n_quotes"),
    ).drop("slot")


def merge_sessions(
    sessions: DataFrame, keys: Sequence[str], gap_seconds: int
) -> DataFrame:
    """Merge partial or existing sessions that overlap or are at most `gap_seconds` apart."""
    series = Series(tuple(keys), ("first_ts", "last_ts"))
    timeout_ts = add_seconds(F.max("last_ts").over(series.before), gap_seconds)
    is_new_session = ~is_true(col("first_ts") <= timeout_ts)
    # The default RANGE frame includes ties, so they share a session start whichever was flagged.
    session_start = F.max(when(col("opens"), col("first_ts"))).over(series.ordered)
    return (
        sessions.withColumn("opens", is_new_session)
        .withColumn("first_ts", session_start)
        .groupBy(*keys, "first_ts")
        .agg(F.max("last_ts").alias("last_ts"), F.sum("n_quotes").alias("n_quotes"))
    )
