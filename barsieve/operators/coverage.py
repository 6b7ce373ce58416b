"""Gap detection and freshness checks for each symbol's bars."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    isnotnull,
    isnull,
    lit,
    when,
)

from barsieve.functions.periods import utc_date
from barsieve.operators.series import BARS, CALENDAR


def find_session_gaps(bars: DataFrame) -> DataFrame:
    """Find runs of consecutive missing sessions between each symbol's first and last bar.

    No exchange calendar is needed: a day is a session if at least half of the symbols active at
    the time have a bar on it. Gaps are derived from consecutive bars, so no rows are generated for
    missing days.
    """
    lagged_bars = bars.select(
        "symbol",
        "ts",
        BARS.lag("ts").alias("previous_ts"),
        BARS.is_last().alias("is_last"),
    )
    calendar = _build_session_calendar(lagged_bars)
    gap_starts = calendar.select(
        col("ts").alias("previous_ts"),
        "sessions_so_far",
        col("next").alias("first_missing"),
    )
    gap_ends = calendar.select(
        "ts", "sessions_before", col("previous").alias("last_missing")
    )
    # A non-session bar splits a gap in two. Merge the parts by their equal covered-session count.
    n_covered_sessions = col("sessions_before") - F.sum("n_sessions").over(BARS.so_far)
    return (
        lagged_bars.join(gap_starts, "previous_ts")
        .filter(col("first_missing") < col("ts"))
        .join(gap_ends, "ts")
        .withColumn("n_sessions", col("sessions_before") - col("sessions_so_far"))
        .withColumn("attended", n_covered_sessions)
        .groupBy("symbol", "attended")
        .agg(
            F.min("first_missing").alias("first_missing"),
            F.max("last_missing").alias("last_missing"),
            F.sum("n_sessions").alias("n_sessions"),
        )
        .drop("attended")
    )


def compute_freshness(
    universe: DataFrame, prices: DataFrame, reference_df: DataFrame, stale_days: int
) -> DataFrame:
    """Return each listed or traded symbol's price staleness as of the last `reference_df` date."""
    as_of_date = reference_df.select(utc_date(F.max("ts"))).scalar()
    last_priced_ts = F.max(when(isnotnull("price"), col("ts"))).alias("last_priced_ts")
    status = (
        when(isnull("pos"), "unlisted")
        .when(isnull("last_priced_ts"), "no_price")
        .when(col("days_behind") > stale_days, "stale")
        .otherwise("current")
    )
    return (
        universe.select("symbol", "pos")
        .join(prices.groupBy("symbol").agg(last_priced_ts), "symbol", "full")
        .withColumn("days_behind", datediff(as_of_date, utc_date("last_priced_ts")))
        .withColumn("status", status)
    )


def _build_session_calendar(lagged_bars: DataFrame) -> DataFrame:
    """Return each day that has a bar, with its adjacent sessions and cumulative session counts."""
    daily_counts = lagged_bars.groupBy("ts").agg(
        count("*").alias("n_bars"),
        count_if(isnull("previous_ts")).alias("n_starting"),
        count_if("is_last").alias("n_ending"),
    )
    n_started = F.sum("n_starting").over(CALENDAR.so_far)
    n_ended = coalesce(F.sum("n_ending").over(CALENDAR.before), lit(0))
    session_ts = when(col("n_bars") * 2 >= n_started - n_ended, col("ts"))
    return daily_counts.withColumn("session", session_ts).select(
        "ts",
        count("session").over(CALENDAR.so_far).alias("sessions_so_far"),
        count("session").over(CALENDAR.before).alias("sessions_before"),
        F.max("session").over(CALENDAR.before).alias("previous"),
        F.min("session").over(CALENDAR.after).alias("next"),
    )
