"""Detect event patterns in the daily rule hits over each stock's history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from barsieve.functions.periods import DAY
from barsieve.operators import events
from barsieve.operators.screening import build_indicator_panel
from barsieve.plans.prices import evaluate_all_stock_bars, read_stock_prices
from barsieve.profiles import EQUITY
from barsieve.sources.inputs import Locations

# A support test ends when the ratio of price to the 200-bar EMA crosses one of these thresholds.
BOUNCE_THRESHOLD = 1.05
BREAKDOWN_THRESHOLD = 0.98


def signal_episodes(spark: SparkSession, data: Locations) -> DataFrame:
    """Merge a rule's hits on consecutive bars into episodes with a start, an end and a length."""
    return events.find_episodes(
        evaluate_all_stock_bars(spark, data), EQUITY.daily_rules
    )


def alert_cooldown(
    spark: SparkSession, data: Locations, wait_days: int = 7
) -> DataFrame:
    """Return the hits that would trigger an alert given a `wait_days` cooldown per stock and rule."""
    hits = events.explode_rule_hits(
        evaluate_all_stock_bars(spark, data), EQUITY.daily_rules
    )
    return events.apply_cooldown(hits, wait_days * DAY)


def moving_average_crossovers(spark: SparkSession, data: Locations) -> DataFrame:
    """Find the bars on which the 50-bar SMA or EMA crosses its 200-bar counterpart."""
    pairs = {kind: (f"{kind}_50", f"{kind}_200") for kind in ("sma", "ema")}
    return events.find_crossovers(
        build_indicator_panel(read_stock_prices(spark, data)), pairs
    )


def oversold_then_cross(
    spark: SparkSession, data: Locations, within_days: int = 30
) -> DataFrame:
    """Find reversals: crosses above the 200-bar EMA at most `within_days` after an oversold bar."""
    crosses = events.find_events_preceded_by(
        evaluate_all_stock_bars(spark, data),
        events.is_rising_edge("ema_200_cross"),
        "rsi_oversold",
        within_days * DAY,
    )
    return crosses.select(
        "symbol",
        col("ts").alias("cross_ts"),
        col("n_causes").alias("n_oversold"),
        col("first_cause_ts").alias("first_oversold_ts"),
        col("last_cause_ts").alias("last_oversold_ts"),
    )


def support_outcomes(spark: SparkSession, data: Locations) -> DataFrame:
    """Find the first bounce off or breakdown below the 200-bar EMA after each new support signal."""
    price, ema = col("price"), col("ema_200")
    bounced = when(price > ema * BOUNCE_THRESHOLD, "bounced")
    outcome = bounced.when(price < ema * BREAKDOWN_THRESHOLD, "broke")
    bars = evaluate_all_stock_bars(spark, data)
    return events.find_first_outcomes(
        bars, events.is_rising_edge("ema_200_support"), outcome
    )
