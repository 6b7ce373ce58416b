"""Market-wide stock analytics: daily summaries, rankings and signal distribution."""

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    avg,
    col,
    count,
    count_if,
    date_format,
    desc,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    row_number,
    size,
    struct,
    try_divide,
)

from barsieve.functions.numbers import price_ratio
from barsieve.functions.periods import utc_month, week_end
from barsieve.functions.picks import approx_quantiles
from barsieve.operators.events import explode_rule_hits
from barsieve.operators.ranking import with_rank_counts
from barsieve.operators.rolling import with_price_change
from barsieve.operators.screening import flag_names, evaluate_history, evaluate_latest
from barsieve.operators.series import CALENDAR, WEEKS
from barsieve.operators.smoothing import DAILY_RSI, SLOW_EMA, with_smoothed
from barsieve.operators.weekly import get_weekly_prices
from barsieve.plans.prices import (
    evaluate_all_stock_bars,
    read_listed_stock_prices,
    read_replay_prices,
    read_stock_deliveries,
    read_stock_prices,
)
from barsieve.profiles import EQUITY
from barsieve.sources.inputs import Locations, read_input
from barsieve.sources.outputs import Outputs
from barsieve.sources.universe import watchlist_sectors

RSI_QUANTILES = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}

# 2 ** 14 HyperLogLog buckets give a standard error of about 0.8%.
SKETCH_BITS = 14


def market_breadth(spark: SparkSession, data: Locations) -> DataFrame:
    """Compute daily advancing, declining and oversold counts and the share at or above the slow EMA."""
    bars = with_smoothed(
        with_price_change(read_stock_prices(spark, data)), [SLOW_EMA, DAILY_RSI]
    )
    daily_stats = bars.groupBy("ts").agg(
        count("price").alias("n_priced"),
        count_if(col("change") > 0).alias("n_up"),
        count_if(col("change") < 0).alias("n_down"),
        count_if(col("rsi") <= EQUITY.rsi_threshold).alias("n_oversold"),
        avg((col("price") >= col("ema_200")).cast("int")).alias("above_share"),
    )
    net_advances = F.sum(col("n_up") - col("n_down")).over(CALENDAR.so_far)
    return daily_stats.withColumn("advance_decline", net_advances)


def rsi_daily_quantiles(spark: SparkSession, data: Locations) -> DataFrame:
    """Compute approximate daily RSI quantiles across all stocks, as a baseline for single values."""
    bars = with_smoothed(read_stock_prices(spark, data), [DAILY_RSI]).filter(
        col("rsi").isNotNull()
    )
    quantiles = approx_quantiles("rsi", RSI_QUANTILES, rank_error=0.002)
    return bars.groupBy("ts").agg(count("*").alias("n_symbols"), *quantiles)


def daily_top_candidates(
    spark: SparkSession, data: Locations, top: int = 10
) -> DataFrame:
    """Rank each day's top candidates by most signals, then lowest RSI, then watchlist position."""
    signal_names = array_compact(flag_names(EQUITY.signals))
    rank_window = Window.partitionBy("ts").orderBy(
        desc("n_signals"), F.round("rsi", 6).asc_nulls_last(), "pos"
    )
    # Spark applies the `place` limit in each task before the shuffle, so no task collects a full day.
    return (
        evaluate_history(read_replay_prices(spark, data), EQUITY)
        .withColumns(
            {"n_signals": size(signal_names), "signals": array_join(signal_names, " ")}
        )
        .withColumn("place", row_number().over(rank_window))
        .filter((col("place") <= top) & (col("n_signals") > 0))
        .select("ts", "place", "symbol", "n_signals", "signals", "rsi")
    )


def relative_strength_ranks(
    spark: SparkSession, data: Locations, weeks: int = 26
) -> DataFrame:
    """Rank all stocks each week by the ratio of their close to the close `weeks` weeks earlier."""
    closes = get_weekly_prices(read_stock_prices(spark, data).repartition("symbol"))
    strength = price_ratio(col("price"), WEEKS.lag("price", weeks)).alias("strength")
    strengths = closes.select("symbol", "week_end", strength).filter(
        isnotnull("strength")
    )
    sizing_rows = read_stock_deliveries(spark, data).select(
        week_end("ts").alias("week_end")
    )
    ranked = with_rank_counts(
        strengths, ["week_end"], "strength", "symbol", sized_by=sizing_rows
    )
    return ranked.select(
        *strengths.columns,
        (col("n_above") + 1).alias("place"),
        (col("n_below") / col("n_rows")).alias("weaker_share"),
    )


def sector_signal_summary(spark: SparkSession, data: Locations) -> DataFrame:
    """Compare each sector's share of stocks with a current signal to that of the whole watchlist."""
    watchlist_lines, sector_names = (
        read_input(spark, data, name) for name in ("watchlist_lines", "sector_names")
    )
    latest = evaluate_latest(read_listed_stock_prices(spark, data), EQUITY)
    hit_counts = [
        struct(lit(signal).alias("signal"), count_if(rule).alias("n_hits"))
        for signal, rule in EQUITY.signals.items()
    ]
    signal_window = Window.partitionBy("signal")
    return (
        watchlist_sectors(watchlist_lines, sector_names)
        .join(latest, "symbol", "left")
        .groupBy("sector")
        .agg(count("*").alias("n_listed"), array(*hit_counts).alias("counts"))
        .select("sector", "n_listed", inline("counts"))
        .select("sector", "signal", "n_listed", "n_hits")
        .withColumns(
            {
                "hit_share": col("n_hits") / col("n_listed"),
                "overall_share": F.sum("n_hits").over(signal_window)
                / F.sum("n_listed").over(signal_window),
            }
        )
    )


def signal_cooccurrence(spark: SparkSession, data: Locations) -> DataFrame:
    """Count how often each pair of daily rules hits the same bar. A `lift` of 1 means independence."""
    pair_counts = [
        struct(
            lit(rule_a).alias("rule_a"),
            lit(rule_b).alias("rule_b"),
            count_if(rule_a).alias("n_a"),
            count_if(rule_b).alias("n_b"),
            count_if(col(rule_a) & col(rule_b)).alias("n_both"),
        )
        for rule_a, rule_b in combinations(sorted(EQUITY.daily_rules), 2)
    ]
    totals = evaluate_all_stock_bars(spark, data).agg(
        count("*").alias("n_bars"), array(*pair_counts).alias("pairs")
    )
    expected_count = try_divide("n_a", "n_bars") * col("n_b")
    by_pair = totals.select("n_bars", inline("pairs"))
    return by_pair.withColumn("lift", try_divide("n_both", expected_count)).drop(
        "n_bars"
    )


def signalled_symbols_estimate(
    spark: SparkSession, data: Locations, output: str | None = None
) -> DataFrame:
    """Estimate the number of distinct stocks each rule flagged per month, per year and overall.

    Stores one HyperLogLog sketch per rule and month; longer periods only merge the stored sketches.
    """
    monthly_sketches = (
        explode_rule_hits(evaluate_all_stock_bars(spark, data), EQUITY.daily_rules)
        .groupBy("rule_name", utc_month("ts").alias("month"))
        .agg(
            count("*").alias("n_hits"),
            hll_sketch_agg("symbol", SKETCH_BITS).alias("symbols"),
        )
    )
    stored_sketches = Outputs(spark, output).publish(
        "monthly_rule_sketches", monthly_sketches
    )
    periods = [
        date_format("month", "yyyy-MM"),
        date_format("month", "yyyy"),
        lit("all"),
    ]
    return (
        stored_sketches.withColumn("period", explode(array(*periods)))
        .groupBy("rule_name", "period")
        .agg(
            F.sum("n_hits").alias("n_hits"),
            hll_sketch_estimate(hll_union_agg("symbols")).alias("n_symbols"),
        )
    )
