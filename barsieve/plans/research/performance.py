"""Signal performance analysis: forward returns, rule parameter sweeps and backtests."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    isnull,
    lit,
    max_by,
    struct,
    try_divide,
    when,
)

from barsieve.functions import rules
from barsieve.functions.periods import utc_month
from barsieve.operators.events import OUTCOME_BARS, forward_return
from barsieve.operators.portfolio import (
    compute_daily_accounts,
    simulate_holdings,
    summarise_positions,
    get_tradable_bars,
)
from barsieve.operators.ranking import summarise_with_median
from barsieve.operators.screening import PANEL_PERIODS, explode_flags, evaluate_history
from barsieve.operators.series import BARS, Series
from barsieve.operators.smoothing import DAILY_RSI, Ema, Rsi, with_smoothed
from barsieve.operators.tasks import repartition_by_row_count
from barsieve.plans.prices import (
    read_replay_prices,
    read_stock_and_coin_prices,
    read_stock_deliveries,
    read_stock_prices,
)
from barsieve.profiles import CRYPTO, EQUITY
from barsieve.sources.inputs import Locations
from barsieve.sources.outputs import Outputs
from barsieve.sources.scratch import checkpoint_reliably

HORIZONS = (5, 20, 60)

RSI_PERIODS = (7, 14, 21, 28)
RSI_THRESHOLDS = (20, 25, 30, 35)
BAND_PERCENTS = (1, 2, 3, 5)

CANDIDATE_THRESHOLDS = (20, 25, 30, 35, 40)
MIN_KNOWN_HITS = 5


def signal_forward_returns(spark: SparkSession, data: Locations) -> DataFrame:
    """Summarise 5-, 20- and 60-bar forward returns per signal, with 'ALL' bars as a baseline."""
    returns = {f"return_{n}": forward_return(n) for n in HORIZONS}
    evaluated = evaluate_history(
        read_replay_prices(spark, data).withColumns(returns), EQUITY
    )
    bars = checkpoint_reliably(
        evaluated.select(*EQUITY.signals.values(), *returns)
    ).withColumn("any", lit(True))
    signal_returns = explode_flags(
        bars, {**EQUITY.signals, "ALL": "any"}, "signal", *returns
    ).select("signal", _stack_columns("horizon", "ret", dict(zip(HORIZONS, returns))))
    summary = summarise_with_median(
        signal_returns,
        ["signal", "horizon"],
        "ret",
        avg("ret").alias("mean_return"),
        avg((col("ret") > 0).cast("int")).alias("win_rate"),
    ).withColumnsRenamed({"n": "n_measured", "median": "median_return"})
    return summary.select(
        "signal", "horizon", "n_measured", "mean_return", "median_return", "win_rate"
    )


def rsi_parameter_sweep(spark: SparkSession, data: Locations) -> DataFrame:
    """Compute the hit count and mean 20-bar forward return for each RSI period and threshold."""
    indicators = [Rsi(period, f"rsi_{period}") for period in RSI_PERIODS]
    prices = read_stock_prices(spark, data).withColumn(
        "ret", forward_return(OUTCOME_BARS)
    )
    by_period = _stack_columns(
        "period", "rsi", {rsi.period: rsi.name for rsi in indicators}
    )
    hits = (
        with_smoothed(prices, indicators)
        .select("symbol", "ret", by_period)
        .withColumn("threshold", _explode_literals(RSI_THRESHOLDS))
        .filter(rules.rsi_oversold(col("rsi"), col("threshold")))
    )
    param_grid = {"period": RSI_PERIODS, "threshold": RSI_THRESHOLDS}
    return _aggregate_sweep_results(
        hits, param_grid, count_distinct("symbol").alias("n_symbols")
    )


def ema_band_sweep(spark: SparkSession, data: Locations) -> DataFrame:
    """Evaluate each combination of EMA span and band width, separately for stocks and coins."""
    series = BARS.within("profile")
    indicators = [Ema(span) for span in PANEL_PERIODS]
    prices = read_stock_and_coin_prices(spark, data)
    by_span = _stack_columns("span", "ema", {ema.span: ema.name for ema in indicators})
    band = ((100 - col("band_pct")) / 100, (100 + col("band_pct")) / 100)
    hits = (
        prices.withColumn("ret", forward_return(OUTCOME_BARS, series))
        .transform(with_smoothed, indicators, series=series)
        .filter(col("bar_no") >= EQUITY.min_bars)
        .select("profile", "symbol", "price", "ret", by_span)
        .withColumn("band_pct", _explode_literals(BAND_PERCENTS))
        .filter(rules.is_within_band(col("price"), col("ema"), band))
    )
    profiles = (EQUITY.name, CRYPTO.name)
    return _aggregate_sweep_results(
        hits, {"profile": profiles, "span": PANEL_PERIODS, "band_pct": BAND_PERCENTS}
    )


def walk_forward_rsi_threshold(spark: SparkSession, data: Locations) -> DataFrame:
    """Select each stock's RSI threshold monthly by its past win rate and score it out of sample.

    A hit is a win if the price is higher 20 bars later. To avoid look-ahead bias, it counts towards
    the past win rate only after the month containing that later bar.
    """
    is_win = BARS.lead("price", OUTCOME_BARS) > col("price")
    settled_columns = {
        f"settled_{name}": BARS.lag(name, OUTCOME_BARS) for name in ("rsi", "won")
    }
    outcomes = read_stock_prices(spark, data).withColumn("won", is_win)
    bars = with_smoothed(outcomes, [DAILY_RSI]).withColumns(settled_columns)

    threshold = col("threshold")
    current_win = when(col("rsi") <= threshold, col("won"))
    settled_win = when(col("settled_rsi") <= threshold, col("settled_won"))
    monthly_stats = (
        bars.withColumn("month_start", utc_month("ts"))
        .withColumn("threshold", _explode_literals(CANDIDATE_THRESHOLDS))
        .groupBy("symbol", "month_start", "threshold")
        .agg(
            count(current_win).alias("n_hits"),
            count_if(current_win).alias("n_wins"),
            count(settled_win).alias("settled_hits"),
            count_if(settled_win).alias("settled_wins"),
        )
    )

    prior_months = Series(("symbol", "threshold"), ("month_start",)).before
    known_hits = F.sum("settled_hits").over(prior_months)
    known_wins = F.sum("settled_wins").over(prior_months)
    win_rate = when(known_hits >= MIN_KNOWN_HITS, try_divide(known_wins, known_hits))
    is_fallback = isnull("past_win_rate") & (threshold == EQUITY.rsi_threshold)
    ranking_key = struct("past_win_rate", is_fallback, -threshold)
    best_candidate = max_by(
        struct("threshold", "past_win_rate", "n_hits", "n_wins"), ranking_key
    )
    return (
        monthly_stats.withColumn("past_win_rate", win_rate)
        .groupBy("symbol", "month_start")
        .agg(best_candidate.alias("choice"))
        .select("symbol", "month_start", "choice.*")
    )


def _explode_literals(values: Sequence) -> Column:
    return explode(lit(list(values)))


def _stack_columns(label_col: str, value_col: str, columns: dict[int, str]) -> Column:
    """Unpivot `columns` into rows of `label_col` and `value_col`, preserving the partitioning."""
    structs = (
        struct(lit(label).alias(label_col), col(name).alias(value_col))
        for label, name in columns.items()
    )
    return inline(array(*structs))


def _aggregate_sweep_results(
    hits: DataFrame, param_grid: dict[str, Sequence], *extra_aggs: Column
) -> DataFrame:
    """Aggregate hits per parameter combination. Placeholder rows retain combinations with no hits."""
    placeholders = hits.sparkSession.range(1).drop("id")
    for name, values in param_grid.items():
        placeholders = placeholders.withColumn(name, _explode_literals(values))
    return (
        hits.unionByName(placeholders, allowMissingColumns=True)
        .groupBy(*param_grid)
        .agg(
            count("symbol").alias("n_hits"),
            *extra_aggs,
            count("ret").alias("n_measured"),
            avg("ret").alias("mean_return"),
        )
    )


def signal_portfolio_backtest(
    spark: SparkSession,
    data: Locations,
    output: str | None = None,
    holding_bars: int = OUTCOME_BARS,
) -> DataFrame:
    """Backtest each stock signal and return its daily positions, profit and drawdown.

    A hit opens a position worth one currency unit at the next bar, unless the stock is already held,
    and closes it `holding_bars` bars later. Only bars with a positive price count. All positions,
    open or closed, are written to the `backtest_positions` table.
    """
    if holding_bars < 1:
        raise ValueError("holding_bars must be positive")
    evaluated = evaluate_history(read_replay_prices(spark, data), EQUITY)
    bars = checkpoint_reliably(
        get_tradable_bars(
            evaluated.select("symbol", "ts", "price", *EQUITY.signals.values())
        )
    )
    bars = repartition_by_row_count(bars, bars.count(), "symbol")
    hits = explode_flags(bars, EQUITY.signals, "signal", "symbol", "trade_no")
    holdings = checkpoint_reliably(
        simulate_holdings(hits, bars.drop(*EQUITY.signals.values()), holding_bars)
    )
    Outputs(spark, output).table("backtest_positions").replace(
        summarise_positions(holdings)
    )
    trading_days = read_stock_deliveries(spark, data).select("ts").distinct()
    return compute_daily_accounts(
        holdings, trading_days.withColumn("signal", explode(lit(list(EQUITY.signals))))
    )
