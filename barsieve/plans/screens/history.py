"""Rule evaluation on every historical bar, without look-ahead."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    array_union,
    col,
    explode,
    when,
)

from barsieve.functions import rules
from barsieve.functions.numbers import finite_or_null
from barsieve.functions.periods import utc_date
from barsieve.operators.membership import prefilter_by_keys
from barsieve.operators.revisions import (
    get_daily_versions,
    compute_run_states,
    summarise_runs,
)
from barsieve.operators.screening import (
    flag_names,
    evaluate_daily_rules,
    evaluate_history,
    evaluate_rolling_history,
    evaluate_states,
    explode_signals,
)
from barsieve.operators.series import BARS
from barsieve.operators.smoothing import DAILY_RSI, with_smoothed
from barsieve.plans.indicators.stocks import weekly_stoch_rsi
from barsieve.plans.prices import (
    read_coin_history,
    read_coin_prices,
    evaluate_all_stock_bars,
    read_replay_prices,
    read_stock_and_coin_prices,
    read_stock_deliveries,
    read_stock_universe,
)
from barsieve.profiles import COIN_HISTORY_BARS, CRYPTO, EQUITY
from barsieve.sources.inputs import Locations
from barsieve.sources.outputs import Outputs


def equity_rule_history(spark: SparkSession, data: Locations) -> DataFrame:
    """Evaluate the four daily stock rules on every bar of every stock."""
    return evaluate_all_stock_bars(spark, data).select(
        "symbol", "ts", *EQUITY.daily_rules
    )


def crypto_rule_history(spark: SparkSession, data: Locations) -> DataFrame:
    """Evaluate the four coin rules on every bar that the current coin screen reads."""
    return evaluate_daily_rules(read_coin_prices(spark, data), CRYPTO).select(
        "symbol", "ts", *CRYPTO.daily_rules
    )


def weekly_oversold_history(spark: SparkSession, data: Locations) -> DataFrame:
    """Find the weeks in which a stock's stochastic RSI was oversold, and which branch matched."""
    branch = rules.stochastic_oversold_branch(col("k"), col("d")).alias("branch")
    weeks = weekly_stoch_rsi(spark, data).select("symbol", "week_end", "k", "d", branch)
    return weeks.filter(col("branch").isNotNull())


def rsi_recovery_events(
    spark: SparkSession, data: Locations, threshold: float = 30
) -> DataFrame:
    """Find the bars on which a stock's or a coin's RSI rises back to the threshold."""
    series = BARS.within("profile")
    bars = with_smoothed(
        read_stock_and_coin_prices(spark, data), [DAILY_RSI], series=series
    ).select(
        "profile",
        "symbol",
        "ts",
        series.lag("rsi").alias("previous_rsi"),
        "rsi",
        series.is_last().alias("is_latest"),
    )
    return bars.filter(rules.rsi_recovery(col("rsi"), col("previous_rsi"), threshold))


def equity_signal_replay(
    spark: SparkSession, data: Locations, output: str | None = None
) -> DataFrame:
    """Replay the stock screen on every past bar, including mid-week bars, and store the signals."""
    signals = explode_signals(
        evaluate_history(read_replay_prices(spark, data), EQUITY), EQUITY
    )
    return Outputs(spark, output).publish("equity_signal_history", signals)


def crypto_signal_replay(
    spark: SparkSession, data: Locations, output: str | None = None
) -> DataFrame:
    """Replay the coin screen on every past day with a 1000-bar lookback, and store the signals."""
    evaluated_bars = evaluate_rolling_history(
        read_coin_history(spark, data), CRYPTO, COIN_HISTORY_BARS
    )
    return Outputs(spark, output).publish(
        "crypto_signal_history", explode_signals(evaluated_bars, CRYPTO)
    )


def alert_revision_audit(
    spark: SparkSession, data: Locations, output: str | None = None
) -> DataFrame:
    """Audit past stock alerts against late-arriving bars and corrections, and store the result.

    A listed stock has one run per fetch date. A signal on the run's latest bar is 'confirmed' if it
    fires on both the original and the current data, 'retracted' if only on the original, and
    'missed' if only on the current. `n_revised` counts the bars up to that one that were missing at
    the time or have since been repriced.
    """
    signals = array_compact(flag_names(EQUITY.signals))
    deliveries = prefilter_by_keys(
        read_stock_deliveries(spark, data), read_stock_universe(spark, data)
    )
    prices = deliveries.withColumn("price", finite_or_null(col("adj_close")))
    versions = get_daily_versions(
        prices, utc_date("fetched_at"), ["fetched_at"], deliveries.count()
    )
    evaluated_states = evaluate_states(
        compute_run_states(versions, EQUITY), EQUITY
    ).select("symbol", col("as_of").alias("changed_on"), "ts", signals.alias("held"))
    original_signals = summarise_runs(versions).join(
        evaluated_states, ["symbol", "changed_on"]
    )
    replayed_bars = evaluate_history(read_replay_prices(spark, data), EQUITY)
    current_signals = replayed_bars.select(
        "symbol", "ts", "bar_no", signals.alias("holds")
    )

    in_original, in_current = (
        array_contains(name, col("signal")) for name in ("held", "holds")
    )
    status = (
        when(in_original & in_current, "confirmed")
        .when(in_original, "retracted")
        .otherwise("missed")
    )
    all_signals = original_signals.join(current_signals, ["symbol", "ts"]).withColumn(
        "signal", explode(array_union("held", "holds"))
    )
    n_revised = (col("bar_no") - col("n_final")).alias("n_revised")
    audit = all_signals.select(
        "as_of", "symbol", "signal", "ts", status.alias("status"), n_revised
    )
    return Outputs(spark, output).publish("alert_revisions", audit)
