"""Validate stock alerts against price data quality before publishing them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    inline,
    isnotnull,
    isnull,
    lit,
    size,
    when,
)

from barsieve.functions.folds import named_struct
from barsieve.operators.anomalies import with_price_faults
from barsieve.operators.coverage import compute_freshness
from barsieve.operators.screening import evaluate_collected, explode_signals
from barsieve.operators.series import collect_bars
from barsieve.plans.prices import read_listed_stock_prices, read_stock_universe
from barsieve.plans.screens.alerts import get_last_fetch_date, publish_digest
from barsieve.profiles import EQUITY
from barsieve.sources.inputs import Locations, read_input
from barsieve.sources.outputs import Outputs
from barsieve.sources.scratch import spill

PASSING_VERDICTS = ("uncovered", "confirmed")


def equity_alert_vetting(
    spark: SparkSession, data: Locations, output: str | None = None, stale_days: int = 7
) -> DataFrame:
    """Screen the watchlist with and without invalid prices and publish a digest of valid hits.

    Bars with a missing or non-positive price, or a price spike, are written to `price_quarantine`.
    A hit is 'stale' if the stock's last price lags the latest bar of any stock by more than
    `stale_days`, 'bad_data' if it occurs only in the raw data, 'uncovered' if it occurs only in the
    cleaned data, and 'confirmed' otherwise. Only the last two are included in the digest.
    `clean_ts` is the timestamp of the bar that triggers the hit in the cleaned data.
    The run fails if another stock run holds the lease on the same output directory.
    """
    outputs = Outputs(spark, output)
    raw_bars = read_input(spark, data, "equity_bars")
    with outputs.lease(EQUITY.name) as confirm_lease:
        verdicts = _publish_verdicts(raw_bars, data, outputs, stale_days)
        valid_hits = verdicts.filter(col("verdict").isin(*PASSING_VERDICTS))
        confirm_lease()
        publish_digest(valid_hits, EQUITY, get_last_fetch_date(raw_bars), data, outputs)
    return verdicts


def _publish_verdicts(
    raw_bars: DataFrame, data: Locations, outputs: Outputs, stale_days: int
) -> DataFrame:
    spark = outputs.spark
    # Materialize one row per stock on disk so that downstream steps do not shuffle bars.
    histories = spill(
        collect_bars(with_price_faults(read_listed_stock_prices(spark, data)))
    )
    bars = histories.select("symbol", inline("bars"))
    outputs.publish("price_quarantine", bars.filter(isnotnull("fault")).drop("pos"))

    is_stale = (col("status") == "stale").alias("is_stale")
    freshness = compute_freshness(
        read_stock_universe(spark, data), bars, raw_bars, stale_days
    )
    verdict = (
        when(col("is_stale"), "stale")
        .when(isnull("clean_ts"), "bad_data")
        .when(~col("is_raw_hit"), "uncovered")
        .otherwise("confirmed")
    )
    hits = _screen_raw_and_clean(histories).join(
        freshness.select("symbol", is_stale), "symbol"
    )
    verdicts = hits.select(
        "signal", "symbol", "pos", "n_bad", "clean_ts", verdict.alias("verdict")
    )
    return outputs.publish("alert_verdicts", verdicts)


def _screen_raw_and_clean(histories: DataFrame) -> DataFrame:
    """Screen the raw and cleaned histories. Stocks with no invalid bars are screened only once."""
    bars = col("bars")
    valid_bars = col("good")
    n_bad = col("n_bad")
    raw = named_struct(is_raw=lit(True), is_clean=n_bad == 0, bars=bars)
    clean = named_struct(
        is_raw=lit(False), is_clean=lit(True), bars=when(n_bad > 0, valid_bars)
    )
    variants = (
        histories.withColumn("good", F.filter(bars, lambda bar: bar.fault.isNull()))
        .withColumn("n_bad", (size(bars) - size(valid_bars)).cast("long"))
        .select("symbol", "n_bad", inline(array(raw, clean)))
        .filter(array_size(bars) > 0)
    )
    hits = explode_signals(
        evaluate_collected(variants, EQUITY), EQUITY, "n_bad", "is_raw", "is_clean"
    )
    return hits.groupBy("signal", "symbol", "pos", "n_bad").agg(
        F.max("is_raw").alias("is_raw_hit"),
        F.max(when(col("is_clean"), col("ts"))).alias("clean_ts"),
    )
