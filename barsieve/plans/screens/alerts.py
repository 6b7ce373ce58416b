"""End-to-end alert jobs, from raw inputs to digests in the outbox table that a mailer reads.

The outbox has one entry per profile and date. A run overwrites only its own entry, and is
refused while another run of the same profile holds the lease on the same output folder.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from barsieve.functions.periods import utc_date
from barsieve.operators.digest import render_digests, with_recovery_sections
from barsieve.operators.screening import (
    evaluate_history,
    evaluate_latest,
    explode_signals,
    find_unscreenable_symbols,
)
from barsieve.plans.prices import (
    read_coin_prices,
    read_coin_universe,
    evaluate_latest_stock_bars,
    read_replay_prices,
    read_stock_universe,
)
from barsieve.profiles import (
    COIN_HISTORY_BARS,
    CRYPTO,
    DEFAULT_EXCHANGE,
    EQUITY,
    EQUITY_START,
    DEFAULT_QUOTE_CURRENCY,
    PROFILES,
    Profile,
)
from barsieve.sources.equity_bars import filter_by_date_range
from barsieve.sources.inputs import Locations, read_input
from barsieve.sources.outputs import Outputs
from barsieve.sources.scratch import checkpoint_reliably, spill


def equity_alert_run(
    spark: SparkSession,
    data: Locations,
    output: str | None = None,
    run_date: date | None = None,
    start: date = EQUITY_START,
    signals: str | None = None,
) -> DataFrame:
    """Screen the watchlist and write the day's stock digest to the outbox if any rule matches.

    `run_date` defaults to the latest fetch date. An earlier date excludes all data after it.
    `signals` overrides the five default signals, e.g. "RSI,RSI_recovery".
    """
    profile = EQUITY.choosing(signals.split(",")) if signals else EQUITY
    latest_bars = evaluate_latest_stock_bars(spark, data, start, run_date, profile)
    run_date = run_date or get_last_fetch_date(read_input(spark, data, "equity_bars"))
    outputs = Outputs(spark, output)
    return _publish_alerts(
        latest_bars, read_stock_universe(spark, data), profile, run_date, data, outputs
    )


def crypto_alert_run(
    spark: SparkSession,
    data: Locations,
    output: str | None = None,
    quote: str = DEFAULT_QUOTE_CURRENCY,
    exchange: str = DEFAULT_EXCHANGE,
    timeframe: str = "day",
    multiple: int = 1,
    n_bars: int = COIN_HISTORY_BARS,
    signals: str | None = None,
) -> DataFrame:
    """Screen the coin list and write the day's coin digest to the outbox if any rule matches.

    See `crypto_screen` for the market options. `signals` overrides the four default signals,
    e.g. "RSI,RSI_recovery".
    """
    profile = CRYPTO.choosing(signals.split(",")) if signals else CRYPTO
    prices = read_coin_prices(spark, data, quote, exchange, timeframe, multiple, n_bars)
    run_date = get_last_fetch_date(read_input(spark, data, "crypto_payloads"))
    latest_bars = evaluate_latest(prices, profile)
    outputs = Outputs(spark, output)
    return _publish_alerts(
        latest_bars, read_coin_universe(spark, data), profile, run_date, data, outputs
    )


def outbox_backfill(
    spark: SparkSession,
    data: Locations,
    output: str | None = None,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Backfill the stock digest for every past trading day missing from the outbox.

    Entries are written one year at a time, so an interrupted run keeps the completed years.
    """
    outputs = Outputs(spark, output)
    sections = read_input(spark, data, "digest_sections")
    outbox = outputs.table("outbox")
    # Indicators need the bars before the range, so filter on `first_day` after computing them.
    evaluated_bars = evaluate_history(
        filter_by_date_range(read_replay_prices(spark, data), last=last_day), EQUITY
    )
    hits = explode_signals(
        filter_by_date_range(evaluated_bars, first_day), EQUITY
    ).withColumn("as_of", utc_date("ts"))
    with outputs.lease(EQUITY.name) as verify_lease:
        existing_dates = (
            outbox.read().filter(col("profile") == EQUITY.name).select("as_of")
        )
        # Deduplicate so that a symbol with several bars on one day is listed only once.
        missing_hits = (
            hits.drop("ts").distinct().join(existing_dates, "as_of", "left_anti")
        )
        digests = checkpoint_reliably(render_digests(missing_hits, sections, EQUITY))
        for (year,) in sorted(digests.select(F.year("as_of")).distinct().collect()):
            verify_lease()
            outbox.upsert(digests.filter(F.year("as_of") == year))
    return outbox.read()


def publish_digest(
    hits: DataFrame,
    profile: Profile,
    run_date: date | None,
    data: Locations,
    outputs: Outputs,
) -> DataFrame:
    """Upsert the digest of `hits` for the profile and run date, and return the full outbox."""
    outbox = outputs.table("outbox")
    if run_date:
        as_of = lit(run_date).alias("as_of")
        sections = read_input(outputs.spark, data, "digest_sections")
        if profile not in PROFILES.values():
            is_selected = col("signal").isin(*profile.signals)
            sections = with_recovery_sections(sections).filter(is_selected)
        # A rerun with no hits deletes the existing entry.
        entry_key = outputs.spark.range(1).select(
            lit(profile.name).alias("profile"), as_of
        )
        outbox.upsert(
            render_digests(hits.select("*", as_of), sections, profile), clear=entry_key
        )
    return outbox.read()


def screen_and_store_rejects(
    latest_bars: DataFrame, universe: DataFrame, profile: Profile, outputs: Outputs
) -> DataFrame:
    """Return the signals on evaluated latest bars; store symbols with too few bars as rejected."""
    latest_bars = spill(
        latest_bars.select("symbol", "pos", "ts", "bar_no", *profile.signals.values())
    )
    bar_counts = latest_bars.select("symbol", col("bar_no").alias("n_bars"))
    outputs.table(f"{profile.name}_rejected").replace(
        find_unscreenable_symbols(universe, bar_counts, profile)
    )
    return explode_signals(latest_bars, profile)


def get_last_fetch_date(raw_input: DataFrame) -> date | None:
    return raw_input.select(utc_date(F.max("fetched_at"))).first()[0]


def _publish_alerts(
    latest_bars: DataFrame,
    universe: DataFrame,
    profile: Profile,
    run_date: date | None,
    data: Locations,
    outputs: Outputs,
) -> DataFrame:
    """Store the symbols that could not be screened, and publish the digest for the rest."""
    with outputs.lease(profile.name) as verify_lease:
        hits = screen_and_store_rejects(latest_bars, universe, profile, outputs)
        verify_lease()
        return publish_digest(hits, profile, run_date, data, outputs)
