"""Recurring stock jobs that incrementally update the stored bars and signals.

Each step is a single idempotent write, and a run stores its result before it updates the signals.
An interrupted job can therefore be rerun and returns the same rows. A run that starts while
another is writing to the same tables is refused.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lit,
    max_by,
    when,
)

from barsieve.functions.periods import utc_date
from barsieve.operators.screening import explode_signals, find_unscreenable_symbols
from barsieve.plans.ingest.stocks import upsert_deliveries, upsert_downloads
from barsieve.plans.prices import (
    evaluate_listed_symbols,
    read_stock_universe,
    read_stored_prices,
)
from barsieve.plans.screens.alerts import publish_digest
from barsieve.profiles import EQUITY, EQUITY_START
from barsieve.sources.inputs import INPUT_KEYS, Locations, read_input
from barsieve.sources.intake import IncrementalInput
from barsieve.sources.outputs import Outputs
from barsieve.sources.scratch import spill
from barsieve.sources.tables import compute_content_hash


def equity_refresh_run(
    spark: SparkSession,
    data: Locations,
    output: str | None = None,
    start: date = EQUITY_START,
) -> DataFrame:
    """Ingest new bars, downloads and watchlist edits, and return the resulting signal changes.

    `output` holds the stored bars and signals, which are built first if they do not exist.
    """
    outputs = Outputs(spark, output)
    universe = _snapshot_watchlist(spark, data)
    with outputs.lease(EQUITY.name):
        signals_table = outputs.table("equity_signals")
        if not signals_table.exists():
            deliveries = _merge_new_deliveries(data, outputs)
            prices = read_stored_prices(outputs.table("equity_bars"), start)
            signals_table.replace(
                explode_signals(evaluate_listed_symbols(prices, universe), EQUITY)
            )
            outputs.table("screened_stocks").replace(universe)
            deliveries.commit()
        return _refresh_signals(
            data, outputs, universe, start, _fingerprint_inputs(spark, data, universe)
        )


def equity_scheduled_run(
    spark: SparkSession,
    data: Locations,
    output: str | None = None,
    run_no: int | None = None,
    start: date = EQUITY_START,
) -> DataFrame:
    """Read the watchlist, merge new bars and downloads, refresh the signals and publish the digest.

    Returns the log of all runs, with counts of new and dropped hits. A `run_no` already in the log
    is skipped. If omitted, the next run number is used, unless the last run had the same inputs.
    """
    outputs = Outputs(spark, output)
    with outputs.lease(EQUITY.name):
        return _run_if_not_logged(data, outputs, run_no, start)


def _run_if_not_logged(
    data: Locations, outputs: Outputs, run_no: int | None, start: date
) -> DataFrame:
    spark = outputs.spark
    universe = _snapshot_watchlist(outputs.spark, data)
    run_log = outputs.table("equity_runs")
    inputs_id = _fingerprint_inputs(spark, data, universe)
    last_run_no, last_inputs_id = (
        run_log.read().agg(F.max("run_no"), max_by("inputs_id", "run_no")).first()
    )
    run_no = run_no or (last_run_no or 0) + (inputs_id != last_inputs_id)
    if run_no > (last_run_no or 0):
        changes = _refresh_signals(data, outputs, universe, start, inputs_id ^ run_no)
        bar_table = outputs.table("equity_bars")
        bar_counts = (
            read_stored_prices(bar_table, start)
            .groupBy("symbol")
            .agg(count("*").alias("n_bars"))
        )
        outputs.table("equity_rejected").replace(
            find_unscreenable_symbols(universe, bar_counts, EQUITY)
        )

        downloads = read_input(spark, data, "equity_downloads")
        fetch_times = (
            bar_table.read().select("fetched_at").union(downloads.select("fetched_at"))
        )
        (as_of,) = fetch_times.select(utc_date(F.max("fetched_at"))).first()
        outbox = publish_digest(
            outputs.table("equity_signals").read(), EQUITY, as_of, data, outputs
        )
        run_metadata = {"run_no": run_no, "as_of": as_of, "inputs_id": inputs_id}
        digest = outbox.filter(
            (col("profile") == EQUITY.name) & (col("as_of") == as_of)
        )
        run_log.append(
            _build_run_summary(changes, digest).withColumns(
                {k: lit(v) for k, v in run_metadata.items()}
            )
        )
    return run_log.read().drop("inputs_id")


def _snapshot_watchlist(spark: SparkSession, data: Locations) -> DataFrame:
    """Materialise the watchlist so that the whole run sees one version, even if it is edited."""
    return spill(read_stock_universe(spark, data).select("symbol", "pos"))


def _fingerprint_inputs(
    spark: SparkSession, data: Locations, universe: DataFrame
) -> int:
    deliveries = read_input(spark, data, "equity_bars").select(
        INPUT_KEYS["equity_bars"]
    )
    downloads = read_input(spark, data, "equity_downloads").drop("body")
    return compute_content_hash(universe, deliveries, downloads)


def _merge_new_deliveries(data: Locations, outputs: Outputs) -> IncrementalInput:
    """Upsert new deliveries. They stay pending until the caller updates the signals and commits."""
    deliveries = IncrementalInput(data, outputs, "signals", "equity_bars")
    if deliveries.has_news:
        upsert_deliveries(deliveries.fresh, outputs)
    return deliveries


def _refresh_signals(
    data: Locations, outputs: Outputs, universe: DataFrame, start: date, run_id: int
) -> DataFrame:
    """Screen the stocks with new data or a changed watchlist entry, and return the signal diff."""
    signals_table = outputs.table("equity_signals")
    screened_table = outputs.table("screened_stocks")
    changes_table = outputs.table("equity_signal_changes")
    before = signals_table.read()

    # Include every downloaded symbol, even if unchanged: an interrupted run may have merged it.
    deliveries = _merge_new_deliveries(data, outputs)
    delivered = deliveries.fresh.select("symbol")
    downloaded = upsert_downloads(data, outputs).select("symbol")
    added_or_moved = universe.subtract(screened_table.read()).select("symbol")
    removed_or_moved = (
        before.select("symbol", "pos").subtract(universe).select("symbol")
    )
    affected_symbols = spill(
        delivered.union(downloaded)
        .union(added_or_moved)
        .union(removed_or_moved)
        .distinct()
    )

    prices = read_stored_prices(outputs.table("equity_bars"), start)
    refreshed_signals = spill(
        explode_signals(
            evaluate_listed_symbols(prices, universe.join(affected_symbols, "symbol")),
            EQUITY,
        )
    )
    if changes_table.latest_batch() != run_id:
        after = before.join(affected_symbols, "symbol", "left_anti").unionByName(
            refreshed_signals
        )
        changes_table.replace(_diff_signals(before, after), batch_id=run_id)
    signals_table.upsert(refreshed_signals, clear=affected_symbols)
    screened_table.replace(universe)
    deliveries.commit()
    return changes_table.read()


def _diff_signals(before: DataFrame, after: DataFrame) -> DataFrame:
    old = before.withColumnsRenamed({"pos": "old_pos", "ts": "old_ts"})
    new = after.withColumnsRenamed({"pos": "new_pos", "ts": "new_ts"})
    status = (
        when(isnull("old_ts"), "new")
        .when(isnull("new_ts"), "dropped")
        .otherwise("kept")
    )
    return old.join(new, ["signal", "symbol"], "full").select(
        "signal",
        "symbol",
        coalesce("new_pos", "old_pos").alias("pos"),
        status.alias("status"),
        "old_ts",
        "new_ts",
    )


def _build_run_summary(changes: DataFrame, digest: DataFrame) -> DataFrame:
    status = col("status")
    counts = changes.agg(
        count_if(status != "dropped").alias("n_hits"),
        count_if(status == "new").alias("n_new"),
        count_if(status == "dropped").alias("n_dropped"),
    )
    return counts.withColumns(
        {name: digest.select(name).scalar() for name in ("subject", "body")}
    )
