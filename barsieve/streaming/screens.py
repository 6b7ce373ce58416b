"""Incrementally update the signal tables as bars and history payloads arrive.

Versions of a bar are deduplicated by fetch time, so file arrival order does not matter.
"""

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from barsieve.operators.screening import evaluate_states, screen, explode_signals
from barsieve.operators.series import to_price_series
from barsieve.plans.prices import (
    bar_start,
    read_coin_universe,
    resample_closes,
    read_stock_universe,
)
from barsieve.profiles import (
    COIN_HISTORY_BARS,
    CRYPTO,
    DEFAULT_EXCHANGE,
    EQUITY,
    EQUITY_START,
    DEFAULT_QUOTE_CURRENCY,
)
from barsieve.sources.crypto_json import (
    parse_and_validate_payloads,
    in_market,
    get_rejected_payloads,
    get_valid_records,
)
from barsieve.sources.equity_bars import deduplicate_bars, filter_by_date_range
from barsieve.sources.inputs import Locations
from barsieve.sources.outputs import Outputs
from barsieve.sources.parsing import ensure_min_partitions
from barsieve.sources.scratch import spill
from barsieve.sources.universe import join_universe
from barsieve.streaming.feed import StreamingFeed, foreach_batch_pipeline
from barsieve.streaming.histories import CoinHistoryStore, StockHistoryStore


def stream_equity_screen(
    spark: SparkSession,
    data: Locations,
    output: str | None = None,
    landing: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update stock signals as bars arrive, matching a full batch screen.

    State holds only each stock's current quarter; earlier quarters are in a log with snapshots of
    the screen state. Duplicate bars have no effect. A late or corrected bar triggers a recompute
    from the preceding snapshot, logged in `corrected_stocks` with the number of bars reprocessed.
    """
    outputs = Outputs(spark, output)
    universe = read_stock_universe(spark, data)
    signals = outputs.table("equity_signals")
    corrections = outputs.table("corrected_stocks")
    feed = StreamingFeed("equity_screen", "equity_bars", "fetched_at")
    history_store = StockHistoryStore(outputs, feed.job)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if history_store.current.holds_batch(batch_id):
            return
        versions = deduplicate_bars(
            filter_by_date_range(batch, EQUITY_START), ["adj_close"]
        )
        merged = history_store.merged(
            versions.withColumnRenamed("adj_close", "price"), batch_id
        )
        updated = spill(merged.drop("seed", "versions"))
        corrected = updated.filter(col("oldest_ts") <= col("last_ts"))

        def write_history() -> None:
            history_store.log_closed(updated, batch_id)
            corrections.append(corrected, batch_id)

        with ThreadPoolExecutor() as pool:
            history_future = pool.submit(write_history)
            latest = evaluate_states(
                join_universe(updated.select("symbol", "state"), universe), EQUITY
            )
            signals.upsert(explode_signals(latest, EQUITY), updated, batch_id)
        history_future.result()
        history_store.store_current(updated, batch_id)

    feed.run(foreach_batch_pipeline(process_batch), data, outputs, landing, every)
    return signals.read()


def stream_crypto_screen(
    spark: SparkSession,
    data: Locations,
    output: str | None = None,
    landing: str | None = None,
    every: str | None = None,
    quote: str = DEFAULT_QUOTE_CURRENCY,
    exchange: str = DEFAULT_EXCHANGE,
    timeframe: str = "day",
    multiple: int = 1,
    n_bars: int = COIN_HISTORY_BARS,
) -> DataFrame:
    """Incrementally update coin signals as history payloads arrive, matching a full batch screen.

    Takes the same market options as `crypto_screen`; they must not change for a given output
    folder. Each new bar shifts the start of a coin's EMAs, so the state holds its latest closes.
    """
    outputs = Outputs(spark, output)
    universe = read_coin_universe(spark, data)
    closes = outputs.table("coin_closes")
    signals = outputs.table("crypto_signals")
    history_store = CoinHistoryStore(closes, bar_start(timeframe, multiple), n_bars)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        payloads = ensure_min_partitions(batch, "request_id")
        parsed = spill(
            parse_and_validate_payloads(
                payloads, ["close"], in_market(quote, timeframe, exchange)
            )
        )
        outputs.table("payload_quarantine").upsert(
            get_rejected_payloads(parsed), batch_id=batch_id
        )
        history_store.store_current(
            history_store.merged(get_valid_records(parsed)), batch_id
        )

        updated = closes.read_batch(batch_id)
        prices = join_universe(to_price_series(updated, "close"), universe)
        active_signals = screen(resample_closes(prices, timeframe, multiple), CRYPTO)
        signals.upsert(active_signals, updated.select("symbol").distinct(), batch_id)

    feed = StreamingFeed("crypto_screen", "crypto_payloads", "request_id")
    feed.run(foreach_batch_pipeline(process_batch), data, outputs, landing, every)
    return signals.read()
