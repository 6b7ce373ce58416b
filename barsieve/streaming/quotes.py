"""Streaming jobs over the spot quote feed."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    greatest,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.streaming import DataStreamWriter

from barsieve.functions import rules
from barsieve.functions.numbers import is_true
from barsieve.functions.periods import (
    DAY,
    HOUR,
    MINUTE,
    period_index,
    period_start,
    add_seconds,
)
from barsieve.functions.picks import max_struct
from barsieve.operators.joins import lookup_join
from barsieve.operators.resample import (
    merge_quote_bars,
    finalise_quote_bars,
    to_mergeable_bars,
)
from barsieve.operators.segments import with_preceding_aggregate
from barsieve.operators.series import Series, get_last_rows
from barsieve.operators.sessions import merge_sessions, build_partial_sessions
from barsieve.operators.smoothing import SLOW_EMA, with_smoothed
from barsieve.plans.prices import read_coin_prices
from barsieve.profiles import CRYPTO, DEFAULT_QUOTE_CURRENCY
from barsieve.sources.inputs import Locations
from barsieve.sources.logs import PartitionedLog
from barsieve.sources.outputs import Outputs
from barsieve.sources.scratch import checkpoint_reliably, spill
from barsieve.sources.spot_quotes import (
    MARKET_KEY,
    PAIR_KEY,
    deduplicate_quotes,
    get_valid_quotes,
)
from barsieve.streaming.feed import (
    BatchUpdate,
    StreamingFeed,
    Pipeline,
    foreach_batch_pipeline,
)

IN_ARRIVAL_ORDER = Series(("symbol",), ("seq",))
BAND_POSITION_SCHEMA = "symbol string, ts timestamp, seq bigint, inside boolean"


def stream_latest_quote(
    spark: SparkSession,
    data: Locations,
    output: str | None = None,
    landing: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain a table of each pair's latest price. A late quote never overwrites a newer one."""
    outputs = Outputs(spark, output)
    prices = outputs.table("latest_quotes")

    def pipeline(stream: DataFrame) -> DataStreamWriter:
        last = max_struct("ts", "seq", "price", "exchange").alias("last")
        latest = (
            get_valid_quotes(stream)
            .groupBy(*PAIR_KEY)
            .agg(last)
            .select(*PAIR_KEY, "last.*")
        )
        # The upsert is idempotent, and Spark only commits its state if the batch is consumed.
        writer = latest.writeStream.outputMode("update")
        return writer.foreachBatch(lambda updates, _: prices.upsert(updates))

    StreamingFeed("latest_quote", "spot_quotes", "received_at").run(
        pipeline, data, outputs, landing, every
    )
    return prices.read()


def stream_quote_bars(
    spark: SparkSession,
    data: Locations,
    output: str | None = None,
    landing: str | None = None,
    every: str | None = None,
    grace_minutes: int = 10,
) -> DataFrame:
    """Maintain hourly bars per market. Quotes that miss the grace period go to `late_quotes`.

    Lateness is based on each quote's own arrival time, because a watermark would make it depend on
    micro-batch boundaries. The table also includes incomplete hours.
    """
    outputs = Outputs(spark, output)
    bars = outputs.table("hourly_bars")
    late_quotes = outputs.table("late_quotes")
    hour = period_start("ts", HOUR)
    is_on_time = col("received_at") <= add_seconds(hour, HOUR + grace_minutes * MINUTE)

    def process_batch(quotes: DataFrame, batch_id: int) -> None:
        late_quotes.append(quotes.filter(~is_on_time), batch_id)
        on_time_quotes = quotes.filter(is_on_time)
        stored = bars.read().filter(
            col("bar_ts").between(*_get_time_bounds(on_time_quotes, hour))
        )
        partial_bars = stored.unionByName(to_mergeable_bars(on_time_quotes, MARKET_KEY))
        bars.upsert(merge_quote_bars(partial_bars, MARKET_KEY, HOUR), batch_id=batch_id)

    pipeline = _deduplicated_quotes_pipeline(
        process_batch, outputs.seen_quotes("quote_bars")
    )
    StreamingFeed("quote_bars", "spot_quotes", "received_at").run(
        pipeline, data, outputs, landing, every
    )
    return finalise_quote_bars(bars.read(), MARKET_KEY)


def stream_band_alerts(
    spark: SparkSession,
    data: Locations,
    output: str | None = None,
    landing: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Append an alert whenever a listed coin's price enters the band around its 200-day EMA.

    The EMAs are computed from the coin history once, at job start. Out-of-order quotes (older than
    one that arrived earlier) are ignored. Files must land in `seq` order.
    """
    outputs = Outputs(spark, output)
    feed = StreamingFeed("band_alerts", "spot_quotes", "seq", depends_on_order=True)
    alerts = outputs.table("band_alerts")
    state = outputs.stream_state(feed.job, BAND_POSITION_SCHEMA)
    latest_bars = get_last_rows(
        with_smoothed(read_coin_prices(spark, data), [SLOW_EMA])
    )
    emas = spill(latest_bars.select("symbol", "ema_200"))
    position_cols = ["ts", "seq", "inside"]

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        valid_quotes = get_valid_quotes(batch).filter(
            col("quote") == DEFAULT_QUOTE_CURRENCY
        )
        is_in_band = rules.is_within_band(col("price"), col("ema_200"), CRYPTO.band)
        prev_state = state.read().select(
            "symbol", struct(*position_cols).alias("known")
        )
        coins = emas.join(prev_state, "symbol", "left")
        quotes = checkpoint_reliably(
            lookup_join(
                deduplicate_quotes(valid_quotes, "symbol", "ts", "price"),
                coins,
                ["symbol"],
            )
            .filter(~is_true(col("seq") <= col("known.seq")))
            .withColumn("inside", is_in_band)
        ).withColumn("position", struct(*position_cols))
        # The running max of `position` belongs to the last quote that was not out of order.
        ordered = with_preceding_aggregate(
            quotes, IN_ARRIVAL_ORDER, "before", F.max, "position", valid_quotes
        )
        previous = greatest("before", "known")
        enters_band = col("inside") & ~is_true(
            previous.inside | (previous.ts > col("ts"))
        )
        alerts.append(ordered.filter(enters_band), batch_id)
        # Write the state last so that a retried batch starts from the same state.
        latest = quotes.groupBy("symbol").agg(
            F.max(greatest("position", "known")).alias("last")
        )
        state.upsert(latest.select("symbol", "last.*"), batch_id=batch_id)

    feed.run(foreach_batch_pipeline(process_batch), data, outputs, landing, every)
    return alerts.read()


def stream_feed_sessions(
    spark: SparkSession,
    data: Locations,
    output: str | None = None,
    landing: str | None = None,
    every: str | None = None,
    gap_minutes: int = 30,
) -> DataFrame:
    """Maintain a table of quote sessions per market, split at gaps longer than `gap_minutes`.

    Late quotes are never dropped and may merge two sessions into one.
    """
    outputs = Outputs(spark, output)
    gap = gap_minutes * MINUTE
    sessions = outputs.table("feed_sessions")

    def process_batch(quotes: DataFrame, batch_id: int) -> None:
        cutoffs = quotes.groupBy(*MARKET_KEY).agg(
            add_seconds(F.min("ts"), -gap).alias("since")
        )
        earliest, _ = _get_time_bounds(quotes, add_seconds("ts", -gap))
        stored = (
            sessions.read()
            .filter(col("last_ts") >= earliest)
            .join(cutoffs, list(MARKET_KEY))
        )
        affected = stored.filter(col("last_ts") >= col("since")).drop("since")
        partial_sessions = affected.unionByName(
            build_partial_sessions(quotes, MARKET_KEY, gap)
        )
        sessions.upsert(
            merge_sessions(partial_sessions, MARKET_KEY, gap), affected, batch_id
        )

    pipeline = _deduplicated_quotes_pipeline(
        process_batch, outputs.seen_quotes("feed_sessions")
    )
    StreamingFeed("feed_sessions", "spot_quotes", "received_at").run(
        pipeline, data, outputs, landing, every
    )
    return sessions.read()


def _deduplicated_quotes_pipeline(
    process_batch: BatchUpdate, seen_log: PartitionedLog
) -> Pipeline:
    """Build a pipeline that passes valid quotes, deduplicated across batches, to `process_batch`.

    Duplicates are looked up in `seen_log`, partitioned by arrival day. Spark's built-in streaming
    deduplication would hold an entire backlog in state and drop quotes behind the watermark.
    """

    def deduplicate_and_process(batch: DataFrame, batch_id: int) -> None:
        valid_quotes = get_valid_quotes(batch)
        arrival = col("received_at")
        # A duplicate has the same arrival time as its original.
        (days,) = valid_quotes.agg(collect_set(period_index(arrival, DAY))).first()
        candidates = seen_log.read(days).filter(
            arrival.between(*_get_time_bounds(valid_quotes, arrival))
        )
        seen_quotes = candidates.filter(col("batch_id") < batch_id)
        new_quotes = spill(
            valid_quotes.distinct().join(seen_quotes, "seq", "left_anti")
        )
        log_entries = new_quotes.withColumn("batch_id", lit(batch_id).cast("long"))
        seen_log.append(log_entries, period_index(arrival, DAY))
        process_batch(new_quotes, batch_id)

    return foreach_batch_pipeline(deduplicate_and_process)


def _get_time_bounds(df: DataFrame, time: Column) -> list[Column]:
    """Return the min and max of `time` as literals, which allows predicate pushdown."""
    bounds = df.agg(unix_micros(F.min(time)), unix_micros(F.max(time))).first()
    return [timestamp_micros(lit(bound).cast("long")) for bound in bounds]
