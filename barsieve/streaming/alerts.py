"""Publish alert digests from streams of equity bars and crypto history responses."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    greatest,
    inline,
    lit,
    max_by,
    size,
    zeroifnull,
)

from barsieve.functions.numbers import finite_or_null, is_true
from barsieve.functions.periods import utc_date
from barsieve.operators.digest import render_digests
from barsieve.operators.joins import lookup_join
from barsieve.operators.revisions import (
    get_daily_versions,
    get_prices_per_run,
    compute_run_states,
)
from barsieve.operators.screening import explode_flags, evaluate_latest, evaluate_states
from barsieve.operators.series import BARS, Series, get_latest_n_rows
from barsieve.operators.tasks import repartition_by_row_count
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
    Profile,
)
from barsieve.sources.crypto_json import parse_history_records, filter_by_market
from barsieve.sources.equity_bars import filter_by_date_range
from barsieve.sources.inputs import InputError, Locations, read_input
from barsieve.sources.outputs import COIN_CLOSES_SCHEMA, Outputs
from barsieve.sources.parsing import ensure_min_partitions
from barsieve.sources.scratch import spill
from barsieve.sources.universe import join_universe
from barsieve.streaming.feed import StreamingFeed, foreach_batch_pipeline
from barsieve.streaming.histories import CoinHistoryStore, StockHistoryStore

# Hits from a profile's last two runs. Each run also has a marker row with a null signal.
RECENT_RUNS_SCHEMA = "as_of date, signal string, symbol string, pos bigint"
HIT_HISTORY = Series(("signal", "symbol"), ("as_of",))


class _StockScreenRunner:
    """Runs the stock screen incrementally from the snapshot before a batch's earliest change."""

    profile = EQUITY
    feed = StreamingFeed(
        "equity_digest_runs", "equity_bars", "fetched_at", depends_on_order=True
    )

    def __init__(self, data: Locations, outputs: Outputs) -> None:
        self.universe = read_stock_universe(outputs.spark, data)
        self.histories = StockHistoryStore(outputs, f"{self.feed.job}/histories")

    def merged(self, bars: DataFrame, batch_id: int) -> DataFrame:
        by_fetch_date = filter_by_date_range(bars, EQUITY_START).groupBy(
            "symbol", "ts", utc_date("fetched_at")
        )
        price = finite_or_null(max_by("adj_close", "fetched_at")).alias("price")
        versions_df = by_fetch_date.agg(F.max("fetched_at").alias("fetched_at"), price)
        return self.histories.merged(versions_df, batch_id)

    def judged(self, merged_df: DataFrame, as_of: Column) -> DataFrame:
        in_universe_df = merged_df.select("symbol", "versions").join(
            self.universe, "symbol", "left_semi"
        )
        (n_rows,) = merged_df.agg(zeroifnull(F.sum(size("versions.ts")))).first()
        # Repartition by symbol before exploding the histories into bars to avoid a later shuffle.
        histories_df = repartition_by_row_count(in_universe_df, n_rows, "symbol")
        prices_df = histories_df.select("symbol", inline("versions"))
        versions_df = get_daily_versions(prices_df, as_of, ["fetched_at"], n_rows)
        states_df = compute_run_states(versions_df, EQUITY, merged_df)
        return join_universe(evaluate_states(states_df, EQUITY), self.universe)

    def store(self, merged_df: DataFrame, batch_id: int) -> None:
        self.histories.log_closed(merged_df, batch_id)
        self.histories.store_current(merged_df, batch_id)


class _CoinScreenRunner:
    """Runs the coin screen, recomputing each run from a coin's latest bars."""

    profile = CRYPTO
    feed = StreamingFeed(
        "crypto_digest_runs", "crypto_payloads", "fetched_at", depends_on_order=True
    )

    def __init__(
        self,
        data: Locations,
        outputs: Outputs,
        quote: str,
        exchange: str,
        timeframe: str,
        multiple: int,
        n_bars: int,
    ) -> None:
        self.universe = read_coin_universe(outputs.spark, data)
        self.market = (quote, timeframe, exchange)
        self.bar_length = (timeframe, multiple)
        closes_table = outputs.stream_state(
            f"{self.feed.job}/histories", COIN_CLOSES_SCHEMA
        )
        self.histories = CoinHistoryStore(
            closes_table, bar_start(timeframe, multiple), n_bars
        )

    def merged(self, payloads_df: DataFrame, batch_id: int) -> DataFrame:
        responses_df = ensure_min_partitions(
            filter_by_market(payloads_df, *self.market), "request_id"
        )
        return self.histories.merged(
            spill(parse_history_records(responses_df, ["close"]))
        )

    def judged(self, merged_df: DataFrame, as_of: Column) -> DataFrame:
        prices_df = merged_df.withColumnRenamed("close", "price")
        run_cols = ("as_of", "next_run")
        versions_df = get_daily_versions(
            prices_df, as_of, ["fetched_at", "request_id", "record_no"]
        )
        closes_df = join_universe(get_prices_per_run(versions_df), self.universe)
        bars_df = resample_closes(closes_df, *self.bar_length, *run_cols)
        series = BARS.within(*run_cols)
        return evaluate_latest(
            get_latest_n_rows(bars_df, self.histories.n_bars, series), CRYPTO, series
        )

    def store(self, merged_df: DataFrame, batch_id: int) -> None:
        self.histories.store_current(merged_df, batch_id)


def stream_alert_digests(
    spark: SparkSession,
    data: Locations,
    output: str | None = None,
    bar_landing: str | None = None,
    payload_landing: str | None = None,
    every: str | None = None,
    quote: str = DEFAULT_QUOTE_CURRENCY,
    exchange: str = DEFAULT_EXCHANGE,
    timeframe: str = "day",
    multiple: int = 1,
    n_bars: int = COIN_HISTORY_BARS,
) -> DataFrame:
    """Publish a digest to `stream_outbox/<profile>` whenever the stock or coin screen has new hits.

    Each screen has one run per UTC fetch date, using all data available by the end of that date.
    A hit is new if it was absent from the previous run. A digest lists all hits from its run. It
    is updated while its date is the latest and is immutable afterwards. If only one landing
    folder is given, only that screen runs. The last five options select the coin market and must
    not change for a given output folder.

    A batch reads a stock's bars from the quarter of its earliest change onward, and a coin's
    latest bars.
    """
    if every and not (bar_landing or payload_landing):
        raise InputError("a stream that keeps running needs a landing folder")
    outputs = Outputs(spark, output)
    screens = [
        (partial(_StockScreenRunner, data, outputs), bar_landing),
        (
            partial(
                _CoinScreenRunner,
                data,
                outputs,
                quote,
                exchange,
                timeframe,
                multiple,
                n_bars,
            ),
            payload_landing,
        ),
    ]
    enabled_screens = [
        (factory, landing) for factory, landing in screens if landing
    ] or screens
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(_run_digest_stream, factory(), landing, every, data, outputs)
            for factory, landing in enabled_screens
        ]
    for future in futures:
        future.result()
    equity_df, crypto_df = (
        outputs.table(f"stream_outbox/{p.name}").read() for p in (EQUITY, CRYPTO)
    )
    return equity_df.unionByName(crypto_df)


def _run_digest_stream(
    screen: _StockScreenRunner | _CoinScreenRunner,
    landing: str | None,
    every: str | None,
    data: Locations,
    outputs: Outputs,
) -> None:
    spark, profile = outputs.spark, screen.profile
    outbox = outputs.table(f"stream_outbox/{profile.name}")
    state_table = outputs.stream_state(screen.feed.job, RECENT_RUNS_SCHEMA)
    sections_df = read_input(spark, data, "digest_sections")

    def publish_digests(
        batch_df: DataFrame, merged_df: DataFrame, batch_id: int
    ) -> None:
        state_df = state_table.read()
        stored_days = _dates(state_df)
        # Late-arriving data takes effect from the latest run onward.
        as_of = greatest(utc_date("fetched_at"), lit(max(stored_days, default=None)))
        days = _dates(batch_df.select(as_of.alias("as_of")))

        runs_df = screen.judged(
            merged_df, greatest(utc_date("fetched_at"), lit(days[0]))
        )
        updated_hits_df = explode_flags(
            runs_df, profile.signals, "signal", "symbol", "pos", "as_of", "next_run"
        )
        latest_hits_df = state_df.filter(col("as_of").isin(stored_days[-1:])).dropna()
        unchanged_hits_df = lookup_join(
            latest_hits_df,
            merged_df.select("symbol").distinct(),
            ["symbol"],
            "left_anti",
        )

        previous_day = [day for day in stored_days if day < days[0]][-1:]
        previous_hits_df = state_df.filter(col("as_of").isin(previous_day)).dropna()
        intervals_df = updated_hits_df.unionByName(
            unchanged_hits_df, allowMissingColumns=True
        )
        hits_df = spill(
            _flag_new_hits(
                _forward_fill_hits(days, intervals_df).unionByName(previous_hits_df),
                previous_day + days,
            )
        )
        digests_df = _build_digests(
            hits_df.filter(col("as_of") >= days[0]), sections_df, profile
        )
        outbox.upsert(digests_df, clear=_build_run_dates_df(spark, days[:1], profile))

        # Commit the run state after the digests, so a retry rebuilds them from the same state.
        run_markers_df = _build_run_dates_df(
            spark, last_two_days := (previous_day + days)[-2:], profile
        )
        recent_hits_df = hits_df.filter(col("as_of").isin(last_two_days))
        state_table.replace(
            recent_hits_df.unionByName(run_markers_df, allowMissingColumns=True),
            batch_id=batch_id,
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if screen.histories.current.holds_batch(batch_id) or batch_df.isEmpty():
            return
        merged_df = spill(screen.merged(batch_df, batch_id))
        if not state_table.holds_batch(batch_id):
            publish_digests(batch_df, merged_df, batch_id)
        screen.store(merged_df, batch_id)

    screen.feed.run(
        foreach_batch_pipeline(process_batch), data, outputs, landing, every
    )


def _dates(df: DataFrame) -> list[date]:
    """Return the sorted distinct `as_of` dates. At most one per day, so safe to collect."""
    return sorted(df.agg(collect_set("as_of")).first()[0])


def _build_run_dates_df(
    spark: SparkSession, days: list[date], profile: Profile
) -> DataFrame:
    columns = lit(profile.name).alias("profile"), explode(lit(days)).alias("as_of")
    return spark.range(0, 1, numPartitions=1).select(*columns)


def _forward_fill_hits(days: list[date], hits_df: DataFrame) -> DataFrame:
    """Forward-fill each hit over the run dates from `as_of` up to, but excluding, `next_run`."""
    run_dates = lit(days)
    # A hit carried over from an earlier date is not in the array, so start it at the first date.
    start_pos = greatest(array_position(run_dates, hits_df.as_of), lit(1))
    end_pos = coalesce(array_position(run_dates, hits_df.next_run), lit(len(days) + 1))
    active_dates = F.slice(
        run_dates, start_pos.cast("int"), (end_pos - start_pos).cast("int")
    )
    return hits_df.select(
        explode(active_dates).alias("as_of"), "signal", "symbol", "pos"
    )


def _flag_new_hits(hits_df: DataFrame, days: list[date]) -> DataFrame:
    numbered_df = hits_df.withColumn("run_no", array_position(lit(days), col("as_of")))
    return numbered_df.withColumn(
        "is_new", ~is_true(HIT_HISTORY.lag("run_no") == col("run_no") - 1)
    )


def _build_digests(
    hits_df: DataFrame, sections_df: DataFrame, profile: Profile
) -> DataFrame:
    counts_df = hits_df.groupBy("as_of").agg(
        count("*").alias("n_hits"), count_if("is_new").alias("n_new")
    )
    return render_digests(hits_df, sections_df, profile).join(
        counts_df.filter("n_new > 0"), "as_of"
    )
