"""Streaming change log of coin signal starts and lapses for every market and bar size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, explode, inline, lit, when

from barsieve.functions.numbers import is_true
from barsieve.functions.periods import period_start
from barsieve.operators.joins import lookup_join
from barsieve.operators.refetches import (
    VERSION_COLUMNS,
    detect_signal_changes,
    compute_signals_per_run,
    compute_version_spans,
)
from barsieve.operators.resample import timeframe_seconds
from barsieve.operators.series import Series, collect_bars, get_latest_n_rows
from barsieve.plans.prices import read_coin_universe
from barsieve.profiles import RESAMPLE_MULTIPLES, CRYPTO, DEFAULT_EXCHANGE
from barsieve.sources.crypto_json import (
    MARKET_KEY,
    parse_and_validate_payloads,
    get_rejected_payloads,
    get_valid_records,
)
from barsieve.sources.inputs import InputError, Locations
from barsieve.sources.outputs import Outputs
from barsieve.sources.parsing import ensure_min_partitions
from barsieve.sources.scratch import spill
from barsieve.streaming.feed import StreamingFeed, foreach_batch_pipeline

SERIES_KEY = [*MARKET_KEY, "multiple"]
DEFAULT_N_BARS = 2000

# Per-series state: the latest run, its active signals, and the closes retained for the next run.
STATE_SCHEMA = (
    "symbol string, quote string, exchange string, timeframe string, multiple int, "
    "run_at timestamp, held array<string>, bars array<struct<"
    "ts timestamp, fetched_at timestamp, request_id bigint, record_no int, close double>>"
)


def stream_coin_signal_changes(
    spark: SparkSession,
    data: Locations,
    output: str | None = None,
    landing: str | None = None,
    every: str | None = None,
    n_bars: int = DEFAULT_N_BARS,
    quotes: str | None = None,
    exchanges: str | None = None,
    timeframes: str | None = None,
    multiples: str | None = None,
) -> DataFrame:
    """Log when each listed coin's signals start and lapse as history payloads arrive.

    Each fetch with bars for a series evaluates it on the latest `n_bars` as of that fetch. The last
    four options take comma-separated lists such as "USD,EUR"; an empty exchange means the default
    feed. By default all markets are tracked, in native bars and resampled to 15 minutes, 4 hours
    and 3 days. Fetches must arrive in order; a late payload takes effect from the next fetch.
    """
    outputs = Outputs(spark, output)
    universe = read_coin_universe(spark, data)
    feed = StreamingFeed(
        "coin_signal_changes", "crypto_payloads", "fetched_at", depends_on_order=True
    )
    change_log = outputs.table(feed.job)
    state = outputs.stream_state(feed.job, STATE_SCHEMA, SERIES_KEY)
    market_filter = _matches_any(
        {"quote": quotes, "exchange": exchanges, "timeframe": timeframes}
    )
    bar_multiples = _bar_multiples(
        multiples and [int(value) for value in multiples.split(",")]
    )
    multiple = col("multiple")
    bar_seconds = timeframe_seconds(col("timeframe")) * multiple
    bucket = when(multiple == 1, col("ts")).otherwise(period_start("ts", bar_seconds))

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if state.holds_batch(batch_id):
            return
        payloads = ensure_min_partitions(batch.filter(market_filter), "request_id")
        listed_payloads = lookup_join(payloads, universe, ["symbol"], "left_semi")
        parsed = spill(parse_and_validate_payloads(listed_payloads, ["close"]))
        outputs.table("payload_quarantine").upsert(get_rejected_payloads(parsed))

        records = get_valid_records(parsed).withColumn(
            "multiple", explode(bar_multiples)
        )
        prev_state = state.read().join(
            records.select(SERIES_KEY).distinct(), SERIES_KEY, "left_semi"
        )
        spans = spill(
            compute_version_spans(
                _union_with_stored_closes(records, prev_state),
                SERIES_KEY,
                bucket,
                n_bars,
            )
        )
        new_runs = compute_signals_per_run(spans, SERIES_KEY, CRYPTO, n_bars)
        runs = spill(
            new_runs.unionByName(prev_state.drop("bars"), allowMissingColumns=True)
        )
        change_log.append(
            detect_signal_changes(runs, SERIES_KEY).withColumnRenamed(
                "run_at", "fetched_at"
            ),
            batch_id,
        )

        # Write the state last so that a retried batch starts from the same state.
        retained = spans.filter("is_kept").select(*SERIES_KEY, "ts", *VERSION_COLUMNS)
        latest_runs = get_latest_n_rows(runs, 1, Series(tuple(SERIES_KEY), ("run_at",)))
        closes = collect_bars(retained, Series(tuple(SERIES_KEY), ("ts",)))
        state.upsert(closes.join(latest_runs, SERIES_KEY), batch_id=batch_id)

    feed.run(foreach_batch_pipeline(process_batch), data, outputs, landing, every)
    return change_log.read()


def _matches_any(filters: Mapping[str, str | None]) -> Column:
    condition = lit(True)
    for column, allowed in filters.items():
        if allowed is not None:
            condition &= coalesce(column, lit(DEFAULT_EXCHANGE)).isin(
                allowed.split(",")
            )
    return condition


def _bar_multiples(requested: Sequence[int] | None) -> Column:
    """Return the bar multiples for a row's timeframe. Unknown timeframes are never resampled."""
    if requested and min(requested) < 1:
        raise InputError("a multiple must be 1 or more")
    multiples = lit([1] if not requested or 1 in requested else [])
    for timeframe, default_multiple in RESAMPLE_MULTIPLES.items():
        tf_multiples = lit(sorted(set(requested or (1, default_multiple))))
        multiples = when(col("timeframe") == timeframe, tf_multiples).otherwise(
            multiples
        )
    return multiples


def _union_with_stored_closes(records: DataFrame, state: DataFrame) -> DataFrame:
    """Tag new records with the run they trigger (null if late) and union with the stored closes."""
    joined = lookup_join(
        records, state.select(*SERIES_KEY, "run_at"), SERIES_KEY, "left"
    )
    run_at = when(~is_true(col("fetched_at") <= col("run_at")), col("fetched_at"))
    stored_closes = state.select(*SERIES_KEY, inline("bars"))
    return joined.withColumn("run_at", run_at).unionByName(
        stored_closes, allowMissingColumns=True
    )
