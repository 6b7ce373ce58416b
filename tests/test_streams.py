"""Streaming output is independent of batch boundaries and restarts. All rows are synthetic."""

import random
import time
from concurrent.futures import ThreadPoolExecutor
from itertools import count

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from barsieve.catalog import JOBS
from barsieve.sources.inputs import SCHEMAS, InputError, resolve_input_path
from barsieve.sources.outputs import Outputs
from barsieve.streaming.feed import BATCH_FILES_SETTING
from tests.build import (
    make_bar,
    bars,
    day,
    make_history_json,
    make_payload,
    quote,
    write_input,
    write_inputs,
)
from tests.compare import assert_matches_sql, collect_column, collect_rows
from tests.stopping import stopped_after_writes


@pytest.fixture
def feeder(spark, tmp_path):
    """Factory for functions that write a landing file, run a stream and return its output table."""

    def make_feeder(job_name, input_name, **static_inputs):
        data = write_inputs(tmp_path / "data", **static_inputs)
        file_ids = count()

        def run_stream(*rows, **options):
            write_input(
                tmp_path / "landing" / f"{next(file_ids)}.parquet", input_name, rows
            )
            paths = str(tmp_path / "out"), str(tmp_path / "landing")
            return JOBS[job_name](spark, data, *paths, **options)

        return run_stream

    return make_feeder


def minute(n):
    return day(0, minutes=n)


# Each stream is interrupted between the writes of a micro-batch, and again after the last write but
# before Spark commits the batch.
@pytest.mark.parametrize(
    ("name", "stops"),
    [
        ("stream_equity_screen", (6, 1, 1)),
        ("stream_crypto_screen", (3, 1, 3)),
        ("stream_coin_signal_changes", (7, 2)),
        ("stream_daily_indicators", (5, 1)),
        ("stream_latest_quote", (3, 1)),
        ("stream_quote_bars", (5, 1, 1)),
        ("stream_band_alerts", (5, 1)),
        ("stream_feed_sessions", (4, 1)),
    ],
)
def test_restarted_stream_has_no_data_loss_or_duplicates(
    spark, messy_data, tmp_path, name, stops
):
    for n_writes in stops:
        with stopped_after_writes(n_writes, tmp_path):
            JOBS[name](spark, messy_data, str(tmp_path))
    assert_matches_sql(spark, name, messy_data, output=str(tmp_path))


@pytest.mark.parametrize(
    ("name", "input_name"),
    [
        ("stream_equity_screen", "equity_bars"),
        ("stream_crypto_screen", "crypto_payloads"),
        ("stream_latest_quote", "spot_quotes"),
        ("stream_quote_bars", "spot_quotes"),
        ("stream_feed_sessions", "spot_quotes"),
    ],
)
def test_output_is_independent_of_arrival_order(
    spark, messy_data, tmp_path, name, input_name
):
    table = pq.read_table(f"{messy_data}/{input_name}.parquet")
    rng = random.Random(1)
    shuffled = table.take(rng.sample(range(len(table)), len(table)))
    landing = tmp_path / "landing"
    landing.mkdir()
    options = {"output": str(tmp_path / "out"), "landing": str(landing)}
    pq.write_table(shuffled[: len(table) * 2 // 3], landing / "first.parquet")
    JOBS[name](spark, messy_data, **options)
    pq.write_table(shuffled[len(table) // 3 :], landing / "overlapping.parquet")
    assert_matches_sql(spark, name, messy_data, **options)


@pytest.mark.parametrize(
    ("name", "input_name", "arrival", "n_writes"),
    [
        ("stream_equity_screen", "equity_bars", "fetched_at", 5),
        ("stream_crypto_screen", "crypto_payloads", "request_id", 4),
        ("stream_coin_signal_changes", "crypto_payloads", "fetched_at", 3),
        ("stream_daily_indicators", "equity_bars", "fetched_at", 2),
        ("stream_latest_quote", "spot_quotes", "seq", 6),
        ("stream_quote_bars", "spot_quotes", "seq", 3),
        ("stream_band_alerts", "spot_quotes", "seq", 4),
        ("stream_feed_sessions", "spot_quotes", "received_at", 2),
    ],
)
def test_replay_resumes_after_input_rows_are_appended(
    spark, messy_data, tmp_path, name, input_name, arrival, n_writes
):
    table = pq.read_table(resolve_input_path(messy_data, input_name))
    output = str(tmp_path / "out")
    cutoff = table.sort_by(arrival)[arrival][len(table) // 2]
    pq.write_table(
        table.filter(pc.field(arrival) <= cutoff), tmp_path / "early.parquet"
    )
    input_paths = {source: resolve_input_path(messy_data, source) for source in SCHEMAS}
    with stopped_after_writes(n_writes, tmp_path):
        JOBS[name](
            spark, input_paths | {input_name: str(tmp_path / "early.parquet")}, output
        )
    assert_matches_sql(spark, name, messy_data, output=output)


def test_batch_size_does_not_split_files_that_arrive_together(
    spark, tmp_path, configure
):
    configure(BATCH_FILES_SETTING, 1)
    history = [make_payload(1, "AAA", make_history_json([100]))]
    data = write_inputs(
        tmp_path / "data", coin_list=[(1, "AAA")], crypto_payloads=history
    )
    for file_id, n in enumerate((1, 0)):
        write_input(
            tmp_path / f"bars/{file_id}.parquet",
            "equity_bars",
            [make_bar("A", day(n), 1, day(2))],
        )
        spot_quote = quote(n, minute(n), 100.0 if n == 0 else 200.0)
        write_input(tmp_path / f"quotes/{file_id}.parquet", "spot_quotes", [spot_quote])
        time.sleep(0.01)
    indicators_df = JOBS["stream_daily_indicators"](
        spark, data, landing=str(tmp_path / "bars")
    )
    assert collect_column(indicators_df, "late") == [False, False]
    alerts_df = JOBS["stream_band_alerts"](
        spark, data, landing=str(tmp_path / "quotes")
    )
    assert collect_column(alerts_df, "seq") == [0]


def test_equity_signals_expire_and_reflect_corrections(feeder):
    run_stream = feeder(
        "stream_equity_screen", "equity_bars", watchlist_lines=[(1, "A"), (2, "B")]
    )
    unchanged_signal = ("EMA_50", "B", 2, day(4))
    assert collect_rows(run_stream(*bars("A", [9] * 5), *bars("B", [9] * 5)))[0] == (
        "EMA_50",
        "A",
        1,
        day(4),
    )
    assert collect_rows(run_stream(make_bar("A", day(5), 90))) == [unchanged_signal]
    corrected_signals = [("EMA_50", "A", 1, day(5)), unchanged_signal]
    assert (
        collect_rows(run_stream(make_bar("A", day(5), 9, fetched_at=day(9))))
        == corrected_signals
    )
    assert (
        collect_rows(run_stream(make_bar("A", day(5), 90, fetched_at=day(8))))
        == corrected_signals
    )


def test_malformed_payload_is_quarantined_without_removing_signals(
    spark, feeder, tmp_path
):
    run_stream = feeder("stream_crypto_screen", "crypto_payloads", coin_list=[(1, "A")])
    signals = collect_rows(run_stream(make_payload(1, "A", make_history_json([3] * 5))))
    assert len(signals) == 2
    malformed_payload = make_payload(2, "A", '{"Data":', fetched_at=day(9))
    assert collect_rows(run_stream(malformed_payload, malformed_payload)) == signals
    quarantine_table = Outputs(spark, str(tmp_path / "out")).table("payload_quarantine")
    assert collect_rows(quarantine_table.read()) == [(2, "A", "malformed")]


def test_crypto_stream_supports_batch_screen_options(spark, feeder, tmp_path):
    options = {"quote": "EUR", "multiple": 3, "n_bars": 6}
    run_stream = feeder("stream_crypto_screen", "crypto_payloads", coin_list=[(1, "A")])
    payloads = [
        make_payload(1, "A", make_history_json([500] * 9 + [3] * 12), currency="EUR"),
        make_payload(2, "A", make_history_json([90, 3, 3] * 3, 21), day(40), "EUR"),
        make_payload(3, "A", make_history_json(range(50, 10, -1)), day(40)),
    ]
    assert run_stream(payloads[0], **options).isEmpty()
    full_data = write_inputs(
        tmp_path / "whole", coin_list=[(1, "A")], crypto_payloads=payloads
    )
    expected = collect_rows(JOBS["crypto_screen"](spark, full_data, **options))
    assert collect_rows(run_stream(*payloads[1:], **options)) == expected != []


def test_late_bars_are_flagged_and_do_not_update_state(feeder):
    run_stream = feeder("stream_daily_indicators", "equity_bars")
    run_stream(make_bar("A", day(0), 10), make_bar("A", day(2), None))
    run_stream(
        make_bar("A", day(1), 500, fetched_at=day(3)),
        make_bar("A", day(2), 500, fetched_at=day(3)),
    )
    indicators_df = run_stream(make_bar("A", day(3), 20))
    old_weight, new_weight = (49 / 51) ** 2, 2 / 51
    expected_ema = pytest.approx(
        (old_weight * 10 + new_weight * 20) / (old_weight + new_weight)
    )
    assert collect_column(indicators_df, "late", "fetched_at") == [
        False,
        False,
        True,
        True,
        False,
    ]
    assert collect_column(indicators_df, "ema_50", "fetched_at") == [
        10,
        10,
        None,
        None,
        expected_ema,
    ]


def test_hourly_bars_allow_exactly_ten_minutes_of_lateness(spark, feeder, tmp_path):
    run_stream = feeder("stream_quote_bars", "spot_quotes")
    first_quote = quote(1, minute(30), 5.0)
    run_stream(first_quote)
    boundary_quote = quote(2, minute(1), 7.0, received_at=minute(70))
    late_quote = quote(
        3, minute(59), 9.0, received_at=day(0, minutes=70, microseconds=1)
    )
    result_df = run_stream(first_quote, boundary_quote, late_quote)
    assert collect_rows(result_df) == [("AAA", "USD", "", day(0), 7, 7, 5, 5, 2)]
    late_df = Outputs(spark, str(tmp_path / "out")).table("late_quotes").read()
    assert collect_column(late_df, "seq") == [3]


def test_band_alerts_persist_per_coin_state_across_batches(feeder):
    history = [make_payload(1, "AAA", make_history_json([100]))]
    run_stream = feeder(
        "stream_band_alerts",
        "spot_quotes",
        coin_list=[(1, "AAA")],
        crypto_payloads=history,
    )
    run_stream(quote(1, minute(5), 100.0))
    stale_exit_quote = quote(2, minute(4), 200.0)
    run_stream(stale_exit_quote)
    alerts_df = run_stream(
        *(quote(seq, minute(5), price) for seq, price in [(3, 101), (4, 200), (5, 99)])
    )
    assert collect_column(alerts_df, "seq", "seq") == [1, 5]


def test_late_quote_merges_two_sessions(feeder):
    run_stream = feeder("stream_feed_sessions", "spot_quotes")
    first_quote = quote(1, minute(0), 1.0)
    assert run_stream(first_quote, quote(2, minute(60), 1.0)).count() == 2
    merged_df = run_stream(first_quote, quote(3, minute(30), 1.0, received_at=day(400)))
    assert collect_rows(merged_df) == [("AAA", "USD", "", minute(0), minute(60), 3)]


def test_replayed_stream_resumes_from_landing_directory(spark, tmp_path):
    data = write_inputs(
        tmp_path / "data", watchlist_lines=[(1, "A")], equity_bars=bars("A", [9] * 4)
    )
    output = str(tmp_path / "out")
    landing = tmp_path / "landing"
    assert JOBS["stream_equity_screen"](spark, data, output).isEmpty()
    write_input(landing / "next.parquet", "equity_bars", [make_bar("A", day(4), 9)])
    signals_df = JOBS["stream_equity_screen"](spark, data, output, str(landing))
    assert collect_rows(signals_df) == [("EMA_50", "A", 1, day(4))]
    assert Outputs(spark, output).table("corrected_stocks").read().isEmpty()


def test_running_stream_processes_backlog_one_file_per_batch(
    spark, no_data, tmp_path, configure
):
    configure(BATCH_FILES_SETTING, 1)
    output = str(tmp_path / "out")
    landing = tmp_path / "landing"
    for n in range(12):
        write_input(landing / f"{n}.parquet", "spot_quotes", [quote(n, minute(n), 1.0)])
    outputs = Outputs(spark, output)
    with ThreadPoolExecutor() as pool:
        job = JOBS["stream_feed_sessions"]
        future = pool.submit(
            job, spark, no_data, output, str(landing), every="10 milliseconds"
        )
        while not future.done() and not outputs.table("feed_sessions").holds_batch(11):
            time.sleep(0.2)
        for query in spark.streams.active:
            query.processAllAvailable()
            query.stop()
    assert collect_rows(future.result()) == [
        ("AAA", "USD", "", minute(0), minute(11), 12)
    ]
    assert outputs.table("feed_sessions").superseded_folders()


def test_rejects_landing_files_with_wrong_schema(spark, no_data, tmp_path):
    write_input(tmp_path / "wrong.parquet", "coin_list", [(1, "A")])
    with pytest.raises(InputError, match="lacks the required columns: seq"):
        JOBS["stream_latest_quote"](spark, no_data, landing=str(tmp_path))
