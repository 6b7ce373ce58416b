"""Compare scheduled, subscription and streaming alerts with full recomputes on synthetic data."""

import json
import random
from datetime import date

import pandas as pd
import pytest

from barsieve.catalog import JOBS
from barsieve.sources.outputs import Outputs
from barsieve.subscriptions import Subscription
from tests.build import (
    CSV_HEADER,
    make_bar,
    bars,
    day,
    make_history_json,
    make_payload,
    quote,
    random_prices,
    write_inputs,
)
from tests.by_pandas import (
    coin_signals,
    current_prices,
    pandas_rsi,
    read_pandas_input,
    stock_signals,
)
from tests.compare import assert_rows_are, collect_column, collect_rows
from tests.stopping import stopped_after_writes

SIGNALS = ["RSI", "EMA_200", "EMA_50", "EMA_200_vicinity", "weekly_stochRSI"]
SECTIONS = [(n, "equity", name, name, "-", ":") for n, name in enumerate(SIGNALS)] + [
    (n, "crypto", name, name, "-", ":") for n, name in enumerate(SIGNALS[:4], start=5)
]
RECOVERY_SECTION_HEADER = "RSI recovery\nNo longer oversold\nSymbols:\n"
WATCH_LIST = [(1, "C"), (2, "A"), (3, "B")]

# On the last bar, gains are 39 and losses are 91, so the RSI is exactly 30.
RSI_OF_THIRTY = [200] * 13 + [102, 141]


def body(hits, signals, order="CAB"):
    symbol_lines = (
        " ".join(symbol for symbol in order if (name, symbol) in hits)
        for name in signals
    )
    return "".join(
        f"{name}\n-\n:\n{symbols}\n\n" for name, symbols in zip(signals, symbol_lines)
    )


@pytest.fixture(scope="module")
def revised_inputs():
    """Build a backfill followed by daily fetches with late bars, corrections and a restatement."""
    rng, raw_bars, payloads = random.Random(3), [], []
    for seed, symbol in enumerate("ABCX"):
        prices = random_prices(300, 0.01, seed)
        for n, price in enumerate(prices):
            fetched_on = max(n, 270) + rng.choice((0,) * 8 + (3,)) * (n > 260)
            raw_bars += [
                make_bar(symbol, day(n), price, day(fetched_on, hours=n % 3))
            ] * (1 + n % 2)
            if n > 250 and rng.random() < 0.15:
                raw_bars.append(
                    make_bar(symbol, day(n), rng.uniform(80, 120), day(fetched_on + 2))
                )
            if symbol == "B" and n < 285:
                raw_bars.append(
                    make_bar(symbol, day(n), price and price * 1.1, day(285, hours=9))
                )
        for end in (280, 281, 284, 290):
            closes = [
                p and round(p * rng.uniform(0.97, 1.03), 2)
                for p in prices[end - 30 : end]
            ]
            payloads.append(
                make_payload(
                    -len(payloads),
                    symbol,
                    make_history_json(closes, end - 30),
                    day(end),
                )
            )
    payloads.append(make_payload(1, "A", "{", day(282)))
    lookups = {
        "watchlist_lines": WATCH_LIST,
        "coin_list": WATCH_LIST,
        "digest_sections": SECTIONS,
    }
    return lookups | {"equity_bars": raw_bars, "crypto_payloads": payloads}


def stock_runs(data):
    """Yield each fetch date, the watchlist prices as of that date and the symbols fetched on it."""
    raw_bars = read_pandas_input(data, "equity_bars").query("symbol != 'X'")
    fetched_on = raw_bars.fetched_at.dt.date
    for as_of in sorted(set(read_pandas_input(data, "equity_bars").fetched_at.dt.date)):
        snapshot = current_prices(raw_bars[fetched_on <= as_of])
        yield as_of, snapshot, set(raw_bars.symbol[fetched_on == as_of])


def coin_runs(payloads):
    closes = {}
    for fetched_at in sorted({payload[5] for payload in payloads}):
        for _, symbol, *_, text in (
            p for p in payloads if p[5] == fetched_at and p[6] != "{"
        ):
            records = json.loads(text)["Data"]["Data"]
            closes.setdefault(symbol, {}).update(
                (r["time"], r["close"]) for r in records
            )
        yield fetched_at.date(), {
            s: pd.Series(closes[s], dtype=float).sort_index() for s in "ABC"
        }


def test_rsi_threshold_is_inclusive_in_every_screen(spark, tmp_path):
    series = {f"S{n}": [price * n for price in RSI_OF_THIRTY] for n in (1, 2, 3, 5, 40)}
    rows = [row for symbol, prices in series.items() for row in bars(symbol, prices)]
    data = write_inputs(
        tmp_path,
        watchlist_lines=list(enumerate(series)),
        coin_list=list(enumerate(series)),
        equity_bars=[
            (*row[:-1], day(500)) for row in rows + bars("UNLISTED", range(450))
        ],
        crypto_payloads=[
            make_payload(n, s, make_history_json(series[s]))
            for n, s in enumerate(series)
        ],
    )
    for profile in ("equity", "crypto"):
        for name in (
            f"{profile}_screen",
            f"{profile}_signal_replay",
            f"stream_{profile}_screen",
        ):
            assert JOBS[name](spark, data).where("signal = 'RSI'").count() == len(
                series
            ), name


def test_appending_trigger_price_gives_rsi_of_30(spark, tmp_path):
    series = {symbol: random_prices(60, 0, seed) for seed, symbol in enumerate("ABC")}
    rows = [row for symbol, prices in series.items() for row in bars(symbol, prices)]
    data = write_inputs(tmp_path, watchlist_lines=WATCH_LIST, equity_bars=rows)
    triggers = collect_column(
        JOBS["next_bar_trigger_prices"](spark, data), "rsi_price", "symbol"
    )
    rsis = [
        pandas_rsi([*history, price], 14)[-1]
        for history, price in zip(series.values(), triggers)
    ]
    assert rsis == pytest.approx([30] * 3)


def test_chart_time_axis_is_computed_per_pair(spark, tmp_path):
    prices = [5.0, 1.0, 6.0, 9.0, 5.0] * 10
    quotes = [quote(n, day(0, seconds=n), price) for n, price in enumerate(prices)]
    data = write_inputs(
        tmp_path, spot_quotes=[*quotes, quote(-1, day(-3650), 1.0, "OLD")]
    )
    points_df = JOBS["price_chart_points"](spark, data, width=10)
    assert collect_column(points_df, "seq", "seq") == [
        n for n in range(-1, 50) if n % 5 != 2
    ]


def test_revision_audit_compares_each_run_with_latest_data(
    spark, tmp_path, revised_inputs
):
    data, expected = write_inputs(tmp_path, **revised_inputs), []
    latest_prices = current_prices(read_pandas_input(data, "equity_bars"))
    for as_of, snapshot, fetched_symbols in stock_runs(data):
        for symbol in fetched_symbols:
            original = snapshot[symbol]
            revised = latest_prices[symbol][: original.index[-1]]
            n_revised = (
                len(revised)
                - (original.fillna(-1) == revised[original.index].fillna(-1)).sum()
            )
            old_hits = stock_signals(original)
            new_hits = stock_signals(revised)
            statuses = {
                "confirmed": old_hits & new_hits,
                "retracted": old_hits - new_hits,
                "missed": new_hits - old_hits,
            }
            for status, names in statuses.items():
                expected += [
                    (as_of, symbol, n, original.index[-1], status, n_revised)
                    for n in names
                ]
    assert {row[4] for row in expected} == {"confirmed", "retracted", "missed"}
    assert_rows_are(JOBS["alert_revision_audit"](spark, data), expected)


def test_interrupted_digest_stream_resumes_with_new_input(
    spark, tmp_path, revised_inputs
):
    data = write_inputs(tmp_path / "all", **revised_inputs)
    output = str(tmp_path / "out")
    screens = [
        ("equity", "stock event", SIGNALS, stock_signals, stock_runs(data)),
        (
            "crypto",
            "crypto event",
            SIGNALS[:4],
            coin_signals,
            coin_runs(revised_inputs["crypto_payloads"]),
        ),
    ]
    expected = []
    for profile, subject, signals, evaluate, runs in screens:
        prev_hits = set()
        for as_of, snapshot, *_ in runs:
            hits = {
                (name, symbol)
                for symbol, prices in snapshot.items()
                for name in evaluate(prices)
            }
            if new_hits := hits - prev_hits:
                expected.append(
                    (
                        profile,
                        as_of,
                        len(hits),
                        len(new_hits),
                        subject,
                        body(hits, signals),
                    )
                )
            prev_hits = hits

    early_bars = [
        row for row in revised_inputs["equity_bars"] if row[-1] <= day(285, hours=5)
    ]
    early_inputs = revised_inputs | {"equity_bars": early_bars, "crypto_payloads": []}
    with stopped_after_writes(8, tmp_path):
        JOBS["stream_alert_digests"](
            spark, write_inputs(tmp_path / "early", **early_inputs), output
        )
    assert_rows_are(JOBS["stream_alert_digests"](spark, data, output), expected)


def test_scheduled_runs_apply_watchlist_changes_and_new_downloads(spark, tmp_path):
    inputs = {"equity_bars": [row for s in "ABCD" for row in bars(s, [9] * 5)]}
    inputs["digest_sections"], output = SECTIONS, str(tmp_path / "out")
    first_data = write_inputs(tmp_path / "1", watchlist_lines=WATCH_LIST, **inputs)
    download = (1, "B", day(7), f"{CSV_HEADER}\n2024-01-06,1,1,1,1,90,1\nbroken")
    new_watchlist = [(1, "D"), (2, "B"), (3, "C"), (4, "NEW")]
    second_data = write_inputs(
        tmp_path / "2",
        watchlist_lines=new_watchlist,
        equity_downloads=[download],
        **inputs,
    )

    def make_digest(symbols):
        return "stock event", body(
            {("EMA_50", symbol) for symbol in symbols}, SIGNALS, symbols
        )

    run_job = JOBS["equity_scheduled_run"]
    run_job(spark, first_data, output)
    for n_writes in (3, 3, 7):
        with stopped_after_writes(n_writes, tmp_path):
            run_job(spark, second_data, output)
    assert collect_rows(run_job(spark, second_data, output)) == [
        (1, date(2024, 1, 5), 3, 3, 0, *make_digest("CAB")),
        (2, date(2024, 1, 8), 2, 1, 2, *make_digest("DC")),
    ]
    table = Outputs(spark, output).table
    assert collect_column(table("outbox").read(), "body", "as_of") == [
        make_digest("CAB")[1],
        make_digest("DC")[1],
    ]
    assert collect_rows(table("equity_rejected").read()) == [
        ("equity", "NEW", 0, "no_data")
    ]
    assert collect_column(table("download_quarantine").read(), "line", "line") == [
        "broken"
    ]


@pytest.fixture
def two_markets(tmp_path):
    payloads = [
        make_payload(1, "A", make_history_json([200, *RSI_OF_THIRTY])),
        make_payload(2, "A", make_history_json([500] + [3] * 5), currency="EUR"),
        make_payload(3, "B", make_history_json([7] * 5), currency="EUR"),
    ]
    return write_inputs(
        tmp_path / "data",
        coin_list=WATCH_LIST[1:],
        crypto_payloads=payloads,
        watchlist_lines=[(1, "A")],
        equity_bars=bars("A", [200, *RSI_OF_THIRTY]),
        digest_sections=SECTIONS,
    )


def test_market_bar_count_and_signals_apply_per_subscription(
    spark, tmp_path, two_markets
):
    output = str(tmp_path / "out")
    monday = date(2024, 1, 1)
    subscriptions = [
        Subscription("turning", "crypto", ("RSI_recovery", "RSI")),
        Subscription("euro", "crypto", ("EMA_50",), quote="EUR"),
        Subscription("short", "crypto", ("EMA_50",), n_bars=5, quote="EUR"),
        Subscription("silent", "crypto", ("EMA_200",)),
        Subscription("stocks", "equity", ("weekly_stochRSI", "RSI_recovery")),
    ]
    expected = [
        ("euro", monday, 1, "crypto event", "EMA_50\n-\n:\nB\n\n"),
        ("short", monday, 2, "crypto event", "EMA_50\n-\n:\nA B\n\n"),
        (
            "stocks",
            date(2024, 1, 16),
            1,
            "stock event",
            f"{body((), SIGNALS[4:])}{RECOVERY_SECTION_HEADER}A\n\n",
        ),
        (
            "turning",
            monday,
            2,
            "crypto event",
            f"RSI\n-\n:\nA\n\n{RECOVERY_SECTION_HEADER}A\n\n",
        ),
    ]
    run_job = JOBS["alert_subscriptions_run"]
    assert collect_rows(run_job(spark, two_markets, output, subscriptions)) == expected
    rejected = collect_rows(
        Outputs(spark, output).table("subscription_rejected").read()
    )
    assert rejected == [(name, "B", 0, "no_data") for name in ("silent", "turning")]

    updated_config = tmp_path / "changed.json"
    updated_config.write_text(
        '[{"name": "euro", "profile": "crypto", "signals": ["EMA_200"]}]'
    )
    assert (
        collect_rows(run_job(spark, two_markets, output, str(updated_config)))
        == expected[1:]
    )
    with pytest.raises(ValueError, match="choose one or more"):
        Subscription("weekly coins", "crypto", ("weekly_stochRSI",))


def test_alert_runs_accept_market_and_signal_options(spark, two_markets):
    crypto_df = JOBS["crypto_alert_run"](
        spark, two_markets, quote="EUR", n_bars=5, signals="EMA_50"
    )
    assert crypto_df.first().body == "EMA_50\n-\n:\nA B\n\n"
    equity_df = JOBS["equity_alert_run"](spark, two_markets, signals="RSI_recovery")
    assert equity_df.first().body == f"{RECOVERY_SECTION_HEADER}A\n\n"
