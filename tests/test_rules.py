"""Tests for buy rules and weekly resampling, using cases small enough to check by hand."""

from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql.functions import col

from barsieve.functions import rules
from barsieve.operators.digest import collect_lists_per_signal
from barsieve.operators.screening import screen, find_unscreenable_symbols
from barsieve.operators.weekly import resample_weekly
from barsieve.profiles import CRYPTO, EQUITY
from barsieve.sources.inputs import SCHEMAS
from barsieve.sources.universe import create_universe, join_universe
from tests.build import day, make_df, make_price_df
from tests.compare import collect_rows

BOTH_BANDS = {"EMA_50", "EMA_200_vicinity"}

# Each case is (prices, expected equity signals, expected crypto signals), evaluated on the last bar.
CASES = {
    "flat": ([100] * 30, BOTH_BANDS, BOTH_BANDS),
    "rising": (list(range(100, 130)), set(), set()),
    "falling": (list(range(130, 100, -1)), {"RSI"}, {"RSI"}),
    "cross": ([100] * 20 + [90] * 4 + [110], {"EMA_200"}, {"EMA_200"}),
    "dip shorter than the lookback": ([100] * 21 + [90] * 3 + [110], set(), set()),
    "nine of thirteen above": (
        [100] * 20 + [99] * 5 + [101] * 9,
        BOTH_BANDS,
        BOTH_BANDS,
    ),
    "eight of thirteen above": (
        [100] * 20 + [99] * 6 + [101] * 8,
        {"EMA_50"},
        BOTH_BANDS,
    ),
    "between the two bands": ([100] * 29 + [102.5], set(), BOTH_BANDS),
    "too short": ([100] * 4, set(), set()),
    "just long enough": ([100] * 5, {"EMA_50"}, BOTH_BANDS),
    "too short for support": ([100] * 12, {"EMA_50"}, BOTH_BANDS),
    "just long enough for support": ([100] * 13, BOTH_BANDS, BOTH_BANDS),
    "last price missing": ([100] * 29 + [None], set(), set()),
    "always zero": ([0] * 30, set(), set()),
}


def run_screen(spark, prices_by_symbol, profile):
    universe_df = create_universe(spark, list(prices_by_symbol))
    return screen(
        join_universe(make_price_df(spark, prices_by_symbol), universe_df), profile
    )


@pytest.mark.parametrize(
    ("profile", "place"), [(EQUITY, 1), (CRYPTO, 2)], ids=["stock", "coin"]
)
def test_daily_rules(spark, profile, place):
    actual = {name: set() for name in CASES}
    for row in run_screen(
        spark, {name: case[0] for name, case in CASES.items()}, profile
    ).collect():
        actual[row.symbol].add(row.signal)
    assert actual == {name: case[place] for name, case in CASES.items()}


def test_profile_can_override_rules_and_thresholds(spark):
    profile = replace(
        EQUITY, signals={"wide": "near_ema_200"}, band=(0.9, 1.1), min_bars=2
    )
    signals_df = run_screen(spark, {"A": [100, 109], "B": [100, 112]}, profile)
    assert collect_rows(signals_df) == [("wide", "A", 1, day(1))]


def test_weekly_rule(spark):
    branches = {
        "band": [(10, 10), (20, 20), (16, 20), (18, 15), (0.1 + 0.2, 0.25)],
        "zero": [(0, 0), (0, 30), (0, None), (50, 0)],
        None: [(15, 20), (21, 20), (5, None), (None, None)],
    }
    rows = [(k, d, branch) for branch, pairs in branches.items() for k, d in pairs]
    stochastic_df = make_df(spark, rows, "k double, d double, expected string")
    actual = rules.stochastic_oversold_branch(col("k"), col("d"))
    assert stochastic_df.filter(~actual.eqNullSafe(col("expected"))).collect() == []


def test_weekly_bars_end_on_sunday_and_average_volume(spark):
    daily_bars = [
        ("A", day(0), 10, 12, 9, 11, 5.5, 100, day(20)),
        ("A", day(4), 11, 15, 10, 14, 7, 300, day(20)),
        ("A", day(6), 14, 14, 8, 9, None, 500, day(20)),
        ("A", day(15), 9, 10, 7, 8, 4, 50, day(20)),
    ]
    assert collect_rows(
        resample_weekly(make_df(spark, daily_bars, SCHEMAS["equity_bars"]))
    ) == [
        ("A", date(2024, 1, 7), 10, 15, 8, 9, 7, 300, 3),
        ("A", date(2024, 1, 14), *[None] * 6, 0),
        ("A", date(2024, 1, 21), 9, 10, 7, 8, 4, 50, 1),
    ]


def test_signal_lists_preserve_universe_order_and_include_empty_signals(spark):
    falling_prices = CASES["falling"][0]
    signals_df = run_screen(spark, {"ZZ": falling_prices, "AA": falling_prices}, CRYPTO)
    assert collect_rows(
        collect_lists_per_signal(signals_df, CRYPTO).drop("profile")
    ) == [
        ("EMA_200", "", 0, 1),
        ("EMA_200_vicinity", "", 0, 1),
        ("EMA_50", "", 0, 1),
        ("RSI", "ZZ AA", 2, 1),
    ]


def test_signal_lists_are_not_collected_into_single_row(spark, capsys):
    hits = [("RSI", "B", 2), ("RSI", "C", 1), ("EMA_50", "B", 2)]
    lists_df = collect_lists_per_signal(
        make_df(spark, hits, "signal string, symbol string, pos bigint"), CRYPTO
    )
    lists_df.explain()
    assert "collect_list" not in capsys.readouterr().out
    assert collect_rows(lists_df.drop("profile")) == [
        ("EMA_200", "", 0, 2),
        ("EMA_200_vicinity", "", 0, 2),
        ("EMA_50", "B", 1, 2),
        ("RSI", "C B", 2, 2),
    ]


def test_symbols_without_enough_bars_are_reported(spark):
    universe_df = create_universe(spark, ["A", "B", "C", "A"])
    bar_counts_df = make_df(
        spark, [("B", 4), ("C", 5), ("D", 1)], "symbol string, n_bars bigint"
    )
    assert collect_rows(
        find_unscreenable_symbols(universe_df, bar_counts_df, EQUITY)
    ) == [
        ("equity", "A", 0, "no_data"),
        ("equity", "B", 4, "short_history"),
    ]
