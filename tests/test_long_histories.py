"""Test that blockwise processing of a symbol exactly matches a single-task computation."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, first

from barsieve.operators.long_histories import (
    evaluate_latest_blockwise,
    compute_moving_averages,
    with_smoothed_windows,
)
from barsieve.operators.screening import build_indicator_panel, evaluate_latest
from barsieve.operators.segments import SEGMENT_ROWS_SETTING
from barsieve.operators.smoothing import Ema
from barsieve.profiles import CRYPTO, EQUITY
from tests.build import day, make_df, make_price_df, random_prices
from tests.compare import collect_rows

BLOCK_ROWS = 5000
RECOVERY_PROFILE = replace(
    CRYPTO, signals={**CRYPTO.signals, "RSI_recovery": "rsi_recovery"}
)


@pytest.fixture(scope="module")
def hourly_prices(spark):
    """Build hourly prices: the last bars of 'split' span two blocks, and 'gappy' has weeks of
    null prices and missing bars.
    """
    with_gaps = (
        random_prices(7000, 0.3, seed=1)
        + [None] * 400
        + random_prices(7000, 0.3, seed=2)
    )
    histories = {
        "split": random_prices(3 * BLOCK_ROWS + 3, 0),
        "gappy": [None, *with_gaps, None],
        "short": random_prices(300, 0.1, seed=3),
    }
    rows = [
        (symbol, pos, day(21 * (n > 2000), hours=n), price)
        for pos, (symbol, prices) in enumerate(histories.items())
        for n, price in enumerate(prices)
    ]
    return make_df(
        spark, rows[::-1], "symbol string, pos bigint, ts timestamp, price double"
    )


@pytest.mark.parametrize(
    "profile", [EQUITY, RECOVERY_PROFILE], ids=["weekly rule", "daily rules"]
)
def test_blockwise_evaluation_of_latest_bar_matches_single_pass(
    hourly_prices, configure, profile
):
    configure(SEGMENT_ROWS_SETTING, 1000)
    blockwise_df = evaluate_latest_blockwise(
        hourly_prices, profile, block_rows=BLOCK_ROWS
    )
    expected_df = evaluate_latest(hourly_prices, profile)
    assert blockwise_df.columns == expected_df.columns
    assert collect_rows(blockwise_df, "symbol") == collect_rows(expected_df, "symbol")


def test_moving_averages_longer_than_a_segment_match_single_pass(
    hourly_prices, configure
):
    configure(SEGMENT_ROWS_SETTING, 170)
    blockwise_df = compute_moving_averages(hourly_prices, block_rows=BLOCK_ROWS)
    expected_df = build_indicator_panel(hourly_prices).drop("rsi")
    assert collect_rows(blockwise_df, "symbol", "ts") == collect_rows(
        expected_df, "symbol", "ts"
    )


def test_window_partition_contains_only_segment_lookback_and_first_bar(
    spark, configure
):
    def with_stats(df, series):
        first_bar_no = first("bar_no").over(series.so_far)
        return df.withColumns(
            {"n_held": count("*").over(series.whole), "first": first_bar_no}
        )

    configure(SEGMENT_ROWS_SETTING, 100)
    bars = with_smoothed_windows(
        make_price_df(spark, {"A": [1.0] * 1050}), [Ema(2)], 7, with_stats
    )
    assert collect_rows(bars.agg(count("*"), F.max("n_held"), F.max("first"))) == [
        (1050, 108, 1)
    ]
