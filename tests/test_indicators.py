"""Test the indicator operators against worked examples and pandas reference values."""

import subprocess
import sys
from fractions import Fraction

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, size, when

from barsieve.operators import relay
from barsieve.operators.restarts import with_windowed_indicators
from barsieve.operators.rolling import with_price_change, with_sma, with_stochastic
from barsieve.operators.segments import SEGMENT_ROWS_SETTING
from barsieve.operators.series import get_last_rows, get_latest_n_rows
from barsieve.operators.smoothing import (
    Ema,
    Rsi,
    pack_state,
    with_adjusted_mean,
    with_ema,
    with_smoothed_from_state,
    with_rsi,
    with_smoothed,
    with_smoothed_any_length,
)
from barsieve.sources.scratch import spill
from tests.build import make_price_df, random_prices
from tests.by_pandas import pandas_ema, pandas_rsi
from tests.compare import assert_close, collect_column, to_utc_arrow, collect_rows

WITHOUT_GAP = [10, 11, 13, 12, 12, 15, 14, 16]
WITH_GAP = [10, 11, 13, 12, None, 15, 14, 16]
_ = None


@pytest.mark.parametrize(
    ("prices", "name", "expected"),
    [
        (WITHOUT_GAP, "sma_3", [_, _, 11.333333, 12, 12.333333, 13, 13.666667, 15]),
        (WITH_GAP, "sma_3", [_, _, 11.333333, 12, _, _, _, 15]),
        (
            WITHOUT_GAP,
            "ema_4",
            [10, 10.4, 11.44, 11.664, 11.7984, 13.07904, 13.447424, 14.468454],
        ),
        (
            WITH_GAP,
            "ema_4",
            [10, 10.4, 11.44, 11.664, 11.664, 13.419789, 13.651874, 14.591124],
        ),
        (WITHOUT_GAP, "rsi", [_, _, _, 64, 64, 89.504373, 66.092573, 81.001206]),
        (WITH_GAP, "rsi", [_, _, _, 64, _, _, 41.558442, 71.518987]),
        (
            WITHOUT_GAP,
            "mean",
            [_, _, 11.736842, 11.846154, 11.905213, 13.03609, 13.377368, 14.287074],
        ),
        (WITHOUT_GAP, "raw", [_, _, 100, 50, 0, 100, 66.666667, 100]),
        (WITHOUT_GAP, "k", [_, _, _, 75, 25, 50, 83.333333, 83.333333]),
        (WITHOUT_GAP, "d", [_, _, _, _, 50, 37.5, 66.666667, 83.333333]),
        (WITH_GAP, "gain", [_, 1, 2, 0, _, _, 0, 2]),
        (WITH_GAP, "loss", [_, 0, 0, 1, _, _, 1, 0]),
    ],
)
def test_indicators_match_worked_examples(spark, prices, name, expected):
    bars = (
        make_price_df(spark, {"A": prices})
        .transform(with_price_change)
        .transform(with_sma, [3])
        .transform(with_ema, 4)
        .transform(with_rsi, 3)
        .transform(with_adjusted_mean, "mean", 2, 3)
        .transform(with_stochastic, 3, 2, 2)
    )
    assert_close(collect_column(bars, name), expected, atol=1e-6)


@pytest.mark.parametrize("missing", [0, 0.2])
def test_long_series_do_not_overflow_or_drift(spark, missing):
    prices = random_prices(60_000, missing)
    if missing:
        prices[:50] = [None] * 50
        prices[20_000:29_000] = [None] * 9000
    indicators = [Ema(5), Ema(200), Ema(1000), Rsi(2, "rsi_2"), Rsi(14)]
    bars = with_adjusted_mean(make_price_df(spark, {"A": prices}), "mean", 13, 14)
    result = to_utc_arrow(with_smoothed(bars, indicators).orderBy("ts")).to_pandas()
    for span in (5, 200, 1000):
        assert_close(result[f"ema_{span}"], pandas_ema(prices, span))
    assert_close(result["rsi_2"], pandas_rsi(prices, 2))
    assert_close(result["rsi"], pandas_rsi(prices, 14))
    assert_close(
        result["mean"], pd.Series(prices, dtype=float).ewm(13, min_periods=14).mean()
    )


@pytest.mark.parametrize("scale", [1e-60, 1, 1e60])
def test_rsi_matches_pandas_at_extreme_price_scales(spark, scale):
    prices = [price * scale for price in random_prices(14_000, 0)]
    bars = make_price_df(spark, {"A": prices})
    assert_close(collect_column(with_rsi(bars), "rsi"), pandas_rsi(prices, 14))


def test_ema_and_rsi_match_reference_recurrences_exactly(spark):
    prices = [round(price, 2) + n % 2 for n, price in enumerate(random_prices(300, 0))]
    emas = prices[:1]
    rsis = []
    gains = 0.0
    losses = 0.0
    for prev_price, price in zip(prices, prices[1:]):
        emas.append(((1 - 2 / 51) * emas[-1] + 2 / 51 * price) / (1 - 2 / 51 + 2 / 51))
        gains = gains * (13 / 14) + max(price - prev_price, 0)
        losses = losses * (13 / 14) + max(prev_price - price, 0)
        rsis.append(100 * gains / (gains + losses))
    bars = with_smoothed(make_price_df(spark, {"A": prices}), [Ema(50), Rsi()])
    assert collect_column(bars, "ema_50") == emas
    assert collect_column(bars, "rsi")[14:] == rsis[13:]


@pytest.mark.parametrize("n_bars", [None, 30])
def test_values_are_independent_of_later_bars_other_symbols_and_batch_size(
    spark, configure, n_bars
):
    def compute_first_bars(prices):
        bars = make_price_df(spark, prices)
        indicators = [Ema(50), Rsi()]
        if n_bars:
            bars = with_windowed_indicators(bars, indicators, n_bars)
        else:
            bars = with_smoothed(bars, indicators)
        return collect_rows(bars.where("symbol = 'M' AND bar_no <= 100"))

    prices = random_prices(500, 0.1)
    expected = compute_first_bars({"M": prices[:100]})
    others = {
        name: random_prices(90, 0.1, seed) for seed, name in enumerate("ABCDEFGHUVWXYZ")
    }
    assert compute_first_bars({"M": prices, **others}) == expected
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 2)
    assert compute_first_bars({"M": prices, **others}) == expected


@pytest.mark.parametrize("still", [[], [None] * 1500, [7.0] * 1500])
def test_blockwise_smoothing_matches_single_pass_exactly(
    spark, configure, monkeypatch, still
):
    prices = (
        [None] * 3 + random_prices(9000, 0.2) + still + random_prices(1000, 0.2, seed=1)
    )
    bars = make_price_df(spark, {"long": prices, "short": WITHOUT_GAP})
    indicators, spills = [Ema(9), Rsi(5)], []
    monkeypatch.setattr(
        relay, "spill", lambda df: spills.append(spill(df)) or spills[-1]
    )
    configure(SEGMENT_ROWS_SETTING, 1000)
    blockwise_df = with_smoothed_any_length(bars, indicators, block_rows=700)
    assert collect_rows(blockwise_df) == collect_rows(with_smoothed(bars, indicators))
    blocks, *iterations = spills
    assert blocks.agg(F.max(size("bars"))).first()[0] == 700
    assert 2 < len(iterations) <= 5 if still else len(iterations) == 2


def test_million_bar_series_is_processed_in_blocks(spark, monkeypatch):
    spills = []
    monkeypatch.setattr(
        relay, "spill", lambda df: spills.append(spill(df)) or spills[-1]
    )
    price = when(col("id") % 10 != 3, 100.0 + col("id") * 7919 % 1009 / 100)
    bars = spark.range(1_000_000).withColumns({"symbol": lit("A"), "price": price})
    result = with_ema(bars.withColumnRenamed("id", "ts"), 200).select(
        "ts", "price", "ema_200"
    )
    result = result.toArrow().sort_by("ts")
    emas, old_weight, alpha = [100.0], 1.0, 2 / 201
    for price in result["price"].to_pylist()[1:]:
        old_weight *= 1 - alpha
        next_ema = price and (old_weight * emas[-1] + alpha * price) / (
            old_weight + alpha
        )
        emas.append(next_ema or emas[-1])
        old_weight = 1.0 if price else old_weight
    assert np.array_equal(result["ema_200"], emas)
    blocks, *iterations = spills
    assert (blocks.count(), len(iterations)) == (31, 2)


def test_windowed_indicators_match_truncated_series_exactly(spark):
    prices = random_prices(120, 0.1)
    indicators = [Ema(50), Rsi()]
    windows = {f"{end:03d}": prices[max(0, end - 40) : end] for end in range(1, 121)}
    expected_df = get_last_rows(
        with_smoothed(make_price_df(spark, windows), indicators)
    )
    windowed_df = with_windowed_indicators(
        make_price_df(spark, {"A": prices}), indicators, 40
    )
    for name in ("ema_50", "rsi"):
        assert collect_column(windowed_df, name) == collect_column(
            expected_df, name, "symbol"
        )


def test_flat_prices_give_exact_values(spark):
    varying = random_prices(30, 0)
    prices = {"flat": [0.1] * 40, "frozen": varying + [varying[-1]] * 30_000}
    prices |= {"rising": list(range(40)), "falling": list(range(40, 0, -1))}
    bars = with_smoothed(make_price_df(spark, prices), [Ema(200), Rsi()]).where(
        "bar_no >= 30"
    )
    rows = (
        bars.groupBy("symbol").agg(collect_set("ema_200"), collect_set("rsi")).collect()
    )
    emas, rsis = ({row[0]: row[index] for row in rows} for index in (1, 2))
    assert emas["flat"] == [0.1]
    assert (rsis["flat"], rsis["rising"], rsis["falling"]) == ([], [100], [0])
    assert rsis["frozen"] == [pytest.approx(pandas_rsi(varying, 14)[-1])]


@pytest.mark.parametrize("periods", [[1], [7], [6, 15], [50, 100, 150, 200]])
def test_sma_retains_precision_after_extreme_price_drop(spark, periods):
    prices = [1e15] * 20 + [
        price and price * 1e-9 for price in random_prices(700, 0.002)
    ]
    result = to_utc_arrow(
        with_sma(make_price_df(spark, {"A": prices}), periods).orderBy("ts")
    )
    for n in periods:
        windows = np.lib.stride_tricks.sliding_window_view(
            np.array(prices, dtype=float), n
        )
        assert_close(
            result[f"sma_{n}"].to_pylist(),
            [_] * (n - 1) + list(windows.mean(1)),
            atol=0,
        )


@pytest.mark.parametrize("n", [1, 2, 17])
def test_windowed_indicators_ignore_bars_before_window(spark, n):
    prices = [1e30, -1e30] + random_prices(60, 0.3) + [None] * 40 + [5.0] * 40 + [6.0]
    result = with_windowed_indicators(
        make_price_df(spark, {"A": prices}), [Ema(9), Rsi(3)], n
    )
    windows = [prices[max(0, end - n) : end] for end in range(1, len(prices) + 1)]
    assert_close(
        collect_column(result, "ema_9"),
        [pandas_ema(window, 9)[-1] for window in windows],
    )
    assert_close(
        collect_column(result, "rsi"), [pandas_rsi(window, 3)[-1] for window in windows]
    )


PRICES = st.lists(
    st.sampled_from([None, -3.0, 0.0, 1.0, 2.5, 1000.0]), min_size=1, max_size=25
)


@settings(max_examples=6, deadline=None, database=None, derandomize=True)
@given(st.lists(st.tuples(PRICES, PRICES), min_size=20, max_size=20))
def test_resuming_from_state_matches_single_pass(spark, splits):
    indicators = [Ema(4), Rsi(3)]
    first_batch, second_batch = (
        make_price_df(spark, {f"{n:02d}": pair[part] for n, pair in enumerate(splits)})
        for part in (0, 1)
    )
    state = get_last_rows(
        with_smoothed(first_batch, indicators, keep_state=True)
    ).select("symbol", pack_state(indicators).alias("state"))
    resumed = with_smoothed_from_state(
        second_batch.join(state, "symbol"), indicators, "state"
    )
    result = to_utc_arrow(
        resumed.orderBy("symbol", "ts").select("ema_4", "rsi")
    ).to_pandas()
    assert_close(
        result["ema_4"], np.hstack([pandas_ema(a + b, 4)[len(a) :] for a, b in splits])
    )
    assert_close(
        result["rsi"], np.hstack([pandas_rsi(a + b, 3)[len(a) :] for a, b in splits])
    )


def test_stochastic_rsi_matches_exact_fractions_after_extreme_price_drop(spark):
    prices = random_prices(30, 0) + [
        price / 1e6 for price in random_prices(40, 0, seed=1)
    ]
    exact_prices = list(map(Fraction, prices))
    gains = 0
    losses = 0
    rsi = []
    for prev_price, price in zip(exact_prices, exact_prices[1:]):
        gains = gains * Fraction(13, 14) + max(price - prev_price, 0)
        losses = losses * Fraction(13, 14) + max(prev_price - price, 0)
        rsi.append(100 * gains / ((gains + losses) or 1))
    bars = with_stochastic(with_rsi(make_price_df(spark, {"A": prices})), column="rsi")
    for end, actual in list(enumerate(collect_column(bars, "raw")))[30:]:
        window = rsi[end - 14 : end]
        rsi_range = max(window) - min(window)
        # The RSI is nearly constant, so dividing by its range amplifies floating-point error.
        tolerance = float(100 * 1e-13 / rsi_range)
        assert actual == pytest.approx(
            100 * (window[-1] - min(window)) / rsi_range, abs=tolerance
        )


def test_ema_over_latest_n_rows_starts_at_first_retained_bar(spark):
    bars = with_ema(get_latest_n_rows(make_price_df(spark, {"A": WITHOUT_GAP}), 3), 4)
    assert_close(collect_column(bars, "ema_4"), pandas_ema(WITHOUT_GAP[-3:], 4))


@pytest.mark.parametrize("indicator", [Ema, Rsi])
def test_rejects_period_of_one(indicator):
    with pytest.raises(ValueError, match="above 1"):
        indicator(1)


def test_indicators_unpickle_without_package_installed(tmp_path):
    script = "import pickle, sys; sys.modules['barsieve'] = None; pickle.load(sys.stdin.buffer)"
    pickled = cloudpickle.dumps([Ema(50), Rsi()])
    subprocess.run(
        [sys.executable, "-c", script], input=pickled, cwd=tmp_path, check=True
    )
