"""Test operators that split skewed groups against exact brute-force results."""

import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import lit

from barsieve.operators.graphs import find_connected_components, find_shortest_routes
from barsieve.operators.ranking import summarise_with_median, with_rank_counts
from barsieve.operators.segments import SEGMENT_ROWS_SETTING, dispatch_by_length
from barsieve.operators.smoothing import Ema, Rsi
from barsieve.operators.ticks import PAIR_TICKS, with_tick_indicators
from tests.build import day, make_df, random_prices
from tests.by_pandas import pandas_ema, pandas_rsi
from tests.compare import assert_close, to_utc_arrow, collect_rows

TICKS_SCHEMA = "seq bigint, symbol string, quote string, ts timestamp, price double"


def make_quote_burst(spark, prices):
    """Build a DataFrame of quotes for one trading pair, all with the same timestamp."""
    return make_df(
        spark,
        [(n, "A", "USD", day(0), price) for n, price in enumerate(prices)],
        TICKS_SCHEMA,
    )


def test_ticks_with_same_timestamp_are_split_into_equal_segments(spark, configure):
    configure(SEGMENT_ROWS_SETTING, 100)
    ticks = make_quote_burst(spark, [1.0] * 1050).union(
        make_df(spark, [(-1, "B", "USD", day(0), 1.0)], TICKS_SCHEMA)
    )
    result = dispatch_by_length(
        ticks,
        PAIR_TICKS,
        whole=lambda df, series: df.withColumn("segment", lit(-1)),
        segmented=lambda df, series: df,
    )
    assert collect_rows(result.select("seq", "segment")) == [
        (n, n // 100) for n in range(-1, 1050)
    ]


@pytest.mark.parametrize("segment_rows", [150, 9000, 1_000_000])
def test_tick_indicators_keep_state_across_segments_and_flat_prices(
    spark, configure, segment_rows
):
    configure(SEGMENT_ROWS_SETTING, segment_rows)
    varying = random_prices(20_000, 0)
    prices = (
        [varying[0]] * 500
        + varying
        + [varying[-1]] * 30_000
        + random_prices(2000, 0, seed=1)
    )
    ticks = with_tick_indicators(
        make_quote_burst(spark, prices), [200], [Ema(50), Ema(200), Rsi()]
    )
    result = to_utc_arrow(ticks.orderBy("seq")).to_pandas()
    expected_rsi = pandas_rsi(prices, 14).copy()
    # The reference gain and loss sums underflow while prices are flat; the true RSI is constant.
    expected_rsi[20_500:50_500] = expected_rsi[20_499]
    assert_close(result["rsi"], expected_rsi)
    assert_close(result["ema_50"], pandas_ema(prices, 50))
    assert_close(result["ema_200"], pandas_ema(prices, 200))
    assert_close(result["sma_200"], pd.Series(prices).rolling(200).mean())


def test_rank_counts_handle_ties_across_segments(spark, configure):
    configure(SEGMENT_ROWS_SETTING, 50)
    rng = random.Random(2)
    values = [rng.choice((1.0, rng.random() * 2, rng.randrange(4))) for _ in range(600)]
    df = make_df(
        spark,
        [("g", *row) for row in enumerate(values)],
        "g string, n bigint, v double",
    )
    ranked = with_rank_counts(df, ["g"], "v", "n").select(
        "n", "n_below", "n_above", "n_rows"
    )
    assert collect_rows(ranked) == [
        (
            n,
            sum(other < value for other in values),
            sum(other > value for other in values),
            600,
        )
        for n, value in enumerate(values)
    ]


def test_medians_are_exact(spark, configure):
    configure(SEGMENT_ROWS_SETTING, 100)
    rng = np.random.default_rng(3)
    groups = {
        "one": [4.0],
        "two": [1.0, 2.0],
        "two plateaus": [0.0] * 5000 + [8.0] * 5000,
        "mostly zero": [0.0] * 20_000 + list(rng.normal(size=20_001)),
        "heavy tails": list(rng.standard_cauchy(200_000)),
    } | {f"{n} values": list(rng.normal(size=n)) for n in (499, 500, 1001, 2002)}
    rows = [(name, value) for name in groups for value in [*groups[name], None]]
    summary = summarise_with_median(
        make_df(spark, rows, "g string, v double"), ["g"], "v"
    )
    assert collect_rows(summary) == sorted(
        (g, len(v), np.median(v)) for g, v in groups.items()
    )


def test_connected_components_of_path_star_and_random_graphs(spark):
    rng = random.Random(4)
    path = rng.sample(range(300), 300)
    edges = [*zip(path, path[1:]), *((699, n) for n in range(300, 700))]
    edges += [(rng.randrange(700, 1000), rng.randrange(700, 1000)) for _ in range(170)]
    roots = list(range(1000))
    for a, b in edges:
        low, high = sorted((roots[a], roots[b]))
        roots = [low if root == high else root for root in roots]
    result = find_connected_components(make_df(spark, edges, "a bigint, b bigint"))
    assert collect_rows(result) == [
        (node, root) for node, root in enumerate(roots) if node != root
    ]
    assert Counter(roots)[0] == 300


def test_shortest_routes_have_no_depth_limit_and_ignore_cycles(spark):
    path = ["USD", *(f"C{n:02d}" for n in range(1, 13))]
    edges = [(child, parent, 2.0) for parent, child in zip(path, path[1:])]
    edges += [(parent, child, 9.0) for parent, child in zip(path, path[1:])]
    edges += [
        ("FORK", "C05", 3.0),
        ("FORK", "TWIN", 1.0),
        ("TWIN", "C04", 1.0),
        ("X", "X", 1.0),
    ]
    markets = make_df(spark, edges, "symbol string, quote string, price double")
    assert collect_rows(find_shortest_routes(markets, "USD")) == [
        *((path[n], n, path[n - 1], 2.0**n) for n in range(1, 13)),
        ("FORK", 6, "C05", 96),
        ("TWIN", 5, "C04", 16),
    ]
