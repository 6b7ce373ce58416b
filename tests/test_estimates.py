"""Test that sketch estimates stay within their error bounds relative to exact results."""

import numpy as np
import pytest

from barsieve.plans.indicators.sql import DAILY_RSI_SQL
from barsieve.plans.quality.quotes import DELAY_QUANTILES, quote_delay_quantiles
from barsieve.plans.research.market import (
    RSI_QUANTILES,
    rsi_daily_quantiles,
    signalled_symbols_estimate,
)
from barsieve.plans.research.sql import RULE_FLAGS
from barsieve.plans.sql import QUOTES
from tests.build import make_bar, day, write_inputs
from tests.compare import to_utc_arrow, run_sql


@pytest.fixture(scope="module")
def many_stocks(tmp_path_factory):
    """Write bars across a year boundary for enough symbols to force the sketches to approximate."""
    walks = 100 + np.random.default_rng(5).normal(size=(20_000, 18)).cumsum(axis=1)
    days = [day(n - 16) for n in range(18)]
    rows = [
        make_bar(f"S{n}", *pair)
        for n, walk in enumerate(walks)
        for pair in zip(days, walk)
    ]
    return write_inputs(tmp_path_factory.mktemp("many"), equity_bars=rows)


@pytest.fixture(scope="module")
def many_quotes(data_root):
    return str(data_root / "sf0.1")


def assert_quantiles(estimate, values, quantiles, rank_error):
    values = np.sort(values)
    for name, quantile in quantiles.items():
        min_rank, max_rank = np.searchsorted(
            values, [estimate[name] - 1e-9, estimate[name] + 1e-9]
        )
        assert min_rank < max_rank
        assert (
            min_rank / len(values) - rank_error
            <= quantile
            <= max_rank / len(values) + rank_error
        )


@pytest.mark.parametrize("source", ["messy_data", "many_stocks"])
def test_rsi_quantiles(spark, request, source):
    data = request.getfixturevalue(source)
    estimates = (
        to_utc_arrow(rsi_daily_quantiles(spark, data)).to_pandas().set_index("ts")
    )
    rsi_by_day = run_sql(DAILY_RSI_SQL, data).to_pandas().dropna().groupby("ts")["rsi"]
    assert estimates["n_symbols"].to_dict() == rsi_by_day.size().to_dict()
    for ts, values in rsi_by_day:
        assert_quantiles(estimates.loc[ts], values, RSI_QUANTILES, 0.01)


@pytest.mark.parametrize("source", ["messy_data", "many_quotes"])
def test_delay_quantiles(spark, request, source):
    data = request.getfixturevalue(source)
    key = ["exchange", "quote_date"]
    estimates = (
        to_utc_arrow(quote_delay_quantiles(spark, data)).to_pandas().set_index(key)
    )
    delay_sql = f"SELECT *, ts::DATE AS quote_date, epoch(received_at - ts) AS delay FROM ({QUOTES})"
    groups = run_sql(delay_sql, data).to_pandas().groupby(key)["delay"]
    assert estimates["n_quotes"].to_dict() == groups.size().to_dict()
    assert estimates["max_delay"].to_dict() == pytest.approx(groups.max().to_dict())
    for group, values in groups:
        assert_quantiles(estimates.loc[group], values, DELAY_QUANTILES, 0.002)


@pytest.mark.parametrize("source", ["messy_data", "many_stocks"])
def test_distinct_symbol_counts(spark, request, source):
    data = request.getfixturevalue(source)
    exact_sql = f"""
        SELECT rule_name, period, count(*) AS n_hits, count(DISTINCT symbol) AS n_symbols FROM (
            SELECT *, unnest([strftime(ts, '%Y-%m'), strftime(ts, '%Y'), 'all']) AS period
            FROM ({RULE_FLAGS}) WHERE hit
        ) GROUP BY ALL ORDER BY ALL
    """
    expected = run_sql(exact_sql, data)
    actual = to_utc_arrow(
        signalled_symbols_estimate(spark, data).orderBy("rule_name", "period")
    )
    assert actual.drop_columns("n_symbols").equals(expected.drop_columns("n_symbols"))
    approx_counts = pytest.approx(expected["n_symbols"].to_pylist(), rel=0.05, abs=2)
    assert actual["n_symbols"].to_pylist() == approx_counts
