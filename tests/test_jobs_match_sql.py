"""Compare every job that has an exact result with its reference SQL query."""

import pytest

from barsieve.catalog import JOBS
from barsieve.operators.segments import SEGMENT_ROWS_SETTING
from barsieve.operators.vectors import TILE_ROWS_SETTING
from tests.compare import STATEMENTS, assert_matches_sql

JOBS_THAT_SPLIT_GROUPS = [
    "equity_screen",
    "latest_indicator_snapshot",
    "daily_price_change",
    "daily_rsi",
    "price_stochastic",
    "support_forming",
    "tick_indicators",
    "minute_indicators",
    "quote_spikes",
    "quotes_in_usd",
    "quotes_against_daily_ema",
    "relative_strength_ranks",
    "signal_forward_returns",
    "stream_band_alerts",
    "comovement_groups",
]

EMPTY_INPUT_ROW_COUNTS = {
    "equity_scheduled_run": 1,
    "scheduled_alert_run": 1,
    "signal_lists": 9,
    "signal_cooccurrence": 6,
    "rsi_parameter_sweep": 16,
    "ema_band_sweep": 32,
}


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_matches_sql_on_sample_data(spark, small_data, name):
    assert assert_matches_sql(spark, name, small_data).num_rows > 0


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_matches_sql_on_messy_data(spark, messy_data, name):
    assert assert_matches_sql(spark, name, messy_data).num_rows > 0


@pytest.mark.parametrize("name", sorted(JOBS))
def test_row_count_on_empty_inputs(spark, no_data, name):
    assert len(JOBS[name](spark, no_data).collect()) == EMPTY_INPUT_ROW_COUNTS.get(
        name, 0
    )


@pytest.mark.parametrize("name", JOBS_THAT_SPLIT_GROUPS)
def test_matches_sql_with_small_segments_and_tiles(spark, messy_data, configure, name):
    configure(SEGMENT_ROWS_SETTING, 7)
    configure(TILE_ROWS_SETTING, 3)
    assert_matches_sql(spark, name, messy_data)
