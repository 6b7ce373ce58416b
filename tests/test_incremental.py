"""Compare incrementally updated screen state with a full recompute for varying batch sizes."""

import random

from pyspark.sql import functions as F
from pyspark.sql.functions import col

from barsieve.operators.incremental import STATE_TYPE, advanced
from barsieve.operators.screening import (
    evaluate_daily_rules,
    evaluate_latest,
    evaluate_states,
    with_weekly_flag,
)
from barsieve.operators.series import WEEKS, collect_bars, get_last_rows
from barsieve.operators.weekly import get_weekly_prices, with_stochastic_rsi
from barsieve.profiles import EQUITY
from barsieve.sources.tables import StoredTable
from tests.build import day, make_df, random_prices
from tests.compare import assert_same_rows, to_utc_arrow, collect_rows

N_STEPS = 4


def test_each_incremental_update_matches_full_recompute(spark, tmp_path):
    rng, rows = random.Random(10), []
    for symbol_id in range(300):
        sizes = [rng.choice((1, 12, 250, 300))] + rng.choices(
            (0, 1, 1, 2, 9, 200), k=N_STEPS - 1
        )
        steps = [step for step, size in enumerate(sizes) for _ in range(size)]
        prices = random_prices(len(steps), rng.choice((0, 0.02, 0.5)), symbol_id)
        day_offset = 0
        for step, price in zip(steps, prices):
            day_offset += 20 if step and rng.random() < 0.02 else 1
            rows.append((f"S{symbol_id}", day(day_offset), price, step))
    bars_df = make_df(
        spark, rows, "symbol string, ts timestamp, price double, step bigint"
    )

    schema = f"symbol string, state {STATE_TYPE}"
    state_table = StoredTable(spark, str(tmp_path), schema, ("symbol",))
    for step in range(N_STEPS):
        batch_df = collect_bars(bars_df.filter(col("step") == step)).join(
            state_table.read(), "symbol", "left"
        )
        state_table.upsert(
            batch_df.withColumn("state", advanced(col("state"), col("bars"), EQUITY))
        )
        history_df = bars_df.filter(col("step") <= step).drop("step")
        actual_df = evaluate_states(state_table.read(), EQUITY)
        assert collect_rows(actual_df) == collect_rows(
            evaluate_latest(history_df, EQUITY)
        )

        # Stateless window functions over the full daily and weekly history give the same result.
        weekly_df = get_last_rows(
            with_stochastic_rsi(get_weekly_prices(history_df)), WEEKS
        )
        joined_df = get_last_rows(evaluate_daily_rules(history_df, EQUITY)).join(
            weekly_df.drop("price", "bar_no"), "symbol"
        )
        expected = to_utc_arrow(
            with_weekly_flag(joined_df, EQUITY).select(actual_df.columns)
        )
        assert_same_rows(to_utc_arrow(actual_df), expected)
        assert all(any(expected[rule].to_pylist()) for rule in EQUITY.signals.values())
    sizes = (
        F.max(F.size(f"state.{name}")) for name in ("days.kept", "weeks.finished.rsis")
    )
    assert state_table.read().agg(*sizes).first() == (15, 18)
