"""Test the shuffle and sort cost of a digest stream micro-batch, using synthetic bars."""

from barsieve.functions.periods import utc_date
from barsieve.operators.revisions import get_daily_versions, compute_run_states
from barsieve.profiles import EQUITY
from barsieve.sources.inputs import read_input
from barsieve.sources.outputs import Outputs
from barsieve.sources.scratch import spill
from barsieve.streaming.alerts import _StockScreenRunner
from tests.build import bars, make_price_df, write_inputs
from tests.test_plans import shuffle_records_written


def test_batch_evaluation_does_not_shuffle_individual_bars(spark, tmp_path, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.enabled", False)
    raw_bars = bars("A", [9.0] * 30) + bars("B", [7.0] * 30)
    data = write_inputs(
        tmp_path, equity_bars=raw_bars, watchlist_lines=[(1, "A"), (2, "B")]
    )
    runner = _StockScreenRunner(data, Outputs(spark, tmp_path / "out"))
    merged_df = spill(runner.merged(read_input(spark, data, "equity_bars"), 0))
    runs_df = runner.judged(merged_df, utc_date("fetched_at"))
    assert sorted(run.bar_no for run in runs_df.collect()) == sorted(
        [*range(1, 31)] * 2
    )
    assert max(shuffle_records_written(runs_df)) == 2


def test_run_states_plan_sorts_bars_once(spark, capsys):
    versions_df = get_daily_versions(
        make_price_df(spark, {"A": [9.0] * 3}), utc_date("ts"), ["ts"]
    )
    compute_run_states(versions_df, EQUITY).explain()
    assert capsys.readouterr().out.count("Sort [") == 1
