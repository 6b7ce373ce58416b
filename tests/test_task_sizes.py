"""Partition counts scale with the number of bars, bounding task size without changing results."""

import math
import re

import pytest
from pyspark.sql import DataFrameWriter

from barsieve.catalog import JOBS
from barsieve.operators.tasks import TASK_ROWS_SETTING
from tests import build
from tests.compare import STATEMENTS, assert_same_rows, to_utc_arrow, run_sql

SYMBOLS, N_BARS, TASK_ROWS = "ABCD", 90, 24
REPARTITION_BY_NUM_PATTERN = (
    r"hashpartitioning\(symbol#[^)]*, (\d+)\), REPARTITION_BY_NUM"
)


@pytest.fixture(scope="module")
def data(tmp_path_factory):
    deliveries, payloads = [], []
    for seed, symbol in enumerate(SYMBOLS):
        prices = build.random_prices(N_BARS, 0.02, seed)
        deliveries += build.bars(symbol, prices)
        payloads.append(
            build.make_payload(
                seed, symbol, build.make_history_json(prices), build.day(N_BARS)
            )
        )
    return build.write_inputs(
        tmp_path_factory.mktemp("bars"),
        equity_bars=deliveries,
        watchlist_lines=list(enumerate(SYMBOLS)),
        crypto_payloads=payloads,
        coin_list=list(enumerate(SYMBOLS)),
    )


@pytest.fixture
def plans_in_small_tasks(spark, data, configure, monkeypatch, capsys):
    """Provide a runner that verifies a job and returns its write, checkpoint and result plans."""

    def patch_with_explain(cls, method_name, get_df):
        def explain_and_call(self, *args, **kwargs):
            get_df(self).explain()
            return original_method(self, *args, **kwargs)

        original_method = getattr(cls, method_name)
        monkeypatch.setattr(cls, method_name, explain_and_call)

    def run_job(job_name):
        job = JOBS[job_name]
        query = STATEMENTS.get(job_name)
        expected = run_sql(query, data) if query else to_utc_arrow(job(spark, data))
        configure(TASK_ROWS_SETTING, TASK_ROWS)
        configure("spark.sql.autoBroadcastJoinThreshold", -1)
        patch_with_explain(DataFrameWriter, "parquet", lambda writer: writer._df)
        patch_with_explain(type(spark.range(0)), "checkpoint", lambda df: df)
        result_df = job(spark, data)
        result_df.explain()
        assert expected.num_rows
        assert_same_rows(to_utc_arrow(result_df), expected)
        return capsys.readouterr().out.split("== Physical Plan ==")

    return run_job


def assert_sufficient_partitions(plans, column, n_shuffles=1):
    """Assert that the first plan computing `column` shuffles by symbol into enough partitions."""
    plan = next(plan for plan in plans if f" AS {column}#" in plan)
    partition_counts = [
        int(count) for count in re.findall(REPARTITION_BY_NUM_PATTERN, plan)
    ]
    assert len(partition_counts) >= n_shuffles
    assert min(partition_counts) >= math.ceil(len(SYMBOLS) * N_BARS / TASK_ROWS)


def test_signal_replay_scales_partitions(plans_in_small_tasks):
    assert_sufficient_partitions(
        plans_in_small_tasks("equity_signal_replay"), "week_price"
    )


def test_forward_returns_scales_partitions(plans_in_small_tasks):
    assert_sufficient_partitions(
        plans_in_small_tasks("signal_forward_returns"), "week_price"
    )


def test_coin_signal_changes_scales_partitions(plans_in_small_tasks):
    plans = plans_in_small_tasks("stream_coin_signal_changes")
    assert_sufficient_partitions(plans, "last_run")
    assert_sufficient_partitions(plans, "price")


def test_top_candidates_scales_partitions(plans_in_small_tasks):
    assert_sufficient_partitions(
        plans_in_small_tasks("daily_top_candidates"), "week_price"
    )


def test_backtest_scales_partitions(plans_in_small_tasks):
    plans = plans_in_small_tasks("signal_portfolio_backtest")
    assert_sufficient_partitions(plans, "week_price")
    assert_sufficient_partitions(plans, "is_sale")


def test_backfill_scales_partitions(plans_in_small_tasks):
    assert_sufficient_partitions(plans_in_small_tasks("outbox_backfill"), "week_price")


def test_revision_audit_scales_partitions(plans_in_small_tasks):
    assert_sufficient_partitions(
        plans_in_small_tasks("alert_revision_audit"), "n_revised", n_shuffles=3
    )
