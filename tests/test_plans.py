"""Test the physical plan properties that let jobs scale to large inputs."""

import re
from datetime import date

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, greatest, lit

from barsieve.catalog import JOBS
from barsieve.operators.joins import lookup_join
from barsieve.operators.segments import SEGMENT_ROWS_SETTING
from barsieve.plans.prices import read_listed_stock_prices, read_stock_universe
from barsieve.sources import bar_table
from barsieve.sources.crypto_json import parse_and_validate_payloads
from barsieve.sources.equity_bars import filter_by_date_range
from barsieve.sources.inputs import read_input
from barsieve.sources.outputs import Outputs
from tests.build import bars, write_inputs

# These jobs end with an unpartitioned window over just one row per trading day.
JOBS_WITH_A_SMALL_GLOBAL_WINDOW = {
    "market_breadth",
    "missing_session_gaps",
    "equity_refetch_plan",
}

ANALYSIS_JOBS = sorted(
    name
    for name, job in JOBS.items()
    if not re.search("models|streaming", job.__module__)
)


def metric_values(df, name):
    """Return a metric's value from each plan node that reports it. Collect `df` first."""
    values = []
    nodes = [df._jdf.queryExecution().executedPlan()]
    for node in nodes:
        nodes += [node.children().apply(n) for n in range(node.children().size())]
        if node.metrics().contains(name):
            values.append(node.metrics().apply(name).value())
    return values


def shuffle_records_written(df):
    return metric_values(df, "shuffleRecordsWritten")


@pytest.fixture
def plan_of(spark, tiny_data, configure, capsys, monkeypatch):
    """Return a function that captures a job's physical plan with auto-broadcast disabled."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.maxMetadataStringLength", 1000)
    monkeypatch.setattr(Outputs, "publish", lambda self, name, df, partition_by=(): df)

    def explain(name):
        JOBS[name](spark, tiny_data).explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", ANALYSIS_JOBS)
def test_no_row_wise_udfs_cross_joins_or_forced_broadcasts(plan_of, name):
    plan = plan_of(name)
    # The only Python allowed is the Arrow UDF that restarts the averages per bar in crypto replays.
    assert not re.search(
        r"Python(?! \[restart)|InArrow|InPandas|Cartesian|Broadcast", plan
    )
    if name not in JOBS_WITH_A_SMALL_GLOBAL_WINDOW:
        assert not re.search(r"Sort \[.*\n.*Exchange SinglePartition", plan)


def test_equity_screen_reads_four_columns_and_shuffles_bars_twice(plan_of):
    plan = plan_of("equity_screen")
    (scan,) = (line for line in plan.splitlines() if "equity_bars.parquet" in line)
    assert "GreaterThanOrEqual(ts," in scan
    assert (
        "struct<symbol:string,ts:timestamp,adj_close:double,fetched_at:timestamp>"
        in scan
    )
    assert "partial_max_by" in plan
    # Expect three shuffles: bars by key, bars by symbol, and the watchlist by symbol.
    assert plan.count("Exchange") == 3 and "Window" not in plan


@pytest.mark.parametrize(
    ("threshold", "n_unlisted"), [("10MB", 0), ("1k", 30), (-1, 30)]
)
def test_unlisted_bars_are_not_shuffled(
    spark, tmp_path, configure, threshold, n_unlisted
):
    configure("spark.sql.autoBroadcastJoinThreshold", threshold)
    configure("spark.sql.adaptive.enabled", False)
    bar_rows = [row for n in range(2000) for row in bars(f"S{n}", [1.0] * 5)]
    watchlist = [(n, f"S{n}") for n in range(0, 2000, 20)]
    data_dir = write_inputs(tmp_path, equity_bars=bar_rows, watchlist_lines=watchlist)
    prices = read_listed_stock_prices(spark, data_dir)
    assert len(prices.collect()) == 500
    assert 500 <= max(shuffle_records_written(prices)) <= 500 + 5 * n_unlisted


def test_stored_equity_screen_does_not_shuffle_bars(
    spark, messy_data, tmp_path, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.enabled", False)
    configure(bar_table.BUCKETS_SETTING, 3)
    n_listed = read_stock_universe(spark, messy_data).count()
    for job in ("equity_bar_store", "equity_bar_upsert"):
        JOBS[job](spark, messy_data, str(tmp_path))
        signals = JOBS["stored_equity_screen"](spark, messy_data, str(tmp_path))
        assert signals.collect() and max(shuffle_records_written(signals)) == n_listed


def test_date_filter_on_stored_bars_prunes_year_partitions(
    spark, messy_data, configure, capsys
):
    configure("spark.sql.adaptive.enabled", False)
    configure("spark.sql.maxMetadataStringLength", 1000)
    bounds = {"first_day": date(2018, 3, 1), "last_day": date(2018, 12, 31)}
    full_df, pruned_df = (
        JOBS["equity_bar_store"](spark, messy_data, **kwargs) for kwargs in ({}, bounds)
    )
    assert sorted(pruned_df.collect()) == sorted(
        filter_by_date_range(full_df, *bounds.values()).collect()
    )
    pruned_df.explain()
    assert re.search(
        r"PartitionFilters: \[[^\]]*year#\d+ >= 2018", capsys.readouterr().out
    )
    assert metric_values(pruned_df, "numPartitions") == [1]


def test_building_screen_does_not_call_count_or_collect(spark, tiny_data, monkeypatch):
    for action in ("count", "collect"):
        monkeypatch.setattr(type(spark.range(0)), action, None)
    JOBS["equity_rule_history"](spark, tiny_data)


@pytest.mark.parametrize("name", ["equity_rule_history", "moving_average_panel"])
def test_smoothing_preserves_partitioning_and_windows_share_one_sort(plan_of, name):
    plan = plan_of(name)
    assert (plan.count("Exchange"), plan.count("Sort [")) == (2, 1)


def test_signal_replay_has_same_shuffle_count_as_screen(plan_of):
    assert plan_of("equity_signal_replay").count("Exchange") == 3


def test_crypto_screen_pushes_down_filters_and_parses_once(plan_of):
    plan = plan_of("crypto_screen")
    assert "EqualTo(quote,USD), EqualTo(timeframe,day)" in plan
    assert plan.count("parseJson") == 1


def test_coin_list_is_joined_before_payloads_are_parsed(plan_of):
    after_parsing, before_parsing = plan_of("crypto_screen_by_market").split(
        "parseJson"
    )
    assert "Join" in before_parsing and "Join" not in after_parsing


@pytest.mark.parametrize(
    ("name", "source"),
    [
        ("crypto_history_ingest", "crypto_payloads"),
        ("equity_csv_ingest", "equity_downloads"),
    ],
)
def test_ingest_reads_source_once(spark, tiny_data, monkeypatch, name, source):
    write_parquet = DataFrameWriter.parquet
    input_files = []

    def record_inputs_and_write(writer, *args, **kwargs):
        input_files.extend(path for path in writer._df.inputFiles() if source in path)
        write_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_inputs_and_write)
    JOBS[name](spark, tiny_data)
    assert len(input_files) == 1


def test_validation_and_flattening_share_one_json_parse(spark, tiny_data, capsys):
    parse_and_validate_payloads(
        read_input(spark, tiny_data, "crypto_payloads")
    ).explain()
    assert capsys.readouterr().out.count("parseJson") == 1


def test_segmented_series_does_not_duplicate_window_operators(plan_of, configure):
    n_unsegmented = plan_of("tick_indicators").count("Window")
    configure(SEGMENT_ROWS_SETTING, 100)
    # Segmenting only adds windows that operate on one row per segment.
    assert (
        n_unsegmented
        < plan_of("tick_indicators").count("Window")
        <= 2 * n_unsegmented + 1
    )


@pytest.mark.parametrize("name", ["crypto_daily_series", "daily_top_candidates"])
def test_top_n_limit_is_pushed_below_window(plan_of, name):
    assert "WindowGroupLimit" in plan_of(name)


def test_lookup_join_splits_skewed_partition(spark, configure, capsys):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    df = spark.range(100_000).withColumn("key", greatest(col("id") - 99_000, lit(0)))
    joined = lookup_join(df, df.groupBy("key").count(), ["key"])
    assert len(joined.collect()) == 100_000
    joined.explain()
    assert "skew=true" in capsys.readouterr().out
