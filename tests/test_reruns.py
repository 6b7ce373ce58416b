"""Jobs that persist tables are idempotent across reruns and restarts after an interruption."""

from datetime import date

import pytest

from barsieve.catalog import JOBS
from barsieve.plans.indicators.stocks import indicator_table_refresh
from barsieve.plans.ingest.sql import EQUITY_BAR_UPSERT_SQL, EQUITY_CSV_QUARANTINE_SQL
from barsieve.plans.screens.alerts import (
    crypto_alert_run,
    equity_alert_run,
    outbox_backfill,
)
from barsieve.plans.screens.scheduled import equity_refresh_run
from barsieve.plans.screens.sql import EQUITY_REFRESH_RUN_SQL
from barsieve.plans.sql import adjusted_closes, indicator_panel_query
from barsieve.sources.outputs import Outputs
from tests.build import (
    CSV_HEADER,
    bars,
    day,
    make_history_json,
    make_payload,
    write_inputs,
)
from tests.by_pandas import pandas_ema
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    collect_column,
    to_utc_arrow,
    collect_rows,
    run_sql,
)
from tests.stopping import stopped_after_writes

SECTIONS = [
    (2, "equity", "EMA_50", "Near", "Look", "Stocks:"),
    (1, "equity", "RSI", "Low", "Look", "Stocks:"),
    (3, "crypto", "EMA_50", "Near", "Look", "Coins:"),
]


def assert_table_matches_sql(spark, output, table_name, query, data):
    stored_df = Outputs(spark, output).table(table_name).read()
    assert_same_rows(to_utc_arrow(stored_df), run_sql(query, data))


@pytest.mark.parametrize(
    "name",
    [
        "equity_alert_run",
        "equity_bar_store",
        "equity_bar_upsert",
        "equity_csv_quarantine",
        "crypto_history_ingest",
        "quote_ingest",
    ],
)
def test_rerun_is_idempotent(spark, messy_data, tmp_path, name):
    JOBS[name](spark, messy_data, output=str(tmp_path))
    assert_matches_sql(spark, name, messy_data, output=str(tmp_path))


@pytest.mark.parametrize(
    "name", ["watchlist_load", "crypto_alert_run", "stream_feed_sessions"]
)
def test_output_path_allows_glob_characters(spark, messy_data, tmp_path, name):
    assert assert_matches_sql(
        spark, name, messy_data, output=str(tmp_path / "run[1]{a,b}*")
    )


def test_alert_run_overwrites_only_its_own_outbox_entry(spark, tmp_path):
    def write_alert_inputs(dir_name, last_price):
        return write_inputs(
            tmp_path / dir_name,
            watchlist_lines=[(1, "B"), (2, "A"), (3, "GONE")],
            equity_bars=bars("A", [9] * 5 + [last_price]) + bars("B", [7] * 5 + [70]),
            coin_list=[(1, "C")],
            crypto_payloads=[make_payload(1, "C", make_history_json([2] * 5), day(5))],
            digest_sections=SECTIONS,
        )

    def make_equity_entry(day_of_month, symbols):
        body = f"Low\nLook\nStocks:\n\n\nNear\nLook\nStocks:\n{symbols}\n\n"
        return ("equity", date(2024, 1, day_of_month), "stock event", body)

    output = str(tmp_path / "out")
    data = write_alert_inputs("first", 9)
    crypto_entry = (
        "crypto",
        date(2024, 1, 6),
        "crypto event",
        "Near\nLook\nCoins:\nC\n\n",
    )
    crypto_alert_run(spark, data, output)
    equity_alert_run(spark, data, output, run_date=date(2024, 1, 5))
    outbox_df = equity_alert_run(spark, data, output)
    assert collect_rows(outbox_df) == [
        crypto_entry,
        make_equity_entry(5, "B A"),
        make_equity_entry(6, "A"),
    ]
    rejected_df = Outputs(spark, output).table("equity_rejected").read()
    assert collect_rows(rejected_df) == [("equity", "GONE", 0, "no_data")]

    corrected_outbox_df = equity_alert_run(
        spark, write_alert_inputs("corrected", 90), output
    )
    assert collect_rows(corrected_outbox_df) == [
        crypto_entry,
        make_equity_entry(5, "B A"),
    ]


def test_backfill_resumes_with_missing_dates(spark, messy_data, tmp_path):
    output = str(tmp_path)
    date_range = (date(2018, 3, 5), date(2018, 3, 9))
    dates = [
        row.as_of
        for row in outbox_backfill(spark, messy_data, output, *date_range).collect()
    ]
    assert (min(dates), max(dates), len(dates)) == (*date_range, 5)
    with stopped_after_writes(1, tmp_path):
        outbox_backfill(spark, messy_data, output)
    outbox = assert_matches_sql(spark, "outbox_backfill", messy_data, output=output)
    assert spark.read.parquet(f"{output}/outbox/*/*/*").count() == outbox.num_rows


@pytest.mark.parametrize("n_writes", [1, 2, 5, 6, 7, 8])
def test_refresh_recovers_from_interruption_at_any_step(
    spark, messy_data, tmp_path, n_writes
):
    output = str(tmp_path)
    with stopped_after_writes(n_writes, tmp_path):
        equity_refresh_run(spark, messy_data, output)
    assert_matches_sql(spark, "equity_refresh_run", messy_data, output=output)
    signals_sql = f"""
        SELECT signal, symbol, pos, new_ts AS ts FROM ({EQUITY_REFRESH_RUN_SQL})
        WHERE status <> 'dropped'
    """
    assert_table_matches_sql(spark, output, "equity_signals", signals_sql, messy_data)
    assert_table_matches_sql(
        spark, output, "equity_bars", EQUITY_BAR_UPSERT_SQL, messy_data
    )
    assert_table_matches_sql(
        spark, output, "download_quarantine", EQUITY_CSV_QUARANTINE_SQL, messy_data
    )


def test_indicator_refresh_matches_full_recompute(spark, messy_data, tmp_path):
    output = str(tmp_path)
    for n_writes in (1, 3, 3):
        with stopped_after_writes(n_writes, tmp_path):
            indicator_table_refresh(spark, messy_data, output)
    for _ in range(2):
        assert_matches_sql(spark, "indicator_table_refresh", messy_data, output=output)
    recompute_sql = indicator_panel_query(adjusted_closes(EQUITY_BAR_UPSERT_SQL))
    assert_table_matches_sql(
        spark, output, "equity_indicators", recompute_sql, messy_data
    )


def test_refresh_includes_previously_ingested_downloads(spark, tmp_path):
    def write_refresh_inputs(day_of_month, price):
        body = f"{CSV_HEADER}\n2024-01-{day_of_month:02d},1,1,1,1,{price},1"
        downloads = [(day_of_month, "A", day(day_of_month), body)]
        stored_bars = bars("A", [10, 11]) + bars("B", [5])
        return write_inputs(
            tmp_path / str(price), equity_bars=stored_bars, equity_downloads=downloads
        )

    output = str(tmp_path / "out")
    assert collect_column(
        indicator_table_refresh(spark, write_refresh_inputs(3, 12), output), "price"
    ) == [12]
    next_data = write_refresh_inputs(4, 13)
    JOBS["equity_bar_upsert"](spark, next_data, output)
    refreshed_df = indicator_table_refresh(spark, next_data, output)
    assert collect_column(refreshed_df, "ema_50") == [
        pytest.approx(pandas_ema([10, 11, 12, 13], 50)[-1])
    ]


def test_every_quote_is_stored_or_quarantined(spark, messy_data, tmp_path):
    stored_df = JOBS["quote_ingest"](spark, messy_data, str(tmp_path)).select("seq")
    quarantined_df = (
        Outputs(spark, str(tmp_path)).table("quote_quarantine").read().select("seq")
    )
    source_df = spark.read.parquet(f"{messy_data}/spot_quotes.parquet").select("seq")
    assert collect_rows(stored_df.union(quarantined_df)) == collect_rows(
        source_df.distinct()
    )
    assert list(tmp_path.glob("quotes/**/quote_date=2019-03-10"))
