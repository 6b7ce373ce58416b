"""Test the shuffle and sort cost of upserting into the stored bars, using synthetic data."""

from barsieve.plans.ingest.coins import upsert_history_responses
from barsieve.plans.ingest.stocks import upsert_deliveries
from barsieve.sources.bar_table import BUCKETS_SETTING
from barsieve.sources.inputs import SCHEMAS
from barsieve.sources.outputs import Outputs
from barsieve.sources.tables import StoredTable
from tests.build import make_bar, bars, day, make_df, make_history_json, make_payload
from tests.compare import collect_rows
from tests.test_plans import shuffle_records_written


def defer_upserts(monkeypatch):
    captured = []
    monkeypatch.setattr(StoredTable, "upsert", lambda table, df: captured.append(df))
    return captured


def test_historical_correction_does_not_shuffle_all_stored_bars(
    spark, configure, monkeypatch
):
    def upsert(*deliveries):
        upsert_deliveries(make_df(spark, deliveries, SCHEMAS["equity_bars"]), outputs)

    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.enabled", False)
    configure(BUCKETS_SETTING, 3)
    outputs = Outputs(spark)
    upsert(*(row for symbol in "ABC" for row in bars(symbol, [9.0] * 100)))
    upsert(make_bar("B", day(99), 8.0, day(101)))
    upserts = defer_upserts(monkeypatch)
    upsert(
        *(
            make_bar(symbol, day(n), 8.0, day(102))
            for symbol, n in [("A", 0), ("B", 99), ("B", 100)]
        )
    )
    (changes,) = upserts
    assert sorted((row.symbol, row.outcome) for row in changes.collect()) == [
        ("A", "updated"),
        ("B", "inserted"),
        ("B", "unchanged"),
    ]
    assert max(shuffle_records_written(changes)) == 3


def test_new_crypto_bars_are_sorted_once(spark, monkeypatch, capsys):
    payloads = [
        make_payload(2, "A", make_history_json([7], 1), day(3)),
        make_payload(1, "A", make_history_json([9, 8])),
    ]
    upserts = defer_upserts(monkeypatch)
    upsert_history_responses(
        make_df(spark, payloads, SCHEMAS["crypto_payloads"]), Outputs(spark)
    )
    upserts[-1].explain()
    assert capsys.readouterr().out.count("Sort [") == 1
    assert collect_rows(upserts[-1].select("request_id", "close")) == [
        (1, 9.0),
        (2, 7.0),
    ]
