"""Tests for price quality checks and alert verdicts, using cases small enough to check by hand."""

from barsieve.plans.screens.vetting import equity_alert_vetting
from barsieve.sources.outputs import Outputs
from tests.build import bars, day, write_inputs
from tests.compare import collect_column, collect_rows
from tests.stopping import stopped_after_writes


def test_assigns_each_verdict_on_rerun_after_interruption(spark, tmp_path):
    prices_by_symbol = {
        "FINE": [9] * 12,
        "HIDDEN": [9] * 11 + [0],
        "FOOLED": [100] * 7 + [10, 100, 100, 100, 110],
        "OLD": [9] * 5,
        "EMPTY": [None] * 12,
    }
    data = write_inputs(
        tmp_path / "data",
        watchlist_lines=list(enumerate(prices_by_symbol)),
        equity_bars=[
            row
            for symbol, prices in prices_by_symbol.items()
            for row in bars(symbol, prices)
        ],
        digest_sections=[
            (1, "equity", "EMA_200", *"abc"),
            (2, "equity", "EMA_50", *"abc"),
        ],
    )
    outputs = Outputs(spark, tmp_path / "out")
    with stopped_after_writes(2, outputs.folder):
        equity_alert_vetting(spark, data, outputs.folder, stale_days=6)
    assert collect_rows(
        equity_alert_vetting(spark, data, outputs.folder, stale_days=6), "pos"
    ) == [
        ("EMA_50", "FINE", 0, 0, day(11), "confirmed"),
        ("EMA_50", "HIDDEN", 1, 1, day(10), "uncovered"),
        ("EMA_200", "FOOLED", 2, 1, None, "bad_data"),
        ("EMA_50", "OLD", 3, 0, day(4), "stale"),
    ]
    bodies = collect_column(outputs.table("outbox").read(), "body", "as_of")
    assert bodies == ["a\nb\nc\n\n\na\nb\nc\nFINE HIDDEN\n\n"]
    fault_counts_df = (
        outputs.table("price_quarantine").read().groupBy("symbol", "fault").count()
    )
    assert collect_rows(fault_counts_df) == [
        ("EMPTY", "missing", 12),
        ("FOOLED", "spike", 1),
        ("HIDDEN", "nonpositive", 1),
    ]
