"""Tests for scheduled runs: growing inputs, concurrency and crashes. All rows are synthetic."""

import os
import time
from concurrent.futures import ThreadPoolExecutor

import pytest

from barsieve.plans.screens.alerts import (
    crypto_alert_run,
    equity_alert_run,
    outbox_backfill,
)
from barsieve.plans.screens.ledger import scheduled_alert_run
from barsieve.plans.screens.scheduled import equity_scheduled_run
from barsieve.plans.screens.subscribers import alert_subscriptions_run
from barsieve.plans.screens.vetting import equity_alert_vetting
from barsieve.sources.leases import (
    LEASE_SETTING,
    LeaseLostError,
    LeaseHeldError,
    allocate_sequence_number,
    lease,
)
from barsieve.sources.outputs import Outputs
from tests.build import (
    CSV_HEADER,
    make_bar,
    bars,
    day,
    make_history_json,
    make_payload,
    write_inputs,
)
from tests.compare import collect_rows
from tests.stopping import stopped_after_writes

SECTIONS = [
    (1, "equity", "EMA_50", "a", "b", "c"),
    (2, "crypto", "EMA_50", "a", "b", "c"),
]
LISTS = {"watchlist_lines": [(1, "A"), (2, "B")], "coin_list": [(1, "A"), (2, "B")]}
FLAT = bars("A", [9] * 5) + bars("B", [9] * 4)


def write_digest_inputs(data_dir, **inputs):
    return write_inputs(data_dir, digest_sections=SECTIONS, **LISTS, **inputs)


def summarize_ledger(ledger_df):
    rows = ledger_df.orderBy("attempt_no").collect()
    return [
        (row.status, row.n_taken, row.n_hits, row.body and row.body[6:-2])
        for row in rows
    ]


def write_abandoned_lease(lease_dir, sequence_number, age):
    """Write a lease file simulating another process whose last heartbeat was `age` seconds ago."""
    lease_dir.mkdir(parents=True, exist_ok=True)
    (lease_dir / f"{sequence_number:08d}").touch()
    os.utime(lease_dir / f"{sequence_number:08d}", (time.time() - age,) * 2)


def test_concurrently_allocated_sequence_numbers_are_unique(spark, tmp_path):
    with ThreadPoolExecutor(8) as pool:
        allocated = pool.map(
            lambda _: allocate_sequence_number(spark, str(tmp_path)), range(40)
        )
    assert sorted(allocated) == list(range(1, 41))


def test_lease_is_held_only_while_run_is_active(spark, tmp_path, configure):
    configure(LEASE_SETTING, 1)
    write_abandoned_lease(tmp_path, 1, age=2)
    with lease(spark, str(tmp_path)) as check_lease:
        time.sleep(1.3)
        with pytest.raises(LeaseHeldError), lease(spark, str(tmp_path)):
            pass
        check_lease()
    with lease(spark, str(tmp_path)), pytest.raises(LeaseLostError):
        check_lease()


def test_deliveries_are_ingested_exactly_once_regardless_of_age(spark, tmp_path):
    def run_attempt(**inputs):
        data = write_digest_inputs(tmp_path / "data", **inputs)
        return scheduled_alert_run(
            spark, data, str(tmp_path / "out"), "equity", day(9).date()
        )

    run_attempt(equity_bars=FLAT + FLAT[:2])
    rejected_table = Outputs(spark, tmp_path / "out").table("equity_rejected")
    assert collect_rows(rejected_table.read()) == [("equity", "B", 4, "short_history")]
    all_bars = [
        *FLAT,
        make_bar("B", day(-1), 9, FLAT[0][-1]),
        make_bar("A", day(4), 90, day(-5)),
    ]
    run_attempt(equity_bars=all_bars)
    downloads = [
        (n, s, day(8), f"{CSV_HEADER}\n2024-01-06,1,1,1,1,90,1")
        for n, s in enumerate("AB")
    ]
    ledger_df = run_attempt(
        equity_bars=all_bars[1:], equity_downloads=[*downloads, (7, "A", day(8), None)]
    )
    posted_attempts = [("posted", 9, 1, "A"), ("posted", 2, 2, "A B")]
    assert summarize_ledger(ledger_df) == [*posted_attempts, ("quiet", 3, 0, None)]
    assert Outputs(spark, tmp_path / "out").table("outbox").read().isEmpty()


def test_late_arriving_older_payload_only_fills_gaps(spark, tmp_path):
    payloads = [
        make_payload(2, "A", make_history_json([9] * 4, 1), day(8)),
        make_payload(3, "B", "{", day(8)),
    ]
    for late_payloads in (
        [],
        [make_payload(1, "A", make_history_json([9, 1, 1, 1, 1]), day(7))],
    ):
        data = write_digest_inputs(
            tmp_path / "data", crypto_payloads=payloads + late_payloads
        )
        ledger_df = scheduled_alert_run(spark, data, str(tmp_path / "out"), "crypto")
    assert summarize_ledger(ledger_df) == [("quiet", 2, 0, None), ("posted", 1, 2, "A")]


def test_lease_blocks_only_runs_of_same_profile(spark, tmp_path):
    payloads = [make_payload(1, "B", make_history_json([9] * 5))]
    data = write_digest_inputs(
        tmp_path / "data", equity_bars=FLAT, crypto_payloads=payloads
    )
    output = tmp_path
    write_abandoned_lease(output / "leases/equity", 1, age=0)
    scheduled_alert_run(spark, data, str(output))
    with pytest.raises(LeaseHeldError):
        equity_scheduled_run(spark, data, str(output))
    assert not (output / "equity_bars").exists() and not (output / "outbox").exists()
    ledger_df = scheduled_alert_run(spark, data, str(output), "crypto")
    assert summarize_ledger(ledger_df) == [
        ("refused", None, None, None),
        ("posted", 1, 2, "B"),
    ]


@pytest.mark.parametrize(
    ("profile", "run"),
    [
        ("equity", equity_alert_run),
        ("equity", equity_alert_vetting),
        ("equity", outbox_backfill),
        ("crypto", crypto_alert_run),
        ("subscriptions", alert_subscriptions_run),
    ],
)
def test_standalone_alert_run_raises_when_lease_is_held(spark, tmp_path, profile, run):
    data = write_digest_inputs(tmp_path / "data", equity_bars=FLAT)
    output = tmp_path / "out"
    write_abandoned_lease(output / "leases" / profile, 1, age=0)
    with pytest.raises(LeaseHeldError):
        run(spark, data, str(output))
    assert [path.name for path in output.iterdir()] == ["leases"]


@pytest.mark.parametrize("n_writes", [2, 4, 5, 6])
def test_rerun_after_crash_has_no_data_loss_or_duplicates(spark, tmp_path, n_writes):
    data = write_digest_inputs(tmp_path / "data", equity_bars=FLAT)
    output = tmp_path / "out"
    with stopped_after_writes(n_writes, output):
        scheduled_alert_run(spark, data, str(output))
    ledger_df = scheduled_alert_run(spark, data, str(output))
    assert summarize_ledger(ledger_df) == [
        ("died", None, None, None),
        ("posted", 9, 1, "A"),
    ]
    tables = (Outputs(spark, output).table(name) for name in ("outbox", "equity_bars"))
    assert [table.read().count() for table in tables] == [1, 9]


def test_incremental_run_digest_includes_new_deliveries(spark, tmp_path):
    output = tmp_path / "out"
    equity_scheduled_run(
        spark, write_digest_inputs(tmp_path / "data", equity_bars=FLAT), str(output)
    )
    updated_data = write_digest_inputs(
        tmp_path / "data", equity_bars=[*FLAT, make_bar("B", day(4), 9, day(6))]
    )
    with stopped_after_writes(1, output):
        equity_scheduled_run(spark, updated_data, str(output))
    runs_df = equity_scheduled_run(spark, updated_data, str(output)).select(
        "run_no", "n_new", "body"
    )
    assert collect_rows(runs_df) == [
        (1, 1, "a\nb\nc\nA\n\n"),
        (2, 1, "a\nb\nc\nA B\n\n"),
    ]
