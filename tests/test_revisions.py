"""Compare incremental runs resumed from snapshots with full recomputes. All bars are synthetic."""

import random
from itertools import count

import pytest
from pyspark.sql.functions import col, get

from barsieve.catalog import JOBS
from barsieve.functions.periods import utc_date
from barsieve.operators import revisions
from barsieve.operators.revisions import (
    get_daily_versions,
    get_prices_per_run,
    compute_run_states,
)
from barsieve.operators.screening import evaluate_latest, evaluate_states
from barsieve.operators.series import BARS
from barsieve.profiles import EQUITY
from barsieve.sources.logs import PartitionedLog
from barsieve.sources.outputs import COIN_CLOSES_SCHEMA, Outputs
from barsieve.streaming.alerts import RECENT_RUNS_SCHEMA
from tests.build import (
    make_bar,
    day,
    make_df,
    make_history_json,
    make_payload,
    random_prices,
    write_input,
    write_inputs,
)
from tests.compare import collect_rows
from tests.stopping import stopped_after_writes

DELIVERY_SCHEMA = "symbol string, ts timestamp, fetched_at timestamp, price double"
SECTIONS = [
    (1, "equity", "RSI", "RSI", "-", ":"),
    (2, "crypto", "RSI", "RSI", "-", ":"),
]


def generate_revised_deliveries(n_symbols):
    """Generate a large initial load, then new, late, duplicate, corrected and restated bars."""
    rng, deliveries = random.Random(5), {}
    for seed in range(n_symbols):
        restated_on = rng.randrange(250, 340)
        for n, price in enumerate(random_prices(280, 0.03, seed)):
            fetches = {
                max(n, 250) if rng.random() < 0.97 else rng.randrange(280, 290): price
            }
            for _ in range(rng.choice((0, 0, 1, 3)) * (n > 245 or rng.random() < 0.02)):
                fetches[max(n, 250) + rng.randint(1, 6)] = rng.choice(
                    (price, None, 95.0)
                )
            if n < restated_on < 290:
                fetches[restated_on] = price and price / 2
            deliveries |= {
                (f"S{seed}", day(n), day(fetch_day)): value
                for fetch_day, value in fetches.items()
            }
    return [(*key, price) for key, price in sorted(deliveries.items())]


def build_price_snapshots(deliveries):
    """Return a symbol's full history as of each fetch that changed it, as `DELIVERY_SCHEMA` rows."""
    histories, rows = {}, []
    for symbol, fetched_at in sorted({(row[0], row[2]) for row in deliveries}):
        fetched = {
            ts: price
            for s, ts, fetch_ts, price in deliveries
            if (s, fetch_ts) == (symbol, fetched_at)
        }
        previous = histories.get(symbol, {})
        histories[symbol] = previous | fetched
        if histories[symbol] != previous:
            rows += [
                (symbol, ts, fetched_at, price)
                for ts, price in histories[symbol].items()
            ]
    return rows


def build_daily_versions(spark, deliveries):
    deliveries_df = make_df(spark, deliveries, DELIVERY_SCHEMA)
    return get_daily_versions(deliveries_df, utc_date("fetched_at"), ["fetched_at"])


def test_incremental_runs_exactly_match_full_recompute(spark):
    deliveries = generate_revised_deliveries(8)
    snapshots_df = make_df(spark, build_price_snapshots(deliveries), DELIVERY_SCHEMA)
    snapshots_df = snapshots_df.withColumn("as_of", utc_date("fetched_at")).drop(
        "fetched_at"
    )
    versions_df = build_daily_versions(spark, deliveries)
    expected_df = evaluate_latest(snapshots_df, EQUITY, BARS.within("as_of"))
    actual_df = evaluate_states(compute_run_states(versions_df, EQUITY), EQUITY)
    assert collect_rows(actual_df.select(*expected_df.columns)) == collect_rows(
        expected_df
    )
    assert collect_rows(
        get_prices_per_run(versions_df).select(*snapshots_df.columns)
    ) == collect_rows(snapshots_df)


def test_run_recomputes_only_from_earliest_changed_bar(spark, monkeypatch):
    def advance_and_record_first_bar(state, bars, profile):
        return original_advanced(state, bars, profile).withField(
            "weeks.price", get(bars, 0).price
        )

    original_advanced = revisions.advanced
    monkeypatch.setattr(revisions, "advanced", advance_and_record_first_bar)
    monkeypatch.setattr(
        revisions, "_states_of_runs", revisions._states_of_runs.__wrapped__
    )
    history = [("A", day(n), day(500), float(n)) for n in range(500)]
    change_days = enumerate((500, 490, 490, 300, 7), start=501)
    changes = [
        ("A", day(n), day(fetch_day), -float(fetch_day)) for fetch_day, n in change_days
    ]
    states_df = compute_run_states(
        build_daily_versions(spark, history + changes), EQUITY
    )
    first_recomputed_bars = collect_rows(
        states_df.select("as_of", "state.weeks.price")
    )[1:]
    assert first_recomputed_bars == [
        (fetched_at.date(), price) for *_, fetched_at, price in changes
    ]


class DigestStreamHarness:
    """Write landing files and run the digest stream, with only A in the watchlist and coin list."""

    def __init__(self, spark, base_dir, **options):
        self.spark = spark
        self.folder = base_dir
        self.options = options
        self.files = count()
        self.lists = {"watchlist_lines": [(1, "A")], "coin_list": [(1, "A")]}
        self.data = write_inputs(
            base_dir / "data", digest_sections=SECTIONS, **self.lists
        )
        self.outputs = Outputs(spark, base_dir / "out")

    def take(self, input_name, rows):
        write_input(
            self.folder / input_name / f"{next(self.files)}.parquet", input_name, rows
        )
        landing_option = (
            "bar_landing" if input_name == "equity_bars" else "payload_landing"
        )
        options = self.options | {landing_option: str(self.folder / input_name)}
        outbox_df = JOBS["stream_alert_digests"](
            self.spark, self.data, self.outputs.folder, **options
        )
        return collect_rows(outbox_df.select("as_of", "n_hits", "n_new"))


@pytest.mark.parametrize("n_days", [400, 1600])
def test_digest_batch_reads_do_not_grow_with_history(
    spark, tmp_path, monkeypatch, n_days
):
    stream = DigestStreamHarness(spark, tmp_path)
    original_read = PartitionedLog.read
    row_counts = []
    monkeypatch.setattr(
        PartitionedLog,
        "read",
        lambda *args: row_counts.append(original_read(*args).count())
        or original_read(*args),
    )
    stream.take(
        "equity_bars", [make_bar("A", day(n), 9.0, day(0)) for n in range(-n_days, 0)]
    )
    # Day -200 is two quarters before the current one. Its bad price pushes the 50-bar average out
    # of its band until the next day's fetch, in the same batch, corrects it.
    revised_bars = [
        make_bar("A", day(-200), 1e6, day(1)),
        make_bar("A", day(-200), 9.0, day(2)),
    ]
    digests = stream.take("equity_bars", revised_bars)
    assert sum(row_counts) == 2
    assert digests[-1][:2] == (day(2).date(), digests[0][1])


@pytest.mark.parametrize("n_writes", [1, 2])
def test_interruption_before_history_write_loses_no_bars(spark, tmp_path, n_writes):
    stream = DigestStreamHarness(spark, tmp_path)
    with stopped_after_writes(n_writes, tmp_path):
        stream.take("equity_bars", [make_bar("A", day(n), 9.0) for n in range(4)])
    (digest,) = stream.take("equity_bars", [make_bar("A", day(4), 9.0)])
    assert digest[0] == day(4).date()


def test_crypto_digests_retain_only_latest_bars_for_custom_interval(spark, tmp_path):
    options = {"multiple": 3, "n_bars": 20}
    stream = DigestStreamHarness(spark, tmp_path, **options)
    retained_counts = []
    # Every third close falls steadily. The ones in between are far too high for the same signals.
    closes = [1000.0 - n * 10 if (n + 1) % 3 == 2 else 5000.0 + n for n in range(95)]
    payloads = [
        make_payload(1, "A", make_history_json(closes[:80]), day(80)),
        make_payload(2, "A", make_history_json(closes[78:], 78), day(95)),
    ]
    for payload in payloads:
        stream.take("crypto_payloads", [payload])
        history_state = stream.outputs.stream_state(
            "crypto_digest_runs/histories", COIN_CLOSES_SCHEMA
        )
        retained_counts.append(history_state.read().count())
    runs_df = (
        stream.outputs.stream_state("crypto_digest_runs", RECENT_RUNS_SCHEMA)
        .read()
        .dropna()
    )
    data = write_inputs(tmp_path / "all", crypto_payloads=payloads, **stream.lists)
    expected = collect_rows(
        JOBS["crypto_screen"](spark, data, **options).select("signal")
    )
    assert retained_counts == [60, 60] and ("RSI",) in expected
    assert (
        collect_rows(runs_df.filter(col("as_of") == day(95).date()).select("signal"))
        == expected
    )
