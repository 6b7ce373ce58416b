"""Test that the streaming equity screen applies corrections from snapshots, using synthetic bars."""

import random
from itertools import count

import pytest

from barsieve.catalog import JOBS
from barsieve.operators.incremental import advanced
from barsieve.operators.screening import evaluate_latest, evaluate_states
from barsieve.operators.series import to_price_series
from barsieve.operators.snapshots import BLOCK_SCHEMA
from barsieve.profiles import EQUITY
from barsieve.sources.equity_bars import deduplicate_bars
from barsieve.sources.inputs import SCHEMAS
from barsieve.sources.logs import BUCKET_SYMBOLS_SETTING, PartitionedLog
from barsieve.sources.outputs import Outputs
from barsieve.sources.scratch import spill
from tests.build import make_bar, day, make_df, random_prices, write_input, write_inputs
from tests.compare import collect_rows


class StreamHarness:
    """Feed batches of bars to the stream and compare its state with a full recompute."""

    def __init__(self, spark, base_dir):
        self.spark = spark
        self.folder = base_dir
        self.files = count()
        self.delivered = []
        self.data = write_inputs(base_dir / "data")
        self.outputs = Outputs(spark, base_dir / "out")

    def take(self, batch):
        self.delivered += batch
        landing_dir = self.folder / "landing"
        write_input(landing_dir / f"{next(self.files)}.parquet", "equity_bars", batch)
        JOBS["stream_equity_screen"](
            self.spark, self.data, self.outputs.folder, str(landing_dir)
        )

    def last_corrections(self):
        table = self.outputs.table("corrected_stocks")
        return collect_rows(table.read_batch(table.latest_batch()))

    def assert_equals_a_fold_from_scratch(self):
        blocks_df = self.outputs.stream_state("equity_screen", BLOCK_SCHEMA).read()
        state = advanced(blocks_df.snapshot, blocks_df.bars, EQUITY).alias("state")
        deduped_df = deduplicate_bars(
            make_df(self.spark, self.delivered, SCHEMAS["equity_bars"])
        )
        actual_df = evaluate_states(spill(blocks_df.select("symbol", state)), EQUITY)
        assert collect_rows(actual_df) == collect_rows(
            evaluate_latest(to_price_series(deduped_df), EQUITY)
        )


def test_late_duplicate_and_corrected_bars_match_full_recompute_exactly(
    spark, tmp_path
):
    rng = random.Random(3)
    stream = StreamHarness(spark, tmp_path)
    batches = [[], [], [], []]
    for symbol_id in range(150):
        segment_starts = rng.sample(range(0, 900, 45), rng.randint(1, 12))
        for start in segment_starts:
            target_batch = rng.choice(batches)
            for n, price in enumerate(
                random_prices(45, 0.05, rng.randrange(999)), start
            ):
                target_batch.append(make_bar(f"S{symbol_id}", day(n), price))
                for offset in rng.sample((-9, 5, 7), 3 * (rng.random() < 0.004)):
                    refetched = make_bar(
                        f"S{symbol_id}",
                        day(n),
                        rng.choice((price, 1.0)),
                        day(n + offset),
                    )
                    rng.choice(batches).append(refetched)
    for batch in batches:
        stream.take(batch + rng.sample(stream.delivered, len(stream.delivered) // 500))
    stream.assert_equals_a_fold_from_scratch()


@pytest.mark.parametrize(("n_symbols", "n_days"), [(16, 400), (64, 1600)])
def test_correction_reads_are_bounded_regardless_of_log_size(
    spark, tmp_path, configure, monkeypatch, n_symbols, n_days
):
    configure(BUCKET_SYMBOLS_SETTING, 8)
    stream = StreamHarness(spark, tmp_path)
    read = PartitionedLog.read
    block_counts = []
    monkeypatch.setattr(
        PartitionedLog,
        "read",
        lambda *args: block_counts.append(read(*args).count()) or read(*args),
    )
    # The histories end on 2023-12-31, so day -200 falls two quarters before the open quarter.
    stream.take(
        [
            make_bar(f"S{s}", day(n), 9.0)
            for s in range(n_symbols)
            for n in range(-n_days, 0)
        ]
    )
    duplicate = make_bar("S1", day(-300), 9.0)
    refetch = make_bar("S2", day(-300), 9.0, day(5))
    stream.take(
        [
            make_bar("S0", day(-200), 5.0, day(5)),
            duplicate,
            refetch,
            make_bar("S3", day(0), 9.0),
        ]
    )
    assert stream.last_corrections() == [("S0", day(-200), day(-1), 275)]
    # The correction reads two partitions; the duplicate and refetch one each (~8 blocks per partition).
    assert 4 <= sum(block_counts) <= 4 * 12
    stream.assert_equals_a_fold_from_scratch()
