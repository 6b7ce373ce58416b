"""Parallel fold of a series that is too long for one task, bit-identical to a sequential fold.

The series is split into blocks, which are folded in parallel from estimated seed states. Each final
state is propagated to the next block, and any block whose seed changes is recomputed. Once no seed
changes, every block has started from the exact final state of its predecessor.

The worst case is one iteration per block. However, an exponential average decays: after a few
thousand prices it is bitwise independent of its seed, so two iterations almost always suffice.
Only blocks with no price change propagate an incorrect seed, and each of those adds one iteration.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, floor

from barsieve.operators.series import Series, collect_bars
from barsieve.sources.scratch import spill

DEFAULT_BLOCK_ROWS = 32_768


def build_seeded_blocks(
    numbered: DataFrame,
    series: Series,
    estimate_seed: Callable[[Column], Column],
    fold: Callable[[Column, Column], Column],
    block_rows: int = DEFAULT_BLOCK_ROWS,
) -> DataFrame:
    """Group rows with a 1-based `row_no` into blocks of `bars`, each with its exact `seed`.

    `estimate_seed` maps the number of preceding rows to a state, and must be exact for 0. `fold`
    maps a seed and a block's bars to the seed of the next block.
    """
    block_keys = [*series.keys, "block"]
    block = col("block")
    seed = col("seed")
    with_block = numbered.withColumn("block", floor((col("row_no") - 1) / block_rows))
    blocks = spill(collect_bars(with_block.drop("row_no"), series.within("block")))
    seeds = pending = blocks.select(
        *block_keys, estimate_seed(block * block_rows).alias("seed")
    )
    while True:
        propagated = blocks.join(pending, block_keys).select(
            *series.keys,
            (block + 1).alias("block"),
            fold(seed, col("bars")).alias("handed"),
        )
        new_seed = coalesce("handed", seed)
        updated = seeds.join(propagated, block_keys, "left").select(
            *block_keys,
            new_seed.alias("seed"),
            (~new_seed.eqNullSafe(seed)).alias("is_new"),
        )
        updated = spill(updated)
        seeds = updated.drop("is_new")
        pending = updated.filter("is_new")
        if pending.isEmpty():
            return blocks.join(seeds, block_keys).drop("block")
