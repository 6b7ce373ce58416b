"""Price histories in quarterly blocks, each with a snapshot of the screen state at its start.

A late or corrected bar only requires recomputing its own block and later ones, as the fold resumes
from that block's snapshot. An update that changes no prices needs no recomputation.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_except,
    array_max,
    array_min,
    array_position,
    array_prepend,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    flatten,
    get,
    inline_outer,
    isnotnull,
    least,
    reverse,
    sequence,
    size,
    sort_array,
    transform,
    when,
    zip_with,
)

from barsieve.functions.folds import let_bind, last_element, named_struct, scan
from barsieve.functions.periods import quarter_index
from barsieve.operators.incremental import STATE_TYPE, advanced
from barsieve.operators.series import BARS, Series, collect_bars
from barsieve.profiles import Profile

BLOCKS = Series(("symbol",), ("quarter",))
BLOCK_KEY = ["symbol", "quarter"]

# The snapshot of a symbol's first block is null. `batch_id` identifies the version of a block.
BLOCK_SCHEMA = (
    f"symbol string, quarter int, batch_id bigint, snapshot {STATE_TYPE}, "
    "bars array<struct<ts timestamp, fetched_at timestamp, price double>>"
)


def build_update_blocks(versions: DataFrame) -> DataFrame:
    """Collect bar versions (`ts`, `fetched_at`, `price`) into one `news` array per block."""
    bars = versions.select(
        "symbol", "ts", "fetched_at", "price", quarter_index("ts").alias("quarter")
    )
    return collect_bars(bars, BARS.within("quarter")).withColumnRenamed("bars", "news")


def merge_update_blocks(updates: DataFrame, stored: DataFrame) -> DataFrame:
    """Upsert update blocks into the stored blocks, keeping the latest fetch of each bar.

    `is_rewritten` flags a block that gained a bar version, and `repriced_at` is the timestamp of
    its first bar that is new or changed price between versions. `stored_until` is its last bar
    timestamp before the merge, and `superseded` holds the versions replaced by a later fetch.
    """
    joined = updates.join(stored.withColumnRenamed("bars", "old"), BLOCK_KEY, "full")
    return joined.select(*stored.drop("bars").columns, inline_outer(_merge_bars_expr()))


def find_blocks_to_recompute(merged: DataFrame) -> DataFrame:
    """Return block keys missing from `merged` that follow a repriced block. Some may not exist."""
    quarter_ranges = merged.groupBy("symbol").agg(
        F.min(when(isnotnull("repriced_at"), col("quarter"))).alias("first"),
        F.max("quarter").alias("last"),
        collect_list("quarter").alias("at_hand"),
    )
    missing_quarters = array_except(sequence("first", "last"), "at_hand")
    return quarter_ranges.select("symbol", explode(missing_quarters).alias("quarter"))


def recompute_blocks(blocks: DataFrame, profile: Profile) -> DataFrame:
    """Recompute each symbol from its first repriced block, or else from its last stored block.

    Returns one row per symbol with a rewritten block: the new `state`, the `blocks` to store, the
    number of bars folded, the earliest repriced timestamp (`oldest_ts`) and the last previously
    stored timestamp (`last_ts`). `seed` is the state before the folded bars, and `versions` holds
    those bars, including superseded versions.
    """
    histories = collect_bars(blocks, BLOCKS).withColumnRenamed("bars", "held")
    rewritten = histories.filter(array_contains("held.is_rewritten", True))
    return rewritten.select("symbol", inline_outer(_recompute_blocks_expr(profile)))


@cache
def _merge_bars_expr() -> Column:
    stored = coalesce("old", array())
    updates = coalesce("news", array())

    def differs_from_stored(bar: Column, i: Column) -> Column:
        return ~(
            bar.ts.eqNullSafe(get(stored, i).ts)
            & bar.price.eqNullSafe(get(stored, i).price)
        )

    def is_repriced_in_batch(bar: Column, i: Column) -> Column:
        next_bar = get(updates, i + 1)
        return (bar.ts == next_bar.ts) & ~bar.price.eqNullSafe(next_bar.price)

    def deduplicate(versions: Column) -> Column:
        def is_superseded(bar: Column, i: Column) -> Column:
            return bar.ts.eqNullSafe(get(versions, i + 1).ts)

        def build_result(bars: Column) -> Column:
            repriced = F.filter(bars, differs_from_stored), F.filter(
                updates, is_repriced_in_batch
            )
            return named_struct(
                bars=bars,
                superseded=F.filter(versions, is_superseded),
                is_rewritten=bars != stored,
                repriced_at=least(*(get(matches, 0).ts for matches in repriced)),
                stored_until=last_element(stored).ts,
            )

        return let_bind(
            F.filter(versions, lambda bar, i: ~is_superseded(bar, i)), build_result
        )

    return array(let_bind(sort_array(concat(stored, updates)), deduplicate))


@cache
def _recompute_blocks_expr(profile: Profile) -> Column:
    blocks = col("held")
    is_stored = transform(blocks.batch_id, isnotnull)
    first_repriced = array_position(transform(blocks.repriced_at, isnotnull), True)
    last_stored = size(blocks) + 1 - array_position(reverse(is_stored), True)
    resume_at = least(when(first_repriced > 0, first_repriced), last_stored).cast("int")

    def build_output_block(block: Column, snapshot: Column) -> Column:
        return named_struct(quarter=block.quarter, snapshot=snapshot, bars=block.bars)

    def replay_blocks(replayed: Column) -> Column:
        # No stored bars lie between a new block and the next stored one, so they share a snapshot.
        seed = get(
            F.filter(replayed, lambda block: block.batch_id.isNotNull()), 0
        ).snapshot
        preceding = F.slice(blocks, 1, size(blocks) - size(replayed))
        refetched = F.filter(preceding, lambda block: block.is_rewritten)

        def build_result(end_states: Column) -> Column:
            snapshots = F.slice(array_prepend(end_states, seed), 1, size(end_states))
            return named_struct(
                state=last_element(end_states),
                blocks=zip_with(
                    concat(refetched, replayed),
                    concat(refetched.snapshot, snapshots),
                    build_output_block,
                ),
                n_folded=size(flatten(replayed.bars)),
                oldest_ts=array_min(blocks.repriced_at),
                last_ts=array_max(blocks.stored_until),
                seed=seed,
                versions=flatten(
                    concat(replayed.bars, array_compact(replayed.superseded))
                ),
            )

        end_states = scan(
            replayed, seed, lambda state, block: advanced(state, block.bars, profile)
        )
        return let_bind(end_states, build_result)

    return array(let_bind(F.slice(blocks, resume_at, size(blocks)), replay_blocks))
