"""Price history state stores that keep per-batch cost independent of history length.

A batch is first merged without updating the store, and persisted only after its results are
written. A batch retried after an interruption therefore starts from the same histories.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, dense_rank, inline, lit, size

from barsieve.functions.folds import take_last
from barsieve.operators.series import BARS
from barsieve.operators.snapshots import (
    BLOCK_SCHEMA,
    find_blocks_to_recompute,
    merge_update_blocks,
    build_update_blocks,
    recompute_blocks,
)
from barsieve.profiles import EQUITY
from barsieve.sources.crypto_json import deduplicate_history
from barsieve.sources.outputs import Outputs
from barsieve.sources.scratch import spill
from barsieve.sources.tables import StoredTable


class StockHistoryStore:
    """Stores each stock's current quarter in a table and earlier ones in a log, with snapshots."""

    def __init__(self, outputs: Outputs, job: str) -> None:
        self.current = outputs.stream_state(job, BLOCK_SCHEMA)
        self.log = outputs.block_log(job, BLOCK_SCHEMA)

    def merged(self, versions: DataFrame, batch_id: int) -> DataFrame:
        """Merge bar versions and return the changed stocks. See `snapshots.recompute_blocks`."""
        return recompute_blocks(
            self._blocks_concerned(build_update_blocks(versions), batch_id), EQUITY
        )

    def log_closed(self, merged: DataFrame, batch_id: int) -> None:
        """Append the closed quarters to the log. They are visible only to later batches."""
        closed_blocks = F.slice("blocks", 1, size("blocks") - 1)
        n_symbols = merged.filter(size("blocks.quarter") > 1).count()
        self.log.append(_explode_blocks(merged, closed_blocks, batch_id), n_symbols)

    def store_current(self, merged: DataFrame, batch_id: int) -> None:
        """Upsert the current quarters. This commits the batch, so it must be its last write."""
        current_blocks = _explode_blocks(merged, take_last(col("blocks"), 1), batch_id)
        self.current.upsert(current_blocks, batch_id=batch_id)

    def _blocks_concerned(self, updates: DataFrame, batch_id: int) -> DataFrame:
        """Return the updated blocks, plus those that follow a block whose prices changed."""
        if not self.current.exists():
            return merge_update_blocks(updates, self.current.read())
        updates = spill(updates)
        current_blocks = self.current.read().join(updates, "symbol", "left_semi")
        current_quarters = current_blocks.select(
            "symbol", col("quarter").alias("reached")
        )
        late = updates.join(current_quarters, "symbol").filter(
            col("quarter") < col("reached")
        )
        merged = spill(
            merge_update_blocks(
                updates, current_blocks.unionByName(self.log.blocks_of(late, batch_id))
            )
        )
        subsequent_blocks = self.log.blocks_of(
            find_blocks_to_recompute(merged), batch_id
        )
        return merged.unionByName(subsequent_blocks, allowMissingColumns=True)


class CoinHistoryStore:
    """Stores the closes in each coin's latest `n_bars` bars, bucketed by `bar_start`.

    Bars are never deleted upstream, so older closes can safely be evicted.
    """

    def __init__(self, current: StoredTable, bar_start: Column, n_bars: int) -> None:
        self.current = current
        self.bar_start = bar_start
        self.n_bars = n_bars

    def merged(self, records: DataFrame) -> DataFrame:
        """Union the incoming close versions with the stored closes for the same coins."""
        stored = self.current.read().join(
            records.select("symbol").distinct(), "symbol", "left_semi"
        )
        return stored.unionByName(records.select(*stored.columns))

    def store_current(self, merged: DataFrame, batch_id: int) -> None:
        closes = deduplicate_history(merged, ["close"], keys=["symbol"])
        recency = dense_rank().over(BARS.whole.orderBy(self.bar_start.desc()))
        latest = closes.withColumn("recency", recency).filter(
            col("recency") <= self.n_bars
        )
        self.current.upsert(latest, batch_id=batch_id)


def _explode_blocks(merged: DataFrame, blocks: Column, batch_id: int) -> DataFrame:
    return merged.select(
        "symbol", lit(batch_id).cast("long").alias("batch_id"), inline(blocks)
    )
