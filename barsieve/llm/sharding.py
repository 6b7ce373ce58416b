"""Assign rows to shards using Maglev consistent hashing (Eisenbud et al., 2016).

Each shard has a preference list over the slots of a prime-sized lookup table, and shards claim
their next free slot in round-robin order. This balances shards to within one slot. Preference lists
depend only on shard names, so adding or removing a shard leaves most assignments unchanged.
"""

import hashlib
import math
from collections.abc import Iterator, Sequence
from itertools import cycle, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, lit, pmod, xxhash64

from barsieve.llm.frames import MAX_BROADCAST_ROWS

DEFAULT_SLOTS = 65_537


def shard_names(count: int) -> list[str]:
    return [f"shard-{i:05d}" for i in range(count)]


def build_lookup_table(
    shards: Sequence[str], n_slots: int = DEFAULT_SLOTS
) -> list[str]:
    """Return each slot's shard. Keep `n_slots` fixed for a corpus, with at least 100 per shard."""
    if not 0 < len(set(shards)) == len(shards) <= n_slots <= MAX_BROADCAST_ROWS:
        raise ValueError(
            f"need distinct shards, and from one slot each to {MAX_BROADCAST_ROWS}"
        )
    if n_slots < 2 or any(
        n_slots % factor == 0 for factor in range(2, math.isqrt(n_slots) + 1)
    ):
        raise ValueError(
            "n_slots must be prime, so that every stride visits every slot"
        )
    table = [None] * n_slots
    round_robin = cycle(
        [(shard, _slot_preferences(shard, n_slots)) for shard in sorted(shards)]
    )
    for shard, preferences in islice(round_robin, n_slots):
        table[next(slot for slot in preferences if table[slot] is None)] = shard
    return table


def assign_shards(
    df: DataFrame,
    shards: Sequence[str],
    key: str = "doc_id",
    n_slots: int = DEFAULT_SLOTS,
) -> DataFrame:
    """Add or replace the `slot` and `shard` columns without a shuffle.

    Assignment depends only on `key`, so text may be null, empty or of any length. Rows with equal
    keys, including duplicate rows and null keys, are all kept and assigned to the same shard. Empty
    input yields empty output.
    """
    table = pa.table(
        {"slot": range(n_slots), "shard": build_lookup_table(shards, n_slots)}
    )
    lookup = broadcast(df.sparkSession.createDataFrame(table))
    with_slot = df.withColumn("slot", pmod(xxhash64(key), lit(n_slots))).drop("shard")
    return with_slot.join(lookup, with_slot["slot"] == lookup["slot"], "left").drop(
        lookup["slot"]
    )


def write_shards(df: DataFrame, path: str) -> None:
    """Write Parquet partitioned by shard to a new `path`. Large shards are split across tasks."""
    df.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)


def _slot_preferences(shard: str, n_slots: int) -> Iterator[int]:
    quotient, offset = divmod(
        int.from_bytes(hashlib.sha256(shard.encode()).digest(), "big"), n_slots
    )
    stride = quotient % (n_slots - 1) + 1
    return ((offset + rank * stride) % n_slots for rank in range(n_slots))
