"""Best-fit packing of documents into training sequences, keeping related documents apart.

Two documents conflict if they share a source or a duplicate cluster: packing them together would
skew a sequence, or let a model copy instead of predict. Pieces are hash-partitioned into pools of
bounded size. Each pool is a representative sample of the corpus, however large any one source or
cluster is, and is packed independently.
"""

import math
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    flatten,
    greatest,
    inline,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.types import StructType

from barsieve.sources.scratch import spill

DEFAULT_CAPACITY = 2048
DEFAULT_POOL_PIECES = 4096

# A bin id stores the bin's index in this many low bits, and its pool number in the high bits.
BIN_BITS = 32


def pack_documents(
    docs: DataFrame,
    capacity: int = DEFAULT_CAPACITY,
    pool_pieces: int = DEFAULT_POOL_PIECES,
) -> DataFrame:
    """Pack documents with `doc_id`, `n_tokens`, `source` and `cluster` into bins of `capacity`.

    Only documents longer than a bin are split, into full pieces and a remainder. The result has one
    row per piece, with `doc_id`, `source`, `cluster`, the piece's `token_start` in its document,
    its `n_tokens`, its `bin_id` and its `bin_offset` in that bin.

    A null source or cluster never conflicts, and a null id is packed like any other. A document
    without tokens gets one piece of length 0 and no bin. Duplicate rows are each packed. Ties in
    length are broken by id, and ties between bins by creation order, so the result is independent
    of partitioning. Other columns are ignored, and empty input returns no rows.
    """
    if capacity < 1 or pool_pieces < 1:
        raise ValueError("capacity and pool_pieces must be positive")
    length = greatest(col("n_tokens").cast("long"), lit(0))
    starts = sequence(lit(0), greatest(length - 1, lit(0)), lit(capacity))
    exploded = docs.select(
        "doc_id", "source", "cluster", explode(starts).alias("token_start"), "n_tokens"
    )
    pieces = exploded.withColumn(
        "n_tokens", least(length - exploded.token_start, lit(capacity))
    )
    schema = (
        StructType(list(pieces.schema)).add("bin_id", "long").add("bin_offset", "long")
    )
    pools = _assign_pools(pieces, pool_pieces).groupBy("pool")
    return pools.applyInArrow(
        lambda table: _pack_pool(table, capacity), schema.toNullable()
    )


def build_packed_sequences(plan: DataFrame, docs: DataFrame) -> DataFrame:
    """Build sequences by applying a packing plan to documents with a unique `doc_id` and `tokens`.

    Returns each `bin_id` with its `tokens`, and the `doc_ids` and `offsets` of its pieces, which a
    trainer needs to mask cross-document attention. Row size is bounded by the bin capacity.

    Tokens are joined on `doc_id`, so a plan that places a null or duplicate id raises ValueError.
    Documents without tokens have no pieces, other columns are ignored, and empty input returns no
    rows.
    """
    plan = spill(plan.dropna(subset="bin_id"))
    id_counts = plan.filter(col("token_start") == 0).groupBy("doc_id").count()
    if not id_counts.filter(isnull("doc_id") | (col("count") > 1)).isEmpty():
        raise ValueError(
            "sequences can only be filled from documents with distinct ids"
        )
    spans = plan.groupBy("doc_id").agg(
        collect_list(struct("bin_id", "bin_offset", "token_start", "n_tokens")).alias(
            "spans"
        )
    )

    def slice_tokens(span: Column) -> Column:
        start, length = (span[name].cast("int") for name in ("token_start", "n_tokens"))
        return span.withField("tokens", F.slice("tokens", start + 1, length))

    joined = docs.select("doc_id", "tokens").join(spans, "doc_id")
    pieces = joined.select("doc_id", inline(transform("spans", slice_tokens)))
    sorted_pieces = sort_array(collect_list(struct("bin_offset", "doc_id", "tokens")))
    return pieces.groupBy("bin_id").agg(
        flatten(sorted_pieces["tokens"]).alias("tokens"),
        sorted_pieces["doc_id"].alias("doc_ids"),
        sorted_pieces["bin_offset"].alias("offsets"),
    )


def best_fit(
    sizes: Sequence[int], sources: Sequence, clusters: Sequence, capacity: int
) -> list[tuple[int, int] | None]:
    """Return each piece's (bin, offset), or None if it is empty. Pass the longest pieces first.

    Pieces of the most common source each need their own bin anyway, so they open the first bins.
    Every other piece goes to the fullest bin that has enough capacity and no conflicting piece.
    """
    source_bits = _conflict_bits(sources)
    cluster_bits = _conflict_bits(clusters)
    open_bins: list[tuple[int, int]] = []
    bin_sources: list[int] = []
    bin_clusters: list[int] = []

    def find_best_bin(size: int, source: int, cluster: int) -> int | None:
        for position in range(bisect_left(open_bins, (size, 0)), len(open_bins)):
            bin_index = open_bins[position][1]
            if not (
                bin_sources[bin_index] & source or bin_clusters[bin_index] & cluster
            ):
                return position
        return None

    placements: list[tuple[int, int] | None] = [None] * len(sizes)
    for piece in sorted(range(len(sizes)), key=lambda piece: source_bits[piece] != 1):
        size, source, cluster = sizes[piece], source_bits[piece], cluster_bits[piece]
        if size == 0:
            continue
        position = None if source == 1 else find_best_bin(size, source, cluster)
        if position is None:
            remaining, bin_index = capacity, len(bin_sources)
            bin_sources.append(source)
            bin_clusters.append(cluster)
        else:
            remaining, bin_index = open_bins.pop(position)
            bin_sources[bin_index] |= source
            bin_clusters[bin_index] |= cluster
        placements[piece] = bin_index, capacity - remaining
        if remaining > size:
            insort(open_bins, (remaining - size, bin_index))
    return placements


def _assign_pools(pieces: DataFrame, pool_pieces: int) -> DataFrame:
    """Add a `pool` column. Duplicate rows share a hash, so they are assigned round-robin."""
    piece_counts = spill(pieces.groupBy(pieces.columns).count())
    n_pools = math.ceil(
        (piece_counts.agg(F.sum("count")).first()[0] or 1) / pool_pieces
    )
    last_index = col("count") - 1
    shift = col("shift")
    shifts = sequence(lit(0), least(last_index, lit(n_pools - 1)))
    first_pool = pmod(xxhash64(*pieces.columns), lit(n_pools))
    return (
        piece_counts.withColumn("shift", explode(shifts))
        .withColumn("repeat", explode(sequence(shift, last_index, lit(n_pools))))
        .select(*pieces.columns, ((first_pool + shift) % n_pools).alias("pool"))
    )


def _conflict_bits(keys: Sequence) -> list[int]:
    """Map each repeated key to its own bit, lowest for the most common, and other keys to 0."""
    counts = Counter(key for key in keys if key is not None)
    bits = {
        key: 1 << rank for rank, (key, n) in enumerate(counts.most_common()) if n > 1
    }
    return [bits.get(key, 0) for key in keys]


def _pack_pool(table: pa.Table, capacity: int) -> pa.Table:
    first_id = table["pool"][0].as_py() << BIN_BITS
    tiebreakers = [
        (name, "ascending") for name in ("doc_id", "token_start", "source", "cluster")
    ]
    table = table.drop_columns("pool").sort_by(
        [("n_tokens", "descending"), *tiebreakers]
    )
    columns = (table[name].to_pylist() for name in ("n_tokens", "source", "cluster"))
    placements = best_fit(*columns, capacity)
    ids = pa.array(
        [placement and first_id + placement[0] for placement in placements], pa.int64()
    )
    offsets = pa.array(
        [placement and placement[1] for placement in placements], pa.int64()
    )
    return table.append_column("bin_id", ids).append_column("bin_offset", offsets)
