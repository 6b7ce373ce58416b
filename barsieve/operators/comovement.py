"""Grouping of symbols whose return vectors have a cosine similarity above a threshold.

Locality-sensitive hashing (LSH) gives each vector a bit sketch, whose bands determine its buckets.
Only sketches are shuffled to every bucket. A full vector is sent only where its sketch first
collides with a similar one, so vectors without candidate matches are never replicated. Both stages
compare by matrix multiplication in tiles of bounded size. Each tile emits one row per symbol rather
than per pair, so output stays linear even if a third of all symbols are linked to each other.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    xxhash64,
)

from barsieve.operators.graphs import find_connected_components
from barsieve.operators.joins import lookup_join
from barsieve.operators.vectors import (
    MAX_MATRIX_CELLS,
    ReturnVectors,
    to_list_array,
    to_matrix,
)
from barsieve.sources.scratch import checkpoint_reliably, spill

# Bucket sizes are skewed, so allocate this many buckets per tile of vectors.
BUCKETS_PER_TILE = 2

# Number of sketch bits used to compute the Hamming distance.
DISTANCE_BITS = 1024
WORD_BITS = 64

TILE_KEY = ("band", "bucket", "low_shard", "high_shard")


class LshParams(NamedTuple):
    """Parameters for random-hyperplane LSH with `bands` bands of `bits` sketch bits each.

    Linked vectors have a Hamming distance of at most `max_distance` over the first `DISTANCE_BITS`.
    """

    bits: int
    bands: int
    max_distance: int

    def sketches(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's sketch as a row of packed 64-bit words."""
        words = []
        for word_idx in range(
            math.ceil(max(DISTANCE_BITS, self.bits * self.bands) / WORD_BITS)
        ):
            planes = np.random.default_rng(word_idx).standard_normal(
                (vectors.shape[1], WORD_BITS)
            )
            words.append(np.packbits(vectors @ planes > 0, axis=1).view(np.int64))
        return np.hstack(words)

    def buckets(self, sketches: np.ndarray) -> np.ndarray:
        """Return one row per sketch, with its bucket id in each band."""
        band_bits = _unpack_sketch_bits(sketches, self.bits * self.bands).reshape(
            -1, self.bands, self.bits
        )
        return sum(
            band_bits[:, :, bit].astype(np.int64) << bit for bit in range(self.bits)
        )


def choose_lsh_params(
    n_tiles: float, threshold: float, false_negative_rate: float
) -> LshParams:
    """Choose LSH parameters (Charikar, 2002) so that most buckets fit in one tile.

    A pair exactly at the threshold is missed if it shares no bucket or its Hamming distance is too
    large. `false_negative_rate` is split evenly between these two cases.
    """
    bits = math.ceil(math.log2(BUCKETS_PER_TILE * (n_tiles + 1)))
    flip_prob = math.acos(threshold) / math.pi
    error_budget = false_negative_rate / 2
    bands = math.ceil(math.log(error_budget) / math.log1p(-((1 - flip_prob) ** bits)))
    distance_pmf = np.ones(1)
    for _ in range(DISTANCE_BITS):
        distance_pmf = np.convolve(distance_pmf, [1 - flip_prob, flip_prob])
    tail_probs = np.cumsum(distance_pmf[::-1])[::-1]
    return LshParams(bits, bands, int(np.flatnonzero(tail_probs > error_budget)[-1]))


def find_correlated_groups(
    vectors: ReturnVectors, threshold: float = 0.9, false_negative_rate: float = 1e-12
) -> DataFrame:
    """Return each symbol with its group's minimum symbol and size, and its own link count."""
    if not (0 < threshold < 1 and 0 < false_negative_rate < 1):
        raise ValueError("the threshold and the miss chance must lie between 0 and 1")
    # Deduplicate identical vectors so each is compared once, keyed by its minimum symbol.
    distinct_vectors = vectors.rows.groupBy("fingerprint").agg(
        F.min("symbol").alias("symbol"),
        count("*").alias("copies"),
        any_value("vector").alias("vector"),
    )
    lsh = choose_lsh_params(
        vectors.n_symbols / vectors.tile_rows, threshold, false_negative_rate
    )
    distinct_vectors = checkpoint_reliably(with_sketches(distinct_vectors, lsh))
    candidates = find_candidate_tiles(distinct_vectors, lsh, vectors.tile_rows).join(
        distinct_vectors.drop("fingerprint"), "symbol"
    )
    tile_links = checkpoint_reliably(
        candidates.groupBy(*TILE_KEY).applyInArrow(
            lambda tile: _link_tile(tile, lsh, threshold),
            "symbol string, root string, n_links long",
        )
    )

    roots = find_connected_components(
        tile_links.select("symbol", "root")
    ).withColumnRenamed("node", "symbol")
    link_counts = tile_links.groupBy("symbol").agg(F.sum("n_links").alias("n_links"))
    grouped = (
        distinct_vectors.join(roots, "symbol", "left")
        .join(link_counts, "symbol", "left")
        .select(
            "fingerprint",
            "copies",
            coalesce("root", "symbol").alias("group_symbol"),
            (coalesce("n_links", lit(0)) + col("copies") - 1).alias("n_links"),
        )
    )
    group_sizes = grouped.groupBy("group_symbol").agg(
        F.sum("copies").alias("group_size")
    )
    grouped_with_sizes = lookup_join(grouped, group_sizes, ["group_symbol"])
    members = lookup_join(vectors.rows, grouped_with_sizes, ["fingerprint"])
    return members.select("symbol", "group_symbol", "group_size", "n_links")


def with_sketches(df: DataFrame, lsh: LshParams) -> DataFrame:
    """Add the `sketch` of each `vector`."""

    @arrow_udf("array<long>")
    def compute_sketches(vector: pa.Array) -> pa.Array:
        return to_list_array(lsh.sketches(to_matrix(vector)))

    return df.withColumn("sketch", compute_sketches("vector"))


def find_candidate_tiles(
    sketched: DataFrame, lsh: LshParams, tile_rows: int
) -> DataFrame:
    """Return each `symbol` and its `shard` for every tile in which it has a candidate match."""

    @arrow_udf("array<long>")
    def compute_buckets(sketch: pa.Array) -> pa.Array:
        return to_list_array(lsh.buckets(to_matrix(sketch)))

    bucketed = sketched.select(
        "symbol", "sketch", compute_buckets("sketch").alias("buckets")
    )
    entries = bucketed.select(
        "symbol", "sketch", posexplode("buckets").alias("band", "bucket")
    )
    # A tile holds two shards, so only buckets larger than that need splitting.
    n_shards = ceil(count("*") / (2 * tile_rows)).alias("n_shards")
    skewed_buckets = spill(
        entries.groupBy("band", "bucket").agg(n_shards).filter(col("n_shards") > 1)
    )
    tiles = _replicate_to_tiles(
        entries.join(skewed_buckets, ["band", "bucket"], "left").fillna({"n_shards": 1})
    )
    return tiles.groupBy(*TILE_KEY).applyInArrow(
        lambda tile: _filter_by_hamming_distance(tile, lsh),
        tiles.drop("sketch").schema.toNullable(),
    )


def _replicate_to_tiles(entries: DataFrame) -> DataFrame:
    """Replicate each entry to the tiles that pair its shard with every shard of its bucket."""
    return (
        entries.withColumn("shard", pmod(xxhash64("symbol"), "n_shards"))
        .withColumn("other", explode(sequence(lit(0), col("n_shards") - 1)))
        .withColumns(
            {
                "low_shard": least("shard", "other"),
                "high_shard": greatest("shard", "other"),
            }
        )
        .drop("other", "n_shards")
    )


def _unpack_sketch_bits(sketches: np.ndarray, n_bits: int) -> np.ndarray:
    """Return the first `n_bits` bits of each sketch."""
    return np.unpackbits(sketches.view(np.uint8), axis=1, count=n_bits)


def _filter_by_hamming_distance(tile: pa.Table, lsh: LshParams) -> pa.Table:
    """Keep entries in a pair that is within `max_distance` and first collides in this tile."""
    signs = (
        _unpack_sketch_bits(to_matrix(tile["sketch"]), DISTANCE_BITS).astype(np.float32)
        * 2
        - 1
    )
    is_candidate = np.zeros(len(tile), bool)
    for a, b in _iter_similar_pairs(
        tile, lsh, signs, DISTANCE_BITS - 2 * lsh.max_distance
    ):
        is_candidate[a] = is_candidate[b] = True
    return tile.drop_columns("sketch").filter(is_candidate)


def _link_tile(tile: pa.Table, lsh: LshParams, threshold: float) -> pa.Table:
    """Return a tile's linked symbols, each with its local component root and link count."""
    tile = tile.sort_by("symbol")
    symbols = tile["symbol"]
    copies = tile["copies"].to_numpy()
    n_links = np.zeros(len(tile), np.int64)
    roots = np.arange(len(tile))
    for a, b in _iter_similar_pairs(tile, lsh, to_matrix(tile["vector"]), threshold):
        np.add.at(n_links, a, copies[b])
        np.add.at(n_links, b, copies[a])
        roots = _merge_components(roots, a, b)
    linked_idx = np.flatnonzero(n_links)
    return pa.table(
        [
            symbols.take(linked_idx),
            symbols.take(roots[linked_idx]),
            n_links[linked_idx],
        ],
        ["symbol", "root", "n_links"],
    )


def _iter_similar_pairs(
    tile: pa.Table, lsh: LshParams, vectors: np.ndarray, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row indices of pairs with a dot product of at least `threshold`, in bounded chunks."""
    shards = tile["shard"].to_numpy()
    low_shard, high_shard, band = (
        tile[name][0].as_py() for name in ("low_shard", "high_shard", "band")
    )
    earlier_bands = lsh.buckets(to_matrix(tile["sketch"])).T[:band]
    left = np.flatnonzero(shards == low_shard)
    right = np.flatnonzero(shards == high_shard)
    right_vectors = vectors[right].T
    for chunk in np.array_split(left, len(left) * len(right) // MAX_MATRIX_CELLS + 1):
        rows, columns = np.nonzero(vectors[chunk] @ right_vectors >= threshold)
        a, b = chunk[rows], right[columns]
        if low_shard == high_shard:
            a, b = a[a < b], b[a < b]
        # Deduplicate across bands: emit a pair only in the first band where it shares a bucket.
        for buckets in earlier_bands:
            unseen = buckets[a] != buckets[b]
            a, b = a[unseen], b[unseen]
        yield a, b


def _merge_components(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Union components along edges `a`-`b`, returning the minimum index in each row's component."""
    while (roots[a] != roots[b]).any():
        np.minimum.at(
            roots, np.maximum(roots[a], roots[b]), np.minimum(roots[a], roots[b])
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
