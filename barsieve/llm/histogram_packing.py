"""Pack pieces into token sequences using non-negative least squares on their length histogram.

Only the histogram is collected to the driver, which computes a repeat count for each combination
of lengths (a recipe). The n-th piece in a size bucket is assigned to the plan's n-th slot for that
size. Unplanned pieces are distributed round-robin into bounded pools and packed greedily.
"""

import math
from bisect import bisect_left, insort
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    broadcast,
    ceil,
    col,
    collect_list,
    concat,
    desc,
    least,
    lit,
    row_number,
    rpad,
    shiftright,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from barsieve.llm.packing_recipes import (
    enumerate_recipes,
    least_squares_repeats,
    round_repeats,
)
from barsieve.llm.text import prefix_sums
from barsieve.sources.scratch import spill

DEFAULT_WINDOW = 4096
PLACEMENT_COLUMNS = ("sequence_id", "offset", "planned")


@dataclass(frozen=True)
class HistogramPacker:
    """Packs pieces into sequences of up to `window` tokens.

    The plan uses at most `depth` pieces per sequence and `n_sizes` size buckets. Each bucket covers
    lengths up to its multiple of `grain`, so a planned sequence wastes fewer than `grain` tokens
    per piece. Each pool holds at most `pool_pieces` unplanned pieces.
    """

    window: int = DEFAULT_WINDOW
    depth: int = 4
    n_sizes: int = 256
    pool_pieces: int = 8192

    def __post_init__(self):
        if min(self.window, self.depth, self.n_sizes, self.pool_pieces) < 1:
            raise ValueError("window, depth, n_sizes and pool_pieces must be positive")

    @property
    def grain(self) -> int:
        return math.ceil(self.window / self.n_sizes)

    @property
    def full_size(self) -> int:
        return self.window // self.grain

    def pack(self, pieces_df: DataFrame) -> DataFrame:
        """Add or replace the `sequence_id`, `offset` and `planned` columns for each piece.

        Pieces in a sequence are contiguous. Raises `ValueError` if a `length` is null or outside
        [1, `window`]. All other columns pass through regardless of name or value, and duplicate
        rows are placed separately. Ties in length are broken by row hash, so the result is
        independent of row order and partitioning. Empty input produces empty output.
        """
        length = col("length").cast("long")
        size = least(ceil(length / self.grain), lit(self.full_size))
        valid_size = (
            when(length.between(1, self.window), size).otherwise(0).alias("size")
        )
        df = pieces_df.drop(*PLACEMENT_COLUMNS).select(
            struct("*").alias("piece"), length, valid_size
        )
        df = spill(df)
        counts = df.groupBy("size").count().toArrow()
        histogram = np.zeros(self.full_size + 1, np.int64)
        histogram[counts["size"].to_numpy()] = counts["count"].to_numpy()
        if histogram[0]:
            raise ValueError(
                f"{histogram[0]} pieces have no length from 1 to {self.window}"
            )

        recipes, repeats = self.plan(histogram)
        assignments = _build_assignment_table(recipes, repeats, histogram)
        assigned_df = _join_assignments(
            _rank_within_size(df), df.sparkSession.createDataFrame(assignments)
        )
        n_unplanned = int(histogram.sum() - repeats @ np.count_nonzero(recipes, axis=1))
        greedy_df = self._packed_greedily(
            assigned_df.filter(~col("planned")), n_unplanned, int(repeats.sum())
        )
        placed_df = _place_planned_pieces(assigned_df.filter("planned")).unionByName(
            greedy_df
        )
        return placed_df.select("piece.*", *PLACEMENT_COLUMNS)

    def plan(self, histogram: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the selected recipes and their repeat counts. Residuals are measured in tokens."""
        recipes = enumerate_recipes(self.full_size, self.depth)
        weights = np.linspace(0, 1, self.full_size + 1) ** 2
        fitted_repeats = least_squares_repeats(recipes, histogram, weights)
        repeats = round_repeats(recipes, fitted_repeats, histogram)
        return recipes[repeats > 0], repeats[repeats > 0]

    def _packed_greedily(
        self, unplanned_df: DataFrame, n_pieces: int, first_id: int
    ) -> DataFrame:
        """Pack unplanned pieces in pools using best-fit decreasing.

        Pieces are assigned round-robin in size order, so every pool has the same size distribution.
        """
        window = self.window
        n_pools = max(1, math.ceil(n_pieces / self.pool_pieces))

        def pack_pool(pool: pa.Table) -> pa.Table:
            pool = pool.sort_by([("length", "descending"), ("number", "ascending")])
            bins, offsets = _best_fit_decreasing(pool["length"].to_pylist(), window)
            ids = first_id + pool["pool"][0].as_py() + n_pools * bins
            placed = pool.select(["piece", "planned"]).append_column(
                "sequence_id", pa.array(ids)
            )
            return placed.append_column("offset", pa.array(offsets))

        schema = StructType(
            [unplanned_df.schema["piece"], unplanned_df.schema["planned"]]
        )
        schema = schema.add("sequence_id", "long").add("offset", "long").toNullable()
        pools = unplanned_df.withColumn("pool", col("number") % n_pools).groupBy("pool")
        return pools.applyInArrow(pack_pool, schema)


def build_token_sequences(
    placed_df: DataFrame, window: int, pad_id: int = 0
) -> DataFrame:
    """Concatenate placed pieces with `doc_id` and `ids` columns into one row per `sequence_id`.

    Each row has the token `ids`, the count `n_tokens` before padding, and the `doc_ids` and
    `offsets` needed to mask cross-document attention. A sequence is padded to `window` unless its
    length is a power of two, which a trainer can treat as a separate input shape.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    sequences_df = placed_df.groupBy("sequence_id").agg(
        sorted_pieces.alias("pieces"), F.sum("length").alias("n_tokens")
    )
    pieces = col("pieces")
    pad_bytes = pad_id.to_bytes(4, "little")
    ids = aggregate(pieces["ids"], lit(b""), lambda acc, piece: concat(acc, piece))
    padded_ids = when(bit_count("n_tokens") == 1, ids).otherwise(
        rpad(ids, len(pad_bytes) * window, lit(pad_bytes))
    )
    return sequences_df.select(
        "sequence_id",
        padded_ids.alias("ids"),
        "n_tokens",
        pieces["doc_id"].alias("doc_ids"),
        pieces["offset"].alias("offsets"),
    )


def _build_assignment_table(
    recipes: np.ndarray, repeats: np.ndarray, histogram: np.ndarray
) -> pa.Table:
    """Map each `size`'s rank ranges to planned sequence ids, then to unplanned piece numbers.

    The plan uses no more recipes than there are sizes, so there are at most `depth + 1` rows per
    size.
    """
    rows, n_assigned = [], np.zeros_like(histogram)
    for recipe, n_repeats, first_sequence_id in zip(
        recipes, repeats, prefix_sums(repeats)
    ):
        for size in recipe[recipe > 0]:
            rows.append(
                (
                    size,
                    n_assigned[size],
                    n_assigned[size] + n_repeats,
                    first_sequence_id,
                    1,
                )
            )
            n_assigned[size] += n_repeats
    sizes = np.arange(len(histogram))
    rows += zip(
        sizes, n_assigned, histogram, prefix_sums(histogram - n_assigned), 0 * sizes
    )
    *int_cols, planned = np.array(rows, np.int64).T
    return pa.table(
        [*int_cols, planned > 0], ["size", "from_rank", "to_rank", "first", "planned"]
    )


def _rank_within_size(df: DataFrame) -> DataFrame:
    """Add a zero-based `rank` within each size bucket, ordered by row hash.

    Sizes can be heavily skewed, so rows are ranked within slices keyed by the leading hash bits,
    and the cumulative sum runs only over the per-slice counts.
    """
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hashed_df = df.withColumn("draw", xxhash64("piece"))
    sliced_df = hashed_df.withColumn(
        "slice", shiftright("draw", 64 - n_partitions.bit_length())
    )
    running_total = F.sum("count").over(Window.partitionBy("size").orderBy("slice"))
    offsets_df = (
        sliced_df.groupBy("size", "slice")
        .count()
        .withColumn("before", running_total - col("count"))
    )
    slice_rank = row_number().over(Window.partitionBy("size", "slice").orderBy("draw"))
    return sliced_df.join(offsets_df, ["size", "slice"]).withColumn(
        "rank", col("before") + slice_rank - 1
    )


def _join_assignments(ranked_df: DataFrame, assignments_df: DataFrame) -> DataFrame:
    rank = col("rank")
    from_rank = col("from_rank")
    joined_df = ranked_df.join(broadcast(assignments_df), "size")
    return joined_df.filter((rank >= from_rank) & (rank < col("to_rank"))).select(
        "piece",
        "length",
        "rank",
        "planned",
        (col("first") + rank - from_rank).alias("number"),
    )


def _place_planned_pieces(planned_df: DataFrame) -> DataFrame:
    sequence_window = Window.partitionBy("number").orderBy(desc("length"), "rank")
    offset = (F.sum("length").over(sequence_window) - col("length")).alias("offset")
    return planned_df.select(
        "piece", "planned", col("number").alias("sequence_id"), offset
    )


def _best_fit_decreasing(lengths: list[int], capacity: int) -> np.ndarray:
    """Assign each piece to the fullest bin that fits it and return the bin ids and offsets.

    Expects `lengths` in descending order.
    """
    bins_by_free_space, placements, n_bins = [], [], 0
    for length in lengths:
        index = bisect_left(bins_by_free_space, (length, 0))
        free_space, bin_id = (
            bins_by_free_space.pop(index)
            if index < len(bins_by_free_space)
            else (capacity, n_bins)
        )
        n_bins += free_space == capacity
        placements.append((bin_id, capacity - free_space))
        insort(bins_by_free_space, (free_space - length, bin_id))
    return np.array(placements, np.int64).T
